"""End-to-end jobs and one function per named query, each ``f(spark, root) -> DataFrame``.

* ``trips``   -- trip ELT and trip reports
* ``reviews`` -- rating ETL, review joins, skew jobs, star ETL
* ``quality`` -- validations, constraint suites, metrics, profiles
* ``landing`` -- app-record landing, sampling, sensor readings
* ``rides``   -- ride-message streams
"""
