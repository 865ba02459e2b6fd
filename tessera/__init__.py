"""tessera: batch and streaming analytics jobs expressed as Spark DataFrame plans.

Modules:

* ``sources``   -- readers and writers for lake files, catalogs and landing areas.
* ``functions`` -- column expressions and UDFs (licence decoding, durations, JSON, Avro).
* ``operators`` -- DataFrame-to-DataFrame building blocks: projections, joins
  (size-checked broadcasts, salted hot keys), aggregates, bucketed sessions,
  data-quality checks, profiling and layout helpers.
* ``streaming`` -- Structured Streaming topic ingest, event-time windows,
  stream-stream joins, fraud alerts, quarantine, late-drop and lateness reports,
  checkpointed landing and publishing.
* ``plans``     -- end-to-end jobs (trip ELT, rating ETL, transaction ETL, ride
  streams) and one function per named query, each taking ``(spark, root)``.
* ``session``   -- the shared output folder and cluster sizing settings.
"""

__version__ = "0.1.0"
