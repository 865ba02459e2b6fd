"""Trip jobs: the trip ELT (enrich, route and company totals) and trip-table reports.

The trip table is the largest fact: every job here scans it once, keeps the zone
lookup (a fixed few hundred rows, size-checked) on the broadcast side of joins and
reduces with partial aggregates, so the trips themselves are never shuffled except
for the one sort the detail output asks for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import FARE_PARTS as FARE_PARTS_COLUMNS, company_name, durations, total_fare
from tessera.functions.udfs import licence_pandas_udf, licence_udf
from tessera.operators.aggregates import (company_totals, describe, quantiles, route_and_company_sets,
                                          route_totals, split_route_and_company, value_counts)
from tessera.operators.layout import cached
from tessera.operators.joins import Role, bounded_broadcast, join_roles
from tessera.operators.quality import missing_counts
from tessera.operators.relational import filter_time_range, top_k
from tessera.session import scratch_path
from tessera.sources.catalog import register_table
from tessera.sources.files import read_data, read_table, table_path
from tessera.sources.sinks import replace_partition, write_partitioned, write_report

# Trip columns carried unchanged into the enriched detail, after the four zone names.
TRIP_DETAIL_COLUMNS = [
    "request_datetime", "pickup_datetime", "dropoff_datetime", "trip_miles", "trip_time",
    "base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "tips", "driver_pay",
    "shared_request_flag", "shared_match_flag",
]
ENRICHED_COLUMNS = (["hvfhs_license_num", "PU_Borough", "PU_Zone", "DO_Borough", "DO_Zone"]
                    + TRIP_DETAIL_COLUMNS
                    + ["ingestion_timestamp", "time_taken_seconds", "time_taken_minutes", "time_taken_hours"])

# The eight columns of the one-month selection.
FIRST_MONTH_COLUMNS = ["hvfhs_license_num", "PULocationID", "DOLocationID", "request_datetime",
                       "pickup_datetime", "dropoff_datetime", "trip_miles", "trip_time"]

# Numeric trip columns described by ``trip_describe``.
NUMERIC_TRIP_COLUMNS = ["PULocationID", "DOLocationID", "trip_miles", "trip_time", "base_passenger_fare",
                        "tolls", "bcf", "sales_tax", "congestion_surcharge", "tips", "driver_pay"]

FARE_QUANTILES = [0.25, 0.5, 0.75, 0.95]

PICKUP = Role("PULocationID", {"Borough": "PU_Borough", "Zone": "PU_Zone"})
DROPOFF = Role("DOLocationID", {"Borough": "DO_Borough", "Zone": "DO_Zone"})


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def enrich_trips(trips: DataFrame, zones: DataFrame, load_date: dt.date | str) -> DataFrame:
    """Decode the company, attach pickup and drop-off zones, stamp the load date, add durations.

    Zones are joined twice (inner) on their trimmed integer id; trips with a NULL or
    unknown zone id drop out, and a zone id listed twice yields both pairings.
    """
    joined = join_roles(trips, zones, "LocationID", [PICKUP, DROPOFF])
    return joined.select(
        company_name("hvfhs_license_num").alias("hvfhs_license_num"),
        "PU_Borough", "PU_Zone", "DO_Borough", "DO_Zone",
        *TRIP_DETAIL_COLUMNS,
        F.lit(str(load_date)).cast("date").alias("ingestion_timestamp"),
        *durations("pickup_datetime", "dropoff_datetime"),
    )


def run_trip_elt(spark: SparkSession, trips_path: str, zones_path: str, out: str,
                 load_date: dt.date | str | None = None, zones_format: str = "csv") -> dict[str, str]:
    """The trip ELT: read trips (Parquet) and zones (header CSV), write three outputs under ``out``.

    * ``trips``: enriched detail, appended partitioned by load date, newest request first;
    * ``routes``: route totals, appended partitioned by load date;
    * ``companies``: company totals, appended partitioned by company.

    Both totals cover this run's trips only, so a later run appends its own. They come from
    one grouping-sets aggregate over a second scan of the trips, which reads only the columns it sums.
    """
    load_date = load_date or today_utc()
    trips = read_data(spark, trips_path, "parquet")
    zones = read_data(spark, zones_path, zones_format)
    detail = enrich_trips(trips, zones, load_date)
    paths = {"trips": f"{out}/trips", "routes": f"{out}/routes", "companies": f"{out}/companies"}
    (detail.orderBy(F.col("ingestion_timestamp"), F.col("request_datetime").desc_nulls_last())
           .write.mode("append").partitionBy("ingestion_timestamp").parquet(paths["trips"]))
    with cached(route_and_company_sets(detail)) as sets:
        routes, companies = split_route_and_company(sets)
        write_partitioned(routes, paths["routes"], "ingestion_timestamp")
        write_partitioned(companies, paths["companies"], "hvfhs_license_num")
    return paths


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Enriched trips read back from the ELT output, columns in their declared order."""
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def trip_elt_from(spark: SparkSession, trips_path: str, zones_csv: str,
                  load_date: dt.date | str | None = None) -> DataFrame:
    """Run the trip ELT into a fresh folder and return the enriched detail it wrote."""
    paths = run_trip_elt(spark, trips_path, zones_csv, scratch_path(spark, "trip-elt"), load_date)
    return read_enriched(spark, paths["trips"])


def _enriched(spark: SparkSession, root: str, load_date) -> DataFrame:
    return enrich_trips(read_table(spark, root, "trips"), read_table(spark, root, "zones"),
                        load_date or today_utc())


def trip_route_totals(spark: SparkSession, root: str, load_date: dt.date | str | None = None) -> DataFrame:
    """Route totals of the trip ELT, appended partitioned by load date and read back."""
    totals = route_totals(_enriched(spark, root, load_date))
    path = scratch_path(spark, "trip-routes")
    write_partitioned(totals, path, "ingestion_timestamp")
    return spark.read.parquet(path).select(*totals.columns)


def load_route_totals(trips: DataFrame, zones: DataFrame, path: str, load_date: dt.date) -> str:
    """Store the route totals of one delivery of trips under its load date; loading a date again replaces it."""
    return replace_partition(route_totals(enrich_trips(trips, zones, load_date)), path, "ingestion_timestamp", load_date)


def licence_decoder_audit(spark: SparkSession, root: str) -> DataFrame:
    """How each way of decoding licence codes names every code, and whether all agree, before a job changes its decoder."""
    code = F.col("hvfhs_license_num")
    names = read_table(spark, root, "trips").select(
        code, licence_udf()(code).alias("row_name"), licence_pandas_udf()(code).alias("batch_name"),
        company_name("hvfhs_license_num", default=None).alias("expression_name"))
    agree = F.col("row_name").eqNullSafe(F.col("batch_name")) & F.col("row_name").eqNullSafe(F.col("expression_name"))
    counted = names.groupBy(*names.columns).agg(F.count(F.lit(1)).alias("trips"))
    return counted.withColumn("agree", agree)


def trip_company_totals(spark: SparkSession, root: str, load_date: dt.date | str | None = None) -> DataFrame:
    """Company totals of the trip ELT, appended partitioned by company and read back."""
    totals = company_totals(_enriched(spark, root, load_date))
    path = scratch_path(spark, "trip-companies")
    write_partitioned(totals, path, "hvfhs_license_num")
    return spark.read.parquet(path).select(*totals.columns)


def company_totals_report(spark: SparkSession, root: str, load_date: dt.date | str | None = None) -> DataFrame:
    """Company totals written as exactly one JSON file sorted by company, read back in file order."""
    totals = company_totals(_enriched(spark, root, load_date))
    path = scratch_path(spark, "company-report")
    write_report(totals, path, ["hvfhs_license_num", "ingestion_timestamp"])
    return spark.read.schema(totals.schema).json(path)


def unmatched_trip_zones(spark: SparkSession, root: str) -> DataFrame:
    """Trip zone ids (pickup and drop-off) that match no zone, NULL included, with trip counts.

    One scan of the two id columns: each trip yields a pickup and a drop-off row,
    which an anti join against the known ids (a small, size-checked broadcast)
    filters before a partial-plus-final count.
    """
    trips = read_table(spark, root, "trips")
    zones = read_table(spark, root, "zones")
    known = (zones.select(F.trim("LocationID").try_cast("bigint").alias("location_id"))
                  .filter(F.col("location_id").isNotNull()).distinct())
    sides = trips.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("side"), F.col("PULocationID").alias("location_id")),
        F.struct(F.lit("dropoff").alias("side"), F.col("DOLocationID").alias("location_id")),
    )).alias("s")).select("s.*")
    unmatched = sides.join(bounded_broadcast(known), "location_id", "left_anti")
    return unmatched.groupBy("side", "location_id").agg(F.count(F.lit(1)).alias("trips"))


def company_fare_totals(spark: SparkSession, root: str) -> DataFrame:
    """Fare, miles and reported time per company over trips matching a zone on both sides.

    The licence is decoded natively, and codes no company owns pass through
    unchanged (a NULL code stays NULL). One scan, two broadcast zone joins and a
    partial-plus-final aggregate; no sort.
    """
    trips = read_table(spark, root, "trips")
    joined = join_roles(trips, read_table(spark, root, "zones"), "LocationID", [PICKUP, DROPOFF])
    return (joined.select(company_name("hvfhs_license_num", default=None).alias("hvfhs_license_num"),
                          *FARE_PARTS_COLUMNS, "trip_miles", "trip_time")
                  .groupBy("hvfhs_license_num")
                  .agg(F.sum(total_fare()).alias("total_fare"), F.sum("trip_miles").alias("total_trip_miles"),
                       F.sum("trip_time").alias("total_trip_time")))


def trip_partition_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each partition of the trip scan, to size later repartition or coalesce steps.

    Counted by the tasks holding the partitions (one grouped count), not by
    collecting partitions to the driver.
    """
    from tessera.operators.layout import partition_profile

    return partition_profile(read_table(spark, root, "trips").select("pickup_datetime"))


def trip_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of trip rows; Parquet answers it from the files without decoding any column."""
    return read_table(spark, root, "trips").agg(F.count(F.lit(1)).alias("trips"))


def trips_first_month(spark: SparkSession, root: str) -> DataFrame:
    """Eight trip columns of trips picked up in January 2022 (UTC, half-open range).

    Only the eight columns are read and the range reaches the Parquet scan as
    pushed filters, so row groups outside January are skipped by their statistics.
    """
    trips = read_table(spark, root, "trips").select(*FIRST_MONTH_COLUMNS)
    lo = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2022, 2, 1, tzinfo=dt.timezone.utc)
    return filter_time_range(trips, "pickup_datetime", lo, hi, closed="left")


def licence_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each raw licence code, NULL included, most frequent first."""
    return value_counts(read_table(spark, root, "trips"), "hvfhs_license_num")


def pickup_zone_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup zone id, busiest first: the join-skew profile of the trip table."""
    return value_counts(read_table(spark, root, "trips"), "PULocationID", "trips")


def trip_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric trip column, one scan."""
    return describe(read_table(spark, root, "trips"), NUMERIC_TRIP_COLUMNS)


def trip_top_fares(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest base fares with a total tie-break order, ranked 1 to ``k``."""
    trips = read_table(spark, root, "trips")
    order = [F.col("base_passenger_fare").desc_nulls_last(), F.col("pickup_datetime").asc_nulls_last(),
             F.col("request_datetime").asc_nulls_last(), F.col("dropoff_datetime").asc_nulls_last()]
    top = top_k(trips.select("hvfhs_license_num", "PULocationID", "DOLocationID", "pickup_datetime",
                             "request_datetime", "dropoff_datetime", "base_passenger_fare"), order, k)
    return top.select("rank", "hvfhs_license_num", "PULocationID", "DOLocationID", "pickup_datetime",
                      "base_passenger_fare")


def trip_fare_quantiles(spark: SparkSession, root: str, probs: Sequence[float] = FARE_QUANTILES) -> DataFrame:
    """Approximate fare quartiles and 95th percentile (rank error at most 1/10000 of the rows)."""
    return quantiles(read_table(spark, root, "trips"), "base_passenger_fare", probs)


def trip_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per trip column (NULL, or NaN in doubles) in one pass."""
    return missing_counts(read_table(spark, root, "trips"))


def zone_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean wait and mean fare per pickup zone, weekday (1 = Monday) and hour, in UTC.

    Trips are summed per zone id before the zone names are joined, so busy zones cost no more than quiet ones.
    """
    pickup = F.unix_seconds("pickup_datetime")
    hours = F.floor(pickup / 3600)
    wait, fare = pickup - F.unix_seconds("request_datetime"), F.col("base_passenger_fare")
    sums = {"trips": F.count(F.lit(1)), "wait": F.sum(wait), "waits": F.count(wait), "fare": F.sum(fare), "fares": F.count(fare)}
    summed = (read_table(spark, root, "trips")
              .groupBy("PULocationID", (F.pmod(F.floor(hours / 24) + 3, F.lit(7)) + 1).cast("int").alias("weekday"),
                       F.pmod(hours, F.lit(24)).cast("int").alias("hour"))
              .agg(*[total.alias(name) for name, total in sums.items()]))
    role = Role("PULocationID", {"Borough": "pickup_borough", "Zone": "pickup_zone"})
    named = join_roles(summed, read_table(spark, root, "zones"), "LocationID", [role])
    return named.groupBy("pickup_borough", "pickup_zone", "weekday", "hour").agg(
        F.sum("trips").alias("trips"), F.try_divide(F.sum("wait"), F.sum("waits")).alias("avg_wait_seconds"),
        F.try_divide(F.sum("fare"), F.sum("fares")).alias("avg_fare"))


def trips_catalog_count(spark: SparkSession, root: str, database: str = "rides",
                        table: str = "fhvhv_trips") -> DataFrame:
    """Register the trip files as an external table and count rows through the catalog."""
    name = register_table(spark, database, table, table_path(root, "trips"), "parquet")
    return spark.table(name).agg(F.count(F.lit(1)).alias("trips"))


TRIP_ROW_COUNT_SQL = "SELECT count(*) AS trips FROM trips"

TRIPS_FIRST_MONTH_SQL = """
SELECT hvfhs_license_num, PULocationID, DOLocationID, request_datetime, pickup_datetime,
       dropoff_datetime, trip_miles, trip_time
FROM trips
WHERE pickup_datetime >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
  AND pickup_datetime <  TIMESTAMPTZ '2022-02-01 00:00:00+00'
"""

LICENCE_VALUE_COUNTS_SQL = """
SELECT hvfhs_license_num, count(*) AS count FROM trips GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST
"""

PICKUP_ZONE_HOT_KEYS_SQL = """
SELECT PULocationID, count(*) AS trips FROM trips GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST
"""

TRIP_DESCRIBE_SQL = """
WITH v AS (
  SELECT c.name, c.x FROM trips,
  LATERAL (VALUES ('PULocationID', PULocationID::DOUBLE), ('DOLocationID', DOLocationID::DOUBLE),
                  ('trip_miles', trip_miles), ('trip_time', trip_time::DOUBLE),
                  ('base_passenger_fare', base_passenger_fare), ('tolls', tolls), ('bcf', bcf),
                  ('sales_tax', sales_tax), ('congestion_surcharge', congestion_surcharge),
                  ('tips', tips), ('driver_pay', driver_pay)) AS c(name, x)
), s AS (
  SELECT name, count(x)::DOUBLE AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
         min(x) AS min, max(x) AS max
  FROM v GROUP BY name
)
SELECT name AS "column", statistic, value FROM s
UNPIVOT INCLUDE NULLS (value FOR statistic IN (count, mean, stddev, min, max))
"""

TRIP_TOP_FARES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY base_passenger_fare DESC NULLS LAST, pickup_datetime ASC NULLS LAST,
                                request_datetime ASC NULLS LAST, dropoff_datetime ASC NULLS LAST) AS INTEGER) AS rank,
       hvfhs_license_num, PULocationID, DOLocationID, pickup_datetime, base_passenger_fare
FROM trips
ORDER BY rank
LIMIT 10
"""

TRIP_MISSING_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE hvfhs_license_num IS NULL) AS hvfhs_license_num,
       count(*) FILTER (WHERE PULocationID IS NULL) AS PULocationID,
       count(*) FILTER (WHERE DOLocationID IS NULL) AS DOLocationID,
       count(*) FILTER (WHERE request_datetime IS NULL) AS request_datetime,
       count(*) FILTER (WHERE pickup_datetime IS NULL) AS pickup_datetime,
       count(*) FILTER (WHERE dropoff_datetime IS NULL) AS dropoff_datetime,
       count(*) FILTER (WHERE trip_miles IS NULL OR (lower(CAST(trip_miles AS VARCHAR)) LIKE '%nan')) AS trip_miles,
       count(*) FILTER (WHERE trip_time IS NULL) AS trip_time,
       count(*) FILTER (WHERE base_passenger_fare IS NULL OR (lower(CAST(base_passenger_fare AS VARCHAR)) LIKE '%nan')) AS base_passenger_fare,
       count(*) FILTER (WHERE tolls IS NULL OR (lower(CAST(tolls AS VARCHAR)) LIKE '%nan')) AS tolls,
       count(*) FILTER (WHERE bcf IS NULL OR (lower(CAST(bcf AS VARCHAR)) LIKE '%nan')) AS bcf,
       count(*) FILTER (WHERE sales_tax IS NULL OR (lower(CAST(sales_tax AS VARCHAR)) LIKE '%nan')) AS sales_tax,
       count(*) FILTER (WHERE congestion_surcharge IS NULL OR (lower(CAST(congestion_surcharge AS VARCHAR)) LIKE '%nan')) AS congestion_surcharge,
       count(*) FILTER (WHERE tips IS NULL OR (lower(CAST(tips AS VARCHAR)) LIKE '%nan')) AS tips,
       count(*) FILTER (WHERE driver_pay IS NULL OR (lower(CAST(driver_pay AS VARCHAR)) LIKE '%nan')) AS driver_pay,
       count(*) FILTER (WHERE shared_request_flag IS NULL) AS shared_request_flag,
       count(*) FILTER (WHERE shared_match_flag IS NULL) AS shared_match_flag
FROM trips
"""

# The enriched trips of the ELT, stamped with the current date.
ENRICHED_TRIPS_SQL = """
WITH z AS (SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS id, Borough, Zone FROM zones)
SELECT CASE t.hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
            WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' ELSE 'Unknown' END AS hvfhs_license_num,
       pu.Borough AS PU_Borough, pu.Zone AS PU_Zone, dz.Borough AS DO_Borough, dz.Zone AS DO_Zone,
       t.request_datetime, t.pickup_datetime, t.dropoff_datetime, t.trip_miles, t.trip_time,
       t.base_passenger_fare, t.tolls, t.bcf, t.sales_tax, t.congestion_surcharge, t.tips, t.driver_pay,
       t.shared_request_flag, t.shared_match_flag, current_date AS ingestion_timestamp,
       (floor(epoch_us(t.dropoff_datetime) / 1e6) - floor(epoch_us(t.pickup_datetime) / 1e6))::BIGINT
         AS time_taken_seconds,
       (floor(epoch_us(t.dropoff_datetime) / 1e6) - floor(epoch_us(t.pickup_datetime) / 1e6)) / 60.0
         AS time_taken_minutes,
       (floor(epoch_us(t.dropoff_datetime) / 1e6) - floor(epoch_us(t.pickup_datetime) / 1e6)) / 3600.0
         AS time_taken_hours
FROM trips t
JOIN z pu ON t.PULocationID = pu.id
JOIN z dz ON t.DOLocationID = dz.id
"""

TRIP_ELT_SQL = ENRICHED_TRIPS_SQL

_TOTALS = """
       sum(base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + tips) AS total_fare,
       sum(trip_miles) AS total_trip_miles, sum(trip_time) AS total_trip_time,
       sum(time_taken_seconds) AS total_time_taken_seconds,
       sum(time_taken_minutes) AS total_time_taken_minutes,
       sum(time_taken_hours) AS total_time_taken_hours
"""

TRIP_ROUTE_TOTALS_SQL = f"""
WITH e AS ({ENRICHED_TRIPS_SQL})
SELECT ingestion_timestamp, PU_Borough, PU_Zone, DO_Borough, DO_Zone, {_TOTALS}
FROM e GROUP BY ALL
"""

TRIP_COMPANY_TOTALS_SQL = f"""
WITH e AS ({ENRICHED_TRIPS_SQL})
SELECT ingestion_timestamp, hvfhs_license_num, {_TOTALS}
FROM e GROUP BY ALL
"""

COMPANY_TOTALS_REPORT_SQL = TRIP_COMPANY_TOTALS_SQL + " ORDER BY hvfhs_license_num"

LICENCE_DECODER_AUDIT_SQL = """
WITH names AS (SELECT hvfhs_license_num, CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
                 WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS name FROM trips)
SELECT hvfhs_license_num, coalesce(name, 'Unknown') AS row_name, coalesce(name, 'Unknown') AS batch_name,
       coalesce(name, hvfhs_license_num) AS expression_name, count(*) AS trips,
       coalesce(name, 'Unknown') IS NOT DISTINCT FROM coalesce(name, hvfhs_license_num) AS agree
FROM names GROUP BY ALL
"""

ZONE_DEMAND_PROFILE_SQL = """
SELECT z.Borough AS pickup_borough, z.Zone AS pickup_zone, isodow(pickup_datetime)::INT AS weekday,
       hour(pickup_datetime)::INT AS hour, count(*) AS trips,
       avg(floor(epoch(pickup_datetime)) - floor(epoch(request_datetime))) AS avg_wait_seconds,
       avg(base_passenger_fare) AS avg_fare
FROM trips t JOIN zones z ON t.PULocationID = TRY_CAST(trim(z.LocationID) AS BIGINT)
GROUP BY 1, 2, 3, 4
"""

UNMATCHED_TRIP_ZONES_SQL = """
WITH known AS (SELECT DISTINCT TRY_CAST(trim(LocationID) AS BIGINT) AS id FROM zones
               WHERE TRY_CAST(trim(LocationID) AS BIGINT) IS NOT NULL),
s AS (SELECT 'pickup' AS side, PULocationID AS location_id FROM trips
      UNION ALL SELECT 'dropoff', DOLocationID FROM trips)
SELECT side, location_id, count(*) AS trips FROM s
WHERE location_id IS NULL OR location_id NOT IN (SELECT id FROM known)
GROUP BY 1, 2
"""

TRIPS_CATALOG_COUNT_SQL = TRIP_ROW_COUNT_SQL

COMPANY_FARE_TOTALS_SQL = """
WITH z AS (SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS id FROM zones)
SELECT CASE t.hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
            WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' ELSE t.hvfhs_license_num END AS hvfhs_license_num,
       sum(base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + tips) AS total_fare,
       sum(trip_miles) AS total_trip_miles, sum(trip_time) AS total_trip_time
FROM trips t JOIN z pu ON t.PULocationID = pu.id JOIN z dz ON t.DOLocationID = dz.id
GROUP BY 1
"""
