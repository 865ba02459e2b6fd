"""Trip reports and the trip ELT against SQL over the same tables."""

from __future__ import annotations

import pytest

from tessera.plans import trips as T
from tests.oracle import assert_same

CASES = [
    (T.trip_row_count, T.TRIP_ROW_COUNT_SQL, False),
    (T.trips_first_month, T.TRIPS_FIRST_MONTH_SQL, False),
    (T.licence_value_counts, T.LICENCE_VALUE_COUNTS_SQL, True),
    (T.pickup_zone_hot_keys, T.PICKUP_ZONE_HOT_KEYS_SQL, True),
    (T.trip_describe, T.TRIP_DESCRIBE_SQL, False),
    (T.trip_top_fares, T.TRIP_TOP_FARES_SQL, True),
    (T.trip_missing_counts, T.TRIP_MISSING_COUNTS_SQL, False),
    (T.unmatched_trip_zones, T.UNMATCHED_TRIP_ZONES_SQL, False),
    (T.trip_route_totals, T.TRIP_ROUTE_TOTALS_SQL, False),
    (T.trip_company_totals, T.TRIP_COMPANY_TOTALS_SQL, False),
    (T.company_totals_report, T.COMPANY_TOTALS_REPORT_SQL, True),
    (T.trips_catalog_count, T.TRIPS_CATALOG_COUNT_SQL, False),
    (T.company_fare_totals, T.COMPANY_FARE_TOTALS_SQL, False),
    (T.licence_decoder_audit, T.LICENCE_DECODER_AUDIT_SQL, False),
    (T.zone_demand_profile, T.ZONE_DEMAND_PROFILE_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trip_queries_match_sql(spark, request, which, query, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), root, sql, ordered=ordered)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trip_elt_writes_detail_and_totals(spark, request, which):
    import os

    from pyspark.sql import functions as F

    from tessera.session import scratch_path
    root = request.getfixturevalue(which)
    zones_csv = scratch_path(spark, "zones-csv")
    spark.read.parquet(f"{root}/zones.parquet").coalesce(1).write.option("header", True).csv(zones_csv)
    out = scratch_path(spark, "trip-elt-test")
    load = "2024-02-29"
    paths = T.run_trip_elt(spark, f"{root}/trips.parquet", zones_csv, out, load_date=load)
    sql = T.ENRICHED_TRIPS_SQL.replace("current_date", f"DATE '{load}'")
    assert_same(T.read_enriched(spark, paths["trips"]), root, sql)
    routes = spark.read.parquet(paths["routes"]).select(*T.route_totals(T.read_enriched(spark, paths["trips"])).columns)
    assert_same(routes, root, T.TRIP_ROUTE_TOTALS_SQL.replace("current_date", f"DATE '{load}'"))
    companies = spark.read.parquet(paths["companies"])
    assert_same(companies.select(*T.company_totals(T.read_enriched(spark, paths["trips"])).columns), root,
                T.TRIP_COMPANY_TOTALS_SQL.replace("current_date", f"DATE '{load}'"))
    local = paths["trips"].replace("file:", "")
    folders = [d for d in os.listdir(local) if not d.startswith(("_", "."))]
    assert folders == [f"ingestion_timestamp={load}"]
    assert {d.split("=")[1] for d in os.listdir(paths["companies"].replace("file:", "")) if "=" in d} <= \
        {"Juno", "Uber", "Via", "Lyft", "Unknown"}
    # Each detail file is sorted newest request first.
    detail = spark.read.parquet(paths["trips"]).withColumn("f", F.input_file_name())
    for f in [r.f for r in detail.select("f").distinct().collect()]:
        times = [r.request_datetime for r in spark.read.parquet(f.replace("file:", "")).collect()]
        present = [t for t in times if t is not None]
        assert present == sorted(present, reverse=True)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trip_partition_profile_covers_every_row(spark, request, which):
    from pyspark.sql import functions as F
    root = request.getfixturevalue(which)
    prof = T.trip_partition_profile(spark, root)
    total = spark.read.parquet(f"{root}/trips.parquet").count()
    assert prof.agg(F.sum("rows")).first()[0] == total
    assert prof.select("partition").distinct().count() == prof.count()


def test_company_report_is_one_sorted_json_file(spark, sf001):
    import os

    from tessera.operators.aggregates import company_totals
    from tessera.session import scratch_path
    from tessera.sources.sinks import write_report
    totals = company_totals(T._enriched(spark, sf001, "2024-02-29"))
    path = write_report(totals, scratch_path(spark, "report-test"), ["hvfhs_license_num", "ingestion_timestamp"])
    files = [f for f in os.listdir(path.replace("file:", "")) if f.endswith(".json")]
    assert len(files) == 1
    import json
    with open(os.path.join(path.replace("file:", ""), files[0])) as fh:
        names = [json.loads(line)["hvfhs_license_num"] for line in fh]
    assert names == sorted(names) and len(names) == totals.count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_grouping_sets_equal_the_separate_totals(spark, request, which):
    from tessera.operators.aggregates import (company_totals, route_and_company_sets, route_totals,
                                              split_route_and_company)
    root = request.getfixturevalue(which)
    enriched = T._enriched(spark, root, "2024-02-29")
    routes, companies = split_route_and_company(route_and_company_sets(enriched))
    from tests.oracle import norm
    for got, want in ((routes, route_totals(enriched)), (companies, company_totals(enriched))):
        assert got.columns == want.columns
        assert sorted(repr(norm(tuple(r))) for r in got.collect()) == \
            sorted(repr(norm(tuple(r))) for r in want.collect())


def test_each_run_appends_only_its_own_totals(spark, tiny):
    from pyspark.sql import functions as F

    from tessera.plans.trips import run_trip_elt
    from tessera.session import scratch_path
    out = scratch_path(spark, "two-loads")
    for day in ("2024-07-01", "2024-07-02"):
        paths = run_trip_elt(spark, f"{tiny}/trips.parquet", f"{tiny}/zones.parquet", out, day, zones_format="parquet")
    for name in ("routes", "companies"):
        counts = spark.read.parquet(paths[name]).groupBy("ingestion_timestamp").agg(F.count("*").alias("n")).collect()
        assert len(counts) == 2 and len({r.n for r in counts}) == 1
