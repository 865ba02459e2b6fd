"""Landing-area jobs: SQL twins with a fixed load time, samples, readings lookups and file inventories."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import landing as L
from tessera.session import scratch_path
from tests.oracle import assert_same, duck_rows

LOAD = "2024-05-06 07:08:09.123"


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_cab_ride_landing(spark, request, which, fmt):
    root = request.getfixturevalue(which)
    out = scratch_path(spark, "landing-test")
    got = L.cab_ride_landing(spark, root, load_time=LOAD, fmt=fmt, out=out)
    assert_same(got, root, L.CAB_RIDE_LANDING_SQL_TEMPLATE.format(load_time=LOAD))
    assert spark.read.format(fmt).load(f"{out}/mongodb/rides/{fmt}").count() == got.count()


def test_cab_ride_landing_appends(spark, sf001):
    out = scratch_path(spark, "landing-append")
    first = L.cab_ride_landing(spark, sf001, load_time=LOAD, out=out).count()
    second = L.cab_ride_landing(spark, sf001, load_time=LOAD, out=out).count()
    assert second == 2 * first


def test_normalized_names(spark):
    # Made-up column names in the shapes landing files carry.
    df = spark.createDataFrame([(1, 2.0)], "`Price (USD)` bigint, ` Surge Multiplier ` double")
    from tessera.functions.columns import normalize_columns
    assert normalize_columns(df).columns == ["price_usd", "surge_multiplier"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_app_user_landing_and_flatten(spark, request, which):
    root = request.getfixturevalue(which)
    got = L.app_user_landing(spark, root, load_time=LOAD)
    assert_same(got, root, L.APP_USER_LANDING_SQL_TEMPLATE.format(load_time=LOAD))
    assert_same(L.app_user_flatten(spark, root), root, L.APP_USER_FLATTEN_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_readings_queries(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(L.readings_range_average(spark, root), root, L.READINGS_RANGE_AVERAGE_SQL)
    assert_same(L.sensor_point_lookup(spark, root), root, L.SENSOR_POINT_LOOKUP_SQL)


def test_sensor_lookup_prunes_partitions(spark, sf001):
    path = L.write_readings_by_sensor(spark.read.parquet(f"{sf001}/readings.parquet"),
                                      scratch_path(spark, "readings-prune"))
    plan = L.sensor_lookup(spark, path, L.HOT_SENSOR)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(id" in plan and "519220707" in plan


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cab_ride_sample_is_a_sub_multiset_and_repeatable(spark, request, which):
    root = request.getfixturevalue(which)
    a = L.cab_ride_sample(spark, root, n=100, seed=7)
    b = L.cab_ride_sample(spark, root, n=100, seed=7)
    rides = spark.read.parquet(f"{root}/cab_rides.parquet")
    n = min(100, rides.count())
    assert a.count() == n
    assert a.exceptAll(rides).count() == 0
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    assert L.cab_ride_sample(spark, root, n=10**9, seed=7).count() == rides.count()


def test_ride_counts_per_rider_over_many_files(spark, sf001):
    path = scratch_path(spark, "small-files")
    spark.read.parquet(f"{sf001}/cab_rides.parquet").repartition(12).write.json(path)
    files = spark.read.json(path).inputFiles()
    assert len(files) > 1
    got = L.ride_counts_per_rider(spark, files)
    assert_same(got, sf001, L.RIDER_RIDE_COUNTS_SQL)


def test_file_inventory_counts_every_row(spark, sf001):
    path = L.write_readings_by_sensor(spark.read.parquet(f"{sf001}/readings.parquet"),
                                      scratch_path(spark, "readings-inventory"))
    inv = L.dataset_inventory(spark, path)
    total = pq.read_metadata(f"{sf001}/readings.parquet").num_rows
    assert inv.agg(F.sum("rows")).first()[0] == total
    assert inv.filter("small_file").count() == inv.count()
    _, distinct_ids = duck_rows(sf001, "SELECT count(DISTINCT id) FROM readings")
    assert inv.count() >= distinct_ids[0][0]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_revenue_by_plan(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(L.ride_revenue_by_plan(spark, root), root, L.RIDE_REVENUE_BY_PLAN_SQL)


def test_compaction_keeps_every_row_in_fewer_files(spark, tmp_path):
    # Rides made up for the test: one column stands in some files only, another in none.
    for i in range(12):
        (tmp_path / f"{i}.json").write_text('{"user_id": %d, "source": "7"%s}\n' % (i, ', "price": 2.5' if i == 3 else ""))
    out = scratch_path(spark, "compaction-test")
    rides = L.compact_rides(spark, str(tmp_path), out)
    assert sorted((r.user_id, r.source, r.price, r.distance) for r in rides.collect()) == [
        (i, "7", 2.5 if i == 3 else None, None) for i in range(12)]
    report = {r.state: r for r in spark.read.json(f"{out}/report").collect()}
    assert (report["before"].files, report["before"].rows, report["after"].rows) == (12, 12, 12)
    assert report["after"].files < 12


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sensor_hours_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(L.sensor_hourly_summary(spark, root), root, L.SENSOR_HOURLY_SUMMARY_SQL)


def test_one_sensors_hours_lie_in_few_row_groups(spark):
    import glob

    from tessera.sources.sinks import write_sorted

    # Made-up hours of 2,000 sensors, in small row groups.
    hours = spark.range(400_000).selectExpr("cast(id % 2000 as int) as id", "timestamp_seconds(id * 3600) as hour", "rand(1) as value").repartition(6)
    path = write_sorted(hours, scratch_path(spark, "sorted-hours"), "id", "hour", row_group_bytes=64 << 10)
    files = [pq.ParquetFile(f) for f in glob.glob(f"{path.replace('file:', '')}/*.parquet")]
    groups = [f.metadata.row_group(i) for f in files for i in range(f.num_row_groups)]
    ranges = [g.column(0).statistics for g in groups]
    assert len(groups) > 20 and sum(r.min <= 777 <= r.max for r in ranges) <= 3
    assert {r.id for r in L.sensor_hours(spark, path, 777).collect()} == {777} and L.sensor_hours(spark, path, 777).count() == 200
