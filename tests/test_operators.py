"""Operator-level checks: join strategies agree, plans use the intended strategy, UDF forms agree,
quality rules on small hand-built rows, and guards that refuse unsafe inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import udfs
from tessera.functions.columns import company_name, durations, is_blank, total_fare
from tessera.operators import joins as J
from tessera.operators.relational import sample_rows
from tessera.operators import quality as Q
from tessera.operators.layout import cached, coalesce_to, partition_profile, repartition_to
from tessera.operators.relational import amplify_skew, top_k, union_all
from tessera.sources.files import SchemaMismatch, read_with_schema
from tessera.sources.schemas import BUSINESS_SCHEMA, REVIEW_SCHEMA, USER_SCHEMA
from tessera.sources.sinks import FormatUnavailable, write_lakehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def review_pair(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet").select("review_id", "business_id", "stars")
    businesses = spark.read.parquet(f"{sf001}/businesses.parquet").select("business_id", "name", "city")
    return reviews, businesses


def test_join_strategies_give_the_same_rows(spark, review_pair):
    reviews, businesses = review_pair
    plain = reviews.join(businesses, "business_id")
    for strategy in (J.join_broadcast, J.join_shuffle_hash, J.join_sort_merge):
        assert _rows(strategy(reviews, businesses, "business_id")) == _rows(plain)
    salted = J.join_salted(reviews, businesses, "business_id", salts=16, hot_fraction=0.01, min_rows=1)
    assert _rows(salted.select(*plain.columns)) == _rows(plain)
    left = J.join_salted(reviews, businesses, "business_id", salts=8, hot_fraction=0.01, how="left", min_rows=1)
    assert _rows(left.select(*plain.columns)) == _rows(reviews.join(businesses, "business_id", "left")
                                                       .select(*plain.columns))


def test_join_plans_use_the_requested_strategy(spark, review_pair):
    reviews, businesses = review_pair
    with_adaptive_off = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" in _plan(J.join_broadcast(reviews, businesses, "business_id"))
        assert "ShuffledHashJoin" in _plan(J.join_shuffle_hash(reviews, businesses, "business_id"))
        assert "SortMergeJoin" in _plan(J.join_sort_merge(reviews, businesses, "business_id"))
        assert not J.has_at_most(businesses, 3)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        too_big = J.join_broadcast(reviews, businesses, "business_id", max_rows=3)
        assert "BroadcastHashJoin" not in _plan(too_big)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", with_adaptive_off)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_keys_are_bounded_and_salted_join_spreads_them(spark):
    # Made-up facts: key 'a' holds most rows.
    fact = spark.createDataFrame([("a", i) for i in range(90)] + [("b", 1), ("c", 2), (None, 3)], "k string, v int")
    dim = spark.createDataFrame([("a", "A"), ("b", "B"), ("b", "B2"), (None, "N")], "k string, name string")
    assert [r.k for r in J.hot_keys_of(fact, "k", 0.5, min_rows=1).collect()] == ["a"]
    assert J.hot_keys_of(fact, "k", 0.5, min_rows=100).count() == 0
    salted = J.join_salted(fact, dim, "k", salts=7, hot_fraction=0.5, min_rows=1)
    assert "Expand" not in _plan(salted) and "Generate" in _plan(salted)
    assert _rows(salted.select("k", "v", "name")) == _rows(fact.join(dim, "k").select("k", "v", "name"))


def test_cross_join_pairs_every_row(spark):
    assert J.join_cross(spark.range(3), spark.range(4).withColumnRenamed("id", "j")).count() == 12


def test_large_samples_are_exact_and_the_same_as_small_ones(spark):
    rows = spark.range(0, 5000, 1, 4)
    small = {r.id for r in sample_rows(rows, 1700).collect()}
    large = [r.id for r in sample_rows(rows, 1700, top_sample=10).collect()]
    assert len(large) == 1700 and set(large) == small
    assert sample_rows(rows, 6000, top_sample=10).count() == 5000


def test_pushdown_and_pruning_reach_the_scan(spark, sf001):
    from tessera.plans.trips import trips_first_month
    plan = _plan(trips_first_month(spark, sf001))
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in plan
    assert "ReadSchema: struct<hvfhs_license_num:string,PULocationID:bigint,DOLocationID:bigint," in plan
    assert "base_passenger_fare" not in plan.split("ReadSchema:")[1].split("\n")[0]
    from tessera.plans.reviews import hot_date_review_join
    assert "StringStartsWith(date,2024-07-02)" in _plan(hot_date_review_join(spark, sf001))


def test_trip_elt_keeps_the_zone_lookup_broadcast(spark, sf001):
    from tessera.plans.trips import _enriched
    plan = _plan(_enriched(spark, sf001, "2024-01-01"))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_licence_decoders_agree(spark, odd):
    trips = spark.read.parquet(f"{odd}/trips.parquet").select("hvfhs_license_num")
    out = trips.select(
        company_name("hvfhs_license_num").alias("native"),
        udfs.licence_udf()("hvfhs_license_num").alias("row_udf"),
        udfs.licence_pandas_udf()("hvfhs_license_num").alias("vector_udf"),
        "hvfhs_license_num")
    assert out.filter((F.col("native") != F.col("row_udf")) | (F.col("native") != F.col("vector_udf"))).count() == 0
    assert {r.native for r in out.collect()} <= {"Juno", "Uber", "Via", "Lyft", "Unknown"}
    udfs.register_licence_udf(spark, "license_num_test")
    trips.createOrReplaceTempView("lic_codes")
    sql = spark.sql("SELECT license_num_test(hvfhs_license_num) AS c FROM lic_codes")
    assert _rows(sql) == _rows(out.select(F.col("native").alias("c")))
    keep = trips.select(company_name("hvfhs_license_num", default=None).alias("c"), "hvfhs_license_num")
    assert keep.filter(~F.col("c").isin("Juno", "Uber", "Via", "Lyft")
                       & ~F.col("c").eqNullSafe(F.col("hvfhs_license_num"))).count() == 0


def test_scalar_functions(spark):
    # Made-up trip rows: a NULL fare part, a drop-off before the pickup, blank and tab user ids.
    t = dt.datetime(2022, 1, 1, 0, 0, 0, 900000)
    df = spark.createDataFrame(
        [(t, t + dt.timedelta(seconds=90), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "  "),
         (t, t - dt.timedelta(seconds=30), 1.0, None, 1.0, 1.0, 1.0, 1.0, "\t"),
         (t, None, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, None)],
        "p timestamp, d timestamp, base_passenger_fare double, tolls double, bcf double, sales_tax double, "
        "congestion_surcharge double, tips double, u string")
    rows = df.select(*durations("p", "d"), total_fare().alias("fare"), is_blank("u").alias("blank")).collect()
    assert (rows[0].time_taken_seconds, rows[0].fare, rows[0].blank) == (90, 6.0, True)
    assert (rows[1].time_taken_seconds, rows[1].fare, rows[1].blank) == (-30, None, False)
    assert math.isclose(rows[0].time_taken_minutes, 1.5) and math.isclose(rows[0].time_taken_hours, 90 / 3600)
    assert rows[2].time_taken_seconds is None and rows[2].blank is True


def _validate(spark, rows, schema, fn):
    df = spark.createDataFrame(rows, schema)
    return fn(df).summary.first().asDict()


def test_validation_rules_on_hand_built_rows(spark):
    # Made-up rows: two keys repeat, one of them twice; ratings include NULL, NaN and values just outside the scale.
    stars = [("p", 0.5), ("q", 0.4), ("q", None), ("q", float("nan")), ("s", 2.25), ("t", 5.5), ("t", 1.5)]
    got = _validate(spark, [_row(BUSINESS_SCHEMA, business_id=k, stars=v) for k, v in stars],
                    BUSINESS_SCHEMA, Q.validate_business)
    assert got["duplicate_keys"] == 2 and got["invalid_rows"] == 4
    got = _validate(spark, [_row(REVIEW_SCHEMA, review_id=k, stars=v) for k, v in [("a", 0), ("b", 1), ("b", 5), ("c", None), ("d", 7)]],
                    REVIEW_SCHEMA, Q.validate_reviews)
    assert got["duplicate_keys"] == 1 and got["invalid_rows"] == 2
    got = _validate(spark, [_row(USER_SCHEMA, user_id=k, average_stars=v) for k, v in [("m", -0.5), ("n", 0.0), ("m", float("nan")), ("o", 5.0), ("o", None)]],
                    USER_SCHEMA, Q.validate_users)
    assert got["duplicate_keys"] == 2 and got["invalid_rows"] == 2


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def test_step_and_range_rules_treat_null_and_nan(spark):
    # Made-up ratings: NULL, NaN, off-step, below and at the bounds.
    df = spark.createDataFrame([(None,), (float("nan"),), (2.7,), (0.0,), (5.0,), (0.5,)], "stars float")
    bad = sorted(str(r.stars) for r in Q.off_step(df, "stars", 0.5, 5.0, 0.5).collect())
    assert bad == ["0.0", "2.700000047683716", "nan"]
    assert Q.out_of_range(df, "stars", 0.0, 5.0).count() == 1


def test_schema_enforcement_names_the_column(spark, sf001, tmp_path):
    path = str(tmp_path / "b")
    spark.read.parquet(f"{sf001}/businesses.parquet").withColumn("stars", F.col("stars").cast("double")) \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch, match="stars"):
        read_with_schema(spark, path, BUSINESS_SCHEMA)
    spark.read.parquet(f"{sf001}/businesses.parquet").drop("is_open").write.parquet(path + "2")
    with pytest.raises(SchemaMismatch, match="is_open"):
        read_with_schema(spark, path + "2", BUSINESS_SCHEMA)


def test_lakehouse_write_refuses_without_the_format(spark, tmp_path):
    with pytest.raises(FormatUnavailable):
        write_lakehouse(spark.range(3), str(tmp_path / "t"), "delta")
    with pytest.raises(ValueError):
        write_lakehouse(spark.range(3), str(tmp_path / "t"), "parquet")


def test_layout_helpers(spark):
    df = spark.range(0, 1000, 1, 4)
    assert repartition_to(df, 10).rdd.getNumPartitions() == 10
    assert coalesce_to(df, 2).rdd.getNumPartitions() == 2
    assert coalesce_to(df, 40).rdd.getNumPartitions() == 4
    prof = partition_profile(df).collect()
    assert sum(r.rows for r in prof) == 1000 and len(prof) == 4
    with cached(df) as kept:
        assert kept.is_cached and kept.count() == 1000
    assert not df.is_cached


def test_relational_helpers(spark):
    # Made-up rows with a repeated row.
    df = spark.createDataFrame([(1, "2020-01-01"), (2, "2020-01-02"), (2, "2020-01-02")], "v int, date string")
    amp = amplify_skew(df, "date", "2024-07-02", copies=5)
    assert amp.count() == 18 and amp.filter("date = '2024-07-02'").count() == 15
    assert union_all([df, df, df]).count() == 9
    top = top_k(df, [F.col("v").desc(), F.col("date")], 2).collect()
    assert [(r.rank, r.v) for r in top] == [(1, 2), (2, 2)]


def test_column_statistics_on_a_catalog_table(spark, sf001):
    from tessera.operators.layout import column_statistics
    from tessera.sources.catalog import register_table
    name = register_table(spark, "stats_db", "stores", f"{sf001}/stores.parquet")
    stats = {(r.column, r.statistic): r.value for r in column_statistics(spark, name, ["id"]).collect()}
    assert stats[("id", "distinct_count")] == "99" and stats[("id", "max")] == "98"


def test_generators_and_inline_tables(spark):
    from tessera.functions.columns import surrogate_ids
    from tessera.sources.files import inline_table
    from tessera.sources.generate import gen_readings, gen_star
    star = gen_star(spark, 1000, parts=4)
    assert star["transactions"].count() == 1000 and star["stores"].count() == 99
    assert star["countries"].count() == 12
    missing = star["transactions"].join(star["stores"], star["transactions"].store_id == star["stores"].id, "left_anti")
    assert missing.count() == 10
    readings = gen_readings(spark, 120, sensors=3)
    assert readings.select("id").distinct().count() == 3 and readings.count() == 120
    empty = inline_table(spark, [], "id bigint, name string")
    assert empty.count() == 0 and empty.columns == ["id", "name"]
    ids = surrogate_ids(inline_table(spark, [(1, "a"), (1, "a")], "id bigint, name string"), ["id", "name"])
    rows = ids.collect()
    assert rows[0].hash_id == rows[1].hash_id and rows[0].uuid != rows[1].uuid


def test_cluster_conf_scales_the_shuffle_width():
    from tessera.session import cluster_conf
    small = cluster_conf(10 * 2**20, 8)
    big = cluster_conf(100 * 2**40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 * 2**20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_register_table_never_replaces_a_managed_table(spark, sf001):
    from tessera.sources.catalog import register_table
    import uuid
    managed = f"managed_{uuid.uuid4().hex[:8]}"
    spark.sql("CREATE DATABASE IF NOT EXISTS guard_db")
    spark.range(3).write.saveAsTable(f"guard_db.{managed}")
    with pytest.raises(ValueError, match="MANAGED"):
        register_table(spark, "guard_db", managed, f"{sf001}/stores.parquet")
    assert spark.table(f"guard_db.{managed}").count() == 3
    name = register_table(spark, "guard_db", "ext", f"{sf001}/stores.parquet")
    assert register_table(spark, "guard_db", "ext", f"{sf001}/countries.parquet") == name
    assert spark.table(name).count() == 12


def test_average_over_join_counts_every_match(spark):
    from tessera.operators.aggregates import average_over_join
    # Made-up rows: a shop listed twice, one without ratings, a rating that is NULL and one without a shop.
    shops = spark.createDataFrame([("x",), ("x",), ("y",), ("z",)], "shop string")
    ratings = spark.createDataFrame([("x", 2), ("x", 5), ("x", None), ("y", 1), ("w", 4), (None, 3)], "shop string, given int")
    out = average_over_join(ratings, shops, "shop", "shop", "given", "mean")
    assert sorted((r.shop, r["mean"]) for r in out.collect()) == [("x", 3.5), ("y", 1.0)]


def test_aggregates_reduce_before_the_shuffle_and_scan_once(spark, sf001):
    from tessera.plans import quality as QP
    from tessera.plans import reviews as RP
    from tessera.plans import trips as TP
    rating = _plan(RP.rating_table(spark.read.parquet(f"{sf001}/businesses.parquet"),
                                   spark.read.parquet(f"{sf001}/reviews.parquet")))
    assert rating.index("partial_avg") > rating.index("Exchange hashpartitioning(business_id")
    for df in (TP.trip_describe(spark, sf001), TP.trip_missing_counts(spark, sf001),
               QP.validate_reviews_table(spark, sf001)):
        assert _plan(df).count("FileScan parquet") == 1
    means = _plan(RP.business_review_average(spark, sf001))
    assert "partial_avg" in means and "LeftSemi" in means
    from tessera.operators.aggregates import route_totals
    routes = _plan(route_totals(TP._enriched(spark, sf001, "2024-01-01")))
    assert routes.index("partial_sum") > routes.index("Exchange hashpartitioning(")


def test_written_validation_agrees_with_the_single_pass_summary(spark, odd):
    from tessera.session import scratch_path
    for table, fn in (("businesses", Q.validate_business), ("reviews", Q.validate_reviews),
                      ("reviewers", Q.validate_users)):
        v = fn(spark.read.parquet(f"{odd}/{table}.parquet"))
        out = scratch_path(spark, f"validation-{table}")
        assert Q.write_validation(v, out).first() == v.summary.first()
        assert spark.read.parquet(f"{out}/duplicates").columns[1] == "count"


def test_small_helpers(spark):
    from tessera.functions.columns import (deterministic_bucket, epoch_to_text, round_half_up, salt_key,
                                           stamp_text, text_length)
    from tessera.operators.aggregates import aggregate, count_per_key, hot_keys, row_count, value_counts
    from tessera.operators.joins import join_on, join_using
    from tessera.operators.relational import (filter_active, filter_rows, flatten_struct, point_lookup, preview,
                                              project, sort_rows, stamp_ingestion)
    # Made-up keyed rows, one with a NULL key.
    df = spark.createDataFrame([("a", 1, 2.345, 1700000000), ("a", 2, 0.5, 0), (None, 3, 1.0, 60)],
                               "k string, v int, x double, t bigint")
    row = df.select(salt_key("k", F.lit(3)).alias("s"), deterministic_bucket(["k", "v"], 4).alias("b"),
                    epoch_to_text("t").alias("e"), round_half_up("x", 2).alias("r"),
                    text_length("k").alias("n")).collect()
    assert row[0].s == "a_3" and row[2].s is None and all(0 <= r.b < 4 for r in row)
    assert row[1].e.endswith("00:00:00") and row[0].r == 2.35 and row[2].n is None
    assert df.select(stamp_text("2024-01-02 03:04:05").alias("l")).first().l == "2024-01-02 03:04:05.000"
    assert {r.k: r.total for r in count_per_key(df, "k").collect()} == {"a": 2, None: 0}
    assert [r["count"] for r in value_counts(df, "k").collect()] == [2, 1]
    assert hot_keys(df, "k", only="a").first()["count"] == 2
    assert row_count(df).first()["count"] == 3
    assert {r.k: r.m for r in aggregate(df, "k", "v", "max", "m").collect()} == {"a": 2, None: 3}
    with pytest.raises(ValueError):
        aggregate(df, "k", "v", "median", "m")
    assert project(df, ["k", "v"], {"v": "value"}).columns == ["k", "value"]
    assert filter_rows(df, "v >= 2").count() == 2 and filter_rows(df, F.col("v") < 2).count() == 1
    assert point_lookup(df, "v", "3").count() == 1 and preview(df, 2).count() == 2
    assert [r.v for r in sort_rows(df, [F.col("v").desc()]).collect()] == [3, 2, 1]
    assert stamp_ingestion(df, "2024-05-01").schema["ingestion_timestamp"].dataType.simpleString() == "date"
    stars = spark.createDataFrame([(0.5,), (1.0,), (None,)], "stars double")
    assert filter_active(stars).count() == 1
    dim = spark.createDataFrame([("a", "A")], "key string, name string")
    assert join_on(df, dim, "k", "key", "left").columns[-2:] == ["key", "name"]
    assert join_using(df, dim.withColumnRenamed("key", "k"), "k").count() == 2
    nested = spark.createDataFrame([(1, (2, (3.0, 4.0))), (5, None)],
                                   "id int, s struct<a:int, c:struct<lat:double, lng:double>>")
    flat = flatten_struct(nested, "s")
    assert flat.columns == ["id", "a", "lat", "lng"] and flat.collect()[1].lat is None


def test_replacing_a_partition_leaves_others_alone(spark):
    import datetime as dt
    import os

    from tessera.session import scratch_path
    from tessera.sources.sinks import replace_partition

    # Made-up totals of two days; the second day is loaded again with fewer rows, then with none.
    path = scratch_path(spark, "replaced").replace("file:", "")
    day = [dt.date(2024, 1, d) for d in (1, 2)]
    for d in day:
        replace_partition(spark.createDataFrame([(d, k, 1.0) for k in "abc"], "day date, k string, v double"), path, "day", d)
    files = sorted(os.listdir(f"{path}/day=2024-01-01"))
    replace_partition(spark.createDataFrame([(day[1], "z", 2.0), (day[0], "not today", 9.0)], "day date, k string, v double"), path, "day", day[1])
    assert {tuple(r) for r in spark.read.parquet(path).select("day", "k").collect()} == {(day[0], k) for k in "abc"} | {(day[1], "z")}
    replace_partition(spark.createDataFrame([], "day date, k string, v double"), path, "day", day[1])
    assert {r.k for r in spark.read.parquet(path).collect()} == set("abc")
    assert sorted(os.listdir(f"{path}/day=2024-01-01")) == files
