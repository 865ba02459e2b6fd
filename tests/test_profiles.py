"""Estimates and profiles checked against brute-force answers computed from the same rows."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators.profiling import diff_tables, suggest_constraints
from tessera.plans import quality as Q
from tessera.plans import reviews as R
from tessera.plans import trips as T
from tests.oracle import duck_rows


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pandas()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_business_metrics(spark, request, which):
    root = request.getfixturevalue(which)
    b = _table(root, "businesses")
    got = {(r.entity, r.instance, r.name): r.value for r in Q.business_metrics(spark, root).collect()}
    assert got[("Dataset", "*", "Size")] == len(b)
    assert math.isclose(got[("Column", "business_id", "Completeness")], b.business_id.notna().mean())
    assert math.isclose(got[("Column", "stars", "Mean")], b.stars.dropna().astype(float).mean(), rel_tol=1e-6)
    exact = b.business_id.dropna().nunique()
    assert abs(got[("Column", "business_id", "ApproxCountDistinct")] - exact) <= 0.1 * exact


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_business_column_profile(spark, request, which):
    root = request.getfixturevalue(which)
    b = _table(root, "businesses")
    prof = {r.column: r for r in Q.business_column_profile(spark, root).collect()}
    assert set(prof) == set(b.columns)
    for col in b.columns:
        values = b[col].dropna()
        p = prof[col]
        assert math.isclose(p.completeness, len(values) / len(b))
        assert p.is_unique == (not values.duplicated().any())
        exact = values.nunique()
        assert abs(p.approx_distinct - exact) <= max(1, 0.1 * exact)
    assert prof["stars"].data_type == "Fractional" and prof["review_count"].data_type == "Integral"
    assert prof["name"].data_type == "String" and prof["name"].mean is None
    assert math.isclose(prof["review_count"].maximum, float(b.review_count.max()))


def test_profile_kinds_of_text_columns(spark):
    from tessera.operators.profiling import profile_columns
    # Made-up text columns, one per inferred kind.
    df = spark.createDataFrame([("1", "1.5", "TRUE", None, "x"), ("-2", "3", "false", None, "1")],
                               "i string, f string, b string, n string, s string")
    kinds = {r.column: r.data_type for r in profile_columns(df).collect()}
    assert kinds == {"i": "Integral", "f": "Fractional", "b": "Boolean", "n": "Unknown", "s": "String"}


def test_constraint_suggestions_follow_the_profile(spark, sf001):
    rows = suggest_constraints(spark.read.parquet(f"{sf001}/businesses.parquet")).collect()
    by = {}
    for r in rows:
        by.setdefault(r.column, set()).add(r.constraint)
    assert "complete" in by["business_id"]
    assert all(r.description and r.code for r in rows)


def test_profile_report_sections(spark, odd):
    rep = Q.profile_report(spark, odd)
    users = _table(odd, "reviewers")
    sections = {r.section for r in rep.select("section").distinct().collect()}
    assert sections == {"overview", "quantile", "histogram", "top_values", "correlation"}
    rows = {(r.metric): r.value for r in rep.filter("section = 'overview'").collect()}
    assert rows["rows"] == len(users)
    assert rows["duplicate_rows"] == users.duplicated().sum()
    hist = rep.filter("section = 'histogram' AND column = 'fans'").agg(F.sum("value")).first()[0]
    assert hist == users.fans.notna().sum()
    top = rep.filter("section = 'top_values' AND column = 'name'").orderBy(F.desc("value")).first()
    assert top.value == users.name.value_counts().iloc[0]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_review_distinct_users_estimate(spark, request, which):
    root = request.getfixturevalue(which)
    exact = _table(root, "reviews").user_id.dropna().nunique()
    got = R.review_distinct_users_approx(spark, root).first().users
    assert abs(got - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fare_quantiles_are_within_rank_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    fares = sorted(_table(root, "trips").base_passenger_fare.dropna().tolist())
    n = len(fares)
    for r in T.trip_fare_quantiles(spark, root).collect():
        assert r.value in fares
        lo = fares.index(r.value) + 1
        hi = n - fares[::-1].index(r.value)
        assert lo - 0.01 * n <= r.quantile * n <= hi + 0.01 * n


def test_table_diff(spark, sf001):
    b = spark.read.parquet(f"{sf001}/businesses.parquet")
    assert diff_tables(b, b).count() == 0
    # Three rows altered for the test.
    changed = b.filter("business_id IS NOT NULL").limit(3).withColumn("name", F.lit("changed"))
    rest = b.exceptAll(b.filter("business_id IS NOT NULL").limit(3))
    actual = rest.unionByName(changed).drop("categories")
    out = diff_tables(actual, b).collect()
    kinds = [r.kind for r in out]
    assert kinds.count("schema") == 1
    assert sum(r["count"] for r in out if r.kind == "only_in_actual") == 3
    assert sum(r["count"] for r in out if r.kind == "only_in_expected") == 3


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_review_size_estimate_total(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.column: r.bytes for r in Q.review_size_estimate(spark, root).collect()}
    assert got["*"] == sum(v for k, v in got.items() if k != "*")
    _, text = duck_rows(root, "SELECT sum(octet_length(encode(text))) FROM reviews")
    assert got["text"] == text[0][0]


def test_top_per_group_equals_a_full_ranking(spark):
    from pyspark.sql.window import Window

    from tessera.operators.profiling import top_per_group
    # Made-up counts: one large group and a few small ones, with ties broken by value.
    rows = [("big", f"v{i:04d}", (i * 37) % 101) for i in range(2000)] + [("small", "a", 3), ("small", "b", 3)]
    df = spark.createDataFrame(rows, "g string, v string, k bigint")
    order = [F.col("k").desc(), F.col("v")]
    got = top_per_group(df, "g", order, 5, buckets=16)
    full = (df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
              .filter("r <= 5").drop("r"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, full.collect()))


def test_operators_on_an_empty_table(spark, sf001):
    from tessera.operators import profiling as P
    from tessera.operators import quality as QO
    from tessera.operators.aggregates import describe
    empty = spark.read.parquet(f"{sf001}/businesses.parquet").limit(0)
    checks = P.verify(empty, "Business Data Check", "Error", [P.is_complete("business_id"),
                                                              P.is_unique("business_id")]).collect()
    assert {r.compliance for r in checks} == {1.0} and {r.check_status for r in checks} == {"Success"}
    metrics = {r.name: r.value for r in P.analyze(empty, ["business_id"], ["business_id"], ["stars"]).collect()}
    assert metrics["Size"] == 0 and metrics["Completeness"] is None and metrics["Mean"] is None
    prof = P.profile_columns(empty).collect()
    assert {r.data_type for r in prof} == {"Unknown"} and all(r.is_unique for r in prof)
    assert QO.validate_business(empty).summary.first().asDict() == \
        {"missing_cells": 0, "duplicate_keys": 0, "invalid_rows": 0}
    assert {r.value for r in describe(empty, ["stars"]).filter("statistic = 'count'").collect()} == {0.0}
    assert {r.bytes for r in P.estimate_size(empty).collect()} == {0}
    assert P.profile_report(empty).filter("section = 'overview' AND metric = 'rows'").first().value in (0, None)


def test_profile_report_covers_all_pairs_and_leaves_out_nan(spark, monkeypatch):
    from tessera.operators import profiling
    # Made-up measures: b is twice a, c falls as a rises, and a NaN stands beside them.
    rows = [(float(i), 2.0 * i, -float(i)) for i in range(1, 11)] + [(float("nan"), 1.0, 1.0)]
    monkeypatch.setattr(profiling, "PAIRS_PER_SCAN", 2)
    found = {(r.section, r.column, r.metric): r.value for r in profiling.profile_report(spark.createDataFrame(rows, "a double, b double, c double")).collect()}
    near = {k[1:]: round(v, 6) for k, v in found.items() if k[0] == "correlation"}
    assert near[("a", "b")] == 1.0 and near[("a", "c")] == -1.0 and len(near) == 3
    assert sorted(v for k, v in found.items() if k[:2] == ("histogram", "a")) == [1.0] * 10
    assert found[("quantile", "a", "p50")] == 5.0


def test_suggested_completeness_holds_on_its_own_data(spark):
    from tessera.operators.profiling import suggest_constraints
    # Made-up column with one value in a thousand missing.
    df = spark.range(1000).selectExpr("nullif(id, 7) as v")
    rule = suggest_constraints(df).filter("constraint = 'completeness'").first()
    assert ">= 0.99" in rule.code and "less than 1%" in rule.description


def test_a_column_of_many_repeated_values_lists_them_all(spark):
    # Made-up table: 50 towns in 40 rows each, and names that seldom repeat.
    df = spark.range(2000).selectExpr("concat('town ', id % 50) as town", "concat('name ', id div 1.1) as name", "concat('id ', id) as code")
    rules = suggest_constraints(df).filter("constraint = 'contained_in'").collect()
    assert {(r.column, r.value) for r in rules} == {("town", f"town {i}") for i in range(50)} and len(rules) == 50


def test_duplicate_rows_are_told_from_rows_with_shifted_nulls(spark):
    # Made-up rows: "a" stands once in each column, which is no repeat; the last two rows are equal.
    df = spark.createDataFrame([("a", None, 0.0), (None, "a", 0.0), ("b", "b", -0.0), ("b", "b", 0.0)], "x string, y string, z double")
    from tessera.operators.profiling import profile_report
    found = {r.metric: r.value for r in profile_report(df).filter("section = 'overview'").collect()}
    assert found == {"rows": 4.0, "duplicate_rows": 1.0}
