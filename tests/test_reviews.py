"""Review-site jobs against SQL over the same tables."""

from __future__ import annotations

import pytest

from tessera.plans import quality as Q
from tessera.plans import reviews as R
from tests.oracle import assert_same, duck_rows

CASES = [
    (R.rating_etl, R.RATING_ETL_SQL, False),
    (R.review_business_join, R.REVIEW_BUSINESS_JOIN_SQL, False),
    (R.hot_date_review_join, R.HOT_DATE_REVIEW_JOIN_SQL, False),
    (R.review_day_counts, R.REVIEW_DAY_COUNTS_SQL, True),
    (R.review_business_hot_keys, R.REVIEW_BUSINESS_HOT_KEYS_SQL, True),
    (R.review_skew_amplification, R.REVIEW_SKEW_AMPLIFICATION_SQL, False),
    (R.store_country_cross, R.STORE_COUNTRY_CROSS_SQL, False),
    (R.city_review_average, R.CITY_REVIEW_AVERAGE_SQL, False),
    (R.business_review_average, R.BUSINESS_REVIEW_AVERAGE_SQL, False),
    (R.review_category_lengths, R.REVIEW_CATEGORY_LENGTHS_SQL, False),
    (R.blank_user_reviews, R.BLANK_USER_REVIEWS_SQL, False),
    (R.transaction_etl, R.TRANSACTION_ETL_SQL, False),
    (R.enriched_reviews, R.ENRICHED_REVIEWS_SQL, False),
    (R.stored_review_join, R.STORED_REVIEW_JOIN_SQL, False),
    (R.review_rating_report, R.REVIEW_RATING_REPORT_SQL, False),
    (Q.validate_businesses, Q.VALIDATE_BUSINESSES_SQL, False),
    (Q.review_site_quality_gate, Q.REVIEW_SITE_QUALITY_GATE_SQL, False),
    (Q.validate_reviews_table, Q.VALIDATE_REVIEWS_SQL, False),
    (Q.validate_reviewers, Q.VALIDATE_REVIEWERS_SQL, False),
    (Q.duplicate_review_ids, Q.DUPLICATE_REVIEW_IDS_SQL, False),
    (Q.off_grid_business_stars, Q.OFF_GRID_BUSINESS_STARS_SQL, False),
    (Q.out_of_range_reviewer_stars, Q.OUT_OF_RANGE_REVIEWER_STARS_SQL, False),
    (Q.business_constraint_checks, Q.BUSINESS_CONSTRAINT_CHECKS_SQL, False),
    (Q.review_size_estimate, Q.REVIEW_SIZE_ESTIMATE_SQL, False),
    (Q.business_schema_read, Q.BUSINESS_SCHEMA_READ_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_review_queries_match_sql(spark, request, which, query, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), root, sql, ordered=ordered)


def test_stored_tables_join_without_a_shuffle(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = R.stored_review_join(spark, sf001)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        R.enriched_reviews(spark, sf001)
        enriched = R.join_stored(spark, "review_site.enriched_reviews", "review_site.businesses_by_business")
        plan += enriched._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_active_reviewers_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.day: r for r in R.active_reviewers(spark, root).collect()}
    want = duck_rows(root, R.ACTIVE_REVIEWERS_SQL)[1]
    assert got.keys() == {r[0] for r in want}
    for day, *exact in want:
        assert all(abs(a - b) <= max(1, 0.05 * a) for a, b in zip(exact, got[day][1:])), day


def test_partition_layouts_hold_every_review(spark, sf001):
    rows = R.review_partition_layouts(spark, sf001).collect()
    total = spark.read.parquet(f"{sf001}/reviews.parquet").count()
    for layout, most in (("read", 10**6), ("spread", 24), ("merged", 12)):
        own = [r for r in rows if r.layout == layout]
        assert sum(r.rows for r in own) == total and all(0 <= r.partition < most for r in own)
    spread = [r.rows for r in rows if r.layout == "spread"]
    assert all(abs(n - total / 24) <= max(50, total / 240) for n in spread)


def test_rating_etl_from_json_inputs_with_copies(spark, sf001):
    from tessera.session import scratch_path
    src = scratch_path(spark, "rating-json")
    spark.read.parquet(f"{sf001}/businesses.parquet").write.json(f"{src}/b")
    spark.read.parquet(f"{sf001}/reviews.parquet").write.json(f"{src}/r")
    config = R.RatingConfig(f"{src}/b", f"{src}/r", f"{src}/out", "json", "json", copy_inputs_to=f"{src}/copies")
    out = spark.read.parquet(R.run_rating_etl(spark, config))
    expected = R.rating_etl(spark, sf001)
    cols = ["id", "business_id", "avg_rating"]
    assert sorted(map(repr, out.select(*cols).collect())) == sorted(map(repr, expected.select(*cols).collect()))
    assert spark.read.parquet(f"{src}/copies/reviews").count() == spark.read.parquet(f"{sf001}/reviews.parquet").count()
    with pytest.raises(ValueError):
        R.read_data(spark, f"{src}/b", "xml")


def test_generated_transaction_etl(spark):
    from tessera.session import scratch_path
    out = spark.read.parquet(R.run_transaction_etl(spark, 5000, scratch_path(spark, "tx-gen"), parts=4))
    assert out.count() == 5000 and out.select("id").distinct().count() == 5000
    assert out.filter("store_name IS NULL").count() == 50
    assert out.filter("country_name IS NULL").count() == 0


def test_rating_config_from_json(tmp_path):
    import json
    path = tmp_path / "rating.json"
    path.write_text(json.dumps({"business_path": "b", "review_path": "r", "output_path": "o",
                                "business_format": "json"}))
    conf = R.RatingConfig.from_json(str(path))
    assert (conf.business_format, conf.review_format, conf.output_path) == ("json", "parquet", "o")
    with pytest.raises(ValueError):
        R.RatingConfig.from_mapping({"business_path": "b", "review_path": "r", "output_path": "o", "oops": 1})


def test_join_key_statistics_count_every_row(spark, sf001):
    found = {(r.table_name, r.column_name): r for r in R.join_key_statistics(spark, sf001).collect()}
    assert len(found) == 4
    for (table, column), row in found.items():
        exact = spark.read.parquet(f"{sf001}/{table}.parquet").selectExpr(
            "count(*)", f"count_if({column} is null)", f"min({column})", f"max({column})", f"count(distinct {column})").first()
        assert (row.row_count, row.null_count, row.min_value, row.max_value) == tuple(exact)[:4]
        assert abs(row.distinct_count - exact[4]) <= 0.05 * exact[4]
