"""Data-quality jobs over the business, review and reviewer tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.profiling import (HALF_STARS, analyze, diff_tables, estimate_size, is_complete,
                                         is_contained_in, is_non_negative, is_unique, profile_columns,
                                         profile_report as statistical_profile, suggest_constraints, verify)
from tessera.operators.quality import (duplicate_keys, off_step, out_of_range, range_violation, set_aside, step_violation,
                                       validate_business, validate_reviews, validate_users, write_validation)
from tessera.session import scratch_path
from tessera.sources.files import read_table, read_with_schema, table_path
from tessera.sources.schemas import BUSINESS_SCHEMA


def validate_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells, repeated business ids and ratings off the half-star scale.

    Writes the per-column missing counts, the repeated ids and the invalid rows,
    and returns one summary row computed from them.
    """
    return write_validation(validate_business(read_table(spark, root, "businesses")),
                            scratch_path(spark, "validate-businesses"))


def validate_reviews_table(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells, repeated review ids and ratings outside one to five.

    Writes the per-column missing counts, the repeated ids and the invalid rows,
    and returns one summary row computed from them.
    """
    return write_validation(validate_reviews(read_table(spark, root, "reviews")),
                            scratch_path(spark, "validate-reviews"))


def validate_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells, repeated user ids and average ratings outside zero to five.

    Writes the per-column missing counts, the repeated ids and the invalid rows,
    and returns one summary row computed from them.
    """
    return write_validation(validate_users(read_table(spark, root, "reviewers")),
                            scratch_path(spark, "validate-reviewers"))


def duplicate_review_ids(spark: SparkSession, root: str) -> DataFrame:
    """Review ids found in more than one review row, with how often."""
    return duplicate_keys(read_table(spark, root, "reviews"), "review_id")


def off_grid_business_stars(spark: SparkSession, root: str) -> DataFrame:
    """Business rows rated outside 0.5 to 5, NaN or off the half-star steps."""
    return off_step(read_table(spark, root, "businesses"), "stars", 0.5, 5.0, 0.5)


def out_of_range_reviewer_stars(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer rows whose average rating is below 0, above 5 or NaN."""
    return out_of_range(read_table(spark, root, "reviewers"), "average_stars", 0.0, 5.0).select(
        "user_id", "name", "average_stars")


def business_constraint_checks(spark: SparkSession, root: str) -> DataFrame:
    """The error-level business suite: complete and unique id, half-star stars, non-negative review count."""
    return verify(read_table(spark, root, "businesses"), "Business Data Check", "Error", [
        is_complete("business_id"),
        is_unique("business_id"),
        is_contained_in("stars", HALF_STARS),
        is_non_negative("review_count"),
    ])


def business_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Table size, id completeness, approximate distinct ids and mean stars as metric rows."""
    return analyze(read_table(spark, root, "businesses"), completeness=["business_id"],
                   approx_distinct=["business_id"], mean=["stars"])


def business_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Kind, completeness, distinct count, uniqueness and numeric range of every business column."""
    return profile_columns(read_table(spark, root, "businesses"))


def constraint_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Constraints proposed for each business column from its profile."""
    return suggest_constraints(read_table(spark, root, "businesses"))


def profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles, histograms, top values, correlations and duplicate rows of the reviewer table."""
    return statistical_profile(read_table(spark, root, "reviewers"))


def review_size_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Logical size of the reviews per column and in total."""
    return estimate_size(read_table(spark, root, "reviews"))


def compare_tables(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Schema differences and one-sided rows between two tables."""
    return diff_tables(actual, expected)


def business_schema_read(spark: SparkSession, root: str) -> DataFrame:
    """Businesses read under the declared schema; files that do not match it are refused."""
    return read_with_schema(spark, table_path(root, "businesses"), BUSINESS_SCHEMA, "parquet")


def review_site_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Split businesses, reviewers and reviews into good and bad tables; return how many rows each id has per reason.

    Ids must be unique, ratings on their scale, and reviews must name a business and a reviewer that exist.
    """
    out = scratch_path(spark, "review-site-gate")
    businesses, reviewers, reviews = (read_table(spark, root, name) for name in ("businesses", "reviewers", "reviews"))
    checks = {
        "businesses": (businesses, "business_id", step_violation(F.col("stars"), 0.5, 5.0, 0.5), {}),
        "reviewers": (reviewers, "user_id", range_violation(F.col("average_stars"), 0.0, 5.0), {}),
        "reviews": (reviews, "review_id", range_violation(F.col("stars"), 1, 5),
                    {"unknown_business": businesses.select("business_id"), "unknown_reviewer": reviewers.select("user_id")}),
    }
    reports = []
    for name, (table, key, invalid, parents) in checks.items():
        bad = set_aside(table, f"{out}/{name}", key, {"invalid_stars": invalid}, parents).bad
        reports.append(bad.select(F.lit(name).alias("table_name"), F.col(key).alias("id"), F.explode("reasons").alias("reason")))
    return reduce(DataFrame.unionByName, reports).groupBy("table_name", "id", "reason").agg(F.count(F.lit(1)).alias("rows"))


REVIEW_SITE_QUALITY_GATE_SQL = """
WITH f AS (
  SELECT 'businesses' AS table_name, business_id AS id, 'repeated_id' AS reason FROM businesses
  QUALIFY count(*) OVER (PARTITION BY business_id) > 1
  UNION ALL
  SELECT 'businesses', business_id, 'invalid_stars' FROM businesses
  WHERE stars < 0.5 OR stars > 5 OR (lower(CAST(stars AS VARCHAR)) LIKE '%nan') OR fmod(stars::DOUBLE, 0.5) <> 0
  UNION ALL
  SELECT 'reviewers', user_id, 'repeated_id' FROM reviewers QUALIFY count(*) OVER (PARTITION BY user_id) > 1
  UNION ALL
  SELECT 'reviewers', user_id, 'invalid_stars' FROM reviewers
  WHERE average_stars < 0 OR average_stars > 5 OR (lower(CAST(average_stars AS VARCHAR)) LIKE '%nan')
  UNION ALL
  SELECT 'reviews', review_id, 'repeated_id' FROM reviews QUALIFY count(*) OVER (PARTITION BY review_id) > 1
  UNION ALL
  SELECT 'reviews', review_id, 'invalid_stars' FROM reviews WHERE stars < 1 OR stars > 5
  UNION ALL
  SELECT 'reviews', review_id, 'unknown_business' FROM reviews r
  WHERE NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
  UNION ALL
  SELECT 'reviews', review_id, 'unknown_reviewer' FROM reviews r
  WHERE NOT EXISTS (SELECT 1 FROM reviewers u WHERE u.user_id = r.user_id))
SELECT table_name, id, reason, count(*) AS rows FROM f GROUP BY ALL
"""

VALIDATE_BUSINESSES_SQL = """
WITH m AS (
  SELECT (business_id IS NULL)::INT + (name IS NULL)::INT + (address IS NULL)::INT + (city IS NULL)::INT
       + (state IS NULL)::INT + (postal_code IS NULL)::INT
       + (latitude IS NULL OR (lower(CAST(latitude AS VARCHAR)) LIKE '%nan'))::INT + (longitude IS NULL OR (lower(CAST(longitude AS VARCHAR)) LIKE '%nan'))::INT
       + (stars IS NULL OR (lower(CAST(stars AS VARCHAR)) LIKE '%nan'))::INT + (review_count IS NULL)::INT + (is_open IS NULL)::INT
       + (categories IS NULL)::INT AS missing,
       (stars < 0.5 OR stars > 5 OR (lower(CAST(stars AS VARCHAR)) LIKE '%nan') OR fmod(stars::DOUBLE, 0.5) <> 0) AS bad
  FROM businesses)
SELECT (SELECT sum(missing) FROM m)::BIGINT AS missing_cells,
       (SELECT count(*) FROM (SELECT business_id FROM businesses GROUP BY 1 HAVING count(*) > 1))::BIGINT
         AS duplicate_keys,
       (SELECT count(*) FILTER (WHERE bad) FROM m)::BIGINT AS invalid_rows
"""

VALIDATE_REVIEWS_SQL = """
SELECT (SELECT sum((review_id IS NULL)::INT + (user_id IS NULL)::INT + (business_id IS NULL)::INT
                 + (stars IS NULL)::INT + (date IS NULL)::INT + (text IS NULL)::INT + (useful IS NULL)::INT
                 + (funny IS NULL)::INT + (cool IS NULL)::INT) FROM reviews)::BIGINT AS missing_cells,
       (SELECT count(*) FROM (SELECT review_id FROM reviews GROUP BY 1 HAVING count(*) > 1))::BIGINT
         AS duplicate_keys,
       (SELECT count(*) FILTER (WHERE stars < 1 OR stars > 5) FROM reviews)::BIGINT AS invalid_rows
"""

VALIDATE_REVIEWERS_SQL = """
SELECT (SELECT sum((user_id IS NULL)::INT + (name IS NULL)::INT + (review_count IS NULL)::INT
                 + (yelping_since IS NULL)::INT + (useful IS NULL)::INT + (funny IS NULL)::INT
                 + (cool IS NULL)::INT + (fans IS NULL)::INT + (average_stars IS NULL OR (lower(CAST(average_stars AS VARCHAR)) LIKE '%nan'))::INT
                 + (compliment_hot IS NULL)::INT + (compliment_more IS NULL)::INT
                 + (compliment_profile IS NULL)::INT + (compliment_cute IS NULL)::INT
                 + (compliment_list IS NULL)::INT + (compliment_note IS NULL)::INT
                 + (compliment_plain IS NULL)::INT + (compliment_cool IS NULL)::INT
                 + (compliment_funny IS NULL)::INT + (compliment_writer IS NULL)::INT
                 + (compliment_photos IS NULL)::INT) FROM reviewers)::BIGINT AS missing_cells,
       (SELECT count(*) FROM (SELECT user_id FROM reviewers GROUP BY 1 HAVING count(*) > 1))::BIGINT
         AS duplicate_keys,
       (SELECT count(*) FILTER (WHERE average_stars < 0 OR average_stars > 5 OR (lower(CAST(average_stars AS VARCHAR)) LIKE '%nan'))
          FROM reviewers)::BIGINT AS invalid_rows
"""

DUPLICATE_REVIEW_IDS_SQL = """
SELECT review_id, count(*) AS count FROM reviews GROUP BY 1 HAVING count(*) > 1
"""

OFF_GRID_BUSINESS_STARS_SQL = """
SELECT * FROM businesses
WHERE stars < 0.5 OR stars > 5 OR (lower(CAST(stars AS VARCHAR)) LIKE '%nan') OR fmod(stars::DOUBLE, 0.5) <> 0
"""

OUT_OF_RANGE_REVIEWER_STARS_SQL = """
SELECT user_id, name, average_stars FROM reviewers
WHERE average_stars < 0 OR average_stars > 5 OR (lower(CAST(average_stars AS VARCHAR)) LIKE '%nan')
"""

BUSINESS_CONSTRAINT_CHECKS_SQL = """
WITH n AS (SELECT count(*) AS n FROM businesses),
k AS (SELECT business_id, count(*) AS c FROM businesses GROUP BY 1),
p AS (
  SELECT 'complete(business_id)' AS "constraint", (SELECT count(business_id) FROM businesses) AS passing
  UNION ALL SELECT 'unique(business_id)',
         (SELECT coalesce(sum(c), 0) FROM k WHERE business_id IS NOT NULL AND c = 1)
  UNION ALL SELECT 'contained_in(stars)',
         (SELECT count(*) FROM businesses
          WHERE stars IS NULL OR stars::DOUBLE IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
  UNION ALL SELECT 'non_negative(review_count)',
         (SELECT count(*) FROM businesses WHERE review_count IS NULL OR review_count >= 0)
), c AS (
  SELECT "constraint", CASE WHEN n = 0 THEN 1.0 ELSE passing / n END AS compliance FROM p, n
)
SELECT 'Business Data Check' AS "check", 'Error' AS check_level,
       CASE WHEN min(compliance) OVER () = 1.0 THEN 'Success' ELSE 'Error' END AS check_status,
       "constraint", CASE WHEN compliance = 1.0 THEN 'Success' ELSE 'Failure' END AS constraint_status,
       CASE WHEN compliance = 1.0 THEN '' ELSE 'Value: ' || compliance::VARCHAR
            || ' does not meet the constraint requirement!' END AS constraint_message,
       compliance
FROM c
"""

REVIEW_SIZE_ESTIMATE_SQL = """
WITH s AS (
  SELECT coalesce(sum(octet_length(encode(review_id))), 0) AS review_id,
         coalesce(sum(octet_length(encode(user_id))), 0) AS user_id,
         coalesce(sum(octet_length(encode(business_id))), 0) AS business_id,
         count(stars) * 8 AS stars,
         coalesce(sum(octet_length(encode(date))), 0) AS date,
         coalesce(sum(octet_length(encode(text))), 0) AS text,
         count(useful) * 8 AS useful, count(funny) * 8 AS funny, count(cool) * 8 AS cool
  FROM reviews),
l AS (
  SELECT name AS "column", bytes::BIGINT AS bytes FROM s
  UNPIVOT (bytes FOR name IN (review_id, user_id, business_id, stars, date, text, useful, funny, cool)))
SELECT "column", bytes, bytes / 1048576.0 AS mib FROM l
UNION ALL
SELECT '*', sum(bytes)::BIGINT, sum(bytes) / 1048576.0 FROM l
"""

BUSINESS_SCHEMA_READ_SQL = """
SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, is_open
FROM businesses
"""
