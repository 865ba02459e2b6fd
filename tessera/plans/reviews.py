"""Review-site jobs: the rating ETL, review-to-business joins, hot-date and skew jobs, and the star ETL.

Reviews are the large fact (about fifteen per business); businesses the
dimension. Joins are left to the planner with adaptive execution on: it picks a
broadcast when the business side is measured small and otherwise a sort-merge
join whose skewed partitions (hot businesses) are split at run time. Averages
are pre-aggregated per business before any join where the result allows it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import is_blank, text_length
from tessera.operators.aggregates import average_rating
from tessera.operators.joins import Dim, join_cross, join_salted, join_shuffle_hash, join_sort_merge, join_star
from tessera.operators.layout import cached, coalesce_to, column_statistics, partition_profile, repartition_to
from tessera.operators.relational import amplify_skew, filter_active
from tessera.operators.sketches import daily_distinct, distinct_over_days
from tessera.session import scratch_path
from tessera.sources.catalog import register_table
from tessera.sources.files import read_data, read_table, table_path
from tessera.sources.sinks import write_bucketed, write_lakehouse, write_table

BUSINESS_COLUMNS = ["business_id", "name", "address", "city", "state", "postal_code", "latitude", "longitude",
                    "stars", "review_count", "is_open", "categories"]

HOT_DAY = "2024-07-02"
STAR_KEYS = {"transactions": ["country_id", "store_id"], "stores": ["id"], "countries": ["id"]}


@dataclass(frozen=True)
class RatingConfig:
    """Inputs and output of the rating ETL."""

    business_path: str
    review_path: str
    output_path: str
    business_format: str = "parquet"
    review_format: str = "parquet"
    copy_inputs_to: str | None = None

    @classmethod
    def from_mapping(cls, conf: dict) -> "RatingConfig":
        """Build from a mapping such as a parsed JSON config file; unknown keys are refused."""
        known = set(cls.__dataclass_fields__)
        extra = set(conf) - known
        if extra:
            raise ValueError(f"unknown rating ETL settings: {sorted(extra)}")
        return cls(**conf)

    @classmethod
    def from_json(cls, path: str) -> "RatingConfig":
        """Read the settings from a local JSON file."""
        import json

        with open(path, encoding="utf-8") as fh:
            return cls.from_mapping(json.load(fh))


def rating_table(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Active businesses (stars >= 1) joined to the mean stars of their reviews.

    Reviews are reduced to one row per business first (partial aggregation), so
    the join moves one row per business instead of every review. Business columns
    come first with ``business_id`` renamed ``id``, then the review side's
    ``business_id`` and ``avg_rating``.
    """
    active = filter_active(businesses).select(*BUSINESS_COLUMNS)
    ratings = average_rating(reviews).withColumnRenamed("business_id", "r_business_id")
    joined = active.join(ratings, active["business_id"] == ratings["r_business_id"], "inner")
    return joined.select(F.col("business_id").alias("id"), *BUSINESS_COLUMNS[1:],
                         F.col("r_business_id").alias("business_id"), "avg_rating")


def run_rating_etl(spark: SparkSession, config: RatingConfig) -> str:
    """Read both inputs as configured, build the rating table, overwrite it as Parquet.

    With ``copy_inputs_to`` the two inputs are also kept as Parquet under that folder
    (``businesses`` and ``reviews``), e.g. to land JSON inputs in a columnar format.
    """
    businesses = read_data(spark, config.business_path, config.business_format)
    reviews = read_data(spark, config.review_path, config.review_format)
    if config.copy_inputs_to:
        write_table(businesses, f"{config.copy_inputs_to}/businesses")
        write_table(reviews, f"{config.copy_inputs_to}/reviews")
    write_table(rating_table(businesses, reviews), config.output_path, "parquet", "overwrite")
    return config.output_path


def rating_etl(spark: SparkSession, root: str) -> DataFrame:
    """The rating ETL over ``root``'s tables, written to a fresh folder and read back."""
    config = RatingConfig(table_path(root, "businesses"), table_path(root, "reviews"),
                          scratch_path(spark, "ratings"))
    return spark.read.parquet(run_rating_etl(spark, config))


def rating_lakehouse_write(spark: SparkSession, root: str, fmt: str = "delta") -> DataFrame:
    """The rating table written as a transactional table that replaces its previous version."""
    table = rating_table(read_table(spark, root, "businesses"), read_table(spark, root, "reviews"))
    path = write_lakehouse(table, scratch_path(spark, "ratings-lake"), fmt)
    return spark.read.format(fmt).load(path)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "reviews"), read_table(spark, root, "businesses")


def review_business_join(spark: SparkSession, root: str) -> DataFrame:
    """Every review paired with every business row of the same id (repeats multiply)."""
    reviews, businesses = _inputs(spark, root)
    r = reviews.select("business_id", "review_id", "user_id", F.col("stars").alias("review_stars"), "date")
    b = businesses.select("business_id", "name", "city", F.col("stars").alias("business_stars"))
    return r.join(b, "business_id", "inner")


def hot_date_review_join(spark: SparkSession, root: str, day: str = HOT_DAY, salts: int = 32) -> DataFrame:
    """Reviews of one busy day joined to their businesses, hot businesses spread over ``salts`` tasks.

    The day test is a prefix match on the date text, which reaches the Parquet scan
    as a pushed filter. The salted join equals the plain join.
    """
    reviews, businesses = _inputs(spark, root)
    slice_ = reviews.filter(F.col("date").startswith(day)).select("review_id", "user_id", "date", "business_id")
    joined = join_salted(slice_, businesses.select("business_id", "name", "city"), "business_id", salts=salts)
    return joined.select("review_id", "user_id", "date", "name", "city")


def review_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per calendar day, busiest first."""
    reviews = read_table(spark, root, "reviews")
    return (reviews.groupBy(F.substring("date", 1, 10).alias("day")).agg(F.count(F.lit(1)).alias("reviews"))
                   .orderBy(F.col("reviews").desc(), F.col("day").asc()))


def review_business_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per business id, busiest first (ties by id, NULL last): the join-skew profile of the reviews."""
    from tessera.operators.aggregates import hot_keys

    return hot_keys(read_table(spark, root, "reviews"), "business_id", "reviews")


def review_skew_amplification(spark: SparkSession, root: str, day: str = HOT_DAY, copies: int = 5) -> DataFrame:
    """The reviews plus ``copies`` copies of each moved to ``day``, overwritten as Parquet and read back."""
    reviews = read_table(spark, root, "reviews")
    path = write_table(amplify_skew(reviews, "date", day, copies), scratch_path(spark, "reviews-skewed"))
    return spark.read.parquet(path)


def store_country_cross(spark: SparkSession, root: str) -> DataFrame:
    """Every store paired with every country: an explicit product of two size-checked lookups."""
    stores = read_table(spark, root, "stores").select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))
    countries = read_table(spark, root, "countries").select(F.col("id").alias("country_id"),
                                                             F.col("name").alias("country_name"))
    return join_cross(stores, countries)


def city_review_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean review stars per business city over the review-business join.

    The joined reviews are kept (memory, spilling to disk) for both tables that the job writes: the means per
    city, which it returns, and those per business.
    """
    reviews, businesses = _inputs(spark, root)
    joined = reviews.select("business_id", "stars").join(businesses.select("business_id", "city"), "business_id")
    out = scratch_path(spark, "review-averages")
    with cached(joined) as kept:
        for key in ("city", "business_id"):
            write_table(kept.groupBy(key).agg(F.avg("stars").alias("avg_stars")), f"{out}/{key}")
    return spark.read.parquet(f"{out}/city")


def review_rating_report(spark: SparkSession, root: str) -> DataFrame:
    """Review counts and mean stars by state, month and business category, each level also a table of its own.

    Reviews are summed per business and month before the one join, whose result is kept for all three levels.
    """
    reviews, businesses = _inputs(spark, root)
    monthly = reviews.groupBy("business_id", F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("stars"), F.count("stars").alias("rated"))
    joined = monthly.join(businesses.select("business_id", "state", "categories"), "business_id")
    parts = F.array_distinct(F.transform(F.split("categories", ","), lambda part: F.trim(part)))
    levels = {"state": F.col("state"), "month": F.col("month"), "category": F.explode(F.array_remove(parts, ""))}
    out = scratch_path(spark, "review-ratings")
    with cached(joined) as kept:
        for level, name in levels.items():
            named = kept.select(F.lit(level).alias("level"), name.alias("name"), "reviews", "stars", "rated")
            write_table(named.groupBy("level", "name").agg(
                F.sum("reviews").alias("reviews"), F.try_divide(F.sum("stars").cast("double"), F.sum("rated")).alias("avg_stars")),
                f"{out}/{level}")
    return spark.read.parquet(*[f"{out}/{level}" for level in levels])


def join_key_statistics(spark: SparkSession, root: str, database: str = "sales") -> DataFrame:
    """Rows, NULLs, distinct values and range of the star join's keys, stored in the catalog for the optimizer too."""
    tables = []
    for table, keys in STAR_KEYS.items():
        name = register_table(spark, database, table, table_path(root, table))
        found = {alias: F.max(F.when(F.col("statistic") == statistic, F.col("value").try_cast("bigint"))).alias(alias)
                 for alias, statistic in [("null_count", "num_nulls"), ("distinct_count", "distinct_count"),
                                          ("min_value", "min"), ("max_value", "max")]}
        tables.append(column_statistics(spark, name, keys).groupBy(F.lit(table).alias("table_name"), F.col("column").alias("column_name"))
                      .agg(F.lit(spark.table(name).count()).alias("row_count"), *found.values()))
    return reduce(DataFrame.unionByName, tables)


def business_review_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean review stars per business that matches at least one business row.

    Repeated business rows would repeat every review, leaving the mean unchanged,
    so reviews are averaged per business first and then semi-joined to the
    business ids: no review is shuffled more than once.
    """
    reviews, businesses = _inputs(spark, root)
    means = reviews.groupBy("business_id").agg(F.avg("stars").alias("average_stars"))
    return means.join(businesses.select("business_id"), "business_id", "left_semi")


def review_category_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Each review-business pair with the character length of the business categories."""
    reviews, businesses = _inputs(spark, root)
    joined = reviews.select("review_id", "business_id").join(
        businesses.select("business_id", "categories"), "business_id", "inner")
    return joined.select("review_id", "business_id", "categories",
                         text_length("categories").alias("category_length"))


def blank_user_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews flagged for a missing or blank user id, joined to their businesses."""
    reviews, businesses = _inputs(spark, root)
    flagged = reviews.select("review_id", "user_id", "business_id",
                             is_blank("user_id").alias("user_id_empty"))
    joined = flagged.join(businesses.select("business_id", F.col("name").alias("business_name")),
                          "business_id", "inner")
    return joined.select("review_id", "user_id", "business_id", "business_name", "user_id_empty")


def review_distinct_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate (1% relative error) of distinct reviewer ids."""
    reviews = read_table(spark, root, "reviews")
    return reviews.agg(F.approx_count_distinct("user_id", 0.01).alias("users"))


def _latest(df: DataFrame, key: str, *order: str) -> DataFrame:
    """One row per ``key``: the values of the row that is greatest by ``order`` (NULL least, NaN greatest)."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*order)).alias("__row")).select(key, "__row.*")


def enrich_reviews(reviews: DataFrame, businesses: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Every review once, as last written, with its business and reviewer where known.

    Each table is reduced to one row per id before the joins, so repeated rows change nothing. Reviewers are joined by
    shuffled hash: their rows per task are few, and the many more reviews need no sort.
    """
    latest = _latest(reviews, "review_id", "date", "stars", "user_id", "business_id", "text")
    places = _latest(businesses, "business_id", "review_count", "stars", "name", "city", "state").select(
        "business_id", F.col("name").alias("business_name"), "city", "state", F.col("stars").alias("business_stars"))
    people = _latest(reviewers, "user_id", "review_count", "average_stars", "name").select(
        "user_id", F.col("name").alias("reviewer_name"), "average_stars")
    joined = join_shuffle_hash(latest, people, "user_id", "left").join(places, "business_id", "left")
    return joined.select("review_id", "user_id", "business_id", "date", "stars", "text", "business_name", "city", "state",
                         "business_stars", "reviewer_name", "average_stars")


def enriched_reviews(spark: SparkSession, root: str, table: str = "review_site.enriched_reviews") -> DataFrame:
    """The review table for analysis, stored in buckets by business so that later joins on it move no review."""
    made = enrich_reviews(*(read_table(spark, root, name) for name in ("reviews", "businesses", "reviewers")))
    write_bucketed(made, table, scratch_path(spark, "enriched-reviews"), "business_id")
    return spark.table(table).select(*made.columns)


def join_stored(spark: SparkSession, reviews: str, businesses: str) -> DataFrame:
    """Sort-merge join of two stored tables with equal buckets on ``business_id``: neither side is shuffled."""
    places = spark.table(businesses).select("business_id", F.col("name").alias("business_name"), "city", "state")
    return join_sort_merge(spark.table(reviews), places, "business_id")


def stored_review_join(spark: SparkSession, root: str, database: str = "review_site") -> DataFrame:
    """Store reviews and businesses in equal buckets, then join them without moving a row."""
    names = {name: f"{database}.{name}_by_business" for name in ("reviews", "businesses")}
    for name, table in names.items():
        write_bucketed(read_table(spark, root, name), table, scratch_path(spark, name), "business_id")
    return join_stored(spark, *names.values()).select("review_id", "business_id", "user_id", "stars", "date", "business_name", "city", "state")


def active_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Different reviewers per day, week and 30 days, answered from one stored sketch per day."""
    reviews = read_table(spark, root, "reviews")
    text = F.substring("date", 1, 10)
    day = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))
    path = scratch_path(spark, "daily-reviewers")
    write_table(daily_distinct(reviews, day, F.when(~is_blank("user_id"), F.col("user_id"))), path)
    daily = spark.read.parquet(path)
    out = daily.select("day", F.hll_sketch_estimate("seen").alias("reviewers_1d"))
    for days in (7, 30):
        out = out.join(distinct_over_days(daily, days).withColumnRenamed("found", f"reviewers_{days}d"), "day")
    return out


def review_partition_layouts(spark: SparkSession, root: str, spread: int = 24, merged: int = 12) -> DataFrame:
    """Rows per partition of the reviews as read, dealt anew and merged, to choose a layout before heavy steps."""
    reviews = read_table(spark, root, "reviews").select("review_id")
    layouts = {"read": reviews, "spread": repartition_to(reviews, spread), "merged": coalesce_to(reviews, merged)}
    return reduce(DataFrame.unionByName, [partition_profile(df).select(F.lit(name).alias("layout"), "partition", "rows") for name, df in layouts.items()])


def transaction_table(transactions: DataFrame, stores: DataFrame, countries: DataFrame) -> DataFrame:
    """Each transaction with its store and country (left joins; unknown ids keep NULLs)."""
    joined = join_star(transactions, [
        Dim(stores, "store_id", "id", {"employees": "employees", "name": "store_name"}),
        Dim(countries, "country_id", "id", {"name": "country_name"}),
    ], how="left")
    return joined.select("id", "amount", "country_name", "employees", "store_name")


def transaction_etl(spark: SparkSession, root: str) -> DataFrame:
    """The star ETL: transactions with store and country, overwritten as Parquet and read back."""
    table = transaction_table(read_table(spark, root, "transactions"), read_table(spark, root, "stores"),
                              read_table(spark, root, "countries"))
    return spark.read.parquet(write_table(table, scratch_path(spark, "transactions")))


ENRICHED_REVIEWS_SQL = """
WITH r AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY date DESC NULLS LAST, stars DESC NULLS LAST,
             user_id DESC NULLS LAST, business_id DESC NULLS LAST, text DESC NULLS LAST) = 1),
b AS (SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY review_count DESC NULLS LAST, stars DESC NULLS LAST,
             name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST) = 1),
u AS (SELECT * FROM reviewers QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY review_count DESC NULLS LAST,
             average_stars DESC NULLS LAST, name DESC NULLS LAST) = 1)
SELECT r.review_id, r.user_id, r.business_id, r.date, r.stars, r.text, b.name AS business_name, b.city, b.state, b.stars AS business_stars,
       u.name AS reviewer_name, u.average_stars
FROM r LEFT JOIN b ON r.business_id = b.business_id LEFT JOIN u ON r.user_id = u.user_id
"""

STORED_REVIEW_JOIN_SQL = """
SELECT r.review_id, r.business_id, r.user_id, r.stars, r.date, b.name AS business_name, b.city, b.state
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
"""

ACTIVE_REVIEWERS_SQL = """
WITH r AS (SELECT try_cast(left(date, 10) AS DATE) AS day, CASE WHEN trim(user_id) <> '' THEN user_id END AS reviewer FROM reviews),
d AS (SELECT DISTINCT day FROM r WHERE day IS NOT NULL)
SELECT d.day, count(DISTINCT reviewer) FILTER (r.day = d.day) AS reviewers_1d,
       count(DISTINCT reviewer) FILTER (r.day > d.day - 7) AS reviewers_7d, count(DISTINCT reviewer) AS reviewers_30d
FROM d JOIN r ON r.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""

RATING_ETL_SQL = """
WITH a AS (SELECT business_id, avg(stars) AS avg_rating FROM reviews GROUP BY business_id)
SELECT b.business_id AS id, b.name, b.address, b.city, b.state, b.postal_code, b.latitude, b.longitude,
       b.stars, b.review_count, b.is_open, b.categories, a.business_id, a.avg_rating
FROM businesses b JOIN a ON b.business_id = a.business_id
WHERE b.stars >= 1
"""

REVIEW_BUSINESS_JOIN_SQL = """
SELECT r.business_id, r.review_id, r.user_id, r.stars AS review_stars, r.date, b.name, b.city,
       b.stars AS business_stars
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
"""

HOT_DATE_REVIEW_JOIN_SQL = """
SELECT r.review_id, r.user_id, r.date, b.name, b.city
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
WHERE substr(r.date, 1, 10) = '2024-07-02'
"""

REVIEW_DAY_COUNTS_SQL = """
SELECT substr(date, 1, 10) AS day, count(*) AS reviews FROM reviews GROUP BY 1 ORDER BY 2 DESC, 1 ASC
"""

REVIEW_SKEW_AMPLIFICATION_SQL = """
SELECT * FROM reviews
UNION ALL
SELECT r.review_id, r.user_id, r.business_id, r.stars, '2024-07-02' AS date, r.text, r.useful, r.funny, r.cool
FROM reviews r, range(5)
"""

STORE_COUNTRY_CROSS_SQL = """
SELECT s.id AS store_id, s.name AS store_name, c.id AS country_id, c.name AS country_name
FROM stores s CROSS JOIN countries c
"""

CITY_REVIEW_AVERAGE_SQL = """
SELECT b.city, avg(r.stars) AS avg_stars
FROM reviews r JOIN businesses b ON r.business_id = b.business_id GROUP BY b.city
"""

BUSINESS_REVIEW_AVERAGE_SQL = """
SELECT r.business_id, avg(r.stars) AS average_stars
FROM reviews r JOIN businesses b ON r.business_id = b.business_id GROUP BY r.business_id
"""

REVIEW_CATEGORY_LENGTHS_SQL = """
SELECT r.review_id, r.business_id, b.categories, CAST(length(b.categories) AS INTEGER) AS category_length
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
"""

BLANK_USER_REVIEWS_SQL = """
SELECT r.review_id, r.user_id, r.business_id, b.name AS business_name,
       (r.user_id IS NULL OR trim(r.user_id, ' ') = '') AS user_id_empty
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
"""

TRANSACTION_ETL_SQL = """
SELECT t.id, t.amount, c.name AS country_name, s.employees, s.name AS store_name
FROM transactions t LEFT JOIN stores s ON t.store_id = s.id LEFT JOIN countries c ON t.country_id = c.id
"""


def run_transaction_etl(spark: SparkSession, n: int, out: str, parts: int | None = None, seed: int = 42) -> str:
    """Generate ``n`` transactions with their stores and countries on the cluster, join and overwrite at ``out``."""
    from tessera.sources.generate import gen_star

    star = gen_star(spark, n, parts, seed)
    return write_table(transaction_table(star["transactions"], star["stores"], star["countries"]), out)

REVIEW_BUSINESS_HOT_KEYS_SQL = """
SELECT business_id, count(*) AS reviews FROM reviews GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST
"""

REVIEW_RATING_REPORT_SQL = """
WITH j AS (SELECT r.stars, substr(r.date, 1, 7) AS month, b.state, b.categories
           FROM reviews r JOIN businesses b ON r.business_id = b.business_id),
named AS (
  SELECT 'state' AS level, state AS name, stars FROM j
  UNION ALL SELECT 'month', month, stars FROM j
  UNION ALL SELECT 'category', unnest(list_distinct([trim(c) for c in string_split(categories, ',') if trim(c) <> ''])), stars FROM j
)
SELECT level, name, count(*) AS reviews, avg(stars) AS avg_stars FROM named GROUP BY level, name
"""
