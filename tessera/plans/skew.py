"""Join skew across the lake: which keys would overload the task they land in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sketches import frequent_keys
from tessera.sources.files import read_table

# Columns by which the large tables are joined.
JOIN_KEYS = {"trips": ["PULocationID", "DOLocationID"], "reviews": ["business_id", "user_id"],
             "transactions": ["store_id", "country_id"], "cab_rides": ["user_id"]}


def join_skew_report(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Every key value that holds at least ``share`` of its table's rows, for all join keys of the large tables."""
    found = [frequent_keys(read_table(spark, root, name), keys, share).select(F.lit(name).alias("table_name"), "*") for name, keys in JOIN_KEYS.items()]
    return reduce(DataFrame.unionByName, found)


def _keys_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS key_value, count(*) AS rows, "
            f"count(*) / (SELECT count(*) FROM {table}) AS share FROM {table} GROUP BY {column} "
            f"HAVING 100 * count(*) >= (SELECT count(*) FROM {table})")


JOIN_SKEW_REPORT_SQL = " UNION ALL ".join(_keys_sql(table, column) for table, columns in JOIN_KEYS.items() for column in columns)
