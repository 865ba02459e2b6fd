"""Catalog registration of existing file locations as named tables."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def register_table(spark: SparkSession, database: str, table: str, location: str,
                   fmt: str = "parquet") -> str:
    """Catalog the files at ``location`` as external table ``database.table`` without copying them.

    The database is created when absent. An existing external table of that name is
    re-pointed (dropping an external table removes only its catalog entry); a
    managed table of that name is refused, since dropping it would delete its files.
    """
    for ident in (database, table):
        if not _IDENT.match(ident):
            raise ValueError(f"invalid identifier {ident!r}")
    if fmt not in ("parquet", "orc", "json", "csv"):
        raise ValueError(f"unsupported table format {fmt!r}")
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(table, database):
        kind = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}.get("Type")
        if kind != "EXTERNAL":
            raise ValueError(f"{database}.{table} exists as a {kind} table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{escaped}'")
    return f"{database}.{table}"
