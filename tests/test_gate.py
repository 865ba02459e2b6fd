"""Rows that pass a check and rows set aside are all rows of the table, each once."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tessera.operators.quality import range_violation, set_aside


def test_bad_rows_are_set_aside_whole_with_all_their_reasons(spark, tmp_path):
    # Made-up orders: a row delivered twice, two rows under one id, no id twice, no customer, an unknown customer, odd amounts.
    rows = [("a", "x", 1.0), ("b", "x", 2.0), ("b", "x", 2.0), ("c", "y", 3.0), ("c", "z", -1.0), (None, "x", 4.0), (None, "y", None),
            ("d", None, 5.0), ("e", "q", float("inf")), ("f", "y", None)]
    orders = spark.createDataFrame(rows, "id string, customer string, amount double")
    customers = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "customer string")
    checked = set_aside(orders, str(tmp_path), "id", {"odd_amount": range_violation(F.col("amount"), 0, 100)}, {"unknown_customer": customers})
    assert checked.good.columns == orders.columns and checked.bad.columns == [*orders.columns, "reasons"]
    assert sorted(map(tuple, checked.good.collect())) == [("a", "x", 1.0), ("f", "y", None)]
    assert Counter((*r[:3], *r.reasons) for r in checked.bad.collect()) == Counter([
        ("b", "x", 2.0, "repeated_id"), ("b", "x", 2.0, "repeated_id"), ("c", "y", 3.0, "repeated_id"),
        ("c", "z", -1.0, "odd_amount", "repeated_id", "unknown_customer"), (None, "x", 4.0, "repeated_id"), (None, "y", None, "repeated_id"),
        ("d", None, 5.0, "unknown_customer"), ("e", "q", float("inf"), "odd_amount", "unknown_customer")])


def test_an_empty_table_passes(spark, tmp_path):
    checked = set_aside(spark.createDataFrame([], "id string, amount double"), str(tmp_path), "id", {"odd": F.col("amount") < 0})
    assert checked.good.count() == checked.bad.count() == 0
