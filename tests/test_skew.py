"""Frequent keys against SQL over the same tables, and on a made-up table of very many keys."""

from __future__ import annotations

import pytest

from tessera.operators.sketches import frequent_keys
from tessera.plans import skew
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_join_skew_report_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(skew.join_skew_report(spark, root), root, skew.JOIN_SKEW_REPORT_SQL)


def test_frequent_keys_among_very_many(spark):
    # Made-up keys: 0 to 49 hold 1 % of the rows each, NULL holds 10 %, all others are rare.
    df = spark.range(500_000).selectExpr("case when id % 10 = 9 then null when id % 2 = 0 then id div 2 % 50 else id + 1000 end as k")
    found = {r.key_value: r.rows for r in frequent_keys(df, ["k"]).collect()}
    assert found == {None: 50_000} | {str(i): 5_000 for i in range(50)}
    assert frequent_keys(df.limit(0), ["k"]).count() == 0
    with pytest.raises(ValueError):
        frequent_keys(df, ["k"], share=1e-6)
