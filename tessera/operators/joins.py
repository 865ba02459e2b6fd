"""Equi-joins with explicit strategies, role-playing and star joins, hot-slice and salted joins.

Broadcasting is only ever applied to a side whose row count has been checked
against a bound; beyond the bound the join is left to Spark's planner (sort-merge
with adaptive skew splitting).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) broadcast to every task without further thought.
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_on(a: DataFrame, b: DataFrame, a_key: str, b_key: str, how: str = "inner") -> DataFrame:
    """Equi-join keeping both key columns (inner, left, right, outer, semi or anti)."""
    return a.join(b, a[a_key] == b[b_key], how)


def join_using(a: DataFrame, b: DataFrame, key: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join merging the key column(s) into one."""
    return a.join(b, key, how)


def has_at_most(df: DataFrame, max_rows: int, max_bytes: int = 64 << 20) -> bool:
    """True when ``df`` has at most ``max_rows`` rows of ``max_bytes`` as text; reads at most one row more."""
    size = F.sum(F.length(F.to_json(F.struct("*"))))
    rows, found = df.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
    return rows <= max_rows and (found or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is proven within ``max_rows``, else ``df`` unchanged."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_broadcast(a: DataFrame, b: DataFrame, key: str | Sequence[str] | Column, how: str = "inner",
                   max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hash join of ``b`` into ``a`` when ``b`` is proven small, else a planner-chosen join."""
    return a.join(bounded_broadcast(b, max_rows), key, how)


def join_shuffle_hash(a: DataFrame, b: DataFrame, key: str | Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """Shuffled hash join, building the hash table from ``b`` (hint the smaller side)."""
    return a.join(b.hint("shuffle_hash"), key, how)


def join_sort_merge(a: DataFrame, b: DataFrame, key: str | Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """Sort-merge join."""
    return a.join(b.hint("merge"), key, how)


@dataclass(frozen=True)
class Role:
    """One use of a dimension: the fact column holding its key and the names its columns take."""

    fact_key: str
    columns: Mapping[str, str]


def join_roles(fact: DataFrame, dim: DataFrame, dim_key: str, roles: Sequence[Role], how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join one dimension several times under different roles (pickup zone, drop-off zone).

    The dimension key is text read from CSV: it is trimmed and ``try_cast`` to the
    fact key's type, so malformed text matches nothing instead of failing the job.
    The dimension is broadcast when its size is proven small.
    """
    out = fact
    for i, role in enumerate(roles):
        key_type = fact.schema[role.fact_key].dataType
        alias = f"__role{i}_key"
        side = dim.select(F.trim(F.col(dim_key)).try_cast(key_type).alias(alias),
                          *[F.col(src).alias(dst) for src, dst in role.columns.items()])
        side = bounded_broadcast(side, max_rows)
        out = out.join(side, out[role.fact_key] == side[alias], how).drop(alias)
    return out


@dataclass(frozen=True)
class Dim:
    """A dimension of a star join: its frame, the fact and dimension keys, and the columns to keep."""

    df: DataFrame
    fact_key: str
    dim_key: str
    columns: Mapping[str, str]


def join_star(fact: DataFrame, dims: Sequence[Dim], how: str = "left",
              max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Chain left joins of a fact to each dimension in the given order.

    Small dimensions are broadcast (after a size check), so the fact is scanned once
    and never shuffled.
    """
    out = fact
    for i, d in enumerate(dims):
        alias = f"__dim{i}_key"
        side = d.df.select(F.col(d.dim_key).alias(alias), *[F.col(s).alias(t) for s, t in d.columns.items()])
        side = bounded_broadcast(side, max_rows)
        out = out.join(side, out[d.fact_key] == side[alias], how).drop(alias)
    return out


def hot_keys_of(fact: DataFrame, key: str, fraction: float, min_rows: int = 1) -> DataFrame:
    """Keys holding at least ``fraction`` of ``fact``'s rows and at least ``min_rows`` rows.

    At most ``1 / fraction`` keys qualify, so the result has a proven size bound
    and can be broadcast. Counting is a partial-plus-final aggregate.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    total = fact.count()
    threshold = max(1, min_rows, int(total * fraction))
    return (fact.filter(F.col(key).isNotNull()).groupBy(key).count()
                .filter(F.col("count") >= F.lit(threshold)).select(key))


def join_salted(fact: DataFrame, dim: DataFrame, key: str, salts: int = 400, hot_fraction: float = 0.001,
                how: str = "inner", min_rows: int = 1) -> DataFrame:
    """Inner or left join that spreads each hot key of ``fact`` over ``salts`` tasks.

    Hot keys (at least ``hot_fraction`` of the fact rows, so at most
    ``1/hot_fraction`` of them, and at least ``min_rows`` rows each) are found
    first. A fact row with a hot key gets a salt from a hash of its own content,
    so the same row always gets the same salt; every dimension row with a hot key
    is replicated once per salt. Other keys keep salt 0 and are not replicated.
    The result equals the plain join on ``key``.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_salted supports inner and left joins")
    hot = F.broadcast(hot_keys_of(fact, key, hot_fraction, min_rows).withColumn("__hot", F.lit(True)))
    fact_cols = [F.col(f"`{c}`") for c in fact.columns]
    salted_fact = (fact.join(hot, key, "left")
                       .withColumn("__salt", F.when(F.col("__hot"), F.pmod(F.xxhash64(*fact_cols), F.lit(salts)))
                                   .otherwise(F.lit(0)).cast("int"))
                       .drop("__hot"))
    salted_dim = (dim.join(hot, key, "left")
                     .withColumn("__salt", F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                                      .otherwise(F.array(F.lit(0)))))
                     .drop("__hot"))
    return salted_fact.join(salted_dim, [key, "__salt"], how).drop("__salt")


def join_cross(a: DataFrame, b: DataFrame) -> DataFrame:
    """Explicit Cartesian product; Spark broadcasts a side that is small enough."""
    return a.crossJoin(b)
