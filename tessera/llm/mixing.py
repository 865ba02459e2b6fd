"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of the mix in words. A document is taken ``floor(r)`` times for certain,
where r is its source's target over its source's size. The remainder of r is the mean chance of one more
copy: longer documents of a source get a higher chance, shorter ones a lower one. Documents are ranked by their random odds over these inclusion odds, and the lowest ranks are taken
until the source's target is met. The cut is located by histograms of the ranks, so no source
is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2.0
MIDDLE_WORDS = 256  # a document of this length gets half of the preference for long ones
PULL_STEPS = 1000
BINS = 4096
SALTS = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def length_pull(size: Column, middle: int = MIDDLE_WORDS) -> Column:
    """Preference for a document of ``size`` words, in whole steps from 0 to ``PULL_STEPS``; whole, so that sums of it are exact."""
    return F.floor(size * PULL_STEPS / (size + middle)).cast("long")


def inclusion_chance(mean: Column, pull: Column, mean_pull: Column) -> Column:
    """Chance of one more copy of a document.

    With ``mean_pull`` taken over words, the chances of a source add up to ``mean`` of its words, and none leaves the range from 0 to 1.
    """
    return mean + mean * (1 - mean) * (pull - mean_pull) / PULL_STEPS


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """``target`` per source, from ``source`` and ``source_size``; further columns stay.

    Sources in code-point order (null last) take the weights in turn and share ``share`` of all words.
    No target exceeds ``most_copies`` times its source; what is over goes to the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    limit = F.col("source_size") * most_copies
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))).withColumn("limit", limit)
    # From the source that fills first on, compare its limit with its share of what is left for it and the rest.
    rest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(every) * share
    left = total - F.sum("limit").over(every) + F.sum("limit").over(rest)
    filled = F.col("limit") * F.sum("weight").over(rest) <= left * F.col("weight")
    split = weighed.select(*sizes.columns, "weight", "limit", total.alias("total"), filled.alias("filled"))
    taken = F.sum(F.when(F.col("filled"), F.col("limit")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(~F.col("filled"), F.col("weight")).otherwise(0)).over(every)
    part = (F.col("total") - taken) * F.col("weight") / open_weight
    return split.select(*sizes.columns, F.when(F.col("filled"), F.col("limit")).otherwise(part).alias("target"))


def _with_facts(rows: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join what is known of each source (named ``of``) to its rows, of which each source's spread over ``SALTS`` tasks."""
    salt = F.pmod(F.xxhash64("place" if "place" in rows.columns else "draw"), F.lit(SALTS))
    dealt = facts.withColumn("_turn", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    salted = rows.withColumn("_salt", salt)
    return salted.join(dealt, salted["source"].eqNullSafe(dealt["of"]) & (salted["_salt"] == dealt["_turn"]), how).drop("_salt", "_turn")


def _cut(ranked: DataFrame, known: DataFrame, low: str, width: float) -> DataFrame:
    """Narrow each source's cut to one of ``BINS`` steps of ``width`` above ``low``."""
    at = F.floor((F.col("place") - F.col(low)) / width)
    inside = _with_facts(ranked, known).filter((F.col("place") >= F.col(low)) & (at < BINS))
    bins = inside.groupBy("of", "wanted", "below", low, at.alias("bin")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("of").orderBy("bin"))
    crossed = bins.withColumn("upto", upto).filter(F.col("below") + F.col("upto") > F.col("wanted"))
    first = crossed.groupBy("of").agg(F.min_by(F.struct("wanted", "bin", "below", low, "upto", "words"), "bin").alias("b"))
    return first.select("of", "b.wanted", (F.col("b.below") + F.col("b.upto") - F.col("b.words")).alias("below"),
                        (F.col(f"b.{low}") + F.col("b.bin") * width).alias(low))


def pareto_mix(df: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
               seed: int = 17, **shares: object) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    Draws depend on ``seed``, id and text only, so reruns agree; rows equal in both are taken alike.
    Documents without words are ranked like short ones and add nothing; a source without any words is left out.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "mix-sizes")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    df.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
              draw.alias("draw")).write.parquet(path)
    sized = spark.read.parquet(path)
    pull = length_pull(F.col("size"))
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * pull).alias("pulled"))
    targets = source_targets(sums, **shares)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = (targets.withColumn("whole", F.floor(ratio + 1e-12)).withColumn("mean", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
               .withColumn("mean_pull", F.when(F.col("source_size") > 0, F.col("pulled") / F.col("source_size")).otherwise(F.lit(0.0)))
               .withColumnRenamed("source", "of").checkpoint())

    # Random odds over inclusion odds, brought to between 0 and 1; a chance of 0 puts all documents last.
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - F.col("chance")) / F.greatest(F.col("chance"), F.lit(1e-300))
    joined = _with_facts(sized, targets).withColumn("chance", inclusion_chance(F.col("mean"), pull, F.col("mean_pull")))
    ranked = joined.select("doc_id", "source", "size", "source_size", "target", "whole", "chance", "draw",
                           (odds / (1 + odds)).alias("place"))
    start = targets.select("of", (F.col("target") - F.col("whole") * F.col("source_size")).alias("wanted"),
                           F.lit(0.0).alias("below"), F.lit(0.0).alias("low"))
    slim = ranked.select("source", "size", "place")
    coarse = _cut(slim, start, "low", 1.0 / BINS).checkpoint()
    fine = _cut(slim, coarse, "low", 1.0 / BINS ** 2).checkpoint()
    # The document after the cut that best fills what is still missing closes the gap.
    after = _with_facts(slim, fine).filter("place >= low and size > 0")
    gap = F.col("wanted") - F.col("below")
    filler = (after.filter(F.col("size") <= gap + 0.5 * F.least(F.col("size"), gap)).groupBy("of")
              .agg(F.min_by("place", F.struct(F.abs(gap - F.col("size")), F.col("place"))).alias("filler")))
    cuts = fine.join(filler.withColumnRenamed("of", "filled"), F.col("of").eqNullSafe(F.col("filled")), "left").select("of", "low", "filler")
    chosen = _with_facts(ranked, cuts, "left")
    more = F.when(F.col("chance") <= 1e-12, False).otherwise(
        F.col("low").isNull() | (F.col("place") < F.col("low")) | F.coalesce(F.col("place") == F.col("filler"), F.lit(False)))
    copies = F.col("whole") + more.cast("long")
    return chosen.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    mix = pareto_mix(spark.read.parquet(f"{root}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
