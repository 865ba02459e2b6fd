"""Group spelling variants: words that one inserted, deleted or replaced letter turns into one another.

All words are stored as a trie, a table of nodes and the letters that lead on from each. States (word, position,
node, edits) walk it level by level, each level one join. A state follows its word's own path until it takes one edit: it
replaces a letter by a lesser one or leaves one out. From there on it must match letter by letter, and where both its word and
another one end, they are neighbours.

An edit lies either in the first or in the second half of a word. Second halves are edited in a trie of the words,
first halves in a trie of the words read backwards, so that a walk starts deep in the trie, where few ways lead on.
Words of more than ``LONGEST`` letters would take a level for each letter. They are compared in blocks instead: neighbours are
equal but for one block and the letter after it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
TIMES_MORE = 10
LONGEST = 48
BLOCKS = 24
_STATE = "side int, word string, n long, at int, node string, edited boolean"


def letter_runs(text: Column, least: int) -> Column:
    """Maximal runs of at least ``least`` letters, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, string.ascii_uppercase, string.ascii_lowercase))


def counted(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of all words of a column ``word`` that are long and frequent enough."""
    return words.filter(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def _letter(word: str, at: Column) -> Column:
    return F.substring(F.col(word), at + 1, F.lit(1))


def _trie(walks: DataFrame, path: str) -> DataFrame:
    """Nodes (the letters so far) with their ``depth`` and the letters that lead on, from the depth where walks start."""
    depths = walks.select("side", "word", F.explode(F.sequence(F.lit(LEAST_LETTERS // 2), F.char_length("word") - 1)).alias("depth"))
    steps = depths.select("side", "depth", F.substring("word", F.lit(1), F.col("depth")).alias("node"), _letter("word", F.col("depth")).alias("letter"))
    edges = steps.groupBy("side", "depth", "node", "letter").agg(F.count("*").alias("words"))
    nodes = edges.groupBy("side", "depth", "node").agg(F.collect_list("letter").alias("letters"), F.sum("words").alias("words"))
    nodes.write.partitionBy("depth").parquet(path)
    return walks.sparkSession.read.schema("side int, node string, letters array<string>, words long, depth int").parquet(path)


def _step(states: DataFrame, nodes: DataFrame) -> DataFrame:
    """Where the states of one level go: on by their word's next letter, or by one edit."""
    here, then = _letter("word", F.col("at")), _letter("word", F.col("at") + 1)
    # Of equal letters in a row one is left out, the last as the word is written.
    before = F.substring(F.col("word"), F.greatest(F.col("at"), F.lit(1)), F.lit(1))
    single = F.when(F.col("side") == 0, here != then).otherwise((F.col("at") == 0) | (here != before))

    def go(at: Column, letter: Column, edited: bool) -> Column:
        return F.struct(at.cast("int").alias("at"), F.concat("node", letter).alias("node"), F.lit(edited).alias("edited"))

    on = F.when(F.array_contains("letters", here), F.array(go(F.col("at") + 1, here, True)))
    own = F.when(F.col("words") > 1, F.array(go(F.col("at") + 1, here, False)))
    left_out = F.when(single & F.array_contains("letters", then), F.array(go(F.col("at") + 2, then, True)))
    replaced = F.transform(F.filter("letters", lambda x: x < here), lambda x: go(F.col("at") + 1, x, True))
    none = F.array().cast("array<struct<at:int,node:string,edited:boolean>>")
    edits = F.concat(*(F.coalesce(part, none) for part in (own, left_out, replaced)))
    moves = F.when(F.col("edited"), F.coalesce(on, none)).otherwise(edits)
    return states.join(nodes, ["side", "node"]).select("side", "word", "n", F.inline(moves)).select(*(c.split()[0] for c in _STATE.split(", ")))


def _short_neighbours(words: DataFrame, path: str) -> DataFrame:
    """Pairs of neighbours among words of up to ``LONGEST`` letters: ``word``, its ``n``, and ``other``."""
    spark, half = words.sparkSession, F.floor(F.char_length("word") / 2).cast("int")
    words.select(F.lit(0).alias("side"), "word", "n", half.alias("start")).union(
        words.select(F.lit(1), F.reverse("word"), "n", F.char_length("word") - half)).write.parquet(f"{path}/walks")
    walks = spark.read.parquet(f"{path}/walks")
    nodes = _trie(walks, f"{path}/trie")
    longest = words.agg(F.max(F.char_length("word"))).first()[0] or 0
    states = spark.createDataFrame([], _STATE)
    length = F.char_length("word")
    for depth in range(LEAST_LETTERS // 2, longest + 1):
        entering = walks.filter(F.col("start") == depth).select("side", "word", "n", F.lit(depth).alias("at"), F.substring("word", 1, depth).alias("node"), F.lit(False).alias("edited"))
        now = states.filter(F.col("at") < length).unionByName(entering)
        last = F.when(F.col("side") == 0, F.lit(True)).otherwise(_letter("word", length - 1) != _letter("word", length - 2))
        without_last = now.filter(~F.col("edited") & (F.col("at") == length - 1) & last).select("side", "word", "n", length.alias("at"), "node", F.lit(True).alias("edited"))
        _step(now, nodes.filter(F.col("depth") == depth).drop("depth")).unionByName(without_last).write.parquet(f"{path}/levels/depth={depth}")
        states = spark.read.schema(_STATE).parquet(f"{path}/levels/depth={depth}")
    ended = spark.read.schema(_STATE + ", depth int").parquet(f"{path}/levels") if longest else states
    forward = F.when(F.col("side") == 0, F.col("word")).otherwise(F.reverse("word"))
    other = F.when(F.col("side") == 0, F.col("node")).otherwise(F.reverse("node"))
    return ended.filter(F.col("edited") & (F.col("at") == length)).select(forward.alias("word"), "n", other.alias("other"))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """The same for longer words, each block by block; a pair is kept if it is one edit apart."""
    def keyed(length: Column) -> DataFrame:
        """Words by what surrounds each block, cut as the longer word of a pair of ``length`` letters is."""
        size = F.ceil(length / BLOCKS)
        cut = words.select("word", "n", length.alias("length"), size.alias("size"), F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"))
        start = F.least(F.col("block") * F.col("size"), F.col("length"))
        after = F.greatest(F.col("length") - start - F.col("size"), F.lit(0))
        tail = F.when(after > 0, F.expr("right(word, cast(greatest(length - least(block * size, length) - size, 0) as int))")).otherwise("")
        return cut.select("word", "n", "length", "block", F.xxhash64(F.substring("word", F.lit(1), start.cast("int")), tail).alias("around"))

    length = F.char_length("word")
    longer, equal, shorter = keyed(length), keyed(length), keyed(length + 1)
    others = equal.union(shorter).select(F.col("word").alias("other"), "length", "block", "around")
    pairs = longer.join(others, ["length", "block", "around"])
    one_apart = F.levenshtein("word", "other", 1) == 1
    once = (F.char_length("word") > F.char_length("other")) | (F.col("word") > F.col("other"))
    return pairs.filter(once & one_apart & (F.char_length("word") > LONGEST)).select("word", "n", "other").distinct()


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs of words one edit apart, each way round: ``word``, ``n``, ``other``, ``other_n``.

    ``words`` has distinct words (``word``) of at least ``LEAST_LETTERS`` letters with their counts (``n``).
    """
    spark, path = words.sparkSession, scratch_path(words.sparkSession, "spelling")
    length = F.char_length("word")
    found = _short_neighbours(words.filter(length <= LONGEST), path).union(_long_neighbours(words.filter(length >= LONGEST)))
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    found.join(known, "other").select("word", "n", "other", "other_n").write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def variant_groups(words: DataFrame, times_more: int = TIMES_MORE) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each of ``words``.

    The form is the most frequent neighbour if it is ``times_more`` times as frequent as the word; of equal ones the first in
    code-point order. The root is where following forms ends; a word without a form is its own.
    """
    spark, path = words.sparkSession, scratch_path(words.sparkSession, "spelling-forms")
    near = neighbours(words)
    counts = near.groupBy("word").agg(F.count("*").alias("n_near"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near.filter(F.col("other_n") >= times_more * F.col("n")).groupBy("word").agg(best.alias("form")).select(
        "word", F.col("form.other").alias("form"), (-F.col("form.less")).alias("form_n")).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    # Counts grow with each form, so chains are short; each pass doubles how far a word has followed them.
    roots, step = forms.select("word", F.col("form").alias("root")), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            break
        roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{path}/roots/{step}")
        roots, step = spark.read.parquet(f"{path}/roots/{step}"), step + 1
    joined = words.join(counts, "word", "left").join(forms.join(roots, "word"), "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
