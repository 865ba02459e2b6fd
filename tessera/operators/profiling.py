"""Constraint suites, metric rows, column profiles, suggestions, statistical reports, size estimates and diffs.

Each statistic over all columns is one aggregate; results come back as long-form
DataFrames (one row per constraint, metric or column) built by unpivoting that
aggregate, never by collecting rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tessera.session import shared_root

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)

# Text that counts as an integer literal, and as any decimal number.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _long_form(wide: DataFrame, items: Sequence[tuple[str, ...]], names: Sequence[str]) -> DataFrame:
    """Unpivot one wide row: each item is a tuple of literal values plus the wide column holding the value."""
    structs = []
    for item in items:
        *lits, source = item
        fields = [F.lit(v).alias(n) for v, n in zip(lits, names[:-1])]
        structs.append(F.struct(*fields, _q(source).alias(names[-1])))
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


# ---------------------------------------------------------------- constraint suites


@dataclass(frozen=True)
class Constraint:
    """A named rule. ``passing`` counts rows meeting it; ``unique`` rules count keys seen exactly once."""

    name: str
    column: str
    passing: Column | None = None
    unique: bool = False


def is_complete(col: str) -> Constraint:
    return Constraint(f"complete({col})", col, F.count_if(_q(col).isNotNull()))


def is_unique(col: str) -> Constraint:
    return Constraint(f"unique({col})", col, unique=True)


def is_contained_in(col: str, values: Sequence) -> Constraint:
    c = _q(col)
    return Constraint(f"contained_in({col})", col,
                      F.count_if(c.isNull() | c.cast("double").isin([float(v) for v in values])))


def is_non_negative(col: str) -> Constraint:
    c = _q(col)
    return Constraint(f"non_negative({col})", col, F.count_if(c.isNull() | (c >= F.lit(0))))


# The half-star rating scale 0.5, 1.0, ..., 5.0.
HALF_STARS = [x / 2 for x in range(1, 11)]


def verify(df: DataFrame, check: str, level: str, constraints: Sequence[Constraint]) -> DataFrame:
    """Run a constraint suite: one row per constraint with its compliance and status.

    Row rules are evaluated together in one aggregate; each uniqueness rule is a
    grouped count on its column (partial aggregation first). ``check_status`` is the
    level when any constraint fails, else ``Success``. An empty table complies fully.
    """
    row_rules = [c for c in constraints if not c.unique]
    parts: list[DataFrame] = []
    if row_rules:
        wide = df.agg(F.count(F.lit(1)).alias("__n"),
                      *[c.passing.alias(f"__p{i}") for i, c in enumerate(row_rules)])
        parts.append(wide.select(F.explode(F.array(*[
            F.struct(F.lit(c.name).alias("constraint"), F.col(f"__p{i}").alias("passing"), F.col("__n").alias("n"))
            for i, c in enumerate(row_rules)])).alias("r")).select("r.*"))
    for c in constraints:
        if c.unique:
            counts = df.groupBy(_q(c.column).alias("k")).agg(F.count(F.lit(1)).alias("cnt"))
            parts.append(counts.agg(
                F.lit(c.name).alias("constraint"),
                F.coalesce(F.sum(F.when(F.col("k").isNotNull() & (F.col("cnt") == 1), F.col("cnt"))), F.lit(0))
                 .alias("passing"),
                F.coalesce(F.sum("cnt"), F.lit(0)).alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    compliance = F.when(F.col("n") == 0, F.lit(1.0)).otherwise(F.try_divide(F.col("passing"), F.col("n")))
    out = out.select("constraint", compliance.cast("double").alias("compliance"))
    ok = F.col("compliance") == F.lit(1.0)
    all_ok = F.min(ok.cast("int")).over(Window.partitionBy())
    return out.select(
        F.lit(check).alias("check"),
        F.lit(level).alias("check_level"),
        F.when(all_ok == 1, F.lit("Success")).otherwise(F.lit(level)).alias("check_status"),
        "constraint",
        F.when(ok, F.lit("Success")).otherwise(F.lit("Failure")).alias("constraint_status"),
        F.when(ok, F.lit("")).otherwise(F.concat(F.lit("Value: "), F.col("compliance").cast("string"),
                                                 F.lit(" does not meet the constraint requirement!")))
         .alias("constraint_message"),
        "compliance",
    )


# ---------------------------------------------------------------- metric rows


def analyze(df: DataFrame, completeness: Sequence[str] = (), approx_distinct: Sequence[str] = (),
            mean: Sequence[str] = (), rsd: float = 0.02) -> DataFrame:
    """Size, completeness, approximate distinct count and mean as ``(entity, instance, name, value)`` rows."""
    exprs = [F.count(F.lit(1)).cast("double").alias("m0")]
    items: list[tuple[str, str, str, str]] = [("Dataset", "*", "Size", "m0")]
    for c in completeness:
        exprs.append(F.try_divide(F.count(_q(c)), F.count(F.lit(1))).cast("double").alias(f"m{len(exprs)}"))
        items.append(("Column", c, "Completeness", f"m{len(exprs) - 1}"))
    for c in approx_distinct:
        exprs.append(F.approx_count_distinct(_q(c), rsd).cast("double").alias(f"m{len(exprs)}"))
        items.append(("Column", c, "ApproxCountDistinct", f"m{len(exprs) - 1}"))
    for c in mean:
        exprs.append(F.avg(_q(c)).cast("double").alias(f"m{len(exprs)}"))
        items.append(("Column", c, "Mean", f"m{len(exprs) - 1}"))
    return _long_form(df.agg(*exprs), items, ["entity", "instance", "name", "value"])


# ---------------------------------------------------------------- column profiles


def _cells(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every non-NULL cell as ``(column, value text)``; float text is exact, so distinct values stay distinct."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), _q(c).cast("string").alias("v")) for c in cols])).alias("c")
    ).select("c.*").filter(F.col("v").isNotNull())


def profile_columns(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per column: inferred kind, completeness, approximate distinct count, exact uniqueness, numeric range.

    Two jobs over the table: one aggregate for every per-column statistic, and one
    grouped count of ``(column, value)`` pairs for exact uniqueness.
    """
    fields = df.schema.fields
    exprs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(fields):
        c = _q(f.name)
        exprs += [F.count(c).alias(f"nn{i}"), F.approx_count_distinct(c, rsd).alias(f"ad{i}")]
        if isinstance(f.dataType, _INTEGRAL + _FRACTIONAL):
            x = c.cast("double")
            exprs += [F.avg(x).alias(f"mean{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
        if isinstance(f.dataType, T.StringType):
            exprs += [F.count_if(~c.rlike(INTEGER_TEXT)).alias(f"ni{i}"),
                      F.count_if(~c.rlike(NUMBER_TEXT)).alias(f"nf{i}"),
                      F.count_if(~F.lower(c).isin("true", "false")).alias(f"nb{i}")]
    wide = df.agg(*exprs)
    rows = []
    for i, f in enumerate(fields):
        if isinstance(f.dataType, _INTEGRAL):
            kind = F.lit("Integral")
        elif isinstance(f.dataType, _FRACTIONAL):
            kind = F.lit("Fractional")
        elif isinstance(f.dataType, T.BooleanType):
            kind = F.lit("Boolean")
        elif isinstance(f.dataType, T.StringType):
            kind = (F.when(F.col(f"ni{i}") == 0, F.lit("Integral"))
                     .when(F.col(f"nf{i}") == 0, F.lit("Fractional"))
                     .when(F.col(f"nb{i}") == 0, F.lit("Boolean"))
                     .otherwise(F.lit("String")))
        else:
            kind = F.lit("String")
        kind = F.when(F.col(f"nn{i}") == 0, F.lit("Unknown")).otherwise(kind)
        numeric = isinstance(f.dataType, _INTEGRAL + _FRACTIONAL)
        none = F.lit(None).cast("double")
        rows.append(F.struct(
            F.lit(f.name).alias("column"), kind.alias("data_type"),
            F.try_divide(F.col(f"nn{i}"), F.col("__n")).cast("double").alias("completeness"),
            F.col(f"ad{i}").cast("bigint").alias("approx_distinct"),
            (F.col(f"mean{i}") if numeric else none).alias("mean"),
            (F.col(f"min{i}") if numeric else none).alias("minimum"),
            (F.col(f"max{i}") if numeric else none).alias("maximum"),
        ))
    stats = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    repeats = (_cells(df, [f.name for f in fields]).groupBy("column", "v").agg(F.count(F.lit(1)).alias("k"))
               .groupBy("column").agg(F.max("k").alias("max_k")))
    return (stats.join(F.broadcast(repeats), "column", "left")
                 .select("column", "data_type", "completeness", "approx_distinct",
                         F.coalesce(F.col("max_k") <= 1, F.lit(True)).alias("is_unique"),
                         "mean", "minimum", "maximum"))


def repeated_values(df: DataFrame, columns: Sequence[str], most_single: float = 0.1) -> DataFrame:
    """``column`` and ``value`` for all values of those columns whose values tend to repeat.

    A column counts if at most ``most_single`` of its different values stand in one row only. This follows how
    often values repeat, not how many there are, so a column stays listed as its table grows.
    """
    counts = _cells(df, columns).groupBy("column", "v").agg(F.count(F.lit(1)).alias("k"))
    listed = counts.groupBy("column").agg(F.count_if(F.col("k") == 1).alias("single"), F.count(F.lit(1)).alias("n"))
    listed = listed.filter(F.col("single") <= most_single * F.col("n")).select("column")
    return counts.join(F.broadcast(listed), "column").select("column", F.col("v").alias("value"))  # one row for each column at most


def suggest_constraints(df: DataFrame) -> DataFrame:
    """Propose constraints per column from its profile: completeness, kind, allowed values, sign, uniqueness.

    One row per rule (``column``, ``constraint``, ``description``, ``code``). The rule on allowed values has one row for each
    value, in ``value``, so that it needs no bound on their number.
    """
    shared_root(df.sparkSession)
    prof = profile_columns(df).checkpoint()
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    rules = F.array(
        F.when(F.col("completeness") == 1.0, F.struct(
            F.lit("complete").alias("constraint"),
            F.concat(F.lit("'"), F.col("column"), F.lit("' is not null")).alias("description"),
            F.concat(F.lit(".isComplete(\""), F.col("column"), F.lit("\")")).alias("code"))),
        F.when((F.col("completeness") < 1.0) & (F.col("completeness") > 0), F.struct(
            F.lit("completeness").alias("constraint"),
            F.concat(F.lit("'"), F.col("column"), F.lit("' has less than "),
                     (F.floor((1 - F.col("completeness")) * 100) + 1).cast("string"), F.lit("% missing values")).alias("description"),
            F.concat(F.lit(".hasCompleteness(\""), F.col("column"), F.lit("\", _ >= "),
                     F.format_number(F.floor(F.col("completeness") * 100) / 100, 2), F.lit(")")).alias("code"))),
        F.when(F.col("data_type").isin("Integral", "Fractional", "Boolean"), F.struct(
            F.lit("data_type").alias("constraint"),
            F.concat(F.lit("'"), F.col("column"), F.lit("' has type "), F.col("data_type")).alias("description"),
            F.concat(F.lit(".hasDataType(\""), F.col("column"), F.lit("\", ConstrainableDataTypes."),
                     F.col("data_type"), F.lit(")")).alias("code"))),
        F.when(F.col("minimum") >= 0, F.struct(
            F.lit("non_negative").alias("constraint"),
            F.concat(F.lit("'"), F.col("column"), F.lit("' has no negative values")).alias("description"),
            F.concat(F.lit(".isNonNegative(\""), F.col("column"), F.lit("\")")).alias("code"))),
        F.when(F.col("is_unique") & (F.col("completeness") > 0), F.struct(
            F.lit("unique").alias("constraint"),
            F.concat(F.lit("'"), F.col("column"), F.lit("' is unique")).alias("description"),
            F.concat(F.lit(".isUnique(\""), F.col("column"), F.lit("\")")).alias("code"))),
    )
    found = (prof.select("column", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("r"))
                 .select("column", "r.constraint", "r.description", "r.code", F.lit(None).cast("string").alias("value")))
    if not text:
        return found
    return found.unionByName(repeated_values(df, text).select(
        "column", F.lit("contained_in").alias("constraint"), F.format_string("'%s' may be '%s'", "column", "value").alias("description"),
        F.format_string('.isContainedIn("%s", values)', "column").alias("code"), "value"))


# ---------------------------------------------------------------- statistical report


REPORT_QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


PAIRS_PER_SCAN = 400


def _number(column: str) -> Column:
    """The column as a double, with NaN as NULL."""
    x = _q(column).cast("double")
    return F.when(~F.isnan(x), x)


def _correlations(pairs: Sequence[tuple[str, str]]) -> list[Column]:
    return [F.corr(_number(a), _number(b)).alias(f"c{k}") for k, (a, b) in enumerate(pairs)]


def profile_report(df: DataFrame, bins: int = 10, top: int = 5) -> DataFrame:
    """A statistical profile as ``(section, column, metric, value)`` rows.

    Sections: ``overview`` (rows, duplicate rows), ``quantile`` per numeric column,
    ``histogram`` (equal-width bins between each column's min and max),
    ``top_values`` (the ``top`` most frequent values of each text column) and
    ``correlation`` (Pearson, every pair of numeric columns). NaN counts as missing.
    Quantiles, bounds and the first correlations share one aggregate, further pairs
    take one for every few hundred; the other sections are one grouped count each.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, _INTEGRAL + _FRACTIONAL)]
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    names = ["section", "column", "metric", "value"]
    parts = []

    # Two 64-bit hashes stand for a row, so that only they are shuffled. Hashes skip NULLs, hence the marks for these.
    cells = [_q(c) for c in df.columns]
    marks = F.concat(*[F.when(c.isNull(), "-").otherwise("+") for c in cells])
    distinct_rows = df.groupBy(F.xxhash64(marks, *cells).alias("a"), F.xxhash64(*reversed(cells), marks).alias("b")).agg(F.count(F.lit(1)).alias("k"))
    parts.append(distinct_rows.agg(
        F.sum("k").cast("double").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("k") > 1, F.col("k") - 1)), F.lit(0)).cast("double").alias("dups"),
    ).select(F.explode(F.array(
        F.struct(F.lit("overview").alias("section"), F.lit("*").alias("column"), F.lit("rows").alias("metric"),
                 F.col("rows").alias("value")),
        F.struct(F.lit("overview").alias("section"), F.lit("*").alias("column"),
                 F.lit("duplicate_rows").alias("metric"), F.col("dups").alias("value")),
    )).alias("r")).select("r.*"))

    if numeric:
        probs = F.array(*[F.lit(p) for p in REPORT_QUANTILES])
        exprs, items = [], []
        for i, c in enumerate(numeric):
            x = _number(c)
            exprs += [F.percentile_approx(x, probs, 10000).alias(f"q{i}"), F.min(x).alias(f"lo{i}"),
                      F.max(x).alias(f"hi{i}")]
        every = [(a, b) for k, a in enumerate(numeric) for b in numeric[k + 1:]]
        pairs, further = every[:PAIRS_PER_SCAN], every[PAIRS_PER_SCAN:]
        exprs += _correlations(pairs)
        shared_root(df.sparkSession)
        wide = df.agg(*exprs).checkpoint(eager=True)
        for i, c in enumerate(numeric):
            for j, p in enumerate(REPORT_QUANTILES):
                items.append(F.struct(F.lit("quantile").alias("section"), F.lit(c).alias("column"),
                                      F.lit(f"p{int(p * 100)}").alias("metric"),
                                      F.col(f"q{i}")[j].cast("double").alias("value")))
        parts.append(wide.select(F.explode(F.array(*items)).alias("r")).select("r.*"))

        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), _q(c).cast("double").alias("x")) for i, c in enumerate(numeric)
        ])).alias("c")).select("c.*").filter(F.col("x").isNotNull() & ~F.isnan("x"))
        bounds = wide.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), F.lit(c).alias("column"), F.col(f"lo{i}").alias("lo"),
                     F.col(f"hi{i}").alias("hi")) for i, c in enumerate(numeric)])).alias("b")).select("b.*")
        binned = cells.join(F.broadcast(bounds), "i").select(
            "column", F.least(F.width_bucket("x", "lo", F.col("hi") + F.lit(1e-9) * F.abs("hi") + F.lit(1e-12),
                                             F.lit(bins)), F.lit(bins)).alias("bin"),
            "lo", "hi")
        parts.append(binned.groupBy("column", "bin", "lo", "hi").agg(F.count(F.lit(1)).cast("double").alias("value"))
                     .select(F.lit("histogram").alias("section"), "column",
                             F.concat(F.lit("bin"), F.lpad(F.col("bin").cast("string"), 2, "0"), F.lit(" ["),
                                      F.format_number(F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins, 4),
                                      F.lit(", "),
                                      F.format_number(F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins, 4),
                                      F.lit(")")).alias("metric"),
                             "value"))

        scans = [(wide, pairs)] + [(df.agg(*_correlations(part)), part) for i in range(0, len(further), PAIRS_PER_SCAN)
                                   if (part := further[i:i + PAIRS_PER_SCAN])]
        for scan, part in scans:
            if part:
                parts.append(scan.select(F.explode(F.array(*[
                    F.struct(F.lit("correlation").alias("section"), F.lit(a).alias("column"), F.lit(b).alias("metric"),
                             F.col(f"c{k}").cast("double").alias("value")) for k, (a, b) in enumerate(part)
                ])).alias("r")).select("r.*"))

    if text:
        counts = (_cells(df, text).groupBy("column", "v").agg(F.count(F.lit(1)).alias("k")))
        parts.append(top_per_group(counts, "column", [F.col("k").desc(), F.col("v")], top)
                     .select(F.lit("top_values").alias("section"), "column", F.col("v").alias("metric"),
                             F.col("k").cast("double").alias("value")))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*names)


def top_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, exactly, without ranking a whole group in one task.

    Rows are first ranked within ``(group, hash bucket)`` slices, which spreads a
    group with millions of rows over ``buckets`` tasks; the global top ``k`` is
    among the per-slice top ``k``, so only ``buckets * k`` rows per group reach the
    final ranking.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    sliced = Window.partitionBy(F.col(group), bucket).orderBy(*order)
    local = df.withColumn("__rk", F.row_number().over(sliced)).filter(F.col("__rk") <= k).drop("__rk")
    final = Window.partitionBy(group).orderBy(*order)
    return local.withColumn("__rk", F.row_number().over(final)).filter(F.col("__rk") <= k).drop("__rk")


# ---------------------------------------------------------------- size and diff

_FIXED_WIDTH = {T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8,
                T.IntegerType: 4, T.FloatType: 4, T.DateType: 4, T.BooleanType: 1,
                T.ShortType: 2, T.ByteType: 1}


def estimate_size(df: DataFrame) -> DataFrame:
    """Logical bytes per column (UTF-8 length of text, fixed widths otherwise) and in total, in one pass."""
    exprs = []
    for i, f in enumerate(df.schema.fields):
        c = _q(f.name)
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            e = F.sum(F.octet_length(c))
        else:
            width = next((w for t, w in _FIXED_WIDTH.items() if isinstance(f.dataType, t)), 8)
            e = F.count(c) * F.lit(width)
        exprs.append(F.coalesce(e, F.lit(0)).cast("bigint").alias(f"b{i}"))
    wide = df.agg(*exprs)
    total = None
    for i in range(len(df.columns)):
        total = F.col(f"b{i}") if total is None else total + F.col(f"b{i}")
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"b{i}").alias("bytes")) for i, c in enumerate(df.columns)]
    rows.append(F.struct(F.lit("*").alias("column"), total.alias("bytes")))
    return (wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
                .withColumn("mib", F.col("bytes") / F.lit(1048576.0)))


def diff_tables(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Schema differences and rows present on only one side, as ``(kind, detail, count)`` rows.

    ``schema`` rows name each column missing on a side or typed differently. Rows
    are compared as multisets over the shared columns (one grouping on the
    row content counts them up for one side and down for the other), each distinct differing row reported once with
    how many extra copies the side holds.
    """
    a_types = {f.name: f.dataType for f in actual.schema.fields}
    e_types = {f.name: f.dataType for f in expected.schema.fields}
    spark = actual.sparkSession
    schema_rows = []
    for name in list(e_types) + [n for n in a_types if n not in e_types]:
        if name not in a_types:
            schema_rows.append(("schema", f"column {name} missing from actual", 1))
        elif name not in e_types:
            schema_rows.append(("schema", f"column {name} missing from expected", 1))
        elif a_types[name] != e_types[name]:
            schema_rows.append(("schema", f"column {name}: actual {a_types[name].simpleString()}, "
                                          f"expected {e_types[name].simpleString()}", 1))
    schema = spark.createDataFrame(schema_rows, "kind string, detail string, count bigint")
    shared = [n for n in e_types if n in a_types]

    def side(df: DataFrame, step: int) -> DataFrame:
        return df.select(*[_q(n).cast("string").alias(n) for n in shared], F.lit(step).alias("__step"))

    extra = side(actual, 1).unionByName(side(expected, -1)).groupBy(*[_q(n) for n in shared]).agg(F.sum("__step").alias("__extra"))
    rows = extra.filter("__extra != 0").select(
        F.when(F.col("__extra") > 0, "only_in_actual").otherwise("only_in_expected").alias("kind"),
        F.to_json(F.struct(*[_q(n) for n in shared])).alias("detail"), F.abs("__extra").alias("count"))
    return schema.unionByName(rows)
