"""Which columns of a table determine others, up to a small share of broken rows, and the values that break it."""

from __future__ import annotations

from collections.abc import Container
from decimal import Decimal
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.functions.columns import q, row_fingerprint
from medallion.session import scratch_path, sent_if_small, shared_dir

#: The first look at a candidate takes one row in this many, and all rows of one determinant value in this many.
SLICE = 16

#: A determinant is dealt out by value if none of its values has more than one row in this many.
EVEN = 100

FOUND = "determinant array<string>, dependent string, violations bigint"
_Sets = dict[tuple[int, ...], list[int]]


def _coded(df: DataFrame) -> DataFrame:
    """Exact copies once, each row with two hashes of every column; stored, as every level reads it again."""
    codes = [row_fingerprint(df, [c]) for c in df.columns]
    path = scratch_path(df.sparkSession, "dependency_codes")
    df.distinct().select(F.struct("*").alias("row"), F.array(*[a for a, _ in codes]).alias("a"),
                         F.array(*[b for _, b in codes]).alias("b")).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _commonest(coded: DataFrame, width: int) -> list[int]:
    """Per column, how many rows have its commonest value."""
    values = coded.select(F.posexplode("a").alias("c", "v")).groupBy("c", "v").count()
    most = {r["c"]: r["n"] for r in values.groupBy("c").agg(F.max("count").alias("n")).collect()}
    return [most.get(c, 0) for c in range(width)]


def _tasks(wanted: _Sets, only: Container[tuple[int, ...]]) -> Column:
    """One entry per determinant in ``only``: its number ``x`` in ``wanted``, its columns' places and those of its dependents."""
    places = lambda numbers: F.array(*map(F.lit, numbers))
    return F.explode(F.array(*[F.struct(F.lit(i).alias("x"), places(x).alias("columns"), places(ys).alias("dependents"))
                               for i, (x, ys) in enumerate(wanted.items()) if x in only])).alias("task")


def _set_code(half: str) -> Column:
    return F.xxhash64(F.transform("task.columns", lambda c: F.get(half, c)))


def _groups(coded: DataFrame, wanted: _Sets, sliced: bool, even: set[tuple[int, ...]]) -> DataFrame:
    """Per determinant ``x``, its value (``xa``, ``xb``) and dependent ``y``: rows, and rows with the commonest value of ``y``.

    Rows of the determinants in ``even`` are dealt out once, by value, with all their dependents. The others have values
    with too many rows for one task, so their rows are counted before they are dealt out.
    """
    codes = lambda half: F.transform("task.dependents", lambda y: F.get(half, y))
    parts = []
    for by_value in (True, False):
        only = {x for x in wanted if (x in even) == by_value}
        if not only:
            continue
        rows = coded.select("a", "b", _tasks(wanted, only)).withColumns({"xa": _set_code("a"), "xb": _set_code("b")})
        if sliced:
            rows = rows.where((F.pmod("xa", F.lit(SLICE)) == 0) | (F.pmod(F.xxhash64("a"), F.lit(SLICE)) == 0))
        rows = rows.select("task.x", "xa", "xb", F.col("task.dependents").alias("y"), codes("a").alias("ya"), codes("b").alias("yb"))
        if by_value:
            rows = rows.repartition("x", "xa", "xb")
        pairs = rows.select("x", "xa", "xb", F.inline(F.arrays_zip("y", "ya", "yb")))
        counted = pairs.groupBy("x", "xa", "xb", "y", "ya", "yb").agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.groupBy("x", "xa", "xb", "y").agg(F.sum("n").alias("held"), F.max("n").alias("kept")))
    return reduce(DataFrame.unionByName, parts)


def _violations(groups: DataFrame, wanted: _Sets) -> dict[tuple[tuple[int, ...], int], int]:
    """Least rows to remove per candidate; one number for each, whatever the table's size."""
    sets = list(wanted)
    found = {(x, y): 0 for x, ys in wanted.items() for y in ys}
    for r in groups.groupBy("x", "y").agg(F.sum(F.col("held") - F.col("kept")).alias("n")).collect():
        found[sets[r["x"]], r["y"]] = r["n"]
    return found


def _by_set(candidates) -> _Sets:
    wanted: _Sets = {}
    for x, y in candidates:
        wanted.setdefault(x, []).append(y)
    return wanted


def _breaking_values(coded: DataFrame, names: list[str], broken: DataFrame, wanted: _Sets,
                     only: Container[tuple[int, ...]]) -> DataFrame:
    """The values, as text, of the determinants in ``only`` behind the codes of ``broken`` (``x``, ``xa``, ``xb``, ``y``)."""
    named, texts = F.array(*map(F.lit, names)), F.array(*[F.col("row")[c].cast("string") for c in names])
    values = coded.select("a", "b", texts.alias("texts"), _tasks(wanted, only)).select(
        "task.x", _set_code("a").alias("xa"), _set_code("b").alias("xb"), "task.columns",
        F.transform("task.columns", lambda c: F.get("texts", c)).alias("values"))
    return (values.join(sent_if_small(broken), ["x", "xa", "xb"]).groupBy("x", "xa", "xb", "y")
            .agg(*[F.any_value(c).alias(c) for c in ("columns", "values", "held", "kept")])
            .select(F.transform("columns", lambda c: F.get(named, c)).alias("determinant"),
                    F.get(named, F.col("y")).alias("dependent"), "values", F.col("held").alias("rows"),
                    F.col("kept").alias("agreeing_rows")))


def column_dependencies(df: DataFrame, exceptions_path: str, tolerance: str = "0.01", widest: int = 2) -> DataFrame:
    """The smallest column sets, of up to ``widest`` columns, that determine another column.

    Exact copies count once. ``violations`` is the least number of rows to remove so that rows equal in the determinant are
    equal in the dependent; it may be ``tolerance`` of all rows. NULL equals only NULL. The values of each determinant
    whose rows differ are written to ``exceptions_path``. An empty table breaks nothing, so each column determines all
    others there.

    Sets are searched by size. A set is not tried for a column that a part of it determines, nor after a slice of the rows
    already needs too many removals, as the whole table needs no fewer. So each size reads the coded rows twice at most.
    """
    spark, names = df.sparkSession, df.columns
    shared_dir(spark)
    coded = _coded(df)
    rows = coded.count()
    most = Decimal(tolerance) * rows
    commonest = _commonest(coded, len(names))
    found: dict[tuple[tuple[int, ...], int], int] = {}
    exceptions = None
    for size in range(1, widest + 1):
        wanted = _by_set((x, y) for x in combinations(range(len(names)), size) for y in range(len(names))
                         if y not in x and not any((part, y) in found for k in range(1, size) for part in combinations(x, k)))
        even = {x for x in wanted if min(commonest[c] for c in x) * EVEN <= rows}
        for sliced in (True, False):
            if not wanted:
                break
            groups = _groups(coded, wanted, sliced, even)
            if not sliced:
                groups = groups.where("kept < held").checkpoint()
            passed = {c: n for c, n in _violations(groups, wanted).items() if n <= most}
            if not sliced:
                found |= passed
                sets = list(wanted)
                reported = F.array(*[F.lit(f"{sets.index(x)}:{y}") for x, y in passed] or [F.lit("")])
                broken = groups.where(F.array_contains(reported, F.concat_ws(":", "x", "y")))
                values = _breaking_values(coded, names, broken, wanted, {x for (x, _), n in passed.items() if n} or wanted)
                exceptions = values if exceptions is None else exceptions.unionByName(values)
            wanted = _by_set(passed)
    if exceptions is not None:
        exceptions.write.parquet(exceptions_path)
    return spark.createDataFrame([(sorted(names[c] for c in x), names[y], n) for (x, y), n in found.items()], FOUND)
