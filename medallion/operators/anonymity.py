"""Extracts in which every row shares its generalised values with a least number of people."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medallion.functions.columns import q
from medallion.session import scratch_path, shared_dir

#: Groups with more rows are cut by Spark, one cut for all of them at a time; smaller ones are finished inside one task.
MOST_ROWS = 500_000

_GROUP = ["within", "path"]


def _limits(people: np.ndarray, values: np.ndarray, least: int) -> tuple[int, int] | None:
    """(low, high) such that exactly the cuts after v with low <= v < high leave ``least`` people on both sides."""
    order = np.lexsort((values, people))
    people, values = people[order], values[order]
    first = np.flatnonzero(np.append(True, people[1:] != people[:-1]))
    if len(first) < least:
        return None
    low = np.partition(values[first], least - 1)[least - 1]
    high = np.partition(values[np.append(first[1:], len(values)) - 1], -least)[-least]
    return (low, high) if low < high else None


def finest_groups(people: np.ndarray, columns: Sequence[np.ndarray], least: int) -> np.ndarray:
    """A group number per row: no group can be cut by a column's value with ``least`` people on both sides."""
    groups, waiting, done = np.zeros(len(people), dtype=np.int64), [np.arange(len(people))], 0
    while waiting:
        rows = waiting.pop()
        best = None
        for column in columns:
            values = column[rows]
            limits = _limits(people[rows], values, least)
            if limits:
                middle = np.partition(values, len(values) // 2)[len(values) // 2]
                at = limits[0] if middle < limits[0] else middle if middle < limits[1] else values[values < limits[1]].max()
                left = values <= at
                even = min(left.sum(), (~left).sum())
                if best is None or even > best[0]:
                    best = even, left
        if best is None:
            groups[rows] = done
            done += 1
        else:
            waiting += [rows[best[1]], rows[~best[1]]]
    return groups


def _nth_person(ends: DataFrame, column: str, least: int, largest: bool) -> DataFrame:
    """Per group the ``least``-th smallest first value, or largest last value, that a person has in ``column``."""
    name = f"{column}_{'high' if largest else 'low'}"
    order = F.col(name).desc() if largest else F.col(name)
    place = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(order))
    return ends.withColumn("place", place).where(F.col("place") == least).select(*_GROUP, name)


def _cut_large(rows: DataFrame, large: DataFrame, least: int) -> DataFrame:
    """The rows of the ``large`` groups, each cut once; ``final`` where no column allows a cut."""
    held = rows.join(large, _GROUP)
    ends = held.groupBy(*_GROUP, "person").agg(*[f(c).alias(f"{c}_{n}") for c in ("u", "v")
                                                 for f, n in ((F.min, "low"), (F.max, "high"))])
    cuts = held.groupBy(*_GROUP).agg(*[F.percentile_approx(c, 0.5).alias(f"{c}_middle") for c in ("u", "v")])
    for column in ("u", "v"):
        for largest in (False, True):
            cuts = cuts.join(_nth_person(ends, column, least, largest), _GROUP, "left")
    right, even = {}, {}
    for c in ("u", "v"):
        low, high, middle = (F.col(f"{c}_{n}") for n in ("low", "high", "middle"))
        # Up to the middle if that is allowed, else the nearest cut that is.
        side = F.when(middle < low, F.col(c) > low).when(middle < high, F.col(c) > middle).otherwise(F.col(c) >= high)
        right[c], even[c] = F.when(low < high, side), (low <= middle) & (middle < high)
    chosen = F.when(even["u"], right["u"]).when(even["v"], right["v"]).otherwise(F.coalesce(right["u"], right["v"]))
    return held.join(cuts, _GROUP).withColumn("right", chosen).select(
        "within", F.concat("path", F.coalesce(F.col("right").cast("int").cast("string"), F.lit(""))).alias("path"), "person", "u",
        "v", "kept", F.col("right").isNull().alias("final"))


def anonymous_extract(df: DataFrame, path: str, within: str, person: str, ranges: dict[str, tuple[str, str]],
                      kept: Sequence[str] = (), least: int = 10, most_rows: int = MOST_ROWS) -> DataFrame:
    """Write rows whose two ``ranges`` columns are widened until at least ``least`` people share them; returns a summary.

    ``ranges`` names both columns and, for each, the names of its lower and upper bound. Rows with the same ``within`` and
    bounds form a group. Groups do not overlap, and none could be cut in two by a value of either column, so no detail is
    given away needlessly. Rows whose ``within`` value has too few people in all are left out, and so are rows with a NULL
    person or range value, as they lie in no range.

    The summary has one row per ``within`` value: groups, rows and the mean width of both ranges in a group.
    """
    spark = df.sparkSession
    shared_dir(spark)
    (u, u_names), (v, v_names) = ranges.items()
    waiting = df.select(q(within).alias("within"), F.lit("").alias("path"), q(person).alias("person"), q(u).alias("u"),
                        q(v).alias("v"), F.struct(*[q(c).alias(c) for c in kept] or [F.lit(0).alias("none")]).alias("kept"),
                        F.lit(False).alias("final")).where("person IS NOT NULL AND u IS NOT NULL AND v IS NOT NULL")
    waiting = waiting.withColumn("within", F.struct("within"))  # A struct is never NULL, so NULL is a group in joins, too.
    parts: list[DataFrame] = []
    while True:
        large = waiting.where("NOT final").groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("n")).where(
            F.col("n") > most_rows).drop("n").checkpoint()
        parts.append(waiting.where("NOT final").join(large, _GROUP, "left_anti"))
        if large.isEmpty():
            break
        waiting = _cut_large(waiting.where("NOT final"), large, least).checkpoint()
        parts.append(waiting.where("final"))

    def finish(rows: pa.Table) -> pa.Table:
        people, *columns = (np.unique(rows[c].to_numpy(), return_inverse=True)[1] for c in ("person", "u", "v"))
        found = finest_groups(people, columns, least)
        paths = pa.array([f"{path}:{group}" for path, group in zip(rows["path"].to_pylist(), found.tolist(), strict=True)])
        return rows.set_column(rows.schema.get_field_index("path"), "path", paths)

    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    finished = (every.where("NOT final").groupBy(*_GROUP).applyInArrow(finish, every.schema)
                .unionByName(every.where("final")))
    staged = scratch_path(spark, "anonymous_groups")
    finished.write.parquet(staged)
    finished = spark.read.parquet(staged)
    bounds = finished.groupBy(*_GROUP).agg(
        F.count_distinct("person").alias("people"), F.min("u").alias(u_names[0]), F.max("u").alias(u_names[1]),
        F.min("v").alias(v_names[0]), F.max("v").alias(v_names[1])).where(F.col("people") >= least)
    names = [*u_names, *v_names]
    finished.join(bounds, _GROUP).select(F.col("within.within").alias(within), *[F.col("kept")[c].alias(c) for c in kept],
                                         *names).write.parquet(path)
    width = lambda low, high: F.avg(F.col(high).cast("double") - F.col(low).cast("double"))
    days = {n: F.unix_date(n) if dict(df.dtypes)[c] == "date" else q(n) for c, pair in ranges.items() for n in pair}
    groups = spark.read.parquet(path).groupBy(within, *names).agg(F.count(F.lit(1)).alias("rows")).withColumns(days)
    return groups.groupBy(within).agg(F.count(F.lit(1)).alias("groups"), F.sum("rows").alias("rows"),
                                      width(*u_names).alias(f"{u}_width"), width(*v_names).alias(f"{v}_width"))
