"""Parquet tables laid out so that a filter on either of two columns reads few files."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.functions.columns import ntz_literal, q
from medallion.session import sent_if_small

#: Parts per column at least, so that a value of either column is found in about a twelfth of the files.
LEAST_SIDE = 12


def _part(value: Column, marks: Column, parts: int, chance: Column) -> Column:
    """The part, from 0, that ``value`` lies in between the ascending ``marks``.

    A value that fills several parts is spread over them by ``chance``. So is NULL over all parts, as it widens no range.
    """
    below = F.size(F.filter(marks, lambda m: m < value))
    upto = F.size(F.filter(marks, lambda m: m <= value))
    return F.when(value.isNull() | marks.isNull(), F.pmod(chance, F.lit(parts))).otherwise(
        below + F.pmod(chance, upto - below + 1)).cast("int")


def write_clustered(df: DataFrame, path: str, first: str, second: str, rows_per_file: int = 2_000_000) -> None:
    """Write all rows of ``df`` as a grid of files: strips of equal size by ``first``, each cut by ``second``.

    The limits come from quantile sketches, so files have nearly equal numbers of rows however skewed the columns are.
    Tables under 1,000 rows get fewer files. Inside a file rows are sorted, which narrows its row groups as well.
    """
    rows = df.count()
    side = max(1, min(max(LEAST_SIDE, math.ceil(math.sqrt(rows / rows_per_file))), math.ceil(math.sqrt(rows / 7))))
    shares = F.array(*[F.lit(k / side) for k in range(1, side)]) if side > 1 else F.array(F.lit(0.5))
    marks = lambda value: F.percentile_approx(value, shares, max(10_000, 100 * side))
    # The row's place in the scan, so that copies of one row are spread as well.
    place = F.monotonically_increasing_id()
    whole = df.select(F.struct("*").alias("row"), q(first).alias("u"), q(second).alias("v"), F.xxhash64(place).alias("c"),
                      F.xxhash64(place, F.lit(1)).alias("d"))
    # One value per strip, whatever the table's size.
    found = df.agg(marks(q(first))).first()[0]
    limits = (F.array(*[ntz_literal(m) if isinstance(m, datetime) else F.lit(m) for m in found]) if found
              else F.lit(None).cast(f"array<{dict(df.dtypes)[first]}>"))
    placed = whole.withColumn("strip", _part(F.col("u"), limits, side, F.col("c")))
    # One value per file of the table.
    cuts = sent_if_small(placed.groupBy("strip").agg(marks(F.col("v")).alias("second_marks")))
    cell = F.col("strip") * side + _part(F.col("v"), F.col("second_marks"), side, F.col("d"))
    (placed.join(cuts, "strip").select("row", "u", "v", cell.cast("int").alias("cell"))
     .repartitionById(side * side, "cell").sortWithinPartitions("u", "v").select("row.*").write.parquet(path))
