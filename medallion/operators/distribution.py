"""Distribution drift: batches whose values lie differently from a baseline batch, though schema and NULLs look alike.

One scan reduces every batch to a quantile sketch per numeric field and a count per value of the others. Sketches merge, so a
batch of any size is spread over all tasks, and the comparisons read only the small result.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.session import shared_dir

#: Sketch size (ranks are off by about 0.002) and the number of quantiles by which two sketches are compared.
SKETCH_SIZE, STEPS = 2000, 500


def _greatest_gap(a: Column, b: Column) -> Column:
    """Greatest difference, over all x, between the shares of values up to x in two lists of ``STEPS`` quantiles."""
    up_to = lambda quantiles, x: F.size(F.filter(quantiles, lambda v: v <= x))
    return F.array_max(F.transform(F.array_distinct(F.concat(a, b)), lambda x: F.abs(up_to(a, x) - up_to(b, x)))) / STEPS


def distribution_drift(rows: DataFrame, batch: Column, numbers: Mapping[str, Column], values: Mapping[str, Column],
                       baseline: date, least: float = 0.1) -> DataFrame:
    """Per batch after ``baseline`` and field: how many values it has, their distance from the baseline's, and if they drifted.

    ``numbers`` are compared by the greatest difference between the shares of values up to any x (NULL and NaN left out),
    ``values`` by half the sum of the differences between their shares (NULL is a value). A field drifted if its distance is at
    least ``least`` and more than chance explains at a level of one percent. Without values on both sides the
    distance is NULL.
    """
    shared_dir(rows.sparkSession)
    number = {f: F.when(~F.isnan(c.cast("double")), c.cast("double")) for f, c in numbers.items()}
    entries = [F.struct(F.lit(f).alias("field"), F.lit(True).alias("is_number"), F.lit(None).cast("string").alias("value"),
                        c.alias("number")) for f, c in number.items()]
    entries += [F.struct(F.lit(f).alias("field"), F.lit(False).alias("is_number"), c.cast("string").alias("value"),
                         F.lit(None).cast("double").alias("number")) for f, c in values.items()]
    counted = (rows.select(batch.alias("batch"), F.inline(F.array(*entries))).where("batch IS NOT NULL")
               .groupBy("batch", "field", "is_number", "value")
               .agg(F.count_if(~F.col("is_number") | F.col("number").isNotNull()).alias("n"),
                    F.kll_sketch_agg_double("number", F.lit(SKETCH_SIZE)).alias("sketch"))
               .withColumn("quantiles", F.when(F.col("is_number") & (F.col("n") > 0), F.kll_sketch_get_quantile_double(
                   "sketch", F.array(*[F.lit((k + 1) / STEPS) for k in range(STEPS)])))).drop("sketch").checkpoint())
    first = F.col("batch") == F.lit(baseline)
    totals = counted.groupBy("batch", "field").agg(F.sum("n").alias("n"))
    base_totals = totals.where(first).select("field", F.col("n").alias("m"))
    later = totals.where(F.col("batch") > F.lit(baseline)).join(base_totals, "field", "left")

    base = counted.where(first).select("field", F.col("value").alias("base_value"), F.col("n").alias("base_n"),
                                       F.col("quantiles").alias("base_quantiles"))
    pairs = (counted.join(later.withColumnRenamed("n", "total"), ["batch", "field"]).where("total > 0 AND m > 0").alias("c")
             .join(base.alias("b"), (F.col("c.field") == F.col("b.field")) & F.col("value").eqNullSafe(F.col("base_value")), "left"))
    share, base_share = F.col("n") / F.col("total"), F.coalesce("base_n", F.lit(0)) / F.col("m")
    distances = (pairs.groupBy("batch", "c.field").agg(
        F.first(F.when(F.col("is_number"), _greatest_gap(F.col("quantiles"), F.col("base_quantiles")))).alias("gap"),
        ((F.sum(F.abs(share - base_share)) + 1 - F.sum(base_share)) / 2).alias("moved"))
        .select("batch", "field", F.coalesce("gap", "moved").alias("distance")))
    chance = 1.63 * F.sqrt(1 / F.col("n") + 1 / F.col("m"))
    return (later.join(distances, ["batch", "field"], "left")
            .select(F.col("batch").alias("batch_month"), "field", F.col("n").cast("bigint").alias("value_count"), "distance",
                    F.when(F.col("distance").isNotNull(), (F.col("distance") >= least) & (F.col("distance") >= chance))
                    .alias("drifted")))
