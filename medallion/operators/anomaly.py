"""Record anomaly scores: unusual amounts, arrival timing and attribute shapes.

Each component is a robust z-score or a rarity measured against the
record's peers, computed from small per-group statistics (approximate
medians and spreads, shape frequencies) that are joined back to the rows.
The statistics tables have one row per category or per month and shape. They
are broadcast after their size is checked, so the feed itself is not shuffled
on keys that have few values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.functions.columns import hours_between, is_json_object, q
from medallion.session import sent_if_small

# A robust z-score above this marks the component as unusual.
Z_LIMIT = 4.0
# An attribute key set seen in less than this share of its month is unusual.
RARE_SHARE = 0.01


def _robust_stats(values: DataFrame, group: str, value: str, prefix: str) -> DataFrame:
    """Approximate median and median absolute deviation per group, in two aggregations."""
    med = values.groupBy(group).agg(F.percentile_approx(value, 0.5, 10_000).alias(f"{prefix}_med"))
    dev = (values.join(med, group)
           .groupBy(group).agg(F.percentile_approx(F.abs(F.col(value) - F.col(f"{prefix}_med")), 0.5, 10_000)
                               .alias(f"{prefix}_mad")))
    return med.join(dev, group)


def _robust_z(value: str, prefix: str):
    spread = F.greatest(F.col(f"{prefix}_mad") * 1.4826, F.lit(1e-9))
    return F.abs(F.col(value) - F.col(f"{prefix}_med")) / spread


def anomaly_scores(raw: DataFrame) -> DataFrame:
    """Per raw row: amount, lag and attribute-shape anomaly measures, an overall score and the reasons."""
    rows = raw.select(
        q("id"), q("timestamp"), q("source_file"), q("ingested_at"),
        F.coalesce(q("category"), F.lit("other")).alias("category"),
        F.when(~F.isnan(q("amount")), q("amount")).alias("amount"),
        F.trunc(F.to_date(q("timestamp")), "month").alias("month"),
        (F.signum(hours_between(q("timestamp"), q("ingested_at")))
         * F.log1p(F.abs(hours_between(q("timestamp"), q("ingested_at"))))).alias("log_lag"),
        F.when(is_json_object(q("attrs")),
               F.array_join(F.array_sort(F.json_object_keys(q("attrs"))), ",")).alias("attr_keys"))
    amount_stats = _robust_stats(rows.where(F.col("amount").isNotNull()), "category", "amount", "amt")
    # The table-wide lag statistics are two numbers: computed once and used as literals.
    lags = rows.where(F.col("log_lag").isNotNull()).withColumn("_all", F.lit(0))
    lag = _robust_stats(lags, "_all", "log_lag", "lag").first()
    lag_med, lag_mad = (lag["lag_med"], lag["lag_mad"]) if lag is not None else (0.0, 0.0)
    shapes = rows.where(F.col("attr_keys").isNotNull()).groupBy("month", "attr_keys").agg(
        F.count(F.lit(1)).alias("shape_rows"))
    shapes = sent_if_small(shapes)
    month_rows = shapes.groupBy("month").agg(F.sum("shape_rows").alias("month_rows"))
    shapes = sent_if_small(shapes.join(month_rows, "month"))
    joined = (rows.join(sent_if_small(amount_stats), "category", "left")
              .withColumns({"lag_med": F.lit(lag_med), "lag_mad": F.lit(lag_mad)})
              .join(shapes, ["month", "attr_keys"], "left"))
    scored = joined.select(
        "id", "timestamp", "source_file", "ingested_at", "category", "amount",
        _robust_z("amount", "amt").alias("amount_z"),
        _robust_z("log_lag", "lag").alias("lag_z"),
        (F.col("shape_rows") / F.col("month_rows")).alias("attr_shape_share"))
    reasons = F.array_compact(F.array(
        F.when(F.col("amount_z") > Z_LIMIT, F.lit("amount")),
        F.when(F.col("lag_z") > Z_LIMIT, F.lit("arrival_lag")),
        F.when(F.col("attr_shape_share") < RARE_SHARE, F.lit("attribute_shape"))))
    overall = F.greatest(F.coalesce(F.col("amount_z") / Z_LIMIT, F.lit(0.0)),
                         F.coalesce(F.col("lag_z") / Z_LIMIT, F.lit(0.0)),
                         F.coalesce(F.lit(RARE_SHARE) / F.greatest(F.col("attr_shape_share"), F.lit(1e-9)),
                                    F.lit(0.0)))
    return scored.withColumn("anomaly_score", overall).withColumn("reasons", reasons)
