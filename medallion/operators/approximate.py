"""Approximate aggregates for dashboards over full histories, and reproducible samples.

Sketches (DataSketches HyperLogLog for distinct counts, Greenwald-Khanna
summaries for quantiles) are merged map-side, so the shuffle carries one
compact sketch per group and task regardless of how many rows or how skewed
the groups are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallion.functions.columns import q


def approx_distinct_daily(df: DataFrame, ts: str, entity: str, lg_k: int = 16) -> DataFrame:
    """Exact rows and estimated distinct ``entity`` per day of ``ts``.

    A DataSketches HLL sketch with 2^lg_k buckets has a relative standard
    error of about 0.4% at the default, so large days land within 2% with a
    wide margin; small days stay in the sketch's exact list mode. Sketches
    ignore order and copies.
    """
    rows = df.where(q(ts).isNotNull() & q(entity).isNotNull())
    return rows.groupBy(F.to_date(q(ts)).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(q(entity), lg_k)).cast("bigint").alias("approx_users"))


def approx_quantiles(df: DataFrame, group: Column, value: str, levels: Mapping[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count of finite values and approximate quantiles (rank error ≤ 1/accuracy)."""
    rows = df.where(q(value).isNotNull() & ~F.isnan(q(value))).select(group.alias("_g"), q(value).alias("_v"))
    names = list(levels)
    out = rows.groupBy("_g").agg(
        F.count(F.lit(1)).cast("bigint").alias("values_counted"),
        F.percentile_approx("_v", [levels[n] for n in names], accuracy).alias("_q"))
    return out.select(F.col("_g"), "values_counted",
                      *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the rows with a non-NULL key, with counts and rank.

    Counts are exact: a grouped count with partial aggregation moves one
    row per key and task, and the total comes from one small aggregate.
    """
    rows = df.where(q(key).isNotNull())
    total = rows.agg(F.count(F.lit(1))).first()[0]
    counts = rows.groupBy(q(key).alias(key)).agg(F.count(F.lit(1)).cast("bigint").alias("approx_rows"))
    hot = counts.where(F.col("approx_rows") >= F.lit(share * total))
    # The reported set has at most 1/share rows, so a global window over it is small.
    order = Window.orderBy(F.col("approx_rows").desc(), F.col(key).asc())
    ranked = hot.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select(key, "approx_rows", "rank")


def seeded_uniform(seed: int, identity: list[Column]) -> Column:
    """A value in [0, 1) drawn from a hash of the seed and a row's identity."""
    scale = 1 << 53
    return F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(scale)) / F.lit(float(scale))


def stratified_sample(df: DataFrame, stratum: Column, fractions: Mapping[str, float] | float,
                      seed: int, identity: list[Column] | None = None) -> DataFrame:
    """Keep each row independently with its stratum's probability (Bernoulli sampling).

    With ``identity`` (columns that tell every row occurrence apart, such as
    the file path and row index of a scan) the draw is a seeded hash of it,
    so the same input and seed give the same sample however Spark splits the
    files. Without it the draw is ``rand(seed)``, stable for the same splits.
    """
    draw = seeded_uniform(seed, identity) if identity else F.rand(seed)
    tagged = df.withColumn("stratum", stratum)
    if isinstance(fractions, Mapping):
        rate = F.coalesce(F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(v))])
                          [F.col("stratum")], F.lit(0.0))
    else:
        rate = F.lit(float(fractions))
    return tagged.withColumn("_draw", draw).where(F.col("_draw") < rate).drop("_draw")


# --- reference SQL (DuckDB) over the raw record feed ---------------------------------------------

# Accounts holding at least one percent of the rows with an account, with their exact counts and rank.
HEAVY_HITTERS_SQL = """
WITH u AS (SELECT user_id, count(*) AS n FROM raw_records WHERE user_id IS NOT NULL GROUP BY user_id),
     t AS (SELECT sum(n) AS total FROM u)
SELECT user_id, n::BIGINT AS approx_rows, row_number() OVER (ORDER BY n DESC, user_id)::INTEGER AS rank
FROM u, t WHERE n >= 0.01 * total
"""
