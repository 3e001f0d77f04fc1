"""Gold-layer aggregates: rollups, a star schema, entity features and rankings.

Inputs that must be free of exact duplicate rows are de-duplicated on row
fingerprints while carrying only the columns the aggregate needs
(``distinct_rows_projected``), so wide free-text columns never cross a
shuffle. Money is summed as decimals, exact to the cent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from medallion.functions.columns import money, ntz_literal, q, trim_lower
from medallion.operators.clean import distinct_rows_projected
from medallion.session import shared_dir


def rollup_levels(keys: Sequence[str]) -> Column:
    """Rollup level: 0 with every key, up to len(keys) for the grand total."""
    level = None
    for k in keys:
        g = F.grouping(k).cast("int")
        level = g if level is None else level + g
    return level


def rollup_aggregate(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Measures by ``keys`` with every rollup subtotal and the grand total.

    ``level`` tells rolled-up NULLs apart from NULL data: it counts the
    rolled-up keys, from 0 (all present) to ``len(keys)``.
    """
    out = df.rollup(*keys).agg(rollup_levels(keys).alias("level"), *[c.alias(n) for n, c in measures.items()])
    return out.select("level", *keys, *measures.keys())


def records_rollup(raw: DataFrame) -> DataFrame:
    """Records by region, category and month, with subtotals and a grand total."""
    rows = distinct_rows_projected(raw, [
        q("region"),
        F.coalesce(q("category"), F.lit("other")).alias("category"),
        F.trunc(F.to_date(q("timestamp")), "month").alias("month"),
        F.coalesce(money(q("amount")), F.lit(0).cast("decimal(38,2)")).alias("amount"),
        q("user_id"),
    ])
    keys = ["region", "category", "month"]
    out = rollup_aggregate(rows, keys, {
        "record_count": F.count(F.lit(1)).cast("bigint"),
        "total_amount": F.sum("amount").cast("decimal(38,2)"),
        "distinct_users": F.count_distinct("user_id").cast("bigint"),
    })
    return out.select(
        "level", *keys, "record_count", "total_amount",
        (F.col("total_amount").cast("double") / F.col("record_count")).alias("avg_amount"),
        "distinct_users")


def member_key(dimension: str, member: Column) -> Column:
    """Stable surrogate key: first 16 hex characters of SHA-256 of 'dimension|member'."""
    return F.substring(F.sha2(F.concat(F.lit(dimension + "|"), member), 256), 1, 16)


def record_dimensions() -> dict[str, Column]:
    """Dimension members of a cleaned record, by dimension name."""
    status = trim_lower(q("status"))
    return {
        "category": F.coalesce(trim_lower(q("category")), F.lit("other")),
        "status": F.when(status.isNull() | (status == ""), F.lit("unknown")).otherwise(status),
        "region": F.coalesce(q("region"), F.lit("unknown")),
        "day": F.coalesce(F.date_format(F.to_date(q("timestamp")), "yyyy-MM-dd"), F.lit("unknown")),
    }


def star_schema(raw: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fact table (id, timestamp, user_id, amount and one key per dimension) and dimension tables.

    Keys are content hashes, so facts and dimensions are built independently
    without a lookup join, and the same member gets the same key in every run.
    The de-duplicated facts are checkpointed once to the shared checkpoint
    folder and read twice: for the fact table and for all dimensions.
    """
    shared_dir(raw.sparkSession)
    dims = record_dimensions()
    facts = distinct_rows_projected(raw, [
        q("id"), q("timestamp"), q("user_id"), q("amount"),
        *[c.alias(f"{n}_member") for n, c in dims.items()]]).checkpoint(eager=True)
    fact = facts.select("id", "timestamp", "user_id", "amount",
                        *[member_key(n, F.col(f"{n}_member")).alias(f"{n}_key") for n in dims])
    # All dimensions' members are counted in one pass over the facts; the result has a row per member.
    stacked = facts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("dimension"), F.col(f"{n}_member").alias("member")) for n in dims])))
    members = stacked.groupBy("dimension", "member").agg(F.count(F.lit(1)).cast("bigint").alias("fact_rows")).checkpoint()
    tables = {
        n: members.where(F.col("dimension") == n)
        .select("dimension", "member", member_key(n, F.col("member")).alias("member_key"), "fact_rows")
        for n in dims
    }
    return fact, tables


def dimension_members(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All dimension tables stacked into one (dimension, member, key, fact rows) frame."""
    frames = list(tables.values())
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def write_star_schema(fact: DataFrame, tables: Mapping[str, DataFrame], path: str) -> None:
    """One Parquet table per dimension and the fact table, under ``path``."""
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{path}/dim_{name}")
    fact.write.mode("overwrite").parquet(f"{path}/fact_records")


def entity_features(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Recency, frequency and monetary features per account from rows before ``as_of``."""
    cutoff = ntz_literal(as_of)
    rows = raw.where(q("user_id").isNotNull() & (q("timestamp") < cutoff))
    rows = distinct_rows_projected(rows, [q("user_id"), q("id"), q("timestamp"), money(q("amount")).alias("m")])
    per_user = rows.groupBy("user_id").agg(
        F.max("timestamp").alias("last_seen"),
        F.min("timestamp").alias("first_seen"),
        F.count_distinct("id").cast("bigint").alias("frequency"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("decimal(38,2)").alias("monetary"))
    return per_user.select(
        "user_id",
        F.datediff(F.lit(as_of.date()), F.to_date("last_seen")).cast("int").alias("recency_days"),
        "frequency", "monetary", "first_seen", "last_seen")


def activity_daily(raw: DataFrame) -> DataFrame:
    """Per (account, day): rows, distinct ids, exact amount total and failure share."""
    rows = raw.where(q("user_id").isNotNull() & q("timestamp").isNotNull())
    rows = distinct_rows_projected(rows, [
        q("user_id"), F.to_date(q("timestamp")).alias("day"), q("id"), money(q("amount")).alias("m"),
        (trim_lower(q("status")) == F.lit("failed")).alias("failed")])
    out = rows.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct("id").cast("bigint").alias("distinct_ids"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"),
        F.count_if(F.coalesce(F.col("failed"), F.lit(False))).alias("_failed"))
    return out.select("user_id", "day", "records", "distinct_ids", "total_amount",
                      (F.col("_failed") / F.col("records")).alias("failed_share"))


def top_per_group(totals: DataFrame, group: str, value: str, tiebreak: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value`` per ``group`` (ties: smaller ``tiebreak``), ranked.

    Spark inserts a per-partition group limit before the shuffle for this
    window-and-filter shape, so only ``k`` candidates per group and task move.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(tiebreak).asc())
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def top_users_by_amount(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest exact amount total per region, from distinct raw rows."""
    rows = raw.where(q("user_id").isNotNull() & q("region").isNotNull())
    rows = distinct_rows_projected(rows, [q("region"), q("user_id"), money(q("amount")).alias("m")])
    totals = rows.groupBy("region", "user_id").agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"))
    return top_per_group(totals, "region", "total_amount", "user_id", k).select(
        "region", "rank", "user_id", "total_amount")


# --- reference SQL (DuckDB) over the raw record feed ---------------------------------------------

_AMOUNT_CENTS_SQL = "CASE WHEN isfinite(amount) THEN amount::DECIMAL(38, 2) END"

# Records by region, category and month with rollup levels.
RECORDS_ROLLUP_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM raw_records),
r AS (SELECT region, coalesce(category, 'other') AS category, date_trunc('month', "timestamp")::DATE AS month,
             coalesce({_AMOUNT_CENTS_SQL}, 0::DECIMAL(38, 2)) AS amount, user_id FROM t)
SELECT (grouping(region) + grouping(category) + grouping(month))::INTEGER AS level, region, category, month,
       count(*)::BIGINT AS record_count, sum(amount)::DECIMAL(38, 2) AS total_amount,
       sum(amount)::DOUBLE / count(*) AS avg_amount, count(DISTINCT user_id)::BIGINT AS distinct_users
FROM r GROUP BY ROLLUP (region, category, month)
"""

# Dimension members with their keys and fact counts.
STAR_SCHEMA_SQL = """
WITH t AS (SELECT DISTINCT * FROM raw_records),
m AS (SELECT coalesce(lower(trim(category)), 'other') AS category,
             CASE WHEN lower(trim(status)) IS NULL OR lower(trim(status)) = '' THEN 'unknown'
                  ELSE lower(trim(status)) END AS status,
             coalesce(region, 'unknown') AS region,
             coalesce(strftime(CAST("timestamp" AS DATE), '%Y-%m-%d'), 'unknown') AS day FROM t)
SELECT 'category' AS dimension, category AS member, substr(sha256('category|' || category), 1, 16) AS member_key,
       count(*)::BIGINT AS fact_rows FROM m GROUP BY category
UNION ALL SELECT 'status', status, substr(sha256('status|' || status), 1, 16), count(*) FROM m GROUP BY status
UNION ALL SELECT 'region', region, substr(sha256('region|' || region), 1, 16), count(*) FROM m GROUP BY region
UNION ALL SELECT 'day', day, substr(sha256('day|' || day), 1, 16), count(*) FROM m GROUP BY day
"""

# Recency, frequency and monetary features per account as of 2024-06-01.
ENTITY_FEATURES_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM raw_records
           WHERE user_id IS NOT NULL AND "timestamp" < TIMESTAMP '2024-06-01 00:00:00')
SELECT user_id, date_diff('day', max("timestamp")::DATE, DATE '2024-06-01')::INTEGER AS recency_days,
       count(DISTINCT id)::BIGINT AS frequency, coalesce(sum({_AMOUNT_CENTS_SQL}), 0)::DECIMAL(38, 2) AS monetary,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM t GROUP BY user_id
"""

# Daily activity per account.
ACTIVITY_DAILY_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM raw_records WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT user_id, "timestamp"::DATE AS day, count(*)::BIGINT AS records, count(DISTINCT id)::BIGINT AS distinct_ids,
       coalesce(sum({_AMOUNT_CENTS_SQL}), 0)::DECIMAL(38, 2) AS total_amount,
       count(*) FILTER (WHERE lower(trim(status)) = 'failed') / count(*) AS failed_share
FROM t GROUP BY ALL
"""

# Ten accounts with the largest total amount per region.
TOP_USERS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM raw_records WHERE user_id IS NOT NULL AND region IS NOT NULL),
s AS (SELECT region, user_id, coalesce(sum({_AMOUNT_CENTS_SQL}), 0)::DECIMAL(38, 2) AS total_amount
      FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_amount DESC, user_id) AS rank FROM s)
SELECT region, rank::INTEGER AS rank, user_id, total_amount FROM r WHERE rank <= 10
"""
