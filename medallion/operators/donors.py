"""Donor data: unified profiles, giving features, programme reporting, cohorts and identity.

Gifts are the large, skewed side (one anonymous or institutional donor
can hold a large share). Every aggregate over gifts therefore reduces by
donor record first, with partial aggregation, before it meets the donor
profiles.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallion.functions.columns import email_key, epoch_micros_ntz, ntz_literal, q, trim_lower
from medallion.operators.gold import rollup_aggregate

# Source systems by trust rank (1 is best) when profile fields disagree.
SOURCE_RANKS = {"crm": 1, "webform": 2, "events": 3, "legacy_import": 4}

PROFILE_FIELDS = ("first_name", "last_name", "phone", "city", "postcode", "consent_marketing")


def source_rank(system: Column, ranks: Mapping[str, int] = SOURCE_RANKS) -> Column:
    """Trust rank of a source system; unknown systems rank last."""
    out = None
    for name, rank in ranks.items():
        out = F.when(system == name, rank) if out is None else out.when(system == name, rank)
    return out.otherwise(len(ranks) + 1)


def unify_profiles(records: DataFrame, ranks: Mapping[str, int] = SOURCE_RANKS) -> DataFrame:
    """One profile per e-mail key; each field from the best-ranked record that has it.

    Rank order: source rank, then later ``updated_at``, then smaller
    ``record_id``. ``min_by`` ignores rows whose ordering is NULL, so each
    field's ordering is NULL exactly where the field is NULL.
    """
    keyed = records.withColumn("email_key", email_key(q("email"))).where(F.col("email_key").isNotNull())
    order = F.struct(source_rank(q("source_system"), ranks).alias("r"),
                     (-epoch_micros_ntz(q("updated_at"))).alias("t"), q("record_id").alias("i"))
    aggs = [F.min_by(q(f), F.when(q(f).isNotNull(), order)).alias(f) for f in PROFILE_FIELDS]
    out = keyed.groupBy("email_key").agg(
        *aggs,
        F.count(F.lit(1)).cast("bigint").alias("record_count"),
        F.count_distinct("source_system").cast("bigint").alias("source_count"),
        F.max("updated_at").alias("last_updated"))
    return out.select("email_key", *PROFILE_FIELDS, "record_count", "source_count", "last_updated")


def donor_rfm(gifts: DataFrame, records: DataFrame, as_of: datetime) -> DataFrame:
    """Giving features per unified donor (e-mail key) from gifts before ``as_of``."""
    cutoff = ntz_literal(as_of)
    usd = F.upper(F.trim(q("currency"))) == "USD"
    per_record = (gifts.where(q("donor_record_id").isNotNull() & (q("gift_ts") < cutoff))
                  .groupBy("donor_record_id").agg(
                      F.count(F.lit(1)).alias("n"),
                      F.sum(F.when(usd, q("amount"))).alias("usd"),
                      F.min("gift_ts").alias("first"), F.max("gift_ts").alias("last"),
                      F.count_if(q("recurring")).alias("rec")))
    keys = records.select(q("record_id").alias("donor_record_id"), email_key(q("email")).alias("email_key"))
    joined = per_record.join(keys, "donor_record_id").where(F.col("email_key").isNotNull())
    out = joined.groupBy("email_key").agg(
        F.sum("n").cast("bigint").alias("gift_count"),
        F.coalesce(F.sum("usd"), F.lit(0)).cast("decimal(22,2)").alias("total_usd"),
        F.max("last").alias("last_gift"), F.min("first").alias("first_gift"),
        F.sum("rec").cast("bigint").alias("recurring_gifts"))
    return out.select(
        "email_key", "gift_count", "total_usd",
        F.datediff(F.lit(as_of.date()), F.to_date("last_gift")).cast("int").alias("recency_days"),
        "first_gift", "last_gift", "recurring_gifts")


def gifts_rollup(gifts: DataFrame) -> DataFrame:
    """Donations by currency, then rolled up over programme, channel and month within each currency."""
    rows = gifts.select(
        F.upper(F.trim(q("currency"))).alias("currency"),
        F.coalesce(F.upper(q("program")), F.lit("UNASSIGNED")).alias("program"),
        q("channel"), F.trunc(F.to_date(q("gift_ts")), "month").alias("gift_month"),
        q("amount"), q("donor_record_id"), q("recurring"))
    keys = ["currency", "program", "channel", "gift_month"]
    out = rollup_aggregate(rows, keys, {
        "_currency_rolled": F.grouping("currency"),
        "gift_count": F.count(F.lit(1)).cast("bigint"),
        "total_amount": F.sum("amount").cast("decimal(22,2)"),
        "donors": F.count_distinct("donor_record_id").cast("bigint"),
        "recurring_share": F.count_if("recurring") / F.count(F.lit(1)),
    })
    # The rollup's grand total across currencies is not a reported level.
    out = out.where(F.col("_currency_rolled") == 0)
    return out.select("currency", F.col("level").cast("int").alias("level"), "program", "channel", "gift_month",
                      "gift_count", "total_amount", "donors", "recurring_share")


def retention_cohorts(gifts: DataFrame) -> DataFrame:
    """Per (first-gift month, later month): cohort size, donors active and the retention share.

    One scan: gifts shrink to distinct (donor, month) pairs, so a donor's
    window holds at most one row per month however many gifts it made. Every
    donor is active in its own cohort month, so the cohort size is the
    month-zero count, taken with a window over the small per-cohort result.
    """
    active = (gifts.where(q("donor_record_id").isNotNull() & (q("amount") > 0))
              .select(q("donor_record_id").alias("donor"),
                      F.trunc(F.to_date(q("gift_ts")), "month").alias("activity_month"))
              .distinct())
    with_cohort = active.withColumn("cohort_month", F.min("activity_month").over(Window.partitionBy("donor")))
    counts = (with_cohort.groupBy("cohort_month", "activity_month")
              .agg(F.count(F.lit(1)).cast("bigint").alias("active_donors")))
    size = F.max(F.when(F.col("activity_month") == F.col("cohort_month"), F.col("active_donors")))
    out = counts.withColumn("cohort_size", size.over(Window.partitionBy("cohort_month")).cast("bigint"))
    return out.select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "active_donors",
        (F.col("active_donors") / F.col("cohort_size")).alias("retention"))


def contactable(profiles: DataFrame, requests: DataFrame, scopes: tuple[str, ...] = ("all", "marketing")) -> DataFrame:
    """Consented profiles whose e-mail is not covered by an erasure or opt-out request."""
    excluded = (requests.where(trim_lower(q("scope")).isin(*scopes))
                .select(email_key(q("subject_email")).alias("email_key"))
                .where(F.col("email_key").isNotNull()).distinct())
    consented = profiles.where(F.col("consent_marketing") == F.lit(True))
    return (consented.join(excluded, "email_key", "left_anti")
            .select("email_key", "first_name", "last_name", "city", "last_updated"))


# --- reference SQL (DuckDB) over the donor feeds -------------------------------------------------

_PROFILES_SQL = """
keyed AS (SELECT *, nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS email_key,
                 CASE source_system WHEN 'crm' THEN 1 WHEN 'webform' THEN 2 WHEN 'events' THEN 3
                                    WHEN 'legacy_import' THEN 4 ELSE 5 END AS rnk
          FROM donor_records),
profiles AS (
  SELECT email_key,
         arg_min(first_name, (rnk, -epoch_us(updated_at), record_id)) FILTER (WHERE first_name IS NOT NULL)
           AS first_name,
         arg_min(last_name, (rnk, -epoch_us(updated_at), record_id)) FILTER (WHERE last_name IS NOT NULL)
           AS last_name,
         arg_min(phone, (rnk, -epoch_us(updated_at), record_id)) FILTER (WHERE phone IS NOT NULL) AS phone,
         arg_min(city, (rnk, -epoch_us(updated_at), record_id)) FILTER (WHERE city IS NOT NULL) AS city,
         arg_min(postcode, (rnk, -epoch_us(updated_at), record_id)) FILTER (WHERE postcode IS NOT NULL)
           AS postcode,
         arg_min(consent_marketing, (rnk, -epoch_us(updated_at), record_id))
           FILTER (WHERE consent_marketing IS NOT NULL) AS consent_marketing,
         count(*)::BIGINT AS record_count, count(DISTINCT source_system)::BIGINT AS source_count,
         max(updated_at) AS last_updated
  FROM keyed WHERE email_key IS NOT NULL GROUP BY email_key)"""

# One donor profile per normalized e-mail.
PROFILES_SQL = f"WITH {_PROFILES_SQL} SELECT * FROM profiles"

# Contactable donor profiles.
AUDIENCE_SQL = f"""
WITH {_PROFILES_SQL},
ex AS (SELECT lower(regexp_replace(subject_email, '^\\s+|\\s+$', '', 'g')) AS k FROM erasure_requests
       WHERE lower(trim(scope)) IN ('all', 'marketing') AND subject_email IS NOT NULL)
SELECT email_key, first_name, last_name, city, last_updated FROM profiles
WHERE consent_marketing AND email_key NOT IN (SELECT k FROM ex)
"""

# Giving features per unified donor as of 2024-07-01.
DONOR_RFM_SQL = """
WITH g AS (SELECT g.*, nullif(lower(regexp_replace(d.email, '^\\s+|\\s+$', '', 'g')), '') AS email_key
           FROM gifts g JOIN donor_records d ON g.donor_record_id = d.record_id
           WHERE g.gift_ts < TIMESTAMP '2024-07-01 00:00:00')
SELECT email_key, count(*)::BIGINT AS gift_count,
       coalesce(sum(amount) FILTER (WHERE upper(trim(currency)) = 'USD'), 0)::DECIMAL(22, 2) AS total_usd,
       date_diff('day', max(gift_ts)::DATE, DATE '2024-07-01')::INTEGER AS recency_days,
       min(gift_ts) AS first_gift, max(gift_ts) AS last_gift, count(*) FILTER (WHERE recurring)::BIGINT AS recurring_gifts
FROM g WHERE email_key IS NOT NULL GROUP BY email_key
"""

# Donations by currency, then rolled up over programme, channel and month.
GIFTS_ROLLUP_SQL = """
WITH g AS (SELECT upper(trim(currency)) AS currency, coalesce(upper(program), 'UNASSIGNED') AS program, channel,
                  date_trunc('month', gift_ts)::DATE AS gift_month, amount, donor_record_id, recurring FROM gifts)
SELECT currency, (grouping(program) + grouping(channel) + grouping(gift_month))::INTEGER AS level,
       program, channel, gift_month, count(*)::BIGINT AS gift_count, sum(amount)::DECIMAL(22, 2) AS total_amount,
       count(DISTINCT donor_record_id)::BIGINT AS donors, count(*) FILTER (WHERE recurring) / count(*) AS recurring_share
FROM g GROUP BY GROUPING SETS ((currency, program, channel, gift_month), (currency, program, channel),
                               (currency, program), (currency))
"""

# Monthly donor retention by first-gift cohort.
COHORTS_SQL = """
WITH a AS (SELECT DISTINCT donor_record_id AS donor, date_trunc('month', gift_ts)::DATE AS activity_month
           FROM gifts WHERE donor_record_id IS NOT NULL AND amount > 0),
c AS (SELECT donor, min(activity_month) AS cohort_month FROM a GROUP BY donor),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.cohort_month, a.activity_month, date_diff('month', c.cohort_month, a.activity_month)::INTEGER AS months_since,
       s.cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS active_donors,
       count(*) / any_value(s.cohort_size) AS retention
FROM a JOIN c USING (donor) JOIN s USING (cohort_month) GROUP BY 1, 2, 3, 4
"""
