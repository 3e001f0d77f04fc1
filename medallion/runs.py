"""Published reports: one function per report, each reading the lake's tables under ``root``.

Every function takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per lake table, and returns a lazy DataFrame. Jobs with
side outputs (tables written next to the report) write them under the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.config import RunClock, Thresholds, utc
from medallion.functions.columns import email_key, hours_between, ntz_literal, q, trim_lower
from medallion.operators import (anomaly, anonymity, approximate, asof, changes, clean, dependencies, distribution, drift, geography,
                                 gold, governance, identity, insurance, models, quality, rules, validation)
from medallion.operators import donors as donors_ops
from medallion.plans import evolution, lake, silver, totals
from medallion.session import read_if_written, read_table, scratch_path, shared_dir
from medallion.sources import clustered, writers

# The fixed processing instant of the published silver runs.
SILVER_RUN_TS = utc(2024, 8, 1)

RAW_FEEDS = ("raw_records", "record_snapshots", "record_changes", "policies_legacy", "policies_core",
             "claims", "donor_records", "gifts", "erasure_requests")


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_records")


# --- quality -----------------------------------------------------------------------------------

def dq_report(spark: SparkSession, root: str) -> DataFrame:
    """Completeness, uniqueness, validity and overall score of the raw record feed."""
    return quality.quality_report(_raw(spark, root))


def dq_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-column NULL and valid counts of the raw record feed."""
    return quality.column_profile(_raw(spark, root))


def dq_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Quality dimensions of the raw record feed under their thresholds, with advice."""
    return quality.recommendations(quality.quality_report(_raw(spark, root)))


def approx_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed's report with a sketched distinct count: one pass, no row shuffle."""
    return quality.approx_quality_report(_raw(spark, root))


def dq_trend_by_arrival_day(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each arrival day's rows, to watch the feed over time."""
    raw = _raw(spark, root)
    trend = quality.trend_by(raw, F.to_date(q("ingested_at")), "arrival_day", columns=list(raw.columns))
    return trend.select("arrival_day", "total_records", "completeness", "uniqueness", "validity",
                        "overall_score", "meets_threshold")


def dq_profile_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every raw feed scored in one job, with whether it would pass the publishing gate."""
    thresholds = Thresholds()
    frames = []
    for name in RAW_FEEDS:
        report = quality.quality_report(read_table(spark, root, name), thresholds=thresholds)
        frames.append(report.select(
            F.lit(name).alias("table_name"), "total_records", "column_count", "completeness", "uniqueness",
            "validity", "overall_score", "meets_threshold",
            (F.col("overall_score") >= F.lit(thresholds.gate)).alias("gate_passed")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _table_profile_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS table_name, n::BIGINT AS total_records, c::INTEGER AS column_count,
       CASE WHEN n = 0 THEN 0.0 ELSE 1 - nulls / (n * c) END AS completeness,
       CASE WHEN n = 0 THEN 1.0 ELSE d / n END AS uniqueness,
       CASE WHEN n = 0 THEN 1.0 ELSE 1 - (nulls + empties) / (n * c) END AS validity,
       0.3 * completeness + 0.3 * uniqueness + 0.4 * validity AS overall_score,
       overall_score >= 0.9 AS meets_threshold, overall_score >= 0.85 AS gate_passed
FROM (SELECT count(*) AS n FROM {name}),
     (SELECT count(*) AS c FROM information_schema.columns WHERE table_name = '{name}'),
     (SELECT list_sum([*COLUMNS(*)]) AS nulls FROM (SELECT count(*) - count(COLUMNS(*)) FROM {name})),
     (SELECT list_sum([*COLUMNS(*)]) AS empties
      FROM (SELECT count_if(CAST(COLUMNS(*) AS VARCHAR) = '') FROM {name})),
     (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM {name}))"""


# Every raw feed scored as one report each; '' only ever renders from text columns.
ALL_TABLES_PROFILE_SQL = "\nUNION ALL\n".join(_table_profile_sql(name) for name in RAW_FEEDS)


# --- bronze to silver --------------------------------------------------------------------------

def _silver_options() -> silver.SilverOptions:
    return silver.SilverOptions(clock=RunClock(SILVER_RUN_TS))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows in and out and the scores before and after cleaning, for one run over the raw feed."""
    return silver.run_summary(_raw(spark, root), _silver_options()).select(*silver.SUMMARY_COLUMNS)


def run_quality_detail(spark: SparkSession, root: str) -> DataFrame:
    """The quality reports of one run before and after cleaning, column by column, so that a low score names its cause."""
    return silver.write_quality_detail(_raw(spark, root), scratch_path(spark, "run_metadata"), _silver_options())


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed cleaned into silver rows, each carrying the table's final score."""
    rows, _ = silver.bronze_to_silver(_raw(spark, root), _silver_options())
    return rows


def dedup_exact(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed without exact duplicate rows."""
    return clean.dedup_exact(_raw(spark, root))


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One raw row per (id, timestamp): the latest delivery."""
    return clean.dedup_by_key(_raw(spark, root))


# --- rules and validation ----------------------------------------------------------------------

def dq_rule_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each business rule of the raw record feed."""
    return rules.rule_check(_raw(spark, root), rules.record_rules())


def dq_quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row tagged with the rules it fails; clean and quarantine tables are written too."""
    raw = _raw(spark, root)
    base = scratch_path(spark, "quarantine_split")
    return rules.write_clean_quarantine(raw, rules.record_rules(), f"{base}/clean", f"{base}/quarantine")


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Raw records cast to their declared types, listing the values that failed."""
    return rules.coerce_types(_raw(spark, root), rules.record_coercions(), keep=("id", "timestamp"))


def dq_consistency(spark: SparkSession, root: str) -> DataFrame:
    """How consistently each text column of the raw feed follows its commonest shape."""
    return rules.consistency(_raw(spark, root))


def dq_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (id, timestamp) keys of the raw feed with copy and payload counts."""
    return rules.duplicate_groups(_raw(spark, root), ["id", "timestamp"])


def dq_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphan references between the lake's feeds."""
    claims = read_table(spark, root, "claims")
    legacy = read_table(spark, root, "policies_legacy")
    core = read_table(spark, root, "policies_core")
    gifts = read_table(spark, root, "gifts")
    donors = read_table(spark, root, "donor_records")
    requests = read_table(spark, root, "erasure_requests")
    raw = _raw(spark, root)
    return rules.foreign_key_check([
        rules.Reference("claims_policy", claims, F.trim(q("policy_ref")),
                        [(legacy, q("policy_no")), (core, q("policy_id").cast("string"))]),
        rules.Reference("gifts_donor", gifts, q("donor_record_id"), [(donors, q("record_id"))]),
        rules.Reference("erasure_subject", requests, q("subject_user_id"), [(raw, q("user_id"))]),
    ])


def dq_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Attribute fields added, removed or retyped per month against January 2024."""
    raw = _raw(spark, root)
    return drift.schema_drift(raw, "attrs", F.trunc(F.to_date(q("timestamp")), "month"), date(2024, 1, 1))


def feed_distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """Months whose amounts, arrival lags, statuses, categories or regions are distributed differently from January 2024."""
    lag = hours_between(q("timestamp"), q("ingested_at"))
    return distribution.distribution_drift(
        _raw(spark, root), F.trunc(F.to_date(q("timestamp")), "month"), {"amount": q("amount"), "lag_hours": lag},
        {c: trim_lower(q(c)) for c in ("status", "category", "region")}, date(2024, 1, 1))


def feed_validation(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, types, rules, schema drift and duplicates of the raw feed in one result with a pass mark of 0.95."""
    raw = _raw(spark, root)
    fields = drift.compared_fields(raw, "attrs", F.trunc(F.to_date(q("timestamp")), "month"), date(2024, 1, 1))
    return validation.validate_feed(raw, rules.record_coercions(), rules.record_rules(), fields)


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the claims feed that determine others in 99% of the rows; the values that break this are written too."""
    return dependencies.column_dependencies(read_table(spark, root, "claims"), scratch_path(spark, "dependency_exceptions"))


# --- gold --------------------------------------------------------------------------------------

def gold_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Records by region, category and month with subtotals and a grand total."""
    return gold.records_rollup(_raw(spark, root))


def gold_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Dimension members with their surrogate keys and fact counts; tables are written too."""
    fact, tables = gold.star_schema(_raw(spark, root))
    gold.write_star_schema(fact, tables, scratch_path(spark, "star_schema"))
    return gold.dimension_members(tables)


def gold_features(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary features per account as of 2024-06-01."""
    return gold.entity_features(_raw(spark, root), datetime(2024, 6, 1))


def user_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity per account."""
    return gold.activity_daily(_raw(spark, root))


def top_users_by_amount(spark: SparkSession, root: str) -> DataFrame:
    """The ten accounts with the largest total amount per region."""
    return gold.top_users_by_amount(_raw(spark, root), 10)


# --- change data -------------------------------------------------------------------------------

def _snapshot(spark: SparkSession, root: str, day: date) -> DataFrame:
    return read_table(spark, root, "record_snapshots").where(q("snapshot_date") == F.lit(day))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Keys inserted, deleted, updated or unchanged between the May and June silver snapshots."""
    return changes.snapshot_diff(_snapshot(spark, root, date(2024, 5, 31)), _snapshot(spark, root, date(2024, 6, 30)),
                                 "id", ["user_id", "status", "category", "amount", "description", "event_date",
                                        "updated_at"])


def cdc_net_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed compacted to the net change per key."""
    return changes.net_changes(read_table(spark, root, "record_changes"))


def record_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The June snapshot with the change feed applied; the merged state is written as a new table."""
    target = _snapshot(spark, root, date(2024, 6, 30))
    merged = changes.merge_upsert(target, changes.latest_changes(read_table(spark, root, "record_changes")))
    path = scratch_path(spark, "merged_state")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def record_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each record from the June snapshot and the change feed, written as a table."""
    history = changes.record_history(_snapshot(spark, root, date(2024, 6, 30)), read_table(spark, root, "record_changes"))
    path = scratch_path(spark, "record_history")
    history.write.parquet(path)
    return spark.read.parquet(path)


def gold_totals_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Totals per category after each day of the change feed, kept current in two runs from the June snapshot on.

    The second run gets the first one's changes again, as a feed that delivers at least once would send them.
    """
    feed, path = read_table(spark, root, "record_changes"), scratch_path(spark, "gold_totals")
    totals.start_totals(_snapshot(spark, root, date(2024, 6, 30)), path)
    for arrived in (feed.where(q("change_ts") < ntz_literal(datetime(2024, 5, 1))), feed):
        totals.refresh_totals(arrived, path)
    return totals.daily_totals(spark, path)


def record_state_at_event(spark: SparkSession, root: str) -> DataFrame:
    """Every raw record with the silver state of its id at the time of the event, never a later one."""
    history = changes.record_history(_snapshot(spark, root, date(2024, 6, 30)), read_table(spark, root, "record_changes"))
    events = _raw(spark, root).select("id", "timestamp", "ingested_at", "amount")
    return asof.join_as_of(events, history, "id", "timestamp", "valid_from", "valid_to", {
        "valid_from": "state_from", "user_id": "state_user_id", "status": "state_status", "category": "state_category",
        "amount": "state_amount"})


def geo_risk_grid(spark: SparkSession, root: str) -> DataFrame:
    """Claim share of the raw records per one-degree map cell and its neighbours."""
    return geography.risk_grid(_raw(spark, root))


def latest_record_state(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each record id with version and delivery counts."""
    return changes.latest_record_state(_raw(spark, root))


# --- governance --------------------------------------------------------------------------------

RETENTION_AS_OF = date(2025, 1, 15)
PSEUDONYM_SALT = "lake-salt-1"


def retention_tiering(spark: SparkSession, root: str) -> DataFrame:
    """Raw records tiered by age as of 2025-01-15, expired rows removed.

    How many rows were removed is written as one JSON line beside the run's other files.
    """
    kept, removed = governance.apply_retention(_raw(spark, root), "timestamp", RETENTION_AS_OF)
    writers.write_json_line(removed, scratch_path(spark, "retention_expired"))
    return kept.select("id", "timestamp", "source_file", "ingested_at", "age_days", "tier")


def retention_expired_count(spark: SparkSession, root: str) -> DataFrame:
    """How many raw records the retention policy removes."""
    _, removed = governance.apply_retention(_raw(spark, root), "timestamp", RETENTION_AS_OF)
    return removed


def pii_detect(spark: SparkSession, root: str) -> DataFrame:
    """Personal-data matches per text column of the raw records and claims."""
    return governance.pii_scan({"raw_records": _raw(spark, root), "claims": read_table(spark, root, "claims")})


def pii_mask(spark: SparkSession, root: str) -> DataFrame:
    """Raw records with personal data redacted and account ids pseudonymized."""
    return governance.mask_records(_raw(spark, root), PSEUDONYM_SALT)


def erasure_status(spark: SparkSession, root: str) -> DataFrame:
    """Which erasure requests still have personal data in the lake as of August 2024, where, and which are overdue."""
    accounts = {name: read_table(spark, root, name).select(q("user_id").alias("subject"))
                for name in ("raw_records", "record_snapshots", "record_changes")}
    donors = read_table(spark, root, "donor_records").select("record_id", email_key(q("email")).alias("subject"))
    given = read_table(spark, root, "gifts").select(q("donor_record_id").alias("record_id")).join(donors, "record_id")
    emails = {"donor_records": donors.select("subject"), "gifts": given.select("subject")}
    return governance.erasure_status(read_table(spark, root, "erasure_requests"), accounts, emails, date(2024, 8, 1))


def subject_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Requested subjects erased from the lake's tables; erased copies are written as new tables."""
    requests = read_table(spark, root, "erasure_requests")
    ids, emails = governance.erasure_subjects(requests, ("all",))
    donors = read_table(spark, root, "donor_records")
    donor_key = email_key(q("email"))
    removed_donors = (donors.select(q("record_id"), donor_key.alias("_email"))
                      .join(emails, F.col("_email") == F.col("subject"), "left_semi"))
    gift_subjects = removed_donors.select(F.col("record_id").alias("_rid"), F.col("_email").alias("_donor_email"))
    gifts = read_table(spark, root, "gifts")
    gifts_keyed = gifts.join(gift_subjects, gifts["donor_record_id"] == gift_subjects["_rid"], "left")
    targets = [
        governance.ErasureTarget("raw_records", _raw(spark, root), q("user_id"), ids),
        governance.ErasureTarget("record_snapshots", read_table(spark, root, "record_snapshots"), q("user_id"), ids),
        governance.ErasureTarget("record_changes", read_table(spark, root, "record_changes"), q("user_id"), ids),
        governance.ErasureTarget("donor_records", donors, donor_key, emails),
        governance.ErasureTarget("gifts", gifts_keyed.select(*gifts.columns, "_donor_email"),
                                 F.col("_donor_email"), emails),
    ]
    base = scratch_path(spark, "erasure")
    frames = []
    for target in targets:
        kept, counts = governance.erase(target)
        kept.drop("_donor_email").write.mode("overwrite").parquet(f"{base}/{target.name}")
        frames.append(counts)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def row_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, duplicated, quarantined and clean per bronze source file.

    The clean rows are written as well, each with its source file and the run id, so every kept row can be
    traced to the drop it came in and the run that took it.
    """
    raw = _raw(spark, root)
    run_id = f"run-{SILVER_RUN_TS:%Y%m%dT%H%M%SZ}"
    governance.write_clean_with_lineage(raw, rules.record_rules(), run_id, scratch_path(spark, "silver_lineage"))
    return governance.file_lineage(raw, rules.record_rules())


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late records arrive per event day, in lag bands."""
    return governance.late_arrival_bands(_raw(spark, root))


# --- insurance ---------------------------------------------------------------------------------

def _policies(spark: SparkSession, root: str) -> DataFrame:
    return insurance.conform_policies(read_table(spark, root, "policies_legacy"),
                                      read_table(spark, root, "policies_core"))


def _claims(spark: SparkSession, root: str) -> DataFrame:
    return insurance.current_claims(read_table(spark, root, "claims"))


def policies_conform(spark: SparkSession, root: str) -> DataFrame:
    """Both carriers' policies on one schema; the conformed table is written too."""
    path = scratch_path(spark, "policies")
    _policies(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def claims_silver(spark: SparkSession, root: str) -> DataFrame:
    """One current row per claim; the current-claims table is written too."""
    path = scratch_path(spark, "claims")
    _claims(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def claims_policy_link(spark: SparkSession, root: str) -> DataFrame:
    """Current claims with their policy and whether it was in force at the loss."""
    return insurance.link_claims(_claims(spark, root), _policies(spark, root))


def loss_ratio_by_product_region(spark: SparkSession, root: str) -> DataFrame:
    """Premiums, claims, paid losses and loss ratio by source, product and region."""
    return insurance.loss_ratio(_policies(spark, root), _claims(spark, root))


def policyholder_overview(spark: SparkSession, root: str) -> DataFrame:
    """Policy holders of both carriers with their policies, products and claims."""
    return insurance.holder_overview(_policies(spark, root), _claims(spark, root))


def loss_development(spark: SparkSession, root: str) -> DataFrame:
    """Reported, claimed and paid totals of each loss month as they stand at the end of every later month."""
    return insurance.loss_development(read_table(spark, root, "claims"))


def earned_premium_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Earned premium, paid losses and loss ratio per month until June 2024, by carrier source, product and currency."""
    return insurance.earned_premium(_policies(spark, root), _claims(spark, root), date(2024, 6, 30))


def anonymous_policy_extract(spark: SparkSession, root: str) -> DataFrame:
    """Current-carrier policies for research: start date and premium as ranges that at least ten holders share.

    How many groups there are and how wide their ranges is written as JSON lines beside the extract.
    """
    path = scratch_path(spark, "anonymous_policies")
    summary = anonymity.anonymous_extract(
        read_table(spark, root, "policies_core"), path, "product", "holder_id",
        {"start_date": ("start_from", "start_to"), "premium_monthly": ("premium_from", "premium_to")}, ["status"])
    writers.write_json_line(summary, f"{path}_summary")
    return spark.read.parquet(path)


def policy_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Policies of both carriers by source, product and region: counts per status and active share."""
    return insurance.status_summary(_policies(spark, root))


def claims_monthly_by_peril(spark: SparkSession, root: str) -> DataFrame:
    """Current claims by report month and peril: counts, claimed and paid totals and approval share."""
    return insurance.monthly_by_peril(_claims(spark, root))


def claim_reporting_lag(spark: SparkSession, root: str) -> DataFrame:
    """Reporting lag of current claims by peril."""
    return insurance.reporting_lag(_claims(spark, root))


def claim_status_durations(spark: SparkSession, root: str) -> DataFrame:
    """Hours each claim spends in each status."""
    return insurance.status_durations(read_table(spark, root, "claims"))


# --- donors ------------------------------------------------------------------------------------

def donor_profiles_unify(spark: SparkSession, root: str) -> DataFrame:
    """One donor profile per normalized e-mail."""
    return donors_ops.unify_profiles(read_table(spark, root, "donor_records"))


def donor_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Giving recency, frequency and value per unified donor as of 2024-07-01."""
    return donors_ops.donor_rfm(read_table(spark, root, "gifts"), read_table(spark, root, "donor_records"),
                                datetime(2024, 7, 1))


def gifts_by_program_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Donations by currency, programme, channel and month with subtotals."""
    return donors_ops.gifts_rollup(read_table(spark, root, "gifts"))


def donor_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly donor retention by first-gift cohort."""
    return donors_ops.retention_cohorts(read_table(spark, root, "gifts"))


def marketing_audience(spark: SparkSession, root: str) -> DataFrame:
    """Unified donor profiles that may be contacted."""
    profiles = donors_ops.unify_profiles(read_table(spark, root, "donor_records"))
    return donors_ops.contactable(profiles, read_table(spark, root, "erasure_requests"))


def donor_identity_graph(spark: SparkSession, root: str) -> DataFrame:
    """Donor records grouped into people through shared e-mails and phones."""
    return identity.identity_groups(read_table(spark, root, "donor_records"))


# --- approximate -------------------------------------------------------------------------------

def approx_distinct_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per day."""
    return approximate.approx_distinct_daily(_raw(spark, root), "timestamp", "user_id")


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per category."""
    out = approximate.approx_quantiles(_raw(spark, root), F.coalesce(q("category"), F.lit("other")), "amount",
                                       {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return out.withColumnRenamed("_g", "category")


def approx_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Accounts producing at least one percent of all records."""
    return approximate.heavy_hitters(_raw(spark, root), "user_id", 0.01)


def stratified_sample_records(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of raw records within each category.

    Each row occurrence is identified by its file within the table and its row position there, so the sample depends
    neither on how Spark splits the input nor on where the table lies.
    """
    raw = _raw(spark, root)
    inside = F.regexp_extract(F.col("_metadata.file_path"), r"raw_records\.parquet(.*)$", 1)
    identity = [inside, F.col("_metadata.row_index")]
    return approximate.stratified_sample(raw, F.coalesce(q("category"), F.lit("other")), 0.01, 7, identity)


# --- silver publishing -------------------------------------------------------------------------

SILVER_COLUMNS = ["id", "timestamp", "user_id", "status", "category", "amount", "description", "date", "region",
                  "attrs", "source_file", "ingested_at", "processed_timestamp", "processing_date", "data_source",
                  "etl_version", "record_hash", "amount_category"]


def silver_partition_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver by event date: a first load, then a refresh that replaces only the partitions it touches."""
    raw = _raw(spark, root)
    options = silver.SilverOptions(clock=RunClock(SILVER_RUN_TS), partition=False)
    path = scratch_path(spark, "silver_by_event_date")

    def load(lo: datetime | None, hi: datetime) -> DataFrame:
        ts = q("timestamp")
        cond = ts < ntz_literal(hi) if lo is None else (ts >= ntz_literal(lo)) & (ts < ntz_literal(hi))
        rows = silver.clean_records(raw.where(cond), options)
        return rows.withColumn("event_date", F.to_date(q("timestamp")))

    writers.write_partitioned_parquet(load(None, datetime(2024, 4, 1)), path, ["event_date"])
    writers.overwrite_partitions(load(datetime(2024, 3, 1), datetime(2024, 5, 1)), path, ["event_date"])
    return spark.read.parquet(path).select(*SILVER_COLUMNS, "event_date")


def silver_clustered_publish(spark: SparkSession, root: str) -> DataFrame:
    """The raw records published so that a lookup by account or by time reads few files; lists the file of each row."""
    path = scratch_path(spark, "records_clustered")
    clustered.write_clustered(_raw(spark, root), path, "user_id", "timestamp")
    return spark.read.parquet(path).select("id", "timestamp", "user_id", F.col("_metadata.file_name").alias("file"))


def silver_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Silver by event month: the arrivals until May 2024, then May reloaded with the records that came late.

    A load below the quality gate leaves the table as it was, and the next one is still tried.
    """
    raw, path = _raw(spark, root), scratch_path(spark, "silver_by_event_month")
    month = F.trunc(F.to_date(q("timestamp")), "month").cast("date")
    for rows in (raw.where(q("ingested_at") < ntz_literal(datetime(2024, 6, 1))), raw.where(month == F.lit(date(2024, 5, 1)))):
        with suppress(silver.QualityGateError):
            silver.reload_partitions(rows, path, "event_month", month, _silver_options())
    columns = silver.clean_records(raw, silver.SilverOptions(clock=RunClock(SILVER_RUN_TS), partition=False)).schema
    schema = T.StructType([*columns.fields, T.StructField("data_quality_score", T.DoubleType()),
                           T.StructField("event_month", T.DateType())])
    return read_if_written(spark, path, schema).select(*SILVER_COLUMNS, "data_quality_score", "event_month")


def lake_build(spark: SparkSession, root: str) -> DataFrame:
    """The whole lake in one run: gated silver tables, then the gold tables that need them; one row per table."""
    donors, gifts = read_table(spark, root, "donor_records"), read_table(spark, root, "gifts")
    table = lake.LakeTable
    return lake.build_lake(spark, [
        table("records", "silver", lambda _: silver.clean_records(_raw(spark, root), _silver_options()), gated=True,
              score_column="data_quality_score"),
        table("claims", "silver", lambda _: _claims(spark, root), gated=True),
        table("policies", "silver", lambda _: _policies(spark, root), gated=True),
        table("donors", "silver", lambda _: donors_ops.unify_profiles(donors), gated=True),
        table("record_summary", "gold", lambda t: gold.records_rollup(t["records"]), ["records"]),
        table("loss_ratio", "gold", lambda t: insurance.loss_ratio(t["policies"], t["claims"]), ["claims", "policies"]),
        table("donor_value", "gold", lambda t: donors_ops.donor_rfm(gifts, donors, datetime(2024, 7, 1))
              .join(t["donors"], "email_key", "left_semi"), ["donors"]),
    ], scratch_path(spark, "lake"))


def silver_catalog_publish(spark: SparkSession, root: str) -> DataFrame:
    """Silver records published as the partitioned catalog table silver.records (replacing any earlier run)."""
    rows, _ = silver.bronze_to_silver(_raw(spark, root), _silver_options())
    writers.publish_table(rows, "silver.records", ["year", "month"],
                          location=f"{shared_dir(spark)}/medallion/tables/silver_records")
    return spark.sql("SELECT * FROM silver.records").select(
        *SILVER_COLUMNS, "year", "month", "day", "data_quality_score")


# --- models ------------------------------------------------------------------------------------

def claim_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    """A fraud probability for every current claim, from a model trained on investigated claims."""
    scores, _ = models.fraud_scores(_claims(spark, root))
    return scores


def donor_lapse_model(spark: SparkSession, root: str) -> DataFrame:
    """For donors with gifts before June 2024, the probability that they give in June, with the outcome."""
    scores, _ = models.give_again_scores(read_table(spark, root, "gifts"), datetime(2024, 6, 1),
                                         datetime(2024, 7, 1))
    return scores


def fuzzy_donor_matching(spark: SparkSession, root: str) -> DataFrame:
    """Donor records grouped into people by fuzzy name, e-mail, phone and address keys."""
    return identity.fuzzy_matches(read_table(spark, root, "donor_records"))


def record_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Raw records scored for unusual amounts, arrival lag and attribute shapes."""
    return anomaly.anomaly_scores(_raw(spark, root))


def _evolving_records(spark: SparkSession, root: str) -> tuple[DataFrame, Column]:
    rows = silver.clean_records(_raw(spark, root), silver.SilverOptions(clock=RunClock(SILVER_RUN_TS), partition=False))
    return rows, F.trunc(F.to_date(F.coalesce(q("timestamp"), q("ingested_at"))), "month")


def schema_evolution_merge(spark: SparkSession, root: str) -> DataFrame:
    """Silver records with their drifting attributes as columns, published by month and read back."""
    rows, batch = _evolving_records(spark, root)
    return evolution.publish_evolving(rows, scratch_path(spark, "silver_evolving"), batch)[0]


def schema_evolution_log(spark: SparkSession, root: str) -> DataFrame:
    """The attribute schema changes, month by month, that publishing the records brings."""
    return evolution.plan_evolution(*_evolving_records(spark, root))


def dq_column_profile_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per-column NULL and valid counts of every raw feed, one aggregation per feed, in one job."""
    frames = [quality.column_profile(read_table(spark, root, name)).select(F.lit(name).alias("table_name"), "*")
              for name in RAW_FEEDS]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
