"""Structured Streaming jobs over landing folders of bronze files.

Each job reads a landing folder as a stream with a declared schema, keeps
its progress (files seen, aggregation state) in a checkpoint folder on
shared storage, and can be stopped and restarted: a restart resumes from
the checkpoint without losing or repeating input.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.config import RunClock
from medallion.functions.columns import (micros_between, ntz_as_utc_instant, q, strict_iso_date,
                                         trim_lower, utc_instant_as_ntz)
from medallion.operators.quality import profile, with_scores
from medallion.plans.silver import SilverOptions, clean_records
from medallion.sources.readers import MICROS_NTZ_FORMAT
from medallion.streaming.common import latest_per_key, read_epochs, run_until_drained, write_epoch


def read_landing(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder with its sub-folders as a stream; files are taken oldest first, each exactly once."""
    reader = (spark.readStream.format(fmt).schema(schema)
              .option("timestampNTZFormat", MICROS_NTZ_FORMAT).option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


# --- incremental bronze to silver --------------------------------------------------------------

def ingest_incremental(spark: SparkSession, landing: str, silver_path: str, checkpoint: str,
                       schema: T.StructType, partition_columns: Sequence[str] = ("year", "month")) -> None:
    """Clean every file that landed since the last run into silver Parquet, each file once.

    The file sink commits each micro-batch in its own log, so a run that
    stops half-way and is started again neither loses nor repeats rows; a
    run with nothing new adds nothing. Audit and partition columns carry
    this run's processing time.
    """
    clock = RunClock(datetime.now(timezone.utc))
    stream = read_landing(spark, landing, schema)
    cleaned = clean_records(stream, SilverOptions(clock=clock, partition=True))
    writer = (cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy(*partition_columns).outputMode("append"))
    run_until_drained(writer, silver_path)


# --- change feed upsert ------------------------------------------------------------------------

_MAX_LONG = 2 ** 63 - 1
STATE_VALUES = ["user_id", "status", "category", "amount", "description", "event_date", "updated_at"]
_CHANGED = (T.StructType().add("id", T.LongType()).add("user_id", T.LongType()).add("status", T.StringType())
            .add("category", T.StringType()).add("amount", T.DoubleType()).add("description", T.StringType())
            .add("event_date", T.DateType()).add("updated_at", T.TimestampNTZType()).add("_ts", T.TimestampNTZType())
            .add("_seq", T.LongType()).add("_change", T.LongType()).add("_deleted", T.BooleanType()))


def _latest_state(rows: DataFrame) -> DataFrame:
    """Per id the row with the greatest (_ts, _seq, _change)."""
    best = rows.groupBy("id").agg(F.max_by(F.struct(*_CHANGED.names[1:]), F.struct("_ts", "_seq", "_change")).alias("_best"))
    return best.select("id", "_best.*")


def winning_changes(changes: DataFrame) -> DataFrame:
    """The last change of each id as the state it leads to; a delete stays as a mark, so that older changes cannot undo it."""
    kept = F.upper(q("op")) != "D"
    values = {c: q(c) for c in STATE_VALUES[:-2]} | {"event_date": strict_iso_date(q("date")), "updated_at": q("change_ts")}
    return _latest_state(changes.select(
        "id", *[F.when(kept, v).alias(c) for c, v in values.items()], q("change_ts").alias("_ts"), q("seq").alias("_seq"),
        q("change_id").alias("_change"), (~kept).alias("_deleted")))


def upsert_stream(spark: SparkSession, changes_landing: str, out_root: str, checkpoint: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> None:
    """Take landed change files micro-batch by micro-batch, until drained.

    Each micro-batch writes the winning change of every id it touches and reads no earlier state, so its work follows the
    batch, not the table. :func:`current_state` merges them.
    """
    stream = read_landing(spark, changes_landing, schema, max_files_per_trigger=max_files_per_trigger)
    run_until_drained(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch_id: write_epoch(winning_changes(batch), out_root, epoch_id)))


def current_state(spark: SparkSession, out_root: str, target: DataFrame) -> DataFrame:
    """``target`` with the changes of all completed micro-batches; a change counts if it is later than the target's row.

    The result can be written as the next target, and the stream then go on in a new folder.
    """
    start = target.select("id", *STATE_VALUES, q("updated_at").alias("_ts"), F.lit(_MAX_LONG).alias("_seq"),
                          F.lit(_MAX_LONG).alias("_change"), F.lit(False).alias("_deleted"))
    merged = _latest_state(start.unionByName(read_epochs(spark, out_root, _CHANGED).drop("epoch")))
    return merged.where(~F.col("_deleted")).select("id", *STATE_VALUES)


# --- windowed totals ---------------------------------------------------------------------------

def window_totals(stream: DataFrame, ts: str, group: str, window: str, watermark: str) -> DataFrame:
    """Event-time tumbling-window counts and finite-amount sums per group, behind a watermark.

    Zone-less event times are read as UTC instants for the watermark (which
    needs a zoned timestamp) and window bounds are turned back into
    zone-less times, so results do not depend on the session time zone.
    """
    rows = stream.where(q(ts).isNotNull()).select(
        ntz_as_utc_instant(q(ts)).alias("ts"), F.coalesce(q(group), F.lit("other")).alias(group),
        F.when(~F.isnan(q("amount")), q("amount")).alias("amount"))
    agg = (rows.withWatermark("ts", watermark)
           .groupBy(F.window("ts", window), group)
           .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum("amount").alias("total_amount")))
    return agg.select(utc_instant_as_ntz(F.col("window.start")).alias("window_start"),
                      utc_instant_as_ntz(F.col("window.end")).alias("window_end"),
                      group, "rows", F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"))


def stream_window_totals(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                         schema: T.StructType, window: str = "1 hour", watermark: str = "2 days",
                         max_files_per_trigger: int | None = None) -> float | None:
    """Append each (window, category) total once its window is final; returns the last watermark.

    Late rows (event time behind the watermark) are dropped by Spark.
    """
    stream = read_landing(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
    totals = window_totals(stream, "timestamp", "category", window, watermark)
    writer = (totals.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    query = run_until_drained(writer, out_path)
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    return mark


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Totals of the windows still held in the aggregation state, i.e. not yet passed by the watermark.

    Read with Spark's state-store reader from the query's checkpoint; the
    cost is proportional to the open state, not to the input.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(
        utc_instant_as_ntz(F.col("key.window.start")).alias("window_start"),
        utc_instant_as_ntz(F.col("key.window.end")).alias("window_end"),
        F.col("key.category").alias("category"),
        F.col("value.count").cast("bigint").alias("rows"),
        F.coalesce(F.col("value.sum"), F.lit(0.0)).alias("total_amount"))


def final_window_totals(spark: SparkSession, out_path: str, checkpoint: str) -> DataFrame:
    """Every window once: those appended as final by the stream, plus, at end of input, the open ones."""
    emitted = spark.read.parquet(out_path)
    return emitted.unionByName(open_windows(spark, checkpoint).join(
        emitted.select("window_start", "category"), ["window_start", "category"], "left_anti"))


# --- per-file quality --------------------------------------------------------------------------

def file_quality_stream(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                        schema: T.StructType, gate: float = 0.85,
                        max_files_per_trigger: int | None = None) -> None:
    """Score each landed file's rows (grouped by source file) once, as it lands."""
    columns = [f.name for f in schema.fields]

    def score(batch: DataFrame, epoch_id: int) -> None:
        scored = with_scores(profile(batch, by={"source_file": q("source_file")}, columns=columns))
        out = scored.select("source_file", "total_records", "completeness", "uniqueness", "validity",
                            "overall_score", (F.col("overall_score") >= F.lit(gate)).alias("gate_passed"))
        write_epoch(out, out_root, epoch_id)

    stream = read_landing(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint))


FILE_QUALITY_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("total_records", T.LongType()),
    T.StructField("completeness", T.DoubleType()), T.StructField("uniqueness", T.DoubleType()),
    T.StructField("validity", T.DoubleType()), T.StructField("overall_score", T.DoubleType()),
    T.StructField("gate_passed", T.BooleanType()),
])


# --- late-data routing -------------------------------------------------------------------------

def late_flag(ts: str = "timestamp", arrived: str = "ingested_at", max_lag_days: int = 7):
    """True when a row has no event time or arrived more than ``max_lag_days`` after it."""
    lag = micros_between(q(ts), q(arrived))
    return q(ts).isNull() | (lag > F.lit(max_lag_days * 86_400_000_000))


def route_late_stream(spark: SparkSession, landing: str, silver_root: str, late_root: str, checkpoint: str,
                      schema: T.StructType, max_lag_days: int = 7,
                      max_files_per_trigger: int | None = None) -> None:
    """Write on-time rows to silver and late rows (or rows without event time) to quarantine."""
    def route(batch: DataFrame, epoch_id: int) -> None:
        late = late_flag(max_lag_days=max_lag_days)
        write_epoch(batch.where(~late), silver_root, epoch_id)
        write_epoch(batch.where(late), late_root, epoch_id)

    stream = read_landing(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint))


# --- first-arrival deduplication ---------------------------------------------------------------

def first_arrivals(df: DataFrame, keys: Sequence[str], arrived: str) -> DataFrame:
    """Per key, the row that arrived first (ties: the smallest row)."""
    values = [c for c in df.columns if c not in keys]
    first = df.groupBy(*keys).agg(F.min(F.struct(q(arrived).alias("_at"), *[q(c) for c in values])).alias("_first"))
    return first.select(*[q(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns])


def dedup_stream(spark: SparkSession, landing: str, out_root: str, checkpoint: str, schema: T.StructType,
                 keys: Sequence[str] = ("id", "timestamp"), arrived: str = "ingested_at",
                 max_files_per_trigger: int | None = None) -> None:
    """Keep, per key, the row that arrived first, across micro-batches and restarts.

    Each micro-batch writes its own first arrivals and :func:`deduplicated` takes the earliest of them per key, so the
    stream holds no state however many keys it has seen.
    """
    stream = read_landing(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
    run_until_drained(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch_id: write_epoch(first_arrivals(batch, keys, arrived), out_root, epoch_id)))


def deduplicated(spark: SparkSession, out_root: str, schema: T.StructType,
                 keys: Sequence[str] = ("id", "timestamp"), arrived: str = "ingested_at") -> DataFrame:
    """The first-arrival rows over all micro-batches."""
    return first_arrivals(read_epochs(spark, out_root, schema).drop("epoch"), keys, arrived)


# --- running totals ----------------------------------------------------------------------------

GIFT_TOTALS_SCHEMA = T.StructType([
    T.StructField("program", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("currency", T.StringType()), T.StructField("gift_count", T.LongType()),
    T.StructField("total_amount", T.DecimalType(22, 2)), T.StructField("recurring_count", T.LongType()),
])


def gift_totals_stream(spark: SparkSession, landing: str, out_root: str, checkpoint: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> None:
    """Running gift totals per (programme, day, currency); each batch writes the totals it changed."""
    stream = read_landing(spark, landing, schema, fmt="parquet", max_files_per_trigger=max_files_per_trigger)
    keyed = stream.select(
        F.coalesce(F.upper(q("program")), F.lit("UNASSIGNED")).alias("program"),
        F.to_date(q("gift_ts")).alias("day"), F.upper(F.trim(q("currency"))).alias("currency"),
        q("amount"), q("recurring"))
    totals = keyed.groupBy("program", "day", "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("gift_count"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        F.count_if("recurring").cast("bigint").alias("recurring_count"))
    run_until_drained(totals.writeStream.outputMode("update")
                      .foreachBatch(lambda batch, epoch_id: write_epoch(batch, out_root, epoch_id))
                      .option("checkpointLocation", checkpoint))


def gift_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The running totals: each key's value from the latest micro-batch that changed it."""
    return latest_per_key(read_epochs(spark, out_root, GIFT_TOTALS_SCHEMA), ["program", "day", "currency"])


# --- sessions ----------------------------------------------------------------------------------

def session_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str, schema: T.StructType,
                   pause: str = "30 minutes", watermark: str = "1 hour", max_files_per_trigger: int | None = None) -> None:
    """Append each account's session once no later record can join it; :func:`sessions` adds those still open.

    A record at most ``pause`` after the one before continues its session, however long that grows. State holds one row per
    open session. Rows without an account or event time are left out, rows behind the watermark are dropped by Spark.
    """
    stream = read_landing(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
    rows = stream.where(q("user_id").isNotNull() & q("timestamp").isNotNull()).select(
        "user_id", ntz_as_utc_instant(q("timestamp")).alias("ts"),
        F.when(trim_lower(q("status")) == "failed", 1).otherwise(0).alias("failed"))
    found = rows.withWatermark("ts", watermark).groupBy("user_id", F.session_window("ts", pause)).agg(
        F.max("ts").alias("last"), F.count(F.lit(1)).alias("record_count"), F.sum("failed").alias("failed_count"))
    out = found.select("user_id", utc_instant_as_ntz(F.col("session_window.start")).alias("session_start"),
                       utc_instant_as_ntz(F.col("last")).alias("session_end"), "record_count", "failed_count")
    run_until_drained(out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint), out_path)


def sessions(spark: SparkSession, out_path: str, checkpoint: str) -> DataFrame:
    """Every session once: those the stream has closed and those still open in its state."""
    state = spark.read.format("statestore").load(checkpoint)
    still_open = state.select(
        F.col("value.user_id").alias("user_id"), utc_instant_as_ntz(F.col("value.session_window.start")).alias("session_start"),
        utc_instant_as_ntz(F.col("value.max")).alias("session_end"), F.col("value.count").alias("record_count"),
        F.col("value.sum").alias("failed_count"))
    closed = spark.read.schema(still_open.schema).parquet(out_path)
    return closed.unionByName(still_open.join(closed, ["user_id", "session_start"], "left_anti"))


# --- data of erased people ---------------------------------------------------------------------

_BREACH = ("request_id bigint, subject_user_id bigint, requested_at timestamp_ntz, record_id bigint, "
           "ingested_at timestamp_ntz, source_file string")


def erasure_watch_stream(spark: SparkSession, requests_landing: str, records_landing: str, out_path: str, checkpoint: str,
                         requests_schema: T.StructType, records_schema: T.StructType, watched_hours: int = 720,
                         watermark: str = "1 hour") -> None:
    """Append each record that arrives for an account after its erasure request, for ``watched_hours`` from the request on.

    A request without such a record is appended with NULLs once its time is over, and then leaves the state;
    :func:`erasure_breaches` adds those still watched. Copies of a request count once.
    """
    requests = read_landing(spark, requests_landing, requests_schema).where(
        (trim_lower(q("scope")) == "all") & q("subject_user_id").isNotNull()).select(
        "request_id", "subject_user_id", ntz_as_utc_instant(q("requested_at")).alias("asked"))
    records = read_landing(spark, records_landing, records_schema).select(
        "user_id", q("id").alias("record_id"), ntz_as_utc_instant(q("ingested_at")).alias("arrived"), "source_file")
    requests = requests.withWatermark("asked", watermark).dropDuplicatesWithinWatermark(["request_id"])
    joined = requests.join(records.withWatermark("arrived", watermark), F.expr(
        f"subject_user_id = user_id AND arrived > asked AND arrived <= asked + INTERVAL {int(watched_hours)} HOURS"), "left")
    out = joined.withColumns({"requested_at": utc_instant_as_ntz(F.col("asked")),
                              "ingested_at": utc_instant_as_ntz(F.col("arrived"))}).select(
        "request_id", "subject_user_id", "requested_at", "record_id", "ingested_at", "source_file")
    run_until_drained(out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint), out_path)


def erasure_breaches(spark: SparkSession, out_path: str, checkpoint: str) -> DataFrame:
    """All breaches found so far, and one row with NULLs for each request without any."""
    state = spark.read.format("statestore").option("joinSide", "left").load(checkpoint).select("value.*")
    watched = state.select("request_id", "subject_user_id", utc_instant_as_ntz(F.col("asked")).alias("requested_at"))
    found = spark.read.schema(_BREACH).parquet(out_path)
    return found.unionByName(watched.join(found, "request_id", "left_anti"), allowMissingColumns=True)
