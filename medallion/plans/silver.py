"""Bronze → silver: clean, score, gate and publish.

``clean_records`` is the lazy cleaning chain. ``run_summary`` scores the raw
and the cleaned rows in one scan: the cleaned row is a function of the raw
row, so a single aggregation computes both rows' fingerprints and cell
counts (Spark expands each row into the two distinct counts). ``silver_job``
stages bronze once as Parquet on shared storage, so the scored rows are
exactly the written rows and JSON is parsed once, then gates and publishes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.config import SCORE_WEIGHTS, RunClock, Thresholds
from medallion.functions.columns import is_string, q, row_fingerprint, sum_ints
from medallion.operators import clean, quality, standardize
from medallion.session import scratch_path
from medallion.sources import readers, writers

SUMMARY_COLUMNS = [
    "records_processed", "records_output",
    "initial_completeness", "initial_uniqueness", "initial_validity", "initial_score", "initial_meets_threshold",
    "final_completeness", "final_uniqueness", "final_validity", "final_score", "final_meets_threshold",
    "transformation_timestamp",
]


class QualityGateError(ValueError):
    """The cleaned table scored below the publishing gate; nothing was written."""

    def __init__(self, message: str, report: dict):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class SilverOptions:
    clock: RunClock = RunClock()
    partition: bool = True
    required: Sequence[str] = ("processed_timestamp",)
    thresholds: Thresholds = Thresholds()


def clean_records(bronze: DataFrame, options: SilverOptions = SilverOptions()) -> DataFrame:
    """The silver rows without their score: names, audit columns, fills, bucket, date, partitions."""
    std = standardize.standardize_column_names(bronze)
    out = standardize.add_audit_columns(std, options.clock, hash_columns=list(std.columns))
    out = clean.fill_defaults(out)
    out = clean.bucket_amount(out)
    out = clean.parse_date(out)
    out = clean.drop_invalid_rows(out, options.required)
    if options.partition:
        out = clean.derive_partition_columns(out, options.clock)
    return out


def _flags(df: DataFrame, columns: Sequence[str]) -> tuple[Column, Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    nulls = sum_ints(q(c).isNull() for c in columns)
    empties = sum_ints(F.coalesce(q(c) == F.lit(""), F.lit(False)) for c in columns if is_string(types[c]))
    return nulls, empties


def _scores(prefix: str, n: Column, cols: int, nulls: Column, empties: Column, distinct: Column,
            thresholds: Thresholds) -> dict[str, Column]:
    cells = n.cast("double") * F.lit(float(cols))
    empty = n == 0
    comp = F.when(empty, F.lit(0.0)).otherwise(1.0 - nulls / cells)
    uniq = F.when(empty, F.lit(1.0)).otherwise(distinct / n.cast("double"))
    val = F.when(empty | F.lit(cols == 0), F.lit(1.0)).otherwise(1.0 - (nulls + empties) / cells)
    wc, wu, wv = SCORE_WEIGHTS
    score = F.lit(wc) * comp + F.lit(wu) * uniq + F.lit(wv) * val
    return {
        f"{prefix}_completeness": comp.cast("double"),
        f"{prefix}_uniqueness": uniq.cast("double"),
        f"{prefix}_validity": val.cast("double"),
        f"{prefix}_score": score.cast("double"),
        f"{prefix}_meets_threshold": score >= F.lit(thresholds.report),
    }


def run_summary(bronze: DataFrame, options: SilverOptions = SilverOptions()) -> DataFrame:
    """One row: rows in and out and the reports before and after cleaning, from one scan."""
    raw_cols = list(bronze.columns)
    rh1, rh2 = row_fingerprint(bronze, raw_cols)
    rn, re_ = _flags(bronze, raw_cols)
    marks = {"__raw_h1": rh1, "__raw_h2": rh2, "__raw_n": rn, "__raw_e": re_}
    marked = bronze.withColumns(marks)
    # Clean with the marks riding along; they keep their names and are never filled.
    std = standardize.standardize_column_names(marked)
    silver_input = [c for c in std.columns if not c.startswith("__raw_")]
    # The fingerprint's text is taken before any fill, as the silver rows' own record_hash is.
    std = std.withColumn("__raw_text", F.concat(F.lit("#"), standardize.record_hash_text(std, silver_input)))
    out = standardize.add_audit_columns(std, options.clock, hash_columns=silver_input)
    out = clean.fill_defaults(out)
    out = clean.bucket_amount(out)
    out = clean.parse_date(out)
    kept = F.lit(True)
    for c in options.required:
        if c in out.columns:
            kept = kept & q(c).isNotNull()
    if options.partition:
        out = clean.derive_partition_columns(out, options.clock)
    silver_cols = [c for c in out.columns if not c.startswith("__raw_")]
    # For scoring, the fingerprint stands in for its SHA-256: equal texts give equal digests and the
    # digest is never NULL or '', so the prefixed text scores the same without hashing every row.
    scored = out.withColumn("record_hash", F.col("__raw_text"))
    sh1, sh2 = row_fingerprint(scored, silver_cols)
    sn, se = _flags(scored, silver_cols)
    rows = scored.select(
        "__raw_h1", "__raw_h2", "__raw_n", "__raw_e", kept.alias("_kept"),
        F.when(kept, sh1).alias("_s1"), F.when(kept, sh2).alias("_s2"),
        F.when(kept, sn).alias("_sn"), F.when(kept, se).alias("_se"))
    agg = rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("_n_in"),
        F.count_if("_kept").cast("bigint").alias("_n_out"),
        F.coalesce(F.sum("__raw_n"), F.lit(0)).cast("bigint").alias("_rn"),
        F.coalesce(F.sum("__raw_e"), F.lit(0)).cast("bigint").alias("_re"),
        F.count_distinct("__raw_h1", "__raw_h2").cast("bigint").alias("_rd"),
        F.coalesce(F.sum("_sn"), F.lit(0)).cast("bigint").alias("_sn"),
        F.coalesce(F.sum("_se"), F.lit(0)).cast("bigint").alias("_se"),
        F.count_distinct("_s1", "_s2").cast("bigint").alias("_sd"),
    )
    t = options.thresholds
    cols = {
        "records_processed": F.col("_n_in"),
        "records_output": F.col("_n_out"),
        **_scores("initial", F.col("_n_in"), len(raw_cols), F.col("_rn"), F.col("_re"), F.col("_rd"), t),
        **_scores("final", F.col("_n_out"), len(silver_cols), F.col("_sn"), F.col("_se"), F.col("_sd"), t),
        "transformation_timestamp": F.lit(options.clock.utc).cast(T.TimestampType()),
        "initial_null_cells": F.col("_rn"), "initial_empty_string_cells": F.col("_re"),
        "initial_distinct_records": F.col("_rd"), "initial_column_count": F.lit(len(raw_cols)),
        "final_null_cells": F.col("_sn"), "final_empty_string_cells": F.col("_se"),
        "final_distinct_records": F.col("_sd"), "final_column_count": F.lit(len(silver_cols)),
    }
    return agg.select(*[c.alias(n) for n, c in cols.items()])


def bronze_to_silver(bronze: DataFrame, options: SilverOptions = SilverOptions()) -> tuple[DataFrame, dict]:
    """Silver rows with the table's final score on every row, and the run summary.

    The summary (one row) is collected to stamp the score; the silver frame
    stays lazy.
    """
    summary = run_summary(bronze, options).first().asDict()
    silver = clean_records(bronze, options).withColumn(
        "data_quality_score", F.lit(summary["final_score"]).cast("double"))
    return silver, summary


def quality_detail(bronze: DataFrame, options: SilverOptions = SilverOptions()) -> DataFrame:
    """Both quality reports column by column: one row per ``stage`` (initial, final) and column.

    ``duplicate_records``, ``overall_score`` and ``low_dimensions`` (the dimensions under their thresholds) repeat on
    every row of a stage. Each stage takes two scans, however many columns it has.
    """
    t, stages = options.thresholds, []
    for stage, df in (("initial", bronze), ("final", clean_records(bronze, options))):
        report = quality.quality_report(df, thresholds=t).first()
        low = [d for d in ("completeness", "uniqueness", "validity") if report[d] < getattr(t, d)]
        stages.append(quality.column_profile(df).select(
            F.lit(stage).alias("stage"), "*", F.lit(report["duplicate_records"]).cast("bigint").alias("duplicate_records"),
            F.lit(report["overall_score"]).alias("overall_score"),
            F.array(*map(F.lit, low)).cast("array<string>").alias("low_dimensions")))
    return stages[0].unionByName(stages[1])


def write_quality_detail(bronze: DataFrame, path: str, options: SilverOptions = SilverOptions()) -> DataFrame:
    """:func:`quality_detail`, with both reports stored in the run's metadata at ``path`` as one JSON line."""
    detail = quality_detail(bronze, options)
    summary = run_summary(bronze, options).first().asDict()
    writers.write_json_line(metadata_frame(bronze.sparkSession, summary, detail), path)
    return detail


_DETAIL = "array<struct<column_name string, null_count bigint, valid_records bigint, validity_score double>>"


def metadata_frame(spark: SparkSession, summary: dict, detail: DataFrame | None = None,
                   corrupt: Sequence[str] = (), corrupt_files: int = 0) -> DataFrame:
    """The run-metadata record: both reports, the run time, the row counts and the files that could not be read.

    ``detail`` (of :func:`quality_detail`) adds each column's counts, the duplicates and the low dimensions.
    """
    rows = detail.orderBy("position").collect() if detail is not None else []
    columns = {s: [(r["column_name"], r["null_count"], r["valid_records"], r["validity_score"])
                   for r in rows if r["stage"] == s] for s in ("initial", "final")}
    low = {r["stage"]: r["low_dimensions"] for r in rows}
    duplicates = {r["stage"]: r["duplicate_records"] for r in rows}
    record = spark.createDataFrame(
        [(columns["initial"], columns["final"], low.get("initial", []), low.get("final", []), list(corrupt))],
        f"initial_columns {_DETAIL}, final_columns {_DETAIL}, initial_low array<string>, final_low array<string>, "
        "corrupt_files array<string>")

    def report(prefix: str) -> Column:
        return F.struct(
            F.lit(summary[f"{prefix}_score"]).alias("overall_quality_score"),
            F.lit(summary[f"{prefix}_meets_threshold"]).alias("meets_threshold"),
            F.lit(summary[f"{prefix}_completeness"]).alias("completeness"),
            F.lit(summary[f"{prefix}_uniqueness"]).alias("uniqueness"),
            F.lit(summary[f"{prefix}_validity"]).alias("validity"),
            F.lit(summary[f"{prefix}_null_cells"]).cast("bigint").alias("null_cells"),
            F.lit(summary[f"{prefix}_empty_string_cells"]).cast("bigint").alias("empty_string_cells"),
            F.lit(summary[f"{prefix}_distinct_records"]).cast("bigint").alias("distinct_records"),
            F.lit(duplicates.get(prefix)).cast("bigint").alias("duplicate_records"),
            F.col(f"{prefix}_low").alias("low_dimensions"),
            F.col(f"{prefix}_columns").alias("columns"),
        )
    return record.select(
        report("initial").alias("initial_quality"),
        report("final").alias("final_quality"),
        F.lit(summary["transformation_timestamp"]).alias("transformation_timestamp"),
        F.lit(summary["records_processed"]).cast("bigint").alias("records_processed"),
        F.lit(summary["records_output"]).cast("bigint").alias("records_output"),
        F.lit(corrupt_files).cast("bigint").alias("corrupt_file_count"), "corrupt_files",
    )


#: Unreadable files that the run metadata names; all of them are counted and listed beside the silver table.
NAMED_CORRUPT_FILES = 100


def silver_job(spark: SparkSession, job_name: str, bronze_path: str, silver_path: str,
               partition_columns: Sequence[str] = ("year", "month"), quality_threshold: float = 0.85,
               schema: T.StructType | None = None, clock: RunClock | None = None,
               multiline: bool = True, recursive: bool = False, replace_partitions: bool = False) -> dict | None:
    """The whole job: read bronze JSON, clean and score, gate, publish silver and run metadata.

    Returns the run summary, or ``None`` when bronze holds no records (then
    nothing is written). Raises :class:`QualityGateError`, carrying the
    summary, when the final score is below ``quality_threshold``; silver is
    then left as it was. Metadata goes to the sibling folder
    ``<silver_path>_metadata``.

    Input that does not parse becomes no silver row: its text and path go to
    the sibling folder ``<silver_path>_corrupt``, its count and paths into the
    metadata. ``replace_partitions`` replaces only the partitions that the
    run holds rows for.
    """
    clock = clock or RunClock()
    options = SilverOptions(clock=clock, partition=True,
                            thresholds=Thresholds(gate=quality_threshold))
    spark.sparkContext.setJobGroup(job_name, f"bronze to silver: {bronze_path}")
    text = "_unreadable"
    bronze = readers.read_json(spark, bronze_path, schema=schema, multiline=multiline, recursive=recursive,
                               corrupt_column=text)
    if text not in bronze.columns:
        bronze = bronze.withColumn(text, F.lit(None).cast("string"))
    bronze = bronze.withColumn("_file", F.col("_metadata.file_path"))
    staged_path = scratch_path(spark, "silver_job_staging")
    bronze.write.mode("overwrite").parquet(staged_path)
    try:
        landed = spark.read.parquet(staged_path)
        fields = [c for c in landed.columns if c not in (text, "_file")]
        # A record with one unfit value keeps its other fields; a broken file or line has none.
        empty = F.coalesce(*[q(c).cast("string") for c in fields]).isNull() if fields else F.lit(True)
        broken = F.col(text).isNotNull() & empty
        staged = landed.where(~broken).drop(text, "_file")
        unread = landed.where(broken).select(F.col("_file").alias("file"), F.col(text).alias("text"))
        corrupt = unread.select("file").distinct()
        corrupt_files = corrupt.count()
        summary = run_summary(staged, options).first().asDict()
        if summary["records_processed"] and summary["final_score"] < quality_threshold:
            raise QualityGateError(
                f"data quality {summary['final_score']:.3f} is below the gate {quality_threshold}", summary)
        if corrupt_files or summary["records_processed"]:
            unread.write.mode("overwrite").parquet(silver_path.rstrip("/") + "_corrupt")
        if summary["records_processed"] == 0:
            return None
        silver = clean_records(staged, options).withColumn(
            "data_quality_score", F.lit(summary["final_score"]).cast("double"))
        # The run's own date is the same on every row.
        writers.write_partitioned_parquet(silver, silver_path, partition_columns, dynamic=replace_partitions,
                                          balance=not set(partition_columns) <= set(clean.PARTITION_COLUMNS))
        named = [r["file"] for r in corrupt.orderBy("file").limit(NAMED_CORRUPT_FILES).collect()]
        record = metadata_frame(spark, summary, quality_detail(staged, options), named, corrupt_files)
        writers.write_json_line(record, silver_path.rstrip("/") + "_metadata")
        return summary
    finally:
        writers.remove_own_folder(spark, staged_path)


def reload_partitions(bronze: DataFrame, path: str, partition: str, value: Column,
                      options: SilverOptions = SilverOptions()) -> dict:
    """Clean ``bronze`` and replace only those partitions of the silver table at ``path`` that it holds rows for.

    ``value`` gives each cleaned row its ``partition``. The run is scored on the columns of ``bronze`` alone, which the added
    ones would flatter. A run below the gate raises :class:`QualityGateError` and one without rows does nothing; both leave the
    table as it was. Each run that publishes adds its report to ``<path>_metadata``. Returns the report.
    """
    cleaned = clean_records(bronze, replace(options, partition=False))
    scored = standardize.standardize_column_names(bronze).columns
    reported = quality.quality_report(cleaned.select(*map(q, scored)), thresholds=options.thresholds)
    report = reported.first().asDict()
    if report["total_records"] == 0:
        return report
    if report["overall_score"] < options.thresholds.gate:
        raise QualityGateError(f"data quality {report['overall_score']:.3f} is below the gate {options.thresholds.gate}", report)
    rows = cleaned.withColumn("data_quality_score", F.lit(report["overall_score"])).withColumn(partition, value)
    writers.overwrite_partitions(rows, path, [partition])
    record = bronze.sparkSession.createDataFrame([tuple(report.values())], reported.schema)
    (record.withColumn("run_ts", F.lit(options.clock.utc).cast(T.TimestampType())).coalesce(1)
     .write.mode("append").json(path.rstrip("/") + "_metadata"))
    return report


def simple_silver(bronze: DataFrame, clock: RunClock, keys: Sequence[str] = ("id", "timestamp"),
                  score: float = 0.95) -> DataFrame:
    """The short sample job's rows: stamp, constant score, one row per key, two fills, day partitions."""
    out = bronze.withColumns({
        "processed_timestamp": F.lit(clock.utc).cast(T.TimestampType()),
        "data_quality_score": F.lit(score).cast("double"),
    })
    out = out.dropDuplicates(list(keys))
    out = clean.fill_defaults(out, {"status": "unknown", "amount": 0.0})
    return clean.derive_partition_columns(out, clock)


def write_simple_silver(bronze: DataFrame, silver_path: str, clock: RunClock) -> None:
    """Write the short sample job's rows as Parquet partitioned by year, month and day."""
    writers.write_partitioned_parquet(simple_silver(bronze, clock), silver_path, clean.PARTITION_COLUMNS, balance=False)


# --- reference SQL (DuckDB) over the raw record feed ---------------------------------------------

# Rows in and out and the reports before and after cleaning of raw_records (run at 2024-08-01 UTC).
# The cleaned row's distinctness is that of its cleaned values plus its fingerprint text.
RUN_SUMMARY_SQL = """
WITH raw AS (
  SELECT count(*) AS n,
         12 * count(*) - (count(id) + count("timestamp") + count(user_id) + count(status) + count(category)
           + count(amount) + count(description) + count("date") + count(region) + count(attrs)
           + count(source_file) + count(ingested_at)) AS nulls,
         count(*) FILTER (WHERE status = '') + count(*) FILTER (WHERE category = '')
           + count(*) FILTER (WHERE description = '') + count(*) FILTER (WHERE "date" = '')
           + count(*) FILTER (WHERE region = '') + count(*) FILTER (WHERE attrs = '')
           + count(*) FILTER (WHERE source_file = '') AS empties
  FROM raw_records),
rawd AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM raw_records)),
cleaned AS (
  SELECT id, "timestamp", user_id, coalesce(status, 'unknown') AS status, coalesce(category, 'other') AS category,
         CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount,
         coalesce(description, 'not_provided') AS description,
         CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime("date", '%Y-%m-%d')::DATE END AS "date",
         region, attrs, source_file, ingested_at,
         concat_ws('|', id, "timestamp", user_id, status, category, amount, description, "date", region, attrs,
                   source_file, ingested_at) AS fingerprint_text
  FROM raw_records),
fin AS (
  SELECT count(*) AS n,
         21 * count(*) - (count(id) + count("timestamp") + count(user_id) + count(status) + count(category)
           + count(amount) + count(description) + count("date") + count(region) + count(attrs)
           + count(source_file) + count(ingested_at) + 9 * count(*)) AS nulls,
         count(*) FILTER (WHERE status = '') + count(*) FILTER (WHERE category = '')
           + count(*) FILTER (WHERE description = '') + count(*) FILTER (WHERE region = '')
           + count(*) FILTER (WHERE attrs = '') + count(*) FILTER (WHERE source_file = '') AS empties
  FROM cleaned),
find AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM cleaned))
SELECT raw.n::BIGINT AS records_processed, fin.n::BIGINT AS records_output,
       CASE WHEN raw.n = 0 THEN 0.0 ELSE 1 - raw.nulls / (12.0 * raw.n) END AS initial_completeness,
       CASE WHEN raw.n = 0 THEN 1.0 ELSE rawd.d / raw.n END AS initial_uniqueness,
       CASE WHEN raw.n = 0 THEN 1.0 ELSE 1 - (raw.nulls + raw.empties) / (12.0 * raw.n) END AS initial_validity,
       0.3 * initial_completeness + 0.3 * initial_uniqueness + 0.4 * initial_validity AS initial_score,
       initial_score >= 0.9 AS initial_meets_threshold,
       CASE WHEN fin.n = 0 THEN 0.0 ELSE 1 - fin.nulls / (21.0 * fin.n) END AS final_completeness,
       CASE WHEN fin.n = 0 THEN 1.0 ELSE find.d / fin.n END AS final_uniqueness,
       CASE WHEN fin.n = 0 THEN 1.0 ELSE 1 - (fin.nulls + fin.empties) / (21.0 * fin.n) END AS final_validity,
       0.3 * final_completeness + 0.3 * final_uniqueness + 0.4 * final_validity AS final_score,
       final_score >= 0.9 AS final_meets_threshold,
       TIMESTAMPTZ '2024-08-01 00:00:00+00' AS transformation_timestamp
FROM raw, rawd, fin, find
"""


def main(argv: Sequence[str] | None = None) -> int:
    """Command-line entry for ``spark-submit``: run the silver job once.

    Example (with the package shipped as ``--py-files medallion.zip``)::

        spark-submit --py-files medallion.zip medallion/plans/silver.py --job-name nightly \
            --bronze-path s3://lake/bronze/records --silver-path s3://lake/silver/records \
            --partition-columns year,month --quality-threshold 0.85
    """
    import argparse

    parser = argparse.ArgumentParser(prog="silver_job", description=silver_job.__doc__.splitlines()[0])
    parser.add_argument("--job-name", required=True)
    parser.add_argument("--bronze-path", required=True)
    parser.add_argument("--silver-path", required=True)
    parser.add_argument("--partition-columns", default="year,month")
    parser.add_argument("--quality-threshold", type=float, default=0.85)
    parser.add_argument("--json-lines", action="store_true", help="bronze files hold one record per line")
    parser.add_argument("--schema", help="bronze schema as a DDL string; inferred from the files when absent")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(args.job_name).getOrCreate()
    columns = [c.strip() for c in args.partition_columns.split(",") if c.strip()]
    schema = T.StructType.fromDDL(args.schema) if args.schema else None
    summary = silver_job(spark, args.job_name, args.bronze_path, args.silver_path, columns, args.quality_threshold,
                         schema=schema, multiline=not args.json_lines)
    print("no records" if summary is None else f"published {summary['records_output']} rows, "
                                                f"score {summary['final_score']:.3f}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
