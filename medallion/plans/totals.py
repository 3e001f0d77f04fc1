"""Gold totals per category that follow the change feed without being rebuilt.

A change takes its record's old values out of the totals and puts the new ones in. Three things are kept under one folder,
each run adding an epoch of its own: the state of every record it touched, by how much it changed the number of records of each
account in each category, and the totals of each day. A run counts once its last part is written, and its last day tells the
next one where to go on; a run that stopped is done again under the same number. Days of a run are computed together, so
catching up takes one job, not one for each day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.functions.columns import money, q
from medallion.operators.changes import distinct_changes
from medallion.streaming.common import latest_per_key, list_epochs, read_epochs, write_epoch

_MONEY = T.DecimalType(38, 2)
_STATE = (T.StructType().add("id", T.LongType()).add("since", T.TimestampNTZType()).add("alive", T.BooleanType())
          .add("category", T.StringType()).add("amount", _MONEY).add("user_id", T.LongType()))
_ACCOUNTS = T.StructType().add("category", T.StringType()).add("user_id", T.LongType()).add("records", T.LongType())
TOTALS = (T.StructType().add("batch_day", T.DateType()).add("category", T.StringType()).add("record_count", T.LongType())
          .add("total_amount", _MONEY).add("distinct_users", T.LongType()))
_DONE = T.StructType().add("last_day", T.DateType())


def _cents() -> Column:
    return F.coalesce(money(q("amount")), F.lit(0).cast(_MONEY)).alias("amount")


def _next_run(spark: SparkSession, path: str) -> int:
    return max(list_epochs(spark, f"{path}/done"), default=-1) + 1


def _before(spark: SparkSession, path: str, part: str, schema: T.StructType, run: int) -> DataFrame:
    return read_epochs(spark, f"{path}/{part}", schema).where(F.col("epoch") < run)


def _totals_of(rows: DataFrame, day) -> DataFrame:
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("record_count"), F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
        F.count_distinct("user_id").alias("distinct_users")).select(F.lit(day).cast("date").alias("batch_day"), "*")


def start_totals(target: DataFrame, path: str) -> None:
    """Begin with the records of ``target`` (one row per id); does nothing if ``path`` has totals already."""
    spark = target.sparkSession
    if _next_run(spark, path):
        return
    state = target.select("id", q("updated_at").alias("since"), F.lit(True).alias("alive"), "category", _cents(), "user_id")
    write_epoch(state, f"{path}/state", 0)
    write_epoch(state.groupBy("category", "user_id").agg(F.count(F.lit(1)).alias("records")), f"{path}/accounts", 0)
    write_epoch(_totals_of(state, None), f"{path}/totals", 0)
    write_epoch(spark.createDataFrame([(None,)], _DONE), f"{path}/done", 0)


def refresh_totals(changes: DataFrame, path: str) -> None:
    """Apply the days of ``changes`` that follow the last one applied. Days already applied are passed over.

    A day's changes must be complete when it is applied; their order and copies do not matter.
    """
    spark, run = changes.sparkSession, _next_run(changes.sparkSession, path)
    last: date | None = _before(spark, path, "done", _DONE, run).agg(F.max("last_day")).first()[0]
    day = F.to_date("change_ts")
    new = changes.where(day > F.lit(last)) if last else changes
    days = new.select(day.alias("batch_day")).distinct().checkpoint()
    newest = days.agg(F.max("batch_day")).first()[0]
    if newest is None:
        return

    # The last change of each record and day; one applies if the record is new or was last changed before it.
    final = (distinct_changes(new).groupBy("id", day.alias("batch_day"))
             .agg(F.max(F.struct("change_ts", "seq", "change_id", "op", "category", "amount", "user_id")).alias("c"))
             .select("id", "batch_day", "c.*"))
    touched = final.select("id").distinct()
    state = latest_per_key(_before(spark, path, "state", _STATE, run).join(touched, "id", "left_semi"), ["id"])
    applied = (final.join(state.select("id", "since"), "id", "left").where("since IS NULL OR change_ts > since")
               .select("id", "batch_day", F.col("change_ts").alias("since"), (F.col("op") != "D").alias("alive"), "category",
                       _cents(), "user_id"))
    by_record = Window.partitionBy("id").orderBy(F.col("batch_day").asc_nulls_first())
    values = F.struct("alive", "category", "amount", "user_id")
    steps = (applied.unionByName(state.withColumn("batch_day", F.lit(None).cast("date")))
             .withColumn("old", F.lag(values).over(by_record)).where("batch_day IS NOT NULL").checkpoint())
    newest_state = steps.groupBy("id").agg(F.max_by(F.struct(*_STATE.names[1:]), "batch_day").alias("s")).select("id", "s.*")

    moves = (steps.select("batch_day", F.inline(F.array(
        F.struct(F.lit(1).alias("sign"), "alive", "category", "amount", "user_id"),
        F.struct(F.lit(-1).alias("sign"), *[F.col(f"old.{c}").alias(c) for c in ("alive", "category", "amount", "user_id")]))))
        .where("alive").groupBy("batch_day", "category", "user_id")
        .agg(F.sum("sign").alias("records"), F.sum(F.col("sign") * F.col("amount")).alias("amount")).checkpoint())
    accounts = moves.groupBy("category", "user_id").agg(F.sum("records").alias("records"))
    same = lambda a, b: a["category"].eqNullSafe(b["category"]) & a["user_id"].eqNullSafe(b["user_id"])
    earlier = _before(spark, path, "accounts", _ACCOUNTS, run)
    held = earlier.join(accounts, same(earlier, accounts), "left_semi").groupBy("category", "user_id").agg(
        F.sum("records").alias("records"))
    by_account = Window.partitionBy("category", "user_id").orderBy(F.col("batch_day").asc_nulls_first())
    counted = (moves.unionByName(held.withColumn("batch_day", F.lit(None).cast("date")).withColumn("amount", F.lit(0)))
               .withColumn("now", F.sum("records").over(by_account)).where("batch_day IS NOT NULL"))
    users = F.when(F.col("user_id").isNull(), 0).otherwise(
        (F.col("now") > 0).cast("int") - (F.col("now") - F.col("records") > 0).cast("int"))
    per_day = counted.groupBy("batch_day", "category").agg(
        F.sum("records").alias("record_count"), F.sum("amount").alias("total_amount"), F.sum(users).alias("distinct_users"))

    totals = _before(spark, path, "totals", TOTALS, run)
    totals = totals.where(F.col("batch_day").eqNullSafe(F.lit(last).cast("date"))).drop("epoch").withColumn(
        "batch_day", F.lit(None).cast("date"))
    by_category = Window.partitionBy("category").orderBy(F.col("batch_day").asc_nulls_first())
    running = totals.unionByName(per_day).select(
        "category", F.col("batch_day").alias("from_day"), F.lead("batch_day").over(by_category).alias("to_day"),
        *[F.sum(c).over(by_category).cast(TOTALS[c].dataType).alias(c) for c in TOTALS.names[2:]])
    current = (F.col("from_day").isNull() | (F.col("batch_day") >= F.col("from_day"))) & (F.col("to_day").isNull() | (F.col("batch_day") < F.col("to_day")))
    write_epoch(newest_state, f"{path}/state", run)
    write_epoch(accounts, f"{path}/accounts", run)
    write_epoch(running.where("record_count > 0").join(days, current).select(*TOTALS.names), f"{path}/totals", run)
    write_epoch(spark.createDataFrame([(newest,)], _DONE), f"{path}/done", run)


def daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals after each applied day, for every category that had records then."""
    return _before(spark, path, "totals", TOTALS, _next_run(spark, path)).where("batch_day IS NOT NULL").drop("epoch")


# --- reference SQL (DuckDB) over the snapshots and the change feed -------------------------------

# Totals per category after each day of changes, each day merged anew into the June snapshot.
DAILY_TOTALS_SQL = """
WITH days AS (SELECT DISTINCT change_ts::DATE AS batch_day FROM record_changes),
c AS (SELECT DISTINCT * REPLACE (upper(op) AS op) FROM record_changes),
t AS (SELECT * FROM record_snapshots WHERE snapshot_date = DATE '2024-06-30'),
w AS (SELECT batch_day, c.*, row_number() OVER (PARTITION BY batch_day, id ORDER BY change_ts DESC, seq DESC, change_id DESC) AS k
      FROM days JOIN c ON c.change_ts::DATE <= batch_day),
l AS (SELECT w.* FROM w LEFT JOIN t USING (id) WHERE k = 1 AND (t.id IS NULL OR w.change_ts > t.updated_at)),
m AS (SELECT batch_day, category, amount, user_id FROM l WHERE op <> 'D'
      UNION ALL
      SELECT batch_day, t.category, t.amount, t.user_id FROM days CROSS JOIN t
      WHERE NOT EXISTS (FROM l WHERE l.batch_day = days.batch_day AND l.id = t.id))
SELECT batch_day, category, count(*)::BIGINT AS record_count,
       sum(CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount::DECIMAL(38, 2) END)::DECIMAL(38, 2) AS total_amount,
       count(DISTINCT user_id)::BIGINT AS distinct_users
FROM m GROUP BY ALL
"""
