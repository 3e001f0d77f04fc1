"""Change data: snapshot diffs, net changes of a change feed, merges and latest states.

Per-key "latest" choices are maxima over structs whose leading fields are
the ordering values. A struct max is an ordinary aggregate with partial
aggregation, so a key holding a third of all changes is reduced to one
candidate per task before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallion.functions.columns import q, strict_iso_date, trim_lower

STATE_COLUMNS = ["id", "user_id", "status", "category", "amount", "description", "event_date", "updated_at"]
CHANGE_VALUES = ["user_id", "status", "category", "amount", "description", "date"]


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """Label each key inserted, deleted, updated or unchanged, naming the changed columns.

    NULL equals NULL and differs from any value; ``changed_columns`` keeps
    the order of ``compare`` and is empty unless the key was updated.
    """
    o = old.select(q(key).alias("_key"), F.lit(True).alias("_in_old"),
                   *[q(c).alias(f"_o_{i}") for i, c in enumerate(compare)])
    n = new.select(q(key).alias("_key"), F.lit(True).alias("_in_new"),
                   *[q(c).alias(f"_n_{i}") for i, c in enumerate(compare)])
    both = o.join(n, "_key", "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_o_{i}").eqNullSafe(F.col(f"_n_{i}")), F.lit(c)) for i, c in enumerate(compare)]))
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    change = (F.when(~in_old, "inserted").when(~in_new, "deleted")
              .when(F.size(changed) > 0, "updated").otherwise("unchanged"))
    return both.select(
        F.col("_key").alias(key), change.alias("change"),
        F.when(in_old & in_new, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The change feed with exact copies once and ``op`` upper-cased.

    Copies share their ``change_id``; grouping by (id, change_id) spreads a
    hot key over many tasks and collapses copies map-side.
    """
    cols = [c for c in changes.columns if c not in ("id", "change_id")]
    one = changes.groupBy("id", "change_id").agg(
        F.max(F.struct(*[q(c) for c in cols])).alias("_row"))
    out = one.select("id", "change_id", *[F.col(f"_row.{c}").alias(c) for c in cols])
    return out.withColumn("op", F.upper(q("op")))


def _winner(order: Sequence[str], payload: Sequence[str]) -> Column:
    return F.max(F.struct(*[q(c) for c in order], *[q(c) for c in payload]))


def net_changes(changes: DataFrame) -> DataFrame:
    """Per key: the winning change (latest change_ts, then greatest seq) and change counts.

    Copies collapse on (id, change_id) and each key keeps one candidate per task. ``op`` is the change's own
    text in capitals, whatever its value.
    """
    one = changes.select("id", "change_id", "change_ts", "seq", F.upper(q("op")).alias("op")).distinct()
    per_key = one.groupBy("id").agg(
        F.max(F.struct("change_ts", "seq", "change_id", "op")).alias("_w"),
        F.count(F.lit(1)).cast("bigint").alias("change_count"),
        F.count_if(F.col("op") == "D").cast("bigint").alias("deletes"),
        F.min("change_ts").alias("first_change_ts"))
    return per_key.select(
        "id", F.col("_w.change_id").alias("change_id"), F.col("_w.op").alias("op"),
        F.col("_w.change_ts").alias("change_ts"), F.col("_w.seq").alias("seq"),
        "change_count", "deletes", "first_change_ts")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per key, the single latest change with its values (ordering: change_ts, seq, change_id)."""
    dedup = distinct_changes(changes)
    per_key = dedup.groupBy("id").agg(
        _winner(["change_ts", "seq", "change_id"], ["op", *CHANGE_VALUES]).alias("_w"))
    return per_key.select("id", *[F.col(f"_w.{c}").alias(c) for c in
                                  ["change_ts", "seq", "change_id", "op", *CHANGE_VALUES]])


def merge_upsert(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply each key's latest change to the target state.

    A change applies when the key is absent from the target or its
    change_ts is later than the target row's ``updated_at``. Deletes remove
    the row; inserts and updates replace it (NULL values included), with
    ``event_date`` parsed strictly from the change's date text.
    """
    t = target.select(*[q(c).alias(f"_t_{c}") for c in STATE_COLUMNS])
    joined = t.join(latest, F.col("_t_id") == F.col("id"), "full_outer")
    applies = F.col("change_ts").isNotNull() & (
        F.col("_t_id").isNull() | (F.col("change_ts") > F.col("_t_updated_at")))
    upsert = applies & (F.col("op") != "D")
    keep_target = ~applies & F.col("_t_id").isNotNull()
    merged = joined.where(upsert | keep_target)
    return merged.select(
        F.when(upsert, F.col("id")).otherwise(F.col("_t_id")).alias("id"),
        *[F.when(upsert, F.col(c)).otherwise(F.col(f"_t_{c}")).alias(c)
          for c in ["user_id", "status", "category", "amount", "description"]],
        F.when(upsert, strict_iso_date(F.col("date"))).otherwise(F.col("_t_event_date")).alias("event_date"),
        F.when(upsert, F.col("change_ts")).otherwise(F.col("_t_updated_at")).alias("updated_at"))


def record_history(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each key with the time it was valid, from the target state and the change feed.

    A target row is valid from its ``updated_at``; later changes each end the version before them, and all but deletes
    open a new one. Of changes at one instant only the last in the log counts. ``valid_to`` is NULL for the current
    version. Arrival order does not matter.
    """
    start = target.select("id", *[q(c) for c in STATE_COLUMNS[1:-1]], q("updated_at").alias("valid_from"),
                          F.lit("I").alias("op"))
    last = distinct_changes(changes).groupBy("id", "change_ts").agg(
        _winner(["seq", "change_id"], ["op", *CHANGE_VALUES]).alias("_w"))
    applied = (last.join(target.select("id", q("updated_at").alias("_since")), "id", "left")
               .where(F.col("_since").isNull() | (F.col("change_ts") > F.col("_since")))
               .select("id", *[F.col(f"_w.{c}") for c in CHANGE_VALUES[:-1]],
                       strict_iso_date(F.col("_w.date")).alias("event_date"), F.col("change_ts").alias("valid_from"), "_w.op"))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return (start.unionByName(applied).withColumn("valid_to", following).where(F.col("op") != "D")
            .select("id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *STATE_COLUMNS[1:-1]))


def latest_record_state(raw: DataFrame) -> DataFrame:
    """Per record id: its current version across deliveries, with version and delivery counts.

    The current version has the greatest timestamp (NULL lowest), then the
    latest ingested_at, then the greatest source_file.
    """
    payload = ["timestamp", "user_id", "status", "category", "amount", "description", "date", "region", "attrs"]
    order = F.struct(q("timestamp").isNotNull().alias("_has_ts"), q("timestamp").alias("_ts"),
                     q("ingested_at").alias("_ing"), q("source_file").alias("_src"),
                     *[q(c).alias(c) for c in payload])
    per_id = raw.groupBy("id").agg(
        F.max(order).alias("_cur"),
        F.count_distinct("timestamp").cast("bigint").alias("versions"),
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"))
    status = trim_lower(F.col("_cur.status"))
    cols = [F.col(f"_cur.{c}").alias(c) for c in payload]
    cols[payload.index("status")] = F.when(status == "", F.lit(None)).otherwise(status).alias("status")
    return per_id.select("id", *cols, "versions", "deliveries", "first_seen", "last_seen")


# --- reference SQL (DuckDB) over the snapshots and the change feed -------------------------------

# Keys inserted, deleted, updated or unchanged between the May and June snapshots.
SNAPSHOT_DIFF_SQL = """
WITH o AS (SELECT * FROM record_snapshots WHERE snapshot_date = DATE '2024-05-31'),
     n AS (SELECT * FROM record_snapshots WHERE snapshot_date = DATE '2024-06-30'),
     j AS (SELECT coalesce(o.id, n.id) AS id, o.id IS NOT NULL AS in_old, n.id IS NOT NULL AS in_new,
                  list_filter([
                    CASE WHEN o.user_id IS DISTINCT FROM n.user_id THEN 'user_id' END,
                    CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END,
                    CASE WHEN o.category IS DISTINCT FROM n.category THEN 'category' END,
                    CASE WHEN o.amount IS DISTINCT FROM n.amount THEN 'amount' END,
                    CASE WHEN o.description IS DISTINCT FROM n.description THEN 'description' END,
                    CASE WHEN o.event_date IS DISTINCT FROM n.event_date THEN 'event_date' END,
                    CASE WHEN o.updated_at IS DISTINCT FROM n.updated_at THEN 'updated_at' END],
                    lambda x: x IS NOT NULL) AS diff
           FROM o FULL OUTER JOIN n ON o.id = n.id)
SELECT id,
       CASE WHEN NOT in_old THEN 'inserted' WHEN NOT in_new THEN 'deleted'
            WHEN len(diff) > 0 THEN 'updated' ELSE 'unchanged' END AS change,
       CASE WHEN in_old AND in_new THEN diff ELSE []::VARCHAR[] END AS changed_columns
FROM j
"""

_LATEST_CHANGE_SQL = """
d AS (SELECT DISTINCT * REPLACE (upper(op) AS op) FROM record_changes),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_ts DESC, seq DESC, change_id DESC) AS k FROM d)"""

# Net change per key of the change feed.
NET_CHANGES_SQL = f"""
WITH {_LATEST_CHANGE_SQL},
a AS (SELECT id, count(*)::BIGINT AS change_count, count(*) FILTER (WHERE op = 'D')::BIGINT AS deletes,
             min(change_ts) AS first_change_ts FROM d GROUP BY id)
SELECT w.id, w.change_id, w.op, w.change_ts, w.seq, a.change_count, a.deletes, a.first_change_ts
FROM w JOIN a USING (id) WHERE w.k = 1
"""

# The June snapshot with each key's latest change applied.
MERGE_UPSERT_SQL = f"""
WITH {_LATEST_CHANGE_SQL},
c AS (SELECT * FROM w WHERE k = 1),
t AS (SELECT * FROM record_snapshots WHERE snapshot_date = DATE '2024-06-30'),
j AS (SELECT t.id AS tid, t.user_id AS tuser, t.status AS tstatus, t.category AS tcat, t.amount AS tamount,
             t.description AS tdesc, t.event_date AS tdate, t.updated_at AS tupd, c.*,
             c.change_ts IS NOT NULL AND (t.id IS NULL OR c.change_ts > t.updated_at) AS applies
      FROM t FULL OUTER JOIN c ON t.id = c.id)
SELECT CASE WHEN applies THEN id ELSE tid END AS id,
       CASE WHEN applies THEN user_id ELSE tuser END AS user_id,
       CASE WHEN applies THEN status ELSE tstatus END AS status,
       CASE WHEN applies THEN category ELSE tcat END AS category,
       CASE WHEN applies THEN amount ELSE tamount END AS amount,
       CASE WHEN applies THEN description ELSE tdesc END AS description,
       CASE WHEN applies THEN CASE WHEN regexp_full_match("date", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                   THEN try_strptime("date", '%Y-%m-%d')::DATE END
            ELSE tdate END AS event_date,
       CASE WHEN applies THEN change_ts ELSE tupd END AS updated_at
FROM j
WHERE (applies AND op <> 'D') OR (NOT applies AND tid IS NOT NULL)
"""

# Current version of each record id.
LATEST_RECORD_STATE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" IS NOT NULL DESC, "timestamp" DESC,
                                          ingested_at DESC, source_file DESC, user_id DESC, status DESC,
                                          category DESC, amount DESC, description DESC, "date" DESC, region DESC,
                                          attrs DESC) AS k
           FROM raw_records),
a AS (SELECT id, count(DISTINCT "timestamp")::BIGINT AS versions, count(*)::BIGINT AS deliveries,
             min(ingested_at) AS first_seen, max(ingested_at) AS last_seen FROM raw_records GROUP BY id)
SELECT r.id, r."timestamp", r.user_id, nullif(lower(trim(r.status)), '') AS status, r.category, r.amount,
       r.description, r."date", r.region, r.attrs, a.versions, a.deliveries, a.first_seen, a.last_seen
FROM r JOIN a USING (id) WHERE r.k = 1
"""

# Raw records with the version of their id that was valid at the time of the event.
RECORD_STATE_AT_EVENT_SQL = """
WITH t AS (SELECT * FROM record_snapshots WHERE snapshot_date = DATE '2024-06-30'),
d AS (SELECT *, row_number() OVER (PARTITION BY id, change_ts ORDER BY seq DESC, change_id DESC) AS k
      FROM (SELECT DISTINCT * REPLACE (upper(op) AS op) FROM record_changes)),
v AS (SELECT id, updated_at AS valid_from, 'I' AS op, user_id, status, category, amount FROM t
      UNION ALL
      SELECT d.id, d.change_ts, d.op, d.user_id, d.status, d.category, d.amount FROM d LEFT JOIN t USING (id)
      WHERE k = 1 AND (t.id IS NULL OR d.change_ts > t.updated_at)),
h AS (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to FROM v)
SELECT r.id, r."timestamp", r.ingested_at, r.amount, h.valid_from, h.user_id, h.status, h.category, h.amount
FROM raw_records r LEFT JOIN h ON r.id = h.id AND h.op <> 'D' AND h.valid_from <= r."timestamp"
                                  AND (h.valid_to IS NULL OR r."timestamp" < h.valid_to)
"""
