"""Joins events with the version of their key that was valid at the event's time.

Events and versions are swept together in time order, key by key. So that a key with very many events does not land in one
task, its time is cut into slots, each swept on its own. A slot starts with the key's last earlier version, which comes from
one row per key and slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medallion.functions.columns import q


def join_as_of(events: DataFrame, versions: DataFrame, key: str, event_time: str, valid_from: str, valid_to: str,
               carried: dict[str, str], slot: str = "day") -> DataFrame:
    """``events``, each once, with the ``carried`` columns (name in ``versions`` to name in the result) of its version.

    A version is valid from ``valid_from`` until before ``valid_to``, or without end if that is NULL; those of a key do not
    overlap. Events without a valid version, key or time get NULLs. ``slot`` (a unit of ``date_trunc``) must be short
    enough for one task to sweep a key's events in it.
    """
    names: Sequence[str] = events.columns
    place = lambda time: F.date_trunc(slot, time).cast("timestamp_ntz")
    event = F.struct(*[q(c) for c in names]).alias("_event")
    version = F.struct(q(valid_to).alias("_until"), *[q(c) for c in carried]).alias("_version")
    kept = versions.where(q(valid_from).isNotNull()).select(q(key).alias("_key"), q(valid_from).alias("_at"), version)
    no_version, no_event = F.lit(None).cast(kept.schema["_version"].dataType), F.lit(None)
    swept = events.select(q(key).alias("_key"), q(event_time).alias("_at"), event, no_version.alias("_version"))

    last = kept.groupBy("_key", place(F.col("_at")).alias("_slot")).agg(F.max_by("_version", "_at").alias("_last"))
    used = swept.where("_at IS NOT NULL").select("_key", place(F.col("_at")).alias("_slot")).distinct()
    earlier = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (used.withColumn("_last", no_version).unionByName(last).groupBy("_key", "_slot")
              .agg(F.first("_last", ignorenulls=True).alias("_last"))
              .select("_key", F.col("_slot").alias("_at"), F.last("_last", ignorenulls=True).over(earlier).alias("_version"))
              .where("_version IS NOT NULL"))

    no_event = no_event.cast(swept.schema["_event"].dataType).alias("_event")
    every = (swept.withColumn("_order", F.lit(2))
             .unionByName(kept.select("_key", "_at", no_event, "_version", F.lit(1).alias("_order")))
             .unionByName(starts.select("_key", "_at", no_event, "_version", F.lit(0).alias("_order"))))
    sweep = (Window.partitionBy("_key", place(F.col("_at"))).orderBy("_at", "_order")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (every.withColumn("_found", F.last("_version", ignorenulls=True).over(sweep)).where("_event IS NOT NULL"))
    valid = F.col("_key").isNotNull() & (F.col("_found._until").isNull() | (F.col("_at") < F.col("_found._until")))
    return found.select("_event.*", *[F.when(valid, F.col("_found")[c]).alias(name) for c, name in carried.items()])
