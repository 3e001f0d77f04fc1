"""Builds a lake's tables in the order of their needs, letting no refused table reach those that need it.

Each table is built into a folder of its own, scored there, and published only if it passes. What an earlier run published stays
in place wherever this run refuses or skips a table, so readers never see a gap or a mixture.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.config import Thresholds
from medallion.operators.quality import quality_report
from medallion.session import scratch_path
from medallion.sources import writers

RESULTS = "layer string, table_name string, rows bigint, score double, status string"


@dataclass(frozen=True)
class LakeTable:
    """A table of the lake; ``build`` gets the published tables named in ``needs``."""

    name: str
    layer: str
    build: Callable[[Mapping[str, DataFrame]], DataFrame]
    needs: Sequence[str] = ()
    gated: bool = False
    score_column: str | None = None  # where the table's score goes on every row, if anywhere


def build_lake(spark: SparkSession, tables: Sequence[LakeTable], path: str, gate: float = Thresholds().gate) -> DataFrame:
    """Publish ``tables`` as Parquet under ``path``/<layer>/<name>; returns what became of each, as stored in ``path``/_runs.

    A gated table without rows or with a quality score below ``gate`` is ``refused``. A table that needs one that was not
    published is ``skipped``. Both keep their earlier version and count 0 rows.
    """
    by_name = {t.name: t for t in tables}
    if missing := {n for t in tables for n in t.needs} - set(by_name):
        raise ValueError(f"no table builds {sorted(missing)}")
    published, results = {}, {}
    for name in TopologicalSorter({t.name: t.needs for t in tables}).static_order():
        table = by_name[name]
        if not all(n in published for n in table.needs):
            results[name] = (table.layer, name, 0, None, "skipped")
            continue
        staged = scratch_path(spark, "lake_staging")
        table.build({n: published[n] for n in table.needs}).write.parquet(staged)
        try:
            built, score = spark.read.parquet(staged), None
            if table.gated:
                report = quality_report(built).first()
                rows, score = report["total_records"], report["overall_score"]
                if not rows or score < gate:
                    results[name] = (table.layer, name, 0, score, "refused")
                    continue
            else:
                rows = built.count()
            if table.score_column:
                built = built.withColumn(table.score_column, F.lit(score))
            target = f"{path.rstrip('/')}/{table.layer}/{name}"
            writers.write_partitioned_parquet(built, target)
            published[name] = spark.read.schema(built.schema).parquet(target)
            results[name] = (table.layer, name, rows, score, "published")
        finally:
            writers.remove_own_folder(spark, staged)
    found = spark.createDataFrame([results[t.name] for t in tables], RESULTS)
    found.coalesce(1).write.mode("append").json(f"{path.rstrip('/')}/_runs")
    return found
