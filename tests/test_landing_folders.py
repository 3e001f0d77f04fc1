"""Streams over landing folders with many files."""

from __future__ import annotations

from medallion.streaming.common import run_until_drained
from medallion.streaming.jobs import read_landing


def test_many_landed_files_are_looked_up_in_few_tasks(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    files = 2 * spark.sparkContext.defaultParallelism + 40
    spark.range(0, files, 1, files).write.json(landing)
    stream = read_landing(spark, landing, spark.range(1).schema)
    query = run_until_drained(stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "progress")), out)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) < files
    assert spark.read.parquet(out).count() == files
