"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.session import scratch_path


def staged(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back, so that later steps reuse it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, held: str = "1", most: int = 1_000_000) -> DataFrame:
    """``df`` for use in a join beside whole texts: broadcast if its rows hold at most ``most`` values, else shuffled.

    ``held`` says in SQL how many values a row holds. ``df`` is staged first, so counting it costs no second run.
    """
    df = staged(df, "join-side")
    total = df.agg(F.sum(F.expr(held))).first()[0] or 0
    return F.broadcast(df) if total <= most else df


def map_texts(docs: DataFrame, function: Callable, schema: str, most_bytes: int = 4_000_000) -> DataFrame:
    """``docs.mapInArrow(function, schema)`` for rows with whole texts.

    A batch has 10,000 rows or 64 MB by default, which executors hold several times over, outside the heap. This lowers the
    session's limit to ``most_bytes``, unless it is lower already.
    """
    conf, limit = docs.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    now = int(str(conf.get(limit)).rstrip("bB"))
    if now > most_bytes or now <= 0:
        conf.set(limit, most_bytes)
    return docs.mapInArrow(function, schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                most_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most_bytes`` of text; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
