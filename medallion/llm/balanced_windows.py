"""Near-equal training sequences by Karmarkar-Karp multiway differencing.

A document's whole capacities become sequences of their own; its rest is cut into a few equal pieces. Pieces are
collected until they fill a group of windows. Each piece starts as a partition with one filled window; the two
partitions with the largest imbalance are merged again and again, the fullest window of one with the emptiest of the
other, until one is left. If a window then exceeds the capacity, the group is balanced over one window more.
Tasks pack their own documents, so no token id is shuffled and memory stays bounded.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.staging import map_texts, text_slices
from medallion.llm.vocabulary import broadcast_vocabulary, encoder
from medallion.session import read_table

#: Windows balanced at a time, and the parts of a capacity that a piece may have at most.
GROUP_WINDOWS, PIECES_IN_WINDOW = 128, 4
#: Pieces under this part of a capacity are bundled up to it first, so that many tiny texts need few partitions.
TINY = 64
_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def difference(sizes: list[int], windows: int) -> tuple[np.ndarray, int]:
    """(window of each piece, tokens in the fullest window) by largest differencing over ``windows`` parts."""
    sums: dict[int, np.ndarray] = {}
    for i, size in enumerate(sizes):
        sums[i] = np.zeros(windows, np.int64)
        sums[i][0] = size
    heap = [(-size, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merged = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-joined, kind="stable")
        node = len(sizes) + len(merged)
        sums[node] = joined = joined[order]
        merged.append((a, b, order))
        heapq.heappush(heap, (int(joined[-1] - joined[0]), node))
    last = len(sizes) + len(merged) - 1
    windows_of = {last: np.arange(windows)}
    for node in range(last, len(sizes) - 1, -1):
        a, b, order = merged[node - len(sizes)]
        own = np.empty(windows, np.int64)
        own[order] = windows_of.pop(node)
        windows_of[a], windows_of[b] = own, own[::-1]
    return np.array([windows_of[i][0] for i in range(len(sizes))]), int(sums[last][0])


def balanced(sizes: list[int], capacity: int) -> np.ndarray:
    """Window of each piece, over as few near-equal windows as the capacity allows."""
    held, least = np.asarray(sizes, dtype=np.int64), max(1, capacity // TINY)
    tiny = held < least
    # Bundles are numbered from 0 down, other pieces from 1 up.
    bundle = np.where(tiny, -(np.cumsum(held * tiny) // least), np.arange(1, len(held) + 1))
    member = np.unique(bundle, return_inverse=True)[1]
    bundled = np.bincount(member, weights=held).astype(np.int64).tolist()
    windows = -(-sum(bundled) // capacity)
    while True:
        places, fullest = difference(bundled, windows)
        if fullest <= capacity:
            return places[member]
        windows += 1


def pack_balanced(docs: DataFrame, capacity: int = 1024, end_id: int = 0,
                  vocabulary_path: str | None = None) -> DataFrame:
    """Pack the token ids of every whole ``text``, each followed by ``end_id``, into sequences of ``capacity``.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before it), ``doc_tokens`` (the document's ids
    with ``end_id``), ``sequence_id``, ``offset`` (the piece's place there, without gaps from 0) and ``ids``
    (little-endian unsigned 32-bit). Each id is in one piece. NULL and empty texts are the one id ``end_id``. Rows that
    repeat are packed as often as they occur; other columns are ignored.
    """
    shared = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    longest = max(1, capacity // PIECES_IN_WINDOW)

    def rows(pieces: list[tuple], sequences: list[int]) -> pa.RecordBatch:
        order = sorted(range(len(pieces)), key=sequences.__getitem__)
        offsets, at, last = [], 0, None
        for i in order:
            at = at if sequences[i] == last else 0
            offsets.append(at)
            at, last = at + len(pieces[i][3]) // 4, sequences[i]
        columns = list(zip(*[pieces[i] for i in order], strict=True))
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array([sequences[i] for i in order], pa.int64()),
             pa.array(offsets, pa.int64()), pa.array(columns[3], pa.binary())],
            names=["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        following = TaskContext.get().partitionId() << 33
        rests, held = [], 0
        for batch in text_slices(batches):
            whole = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.array([*encode(text or "", allowed_special="all"), end_id], dtype="<u4")
                rest = len(ids) // capacity * capacity
                whole += [(doc, k, len(ids), ids[k:k + capacity].tobytes()) for k in range(0, rest, capacity)]
                parts = -(-(len(ids) - rest) // longest)
                cuts = [rest + (len(ids) - rest) * k // max(parts, 1) for k in range(parts + 1)]
                rests += [(doc, a, len(ids), ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:], strict=False)]
                held += len(ids) - rest
                if held >= GROUP_WINDOWS * capacity:
                    places = balanced([len(p[3]) // 4 for p in rests], capacity)
                    yield rows(rests, (following + places).tolist())
                    following += int(places.max()) + 1
                    rests, held = [], 0
            if whole:
                yield rows(whole, list(range(following, following + len(whole))))
                following += len(whole)
        if rests:
            places = balanced([len(p[3]) // 4 for p in rests], capacity)
            yield rows(rests, (following + places).tolist())

    return map_texts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), run,
                     _SCHEMA)


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into near-equal sequences of at most 1,024 tokens, one row per piece."""
    return (pack_balanced(read_table(spark, root, "documents"))
            .select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                    F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
