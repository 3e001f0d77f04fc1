"""Token-id matrices for training: documents packed into rows of fixed length by best-fit decreasing.

Each task encodes its documents and packs them window by window (a few million tokens), so no token id is shuffled
and memory stays bounded. Within a window, pieces are placed from long to short, each into the fullest row that still
has room; a segment tree over the free capacities finds that row. A document longer than a row is cut into whole
rows and one rest, without losing a token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.staging import map_texts, text_slices
from medallion.llm.vocabulary import broadcast_vocabulary, encoder
from medallion.session import read_table

ROW_TOKENS = 2048
WINDOW_TOKENS = 4_000_000


class FreeSpace:
    """Rows by free capacity; finds the row with the least capacity that is still enough."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def put(self, row: int, free: int) -> None:
        self.rows.setdefault(free, []).append(row)
        self._add(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (row, free capacity) of the best fit, or None."""
        node = size + self.leaves
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._add(free, -1)
        return self.rows[free].pop(), free

    def _add(self, free: int, n: int) -> None:
        node = free + self.leaves
        while node:
            self.filled[node] += n
            node >>= 1


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece indexes; every size is from 1 to ``capacity``."""
    rows: list[list[int]] = []
    space = FreeSpace(capacity)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = space.take(sizes[piece])
        row, free = found or (len(rows), capacity)
        if found is None:
            rows.append([])
        rows[row].append(piece)
        if free > sizes[piece]:
            space.put(row, free - sizes[piece])
    return rows


def _matrix(pieces: list[tuple[int, int, np.ndarray]], row_tokens: int, pad: int, first: int) -> pa.RecordBatch:
    rows = best_fit_decreasing([len(ids) for _, _, ids in pieces], row_tokens)
    matrix = np.full((len(rows), row_tokens), pad, dtype="<i4")
    ends, owners, starts = [], [], []
    for line, row in zip(matrix, rows, strict=True):
        parts = [pieces[i] for i in row]
        joined = np.concatenate([ids for _, _, ids in parts])
        line[:len(joined)] = joined
        ends.append([0, *np.cumsum([len(ids) for _, _, ids in parts]).tolist()])
        owners.append([doc for doc, _, _ in parts])
        starts.append([start for _, start, _ in parts])
    offsets = np.arange(0, matrix.size + 1, row_tokens, dtype=np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array(np.arange(first, first + len(rows))),
        pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel())),
        pa.array(ends, pa.list_(pa.int32())),
        pa.array([e[:-1] for e in ends], pa.list_(pa.int32())),
        pa.array(owners, pa.list_(pa.int64())),
        pa.array(starts, pa.list_(pa.int64())),
    ], names=["row_id", "ids", "cumulative_lengths", "position_resets", "doc_ids", "doc_starts"])


def pack_token_matrices(docs: DataFrame, row_tokens: int = ROW_TOKENS, vocabulary_path: str | None = None,
                        window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Pack the token ids of every whole ``text`` into rows of ``row_tokens`` ids.

    Every document ends with the vocabulary's end-of-text id, which also fills the unused end of a row; an empty or
    NULL text is that one id. Each result row has ``row_id``, ``ids`` (always ``row_tokens`` of them),
    ``cumulative_lengths`` of its segments from 0 on, ``position_resets`` (offsets at which positions start from 0
    again), and for each segment ``doc_ids`` and ``doc_starts``, the tokens of the document that precede it. Rows that
    repeat are packed as often as they occur; other columns are ignored.
    """
    shared = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        end = max(shared.value["special"].values())
        next_row = TaskContext.get().partitionId() << 33
        pieces, held = [], 0
        for batch in text_slices(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.array([*encode(text or "", allowed_special="all"), end], dtype="<i4")
                pieces += [(doc, k, ids[k:k + row_tokens]) for k in range(0, len(ids), row_tokens)]
                held += len(ids)
            if held >= window_tokens:
                packed = _matrix(pieces, row_tokens, end, next_row)
                next_row += packed.num_rows
                pieces, held = [], 0
                yield packed
        if pieces:
            yield _matrix(pieces, row_tokens, end, next_row)

    return map_texts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), run,
                     "row_id bigint, ids array<int>, cumulative_lengths array<int>, position_resets array<int>, "
                     "doc_ids array<bigint>, doc_starts array<bigint>")


def write_token_matrices(docs: DataFrame, path: str, **options) -> None:
    """Write the packed rows of ``docs`` as Parquet files."""
    pack_token_matrices(docs, **options).write.parquet(path)


def document_token_matrices(spark: SparkSession, root: str) -> DataFrame:
    """All documents as training rows of 2,048 token ids."""
    return pack_token_matrices(read_table(spark, root, "documents"))
