"""Exact token counts of whole texts by rank-synchronous merging of batched pre-tokens.

Texts are split into pre-tokens. The distinct ones of a batch lie end to end in one array of symbols. In each round every
pre-token finds its adjacent pair of lowest merge rank and merges all occurrences of it, all pre-tokens at once; those
without a known pair drop out. The symbols left are the token count, which is remembered for the batches that follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.staging import map_texts, text_slices
from medallion.llm.vocabulary import PRE_TOKENS, broadcast_vocabulary
from medallion.session import read_table

#: Pre-tokens whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000
_NO_RANK = np.int32(2**31 - 1)


class MergeTable:
    """Looks up merge ranks and merged ids of many symbol pairs at once."""

    def __init__(self, vocabulary: dict) -> None:
        table = np.array(vocabulary["merges"], dtype=np.int64)
        order = np.argsort((table[:, 0] << 32) | table[:, 1])
        self.pairs = ((table[:, 0] << 32) | table[:, 1])[order]
        self.order = order.astype(np.int32)
        self.merged = table[:, 2].astype(np.int64)
        ids = vocabulary["ranks"]
        self.bytes = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.order[at], _NO_RANK)


def count_symbols(pieces: list[bytes], table: MergeTable) -> np.ndarray:
    """Number of tokens of each non-empty pre-token."""
    counts = np.ones(len(pieces), dtype=np.int64)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    owner = np.repeat(np.arange(len(pieces)), lengths)
    symbols = table.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
    ranks = np.full(len(symbols), _NO_RANK)
    inner = np.flatnonzero(owner[:-1] == owner[1:])
    ranks[inner] = table.ranks(symbols[inner], symbols[inner + 1])
    while len(symbols):
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lengths = np.diff(np.append(starts, len(symbols)))
        lowest = np.minimum.reduceat(ranks, starts)
        counts[owner[starts]] = lengths
        going = np.repeat(lowest != _NO_RANK, lengths)
        merging = going & (ranks == np.repeat(lowest, lengths))
        at = np.flatnonzero(merging)
        # Overlapping occurrences, as in "aaa", merge from the left: every second one of a run.
        fresh = np.append(True, np.diff(at) != 1) if len(at) else np.zeros(0, bool)
        run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run_start) % 2 == 0]
        symbols[at] = table.merged[ranks[at]]
        stays = going
        stays[at + 1] = False
        touched = np.zeros(len(symbols), dtype=bool)
        touched[at] = True
        symbols, owner, ranks, touched = symbols[stays], owner[stays], ranks[stays], touched[stays]
        if not len(symbols):
            break
        touched[:-1] |= touched[1:]
        again = np.flatnonzero(touched)
        ranks[again] = _NO_RANK
        again = again[again + 1 < len(symbols)]
        again = again[owner[again] == owner[again + 1]]
        ranks[again] = table.ranks(symbols[again], symbols[again + 1])
    return counts


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole ``text``.

    NULL counts as the empty text, which has no tokens. Rows may repeat; each gets its own result row. Other columns
    are ignored.
    """
    shared = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = MergeTable(shared.value)
        special = regex.compile("|".join(map(regex.escape, shared.value["special"])) or r"(?!)")
        split = regex.compile(PRE_TOKENS).findall
        known: dict[str, int] = {}
        for batch in text_slices(batches):
            found, specials = [], []
            for text in batch.column("text").to_pylist():
                parts = special.split(text or "")
                specials.append(len(parts) - 1)
                found.append(split(parts[0]) if len(parts) == 1 else [p for part in parts for p in split(part)])
            new = list(set().union(*found).difference(known))
            if len(known) + len(new) > REMEMBERED:
                known, new = {}, list(set().union(*found))
            if new:
                known.update(zip(new, count_symbols([p.encode() for p in new], table).tolist(), strict=True))
            totals = [n + sum(map(known.__getitem__, pieces)) for n, pieces in zip(specials, found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64()),
                 pa.array(totals, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return map_texts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), run,
                     "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, flagging those longer than a context of 1,024 tokens."""
    return count_tokens(read_table(spark, root, "documents")).withColumn("over_limit", F.col("n_tokens") > 1024)
