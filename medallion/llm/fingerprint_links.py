"""Near-duplicate documents by SimHash fingerprints and a positional index of their bytes.

A fingerprint has eight bytes. Two that differ in at most three bits share at least five bytes at their places. The
14 sets of four places whose numbers cancel out under exclusive or hold any three places exactly once, so whatever places
differ, some set lies wholly in those that are shared. The index therefore lists every fingerprint under its bytes at each set.
Within a list the shared bytes of a pair are tallied, pairs with fewer than five are passed over, and the rest are verified bit
by bit. Documents of equal fingerprint are one entry, and long lists are cut into a grid of blocks, each pair of
blocks in its own cell, so that no task holds a whole list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.staging import map_texts, staged, text_slices
from medallion.operators.identity import connected_components
from medallion.session import read_table

#: Differing bits that still link, and the bytes that such fingerprints share at least.
MOST_BITS, LEAST_BYTES = 3, 5
#: Sets of four byte places: every three of the eight places lie together in exactly one of them.
PLACES = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
#: Entries of a list in one block, entries that a task compares list by list, and shingles hashed at a time.
BLOCK, TOGETHER, _STEP = 16_384, 200_000, 8_192
_GAP = np.zeros(256, dtype=bool)
_GAP[list(b" \t\n\x0b\x0c\r")] = True


def fingerprint(text: str | None, size: int = 3) -> int:
    """SimHash over all runs of ``size`` words: a bit is set if it is set in over half of their XXH64 hashes (seed 42).

    ASCII capitals count as small letters. A text with fewer words is one run; without words the fingerprint is zero.
    """
    data = np.frombuffer((text or "").encode().lower().strip(b" \t\n\x0b\x0c\r"), np.uint8)
    if not len(data):
        return 0
    gap = _GAP[data]
    kept = ~gap
    kept[1:] |= kept[:-1]
    words = np.where(gap, np.uint8(32), data)[kept]
    breaks = np.flatnonzero(words == 32)
    starts, ends, words = np.append(0, breaks + 1), np.append(breaks, len(words)), words.tobytes()
    starts, ends = (starts[:1 - size or None], ends[size - 1:]) if len(ends) >= size else (starts[:1], ends[-1:])
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), _STEP):
        runs = map(words.__getitem__, map(slice, starts[k:k + _STEP].tolist(), ends[k:k + _STEP].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.array([fingerprint(t.as_py(), size) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "print"])

    return map_texts(docs, run, "doc_id bigint, print bigint")


def linked(prints: np.ndarray) -> list[tuple[int, int]]:
    """(fingerprint, first of its group) for all that links of at most three bits connect within ``prints``."""
    links = []
    while len(prints) > 1:
        first, prints, reached = prints[0], prints[1:], [prints[0]]
        while reached and len(prints):
            at = reached.pop()
            tally = (prints.view(np.uint8).reshape(-1, 8) == np.array([at]).view(np.uint8)).sum(axis=1)
            near = tally >= LEAST_BYTES
            near[near] = np.bitwise_count((prints[near] ^ at).view(np.uint64)) <= MOST_BITS
            if near.any():
                found = prints[near]
                links += [(int(p), int(first)) for p in found]
                reached += list(found)
                prints = prints[~near]
    return links


def _links(lists: pa.Table) -> pa.Table:
    lists = lists.sort_by([(c, "ascending") for c in ("places", "bytes", "low", "high")])
    keys = [lists.column(c).to_numpy() for c in ("places", "bytes", "low", "high")]
    prints = lists.column("print").to_numpy()
    fresh = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    bounds = np.concatenate([[0], np.flatnonzero(fresh) + 1, [len(prints)]]).tolist()
    found = [pair for a, b in zip(bounds, bounds[1:], strict=False) for pair in linked(prints[a:b])]
    return pa.table({"print": pa.array([a for a, _ in found], pa.int64()), "first": pa.array([b for _, b in found], pa.int64())})


def fingerprint_links(prints: DataFrame, block: int = BLOCK) -> DataFrame:
    """(print, first) links that connect all distinct fingerprints ``print`` with at most three differing bits."""
    masks = [sum(0xFF << 8 * p for p in places) for places in PLACES]
    entries = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("places"), F.col("print").bitwiseAND(F.lit(int(np.uint64(mask).view(np.int64)))).alias("bytes"))
        for i, mask in enumerate(masks)])).alias("entry")).select("print", "entry.*")
    held = (entries.groupBy("places", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .select("places", "bytes", F.ceil(F.col("n") / block).cast("int").alias("parts")))
    placed = staged(entries.join(held, ["places", "bytes"])
                    .withColumn("part", F.expr("cast(pmod(xxhash64(print), parts) AS int)"))
                    .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
                    .select("places", "bytes", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                            "print"), "fingerprint-lists")
    tasks = -(-placed.count() // TOGETHER) or 1
    return (placed.groupBy(F.pmod(F.xxhash64("places", "bytes", "low", "high"), F.lit(tasks)).alias("task"))
            .applyInArrow(_links, "print bigint, first bigint").distinct())


def similar_documents(docs: DataFrame, size: int = 3, block: int = BLOCK) -> DataFrame:
    """Group documents whose fingerprints over ``size``-word shingles are linked by steps of at most three bits.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``, ``fingerprint``
    (16 hexadecimal digits) and ``component_id``, the smallest doc_id reachable. NULL and empty texts have the
    fingerprint zero and are grouped like any other. A row without doc_id gets the component of its group, or NULL if
    no row there has one.
    """
    docs = staged(_fingerprints(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), size), "fingerprints")
    prints = docs.groupBy("print").agg(F.min("doc_id").alias("doc"))
    links = fingerprint_links(prints, block).checkpoint()
    ends = links.select("print", F.col("first").alias("key")).union(links.select("first", "first")).distinct()
    groups = connected_components(ends.select("print"), ends, node="print")
    smallest = prints.join(groups, "print").groupBy("component_id").agg(F.min("doc").alias("grouped"))
    named = (prints.join(groups.join(smallest, "component_id"), "print", "left")
             .select("print", F.coalesce("grouped", "doc").alias("component_id")))
    return docs.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                                            "component_id")


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and the groups of those that nearly agree."""
    return similar_documents(read_table(spark, root, "documents"))
