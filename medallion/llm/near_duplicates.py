"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

1. Every whole text becomes a set of word shingles. Two fixed permutations of the 32-bit universe give all
   signature coordinates: the first places each shingle, the second, shifted by one position per coordinate,
   ranks the places, and the smallest rank is the coordinate.
2. Texts with equal shingle sets form a class; only its smallest document goes on, so large groups of copies
   cost one row each.
3. Documents that agree on a whole band of coordinates are candidates. Each is first compared with one hub, the
   smallest document of the bands it shares most of. In a large group of near copies this links most documents
   with one comparison each.
4. Where a band still holds documents of several groups, every document outside the band's main group is compared
   with all others of the band. Large bands are cut into a grid of blocks, so a task holds a bounded number of
   shingles, and only links that join two groups leave it: no pair table is written, no document is left out.

With the default 40 bands of 6 coordinates, two documents at similarity 0.8 miss each other with probability
5e-6, and less above it. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.shingles import mix, shingle_sets
from medallion.llm.staging import map_texts, sent_if_small, staged, text_slices
from medallion.operators.identity import connected_components
from medallion.session import read_table

BANDS, ROWS = 40, 6
#: Shingles of one band that a task compares at a time.
BLOCK_SHINGLES = 500_000


def _permute(v: np.ndarray, first: int, second: int) -> np.ndarray:
    """A bijection on 32-bit values, in place."""
    v ^= v >> np.uint32(16)
    v *= np.uint32(first)
    v ^= v >> np.uint32(15)
    v *= np.uint32(second)
    v ^= v >> np.uint32(16)
    return v


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash signature of one non-empty shingle set."""
    places = _permute((shingles >> np.uint64(32)).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    values = np.empty(coordinates, np.uint32)
    step = max(1, 65_536 // len(places))
    for k in range(0, coordinates, step):
        shifts = np.arange(k, min(coordinates, k + step), dtype=np.uint32)
        values[k:k + step] = _permute(places + shifts[:, None], 0x7FEB352D, 0x846CA68B).min(axis=1)
    return values


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal coordinates in that band."""
    values = signature(shingles, bands * rows).reshape(bands, rows).astype(np.uint64)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, k])
    return keys.view(np.int64)


def _similar(common, size_a, size_b, percent: int):
    """Jaccard similarity of at least ``percent`` / 100, in whole numbers."""
    return 100 * common >= percent * (size_a + size_b - common)


def _features(docs: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), shingle)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum().view(np.int64)) if len(s) else None for s in sets], pa.int64()),
                pa.array([int(mix(s).sum().view(np.int64)) if len(s) else None for s in sets], pa.int64()),
                pa.array([band_keys(s, bands, rows) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "sum_a", "sum_b", "bands"])

    return map_texts(docs, run, "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, bands array<bigint>")


def _sets(docs: DataFrame, shingle: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), shingle)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())],
                                             names=["doc", "shingles"])

    return map_texts(docs, run, "doc bigint, shingles binary")


def _confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """The (doc, hub) pairs whose shingle sets ``mine`` and ``theirs`` are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for mine, theirs in zip(batch.column("mine"), batch.column("theirs"), strict=True):
                a = np.frombuffer(mine.as_buffer(), np.uint64)
                b = np.frombuffer(theirs.as_buffer(), np.uint64)
                linked.append(_similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent))
            yield batch.select(["doc", "hub"]).filter(pa.array(linked, pa.bool_()))

    return pairs.mapInArrow(run, "doc bigint, hub bigint")


def _joining_links(percent: int):
    """Compares one block's probes with its targets; returns links that join two groups, each group pair once."""
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        groups = block.column("root").to_numpy().copy()
        probe, target = (block.column(c).to_numpy(zero_copy_only=False) for c in ("is_probe", "is_target"))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        found = []
        for i in np.flatnonzero(probe).tolist():
            lo, hi = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
            spans = hi - lo
            at = np.repeat(lo - np.append(0, np.cumsum(spans)[:-1]), spans) + np.arange(spans.sum())
            common = np.bincount(owner[at], minlength=len(sets))
            near = _similar(common, sizes[i], sizes, percent) & target & (groups != groups[i])
            while near.any():
                mine, other = groups[i], groups[np.argmax(near)]
                found.append((int(max(mine, other)), int(min(mine, other))))
                groups[groups == max(mine, other)] = min(mine, other)
                near &= groups != groups[i]
        return pa.table({"doc": pa.array([a for a, _ in found], pa.int64()),
                         "hub": pa.array([b for _, b in found], pa.int64())})

    return run


def _roots(links: DataFrame) -> DataFrame:
    """(doc, root) for links that each lead from a document to a smaller one, by pointer jumping."""
    up = links.select("doc", F.col("hub").alias("root")).checkpoint()
    while True:
        above = up.select(F.col("doc").alias("root"), F.col("root").alias("higher"))
        up = (up.join(above, "root", "left")
              .select("doc", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved"))
              .checkpoint())
        moved = not up.where("moved").isEmpty()
        up = up.select("doc", "root")
        if not moved:
            return up


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, bands: int = BANDS,
                    rows: int = ROWS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links, itself included) and ``kept``
    (true for that smallest document). NULL and empty texts have no shingles and are linked with nothing. Rows
    that repeat a doc_id count as one document. A row without doc_id gets the component of its exact copies, or
    NULL and ``kept`` if it has none.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    features = staged(_features(docs, shingle, bands, rows), "near-duplicate-features")
    same_set = ["n_shingles", "sum_a", "sum_b"]
    copied = (features.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set)
              .agg(F.min("doc_id").alias("doc"), F.count(F.lit(1)).alias("members"))
              .where("members > 1").select(*same_set, "doc"))

    banded = (features.where("n_shingles > 0 AND doc_id IS NOT NULL").join(copied, same_set, "left")
              .where("doc IS NULL OR doc = doc_id")
              .select(F.col("doc_id").alias("doc"), "n_shingles", F.explode("bands").alias("band")))
    hubs = (banded.groupBy("band").agg(F.min("doc").alias("hub"), F.max("doc").alias("last"))
            .where("hub < last").select("band", "hub"))
    candidates = staged(banded.join(hubs, "band"), "near-duplicate-candidates")

    wanted = sent_if_small(candidates.select("doc").distinct())
    compared = docs.join(wanted, docs["doc_id"] == wanted["doc"], "left_semi")
    sets = staged(_sets(compared, shingle), "near-duplicate-sets")
    nearest = (candidates.where("doc != hub").groupBy("doc", "hub").agg(F.count(F.lit(1)).alias("shared"))
               .groupBy("doc").agg(F.max(F.struct("shared", -F.col("hub"))).alias("best"))
               .select("doc", (-F.col("best.col2")).alias("hub")))
    pairs = (nearest.join(sets.withColumnRenamed("shingles", "mine"), "doc")
             .join(sets.select(F.col("doc").alias("hub"), F.col("shingles").alias("theirs")), "hub"))
    roots = _roots(_confirmed(pairs, percent))

    joining = _links_between_groups(candidates, roots, sets, percent, block_shingles).checkpoint()
    ends = joining.select(F.col("doc").alias("root"), F.col("hub").alias("key")).union(joining.select("hub", "hub"))
    merged = connected_components(ends.select("root").distinct(), ends, node="root")
    grouped = (roots.unionByName(merged.select(F.col("root").alias("doc"), "root")).distinct()
               .join(merged, "root", "left").select("doc", F.coalesce("component_id", "root").alias("component")))

    return (features.drop("bands").join(copied, same_set, "left").withColumn("doc", F.coalesce("doc", "doc_id"))
            .join(grouped, "doc", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _links_between_groups(candidates: DataFrame, roots: DataFrame, sets: DataFrame, percent: int,
                          block_shingles: int) -> DataFrame:
    """Links that the hubs missed: bands with several groups, compared in full, block by block."""
    members = (candidates.join(roots, "doc", "left")
               .select("band", "doc", "n_shingles", F.coalesce("root", "doc").alias("root")))
    mixed = (members.groupBy("band", "root").agg(F.sum("n_shingles").alias("held"))
             .groupBy("band").agg(F.max(F.struct("held", "root")).alias("main"), F.sum("held").alias("total"),
                                  F.count(F.lit(1)).alias("groups"))
             .where("groups > 1")
             .select("band", F.col("main.root").alias("main"),
                     F.ceil(F.col("total") / block_shingles).cast("int").alias("target_parts"),
                     F.ceil((F.col("total") - F.col("main.held")) / block_shingles).cast("int").alias("probe_parts")))
    cells = """array_distinct(concat(
        transform(sequence(0, probe_parts - 1), q -> struct(target_part AS p, q AS q)),
        if(root = main, array(), transform(sequence(0, target_parts - 1), p -> struct(p AS p, probe_part AS q)))))"""
    placed = (members.join(mixed, "band")
              .withColumn("target_part", F.expr("cast(pmod(xxhash64(doc, 1), target_parts) AS int)"))
              .withColumn("probe_part", F.expr("cast(pmod(xxhash64(doc, 2), probe_parts) AS int)"))
              .withColumn("cell", F.explode(F.expr(cells)))
              .select("doc", "band", "root", "cell.p", "cell.q",
                      (F.col("cell.p") == F.col("target_part")).alias("is_target"),
                      ((F.col("cell.q") == F.col("probe_part")) & (F.col("root") != F.col("main"))).alias("is_probe")))
    return (placed.join(sets, "doc").groupBy("band", "p", "q")
            .applyInArrow(_joining_links(percent), "doc bigint, hub bigint").distinct())


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that ``near_duplicates`` does not keep. Rows that share a doc_id stay together."""
    grouped = near_duplicates(docs, **options)
    dropped = sent_if_small(grouped.where("NOT kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias("dropped")))
    return docs.join(dropped, docs["doc_id"].cast("bigint") == dropped["dropped"], "left_anti")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents over two-word shingles at a similarity of 0.8."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=2)
