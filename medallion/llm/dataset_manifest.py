"""Merkle manifest of a dataset: one root digest that vouches for every row, and a proof for each.

Every row becomes a leaf. The leaves of a source, in order, are joined in runs of 16 until one node is left, its subroot; the
subroots are joined likewise into the root. A tree is stored as aligned blocks of up to 4,096 leaves. Inside a block the nodes
lie in van Emde Boas order: the tree is cut at half height, and its upper part is followed by the lower ones, each laid out
the same way. A node's place follows from its depth and index alone, so building a block and collecting a leaf's siblings
need no pointers and touch few memory pages. Block roots are the leaves of the next round of blocks.

Tasks build and check one block at a time, so a source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medallion.llm.staging import staged
from medallion.session import read_table, scratch_path

#: Nodes joined into one, levels between a block's root and its leaves, and the leaves these give.
RUN, HEIGHT = 16, 3
BLOCK = RUN**HEIGHT
_BLOCKS = "tree string, block bigint, total bigint, nodes binary, digest binary"
_PATHS = "tree string, position bigint, path array<string>"


def row_digest(*columns: Column) -> Column:
    """Hex SHA-256 of the values in order, each as its UTF-8 length, a colon and its text, or as ``-`` if it is NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _size(levels: int) -> int:
    return (RUN**levels - 1) // (RUN - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places of the nodes ``index`` at ``depth`` in the van Emde Boas order of a whole tree with ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    width = RUN ** (depth - upper)
    return (_size(upper) + index // width * _size(levels - upper)
            + address(depth - upper, index % width, levels - upper))


def _widths(total: int, block: int) -> list[int]:
    """Nodes on each level of a block, from the root down, in a tree with ``total`` leaves."""
    widths, height = [min(BLOCK, total - block * BLOCK)], 0
    while RUN**height < min(total, BLOCK):
        widths.append(-(-widths[-1] // RUN))
        height += 1
    return widths[::-1]


def _build(leaves: pa.Table) -> pa.Table:
    """A block's nodes in their order, and its root."""
    leaves = leaves.sort_by("position")
    tree, block, total = (leaves.column(c)[0].as_py() for c in ("tree", "block", "total"))
    widths = _widths(total, block)
    places = [address(depth, np.arange(n), len(widths)) for depth, n in enumerate(widths)]
    nodes = np.zeros((max(int(p.max()) for p in places) + 1, 32), np.uint8)
    level = [d.hex() for d in leaves.column("digest").to_pylist()]
    for depth in range(len(widths) - 1, -1, -1):
        nodes[places[depth]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        if depth:
            level = [sha256("".join(level[k:k + RUN]).encode()).hexdigest() for k in range(0, len(level), RUN)]
    return pa.table({"tree": [tree], "block": [block], "total": [total], "nodes": pa.array([nodes.tobytes()], pa.binary()),
                     "digest": pa.array([bytes.fromhex(level[0])], pa.binary())})


def _siblings(total: int, block: int, stored: bytes) -> list[list[str]]:
    """The hex digests of a block's levels that have siblings, from its leaves up."""
    widths, nodes = _widths(total, block), np.frombuffer(stored, np.uint8).reshape(-1, 32)
    levels = []
    for depth in range(len(widths) - 1, 0, -1):
        text = nodes[address(depth, np.arange(widths[depth]), len(widths))].tobytes().hex()
        levels.append([text[k:k + 64] for k in range(0, len(text), 64)])
    return levels


def _path(levels: list[list[str]], index: int) -> list[str]:
    """The siblings of a leaf and of the nodes above it: for each level those before and those after, joined."""
    path = []
    for level in levels:
        start = index // RUN * RUN
        path += ["".join(level[start:index]), "".join(level[index + 1:start + RUN])]
        index //= RUN
    return path


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``position`` in their ``tree`` by ``order``, and the tree's ``total``; no tree meets in one task."""
    dealt = staged(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("at", F.monotonically_increasing_id()), "manifest-leaves")
    dealt = dealt.withColumn("part", F.shiftright("at", 33))
    trees = Window.partitionBy("tree")
    shifts = (dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("tree", "part", F.sum("n").over(trees).alias("total"),
                      (F.sum("n").over(trees.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")))
    return (dealt.join(shifts, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift"))
            .drop("at", "part", "shift"))


def _write_trees(leaves: DataFrame, path: str) -> int:
    """Write the blocks of every tree, round by round; returns the number of rounds."""
    spark, rounds = leaves.sparkSession, 0
    nodes = leaves.select("tree", "position", "total", "digest")
    while True:
        (nodes.withColumn("block", F.floor(F.col("position") / BLOCK)).groupBy("tree", "block")
         .applyInArrow(_build, _BLOCKS).write.parquet(f"{path}/round={rounds}"))
        unfinished = spark.read.schema(_BLOCKS).parquet(f"{path}/round={rounds}").where(F.col("total") > BLOCK)
        rounds += 1
        if unfinished.isEmpty():
            return rounds
        nodes = unfinished.select("tree", F.col("block").alias("position"),
                                  F.ceil(F.col("total") / BLOCK).alias("total"), "digest")


def _tops(spark: SparkSession, path: str, rounds: int) -> DataFrame:
    """Each tree's last block; its root is the tree's."""
    return (spark.read.schema(_BLOCKS).parquet(*[f"{path}/round={k}" for k in range(rounds)])
            .where(F.col("total") <= BLOCK))


def _leaf_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            levels = _siblings(row["total"], row["block"], row["nodes"])
            leaves = range(len(levels[0]) if levels else 1)
            yield pa.RecordBatch.from_pydict({
                "tree": [row["tree"]] * len(leaves), "position": [row["block"] * BLOCK + k for k in leaves],
                "path": pa.array([_path(levels, k) + row["path"] for k in leaves], pa.list_(pa.string()))})


def _lowest_blocks(spark: SparkSession, path: str, rounds: int, above: DataFrame) -> DataFrame:
    """The blocks that hold the leaves, each with the siblings over its root; ``above`` has those over each tree's root."""
    reached = None
    for k in range(rounds - 1, -1, -1):
        blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/round={k}").drop("digest")
        placed = blocks.where(F.col("total") <= BLOCK).join(above, "tree")
        if reached is not None:
            inner = blocks.where(F.col("total") > BLOCK).join(reached.withColumnRenamed("position", "block"), ["tree", "block"])
            placed = placed.unionByName(inner)
        reached = placed.mapInArrow(_leaf_paths, _PATHS)
    return placed


def _check(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    """Folds the digest presented for each leaf of one block up to the root."""
    folded, proofs = [], []
    if leaves.num_rows:
        block = blocks.to_pylist()[0]
        levels = _siblings(block["total"], block["block"], block["nodes"])
        for position, digest in zip(leaves.column("position").to_pylist(), leaves.column("presented").to_pylist(), strict=True):
            path = _path(levels, position % BLOCK) + block["path"]
            for before, after in zip(path[::2], path[1::2], strict=True):
                digest = sha256((before + digest + after).encode()).hexdigest()
            folded.append(digest)
            proofs.append(sha256("".join(path).encode()).hexdigest())
    return pa.table({"doc_id": leaves.column("doc_id"), "tree": leaves.column("tree"), "leaf": leaves.column("leaf"),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def check_against_manifest(rows: DataFrame, path: str) -> DataFrame:
    """Write the manifest of ``rows`` under ``path`` and check the copy presented for each row against it.

    ``rows`` holds ``doc_id``, ``source``, ``leaf`` (the row's digest, as :func:`row_digest` gives it) and ``presented``
    (the digest of the copy to check, or NULL where it is the row itself). A source's leaves ascend by doc_id, rows that share
    one by digest; NULL comes first, as a doc_id and as a source. Repeated rows are leaves of their own.

    Returns per row ``doc_id``, ``leaf``, ``subroot`` (its source's), ``root``, ``proof_sha256`` (over the siblings
    from the leaf to the root), ``folded_root`` (the root that the presented copy and these siblings give) and ``verified``.
    The manifest is two sets of blocks, ``path``/sources over the rows and ``path``/root over the subroots.
    """
    spark = rows.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = _numbered(rows.select("doc_id", tree.alias("tree"), F.unhex("leaf").alias("digest"), "presented"),
                       ["doc_id", "digest"])
    rounds = _write_trees(leaves, f"{path}/sources")
    subroots = _tops(spark, f"{path}/sources", rounds).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    numbered = _numbered(subroots, ["source"])
    top_rounds = _write_trees(numbered, f"{path}/root")
    root = (_tops(spark, f"{path}/root", top_rounds).select(F.lower(F.hex("digest"))).first() or [None])[0]

    start = spark.range(1).select(F.lit("").alias("tree"), F.array().cast("array<string>").alias("path"))
    over_sources = (_lowest_blocks(spark, f"{path}/root", top_rounds, start).mapInArrow(_leaf_paths, _PATHS)
                    .join(numbered.drop("total"), ["tree", "position"])
                    .select(F.col("source").alias("tree"), "path"))
    blocks = _lowest_blocks(spark, f"{path}/sources", rounds, over_sources)
    leaf = F.lower(F.hex("digest"))
    dealt = leaves.select("doc_id", "tree", "position", F.floor(F.col("position") / BLOCK).alias("block"),
                          leaf.alias("leaf"), F.coalesce("presented", leaf).alias("presented"))
    checked = (dealt.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
               .applyInArrow(_check, "doc_id bigint, tree string, leaf string, proof_sha256 string, folded_root string"))
    return (checked.join(numbered.select(F.col("source").alias("tree"), leaf.alias("subroot")), "tree")
            .select("doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.lit(root)).alias("verified")))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the manifest, checked with copies of which about a fifth lost their capitals.

    The altered copies are those whose doc_id, as decimal text, has a CRC-32 divisible by five. They show that the manifest
    tells changed texts from true ones; a text without capitals stays as it is.
    """
    docs = read_table(spark, root, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "source", row_digest(*others, F.col("text")).alias("leaf"),
        F.when(altered, row_digest(*others, F.translate("text", letters, letters.lower()))).alias("presented"))
    return check_against_manifest(staged(rows, "manifest-rows"), scratch_path(spark, "manifest"))
