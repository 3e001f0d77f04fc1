"""Exact search for the vectors with the highest inner product, by MaxScore over blocks.

Queries and candidates are dealt into blocks and each query block meets each candidate block once. There, every vector
dimension is a term with a posting for every candidate. The largest and smallest posting bound what a term can add
to a query's score. Terms that can add much are essential: their postings are traversed in full. The others are only
probed for candidates whose bound still reaches the query's current k-th best score. The blocks' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medallion.session import read_table

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192
#: Queries whose terms are split together, and candidates scored in full to start their k-th best scores.
_TOGETHER, _FIRST = 256, 1024


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """Each row's k-th highest score, or minus infinity if it has fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def max_score(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, candidate position, score) of all candidates that can be among a query's best ``k``."""
    highest, lowest = vectors.max(axis=0), vectors.min(axis=0)
    most = np.maximum(queries * highest, queries * lowest)
    least = np.minimum(queries * highest, queries * lowest)
    order = np.argsort(-(most - least).sum(axis=0), kind="stable")
    first = queries @ vectors[:_FIRST].T
    first[query_ids[:, None] == ids[None, :_FIRST]] = -np.inf
    best = _kth(first, k)
    # The rest of the terms together may add at most a tenth of what all can.
    rest = np.cumsum(most[:, order][:, ::-1].clip(0), axis=1)[:, ::-1]
    small = (rest <= 0.1 * rest[:, :1]).all(axis=0)
    essential = int(np.argmax(small)) if small.any() else len(order)
    terms, others = order[:essential], order[essential:]
    scores = queries[:, terms] @ vectors[:, terms].T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    at, found = np.nonzero(scores + most[:, others].sum(axis=1)[:, None] >= best[:, None])
    total = scores[at, found]
    for part in np.array_split(others, 2) if len(others) else []:
        others = others[len(part):]
        total = total + np.einsum("ij,ij->i", queries[at][:, part], vectors[found][:, part])
        going = total + most[at][:, others].sum(axis=1) >= best[at]
        at, found, total = at[going], found[going], total[going]
    real = np.isfinite(total)
    return at[real], found[real], total[real]


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        result = [np.zeros(0, np.int64)] * 3
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by("vec_id")
            width = max(len(v) for t in (queries, vectors) for v in t.column("vector").combine_chunks())
            query_ids, ids = queries.column("query_id").to_numpy(), vectors.column("vec_id").to_numpy()
            wanted, given = _matrix(queries.column("vector"), width), _matrix(vectors.column("vector"), width)
            parts = []
            for lo in range(0, len(wanted), _TOGETHER):
                at, found, score = max_score(wanted[lo:lo + _TOGETHER], query_ids[lo:lo + _TOGETHER], given, ids, k)
                order = np.lexsort((found, -score, at))
                at, found, score = at[order], found[order], score[order]
                place = np.arange(len(at)) - np.searchsorted(at, at)
                keep = place < k
                parts.append((query_ids[lo + at[keep]], ids[found[keep]], score[keep].astype(np.int64)))
            result = [np.concatenate(column) for column in zip(*parts, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), result, strict=True)))

    return run


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>")


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties to the smaller ``vec_id``.

    ``queries`` holds ``query_id`` and ``vector``, ``vectors`` holds ``vec_id`` and ``vector``; components are whole numbers
    (array<double>), exact up to products of 2**53. Shorter vectors count as ending in zeros. A vector with the
    query's own id is left out, and so are NULL ids and vectors. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; a query with fewer candidates gets fewer rows, without candidates none.
    """
    queries = queries.select("query_id", "vector").dropna()
    vectors = vectors.select("vec_id", "vector").dropna()
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    vector_blocks = max(1, -(-vectors.count() // CANDIDATE_BLOCK))
    mine = (queries.withColumn("q", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)))
            .withColumn("v", F.explode(_numbers(vector_blocks))))
    theirs = (vectors.withColumn("v", F.pmod(F.xxhash64("vec_id"), F.lit(vector_blocks)))
              .withColumn("q", F.explode(_numbers(query_blocks))))
    found = (mine.groupBy("q", "v").cogroup(theirs.groupBy("q", "v"))
             .applyInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector`` with components floor(scale * x); vectors with a NULL, NaN or infinity are dropped."""
    usable = F.expr("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) "
                    "AND abs(x) < double('infinity'))")
    return (embeddings.where(usable)
            .select(F.col("vec_id").cast("bigint").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the highest integer inner product for every twentieth vector."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"))
    return top_k(vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id"), vectors)
