import numpy as np

from medallion.llm import exact_search
from medallion.llm.exact_search import top_k, whole_vectors


def brute(queries, vectors, k):
    rows = []
    for q, a in queries:
        best = sorted((-int(np.dot(a, b)), i) for i, b in vectors if i != q)[:k]
        rows += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    return sorted(rows)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(2500, 16))
    data[100:140] = data[7]  # ties
    vectors = [(i, np.floor(8 * row).tolist()) for i, row in enumerate(data)]
    table = spark.createDataFrame(vectors, "vec_id bigint, vector array<double>")
    queries = [v for v in vectors if v[0] % 20 == 0]
    asked = spark.createDataFrame([(*q, 0, 0) for q in queries], "query_id bigint, vector array<double>, q int, v int")
    assert sorted(map(tuple, top_k(asked, table, 20).collect())) == brute(queries, vectors, 20)


def test_blocks_are_merged(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(exact_search, "CANDIDATE_BLOCK", 50)
    rng = np.random.default_rng(6)
    vectors = [(i, rng.integers(-9, 9, 5).astype(float).tolist()) for i in range(300)]
    table = spark.createDataFrame(vectors, "vec_id bigint, vector array<double>")
    assert sorted(map(tuple, top_k(table.withColumnRenamed("vec_id", "query_id"), table, 3).collect())) == brute(vectors, vectors, 3)


def test_odd_vectors(spark):
    rows = [(0, [0.5, -0.01]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1.0]),
            (6, []), (None, [1.0, 1.0]), (7, [0.5, -0.01])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    found = top_k(vectors.where("vec_id = 0").withColumnRenamed("vec_id", "query_id"), vectors, 20).collect()
    assert [tuple(r) for r in found] == [(0, 1, 5, 32 * 64), (0, 2, 7, 32 * 32 + 1), (0, 3, 6, 0)]
    none = vectors.limit(0)
    assert top_k(none.withColumnRenamed("vec_id", "query_id"), none).count() == 0
