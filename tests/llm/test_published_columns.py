"""Every published corpus report over one small lake, against plain computations of its columns."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from medallion.llm import (balanced_windows, exact_search, near_duplicates, personal_data, quality_outliers, source_mixing,
                           token_counts)

from .rows import WORD, documents, odd_rows, sentence
from .test_exact_search import brute
from .test_near_duplicates import groups, shingles
from .test_personal_data import TEXTS
from .test_personal_data import plain as plain_spans
from .test_quality_outliers import plain as plain_statistics

KINDS = ("email", "ip", "card", "phone")


@pytest.fixture(scope="module")
def texts():
    """Texts by id: odd ones, personal data made up for the tests, and a long one of over 1,024 tokens."""
    rows = {r[0]: r[1] for r in odd_rows() if r[0] is not None}
    rows |= {100 + i: t for i, t in enumerate(TEXTS)} | {200 + i: sentence(i, 40 + i) for i in range(40)}
    return rows | {300: sentence(9, 700), 301: sentence(9, 699) + " end"}


@pytest.fixture(scope="module")
def lake(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    documents(spark, [(i, t, "en", f"s{i % 3}") for i, t in texts.items()]).write.parquet(f"{root}/documents.parquet")
    vectors = np.random.default_rng(8).normal(size=(200, 12)).astype(np.float32)
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>") \
        .write.parquet(f"{root}/embeddings.parquet")
    return root


@pytest.fixture(scope="module")
def ids(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_near_duplicates(spark, lake, texts):
    label = groups(texts, 2)
    expected = {(i, len(shingles(t, 2)), label[i], label[i] == i) for i, t in texts.items()}
    found = near_duplicates.near_duplicate_documents(spark, lake).select("doc_id", "n_shingles", "component_id", "kept")
    assert set(map(tuple, found.collect())) == expected


def test_token_counts(spark, lake, texts, ids):
    found = token_counts.document_token_counts(spark, lake).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert set(map(tuple, found)) == {(i, len((t or "").encode()), len(ids[i]), len(ids[i]) > 1024) for i, t in texts.items()}
    assert {r.over_limit for r in found} == {True, False}


def test_nearest_embeddings(spark, lake):
    rows = spark.read.parquet(f"{lake}/embeddings.parquet").collect()
    vectors = [(r.vec_id, [int(np.floor(64 * float(x))) for x in r.embedding]) for r in rows]
    found = exact_search.nearest_embeddings(spark, lake).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, found.collect())) == brute([v for v in vectors if v[0] % 20 == 0], vectors, 20)


def test_sequences(spark, lake, ids):
    covered, filled = {i: 0 for i in ids}, {}
    for r in sorted(balanced_windows.document_sequences(spark, lake).collect(), key=lambda r: (r.doc_id, r.start)):
        whole = np.array([*ids[r.doc_id], 0], dtype="<u4")
        assert r.start == covered[r.doc_id] and r.doc_tokens == len(whole)
        assert r.ids_crc32 == zlib.crc32(whole[r.start:r.start + r.length].tobytes())
        covered[r.doc_id] += r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == {i: len(x) + 1 for i, x in ids.items()}
    for pieces in filled.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_many_tiny_texts_are_balanced():
    sizes = [1] * 131_072 + [200, 256]
    loads = np.bincount(balanced_windows.balanced(sizes, 1024), weights=sizes)
    assert loads.max() <= 1024 and len(loads) <= 1.02 * sum(sizes) / 1024


def test_mixture(spark, lake, texts):
    rows = source_mixing.document_mixture(spark, lake).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    for r in rows:
        assert r.source_size == sum(n for i, n in sizes.items() if i % 3 == r.doc_id % 3)
        assert r.taken in (0, r["size"], 2 * r["size"])
    assert sum({r.doc_id % 3: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_personal_data(spark, lake, texts):
    for r in personal_data.document_personal_data(spark, lake).collect():
        spans = plain_spans(texts[r.doc_id] or "")
        listed = [":".join(map(str, s)) for s in spans]
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in spans) for k in KINDS]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_quality(spark, lake, texts):
    rows = quality_outliers.document_quality(spark, lake).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows} == {
        i: plain_statistics(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in rows) and any(r.kept for r in rows)
