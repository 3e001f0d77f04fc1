import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from medallion.llm.balanced_windows import balanced, difference, pack_balanced
from medallion.llm.packed_files import best_fit_decreasing, pack_token_matrices, write_token_matrices
from medallion.llm.token_counts import MergeTable, count_symbols, count_tokens
from medallion.llm.vocabulary import default_vocabulary, read_vocabulary

from .rows import documents, odd_rows, sentence

SPECIAL = [(20, "a<|endoftext|>b  \n\n <|endoftext|>", "en", "a"), (21, "aaaaaaa'll \x85\u200b１２ \U0001f600!?", "en", "a")]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoded(library, rows):
    return [library.encode(text or "", add_special_tokens=False).ids for _, text, *_ in rows]


def test_token_counts_equal_the_library(spark, library):
    rows = odd_rows() + SPECIAL
    found = count_tokens(documents(spark, rows).coalesce(1)).collect()
    assert [(r.doc_id, r.n_bytes, r.n_tokens) for r in found] == [
        (row[0], len((row[1] or "").encode()), len(ids)) for row, ids in zip(rows, encoded(library, rows), strict=True)]
    assert count_tokens(documents(spark, [])).count() == 0


def test_merging_counts_any_bytes(library):
    table = MergeTable(read_vocabulary(default_vocabulary()))
    pieces = ["a" * n for n in range(1, 40)] + ["abab" * 9, "Straße", "x", "ſ", "thththth"]
    assert count_symbols([p.encode() for p in pieces], table).tolist() == [
        len(library.encode(p, add_special_tokens=False).ids) for p in pieces]


def test_matrices_hold_every_token_once(spark, library, tmp_path):
    rows = odd_rows() + SPECIAL
    write_token_matrices(documents(spark, rows), str(tmp_path / "rows"), row_tokens=64, window_tokens=5000)
    packed = spark.read.parquet(str(tmp_path / "rows")).collect()
    pieces = []
    for r in packed:
        assert len(r.ids) == 64 and r.cumulative_lengths[0] == 0 and r.position_resets == r.cumulative_lengths[:-1]
        pieces += [(doc, start, r.ids[a:b]) for doc, start, a, b in
                   zip(r.doc_ids, r.doc_starts, r.cumulative_lengths, r.cumulative_lengths[1:], strict=False)]
    wanted = [(row[0], k, [*ids, 50256][k:k + 64]) for row, ids in zip(rows, encoded(library, rows), strict=True)
              for k in range(0, len(ids) + 1, 64)]
    assert sorted(pieces, key=repr) == sorted(wanted, key=repr)
    assert len({r.row_id for r in packed}) == len(packed)
    assert pack_token_matrices(documents(spark, [])).count() == 0


def test_best_fit_takes_the_fullest_row():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 101, 400).tolist()
    rows = best_fit_decreasing(sizes, 100)
    free, expected = [], []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [f for f in free if f >= sizes[i]]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 100) - sizes[i])
        expected.append(i)
    assert sorted(i for r in rows for i in r) == sorted(expected)
    assert sorted(100 - sum(sizes[i] for i in r) for r in rows) == sorted(free)


def test_differencing_balances_windows():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 257, 600).tolist()
    places, fullest = difference(sizes, 80)
    loads = np.bincount(places, weights=sizes, minlength=80)
    assert loads.max() == fullest and loads.max() - loads.min() < 60
    assert np.bincount(balanced(sizes, 1024), weights=sizes).max() <= 1024


def test_sequences_hold_every_token_once(spark, library):
    rows = odd_rows() + SPECIAL + [(100 + k, sentence(k, 50 + k), "en", "a") for k in range(300)]
    found = pack_balanced(documents(spark, rows).coalesce(2), capacity=256).collect()
    pieces, sequences = [], {}
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        pieces.append((r.doc_id, r.start, r.doc_tokens, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    whole = {}
    for doc, start, total, ids in pieces:
        whole.setdefault((doc, total), []).append((start, ids))
    expected = {}
    for row, ids in zip(rows, encoded(library, rows), strict=True):
        expected.setdefault((row[0], len(ids) + 1), []).extend([*ids, 0])
    for key, parts in whole.items():
        assert sorted(i for _, p in parts for i in p) == sorted(expected[key])
    assert len(sequences) * 256 < 1.05 * sum(map(len, expected.values()))
    assert pack_balanced(documents(spark, [])).count() == 0
