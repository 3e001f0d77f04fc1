import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from medallion.llm.token_alignment import Aligner, align, align_tokenizers, default_pieces, ranks
from medallion.llm.vocabulary import default_vocabulary, read_vocabulary

from .rows import documents, odd_rows, sentence


def test_ranks_equal_counting():
    rng = np.random.default_rng(1)
    for n in (1, 2, 30, 500):
        longer = np.sort(rng.choice(5 * n, n, replace=False)) + 1
        ends = np.unique(np.append(rng.integers(1, longer[-1] + 1, n // 3), longer[-1]))
        assert ranks(ends, longer).tolist() == [int((longer < e).sum()) for e in ends]
    skewed = np.append(np.arange(1, 1000), 10**6)  # all but one end lie in a small part of the other list
    assert ranks(np.array([999, 1000, 10**6]), skewed).tolist() == [998, 999, 999]


def overlaps(ends_a, ends_b):
    spans = [list(zip([0, *e[:-1]], e, strict=True)) for e in (ends_a, ends_b)]
    return [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]


def test_links_equal_overlaps():
    rng = np.random.default_rng(2)
    for a, b in ((1, 1), (3, 9), (40, 25), (25, 40)):
        ends = [np.unique(np.append(rng.integers(1, 60, n), 60)) for n in (a, b)]
        group_a, group_b, link_a, link_b = align(*ends)
        assert list(zip(link_a.tolist(), link_b.tolist(), strict=True)) == overlaps(*map(np.ndarray.tolist, ends))
        assert len(group_a) == len(group_b) == len(np.intersect1d(*ends))
        assert (group_a.sum(), group_b.sum()) == tuple(map(len, ends))


def plain(rows):
    """The figures of all rows from the libraries' own output, pair by pair."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters.values())}
    aligned = []
    for _, text, *_ in rows:
        sides = [[], []]
        if text:
            a = first.encode(" " + text, add_special_tokens=False)
            sides[0] = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in a.ids]
            sides[1] = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
                        for i in second.encode(text) for p in [second.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in s) != (" " + text).encode() for s in sides):
            aligned.append(None)
            continue
        ends = [np.cumsum([len(t) for _, t in s]).tolist() for s in sides]
        links = [(sides[0][i][0], sides[1][j][0]) for i, j in overlaps(*ends)]
        groups, start = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [e.index(end) + 1 for e in ends]
            groups.append("|".join(",".join(str(i) for i, _ in s[a:b]) for s, a, b in zip(sides, start, stop, strict=True)))
            start = stop
        aligned.append((len(sides[0]), len(sides[1]), groups, links))
    held = Counter(pair for found in aligned if found for pair in set(found[3]))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    return [(row[0], *((0,) * 6), "") if found is None else
            (row[0], found[0], found[1], len(found[2]), len(found[3]), sum(held[p] == most[p[0]] for p in found[3]),
             sum(held[p] for p in found[3]), sha256(";".join(found[2]).encode()).hexdigest())
            for row, found in zip(rows, aligned, strict=True)]


@pytest.mark.parametrize("lookup", [1_000_000, 20])
def test_alignment_equals_the_libraries(spark, lookup):
    rows = [r for r in odd_rows() if len(r[1] or "") < 10_000]
    rows += [(30 + k, sentence(k % 5, 20 + k), "en", "a") for k in range(20)]
    rows += [(60, "a<|endoftext|>b  \n\n </s> <s>", "en", "a"), (61, "x ▁ y", "en", "a"), (62, "Straße 𝄞\x00\x85!", "de", "a"),
             (63, "the cat sat on the mat, and the unbelievable thing happened", "en", "a")]
    found = align_tokenizers(documents(spark, rows), lookup_pairs=lookup).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain(rows), key=repr)


def test_words_align_as_whole_texts():
    with open(default_pieces(), "rb") as file:
        by_word, whole = (Aligner(read_vocabulary(default_vocabulary()), model) for model in [file.read()] * 2)
    assert by_word.by_word
    whole.by_word = False
    rng = np.random.default_rng(3)
    letters = [*"aaeilnorst  .,;:'{}()0123", " ", "\n", "\n ", "\r\n", "\t", "\r", "\xa0", "\x1c", "\u3000", "é", "世", "'s", "  "]
    texts = ["".join(rng.choice(letters, n % 60 + 1)) for n in range(600)]
    for text, a, b in zip(texts, by_word(texts), whole(texts), strict=True):
        assert (a is None) == (b is None), repr(text)
        assert a is None or (a[:2] == b[:2] and np.array_equal(a[2], b[2])), repr(text)


def test_very_long_and_no_texts(spark):
    rows = [r for r in odd_rows() if len(r[1] or "") >= 10_000]
    assert all(r.n_links >= max(r.n_a, r.n_b) > 0 for r in align_tokenizers(documents(spark, rows)).collect())
    assert align_tokenizers(documents(spark, [])).count() == 0
