import re
from collections import Counter

from medallion.llm.quality_outliers import quality_verdicts, without_poor_documents

from .rows import WORD, documents, odd_rows, sentence


def plain(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    seen, covered = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7)), set()
    for i in range(len(words) - 7):
        if seen[tuple(words[i:i + 8])] > 1:
            covered.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_statistics_equal_plain_python(spark):
    texts = [None, "", " ", "a", "\n\na\na\n b\na ", "x " * 8, "x " * 9, sentence(1, 30) + "\n" + sentence(1, 30),
             sentence(1, 100) + " " + sentence(1, 12), "#a *b\x0b$c%d&|<> é\x85f", "\U0001f600 " * 20, sentence(2, 7), sentence(2, 8)]
    docs = documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])
    found = {r.doc_id: tuple(r)[2:8] for r in quality_verdicts(docs).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def test_outliers_go_and_ordinary_documents_stay(spark):
    good = [(k, f"{sentence(k, 40 + k % 50).capitalize()}.", "en", f"s{k % 2}") for k in range(400)]
    shouted = [(1000 + k, sentence(k, 60).upper().replace(" ", "!! "), "en", "s0") for k in range(30)]
    marked = [(2000 + k, sentence(k, 60).replace(" ", " ### "), "en", "s1") for k in range(30)]
    docs = documents(spark, good + shouted + marked)
    assert sorted(r.doc_id for r in without_poor_documents(docs).collect()) == list(range(400))


def test_menus_go(spark):
    """Menus made up for the test: every fourth word is followed by a bar."""
    good = [(k, sentence(k, 40 + k % 50), "en", "a") for k in range(200)]
    menus = [(1000 + k, re.sub(r"((?:\S+ ){4})", r"\1| ", sentence(k, 60)), "en", "a") for k in range(5)]
    assert sorted(r.doc_id for r in without_poor_documents(documents(spark, good + menus)).collect()) == list(range(200))


def test_stuttering_texts_go(spark):
    """Stutters made up for the test: every word is said five to eight times, so no eight words occur twice."""
    good = [(k, sentence(k, 40 + k % 50), "en", "a") for k in range(200)]
    stutters = [(1000 + k, " ".join(w for w in sentence(k, 30).split() for _ in range(5 + k)), "en", "a") for k in range(4)]
    doubled = [(2000, sentence(7, 30) + " so so " + sentence(8, 20), "en", "a")]
    left = without_poor_documents(documents(spark, good + stutters + doubled))
    assert sorted(r.doc_id for r in left.collect()) == [*range(200), 2000]


def test_odd_rows(spark):
    docs = documents(spark, odd_rows())
    assert quality_verdicts(docs).count() == len(odd_rows())
    left = without_poor_documents(docs)
    assert left.columns == docs.columns and {0, 1, 2}.issubset(r.doc_id for r in left.collect())
    assert quality_verdicts(docs.limit(0)).count() == without_poor_documents(docs.limit(0)).count() == 0
