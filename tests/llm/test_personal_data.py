import re

from medallion.llm.personal_data import find_personal_data, redact_personal_data, vote_probabilities

from .rows import documents, odd_rows, sentence

#: Made-up addresses and numbers around the edges of each format.
TEXTS = [
    "a@b.com@d.org x", "a@b.co_x@y.com", "\U0001f600é me@x.y 1.2.3.4.5.6.7.8 +1 (555) 010-4781 tail", "300.1.1.1 001.2.3.255",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 2", "+1.2.3.4.55555", "+12", "@a.b", "a@-", "x@a.b. ab..@c-d.e--f.",
    "+1 (555) 010-4781 +49 30 1234567 9", "", "id 1234567890123456789012", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7",
]


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    )
    return [(kind, *m.span()) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m)]


def test_fixed_formats_equal_plain_python(spark):
    rows = [(i, t, "en", "a") for i, t in enumerate(TEXTS)] + [(100, " ".join(TEXTS) * 40, "en", "a")]
    for r in find_personal_data(documents(spark, rows)).collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.fixed] == plain(dict(x[:2] for x in rows)[r.doc_id])


def test_classifier_adds_credentials_and_spares_plain_text(spark):
    # The keys below are made up for the test.
    rows = [(i, f"{sentence(i, 9)} password={i:04x}ab93f0c2{i * 7:08x} and {sentence(i, 4)}", "en", "a") for i in range(60)]
    rows += [(1000 + i, f"order {10**21 + i * 7919} shipped, see page {i} of 2024", "en", "a") for i in range(60)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(documents(spark, rows)).collect()}
    assert all(found[i] == ["secret"] for i in range(60))
    assert not any(found[1000 + i] for i in range(60))


def test_votes_of_a_useless_labeler_weigh_little():
    counts = {("k", 1, 1, 1): 50, ("k", 1, 1, -1): 50, ("k", -1, -1, 1): 50, ("k", -1, -1, -1): 50}
    chance = vote_probabilities(counts)
    assert min(chance["k", 1, 1, 1], chance["k", 1, 1, -1]) > 0.9 > 0.1 > max(chance["k", -1, -1, 1], chance["k", -1, -1, -1])


def test_redaction(spark):
    docs = documents(spark, odd_rows() + [(50 + i, t, "en", "a") for i, t in enumerate(TEXTS)])
    cleaned = redact_personal_data(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts[11] == "mail [email] or [phone]" and texts[3] is None and texts[4] == "" and texts[0] == sentence(1, 60)
    assert texts[52] == "\U0001f600é [email] [ip].[ip] [phone] tail"
    assert redact_personal_data(docs.limit(0)).count() == find_personal_data(docs.limit(0)).count() == 0
