"""Personal data in whole texts: fixed formats, extended by weak supervision.

Fixed patterns find e-mail addresses, IPv4 addresses, payment cards and international phone numbers; these spans
always count. Wider patterns propose more candidates: national phone numbers, spelled-out e-mail addresses and
credentials. On every candidate three labelers vote yes, no or nothing: its format, words from a gazetteer before it,
and the characters around it. Expectation maximisation over the counts of vote patterns estimates how reliable each labeler is and how probable each
pattern makes personal data. On these probabilities a span classifier is trained, which decides on the wider candidates.

All work on texts and candidates is done with Spark functions. Only counts per vote pattern and per combination of span
features reach Spark's driver; there are at most a few thousand of either, whatever the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medallion.llm.staging import sent_if_small, staged
from medallion.session import read_table

KINDS = ("email", "ip", "card", "phone", "secret")

# Each pattern starts at the start of a run of its characters, or where the last match ended, so long runs are read once.
#: Name, kind, what a text must contain for the search to be worthwhile, and the pattern itself.
PATTERNS = (
    ("email", "email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", "card", r"[0-9]{2}|[0-9][ -][0-9]", r"[0-9](?:[\x20-]?[0-9]){15,}+"),
    ("phone", "phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ("spelled_email", "email", r"[\[(](?:at|AT)[\])]",
     r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]++"
     r"(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[A-Za-z0-9-]++)++"),
    ("national_phone", "phone", r"[0-9]{3}[ .)-]",
     r"(?<![0-9A-Za-z+.-])\(?[0-9]{3,4}\)?[\x20.-][0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9A-Za-z])"),
    ("credential", "secret", r"[0-9]", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"),
)
FIXED = ("email", "ip", "card", "phone")

#: Words that speak for and against each kind when they stand before a candidate.
GAZETTEER = {
    "email": ("mail|contact|write|reply|kontakt|correo|courriel", "example of"),
    "ip": ("ip|address|server|host|login|client", "version|release|section|chapter"),
    "card": ("card|visa|mastercard|amex|pay|karte|carte|tarjeta", "isbn|order|invoice|serial"),
    "phone": ("phone|tel|call|mobile|cell|fax|whatsapp|telefon|telefono", "isbn|order|invoice|page|serial"),
    "secret": ("password|passwd|pwd|token|secret|key|credential|auth|bearer", "commit|isbn|order|invoice|serial|version"),
}
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
VOTES = ("format_vote", "gazetteer_vote", "context_vote")
FEATURES = ("size_class", "digit_class", "before_class", "after_class")


def _candidates(docs: DataFrame) -> DataFrame:
    """A row per candidate (or one empty row) with its document's ``row`` number, place and surroundings."""
    text = F.coalesce("text", F.lit(""))
    cut = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("digest"),
        *[F.when(text.rlike(needed), F.split(text, pattern, -1)).alias(f"{name}_gaps")
          for name, _, needed, pattern in PATTERNS],
        *[F.when(text.rlike(needed), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias(f"{name}_hits")
          for name, _, needed, pattern in PATTERNS])
    spans = [F.expr(f"""transform(
        cast(arrays_zip({name}_hits, {name}_gaps, slice({name}_gaps, 2, size({name}_gaps)))
             AS array<struct<hit:string,gap:string,next:string>>),
        (x, i) -> struct('{name}' AS pattern, '{kind}' AS kind, i AS i, length(x.gap) AS gap, x.hit AS hit,
                         right(x.gap, 40) AS before, left(x.next, 10) AS after))""") for name, kind, _, _ in PATTERNS]
    every = F.concat(*[F.coalesce(F.filter(s, lambda x: x["hit"].isNotNull()), F.expr(
        "cast(array() AS array<struct<pattern:string,kind:string,i:int,gap:int,hit:string,before:string,after:string>>)"))
        for s in spans])
    return cut.select("row", "doc_id", "digest", F.explode_outer(every).alias("c")).select("row", "doc_id", "digest", "c.*")


def _with_votes(candidates: DataFrame) -> DataFrame:
    """Adds ``start``, ``end``, ``fixed`` (a valid span of a fixed format), the votes and the classifier's features."""
    digits = F.regexp_replace("hit", "[^0-9]", "")
    n, kind = F.length(digits), F.col("kind")
    valid = (F.when(F.col("pattern") == "ip", F.col("hit").rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"))
             .when(F.col("pattern") == "card", n.between(16, 19) & F.when(n <= 19, F.call_function("luhn_check", digits)))
             .when(F.col("pattern") == "phone", n.between(8, 15)).otherwise(F.col("pattern") == "email"))
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    spelled = F.col("hit").rlike(r"\A(?:AKIA[0-9A-Z]{16}|(?=.*[a-f])[0-9a-f]{16,}|gh[a-z]_[0-9A-Za-z]{20,})\z")
    grouped = F.col("hit").rlike(r"\A\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}\z")
    form = (F.when(F.col("pattern").isin(*FIXED), vote(valid, ~valid))
            .when(F.col("pattern") == "credential", vote(spelled, n == F.length("hit")))
            .when(F.col("pattern") == "national_phone", vote(grouped, n > 11))
            .otherwise(1))
    words = F.lower("before")
    known = F.lit(0)
    for name, (yes, no) in GAZETTEER.items():
        spoken = vote(words.rlike(rf"(?:{yes})\w*\W*\z"), words.rlike(rf"(?:{no})\w*\W*\z"))
        known = F.when(kind == name, spoken).otherwise(known)
    around = F.when(F.col("before").rlike(r"[:=]\s*[\"'(<]?\z"), 1).when(
        F.col("before").rlike(r"[/#$€£%]\z") | F.col("after").rlike(r"\A[%/°€$£]"), -1).otherwise(0)
    shape = lambda c: (F.when(c == "", "edge").when(c.rlike(r"\s"), "space").when(c.rlike(r"[\"'=:<>(]"), "mark")
                       .when(c.rlike(r"[.,;!?)]"), "stop").otherwise("other"))
    before = Window.partitionBy("row", "pattern").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("hit")).over(before)
    return (candidates.where("hit IS NOT NULL").withColumn("end", end)
            .select("row", "kind", (F.col("end") - F.length("hit")).alias("start"), "end",
                    (F.col("pattern").isin(*FIXED) & valid).alias("fixed"), F.col("pattern").isin(*FIXED).alias("tried"),
                    form.alias(VOTES[0]), known.alias(VOTES[1]), around.alias(VOTES[2]),
                    F.floor(F.log2(F.length("hit"))).cast("int").cast("string").alias(FEATURES[0]),
                    F.floor(4 * n / F.length("hit")).cast("int").cast("string").alias(FEATURES[1]),
                    shape(F.right("before", F.lit(1))).alias(FEATURES[2]),
                    shape(F.left("after", F.lit(1))).alias(FEATURES[3])))


def vote_probabilities(counts: dict[tuple, int], settled: float = 1e-6) -> dict[tuple, float]:
    """Probability that a candidate is personal data, by (kind, votes), from how often each occurs.

    Expectation maximisation: a labeler's votes depend only on whether the candidate is personal data; how often it
    votes what in either case is estimated over all kinds, how common personal data is for each kind. It ends when no
    probability moves by ``settled`` any more; steps get shorter after many rounds, so that it cannot swing for ever.
    """
    chance = {p: 1 / (1 + math.exp(-1.5 * sum(p[1:]))) for p in counts}
    for done in count():
        step, moved = 0.5 ** (done // 100), 0.0
        seen: dict[tuple, float] = defaultdict(lambda: 1.0)
        total: dict[tuple, float] = defaultdict(lambda: 3.0)
        share: dict[tuple, float] = defaultdict(lambda: 1.0)
        for p, n in counts.items():
            for real, weight in ((True, chance[p] * n), (False, (1 - chance[p]) * n)):
                share[p[0], real] += weight
                for labeler, vote in enumerate(p[1:]):
                    seen[labeler, real, vote] += weight
                    total[labeler, real] += weight
        for p in counts:
            odds = math.log(share[p[0], True] / share[p[0], False])
            for labeler, vote in enumerate(p[1:]):
                gain = math.log(seen[labeler, True, vote] / total[labeler, True]
                                * total[labeler, False] / seen[labeler, False, vote])
                # A labeler can prove useless, but its votes cannot come to mean their opposite.
                odds += max(gain, 0) if vote > 0 else min(gain, 0) if vote < 0 else 0
            change = step * (1 / (1 + math.exp(-max(min(odds, 30), -30))) - chance[p])
            chance[p] += change
            moved = max(moved, abs(change))
        if moved < settled:
            return chance


def _lookup(key: Column, values: dict[str, float], otherwise: float) -> Column:
    if not values:
        return F.lit(otherwise)
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(values.items())])
    return F.coalesce(F.try_element_at(table, key), F.lit(otherwise))


def span_score(voted: DataFrame) -> Column:
    """Log-odds that a candidate is personal data, by a naive Bayes classifier over ``FEATURES``.

    It is trained on the probabilities that expectation maximisation gives to all candidates of ``voted``.
    """
    counts = {tuple(r)[:4]: r["n"] for r in voted.groupBy("kind", *VOTES).agg(F.count(F.lit(1)).alias("n")).collect()}
    chance = {"|".join(map(str, p)): c for p, c in vote_probabilities(counts).items()}
    real = _lookup(F.concat_ws("|", "kind", *VOTES), chance, 0.5)
    sums = voted.groupBy("kind", *FEATURES).agg(F.sum(real).alias("real"), F.count(F.lit(1)).alias("n")).collect()
    held: dict[tuple, list[float]] = defaultdict(lambda: [0.0, 0.0])
    for r in sums:
        for key in [(r["kind"],), *((r["kind"], f, r[f]) for f in FEATURES)]:
            held[key][0] += r["real"]
            held[key][1] += r["n"] - r["real"]
    odds = {"|".join(k): math.log((a + 1) / (b + 1)) for k, (a, b) in held.items()}
    prior = {k: v for k, v in odds.items() if "|" not in k}
    score = _lookup(F.col("kind"), prior, 0.0)
    for f in FEATURES:
        gains = {k: v - prior[k.split("|")[0]] for k, v in odds.items() if f"|{f}|" in k}
        score = score + _lookup(F.concat_ws("|", "kind", F.lit(f), f), gains, 0.0)
    return score


def find_personal_data(docs: DataFrame, least_score: float = 2.0) -> DataFrame:
    """Spans of personal data in every row's whole ``text``.

    Returns ``doc_id``, ``digest`` (a hash of the text) and ``spans``, an array sorted by kind and start of ``kind_no``,
    ``start``, ``end`` (code points, ``end`` exclusive), ``kind``, ``fixed`` (of a fixed format) and ``clear`` (from where
    on no earlier span covers it). Candidates of the wider patterns need a score of ``least_score`` and may not overlap
    fixed formats. NULL and empty texts have no spans. Rows that repeat each give a row; other columns are ignored.
    """
    candidates = staged(_candidates(docs), "personal-data-candidates")
    voted = staged(_with_votes(candidates), "personal-data-votes")
    taken = voted.where(F.col("fixed") | (~F.col("tried") & (span_score(voted) >= least_score)))
    by_start = Window.partitionBy("row").orderBy("start", "end")
    earlier, later = by_start.rowsBetween(Window.unboundedPreceding, -1), by_start.rowsBetween(1, Window.unboundedFollowing)
    taken = (taken.withColumn("free_from", F.coalesce(F.max(F.when(F.col("fixed"), F.col("end"))).over(earlier), F.lit(0)))
             .withColumn("free_to", F.coalesce(F.min(F.when(F.col("fixed"), F.col("start"))).over(later), F.col("end")))
             .where("fixed OR (free_from <= start AND end <= free_to)"))
    placed = taken.withColumn("clear", F.greatest("start", F.max("end").over(earlier)))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    whole = lambda name: F.col(name).cast("bigint").alias(name)
    spans = placed.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        number.alias("kind_no"), whole("start"), whole("end"), "kind", "fixed", whole("clear")))).alias("spans"))
    rows = candidates.where("i IS NULL OR i = 0").select("row", "doc_id", "digest").distinct()
    none = F.array().cast(spans.schema["spans"].dataType)
    return rows.join(spans, "row", "left").select("doc_id", "digest", F.coalesce("spans", none).alias("spans"))


def redact_personal_data(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, like ``[email]``."""
    found = (find_personal_data(docs, **options).where("size(spans) > 0")
             .select(F.col("doc_id").alias("of_doc"), "digest", F.expr("""
                 array_sort(transform(filter(spans, s -> s.end > s.clear),
                                      s -> struct(s.clear AS start, s.end AS end, s.kind AS kind)))
                 """).alias("spans")).dropDuplicates(["of_doc", "digest"]))
    # The document travels as one value, so its columns may have any names.
    whole = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("doc.text") == F.col("digest"))
    shown = """array_join(transform(spans, (s, i) -> concat(
                   substring(doc.text, int(coalesce(get(spans, i - 1).end, 0) + 1),
                             int(s.start - coalesce(get(spans, i - 1).end, 0))),
                   '[', s.kind, ']')), '') || substring(doc.text, int(element_at(spans, -1).end + 1))"""
    cleaned = F.when(F.col("spans").isNotNull(), F.expr(shown)).otherwise(F.col("doc.text"))
    return (whole.join(sent_if_small(found, held="size(spans)"), same, "left")
            .select(*[cleaned.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_personal_data(read_table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    fixed = F.filter("spans", lambda s: s["fixed"])
    number = lambda kind: F.size(F.filter("spans", lambda s: s["fixed"] & (s["kind"] == kind))).cast("bigint")
    return found.select("doc_id", *[number(k).alias(f"n_{k}") for k in FIXED],
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed("spans").alias("spans"))
