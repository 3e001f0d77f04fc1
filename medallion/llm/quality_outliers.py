"""Quality rules for documents: fixed limits, then robust outliers per language and source.

Statistics of every whole text are computed with Spark functions. Texts that are too short or repeat themselves too much
fail at once. For the others, each language and source gets a minimum-covariance-determinant estimate of the
usual statistics: starting from medians, the three quarters of documents nearest to the centre give the next centre and
covariance, until these settle. Documents far from the centre, by Mahalanobis distance, are rejected. Only sums and
quantile sketches per group are shuffled, so a group of any size is spread over all tasks.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.staging import sent_if_small, staged
from medallion.session import read_table, shared_dir

SEPARATORS = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS, MOST_REPEATED_PERCENT = 20, 30

#: Share of a group's documents that its estimate rests on.
CORE = 0.75
#: Squared distance beyond which a document is rejected: one in 1,000 normal vectors of five numbers lies there (chi-square).
CUT = 20.52
#: A step that shrinks no group's core by this much, in the logarithm of its volume, is the last.
SETTLED = 0.01

#: The compared numbers and the spread that each may always have, so that a group of equal texts rejects no slight change.
VECTOR = {
    "symbol_share": ("sqrt(n_symbols / word_chars)", 0.04),
    "capital_share": ("sqrt(n_capitals / word_chars)", 0.05),
    "mark_share": ("sqrt(n_marks / word_chars)", 0.05),
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "echo_share": ("n_echoes / n_words", 0.05),
}


def _text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of every row's whole ``text``; NULL counts as a text without words.

    Words are runs of other characters than space and the control characters 9 to 13. ``n_repeat_words`` counts the words
    inside eight-word windows that the text holds twice or more, ``n_echoes`` the words equal to the word before.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.regexp_replace(text, r"\A[\x20\x09-\x0D]++|[\x20\x09-\x0D]++\z", "")
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    digest = F.xxhash64("doc_id", "text", "lang", "source").alias("digest")
    split = docs.select(
        "doc_id", "lang", "source", digest,
        F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.split(trimmed, SEPARATORS)).otherwise(F.array().cast("array<string>"))
        .alias("words"),
        worded.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[A-Z]")).cast("bigint").alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[.,;:!?]")).cast("bigint").alias("n_marks"))
    done = ["doc_id", "lang", "source", "digest", "n_words", "word_chars", "n_symbols", "n_capitals", "n_marks",
            "n_dup_lines", "n_echoes"]
    hashed = split.select(
        "doc_id", "lang", "source", "digest", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"), "n_symbols", "n_capitals", "n_marks",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr("size(filter(zip_with(words, slice(words, 2, size(words)), (a, b) -> a = b), same -> same))")
        .cast("bigint").alias("n_echoes"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("window"))
    # Hashes of 2, 4 and 8 successive words, each from two of the length before.
    for reach in (1, 2, 4):
        hashed = hashed.select(*done, F.zip_with("window", F.expr(f"slice(window, {reach + 1}, greatest(size(window), 1))"),
                                                 lambda a, b: F.xxhash64(a, b)).alias("window"))
    windows = hashed.select(*done, F.expr(f"slice(window, 1, greatest(n_words - {WINDOW - 1}, 0L))").alias("window"))
    repeating = F.size("window") > F.size(F.array_distinct("window"))
    placed = windows.select(*done, F.when(repeating, F.sort_array(F.transform("window", lambda h, i: F.struct(
        h.alias("h"), i.alias("i"))))).alias("s"))
    none = F.array().cast("array<int>")
    twice = F.zip_with("s", F.expr("slice(s, 2, size(s))"),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(none))
    starts = placed.select(*done, F.sort_array(F.array_distinct(F.flatten(twice))).alias("at"))
    covered = F.zip_with("at", F.expr("slice(at, 2, size(at))"),
                         lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return starts.select(*done, F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0))
                         .cast("bigint").alias("n_repeat_words"))


def _same_group(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on language and source, where NULL is a group of its own."""
    right = right.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    return (left.join(right, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")))
            .drop("of_lang", "of_source"))


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance, from the centre ``m_`` and the inverse ``w_`` of the covariance's lower factor."""
    total = F.lit(0.0)
    for i in range(len(names)):
        part = sum((F.col(f"w_{i}_{j}") * (F.col(names[j]) - F.col(f"m_{j}")) for j in range(i + 1)), F.lit(0.0))
        total = total + part * part
    return total


def _with_factor(groups: DataFrame, spreads: list[float]) -> DataFrame:
    """From centre ``m_`` and covariance ``c_`` per group to ``m_`` and the inverse lower factor ``w_``."""
    size = len(spreads)
    groups = groups.withColumns({f"c_{i}_{i}": F.col(f"c_{i}_{i}") + F.lit(s * s) for i, s in enumerate(spreads)})
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            value = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}")
            groups = groups.withColumn(f"l_{i}_{j}", value)
    for i in range(size):
        for j in range(i, -1, -1):
            value = F.lit(1.0) if i == j else -sum(
                (F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            groups = groups.withColumn(f"w_{i}_{j}", value / F.col(f"l_{i}_{i}"))
    volume = sum((F.log(F.col(f"l_{i}_{i}")) for i in range(size)), F.lit(0.0))
    return groups.select("lang", "source", *[f"m_{i}" for i in range(size)],
                         *[f"w_{i}_{j}" for i in range(size) for j in range(i + 1)], volume.alias("volume"))


def robust_estimates(vectors: DataFrame, spreads: dict[str, float]) -> DataFrame:
    """Centre and covariance factor per ``lang`` and ``source``.

    ``scale`` is the group's median distance over that of normal vectors, at least 1.
    """
    shared_dir(vectors.sparkSession)
    names, size = list(spreads), len(spreads)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    middle = vectors.groupBy("lang", "source").agg(*[
        F.percentile_approx(n, [0.25, 0.5, 0.75], 2000).alias(f"p_{i}") for i, n in enumerate(names)])
    start = middle.select("lang", "source", *[F.col(f"p_{i}")[1].alias(f"m_{i}") for i in range(size)], *[
        (F.pow((F.col(f"p_{i}")[2] - F.col(f"p_{i}")[0]) / 1.349, 2) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
        for i, j in pairs])
    groups = _with_factor(start, list(spreads.values())).checkpoint()
    quantile = lambda share, name: F.percentile_approx("distance", share, 2000).alias(name)
    for step in count():
        measured = _same_group(vectors, groups).withColumn("distance", _distance(names))
        reach = measured.groupBy("lang", "source").agg(quantile(CORE, "reach"))
        core = _same_group(measured, reach).where("distance <= reach")
        moments = core.groupBy("lang", "source").agg(
            *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs])
        following = _with_factor(moments, list(spreads.values()))
        if not step:
            groups = following.checkpoint()
            continue
        # Each group keeps its smallest core, so volumes only fall; the least spreads bound them, so this ends.
        estimate = F.struct(*following.columns[2:])
        both = groups.unionByName(following).groupBy("lang", "source").agg(
            F.min_by(estimate, "volume").alias("best"))
        before = groups.select("lang", "source", F.col("volume").alias("before"))
        groups = both.select("lang", "source", "best.*").checkpoint()
        gain = _same_group(before, groups).agg(F.max(F.col("before") - F.col("volume"))).first()[0]
        if gain is None or not gain >= SETTLED:
            break
    middle = _same_group(vectors, groups).groupBy("lang", "source").agg(
        F.percentile_approx(_distance(names), 0.5, 2000).alias("middle"))
    expected = size * math.pow(1 - 2 / (9 * size), 3)
    return _same_group(groups, middle).withColumn("scale", F.greatest(F.col("middle") / expected, F.lit(1.0)))


def quality_verdicts(docs: DataFrame, cut: float = CUT) -> DataFrame:
    """Statistics and verdict of every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    ``base_failed``: fewer than 20 words, or more than 30% of the words in repeated windows; NULL and empty texts
    fail. ``digest`` is a hash of the row. ``kept``: passed this, and its statistics lie within ``cut`` of its group's
    robust centre. NULL languages and sources are groups of their own. Rows that repeat each give a row; other columns
    are ignored.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = _text_statistics(docs).withColumn("base_failed", failed)
    vector = {name: F.when(~F.col("base_failed"), F.expr(value)) for name, (value, _) in VECTOR.items()}
    measured = staged(measured.withColumns(vector), "document-statistics")
    spreads = {name: spread for name, (_, spread) in VECTOR.items()}
    estimates = robust_estimates(measured.where("NOT base_failed").select("lang", "source", *VECTOR), spreads)
    named = estimates.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    near = F.coalesce(_distance(list(VECTOR)) <= F.lit(cut) * F.col("scale"), F.lit(False))
    return (measured.join(named, same, "left").withColumn("kept", ~F.col("base_failed") & near)
            .select("doc_id", "digest", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def without_poor_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that ``quality_verdicts`` does not keep."""
    rejected = quality_verdicts(docs, **options).where("NOT kept").select(F.col("digest").alias("rejected")).distinct()
    rejected = sent_if_small(rejected)
    return docs.join(rejected, F.xxhash64(*[docs[c] for c in ("doc_id", "text", "lang", "source")]) == rejected["rejected"],
                     "left_anti")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and quality verdict of all documents."""
    return quality_verdicts(read_table(spark, root, "documents")).drop("digest")
