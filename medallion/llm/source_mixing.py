"""Mixes sources to target weights by repeating or thinning out their documents.

Word counts are summed per source, and each source gets a target. Its repetition rate is the target over its size: every
document is taken floor(rate) times, and once more if its seeded hash, a number from 0 to 1, lies below the rate's
fraction. Few or very long documents would let chance move a source far from its target, so the bound for the hash
is set where the words below it come nearest to the fraction, read off a table of hash ranges per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medallion.llm.staging import sent_if_small
from medallion.session import read_table, shared_dir

#: Hash ranges per source in which the bound is sought.
RANGES = 4096
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` to ``sources`` (``weight``, ``source_size``).

    The targets add up to ``share`` of all sizes and are in proportion to the weights, but none exceeds ``most``
    times its source's size; what is cut off there goes to the others by weight.
    """
    shared_dir(sources.sparkSession)
    cap = F.col("source_size") * F.lit(float(most))
    left = F.sum("source_size").alias("size")
    total = float(sources.agg(left).first()["size"] or 0) * min(share, most)
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        state = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)).alias("given"), F.count(F.when(full, 1)).alias("n"),
                            F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        if state["n"] == capped or not state["weights"]:
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level, capped = (total - state["given"]) / state["weights"], state["n"]


def _part(doc_id: str, seed: int) -> Column:
    """The range, out of ``RANGES``, that a document's seeded hash falls into."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(RANGES)).cast("int")


def source_rates(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """Per source ``of``: ``source_size``, ``target``, ``whole`` (copies of every document) and ``bound``.

    Documents whose hash range is up to ``bound`` are taken once more.
    """
    shared_dir(docs.sparkSession)
    ranges = (docs.select("source", _part("doc_id", seed).alias("part"), word_count(F.col("text")).alias("size"))
              .groupBy("source", "part").agg(F.sum("size").alias("words")).withColumnRenamed("source", "of").checkpoint())
    sizes = ranges.groupBy("of").agg(F.sum("words").alias("source_size"))
    weights = weights.select("source", "weight")
    sources = (sizes.join(weights, F.col("of").eqNullSafe(F.col("source")))
               .select("of", "weight", "source_size").checkpoint())
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = (source_targets(sources, share, most).withColumn("whole", F.floor(rate))
             .withColumn("wanted", (rate - F.col("whole")) * F.col("source_size")))
    below = F.sum("words").over(Window.partitionBy("same").orderBy("part"))
    nearest = (ranges.withColumnRenamed("of", "same").join(rates, F.col("same").eqNullSafe(F.col("of")))
               .withColumn("miss", F.abs(below - F.col("wanted")))
               .groupBy("same").agg(F.min(F.struct("miss", "part")).alias("at")))
    return (rates.join(nearest, F.col("same").eqNullSafe(F.col("of")))
            .select("of", "source_size", "target", "whole",
                    F.when(F.col("at.miss") < F.col("wanted"), F.col("at.part")).otherwise(-1).alias("bound")))


def _with_copies(docs: DataFrame, weights: DataFrame, seed: int = 17, **options) -> DataFrame:
    """Each row of ``docs`` as one value ``doc``, with its source's rates and its own number of ``copies``."""
    rates = sent_if_small(source_rates(docs, weights, seed=seed, **options))
    extra = (_part("doc.doc_id", seed) <= F.col("bound")).cast("int")
    return (docs.select(F.struct("*").alias("doc")).join(rates, F.col("doc.source").eqNullSafe(F.col("of")), "left")
            .select("doc", "source_size", "target",
                    F.coalesce(F.col("whole") + extra, F.lit(0)).cast("int").alias("copies")))


def plan_mixture(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """How often to take each document: ``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``copies``.

    Reads ``doc_id``, ``text`` and ``source``; ``weights`` holds a positive ``weight`` per ``source``. NULL is a
    source of its own, NULL and empty texts have size 0, and sources without words have target 0. Documents of
    sources without a weight are not taken. Rows with one doc_id are taken alike; reruns agree. Options are those
    of ``source_rates``.
    """
    docs = docs.select("doc_id", "text", "source")
    return (_with_copies(docs, weights, **options)
            .select("doc.doc_id", word_count(F.col("doc.text")).alias("size"),
                    F.coalesce("source_size", F.lit(0)).alias("source_size"),
                    F.coalesce("target", F.lit(0.0)).alias("target"), "copies"))


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mixture itself: every row of ``docs``, repeated as often as ``plan_mixture`` takes it."""
    return (_with_copies(docs, weights, **options).where("copies > 0")
            .select("doc", F.explode(F.expr("sequence(1, copies)"))).select("doc.*"))


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """A weight for each source of ``docs``: ``cycle`` repeated over the sources in code-point order, NULL last."""
    spark = docs.sparkSession
    ordered = docs.select("source").distinct().orderBy(F.col("source").asc_nulls_last())
    place = ordered.rdd.zipWithIndex().map(lambda row: (row[0][0], float(cycle[row[1] % len(cycle)])))
    return spark.createDataFrame(place, "source string, weight double")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of each document when the sources are mixed to weights 3, 1, 2, repeating, over 150% of all words."""
    docs = read_table(spark, root, "documents")
    return (plan_mixture(docs, cycled_weights(docs))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
