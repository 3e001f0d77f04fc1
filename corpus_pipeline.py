"""Turns raw documents into training sequences, one stage after the other.

Each stage takes the documents that its predecessor kept, as a table with the columns of ``documents``, and returns that
table changed; the last one returns packed sequences. ``run`` writes every stage's result to the cluster's shared folder and
reads it back, so that a lost executor never sets the work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medallion.llm.balanced_windows import pack_balanced
from medallion.llm.near_duplicates import without_near_duplicates
from medallion.llm.personal_data import redact_personal_data
from medallion.llm.quality_outliers import without_poor_documents
from medallion.llm.source_mixing import cycled_weights, mix_sources
from medallion.llm.staging import staged
from medallion.session import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves or stand out from their language and source."""
    return without_poor_documents(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest doc_id of each group of near copies (five-word shingles, similarity 0.8 or more)."""
    return without_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return redact_personal_data(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins out documents so that the sources come to their target weights."""
    return mix_sources(docs, cycled_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' token ids into near-equal sequences of at most 1,024."""
    return pack_balanced(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("personal data", hide_personal_data),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
