"""Small document tables with odd rows, and references computed in plain Python."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns whose names a careless join or expression would confuse with its own.
CLASHING = ("spans", "digest", "row", "bound", "copies", "of", "kept", "doc", "dropped", "rejected", "band", "target", "i")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(doc_id, text, lang, source) rows as a table that also has columns with clashing names."""
    schema = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    return spark.createDataFrame([(*r, *CLASHING) for r in rows], schema)


def sentence(seed: int, words: int) -> str:
    """Made-up text that differs for each seed."""
    return " ".join(f"w{(seed * 7919 + k * k * 31 + k) % 9973}" for k in range(words))


def odd_rows() -> list[tuple]:
    """NULLs in every column, empty, blank and very long texts, and repeated rows; all texts are made up."""
    long = sentence(5, 60_000)
    return [
        (0, sentence(1, 60), "en", "a"), (1, sentence(1, 60), "en", "a"), (2, sentence(1, 59) + " x", "en", "b"),
        (3, None, "en", "a"), (4, "", "en", None), (5, " \n\t ", None, "a"), (6, "one", None, None),
        (7, long, "de", "b"), (8, long + " tail", "de", "b"), (None, sentence(2, 30), "en", "a"),
        (9, "É " * 40, "fr", "c"), (10, sentence(3, 40), "en", "a"), (10, sentence(3, 40), "en", "a"),
        (11, "mail me@example.org or +1 (555) 010-2345", "en", "a"), (12, "y" * 50_000, "en", "b"),
    ]
