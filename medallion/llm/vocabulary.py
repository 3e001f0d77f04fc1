"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library.

The file is read once, on Spark's driver, and its content is broadcast, so executors need no copy of it. The jobs here give
the token ids and counts of that library: no begin or end token is added, and the file's special strings are
recognised inside texts.
"""

from __future__ import annotations

import json
import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: The split into pre-tokens that byte-level BPE vocabularies of this family are defined over.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the file: itself if printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> dict:
    """``ranks`` (id of each ordinary token's bytes), ``special`` (id of each special string) and ``merges``.

    A merge is (left id, right id, merged id); the best comes first.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, splitter, added = content["model"], content["pre_tokenizer"], content["added_tokens"]
    if model["type"] != "BPE" or content["normalizer"] or splitter["type"] != "ByteLevel" \
            or splitter["add_prefix_space"] or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    special = {t["content"]: t["id"] for t in added}
    letters, vocab = _byte_letters(), model["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    return {"ranks": {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special},
            "special": special, "merges": [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]}


def broadcast_vocabulary(spark: SparkSession, path: str | None) -> Broadcast:
    """The vocabulary's content, a few MB whatever the corpus, for use in tasks."""
    return spark.sparkContext.broadcast(read_vocabulary(path or default_vocabulary()))


def encoder(vocabulary: dict):
    """A fast encoder of the vocabulary, built once per Python worker: ``encode(text, allowed_special="all")``."""
    if "encoder" not in vocabulary:
        import tiktoken

        vocabulary["encoder"] = tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, special_tokens=vocabulary["special"],
                                                  mergeable_ranks=vocabulary["ranks"])
    return vocabulary["encoder"]
