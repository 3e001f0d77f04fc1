"""How two tokenizers cut the same texts: shared boundaries, overlapping tokens and how common each overlap is.

A text's tokens are two ascending lists of byte positions at which a token ends. The shorter list drives a galloping
search: every end starts at the same share of the longer list, steps away from there in doubling strides until it has
passed its place, and halves the last stride. Ends found in both lists cut the tokens into groups that cover the same bytes.
The difference between the places of a token's start and end is the range of tokens that it overlaps.

Texts are encoded and aligned once; what stays of a text is how often each pair of ids overlaps in it. From these lists, tasks
count the documents that hold each pair. A lookup table with the most frequent pairs, of a fixed size, then goes to every
task; documents meet the counts of the others in a join.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.staging import map_texts, staged, text_slices
from medallion.llm.vocabulary import broadcast_vocabulary, encoder
from medallion.session import read_table

#: Pairs in the lookup table that every task holds, and pairs that a task counts before it passes them on.
LOOKUP_PAIRS, COUNTED_PAIRS = 1_000_000, 2_000_000
#: A word with the white space before it, which starts with a space or line break; and the characters of such words that a
#: task remembers the tokens of.
_WORD, REMEMBERED = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*"), 10_000_000


def default_pieces() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ranks(ends: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For each of ``ends``, how many entries of ``longer`` lie below it. Both ascend and have the same last entry."""
    low = np.arange(len(ends)) * len(longer) // len(ends)
    high, stride = low.copy(), 1
    while True:
        down = (low > 0) & (longer[low - 1] >= ends)
        up = longer[high] < ends
        if not (down.any() or up.any()):
            break
        low, high = (np.where(up, high + 1, np.where(down, np.maximum(low - stride, 0), low)),
                     np.where(down, low - 1, np.where(up, np.minimum(high + stride, len(longer) - 1), high)))
        stride *= 2
    while (low < high).any():
        middle = (low + high) // 2
        below = longer[middle] < ends
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
    return low


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(tokens of A and of B in each group, position in A and in B of every overlapping pair), both along the text.

    The lists hold where each token ends and must cover the same bytes.
    """
    if len(ends_a) > len(ends_b):
        group_b, group_a, link_b, link_a = align(ends_b, ends_a)
        return group_a, group_b, link_a, link_b
    last = ranks(ends_a, ends_b)
    common = ends_b[last] == ends_a
    first = np.append(0, (last + common)[:-1])
    spans = last - first + 1
    inside = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
    return (np.diff(np.flatnonzero(common), prepend=-1), np.diff(last[common], prepend=-1),
            np.repeat(np.arange(len(ends_a)), spans), np.repeat(first, spans) + inside)


class Aligner:
    """Aligns the tokens of texts, word by word.

    Neither side joins a word to white space after it, so both end a token there, and each word is encoded and aligned once and
    then remembered. A model with pieces that reach over such a place is given whole texts.
    """

    def __init__(self, vocabulary: dict, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.encode_a = encoder(vocabulary).encode_ordinary
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(vocabulary["ranks"].values()) + 1)
        for token, i in vocabulary["ranks"].items():
            self.bytes_a[i] = token
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.lengths = [np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b)]
        # An id as it is written inside a group and at the end of its side of one.
        self.written = [[np.array([f"{i}{mark}" for i in range(len(side))], object) for mark in marks]
                        for side, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;"))]
        self.by_word = not any("\n" in name or re.search("[^▁]▁", name) for name in names)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held, self.groups, self.links = 0, [], []
        self.sizes = np.zeros((0, 4), np.int64)

    def _encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both id lists of every word. Side B adds the first space itself."""
        a = list(map(self.encode_a, words))
        b = self.pieces.encode([word[word[0] == " ":] for word in words], num_threads=1)
        for k, word in enumerate(words):
            if word == " ":
                b[k] = [self.pieces.piece_to_id("▁")]
            elif word[0] == "\n":
                del b[k][0]
        return a, b

    def _learn(self, words: list[str]) -> None:
        """Align new words, all in one go. One whose bytes a side does not give back gets the number -1."""
        ids = self._encode(words)
        texts = [[b"".join(map(tokens.__getitem__, i)) for i in side]
                 for side, tokens in zip(ids, (self.bytes_a, self.bytes_b), strict=True)]
        same = [word.encode() == a == b for word, a, b in zip(words, *texts, strict=True)]
        self.known.update((word, -1) for word, fine in zip(words, same, strict=True) if not fine)
        words = [word for word, fine in zip(words, same, strict=True) if fine]
        if not words:
            return
        ids = [[i for i, fine in zip(side, same, strict=True) if fine] for side in ids]
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in ids)
        stops = [np.cumsum(np.fromiter(map(len, side), np.int64)) for side in ids]
        group_a, group_b, link_a, link_b = align(*(np.cumsum(n[i]) for n, i in zip(self.lengths, (a, b), strict=True)))
        ends_a, ends_b = np.cumsum(group_a), np.cumsum(group_b)
        written = np.empty(len(a) + len(b), object)
        place_a = np.arange(len(a)) + np.repeat(ends_b - group_b, group_a)
        place_b = np.arange(len(b)) + np.repeat(ends_a, group_b)
        written[place_a], written[place_b] = self.written[0][0][a], self.written[1][0][b]
        written[place_a[ends_a - 1]], written[place_b[ends_b - 1]] = (
            self.written[0][1][a[ends_a - 1]], self.written[1][1][b[ends_b - 1]])
        pairs = (a[link_a] * len(self.bytes_b) + b[link_b]).tobytes()
        links, groups = np.searchsorted(link_a, stops[0]), np.searchsorted(ends_a, stops[0], "right")
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
        self.held += sum(map(len, words)) + 10 * len(words)
        tokens, written = (stops[0] + stops[1]).tolist(), written.tolist()
        self.groups += ["".join(written[i:j]) for i, j in zip([0, *tokens], tokens, strict=False)]
        self.links += [pairs[8 * i:8 * j] for i, j in zip([0, *links.tolist()], links.tolist(), strict=False)]
        self.sizes = np.concatenate([self.sizes, np.diff(np.stack([*stops, groups, links], axis=1), axis=0, prepend=0)])

    def __call__(self, texts: list[str | None]) -> Iterator[tuple[list[int], str, np.ndarray] | None]:
        """For a space and each text: (tokens of A and of B, groups and links), the groups in writing, and the pair of every link.

        A pair is A's id times the size of the other vocabulary, plus B's id. None stands for a text without tokens.
        """
        split = _WORD.findall if self.by_word else lambda text: [text]
        cut = [split(" " + text) if text else [] for text in texts]
        if self.held > REMEMBERED:
            self._forget()
        if new := list(set().union(*cut).difference(self.known)):
            self._learn(new)
        for words in cut:
            found = list(map(self.known.__getitem__, words))
            if not found or min(found) < 0:
                yield None
                continue
            yield (self.sizes[found].sum(axis=0).tolist(), "".join([self.groups[i] for i in found])[:-1],
                   np.frombuffer(b"".join([self.links[i] for i in found]), np.int64))


_ALIGNED = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "pairs binary, times binary")


def _aligned(docs: DataFrame, vocabulary: Broadcast, model: Broadcast) -> DataFrame:
    """Every document's figures, with a ``row`` number of its own, its distinct ``pairs`` (as steps from one to the next) and
    how many ``times`` each is linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(vocabulary.value, model.value), TaskContext.get().partitionId() << 33
        for batch in text_slices(batches):
            rows = []
            for found in aligner(batch.column("text").to_pylist()):
                if found is None:
                    rows.append((0, 0, 0, 0, "", b"", b""))
                    continue
                sizes, groups, links = found
                pairs, times = np.unique(links, return_counts=True)
                rows.append((*sizes, sha256(groups.encode()).hexdigest(), np.diff(pairs, prepend=0).tobytes(),
                             times.astype("<u4").tobytes()))
            types = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(rows)), pa.int64()), batch.column("doc_id"),
                 *map(pa.array, zip(*rows, strict=True), types)],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
            row += len(rows)

    return map_texts(docs, run, _ALIGNED)


def _summed(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, weights = np.concatenate(pairs), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, weights = every[order], weights[order]
    starts = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    return every[starts], np.add.reduceat(weights, starts)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``pair`` and ``n``, the documents that hold it linked, as partial counts."""
    pairs, counts, held, known = [], [], 0, 0
    for batch in batches:
        for steps in batch.column("pairs"):
            pairs.append(np.cumsum(np.frombuffer(steps.as_buffer(), np.int64)))
            counts.append(np.ones(len(pairs[-1]), np.int64))
            held += len(pairs[-1])
            if held > known + COUNTED_PAIRS:
                summed = _summed(pairs, counts)
                pairs, counts, held = [summed[0]], [summed[1]], len(summed[0])
                known = held
                if known > COUNTED_PAIRS:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, summed)), names=["pair", "n"])
                    pairs, counts, held, known = [], [], 0, 0
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, _summed(pairs, counts))), names=["pair", "n"])


def _with_counts(aligned: DataFrame, lookup: Broadcast) -> DataFrame:
    """``n_best`` and ``count_sum`` over the links whose pair is in the lookup table; the other links go to ``others``."""
    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    other = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = lookup.value
        for batch in batches:
            n_best, count_sum, others = [], [], []
            for steps, times in zip(batch.column("pairs"), batch.column("times"), strict=True):
                pairs = np.cumsum(np.frombuffer(steps.as_buffer(), np.int64))
                times = np.frombuffer(times.as_buffer(), "<u4").astype(np.int64)
                at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                hit = known[at] == pairs
                n_best.append(int(times[hit & best[at]].sum()))
                count_sum.append(int((times * documents[at])[hit].sum()))
                others.append([] if hit.all() else [{"pair": p, "times": n} for p, n in
                                                    zip(pairs[~hit].tolist(), times[~hit].tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()),
                 pa.array(others, other)], names=[*kept, "n_best", "count_sum", "others"])

    return aligned.mapInArrow(run, _ALIGNED.replace("pairs binary, times binary", "n_best bigint, count_sum bigint, "
                                                    "others array<struct<pair: bigint, times: bigint>>"))


def align_tokenizers(docs: DataFrame, vocabulary_path: str | None = None, pieces_path: str | None = None,
                     lookup_pairs: int = LOOKUP_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) with those of a sentencepiece model (B), over every whole ``text``.

    Both sides encode the text after a space, and take special strings inside it as plain text. Returns per row:
    ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups`` (stretches between bytes at which both sides end a token),
    ``n_links`` (overlapping pairs of tokens), ``n_best`` (links whose pair of ids occurs in as many documents as any pair
    with the same A id), ``count_sum`` (over the links, the documents that hold their pair) and ``groups_sha256``.

    NULL and empty texts, and texts that a side does not give back byte by byte, have no tokens: their numbers are 0 and the
    digest is the empty text. Rows that repeat count as documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = broadcast_vocabulary(spark, vocabulary_path)
    with open(pieces_path or default_pieces(), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    aligned = staged(_aligned(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), vocabulary, model),
                     "token-alignments", compression="zstd")
    counts = staged(aligned.select("pairs").mapInArrow(_document_counts, "pair bigint, n bigint")
                    .groupBy("pair").agg(F.sum("n").alias("n")), "token-pairs")
    size = len(Aligner(vocabulary.value, model.value).bytes_b)
    highest = counts.groupBy(F.expr(f"pair div {size}").alias("a")).agg(F.max("n").alias("most"))
    counts = (counts.withColumn("a", F.expr(f"pair div {size}")).join(highest, "a")
              .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    total = counts.count()
    # Pairs in more documents than this are at most as many as the lookup table may hold.
    bound = counts.agg(F.percentile_approx("n", 1 - lookup_pairs / total)).first()[0] if total > lookup_pairs else 0
    frequent = counts.where(F.col("n") > bound).toArrow().sort_by("pair")
    arrays = [frequent.column(c).to_numpy() for c in ("pair", "n", "best")] if frequent.num_rows else \
        [np.array([-1]), np.array([0]), np.array([False])]
    aligned = _with_counts(aligned, spark.sparkContext.broadcast(arrays))
    if bound:
        aligned = staged(aligned, "counted-alignments")
        rest = (aligned.select("row", F.inline("others")).join(counts.where(F.col("n") <= bound), "pair")
                .groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("more"),
                                    F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best")))
        aligned = (aligned.join(rest, "row", "left")
                   .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0)))
                   .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0))))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_token_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level and the sentencepiece vocabulary cut every document."""
    return align_tokenizers(read_table(spark, root, "documents"))
