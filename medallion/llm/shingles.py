"""Word shingles of whole texts as 64-bit hashes, computed batch-wise on Arrow string columns.

Words are maximal runs of bytes other than space, tab, newline, vertical tab, form feed and carriage
return; ASCII capitals count as small letters. A text's shingles are its runs of ``size`` successive words; a
text with fewer words has one shingle, its whole word sequence; a text without words (or NULL) has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, so that the working arrays stay small whatever the length of a text.
_PIECE = 200_000
_SEPARATORS = b" \t\n\x0b\x0c\r"
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_SEPARATORS)] = False
_LETTERS = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """A fixed bijection on 64-bit values that spreads every input bit over the result."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's first byte position, with the end as last entry; NULL is empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    every = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return every[offsets[0]:offsets[-1]], offsets - offsets[0]


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts of about ``_PIECE`` bytes that split no word."""
    at = 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        while end < len(data) and _IS_WORD[data[end]]:
            gaps = np.flatnonzero(~_IS_WORD[data[end:end + _PIECE]])
            end = min(end + (int(gaps[0]) if len(gaps) else _PIECE), len(data))
        yield at, end
        at = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, index of each text's first word with the total as last entry)."""
    data, offsets = _utf8(texts)
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, end in _pieces(data):
        word = _IS_WORD[data[at:end]]
        fresh = np.ones(end - at + 1, dtype=bool)
        fresh[1:-1] = ~word[:-1]
        fresh[offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at] = True
        starts = np.flatnonzero(word & fresh[:-1])
        if not len(starts):
            continue
        held = np.flatnonzero(word)
        first = np.searchsorted(held, starts)
        lengths = np.diff(np.append(first, len(held)))
        place = np.arange(len(held)) - np.repeat(first, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
        found.append(mix(np.add.reduceat(_LETTERS[data[at:end][held]] * powers[place], first) + lengths.astype(np.uint64)))
        places.append(starts + at)
    return np.concatenate(found), np.searchsorted(np.concatenate(places), offsets)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text: its distinct shingles as sorted 64-bit hashes."""
    words, bounds = word_hashes(texts)
    joined = words.copy()
    for k in range(1, size):
        joined = mix(joined[:-1] * _STEP + words[k:]) if len(joined) > 1 else joined[:0]
    sets = []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if hi - lo >= size:
            sets.append(np.unique(joined[lo:hi - size + 1]))
        elif hi > lo:
            whole = words[lo:lo + 1]
            for k in range(lo + 1, hi):
                whole = mix(whole * _STEP + words[k:k + 1])
            sets.append(mix(whole + np.uint64(hi - lo)))
        else:
            sets.append(words[:0])
    return sets
