"""Words and word shingles of Arrow text columns as 64-bit hashes, computed in numpy.

A word is a run of bytes without ASCII white space, with A-Z lower-cased.
Hashing works on the UTF-8 buffer of a whole column slice, so no Python object
is made per word. Equal words hash alike in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

# Bytes hashed at once; bounds the working memory whatever a text's length.
_BLOCK = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Signs separate words too, which makes matches indifferent to punctuation.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


class Words(NamedTuple):
    """Word hashes of a column: document ``i`` holds ``hashes[first[i]:first[i + 1]]``.

    ``starts`` and ``ends`` are byte positions in ``data``, the column's lower-cased text.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of uint64 values (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def bounded(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes at most; a longer text comes alone."""
    for batch in batches:
        step = max(1, len(batch) * size // max(1, batch.nbytes))
        for start in range(0, len(batch), step):
            yield batch.slice(start, step)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its ``len + 1`` offsets; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray = _SPACE) -> Words:
    """The column's words; ``separators`` flags the bytes that stand between them."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    # A text's edges also bound its words.
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data)


class Types(NamedTuple):
    """The distinct words of a column; word ``i`` of the column is type ``types[i]``.

    Type ``t`` is ``data[starts[t]:ends[t]]``; hashes ascend. Document ``i`` holds
    ``types[first[i]:first[i + 1]]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    types: np.ndarray
    first: np.ndarray
    data: np.ndarray


def distinct_words(words: Words, longest: int | None = None) -> Types:
    """The column's distinct words. Words over ``longest`` bytes are cut into several."""
    hashes, first, starts, ends, data = words
    if longest and len(starts) and (ends - starts).max() > longest:
        parts = -(-(ends - starts) // longest)
        owner = np.repeat(np.arange(len(starts)), parts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = starts[owner] + nth * longest
        ends = np.minimum(starts + longest, ends[owner])
        whole = parts[owner] == 1
        hashes = np.where(whole, hashes[owner], hash_spans(data, starts, ends))
        first = np.searchsorted(owner, first)
    hashes, at, types = np.unique(hashes, return_index=True, return_inverse=True)
    return Types(hashes, starts[at], ends[at], types, first, data)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each byte span; spans are sorted and do not overlap."""
    if not _POWERS:
        steps = np.full(_BLOCK + 1, _BASE, np.uint64)
        back = np.full(_BLOCK + 1, pow(_BASE, -1, 2**64), np.uint64)
        steps[0] = back[0] = 1
        _POWERS.extend((np.cumprod(steps), np.cumprod(back)))
    powers, inverses = _POWERS
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, low + _BLOCK, side="right")))
        span = data[low : ends[upto - 1]]
        if len(span) > _BLOCK:  # one very long word: hash it block by block
            value = 0
            for part in range(0, len(span), _BLOCK):
                piece = span[part : part + _BLOCK]
                digest = int((_BYTE_CODES[piece] * powers[: len(piece)]).sum(dtype=np.uint64))
                value = (value * 0xD6E8FEB86659FD93 + digest) % 2**64
            out[at] = value
        else:
            sums = np.zeros(len(span) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[span] * powers[: len(span)], out=sums[1:])
            begin, end = starts[at:upto] - low, ends[at:upto] - low
            out[at:upto] = (sums[end] - sums[begin]) * inverses[begin]
        at = upto
    return mix(out ^ (ends - starts).astype(np.uint64))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` neighbouring words (``len - length + 1`` of them)."""
    total = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + hashes[i : i + len(total)]
    return mix(total + np.uint64(length))


def shingle_sets(words: Words, length: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each document's sorted distinct shingles.

    A text with fewer words than ``length`` has one shingle, its whole word
    sequence; a text without words has none.
    """
    every = runs(words.hashes, length)
    sets = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= length:
            sets.append(np.unique(every[low : high - length + 1]))
        else:
            sets.append(runs(words.hashes[low:high], high - low) if high > low else every[:0])
    return sets
