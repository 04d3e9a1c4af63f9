"""Pack tokenised documents into fixed windows with the sum-of-squares rule.

Full windows are cut off long documents at once. What remains of a document
goes to the open window whose fill level, after placing it, leaves the smallest
sum of squared counts of windows per level. That keeps the levels varied, so
later pieces find windows that they complete.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tyrelens.llm.words import bounded, hash_spans, text_bytes

WINDOW = 1024
BATCH_BYTES = 8 << 20
KNOWN_WORDS = 4_000_000  # per Python worker, about 30 bytes each
# How byte-level BPE files split a text before merging: contractions, letters, digits, signs, white space.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# UTF-8 of white space other than spaces and line feeds.
OTHER_SPACE = rb"[\t\x0b-\r\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80"


class TextEncoder:
    """Token ids of texts by a byte-level BPE file, remembering the ids of words by their 64-bit hashes.

    Such a tokenizer cuts texts before single spaces and line feeds, so each
    distinct word, with the white space before it, is encoded once, and numpy puts the texts'
    ids together. Texts with other white space or with added tokens go to the
    tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        added = {token["content"] for token in stored.get("added_tokens", [])}
        self.whole = re.compile(b"|".join([OTHER_SPACE, *(re.escape(token.encode()) for token in added)]))
        # Only texts with a byte that these can begin with are searched for them.
        self.suspect = np.isin(np.arange(256), [*range(9), *range(11, 32), 0xC2, 0xE1, 0xE2, 0xE3, *(token.encode()[0] for token in added)])
        self.words = word_encoding(stored["model"]["vocab"], added)
        self.lengths = np.zeros(self.words.n_vocab, np.int64)
        for token in self.words.token_byte_values():
            self.lengths[self.words.encode_single_token(token)] = len(token)
        self._forget()

    def _forget(self) -> None:
        """Start without words. Word ``keys[i]`` has ``sizes[i]`` ids from ``places[i]`` on."""
        self.keys, self.places, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        data, offsets = text_bytes(texts)
        spaces = (data == ord(" ")) | (data == ord("\n"))
        white = spaces.copy()
        white[offsets[:-1][offsets[:-1] < len(data)]] = True  # a text's first word starts with it
        starts = np.flatnonzero(white)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, at, words = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        known = np.searchsorted(self.keys, hashes)
        new = np.append(self.keys, 0)[known] != hashes
        new[known == len(self.keys)] = True
        if new.any():
            self._learn(data, hashes[new], starts[at[new]], ends[at[new]], known[new])
            known = np.searchsorted(self.keys, hashes)
        places, sizes = self.places[known][words], self.sizes[known][words]
        stops = np.cumsum(sizes)
        ids = self.ids[np.arange(stops[-1] if len(stops) else 0) + np.repeat(places - stops + sizes, sizes)].tobytes()
        bounds = (4 * np.append(0, stops)[np.searchsorted(starts, offsets)]).tolist()
        found = [ids[low:high] for low, high in zip(bounds, bounds[1:])]
        double = np.flatnonzero(spaces[1:] & spaces[:-1])
        suspects = np.flatnonzero(self.suspect[data])
        for i in np.unique(np.searchsorted(offsets, np.concatenate([double, suspects]), side="right") - 1).tolist():
            own = data[offsets[i] : offsets[i + 1]]
            if self.whole.search(own) or (spaces[offsets[i] : offsets[i + 1]][1:] & spaces[offsets[i] : offsets[i + 1]][:-1]).any():
                found[i] = array("I", self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids).tobytes()
        if len(self.keys) > KNOWN_WORDS:
            self._forget()
        return found

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> None:
        """Encode words together and tell their ids apart by the tokens' lengths."""
        apart = ~np.isin(data[starts], [ord(" "), ord("\n")])  # would join the word before
        order = np.argsort(apart, kind="stable")
        text = data.tobytes()
        words = [text[low:high] for low, high in zip(starts[order].tolist(), ends[order].tolist())]
        spaced = len(words) - int(apart.sum())
        ids = [self.words.encode_ordinary(b"".join(words[:spaced]).decode())]
        ids += [self.words.encode_ordinary(word.decode()) for word in words[spaced:]]
        ids = np.fromiter(chain.from_iterable(ids), "<u4")
        stops = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum((ends - starts)[order])) + 1
        places, sizes = np.empty_like(stops), np.empty_like(stops)
        places[order], sizes[order] = np.append(0, stops[:-1]) + len(self.ids), np.diff(stops, prepend=0)
        self.keys, self.places, self.sizes = (np.insert(old, at, new) for old, new in ((self.keys, hashes), (self.places, places), (self.sizes, sizes)))
        self.ids = np.concatenate([self.ids, ids])


def word_encoding(vocabulary: dict[str, int], added: set[str]):
    """The same byte-level vocabulary in the faster library for single words."""
    from tiktoken import Encoding

    # The file writes a byte as a printable character: itself, or the next one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    codes = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    ranks = {bytes(codes[c] for c in piece): i for piece, i in vocabulary.items() if piece not in added}
    return Encoding("words", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={})


class OpenWindows:
    """Windows that are partly filled, and how many there are per fill level."""

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self.pieces: list[list[list[tuple]]] = [[] for _ in range(size + 1)]

    def place(self, piece: tuple, length: int) -> list[tuple] | None:
        """Put a piece shorter than a window into one; return the window's pieces if that fills it."""
        levels, last = self.levels, self.size - length
        # Moving a window from level h to h + length changes the sum of squares
        # by 2 * (count[h + length] - count[h] + 1); an empty or full level counts for nothing.
        change = 2 * (levels[length:] - levels[: last + 1] + 1)
        change[0] = 2 * levels[length] + 1
        change[last] = 1 - 2 * levels[last]
        change[1:][levels[1 : last + 1] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        window = self.pieces[level].pop() if level else []
        window.append(piece)
        if level:
            levels[level] -= 1
        if level + length == self.size:
            return window
        levels[level + length] += 1
        self.pieces[level + length].append(window)
        return None

    def rest(self) -> Iterator[tuple]:
        """The pieces of all windows still open, fullest window first."""
        for level in range(self.size - 1, 0, -1):
            for window in self.pieces[level]:
                yield from window


def pack(documents: Iterator[tuple[object, bytes]], size: int) -> Iterator[list[tuple]]:
    """Yield windows, each a list of pieces (doc_id, start, ids, document length).

    When the documents end, the open windows' pieces are laid end to end and cut
    at window ends. The last tokens form windows whose sizes are powers of two,
    which need no padding.
    """
    windows = OpenWindows(size)
    for doc_id, ids in documents:
        total = len(ids) // 4
        full = total - total % size
        for start in range(0, full, size):
            yield [(doc_id, start, ids[4 * start : 4 * (start + size)], total)]
        if full < total:
            if done := windows.place((doc_id, full, ids[4 * full :], total), total - full):
                yield done
    rest = list(windows.rest())
    left = sum(len(piece[2]) // 4 for piece in rest)
    window, room = [], 0
    for doc_id, start, ids, total in rest:
        at, length = 0, len(ids) // 4
        while at < length:
            if not room:
                room = min(size, 1 << (left.bit_length() - 1))
                left -= room
            take = min(room, length - at)
            window.append((doc_id, start + at, ids[4 * at : 4 * (at + take)], total))
            at, room = at + take, room - take
            if not room:
                yield window
                window = []


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """One row per piece of a document in a window.

    ``ids`` holds the piece's token ids (little-endian unsigned 32-bit), ``start``
    its place in the document and ``offset`` its place in window ``sequence_id``.
    Every document ends with ``end_id``, so null and empty texts are one token
    long. Each input partition packs its own documents, and a window id names
    the partition; a rerun task repeats its windows when its input rows come in
    the same order, as those of a stored table do. ``window`` is a power of two.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        parts = bounded(batches, BATCH_BYTES)
        tokens = ((doc_id, ids + end) for part in parts for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"])))
        first = TaskContext.get().partitionId() << 40
        rows, held = [], 0
        for number, pieces in enumerate(pack(tokens, window)):
            offset = 0
            for doc_id, start, ids, total in pieces:
                length = len(ids) // 4
                rows.append((doc_id, start, length, ids, total, first + number, offset))
                offset += length
            held += offset
            if held > 1 << 20:
                yield to_batch(rows)
                rows, held = [], 0
        if rows:
            yield to_batch(rows)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    id_kind = to_arrow_type(docs.schema["doc_id"].dataType)
    wanted = docs.select("doc_id", "text")
    fields = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    names = [field.split()[0] for field in fields.split(", ")]

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [id_kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return wanted.mapInArrow(run, fields)
