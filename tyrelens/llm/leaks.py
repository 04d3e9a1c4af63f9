"""Benchmark passages in documents, found by greedy string tiling.

Runs of shared words seed the matches. The longest match that does not overlap
an earlier one is marked again and again, so a passage is recognised even when
its parts stand in another order. A document leaks an item when the marked words
cover enough of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tyrelens.llm.words import SHINGLE_WORDS, SIGNS, Words, bounded, runs, split_words

COVERAGE = 0.6
# Items are held in memory in blocks of about this size, each matched with all documents.
BLOCK_BYTES = 8 << 20


class Items:
    """A block of benchmark items, indexed by the hashes of their word runs."""

    def __init__(self, ids: list, texts: list[str | None], length: int):
        words = split_words(pa.array(texts, pa.string()), SIGNS)
        self.ids, self.length = ids, length
        self.sizes = np.diff(words.first)
        places = [np.arange(max(0, high - low - length + 1)) for low, high in pairwise(words.first.tolist())]
        keys = [runs(words.hashes[low:high], length) for low, high in pairwise(words.first.tolist())]
        keys = np.concatenate([np.zeros(0, np.uint64), *keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.items = np.repeat(np.arange(len(ids)), [len(p) for p in places])[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *places])[order]
        # Items too short for a run match a text that consists of just their words.
        self.short: dict[int, list[int]] = {}
        for item in np.flatnonzero((self.sizes > 0) & (self.sizes < length)).tolist():
            self.short.setdefault(whole_text(words, item), []).append(item)

    def matches(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, list[tuple]]]:
        """Row, item, covered share and tiles (item word, text word, words) of each leak in a column of texts."""
        words = split_words(texts, SIGNS)
        sizes = np.diff(words.first)
        for row in np.flatnonzero((sizes > 0) & (sizes < self.length)).tolist() if self.short else []:
            for item in self.short.get(whole_text(words, row), []):
                yield row, item, 1.0, [(0, 0, int(sizes[row]))]
        found = runs(words.hashes, self.length)
        low = np.searchsorted(self.keys, found)
        hits = np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == found) if len(self.keys) else low[:0]
        rows = np.searchsorted(words.first, hits, side="right") - 1
        within = hits + self.length <= words.first[rows + 1]
        hits, rows = hits[within], rows[within]
        for row_hits in np.split(hits, np.flatnonzero(np.diff(rows)) + 1) if len(hits) else []:
            row = int(np.searchsorted(words.first, row_hits[0], side="right") - 1)
            counts = np.searchsorted(self.keys, found[row_hits], side="right") - low[row_hits]
            seeds = np.repeat(low[row_hits] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            at = np.repeat(row_hits - words.first[row], counts)
            items, places = self.items[seeds], self.places[seeds]
            for item in np.unique(items).tolist():
                own = items == item
                tiles = tile(places[own], at[own], self.length)
                share = sum(tile[2] for tile in tiles) / int(self.sizes[item])
                if share >= coverage:
                    yield row, item, share, tiles


def whole_text(words: Words, row: int) -> int:
    """A hash of all words of one text."""
    own = words.hashes[words.first[row] : words.first[row + 1]]
    return int(runs(own, len(own))[0])


def tile(places: np.ndarray, at: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Non-overlapping matches, longest first, from seeds of ``length`` words at ``places`` and ``at``."""
    order = np.lexsort((places, places - at))
    places, at = places[order], at[order]
    # Neighbouring seeds on one diagonal form one match.
    breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(at) != 1)) + 1
    first = np.concatenate([[0], breaks])
    sizes = np.diff(np.concatenate([first, [len(places)]])) + length - 1
    heap = [(-n, a, b) for n, a, b in zip(sizes.tolist(), places[first].tolist(), at[first].tolist())]
    heapify(heap)
    item_used, text_used, tiles = set(), set(), []
    while heap:
        size, a, b = heappop(heap)
        free = [i for i in range(-size) if a + i not in item_used and b + i not in text_used]
        if len(free) == -size:
            tiles.append((a, b, -size))
            item_used.update(range(a, a - size))
            text_used.update(range(b, b - size))
            continue
        # Parts of it were taken by a longer match; what is left may still be long enough.
        start = 0
        for i in range(1, len(free) + 1):
            if i == len(free) or free[i] != free[i - 1] + 1:
                if i - start >= length:
                    heappush(heap, (start - i, a + free[start], b + free[start]))
                start = i
    return sorted(tiles)


def item_blocks(benchmark: DataFrame, length: int) -> Iterator[Items]:
    """The benchmark's items in blocks of bounded size; null texts match nothing."""
    items = benchmark.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield Items([row[0] for row in rows], [row[1] for row in rows], length)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, length: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document and benchmark item that it leaks.

    ``coverage`` is the share of the item's words in matches of at least
    ``length`` words, ``tiles`` lists them as word positions. Case of A-Z and ASCII
    signs do not matter. An item with fewer than ``length`` words is leaked by a text that
    consists of just these words. Null and empty texts match nothing; repeated rows
    match each. Other columns are ignored.
    """
    id_types = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    tiles = "array<struct<item_word:int,doc_word:int,words:int>>"

    def run_block(items: Items) -> DataFrame:
        held = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = held.value
            for batch in bounded(batches):
                for row, item, share, found in items.matches(batch["text"], coverage):
                    found = [dict(zip(("item_word", "doc_word", "words"), t)) for t in found]
                    yield pa.RecordBatch.from_pylist(
                        [{"doc_id": batch["doc_id"][row].as_py(), "item_id": items.ids[item], "coverage": share, "tiles": found}],
                        schema,
                    )

        return wanted.mapInArrow(run, fields)

    fields = f"doc_id {id_types[0]}, item_id {id_types[1]}, coverage double, tiles {tiles}"
    schema = to_arrow_schema(StructType.fromDDL(fields))
    wanted = docs.select("doc_id", "text")
    return reduce(DataFrame.unionAll, [run_block(items) for items in item_blocks(benchmark, length)])


def drop_leaking(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, length: int = SHINGLE_WORDS) -> DataFrame:
    """The documents, with all their columns, that leak no benchmark item. Rows do not move."""
    for items in item_blocks(benchmark, length):
        held = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in bounded(batches):
                clean = np.ones(len(batch), bool)
                for row, *_ in held.value.matches(batch["text"], coverage):
                    clean[row] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
