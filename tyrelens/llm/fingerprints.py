"""Near-duplicate groups by SimHash fingerprints of word shingles.

A bit of a text's 64-bit fingerprint is set where over half of its shingles'
hashes have it set, so similar texts differ in few bits. Fingerprints link at
``RADIUS`` or fewer differing bits.

Only fingerprints that agree on some bits are compared: with one more part than
bits may differ, at least one part is equal. Groups that are still too large
for a task are split again, by the bits they do not yet share. Within a group,
fingerprints are stored as bit planes, so that one machine word holds one bit of
64 of them, and bitwise counters advance 64 distances at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tyrelens.llm.components import connect
from tyrelens.llm.storage import checkpointed
from tyrelens.llm.words import Words, bounded, split_words

SHINGLE_WORDS = 4
HASH_SEED = 42
RADIUS = 4
GROUP_SIZE = 1024  # fingerprints that a group should hold
LARGEST_GROUP = 4096  # a larger one is split
FREQUENT_SHARE = 1000  # a fingerprint with over 1/1000 of all rows is frequent; there are at most 1000

_ALL = np.uint64(2**64 - 1)
_SHINGLES_AT_ONCE = 1 << 18
_QUERIES_AT_ONCE = 512


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long holding the 64 bits) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            prints = fingerprints(split_words(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def fingerprints(words: Words) -> np.ndarray:
    """The fingerprint of each text; shingles count as often as they occur."""
    counts = np.diff(words.first)
    shingles = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), shingles)
    begin = np.arange(len(owner)) + np.repeat(words.first[:-1] - (np.cumsum(shingles) - shingles), shingles)
    length = np.minimum(counts, SHINGLE_WORDS)[owner]
    ones = np.zeros((len(counts), 64), np.int64)
    for low in range(0, len(owner), _SHINGLES_AT_ONCE):
        part = slice(low, low + _SHINGLES_AT_ONCE)
        bits = np.unpackbits(hash_shingles(words, begin[part], length[part]).view(np.uint8)).reshape(-1, 64)
        texts, starts = np.unique(owner[part], return_index=True)
        ones[texts] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > shingles[:, None], axis=1).reshape(-1).view(np.uint64)


def hash_shingles(words: Words, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """XXH64 of ``length`` words each from word ``begin`` on, joined by single spaces."""
    low, high = begin[0], begin[-1] + length[-1]
    text, starts, ends = words.data, words.starts[low:high], words.ends[low:high]
    spaced = b" ".join([text[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]) if gaps_vary(words, low, high) else None
    if spaced is None:
        spaced, offset = text[starts[0] : ends[-1]].copy(), starts[0]
        spaced[ends[:-1] - offset] = ord(" ")
        spaced, starts, ends = spaced.tobytes(), starts - offset, ends - offset
    else:
        ends = np.cumsum(ends - starts + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[begin - low].tolist(), ends[begin + length - 1 - low].tolist())
    return np.fromiter((xxh64_intdigest(spaced[a:b], HASH_SEED) for a, b in spans), np.uint64, len(begin))


def gaps_vary(words: Words, low: int, high: int) -> bool:
    """Whether any neighbouring words have other than one byte between them."""
    return bool((words.starts[low + 1 : high] != words.ends[low : high - 1] + 1).any())


def neighbours(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked fingerprints, each pair once, in blocks."""
    bits = np.unpackbits(prints.view(np.uint8)).reshape(-1, 64)
    blocks = -(-len(prints) // 64)
    padded = np.pad(bits.T, ((0, 0), (0, blocks * 64 - len(prints))))
    planes = np.ascontiguousarray(np.packbits(padded, axis=1)).view(np.uint64)
    flips = bits.T * _ALL
    for low in range(0, len(prints), _QUERIES_AT_ONCE):
        rows = np.arange(low, min(low + _QUERIES_AT_ONCE, len(prints)))
        query, block = (side.ravel() for side in np.meshgrid(rows, np.arange(low // 64, blocks), indexing="ij"))
        ones, twos, fours, more = np.zeros((4, len(query)), np.uint64)
        for bit in range(0, 64, 4):
            a, b, c, d = (planes[i, block] ^ flips[i, query] for i in range(bit, bit + 4))
            ones, first = add(ones, a, b)
            ones, second = add(ones, c, d)
            twos, carry = add(twos, first, second)
            more |= fours & carry
            fours ^= carry
            # The counters hold 4 * fours + 2 * twos + ones; over RADIUS is out for good.
            near = ~(more | fours & (ones | twos))
            alive = np.flatnonzero(near)
            if 2 * len(alive) < len(near):
                query, block, ones, twos, fours, more, near = (x[alive] for x in (query, block, ones, twos, fours, more, near))
        row, lane = np.nonzero(np.unpackbits(near.view(np.uint8)).reshape(-1, 64))
        found, other = query[row], block[row] * 64 + lane
        once = (found < other) & (other < len(prints))
        yield found[once], other[once]


def add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and carry of three one-bit numbers, in every bit position."""
    half = a ^ b
    return half ^ c, a & b | half & c


def join_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a`` and ``b``; ``groups`` holds the first member of each one's group."""
    while len(a):
        a, b = groups[a], groups[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(groups, np.maximum(a, b), np.minimum(a, b))
        while (groups[groups] != groups).any():
            groups[:] = groups[groups]


def link_prints(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``node`` with linked ``fingerprint``, without listing every pair."""
    node_type = prints.schema["node"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        own = table["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)
        groups = np.arange(len(own))
        for a, b in neighbours(own):
            join_groups(groups, a, b)
        linked = np.flatnonzero(groups != np.arange(len(own)))
        return pa.table({"a": table["node"].take(pa.array(groups[linked])), "b": table["node"].take(pa.array(linked))})

    by = ["mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared")]
    waiting = prints.select("node", "fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, largest, small = [0], prints.count(), []
    while largest > LARGEST_GROUP:
        bits = math.ceil(math.log2(largest / GROUP_SIZE))
        parts = {mask: split_mask(mask, bits) for mask in masks}
        masks = sorted({part for own in parts.values() for part in own})
        table = prints.sparkSession.createDataFrame(list(parts.items()), "mask long, parts array<long>")
        waiting = waiting.join(F.broadcast(table), "mask").select("node", "fingerprint", F.explode("parts").alias("mask"))
        waiting = checkpointed(waiting)
        sizes = checkpointed(waiting.groupBy(*by).count().where(F.col("count") > LARGEST_GROUP))
        largest = sizes.agg(F.max("count")).first()[0] or 0
        if largest:
            keyed = waiting.select("node", "fingerprint", *by)
            small.append(keyed.join(sizes, ["mask", "shared"], "left_anti").select(waiting.columns))
            waiting = keyed.join(sizes, ["mask", "shared"], "left_semi").select(waiting.columns)
    return reduce(DataFrame.unionAll, small, waiting).groupBy(*by).applyInArrow(compare, f"a {node_type}, b {node_type}")


def split_mask(mask: int, bits: int) -> list[int]:
    """``mask`` with up to ``bits`` more bits, from each of the parts of which two linked fingerprints share one."""
    free = [i for i in range(64) if not mask >> i & 1]
    masks = [mask % 2**64 | sum(1 << i for i in free[part :: RADIUS + 1][:bits]) for part in range(RADIUS + 1)]
    return [own - 2**64 if own >> 63 else own for own in masks]


def group_by_fingerprint(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that links reach.

    A text with fewer words than a shingle is one shingle. Texts without words
    (or null) have fingerprint zero and link like any other. Equal fingerprints
    are compared once, whatever their number. Rows repeated under one id count
    as one document and come back as often. Rows without an id belong to the
    others with their fingerprint; if there are none, their component is null.
    Other columns are ignored; an empty table gives no rows.
    """
    rows = checkpointed(fingerprint_texts(docs))
    frequent = F.col("rows") * FREQUENT_SHARE > rows.count()
    prints = checkpointed(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("rows")))
    roots = connect(link_prints(prints.where("node is not null").select("node", "fingerprint")))
    prints = checkpointed(prints.join(roots, "node", "left").select("fingerprint", "rows", F.coalesce("root", "node").alias("component_id")))
    # Each frequent fingerprint may belong to a large share of all rows, so those rows stay where they are.
    few = F.broadcast(prints.where(frequent).drop("rows"))
    many = rows.join(few.select("fingerprint"), "fingerprint", "left_anti").join(prints.where(~frequent).drop("rows"), "fingerprint")
    found = rows.join(few, "fingerprint").unionByName(many)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
