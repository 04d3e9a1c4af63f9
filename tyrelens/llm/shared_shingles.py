"""How many of each document's shingles occur in other documents too.

Shingles are exchanged by hash range, as packed arrays instead of one row each.
Every range counts its own, and the counts travel back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrelens.llm.words import bounded, mix, shingle_sets, split_words

RANGE_BYTES = 32 << 20  # text per hash range, about 5 million shingles
LEAST_RANGES = 200


def profile_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``digest`` (equal for equal sets) and ``n_shared``.

    ``n_shared`` counts the shingles that another document has too. It may count
    one too many where short hashes collide, never one too few.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(LEAST_RANGES, size // RANGE_BYTES)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = f"part long, batch long, ids array<{id_type}>, sizes binary, digests binary, shared binary, keys binary, owners binary"

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(bounded(batches)):
            sets = shingle_sets(split_words(batch["text"]))
            sizes = np.array([len(own) for own in sets], np.int64)
            digests = np.array([mix(own).sum(dtype=np.uint64) for own in sets], np.uint64)
            keys, owners = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)
            order = np.argsort(keys)
            keys, owners = keys[order], owners[order]
            # What repeats within the batch is known to be shared and stands once for all of it,
            # so even the most frequent shingle sends one key per batch.
            new = np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]])
            starts = np.flatnonzero(new)
            alone = np.diff(np.concatenate([starts, [len(keys)]])) == 1
            shared = np.bincount(owners[~np.repeat(alone, np.diff(np.concatenate([starts, [len(keys)]])))], minlength=len(sets))
            keys, owners = keys[starts], np.where(alone, owners[starts], np.uint32(2**32 - 1))
            # The high half picks the range, the low half is the key there.
            part = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            bounds = np.searchsorted(part, np.arange(ranges + 1))
            low = keys.astype(np.uint32)
            rows = [(-1 - (first + number) % ranges, first + number, batch["doc_id"], sizes, digests, shared, low[:0], owners[:0])]
            rows += [(i, first + number, [], sizes[:0], digests[:0], shared[:0], low[a:b], owners[a:b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            yield to_batch(rows, batch["doc_id"].type)

    def count(table: pa.Table) -> pa.Table:
        """Shared keys per document of each batch that has keys in one range."""
        if table["part"][0].as_py() < 0:
            return table
        batches = [
            (batch.as_py(), np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(owners.as_buffer(), np.uint32))
            for batch, keys, owners in zip(table["batch"], table["keys"], table["owners"])
        ]
        keys = np.concatenate([own for _, own, _ in batches])
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(keys), bool)
        again[order[1:]] |= same
        again[order[:-1]] |= same
        rows, at = [], 0
        for batch, own, owners in batches:
            found = owners[again[at : at + len(own)]]
            found = found[found != 2**32 - 1]
            rows.append((0, batch, [], found[:0], found[:0], np.bincount(found), found[:0], found[:0]))
            at += len(own)
        return pa.Table.from_batches([to_batch(rows, table.schema.field("ids").type.value_type)])

    def gather(table: pa.Table) -> pa.Table:
        """The documents of one batch with their counts from all ranges."""
        counts = [np.frombuffer(own.as_buffer(), np.int64) for own in table["shared"]]
        own = next(i for i, part in enumerate(table["part"].to_pylist()) if part < 0)
        total = counts[own].copy()
        for i, more in enumerate(counts):
            if i != own:
                total[: len(more)] += more
        sizes, digests = (pa.array(np.frombuffer(table[name][own].as_py(), np.int64)) for name in ("sizes", "digests"))
        ids = table["ids"][own].values
        return pa.table({"doc_id": ids, "n_shingles": sizes, "digest": digests, "n_shared": pa.array(total)})

    counted = docs.mapInArrow(split, fields).groupBy("part").applyInArrow(count, fields)
    return counted.groupBy("batch").applyInArrow(gather, f"doc_id {id_type}, n_shingles long, digest long, n_shared long")


def to_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    names = ["part", "batch", "ids", "sizes", "digests", "shared", "keys", "owners"]
    columns = list(zip(*rows))
    ids = pa.array([own if isinstance(own, list) else own.to_pylist() for own in columns[2]], pa.list_(id_type))
    binary = [pa.array([own.tobytes() for own in column], pa.binary()) for column in columns[3:]]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), ids, *binary], names)
