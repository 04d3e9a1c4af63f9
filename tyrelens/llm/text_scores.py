"""Probability of texts under models of the corpus: context-tree weighting, and a unigram baseline.

No process holds the whole model. Each batch of documents asks for what it needs, its
distinct words and its distinct byte contexts: words go to ranges of their hash, contexts
to groups of trees by their two nearest bytes. The answers travel back to the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tyrelens.llm.context_trees import DEPTH, ContextTrees, byte_grams
from tyrelens.llm.storage import checkpointed
from tyrelens.llm.words import bounded, distinct_words, split_words

# Contexts of up to this many bytes head all trees and are broadcast: at most 256 ** 3 grams, whatever the corpus.
SHARED_DEPTH = 2
TREE_GROUPS = 200
COPY_BYTES = 16 << 30  # text that one copy of the trees answers for
RANGE_BYTES = 64 << 20  # text per range of word hashes
LEAST_RANGES = 200
HELD_GRAMS = 4_000_000


def squeeze(values: np.ndarray) -> bytes:
    """The array compressed, its numbers' bytes sorted by significance: neighbours differ in few of them."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def expand(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return planes.T.copy().view(kind).ravel()


def squeeze_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each ``gram``, a byte with the bytes before it, is used in ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in bounded(batches):
            held.append(np.unique(byte_grams(split_words(batch["text"]))[0], return_counts=True))
            size += len(held[-1][0])
            if size > HELD_GRAMS:
                yield merged(held)
                held, size = [], 0
        if held:
            yield merged(held)

    def merged(held: list[tuple]) -> pa.RecordBatch:
        grams, at = np.unique(np.concatenate([grams for grams, _ in held]), return_inverse=True)
        uses = np.bincount(at, np.concatenate([uses for _, uses in held])).astype(np.int64)
        return pa.RecordBatch.from_pydict({"gram": grams.view(np.int64), "uses": uses})

    return docs.select("text").mapInArrow(count, "gram long, uses long").groupBy("gram").agg(F.sum("uses").alias("uses"))


def shared_trees(grams: DataFrame) -> ContextTrees:
    """The first levels of all trees."""
    short = F.col("gram").bitwiseAND((1 << 8 * (SHARED_DEPTH + 1)) - 1).alias("gram")
    table = grams.groupBy(short).agg(F.sum("uses").alias("uses")).toArrow()
    return ContextTrees(table["gram"].to_numpy().view(np.uint64), table["uses"].to_numpy(), range(SHARED_DEPTH + 1))


def tree_group(grams: np.ndarray) -> np.ndarray:
    """The group of trees that a gram belongs to, by its two nearest context bytes."""
    return ((grams >> np.uint64(8) & np.uint64(65535)) * np.uint64(40503) & np.uint64(65535)) * np.uint64(TREE_GROUPS) >> np.uint64(16)


TREE_GROUP_SQL = f"((shiftright(gram, 8) & 65535) * 40503 & 65535) * {TREE_GROUPS} div 65536"


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """One row per document, scored by models of the documents for which ``training`` holds.

    ``score`` is the log10 probability of the text under context-tree weighting and
    ``bits_per_byte`` its code length; ``base_score`` is the log10 probability under
    unigram counts with 0.1 added. Both see lower-cased words and the text's end,
    ``n_tokens`` in all, of which ``n_known`` occur among the ``train_tokens``. Null
    and empty texts are an end alone. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    grams = checkpointed(count_grams(docs.where("training")))
    held = docs.sparkSession.sparkContext.broadcast(shared_trees(grams))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges, copies = max(LEAST_RANGES, size // RANGE_BYTES), 1 + size // COPY_BYTES
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = f"part long, batch long, docs binary, keys binary, uses binary, fresh long, learned long"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The batch itself under a negative part, then its words by range, then its grams by group of trees."""
        for number, batch in enumerate(bounded(batches), TaskContext.get().partitionId() << 32):
            split = split_words(batch["text"])
            words = distinct_words(split)
            learned = np.repeat(batch["training"].to_numpy(zero_copy_only=False), np.diff(words.first))
            uses = np.bincount(words.types, learned, len(words.hashes)).astype(np.int64)
            part = ((words.hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            rows = [(-1 - number % ranges, number, squeeze_rows(batch.select(["doc_id", "text"])), b"", b"", 0, 0)]
            bounds = np.searchsorted(part, np.arange(ranges + 1))
            rows += [(i, number, b"", squeeze(words.hashes[a:b]), squeeze(uses[a:b]), 0, 0) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            own = np.unique(byte_grams(split)[0])
            part = tree_group(own)
            own, bounds = own[np.argsort(part, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(part.astype(int), minlength=TREE_GROUPS))])
            first = ranges + number % copies
            rows += [(first + i * copies, number, b"", squeeze(own[a:b]), b"", 0, 0) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            yield to_batch(rows)

    def answer(asked: pa.Table, learned: pa.Table) -> pa.Table:
        """Total uses of words, or log chances of grams, in place of ``uses``."""
        if not len(asked) or asked["part"][0].as_py() < 0:
            return asked
        keys = [expand(own, np.uint64) for own in asked["keys"].to_pylist()]
        if asked["part"][0].as_py() >= ranges:
            grams = learned["gram"].to_numpy().view(np.uint64)
            trees = ContextTrees(grams, learned["uses"].to_numpy(), range(SHARED_DEPTH, DEPTH + 1), held.value)
            found, fresh, total = [trees.log_chances(own).astype(np.float32) for own in keys], 0, 0
        else:
            distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
            uses = np.concatenate([expand(own, np.int64) for own in asked["uses"].to_pylist()])
            totals = np.bincount(at, uses, len(distinct)).astype(np.int64)
            found = np.split(totals[at], np.cumsum([len(own) for own in keys])[:-1])
            fresh, total = int((totals > 0).sum()), int(totals.sum())
        # What is known of the whole range goes with its first row.
        once = [1, *[0] * (len(keys) - 1)]
        rows = [(p, b, b"", b"", squeeze(own), i * fresh, i * total) for p, b, own, i in zip(asked["part"].to_pylist(), asked["batch"].to_pylist(), found, once)]
        return pa.Table.from_batches([to_batch(rows)])

    def gather(table: pa.Table) -> pa.Table:
        """One batch's documents with the answers, which follow one another in the order of the questions."""
        table = table.sort_by("part")
        docs = pa.ipc.open_stream(table["docs"][0].as_buffer()).read_all()
        split = split_words(docs["text"])
        words, sizes = distinct_words(split), np.diff(split.first)
        parts, answers = table["part"].to_numpy(), table["uses"].to_pylist()
        middle = int(np.searchsorted(parts, ranges))
        uses = np.concatenate([np.zeros(0, np.int64), *[expand(own, np.int64) for own in answers[1:middle]]])
        texts = np.repeat(np.arange(len(sizes)), sizes)
        logs = np.bincount(texts, np.log10(uses + 0.1)[words.types], len(sizes))
        known = np.bincount(texts, (uses > 0)[words.types], len(sizes)).astype(np.int64)
        grams, first = byte_grams(split)
        grams, at = np.unique(grams, return_inverse=True)
        chances = np.empty(len(grams))
        chances[np.argsort(tree_group(grams), kind="stable")] = np.concatenate([expand(own, np.float32) for own in answers[middle:]])
        score = np.add.reduceat(chances[at], first[:-1])
        fresh, learned = np.zeros((2, len(sizes)), np.int64)
        fresh[0], learned[0] = (sum(table[name].to_pylist()) for name in ("fresh", "learned"))
        return pa.table({"doc_id": docs["doc_id"], "words": sizes, "bytes": np.diff(first), "known": known, "logs": logs, "score": score, "fresh": fresh, "learned": learned})

    group = F.expr(f"explode(sequence({ranges} + {TREE_GROUP_SQL} * {copies}, {ranges} + {TREE_GROUP_SQL} * {copies} + {copies - 1}))")
    trees = grams.select(group.alias("part"), "gram", "uses")
    rows = docs.mapInArrow(ask, fields).groupBy("part").cogroup(trees.groupBy("part")).applyInArrow(answer, fields)
    rows = rows.groupBy("batch").applyInArrow(gather, f"doc_id {id_type}, words long, bytes long, known long, logs double, score double, fresh long, learned long")
    rows = checkpointed(rows)
    # The end of a text is a token of its own, as frequent as texts are.
    ends = docs.where("training").count()
    kinds, words = (value or 0 for value in rows.agg(F.sum("fresh"), F.sum("learned")).first())
    tokens, kinds = words + ends, kinds + (ends > 0)
    each = float(np.log10(tokens + 0.1 * (kinds + 1)))
    return rows.select(
        "doc_id",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + 0.1)) - (F.col("words") + 1) * each).alias("base_score"),
        "score",
        (F.col("score") / F.col("bytes") * -float(np.log2(10))).alias("bits_per_byte"),
    )


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["part", "batch", "docs", "keys", "uses", "fresh", "learned"]
    return pa.RecordBatch.from_arrays([pa.array(column, pa.binary() if name in ("docs", "keys", "uses") else pa.int64()) for name, column in zip(names, zip(*rows))], names)
