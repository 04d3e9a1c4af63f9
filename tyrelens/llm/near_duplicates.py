"""Groups of near-duplicate documents by the exact Jaccard similarity of their word shingles.

Two documents link when they share at least three quarters of their shingles.
Linked sets must share one of their rarest shingles, so an inverted index over
those finds all partners. Two kinds of work are skipped without losing a link:

* An index list is cut into blocks by set size. An entry that stands late in its
  set has few shingles left to share, and skips the blocks of sets too large for it.
* Sets are first compared with one leader that shares most lists with them. What a
  leader's answers already decide is not computed again: sets in one component need
  no further comparison, and the overlaps with a common leader bound the overlap of two sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tyrelens.llm.components import connect
from tyrelens.llm.shared_shingles import profile_documents
from tyrelens.llm.storage import checkpointed
from tyrelens.llm.words import bounded, shingle_sets, split_words

# Sets link at 75 % of their union: overlap * 7 >= 3 * (size + size).
SIZE_SHARE, OVERLAP_SHARE = 0.75, 3 / 7
BROADCAST_IDS = 1_000_000
RARITY_SLOTS = 1 << 20
BUNDLED_TASKS = 1_000


def shingle_table(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``set_id``, ``size`` and the sorted ``shingles`` (64-bit) of the documents in ``ids``."""
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sets = shingle_sets(split_words(batch["text"]))
            columns = [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "size", "shingles"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # A document repeated under one id is one set.
    chosen = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return chosen.mapInArrow(run, f"set_id {id_type}, size long, shingles binary").dropDuplicates(["set_id"])


def count_slots(sets: DataFrame) -> np.ndarray:
    """About how frequent shingles are, counted in a fixed number of slots. Only the order of work depends on it."""
    parts = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_SLOTS, np.int64)
        for batch in batches:
            for own in batch["shingles"]:
                np.add.at(total, np.frombuffer(own.as_py(), np.uint64) >> np.uint64(44), 1)
        pieces = [zstandard.compress(piece.tobytes(), 1) for piece in np.split(total, parts)]
        bundle = TaskContext.get().partitionId() // BUNDLED_TASKS
        yield pa.RecordBatch.from_pydict({"part": list(range(parts)), "bundle": [bundle] * parts, "counts": pieces})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(RARITY_SLOTS // parts, np.int64)
        for own in table["counts"]:
            total += np.frombuffer(zstandard.decompress(own.as_py()), np.int64)
        return pa.table({"part": table["part"][:1], "bundle": table["bundle"][:1], "counts": [zstandard.compress(total.tobytes(), 1)]})

    # Added up in two steps, so that no group grows with the number of tasks.
    fields = "part long, bundle long, counts binary"
    counted = sets.select("shingles").mapInArrow(count, fields).groupBy("part", "bundle").applyInArrow(add, fields)
    rows = counted.groupBy("part").applyInArrow(add, fields).orderBy("part").collect()
    return np.concatenate([np.frombuffer(zstandard.decompress(bytes(row["counts"])), np.int64) for row in rows]) if rows else np.zeros(RARITY_SLOTS, np.int64)


def index_sets(sets: DataFrame) -> DataFrame:
    """The inverted index: ``shingle``, ``set_id``, ``size`` and ``place`` (from 0, rarest first).

    A set is listed under as many of its rarest shingles as two linked sets must
    at least have one of in common.
    """
    slots = sets.sparkSession.sparkContext.broadcast(count_slots(sets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 4 << 20):
            columns: list[list[np.ndarray]] = [[], [], []]
            for row, own in enumerate(batch["shingles"]):
                own = np.frombuffer(own.as_py(), np.uint64)
                listed = len(own) - -(-3 * len(own) // 4) + 1
                order = np.lexsort((own, slots.value[own >> np.uint64(44)]))[:listed]
                for column, values in zip(columns, (own[order].view(np.int64), np.full(listed, row), np.arange(listed))):
                    column.append(values)
            shingle, row, place = (np.concatenate(column) for column in columns)
            arrays = [pa.array(shingle), batch["set_id"].take(pa.array(row)), batch["size"].take(pa.array(row)), pa.array(place)]
            yield pa.RecordBatch.from_arrays(arrays, ["shingle", "set_id", "size", "place"])

    id_type = sets.schema["set_id"].dataType.simpleString()
    return sets.mapInArrow(run, f"shingle long, set_id {id_type}, size long, place long")


def measure(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) with their ``overlap`` and whether they are ``linked``."""
    first = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("own"))
    second = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("other"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlaps, linked = [], []
            for own, other in zip(batch["own"], batch["other"]):
                own, other = np.frombuffer(own.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                both = len(np.intersect1d(own, other, assume_unique=True))
                overlaps.append(both)
                linked.append(100 * both >= 75 * (len(own) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(overlaps, pa.int64()), pa.array(linked, pa.bool_())], ["a", "b", "overlap", "linked"])

    id_type = sets.schema["set_id"].dataType.simpleString()
    joined = pairs.select("a", "b").join(first, "a").join(second, "b")
    return checkpointed(joined.mapInArrow(run, f"a {id_type}, b {id_type}, overlap long, linked boolean"))


def choose_leaders(index: DataFrame) -> DataFrame:
    """For each set ``a``, the set ``b`` that heads most of the lists it is in."""
    heads = index.groupBy("shingle").agg(F.min("set_id").alias("b"), F.count("*").alias("length")).where("length > 1")
    shared = index.join(heads, "shingle").groupBy(F.col("set_id").alias("a"), "b").count()
    return shared.where("a <> b").groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def mixed_lists(index: DataFrame, roots: DataFrame) -> DataFrame:
    """Index entries of lists that span components, with ``root`` and whether it is the list's ``main`` one."""
    sizes = roots.groupBy("root").agg(F.count("*").alias("members"))
    roots = checkpointed(roots.join(sizes, "root").select(F.col("node").alias("set_id"), "root", "members"))
    entries = index.join(roots, "set_id", "left").withColumns({"root": F.coalesce("root", "set_id"), "members": F.coalesce("members", F.lit(1))})
    lists = entries.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max_by("root", F.struct("members", "root")).alias("largest"))
    lists = lists.where("low <> high").select("shingle", "largest")
    return checkpointed(entries.join(lists, "shingle").withColumn("main", F.expr("root = largest")).drop("largest", "members"))


def sample_partners(entries: DataFrame) -> DataFrame:
    """Pairs of each set outside a list's main component with one member of that, another one per list."""
    members = entries.where("main").groupBy("shingle").agg(F.min_by("set_id", F.xxhash64("shingle", "set_id")).alias("b"))
    return entries.where("not main").join(members, "shingle").select(F.col("set_id").alias("a"), "b").distinct()


def size_block(size: Column) -> Column:
    """Blocks of sets whose sizes differ by less than a third."""
    return F.floor(F.log(size) / float(np.log(4 / 3)) + 1e-9)


def remaining_partners(entries: DataFrame, answers: DataFrame) -> DataFrame:
    """All pairs across components that may still link."""
    leaders = answers.select(F.col("a").alias("set_id"), F.col("b").alias("leader"), "overlap")
    entries = entries.join(leaders, "set_id", "left").withColumn("left_over", F.expr("size - place"))
    # No partner can be larger than this, given what is left of the set from this shingle on.
    largest = F.least(F.col("size") / SIZE_SHARE, F.col("left_over") / OVERLAP_SHARE - F.col("size")) + 1e-6
    least = F.greatest(F.lit(1.0), F.col("size") * SIZE_SHARE)
    visits = entries.where("not main").where(largest >= least)
    visits = visits.withColumn("block", F.explode(F.sequence(size_block(least), size_block(largest))))
    x, y = visits.alias("x"), entries.withColumn("block", size_block(F.col("size"))).alias("y")
    needed = "3 * (x.size + y.size)"
    possible = F.expr(f"x.root <> y.root and 7 * least(x.left_over, y.left_over) >= {needed}")
    # Shingles of y that the common leader lacks are all that x can share beyond its own overlap with the leader.
    undecided = F.expr(
        f"""coalesce(x.leader <> y.leader
            or 7 * (x.overlap + y.size - y.overlap) >= {needed} and 7 * (y.overlap + x.size - x.overlap) >= {needed}, true)"""
    )
    keys = [F.col("x.shingle") == F.col("y.shingle"), F.col("x.block") == F.col("y.block")]
    pairs = x.join(y, [*keys, possible, undecided])
    return pairs.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def link_sets(sets: DataFrame) -> DataFrame:
    """The smallest ``root`` that chains of links reach from each ``node``, for all sets that have a link."""
    index = checkpointed(index_sets(sets))
    answers = measure(choose_leaders(index), sets)
    roots = connect(answers.where("linked"))
    for more in (sample_partners, lambda entries: remaining_partners(entries, answers)):
        found = measure(more(mixed_lists(index, roots)), sets).where("linked").select("a", "b")
        # The components so far stand for their links.
        roots = connect(roots.toDF("a", "b").unionAll(found))
    return roots


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Shingles are five words; a shorter text is one shingle. Documents without
    words (or with null text) have none and link with nothing. Equal texts are
    compared once, whatever their number. Rows repeated under one id come back
    as often. Other columns are ignored.
    """
    profiles = checkpointed(profile_documents(docs))
    # Equal sets form one class, named after its smallest id. The digest is inverted
    # for grouping, so that the join below shuffles anew and can split a very large class.
    classes = (
        profiles.where("n_shingles > 0")
        .groupBy("n_shingles", F.bitwise_not("digest").alias("inverse"))
        .agg(F.min("doc_id").alias("set_id"), F.max("n_shared").alias("n_shared"))
        .select("n_shingles", F.bitwise_not("inverse").alias("digest"), "set_id", "n_shared")
    )
    classes = checkpointed(classes)
    # Whoever has a near-duplicate shares three quarters of its shingles with others.
    chosen = classes.where("4 * n_shared >= 3 * n_shingles").select(F.col("set_id").alias("doc_id"))
    roots = link_sets(checkpointed(shingle_table(docs, chosen)))
    classes = classes.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    classes = classes.select("n_shingles", "digest", F.coalesce("root", "set_id").alias("component_id"))
    joined = profiles.join(classes, ["n_shingles", "digest"], "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
