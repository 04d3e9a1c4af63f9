"""Centroid clustering of vectors in exact integer arithmetic.

Each round, the centroids are arranged in a vantage-point tree and broadcast: a
node keeps one centroid, and its two branches hold the nearer and the farther
half of the others, with the range of their distances to it. A vector follows
the branches in the order of how near their centroids can be at best, until
no branch can hold one as near as the best found. Whole batches of
vectors search side by side, each along its own path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrelens.llm.storage import checkpointed

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
LEAF = 4  # centroids in a leaf
LARGEST = 2**27  # components are held within this, so that every squared distance fits into a long
_VECTORS_AT_ONCE = 4096


class Tree(NamedTuple):
    """Node ``i`` holds the centroids ``members[i]`` (padded with -1); only the first one of an inner node.

    Its branches are the nodes ``branches[i]`` (-1: none), whose centroids lie
    from ``nearest[i]`` to ``farthest[i]`` away from that first centroid.
    """

    members: np.ndarray
    branches: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray


def build_tree(centroids: np.ndarray) -> Tree:
    nodes: list[tuple] = []

    def build(own: np.ndarray) -> int:
        number = len(nodes)
        nodes.append(())
        if len(own) <= LEAF:
            nodes[number] = (np.pad(own, (0, LEAF - len(own)), constant_values=-1), [-1, -1], [0.0, 0.0], [0.0, 0.0])
            return number
        rest = own[1:]
        away = np.sqrt(((centroids[rest] - centroids[own[0]]) ** 2).sum(axis=1))
        order = np.argsort(away, kind="stable")
        halves = np.array_split(order, 2)
        branches = [build(rest[half]) for half in halves]
        nodes[number] = (np.array([own[0]] + [-1] * (LEAF - 1)), branches, [away[half].min() for half in halves], [away[half].max() for half in halves])
        return number

    build(np.arange(len(centroids)))
    return Tree(*(np.array(column) for column in zip(*nodes)))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, of equally near ones the first, and the squared distance."""
    best = np.full(len(vectors), len(centroids))
    least = np.full(len(vectors), np.iinfo(np.int64).max)
    # How near a centroid of each node can be at best; infinite once visited or not yet reached.
    bounds = np.full((len(vectors), len(tree.members)), np.inf)
    bounds[:, 0] = 0
    search = np.arange(len(vectors))
    while True:
        node = bounds[search].argmin(axis=1)
        bound = bounds[search, node]
        # A branch exactly as far as the best may hold an equally near centroid of smaller number.
        open_ = bound <= np.sqrt(least[search].astype(float)) * (1 + 1e-9) + 1e-6
        open_ &= bound < np.inf
        search, node, bound = search[open_], node[open_], bound[open_]
        if not len(search):
            return best, least
        bounds[search, node] = np.inf
        for place in range(LEAF):
            member = tree.members[node, place]
            some = np.flatnonzero(member >= 0)
            if not len(some):
                break
            rows, member = search[some], member[some]
            away = ((vectors[rows] - centroids[member]) ** 2).sum(axis=1)
            nearer = (away < least[rows]) | (away == least[rows]) & (member < best[rows])
            least[rows[nearer]], best[rows[nearer]] = away[nearer], member[nearer]
            if place == 0:
                first = np.sqrt(away.astype(float))
        for side in range(2):
            branch = tree.branches[node, side]
            inner = branch >= 0
            gap = np.maximum(tree.nearest[node, side] - first, first - tree.farthest[node, side])
            bounds[search[inner], branch[inner]] = np.maximum(gap, bound)[inner]


def scaled(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, DIMENSIONS)
    return np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int64)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors with exactly ``DIMENSIONS`` finite components."""
    finite = f"size(embedding) = {DIMENSIONS} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return vectors.select("vec_id", "embedding").where(f"embedding is not null and {finite}")


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids' digests come first."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(digest, "embedding").limit(clusters).select("embedding").toArrow()
    return scaled(rows["embedding"].combine_chunks()) if len(rows) else np.zeros((0, DIMENSIONS), np.int64)


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; without vectors it stays."""
    shared = vectors.sparkSession.sparkContext.broadcast((centroids, build_tree(centroids)))
    clusters = len(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((clusters, DIMENSIONS), np.int64), np.zeros(clusters, np.int64)
        for own in parts(batches):
            values = scaled(own["embedding"])
            best, _ = nearest_centroids(values, *shared.value)
            found, starts, sizes = np.unique(np.sort(best), return_index=True, return_counts=True)
            counts[found] += sizes
            sums[found] += np.add.reduceat(values[np.argsort(best)], starts, axis=0)
        some = np.flatnonzero(counts)
        columns = [pa.array(some), pa.array(counts[some]), *(pa.array(column) for column in sums[some].T)]
        yield pa.RecordBatch.from_arrays(columns, names)

    names = ["cluster", "n", *(f"s{i}" for i in range(DIMENSIONS))]
    partial = vectors.mapInArrow(run, ", ".join(f"{name} long" for name in names))
    totals = partial.groupBy("cluster").agg(*(F.sum(name).alias(name) for name in names[1:]))
    moved = centroids.copy()
    for cluster, n, *sums in totals.collect():  # a row for each centroid at most
        moved[cluster] = [total // n for total in sums]
    return moved


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts that a search can hold."""
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_AT_ONCE):
            yield batch.slice(start, _VECTORS_AT_ONCE)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""
    shared = vectors.sparkSession.sparkContext.broadcast((centroids, build_tree(centroids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in parts(batches):
            best, least = nearest_centroids(scaled(own["embedding"]), *shared.value)
            yield pa.RecordBatch.from_arrays([own["vec_id"], pa.array(best, pa.int32()), pa.array(least)], ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {id_type}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """One row per vector: ``vec_id``, its ``cluster`` and ``distance`` from the centroid, with the sums of distances.

    ``cluster_inertia`` adds up the squared distances of a cluster, ``inertia``
    those of all vectors; ``centroid_sha256`` is the digest of the centroid's
    components. Components are multiplied by ``SCALE`` and rounded down. Vectors
    that are null, of another length, or hold a null or non-finite component are
    left out. Of equally near centroids the first counts. Null and repeated ids
    come back as they are; fewer vectors than ``clusters`` make as many clusters;
    an empty table gives no rows. Other columns are ignored. The vectors are read
    once a round, so they should be a stored table.
    """
    vectors = usable(vectors)
    centroids = first_centroids(vectors, clusters, seed)
    if len(centroids):
        for _ in range(rounds):
            centroids = next_centroids(vectors, centroids)
        assigned = checkpointed(assign(vectors, centroids))
    else:
        assigned = vectors.selectExpr("vec_id", "0 as cluster", "0L as distance")
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each centroid at most
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    about = [(cluster, total, sum(sums.values()), digests[cluster]) for cluster, total in sums.items()]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    joined = assigned.join(F.broadcast(vectors.sparkSession.createDataFrame(about, schema)), "cluster")
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
