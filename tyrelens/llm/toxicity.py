"""Toxicity of texts from their nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors. An inverted
index lists the examples of each term in blocks, with the greatest weight in each
block. What a text can share with a block at most follows from these maxima; blocks
that cannot hold one of its nearest examples are skipped whole. The few terms that
many examples hold would have the longest lists, so their weights are rows of a
table, summed up for all examples at once.

Where insults are rare among many other words, plain TF-IDF finds texts about
the same topic instead. So each term's weight may also be multiplied by how well
the term tells the labels apart. One half of the examples, scored by the other half, decides
whether it is, and turns the votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrelens.llm.words import SIGNS, bounded, mix, split_words, text_bytes

# The index is fitted on at most about this many labelled documents, chosen by a hash of their id.
EXAMPLES = 6_000
NEIGHBOURS = 25
LEAST_SHARE = 1e-6  # keeps terms in the vectors that tell nothing about the label
BLOCK = 64  # examples
# Terms that at least one of so many examples holds have a weight for every example instead of a list.
FREQUENT = 16


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term hash and count of each distinct term of each text."""
    words = split_words(texts, SIGNS)
    texts_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    order = np.lexsort((words.hashes, texts_of))
    rows, terms = texts_of[order], words.hashes[order]
    new = np.flatnonzero(np.concatenate([np.ones(min(1, len(rows)), bool), (np.diff(rows) != 0) | (terms[1:] != terms[:-1])]))
    return rows[new], terms[new], np.diff(np.concatenate([new, [len(rows)]]))


def label_shares(places: np.ndarray, toxic: np.ndarray, terms: int, size: int, positive: int) -> np.ndarray:
    """The squared correlation of each term's presence with the label; ``toxic`` is that of each entry's text."""
    texts, both = np.bincount(places, minlength=terms).astype(float), np.bincount(places, toxic, terms)
    spread = texts * (size - texts) * positive * (size - positive)
    return (both * size - texts * positive) ** 2 / np.where(spread > 0, spread, np.inf)


def find_terms(known: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``known`` of those ``terms`` that it holds, and which these are."""
    at = np.searchsorted(known, terms)
    held = at < len(known)
    held[held] = known[at[held]] == terms[held]
    return at[held], held


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several ranges, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Examples(NamedTuple):
    """Labelled examples; entry ``i`` says that example ``owners[i]`` holds term ``places[i]`` ``counts[i]`` times."""

    ids: list
    toxic: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    def take(self, chosen: np.ndarray) -> Examples:
        """The examples that ``chosen`` flags."""
        kept = chosen[self.owners]
        owners = (np.cumsum(chosen) - 1)[self.owners[kept]]
        ids = [self.ids[i] for i in np.flatnonzero(chosen).tolist()]
        return Examples(ids, self.toxic[chosen], owners, self.places[kept], self.counts[kept])


class ExampleIndex:
    """Distinct example vectors with their votes; ``importance`` is each term's factor."""

    def __init__(self, terms: np.ndarray, importance: np.ndarray, examples: Examples):
        self.terms, self.importance, self.slope, self.shift = terms, importance, 1.0, 0.0
        size, (ids, toxic, owners, places, counts) = len(examples.ids), examples
        # Examples with equal vectors vote together; texts without any term are scored as the examples without any.
        keys = np.zeros(size, np.uint64)
        np.add.at(keys, owners, mix(places.astype(np.uint64) + mix(counts.astype(np.uint64))))
        _, first, vector = np.unique(keys, return_index=True, return_inverse=True)
        toxic, total = np.bincount(vector, toxic, len(first)), np.bincount(vector, minlength=len(first)).astype(float)
        self.rate = toxic.sum() / size if size else 0.0
        plain = np.bincount(owners, minlength=size)[first] == 0
        self.plain_rate = (toxic[plain].sum() + self.rate) / (total[plain].sum() + 1)
        # Texts of one language share their most frequent words; next to each other they make tighter blocks.
        common = np.zeros(size, np.int64)
        uses = np.bincount(places, minlength=len(terms))
        np.maximum.at(common, owners, uses[places] * len(terms) + places)
        held = np.flatnonzero(~plain)
        held = held[np.argsort(common[first[held]], kind="stable")]
        self.ids, self.toxic, self.total = [ids[i] for i in first[held].tolist()], toxic[held], total[held]
        new = np.full(size, -1)
        new[first[held]] = np.arange(len(held))
        kept = new[owners] >= 0
        owners, places, weights = new[owners[kept]], places[kept], (1 + np.log(counts[kept])) * importance[places[kept]]
        weights /= np.sqrt(np.bincount(owners, weights**2, len(held)))[owners]
        frequent = np.bincount(places, minlength=len(terms)) * FREQUENT >= max(1, len(held))
        self.rows = np.where(frequent, np.cumsum(frequent) - 1, -1)  # of the table; -1: listed
        self.table = np.zeros((frequent.sum(), (len(held) // BLOCK + 1) * BLOCK))
        listed = ~frequent[places]
        self.table[self.rows[places[~listed]], owners[~listed]] = weights[~listed]
        owners, places, weights = owners[listed], places[listed], weights[listed]
        order = np.lexsort((owners, places))
        self.owners, self.weights = owners[order], weights[order]
        # Part i of the lists is one term's examples within block blocks[i], from starts[i] on; term t has parts from first[t] on.
        parts = places[order] * (len(held) // BLOCK + 1) + self.owners // BLOCK
        self.starts = np.flatnonzero(np.diff(parts, prepend=-1))
        self.blocks = self.owners[self.starts] // BLOCK
        self.maxima = np.maximum.reduceat(self.weights, self.starts) if len(parts) else np.zeros(0)
        self.first = np.searchsorted(places[order][self.starts], np.arange(len(terms) + 1))
        self.starts = np.append(self.starts, len(parts))

    def weigh(self, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.importance[places]
        return weights / np.sqrt((weights**2).sum())

    def nearest(self, places: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``size`` most similar vectors and their cosines; ties go to the first in the index."""
        weights, rows = self.weigh(places, counts), self.rows[places]
        frequent = rows >= 0
        cosines = weights[frequent] @ self.table[rows[frequent]]
        places, weights = places[~frequent], weights[~frequent]
        sizes = self.first[places + 1] - self.first[places]
        parts, weights = spread(self.first[places], sizes), np.repeat(weights, sizes)
        blocks = self.blocks[parts]
        bounds = cosines.reshape(-1, BLOCK).max(axis=1)
        bounds += np.bincount(blocks, weights * self.maxima[parts], len(bounds))

        def compare(chosen: np.ndarray) -> None:
            """Add the listed terms to the cosines with all examples of the blocks that ``chosen`` flags."""
            listed = chosen[blocks]
            starts = self.starts[parts[listed]]
            lengths = self.starts[parts[listed] + 1] - starts
            at = spread(starts, lengths)
            cosines[:] += np.bincount(self.owners[at], self.weights[at] * np.repeat(weights[listed], lengths), len(cosines))

        begin = -(-size // BLOCK) + 1
        if len(bounds) > begin:
            best = np.zeros(len(bounds), bool)
            best[np.argpartition(-bounds, begin)[:begin]] = True
            compare(best)
            least = np.partition(cosines, -size)[-size]
            compare(~best & (bounds >= least - 1e-9))
        else:
            compare(np.ones(len(bounds), bool))
        found = np.flatnonzero(cosines > 0)
        if len(found) > size:
            found = found[cosines[found] >= np.partition(cosines[found], -size)[-size] - 1e-12]
        order = np.lexsort((found, -np.round(cosines[found], 12)))[:size]
        return found[order], cosines[found[order]]

    def vote(self, places: np.ndarray, counts: np.ndarray, size: int) -> tuple[float, list[dict]]:
        """Share of toxic votes, weighted by cosine, and the examples behind it."""
        if not len(places):
            return self.plain_rate, []
        found, cosines = self.nearest(places, counts, size)
        toxic, total = self.toxic[found], self.total[found]
        # A vector that many examples share still speaks for all of them; the overall rate counts as one vote.
        weights = cosines**2
        share = (weights @ toxic + self.rate) / (weights @ total + 1)
        rates = (toxic / total).tolist()
        return float(share), [dict(doc_id=self.ids[i], cosine=c, toxic=r) for i, c, r in zip(found[:3].tolist(), cosines.tolist(), rates)]

    def probability(self, shares: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of shares of votes."""
        return 1 / (1 + np.exp(-self.slope * log_odds(shares) - self.shift))

    def places(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's terms that the index knows, as places in ``terms``, with their counts."""
        rows, terms, counts = term_counts(texts)
        at, known = find_terms(self.terms, terms)
        rows, counts = rows[known], counts[known]
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield at[low:high], counts[low:high]


def log_odds(shares: np.ndarray) -> np.ndarray:
    shares = np.clip(shares, 1e-4, 1 - 1e-4)
    return np.log(shares / (1 - shares))


def calibrate(shares: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Slope and shift of the log odds that fit the labels best, and the mean log loss with them."""
    # Both kinds of label count once more at even odds, which keeps the fit finite.
    x, y = np.append(log_odds(shares), [0, 0]), np.append(toxic, [0, 1])
    columns = np.stack([x, np.ones(len(x))])

    def loss(fit: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(y == 1, -1, 1) * (fit @ columns)).mean())

    fit = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-fit @ columns))
        bend = (columns * chance * (1 - chance)) @ columns.T + 1e-9 * np.eye(2)
        step = np.linalg.solve(bend, columns @ (y - chance))
        while loss(fit + step) > loss(fit) and abs(step).max() > 1e-9:
            step /= 2
        fit = fit + step
    return max(float(fit[0]), 0.0), float(fit[1]), loss(fit)


def fit_index(terms: np.ndarray, rarity: np.ndarray, examples: Examples, neighbours: int = NEIGHBOURS) -> ExampleIndex:
    """The index of all examples, with the weighting and calibration that suit one half of them, scored by the other."""

    def build(own: Examples, informed: bool) -> ExampleIndex:
        shares = label_shares(own.places, own.toxic[own.owners], len(terms), len(own.ids), own.toxic.sum())
        return ExampleIndex(terms, rarity * (shares + LEAST_SHARE) if informed else rarity, own)

    half = np.arange(len(examples.ids)) % 2 == 0
    if not 0 < examples.toxic[half].sum() < half.sum():
        return build(examples, False)
    learned, asked = examples.take(half), examples.take(~half)
    order = np.argsort(asked.owners, kind="stable")
    bounds = np.searchsorted(asked.owners[order], np.arange(len(asked.ids) + 1))
    texts = [(asked.places[order[a:b]], asked.counts[order[a:b]]) for a, b in zip(bounds, bounds[1:])]
    fits = []
    for informed in (False, True):
        index = build(learned, informed)
        slope, shift, loss = calibrate(np.array([index.vote(*text, neighbours)[0] for text in texts]), asked.toxic)
        fits.append((loss, informed, slope, shift))
    _, informed, slope, shift = min(fits)
    index = build(examples, informed)
    index.slope, index.shift = slope, shift
    return index


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = EXAMPLES) -> ExampleIndex:
    """Index labelled documents (``labels``: ``doc_id``, ``toxic`` 0 or 1). Null labels are left out.

    How rare a term is comes from all of ``docs``, labelled or not.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("long").alias("toxic")).where("toxic is not null").join(docs.select("doc_id"), "doc_id", "left_semi")
    total = labels.count()
    if total > rows:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(rows / total * (1 << 30)))
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")

    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            texts_of, terms, counts = term_counts(batch["text"])
            first = np.searchsorted(texts_of, np.arange(len(batch) + 1))
            lists = [[own[a:b].tobytes() for a, b in zip(first, first[1:])] for own in (terms, counts.astype(np.int32))]
            columns = [batch["doc_id"], batch["toxic"], *[pa.array(own, pa.binary()) for own in lists]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "terms", "counts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = labelled.mapInArrow(list_terms, f"doc_id {id_type}, toxic long, terms binary, counts binary").toArrow().sort_by("doc_id")
    (held, _), (counts, bounds) = (text_bytes(found[name]) for name in ("terms", "counts"))
    terms, places = np.unique(held.view(np.uint64), return_inverse=True)
    owners = np.repeat(np.arange(len(found)), np.diff(bounds) // 4)
    examples = Examples(found["doc_id"].to_pylist(), found["toxic"].to_numpy(), owners, places, counts.view(np.int32))
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many texts each term of the examples stands; the last place counts the texts."""
        uses = np.zeros(len(known.value) + 1, np.int64)
        for batch in bounded(batches):
            _, own, _ = term_counts(batch["text"])
            uses += np.bincount(find_terms(known.value, own)[0], minlength=len(uses))
            uses[-1] += len(batch)
        at = np.flatnonzero(uses)
        yield pa.RecordBatch.from_pydict({"place": at, "texts": uses[at]})

    counted = docs.select("text").mapInArrow(count, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts")).toArrow()
    uses = np.ones(len(terms) + 1)
    uses[counted["place"].to_numpy()] = counted["texts"].to_numpy()
    return fit_index(terms, np.log1p(uses[-1] / uses[:-1]), examples)


def score_toxicity(docs: DataFrame, index: ExampleIndex, neighbours: int = NEIGHBOURS) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1) and up to three nearest examples as ``evidence``.

    Null and empty texts, and those without a term of the index, get the rate of
    toxic examples without one. Other columns are ignored; repeated rows score alike.
    """
    held = docs.sparkSession.sparkContext.broadcast(index)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = held.value
        for batch in bounded(batches):
            found = [index.vote(places, counts, neighbours) for places, counts in index.places(batch["text"])]
            scores = index.probability(np.array([share for share, _ in found]))
            evidence = pa.array([e for _, e in found], pa.list_(pa.struct([("doc_id", batch["doc_id"].type), ("cosine", pa.float64()), ("toxic", pa.float64())])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()), evidence], ["doc_id", "score", "evidence"])

    fields = f"doc_id {id_type}, score double, evidence array<struct<doc_id:{id_type},cosine:double,toxic:double>>"
    return docs.select("doc_id", "text").mapInArrow(run, fields)
