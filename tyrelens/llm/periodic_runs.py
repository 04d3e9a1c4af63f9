"""Stretches of text that repeat themselves: the same phrase, line or paragraph again and again.

A run is a stretch of at least ``LEAST_WORDS`` words that repeats with some
period (each word equals the one a period earlier) at least twice and cannot be
extended. If a word and an earlier one are seen as a point on the diagonal of
their distance, a run of period ``q`` is a diagonal of ``q`` or more equal words
at distance ``q``.

Few words have an earlier occurrence that matters, so only the diagonals that
are alive are kept, with the place where they began: each step of the text
extends those on which an equal passage stands earlier, and the others end and
give their run at once. A diagonal must be as long as its distance, so for
distant repeats whole passages of half that length are a step. That keeps the
number of live diagonals in proportion to the text, even if it is one word
repeated a million times.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrelens.llm.words import bounded, mix, runs

LEAST_WORDS = 12
# At distance q, a run has at least max(q, LEAST_WORDS - q) equal words.
PASSAGE = LEAST_WORDS // 2
RUN = "struct<start: long, length: long, period: long>"


def number_words(words: list[bytes]) -> np.ndarray:
    """The words as integers, equal where the words are."""
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)


def passages(words: np.ndarray) -> np.ndarray:
    """A hash of the ``PASSAGE`` words from each word on."""
    return runs(mix(words.astype(np.uint64) + np.uint64(1)), PASSAGE)


def stretches(flags: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of every stretch of ``least`` or more true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return zip(starts[long].tolist(), ends[long].tolist())


def equal_words(words: np.ndarray, period: int, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Runs (start, end) whose words from the second period on lie between ``low`` and ``high``."""
    low, high = max(low, period), min(high, len(words))
    if low >= high:
        return
    same = words[low:high] == words[low - period : high - period]
    for start, end in stretches(same, max(period, LEAST_WORDS - period)):
        yield low + start - period, low + end


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Every run of a text as (start, length, period), by start, then period."""
    found: dict[tuple[int, int], int] = {}
    hashes = passages(words)
    for period in range(1, 2 * PASSAGE):
        for run in equal_words(words, period, 0, len(words)):
            found.setdefault(run, period)
    step = PASSAGE
    while 4 * step <= len(words):  # distances from 2 to 4 steps
        places, periods = earlier_passages(hashes, step, found, len(words))
        if places is None:
            break
        for first, last, period in diagonals(places, periods):
            if (last - first + 3) * step - 2 < period:  # too short, even if it goes on for almost a step at both ends
                continue
            for run in equal_words(words, period, (first - 1) * step, (last + 2) * step):
                # The smallest period comes first: what has a smaller one too was found with that.
                found[run] = min(period, found.get(run, period))
        hashes = mix(hashes[:-step] * np.uint64(3) + hashes[step:])
        step *= 2
    return sorted((start, end - start, period) for (start, end), period in found.items())


def earlier_passages(hashes: np.ndarray, step: int, found: dict, length: int) -> tuple[np.ndarray | None, np.ndarray | None]:
    """The steps that also stand from 2 to under 4 steps earlier, and these distances; ``None`` if no passage repeats at all."""
    order = np.argsort(hashes, kind="stable")
    again = hashes[order][1:] == hashes[order][:-1]
    if not again.any():
        return None, None
    keys = np.concatenate([[0], np.cumsum(~again)]) * (length + 1) + order  # ordered by passage, then place
    chosen = np.flatnonzero(order % step == 0)
    keys_chosen = keys[chosen]
    base = keys_chosen - order[chosen]  # the first key of the same passage
    low = np.searchsorted(keys, np.maximum(base, keys_chosen - 4 * step + 1))
    counts = np.maximum(np.searchsorted(keys, keys_chosen - 2 * step, "right") - low, 0)
    owner = np.repeat(np.arange(len(chosen)), counts)
    place = order[chosen][owner]
    earlier = order[low[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)]
    period = place - earlier
    keep = ~inside_shorter_period(place, period, step, found, length)
    place, period = place[keep], period[keep]
    by_place = np.argsort(place, kind="stable")
    return place[by_place] // step, period[by_place]


def inside_shorter_period(place: np.ndarray, period: np.ndarray, step: int, found: dict, length: int) -> np.ndarray:
    """Which repeats only repeat several periods of a run that is known already."""
    if not len(place) or not found:
        return np.zeros(len(place), bool)
    known = np.array(sorted(((start, end, own) for (start, end), own in found.items()), key=lambda run: run[1] - run[0]))
    longest = np.full(length, -1)
    for number, (start, end, _) in enumerate(known.tolist()):
        longest[start:end] = number
    start, end, own = known[longest[place]].T
    inside = (longest[place] >= 0) & (start <= place - period) & (place + step <= end)
    return inside & (period % own == 0) & (end - start >= period + own)


def diagonals(places: np.ndarray, periods: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """First step, last step and distance of each diagonal, as soon as it ends."""
    live: dict[int, int] = {}
    before = -1
    for place, same in groupby(zip(places.tolist(), periods.tolist()), key=lambda pair: pair[0]):
        now = {period: live.get(period, place) if place == before + 1 else place for _, period in same}
        for period, first in live.items():
            if place != before + 1 or period not in now:
                yield first, before, period
        live, before = now, place
    for period, first in live.items():
        yield first, before, period


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words by single spaces, without what follows the first period of any run."""
    drop = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        drop[start + period] += 1
        drop[start + length] -= 1
    keep = np.cumsum(drop[:-1]) == 0
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``runs`` (start, length and period in words) and the ``collapsed`` text.

    The collapsed text keeps one period of every run, its words separated by
    single spaces. Words are what stands between ASCII white space; upper and
    lower case differ. A text without words, or null, has no runs and collapses
    to the empty text. Null and repeated ids come back as they are. Other columns
    are ignored; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            lists = [(text or "").encode().split() for text in batch["text"].to_pylist()]
            every = [[]] * len(lists)
            for i in with_repeated_passage(lists):
                every[i] = find_runs(number_words(lists[i]))
            texts = [collapse(words, found).decode() for words, found in zip(lists, every)]
            found = [[dict(zip(("start", "length", "period"), own)) for own in runs] for runs in every]
            fields = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(fields)), pa.array(texts)], ["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, runs array<{RUN}>, collapsed string")


def with_repeated_passage(lists: list[list[bytes]]) -> list[int]:
    """The texts in which some passage stands twice; others have no run."""
    counts = np.array([len(words) for words in lists])
    words = number_words([word for own in lists for word in own])
    owner = np.repeat(np.arange(len(lists)), counts)
    hashes = passages(words)
    whole = owner[: len(hashes)] == owner[len(owner) - len(hashes) :]
    hashes, owner = hashes[whole], owner[: len(hashes)][whole]
    keys = mix(hashes + mix(owner.astype(np.uint64)))  # the passage within its text
    order = np.argsort(keys)
    return np.unique(owner[order[1:][keys[order][1:] == keys[order][:-1]]]).tolist()


def report_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs, the first counts, then the one with the smaller period.
    ``exponent_milli`` is a thousandth of how often the period fits into the run.
    """
    found = find_periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
