"""Periodic runs against a comparison of all distances, on word sequences made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tyrelens.llm import periodic_runs


def brute_force(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = period
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start + period >= max(12, 2 * period):
                    found.setdefault((start - period, i), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up(rng: random.Random) -> list[int]:
    size = rng.randint(0, rng.choice([30, 120, 400]))
    words = [rng.randrange(rng.choice([1, 2, 5, 50])) for _ in range(size)]
    for _ in range(rng.randint(0, 3)):
        begin = rng.randint(0, size)
        period = 1 + rng.randrange(max(1, (size - begin) // rng.choice([1, 2, 3, 5])))
        for i in range(begin + period, rng.randint(begin, size)):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(150):
        words = made_up(rng)
        assert periodic_runs.find_runs(np.array(words, np.int64)) == brute_force(words)


def test_long_repetitions_take_one_pass():
    assert periodic_runs.find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    assert periodic_runs.find_runs(np.tile(np.arange(50_000), 4)) == [(0, 200_000, 50_000)]


def test_report_of_documents(spark):
    line = "please sign here and date it "
    texts = [None, "", " \t", "one word", "Same same " * 3 + "x " * 5, line * 3 + "the end", "a\x0bb\n" * 6, "before " + "ja " * 12 + "é " * 12, "q" * 90_000]
    docs = spark.createDataFrame([(i % 8 or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(2)
    found = {r["collapsed_sha256"]: r for r in periodic_runs.report_runs(docs).collect()}
    for text in texts:
        words = (text or "").split()
        runs = brute_force(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        row = found[hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest()]
        assert row["n_runs"] == len(runs)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        longest = max(runs, key=lambda run: (run[1], -run[0], -run[2]), default=None)
        expected = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
        assert (row["start"], row["length"], row["period"], row["exponent_milli"]) == expected


def test_empty_table(spark):
    assert periodic_runs.find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
