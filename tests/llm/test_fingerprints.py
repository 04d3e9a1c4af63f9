"""SimHash fingerprints and their groups against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tyrelens.llm import fingerprints

ODD = [None, "", " \n", "one", "One", "two  words", "same four words here", "same\tfour words\x0bHERE", "é😀　ß\x1f a b c", "token " * 20_000, "q" * 90_000]


def print_of(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes: dict[int, int]) -> dict[int, int]:
    """The smallest id reachable from each id by links between their fingerprints."""
    found, todo = {}, sorted(nodes)
    for start in todo:
        reached = [] if start in found else [start]
        while reached:
            node = reached.pop()
            if node not in found:
                found[node] = start
                reached += [other for other in todo if (nodes[node] ^ nodes[other]).bit_count() <= 4]
    return found


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    texts = list(ODD)
    for _ in range(40):
        words = [rng.choice("rain sun moon river hill tree road house bird stone".split()) + str(rng.randint(0, 99)) for _ in range(rng.randint(1, 150))]
        for _ in range(rng.choice([1, 1, 6])):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "edited"
    return texts


@pytest.mark.parametrize("largest", [4096, 16])
def test_fingerprints_and_groups_equal_brute_force(spark, texts, largest, monkeypatch):
    monkeypatch.setattr(fingerprints, "LARGEST_GROUP", largest)
    monkeypatch.setattr(fingerprints, "GROUP_SIZE", max(2, largest // 4))
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, node int")
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in fingerprints.group_by_fingerprint(docs.repartition(3)).collect()}
    prints = {i: print_of(t) for i, t in enumerate(texts)}
    groups = components(prints)
    assert len(set(groups.values())) < len(set(prints.values()))  # some links join different fingerprints
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def test_links_of_random_fingerprints():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**64, 150, dtype=np.uint64)
    for _ in range(3):
        prints = np.concatenate([prints, prints[:150] ^ (np.uint64(1) << rng.integers(0, 64, 150, dtype=np.uint64)) ^ (np.uint64(7) << rng.integers(0, 61, 150, dtype=np.uint64))])
    expected = [(i, j) for i in range(600) for j in range(i + 1, 600) if int(prints[i] ^ prints[j]).bit_count() <= 4]
    assert sorted((int(i), int(j)) for a, b in fingerprints.neighbours(prints) for i, j in zip(a, b)) == expected


def test_split_masks_lose_no_link():
    rng = random.Random(2)
    masks = [own for first in fingerprints.split_mask(0, 6) for own in fingerprints.split_mask(first, 9)]
    for _ in range(300):
        differing = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not differing & mask % 2**64 for mask in masks)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "alone without an id here"), (None, "shared words of two rows"), (7, "shared words of two rows"), (9, "first text under nine"), (9, "another text under nine")]
    found = fingerprints.group_by_fingerprint(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in found) == [("7", "7"), ("9", "9"), ("9", "9"), ("None", "7"), ("None", "None")]


def test_empty_table(spark):
    assert fingerprints.group_by_fingerprint(spark.createDataFrame([], "doc_id long, text string")).count() == 0
