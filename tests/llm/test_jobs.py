"""The corpus jobs over small tables that the tests write, with every column worked out anew in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.test_corpus import ODD, made_up, tokenizer
from tyrelens.llm import context_trees, jobs

# Parts of credentials made up for the test; none of them is real.
SECRET_PARTS = [
    "password=", "Passwd: ", "api_key\" : '", "SECRET=", "token", " = ", "hunter2hunter2", "short", "AKIA", "AKIAAB12CD34EF56GH", "0123456789abcdef" * 2, "deadbeef",
    "é", "😀", "\n", " ", ".", "https://host.test/a", "Ab1" * 13 + "x",
]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(11)
    secrets = ["".join(rng.choices(SECRET_PARTS, k=rng.randint(1, 12))) for _ in range(150)]
    return dict(enumerate(ODD + made_up(3, 60) + secrets))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en" if i % 5 else None, "web") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return path


def remainder(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def plain_spans(text: str) -> list[tuple[int, int, int, str]]:
    assign = r"""((?:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = []
    for rank, (kind, pattern, group, least) in enumerate([("assign", assign, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def test_secrets_equal_plain_expressions(spark, folder, texts):
    found = jobs.document_secrets(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = plain_spans(texts[row["doc_id"]] or "")
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert [row[f"n_{kind}"] for kind in ("assign", "access", "hex")] == [sum(s[3] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row["spans"].split(","))


def test_pieces_carry_the_checksum_of_their_ids(spark, folder, texts):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    ids = {i: np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for i, text in texts.items()}
    covered = defaultdict(int)
    for row in jobs.packed_sequences(spark, folder).collect():
        own = ids[row["doc_id"]]
        assert row["doc_tokens"] == len(own)
        assert row["ids_crc32"] == zlib.crc32(own[row["start"] : row["start"] + row["length"]].tobytes())
        covered[row["doc_id"]] += row["length"]
    assert covered == {i: len(own) for i, own in ids.items()}


def test_limits_and_folds(spark, folder, texts):
    counts = jobs.token_count_report(spark, folder).collect()
    assert len(counts) == len(texts) and all(row["over_limit"] == (row["n_tokens"] > 4096) for row in counts)
    assert any(row["over_limit"] for row in counts)
    for job, folds, held in ((jobs.document_scores, 10, 0), (jobs.document_languages, 4, 2)):
        found = {row["doc_id"]: row["held_out"] for row in job(spark, folder).collect()}
        assert found == {i: remainder(i, folds) == held for i in texts}


def test_only_oversized_shards_split(spark, folder, texts):
    limit = 2_000
    found = {row["shard_id"]: row["shard_bytes"] for row in jobs.document_shards(spark, folder, limit).collect()}
    assert len(found) > 8
    for shard in found:
        # Had the halves of the shard above fitted together, it would have stayed whole.
        above = shard[:-1]
        assert sum(size for other, size in found.items() if other.startswith(above)) > limit


def mixture(seen: list[tuple[bytes, int]], depth: int, limit: int) -> float:
    """Weighted probability of the bits ``seen`` after their contexts (nearest byte first), straight from the definition."""
    own, counts = 1.0, [0, 0]
    for _, bit in seen:
        own *= (counts[bit] + 0.5) / (sum(counts) + 1)
        counts[bit] += 1
    if depth == limit:
        return own
    below, deeper = defaultdict(list), 1.0
    for context, bit in seen:
        below[context[depth]].append((context, bit))
    for part in below.values():
        deeper *= mixture(part, depth + 1, limit)
    return (own + deeper) / 2


def test_context_trees_equal_the_recursive_mixture():
    limit, text = 3, b"\n\n\nabracadabra abra cad bar abracadabra "
    grams = [(text[i], text[i - limit : i][::-1]) for i in range(limit, len(text))]
    packed = [byte | sum(c << 8 * (d + 1) for d, c in enumerate(context)) for byte, context in grams]
    distinct, uses = np.unique(np.array(packed, np.uint64), return_counts=True)
    trees = context_trees.ContextTrees(distinct, uses, range(limit + 1))
    for byte, context in [*grams[3:12], (ord("a"), b"zzz"), (ord("z"), b"rba")]:
        asked = np.array([byte | sum(c << 8 * (d + 1) for d, c in enumerate(context))], np.uint64)
        for bit in range(8):
            same = [(own, other >> 7 - bit & 1) for other, own in grams if other >> 8 - bit == byte >> 8 - bit]
            expected = mixture([*same, (context, 1)], 0, limit) / mixture(same, 0, limit)
            assert trees.chances(asked, bit)[0] == pytest.approx(expected, rel=1e-6)
