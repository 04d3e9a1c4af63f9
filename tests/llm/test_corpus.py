"""Corpus operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tyrelens.llm import context_trees, exact_duplicates, languages, leaks, near_duplicates, packing, secrets, shards, text_scores, token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, word string, score double, kept string"
ODD = [None, "", " ", "\n \t", "x", "Two  words", "x", "same text here", "same text here", "é😀　ß\x1f a b", "token " * 30_000, "q" * 90_000, "<|endoftext|> a  <s>"]


def made_up(seed: int, count: int) -> list[str]:
    """Random sentences, a third of them edited copies of earlier ones."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        if texts and rng.random() < 0.4:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(["new", "other", "The"])
        else:
            words = [rng.choice("the of and to rain sun moon star river hill tree road house bird fish stone".split()) + str(rng.randint(0, 9)) for _ in range(rng.randint(1, 60))]
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + made_up(1, 250)
    return spark.createDataFrame([(i, t, "extra", 0.0, "extra") for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {row["doc_id"]: row["text"] or "" for row in docs.collect()}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words_of(text: str) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))


def test_token_counts_equal_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model")).collect()}
    assert found == {i: (len(t.encode()), len(model.encode(t))) for i, t in texts.items()}


def test_long_words_of_separate_characters():
    from sentencepiece import SentencePieceProcessor

    model, merger = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model")), token_counts.PairMerger(tokenizer("piece_bpe_32k.model"))
    for text in ("中文字符没有空格" * 800, "a 😀🎉" + "ภาษาไทย" * 900 + "\n中" * 5, "word, 中word中。"):
        assert merger.count(text) == len(model.encode(text))


def test_packed_pieces_give_every_document_back(docs, texts):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json")).collect()
    documents, windows = defaultdict(dict), defaultdict(dict)
    for piece in pieces:
        documents[piece["doc_id"]][piece["start"]] = np.frombuffer(piece["ids"], "<u4").tolist()
        windows[piece["sequence_id"]][piece["offset"]] = piece["length"]
    for doc_id, text in texts.items():
        parts = documents[doc_id]
        assert sum((parts[start] for start in sorted(parts)), []) == [*model.encode(text, add_special_tokens=False).ids, 0]
    for parts in windows.values():
        size = sum(parts.values())
        assert size & (size - 1) == 0 and size <= 1024
        assert sorted(parts) == [sum(parts[o] for o in parts if o < offset) for offset in sorted(parts)]


@pytest.mark.parametrize("sent_words", [exact_duplicates.BROADCAST_WORDS, -1])  # -1: the filter is never sent to all tasks
def test_largest_id_of_equal_texts_stays(docs, texts, monkeypatch, sent_words):
    monkeypatch.setattr(exact_duplicates, "BROADCAST_WORDS", sent_words)
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    for row in exact_duplicates.find_duplicates(docs).collect():
        own = groups[texts[row["doc_id"]]]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(own), len(own), row["doc_id"] == max(own))
        assert row["text_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()


def test_few_unique_texts_are_marked_as_repeated(spark):
    size = 5_000_000
    docs = spark.range(size).select(F.col("id").cast("string").alias("text"))
    assert exact_duplicates.repeated_filter(docs, exact_duplicates.filter_words(size)).count() < size / 1000


def test_only_single_documents_exceed_the_shard_limit(docs, texts):
    limit, found = 2_000, defaultdict(list)
    for row in shards.assign_shards(docs, limit).collect():
        found[row["shard_id"]].append(row)
    assert sum(map(len, found.values())) == len(texts)
    for rows in found.values():
        total = sum(len(texts[row["doc_id"]].encode()) for row in rows)
        assert {row["shard_bytes"] for row in rows} == {total}
        assert total <= limit or len(rows) == 1 and rows[0]["oversized"]
    ids = sorted(found)
    assert not any(b.startswith(a) for a, b in zip(ids, ids[1:]))


def test_components_equal_brute_force(docs, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = words_of(text)
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert found == {i: (len(own), root[i]) for i, own in sets.items()}
    assert len(set(root.values())) < len(root) - 10


def test_secrets_with_and_without_complement(spark):
    # Credentials made up for this test.
    key = "Ab1" * 13 + "Z"
    near = f"😀 password: hunter2hunter2 id AKIA{'Q' * 16} {key} https://store.example.org/x"
    alone = f"{key} https://store.example.org/x"
    far = f"AKIA{'Q' * 16}" + " word" * 400 + f" {key}"
    rows = spark.createDataFrame([(1, near), (2, alone), (3, far), (4, None), (5, "secret: token: abcdefgh123 " + "0f" * 16)], "doc_id long, text string")
    found = {r["doc_id"]: ([(near[s["start"] : s["end"]] if r["doc_id"] == 1 else secrets.KINDS[s["rank"]]) for s in [*r["strong"], *r["linked"]]]) for r in secrets.find_secrets(rows).collect()}
    assert found[1] == ["password: hunter2hunter2", f"AKIA{'Q' * 16}", key, "https://store.example.org/x"]
    assert (found[2], found[3], found[4], found[5]) == (["endpoint"], ["access"], [], ["hex"])


def test_secret_parts_link_by_the_gap_between(spark):
    # Credentials made up for this test.
    long, url = "password: " + "x1" * 700, "https://store.example.org/" + "y" * 1300
    texts = [f"{long} {url}", f"{url} {long}", long + " " * 500 + url, long + " " * 501 + url, url + " " * 500 + long, url + " " * 501 + long]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: len(r["linked"]) for r in secrets.find_secrets(rows).collect()} == {0: 1, 1: 1, 2: 1, 3: 0, 4: 1, 5: 0}


def test_reordered_passages_leak(spark):
    first, second = "one two three four five six seven", "eight nine ten eleven twelve thirteen fourteen"
    items = spark.createDataFrame([(1, f"{first}. {second}."), (2, "too short"), (3, None)], "item_id long, text string")
    rows = [(1, f"start {second.upper()}, middle {first}!"), (2, f"only {first[:30]}"), (3, None), (4, "Too short."), (5, ""), (6, "far too short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = leaks.find_leaks(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["coverage"], len(r["tiles"])) for r in found) == [(1, 1, 1.0, 2), (4, 2, 1.0, 1)]
    assert sorted(r["doc_id"] for r in leaks.drop_leaking(docs, items).collect()) == [2, 3, 5, 6]


def plain_tiling(item: list[str], text: list[str], least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling by comparing every place with every other."""
    used_item, used_text, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                n = 0
                while a + n < len(item) and b + n < len(text) and item[a + n] == text[b + n] and a + n not in used_item and b + n not in used_text:
                    n += 1
                if n > best[2]:
                    best = (a, b, n)
        a, b, n = best
        if n < least:
            return sorted(tiles)
        tiles.append(best)
        used_item.update(range(a, a + n))
        used_text.update(range(b, b + n))


def test_tiles_equal_plain_greedy_tiling():
    rng = random.Random(12)
    for _ in range(150):
        item = [rng.choice("ab cd ef gh".split()) + str(rng.randint(0, 3)) for _ in range(rng.randint(5, 30))]
        cuts = sorted(rng.sample(range(len(item) + 1), 2))
        text = item[cuts[1] :] + ["x"] + item[cuts[0] : cuts[1]] + item[: cuts[0]]
        found = list(leaks.Items([1], [" ".join(item)], 3).matches(pa.array([" ".join(text)]), 0.0))
        assert [tiles for *_, tiles in found] == [own for own in [plain_tiling(item, text, 3)] if own]


def test_probability_sums_all_segmentations():
    pieces = languages.Pieces(tokenizer("piece_bpe_32k.model"))
    chances = np.random.default_rng(1).random((len(pieces) + 1, 3)) / 50
    chances[-1] = 0
    known = {int(key): int(place) for key, place in zip(pieces.keys, pieces.order)}

    def enumerated(word: bytes) -> np.ndarray:
        if not word:
            return np.ones(3)
        total, key = np.zeros(3), 0
        for end in range(1, len(word) + 1):
            key = (key * int(languages._BASE) + word[end - 1] + 1) % 2**64
            if key in known:
                total = total + chances[known[key]] * enumerated(word[end:])
        return total

    for word in (b" the", b" rain", " été".encode(), b" x"):
        codes = np.frombuffer(word, np.uint8).astype(np.uint64)
        expected = np.log(enumerated(word))
        assert np.allclose(np.log(languages.forward(pieces.find(codes[None]), chances)[-1][0]), expected)
        assert np.allclose(languages.forward_long(pieces, codes, chances), expected)
    long = np.frombuffer((" " + "ภาษาไทยไม่มีช่องว่าง" * 2).encode(), np.uint8).astype(np.uint64)
    whole = languages.forward_long(pieces, long, chances)
    assert np.allclose(np.log(languages.forward(pieces.find(long[None]), chances)[-1][0]), whole)
    assert np.isfinite(languages.forward_long(pieces, np.tile(long, 200), chances)).all()


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    kinds = {"aa": "the of and with rain water house".split(), "bb": "der die und mit regen wasser haus".split()}
    rows = [(i, " ".join(rng.choices(kinds[lang], k=12)), lang) for i in range(80) for lang in kinds]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs.where("doc_id < 40"), tokenizer("piece_bpe_32k.model"))
    found = languages.identify_languages(docs.where("doc_id >= 40"), model)
    assert found.where("lang <> lang_pred or lang_score not between 0.5 and 1").count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {(r["lang_pred"], r["lang_score"]) for r in languages.identify_languages(odd, model).collect()} == {("und", 0.0)}


@pytest.mark.parametrize("size, terms", [(600, 40), (900, 400), (30, 10)])
def test_nearest_examples_equal_all_cosines(size, terms):
    rng = np.random.default_rng(size)
    lists = [np.unique(rng.integers(0, terms, rng.integers(0, 9)) ** 2 // terms) for _ in range(size)]
    places, owners = np.concatenate(lists), np.repeat(np.arange(size), [len(own) for own in lists])
    examples = toxicity.Examples(list(range(size)), rng.integers(0, 2, size), owners, places, rng.integers(1, 5, len(places)))
    index = toxicity.ExampleIndex(np.arange(terms, dtype=np.uint64), rng.random(terms) ** 3 + 0.01, examples)
    vectors = np.zeros((len(index.ids), terms))
    for row, example in enumerate(index.ids):
        own = owners == example
        vectors[row, places[own]] = index.weigh(places[own], examples.counts[own])
    for _ in range(50):
        own = np.unique(rng.integers(0, terms, 5))
        counts = rng.integers(1, 4, len(own))
        query = np.zeros(terms)
        query[own] = index.weigh(own, counts)
        found, cosines = index.nearest(own, counts, 5)
        expected = np.sort(vectors @ query)[::-1][:5]
        assert np.allclose(cosines, expected[expected > 0]) and np.allclose(vectors[found] @ query, cosines)


def test_terms_of_most_examples_are_not_listed():
    # Term 0 stands in all 500 examples, terms 1 to 100 in five each.
    owners, places = np.repeat(np.arange(500), 2), np.stack([np.zeros(500, int), np.arange(500) % 100 + 1], 1).ravel()
    counts = np.arange(1000) % 7 + 1
    index = toxicity.ExampleIndex(np.arange(101, dtype=np.uint64), np.ones(101), toxicity.Examples(list(range(500)), owners[::2] % 2, owners, places, counts))
    assert len(index.owners) == len(index.ids) and len(index.table) == 1
    found, cosines = index.nearest(np.array([0, 7]), np.array([1, 1]), 3)
    assert all(index.ids[i] % 100 == 6 for i in found) and (cosines > 0.9).all()


def test_calibrated_scores_are_probabilities():
    rng = np.random.default_rng(9)
    shares = rng.random(20_000) / 5
    toxic = (rng.random(20_000) < 1 / (1 + np.exp(-3 * toxicity.log_odds(shares) - 5))).astype(int)
    slope, shift, _ = toxicity.calibrate(shares, toxic)
    assert abs(slope - 3) < 0.3 and abs(shift - 5) < 0.6


def test_insults_raise_the_toxicity(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("rain sun moon star river hill".split(), k=20)) + (" fool" if i % 5 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(900, 1), (301, None)], "doc_id long, toxic int")
    index = toxicity.learn_toxicity(docs, labels)
    for row in toxicity.score_toxicity(docs, index).where("doc_id >= 300").collect():
        assert row["score"] > 0.8 if row["doc_id"] % 5 == 0 else row["score"] < 0.1


def test_evidence_compares_all_terms(spark):
    """Nearest examples over every word; frequencies come from unlabelled documents too."""
    words = {i: Counter(text.lower().split()) for i, text in enumerate(made_up(8, 120))}
    docs = spark.createDataFrame([(i, " ".join(own.elements())) for i, own in words.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    uses = Counter(word for own in words.values() for word in own)
    known = {word for i in range(60) for word in words[i]}
    shares = {w: np.nan_to_num(np.corrcoef([w in words[i] for i in range(60)], [i % 2 for i in range(60)])[0, 1] ** 2) + 1e-6 for w in known}
    index = toxicity.learn_toxicity(docs, labels)
    rarity = {w: math.log1p(len(words) / uses[w]) for w in known}
    informed = not np.isclose(sorted(index.importance), sorted(rarity.values())).all()
    vectors = {i: {w: (1 + math.log(n)) * rarity[w] * (shares[w] if informed else 1) for w, n in own.items() if w in known} for i, own in words.items()}

    def cosine(a: dict, b: dict) -> float:
        return sum(a[w] * b.get(w, 0) for w in a) / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    for row in toxicity.score_toxicity(docs, index).collect():
        distinct = {tuple(sorted(vectors[i].items())): cosine(vectors[row["doc_id"]], vectors[i]) for i in range(60)} if vectors[row["doc_id"]] else {}
        expected = sorted((c for c in distinct.values() if c > 0), reverse=True)[:3]
        assert np.allclose([e["cosine"] for e in row["evidence"]], expected)


def test_unigram_scores_and_token_counts(docs, texts):
    found = {r["doc_id"]: r for r in text_scores.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    tokens = {i: [*words_of(t), None] for i, t in texts.items()}
    counts = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(found[i]["base_score"], base, rel_tol=1e-9) and found[i]["score"] < 0


def test_context_trees_give_a_distribution():
    grams = np.unique(np.random.default_rng(6).integers(0, 2**32, 500).astype(np.uint64))
    uses = np.arange(1, len(grams) + 1)
    short, at = np.unique(grams & np.uint64(2**16 - 1), return_inverse=True)
    shared = context_trees.ContextTrees(short, np.bincount(at, uses), range(2))
    for trees in (context_trees.ContextTrees(grams, uses, range(4)), context_trees.ContextTrees(grams, uses, range(1, 4), shared)):
        for context in (int(grams[0]) >> 8, int(grams[-1]) >> 8, 77):
            chances = 10 ** trees.log_chances(np.uint64(context << 8) | np.arange(256, dtype=np.uint64))
            assert math.isclose(chances.sum(), 1, rel_tol=1e-6)
    # Beta-binomial values of the estimator: a single bit has 1/2, two equal ones 3/8.
    assert np.allclose(np.exp(context_trees.log_estimate(np.array([1.0, 2.0]), np.array([0.0, 0.0]))), [1 / 2, 3 / 8])


def test_text_scores_equal_one_set_of_trees(docs, texts):
    """Distributed scores against trees built and asked in one process, byte by byte."""

    def grams(text: str) -> list[int]:
        coded = b"\n" * 5 + b"".join(word.encode() + b" " for word in words_of(text)) + b"\n"
        return [int.from_bytes(coded[i - 5 : i + 1], "big") for i in range(5, len(coded))]

    counts = Counter(g for i, text in texts.items() if i % 3 for g in grams(text))
    shared = Counter()
    for gram, uses in counts.items():
        shared[gram % 2**24] += uses
    columns = [(np.array(list(c), np.uint64), np.array(list(c.values()))) for c in (shared, counts)]
    trees = context_trees.ContextTrees(*columns[1], range(2, 6), context_trees.ContextTrees(*columns[0], range(3)))
    for row in text_scores.score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        own = trees.log_chances(np.array(grams(texts[row["doc_id"]]), np.uint64)).sum()
        assert math.isclose(row["score"], own, rel_tol=1e-5)


def test_stages_keep_documents_with_null_and_repeated_ids(spark, tmp_path):
    common = "the rain fell on the old house by the river while the moon rose over trees and hills far away from town"
    texts = [" ".join(f"{word}{i}" for word in common.split()) for i in range(5)]
    near = texts[0] + " again"
    ids = [None, None, 1, 1, 2]
    docs = spark.createDataFrame([(i, t, "en") for i, t in zip(ids, texts)], "doc_id long, text string, lang string")
    more = docs.unionAll(spark.createDataFrame([(None, texts[0], "en"), (1, texts[4], "en"), (1, texts[2], "en")], docs.schema))
    listed = lambda frame: sorted(row["text"] for row in frame.collect())
    assert listed(corpus_pipeline.keep_known_languages(spark, docs, "")) == sorted(texts)
    assert listed(corpus_pipeline.drop_exact_duplicates(spark, more, "")) == sorted(texts)
    close = docs.unionAll(spark.createDataFrame([(1, near, "en")], docs.schema))
    assert listed(corpus_pipeline.drop_near_duplicates(spark, close, "")) == sorted(texts)
    items = spark.createDataFrame([(1, texts[1])], "item_id long, text string")
    assert listed(leaks.drop_leaking(docs, items)) == sorted(set(texts) - {texts[1]})
    for frame, size in ((docs, 5), (docs.where("doc_id is null"), 2)):
        assert corpus_pipeline.pack_sequences(spark, frame, "").where("start = 0").count() == size
    shards.write_shards(docs, f"{tmp_path}/shards", 100)
    assert listed(spark.read.parquet(f"{tmp_path}/shards")) == sorted(texts)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = languages.learn_languages(docs, tokenizer("piece_bpe_32k.model"))
    index = toxicity.learn_toxicity(docs, labels)
    results = [
        token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model")),
        packing.pack_documents(docs, tokenizer("byte_bpe_50k.json")),
        exact_duplicates.find_duplicates(docs),
        shards.assign_shards(docs),
        near_duplicates.group_near_duplicates(docs),
        secrets.find_secrets(docs),
        leaks.find_leaks(docs, items),
        languages.identify_languages(docs, model),
        toxicity.score_toxicity(docs, index),
        text_scores.score_texts(docs, F.lit(True)),
    ]
    assert [result.count() for result in results] == [0] * len(results)
    one = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    assert leaks.find_leaks(one, items).count() == 0
    assert languages.identify_languages(one, model).first()["lang_pred"] == "und"
    assert 0 <= toxicity.score_toxicity(one, index).first()["score"] <= 1


def test_pipeline_runs_and_keeps_columns(spark, tmp_path):
    """All stages over made-up documents, some of whose columns are named like those that stages add."""
    rng = random.Random(6)
    texts = [" ".join(rng.choice("rain sun moon star river hill tree road house bird".split()) + str(rng.randint(0, 99)) for _ in range(30)) for _ in range(20)]
    leaked = " ".join(texts[2].split()[3:20])
    rows = [(i, t, "en", "a", "b", "c", "d") for i, t in enumerate([*texts, texts[0], texts[1] + " more", None, "12 !"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, lang_score string, digest string, key string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.where("lang_pred <> 'a' or lang_score <> 'b' or digest <> 'c' or key <> 'd'").isEmpty()
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    # Of equal texts the last stays, of similar ones the first.
    assert sorted(r["doc_id"] for r in packed.select("doc_id").distinct().collect()) == [1, *range(3, 21)]
