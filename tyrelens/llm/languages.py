"""Language identification by unigram piece probabilities, summed over all segmentations.

Each language has its own probabilities for the pieces of one public vocabulary.
A word's probability is the sum over every way to cut it into pieces, found with
the forward algorithm, so no single segmentation has to be right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tyrelens.llm.words import Types, bounded, distinct_words, split_words

# Learning reads at most about this many labelled documents, chosen by a hash of their text.
TRAINING_ROWS = 20_000
UNKNOWN = "und"
# Words up to this many bytes are segmented together, longer ones one by one. Learning cuts longer ones there.
LONGEST_WORD = 64
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LONG_PART = 1 << 14  # bytes


class Pieces:
    """The vocabulary's pieces as UTF-8 bytes, a leading space standing for a word's start.

    All 256 single bytes are pieces too, so every word has a segmentation.
    """

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        known = {model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model)) if not model.is_control(i) and not model.is_unknown(i) and not model.is_byte(i)}
        pieces = sorted(known | {bytes([b]) for b in range(256)})
        self.longest = max(map(len, pieces))
        keys = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            key = 0
            for byte in piece:
                key = (key * int(_BASE) + byte + 1) % 2**64
            keys[i] = key
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, words: np.ndarray) -> list[np.ndarray]:
        """For each piece length from 1, the piece starting at each byte of equally long words, or ``len(self)``."""
        count, size = words.shape
        keys, found = np.zeros((count, size), np.uint64), []
        for length in range(1, min(self.longest, size) + 1):
            keys = keys[:, : size - length + 1] * _BASE + words[:, length - 1 :] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found.append(np.where(self.keys[at] == keys, self.order[at], len(self.keys)))
        return found


def forward(found: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
    """Probability of each word's first ``j`` bytes, as [j, word, language]; ``chances`` is [piece, language]."""
    count, size = found[0].shape
    sums = np.zeros((size + 1, count, chances.shape[1]))
    sums[0] = 1
    for end in range(1, size + 1):
        for length in range(1, min(len(found), end) + 1):
            sums[end] += sums[end - length] * chances[found[length - 1][:, end - length]]
    return sums


def forward_long(pieces: Pieces, word: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log probability of one word of any length in each language.

    Only the sums that the next pieces can follow on are kept. They are scaled up
    again and again, since the probability of a long word is no floating-point number.
    """
    reach = min(pieces.longest, len(word))
    sums, scale = np.zeros((reach, chances.shape[1])), np.zeros(chances.shape[1])
    sums[-1] = 1  # sums[-n] belongs to the place n - 1 bytes back
    for low in range(0, len(word), _LONG_PART):
        # Pieces that end in this part of the word may begin before it.
        begin = max(0, low - reach)
        part = word[begin : low + _LONG_PART]
        ending = np.full((reach, len(part)), len(pieces))
        for length, found in enumerate(pieces.find(part[None]), 1):
            if length <= reach:
                ending[-length, length - 1 :] = found[0]
        for end in range(low - begin, len(part)):
            total = (sums * chances[ending[:, end]]).sum(axis=0)
            sums[:-1] = sums[1:]
            sums[-1] = total
            if end % 16 == 0:
                top = sums.max(axis=0)
                sums /= top
                scale += np.log(top)
    return np.log(np.maximum(sums[-1], 1e-300)) + scale


def expected_pieces(found: list[np.ndarray], chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each piece is used over all segmentations, for words seen ``weights`` [word, language] times."""
    count, size = found[0].shape
    before = forward(found, chances)
    after = np.zeros_like(before)
    after[size] = weights / np.maximum(before[size], 1e-300)
    totals = np.zeros_like(chances)
    for start in range(size - 1, -1, -1):
        for length in range(1, min(len(found), size - start) + 1):
            pieces = found[length - 1][:, start]
            step = chances[pieces] * after[start + length]
            after[start] += step
            for language, used in enumerate((before[start] * step).T):
                totals[:, language] += np.bincount(pieces, used, len(totals))
    return totals


def by_length(words: Types) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct words of each length, with their bytes after a leading space."""
    sizes = words.ends - words.starts
    for size in np.unique(sizes).tolist():
        members = np.flatnonzero(sizes == size)
        for part in np.split(members, range(20_000, len(members), 20_000)):
            codes = np.full((len(part), size + 1), 32, np.uint64)
            codes[:, 1:] = words.data[words.starts[part][:, None] + np.arange(size)]
            yield part, codes


class LanguageModel:
    def __init__(self, model_path: str, languages: list[str], chances: np.ndarray):
        self.model_path, self.languages, self.chances = model_path, languages, chances

    def score(self, pieces: Pieces, texts: pa.Array) -> np.ndarray:
        """Log probability of each text in each language."""
        words = distinct_words(split_words(texts))
        logs = np.zeros((len(words.hashes), len(self.languages)))
        for members, codes in by_length(words):
            if codes.shape[1] <= LONGEST_WORD + 1:
                logs[members] = np.log(np.maximum(forward(pieces.find(codes), self.chances)[-1], 1e-300))
            else:
                logs[members] = [forward_long(pieces, word, self.chances) for word in codes]
        texts_of = np.repeat(np.arange(len(texts)), np.diff(words.first))
        return np.stack([np.bincount(texts_of, own[words.types], len(texts)) for own in logs.T], axis=1)


def learn_languages(docs: DataFrame, model_path: str, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit piece probabilities per ``lang``, by one round of expectation over all segmentations.

    Documents without text or ``lang`` are left out. With no others, the model knows no language.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    total = labelled.count()
    if total > rows:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(rows / total * (1 << 30)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_path)
        # To begin with all pieces are equally likely, which favours few and long ones.
        even = np.full((len(pieces) + 1, 1), 1 / len(pieces))
        even[-1] = 0
        for batch in bounded(batches):
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pa.compute.equal(batch["lang"], language))
                words = distinct_words(split_words(texts), LONGEST_WORD)
                counts = np.bincount(words.types).astype(float)[:, None]
                used = np.zeros(len(pieces) + 1)
                for members, codes in by_length(words):
                    used += expected_pieces(pieces.find(codes), even, counts[members])[:, 0]
                at = np.flatnonzero(used)
                yield pa.RecordBatch.from_pydict({"lang": [language] * len(at), "piece": at, "used": used[at]})

    sums = labelled.mapInArrow(run, "lang string, piece long, used double").groupBy("lang", "piece").agg(F.sum("used"))
    table = sums.toArrow()
    size = len(Pieces(model_path))
    languages = sorted(table["lang"].unique().to_pylist())
    counts = np.zeros((size + 1, len(languages)))
    index = {language: i for i, language in enumerate(languages)}
    counts[table["piece"].to_numpy(), [index[name] for name in table["lang"].to_pylist()]] = table.column(2).to_numpy()
    chances = counts + 0.01
    chances[-1] = 0
    return LanguageModel(model_path, languages, chances / np.maximum(chances.sum(axis=0), 1e-300))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The input rows with ``lang_pred`` and its probability ``lang_score`` (0 to 1) added.

    Only ``text`` is looked at. Texts that are null or have no letter get ``und``
    and 0, as do all when the model knows no language; a tie goes to the language
    first in the alphabet. Input columns named like the added ones are replaced.
    """
    added = ("lang_pred", "lang_score")
    docs = docs.drop(*added)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        pieces = Pieces(model.model_path)
        for batch in bounded(batches):
            lettered = pa.compute.match_substring_regex(batch["text"], r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            if model.languages:
                logs = model.score(pieces, batch["text"])
                odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                best, score = logs.argmax(axis=1), 1 / odds.sum(axis=1)
            else:
                lettered[:] = False
            names = [model.languages[best[i]] if yes else UNKNOWN for i, yes in enumerate(lettered)]
            scores = np.where(lettered, score if model.languages else 0, 0.0)
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *added])

    fields = [StructField(added[0], StringType()), StructField(added[1], DoubleType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *fields]))
