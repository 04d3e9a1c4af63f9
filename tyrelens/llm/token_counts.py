"""Token counts of texts under a byte-pair vocabulary, without producing token ids.

The lowest-ranked adjacent pair is merged first. Symbols form a linked list and
candidate pairs wait in a heap, so a word of n symbols takes O(n log n) however
long it is. The count is the number of first symbols less the merges made.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a space
CACHED_WORDS = 500_000  # of up to 64 characters, per Python worker


class PairMerger:
    """Counts tokens as the SentencePiece BPE model in ``model_path`` does."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        self.normalize = model.normalize
        self.ranks = {
            model.id_to_piece(i): -model.get_score(i)
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        # Neighbouring characters that no piece holds are never merged, so a text can be cut between them.
        self.joined = {piece[i : i + 2] for piece in self.ranks for i in range(len(piece) - 1)}
        self.splits = not any(pair[1] == SPACE != pair[0] or "\n" in pair for pair in self.joined)
        self.seen: dict[str, int] = {}

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = self.normalize(text)
        # Cut before every word and line. Runs of spaces may be pieces, so such texts are merged whole.
        words = text[1:].replace("\n", SPACE + "\n").split(SPACE)
        if not self.splits or text[0] != SPACE or "" in words:
            return self.merge(text)
        seen = self.seen
        if len(seen) > CACHED_WORDS:
            seen.clear()
        return sum([seen.get(word) or self._learn(word) for word in words])

    def _learn(self, word: str) -> int:
        """Tokens of a word after a space, or of a line feed and the characters after it."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined]
        if cuts:
            count = self.seen.get(word[: cuts[0]]) or self._learn(word[: cuts[0]])
            count += sum(self.merge(word[low:high]) for low, high in zip(cuts, [*cuts[1:], len(word)]))
        else:
            count = self.merge(word if word[0] == "\n" else SPACE + word)
        if len(word) <= 64:
            self.seen[word] = count
        return count

    def merge(self, word: str) -> int:
        """Tokens of one stretch of text; characters outside the vocabulary count as their bytes."""
        ranks, size = self.ranks, len(word)
        # Symbol i spans word[i:end[i]]; end[i] is also the next symbol's place.
        end = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
        heapify(pairs)
        merges = 0
        while pairs:
            _, at, stop = heappop(pairs)
            middle = end[at]
            # Skip pairs of which one side has been merged meanwhile.
            if middle < 0 or middle >= stop or end[middle] != stop:
                continue
            merges += 1
            end[at], end[middle] = stop, -1
            if stop < size:
                before[stop] = at
                if (rank := ranks.get(word[at : end[stop]])) is not None:
                    heappush(pairs, (rank, at, end[stop]))
            left = before[at]
            if left >= 0 and (rank := ranks.get(word[left:stop])) is not None:
                heappush(pairs, (rank, left, stop))
        unknown = sum(len(c.encode()) - 1 for i, c in enumerate(word) if end[i] == i + 1 and c not in ranks)
        return size + unknown - merges


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Null and empty texts have 0 bytes and 0 tokens. Other columns are ignored;
    repeated rows are counted each. Rows never move between executors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = PairMerger(model_path)
        for batch in batches:
            counts = [merger.count(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce("text", F.lit(""))
    wanted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = wanted.schema["doc_id"].dataType.simpleString()
    return wanted.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
