"""Context-tree weighting over the bytes of texts.

A byte is coded as eight binary decisions. Each decision has a tree of contexts,
the bytes before it, and every context in the tree keeps counts of both outcomes.
Krichevsky-Trofimov estimates of all depths are mixed, each weighted by how well
it describes the corpus.
"""

from __future__ import annotations

import numpy as np

from tyrelens.llm.words import Words

WORD_EDGE, TEXT_END = 32, 10  # neither byte occurs inside a word
DEPTH = 5


def byte_grams(words: Words, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the ``depth`` bytes before it, and the ``len + 1`` offsets of the texts.

    The lowest byte of a gram is the byte itself, then come those before it,
    nearest first. Each word is followed by one ``WORD_EDGE`` and each text by
    ``TEXT_END``, which also stands for what precedes a text.
    """
    sizes = words.ends - words.starts
    stops = np.concatenate([[0], np.cumsum(sizes + 1)])
    shift = np.repeat(words.starts - stops[:-1], sizes + 1)
    codes = words.data[np.minimum(np.arange(stops[-1]) + shift, len(words.data) - 1)]
    codes[stops[1:] - 1] = WORD_EDGE
    ends = stops[words.first[1:]]
    codes = np.insert(codes, ends, TEXT_END)
    first = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
    grams = codes.astype(np.uint64)
    for back in range(1, depth + 1):
        before = np.full(len(codes), TEXT_END, np.uint8)
        before[back:] = codes[:-back]
        edge = (first[:-1, None] + np.arange(back)).ravel()
        before[edge[edge < len(codes)]] = TEXT_END
        grams |= before.astype(np.uint64) << np.uint64(8 * back)
    return grams, first


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0 (Stirling's series after a shift by six)."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a bit sequence with these counts under the Krichevsky-Trofimov estimator."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1.0)


def node_keys(grams: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The tree node that decides ``bit`` (0 is the highest) of each gram's byte after ``depth`` bytes of context."""
    byte = grams & np.uint64(255)
    decided = np.uint64(1 << bit) | byte >> np.uint64(8 - bit)
    context = (grams >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)
    return (context << np.uint64(8) | decided) * np.uint64(8) + np.uint64(depth)


class ContextTrees:
    """The chance of a one at every node whose context length is in ``depths``, given that no deeper context was seen.

    Trees that begin at a deeper level continue ``above``, which holds the levels before.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, depths: range, above: ContextTrees | None = None):
        self.depths, self.above = depths, above
        levels = [level for bit in range(8) for level in self._grow(grams, counts.astype(float), bit)] if len(grams) else []
        none = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
        self.keys, self.sums, self.left = (np.concatenate(column) for column in zip(none, *levels))
        order = np.argsort(self.keys)
        self.keys, self.sums, self.left = self.keys[order], self.sums[order], self.left[order]

    def _grow(self, grams: np.ndarray, counts: np.ndarray, bit: int) -> list[tuple[np.ndarray, ...]]:
        """Each level's nodes, with the weighted estimates down to there and the weight left for deeper contexts."""
        one = (grams >> np.uint64(7 - bit)) & np.uint64(1) == 1
        levels = []
        # From the deepest contexts up: counts add, and a node mixes its own estimate with its children's.
        members, zeros, ones, deeper = grams, np.where(one, 0, counts), np.where(one, counts, 0), None
        for depth in reversed(self.depths):
            keys, at, parent = np.unique(node_keys(members, depth, bit), return_index=True, return_inverse=True)
            zeros, ones = np.bincount(parent, zeros, len(keys)), np.bincount(parent, ones, len(keys))
            own = log_estimate(zeros, ones)
            if deeper is None:
                mixed, stop = own, np.ones(len(keys))
            else:
                mixed = np.logaddexp(own, np.bincount(parent, deeper, len(keys))) - np.log(2)
                stop = np.exp(own - np.log(2) - mixed)
            levels.append((keys, parent, stop, (ones + 0.5) / (zeros + ones + 1)))
            members, deeper = members[at], mixed
        # Then down again: each depth adds its estimate by the weight that is left.
        found, sums, left = [], np.zeros(len(members)), np.ones(len(members))
        if self.above:
            at = np.searchsorted(self.above.keys, node_keys(members, self.depths[0] - 1, bit))
            sums, left = self.above.sums[at], self.above.left[at]
        above = np.arange(len(members))
        for keys, parent, stop, estimate in reversed(levels):
            sums = sums[above] + left[above] * stop * estimate
            left = left[above] * (1 - stop)
            found.append((keys, sums, left))
            above = parent
        return found

    def chances(self, grams: np.ndarray, bit: int) -> np.ndarray:
        """The chance that ``bit`` of each gram's byte is one, from the deepest context seen."""
        chance, open_ = np.full(len(grams), 0.5), np.arange(len(grams))
        for depth in reversed(self.depths) if len(self.keys) else ():
            keys = node_keys(grams[open_], depth, bit)
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            seen = self.keys[at] == keys
            # What is left for contexts never seen counts as an even chance.
            chance[open_[seen]] = self.sums[at[seen]] + self.left[at[seen]] / 2
            open_ = open_[~seen]
        if self.above and len(open_):
            chance[open_] = self.above.chances(grams[open_], bit)
        return chance

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's byte after the bytes before it."""
        total = np.zeros(len(grams))
        for bit in range(8):
            chance = self.chances(grams, bit)
            one = (grams >> np.uint64(7 - bit)) & np.uint64(1) == 1
            total += np.log10(np.where(one, chance, 1 - chance))
        return total
