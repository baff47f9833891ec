"""Benchmark decontamination with one FM-index per shard of training text.

A shard is a run of documents read by one task. Its words become numbers (all
words that no test phrase uses share number 0), its suffixes are sorted, and
the last column is kept in a wavelet matrix. Test phrases are searched
backwards, word by word, and occurrences are located through sampled suffix
positions. Spans that overlap or touch are merged.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmaline.llm.textmap import map_texts

# Every how many positions the index keeps a suffix's place in the text.
SAMPLING = 8

# Benchmark text sent to every task at once; larger benchmarks take several passes.
MAX_PHRASE_CHARS = 20_000_000

_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words as UTF-8: runs of digits, letters A-Z lower-cased, and all characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class TestPhrases:
    """The phrases to search for: every window of ``window`` words of every item.

    An item with fewer words is one shorter phrase; an item without words has
    none. Items that share a phrase are all found by it.
    """

    __test__ = False

    def __init__(self, items: list[tuple], window: int):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[tuple, set] = {}
        for item, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for i in range(max(1, len(numbers) - window + 1) if numbers else 0):
                found.setdefault(tuple(numbers[i:i + window]), set()).add(item)
        self.items = list(found.values())
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.window = window
        # Phrases aligned at their last word, for searching backwards.
        self.last_first = np.zeros((window, len(found)), np.int64)
        for k, phrase in enumerate(found):
            self.last_first[:len(phrase), k] = phrase[::-1]


class FmIndex:
    """Occurrences of phrases in a sequence of word numbers, all above 0 but the stops between texts."""

    def __init__(self, numbers: np.ndarray):
        # A last number of its own keeps all suffixes different.
        numbers = np.append(numbers, numbers.max(initial=0) + 1)
        n = len(numbers)
        self.bits = int(numbers[-1]).bit_length()
        order = self._sorted_suffixes(numbers)
        self.positions = np.where(order % SAMPLING == 0, order, -1)
        column = numbers[order - 1]
        self.starts = np.r_[0, np.cumsum(np.bincount(numbers, minlength=1 << self.bits))]
        self.column, self.levels = column, []
        for level in range(self.bits - 1, -1, -1):
            bit = (column >> level) & 1 == 1
            ones = np.r_[0, np.cumsum(bit, dtype=np.int32)]
            self.levels.append((level, ones, n - int(ones[-1])))
            column = np.concatenate([column[~bit], column[bit]])

    def _sorted_suffixes(self, numbers: np.ndarray) -> np.ndarray:
        """Start of each suffix in sorted order, doubling the words compared in each round.

        A round sorts only the suffixes that were still tied after the last one.
        """
        n, compared = len(numbers), min(62 // self.bits, len(numbers))
        key = np.zeros(n, np.int64)
        for k in range(compared):
            key = (key << self.bits) | np.roll(numbers, -k)
        order = np.argsort(key)
        tied, sorted_keys, rank = np.arange(n), key[order], np.empty(n, np.int64)
        while True:
            new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]
            rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
            tied = tied[~(new & np.r_[new[1:], True])]
            if not len(tied):
                return order
            suffixes = order[tied]
            key = rank[suffixes] * n + rank[(suffixes + compared) % n]
            best = np.argsort(key)
            order[tied], sorted_keys = suffixes[best], key[best]
            compared *= 2

    def rank(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each ``word`` stands before ``place`` in the last column."""
        start = np.zeros_like(place)
        for level, ones, zeros in self.levels:
            one = (word >> level) & 1 == 1
            before_start, before_place = ones[start], ones[place]
            start = np.where(one, zeros + before_start, start - before_start)
            place = np.where(one, zeros + before_place, place - before_place)
        return place - start

    def search(self, last_first: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, position)`` of every occurrence of every phrase."""
        phrase = np.arange(len(lengths))
        low, high = np.zeros(len(lengths), np.int64), np.full(len(lengths), len(self.column), np.int64)
        for step in range(int(lengths.max(initial=0))):
            go = (lengths[phrase] > step)
            word = last_first[step, phrase]
            base = self.starts[np.minimum(word, len(self.starts) - 1)]
            within = word < len(self.starts) - 1
            word = np.where(within, word, 0)
            low = np.where(go, base + self.rank(word, low), low)
            high = np.where(go, np.where(within, base + self.rank(word, high), low), high)
            alive = low < high
            phrase, low, high = phrase[alive], low[alive], high[alive]
        counts = high - low
        phrase = np.repeat(phrase, counts)
        row = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(phrase))
        steps = np.zeros(len(row), np.int64)
        walking = np.flatnonzero(self.positions[row] < 0)
        while len(walking):
            word = self.column[row[walking]]
            row[walking] = self.starts[word] + self.rank(word, row[walking])
            steps[walking] += 1
            walking = walking[self.positions[row[walking]] < 0]
        return phrase, self.positions[row] + steps


def find_phrases(texts: list[str | None], phrases: TestPhrases) -> list[tuple]:
    """Per text: number of words, merged runs ``(first, end)`` of hit words, items found."""
    different = {t: i for i, t in enumerate(dict.fromkeys(texts))}
    if len(different) < len(texts):
        found = find_phrases(list(different), phrases)
        return [found[different[t]] for t in texts]
    split = [words_of(t) for t in texts]
    number = phrases.vocabulary.get
    sizes = np.array([len(w) + 1 for w in split], np.int64)
    numbers = np.fromiter((number(w, 0) for words in split for w in (*words, b"")), np.int64, int(sizes.sum()))
    # A stretch of words outside all phrases needs one place in the index.
    kept = np.flatnonzero((numbers > 0) | np.r_[True, numbers[:-1] > 0])
    result = [(len(w), [], set()) for w in split]
    if not len(phrases.lengths) or not numbers.any():
        return result
    phrase, place = FmIndex(numbers[kept]).search(phrases.last_first, phrases.lengths)
    first = kept[place]
    owner = np.searchsorted(np.cumsum(sizes), first, side="right")
    first -= (np.cumsum(sizes) - sizes)[owner]
    for i in np.lexsort((first, owner)).tolist():
        _, runs, items = result[owner[i]]
        a = int(first[i])
        b = a + int(phrases.lengths[phrase[i]])
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], b)
        else:
            runs.append([a, b])
        items.update(phrases.items[phrase[i]])
    return result


def _characters(text: str, runs: list) -> list[dict]:
    """Runs of words as spans of characters."""
    import re

    spans = [m.span() for m in re.finditer(r"[0-9A-Za-z\x80-\U0010ffff]+", text)]
    return [{"start": spans[a][0], "end": spans[b - 1][1]} for a, b in runs]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", phrase: str = "text") -> DataFrame:
    """Where each document repeats ``window`` consecutive words of a benchmark item.

    Returns ``key, n_words, n_hit, removal_spans, items``: words in all, words
    inside any occurrence, the merged occurrences as character spans (end
    exclusive) and the items found, as sorted text. A null text has no words;
    a null or wordless item is never found. An item whose id is null marks
    words but is not listed. Repeated items count once.
    """
    passes = _phrase_sets(benchmark.select(F.col(item).cast("string").alias("item"), F.col(phrase).alias("phrase")).where("phrase is not null"), window)

    def make():
        def work(texts):
            found = find_phrases(texts, passes[0].value)
            for more in passes[1:]:
                found = [_merge(x, y) for x, y in zip(found, find_phrases(texts, more.value))]
            return [[n for n, _, _ in found], [sum(b - a for a, b in runs) for _, runs, _ in found],
                    [_characters(t, runs) if runs else [] for t, (_, runs, _) in zip(texts, found)],
                    [sorted(x for x in items if x is not None) for _, _, items in found]]
        return work

    return map_texts(docs, make, "n_words long, n_hit long, removal_spans array<struct<start:long,end:long>>, items array<string>", key, text)


def _phrase_sets(items: DataFrame, window: int) -> list:
    """The benchmark's phrases as broadcasts of bounded size, one per pass."""
    context = items.sparkSession.sparkContext
    total = items.agg(F.sum(F.length("phrase"))).first()[0] or 0
    passes = total // MAX_PHRASE_CHARS + 1
    return [context.broadcast(TestPhrases([tuple(r) for r in items.where(F.pmod(F.xxhash64("phrase"), F.lit(passes)) == k).distinct().collect()], window))
            for k in range(passes)]


def _merge(x: tuple, y: tuple) -> tuple:
    runs: list = []
    for a, b in sorted([*x[1], *y[1]]):
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], b)
        else:
            runs.append([a, b])
    return x[0], runs, x[2] | y[2]


def is_contaminated():
    """Whether at least a twentieth of a document's words repeat the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def hit_digest(items: list[str]) -> str:
    return hashlib.sha256(",".join(items).encode()).hexdigest()
