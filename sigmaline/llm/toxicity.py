"""Toxic text, disguised or not, by a noisy-channel reading of its characters.

A writer's disguise is taken as noise between the meant and the seen text:
digits and signs for letters, separators between letters, letters repeated.
Each unusual stretch becomes a lattice of the letters it may stand for, and
Viterbi finds the likeliest path under a character model counted over the
whole corpus. The restored words are then scored with the plain ones.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmaline.llm.textmap import bounded_sample, map_texts, slices

# Labelled documents the word list is learned from at most (about; see bounded_sample).
TRAINING_ROWS = 15_000

# Words after which a toxic text counts as explained.
EXPLAINED_BY = 4

# Cells of the table that holds the counts of one, two and three characters.
CELLS = 1 << 20

# What a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
SEPARATORS = " .-_*"

# Different signs at either edge of a word that are told apart as letters or punctuation.
EDGE_SIGNS = 3

# Log-probabilities of the channel: a sign for a letter, a separator put in, a letter said again.
SIGN, SEPARATOR, REPEAT = -1.0, -0.5, -0.7

_SIGNS = frozenset(STANDS_FOR)
_EDGE = "".join(STANDS_FOR)
# What a disguised word can be made of; any other mark ends it.
_PIECE = re.compile(rf"[\w.\-{re.escape(_EDGE)}]+")
_SAME = re.compile(r"(.)\1*", re.S)
_SPACED = re.compile(r"(?<!\w)(?:[^\W_]|[@$!|+€])(?:[ .\-_*]{1,2}(?:[^\W_]|[@$!|+€])){2,}(?!\w)")
_SEPARATED = re.compile(r"[.\-_*](?:[^\W_]|[@$!|+€])[.\-_*]")
_REPEATED = re.compile(r"(?<![^\W\d_])[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*")
_TRIPLES = [3 * c for c in "abcdefghijklmnopqrstuvwxyzßàáâäåæçèéêëìíîïñòóôöøùúûü"]
_WORD = re.compile(r"[^\W\d_]+")


def _cells(codes: np.ndarray, order: int) -> np.ndarray:
    """Table cell of each run of ``order`` characters."""
    mixed = np.full(len(codes) - order + 1, order, np.uint64)
    for k in range(order):
        mixed = (mixed * np.uint64(0x9E3779B1) + codes[k:len(codes) - order + 1 + k]) & np.uint64(0xFFFFFFFFFFFF)
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)


def _codes(text: str) -> np.ndarray:
    """Lower-case letters as code points; everything else is a space."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where((codes >= 97) & (codes <= 122) | (codes >= 192), codes, 32).astype(np.uint64)


def count_characters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each run of one to three characters occurs in all texts, by table cell."""
    def run(batches):
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                codes = _codes(" ".join(["", *(t for t in part.column(0).to_pylist() if t), ""]).lower())
                for order in (1, 2, 3):
                    if len(codes) >= order:
                        counts += np.bincount(_cells(codes, order), minlength=CELLS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["cell", "n"])

    found = (docs.select(F.col(text).cast("string")).mapInArrow(run, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(CELLS, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def _readings(seen: str) -> set[str]:
    """The pieces of a stretch that may each be a disguised word or several.

    A sign at a piece's edge is a letter, as in "hat3", or punctuation, as in
    "hate!". So a piece is read with all signs at its edges, with none, and
    with the nearest few. What is letters alone then needs no reading.
    """
    found = set()
    for piece in [seen] if " " in seen else _PIECE.findall(seen):
        piece = piece.strip(".-_ ")
        after = piece[len(piece.rstrip(_EDGE)):]
        before = piece[:len(piece) - len(piece.lstrip(_EDGE))]
        middle = piece[len(before):len(piece) - len(after)]
        if not any(map(str.isalpha, middle)):
            continue
        left = [m.start() for m in _SAME.finditer(before)]
        right = [m.end() for m in _SAME.finditer(after)]
        found |= {before[a:] + middle + after[:b] for a in {0, *left[-EDGE_SIGNS:], len(before)} for b in {0, *right[:EDGE_SIGNS], len(after)}}
    return {reading for reading in found if seen.isalpha() or not reading.isalpha()}


class ToxicityModel:
    """Character counts, and the toxic words with how surely each marks a text."""

    def __init__(self, counts: np.ndarray, words: dict[str, float], otherwise: float):
        self.counts, self.words, self.otherwise = counts.astype(np.float32), words, otherwise
        self.letters = max(1.0, float(self.counts.sum()) / 3)
        self.known: dict[str, frozenset[str]] = {}
        self.chances: dict[str, float] = {}

    def _follows(self, before: str, letter: str) -> float:
        """Log-probability of a letter after two others."""
        run = before + letter
        if run not in self.chances:
            if len(self.chances) > 200_000:
                self.chances.clear()
            self.chances[run] = self._chance(before, letter)
        return self.chances[run]

    def _chance(self, before: str, letter: str) -> float:
        """What ``_follows`` returns, from the counts; shorter runs fill in for rare ones."""
        codes = np.array([ord(c) if c.isalpha() else 32 for c in before + letter], np.uint64)
        one, two, three = (float(self.counts[_cells(codes[-n:], n)[0]]) for n in (1, 2, 3))
        pair, last = (float(self.counts[_cells(codes[a:b], b - a)[0]]) for a, b in ((0, 2), (1, 2)))
        p = (one + 0.1) / self.letters
        p = (two + 5 * p) / (last + 5)
        return float(np.log((three + 5 * p) / (pair + 5)))

    def restore(self, seen: str) -> frozenset[str]:
        """The toxic words behind a stretch of text."""
        if seen not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[seen] = frozenset(self.words.keys() & {w for reading in _readings(seen.lower()) for w in self._decode(reading).split()})
        return self.known[seen]

    def _decode(self, seen: str) -> str:
        # A state is the last two letters; it keeps its best score and text, as a chain of letters.
        states: dict[str, tuple[float, tuple | None]] = {"  ": (0.0, None)}
        for i, c in enumerate(seen):
            # Two of a letter are ordinary spelling; of three or more, some may be noise.
            said_again = c * 3 in seen[max(0, i - 2):i + 3]
            reached: dict[str, tuple[float, tuple | None]] = {}
            for last, (score, text) in states.items():
                steps = [(0.0, c)] if c.isalpha() else []
                steps += [(SIGN, x) for x in STANDS_FOR.get(c, "")]
                if c in SEPARATORS:
                    # Put in between letters, or a real break between words.
                    steps += [(SEPARATOR, ""), (0.0, " ")]
                if said_again and any(x == last[1] for _, x in steps):
                    steps.append((REPEAT, ""))
                for cost, letter in steps or [(SEPARATOR, "")]:
                    after = last[1] + letter if letter else last
                    total = score + cost + (self._follows(last, letter) if letter else 0.0)
                    if after not in reached or total > reached[after][0]:
                        reached[after] = (total, (text, letter) if letter else text)
            states = reached
        _, text = max(((score + self._follows(last, " "), text) for last, (score, text) in states.items()), key=lambda s: s[0])
        letters = []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters))

    def restored(self, text: str) -> set[str]:
        """Toxic words behind the unusual stretches of a text."""
        low, tokens = text.lower(), text.split()
        stretches = [t for t in {*tokens} if not t.isalpha() and not _SIGNS.isdisjoint(t)]
        single = np.fromiter(map(len, tokens), np.int64) == 1
        if (single[2:] & single[1:-1] & single[:-2]).any() or _SEPARATED.search(text):
            stretches += [m[0] for m in _SPACED.finditer(text)]
        if any(t in low for t in _TRIPLES):
            stretches += [m[0] for m in _REPEATED.finditer(text)]
        return set().union(*map(self.restore, stretches))

    def score(self, text: str | None) -> float:
        """How likely a text is toxic; an empty or null text has the share of texts without toxic words."""
        text = text or ""
        found = self.words.keys() & {*_WORD.findall(text.lower()), *self.restored(text)}
        return 1 - (1 - self.otherwise) * float(np.prod([1 - self.words[w] for w in found]))


def learn_words(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text",
                label: str = "toxic") -> tuple[dict[str, float], float]:
    """Words that mark toxic texts, and how often a text without any is toxic.

    Words are taken one by one: each time the one that explains most toxic
    texts that fewer than EXPLAINED_BY words explain so far. So the rare words
    of a text that was copied many times are not mistaken for toxic ones. The
    driver receives the distinct words of the bounded sample alone.
    """
    sample = bounded_sample(labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()), training_rows, key)
    chosen = docs.select(key, text).join(F.broadcast(sample.select(key, F.col(label).cast("int").alias("toxic"))), key)
    found = map_texts(chosen.select("toxic", F.col(text).alias("text")),
                      lambda: lambda texts: [[sorted(set(_WORD.findall((t or "").lower()))) for t in texts]], "words array<string>", "toxic").toArrow()
    if not len(found):
        return {}, 0.0
    toxic, lists = found["toxic"].to_numpy() == 1, found["words"].combine_chunks()
    coded = pc.list_flatten(lists).dictionary_encode()
    word, owner = coded.indices.to_numpy(), pc.list_parent_indices(lists).to_numpy()
    size = len(coded.dictionary)
    marked, others = (np.bincount(word[toxic[owner] == side], minlength=size) for side in (True, False))
    sure = marked / (marked + others + 1)
    usable = (marked >= 3) & (sure >= 0.5)
    keep = toxic[owner] & usable[word]
    word, owner, words = word[keep], owner[keep], {}
    explained = np.zeros(len(toxic), np.int64)
    least = max(2, toxic.sum() // 200)
    while len(word):
        gain = np.bincount(word, minlength=size) * sure
        best = int(gain.argmax())
        if gain[best] < least:
            break
        words[coded.dictionary[best].as_py()] = float(sure[best])
        explained[owner[word == best]] += 1
        left = (word != best) & (explained[owner] < EXPLAINED_BY)
        word, owner = word[left], owner[left]
    hit = np.zeros(len(toxic), bool)
    chosen_words = pc.is_in(coded.dictionary, pa.array(list(words), pa.string())).to_numpy(zero_copy_only=False)
    hit[pc.list_parent_indices(lists).to_numpy()[chosen_words[coded.indices.to_numpy()]]] = True
    return words, float((toxic & ~hit).sum() / ((~hit).sum() + 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` for every row: how likely its text is toxic, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda: lambda texts: [[shared.value.score(t) for t in texts]], "score double", key, text)
