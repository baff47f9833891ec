"""Text quality scored by a factorisation machine.

A document's features are its distinct words (hashed), statistics of its
structure and its recorded length. The model gives each feature a weight and
a short vector; the dot products of the vectors weigh every pair of features.
The sum over all pairs is had in linear time, as half of the squared sum of
the vectors less the sum of their squares.
"""

from __future__ import annotations

import operator
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmaline.llm.textmap import bounded_sample, keep_rows, map_texts

# Hashed words; the statistics take the numbers after them.
WORD_FEATURES = 1 << 17

# Labelled documents the model is fitted on at most (about; see bounded_sample).
TRAINING_ROWS = 8_000

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
_SPACE = b" \t\n\r\x0b\f"

STATISTICS = ("always", "upper case", "digits", "symbols", "distinct words", "commonest word", "word length",
              "distinct lines", "line length", "words ending in a symbol", "words said twice", "length")


def statistics(data: bytes, words: list[bytes], distinct: int) -> list[float]:
    """The text's structure, each figure between 0 and 1, in the order of STATISTICS."""
    size, n = max(1, len(data)), max(1, len(words))
    letters = size - len(data.translate(None, _LETTERS))
    symbols = len(data.translate(None, _LETTERS + _DIGITS + _SPACE))
    lines = [x for x in data.split(b"\n") if x]
    commonest = max(Counter(words).values(), default=0)
    return [1.0, (size - len(data.translate(None, _UPPER))) / max(1, letters), (size - len(data.translate(None, _DIGITS))) / size,
            min(1.0, 4 * symbols / size), distinct / n, commonest / n, min(1.0, size / n / 20),
            len(set(lines)) / max(1, len(lines)), min(1.0, size / max(1, len(lines)) / 1000),
            sum(1 for w in words if w[-1] in b"!#$%&*|") / n,
            sum(map(operator.eq, words, words[1:])) / n, min(1.0, np.log1p(len(data)) / 15)]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; a null text has those of an empty one."""
    data = (text or "").encode()
    words = data.split()
    distinct = {w.lower() for w in words}
    crc = zlib.crc32
    hashed = np.fromiter((crc(w) for w in distinct), np.int64, len(distinct)) % WORD_FEATURES
    figures = np.array(statistics(data, words, len(distinct)))
    return (np.concatenate([hashed, WORD_FEATURES + np.arange(len(figures))]),
            np.concatenate([np.full(len(hashed), 1 / np.sqrt(max(1, len(hashed)))), figures]))


class FactorisationMachine:
    """Logistic model with all pairwise interactions of rank ``rank``."""

    def __init__(self, size: int, rank: int = 8, seed: int = 7):
        self.weights = np.zeros(size, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (size, rank)).astype(np.float32)

    def raw(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        starts, index, value = _stack(rows)
        scaled = self.vectors[index] * value[:, None]
        return (np.add.reduceat(self.weights[index] * value, starts)
                + 0.5 * (np.add.reduceat(scaled, starts) ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1))

    def score(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(rows), -30, 30))) if rows else np.zeros(0)

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 5,
            rate: float = 0.1, decay: float = 1e-4, batch: int = 64, seed: int = 7) -> FactorisationMachine:
        """Minimise the log loss with steps that shrink per feature as it is seen more."""
        random = np.random.default_rng(seed)
        seen_w, seen_v = np.full(len(self.weights), 1e-6, np.float32), np.full(self.vectors.shape, 1e-6, np.float32)
        for _ in range(passes):
            for part in np.array_split(random.permutation(len(rows)), max(1, len(rows) // batch)):
                starts, index, value = _stack([rows[i] for i in part])
                owner = np.repeat(np.arange(len(part)), np.diff(np.append(starts, len(index))))
                scaled = self.vectors[index] * value[:, None]
                sums = np.add.reduceat(scaled, starts)
                raw = (np.add.reduceat(self.weights[index] * value, starts)
                       + 0.5 * (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1))
                error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[part]) / len(part)).astype(np.float32)[owner] * value
                order = np.argsort(index, kind="stable")
                first = np.flatnonzero(np.r_[True, np.diff(index[order]) > 0])
                touched = index[order][first]
                grad_w = np.add.reduceat(error[order], first) + decay * self.weights[touched]
                grad_v = np.add.reduceat((error[:, None] * (sums[owner] - scaled))[order], first) + decay * self.vectors[touched]
                seen_w[touched] += grad_w ** 2
                seen_v[touched] += grad_v ** 2
                self.weights[touched] -= rate * grad_w / np.sqrt(seen_w[touched])
                self.vectors[touched] -= rate * grad_v / np.sqrt(seen_v[touched])
        return self


def _stack(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum([0] + [len(i) for i, _ in rows[:-1]])
    return starts, np.concatenate([i for i, _ in rows]), np.concatenate([v for _, v in rows]).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                key: str = "doc_id", text: str = "text", label: str = "quality") -> FactorisationMachine:
    """Fit on about ``training_rows`` labelled documents at most.

    ``labels`` has ``key`` and a 0/1 ``label``; null labels and keys without a
    document are left out. Tasks compute the features; the driver receives
    those of the bounded sample alone. Without any label every text scores 0.5.
    """
    sample = bounded_sample(labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()), training_rows, key)
    chosen = docs.select(key, text).join(F.broadcast(sample.select(key, F.col(label).cast("double").alias("target"))), key)
    found = map_texts(chosen.select(F.col("target"), F.col(text).alias("text")), lambda: _feature_columns,
                      "places array<int>, amounts array<float>", "target").toArrow()
    rows = [(np.asarray(p.values, np.int64), np.asarray(a.values, np.float32)) for p, a in zip(found["places"], found["amounts"])]
    order = sorted(range(len(rows)), key=lambda i: (zlib.crc32(rows[i][0].tobytes()), rows[i][0].tobytes()))
    model = FactorisationMachine(WORD_FEATURES + len(STATISTICS))
    if rows:
        model.fit([rows[i] for i in order], found["target"].to_numpy()[order])
    return model


def _feature_columns(texts: list) -> list[list]:
    rows = [features(t) for t in texts]
    return [[i for i, _ in rows], [v for _, v in rows]]


def score_quality(docs: DataFrame, model: FactorisationMachine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` for every row: how likely its label is 1, from 0 to 1.

    A null text scores like an empty one. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda: lambda texts: [shared.value.score([features(t) for t in texts])], "score double", key, text)


def keep_good(docs: DataFrame, model: FactorisationMachine, threshold: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, lambda: lambda texts: shared.value.score([features(t) for t in texts]) >= threshold, text)
