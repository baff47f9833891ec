"""Language identification with bit-sliced Bloom filters of n-grams.

Every language has a Bloom filter of the n-grams typical of it. The filters
lie side by side: one table word holds the same bit of all filters, so three
look-ups and two ANDs give the set of all languages that contain an n-gram.
A text's language is the one that contains the largest share of its n-grams,
after taking off what its filter would claim by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmaline.llm.textmap import bounded_sample, map_texts, slices

# Labelled texts the filters are built from at most (about; see bounded_sample).
TRAINING_ROWS = 12_000

# N-grams kept per language, the most frequent first.
PROFILE = 40_000

ORDER = 4
SLOTS = 1 << 20
HASHES = 3
UNKNOWN = "und"

# An n-gram belongs to a language if it is at least this often as frequent there as where it is most frequent.
SHARE = 0.3


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of letters and spaces, and where each text's begin."""
    pad = " " * ORDER
    codes = np.frombuffer("".join([x for t in texts for x in (pad, t.lower())] + [pad]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes = np.where((codes >= 97) & (codes <= 122) | (codes >= 170), codes, np.uint64(32))
    grams = np.zeros(len(codes) - ORDER + 1, np.uint64)
    for k in range(ORDER):
        grams = (grams + codes[k:len(codes) - ORDER + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    sizes = np.array([len(t.lower()) + ORDER for t in texts], np.int64)
    return grams, np.cumsum(sizes) - sizes


class LanguageFilters:
    """The filters of up to 64 languages in each word of a table."""

    def __init__(self, grams: dict[str, np.ndarray], common: str):
        self.languages, self.common = sorted(grams), common
        self.table = np.zeros((-(-len(grams) // 64), SLOTS), np.uint64)
        for i, language in enumerate(self.languages):
            for slots in self._slots(grams[language]):
                self.table[i // 64, slots] |= np.uint64(1) << np.uint64(i % 64)
        filled = [self._bits(i, self.table).mean() for i in range(len(self.languages))]
        self.by_chance = np.array(filled) ** HASHES

    @staticmethod
    def _slots(grams: np.ndarray) -> list[np.ndarray]:
        return [(grams * np.uint64(2 * k + 0xD6E8FEB86659FD93) >> np.uint64(44)).astype(np.int64) for k in range(HASHES)]

    @staticmethod
    def _bits(language: int, masks: np.ndarray) -> np.ndarray:
        return (masks[language // 64] >> np.uint64(language % 64)) & np.uint64(1)

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """Which languages contain each n-gram, as bits."""
        first, *others = self._slots(grams)
        found = self.table[:, first]
        for slots in others:
            found &= self.table[:, slots]
        return found

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how clear it is; UNKNOWN and 0 without letters."""
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not lettered or not self.languages:
            return names, scores
        grams, starts = _ngrams([texts[i] for i in lettered])
        masks = self.masks(grams)
        sizes = np.diff(np.append(starts, len(grams)))
        counts = np.stack([np.add.reduceat(self._bits(i, masks), starts) for i in range(len(self.languages))], axis=1)
        shares = np.maximum((counts / sizes[:, None] - self.by_chance) / (1 - self.by_chance), 0)
        best, total = shares.argmax(axis=1), shares.sum(axis=1)
        for i, k, share, whole in zip(lettered, best.tolist(), shares.max(axis=1), total):
            names[i] = self.languages[k] if whole > 0 else self.common
            scores[i] = share / whole if whole > 0 else 0.0
        return names, scores


def fit_filters(docs: DataFrame, training_rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text",
                language: str = "lang") -> LanguageFilters:
    """Build the filters from about ``training_rows`` texts with a known language at most."""
    known = docs.where(F.col(language).isNotNull())
    # The sample is chosen by key before its texts are read.
    chosen = bounded_sample(known.select(key, language, text), training_rows, key).select(language, text)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                names = np.array(part.column(0).to_pylist(), object)
                texts = np.array([t or "" for t in part.column(1).to_pylist()], object)
                for name in sorted(set(names)):
                    grams, n = np.unique(_ngrams(texts[names == name].tolist())[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                                                     names=["language", "gram", "n"])

    counts = chosen.mapInArrow(run, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    often = counts.join(F.broadcast(totals), "language").withColumn("often", F.col("n") / F.col("total"))
    most = often.groupBy("gram").agg(F.max("often").alias("most"))
    typical = often.join(most, "gram").where((F.col("often") >= SHARE * F.col("most")) & (F.col("n") > 1))
    sizes = {r.language: r.total for r in totals.collect()}
    profiles = {name: typical.where(F.col("language") == name).orderBy(F.desc("often"), "gram").limit(PROFILE).select("gram").toArrow()["gram"]
                .to_numpy().astype(np.uint64) for name in sizes}
    return LanguageFilters(profiles, max(sizes, key=lambda name: (sizes[name], name), default=UNKNOWN))


def identify_languages(docs: DataFrame, filters: LanguageFilters, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, language, score`` for every row.

    ``score`` is the language's part of all languages' corrected shares, 0 to
    1. A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    return map_texts(docs, lambda: lambda texts: list(shared.value.identify(texts)), "language string, score double", key, text)
