"""Spelling variants: words one edit apart, grouped under the most frequent form.

A word is a point whose coordinates count its letters. One inserted, deleted or
replaced letter moves that point by at most two, so the variants of a word lie
in a small box around it. K-d trees, one for each word length, find the points
in the box; the order of the letters then settles each pair.

The upper levels of a tree cut the words into cells that fit into a task. They
are laid out on a sample of the words; every word is indexed. A word visits only
the cells that its box touches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmaline.llm.textmap import bounded_sample, slices, stash

# Letters a-z have a coordinate each; the other letters of the Latin-1 range share six.
DIMENSIONS = 32
COORDINATE = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)])

# Words of one length that a task indexes, words that lay out the cells, and points in a leaf.
CELL_WORDS = 20_000
LAYOUT_WORDS = 400_000
LEAF = 64

# Distinct words counted before a task hands its counts on.
COUNTED = 300_000

_LOWEST_BITS = np.uint64(0x0101010101010101)


def count_words(docs: DataFrame, min_letters: int = 7, min_count: int = 2, text: str = "text") -> DataFrame:
    """``word, n``: every word of the texts with its number of occurrences.

    A word is an unbroken run of Latin letters (A-Z and the range from A with
    grave to y with diaeresis), A-Z in lower case. Shorter and rarer ones are
    left out. Null and empty texts hold no words; repeated rows count each time.
    """
    run = re.compile("[a-zÀ-ÿ]{%d,}" % min_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for part in slices(batch, 0):
                for value in part.column(0).to_pylist():
                    if value:
                        # On bytes, lower() changes A-Z alone.
                        found.update(run.findall(value.encode().lower().decode()))
                if len(found) > COUNTED:
                    yield _counts(found)
                    found = Counter()
        yield _counts(found)

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counts(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])


class Points:
    """Words of one length as letters, letter counts and codes to compare them by."""

    def __init__(self, words: list[str]):
        letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)
        self.words, self.letters = words, letters
        counts = np.zeros((len(words), DIMENSIONS), np.uint8)
        for place in range(letters.shape[1]):
            spot = np.arange(len(words)), COORDINATE[letters[:, place]]
            counts[spot] += counts[spot] < 255
        self.counts = counts
        # Two bits a coordinate, one set for one letter and both for more: codes never differ in more bits than counts do.
        bit = np.uint64(1) << np.arange(0, 64, 2, dtype=np.uint64)
        self.code = (counts > 0) @ bit + (counts > 1) @ (bit << np.uint64(1))
        # The first eight letters in one number.
        first = np.zeros((len(words), 8), np.uint8)
        first[:, :letters.shape[1]] = letters[:, :8]
        self.first = first.view(np.uint64).ravel()


@dataclass
class Reach:
    """Words that still reach a box, and how many letters they lack or have to spare on the way there."""

    rows: np.ndarray
    lacks: np.ndarray
    spare: np.ndarray

    @classmethod
    def everywhere(cls, words: int) -> Reach:
        return cls(np.arange(words), np.zeros(words, np.int16), np.zeros(words, np.int16))

    def halves(self, values: np.ndarray, low: int, high: int, most: int, lack: int, spare: int) -> tuple[Reach, Reach]:
        """The words that reach the half with counts up to ``most``, and those that reach the other half.

        ``values`` are the words' counts in the coordinate that is cut; the
        box goes from ``low`` to ``high`` there. ``lack`` and ``spare`` are the
        most letters that an edit may add and take away.
        """
        values = values.astype(np.int16)
        over = self.spare + np.maximum(values - most, 0) - np.maximum(values - high, 0)
        under = self.lacks + np.maximum(most + 1 - values, 0) - np.maximum(low - values, 0)
        down, up = over <= spare, under <= lack
        return Reach(self.rows[down], self.lacks[down], over[down]), Reach(self.rows[up], under[up], self.spare[up])


def _widest_cut(counts: np.ndarray) -> tuple[int, int] | None:
    """The coordinate and count that halve the points best, or None if all are alike."""
    shares = np.array([(counts > most).mean(0) for most in range(4)])
    most, coordinate = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
    return (int(coordinate), int(most)) if 0 < shares[most, coordinate] < 1 else None


def _whole() -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest counts of the box that holds everything."""
    return np.zeros(DIMENSIONS, np.int16), np.full(DIMENSIONS, 255, np.int16)


def _cut_box(low: np.ndarray, high: np.ndarray, at: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The new upper bounds of a box's lower half and the new lower bounds of its upper half."""
    less, more = high.copy(), low.copy()
    less[at], more[at] = most, most + 1
    return less, more


def near_pairs(index: Points, asked: Points) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``index`` and ``asked`` of all words one edit apart.

    The words of ``index`` are as long as those of ``asked`` or one letter longer.
    """
    longer = index.letters.shape[1] > asked.letters.shape[1]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    todo = [(np.arange(len(index.words)), Reach.everywhere(len(asked.words)), *_whole())]
    while todo:
        points, reach, low, high = todo.pop()
        if not len(points) or not len(reach.rows):
            continue
        cut = _widest_cut(index.counts[points]) if len(points) > LEAF else None
        if cut is None:
            for start in range(0, len(points), LEAF):
                found.append(_settle(index, points[start:start + LEAF], asked, reach.rows, longer))
            continue
        at, most = cut
        above = index.counts[points, at] > most
        lower, upper = reach.halves(asked.counts[reach.rows, at], low[at], high[at], most, 1, 0 if longer else 1)
        less, more = _cut_box(low, high, at, most)
        todo += [(points[~above], lower, low, less), (points[above], upper, more, high)]
    left, right = zip(*found)
    return np.concatenate(left), np.concatenate(right)


def _settle(index: Points, i: np.ndarray, asked: Points, q: np.ndarray, longer: bool) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of two small sets of words that are one edit apart."""
    close = np.bitwise_count(index.code[i][:, None] ^ asked.code[q]) <= (1 if longer else 2)
    if not longer:
        # A byte of ``differ`` has its lowest bit set where the letters differ.
        differ = index.first[i][:, None] ^ asked.first[q]
        for shift in (4, 2, 1):
            differ |= differ >> np.uint64(shift)
        close &= np.bitwise_count(differ & _LOWEST_BITS) <= 1
    a, b = np.nonzero(close)
    a, b = i[a], q[b]
    one, other = index.letters[a], asked.letters[b]
    if not longer:
        near = (one != other).sum(1) == 1
    else:
        # Alike up to some letter, and after it once that letter is left out.
        size = other.shape[1]
        ahead, behind = one[:, :-1] != other, one[:, 1:] != other
        first = np.where(ahead.any(1), ahead.argmax(1), size)
        last = np.where(behind.any(1), size - 1 - behind[:, ::-1].argmax(1), -1)
        near = last < first
    return a[near], b[near]


def lay_out_cells(sample: list[str], totals: dict[int, int]) -> dict[int, tuple | int]:
    """For each word length the upper levels of its tree: ``(coordinate, most, lower, upper)`` or a cell's number.

    ``totals`` has the number of words of each length. Trees are cut until
    the sample suggests that a cell holds at most CELL_WORDS.
    """
    numbers = iter(range(1 << 62))
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)

    def cut(counts: np.ndarray, words: float) -> tuple | int:
        at = _widest_cut(counts) if words > CELL_WORDS and len(counts) > 1 else None
        if at is None:
            return next(numbers)
        above = counts[:, at[0]] > at[1]
        share = above.mean()
        return (*at, cut(counts[~above], words * (1 - share)), cut(counts[above], words * share))

    return {size: cut(Points(by_length[size]).counts, total) if size in by_length else next(numbers) for size, total in totals.items()}


def cells_of(words: Points, tree: tuple | int, lack: int, spare: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``words`` and the cells of ``tree`` that edits of so many letters reach; the cell a word lies in for none."""
    rows, cells = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    todo = [(tree, Reach.everywhere(len(words.words)), *_whole())]
    while todo:
        node, reach, low, high = todo.pop()
        if isinstance(node, int):
            rows.append(reach.rows)
            cells.append(np.full(len(reach.rows), node))
            continue
        at, most, under, over = node
        lower, upper = reach.halves(words.counts[reach.rows, at], low[at], high[at], most, lack, spare)
        less, more = _cut_box(low, high, at, most)
        todo += [(under, lower, low, less), (over, upper, more, high)]
    return np.concatenate(rows), np.concatenate(cells)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near_n, near``: how many near words each word has, and the most frequent one with its count.

    ``words`` has distinct ``word`` of Latin-1 letters and ``n``. Of equally
    frequent near words the first in code-point order is taken. Words without
    near words are left out. A cell that cannot be cut further, as its words
    have the same letters, is split by a hash and searched part by part.
    """
    spark = words.sparkSession
    totals = {r["size"]: r["total"] for r in words.groupBy(F.length("word").alias("size")).agg(F.count("*").alias("total")).collect()}
    sample = [r["word"] for r in bounded_sample(words, LAYOUT_WORDS, "word").select("word").collect()]
    trees = spark.sparkContext.broadcast(lay_out_cells(sample, totals))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, points in _by_length(batch.column(0)):
                size = points.letters.shape[1]
                for asks, length, lack, spare in ((False, size, 0, 0), (True, size, 1, 1), (True, size + 1, 1, 0)):
                    if length in trees.value:
                        found, cells = cells_of(points, trees.value[length], lack, spare)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(cells, pa.int64()), pa.array(np.full(len(cells), asks)), *batch.take(pa.array(rows[found])).columns],
                            names=["cell", "asks", "word", "n"])

    visits = stash(words.select("word", "n").mapInArrow(visit, "cell long, asks boolean, word string, n long"), "spelling-cells")
    parts = visits.where("not asks").groupBy("cell").agg(F.ceil(F.count("*") / F.lit(2 * CELL_WORDS)).cast("int").alias("parts"))
    part = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")))
    dealt = visits.join(parts, "cell").select("cell", F.explode(part).alias("part"), "asks", "word", "n")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(totals.values()) // CELL_WORDS)
    found = (dealt.repartition(tasks, "cell", "part").sortWithinPartitions("cell", "part", "asks")
             .mapInArrow(_search, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.order")).alias("near_n"), F.col("best.near").alias("near"))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, Points]]:
    """The words of each length with their places."""
    texts = np.array(words.to_pylist(), object)
    sizes = np.array([len(t) for t in texts], np.int64)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, Points(texts[rows].tolist())


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each part of a cell. Its own words come first, then those that ask, some at a time."""
    place, own, index = None, [], None
    for batch in batches:
        marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in range(3)], 1)
        edges = [0, *(np.flatnonzero((np.diff(marks, axis=0) != 0).any(1)) + 1).tolist(), len(marks)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if place != (place := tuple(marks[start, :2])):
                own, index = [], None
            part = batch.slice(start, end - start)
            if not marks[start, 2]:
                own.append(part)
                continue
            if not own:  # the hash left this part empty
                continue
            if index is None:
                index = Points([w for p in own for w in p.column(3).to_pylist()])
                index_n = np.concatenate([p.column(4).to_numpy() for p in own])
            asked_n = part.column(4).to_numpy()
            for rows, asked in _by_length(part.column(3)):
                i, q = near_pairs(index, asked)
                yield _best(asked.words, q, index.words, i, index_n)
                # Words of one length ask for each other; a longer word is only asked for.
                if index.letters.shape[1] > asked.letters.shape[1]:
                    yield _best(index.words, i, asked.words, q, asked_n[rows])


def _best(words: list[str], at: np.ndarray, others: list[str], other: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """For each of ``words`` in the pairs ``at``-``other``: how many others there are, and the most frequent of them."""
    names = np.array(others, object)
    rank = np.empty(len(names), np.int64)
    rank[np.argsort(names)] = np.arange(len(names))
    order = np.lexsort((rank[other], -n[other], at))
    at, other = at[order], other[order]
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return pa.RecordBatch.from_arrays(
        [pa.array([words[k] for k in at[first].tolist()], pa.string()), pa.array(np.diff(np.r_[first, len(at)]), pa.int64()),
         pa.array(n[other[first]], pa.int64()), pa.array(names[other[first]].tolist(), pa.string())],
        names=["word", "n_near", "near_n", "near"])


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words``.

    ``form`` is the most frequent near word if it occurs at least ``ratio``
    times as often as the word itself, else null. ``root`` is where following
    the forms ends, the word itself if it has none. Counts grow by ``ratio``
    from form to form, so a chain is never a circle and always short.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    words = stash(words.select("word", "n"), "words")
    follows = F.col("near_n") >= ratio * F.col("n")
    named = stash(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, F.col("near")).alias("form"), F.when(follows, F.col("near_n")).alias("form_n")), "forms")
    roots = named.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stash(roots.join(onward, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            break
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
