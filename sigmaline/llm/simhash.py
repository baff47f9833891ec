"""SimHash fingerprints and exact near-duplicate groups by a Gray-order index.

Every distinct 64-bit fingerprint is filed under upper nodes: bit patterns
under a mask that all fingerprints below the node share. The masks are the
pairs of five bit blocks, and two fingerprints at most three bits apart agree
on at least two of the blocks, so they meet below some node. Below an upper
node fingerprints stand in Gray-code order, where neighbours differ in few
bits; runs of them form a tree of inner nodes, each with the pattern and mask
its members share. A search compares nodes, counts the differing shared bits
and drops both groups at once when the count exceeds the limit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmaline.llm.components import connected_components, star_links
from sigmaline.llm.textmap import map_texts, stash

# Fingerprints in one leaf run that travels as a row, and children of an inner node.
RUN = 1024
FAN = 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text: bit i is set if over half of the shingle hashes have it.

    Words are split at ASCII white space after lower-casing A-Z; shingles
    repeat as often as they occur. A text with fewer words is one shingle;
    a text with none has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, 42) for s in shingles]), np.uint8).reshape(-1, 8)
    votes = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Place of each pattern in the reflected Gray code."""
    rank = bits.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(bits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pattern and mask of the shared bits per node, leaves first."""
    levels = [(bits, np.full(len(bits), ~np.uint64(0)))]
    ones, any_one = bits, bits
    while len(ones) > 1:
        starts = np.arange(0, len(ones), FAN)
        ones, any_one = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(any_one, starts)
        levels.append((ones, ~(ones ^ any_one)))
    return levels


def _descend(nodes: np.ndarray, level: int, levels: list) -> tuple[np.ndarray, np.ndarray]:
    """Children at ``level`` of each node one level up, and how many each has."""
    if level >= len(levels) - 1:
        return nodes, np.ones(len(nodes), np.int64)
    first = nodes * FAN
    counts = np.minimum(first + FAN, len(levels[level][0])) - first
    return first, counts


def near_pairs(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(i, j)`` with ``left[i]`` and ``right[j]`` at most ``distance`` bits apart.

    Both lists must be in Gray order. Walks two trees of inner nodes down from
    their roots together and drops a pair of groups once the bits they share
    already differ too often.
    """
    a, b = _levels(left), _levels(right)
    i = j = np.zeros(min(1, len(left), len(right)), np.int64)
    for level in range(max(len(a), len(b)) - 1, -1, -1):
        (first_i, n_i), (first_j, n_j) = _descend(i, level, a), _descend(j, level, b)
        total = n_i * n_j
        pair = np.repeat(np.arange(len(total)), total)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(total) - total, total)
        i, j = first_i[pair] + place // n_j[pair], first_j[pair] + place % n_j[pair]
        (bits_a, mask_a), (bits_b, mask_b) = a[min(level, len(a) - 1)], b[min(level, len(b) - 1)]
        near = np.bitwise_count((bits_a[i] ^ bits_b[j]) & mask_a[i] & mask_b[j]) <= distance
        i, j = i[near], j[near]
    return i, j


def block_masks(distance: int) -> list[int]:
    """Masks of the upper nodes: all pairs of ``distance + 2`` blocks of the 64 bits."""
    edges = [round(64 * k / (distance + 2)) for k in range(distance + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that join fingerprints at most ``distance`` bits apart.

    ``prints`` has one row per distinct fingerprint: ``bits`` (bigint) and
    ``id``. The links connect exactly the fingerprints that a comparison of
    all pairs would connect, with at most one link per fingerprint and run.
    """
    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    masks = F.array(*(F.lit(signed(m)).cast("long") for m in block_masks(distance)))
    filed = prints.select("bits", "id", F.posexplode(masks).alias("node", "mask")).select(
        "node", F.col("bits").bitwiseAND(F.col("mask")).alias("pattern"), _gray_rank_column("bits").alias("rank"), "bits", "id")
    # Range partitions cut a hot upper node by Gray rank, so no task gets it whole.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = filed.repartitionByRange(parts, "node", "pattern", "rank").sortWithinPartitions("node", "pattern", "rank")
    runs = stash(ordered.select("node", "pattern", "bits", "id").mapInArrow(
        lambda batches: _runs(batches, distance), "a long, b long, node int, pattern long, run long, ones long, same long, bits binary, ids binary"),
        "runs")
    inside = runs.where("a is not null").select("a", "b")
    # Only upper nodes that hold several runs have pairs left to compare.
    left, right = (runs.where("a is null").select("node", "pattern", *(F.col(c).alias(f"{c}_{side}") for c in ("run", "ones", "same", "bits", "ids")))
                   for side in ("l", "r"))
    across = (left.join(right, ["node", "pattern"])
              .where("run_l < run_r and bit_count((ones_l ^ ones_r) & same_l & same_r) <= " + str(int(distance)))
              .select("bits_l", "ids_l", "bits_r", "ids_r")
              .mapInArrow(lambda batches: _across(batches, distance), "a long, b long"))
    return inside.union(across)


def _gray_rank_column(name: str):
    rank = F.col(name)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    # Ranks are unsigned; flipping the top bit makes them sort as signed numbers.
    return rank.bitwiseXOR(F.lit(-(1 << 63)).cast("long"))


def _runs(batches, distance: int):
    """Links inside each run of an upper node, and the runs that have others beside them.

    Rows come sorted, so an upper node's fingerprints are consecutive. Runs at
    either end of a partition may go on in the next one and are always kept.
    """
    names = ("a", "b", "node", "pattern", "run", "ones", "same", "bits", "ids")
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    schema = pa.schema(list(zip(names, types)))
    held = None
    first = True

    def emit(node, pattern, bits, ids, last):
        nonlocal first
        change = np.flatnonzero((node[1:] != node[:-1]) | (pattern[1:] != pattern[:-1])) + 1
        starts, ends = np.r_[0, change], np.r_[change, len(node)]
        rows = {n: [] for n in names}
        links_a, links_b = [], []
        several = ends - starts > 1
        edge = np.zeros(len(starts), bool)
        edge[0], edge[-1] = first, last
        first = False
        for s, e, at_edge in zip(starts[several | edge], ends[several | edge], edge[several | edge]):
            for x in range(s, e, RUN):
                y = min(x + RUN, e)
                if y - x > 1:
                    i, j = near_pairs(bits[x:y], bits[x:y], distance)
                    up = i < j
                    a, b = star_links(i[up], j[up], ids[x:y])
                    links_a.append(a)
                    links_b.append(b)
                if at_edge or e - s > RUN:
                    ones, any_one = np.bitwise_and.reduce(bits[x:y]), np.bitwise_or.reduce(bits[x:y])
                    for name, value in zip(names[2:], (node[x], pattern[x], ids[x], ones.astype(np.int64), (~(ones ^ any_one)).astype(np.int64),
                                                       bits[x:y].tobytes(), ids[x:y].tobytes())):
                        rows[name].append(value)
        if links_a:
            a, b = np.concatenate(links_a), np.concatenate(links_b)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *(pa.nulls(len(a), t) for t in types[2:])], schema=schema)
        if rows["node"]:
            n = len(rows["node"])
            yield pa.RecordBatch.from_arrays([pa.nulls(n, pa.int64())] * 2 + [pa.array(rows[c], t) for c, t in zip(names[2:], types[2:])], schema=schema)

    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in range(4)]
        columns[2] = columns[2].astype(np.uint64)
        if held is not None:
            columns = [np.concatenate(x) for x in zip(held, columns)]
        node, pattern = columns[:2]
        # The last upper node may go on in the next batch: keep its last runs back.
        same = (node == node[-1]) & (pattern == pattern[-1])
        start = len(node) - int(same.sum())
        if start:
            yield from emit(*(c[:start] for c in columns), False)
        held = [c[start:] for c in columns]
    if held is not None and len(held[0]):
        yield from emit(*held, True)


def _across(batches, distance: int):
    """Links between two runs of one upper node."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    for batch in batches:
        for row in range(batch.num_rows):
            bits_l, ids_l, bits_r, ids_r = (np.frombuffer(batch.column(c)[row].as_py(), kind) for c, kind in
                                            enumerate((np.uint64, np.int64, np.uint64, np.int64)))
            i, j = near_pairs(bits_l, bits_r, distance)
            a, b = star_links(i, j + len(ids_l), np.concatenate([ids_l, ids_r]))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)


def near_duplicate_groups(docs: DataFrame, words: int = 3, distance: int = 3,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, bits, component_id`` per document.

    ``bits`` is the fingerprint as a signed bigint; ``component_id`` is the
    smallest key reachable over fingerprints at most ``distance`` bits apart,
    the document itself included. Copies share a fingerprint and count as
    linked. A null or wordless text has fingerprint 0 and links like any
    other. ``key`` must be an integer; rows with a null key keep a null
    component unless another row has their fingerprint.
    """
    def make():
        return lambda texts: [np.array([fingerprint(t, words) for t in texts], np.uint64).astype(np.int64)]

    prints = stash(map_texts(docs, make, "bits long", key, text), "fingerprints")
    distinct = stash(prints.groupBy("bits").agg(F.min(key).cast("long").alias("id")).where("id is not null"), "distinct")
    joined = connected_components(near_links(distinct, distance))
    groups = distinct.join(joined, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "bits", "left").select(key, "bits", "component_id")
