"""Figures for every shared beginning of conversations, from an Euler tour of their prefix trie.

A node of the trie is a sequence of turns with which at least one conversation
starts. A tour walks the trie depth-first and passes an enter and an exit arc of
every node. Each arc only knows the next one; by jumping ahead in ever longer
steps all arcs learn their position at once. What lies below a node is then the
difference of two running totals along the tour, however deep the trie is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmaline.llm.textmap import stash

# Consecutive rows that one task adds up, and groups into which the children of a node are dealt.
BLOCK = 100_000
FAMILIES = 1_024

# Characters between words.
WORD = r"[^\\x20\\x09-\\x0D]+"


def running(rows: DataFrame, group: list[str], order: str, columns: list[str], total: Callable[[str], Column] = F.sum,
            add: Callable[[Column, Column], Column] = Column.__add__) -> DataFrame:
    """``rows`` with ``columns`` replaced by their running totals within ``group``, in order of ``order``.

    The column ``block`` cuts a group into consecutive parts. Each part is
    added up by itself and then raised by what the parts before it hold, so no
    task sees a whole group. ``rows`` should be stored, as it is read twice.
    """
    inside = Window.partitionBy(*group, "block").orderBy(order)
    ahead = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*group, "block").agg(*(total(c).alias(c) for c in columns))
    before = parts.select(*group, "block", *(total(c).over(ahead).alias(f"{c}_before") for c in columns)).where(F.col(f"{columns[0]}_before").isNotNull())
    return rows.join(before, [*group, "block"], "left").select(
        *(c for c in rows.columns if c not in [*columns, "block"]),
        *(add(total(c).over(inside), F.coalesce(f"{c}_before", F.lit(0))).alias(c) for c in columns))


def number_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """``conversation, n, role, text``: the turns of every conversation numbered from 1.

    Turns are ordered by ``turn``, nulls first, then role and text; a null role
    or text is empty and repeated rows are turns of their own. Rows without a
    conversation are left out.
    """
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("conversation"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Ranges are laid out by the texts' beginnings, as their bounds pass through the driver.
    ordered = rows.repartitionByRange("conversation", "turn", "role", F.substring("text", 1, 40)).sortWithinPartitions("conversation", "turn", "role", "text")
    stored = stash(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-turns")
    return running(stored.drop("turn").withColumn("block", F.shiftright("at", 33)).withColumn("n", F.lit(1).cast("long")), ["conversation"], "at", ["n"]).select(
        "conversation", "n", "role", "text")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``turns`` has ``key, turn, role, text``, see ``number_turns``;
    ``conversations`` names in its column ``key`` further ones, without turns.
    Keys are whole numbers. Columns: ``conv_id``, the smallest conversation
    that begins like this; ``depth`` in turns; ``parent_conv_id``; ``n_convs``
    that begin like this; ``n_children``; ``n_leaves``, nodes without children
    from here on; ``saved_tokens``, words that need not be repeated if each
    node from here on is kept once; ``ends_sha256``, a digest of the
    conversations that end here. Without conversations there are no nodes.
    """
    numbered = number_turns(turns, key)
    said = stash(numbered.select(
        "conversation", F.col("n").alias("depth"), F.shiftright(F.col("n") - 1, 16).alias("block"), F.expr(f"regexp_count(text, '{WORD}')").alias("words"),
        *(F.xxhash64(F.lit(seed), "n", "role", "text").alias(name) for seed, name in enumerate(("own_a", "own_b")))), "turn-names")
    # A beginning is named by all of its numbered turns together; without the last one that gives the parent's name.
    named = said.withColumns({"a": F.col("own_a"), "b": F.col("own_b")})
    begun = stash(running(named, ["conversation"], "depth", ["a", "b"], F.bit_xor, Column.bitwiseXOR).select(
        "conversation", "depth", "words", _name(F.col("a"), F.col("b")).alias("node"),
        _name(F.col("a").bitwiseXOR(F.col("own_a")), F.col("b").bitwiseXOR(F.col("own_b"))).alias("parent")), "beginnings")

    ids = begun.select("conversation")
    if conversations is not None:
        ids = ids.union(conversations.select(key).where(F.col(key).isNotNull()))
    last = begun.groupBy("conversation").agg(F.max_by("node", "depth").alias("node"))
    ends = stash(ids.distinct().join(last, "conversation", "left").select("conversation", F.coalesce("node", _root()).alias("node")), "ends")
    root = ends.agg(F.min("conversation").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        _root().alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"), "n_convs", F.lit(0).cast("long").alias("saved"))
    nodes = stash(begun.groupBy("node").agg(
        F.min("conversation").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.count("*").alias("n_convs"),
        ((F.count("*") - 1) * F.first("words")).alias("saved")).union(root), "trie-nodes")

    linked = stash(link_siblings(nodes), "trie-links")
    below = totals_below(linked)
    return linked.join(below, "node").join(_end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _root() -> Column:
    """The root's name. A name is 16 bytes; one more makes it an arc's."""
    return F.unhex(F.lit("00" * 16))


def _name(a: Column, b: Column) -> Column:
    return F.unhex(F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0")))


def link_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``first_child, next_sibling, n_children, parent_conv_id``.

    The children of a node are dealt into families by a hash of their names.
    A family is put in order by itself and followed by the next one, so a
    node may have any number of children.
    """
    children = nodes.where("parent is not null").select("node", "parent", F.pmod(F.xxhash64("node"), F.lit(FAMILIES)).alias("family"))
    families = stash(children.groupBy("parent", "family").agg(F.min("node").alias("first"), F.count("*").alias("children")), "families")
    parents = families.groupBy(F.col("parent").alias("node")).agg(F.min_by("first", "family").alias("first_child"), F.sum("children").alias("n_children"))
    ahead = (families.withColumn("next_family", F.lead("first").over(Window.partitionBy("parent").orderBy("family")))
             .join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
             .select("parent", "family", "next_family", "parent_conv_id"))
    sibling = F.lead("node").over(Window.partitionBy("parent", "family").orderBy("node"))
    placed = children.join(ahead, ["parent", "family"]).select("node", "parent_conv_id", F.coalesce(sibling, "next_family").alias("next_sibling"))
    return nodes.join(placed, "node", "left").join(parents, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))


def _enter(node: str) -> Column:
    return F.concat(node, F.unhex(F.lit("00")))


def _leave(node: str) -> Column:
    return F.concat(node, F.unhex(F.lit("01")))


def rank_list(links: DataFrame) -> DataFrame:
    """``item, steps``: how many steps each item of a linked list is from its end.

    ``links`` has distinct ``item`` and ``next``, which is null for the last.
    In each round every item jumps four times as far as before, by asking the
    items it gets to how far they have come. No item is asked by two others
    but the last ones, which have arrived and ask no more.
    """
    far = stash(links.select("item", "next", F.col("next").isNotNull().cast("long").alias("steps")), "list")
    for _ in range(math.ceil(math.log(max(far.count(), 2), 4))):
        step, jumped = far.select(F.col("item").alias("at"), F.col("next").alias("onward"), F.col("steps").alias("more")), far
        for _ in range(3):
            # Items that have arrived match nothing, each by a key of its own.
            jumped = (jumped.withColumn("at", F.coalesce("next", F.concat("item", F.lit(b"\xff")))).join(step, "at", "left")
                      .select("item", F.col("onward").alias("next"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")))
        far = stash(jumped, "list")
    return far.select("item", "steps")


def totals_below(linked: DataFrame) -> DataFrame:
    """``node, n_leaves, saved_tokens``: what each node and all below it hold, by running totals along the tour."""
    arcs = linked.select("node", F.explode(F.array(
        F.struct(_enter("node").alias("item"), F.coalesce(_enter("first_child"), _leave("node")).alias("next")),
        F.struct(_leave("node").alias("item"), F.coalesce(_enter("next_sibling"), _leave("parent")).alias("next")))).alias("arc")).select("arc.item", "arc.next")
    position = rank_list(arcs).select(F.substring("item", 1, 16).alias("node"), (F.substring("item", 17, 1) == F.unhex(F.lit("00"))).alias("enters"), "steps")
    # From the tour's end, a node's exit comes first and its entry last.
    leaf, saved = (F.col("n_children") == 0).cast("long"), F.col("saved")
    held = position.join(linked.select("node", leaf.alias("leaf"), saved.alias("saved")), "node").select(
        "node", "enters", "steps", F.floor(F.col("steps") / BLOCK).alias("block"),
        *(F.when(F.col("enters"), F.col(c)).otherwise(0).alias(c) for c in ("leaf", "saved")))
    along = running(stash(held, "tour"), [], "steps", ["leaf", "saved"])
    return along.groupBy("node").agg(*(F.sum(F.when(F.col("enters"), F.col(c)).otherwise(-F.col(c))).alias(name)
                                       for c, name in (("leaf", "n_leaves"), ("saved", "saved_tokens"))))


def _end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the conversations that end at a node, ascending, with commas between.

    The numbers of up to 4,096 neighbouring conversations are joined first; a
    node that very many end at then takes few rows, hashed as they come.
    """
    part = F.shiftright("conversation", 12)
    joined = ends.groupBy("node", part.alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conversation")), ",").alias("text"))
    return joined.repartition("node").sortWithinPartitions("node", "part").select("node", "text").mapInArrow(_hash_runs, "node binary, ends_sha256 string")


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node = digest = None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d.hexdigest() for _, d in done], pa.string())],
                                          names=["node", "ends_sha256"])

    for batch in batches:
        done = []
        for at, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if at == node:
                digest.update(f",{text}".encode())
                continue
            if node is not None:
                done.append((node, digest))
            node, digest = at, hashlib.sha256(text.encode())
        yield rows(done)
    if node is not None:
        yield rows([(node, digest)])
