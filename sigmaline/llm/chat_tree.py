"""Conversations as a prefix tree of turns, each shared turn emitted once.

Conversations that begin alike share the nodes of their common turns. All nodes
are laid out in one depth-first sequence of tokens. Every node carries the
position of its first token in its own conversation and the intervals of the
sequence that its tokens may attend to: its ancestors. A model trained on the
sequence so reads each conversation as if it stood alone.

Sorted by the names of their turns, conversations come in depth-first order, and
each shares its first turns with the one before it. A task walks its range of
them with the current path as a stack, so shared turns are never joined to the
conversations below them.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmaline.llm.textmap import parts, stash

# Hexadecimal digits that name a turn among all that can follow the same turns.
STEP = 24

# Turns by which ranges of conversations are laid out.
RANGE_TURNS = 32

# Conversations or nodes unpacked at a time.
ROWS = 200

SPANS = "array<struct<start:long,end:long>>"
NODE_DDL = f"part int, at long, depth int, start long, end long, position long, attends {SPANS}, tokens array<int>, trained {SPANS}, opens boolean, path string"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# Control strings of this and other usual chat templates; texts may hold them as plain words.
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")


def escape(text: str) -> str:
    """Put a backslash into every control string, so that none is left; see ``unescape``."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """Opening mark, text and closing mark of a turn."""
    return f"<|turn|>{escape(role)}<|text|>", escape(text), "<|end|>"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    turns = formatted.split("<|end|>")[:-1]
    return [tuple(map(unescape, turn.removeprefix("<|turn|>").split("<|text|>"))) for turn in turns]


def build_tree(turns: DataFrame, tokenizer_path: str, trained_role: str = "assistant", key: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """The tree's nodes and the node at which each conversation ends.

    ``turns`` has ``key, turn, role, text``. Rows of a conversation are
    ordered by turn, then role and text, nulls first; a null role or text is
    empty and repeated rows are turns of their own.

    Nodes: ``start`` and ``end`` in the token sequence, ``depth`` in turns,
    ``position`` of the first token, ``attends`` (intervals of the sequence,
    merged where they touch), ``tokens``, ``trained`` (intervals of the node's
    tokens that the loss counts: the texts of ``trained_role``) and ``node``,
    a name where conversations end. They come in parts, each in order of
    ``at``. A part begins with the nodes above its first one; these are
    ``repeated``, as the sequence has them already, and let each part be read
    by itself. Ends: ``key, node``. The tokenizer must be able to give texts
    back exactly, as byte-level ones do.
    """
    spark = turns.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    text = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy(F.col(key)).agg(F.sort_array(F.collect_list(text)).alias("turns"))
    name = F.transform("turns", lambda t: F.substring(F.md5(F.concat(F.length(t.role).cast("string"), F.lit(" "), t.role, t.text)), 1, STEP))
    whole = stash(gathered.withColumn("path", F.array_join(name, "")), "conversations")
    ordered = (whole.groupBy("path").agg(F.first("turns").alias("turns"))
               .repartitionByRange(F.substring("path", 1, STEP * RANGE_TURNS)).sortWithinPartitions("path"))
    laid = stash(ordered.mapInArrow(lambda batches: _lay_out(batches, definition.value, trained_role), NODE_DDL), "laid")
    moves = spark.sparkContext.broadcast(_moves(laid))
    placed = laid.mapInArrow(lambda batches: _place(batches, moves.value), f"{NODE_DDL}, repeated boolean")
    nodes = stash(placed.withColumn("node", F.md5("path")).drop("opens", "path"), "nodes")
    return nodes, whole.select(key, F.md5("path").alias("node"))


def _common_turns(path: str, other: str) -> int:
    """How many turns two conversations share at their beginning."""
    return len(os.path.commonprefix([path, other])) // STEP


def _joined(spans: tuple, start: int, end: int) -> tuple:
    """``spans`` and one more after them, merged where they touch."""
    if spans and spans[-1][1] == start:
        return (*spans[:-1], (spans[-1][0], end))
    return (*spans, (start, end)) if end > start else spans


def _lay_out(batches: Iterator[pa.RecordBatch], definition: str, trained_role: str) -> Iterator[pa.RecordBatch]:
    """The nodes of a range of sorted conversations, placed as if the sequence began here.

    Marks and texts are encoded apart, so the loss ends exactly at a text.
    """
    tokenizer = _tokenizer(definition)
    before, opens = "", True
    # For each turn of the current path: all intervals up to it, and the position after it.
    stack: list[tuple[tuple, int]] = []
    at = number = 0
    for batch in (part for whole in batches for part in parts(whole, ROWS)):
        rows, new = [], []
        for path, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            shared = _common_turns(before, path)
            new.append((path, shared, turns[shared:]))
            before = path
        pieces = [p for _, _, turns in new for turn in turns for p in turn_parts(turn["role"], turn["text"])]
        ids = iter([x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])
        for path, shared, turns in new:
            del stack[shared:]
            for left, turn in enumerate(turns, 1 - len(turns)):
                mark, said, close = next(ids), next(ids), next(ids)
                end = at + len(mark) + len(said) + len(close)
                above, position = stack[-1] if stack else ((), 0)
                trained = [{"start": len(mark), "end": len(mark) + len(said)}] if turn["role"] == trained_role else []
                rows.append((TaskContext.get().partitionId(), number, len(stack) + 1, at, end, position, _listed(above),
                             mark + said + close, trained, opens, None if left else path))
                stack.append((_joined(above, at, end), position + end - at))
                at, number = end, number + 1
            opens = False
        yield _nodes(rows)


def _listed(spans: tuple) -> list[dict]:
    return [{"start": a, "end": b} for a, b in spans]


def _nodes(rows: list[tuple]) -> pa.RecordBatch:
    types = {"part": pa.int32(), "at": pa.int64(), "depth": pa.int32(), "start": pa.int64(), "end": pa.int64(), "position": pa.int64(),
             "attends": _SPANS, "tokens": pa.list_(pa.int32()), "trained": _SPANS, "opens": pa.bool_(), "path": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate(types.values())], names=list(types))


def _moves(laid: DataFrame) -> dict[int, tuple[int, int, tuple]]:
    """For each part: how far it moves, how many tokens at its start are repeated, and where the sequence has those.

    The driver sees one conversation from either end of each part.
    """
    first = {}
    for r in laid.where("opens").select("part", "depth", "path", (F.col("end") - F.col("start")).alias("size")).orderBy("part", "depth").collect():
        sizes, _ = first.get(r["part"], ([], None))
        first[r["part"]] = (sizes + [r["size"]], r["path"])
    last = laid.groupBy("part").agg(F.max("end").alias("total"), F.max_by(F.struct("path", "attends", "start", "end"), "at").alias("last"))
    moves, before, path, spans = {}, 0, "", ()
    for r in last.orderBy("part").collect():
        sizes, opening = first[r["part"]]
        repeated = sum(sizes[:_common_turns(path, opening)])
        moves[r["part"]] = move = (before - repeated, repeated, spans)
        path, spans = r["last"]["path"], _moved([*((s["start"], s["end"]) for s in r["last"]["attends"]), (r["last"]["start"], r["last"]["end"])], *move)
        before += r["total"] - repeated
    return moves


def _moved(spans: list[tuple[int, int]], shift: int, repeated: int, known: tuple) -> tuple:
    """Intervals of a part as intervals of the sequence; ``known`` holds its first ``repeated`` tokens."""
    out: tuple = ()
    for start, end in spans:
        at = 0
        for a, b in known if start < repeated else ():
            low, high = max(start, at), min(end, repeated, at + b - a)
            if low < high:
                out = _joined(out, a + low - at, a + high - at)
            at += b - a
        if end > repeated:
            out = _joined(out, max(start, repeated) + shift, end + shift)
    return out


def _place(batches: Iterator[pa.RecordBatch], moves: dict[int, tuple[int, int, tuple]]) -> Iterator[pa.RecordBatch]:
    """Nodes with their final places; those that repeat a node of an earlier part are marked."""
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        start, end, attends, repeated = [], [], [], []
        for part, a, b, above in zip(*(columns[c].to_pylist() for c in ("part", "start", "end", "attends"))):
            (first, last), = _moved([(a, b)], *moves[part])
            start.append(first)
            end.append(last)
            attends.append(_listed(_moved([(s["start"], s["end"]) for s in above], *moves[part])))
            repeated.append(a < moves[part][1])
        columns |= {"start": pa.array(start, pa.int64()), "end": pa.array(end, pa.int64()), "attends": pa.array(attends, _SPANS),
                    "repeated": pa.array(repeated, pa.bool_())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _tokenizer(definition: str):
    # A task has one core; more threads only take memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def read_back(nodes: DataFrame, tokenizer_path: str, columns: str = "formatted string, trained array<string>",
              tell: Callable[[str, list[str]], tuple] = lambda formatted, trained: (formatted, trained)) -> DataFrame:
    """``node`` and ``columns`` for every node at which conversations end, from the tokens on its path.

    ``tell`` gets the conversation as formatted text and the unescaped texts
    under the loss, and returns a value for each of ``columns``. Each node is
    decoded once in its part.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = nodes.sparkSession.sparkContext.broadcast(file.read())
    schema = nodes.sparkSession.createDataFrame([], f"node string, {columns}").schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        tokenizer, fields = _tokenizer(definition.value), to_arrow_schema(schema)
        said: list[str] = []
        trained: list[list[str]] = []
        for batch in (part for whole in batches for part in parts(whole, ROWS)):
            rows = []
            for depth, tokens, spans, node in zip(*(c.to_pylist() for c in batch.columns)):
                del said[depth - 1:], trained[depth - 1:]
                said.append(tokenizer.decode(tokens, skip_special_tokens=False))
                trained.append([unescape(tokenizer.decode(tokens[s["start"]:s["end"]], skip_special_tokens=False)) for s in spans])
                if node is not None:
                    rows.append((node, *tell("".join(said), [t for turn in trained for t in turn])))
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], f.type) for c, f in enumerate(fields)], schema=fields)

    return (nodes.repartition("part").sortWithinPartitions("part", "at").select("depth", "tokens", "trained", "node")
            .mapInArrow(decode, schema))


def _digests(formatted: str, trained: list[str]) -> tuple:
    turns, loss = read_turns(formatted), "".join(trained)
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(formatted))


def conversation_digests(turns: DataFrame, tokenizer_path: str, key: str = "conv_id") -> DataFrame:
    """What the formatted sequence holds of each conversation, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line end, text and line end of every turn;
    ``loss_sha256`` the texts under the loss, one after another.
    """
    nodes, ends = build_tree(turns, tokenizer_path, key=key)
    told = stash(read_back(nodes, tokenizer_path, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long", _digests), "digests")
    return ends.join(told, "node").drop("node")
