"""Packing by power-of-two decomposition.

A document of n tokens is cut at the binary digits of n: whole pieces of
``max_length`` tokens first, then one piece for every set bit of the rest.
Each piece is a sequence of its own, so a sequence never holds two documents
and never needs padding. Training reads one length at a time (``length`` is
the bucket), which keeps batches rectangular.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sigmaline.llm.textmap import slices

# Text tokenized at a time; each distinct word in it is encoded once.
SLICE_BYTES = 6_000_000

# Punctuation that may close a word; it makes a token apart from the letters before it.
CLOSING = "!#$%&()*+,-./:;?@[]_|\""

# Letters that are single characters in every normal form and in lower case.
LATIN_WORD = "^[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+$"


def binary_pieces(tokens: int, max_length: int) -> list[tuple[int, int]]:
    """``(start, length)`` of each piece; all lengths are powers of two."""
    pieces, start = [], 0
    while tokens - start >= max_length:
        pieces.append((start, max_length))
        start += max_length
    length = max_length >> 1
    while length:
        if (tokens - start) & length:
            pieces.append((start, length))
            start += length
        length >>= 1
    return pieces


class WordTokenizer:
    """Token ids of whole texts, each distinct word encoded once.

    For byte-level tokenizers that drop white space, lower-case text and mark
    word ends: no token then spans a space or a line end, so a text's ids are
    its words' ids in turn. Latin words go through a copy of the tokenizer
    without its text clean-up, which they do not need; all other words go
    through the tokenizer as it is.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        suffix = parts["model"]["end_of_word_suffix"]
        self.full = Tokenizer.from_str(definition)
        self.plain = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}))
        vocabulary = self.full.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        # Byte-level vocabularies show bytes above ASCII as printable stand-ins.
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        stand_in = [chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)]
        self.shown = {chr(c): "".join(stand_in[b] for b in chr(c).encode()) for c in range(192, 256)}

    def _latin(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of Latin words, end to end, and how many each word has."""
        text = " ".join(words.to_pylist())
        for letter in set(text):
            if letter > "\x7f":
                text = text.replace(letter, self.shown[letter])
        ids = np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids end."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words, spot = coded.dictionary, coded.indices.to_numpy()
        stems = pc.utf8_rtrim(words, characters=CLOSING)
        latin = pc.match_substring_regex(stems, LATIN_WORD)
        stems = pc.utf8_lower(pc.if_else(latin, stems, "")).dictionary_encode()
        latin = latin.to_numpy(zero_copy_only=False)
        stem_sizes = pc.binary_length(pc.utf8_rtrim(words, characters=CLOSING)).to_numpy() * latin
        rest = np.flatnonzero(stem_sizes < pc.binary_length(words).to_numpy())
        rests = pa.array([w.encode()[n:].decode() for w, n in zip(words.take(pa.array(rest)).to_pylist(), stem_sizes[rest].tolist())],
                         pa.string()).dictionary_encode()
        # Segment 0 is empty; then come the distinct Latin stems, then all else.
        known = stems.dictionary.filter(pc.not_equal(stems.dictionary, ""))
        ids, counts = self._latin(known)
        others = [np.array(x.ids, np.uint32) for x in self.full.encode_batch_fast(rests.dictionary.to_pylist(), add_special_tokens=False)]
        flat = np.concatenate([ids, *others])
        counts = np.concatenate([[0], counts, [len(x) for x in others]]).astype(np.int64)
        first = np.cumsum(counts) - counts
        number = np.cumsum(pc.not_equal(stems.dictionary, "").to_numpy(zero_copy_only=False))
        segments = np.zeros((len(words), 2), np.int64)
        segments[latin, 0] = number[stems.indices.to_numpy()[latin]]
        segments[rest, 1] = 1 + len(known) + rests.indices.to_numpy()
        used = segments[spot].ravel()
        sizes = counts[used]
        before = np.cumsum(sizes)
        # 32-bit places, changed where they stand: this is the largest array of all.
        place = np.repeat((first[used] - before + sizes).astype(np.int32), sizes)
        place += np.arange(len(place), dtype=np.int32)
        tokens = flat[place]
        ends = 2 * (split.offsets.to_numpy()[1:].astype(np.int64) - split.offsets[0].as_py())
        return tokens, np.r_[0, before][ends]


def pack_documents(docs: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    bytes; ``start`` counts the document's tokens before the piece and
    ``doc_tokens`` all of them, with the ``end_id`` that closes each document.
    A null or empty text gives one piece with ``end_id`` alone. Rows with a
    repeated or null key are packed like any other. ``max_length`` must be a
    power of two. The tokenizer file is read on the driver and must drop white
    space when it splits text into words.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key), F.col(text).cast("string"))
    fields = T.StructType([
        T.StructField(key, rows.schema[0].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType())])

    def run(batches):
        tokenizer, schema = WordTokenizer(definition.value), to_arrow_schema(fields)
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                tokens, ends = tokenizer.encode(part.column(1))
                tokens = np.insert(tokens, ends, end_id).astype("<u4").tobytes()
                totals = np.diff(ends, prepend=0) + 1
                owner, start, length, ids, at = [], [], [], [], 0
                for i, total in enumerate(totals.tolist()):
                    for first, size in binary_pieces(total, max_length):
                        owner.append(i)
                        start.append(first)
                        length.append(size)
                        ids.append(tokens[4 * (at + first):4 * (at + first + size)])
                    at += total
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner, pa.int32())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(totals[owner], pa.int64())], schema=schema)
        # The worker serves other tasks next; it need not hold on to this one's memory.
        pa.default_memory_pool().release_unused()

    return (rows.mapInArrow(run, fields)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
