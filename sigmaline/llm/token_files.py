"""Token ids of documents as ORC files, in ascending order of document id.

ORC stores ids and counts run-length encoded. Its stripes can be read side by
side, its row indexes keep the smallest and largest document id of every few
rows, and Bloom filters on the ids let a lookup skip all other rows. A row
holds where its document begins within its part of the stream; a small table
beside the files tells where each part begins, so no file is written twice.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sigmaline.llm.packing import WordTokenizer
from sigmaline.llm.textmap import slices

# Text tokenized at a time, and documents between two entries of a row index.
SLICE_BYTES = 8_000_000
INDEX_ROWS = 1_000

TOKENS, PARTS = "tokens", "parts"


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1, key: str = "doc_id", text: str = "text") -> None:
    """Tokenize every document and write its ids, closed by ``end_id``, below ``folder``.

    ``folder`` must not hold files yet. A null or empty text has ``end_id``
    alone. Null keys come first; documents that share a key follow each other
    in an order that depends on their texts. The tokenizer file is read on the
    driver and must drop white space when it splits text into words.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    fields = T.StructType([
        T.StructField(key, rows.schema[0].dataType), T.StructField("part", T.IntegerType()), T.StructField("local_start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, schema, at = WordTokenizer(definition.value), to_arrow_schema(fields), 0
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                tokens, ends = tokenizer.encode(part.column(1))
                tokens = np.insert(tokens, ends, end_id).astype(np.int32)
                ends = ends + np.arange(1, len(ends) + 1)
                starts = np.r_[0, ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(ends), TaskContext.get().partitionId(), np.int32)), pa.array(at + starts),
                     pa.array(ends - starts), pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(tokens)).cast(schema.field(4).type)],
                    schema=schema)
                at += int(ends[-1])
        pa.default_memory_pool().release_unused()

    # The second column splits a key that many documents share.
    order = [F.col(key), F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, fields).write
     .option("orc.bloom.filter.columns", key).option("orc.row.index.stride", INDEX_ROWS).orc(f"{folder}/{TOKENS}"))
    # One row for each task that wrote: few enough for the driver.
    totals = (spark.read.orc(f"{folder}/{TOKENS}").groupBy("part").agg(F.max(F.col("local_start") + F.col("n_tokens")).alias("total"))
              .orderBy("part").collect())
    before = np.cumsum([0, *(r["total"] for r in totals)]).tolist()
    spark.createDataFrame([(r["part"], b) for r, b in zip(totals, before)], "part int, before long").coalesce(1).write.orc(f"{folder}/{PARTS}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The key, ``start``, ``n_tokens`` and ``ids`` of every document below ``folder``.

    ``start`` counts the tokens of all documents before. A condition on the
    key reaches the files, where indexes and Bloom filters rule out most rows.
    """
    rows = spark.read.orc(f"{folder}/{TOKENS}")
    placed = rows.join(F.broadcast(spark.read.orc(f"{folder}/{PARTS}")), "part")
    return placed.select(rows.columns[0], (F.col("local_start") + F.col("before")).alias("start"), "n_tokens", "ids")


def checksums(documents: DataFrame) -> DataFrame:
    """``documents`` as read from the files, with ``ids_crc32`` in place of the ids.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    fields = T.StructType([*documents.schema.fields[:-1], T.StructField("ids_crc32", T.LongType())])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(fields)
        for batch in batches:
            ids = batch.column(batch.num_columns - 1)
            ends = ids.offsets.to_numpy() * 4
            data = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.int64())], schema=schema)

    return documents.mapInArrow(check, fields)
