"""Running per-text Python work over a DataFrame in bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sigmaline.session import new_work_dir

SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, column: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text.

    A single longer text makes a part of its own; no text is ever cut.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list], list]], result: str,
              key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the columns of the DDL string ``result`` for every row.

    ``make()`` runs once per task and returns a function from a list of texts
    (None for null) to one list or array per result column. Only ``key`` and
    ``text`` are read, so other columns of ``docs`` never clash with results.
    """
    rows = docs.select(F.col(key), F.col(text).cast("string"))
    fields = T.StructType([T.StructField(key, rows.schema[0].dataType), *T._parse_datatype_string(result).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, schema = make(), to_arrow_schema(fields)
        for batch in batches:
            for part in slices(batch):
                columns = work(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(schema.field(0).type),
                     *(pa.array(c, type=f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)

    return rows.mapInArrow(run, fields)


def keep_rows(docs: DataFrame, make: Callable[[], Callable[[list], list]], text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, for whose text ``make()`` gives true."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch, place):
                yield part.filter(pa.array(work(part.column(place).to_pylist()), type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def replace_texts(docs: DataFrame, make: Callable[[], Callable[[list], list]], text: str = "text") -> DataFrame:
    """``docs`` with each text replaced by what ``make()`` gives for it."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch, place):
                new = pa.array(work(part.column(place).to_pylist()), type=part.schema.field(place).type)
                yield pa.RecordBatch.from_arrays(
                    [new if i == place else c for i, c in enumerate(part.columns)], schema=part.schema)

    return docs.mapInArrow(run, docs.schema)


def bounded_sample(rows: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """About ``max_rows`` rows of ``rows``, chosen by a hash of ``key``.

    All rows when there are no more than that. Used only to fit models. The
    count reads no text, and the choice does not depend on partitioning.
    """
    total = rows.select(key).count()
    if total <= max_rows:
        return rows
    cut = int(max_rows / total * 1_000_000)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < cut)


def crc_group(key: str, groups: int):
    """CRC-32 of the key's decimal text modulo ``groups``: the split into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % groups


def parts(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows, for rows that take much memory once unpacked."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def stash(df: DataFrame, purpose: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor.
    ``rows_at_once`` limits what is handed to Python at a time while writing,
    for rows that are large by design.
    """
    spark, setting = df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual, path = spark.conf.get(setting), new_work_dir(df.sparkSession, purpose)
    spark.conf.set(setting, rows_at_once or usual)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)
