"""Ingest-side jobs: reading hygiene, record encoding and collector CSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigmaline.operators import reports as R
from sigmaline.operators.encode import encode_records
from sigmaline.plans import common
from sigmaline.operators.delivery import Sender, accept_all_records, deliver_in_chunks
from sigmaline.session import new_work_dir, spread, use_plant_clock
from sigmaline.sources import readings as RD
from sigmaline.sources.csvfiles import csv_readings as read_csv_lines
from sigmaline.sources.csvfiles import column_types, csv_records as encode_csv_lines, header_groups, read_csv_folder
from sigmaline.sources.tables import read_table


def event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's text timestamp with its parsed event time (or null)."""
    return RD.with_event_time(common.readings(spark, tables_dir))


def nan_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings with NaN replaced by null in every floating-point column."""
    return RD.nan_to_null_columns(common.readings(spark, tables_dir))


def reading_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared readings: what the control charts need, nothing else."""
    return common.prepared(spark, tables_dir).select(*RD.PREPARED_COLUMNS)


def reading_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data-quality figures per product."""
    return R.reading_quality(common.readings(spark, tables_dir))


def record_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as a newline-terminated UTF-8 JSON record with a random
    partition key, ready for the input stream."""
    return encode_records(common.readings(spark, tables_dir))


def csv_header_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collectors' CSV files grouped by header."""
    use_plant_clock(spark)
    return header_groups(read_table(spark, tables_dir, "csv_lines"))


def _csv_lines(spark: SparkSession, tables_dir: str, folder: str | None) -> DataFrame:
    """The collectors' lines: of the CSV files below ``folder`` if given, else as stored."""
    use_plant_clock(spark)
    return read_table(spark, tables_dir, "csv_lines") if folder is None else read_csv_folder(spark, folder)


def csv_readings(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The collectors' CSV data lines as typed readings, each line read with
    its own file's header. ``folder`` reads CSV files instead of the table."""
    return read_csv_lines(_csv_lines(spark, tables_dir, folder))


def csv_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collector file and column: numeric when every present value
    parses as a number, as the producer decides before encoding."""
    use_plant_clock(spark)
    return column_types(read_table(spark, tables_dir, "csv_lines"))


def csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector CSV lines encoded as input-stream records."""
    use_plant_clock(spark)
    return encode_csv_lines(read_table(spark, tables_dir, "csv_lines"))


def ingest_readings(spark: SparkSession, tables_dir: str, send: Sender = accept_all_records, folder: str | None = None) -> DataFrame:
    """The producer end to end: read the collector CSV lines, type each
    file's columns, encode every line as a JSON record with a random
    partition key and deliver the records in calls of at most 500 with
    retry. Returns one receipt per line (written once, then read back:
    evaluating the delivery again would send again). ``folder`` reads CSV
    files instead of the table."""
    records = encode_csv_lines(spread(_csv_lines(spark, tables_dir, folder), "file_name"))
    receipts = deliver_in_chunks(records.select("line_id", "data", "partition_key"), send, key="line_id")
    work = new_work_dir(spark, "ingest")
    receipts.write.mode("overwrite").parquet(f"{work}/receipts")
    return spark.read.parquet(f"{work}/receipts")
