"""Shared loaders for the stored-table jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmaline.config import DEFAULT_RULES, ChartRules
from sigmaline.functions.times import wall_clock
from sigmaline.session import spread, use_plant_clock
from sigmaline.sources.limits import scan_limit_lines
from sigmaline.sources.readings import prepare_readings, time_window_prefilter
from sigmaline.sources.tables import read_table


def readings(spark: SparkSession, tables_dir: str, *, prefilter=None) -> DataFrame:
    """The readings table; ``prefilter`` is applied at the scan, so it
    reaches the Parquet reader."""
    use_plant_clock(spark)
    raw = read_table(spark, tables_dir, "readings")
    if prefilter is not None:
        raw = raw.where(prefilter)
    return raw


def prepared(spark: SparkSession, tables_dir: str, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Prepared readings of the whole archive."""
    return prepare_readings(readings(spark, tables_dir), rules)


def prepared_between(spark: SparkSession, tables_dir: str, start: dt.datetime, end: dt.datetime,
                     rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Prepared readings with ``start <= event_time < end``.

    A text-range filter on the raw timestamp reaches the Parquet scan, so
    row groups outside the window are skipped before any parsing.
    """
    fmt = "%Y-%m-%d %H:%M:%S"
    raw = readings(spark, tables_dir, prefilter=time_window_prefilter(start.strftime(fmt), end.strftime(fmt)))
    p = prepare_readings(raw, rules)
    return p.where((F.col("event_time") >= wall_clock(start)) & (F.col("event_time") < wall_clock(end)))


def published_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable published baseline line, with its ``line_id``."""
    use_plant_clock(spark)
    return scan_limit_lines(read_table(spark, tables_dir, "limit_lines"))


def stream_records(spark: SparkSession, tables_dir: str, *, prefilter=None) -> DataFrame:
    """The input-stream records, spread over all cores before the JSON
    decoding when the scan alone would not; ``prefilter`` is applied at the
    scan."""
    use_plant_clock(spark)
    raw = read_table(spark, tables_dir, "stream_records")
    if prefilter is not None:
        raw = raw.where(prefilter)
    return spread(raw, "seq")
