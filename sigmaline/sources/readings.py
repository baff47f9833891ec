"""The archived readings table and the 'prepared readings' derived from it.

Raw readings hold the measurement under two names (``thickness_um`` and
``thickness``), text timestamps that may be malformed, NaN values and
redelivered copies. Preparing them keeps what the control charts need:
``seq, event_time, product_id, thickness, date_key``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigmaline.config import DEFAULT_RULES, ChartRules
from sigmaline.functions.numbers import nan_to_null
from sigmaline.functions.times import day_key, parse_event_time

PREPARED_COLUMNS = ["seq", "event_time", "product_id", "thickness", "date_key"]


def with_event_time(readings: DataFrame) -> DataFrame:
    """``seq, timestamp, event_time`` for every row, null when unparseable."""
    return readings.select("seq", "timestamp", parse_event_time(F.col("timestamp")).alias("event_time"))


def nan_to_null_columns(readings: DataFrame) -> DataFrame:
    """Every floating-point column with NaN replaced by null; all else as is."""
    cols = []
    for fld in readings.schema.fields:
        if isinstance(fld.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(fld.name)).alias(fld.name))
        else:
            cols.append(F.col(fld.name))
    return readings.select(*cols)


def measurement(readings: DataFrame) -> Column:
    """The measurement under the unit name when it is not null, else the
    short name. A NaN under the unit name is kept (and later nulled), not
    replaced by the short name."""
    return F.coalesce(F.col("thickness_um"), F.col("thickness"))


def time_window_prefilter(start_text: str, end_text: str) -> Column:
    """A filter on the raw text timestamp that Parquet can push down.

    Valid times are fixed-width ``yyyy-MM-dd HH:mm:ss`` text, which sorts the
    same way as time, so ``start <= text < end`` keeps every valid reading
    of the window and lets the scan skip row groups outside it. The exact
    filter on the parsed time is applied afterwards.
    """
    return (F.col("timestamp") >= F.lit(start_text)) & (F.col("timestamp") < F.lit(end_text))


def prepare_readings(readings: DataFrame, rules: ChartRules = DEFAULT_RULES, details: tuple[Column, ...] = ()) -> DataFrame:
    """Prepared readings: valid time, non-null product, one clean measurement.

    Rows with an unparseable time or a null product are dropped. Product ids
    are kept exactly as written (case and padding matter). Redelivered copies
    stay as separate identical rows; ``seq`` orders ties. ``details`` are
    further columns of the raw readings to keep.
    """
    event_time = parse_event_time(F.col("timestamp"), rules.time_pattern)
    prepared = readings.select(
        F.col("seq"),
        event_time.alias("event_time"),
        F.col("product_id"),
        nan_to_null(measurement(readings)).alias("thickness"),
        F.col("timestamp"),
        *details,
    ).where(F.col("event_time").isNotNull() & F.col("product_id").isNotNull())
    # A valid time is exactly 'yyyy-MM-dd HH:mm:ss', so its first ten
    # characters are the day key.
    date_key = F.substring(F.col("timestamp"), 1, 10) if rules.date_pattern == "yyyy-MM-dd" else day_key(F.col("event_time"), rules.date_pattern)
    return prepared.withColumn("date_key", date_key).drop("timestamp")
