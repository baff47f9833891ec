"""Decoding of input-stream records: one JSON object per record.

The same decoder serves the live stream, the raw lake and batch replays.
Records are parsed by Spark's streaming JSON reader straight into the wire
fields, as text, then typed.
A record is usable when its text is a JSON object with a valid
``yyyy-MM-dd HH:mm:ss`` timestamp; every other record is set aside with a
reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigmaline.config import DEFAULT_RULES, ChartRules
from sigmaline.functions import jsonfields as J
from sigmaline.functions.numbers import finite_or_null, number_text
from sigmaline.functions.times import day_key, parse_event_time

# Reasons a record cannot be used, in the order they are tested.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
BAD_TIME = "bad_time"
NO_PRODUCT = "no_product"

# Field names on the wire. The measurement and line speed come under a
# unit-suffixed name or a short name; the unit name wins when present.
THICKNESS_KEYS = ("thickness (µm)", "thickness")
LINE_SPEED_KEYS = ("line_speed (m/min)", "line_speed")
MD_LENGTH_KEY = "md_length (m)"
TD_POSITION_KEY = "td_position (mm)"

WIRE_KEYS = (
    "timestamp", "machine_id", "product_id", MD_LENGTH_KEY, TD_POSITION_KEY,
    *THICKNESS_KEYS, *LINE_SPEED_KEYS,
)

NUMBER_KEYS = (MD_LENGTH_KEY, TD_POSITION_KEY, *THICKNESS_KEYS, *LINE_SPEED_KEYS)

READING_COLUMNS = [
    "seq", "event_time", "machine_id", "product_id",
    "md_length", "td_position", "thickness", "line_speed",
]


def _record_schema(keys) -> T.StructType:
    """Every wire field as text.

    Reading each field as text accepts numbers and numeric strings alike
    (the number's own text), leaves absent and null fields null, and keeps
    nested values as their JSON text; typing happens afterwards.
    """
    return T.StructType([T.StructField(k, T.StringType()) for k in keys])


def _parse(data: Column, keys) -> Column:
    """The record's fields, or null unless the text is exactly one JSON object.

    Read inside brackets, so that text or a second object after it shows.
    """
    listed = F.from_json(F.concat(F.lit("["), data, F.lit("]")), T.ArrayType(_record_schema(keys)), {"allowSingleQuotes": "false"})
    return F.when(F.size(listed) == 1, listed[0])


def _wire(key: str) -> Column:
    return F.col("_j").getField(key)


def _is_object(data: Column) -> Column:
    return F.col("_j").isNotNull() & J.starts_as_object(data)


def number(text: Column) -> Column:
    """A finite double from a field's text (a JSON number or a numeric
    string); text, NaN, infinities, booleans, null and absent give null."""
    return finite_or_null(number_text(text))


def preferred_number(first: str, second: str) -> Column:
    """The field ``first`` when present and not null, else ``second``. The
    choice is made on presence alone: an unparseable ``first`` gives null."""
    return F.when(_wire(first).isNotNull(), number(_wire(first))).otherwise(number(_wire(second)))


def with_decoded(records: DataFrame, rules: ChartRules = DEFAULT_RULES, data_col: str = "data") -> DataFrame:
    """Add the parsed record ``_j``, its event time and the first reject reason.

    The record text is parsed once, by Spark's streaming JSON reader, into
    the wire fields. ``reason`` is null for a usable record, else one of
    not_json, not_object, bad_time. (A missing product is a separate check,
    see ``with_reason``.) Only records that are not objects are parsed a
    second time, to tell text that is not JSON from JSON that is no object.
    """
    data = F.col(data_col)
    decoded = records.withColumn("_j", _parse(data, WIRE_KEYS))
    decoded = decoded.withColumn("event_time", parse_event_time(_wire("timestamp"), rules.time_pattern))
    reason = (
        F.when(~_is_object(data), F.when(J.parse_json_lenient(data).isNull(), F.lit(NOT_JSON)).otherwise(F.lit(NOT_OBJECT)))
        .when(F.col("event_time").isNull(), F.lit(BAD_TIME))
    )
    return decoded.withColumn("reason", reason)


def reading_fields() -> list[Column]:
    """Typed reading fields of a decoded record (see ``with_decoded``)."""
    return [
        _wire("machine_id").alias("machine_id"),
        _wire("product_id").alias("product_id"),
        number(_wire(MD_LENGTH_KEY)).alias("md_length"),
        number(_wire(TD_POSITION_KEY)).try_cast("int").alias("td_position"),
        preferred_number(*THICKNESS_KEYS).alias("thickness"),
        preferred_number(*LINE_SPEED_KEYS).alias("line_speed"),
    ]


def stream_readings(records: DataFrame, rules: ChartRules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings from usable records; rejects are left out.

    Fields are taken by name, absent ones are null and extra ones ignored.
    Numbers may arrive as JSON numbers or numeric strings; text, NaN and
    null give null. Redelivered copies stay separate rows with their own seq.
    ``keep`` names further columns of ``records`` to keep.
    """
    decoded = with_decoded(records, rules).where(F.col("reason").isNull())
    return decoded.select(F.col("seq"), F.col("event_time"), *reading_fields(), *keep).select(*READING_COLUMNS, *keep)


def with_reason(records: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Every record with the first reason it cannot be judged, null if none:
    not_json, not_object, bad_time, then no_product."""
    decoded = with_decoded(records, rules)
    no_product = _wire("product_id").isNull()
    reason = F.coalesce(F.col("reason"), F.when(no_product, F.lit(NO_PRODUCT)))
    return decoded.withColumn("reason", reason).drop("_j")


def record_rejects(records: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """``seq, reason`` of every record the reading decoder sets aside."""
    return with_decoded(records, rules).where(F.col("reason").isNotNull()).select("seq", "reason")


def detection_readings(records: DataFrame, rules: ChartRules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Prepared readings from stream records, in the batch detector's layout.

    Null product ids are dropped and the day key is the event date, exactly
    as the live detector does before numbering. ``keep`` is as for
    ``stream_readings``.
    """
    r = stream_readings(records, rules, keep).where(F.col("product_id").isNotNull())
    return r.select(
        "seq", "event_time", "product_id", "thickness",
        day_key(F.col("event_time"), rules.date_pattern).alias("date_key"), *keep,
    )


def lake_rows(records: DataFrame) -> DataFrame:
    """The three fields the baseline job reads from each JSON-object record.

    ``timestamp`` stays unparsed text; ``thickness`` prefers the unit name;
    ``product_id`` is exact text. Other records are skipped.
    """
    obj = records.withColumn("_j", _parse(F.col("data"), ("timestamp", "product_id", *THICKNESS_KEYS)))
    obj = obj.where(_is_object(F.col("data")))
    return obj.select(
        F.col("seq"),
        _wire("timestamp").alias("timestamp"),
        preferred_number(*THICKNESS_KEYS).alias("thickness"),
        _wire("product_id").alias("product_id"),
        F.col("datehour"),
    )
