"""Alert envelopes: batches of records whose data is base64 of JSON alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmaline.functions import jsonfields as J

OK = "ok"
BAD_BASE64 = "bad_base64"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"

# Standard base64: groups of four, with one or two '=' pads at the end.
_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def _decode_record(r: Column) -> Column:
    """One record's decode: base64 (line breaks ignored) → UTF-8 → JSON."""
    raw = r.getField("kinesis").getField("data")
    cleaned = F.regexp_replace(raw, r"[\r\n]", "")
    b64_ok = raw.isNotNull() & cleaned.rlike(_BASE64)
    text = F.when(b64_ok, F.unbase64(cleaned).cast("string"))
    utf8_ok = F.is_valid_utf8(text)
    is_object = J.starts_as_object(text) & J.parse_json_lenient(text).isNotNull()
    status = (
        F.when(~b64_ok, F.lit(BAD_BASE64))
        .when(~utf8_ok, F.lit(BAD_UTF8))
        .when(~is_object, F.lit(BAD_JSON))
        .otherwise(F.lit(OK))
    )
    return F.struct(
        r.getField("kinesis").getField("sequenceNumber").alias("sequence_number"),
        status.alias("status"),
        text.alias("text"),
    )


def decode_envelopes(envelopes: DataFrame, keep_parsed: bool = False) -> DataFrame:
    """Decode each record: base64 (line breaks ignored) → UTF-8 → JSON object.

    One row per element of ``Records`` with its 1-based position; null or
    empty ``Records`` give none and a record repeated in two envelopes gives
    two rows. ``status`` is ok, bad_base64, bad_utf8 or bad_json (first
    failure wins); ``payload`` is the decoded text for ok records only, and
    with ``keep_parsed`` the parsed variant is kept as ``parsed`` so later
    steps do not parse it again. A bad record never affects the others.

    Records are decoded inside the array, before it is exploded, which keeps
    each generated stage small.
    """
    decoded = envelopes.select("envelope_id", F.transform("Records", _decode_record).alias("_recs"))
    rows = decoded.select("envelope_id", F.posexplode("_recs").alias("pos", "rec")).select(
        "envelope_id",
        (F.col("pos") + 1).cast("int").alias("record_index"),
        F.col("rec.sequence_number").alias("sequence_number"),
        F.col("rec.status").alias("status"),
        F.when(F.col("rec.status") == OK, F.col("rec.text")).alias("payload"),
    )
    if keep_parsed:
        rows = rows.withColumn("parsed", J.parse_json_lenient(F.col("payload")))
    return rows
