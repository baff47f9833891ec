"""Encoding readings as input-stream records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigmaline.functions.numbers import nan_to_null


# Stored column names and the names the sensors use on the wire.
WIRE_NAMES = {
    "md_length_m": "md_length (m)",
    "td_position_mm": "td_position (mm)",
    "thickness_um": "thickness (µm)",
    "line_speed_m_min": "line_speed (m/min)",
}


def encode_records(readings: DataFrame, exclude: tuple[str, ...] = ("seq", "datehour"), key: str = "seq",
                   names: dict[str, str] = WIRE_NAMES) -> DataFrame:
    """``key, data, partition_key``: one newline-terminated UTF-8 JSON object
    per row, with a fresh random partition key that spreads the load.

    The object holds every column except ``exclude``, under its wire name
    (units and µ written as is, so the record reads back through the stream
    decoder); NaN and null are written as null.
    """
    fields = []
    for fld in readings.schema.fields:
        if fld.name in exclude:
            continue
        c = F.col(f"`{fld.name}`")
        if isinstance(fld.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        fields.append(c.alias(names.get(fld.name, fld.name)))
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return readings.select(
        F.col(key),
        F.encode(F.concat(body, F.lit("\n")), "UTF-8").alias("data"),
        F.uuid().alias("partition_key"),
    )
