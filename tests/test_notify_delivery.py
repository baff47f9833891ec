"""Alert decoding and rendering; chunked delivery with injected faults."""

import base64
import datetime as dt
import json

import pandas as pd
import pytest
from sigmaline.sources.envelopes import decode_envelopes

ENVELOPE_DDL = ("envelope_id bigint, received_at timestamp_ntz, Records array<struct<eventID: string, "
                "kinesis: struct<partitionKey: string, sequenceNumber: string, data: string>>>")


def rec(data, n):
    return {"eventID": f"e{n}", "kinesis": {"partitionKey": "k", "sequenceNumber": str(n), "data": data}}


def b64(obj) -> str:
    text = obj if isinstance(obj, str) else json.dumps(obj)
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def envelopes(spark):
    # Alert payloads made up for the test, including deliberately broken ones.
    above = {"AnomalyType": "Provisional", "TargetTime": "2026-02-17 12:00:46", "MeasuredValue": 51.6,
             "UpperLimit": 51.5, "LowerLimit": 48.5, "BaselineRef": "2026-02-17", "ProductId": "B205"}
    below = {**above, "AnomalyType": "Confirmed", "MeasuredValue": 48.75, "UpperLimit": 50.6708, "LowerLimit": 49.3292}
    long_text = b64({**above, "ProductId": "X" * 80})
    wrapped = "\n".join(long_text[i:i + 76] for i in range(0, len(long_text), 76))
    records = [
        rec(b64(above), 1), rec(b64(below), 2), rec(b64({}), 3), rec(b64({**above, "MeasuredValue": None}), 4),
        rec("not base64!", 5), rec(base64.b64encode(b"\xff\xfe\x00").decode(), 6), rec(b64("not json"), 7),
        rec(b64({**above, "MeasuredValue": "51.6"}), 8), rec(wrapped, 9), rec(None, 10),
    ]
    rows = [(1, dt.datetime(2026, 2, 17, 12, 1), records), (2, dt.datetime(2026, 2, 17, 12, 2), None),
            (3, dt.datetime(2026, 2, 17, 12, 3), []), (4, dt.datetime(2026, 2, 17, 12, 4), [rec(b64(above), 1)])]
    return spark.createDataFrame(rows, ENVELOPE_DDL)


def test_decode_statuses(spark):
    got = {(r.envelope_id, r.record_index): r.status for r in decode_envelopes(envelopes(spark)).collect()}
    assert got == {(1, 1): "ok", (1, 2): "ok", (1, 3): "ok", (1, 4): "ok", (1, 5): "bad_base64", (1, 6): "bad_utf8",
                   (1, 7): "bad_json", (1, 8): "ok", (1, 9): "ok", (1, 10): "bad_base64", (4, 1): "ok"}


def test_rounding_half_up_in_messages(spark):
    df = spark.createDataFrame([(2.675, 1.005, -2.675)], "a double, b double, c double")
    from sigmaline.functions.numbers import two_decimals
    from pyspark.sql import functions as F
    r = df.select(two_decimals(F.col("a")).alias("a"), two_decimals(F.col("b")).alias("b"), two_decimals(F.col("c")).alias("c")).first()
    # the number as it is written decides, not its nearest double
    assert (r.a, r.b, r.c) == ("2.68", "1.01", "-2.68")


class FakeEndpoint:
    """Records calls; fails chosen records once, or raises chosen errors."""

    def __init__(self, fail_once=(), raise_always=None):
        self.calls, self.fail_once, self.raise_always, self.failed = [], set(fail_once), raise_always, set()

    def __call__(self, chunk, attempt):
        self.calls.append(list(chunk["seq"]))
        if self.raise_always is not None:
            raise self.raise_always
        out = []
        for s in chunk["seq"]:
            if s in self.fail_once and s not in self.failed:
                self.failed.add(s)
                out.append("THROTTLED")
            else:
                out.append(None)
        return out


def chunk(n):
    return pd.DataFrame({"seq": list(range(n))})
