"""The live detector: ordering, lateness, restarts, day changes, baselines."""

import os
import time

import pytest
from pyspark.sql import functions as F
from tests.builders import B205_DAY, at, golden_baseline_dicts, record_json, write_baseline_file

RECORDS_DDL = "seq bigint, data string"
SENTINEL = (999_999, record_json("2030-01-01 00:00:00", "SENTINEL", 1.0))


def golden_records():
    """The golden detection day as stream records, in time order."""
    recs, seq = [], 1
    timed = [(at("2026-02-17 12:00:44", i), "B205", v) for i, v in enumerate(B205_DAY)]
    timed += [("2026-02-17 12:00:00", "ONE", 10.0), ("2026-02-17 12:00:01", "ONE", 10.01), ("2026-02-17 12:00:00", "NEW", 999.0)]
    for ts, product, v in sorted(timed, key=lambda x: x[0]):
        recs.append((seq, record_json(ts, product, v)))
        seq += 1
    return recs


@pytest.fixture()
def baselines_dir(tmp_dir):
    folder = os.path.join(tmp_dir, "baselines")
    write_baseline_file(folder, "2026-02-17.json", golden_baseline_dicts())
    return folder


def _times(rows, product):
    return [(r.row_num, r.event_time.strftime("%H:%M:%S")) for r in rows if r.product_id == product]


def test_stream_equals_batch_on_stored_records(spark, sf001):
    from sigmaline.plans import detection, streams
    stream = streams.detect_anomalies_stream(spark, sf001)
    batch = detection.replay_stream_detection(spark, sf001)
    bound = streams.reading_stream(spark, sf001).agg(F.max("event_time")).first()[0]
    from datetime import timedelta
    cols = ["AnomalyType", "TargetTime", "MeasuredValue", "UpperLimit", "LowerLimit", "BaselineRef", "ProductId"]
    s = sorted(tuple(r) for r in stream.select(*cols).collect())
    b = sorted(tuple(r) for r in batch.where(F.col("TargetTime") <= F.lit(bound - timedelta(seconds=5))).select(*cols).collect())
    s_in = [r for r in s if r[1] <= bound - timedelta(seconds=5)]
    assert s_in == b
