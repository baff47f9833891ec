"""The whole line as one query: lake, limits at midnight and detection."""

import datetime as dt
import os
import statistics
import time

import pandas as pd
from sigmaline.plans import common
from sigmaline.streaming.line import days_to_publish
from tests.builders import record_json


def folders(root):
    return {name: os.path.join(root, name) for name in ("lake_root", "store", "out_dir", "checkpoint")}


def limits_at_midnight(readings, day):
    """Mean and deviation per product from what had arrived by midnight, in plain Python."""
    midnight = dt.datetime.fromisoformat(day)
    values = {}
    for r in readings:
        if r.arrived_at < midnight and midnight - dt.timedelta(hours=72) <= r.event_time < midnight:
            values.setdefault(r.product_id, []).extend([] if r.thickness is None else [r.thickness])
    return {p: (statistics.fmean(v) if v else None, statistics.stdev(v) if len(v) > 1 else 0.0) for p, v in values.items()}


def write_arrivals(folder, number, rows):
    """One file of made-up input records: (seq, arrival, event time, value)."""
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/part-{number}.parquet"
    frame = pd.DataFrame([{"seq": s, "arrived_at": pd.Timestamp(a), "partition_key": str(s), "datehour": pd.Timestamp(a).strftime("%Y/%m/%d/%H"),
                           "data": record_json(e, "P", v)} for s, a, e, v in rows])
    frame["arrived_at"] = frame["arrived_at"].astype("datetime64[us]")
    frame.to_parquet(path, index=False)
    moment = time.time() - 1000 + number
    os.utime(path, (moment, moment))


def test_days_whose_midnight_is_still_to_come_are_published_again():
    arrival = dt.datetime(2026, 3, 2, 23, 59)
    assert days_to_publish(["2026-03-02"], {"2026-03-02", "2026-03-03"}, arrival) == ["2026-03-03"]
    assert days_to_publish(["2026-03-04"], {"2026-03-02"}, None) == ["2026-03-04"]
