"""Small hand-made inputs shared by the tests.

Every reading, record and baseline built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd

READINGS_DDL = (
    "seq bigint, timestamp string, machine_id string, product_id string, md_length_m double, "
    "td_position_mm int, thickness_um double, thickness double, line_speed_m_min double, "
    "line_speed double, datehour string"
)


def reading_row(seq, timestamp, product, value, *, short_name=False, machine="L01-M001"):
    """One row of the readings table; the measurement under one spelling."""
    value = None if value is None else float(value)
    unit, short = (None, value) if short_name else (value, None)
    return (seq, timestamp, machine, product, 1.0, 100, unit, short, 50.0, None, "2026/01/01/00")


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READINGS_DDL)


def at(start: str, seconds: int) -> str:
    t = dt.datetime.strptime(start, "%Y-%m-%d %H:%M:%S") + dt.timedelta(seconds=seconds)
    return t.strftime("%Y-%m-%d %H:%M:%S")


def baseline_golden_rows():
    """Readings of the 72 hours before 2026-02-17 00:00:00.

    B205 reproduces the plant's published example (mean 50, sigma 0.5);
    ONE has one reading, FLAT zero variance, GAP a null reading, and EDGE
    pins the inclusive lower bound of the window.
    """
    base = "2026-02-16 10:00:00"
    rows, seq = [], 1
    for product, values in [("B205", [49.5, 50.0, 50.5]), ("ONE", [10.0]), ("FLAT", [20.0, 20.0]),
                            ("GAP", [30.0, None, 32.0])]:
        for v in values:
            rows.append(reading_row(seq, at(base, seq - 1), product, v))
            seq += 1
    for ts, v in [("2026-02-13 23:59:59", 999.0), ("2026-02-14 00:00:00", 40.0), ("2026-02-16 23:59:59", 42.0)]:
        rows.append(reading_row(seq, ts, "EDGE", v))
        seq += 1
    return rows


BASELINE_GOLDEN = {
    # product: (count, mean, std_dev, ucl_i_d, lcl_i_d, ucl_d, lcl_d)
    "B205": (3, 50.0, 0.5, 51.5, 48.5, 50.6708, 49.3292),
    "ONE": (1, 10.0, 0.0, 10.0, 10.0, 10.0, 10.0),
    "FLAT": (2, 20.0, 0.0, 20.0, 20.0, 20.0, 20.0),
    "GAP": (3, 31.0, 1.4142, 35.2426, 26.7574, 32.8974, 29.1026),
    "EDGE": (2, 41.0, 1.4142, 45.2426, 36.7574, 42.8974, 39.1026),
}

B205_DAY = [50, 51.5, 51.6, 48.4, 48.5, 49, 49, 49, 49, 52] + [48.75] * 5 + [None, 51, 51, 51, None, 50]


def detection_golden_rows(start_seq=1000):
    """Readings of 2026-02-17 judged against the golden baselines."""
    rows, seq = [], start_seq
    for i, v in enumerate(B205_DAY):
        rows.append(reading_row(seq, at("2026-02-17 12:00:44", i), "B205", v))
        seq += 1
    rows.append(reading_row(seq, "2026-02-17 12:00:00", "ONE", 10.0)); seq += 1
    rows.append(reading_row(seq, "2026-02-17 12:00:01", "ONE", 10.01)); seq += 1
    rows.append(reading_row(seq, "2026-02-17 12:00:00", "NEW", 999.0)); seq += 1
    return rows


DETECTION_GOLDEN = {
    # (ProductId, TargetTime, AnomalyType, MeasuredValue, UpperLimit, LowerLimit)
    ("B205", "2026-02-17 12:00:46", "Provisional", 51.6, 51.5, 48.5),
    ("B205", "2026-02-17 12:00:47", "Provisional", 48.4, 51.5, 48.5),
    ("B205", "2026-02-17 12:00:58", "Confirmed", 48.75, 50.6708, 49.3292),
    ("B205", "2026-02-17 12:01:03", "Confirmed", 51.0, 50.6708, 49.3292),
    ("ONE", "2026-02-17 12:00:01", "Provisional", 10.01, 10.0, 10.0),
}


def record_json(timestamp, product, value, *, unit_name=True, extra=None):
    obj = {"timestamp": timestamp, "machine_id": "L01-M001", "product_id": product}
    obj["thickness (µm)" if unit_name else "thickness"] = value
    if extra:
        obj.update(extra)
    return json.dumps(obj, ensure_ascii=False) + "\n"


def write_record_file(folder: str, index: int, records: list[tuple[int, str]], base_mtime: float = 1_700_000_000.0):
    """One Parquet file of stream records (seq, data), in arrival order.

    Files get increasing modification times so a file stream reads them in
    the order they were written.
    """
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"records-{index:04d}.parquet")
    pd.DataFrame({"seq": [s for s, _ in records], "data": [d for _, d in records]}).to_parquet(path, index=False)
    os.utime(path, (base_mtime + index, base_mtime + index))
    return path


def write_baseline_file(folder: str, name: str, rows: list[dict]):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")


def golden_baseline_dicts(day="2026-02-17"):
    out = []
    for product, (_, mean, std, ui, li, ux, lx) in BASELINE_GOLDEN.items():
        out.append({"product_id": product, "date_key": day, "mean": mean, "std_dev": std,
                    "ucl_i_d": ui, "lcl_i_d": li, "ucl_d": ux, "lcl_d": lx})
    return out
