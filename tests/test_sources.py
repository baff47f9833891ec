"""Decoders on dirty input; the lake, baseline files and record encoding."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from sigmaline.operators import limits as L
from sigmaline.operators.encode import encode_records
from sigmaline.sources import records as REC
from sigmaline.sources.limits import decode_baseline_lines, read_baseline_files, write_baselines
from sigmaline.sources.readings import nan_to_null_columns, prepare_readings
from tests.builders import readings_df, reading_row

NAN = float("nan")


def records(spark, datas):
    return spark.createDataFrame([(i + 1, d, "2026/02/17/12") for i, d in enumerate(datas)], "seq bigint, data string, datehour string")


def test_record_rejects_and_reasons(spark):
    # records made up for the test, most of them deliberately broken
    good = '{"timestamp": "2026-02-17 12:00:34", "product_id": "P", "thickness (µm)": 1.5}'
    datas = ["{broken", "[1]", '"reading"', "", good,
             '{"timestamp": "bad", "product_id": "P"}', '{"timestamp": "2026-02-30 00:00:00", "product_id": "P"}',
             '{"timestamp": "2026-02-17T12:00:34", "product_id": "P"}', '{"timestamp": "2026-02-17 12:00:34"}']
    got = {r.seq: r.reason for r in REC.with_reason(records(spark, datas)).collect()}
    assert got == {1: "not_json", 2: "not_object", 3: "not_object", 4: "not_json", 5: None, 6: "bad_time",
                   7: "bad_time", 8: "bad_time", 9: "no_product"}


def test_measurement_spellings_and_values(spark):
    # made-up records covering every measurement spelling and bad value
    t = '"timestamp": "2026-02-17 12:00:34", "product_id": "P"'
    datas = ["{%s}" % t, '{%s, "thickness (µm)": "x"}' % t, '{%s, "thickness (µm)": "NaN"}' % t,
             '{%s, "thickness (µm)": "2.5"}' % t, '{%s, "thickness": "2.5"}' % t, '{%s, "thickness": NaN}' % t,
             '{%s, "thickness (µm)": null, "thickness": 3.5, "extra": {"a": 1}}' % t,
             '{%s, "thickness (µm)": 4.5, "thickness": 9.9}' % t, '{%s, "thickness (µm)": true}' % t]
    got = {r.seq: r.thickness for r in REC.stream_readings(records(spark, datas)).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 2.5, 5: 2.5, 6: None, 7: 3.5, 8: 4.5, 9: None}


def test_prepared_readings_rules(spark):
    rows = [reading_row(1, "2026-02-17 12:00:00", "P", 1.0),
            reading_row(2, "2026-02-17 12:00:01", " p ", 2.0, short_name=True),
            reading_row(3, "2026-02-17 12:00:02", None, 3.0),
            reading_row(4, "2026-02-17 12:00:03.000", "P", 4.0),
            reading_row(5, "2026-02-17 12:00:04", "P", NAN),
            reading_row(1, "2026-02-17 12:00:00", "P", 1.0)]
    got = sorted((r.seq, r.product_id, r.thickness) for r in prepare_readings(readings_df(spark, rows)).collect())
    assert got == [(1, "P", 1.0), (1, "P", 1.0), (2, " p ", 2.0), (5, "P", None)]
    nan_free = nan_to_null_columns(readings_df(spark, rows)).where(F.isnan("thickness_um")).count()
    assert nan_free == 0


def test_all_null_product_gets_null_limits(spark):
    rows = [reading_row(1, "2026-02-16 12:00:00", "Z", None), reading_row(2, "2026-02-16 12:00:01", "Z", None)]
    b = L.daily_baselines(prepare_readings(readings_df(spark, rows)), dt.datetime(2026, 2, 17)).first()
    assert b.mean is None and b.ucl_i_d is None and b.std_dev == 0.0


def test_baseline_lines_dirty(spark):
    # made-up baseline lines: truncated, non-JSON, NaN and missing fields on purpose
    lines = [
        '{"product_id": "A", "date_key": "2026-03-05", "mean": 1.0, "std_dev": 0.1, "ucl_i_d": NaN, "lcl_i_d": 0.7, "ucl_d": 1.1, "lcl_d": 0.9}',
        '{"product_id": null, "date_key": "2026-03-05", "mean": 1.0}',
        '{"product_id": "B", "date_key": "2026-03-0',
        'limits are written nightly',
        '{"product_id": "C", "date_key": "2026-03-05", "mean": 2.0, "count": 7}',
        '{"product_id": "A", "date_key": "2026-03-05", "mean": 1.5}',
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    got = {r.line_id: r for r in decode_baseline_lines(df).collect()}
    assert sorted(got) == [0, 4, 5]
    assert got[0].ucl_i_d is None and got[0].lcl_i_d == 0.7 and got[4].ucl_d is None


def test_baseline_write_rerun_and_empty_run(spark, tmp_dir):
    store = os.path.join(tmp_dir, "store")
    rows = [reading_row(i, f"2026-02-1{4 + i % 3} 12:00:0{i}", "P", 10.0 + i) for i in range(6)]
    prepared = prepare_readings(readings_df(spark, rows))
    write_baselines(L.backfill_baselines(prepared), store)
    first = sorted(tuple(r) for r in read_baseline_files(spark, store).collect())
    write_baselines(L.daily_baselines(prepared, dt.datetime(2026, 2, 16)), store)
    write_baselines(L.daily_baselines(prepared, dt.datetime(2026, 5, 1)), store)
    again = sorted(tuple(r) for r in read_baseline_files(spark, store).collect())
    assert first == again and len(first) == 2


def test_record_encode_round_trip(spark):
    rows = [reading_row(1, "2026-02-17 12:00:00", "P-µ", NAN), reading_row(1, "2026-02-17 12:00:00", "P-µ", NAN),
            reading_row(2, None, None, 1.25)]
    enc = encode_records(readings_df(spark, rows)).collect()
    assert len(enc) == 3 and len({r.partition_key for r in enc}) == 3
    decoded = [json.loads(bytes(r.data).decode("utf-8")) for r in enc]
    assert all(bytes(r.data).endswith(b"\n") for r in enc)
    assert decoded[0]["thickness (µm)"] is None and decoded[0]["product_id"] == "P-µ"
    assert set(decoded[0]) == {"timestamp", "machine_id", "product_id", "md_length (m)", "td_position (mm)",
                               "thickness (µm)", "thickness", "line_speed (m/min)", "line_speed"}
    assert "P-µ".encode("utf-8") in bytes(enc[0].data) and "(µm)".encode("utf-8") in bytes(enc[0].data)


def test_encoded_readings_decode_back(spark, sf001):
    from sigmaline.plans import ingest
    from sigmaline.sources.records import stream_readings
    from sigmaline.plans import common
    enc = ingest.record_encode(spark, sf001)
    decoded = stream_readings(enc.select("seq", F.col("data").cast("string").alias("data")))
    back = {(r.seq, r.event_time, r.product_id, r.thickness) for r in decoded.where("product_id IS NOT NULL").collect()}
    prepared = {(r.seq, r.event_time, r.product_id, r.thickness) for r in common.prepared(spark, sf001).collect()}
    assert back == prepared


def test_csv_records_round_trip_through_the_stream_decoder(spark, sf01):
    from sigmaline.plans import ingest
    from sigmaline.sources.records import stream_readings
    encoded = ingest.csv_records(spark, sf01)
    as_records = encoded.select(F.col("line_id").alias("seq"), F.col("data").cast("string").alias("data"))
    decoded = {r.seq: r for r in stream_readings(as_records).collect()}
    direct = {r.line_id: r for r in ingest.csv_readings(spark, sf01).where("event_time IS NOT NULL").collect()}
    assert set(decoded) == set(direct)
    for k, r in direct.items():
        d = decoded[k]
        assert (d.event_time, d.product_id, d.machine_id, d.thickness, d.line_speed) == \
               (r.event_time, r.product_id, r.machine_id, r.thickness, r.line_speed)


def test_command_line_lists_every_job():
    from sigmaline.__main__ import jobs
    names = set(jobs())
    assert {"detect_anomalies", "backfill_baselines", "detect_anomalies_stream", "notify_alerts", "csv_records"} <= names
    assert "run_detector" not in names


def test_extreme_values_do_not_fail_the_job(spark):
    # made-up readings far outside any real thickness, to exercise overflow paths
    rows = [reading_row(1, "2026-02-16 12:00:00", "HUGE", 1e30), reading_row(2, "2026-02-16 12:00:01", "HUGE", 3e30),
            reading_row(3, "2026-02-16 12:00:02", "BIG", 1e300), reading_row(4, "2026-02-16 12:00:03", "BIG", -1e300)]
    got = {r.product_id: r for r in L.daily_baselines(prepare_readings(readings_df(spark, rows)), dt.datetime(2026, 2, 17)).collect()}
    assert got["HUGE"].mean == pytest.approx(2e30)
    assert got["BIG"].mean == pytest.approx(0.0, abs=1e285)


def test_csv_readings_match_a_plain_csv_parser(spark, sf01):
    """Brute force: parse every collector line with Python's csv module and
    its own file's header, and compare with the distributed reader."""
    import csv
    import math

    from sigmaline.plans import ingest
    from sigmaline.sources.tables import read_table

    lines = read_table(spark, sf01, "csv_lines").toPandas()
    headers = {r.file_name: next(csv.reader([r.text])) for r in lines.itertuples() if r.line_no == 1}
    names = {"thickness": ("thickness (µm)", "thickness"), "line_speed": ("line_speed (m/min)", "line_speed")}
    known = {"timestamp", "machine_id", "product_id", "md_length (m)", "md_length", "td_position (mm)", "td_position",
             "thickness (µm)", "thickness", "line_speed (m/min)", "line_speed"}

    def num(text):
        try:
            v = float(text)
        except (TypeError, ValueError):
            return None
        return None if math.isnan(v) or math.isinf(v) else v

    expected = {}
    for r in lines.itertuples():
        if r.line_no < 2 or not r.text.strip() or r.file_name not in headers:
            continue
        cells = dict(zip(headers[r.file_name], next(csv.reader([r.text]))))
        pick = lambda keys: next((cells[k] for k in keys if k in cells and cells[k].strip() != ""), None)
        expected[r.line_id] = (
            pick(("product_id",)),
            num(pick(names["thickness"])),
            num(pick(names["line_speed"])),
            {k: v for k, v in cells.items() if k not in known},
        )
    got = {r.line_id: (r.product_id, r.thickness, r.line_speed, dict(r.extra))
           for r in ingest.csv_readings(spark, sf01).collect()}
    assert got == expected
