"""Cases at the edge of what a record, a time or a number may be. All input is made up."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from sigmaline.functions.jsonfields import parse_json_lenient
from sigmaline.functions.numbers import two_decimals
from sigmaline.functions.times import parse_event_time
from sigmaline.operators import limits as L
from sigmaline.plans import baselines
from sigmaline.session import use_plant_clock
from sigmaline.sources.readings import prepare_readings
from sigmaline.sources.records import stream_readings
from tests.builders import reading_row, readings_df

GOOD = {"timestamp": "2026-03-19 10:00:00", "product_id": "CF-1", "thickness": 50.0}


def in_zone(zone, work):
    """Run ``work`` as on a machine in ``zone``."""
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = zone
        time.tzset()
        return work()
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_window_ignores_the_machines_time_zone(spark, sf01):
    def rows():
        return baselines.lookback_filter(spark, sf01).agg(F.count("*"), F.sum(F.hash("*"))).first()

    here = in_zone("UTC", rows)
    assert here[0] > 0 and in_zone("Asia/Tokyo", rows) == here


def test_only_whole_json_objects_are_records(spark):
    use_plant_clock(spark)
    text = json.dumps(GOOD)
    cases = {1: text + "\n", 2: text + " garbage", 3: text + text, 4: text.replace('"', "'"), 5: f"{text},{text}",
             6: text[:-1] + ', "thickness": 51.0}', 7: text.replace("50.0", '"51.2d"'), 8: text.replace("50.0", '"51.2"'), 9: "", 10: "5"}
    found = {r.seq: r.thickness for r in stream_readings(spark.createDataFrame(list(cases.items()), "seq long, data string")).collect()}
    assert found == {1: 50.0, 6: 51.0, 7: None, 8: 51.2}
    parsed = spark.createDataFrame(list(cases.items()), "seq long, data string").where(parse_json_lenient(F.col("data")).isNotNull())
    assert {r.seq for r in parsed.collect()} == {1, 6, 7, 8, 10}


def test_time_with_a_line_end_is_no_time(spark):
    row = spark.createDataFrame([("2026-03-19 10:00:00\n", "2026-03-19 10:00:00")], "a string, b string")
    assert row.select(parse_event_time(F.col("a")).isNull(), parse_event_time(F.col("b")).isNotNull()).first() == (True, True)


def test_mean_of_very_small_values(spark):
    use_plant_clock(spark)
    rows = [reading_row(i, f"2026-02-16 10:00:0{i}", "P", v) for i, v in enumerate((1e-7, 3e-7))]
    mean = L.product_stats(prepare_readings(readings_df(spark, rows))).first().mu
    assert mean == pytest.approx(2e-7, rel=1e-6)


def test_shown_figures_round_the_written_number(spark):
    row = spark.createDataFrame([(78.975, 2.675, 1.005)], "a double, b double, c double")
    assert tuple(row.select(*(two_decimals(F.col(c)) for c in "abc")).first()) == ("78.98", "2.68", "1.01")


def test_a_record_counts_however_late_it_arrived(spark, tmp_dir):
    arrived = dt.datetime(2026, 3, 21, 16)
    spark.createDataFrame([(1, arrived, "k", "2026/03/21/16", json.dumps(GOOD))],
                          "seq long, arrived_at timestamp_ntz, partition_key string, datehour string, data string").write.parquet(f"{tmp_dir}/stream_records.parquet")
    assert [(r.product_id, r.mean) for r in baselines.raw_lake_baselines(spark, tmp_dir).collect()] == [("CF-1", 50.0)]
