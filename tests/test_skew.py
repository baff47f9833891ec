"""The split numbering and moving mean equal the single-window plan."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sigmaline.config import ChartRules
from sigmaline.operators import sequence as S
from sigmaline.plans import common
from tests.builders import readings_df, reading_row


def plain_plan(prepared):
    w = Window.partitionBy("date_key", "product_id").orderBy("event_time", "seq")
    return prepared.select("*", F.row_number().over(w).alias("row_num"),
                           F.avg("thickness").over(w.rowsBetween(-4, 0)).alias("moving_avg"))


def as_set(df):
    return {(r.seq, r.date_key, r.product_id, r.row_num, None if r.moving_avg is None else round(r.moving_avg, 9))
            for r in df.select("seq", "date_key", "product_id", "row_num", "moving_avg").collect()}


@pytest.mark.parametrize("block_rows", [5, 7, 64])
def test_blocks_equal_single_window(spark, sf01, block_rows):
    prepared = common.prepared(spark, sf01)
    ours = S.sequence_readings(prepared, ChartRules(block_rows=block_rows))
    assert as_set(ours) == as_set(plain_plan(prepared))


def test_hot_product_day_split(spark):
    # one product-day holds most rows, many sharing a second, with nulls and copies
    rows = []
    for i in range(3000):
        ts = f"2026-02-17 10:{(i // 7) // 60:02d}:{(i // 7) % 60:02d}"
        rows.append(reading_row(i // 2 if i % 50 == 0 else 10_000 + i, ts, "HOT", None if i % 11 == 0 else float(i % 13)))
    rows += [reading_row(90_000 + i, f"2026-02-17 11:00:{i:02d}", "COLD", 1.0) for i in range(20)]
    from sigmaline.sources.readings import prepare_readings
    prepared = prepare_readings(readings_df(spark, rows))
    ours = S.sequence_readings(prepared, ChartRules(block_rows=100))
    assert as_set(ours) == as_set(plain_plan(prepared))
    nums = sorted(r.row_num for r in ours.where("product_id = 'HOT'").collect())
    assert nums == list(range(1, 3001))
