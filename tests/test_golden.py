"""Hand-computed baselines and alerts on small inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sigmaline.operators import judge as J
from sigmaline.operators import limits as L
from sigmaline.operators import sequence as S
from sigmaline.sources.readings import prepare_readings
from tests.builders import (BASELINE_GOLDEN, DETECTION_GOLDEN, baseline_golden_rows, detection_golden_rows,
                            readings_df)

AS_OF = dt.datetime(2026, 2, 17)


@pytest.fixture(scope="module")
def golden_baselines(spark):
    prepared = prepare_readings(readings_df(spark, baseline_golden_rows()))
    return L.daily_baselines(prepared, AS_OF)


def test_stats_and_limits(spark):
    prepared = prepare_readings(readings_df(spark, baseline_golden_rows()))
    stats = {r.product_id: r for r in L.product_stats(L.lookback(prepared, AS_OF)).collect()}
    assert {p: stats[p]["count"] for p in stats} == {p: v[0] for p, v in BASELINE_GOLDEN.items()}
    assert stats["ONE"].sigma is None


def test_daily_baselines_golden(golden_baselines):
    rows = {r.product_id: r for r in golden_baselines.collect()}
    assert set(rows) == set(BASELINE_GOLDEN)
    for product, (_, mean, std, ui, li, ux, lx) in BASELINE_GOLDEN.items():
        r = rows[product]
        assert r.date_key == "2026-02-17"
        assert (r.mean, r.std_dev, r.ucl_i_d, r.lcl_i_d, r.ucl_d, r.lcl_d) == pytest.approx((mean, std, ui, li, ux, lx), abs=1e-9)


def test_backfill_contains_golden_day(spark):
    rows = baseline_golden_rows() + [(900, "2026-02-17 08:00:00", "L", "ONE", 1.0, 1, 10.0, None, 1.0, None, "x")]
    prepared = prepare_readings(readings_df(spark, rows))
    day = {r.product_id: r for r in L.backfill_baselines(prepared).where(F.col("date_key") == "2026-02-17").collect()}
    assert set(day) == set(BASELINE_GOLDEN)
    assert day["GAP"].ucl_d == pytest.approx(32.8974)


def test_detection_golden(spark, golden_baselines):
    prepared = prepare_readings(readings_df(spark, detection_golden_rows()))
    alerts = J.detect(prepared, golden_baselines).collect()
    got = {(a.ProductId, a.TargetTime.strftime("%Y-%m-%d %H:%M:%S"), a.AnomalyType, round(a.MeasuredValue, 6),
            a.UpperLimit, a.LowerLimit) for a in alerts}
    assert got == DETECTION_GOLDEN
    assert all(a.BaselineRef == "2026-02-17" for a in alerts)


def test_hidden_spike_on_fifth_row(spark, golden_baselines):
    from sigmaline.operators.reports import hidden_spikes
    prepared = prepare_readings(readings_df(spark, detection_golden_rows()))
    joined = J.join_baselines(S.sequence_readings(prepared), golden_baselines)
    spikes = hidden_spikes(joined).collect()
    assert [(s.ProductId, s.row_num, s.thickness) for s in spikes] == [("B205", 10, 52.0)]
    assert spikes[0].moving_avg == pytest.approx(49.6)


def test_partial_subgroup_and_nulls(spark):
    prepared = prepare_readings(readings_df(spark, detection_golden_rows()))
    seq = {r.row_num: r for r in S.sequence_readings(prepared).where(F.col("product_id") == "B205").collect()}
    assert sorted(seq) == list(range(1, 22))
    assert seq[16].thickness is None and seq[16].moving_avg == pytest.approx(48.75)
    assert seq[20].moving_avg == pytest.approx(51.0)
    groups = S.xbar_subgroups(S.number_readings(prepared)).where(F.col("product_id") == "B205").collect()
    assert sorted(g.subgroup for g in groups) == [1, 2, 3, 4]
    assert {g.subgroup: g["values"] for g in groups}[4] == 3
