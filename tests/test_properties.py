"""Laws of the charts, checked on generated inputs and on the stored tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sigmaline.config import ChartRules
from sigmaline.operators import judge as J
from sigmaline.operators import limits as L
from sigmaline.operators import sequence as S
from sigmaline.plans import detection
from sigmaline.sources.readings import prepare_readings
from tests.builders import readings_df, reading_row

BASE = dt.datetime(2026, 2, 17, 23, 59, 50)

reading = st.tuples(
    st.sampled_from(["A", "B"]),
    st.integers(min_value=0, max_value=25),  # seconds after BASE; crosses midnight
    st.one_of(st.none(), st.floats(min_value=0, max_value=100, allow_nan=False).map(lambda x: round(x, 2))),
    st.booleans(),  # also deliver a copy of this record
)


def to_rows(items):
    rows, seq = [], 1
    for product, sec, value, copy in items:
        ts = (BASE + dt.timedelta(seconds=sec)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append(reading_row(seq, ts, product, value))
        if copy:
            rows.append(reading_row(seq, ts, product, value))
        seq += 1
    return rows


def plain(prepared):
    w = Window.partitionBy("date_key", "product_id").orderBy("event_time", "seq")
    return prepared.select("*", F.row_number().over(w).alias("row_num"),
                           F.avg("thickness").over(w.rowsBetween(-4, 0)).alias("moving_avg"))


def as_set(df):
    return sorted((r.seq, r.date_key, r.product_id, r.row_num, None if r.moving_avg is None else round(r.moving_avg, 9))
                  for r in df.select("seq", "date_key", "product_id", "row_num", "moving_avg").collect())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(reading, min_size=1, max_size=40))
def test_numbering_is_exact_and_order_free(spark, items):
    rows = to_rows(items)
    forward = prepare_readings(readings_df(spark, rows))
    backward = prepare_readings(readings_df(spark, list(reversed(rows))))
    expected = as_set(plain(forward))
    assert as_set(S.sequence_readings(forward, ChartRules(block_rows=5))) == expected
    assert as_set(S.sequence_readings(backward, ChartRules(block_rows=6))) == expected


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(reading, min_size=1, max_size=40), st.lists(reading, min_size=1, max_size=30))
def test_alerts_obey_the_chart_laws(spark, history, today):
    rows = [reading_row(10_000 + i, (BASE - dt.timedelta(hours=5, seconds=s)).strftime("%Y-%m-%d %H:%M:%S"), p, v)
            for i, (p, s, v, _) in enumerate(history)]
    rows += to_rows(today)
    prepared = prepare_readings(readings_df(spark, rows))
    baselines = L.backfill_baselines(prepared)
    for b in baselines.collect():
        if b.mean is not None:
            assert b.lcl_i_d <= b.lcl_d <= b.ucl_d <= b.ucl_i_d
    joined = J.join_baselines(S.sequence_readings(prepared), baselines)
    for r in J.alerts_only(J.judge(joined)).collect():
        assert r.MeasuredValue > r.UpperLimit or r.MeasuredValue < r.LowerLimit
    verdicts = joined.select("row_num", F.when(J.is_fifth(), J.xbar_verdict()).otherwise(J.individuals_verdict()).alias("v"))
    assert verdicts.where((F.col("v") == "Confirmed") & (F.col("row_num") % 5 != 0)).count() == 0
    assert verdicts.where((F.col("v") == "Provisional") & (F.col("row_num") % 5 == 0)).count() == 0


def test_stored_alerts_obey_the_chart_laws(spark, sf01):
    judged = detection.xbar_rule(spark, sf01).where("AnomalyType = 'Confirmed'")
    assert judged.where(F.col("row_num") % 5 != 0).count() == 0
    alerts = detection.detect_anomalies(spark, sf01)
    assert alerts.where(~((F.col("MeasuredValue") > F.col("UpperLimit")) | (F.col("MeasuredValue") < F.col("LowerLimit")))).count() == 0
    individuals = detection.individuals_rule(spark, sf01)
    assert individuals.where("AnomalyType = 'Confirmed'").count() == 0
