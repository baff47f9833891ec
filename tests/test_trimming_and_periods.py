"""Trimmed limits, out-of-control periods and traced alerts against plain Python."""

from collections import defaultdict
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from sigmaline.operators.reports import shift_periods
from sigmaline.plans import baselines, common, detection, streams


def test_trimmed_limits(spark, sf01):
    left = defaultdict(list)
    for r in baselines.lookback_filter(spark, sf01).where("thickness IS NOT NULL").collect():
        left[r.product_id].append(r.thickness)
    got = {r.product_id: r for r in baselines.trimmed_baselines(spark, sf01).collect()}
    assert set(got) == set(left) and sum(r.dropped for r in got.values()) > 0
    for product, values in left.items():
        total = len(values)
        while True:
            m, s = mean(values), stdev(values) if len(values) > 1 else 0.0
            inside = [v for v in values if abs(v - m) <= 3 * (s or 1e-6)]
            if len(inside) == len(values):
                break
            values = inside
        r = got[product]
        assert (r.kept, r.dropped) == (len(values), total - len(values))
        assert (r.mean, r.std_dev, r.ucl_i_d) == pytest.approx((m, s, m + 3 * (s or 1e-6)), abs=6e-5)


def test_periods(spark, sf01):
    limits = defaultdict(list)
    for r in common.published_baselines(spark, sf01).collect():
        limits[r.date_key, r.product_id].append(r)
    groups = detection.xbar_subgroups(spark, sf01).where("subgroup_mean IS NOT NULL").persist()
    expected, last = [], {}
    for r in groups.orderBy("date_key", "product_id", "subgroup").collect():
        for side, sign, name in (("above", 1, "ucl_d"), ("below", -1, "lcl_d")):
            if any(x[name] is not None and sign * r.subgroup_mean > sign * x[name] for x in limits[r.date_key, r.product_id]):
                key = (r.date_key, r.product_id, side)
                if key in last and last[key][3] + last[key][4] == r.subgroup:
                    last[key][4:] = [last[key][4] + 1, last[key][5], r.last_time, sign * max(sign * last[key][7], sign * r.subgroup_mean)]
                else:
                    last[key] = [*key, r.subgroup, 1, r.first_time, r.last_time, r.subgroup_mean]
                    expected.append(last[key])
    assert max(x[4] for x in expected) > 1
    for block in (10_000, 3, 1):
        found = shift_periods(groups, common.published_baselines(spark, sf01), block)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected))


def test_traced_alerts_are_the_alerts(spark, sf01):
    traced, alerts = detection.alert_trace(spark, sf01).persist(), detection.detect_anomalies(spark, sf01).persist()
    assert traced.count() == alerts.count() > 0
    assert traced.select(alerts.columns).exceptAll(alerts).isEmpty()
    own = F.col("machine_id").isNull() | F.array_contains("machines", F.col("machine_id"))
    assert traced.where(~own | (F.size("machines") > F.when(F.col("AnomalyType") == "Confirmed", 5).otherwise(1))).isEmpty()


def test_detection_against_published_limits_resumes(spark, sf001, tmp_dir):
    store, work = f"{tmp_dir}/limits", f"{tmp_dir}/work"
    baselines.backfill_baselines(spark, sf001, store)
    assert detection.detect_anomalies(spark, sf001, store).count() == detection.alerts_from_lake(spark, sf001).count()
    first = streams.detect_anomalies_stream(spark, sf001, store, work).count()
    assert first > 0 and streams.detect_anomalies_stream(spark, sf001, store, work).count() == first
