"""Every job that has reference SQL returns the same rows as DuckDB does."""

import pytest

from sigmaline.plans import baselines, detection, ingest, notifications, streams
from sigmaline.plans.reference_sql import ORACLE_SQL
from tests import oracle

JOBS = {
    "reading_prepare": ingest.reading_prepare,
    "event_time_parse": ingest.event_time_parse,
    "nan_to_null": ingest.nan_to_null,
    "reading_quality": ingest.reading_quality,
    "lookback_filter": baselines.lookback_filter,
    "product_stats": baselines.product_stats,
    "sigma_guard": baselines.sigma_guard,
    "individuals_limits": baselines.individuals_limits,
    "xbar_limits": baselines.xbar_limits,
    "baseline_record": baselines.baseline_record,
    "daily_baselines": baselines.daily_baselines,
    "backfill_baselines": baselines.backfill_baselines,
    "baseline_write": baselines.baseline_write,
    "raw_lake_baselines": baselines.raw_lake_baselines,
    "reading_sequence": detection.reading_sequence,
    "moving_average": detection.moving_average,
    "baseline_join": detection.baseline_join,
    "xbar_rule": detection.xbar_rule,
    "individuals_rule": detection.individuals_rule,
    "judged_readings": detection.judged_readings,
    "alert_filter": detection.alert_filter,
    "detect_anomalies": detection.detect_anomalies,
    "alert_sink": detection.alert_sink,
    "alerts_from_lake": detection.alerts_from_lake,
    "daily_spc_cycle": detection.daily_spc_cycle,
    "alert_summary": detection.alert_summary,
    "hidden_spikes": detection.hidden_spikes,
    "xbar_subgroups": detection.xbar_subgroups,
    "unjudged_readings": detection.unjudged_readings,
    "replay_stream_detection": detection.replay_stream_detection,
    "dedup_stream_records": streams.dedup_stream_records,
    "lake_scan": streams.lake_scan,
    "lake_hour_range": streams.lake_hour_range,
    "reading_stream": streams.reading_stream,
    "decode_rejects": streams.decode_rejects,
    "batched_delivery": streams.batched_delivery,
    "baseline_scan": baselines.baseline_scan,
    "baseline_audit": baselines.baseline_audit,
    "envelope_decode": notifications.envelope_decode,
    "alert_defaults": notifications.alert_defaults,
    "breach_direction": notifications.breach_direction,
    "alert_subject": notifications.alert_subject,
    "csv_header_groups": ingest.csv_header_groups,
    "alert_message": notifications.alert_message,
    "notify_alerts": notifications.notify_alerts,
    "notification_sink": notifications.notification_sink,
}


@pytest.fixture(scope="module")
def con(sf01):
    return oracle.duck(sf01)


def test_every_reference_statement_has_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf01, con, name):
    df = JOBS[name](spark, sf01)
    oracle.assert_same(df, con, ORACLE_SQL[name], df.columns)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    import os
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return oracle.duck(odd_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    df = JOBS[name](spark, odd_dir)
    oracle.assert_same(df, odd_con, ORACLE_SQL[name], df.columns)
