"""Detection jobs over stored readings: numbering, judging and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmaline.functions.numbers import nan_to_null
from sigmaline.operators import judge as J
from sigmaline.operators import limits as L
from sigmaline.operators import machines as M
from sigmaline.operators import reports as R
from sigmaline.operators import sequence as S
from sigmaline.operators.zones import zone_signals as find_zone_signals
from sigmaline.plans import common
from sigmaline.plans.defaults import RUN_DAY
from sigmaline.session import new_work_dir
from sigmaline.sources.limits import read_baseline_files, write_baselines
from sigmaline.sources.readings import prepare_readings
from sigmaline.sources.records import detection_readings
from sigmaline.streaming.detection import alert_json, read_alerts, write_alerts


def reading_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared reading with its position in its product-day."""
    numbered = S.number_readings(common.prepared(spark, tables_dir))
    return numbered.select("seq", "date_key", "product_id", "event_time", "thickness", "row_num")


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered readings with the mean of the last five of their product-day."""
    seq = S.sequence_readings(common.prepared(spark, tables_dir))
    return seq.select("seq", "date_key", "product_id", "event_time", "thickness", "row_num", "moving_avg")


def xbar_subgroups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The X-bar chart series: complete subgroups of five per product-day."""
    return S.xbar_subgroups(S.number_readings(common.prepared(spark, tables_dir)))


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    seq = S.sequence_readings(common.prepared(spark, tables_dir))
    return J.join_baselines(seq, common.published_baselines(spark, tables_dir))


def baseline_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered readings with the published limits of their own day."""
    return _joined(spark, tables_dir)


def xbar_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the X-bar rule on every fifth reading."""
    return J.xbar_rule(_joined(spark, tables_dir))


def individuals_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the individuals rule on all other readings."""
    return J.individuals_rule(_joined(spark, tables_dir))


def judged_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined reading in the alert layout, Normal ones included."""
    return J.judge(_joined(spark, tables_dir))


def detect_anomalies(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Provisional and Confirmed alerts of all stored readings against the
    published limits of their day. ``store`` is a folder that the daily
    baseline job publishes to; without it the stored limit lines apply."""
    prepared = common.prepared(spark, tables_dir)
    return J.detect(prepared, read_baseline_files(spark, store) if store else common.published_baselines(spark, tables_dir))


def alert_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The judged readings that are alerts."""
    return J.alerts_only(judged_readings(spark, tables_dir))


def hidden_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifth readings outside the individuals limits that raise no alert."""
    return R.hidden_spikes(_joined(spark, tables_dir))


def unjudged_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product-day without a published baseline, the readings dropped."""
    return R.unjudged_readings(common.prepared(spark, tables_dir), common.published_baselines(spark, tables_dir))


def shift_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-control periods: Confirmed subgroups that follow each other, as
    one row with its duration."""
    return R.shift_periods(xbar_subgroups(spark, tables_dir), common.published_baselines(spark, tables_dir))


def alert_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert with the machine and the place on the roll it came from."""
    speed = nan_to_null(F.coalesce("line_speed_m_min", "line_speed")).alias("line_speed")
    details = (F.col("machine_id"), nan_to_null(F.col("md_length_m")).alias("md_length_m"), F.col("td_position_mm"), speed)
    prepared = prepare_readings(common.readings(spark, tables_dir), details=details)
    return J.trace_alerts(prepared, common.published_baselines(spark, tables_dir))


def zone_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small lasting shifts and drifts inside the X-bar limits, by zone tests
    on runs of subgroup means."""
    return find_zone_signals(xbar_subgroups(spark, tables_dir), common.published_baselines(spark, tables_dir))


def production_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release report: what each machine coated from when to when, how thick
    it came out and how many alerts fell into it."""
    prepared = prepare_readings(common.readings(spark, tables_dir), details=(F.col("machine_id"),))
    return M.production_runs(prepared, alert_trace(spark, tables_dir))


def machine_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each machine's gauge reads above or below the others on the
    same products."""
    return M.machine_offsets(prepare_readings(common.readings(spark, tables_dir), details=(F.col("machine_id"),)))


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert counts per day, product and type for shift reports."""
    return R.alert_summary(detect_anomalies(spark, tables_dir))


def alert_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the detected alerts to a JSON alert sink and read them back."""
    sink = new_work_dir(spark, "alert-sink")
    write_alerts(detect_anomalies(spark, tables_dir), sink, 0)
    return read_alerts(spark, sink)


def alerts_from_lake(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Alerts of all stored readings judged against baselines computed from
    the readings themselves (each day against the three days before).

    The baselines are published first (one folder per day) and read back,
    so the size check before the join and the join itself read a small
    written table instead of recomputing the backfill."""
    store = store or new_work_dir(spark, "baselines")
    prepared = common.prepared(spark, tables_dir)
    write_baselines(L.backfill_baselines(prepared), store)
    return J.detect(prepared, read_baseline_files(spark, store))


def daily_spc_cycle(spark: SparkSession, tables_dir: str, day: dt.datetime = RUN_DAY,
                    work_dir: str | None = None) -> DataFrame:
    """The nightly cycle for one day: publish the day's baselines from the
    72 hours before it, then judge that day's readings against them and
    append the day's alerts (a rerun replaces that day's alerts)."""
    work_dir = work_dir or new_work_dir(spark, "daily-cycle")
    store, sink = f"{work_dir}/baselines", f"{work_dir}/alerts"
    start, end = L.window_bounds(day)
    baselines = L.daily_baselines(common.prepared_between(spark, tables_dir, start, end), day)
    write_baselines(baselines, store)
    day_key = day.strftime("%Y-%m-%d")
    published = read_baseline_files(spark, store).where(F.col("date_key") == day_key)
    todays = common.prepared_between(spark, tables_dir, day, day + dt.timedelta(days=1))
    alerts = J.detect(todays, published)
    alert_json_dir = f"{sink}/day={day_key}"
    alert_json(alerts).write.mode("overwrite").text(alert_json_dir)
    return read_alerts(spark, alert_json_dir)


def replay_stream_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-judge archived stream records in batch with the live job's rules,
    for days whose baselines were published late. Nothing is late here and
    nothing is pending; redelivered copies count as separate readings."""
    readings = detection_readings(common.stream_records(spark, tables_dir))
    return J.detect(readings, common.published_baselines(spark, tables_dir))
