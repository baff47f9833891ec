"""The whole system as one streaming query: lake, daily limits and detection.

Every micro-batch of input records passes three steps, in this order:

1. its records go into the lake, by arrival hour;
2. limits are published for the days of its readings, from what the lake held
   at each midnight;
3. its readings are judged against the published limits.

The steps share one checkpoint and each replaces what it wrote for the same
batch, so a batch that is repeated after a stop repeats and loses nothing, and
no reading is judged before the records that its limits rest on are stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigmaline.config import DEFAULT_RULES, ChartRules
from sigmaline.functions.times import wall_clock
from sigmaline.operators.limits import combine_days, dated_baselines, day_totals
from sigmaline.sources.lake import ARCHIVE_COLUMNS, archive_batch, batch_name, scan_event_window
from sigmaline.sources.limits import published_days, read_baseline_days, write_baselines
from sigmaline.sources.records import detection_readings
from sigmaline.streaming.detection import days_of, judge_batch, sequenced_stream, start_query


def midnight_limits(spark: SparkSession, lake_root: str, days: list[str], rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """The limits of ``days``, each from the records that had arrived before its midnight.

    All days are computed in one pass over the lake's hours that hold the
    readings of their windows. Records that arrived later change nothing.
    """
    first, last = (dt.datetime.fromisoformat(d) for d in (min(days), max(days)))
    start = first - dt.timedelta(hours=rules.lookback_hours)
    records = scan_event_window(spark, lake_root, start, last).where(F.col("arrived_at") < F.lit(max(days)).cast("timestamp_ntz"))
    readings = detection_readings(records, rules, keep=("arrived_at",))
    window = readings.where((F.col("event_time") >= wall_clock(start)) & (F.col("event_time") < wall_clock(last)))
    runs = combine_days(day_totals(window, rules, arrived=F.col("arrived_at")))
    return dated_baselines(runs.where(F.date_format("run", rules.date_pattern).isin(days)), rules)


def days_to_publish(needed: list[str], published: set[str], first_arrival: dt.datetime | None) -> list[str]:
    """The needed days without limits, and the published ones whose midnight came after the batch's first record."""
    reopened = {day for day in published if first_arrival is not None and first_arrival < dt.datetime.fromisoformat(day)}
    return sorted(set(needed) - published | reopened)


def run_line(records: DataFrame, lake_root: str, store: str, out_dir: str, checkpoint: str, *, rules: ChartRules = DEFAULT_RULES,
             available_now: bool = True, trigger_seconds: float | None = None) -> StreamingQuery:
    """Start archive, daily limits and detection on a stream of input records.

    ``records`` has the columns of the lake. The lake grows below ``lake_root``,
    limits are published in ``store`` and alerts appended below ``out_dir``.
    """
    spark = records.sparkSession
    numbered = sequenced_stream(records, rules)
    reading, record = F.struct(*numbered.columns), F.struct(*ARCHIVE_COLUMNS)
    # One read of the source feeds both the lake and the detector.
    both = numbered.select(reading.alias("reading")).unionByName(records.select(record.alias("record")), allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            arrived = batch.where("record is not null").select("record.*")
            first_arrival = arrived.agg(F.min("arrived_at")).first()[0]
            if first_arrival is not None:
                archive_batch(arrived, lake_root, batch_name(checkpoint, batch_id))
            readings = batch.where("reading is not null").select("reading.*")
            days = days_to_publish(days_of(readings.where(~F.col("late"))), published_days(spark, store), first_arrival)
            if days:
                write_baselines(midnight_limits(spark, lake_root, days, rules), store)
            judge_batch(readings, batch_id, lambda needed: read_baseline_days(spark, store, needed), out_dir, rules)
        finally:
            batch.unpersist()

    return start_query(both, process, checkpoint, available_now, trigger_seconds)
