"""Baseline jobs: control limits from the trailing 72 hours of readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmaline.functions.times import parse_event_time, wall_clock
from sigmaline.operators import limits as L
from sigmaline.plans import common
from sigmaline.plans.defaults import EMPTY_DAY, RUN_DAY
from sigmaline.session import new_work_dir, use_plant_clock
from sigmaline.sources.lake import scan_event_window
from sigmaline.sources.limits import LIMIT_FIELDS, read_baseline_days, read_baseline_files, write_baselines
from sigmaline.sources.records import lake_rows


def baseline_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published baseline line as one table, bad lines skipped."""
    return common.published_baselines(spark, tables_dir)


def _window(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    start, end = L.window_bounds(as_of)
    return common.prepared_between(spark, tables_dir, start, end)


def lookback_filter(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RUN_DAY) -> DataFrame:
    """Prepared readings of the 72 hours before ``as_of`` (as_of excluded)."""
    return _window(spark, tables_dir, as_of).select("seq", "event_time", "product_id", "thickness", "date_key")


def product_stats(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RUN_DAY) -> DataFrame:
    """Mean, sample standard deviation and count per product over the window."""
    return L.product_stats(_window(spark, tables_dir, as_of)).select("product_id", "mu", "sigma", "count")


def sigma_guard(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RUN_DAY) -> DataFrame:
    """Each product's sigma made safe for limits."""
    return L.sigma_guard(product_stats(spark, tables_dir, as_of)).select("product_id", "std_dev", "calc_sigma")


def individuals_limits(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RUN_DAY) -> DataFrame:
    """Unrounded individuals-chart limits per product."""
    g = L.sigma_guard(product_stats(spark, tables_dir, as_of))
    return L.individuals_limits(g).select("product_id", "mu", "ucl_i_d", "lcl_i_d")


def xbar_limits(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RUN_DAY) -> DataFrame:
    """Unrounded X-bar limits per product, for subgroups of five."""
    g = L.sigma_guard(product_stats(spark, tables_dir, as_of))
    return L.xbar_limits(g).select("product_id", "mu", "ucl_d", "lcl_d")


def baseline_record(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RUN_DAY) -> DataFrame:
    """The published baseline rows of one run, rounded and dated."""
    return L.daily_baselines(_window(spark, tables_dir, as_of), as_of)


def trimmed_baselines(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RUN_DAY) -> DataFrame:
    """One day's limits after removing the outliers in its own 72 hours, so
    that past spikes do not widen the limits and hide new ones."""
    return L.trimmed_baselines(_window(spark, tables_dir, as_of), as_of)


def publish_day(baselines: DataFrame, store: str) -> None:
    """Write one run's baselines; a rerun replaces only that day."""
    write_baselines(baselines, store)


def daily_baselines(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RUN_DAY, store: str | None = None) -> DataFrame:
    """Compute one day's baselines, publish them as that day's partition and
    return them as read back from the published files."""
    store = store or new_work_dir(spark, "baselines")
    publish_day(baseline_record(spark, tables_dir, as_of), store)
    return read_baseline_days(spark, store, [as_of.strftime("%Y-%m-%d")])


def backfill_baselines(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Baselines for every day present in the readings, computed in one pass
    and published one folder per day; returned as read back."""
    store = store or new_work_dir(spark, "baselines")
    publish_day(L.backfill_baselines(common.prepared(spark, tables_dir)), store)
    return read_baseline_files(spark, store).select("date_key", "product_id", *LIMIT_FIELDS)


def baseline_write(spark: SparkSession, tables_dir: str, rerun: dt.datetime = RUN_DAY, empty: dt.datetime = EMPTY_DAY) -> DataFrame:
    """Publish the full backfill, rerun one day, run a day without readings,
    and return what the published files hold.

    The rerun replaces only its own day and the empty run changes nothing,
    so the result equals the backfill.
    """
    store = new_work_dir(spark, "baselines")
    publish_day(L.backfill_baselines(common.prepared(spark, tables_dir)), store)
    for day in (rerun, empty):
        publish_day(baseline_record(spark, tables_dir, day), store)
    return read_baseline_files(spark, store).select("date_key", "product_id", *LIMIT_FIELDS)


def raw_lake_baselines(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RUN_DAY, lake_root: str | None = None,
                       store: str | None = None) -> DataFrame:
    """The daily baseline job run against the raw JSON lake.

    Records are decoded and selected by their own event time, so one that
    arrived late counts however late it was. With ``lake_root`` they come
    from an archive written by ``lake_archive``, of which only the hours that
    hold readings of the window are read. The day's baselines are published in
    ``store`` and replace those of an earlier run of that day.
    """
    use_plant_clock(spark)
    start, end = L.window_bounds(as_of)
    records = scan_event_window(spark, lake_root, start, end) if lake_root is not None else common.stream_records(spark, tables_dir)
    rows = lake_rows(records)
    et = parse_event_time(F.col("timestamp"))
    window = rows.select(F.col("seq"), et.alias("event_time"), "product_id", "thickness").where(
        F.col("product_id").isNotNull() & (F.col("event_time") >= wall_clock(start)) & (F.col("event_time") < wall_clock(end))
    )
    store = store or new_work_dir(spark, "baselines")
    publish_day(L.daily_baselines(window, as_of), store)
    return read_baseline_days(spark, store, [as_of.strftime("%Y-%m-%d")])


def baseline_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every published baseline line against the limits the readings
    themselves imply for that product and day.

    One row per published line: whether a computed baseline exists for its
    exact key, the largest absolute difference over the six numbers where
    both sides are known, and match / differs / missing.
    """
    published = common.published_baselines(spark, tables_dir)
    computed = L.backfill_baselines(common.prepared(spark, tables_dir))
    c = computed.select("date_key", "product_id", F.lit(True).alias("_found"),
                        *[F.col(f).alias(f"_c_{f}") for f in LIMIT_FIELDS])
    joined = published.join(c, ["date_key", "product_id"], "left")
    diffs = [F.abs(F.col(f) - F.col(f"_c_{f}")) for f in LIMIT_FIELDS]
    found = F.coalesce(F.col("_found"), F.lit(False))
    out = joined.select(
        "line_id", "date_key", "product_id", found.alias("computed_found"),
        F.when(found, F.greatest(*diffs)).alias("max_abs_diff"),
    )
    status = (F.when(~F.col("computed_found"), F.lit("missing"))
              .when(F.col("max_abs_diff").isNull() | (F.col("max_abs_diff") <= F.lit(1e-4)), F.lit("match"))
              .otherwise(F.lit("differs")))
    return out.withColumn("status", status)
