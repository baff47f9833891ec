"""Control limits from a trailing window of readings.

Per product: mu = mean, s = sample standard deviation (0 when undefined);
with c = s if s > 0 else a tiny floor,
    individuals limits  mu ± 3c
    X-bar limits        mu ± 3·c/√5
computed unrounded and published rounded to four decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmaline.config import DEFAULT_RULES, ChartRules
from sigmaline.functions.numbers import exact_mean, exact_sum, round_half_up
from sigmaline.functions.times import wall_clock
from sigmaline.session import store_once
from sigmaline.sources.limits import BASELINE_COLUMNS, LIMIT_FIELDS


def window_bounds(as_of: dt.datetime, rules: ChartRules = DEFAULT_RULES) -> tuple[dt.datetime, dt.datetime]:
    """The baseline window ``[as_of - lookback, as_of)``."""
    return as_of - dt.timedelta(hours=rules.lookback_hours), as_of


def lookback(prepared: DataFrame, as_of: dt.datetime, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Prepared readings with ``as_of - 72 h <= event_time < as_of``.

    The lower bound is inclusive and ``as_of`` itself is excluded, so a
    backfill for a past day never sees readings from that day on.
    """
    start, end = window_bounds(as_of, rules)
    return prepared.where((F.col("event_time") >= wall_clock(start)) & (F.col("event_time") < wall_clock(end)))


def stats_aggregates(value: Column, rules: ChartRules = DEFAULT_RULES) -> list[Column]:
    """mu, sigma and count. mu and sigma skip null values; count includes them."""
    return [
        exact_mean(value, rules.mean_scale).alias("mu"),
        F.stddev_samp(value).alias("sigma"),
        F.count(F.lit(1)).alias("count"),
    ]


def product_stats(window_readings: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """``product_id, mu, sigma, count`` per exact product id.

    A grouped aggregate with partial (map-side) aggregation: each task folds
    its rows into one buffer per product before the shuffle, so a product
    with many readings does not load a single task.
    """
    return window_readings.groupBy("product_id").agg(*stats_aggregates(F.col("thickness"), rules))


def sigma_guard(stats: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Add ``std_dev`` (sigma, 0 when undefined) and ``calc_sigma`` (std_dev
    when positive, else the floor). A tiny positive sigma is kept."""
    std_dev = F.coalesce(F.col("sigma"), F.lit(0.0))
    return stats.withColumn("std_dev", std_dev).withColumn(
        "calc_sigma", F.when(F.col("std_dev") > 0, F.col("std_dev")).otherwise(F.lit(rules.sigma_floor))
    )


def individuals_limits(guarded: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Add ``ucl_i_d, lcl_i_d = mu ± 3·calc_sigma`` (null when mu is null)."""
    k = F.lit(rules.sigma_multiplier)
    return guarded.withColumn("ucl_i_d", F.col("mu") + k * F.col("calc_sigma")).withColumn(
        "lcl_i_d", F.col("mu") - k * F.col("calc_sigma")
    )


def xbar_limits(guarded: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Add ``ucl_d, lcl_d = mu ± 3·calc_sigma/√n``, using the sigma of all
    readings rather than a within-subgroup estimate."""
    k = F.lit(rules.sigma_multiplier)
    sigma_xbar = F.col("calc_sigma") / F.sqrt(F.lit(float(rules.subgroup_size)))
    return guarded.withColumn("ucl_d", F.col("mu") + k * sigma_xbar).withColumn("lcl_d", F.col("mu") - k * sigma_xbar)


def baseline_records(stats: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Published baseline rows from stats that already carry ``date_key``.

    Limits are computed from the unrounded mean and sigma; then all six
    numbers are rounded half up to four decimals. The count is not kept.
    """
    limited = xbar_limits(individuals_limits(sigma_guard(stats, rules), rules), rules)
    limited = limited.withColumn("mean", F.col("mu"))
    rounded = [round_half_up(F.col(c), rules.limit_decimals).alias(c) for c in LIMIT_FIELDS]
    return limited.select("product_id", "date_key", *rounded).select(*BASELINE_COLUMNS)


def daily_baselines(prepared: DataFrame, as_of: dt.datetime, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """One day's baselines: stats of the 72 h before ``as_of``, as published
    rows dated ``as_of``'s day. No readings in the window gives no rows."""
    stats = product_stats(lookback(prepared, as_of, rules), rules)
    return baseline_records(stats.withColumn("date_key", F.lit(as_of.strftime("%Y-%m-%d"))), rules)


def day_totals(prepared: DataFrame, rules: ChartRules = DEFAULT_RULES, arrived: Column | None = None) -> DataFrame:
    """The readings folded into few rows per product and day, which ``combine_days`` merges.

    ``own`` is the readings' day and ``until`` the last day whose limits they
    feed. They are known at every midnight after ``known``: their own day, or
    the day they arrived, if ``arrived`` tells it and it is later.
    """
    span = F.make_dt_interval(F.lit(0), F.lit(rules.lookback_hours))
    own, value = F.to_date("event_time"), F.col("thickness")
    return prepared.groupBy(
        "product_id", own.alias("own"), F.to_date(F.col("event_time") + span).alias("until"),
        (own if arrived is None else F.greatest(own, F.to_date(arrived))).alias("known"),
    ).agg(
        F.count(F.lit(1)).alias("rows"), F.count(value).alias("measured"), exact_sum(value, rules.mean_scale).alias("total"),
        F.avg(value).alias("average"), (F.var_pop(value) * F.count(value)).alias("squares"),
        F.min(value).alias("low"), F.max(value).alias("high"),
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Rows of ``day_totals`` with the same ``date_key`` and product merged into one."""
    keys = ["date_key", "product_id", "own", "until", "known"]
    same = Window.partitionBy(*keys)
    n = F.sum("measured").over(same)
    total = F.when(F.count("total").over(same) == F.count(F.lit(1)).over(same), F.try_sum("total").over(same))
    mean = F.try_divide(F.coalesce(total.cast("double"), F.sum(F.col("average") * F.col("measured")).over(same)), n)
    return totals.withColumns({"all": total, "mean": mean}).groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.sum("measured").alias("measured"), F.first("all").cast("decimal(38,15)").alias("total"), F.first("mean").alias("average"),
        F.sum(F.col("squares") + F.col("measured") * F.pow(F.col("average") - F.col("mean"), F.lit(2.0))).alias("squares"),
        F.min("low").alias("low"), F.max("high").alias("high"))


def combine_days(totals: DataFrame) -> DataFrame:
    """``run, product_id, mu, sigma, count, seen`` from the totals of the days that feed each run.

    A reading at time t falls in the window of every midnight D with
    t < D <= t + 72 h, so each row of totals is repeated for the run dates it
    feeds and for its own date. ``seen`` says whether the product has readings
    on the run date itself. Counts, sums and squared deviations then combine
    into each run's mean and standard deviation.
    """
    runs = totals.withColumn("run", F.explode(F.sequence("own", "until", F.expr("INTERVAL 1 DAY"))))
    feeds = F.col("run") > F.col("known")

    def fed(name: str) -> Column:
        return F.when(feeds, F.col(name))

    run = Window.partitionBy("run", "product_id")
    n = F.sum(fed("measured")).over(run)
    too_large = F.max(feeds & F.col("total").isNull()).over(run)
    exact = F.when(~too_large, F.try_sum(fed("total")).over(run).cast("double"))
    mu = F.try_divide(F.coalesce(exact, F.sum(fed("average") * F.col("measured")).over(run)), n)
    count = F.sum(fed("measured"))
    squares = F.sum(fed("squares") + F.col("measured") * F.pow(F.col("average") - F.col("mu"), F.lit(2.0)))
    # Equal values have no deviation, whatever their means lose in rounding.
    sigma = F.when(F.min(fed("low")) == F.max(fed("high")), F.lit(0.0)).otherwise(F.sqrt(F.try_divide(squares, count - 1)))
    return runs.withColumn("mu", mu).groupBy("run", "product_id").agg(
        F.max("mu").alias("mu"),
        F.when(count > 1, sigma).alias("sigma"),
        F.sum(fed("rows")).alias("count"),
        F.max(F.col("run") == F.col("own")).alias("seen"),
    )


def dated_baselines(combined: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Published baseline rows of the runs in ``combined`` that have readings."""
    return baseline_records(combined.where("count > 0").withColumn("date_key", F.date_format("run", rules.date_pattern)), rules)


def backfill_baselines(prepared: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Baselines for every day present in the readings, as if the daily job
    had run at each midnight, from the totals of each product and day."""
    combined = combine_days(day_totals(prepared, rules))
    # A run date counts only when some reading, of any product, falls on it.
    # The window runs over the small aggregated table (days x products).
    day_seen = F.max("seen").over(Window.partitionBy("run"))
    return dated_baselines(combined.withColumn("day_seen", day_seen).where("day_seen"), rules)


def trimmed_baselines(window_readings: DataFrame, as_of: dt.datetime, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """One day's baselines after removing outliers, with the readings ``kept``
    and ``dropped``.

    Each pass takes the limits of the readings left and drops those outside,
    until a pass drops none. What is left lies within the narrowest limits so
    far, so a pass is one aggregate of the stored window against a table of
    one row per product.
    """
    readings = store_once(window_readings.where(F.col("thickness").isNotNull()).select("product_id", "thickness"), "trim-window")
    nothing = F.lit(None)
    left = readings.select("*", nothing.cast("double").alias("_low"), nothing.cast("double").alias("_high"), nothing.cast("long").alias("_all"))
    before = None
    while True:
        stats = left.groupBy("product_id").agg(
            *stats_aggregates(F.col("thickness"), rules), F.max("_low").alias("_low"), F.min("_high").alias("_high"), F.max("_all").alias("_all"))
        fitted = store_once(individuals_limits(sigma_guard(stats, rules), rules), "trim-pass")
        count = fitted.agg(F.sum("count")).first()[0]
        if count == before or count is None:
            break
        before = count
        bounds = fitted.select("product_id", F.greatest("_low", "lcl_i_d").alias("_low"), F.least("_high", "ucl_i_d").alias("_high"),
                               F.coalesce("_all", "count").alias("_all"))
        left = readings.join(bounds, "product_id").where(F.col("thickness").between(F.col("_low"), F.col("_high")))
    counts = fitted.select("product_id", F.col("count").alias("kept"), (F.coalesce("_all", "count") - F.col("count")).alias("dropped"))
    records = baseline_records(fitted.withColumn("date_key", F.lit(as_of.strftime("%Y-%m-%d"))), rules)
    return records.join(counts, "product_id").select("product_id", "date_key", "kept", "dropped", *LIMIT_FIELDS)
