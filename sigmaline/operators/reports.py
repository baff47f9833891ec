"""Reports that make data loss and chart activity visible."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigmaline.config import DEFAULT_RULES, ChartRules
from sigmaline.functions.times import day_key, parse_event_time
from sigmaline.operators.judge import is_fifth
from sigmaline.operators.sequence import KEYS
from sigmaline.session import broadcast_if_small


def reading_quality(readings: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Daily figures per product: readings, missing measurements, conflicting
    spellings of the measurement, and redelivered copies.

    ``copies`` is readings minus distinct seq; Spark plans the distinct count
    as a two-level aggregation, first by (day, product, seq), so no group has
    to hold all of a product's seq values at once.
    """
    et = parse_event_time(F.col("timestamp"), rules.time_pattern)
    both_known = (
        F.col("thickness_um").isNotNull() & ~F.isnan("thickness_um")
        & F.col("thickness").isNotNull() & ~F.isnan("thickness")
    )
    value = F.coalesce(F.col("thickness_um"), F.col("thickness"))
    rows = readings.select(
        day_key(et, rules.date_pattern).alias("date_key"), "product_id", "seq",
        (value.isNull() | F.isnan(value)).alias("_missing"),
        (both_known & (F.col("thickness_um") != F.col("thickness"))).alias("_conflict"),
    ).where(F.col("date_key").isNotNull() & F.col("product_id").isNotNull())
    agg = rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("_missing"), F.lit(1))).alias("null_thickness"),
        F.count(F.when(F.col("_conflict"), F.lit(1))).alias("conflicts"),
        F.countDistinct("seq").alias("_distinct"),
    )
    return agg.select(*KEYS, "readings", "null_thickness", "conflicts", (F.col("readings") - F.col("_distinct")).alias("copies"))


def unjudged_readings(prepared: DataFrame, baselines: DataFrame) -> DataFrame:
    """Per (date_key, product_id) with no baseline of exactly that key, the
    number of readings detection drops. Counted first, then anti-joined, so
    the join only sees one row per product-day."""
    counts = prepared.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("readings"))
    keys = broadcast_if_small(baselines.select(*KEYS).distinct())
    return counts.join(keys, KEYS, "left_anti").select(*KEYS, "readings")


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Alert counts per day, product and type, split by breach side, with
    the first and last alert time."""
    return alerts.groupBy("BaselineRef", "ProductId", "AnomalyType").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(F.when(F.col("MeasuredValue") > F.col("UpperLimit"), F.lit(1))).alias("above"),
        F.count(F.when(F.col("MeasuredValue") < F.col("LowerLimit"), F.lit(1))).alias("below"),
        F.min("TargetTime").alias("first_alert"),
        F.max("TargetTime").alias("last_alert"),
    )


def hidden_spikes(joined: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Fifth readings that breach the individuals limits yet raise nothing,
    because only their subgroup mean is tested and it stays inside."""
    spike = (F.col("thickness") > F.col("ucl_i_d")) | (F.col("thickness") < F.col("lcl_i_d"))
    inside = F.col("moving_avg").isNull() | ((F.col("moving_avg") >= F.col("lcl_d")) & (F.col("moving_avg") <= F.col("ucl_d")))
    return joined.where(is_fifth(rules) & spike & inside).select(
        F.col("product_id").alias("ProductId"), F.col("date_key").alias("BaselineRef"),
        F.col("event_time").alias("TargetTime"), "row_num", "thickness", "ucl_i_d", "lcl_i_d", "moving_avg",
    )


def reject_counts(with_reasons: DataFrame) -> DataFrame:
    """``reason, records`` for every reason with at least one record."""
    return with_reasons.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def first_deliveries(records: DataFrame) -> DataFrame:
    """One row per distinct (partition_key, data): the earliest by seq.

    A redelivery repeats the partition key and the data. The minimum of a
    struct led by seq picks the first arrival with its other columns; it is
    computed with partial aggregation, so a record delivered many times
    still reduces to one row per task before the shuffle.
    """
    first = F.min(F.struct("seq", "arrived_at", "datehour")).alias("_first")
    picked = records.groupBy("partition_key", "data").agg(first)
    return picked.select(
        F.col("_first.seq").alias("seq"), F.col("_first.arrived_at").alias("arrived_at"),
        "partition_key", F.col("_first.datehour").alias("datehour"), "data",
    )


def _join_runs(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Merge parts of one group that follow each other without a gap."""
    order = Window.partitionBy(*keys).orderBy("first_subgroup")
    end = F.col("first_subgroup") + F.col("subgroups")
    starts = F.coalesce(F.lag(end).over(order) != F.col("first_subgroup"), F.lit(True)).cast("int")
    numbered = parts.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("first_subgroup").alias("first_subgroup"), F.sum("subgroups").alias("subgroups"),
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.max("_excess").alias("_excess"),
    ).drop("_run")


def shift_periods(subgroups: DataFrame, baselines: DataFrame, block: int = 10_000) -> DataFrame:
    """Longest runs of consecutive subgroups on one side of the X-bar limits.

    Runs are first joined within blocks of consecutive subgroups. Only those
    that touch the edge of their block, two a block at most, are then joined
    across a whole product-day, so no task holds all of a day's subgroups.
    """
    keys = ["date_key", "product_id", "side"]
    limits = broadcast_if_small(baselines.groupBy(*keys[:2]).agg(F.min("ucl_d").alias("_upper"), F.max("lcl_d").alias("_lower")))
    mean = F.col("subgroup_mean")
    sides = F.array_compact(F.array(F.when(mean > F.col("_upper"), F.lit("above")), F.when(mean < F.col("_lower"), F.lit("below"))))
    above = F.col("side") == "above"
    outside = subgroups.join(limits, keys[:2]).withColumn("side", F.explode(sides)).select(
        *keys, F.floor(F.col("subgroup") / F.lit(block)).alias("_block"), F.col("subgroup").alias("first_subgroup"),
        F.lit(1).cast("long").alias("subgroups"), F.col("first_time").alias("start_time"), F.col("last_time").alias("end_time"),
        F.when(above, mean).otherwise(-mean).alias("_excess"))
    parts = _join_runs(outside, [*keys, "_block"])
    at_edge = (F.col("first_subgroup") % block == 0) | ((F.col("first_subgroup") + F.col("subgroups")) % block == 0)
    runs = parts.where(~at_edge).drop("_block").unionByName(_join_runs(parts.where(at_edge).drop("_block"), keys))
    return runs.select(*keys, "first_subgroup", "subgroups", "start_time", "end_time",
                       F.when(above, F.col("_excess")).otherwise(-F.col("_excess")).alias("worst_mean"))
