"""Judging numbered readings against the day's published limits.

Every reading is numbered per product and day. On every fifth row the mean
of its subgroup of five is compared with the X-bar limits (Confirmed); on
all other rows the reading itself is compared with the individuals limits
(Provisional). Comparisons are strict and a comparison with null never
alerts. A spike on a fifth row is therefore only caught if it moves the
subgroup mean out of limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmaline.config import CONFIRMED, DEFAULT_RULES, NORMAL, PROVISIONAL, ChartRules
from sigmaline.operators.sequence import KEYS, number_readings, sequence_readings, with_moving_average
from sigmaline.session import broadcast_if_small
from sigmaline.sources.limits import JOIN_LIMITS

ALERT_COLUMNS = ["AnomalyType", "TargetTime", "MeasuredValue", "UpperLimit", "LowerLimit", "BaselineRef", "ProductId"]
JOINED_COLUMNS = ["seq", "date_key", "product_id", "event_time", "thickness", "row_num", "moving_avg", *JOIN_LIMITS]


def join_baselines(sequenced: DataFrame, baselines: DataFrame, details: tuple[str, ...] = ()) -> DataFrame:
    """Attach the four limits of the reading's own product and day.

    An inner join on exact text keys: a reading without a baseline for its
    own day is dropped (no fallback to another day) and a key published k
    times yields k rows. Baselines number products x days, so they are
    broadcast when their size is within bounds; beyond it the join shuffles
    and adaptive execution splits skewed keys. ``details`` are further
    columns to keep.
    """
    limits = broadcast_if_small(baselines.select(*KEYS, *JOIN_LIMITS))
    return sequenced.join(limits, KEYS, "inner").select(*JOINED_COLUMNS, *details)


def is_fifth(rules: ChartRules = DEFAULT_RULES) -> Column:
    return (F.col("row_num") % F.lit(rules.subgroup_size)) == 0


def xbar_verdict() -> Column:
    breach = (F.col("moving_avg") > F.col("ucl_d")) | (F.col("moving_avg") < F.col("lcl_d"))
    return F.when(breach, F.lit(CONFIRMED)).otherwise(F.lit(NORMAL))


def individuals_verdict() -> Column:
    breach = (F.col("thickness") > F.col("ucl_i_d")) | (F.col("thickness") < F.col("lcl_i_d"))
    return F.when(breach, F.lit(PROVISIONAL)).otherwise(F.lit(NORMAL))


def xbar_rule(joined: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Fifth rows only, judged by their subgroup mean against X-bar limits."""
    return joined.where(is_fifth(rules)).select(
        "seq", "date_key", "product_id", "event_time", "row_num", "moving_avg", "ucl_d", "lcl_d",
        xbar_verdict().alias("AnomalyType"),
    )


def individuals_rule(joined: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """All other rows, judged by their own value against individuals limits."""
    return joined.where(~is_fifth(rules)).select(
        "seq", "date_key", "product_id", "event_time", "row_num", "thickness", "ucl_i_d", "lcl_i_d",
        individuals_verdict().alias("AnomalyType"),
    )


def judge(joined: DataFrame, rules: ChartRules = DEFAULT_RULES, details: tuple[str | Column, ...] = ()) -> DataFrame:
    """Every joined reading in the alert layout, Normal rows included, with
    the value and limit pair of the rule that applied, then ``details``."""
    fifth = is_fifth(rules)
    return joined.select(
        F.when(fifth, xbar_verdict()).otherwise(individuals_verdict()).alias("AnomalyType"),
        F.col("event_time").alias("TargetTime"),
        F.when(fifth, F.col("moving_avg")).otherwise(F.col("thickness")).alias("MeasuredValue"),
        F.when(fifth, F.col("ucl_d")).otherwise(F.col("ucl_i_d")).alias("UpperLimit"),
        F.when(fifth, F.col("lcl_d")).otherwise(F.col("lcl_i_d")).alias("LowerLimit"),
        F.col("date_key").alias("BaselineRef"),
        F.col("product_id").alias("ProductId"),
        *details,
    )


def alerts_only(judged: DataFrame) -> DataFrame:
    """Judged rows that are alerts (Provisional or Confirmed)."""
    return judged.where(F.col("AnomalyType") != F.lit(NORMAL))


def detect(prepared: DataFrame, baselines: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Alerts for prepared readings judged against ``baselines``.

    Readings are numbered over all of their product-day before the lookup,
    so a missing baseline drops rows but never shifts the numbering.
    """
    return alerts_only(judge(join_baselines(sequence_readings(prepared, rules), baselines), rules))


def trace_alerts(prepared: DataFrame, baselines: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Alerts with the place of the reading they were raised on.

    ``prepared`` also has ``machine_id, md_length_m, td_position_mm,
    line_speed``. ``machines`` lists the machines behind the judged value: the
    reading's own, or those of all five rows of a subgroup.
    """
    place = ("machine_id", "md_length_m", "td_position_mm", "line_speed")
    sequenced = with_moving_average(number_readings(prepared), rules, {"_machines": F.collect_set("machine_id")})
    joined = join_baselines(sequenced, baselines, (*place, "_machines"))
    machines = F.when(is_fifth(rules), F.sort_array("_machines")).otherwise(F.array_compact(F.array("machine_id")))
    return alerts_only(judge(joined, rules, ("seq", *place, machines.alias("machines"))))
