"""Numbering readings per product and day, and the five-reading moving mean.

The charts need, for every reading, its position ``row_num`` within its
(date_key, product_id) in (event_time, seq) order, and the mean of it and
the four readings before it. The simple plan, one window partitioned by
(date_key, product_id), puts a whole product-day into a single task, and
one product may carry a large share of all readings. Both steps are
therefore split so that no task ever holds a whole product-day:

* Numbering. Readings are counted per (date_key, product_id, minute): a
  product-day has at most 1,440 minutes, whatever the data volume. A running
  sum over those counts gives each minute's offset, and a row_number within
  the minute (ordered by event_time and seq) completes the position.
* Moving mean. Rows are cut into blocks of ``block_rows`` consecutive row
  numbers. The last four rows of each block are copied into the next block
  as a halo, so a window over each block sees every frame it needs.

Both are exact: the result equals the single-window plan row for row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmaline.config import DEFAULT_RULES, ChartRules

KEYS = ["date_key", "product_id"]


def number_readings(prepared: DataFrame) -> DataFrame:
    """Add ``row_num``: 1.. within (date_key, product_id) by (event_time, seq).

    Rows with a null measurement take numbers too. Identical redelivered
    copies share seq and take consecutive numbers; being identical, which
    copy comes first does not matter.

    The readings are shuffled once, by (date_key, product_id, minute), to
    rank them within their minute. The counts per minute are combined before
    their shuffle and joined back on the keys the ranked rows lie by.
    """
    minute_keys = [*KEYS, "_minute"]
    timed = prepared.withColumn("_minute", F.date_trunc("minute", "event_time"))
    per_minute = timed.groupBy(*minute_keys).agg(F.count(F.lit(1)).alias("_in_minute"))
    earlier = Window.partitionBy(*KEYS).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_minute.select(*minute_keys, F.coalesce(F.sum("_in_minute").over(earlier), F.lit(0)).alias("_before"))
    ranked = timed.withColumn("_rank", F.row_number().over(Window.partitionBy(*minute_keys).orderBy("event_time", "seq")))
    numbered = ranked.join(offsets, minute_keys, "inner")
    return numbered.select(*prepared.columns, (F.col("_before") + F.col("_rank")).cast("bigint").alias("row_num"))


def with_moving_average(numbered: DataFrame, rules: ChartRules = DEFAULT_RULES, behind: dict[str, Column] | None = None) -> DataFrame:
    """Add ``moving_avg``: mean of the non-null measurements of rows
    row_num-4 .. row_num of the same product and day (shorter at the start
    of a day, null when all are null). ``behind`` names further aggregates
    of the same rows."""
    n = rules.subgroup_size
    size = rules.block_rows
    if size < n:
        raise ValueError("block_rows must be at least the subgroup size")
    idx = F.col("row_num") - 1
    block = F.floor(idx / F.lit(size)).cast("bigint")
    halo = (idx % F.lit(size)) >= F.lit(size - (n - 1))
    with_blocks = numbered.withColumn("_block", block).withColumn(
        "_part", F.explode(F.when(halo, F.array(F.col("_block"), F.col("_block") + 1)).otherwise(F.array(F.col("_block"))))
    )
    frame = Window.partitionBy(*KEYS, "_part").orderBy("row_num").rowsBetween(-(n - 1), 0)
    aggregates = {"moving_avg": F.avg("thickness"), **(behind or {})}
    averaged = with_blocks.select("*", *[a.over(frame).alias(name) for name, a in aggregates.items()])
    return averaged.where(F.col("_part") == F.col("_block")).drop("_block", "_part")


def sequence_readings(prepared: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """Numbered readings with their moving mean."""
    return with_moving_average(number_readings(prepared), rules)


def xbar_subgroups(numbered: DataFrame, rules: ChartRules = DEFAULT_RULES) -> DataFrame:
    """The X-bar series: complete subgroups of ``subgroup_size`` readings.

    Subgroup k of a product-day holds rows 5k-4 .. 5k. A day's trailing
    partial subgroup is left out. Each group is five rows, so the
    aggregation has no hot keys.
    """
    n = rules.subgroup_size
    grouped = numbered.withColumn("subgroup", (F.floor((F.col("row_num") - 1) / F.lit(n)) + 1).cast("bigint"))
    agg = grouped.groupBy(*KEYS, "subgroup").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.avg("thickness").alias("subgroup_mean"),
        F.count("thickness").alias("values"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return agg.where(F.col("_rows") == n).select(
        *KEYS, "subgroup", "subgroup_mean", "values", "first_time", "last_time"
    )
