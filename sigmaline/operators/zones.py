"""Zone tests: small lasting shifts and drifts inside the X-bar limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmaline.operators.sequence import KEYS
from sigmaline.session import broadcast_if_small

# Signal: subgroups looked at, how many of them must lie beyond, and beyond how many zones.
ZONE_TESTS = {"two_of_three": (3, 2, 2), "four_of_five": (5, 4, 1), "eight_in_row": (8, 8, 0)}

# A value on a zone's edge does not count, whatever rounding makes of it.
EDGE = 1e-9


def _recent_means(subgroups: DataFrame, block: int) -> DataFrame:
    """Add ``recent``: the means up to each subgroup, as far back as a test looks, null ones in their place.

    A product-day is cut into blocks, each of which also gets the last
    subgroups of the block before, so no task holds a whole day.
    """
    reach = max(looked_at for looked_at, _, _ in ZONE_TESTS.values()) - 1
    own, needed = (F.floor((F.col("subgroup") + ahead) / F.lit(block)) for ahead in (0, reach))
    dealt = subgroups.withColumn("own", own).withColumn("part", F.explode(F.sequence(own, needed)))
    frame = Window.partitionBy(*KEYS, "part").orderBy("subgroup").rowsBetween(-reach, 0)
    recent = F.collect_list(F.struct("subgroup_mean")).over(frame)
    return dealt.withColumn("recent", recent).where("part = own").drop("part", "own")


def zone_signals(subgroups: DataFrame, baselines: DataFrame, block: int = 10_000) -> DataFrame:
    """One row per subgroup, published limits and zone test that signals.

    A zone is a third of the way from the mean to the limit on that side.
    ``baselines`` has ``line_id``; a day published twice judges twice.
    """
    limits = broadcast_if_small(baselines.where("mean is not null and ucl_d is not null and lcl_d is not null")
                                .select(*KEYS, "line_id", "mean", "ucl_d", "lcl_d"))
    judged = _recent_means(subgroups, block).where("subgroup_mean is not null").join(limits, KEYS)

    def signals(side: str, sign: int, limit: str) -> list[Column]:
        zone = F.abs(F.col(limit) - F.col("mean")) / 3

        def found(name: str, looked_at: int, needed: int, zones: int) -> Column:
            def beyond(mean: Column) -> Column:
                return F.coalesce(sign * (mean - F.col("mean")) - zones * zone > EDGE, F.lit(False))

            last = F.slice("recent", F.greatest(F.size("recent") - looked_at + 1, F.lit(1)), F.lit(looked_at))
            enough = F.size(F.filter(last, lambda r: beyond(r["subgroup_mean"]))) >= needed
            return F.when(beyond(F.col("subgroup_mean")) & enough, F.struct(F.lit(name).alias("signal"), F.lit(side).alias("side")))

        return [found(name, *test) for name, test in ZONE_TESTS.items()]

    every = F.array_compact(F.array(*signals("above", 1, "ucl_d"), *signals("below", -1, "lcl_d")))
    return judged.withColumn("found", F.explode(every)).select(
        "line_id", *KEYS, "subgroup", "found.signal", "found.side", F.col("last_time").alias("signal_time"), "subgroup_mean")
