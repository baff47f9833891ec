"""What each machine coated, and how its gauge compares with the others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmaline.config import CONFIRMED, PROVISIONAL


def machine_name(machine_id: str | Column = "machine_id") -> Column:
    """The machine without the firmware details that may follow its name."""
    return F.substring_index(machine_id, "/", 1)


def production_runs(prepared: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row for each unbroken series of readings that a machine took of one product.

    ``prepared`` has ``machine_id``; ``alerts`` are traced ones, so each says
    which reading it was raised on and takes its place beside it. Series are
    first joined within an hour. What is left, a few rows an hour, is then
    joined over the whole time of a machine.
    """
    def product(column: str) -> Column:
        return F.translate(F.trim(column), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("product")

    nothing = F.lit(0).cast("long")
    readings = prepared.select(
        machine_name().alias("machine"), product("product_id"), "event_time", "seq", "thickness",
        F.lit(1).cast("long").alias("readings"), nothing.alias("provisional"), nothing.alias("confirmed"))
    raised = alerts.select(
        machine_name().alias("machine"), product("ProductId"), F.col("TargetTime").alias("event_time"), "seq", F.lit(None).cast("double").alias("thickness"),
        nothing.alias("readings"), *((F.col("AnomalyType") == kind).cast("long").alias(name) for kind, name in ((PROVISIONAL, "provisional"), (CONFIRMED, "confirmed"))))
    rows = readings.unionByName(raised).where("machine is not null").withColumn("hour", F.date_trunc("hour", "event_time"))

    totals = [F.sum(c).alias(c) for c in ("readings", "provisional", "confirmed")]
    within = _number_series(rows, ["machine", "hour"], ["event_time", "seq"]).groupBy("machine", "hour", "run", "product").agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
        F.sum("thickness").alias("total"), F.count("thickness").alias("measured"), *totals)
    return _number_series(within.withColumnRenamed("run", "part"), ["machine"], ["hour", "part"]).groupBy("machine", "run", "product").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.try_divide(F.sum("total"), F.sum("measured")).alias("mean"), *totals,
    ).select("machine", "run", "product", "start_time", "end_time", "readings", "mean", "provisional", "confirmed")


def _number_series(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``run``: 1.. for each series of rows with the same product."""
    ordered = Window.partitionBy(*keys).orderBy(*order)
    begins = F.coalesce(F.lag("product").over(ordered) != F.col("product"), F.lit(True)).cast("long")
    return rows.withColumn("begins", begins).withColumn(
        "run", F.sum("begins").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("begins")


def machine_offsets(prepared: DataFrame) -> DataFrame:
    """``machine, readings, products, offset``: how far each gauge reads above the others on the same products.

    Least squares over all readings, with a level for each product and an
    offset for each machine. Machines that are linked by shared products are
    compared with each other; their offsets average 0 over their readings.
    The fit needs no more than the count and mean of each machine and product,
    a table of the plant's size that does not grow with the readings.
    """
    known = prepared.where("thickness is not null and machine_id is not null")
    pairs = known.groupBy(machine_name().alias("machine"), "product_id").agg(F.count("*").alias("n"), F.avg("thickness").alias("mean")).toPandas()
    machine, names = pairs["machine"].factorize()
    product, _ = pairs["product_id"].factorize()
    n = pairs["n"].to_numpy(float)
    offsets = fit_offsets(machine, product, n, pairs["mean"].to_numpy(float))
    rows = zip(names.tolist(), np.bincount(machine, n).astype(int).tolist(), np.bincount(machine).tolist(), (offsets.round(3) + 0.0).tolist())
    return prepared.sparkSession.createDataFrame(list(rows), "machine string, readings bigint, products bigint, offset double")


def fit_offsets(machine: np.ndarray, product: np.ndarray, n: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The machines' offsets from the mean and number of readings of each machine and product.

    With the best level for every product put in, the offsets solve a linear
    system that is only ever multiplied with, by conjugate gradients.
    """
    of_machine, of_product = np.bincount(machine, n), np.bincount(product, n)

    def without_levels(values: np.ndarray) -> np.ndarray:
        """For each machine the sum of its values, less the average over all machines on the same product."""
        return np.bincount(machine, n * (values - (np.bincount(product, n * values) / of_product)[product]), len(of_machine))

    offsets, left = np.zeros(len(of_machine)), without_levels(mean)
    scaled = left / of_machine
    step, size = scaled.copy(), left @ scaled
    # As many rounds as machines suffice but for rounding.
    for _ in range(2 * len(offsets) + 10):
        if size <= 1e-20 * n.sum():
            break
        change = without_levels(step[machine])
        length = size / (step @ change)
        offsets += length * step
        left -= length * change
        scaled = left / of_machine
        size, before = left @ scaled, size
        step = scaled + size / before * step

    group = np.arange(len(offsets))
    while True:
        shared = np.full(len(of_product), len(group))
        np.minimum.at(shared, product, group[machine])
        joined = group.copy()
        np.minimum.at(joined, machine, shared[product])
        if (joined == group).all():
            break
        group = joined
    return offsets - (np.bincount(group, of_machine * offsets) / np.maximum(np.bincount(group, of_machine), 1))[group]
