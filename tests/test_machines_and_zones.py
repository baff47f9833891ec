"""Production runs, gauge offsets and zone tests against plain Python."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sigmaline.operators.machines import fit_offsets
from sigmaline.operators.zones import zone_signals
from sigmaline.plans import common, detection
from sigmaline.sources.readings import prepare_readings


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def readings_of_machines(spark, tables):
    return prepare_readings(common.readings(spark, tables), details=(F.col("machine_id"),)).where("machine_id is not null")


def test_runs(spark, tables):
    alerts = defaultdict(list)
    for r in detection.alert_trace(spark, tables).collect():
        alerts[r.seq].append(r.AnomalyType)
    expected, last = [], {}
    for r in sorted(readings_of_machines(spark, tables).collect(), key=lambda r: (r.event_time, r.seq)):
        machine = r.machine_id.split("/")[0]
        product = r.product_id.strip(" ").upper()
        run = last.get(machine)
        if run is None or run["product"] != product:
            run = last[machine] = {"machine": machine, "run": run["run"] + 1 if run else 1, "product": product, "rows": []}
            expected.append(run)
        run["rows"].append(r)
    found = {(r.machine, r.run): r for r in detection.production_runs(spark, tables).collect()}
    assert len(found) == len(expected) > 10
    for run in expected:
        r, rows = found[run["machine"], run["run"]], run["rows"]
        kinds = [kind for seq in {x.seq for x in rows} for kind in alerts[seq]]
        values = [x.thickness for x in rows if x.thickness is not None]
        assert (r.product, r.start_time, r.end_time, r.readings) == (run["product"], rows[0].event_time, rows[-1].event_time, len(rows))
        assert (r.provisional, r.confirmed) == (kinds.count("Provisional"), kinds.count("Confirmed"))
        assert r.mean == (pytest.approx(np.mean(values)) if values else None)
    assert sum(r.provisional for r in found.values()) > 0


def plain_offsets(machine, product, n, mean):
    """The same fit with a dense matrix; the shortest solution, then centred in each linked group."""
    machines, products = machine.max() + 1, product.max() + 1
    design = np.zeros((len(n), machines + products))
    design[np.arange(len(n)), machine] = design[np.arange(len(n)), machines + product] = 1
    weight = np.sqrt(n)
    offsets = np.linalg.lstsq(design * weight[:, None], mean * weight, rcond=None)[0][:machines]
    of_machine, linked = np.bincount(machine, n), np.eye(machines, dtype=bool)
    for p in range(products):
        linked[np.ix_(machine[product == p], machine[product == p])] = True
    for _ in range(machines):
        linked = linked @ linked
    return np.array([offsets[m] - np.average(offsets[linked[m]], weights=of_machine[linked[m]]) for m in range(machines)])


def test_offsets_of_stored_readings(spark, tables):
    pairs = readings_of_machines(spark, tables).where("thickness is not null").groupBy(
        F.substring_index("machine_id", "/", 1).alias("machine"), "product_id").agg(F.count("*").alias("n"), F.avg("thickness").alias("mean")).toPandas()
    machine, names = pairs["machine"].factorize()
    expected = plain_offsets(machine, pairs["product_id"].factorize()[0], pairs["n"].to_numpy(float), pairs["mean"].to_numpy())
    found = {r.machine: r for r in detection.machine_offsets(spark, tables).collect()}
    assert set(found) == set(names)
    for name, offset in zip(names, expected):
        assert found[name].offset == pytest.approx(offset, abs=1e-3)
        assert found[name].readings == pairs[pairs["machine"] == name]["n"].sum()


def test_machines_are_compared_along_chains_of_products():
    # Machine k reads k too high; k and k+1 share product k. The last machine shares nothing.
    machine = np.array([*(m for k in range(30) for m in (k, k + 1)), 31])
    product = np.array([*(k for k in range(30) for _ in (0, 1)), 30])
    found = fit_offsets(machine, product, np.ones(61), 100.0 * product + machine)
    weights = np.bincount(machine)[:31]
    assert found[:31] == pytest.approx(np.arange(31) - np.average(np.arange(31), weights=weights), abs=1e-6)
    assert found[31] == 0


def test_zones(spark, tables):
    tests = {"two_of_three": (3, 2, 2), "four_of_five": (5, 4, 1), "eight_in_row": (8, 8, 0)}
    series = defaultdict(dict)
    groups = detection.xbar_subgroups(spark, tables).persist()
    for r in groups.collect():
        series[r.date_key, r.product_id][r.subgroup] = r
    expected = set()
    for line in common.published_baselines(spark, tables).collect():
        if None in (line["mean"], line.ucl_d, line.lcl_d):
            continue
        of_day = series.get((line.date_key, line.product_id), {})
        for number, r in of_day.items():
            for side, sign, limit in (("above", 1, line.ucl_d), ("below", -1, line.lcl_d)):
                for signal, (looked_at, needed, zones) in tests.items():
                    edge = zones * abs(limit - line["mean"]) / 3 + 1e-9
                    last = [of_day[k].subgroup_mean for k in range(max(1, number - looked_at + 1), number + 1)]
                    beyond = [m is not None and sign * (m - line["mean"]) > edge for m in last]
                    if beyond[-1] and sum(beyond) >= needed:
                        expected.add((line.line_id, r.date_key, r.product_id, number, signal, side, r.last_time, r.subgroup_mean))
    assert {e[4] for e in expected} == set(tests)
    for block in (10_000, 9):
        found = [tuple(r) for r in zone_signals(groups, common.published_baselines(spark, tables), block).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
