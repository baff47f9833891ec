"""Collector CSV files whose columns repeat, stay empty or hold ids."""

import json
import os

import pytest

from sigmaline.__main__ import jobs, parameters
from sigmaline.plans import ingest

# A collector file made up for the test: a repeated name, an empty unit column, an all-digit product and lot.
LINES = ["timestamp,product_id,thickness (µm),thickness,lot_seq,gauge,gauge",
         "2026-03-05 10:00:00,2701,,51.25,20260305001,7,a", '2026-03-05 10:00:01,2701,51.5,9,20260305002,8,"b,""c"""', ""]


@pytest.fixture()
def folder(tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "pc1"))
    with open(os.path.join(tmp_dir, "pc1", "thk_20260305.csv"), "w", encoding="utf-8-sig", newline="") as file:
        file.write("\r\n".join(LINES))
    return tmp_dir


def test_ingest_delivers_every_line_once(spark, folder):
    receipts = ingest.ingest_readings(spark, "unused", folder=folder).collect()
    assert len({r.line_id for r in receipts}) == 2 and {r.status for r in receipts} == {"delivered"}


def test_job_parameters_from_the_command_line():
    given = parameters(jobs()["daily_baselines"], ["as_of=2026-03-21", "store=/data/baselines"])
    assert (given["as_of"].isoformat(), given["store"]) == ("2026-03-21T00:00:00", "/data/baselines")
    with pytest.raises(ValueError):
        parameters(jobs()["daily_baselines"], ["day=2026-03-21"])
