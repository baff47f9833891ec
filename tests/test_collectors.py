"""Following CSV files while they are written, and calls that are made once."""

import datetime as dt
import os

import pandas as pd
import pytest
from sigmaline.plans import ingest, streams

HEADER = 'timestamp,product_id,thickness,note\n'


def append(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "a", encoding="utf-8", newline="") as file:
        file.write(text)


def test_followed_files_give_the_rows_of_the_stored_lines(spark, sf001, tmp_dir):
    lines = spark.read.parquet(f"{sf001}/csv_lines.parquet").orderBy("file_name", "line_no").toPandas()
    at = {"lake_root": f"{tmp_dir}/lake", "checkpoint": f"{tmp_dir}/checkpoint"}
    texts = {name: "".join(f"{t}\n" for t in rows["text"]) for name, rows in lines.groupby("file_name")}
    for name, text in texts.items():
        append(f"{tmp_dir}/in/{name}", text[:len(text) // 3])
    streams.follow_collectors(spark, f"{tmp_dir}/in", **at)
    for name, text in texts.items():
        append(f"{tmp_dir}/in/{name}", text[len(text) // 3:])
    found = streams.follow_collectors(spark, f"{tmp_dir}/in", **at)
    expected = ingest.csv_readings(spark, sf001).where("event_time is not null").select(found.columns)
    assert expected.exceptAll(found).isEmpty() and found.exceptAll(expected).isEmpty()
