"""Notification jobs: alert envelopes → subjects and messages → publish."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmaline.operators import notify as N
from sigmaline.operators.delivery import Publisher, accept_all, publish_each
from sigmaline.plans.defaults import NOTIFIED_AT
from sigmaline.session import new_work_dir, spread, use_plant_clock
from sigmaline.sources.envelopes import OK, decode_envelopes
from sigmaline.sources.tables import read_table


def _decoded(spark: SparkSession, tables_dir: str, keep_parsed: bool = False) -> DataFrame:
    use_plant_clock(spark)
    return decode_envelopes(spread(read_table(spark, tables_dir, "alert_envelopes"), "envelope_id"), keep_parsed)


def envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every envelope with its decode status and payload."""
    return _decoded(spark, tables_dir)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record, decoded once, with its alert fields and the ``reason`` it
    cannot be rendered, null for a usable one."""
    decoded = _decoded(spark, tables_dir, keep_parsed=True).select("envelope_id", "record_index", "status", "parsed")
    failed = F.when(F.col("status") != OK, F.col("status"))
    return N.alert_fields(decoded).withColumn("reason", F.coalesce(failed, "reason")).drop("status")


def alert_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable alerts with defaults filled in; unusable ones are left out."""
    return _records(spark, tables_dir).where(F.col("reason").isNull()).drop("reason")


def alert_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``envelope_id, record_index, reason`` of every record not rendered."""
    return _records(spark, tables_dir).where(F.col("reason").isNotNull()).select("envelope_id", "record_index", "reason")


def breach_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Above, below or inside, with the figures shown in the message."""
    return N.breach_direction(alert_defaults(spark, tables_dir)).select(
        "envelope_id", "record_index", "direction", "shown_value", "shown_limit")


def alert_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each notification's subject line."""
    return alert_defaults(spark, tables_dir).select(
        "envelope_id", "record_index", "ProductId", N.subject(F.col("ProductId")).alias("subject"))


def alert_message(spark: SparkSession, tables_dir: str, notified_at: dt.datetime = NOTIFIED_AT) -> DataFrame:
    """Each notification's multi-line body."""
    return N.render(alert_defaults(spark, tables_dir), notified_at).select("envelope_id", "record_index", "message")


def notification_columns() -> list:
    return [
        F.col("envelope_id"), F.col("record_index"), F.col("ProductId").alias("product_id"),
        F.col("AnomalyType").alias("anomaly_type"), F.col("direction"),
        F.col("MeasuredValue").alias("measured_value"), F.col("UpperLimit").alias("upper_limit"),
        F.col("LowerLimit").alias("lower_limit"), F.col("subject"), F.col("message"),
    ]


def send_notifications(spark: SparkSession, tables_dir: str, publish: Publisher | None = accept_all,
                       notified_at: dt.datetime = NOTIFIED_AT, work_dir: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decode, render and publish every usable alert, one call each.

    Returns (notifications, receipts, rejects). One pass decodes the envelopes
    and writes accepted and rejected records side by side under ``work_dir``.
    Notifications are published from there; receipts are written once too and
    read back, since every evaluation of the publishing plan would publish
    again. Without a target nothing is sent: the call fails before the job starts.
    """
    if publish is None:
        raise ValueError("no notification target configured")
    work_dir = work_dir or new_work_dir(spark, "notify")
    rendered = N.render(_records(spark, tables_dir), notified_at).select(*notification_columns(), "reason", F.col("reason").isNull().alias("accepted"))
    rendered.write.mode("overwrite").partitionBy("accepted").parquet(f"{work_dir}/records")
    records = spark.read.schema(rendered.schema).parquet(f"{work_dir}/records")
    notifications = records.where("accepted").drop("reason", "accepted")
    publish_each(notifications, publish).write.mode("overwrite").parquet(f"{work_dir}/receipts")
    return notifications, spark.read.parquet(f"{work_dir}/receipts"), records.where("not accepted").select("envelope_id", "record_index", "reason")


def notify_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notifications sent for every usable alert record."""
    notifications, _, _ = send_notifications(spark, tables_dir)
    return notifications


def notification_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One receipt per published notification."""
    _, receipts, _ = send_notifications(spark, tables_dir)
    return receipts.select("envelope_id", "record_index", "status")
