"""Input-stream jobs: decoding, the raw lake, live detection and delivery."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmaline.config import DEFAULT_RULES
from sigmaline.operators import notify as N
from sigmaline.operators import reports as R
from sigmaline.operators.delivery import (
    Publisher, ScriptedEndpoint, Sender, accept_all, accept_all_records, deliver_in_chunks, publish_each,
)
from sigmaline.plans import common
from sigmaline.plans.defaults import HOUR_RANGE, NOTIFIED_AT
from sigmaline.session import new_work_dir, use_plant_clock
from sigmaline.sources import records as REC
from sigmaline.sources.collectors import follow_files
from sigmaline.sources.lake import archive_stream, hour_filter, hour_range, scan_lake
from sigmaline.sources.limits import read_baseline_days, scan_limit_lines
from sigmaline.sources.tables import read_table, read_table_stream
from sigmaline.streaming import detection as D
from sigmaline.streaming.collect import collect_files
from sigmaline.streaming.line import run_line
from sigmaline.streaming.tables import keep_history, keep_totals, read_history, read_totals

STREAM_RECORDS_DDL = "seq bigint, arrived_at timestamp_ntz, partition_key string, datehour string, data string"


def reading_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings decoded from the input-stream records."""
    return REC.stream_readings(common.stream_records(spark, tables_dir))


def stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, reason`` of every input record the decoder sets aside."""
    return REC.record_rejects(common.stream_records(spark, tables_dir))


def decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many input records detection cannot use, per reason."""
    return R.reject_counts(REC.with_reason(common.stream_records(spark, tables_dir)))


def dedup_stream_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The input stream without at-least-once redeliveries."""
    return R.first_deliveries(common.stream_records(spark, tables_dir))


def lake_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three fields the baseline job reads from the raw lake."""
    return REC.lake_rows(common.stream_records(spark, tables_dir))


def lake_hour_range(spark: SparkSession, tables_dir: str, first: str = HOUR_RANGE[0], last: str = HOUR_RANGE[1],
                    lake_root: str | None = None) -> DataFrame:
    """Lake rows of an inclusive range of arrival hours.

    With ``lake_root`` (an archive written by ``lake_archive``) only the
    hour folders in the range are listed and read. Without it the stored
    records table is read with the hour filter pushed into the Parquet scan.
    Records are decoded after the selection.
    """
    if lake_root is not None:
        use_plant_clock(spark)
        records = hour_range(scan_lake(spark, lake_root), first, last)
    else:
        records = common.stream_records(spark, tables_dir, prefilter=hour_filter(first, last))
    return REC.lake_rows(records)


def _record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_plant_clock(spark)
    return read_table_stream(spark, tables_dir, "stream_records", STREAM_RECORDS_DDL)


def lake_archive(spark: SparkSession, tables_dir: str, lake_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Archive the input stream into the lake by arrival hour, then read the
    archive back.

    A later run with the same ``lake_root`` and ``checkpoint`` adds only the
    records that came since.
    """
    work = new_work_dir(spark, "lake")
    lake_root = lake_root or f"{work}/lake"
    archive_stream(_record_stream(spark, tables_dir), lake_root, checkpoint or f"{work}/checkpoint").awaitTermination()
    return scan_lake(spark, lake_root).select("seq", "datehour", "data")


def monitor_line(spark: SparkSession, tables_dir: str, lake_root: str | None = None, store: str | None = None,
                 out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """The whole system over the input stream: archive every record, publish
    each day's limits from what the archive held at midnight and judge the
    readings against them. Returns all alerts so far.

    The caller chooses the lake, the limits' store, the output folder and the
    checkpoint; a later run with the same ones goes on where this one stopped.
    """
    work = new_work_dir(spark, "line")
    out_dir = out_dir or f"{work}/out"
    run_line(_record_stream(spark, tables_dir), lake_root or f"{work}/lake", store or f"{work}/limits", out_dir,
             checkpoint or f"{work}/checkpoint").awaitTermination()
    return D.read_alerts(spark, f"{out_dir}/{D.ALERTS}")


def reading_history(spark: SparkSession, tables_dir: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """A clean table of readings by event day, without redeliveries.

    A later run with the same ``table`` and ``checkpoint`` adds what came
    since; a late reading changes its own day only.
    """
    work = new_work_dir(spark, "history")
    table = table or f"{work}/table"
    keep_history(_record_stream(spark, tables_dir), table, checkpoint or f"{work}/checkpoint").awaitTermination()
    return read_history(spark, table)


def daily_totals(spark: SparkSession, tables_dir: str, store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Running statistics of each product and day, corrected as late readings
    arrive. A day's limits follow from three stored rows for each product."""
    work = new_work_dir(spark, "totals")
    store = store or f"{work}/store"
    keep_totals(_record_stream(spark, tables_dir), store, checkpoint or f"{work}/checkpoint").awaitTermination()
    deviation = F.when((F.col("measured") < 2) | (F.col("low") == F.col("high")), F.lit(0.0)).otherwise(F.sqrt(F.try_divide("squares", F.col("measured") - 1)))
    return read_totals(spark, store).select(
        "date_key", "product_id", F.col("rows").alias("readings"), "measured", F.col("average").alias("mean"), deviation.alias("std_dev"))


def follow_collectors(spark: SparkSession, folder: str, lake_root: str | None = None, out_dir: str | None = None,
                      checkpoint: str | None = None, send: Sender = accept_all_records) -> DataFrame:
    """Take every record that the collectors' CSV files below ``folder`` have
    gained, archive it in the lake and send it to the input stream. Returns
    the readings of the whole lake.

    A later run with the same lake, output folder and checkpoint takes only
    what the files have gained since; ``out_dir`` keeps the receipts.
    """
    use_plant_clock(spark)
    work = new_work_dir(spark, "collect")
    lake_root = lake_root or f"{work}/lake"
    collect_files(follow_files(spark, folder), lake_root, out_dir or f"{work}/out", checkpoint or f"{work}/checkpoint", send).awaitTermination()
    return REC.stream_readings(scan_lake(spark, lake_root)).drop("seq")


def _limits_loader(spark: SparkSession, tables_dir: str, store: str | None = None):
    def load(days: list[str]) -> DataFrame:
        if store:
            return read_baseline_days(spark, store, days)
        return scan_limit_lines(read_table(spark, tables_dir, "limit_lines"))
    return load


def run_detector(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = (), on_alerts=None,
                 store: str | None = None, work_dir: str | None = None) -> str:
    """Run the live detector over the input stream until it has caught up;
    return the folder holding its sinks. A run given the ``work_dir`` of an
    earlier one goes on where that stopped."""
    work = work_dir or new_work_dir(spark, "detect-stream")
    query = D.detect_stream(
        _record_stream(spark, tables_dir), _limits_loader(spark, tables_dir, store),
        f"{work}/out", f"{work}/checkpoint", keep=keep, on_alerts=on_alerts,
    )
    query.awaitTermination()
    return f"{work}/out"


def detect_anomalies_stream(spark: SparkSession, tables_dir: str, store: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Alerts of the live detector, read back from its JSON alert sink.

    ``store`` is a folder that the daily baseline job publishes to; without
    it the stored limit lines apply. ``work_dir`` keeps alerts and checkpoint,
    so that a later run with the same folder resumes."""
    return D.read_alerts(spark, f"{run_detector(spark, tables_dir, store=store, work_dir=work_dir)}/{D.ALERTS}")


def _sink_table(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(folder).select(*columns)


SEQUENCED_COLUMNS = ["seq", "date_key", "product_id", "event_time", "thickness", "row_num"]


def stream_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream readings numbered by the keyed state."""
    out = run_detector(spark, tables_dir, keep=(D.SEQUENCED,))
    return _sink_table(spark, f"{out}/{D.SEQUENCED}", SEQUENCED_COLUMNS)


def stream_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream readings with the moving mean kept in state."""
    out = run_detector(spark, tables_dir, keep=(D.SEQUENCED,))
    return _sink_table(spark, f"{out}/{D.SEQUENCED}", [*SEQUENCED_COLUMNS, "moving_avg"])


def stream_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings released by the watermark, with the micro-batch that released
    them; readings that arrived too late are reported by ``late_readings``."""
    out = run_detector(spark, tables_dir, keep=(D.SEQUENCED,))
    return spark.read.parquet(f"{out}/{D.SEQUENCED}").select(
        "seq", "date_key", "product_id", "event_time", "thickness", F.col("batch").alias("released_in_batch"))


LATE_DDL = "seq bigint, date_key string, product_id string, event_time timestamp, thickness double, batch bigint"


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side output: readings dropped as late by the watermark, with the
    micro-batch they arrived in (no rows when nothing was late)."""
    out = run_detector(spark, tables_dir)
    try:
        late = spark.read.parquet(f"{out}/{D.LATE}")
    except AnalysisException:
        late = spark.createDataFrame([], LATE_DDL)
    return late.select("seq", "date_key", "product_id", "event_time", "thickness", F.col("batch").alias("arrived_in_batch"))


def stream_baseline_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequenced stream readings joined to the baselines published so far."""
    out = run_detector(spark, tables_dir, keep=(D.JOINED,))
    return _sink_table(spark, f"{out}/{D.JOINED}", [
        "seq", "date_key", "product_id", "event_time", "thickness", "row_num", "moving_avg",
        "ucl_i_d", "lcl_i_d", "ucl_d", "lcl_d"])


def stream_from_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the input stream starting at its newest record: a fresh start
    skips everything already present."""
    work = new_work_dir(spark, "from-latest")
    records = D.from_latest(_record_stream(spark, tables_dir), spark, f"{work}/checkpoint-start", f"{work}/checkpoint")
    readings = REC.stream_readings(records).select("seq", "event_time", "product_id", "thickness")
    query = (readings.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start(f"{work}/out"))
    query.awaitTermination()
    return spark.read.schema("seq bigint, event_time timestamp, product_id string, thickness double").parquet(f"{work}/out")


ALERT_KEYS = ("ProductId", "TargetTime", "AnomalyType", "BaselineRef")


def notify_stream_alerts(publish: Publisher, out_dir: str, notified_at=None):
    """A per-micro-batch callback that renders the batch's alerts (as read
    back from the JSON alert sink) and publishes each one once. Receipts go
    to ``{out_dir}/receipts``, one folder per batch, replaced on a re-run,
    so a restart publishes every alert at least once."""
    def on_alerts(alerts: DataFrame, batch_id: int) -> None:
        when = notified_at or N.plant_now()
        rendered = N.render(alerts, when).withColumn(
            "message", N.message(N.breach_direction(alerts), when,
                                 target_time=F.date_format("TargetTime", DEFAULT_RULES.time_pattern)))
        receipts = publish_each(rendered, publish, keys=ALERT_KEYS)
        receipts.write.mode("overwrite").parquet(f"{out_dir}/receipts/batch={batch_id:012d}")
    return on_alerts


def stream_alert_notifications(spark: SparkSession, tables_dir: str, publish: Publisher = accept_all) -> DataFrame:
    """Every alert of the live detector turned into a published notification,
    end to end: alerts pass through the JSON alert sink, and each
    micro-batch's alerts are rendered and published one by one."""
    work = new_work_dir(spark, "stream-notify")
    out = run_detector(spark, tables_dir, on_alerts=notify_stream_alerts(publish, work, NOTIFIED_AT))
    alerts = D.read_alerts(spark, f"{out}/{D.ALERTS}")
    rendered = N.render(alerts, NOTIFIED_AT).withColumn(
        "message", N.message(N.breach_direction(alerts), NOTIFIED_AT,
                             target_time=F.date_format("TargetTime", DEFAULT_RULES.time_pattern)))
    return rendered.select("ProductId", "TargetTime", "AnomalyType", "MeasuredValue", "UpperLimit", "LowerLimit",
                           "direction", "subject", "message")


def batched_delivery(spark: SparkSession, tables_dir: str, max_attempts: int = 5) -> DataFrame:
    """Deliver every input record in calls of at most 500 with retry, against
    a stand-in endpoint that replays the recorded answers in ``send_faults``,
    and return one receipt per record (written once, then read back)."""
    records = common.stream_records(spark, tables_dir).select(
        "seq", F.encode(F.col("data"), "UTF-8").alias("data"), "partition_key")
    faults = (read_table(spark, tables_dir, "send_faults")
              .where((F.col("attempt") >= 1) & (F.col("attempt") <= max_attempts))
              .select("seq", "attempt", "error_code").dropDuplicates(["seq", "attempt"]))
    script = faults.groupBy("seq").agg(F.map_from_entries(F.collect_list(F.struct("attempt", "error_code"))).alias("_m"))
    script = script.select("seq", F.transform(F.sequence(F.lit(1), F.lit(max_attempts)), lambda a: F.element_at(F.col("_m"), a)).alias("faults"))
    to_send = records.join(script, "seq", "left")
    receipts = deliver_in_chunks(to_send, ScriptedEndpoint(), key="seq", max_attempts=max_attempts)
    work = new_work_dir(spark, "delivery")
    receipts.write.mode("overwrite").parquet(f"{work}/receipts")
    return spark.read.parquet(f"{work}/receipts")
