"""Published baselines: daily per-product control limits as NDJSON lines.

Each line is one object ``{product_id, date_key, mean, std_dev, ucl_i_d,
lcl_i_d, ucl_d, lcl_d}``. Files may hold truncated lines, bare NaN values,
missing fields and notes that are not JSON; reruns may repeat a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmaline.functions import jsonfields as J
from sigmaline.session import path_exists

LIMIT_FIELDS = ["mean", "std_dev", "ucl_i_d", "lcl_i_d", "ucl_d", "lcl_d"]
BASELINE_COLUMNS = ["product_id", "date_key", *LIMIT_FIELDS]
JOIN_LIMITS = ["ucl_i_d", "lcl_i_d", "ucl_d", "lcl_d"]
BASELINE_DDL = (
    "product_id string, date_key string, mean double, std_dev double, "
    "ucl_i_d double, lcl_i_d double, ucl_d double, lcl_d double"
)
# Partition folder of the published files; a copy of date_key so that each
# line stays a complete record and a rerun can replace one day.
DAY_PARTITION = "run_day"


def decode_baseline_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Baseline rows from NDJSON lines; other columns of ``lines`` are kept.

    A line counts when it is a JSON object whose product_id and date_key are
    non-null strings; keys are kept exactly as written. The six numbers are
    read as doubles, with absent, null, NaN or non-numeric values as null.
    Extra fields are ignored and repeated keys give repeated rows.
    """
    text = F.col(line_col)
    keys = ("product_id", "date_key", *LIMIT_FIELDS)
    parsed = lines.withColumn("_v", J.parse_json_lenient(text))
    parsed = J.with_fields(parsed, F.col("_v"), keys, LIMIT_FIELDS)
    pid = J.as_string("product_id")
    day = J.as_string("date_key")
    keep = F.col("_v").isNotNull() & J.starts_as_object(text) & pid.isNotNull() & day.isNotNull()
    others = [c for c in lines.columns if c != line_col]
    return parsed.where(keep).select(
        *others,
        pid.alias("product_id"),
        day.alias("date_key"),
        *[J.lenient_double(f).alias(f) for f in LIMIT_FIELDS],
    )


def scan_limit_lines(limit_lines: DataFrame) -> DataFrame:
    """``line_id`` plus the decoded baseline of every usable stored line."""
    return decode_baseline_lines(limit_lines.select("line_id", "line")).select("line_id", *BASELINE_COLUMNS)


def write_baselines(baselines: DataFrame, root: str) -> None:
    """Publish baselines as NDJSON, one folder per day.

    Only the days present in ``baselines`` are replaced (dynamic partition
    overwrite), so a rerun of one day leaves the others alone, and an empty
    result writes and removes nothing. Baselines number products x days, so
    each day's rows are gathered into one task and written as one file.
    """
    out = baselines.select(*BASELINE_COLUMNS, F.col("date_key").alias(DAY_PARTITION)).repartition(DAY_PARTITION)
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy(DAY_PARTITION)
        .json(root))


def read_baseline_files(spark: SparkSession, root: str) -> DataFrame:
    """Every published baseline line below ``root`` as one table.

    Files are read as text and decoded line by line, so bad lines are
    skipped rather than failing the read. A missing folder is an error.
    """
    return _decoded_files(spark.read.option("recursiveFileLookup", "true").text(root))


def published_days(spark: SparkSession, root: str) -> set[str]:
    """The days for which ``write_baselines`` has published limits below ``root``."""
    if not path_exists(spark, root):
        return set()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    folders = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return {name.split("=", 1)[1] for f in folders if (name := f.getPath().getName()).startswith(f"{DAY_PARTITION}=")}


def read_baseline_days(spark: SparkSession, root: str, days: list[str]) -> DataFrame:
    """The baselines that ``write_baselines`` has published for ``days``.

    Only these days' folders are listed and read. Days without a folder, and
    a store to which nothing has been published yet, give no rows.
    """
    there = [f"{root}/{DAY_PARTITION}={day}" for day in sorted(published_days(spark, root) & set(days))]
    return _decoded_files(spark.read.text(there)) if there else spark.createDataFrame([], BASELINE_DDL)


def _decoded_files(lines: DataFrame) -> DataFrame:
    return decode_baseline_lines(lines.select(F.col("value").alias("line"))).select(*BASELINE_COLUMNS)
