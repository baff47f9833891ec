"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)``,
where ``docs`` is what the stage before it kept, and returns a DataFrame that
``run`` writes as Parquet and reads again for the next stage. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmaline.llm import factorisation, fmindex, packing, secrets_crf, simhash
from sigmaline.llm.jobs import QUALITY_THRESHOLD, quality_model
from sigmaline.llm.textmap import stash
from sigmaline.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return factorisation.keep_good(docs, quality_model(spark, tables_dir, docs), QUALITY_THRESHOLD)


def _with_row_key(docs: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``docs`` with a stored number for each row, as ids may be null or repeated, and that column's name."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    return stash(docs.withColumn(key, F.monotonically_increasing_id()), purpose), key


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, rows without one last."""
    rows, key = _with_row_key(docs, "keyed")
    groups = simhash.near_duplicate_groups(rows, key=key).select(key, "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key))
    kept = rows.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select(F.col("first")[key].alias(key)), key, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats the benchmark."""
    rows, key = _with_row_key(docs, "numbered")
    hits = fmindex.benchmark_hits(rows, read_table(spark, tables_dir, "benchmark"), key=key)
    return rows.join(hits.where(fmindex.is_contaminated()).select(key), key, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask every secret in the texts and correct their lengths."""
    masked = secrets_crf.redact_secrets(docs, secrets_crf.fit_tagger(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut every document into sequences of power-of-two length, with their token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
