"""Jobs that apply the operators of this subpackage to stored tables.

Each takes ``(spark, tables_dir)``, works on every row and whole text of its
table and returns a DataFrame. Texts, spans and token ids come back as figures
and digests, so results stay small and can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmaline.llm import (
    factorisation, fmindex, language_bloom, packing, pii, secrets_crf, simhash, token_files, toxicity, vectors_pq,
)
from sigmaline.llm.textmap import crc_group
from sigmaline.session import new_work_dir
from sigmaline.sources.tables import read_table

# Documents that score below this are of poor quality.
QUALITY_THRESHOLD = 0.3


# Documents that score this or more are toxic.
TOXICITY_THRESHOLD = 0.5


def _span_text(spans: str | F.Column) -> F.Column:
    """An array of ``start, end, kind`` as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> F.Column:
    """How many spans of an array are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document's text, learned from three quarters of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = crc_group("doc_id", 4) == 2
    found = language_bloom.identify_languages(docs, language_bloom.fit_filters(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts and places, disguised data included."""
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents"))
    kinds = F.array(*map(F.lit, pii.KINDS))
    spans = F.flatten(F.transform(kinds, lambda k: F.array_sort(F.filter(F.concat("plain", "disguised"), lambda s: s["kind"] == k))))
    return found.select("doc_id", *(_count("plain", k) for k in pii.KINDS), F.sha2(_span_text("plain"), 256).alias("base_sha256"),
                        _span_text(spans).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = crc_group("doc_id", 5) == 0
    words, otherwise = toxicity.learn_words(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    model = toxicity.ToxicityModel(toxicity.count_characters(docs), words, otherwise)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's near-duplicates within its label: how many, and the group they form."""
    found = vectors_pq.near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def quality_model(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> factorisation.FactorisationMachine:
    """The quality model, fitted on four fifths of the labelled documents."""
    labels = read_table(spark, tables_dir, "labels").where(crc_group("doc_id", 5) != 0)
    return factorisation.fit_quality(read_table(spark, tables_dir, "documents") if docs is None else docs, labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document's text is, from 0 to 1, and whether it passes."""
    docs = read_table(spark, tables_dir, "documents")
    return factorisation.score_quality(docs, quality_model(spark, tables_dir)).select(
        "doc_id", (crc_group("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 13 words or more of a benchmark item."""
    hits = fmindex.benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), fmindex.is_contaminated().alias("contaminated"),
        "removal_spans")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts and places."""
    docs = read_table(spark, tables_dir, "documents")
    found = secrets_crf.scan_secrets(docs, secrets_crf.fit_tagger(docs))
    base = F.filter("secrets", lambda s: s["kind"] != "token")
    return found.select(
        "doc_id", *(_count("secrets", k) for k in secrets_crf.KINDS[:3]),
        F.sha2(_span_text(base), 256).alias("base_sha256"), _span_text("secrets").alias("spans"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; the default is the folder
    that the environment variable TOKENIZER_DIR names.
    """
    return _packed(read_table(spark, tables_dir, "documents"), tokenizer_dir)


def _packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_archive(spark: SparkSession, tables_dir: str, folder: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in the ORC token files, read back from them.

    ``folder`` is where the files go, a new folder by default. ``tokenizer_dir``
    is as for ``packed_documents``.
    """
    folder = folder or new_work_dir(spark, "token-files")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, folder)
    return token_files.checksums(token_files.read_token_files(spark, folder))
