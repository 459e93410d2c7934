"""One job per corpus operator, over the ``documents`` or ``source_files`` table of a data folder.

Every job takes (spark, data_dir), reads the whole table and returns one row per
document or file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemart.llm import host_rules, licenses, mixing, personal_data, piece_encoding, quality_model, rank_encoding, sharding, simhash, syncmers, token_files
from changemart.session import use_utc


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return use_utc(spark).read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the component of near copies it belongs to."""
    return simhash.near_duplicates(documents(spark, data_dir), most=4, shingle_words=4)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality, learned from the labelled ones."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scored = quality_model.quality_scores(documents(spark, data_dir), labels)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules, for documents and their hosts."""
    return host_rules.quality_verdicts(documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts of what passes the checks."""
    found = personal_data.personal_data(documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("checked", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(personal_data.span_list("checked"), 256).alias("base_sha256"),
        personal_data.span_list("spans").alias("spans"),
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, each shard with the mixture of the whole."""
    dealt = sharding.interleaved_shards(documents(spark, data_dir), shards=16)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mixture with weighted sources takes."""
    return mixing.mixed(documents(spark, data_dir))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and report what the files hold for each."""
    files = token_files.write_token_files(documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's subword ids and of the text they decode to."""
    rows = piece_encoding.encoded(documents(spark, data_dir), tokenizer_path("piece_bpe_32k.model"))
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, with their likeness."""
    return syncmers.edited_fingerprints(documents(spark, data_dir))


def encoded_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level subword ids and of the bytes they decode to."""
    rows = rank_encoding.encoded(documents(spark, data_dir), tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that applies to every file of the source trees, from the file itself or from its folders."""
    return licenses.license_scan(use_utc(spark).read.parquet(f"{data_dir.rstrip('/')}/source_files.parquet"))
