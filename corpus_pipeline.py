"""From raw documents to token ids of a training mixture.

Quality rules drop poor documents and hosts, near copies are reduced to one,
personal data is blanked out, sources are mixed to their weights, and the texts
are encoded. Every stage takes (spark, docs, data_dir) and works on what the one
before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changemart.llm import host_rules, mixing, personal_data, piece_encoding, simhash
from changemart.llm.queries import documents, tokenizer_path
from changemart.llm.steps import written


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from hosts that do."""
    return host_rules.kept_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs, most=4, shingle_words=4)


def redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return personal_data.without_personal_data(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.mixture(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The id and the subword ids of every document of the mixture."""
    return piece_encoding.encoded(docs, tokenizer_path("piece_bpe_32k.model")).select("doc_id", "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("personal_data", redaction),
    ("source_mixture", source_mixture),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written and read back."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus/{name}")
    return docs
