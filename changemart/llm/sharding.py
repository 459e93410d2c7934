"""Training shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. Dividing a
rank by the size of its source gives a fraction; sorting all rows by that
fraction interleaves the sources in proportion, and equal cuts of the sorted
order become the shards. Ranks are shifted by a seeded part of a step for every
source, or all sources of one document would meet in the middle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemart.llm.steps import hash_bin, running_total, written


def group_key(source: Column) -> Column:
    """A source's name as a key that is never NULL and keeps NULL apart from every name."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def interleaved_shards(
    docs: DataFrame, shards: int = 16, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """Deal every row to one of ``shards`` shards and to a slot in it.

    Returns one row per input row: the id, the source, ``size`` (UTF-8 bytes of
    the text plus 1), ``text_crc32``, ``shard`` and ``slot``. Shard counts
    differ by one at most; slots of a shard run from 0 without gaps.

    A NULL text counts as empty. Rows with a NULL source form a source of their
    own. Repeated rows are kept and dealt like any others; which of two equal
    rows takes which of their slots does not matter. With fewer rows than
    shards some shards stay empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(
        docs.select(
            F.col(id_col),
            F.col(source_col),
            group_key(F.col(source_col)).alias("_source"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        ).withColumn("_shuffled", F.xxhash64(F.lit(seed), F.col(id_col), F.col("text_crc32"))),
        "shards",
    )
    total = rows.count()
    by_hash = [F.col("_shuffled"), F.col(id_col), F.col("text_crc32"), F.col("size")]
    ranked = running_total(rows, ["_source"], hash_bin(F.col("_shuffled"), total), by_hash, F.lit(1), "_rank")
    counts = rows.groupBy("_source").agg(F.count("*").alias("_rows"))
    shift = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_source"), 32) / F.lit(2.0**32)
    placed = ranked.join(counts, "_source").withColumn("_fraction", (F.col("_rank") + shift) / F.col("_rows"))
    # A fraction is uniform over [0, 1), so its leading digits make even bins.
    bins = int(max(total, 1) ** 0.5) + 1
    ordered = running_total(
        placed.withColumn("_all", F.lit(0)),
        ["_all"],
        F.floor(F.col("_fraction") * bins),
        [F.col("_fraction"), F.col("_source"), F.col("_rank")],
        F.lit(1),
        "_place",
    )
    return (
        ordered.withColumn("shard", F.expr(f"cast(_place * {shards} div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"_place - (shard * {total}L + {shards - 1}) div {shards}").cast("long"))
        .select(id_col, source_col, "size", "text_crc32", "shard", "slot")
    )
