"""Mix sources to target weights with whole blocks of words.

Every source's documents are laid end to end in a seeded random order and
cut into blocks of equal length. The mixture is a sequence of blocks, each given
to the source with the highest quotient weight / (2 * blocks so far + 1), the
Sainte-Lague rule, so that every prefix of the sequence, and hence every shard
cut from it, holds whole blocks as near to the target weights as whole
blocks can be. A source that is wanted more than once starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changemart.llm.sharding import group_key
from changemart.llm.steps import hash_bin, running_total, word_count, written

#: Weights dealt to the sources in turn, by name.
WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, share: float = 1.5, most: int = 2, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per source (``_source``, ``source_size``).

    The sources share ``share`` times all words by weight. None gets more than
    ``most`` times its own size; what it cannot take goes to the others by
    weight. That is the level at which every source gets
    min(most * size, level * weight): sources are ordered by the level at which
    they are full, and the first one that is not full fixes it. The table has
    one row per source, so it is small enough to be ordered in one task.
    """
    by_name = Window.orderBy(F.col("_source") == "", "_source")
    weighed = sizes.withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("_full_at", most * F.col("source_size") / F.col("_weight"))
    by_level = Window.orderBy("_full_at", "_source")
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    return (
        weighed.withColumn("_wanted", share * F.sum("source_size").over(everything))
        .withColumn(
            "_level",
            (F.col("_wanted") - F.coalesce(most * F.sum("source_size").over(before), F.lit(0))) / F.sum("_weight").over(after),
        )
        .withColumn(
            "_level",
            F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_source", "_level"))).over(everything)["_level"],
        )
        .withColumn("target", F.least(most * F.col("source_size").cast("double"), F.col("_level") * F.col("_weight")))
        .select("_source", "source_size", "target")
    )


def shard_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Whole blocks per source and shard: ``_source``, ``shard``, ``blocks``.

    The seats of the first k shards together are apportioned by highest
    quotients; a shard's quota is the difference to the shards before it, which
    is never negative because more seats never cost a source one. A source's
    seats lie within sources * weight / 2 + 1 of its exact share, so only
    quotients in that range are compared.
    """
    everything = Window.partitionBy(F.lit(0))
    shares = (
        targets.filter("target > 0")
        .withColumn("_all", F.sum("target").over(everything))
        .withColumn("_share", F.col("target") / F.col("_all"))
        .withColumn("_slack", F.count("*").over(everything) * F.col("_share") / 2 + 1)
        .withColumn("_upto", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("_seats", F.floor(F.round(F.col("_all") / block_words) * F.col("_upto") / shards))
        .withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_seats") * F.col("_share") - F.col("_slack"))))
        .withColumn("_most", F.ceil(F.col("_seats") * F.col("_share") + F.col("_slack")))
    )
    upto = Window.partitionBy("_upto")
    contested = (
        shares.withColumn("_open", F.col("_seats") - F.sum("_sure").over(upto))
        .withColumn("_seat", F.explode(F.sequence("_sure", "_most")))
        .withColumn("_turn", F.row_number().over(upto.orderBy((2 * F.col("_seat") + 1) / F.col("_share"), "_source", "_seat")))
    )
    so_far = contested.groupBy("_source", "_upto").agg(
        (F.first("_sure") + F.count(F.when(F.col("_turn") <= F.col("_open"), 1))).alias("_blocks")
    )
    before = F.lag("_blocks", 1, 0).over(Window.partitionBy("_source").orderBy("_upto"))
    return so_far.select("_source", (F.col("_upto") - 1).alias("shard"), (F.col("_blocks") - before).alias("blocks"))


def shard_cuts(quotas: DataFrame, block_words: int) -> DataFrame:
    """``_cuts`` per source: which of its words, laid end to end, go to which shard (from, to)."""
    so_far = F.sum("blocks").over(Window.partitionBy("_source").orderBy("shard"))
    cut = F.struct("shard", ((so_far - F.col("blocks")) * block_words).alias("from"), (so_far * block_words).alias("to"))
    return quotas.select("_source", cut.alias("_cut")).groupBy("_source").agg(F.array_sort(F.collect_list("_cut")).alias("_cuts"))


def mixed(
    docs: DataFrame,
    share: float = 1.5,
    most: int = 2,
    weights: tuple[int, ...] = WEIGHTS,
    block_words: int = 16,
    shards: int = 16,
    seed: int = 29,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep: tuple[str, ...] = ("doc_id", "source"),
) -> DataFrame:
    """The columns ``keep`` of every row, and ``size``, ``source_size``, ``target``, ``taken`` and ``shards``.

    ``size`` counts words, ``taken`` the words the mixture uses of the row,
    repeats counted. ``shards`` says how many of them go to which shard: each shard
    gets its quota of blocks from the source's words, laid end to end in
    seeded order and as often as needed. So a row may be cut between two
    shards, and one row of a source may be cut where the quotas end.

    A NULL or empty text has size 0 and is never taken. Rows with a NULL source
    form a source of their own, last in the order of weights. Repeated rows
    count as often as they occur. All rows are kept.
    """
    keyed = written(
        docs.select(
            F.struct(*keep).alias("_row"),
            group_key(F.col(source_col)).alias("_source"),
            word_count(F.col(text_col)).alias("_size"),
            F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("_shuffled"),
        ),
        "mixing",
    )
    sizes = written(keyed.groupBy("_source").agg(F.sum("_size").alias("source_size"), F.count("*").alias("_rows")), "mixing")
    total = sizes.agg(F.sum("_rows")).first()[0] or 0
    targets = written(source_targets(sizes.drop("_rows"), share, most, weights), "mixing")
    plan = targets.join(shard_cuts(shard_quotas(targets, block_words, shards), block_words), "_source", "left")
    placed = running_total(
        keyed, ["_source"], hash_bin(F.col("_shuffled"), total), [F.col("_shuffled"), F.col("_size")], F.col("_size"), "_start"
    )

    def words_for(cut: Column) -> Column:
        starts = [F.col("_start") + times * F.col("source_size") for times in range(most)]
        overlaps = (F.least(start + F.col("_size"), cut["to"]) - F.greatest(start, cut["from"]) for start in starts)
        return sum((F.greatest(F.lit(0), overlap) for overlap in overlaps), F.lit(0)).cast("long")

    used = F.transform(F.coalesce("_cuts", F.array()), lambda cut: F.struct(cut["shard"].cast("int").alias("shard"), words_for(cut).alias("words")))
    return placed.join(plan, "_source").withColumn("_used", F.filter(used, lambda part: part["words"] > 0)).select(
        *(F.col(f"_row.`{c}`") for c in keep),
        F.col("_size").alias("size"),
        "source_size",
        "target",
        F.aggregate("_used", F.lit(0).cast("long"), lambda total, part: total + part["words"]).alias("taken"),
        F.col("_used").alias("shards"),
    )


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mixture uses them, whole and with all their columns.

    ``options`` are those of `mixed`. A row is used as often as its words are taken,
    rounded, so one that the mixture would cut is either left out or
    used once more. Only sizes and digests are sorted; texts move once. Rows with
    equal id and text share their uses evenly.
    """
    row = F.concat_ws(":", F.col(id_col), F.length(text_col), F.md5(text_col))
    narrow = docs.select(row.alias("_key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    taken = mixed(narrow, id_col="id", text_col="text", source_col="source", keep=("_key",), **options)
    uses = (
        taken.filter("size > 0").groupBy("_key").agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_uses")).filter("_uses > 0")
    )
    return (
        docs.withColumn("_key", row).join(uses, "_key")
        .withColumn("_use", F.explode(F.sequence(F.lit(1), "_uses")))
        .select(*(docs[c] for c in docs.columns))
    )
