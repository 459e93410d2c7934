"""Document fingerprints from closed syncmers.

A text is read as a sequence of words. Of all runs of five words, those are
chosen whose smallest inner pair of words (by hash) stands at an edge of the run.
Whether a run is chosen depends on its own words alone, so an edit only moves
the anchors it touches, and of any four neighbouring runs at least one is chosen.
Two texts are as alike as their anchors are, matched in the order of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changemart.llm.host_rules import words_of
from changemart.llm.steps import let

RUN = 5
PAIRS = RUN - 1


def anchors(text: Column) -> Column:
    """All anchors of a text in order: an array of (place, hash), place in words.

    A text of fewer than five words has one anchor, the hash of them all; a text
    without words has none. NULL counts as empty.
    """

    def of(words: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)))

        def chosen(pair: Column) -> Column:
            inner = lambda i: [F.get(pair, i + k) for k in range(1, PAIRS - 1)]
            edges = lambda i: F.least(F.get(pair, i), F.get(pair, i + PAIRS - 1))
            places = F.filter(F.sequence(F.lit(0), F.size(pair) - PAIRS), lambda i: edges(i) <= F.least(*inner(i)))
            return F.transform(
                places, lambda i: F.struct(i.alias("place"), F.xxhash64(*(F.get(pair, i + k) for k in range(PAIRS))).alias("hash"))
            )

        whole = F.array(F.struct(F.lit(0).alias("place"), F.xxhash64(words).alias("hash")))
        return (
            F.when(F.size(words) == 0, F.slice(whole, 1, 0))
            .when(F.size(words) < RUN, whole)
            .otherwise(let(pairs, chosen))
        )

    return let(words_of(F.coalesce(text, F.lit(""))), of)


def digest(found: Column) -> Column:
    """The fingerprint: a digest of all anchors and their places."""
    return F.sha2(F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["place"], x["hash"])), ","), 256)


def numbered(found: Column) -> Column:
    """Anchors as (hash, nth, place), sorted; ``nth`` counts the earlier anchors of the same hash."""

    def of(ranked: Column) -> Column:
        first = lambda i: (i == 0) | (F.get(ranked, i)["hash"] != F.get(ranked, i - 1)["hash"])
        groups = F.filter(F.transform(ranked, lambda x, i: F.when(first(i), i)), lambda i: i.isNotNull())

        def group(starts: Column) -> Column:
            members = lambda start, k: F.slice(ranked, start + 1, F.coalesce(F.get(starts, k + 1), F.size(ranked)) - start)
            return F.flatten(
                F.transform(
                    starts,
                    lambda start, k: F.transform(
                        members(start, k), lambda x, nth: F.struct(x["hash"].alias("hash"), nth.alias("nth"), x["place"].alias("place"))
                    ),
                )
            )

        return let(groups, group)

    return let(F.sort_array(F.transform(found, lambda x: F.struct(x["hash"].alias("hash"), x["place"].alias("place")))), of)


def longest_in_order(pairs: Column) -> Column:
    """How many of the pairs (place in a, place in b) can be kept so that both places rise.

    Pairs that follow each other in both texts form a run, which is kept or left
    whole. Of the chains of runs so far, only those stay that no other beats by
    ending earlier in a and being as long.
    """

    def of(ranked: Column) -> Column:
        # (place in b, rank in a), by place in b
        by_b = F.sort_array(F.transform(ranked, lambda x, i: F.struct(x["b"].alias("b"), i.alias("a"))))

        def chain(order: Column) -> Column:
            begins = lambda x, i: (i == 0) | (x["a"] != F.get(order, i - 1)["a"] + 1)
            starts = F.filter(F.transform(order, lambda x, i: F.when(begins(x, i), i)), lambda i: i.isNotNull())
            runs = let(
                starts,
                lambda at: F.transform(
                    at,
                    lambda i, k: F.struct(
                        F.get(order, i)["a"].alias("a"), (F.coalesce(F.get(at, k + 1), F.size(order)) - i).alias("length")
                    ),
                ),
            )

            def longer(chains: Column, run: Column) -> Column:
                before = F.array_max(F.transform(F.filter(chains, lambda c: c["a"] < run["a"]), lambda c: c["length"]))
                return let(
                    F.struct(run["a"].alias("a"), (run["length"] + F.coalesce(before, F.lit(0))).alias("length")),
                    lambda new: F.concat(
                        F.filter(chains, lambda c: (c["a"] < new["a"]) | (c["length"] > new["length"])), F.array(new)
                    ),
                )

            chains = F.aggregate(runs, F.array().cast("array<struct<a:int,length:int>>"), longer)
            return F.coalesce(F.array_max(F.transform(chains, lambda c: c["length"])), F.lit(0))

        return let(by_b, chain)

    return let(F.sort_array(pairs), of)


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two texts have in common in the same order, 0 to 1; both as `numbered` gives them.

    Two texts without words are alike.
    """

    def of(x: Column) -> Column:
        side = lambda name, n: F.transform(
            x[name], lambda y: F.struct(y["hash"].alias("hash"), y["nth"].alias("nth"), F.lit(n).alias("side"), y["place"].alias("place"))
        )

        def pairs(both: Column) -> Column:
            def pair(y: Column, i: Column) -> Column:
                after = F.get(both, i + 1)
                same = (after["hash"] == y["hash"]) & (after["nth"] == y["nth"])
                return F.when(same, F.struct(y["place"].alias("a"), after["place"].alias("b")))

            return F.filter(F.transform(both, pair), lambda y: y.isNotNull())

        total = F.size(x["a"]) + F.size(x["b"])
        matched = longest_in_order(let(F.sort_array(F.concat(side("a", 0), side("b", 1))), pairs))
        return F.when(total == 0, F.lit(1.0)).otherwise(let(matched, lambda n: n / (total - n)))

    return let(F.struct(a.alias("a"), b.alias("b")), of)


def with_next(docs: DataFrame, id_col: str, text_col: str, columns: dict[str, Column]) -> DataFrame:
    """Add to every row the ``columns`` of the next row in descending id order; the last gets the first's.

    The ids are cut into ranges of about equal counts, and each range is sorted
    on its own. A range also gets the highest row of the range below it, which is
    what its own last row needs, so one pass over the texts is enough.
    """
    spark = docs.sparkSession
    ids = docs.select(F.col(id_col).alias("_id"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = ids.agg(F.percentile_approx("_id", [k / parts for k in range(1, parts + 1)], 100 * parts)).first()[0] or []
    range_of = lambda tops: F.size(F.filter(F.lit(tops).cast("array<long>"), lambda top: top < F.col("_id")))
    rough = sorted(set(cuts))
    tops = sorted(
        x[1] for x in ids.withColumn("_range", range_of(rough)).groupBy("_range").agg(F.max("_id")).collect() if x[1] is not None
    )
    last = len(tops) - 1
    is_top = F.array_contains(F.lit(tops or [0]).cast("array<long>"), F.col("_id"))
    own = F.struct(F.coalesce(range_of(tops), F.lit(0)).alias("range"), F.lit(False).alias("lent"))
    above = F.struct(
        F.when(own["range"] == last, F.lit(0)).otherwise(own["range"] + 1).alias("range"), F.lit(True).alias("lent")
    )
    dealt = (
        docs.withColumns({f"_next_{name}": value for name, value in columns.items()})
        .withColumn("_id", F.col(id_col))
        .withColumn("_in", F.explode(F.when(is_top, F.array(own, above)).otherwise(F.array(own))))
    )
    order = Window.partitionBy(F.col("_in.range")).orderBy(
        F.col("_in.lent"), F.col("_id").desc_nulls_last(), F.col(text_col).desc_nulls_last()
    )
    return (
        dealt.withColumns({name: F.lead(f"_next_{name}").over(order) for name in columns})
        .filter(~F.col("_in.lent"))
        .drop("_in", "_id", *(f"_next_{name}" for name in columns))
    )


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    The edited copy ends in the beginning of the next document, in descending id
    order, in place of its own second half. Returns the id, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``, one row per input row.

    A NULL text counts as empty. A lone document follows itself. Rows with equal
    ids follow each other in the order of their texts; rows without an id come last.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), text.alias("_text"))
    following = with_next(rows, id_col, "_text", {"_after": F.col("_text")})
    half = F.floor(F.length("_text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("_text"), F.lit(1), F.length("_text") - half), F.substring(F.col("_after"), F.lit(1), half)
    )
    prints = lambda text: let(anchors(text), lambda x: F.struct(digest(x).alias("digest"), numbered(x).alias("anchors")))
    compared = let(
        F.struct(
            prints(F.col("_text")).alias("own"),
            numbered(anchors(F.col("_after"))).alias("after"),
            let(edited, lambda x: F.struct(F.sha2(x, 256).alias("sha"), prints(x).alias("print"))).alias("edited"),
        ),
        lambda x: F.struct(
            x["edited"]["sha"].alias("edited_sha256"),
            x["own"]["digest"].alias("fingerprint"),
            x["edited"]["print"]["digest"].alias("edited_fingerprint"),
            likeness(x["own"]["anchors"], x["edited"]["print"]["anchors"]).alias("near_edited"),
            likeness(x["own"]["anchors"], x["after"]).alias("near_next"),
        ),
    )
    return following.select(id_col, F.length("_text").cast("long").alias("n_chars"), F.inline(F.array(compared)))
