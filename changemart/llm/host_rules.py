"""Quality rules for documents and for the hosts they come from.

A document that breaks a rule is dropped, whatever its host. The failures are
also counted per host and rule; a host's failure rate is shrunk towards the rate
of all hosts by a beta prior fitted to the hosts themselves, so a host with few
documents is judged mostly by what is usual. The rate decides on documents that come near
a limit: they stay, but go if their host breaks that rule far more often than
is usual. Hosts that break a rule nearly always lose all their documents.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemart.llm.steps import SPACE_PATTERN, SPACES, WORD_PATTERN, let, written

#: Document rules; their failures are also counted per host.
RULES = {
    "too_short": "n_words < 20",
    "repeats_itself": "100 * n_repeat_words > 30 * n_words",
    "symbol_noise": "10 * n_symbols > word_chars",
    "repeats_lines": "n_dup_lines > 10 and 2 * n_dup_lines > n_lines",
}
#: When a document comes near a rule's limit.
NEAR = {
    "too_short": "n_words < 40",
    "repeats_itself": "100 * n_repeat_words > 15 * n_words",
    "symbol_noise": "20 * n_symbols > word_chars",
    "repeats_lines": "n_dup_lines > 5 and 4 * n_dup_lines > n_lines",
}
#: A host is poor by a rule if its rate exceeds that of all hosts by this factor.
POOR = 2.0
#: Rules that ``base_failed`` reports.
BASE_RULES = ("too_short", "repeats_itself")


def any_of(rules: Iterable[str]) -> Column:
    """Whether a document breaks one of the rules."""
    return reduce(Column.__or__, map(F.col, rules))


def words_of(text: Column) -> Column:
    """The words of a text that is not NULL, in order."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_PATTERN))


def repeated_words(words: Column, window: int = 8) -> Column:
    """Words inside windows of ``window`` words that occur twice or more in the text.

    Windows are compared by a 64-bit hash. Only texts in which two windows are
    equal go through the sort that finds where they are.
    """

    def covered(hashes: Column) -> Column:
        def of(ranked: Column) -> Column:
            same = lambda i, x: F.coalesce(F.get(ranked, i)["hash"] == x["hash"], F.lit(False))
            places = F.sort_array(
                F.filter(
                    F.transform(ranked, lambda x, i: F.when(same(i - 1, x) | same(i + 1, x), x["place"])),
                    lambda place: place.isNotNull(),
                )
            )
            return let(
                places,
                lambda at: F.aggregate(
                    F.transform(at, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - p, F.lit(window)))),
                    F.lit(0),
                    lambda total, n: total + n,
                ),
            )

        return let(F.array_sort(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("place")))), of)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - window), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(window)))
    )
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(
        let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    )


def measures(text: Column) -> Column:
    """What the rules look at, as one struct. NULL counts as an empty text."""

    def of(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return let(
            F.struct(words_of(text).alias("words"), lines.alias("lines")),
            lambda x: F.struct(
                F.size(x["words"]).cast("long").alias("n_words"),
                F.length(F.array_join(x["words"], "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                F.size(x["lines"]).cast("long").alias("n_lines"),
                (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
                repeated_words(x["words"]).cast("long").alias("n_repeat_words"),
            ),
        )

    return let(F.coalesce(text, F.lit("")), of)


def host_verdicts(judged: DataFrame, host_col: str, most: float) -> DataFrame:
    """Every host with ``host_failed`` (the shrunk rate of any rule exceeds ``most``) and ``poor``.

    ``poor`` lists the rules whose shrunk rate is over `POOR` times the mean of
    all hosts. The prior of a rule is the beta distribution with the mean and variance of
    the hosts' rates. Its weight is held between 1 and 1,000 documents, which
    also settles the cases without a variance (one host, or equal rates).

    The result is written, so that Spark knows its size: it is broadcast if small.
    """
    hosts = judged.filter(F.col(host_col).isNotNull()).groupBy(host_col).agg(
        F.count("*").alias("_docs"), *(F.sum(F.col(rule).cast("int")).alias(rule) for rule in RULES)
    )
    rates = {rule: F.col(rule) / F.col("_docs") for rule in RULES}
    prior = hosts.agg(
        *(F.avg(rate).alias(f"{rule}_mean") for rule, rate in rates.items()),
        *(F.var_pop(rate).alias(f"{rule}_var") for rule, rate in rates.items()),
    )
    fitted = prior.first().asDict()
    failed, poor = F.lit(False), []
    for rule in RULES:
        mean, variance = fitted[f"{rule}_mean"] or 0.0, fitted[f"{rule}_var"] or 0.0
        weight = min(1000.0, max(1.0, mean * (1 - mean) / variance - 1)) if variance else 1000.0
        rate = (F.col(rule) + weight * mean) / (F.col("_docs") + weight)
        failed = failed | (rate > most)
        poor.append(F.when(rate > POOR * mean, F.lit(rule)))
    return written(hosts.select(host_col, failed.alias("host_failed"), F.array_compact(F.array(*poor)).alias("poor")), "host_rules")


def kept() -> Column:
    """The joined verdict on a document with its measures, its broken rules and its host's verdict."""
    near = F.array(*(F.when(F.expr(near), F.lit(rule)) for rule, near in NEAR.items()))
    poor = F.coalesce(F.arrays_overlap(F.array_compact(near), "poor"), F.lit(False))
    return ~(any_of(RULES) | F.coalesce("host_failed", F.lit(False)) | poor)


def quality_verdicts(
    docs: DataFrame, most: float = 0.8, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """One row per row of ``docs``: the id, the measures, ``base_failed``, ``host_failed`` and ``kept``.

    ``kept`` joins both verdicts: the document breaks no rule and comes near none by which its
    host is poor, and the host does not fail. A NULL or empty text has no words and fails as
    too short. A document without a host is judged by its own rules alone. Repeated
    rows each get their row and count as often as they occur.
    """
    measured = docs.select(F.col(id_col), F.col(host_col), measures(F.col(text_col)).alias("_is"))
    judged = written(
        measured.select(id_col, host_col, "_is.*").select(
            "*", *(F.expr(rule).alias(name) for name, rule in RULES.items())
        ),
        "host_rules",
    )
    return (
        judged.join(host_verdicts(judged, host_col, most), host_col, "left")
        .withColumn("base_failed", any_of(BASE_RULES))
        .withColumn("kept", kept())
        .withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
        .select(
            id_col, host_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            *RULES, "base_failed", "host_failed", "kept",
        )
    )


def kept_documents(docs: DataFrame, most: float = 0.8, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that `quality_verdicts` keeps.

    Every row is judged by its own text, so repeated ids are no problem.
    """
    measured = docs.select(
        F.struct(*(F.col(c) for c in docs.columns)).alias("_row"), F.col(host_col).alias("_host"), measures(F.col(text_col)).alias("_is")
    )
    judged = written(measured.select("_row", "_host", "_is.*").select("*", *(F.expr(rule).alias(name) for name, rule in RULES.items())), "host_rules")
    return judged.join(host_verdicts(judged, "_host", most), "_host", "left").filter(kept()).select("_row.*")
