"""Data checks that return their failures, and a suite runner.

Each check counts what it finds:

- ``not_null``: rows where the column is NULL;
- ``unique``: distinct non-NULL values found on more than one row;
- ``accepted_values``: distinct non-NULL values outside the list (case-sensitive);
- ``relationships``: rows whose non-NULL value is missing from the parent column.

A suite computes all not-null counts of one table in a single pass, all its
accepted values in another that passes on only unexpected values, and each other
check as an anti join or grouped count over only the columns it needs, then stacks
the counts into one report.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class Check:
    model: str
    kind: str
    column: str
    values: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None  # (model, column)
    where: Callable[[], Column] | None = None  # only rows matching it are tested


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value found on more than one row, with its count."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).count().filter(F.col("count") > 1)


def unexpected_value_counts(df: DataFrame, checks: list[tuple[int, Check]]) -> DataFrame:
    """(_order, failures) of numbered accepted-values checks: distinct non-NULL values outside each list.

    A row gives one value per check that it fails, so tables in order give none to shuffle.
    """
    found = []
    for i, c in checks:
        column = F.col(c.column)
        outside = column.isNotNull() & ~column.isin(*c.values) & _where(c)
        found.append(F.when(outside, F.struct(F.lit(i).alias("_order"), column.cast("string").alias("value"))))
    values = df.select(F.explode(F.array_compact(F.array(*found))).alias("x")).select("x.*").distinct()
    numbers = df.sparkSession.range(1).select(F.explode(F.array(*(F.lit(i) for i, _ in checks))).alias("_order"))
    every = values.unionByName(numbers, allowMissingColumns=True)
    return every.groupBy("_order").agg(F.count("value").alias("failures"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL value has no match in the parent column."""
    keys = parent.select(F.col(parent_column).alias(column))
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Number of child rows whose non-NULL value has no match in the parent column.

    Child rows are first counted per value (a map-side partial aggregate), so
    the anti join sees one row per distinct value and a value held by a large
    share of the rows does not land on one join task.
    """
    per_value = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    keys = parent.select(F.col(parent_column).alias(column))
    missing = per_value.join(keys, column, "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures"))


def _report(model: str, kind: str, column: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(model).alias("model"),
        F.lit(kind).alias("check_name"),
        F.lit(column).alias("column_name"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def _where(c: Check) -> Column:
    return c.where() if c.where else F.lit(True)


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One report row per check: model, check_name, column_name, failures, passed.

    All not-null checks of one model share a pass over it, as do its accepted-values
    checks; each uniqueness check is one grouped count and each relationship one anti
    join.
    """
    parts: list[tuple[int, DataFrame]] = []
    by_pass: dict[tuple[str, str], list[tuple[int, Check]]] = {}
    for i, c in enumerate(checks):
        if c.kind in (NOT_NULL, ACCEPTED_VALUES):
            by_pass.setdefault((c.model, c.kind), []).append((i, c))
    for (model, kind), group in by_pass.items():
        if kind == NOT_NULL:
            counts = tables[model].agg(*[F.count_if(F.col(c.column).isNull() & _where(c)).alias(f"_n{i}") for i, c in group])
            numbered = [F.struct(F.lit(i).alias("_order"), F.col(f"_n{i}").alias("failures")) for i, _ in group]
            found = counts.select(F.explode(F.array(*numbered)).alias("r")).select("r.*")
        else:
            found = unexpected_value_counts(tables[model], group)
        column = F.get(F.array(*(F.lit(c.column) for c in checks)), F.col("_order"))
        named = found.select(
            F.lit(model).alias("model"), F.lit(kind).alias("check_name"), column.alias("column_name"), "failures", "_order"
        )
        parts.append((group[0][0], named))
    for i, c in enumerate(checks):
        if c.kind in (NOT_NULL, ACCEPTED_VALUES):
            continue
        df = tables[c.model].filter(_where(c))
        if c.kind == UNIQUE:
            found = repeated_values(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
        elif c.kind == RELATIONSHIPS:
            pm, pc = c.parent
            found = orphan_count(df.select(c.column), c.column, tables[pm], pc)
        else:
            raise ValueError(c.kind)
        parts.append((i, _report(c.model, c.kind, c.column, found).withColumn("_order", F.lit(i))))
    out = parts[0][1].select("model", "check_name", "column_name", "failures", "_order")
    for _, p in parts[1:]:
        out = out.unionByName(p.select("model", "check_name", "column_name", "failures", "_order"))
    return out.orderBy("_order").drop("_order").withColumn("passed", F.col("failures") == 0)
