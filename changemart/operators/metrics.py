"""A small semantic layer: named metrics over fact tables, grouped by dimensions.

Metrics are declared once (fact, aggregation, optional filter, NULL fill) and
computed on request, grouped by dimensions that live on the fact itself or on an
entity table reached through one of the fact's foreign keys.

Plan shape. A request is answered with one aggregate per fact. When a
dimension comes from an entity table, the fact is first aggregated to one row
per (entity key, other group columns, distinct-count columns), so the join and
its shuffle see at most one row per key instead of every fact row, and a key
that holds a large share of the fact (a marketplace account) collapses in the
map-side partial aggregate instead of landing on one join task. Counts and sums
combine exactly; averages are carried as sum and count; distinct counts keep
their column as a grouping key with a per-group filter flag. Metrics of two
facts are aggregated apart and combined per group afterwards, so order values
are never multiplied by their lines.

A metric filter is a WHERE before aggregation: when every requested metric of
a fact is filtered, rows matching none of the filters are dropped first, so a
group with no matching row has no output row. When any requested metric is
unfiltered, every group appears and filtered sums are filled as declared.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNT = "count"
SUM = "sum"
AVERAGE = "average"
COUNT_DISTINCT = "count_distinct"


@dataclass(frozen=True)
class Metric:
    """A simple metric: one aggregation over one fact's rows."""

    name: str
    fact: str
    agg: str
    column: str | None = None
    where: Callable[[], Column] | None = None
    fill_nulls_with: object | None = 0
    result_type: str = "bigint"


@dataclass(frozen=True)
class Ratio:
    """A derived metric: numerator over denominator, NULL when the denominator is 0."""

    name: str
    numerator: str
    denominator: str


@dataclass(frozen=True)
class Dimension:
    """A group-by column: an expression on the fact, or on an entity's table.

    A dimension of the entity that a fact holds one row of is read from the fact itself.
    """

    name: str
    expr: Callable[[], Column]
    entity: str | None = None


@dataclass(frozen=True)
class Entity:
    """An entity table (a dimension) reached from facts through ``key``."""

    name: str
    key: str
    table: str = ""


@dataclass
class SemanticModel:
    facts: dict[str, Callable[[], DataFrame]]
    fact_entities: dict[str, tuple[str, ...]]
    entities: dict[str, Entity]
    entity_tables: dict[str, Callable[[], DataFrame]]
    metrics: dict[str, Metric] = field(default_factory=dict)
    ratios: dict[str, Ratio] = field(default_factory=dict)
    dimensions: dict[str, Dimension] = field(default_factory=dict)

    def simple_inputs(self, names: list[str]) -> list[Metric]:
        """The simple metrics a request needs, ratio inputs included, in request order."""
        out: list[str] = []
        for n in names:
            parts = [self.ratios[n].numerator, self.ratios[n].denominator] if n in self.ratios else [n]
            for p in parts:
                if p not in out:
                    out.append(p)
        return [self.metrics[p] for p in out]


def _flag(m: Metric) -> Column:
    return F.coalesce(m.where(), F.lit(False)) if m.where else F.lit(True)


def _partial_columns(m: Metric) -> list[Column]:
    """Map-side partial aggregates of a metric, named after it."""
    value = F.col(m.column) if m.column else F.lit(1)
    when = (lambda c: F.when(_flag(m), c)) if m.where else (lambda c: c)
    if m.agg == COUNT:
        return [F.count(when(value)).alias(f"_{m.name}__n")]
    if m.agg == SUM:
        return [F.sum(when(value)).alias(f"_{m.name}__s")]
    if m.agg == AVERAGE:
        return [F.sum(when(value)).alias(f"_{m.name}__s"), F.count(when(value)).alias(f"_{m.name}__n")]
    if m.agg == COUNT_DISTINCT:
        return [F.max(_flag(m)).alias(f"_{m.name}__f")]
    raise ValueError(m.agg)


def _average(total: Column, n: Column) -> Column:
    """Mean of a 2-place decimal, rounded half up to 9 places; NULL when nothing was averaged.

    Whole hundredths are divided first and their remainder apart, so the mean is
    exact for any sum that a decimal can hold.
    """
    rows = F.nullif(n.cast("decimal(20,0)"), F.lit(0))
    cents = (total.cast("decimal(36,2)") * 100).cast("decimal(38,0)")
    rest = (cents % rows).cast("decimal(20,0)")
    whole = ((cents - rest) / rows).cast("decimal(31,0)")
    hundredth = F.lit("0.01").cast("decimal(2,2)")
    part = (rest / rows).cast("decimal(9,7)") * hundredth
    return ((whole * hundredth).cast("decimal(37,9)") + part).cast("decimal(38,9)")


def _final_column(m: Metric, pre_aggregated: bool) -> Column:
    if pre_aggregated:
        if m.agg == COUNT:
            out = F.sum(f"_{m.name}__n")
        elif m.agg == SUM:
            out = F.sum(f"_{m.name}__s")
        elif m.agg == AVERAGE:
            out = _average(F.sum(f"_{m.name}__s"), F.sum(f"_{m.name}__n"))
        else:
            out = F.count_distinct(F.when(F.col(f"_{m.name}__f"), F.col(m.column)))
    else:
        value = F.col(m.column) if m.column else F.lit(1)
        picked = F.when(_flag(m), value) if m.where else value
        if m.agg == COUNT:
            out = F.count(picked)
        elif m.agg == SUM:
            out = F.sum(picked)
        elif m.agg == AVERAGE:
            out = _average(F.sum(picked), F.count(picked))
        else:
            out = F.count_distinct(picked)
    return out.cast(m.result_type).alias(m.name)


def _fill(m: Metric) -> Column:
    c = F.col(m.name)
    if m.fill_nulls_with is None:
        return c.alias(m.name)
    return F.coalesce(c, F.lit(m.fill_nulls_with).cast(m.result_type)).alias(m.name)


def aggregate_fact(
    model: SemanticModel, fact: str, metrics: list[Metric], group_by: list[Dimension]
) -> DataFrame:
    """One fact's metrics per group, filled as declared."""
    rows = model.facts[fact]()
    if metrics and all(m.where for m in metrics):
        rows = rows.filter(reduce(lambda a, b: a | b, [_flag(m) for m in metrics]))
    local = [d for d in group_by if d.entity in (None, model.fact_entities[fact][0])]
    via = sorted({d.entity for d in group_by if d not in local})
    for e in via:
        if e not in model.fact_entities[fact]:
            unreachable = ", ".join(d.name for d in group_by if d.entity == e)
            raise ValueError(f"{unreachable} cannot be reached from {fact}, which has no {e}")
    names = [d.name for d in group_by]
    if not via:
        grouped = rows.groupBy(*[d.expr().alias(d.name) for d in local])
        out = grouped.agg(*[_final_column(m, False) for m in metrics])
    else:
        keys = [model.entities[e].key for e in via]
        distinct_cols = [m.column for m in metrics if m.agg == COUNT_DISTINCT and m.column not in keys]
        pre_keys = list(dict.fromkeys([*keys, *distinct_cols]))
        partial = rows.groupBy(*[F.col(k) for k in pre_keys], *[d.expr().alias(d.name) for d in local]).agg(
            *[c for m in metrics for c in _partial_columns(m)]
        )
        for e in via:
            ent = model.entities[e]
            dims = [d for d in group_by if d.entity == e]
            table = model.entity_tables[e]().select(
                F.col(ent.key), *[d.expr().alias(d.name) for d in dims]
            )
            partial = partial.join(table, ent.key, "left")
        out = partial.groupBy(*names).agg(*[_final_column(m, True) for m in metrics])
    return out.select(*names, *[_fill(m) for m in metrics])


def query_metrics(
    model: SemanticModel,
    metrics: list[str],
    group_by: list[Dimension] | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Requested metrics per group, in request order after the group columns.

    ``decimals`` rounds every fractional metric (half up) for display.
    """
    group_by = group_by or []
    names = [d.name for d in group_by]
    needed = model.simple_inputs(metrics)
    by_fact: dict[str, list[Metric]] = {}
    for m in needed:
        by_fact.setdefault(m.fact, []).append(m)
    parts = [aggregate_fact(model, f, ms, group_by) for f, ms in by_fact.items()]
    combined = parts[0]
    if not names and len(parts) > 1:
        # Each ungrouped part is one row; stack them and keep each metric's value.
        stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        combined = stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])
        combined = combined.select(*[_fill(m) for m in needed])
        parts = [combined]
    for other in parts[1:]:
        cond = reduce(lambda a, b: a & b, [combined[n].eqNullSafe(other[n]) for n in names])
        joined = combined.join(other, cond, "full")
        combined = joined.select(
            *[F.coalesce(combined[n], other[n]).alias(n) for n in names],
            *[c for c in combined.columns if c not in names],
            *[c for c in other.columns if c not in names],
        )
        fills = {m.name: m for m in needed}
        combined = combined.select(
            *names, *[_fill(fills[c]) if c in fills else F.col(c) for c in combined.columns if c not in names]
        )
    outputs = []
    for n in metrics:
        if n in model.ratios:
            r = model.ratios[n]
            outputs.append(
                F.try_divide(F.col(r.numerator).cast("double"), F.col(r.denominator).cast("double")).alias(n)
            )
        else:
            outputs.append(F.col(n))
    result = combined.select(*names, *outputs)
    if decimals is None:
        return result

    def rounded(column: T.StructField) -> Column:
        value = F.round(column.name, decimals)
        if column.name not in names and isinstance(column.dataType, T.DoubleType):
            return value.alias(column.name)
        if column.name not in names and isinstance(column.dataType, T.DecimalType):
            return value.cast(T.DecimalType(38, min(decimals, column.dataType.scale))).alias(column.name)
        return F.col(column.name)

    return result.select(*map(rounded, result.schema.fields))


def query_by_name(model: SemanticModel, metrics: list[str], group_by: list[str], decimals: int | None = None) -> DataFrame:
    """`query_metrics` with dimensions by their declared names; unknown names are refused."""
    known_metrics = {**model.metrics, **model.ratios}
    for kind, names, known in (("metric", metrics, known_metrics), ("dimension", group_by, model.dimensions)):
        if unknown := [n for n in names if n not in known]:
            raise ValueError(f"no {kind} is called {', '.join(unknown)}; there are {', '.join(sorted(known))}")
    return query_metrics(model, list(metrics), [model.dimensions[n] for n in group_by], decimals)
