"""Validation of the semantic model against a built star schema."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.operators.metrics import SemanticModel, query_metrics

REPORT = "object_kind string, object_name string, table_name string, resolved boolean, repeated_keys long, message string"


def problem(resolve: Callable[[], DataFrame]) -> str | None:
    """Why an expression does not resolve on the tables there are; None if it does. Nothing is read for it."""
    try:
        resolve()
    except (AnalysisException, KeyError, ValueError) as error:
        return str(error)
    return None


def validate(model: SemanticModel) -> DataFrame:
    """One row per declared entity, dimension and metric, and whether it resolves.

    An entity resolves if it is defined, its key exists and no two rows of its
    table share one. Dimensions and metrics resolve if the tables have the columns
    they need. Each table is read once, and only its key.
    """
    table = lambda entity: model.entities[entity].table if entity in model.entities else None
    rows, keys = [], []
    named = dict.fromkeys([*model.entities, *(e for of_fact in model.fact_entities.values() for e in of_fact)])
    for name in named:
        message = problem(lambda: model.entity_tables[name]().select(model.entities[name].key))
        if message is None:
            key = F.col(model.entities[name].key)
            repeated = model.entity_tables[name]().filter(key.isNotNull()).groupBy(key).count().filter("count > 1")
            keys.append(
                repeated.agg(F.count("*").alias("repeated_keys")).select(
                    F.lit("entity").alias("object_kind"), F.lit(name).alias("object_name"), F.lit(table(name)).alias("table_name"),
                    (F.col("repeated_keys") == 0).alias("resolved"), "repeated_keys", F.lit(None).cast("string").alias("message"),
                )
            )
        else:
            rows.append(("entity", name, table(name), False, None, message))
    for name, dimension in model.dimensions.items():
        owners = [dimension.entity] if dimension.entity else [of_fact[0] for of_fact in model.fact_entities.values()]
        for owner in owners:
            message = problem(lambda: model.entity_tables[owner]().select(dimension.expr()))
            rows.append(("dimension", name, table(owner), message is None, None, message))
    for name in [*model.metrics, *model.ratios]:
        simple = model.metrics.get(name) or model.metrics.get(model.ratios[name].numerator)
        message = problem(lambda: query_metrics(model, [name]))
        rows.append(("metric", name, simple and table(model.fact_entities[simple.fact][0]), message is None, None, message))
    spark = next(iter(model.facts.values()))().sparkSession
    return reduce(DataFrame.unionByName, keys, spark.createDataFrame(rows, REPORT))
