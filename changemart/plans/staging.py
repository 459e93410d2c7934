"""Staging: business columns plus thirteen change-data columns per entity.

Staging stays lazy (a view in the layered build): it only renames and derives
columns, so Catalyst folds it into whatever reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemart.functions.cdc import is_delete, operation_name
from changemart.functions.text import country_name
from changemart.schemas import ENTITIES, STAGING_CDC_COLUMNS


def staging_columns(entity: str) -> list[str]:
    spec = ENTITIES[entity]
    business = spec.column_names
    if entity == "customers":
        business = [("country_name" if c == "country" else c) for c in business]
    if entity == "order_items":
        i = business.index("unit_price") + 1
        business = business[:i] + ["line_amount"] + business[i:]
    return [*business, *STAGING_CDC_COLUMNS]


def stage(bronze: DataFrame, entity: str) -> DataFrame:
    """Stage one entity's Bronze rows."""
    derived: dict[str, Column] = {
        "cdc_operation": F.col("operation"),
        "cdc_operation_name": operation_name(F.col("operation")),
        "is_deleted": is_delete(F.col("operation")),
    }
    if entity == "customers":
        derived["country_name"] = country_name(F.col("country"))
    return bronze.select(*[derived.get(c, F.col(c)).alias(c) for c in staging_columns(entity)])
