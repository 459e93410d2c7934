"""The initial snapshot: reading it, counting it, validating it and profiling it.

The snapshot is four tables (customers, products, orders, order lines) as the
source database held them before capture started.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changemart.schemas import ENTITIES, EntitySpec

# Foreign keys of the source schema: (name, child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("orders.customer_id", "orders", "customer_id", "customers", "customer_id"),
    ("order_items.order_id", "order_items", "order_id", "orders", "order_id"),
    ("order_items.product_id", "order_items", "product_id", "products", "product_id"),
)

# Columns the source declares non-negative, and the one it declares positive.
NON_NEGATIVE = (("products", "unit_price"), ("order_items", "unit_price"), ("orders", "total_amount"))
POSITIVE = (("order_items", "quantity"),)
UNIQUE_COLUMNS = (("customers", "email"),)


def read_snapshot_csv(spark: SparkSession, path: str, spec: EntitySpec, multi_line: bool = False) -> DataFrame:
    """Read one snapshot table from CSV files with a header row, columns by position.

    The header is skipped without checking its names; a malformed row fails
    the read. An empty text field is an empty string, as the source database
    loads it (Spark alone would read it as NULL). ``multi_line`` allows quoted
    line breaks, at the cost of reading each file in one task.
    """
    df = (
        spark.read.schema(spec.snapshot_schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .csv(path)
    )
    text = {c for c, t in spec.columns if isinstance(t, T.StringType)}
    return df.select(*[(F.coalesce(F.col(c), F.lit("")) if c in text else F.col(c)).alias(c) for c in df.columns])


def row_counts(tables: dict[str, DataFrame], names: dict[str, str] | None = None) -> DataFrame:
    """One row per table: its name and number of rows (empty tables give 0)."""
    names = names or {e: ENTITIES[e].snapshot_table for e in tables}
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(names[e]).alias("table_name"), F.col("row_count")
        )
        for e, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def compare_row_counts(counts: DataFrame, expected: dict[str, int]) -> DataFrame:
    """Tables in ``expected`` with their expected and actual counts and whether they match."""
    spark = counts.sparkSession
    exp = spark.createDataFrame(list(expected.items()), "table_name string, expected_count bigint")
    return exp.join(counts, "table_name", "left").select(
        "table_name",
        "expected_count",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("actual_count"),
        (F.coalesce(F.col("row_count"), F.lit(0)) == F.col("expected_count")).alias("matches"),
    )


def column_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, values that are neither NULL nor empty, and distinct ones among these.

    Every column is read and grouped by itself, so no row is copied for its distinct count.
    """
    parts = []
    for entity, df in tables.items():
        for column in df.columns:
            value = F.col(column)
            filled = value.isNotNull() & (value.cast("string") != "")
            per_value = df.groupBy(value.alias("_value"), filled.alias("_filled")).agg(F.count("*").alias("_rows"))
            parts.append(
                per_value.agg(
                    F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
                    F.coalesce(F.sum(F.when(F.col("_filled"), F.col("_rows"))), F.lit(0)).alias("filled_count"),
                    F.count_if("_filled").alias("distinct_count"),
                ).select(F.lit(ENTITIES[entity].snapshot_table).alias("table_name"), F.lit(column).alias("column_name"), "*")
            )
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose foreign key is NULL or has no parent, one row per child row."""
    parts = []
    for name, child, col, parent, pcol in FOREIGN_KEYS:
        c = tables[child]
        child_id = ENTITIES[child].key
        keys = tables[parent].select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull())
        missing = c.join(keys, col, "left_anti")
        parts.append(
            missing.select(
                F.lit(name).alias("relationship"),
                F.col(child_id).alias("child_id"),
                F.col(col).alias("missing_id"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def referential_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan count per foreign key; a NULL key counts as an orphan. Always three rows.

    Child rows are counted per key value before the anti join, so a key held
    by many rows crosses the shuffle once.
    """
    parts = []
    for name, child, col, parent, pcol in FOREIGN_KEYS:
        per_key = tables[child].groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
        keys = tables[parent].select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull())
        missing = per_key.join(keys, col, "left_anti")
        parts.append(
            missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_count")).select(
                F.lit(name).alias("relationship"), "orphan_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def source_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each declared constraint of the source database.

    One pass per table counts not-null, length and range violations; key and
    unique-column violations count every row whose value repeats.
    """
    parts = []
    for entity, df in tables.items():
        spec = ENTITIES[entity]
        table = spec.snapshot_table
        checks: list[tuple[str, str, Column]] = [("not_null", c, F.count_if(F.col(c).isNull())) for c in spec.column_names]
        for c, n in spec.max_lengths.items():
            checks.append(("max_length", c, F.count_if(F.char_length(F.col(c)) > n)))
        for t, c in NON_NEGATIVE:
            if t == entity:
                checks.append(("non_negative", c, F.count_if(F.col(c) < 0)))
        for t, c in POSITIVE:
            if t == entity:
                checks.append(("positive", c, F.count_if(F.col(c) <= 0)))
        agg = df.agg(*[cnt.alias(f"_v{i}") for i, (_, _, cnt) in enumerate(checks)])
        stacked = agg.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(kind).alias("constraint_name"),
                            F.lit(c).alias("column_name"),
                            F.col(f"_v{i}").cast("bigint").alias("violations"),
                        )
                        for i, (kind, c, _) in enumerate(checks)
                    ]
                )
            ).alias("v")
        ).select(F.lit(table).alias("table_name"), "v.*")
        parts.append(stacked)
        repeated = [("primary_key", spec.key)] + [("unique", c) for t, c in UNIQUE_COLUMNS if t == entity]
        for kind, c in repeated:
            dup = (
                df.filter(F.col(c).isNotNull())
                .groupBy(c)
                .agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1)
                .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
            )
            parts.append(
                dup.select(
                    F.lit(table).alias("table_name"),
                    F.lit(kind).alias("constraint_name"),
                    F.lit(c).alias("column_name"),
                    "violations",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose total differs from their lines, with 0 or more than 6 lines, or a product twice.

    Repeated whole line rows count once. Lines are hash-partitioned by order
    once; removing repeated rows and aggregating per order both reuse that
    partitioning, so the join then moves one row per order.
    """
    lines = order_items.repartition("order_id").distinct()
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("line_total"),
        F.count_if(F.col("quantity").isNull() | F.col("unit_price").isNull()).alias("_null_parts"),
        (F.count_distinct("product_id") < F.count("product_id")).alias("repeated_product"),
    )
    joined = orders.select("order_id", "total_amount").join(per_order, "order_id", "left")
    line_count = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    line_total = F.when(F.col("_null_parts") > 0, F.lit(None)).otherwise(
        F.coalesce(F.col("line_total"), F.lit(0))
    ).cast("decimal(38,2)")
    result = joined.select(
        "order_id",
        "total_amount",
        line_total.alias("line_total"),
        line_count.alias("line_count"),
        F.coalesce(F.col("repeated_product"), F.lit(False)).alias("repeated_product"),
    )
    mismatch = F.coalesce(F.col("total_amount") != F.col("line_total"), F.lit(True))
    return result.filter(
        mismatch | (F.col("line_count") < 1) | (F.col("line_count") > 6) | F.col("repeated_product")
    )


def profile(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """(measure, value, count): orders by stored status, orders by line count, lines by quantity."""
    status = orders.groupBy(F.col("status").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    lines = order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    per_order = orders.select("order_id").join(lines, "order_id", "left")
    lines_per_order = per_order.groupBy(
        F.coalesce(F.col("n"), F.lit(0)).cast("string").alias("value")
    ).agg(F.count(F.lit(1)).alias("count"))
    quantity = order_items.groupBy(F.col("quantity").cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return reduce(
        DataFrame.unionByName,
        [
            status.select(F.lit("status").alias("measure"), "value", "count"),
            lines_per_order.select(F.lit("lines_per_order").alias("measure"), "value", "count"),
            quantity.select(F.lit("quantity").alias("measure"), "value", "count"),
        ],
    )
