"""Jobs over the customers' change history: profiles as of a purchase, and erasure of personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changemart.functions.text import full_name
from changemart.operators.state import latest_per_key
from changemart.plans.build import RetailBuild
from changemart.schemas import EVENT_ORDER
from changemart.session import new_run_folder
from changemart.tables.publish import VersionedTables

HISTORY = "customers_history"
PERSONAL = ("first_name", "last_name", "email")
ORDER_COLUMNS = ("order_id", "customer_id", "order_placed_at", "order_status", "order_amount")


def with_profile_at_purchase(orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Add to every order its customer's name and country as they were when it was placed.

    The profile is the customer's last event up to then, or the first one if the order is older
    than all. Both are NULL if the customer was deleted at that time or is unknown.

    Orders and events are lined up per customer and hour; what held when the hour
    began comes from a table with one row per customer and hour. So a customer with
    a large share of all orders is spread over many tasks, and no order is
    compared with more than two events.
    """
    exists = F.coalesce(F.col("cdc_operation") != "d", F.lit(False))
    event = F.struct(
        *EVENT_ORDER,
        "kafka_partition",
        F.when(exists, full_name(F.col("first_name"), F.col("last_name"))).alias("full_name"),
        F.when(exists, F.col("country_name")).alias("country_name"),
    )
    events = staged_customers.filter("customer_id is not null").select(
        "customer_id", F.col("source_event_at").alias("at"), event.alias("event"), F.lit(None).cast(orders.select(*ORDER_COLUMNS).schema).alias("order")
    )
    dated = F.col("customer_id").isNotNull() & F.col("order_placed_at").isNotNull()
    placed = orders.select(
        "customer_id", F.col("order_placed_at").alias("at"), F.lit(None).cast(events.schema["event"].dataType).alias("event"),
        F.struct(*ORDER_COLUMNS).alias("order"), dated.alias("dated"),
    )
    # Orders that can have no profile are dealt out by their id, since they may be many.
    hour = F.when(F.col("dated"), F.coalesce(F.floor(F.unix_seconds("at") / 3600), F.lit(-1))).otherwise(F.col("order.order_id"))
    lined_up = events.withColumn("dated", F.lit(True)).unionByName(placed).withColumn("hour", hour)

    hours = lined_up.filter("dated").groupBy("customer_id", "hour").agg(F.min("event").alias("first"), F.max("event").alias("last"))
    customer = Window.partitionBy("customer_id")
    until_now = customer.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    began = hours.select(
        "customer_id", "hour", F.coalesce(F.last("last", True).over(until_now), F.min("first").over(customer)).alias("began_with")
    )
    # Of an event and an order at the same moment the event comes first.
    in_hour = (
        Window.partitionBy("customer_id", "hour")
        .orderBy(F.col("at").asc_nulls_first(), F.col("event").isNull(), "event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    held = F.when(F.col("dated"), F.coalesce("within", "began_with"))
    return (
        lined_up.withColumn("within", F.last("event", True).over(in_hour))
        .filter("order is not null")
        .join(began, ["customer_id", "hour"], "left")
        .select("order.*", held["full_name"].alias("full_name"), held["country_name"].alias("country_name"), held["source_event_at"].alias("profile_event_at"))
    )


def orders_with_customer_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current order with the customer name and country that held when it was placed."""
    build = RetailBuild(spark, data_dir)
    return with_profile_at_purchase(build.fct_orders, build.staged("customers", drop_copies=False))


def without_deleted_customers(history: DataFrame) -> DataFrame:
    """The typed customers history with NULL for the names and e-mails of customers whose last event is a delete.

    All other values, rows without a customer id and customers that came back after a delete stay.
    """
    events = history.select("customer_id", *EVENT_ORDER, "kafka_partition", (~F.col("operation").eqNullSafe("d")).alias("exists"))
    gone = latest_per_key(events.filter("customer_id is not null"), "customer_id", "exists").select("customer_id", F.lit(True).alias("gone"))
    marked = history.join(gone, "customer_id", "left")
    kept = lambda c: F.when(F.col("gone").isNull(), F.col(c)).alias(c)
    return marked.select(*(kept(c) if c in PERSONAL else c for c in history.columns))


def erase_stored_history(tables: VersionedTables) -> str:
    """Rewrite the published history without the personal data of deleted customers and switch readers to it.

    Returns the folder of the version that it takes the place of. That still holds the erased
    values, so whoever owns the table has to remove it.
    """
    old, new = tables.published_version(), tables.new_version()
    without_deleted_customers(tables.read(HISTORY)).write.parquet(tables.table_path(new, HISTORY))
    tables.publish(new)
    return tables.version_path(old)


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customers history, erase deleted customers' names and e-mails from it, and return what is stored.

    The version from before the erasure, which this run wrote, is removed.
    """
    history = RetailBuild(spark, data_dir).bronze("customers")
    tables = VersionedTables(spark, new_run_folder(spark, HISTORY))
    first = tables.new_version()
    history.write.parquet(tables.table_path(first, HISTORY))
    tables.publish(first)
    erase_stored_history(tables)
    written = spark._jvm.org.apache.hadoop.fs.Path(tables.version_path(first))
    written.getFileSystem(spark._jsc.hadoopConfiguration()).delete(written, True)
    return tables.read(HISTORY)
