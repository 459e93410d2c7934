"""Metric reports over the star schema: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changemart.functions.cdc import is_delete
from changemart.functions.dates import seconds_between
from changemart.functions.text import ORDER_STATUSES, country_name, normalize_order_status
from changemart.operators.metrics import query_by_name, query_metrics
from changemart.operators.state import ascending_events, drop_landed_copies, keep_changes, latest_per_key, timeline
from changemart.plans import semantic as sm
from changemart.plans.build import RetailBuild


def _model(spark: SparkSession, data_dir: str):
    return RetailBuild(spark, data_dir).model


def order_fact_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen order-grain metrics over all current orders."""
    return query_metrics(_model(spark, data_dir), sm.ORDER_FACT_METRICS)


def item_fact_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six line-grain metrics over all current order lines."""
    return query_metrics(_model(spark, data_dir), sm.ITEM_FACT_METRICS)


def order_metrics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen order-grain metrics per customer country."""
    return query_metrics(_model(spark, data_dir), sm.ORDER_FACT_METRICS, [sm.COUNTRY])


def country_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, gross value and cancellation rate by customer country, right now."""
    return query_metrics(
        _model(spark, data_dir), ["order_count", "gross_order_value", "cancellation_rate"], [sm.COUNTRY]
    )


def item_metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six line-grain metrics per product category."""
    return query_metrics(_model(spark, data_dir), sm.ITEM_FACT_METRICS, [sm.CATEGORY])


def item_metrics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six line-grain metrics per customer country."""
    return query_metrics(_model(spark, data_dir), sm.ITEM_FACT_METRICS, [sm.COUNTRY])


def item_metrics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six line-grain metrics per order day."""
    return query_metrics(_model(spark, data_dir), sm.ITEM_FACT_METRICS, [sm.METRIC_DAY])


def item_metrics_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line metrics per product, with the product's current name and category."""
    model = _model(spark, data_dir)
    by_product = query_metrics(model, sm.ITEM_FACT_METRICS, [sm.PRODUCT_ID])
    names = model.entity_tables["product"]().select("product_id", "product_name", "product_category")
    return by_product.join(names, "product_id", "left").select(
        "product_id", "product_name", "product_category", *sm.ITEM_FACT_METRICS
    )


def metrics_by_order_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order metrics per order day."""
    return query_metrics(
        _model(spark, data_dir),
        [
            "order_count",
            "distinct_customer_count",
            "gross_order_value",
            "non_cancelled_order_value",
            "average_non_cancelled_order_value",
            "delivered_order_count",
            "cancelled_order_count",
            "cancellation_rate",
            "delivery_rate",
        ],
        [sm.METRIC_DAY],
    )


def metrics_by_order_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order metrics per calendar month of the order date."""
    return query_metrics(
        _model(spark, data_dir),
        [
            "order_count",
            "distinct_customer_count",
            "gross_order_value",
            "non_cancelled_order_value",
            "cancelled_order_count",
            "cancellation_rate",
        ],
        [sm.METRIC_MONTH],
    )


def metrics_by_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, distinct customers and gross value per current order status."""
    return query_metrics(
        _model(spark, data_dir),
        ["order_count", "distinct_customer_count", "gross_order_value"],
        [sm.ORDER_STATUS],
    )


def metrics_across_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-grain and line-grain metrics side by side per customer country."""
    return query_metrics(
        _model(spark, data_dir),
        ["order_count", "gross_order_value", "line_item_count", "product_order_value"],
        [sm.COUNTRY],
    )


def filtered_metric_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-cancelled order value alone per country; groups without a live order drop out."""
    return query_metrics(_model(spark, data_dir), ["non_cancelled_order_value"], [sm.COUNTRY])


def order_metrics_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order metrics per customer country and order day."""
    return query_metrics(
        _model(spark, data_dir),
        [
            "order_count",
            "gross_order_value",
            "non_cancelled_order_value",
            "cancelled_order_count",
            "cancellation_rate",
        ],
        [sm.COUNTRY, sm.METRIC_DAY],
    )


def order_metrics_by_customer_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order metrics per month in which the ordering customer signed up."""
    return query_metrics(
        _model(spark, data_dir),
        [
            "order_count",
            "gross_order_value",
            "non_cancelled_order_value",
            "cancelled_order_count",
            "cancellation_rate",
        ],
        [sm.CUSTOMER_SINCE_MONTH],
    )


def metrics_by_name(
    spark: SparkSession,
    data_dir: str,
    metrics: tuple[str, ...] = ("order_count", "gross_order_value", "average_non_cancelled_order_value"),
    group_by: tuple[str, ...] = ("customer__full_name", "retail_order__is_cancelled"),
    decimals: int = 2,
) -> DataFrame:
    """Any declared metrics, grouped by any declared dimensions, rounded as asked."""
    return query_by_name(_model(spark, data_dir), list(metrics), list(group_by), decimals)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders that are not cancelled hold both products of a pair, for every pair that occurs.

    The lines of an order already lie together after the join that builds the
    fact, so its products are gathered without another shuffle.
    """
    lines = RetailBuild(spark, data_dir).fct_order_items.filter("order_status <> 'CANCELLED' and product_id is not null")
    products = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    later = lambda i: F.slice("products", i + 2, F.size("products"))
    pairs = F.transform(
        "products",
        lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("product_id_a"), b.alias("product_id_b"))),
    )
    return (
        products.select(F.explode(F.flatten(pairs)).alias("pair"))
        .groupBy("pair.product_id_a", "pair.product_id_b")
        .agg(F.count("*").alias("order_count"))
    )


def metrics_on_time_spine(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Gap-free daily order count and gross value over the calendar (opt-in).

    Daily metrics are aggregated first (one row per order day), so the join
    onto the fixed-size calendar moves only those rows.
    """
    build = RetailBuild(spark, data_dir) if as_of is None else RetailBuild(spark, data_dir, spine_as_of=as_of)
    daily = query_metrics(build.model, ["order_count", "gross_order_value"], [sm.METRIC_DAY])
    spine = build.time_spine_daily.select(F.col("date_day").alias("metric_time__day"))
    joined = spine.join(daily, "metric_time__day", "left")
    return joined.select(
        "metric_time__day",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.col("gross_order_value"), F.lit(0)).cast("decimal(38,2)").alias("gross_order_value"),
    )


def transition_dwell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell time per (previous, new) status pair, first states excluded."""
    t = RetailBuild(spark, data_dir).fct_order_status_transitions
    return (
        t.filter(F.col("transition_type") != "initial_state")
        .groupBy("previous_order_status", "new_order_status")
        .agg(
            F.count(F.lit(1)).alias("transition_count"),
            F.avg("seconds_in_previous_status").cast("double").alias("avg_seconds"),
            F.max("seconds_in_previous_status").alias("max_seconds"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def unknown_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order statuses outside the accepted five, with their order counts."""
    oc = RetailBuild(spark, data_dir).orders_current
    return (
        oc.filter(F.col("status").isNotNull() & ~F.col("status").isin(*ORDER_STATUSES))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def orphan_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines whose order is not a current order (the lines the facts drop)."""
    build = RetailBuild(spark, data_dir)
    lines = build.order_items_current.filter(F.col("order_id").isNotNull())
    return lines.join(build.orders_current.select("order_id"), "order_id", "left_anti").select(
        "order_item_id", "order_id", "product_id", "last_changed_at"
    )


def unmapped_customer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers whose country code maps to no name, with the raw code.

    Ranks the customers' Bronze rows exactly as current state does, so the raw
    code comes from the same latest event without a join back to Bronze.
    """
    bronze = RetailBuild(spark, data_dir).bronze("customers", drop_copies=False)
    latest = latest_per_key(bronze.withColumn("is_deleted", is_delete(F.col("operation"))), "customer_id")
    return latest.filter(country_name(F.col("country")).isNull()).select(
        "customer_id", F.col("country").alias("raw_country")
    )


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day and status: how many orders ever reached that status.

    Read from the status-transition fact, so an order counts once per status
    it passed through, deletions included; orders whose events carry no date
    (deletes) are counted on the day of their first dated transition.
    """
    t = RetailBuild(spark, data_dir).fct_order_status_transitions
    day = t.groupBy("order_id").agg(F.min("order_date").alias("day"))
    return (
        t.join(day, "order_id", "left")
        .groupBy(F.col("day").alias("order_date"), F.col("new_order_status").alias("order_status"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's price timeline: one row per price change, with the previous price and its duration.

    Uses the same per-key operators as the order status timeline: live events
    with a price are ordered by commit time, a price equal to the one before
    is collapsed, and the kept rows are numbered with their predecessor's
    price and start time.
    """
    staged = RetailBuild(spark, data_dir).staged("products", drop_copies=False)
    events = drop_landed_copies(staged, "product_id").filter(
        ~F.coalesce(F.col("is_deleted"), F.lit(False)) & F.col("unit_price").isNotNull()
    )
    kept = keep_changes(events, "product_id", F.col("unit_price"), "price")
    rows = timeline(kept, "product_id", "price", "source_event_at")
    return rows.select(
        "product_id",
        "product_name",
        F.col("previous_price").alias("previous_unit_price"),
        F.col("price").alias("unit_price"),
        F.col("transition_sequence").alias("price_sequence"),
        F.col("previous_started_at").alias("previous_price_started_at"),
        F.col("source_event_at").alias("price_started_at"),
        seconds_between(F.col("previous_started_at"), F.col("source_event_at")).alias("seconds_at_previous_price"),
        F.try_divide(
            (F.col("price") - F.col("previous_price")).cast("double"), F.col("previous_price").cast("double")
        ).alias("price_change_ratio"),
    )


def current_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders whose total differs from the sum of their current lines, or that have none.

    Lines are summed per order first (a partial aggregate), so the join moves
    one row per order.
    """
    build = RetailBuild(spark, data_dir)
    lines = build.order_items_current.groupBy("order_id").agg(
        F.sum("line_amount").alias("line_total"), F.count(F.lit(1)).alias("line_count")
    )
    joined = build.orders_current.select("order_id", "total_amount").join(lines, "order_id", "left")
    out = joined.select(
        "order_id",
        "total_amount",
        F.coalesce(F.col("line_total"), F.lit(0)).cast("decimal(38,2)").alias("line_total"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    )
    return out.filter(
        (F.col("line_count") == 0) | ~F.coalesce(F.col("total_amount") == F.col("line_total"), F.lit(False))
    )


def customer_order_recency(spark: SparkSession, data_dir: str, as_of: str = "2026-12-01") -> DataFrame:
    """Per customer with current orders: order count and value, first and last order day, days since the last.

    Orders are aggregated per customer first (a customer with a large share
    of orders collapses in the map-side partial aggregate), then joined to the
    customer dimension for the country; customers no longer in it keep a NULL
    country.
    """
    build = RetailBuild(spark, data_dir)
    per_customer = build.fct_orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast("decimal(38,2)").alias("order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    countries = build.dim_customers.select("customer_id", "country_name")
    return per_customer.join(countries, "customer_id", "left").select(
        "customer_id",
        "country_name",
        "order_count",
        "order_value",
        "first_order_date",
        "last_order_date",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")).alias("days_since_last_order"),
    )


def order_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders, worth how much, stood in each status at the end of every day.

    An order's last event of a day holds until the day of its next one. Each such span
    counts its order in on its first day and out on the day after its last, and
    the sums of a status are carried over the days without changes. No order is
    repeated per day: what is repeated are rows per day and status.
    """
    staged = RetailBuild(spark, data_dir).staged("orders", drop_copies=False).filter(F.col("source_event_at").isNotNull())
    exists = F.coalesce(~F.col("is_deleted"), F.lit(False))
    spans = (
        staged.withColumn("day", F.to_date("source_event_at"))
        .withColumn("next_day", F.lead("day").over(ascending_events("order_id")))
        .filter(F.col("next_day").isNull() | (F.col("next_day") != F.col("day")))
        .select(
            "day", "next_day",
            F.when(exists, normalize_order_status(F.col("status"))).alias("order_status"),
            exists.cast("long").alias("orders"),
            F.when(exists, F.coalesce("total_amount", F.lit(0))).otherwise(0).cast("decimal(38,2)").alias("value"),
        )
    )
    ends = F.array(
        F.struct(F.col("day").alias("day"), F.col("orders").alias("orders"), F.col("value").alias("value")),
        F.struct(F.col("next_day").alias("day"), (-F.col("orders")).alias("orders"), (-F.col("value")).cast("decimal(38,2)").alias("value")),
    )
    changes = (
        spans.select("order_status", F.explode(ends).alias("end")).select("order_status", "end.*").filter("day is not null")
        .groupBy("order_status", "day").agg(F.sum("orders").alias("orders"), F.sum("value").alias("value"))
    )
    # From here on a row per status and day with changes.
    by_day = Window.partitionBy("order_status").orderBy("day")
    last = F.max("day").over(Window.partitionBy(F.lit(0)))
    held_until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last)
    return (
        changes.select(
            "day",
            held_until.alias("until"),
            "order_status",
            F.sum("orders").over(by_day).alias("order_count"),
            F.sum("value").over(by_day).cast("decimal(38,2)").alias("order_value"),
        )
        .filter("order_count > 0")
        .select(F.explode(F.sequence("day", "until")).alias("backlog_date"), "order_status", "order_count", "order_value")
    )
