"""Reference SQL (DuckDB dialect) stating what many jobs return.

Each statement reads the input tables as views named after them
(change_records, heartbeat_records, shop_orders, ...). The decoding is written
independently of the Spark jobs, from the record format alone, so a test that
compares the two checks the decoding as well. Columns whose value is the time
of the run (ingested_at, metric_generated_at) are left out.
"""

from __future__ import annotations

# Characters with the Unicode White_Space property, trimmed from codes and statuses.
WHITE_SPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
_WS = "||".join(f"chr({c})" for c in WHITE_SPACE_CODE_POINTS)

TOPIC_PREFIX = "shopdb.public"


def _clean(x: str) -> str:
    return f"upper(trim({x}, {_WS}))"


def _status(x: str) -> str:
    return f"(CASE WHEN {_clean(x)} = 'PENDING' THEN 'PLACED' ELSE {_clean(x)} END)"


def _country(x: str) -> str:
    return (
        f"(CASE {_clean(x)} WHEN 'US' THEN 'United States' WHEN 'CA' THEN 'Canada' WHEN 'IN' THEN 'India' "
        f"WHEN 'AU' THEN 'Australia' WHEN 'GB' THEN 'United Kingdom' WHEN 'DE' THEN 'Germany' "
        f"WHEN 'FR' THEN 'France' WHEN 'JP' THEN 'Japan' END)"
    )


_TYPES = {
    "customers": [
        ("customer_id", "BIGINT"), ("first_name", "VARCHAR"), ("last_name", "VARCHAR"), ("email", "VARCHAR"),
        ("country", "VARCHAR"), ("created_at", "TIMESTAMPTZ"), ("updated_at", "TIMESTAMPTZ"),
    ],
    "products": [
        ("product_id", "BIGINT"), ("product_name", "VARCHAR"), ("category", "VARCHAR"),
        ("unit_price", "DECIMAL(12,2)"), ("created_at", "TIMESTAMPTZ"), ("updated_at", "TIMESTAMPTZ"),
    ],
    "orders": [
        ("order_id", "BIGINT"), ("customer_id", "BIGINT"), ("order_date", "TIMESTAMPTZ"), ("status", "VARCHAR"),
        ("total_amount", "DECIMAL(14,2)"), ("created_at", "TIMESTAMPTZ"), ("updated_at", "TIMESTAMPTZ"),
    ],
    "order_items": [
        ("order_item_id", "BIGINT"), ("order_id", "BIGINT"), ("product_id", "BIGINT"), ("quantity", "INTEGER"),
        ("unit_price", "DECIMAL(12,2)"), ("created_at", "TIMESTAMPTZ"), ("updated_at", "TIMESTAMPTZ"),
    ],
}


def _log(entity: str) -> str:
    """CTE ``<entity>_log``: one decoded row per distinct record of the entity's topic."""
    cols = _TYPES[entity]
    key = cols[0][0]
    fields = []
    for name, typ in cols:
        raw = f"json_extract_string(value, '$.after.{name}')"
        if name == key:
            fields.append(
                f"coalesce(CAST({raw} AS BIGINT), CAST(json_extract_string(key, '$.{key}') AS BIGINT)) AS {name}"
            )
        elif typ == "VARCHAR":
            fields.append(f"{raw} AS {name}")
        elif typ == "TIMESTAMPTZ":
            fields.append(f"timezone('UTC', CAST({raw} AS TIMESTAMPTZ)) AS {name}")
        else:
            fields.append(f"CAST({raw} AS {typ}) AS {name}")
    if entity == "order_items":
        fields.append(
            "CAST(CAST(json_extract_string(value, '$.after.quantity') AS INTEGER) * "
            "CAST(json_extract_string(value, '$.after.unit_price') AS DECIMAL(12,2)) AS DECIMAL(14,2)) AS line_amount"
        )
    body = ",\n    ".join(fields)
    return f"""{entity}_log AS (
  SELECT
    topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS cdc_event_id,
    json_extract_string(value, '$.op') AS operation,
    {body},
    json_extract_string(value, '$.source.snapshot') AS source_snapshot,
    CAST(json_extract_string(value, '$.source.lsn') AS BIGINT) AS source_lsn,
    epoch_ms(CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT)) AS source_event_at,
    topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset,
    timezone('UTC', "timestamp") AS kafka_timestamp,
    CAST(json_extract_string(value, '$.ts_ms') AS BIGINT)
      - CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT) AS processing_latency_ms
  FROM (SELECT DISTINCT * FROM change_records) r
  WHERE topic = '{TOPIC_PREFIX}.{entity}'
)"""


_CDC = """cdc_event_id, operation AS cdc_operation,
    CASE operation WHEN 'r' THEN 'snapshot' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update'
      WHEN 'd' THEN 'delete' ELSE 'unknown' END AS cdc_operation_name,
    operation = 'd' AS is_deleted,
    source_snapshot, source_lsn, source_event_at, kafka_topic, kafka_partition, kafka_offset, kafka_timestamp,
    processing_latency_ms"""

_BUSINESS = {
    "customers": f"customer_id, first_name, last_name, email, {_country('country')} AS country_name, created_at, updated_at",
    "products": "product_id, product_name, category, unit_price, created_at, updated_at",
    "orders": "order_id, customer_id, order_date, status, total_amount, created_at, updated_at",
    "order_items": "order_item_id, order_id, product_id, quantity, unit_price, line_amount, created_at, updated_at",
}

_KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "order_items": "order_item_id"}


def _stg(entity: str) -> str:
    return f"""{_log(entity)},
stg_{entity} AS (
  SELECT {_BUSINESS[entity]},
    {_CDC}
  FROM {entity}_log
)"""


_CURRENT_BUSINESS = {
    "customers": "customer_id, first_name, last_name, email, country_name, created_at, updated_at",
    "products": "product_id, product_name, category, unit_price, created_at, updated_at",
    "orders": f"order_id, customer_id, order_date, {_status('status')} AS status, total_amount, created_at, updated_at",
    "order_items": "order_item_id, order_id, product_id, quantity, unit_price, line_amount, created_at, updated_at",
}


def _current(entity: str, cut: str = "") -> str:
    key = _KEYS[entity]
    where = f"WHERE source_event_at <= {cut}" if cut else ""
    return f"""{_stg(entity)},
{entity}_current AS (
  SELECT {_CURRENT_BUSINESS[entity]},
    cdc_event_id AS latest_cdc_event_id, cdc_operation AS latest_cdc_operation_code,
    cdc_operation_name AS latest_cdc_operation_name, source_lsn AS latest_source_lsn,
    source_event_at AS last_changed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}
      ORDER BY source_event_at DESC NULLS LAST, source_lsn DESC NULLS LAST, kafka_offset DESC NULLS LAST) AS rn
    FROM stg_{entity} {where}
  ) WHERE rn = 1 AND NOT is_deleted
)"""


_HISTORY = f"""{_stg('orders')},
marked AS (
  SELECT *, CASE WHEN is_deleted THEN 'DELETED' ELSE {_status('status')} END AS hist_status
  FROM stg_orders
),
with_prev AS (
  SELECT *, lag(hist_status) OVER (PARTITION BY order_id
    ORDER BY source_event_at ASC NULLS FIRST, source_lsn ASC NULLS FIRST, kafka_offset ASC NULLS FIRST) AS prev_status
  FROM marked
),
kept AS (SELECT * FROM with_prev WHERE prev_status IS NULL OR prev_status <> hist_status),
order_status_history AS (
  SELECT order_id, customer_id, order_date,
    lag(hist_status) OVER w AS previous_status,
    hist_status AS order_status,
    CAST(row_number() OVER w AS INTEGER) AS transition_sequence,
    lag(source_event_at) OVER w AS previous_status_started_at,
    source_event_at AS status_started_at,
    date_sub('second', lag(source_event_at) OVER w, source_event_at) AS seconds_in_previous_status,
    CASE WHEN lag(hist_status) OVER w IS NULL THEN 'initial_state'
         WHEN is_deleted THEN 'deletion' ELSE 'status_change' END AS transition_type,
    total_amount, created_at, updated_at,
    md5(cdc_event_id) AS cdc_event_id, cdc_operation AS cdc_operation_code, cdc_operation_name, source_lsn,
    processing_latency_ms
  FROM kept
  WINDOW w AS (PARTITION BY order_id
    ORDER BY source_event_at ASC NULLS FIRST, source_lsn ASC NULLS FIRST, kafka_offset ASC NULLS FIRST)
)"""

_DIM_CUSTOMERS = """dim_customers AS (
  SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email, country_name,
    CAST(created_at AS DATE) AS customer_since_date, created_at AS customer_created_at,
    updated_at AS customer_updated_at, last_changed_at AS source_last_changed_at
  FROM customers_current
)"""

_DIM_PRODUCTS = f"""dim_products AS (
  SELECT product_id, product_name, {_clean('category')} AS product_category, unit_price AS current_unit_price,
    CAST(created_at AS DATE) AS product_created_date, created_at AS product_created_at,
    updated_at AS product_updated_at, last_changed_at AS source_last_changed_at
  FROM products_current
)"""

_FCT_ORDERS = """fct_orders AS (
  SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, order_date AS order_placed_at,
    status AS order_status, total_amount AS order_amount, status = 'CANCELLED' AS is_cancelled,
    status = 'DELIVERED' AS is_delivered, created_at AS order_created_at, updated_at AS order_updated_at,
    last_changed_at AS source_last_changed_at
  FROM orders_current
)"""

_FCT_ORDER_ITEMS = """fct_order_items AS (
  SELECT l.order_item_id, l.order_id, o.customer_id, l.product_id,
    CAST(o.order_date AS DATE) AS order_date, o.order_date AS order_placed_at,
    o.status AS order_status, l.quantity, l.unit_price, l.line_amount,
    l.created_at AS order_item_created_at, l.updated_at AS order_item_updated_at,
    l.last_changed_at AS source_last_changed_at
  FROM order_items_current l JOIN orders_current o ON l.order_id = o.order_id
)"""

_TRANSITIONS = """fct_order_status_transitions AS (
  SELECT cdc_event_id AS order_status_transition_id, order_id, customer_id,
    CAST(order_date AS DATE) AS order_date, order_date AS order_placed_at,
    previous_status AS previous_order_status, order_status AS new_order_status, transition_sequence,
    transition_type, previous_status_started_at, status_started_at, seconds_in_previous_status,
    total_amount AS order_amount, created_at AS order_created_at, updated_at AS order_updated_at,
    cdc_operation_code, cdc_operation_name, source_lsn, processing_latency_ms
  FROM order_status_history
)"""

_WIDE = """wide AS (
  SELECT o.order_id, o.customer_id, c.full_name AS customer_full_name, c.email, c.country_name,
    c.customer_created_at, c.customer_updated_at, o.order_date,
    strftime(o.order_placed_at, '%H:%M:%S.%f') AS order_time, o.order_placed_at,
    o.order_status, o.order_amount AS total_amount, o.is_cancelled, o.is_delivered, o.order_created_at,
    o.order_updated_at, i.order_item_id, i.quantity, i.unit_price AS product_unit_price, i.line_amount,
    i.order_item_created_at AS line_item_created_at, i.order_item_updated_at AS line_item_updated_at,
    p.product_id, p.product_name, p.product_category, p.product_created_at, p.product_updated_at
  FROM fct_order_items i
  JOIN fct_orders o ON i.order_id = o.order_id
  JOIN dim_customers c ON o.customer_id = c.customer_id
  JOIN dim_products p ON i.product_id = p.product_id
)"""

_STAR = f"""WITH {_current('customers')},
{_current('products')},
{_current('orders')},
{_current('order_items')},
{_DIM_CUSTOMERS},
{_DIM_PRODUCTS},
{_FCT_ORDERS},
{_FCT_ORDER_ITEMS}"""


def _mean(total: str, n: str, places: int) -> str:
    """Exact mean of a 2-place decimal, rounded half up to ``places`` (integer arithmetic)."""
    scale = 10 ** (places - 2)
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST((2 * CAST({total} * 100 AS HUGEINT) * {scale} + {n}) "
        f"// (2 * {n}) AS DECIMAL(38,0)) / {10 ** places} END"
    )


_ORDER_AGGS = {
    "order_count": "count(*)",
    "distinct_customer_count": "count(DISTINCT customer_id)",
    "gross_order_value": "coalesce(sum(order_amount), 0)",
    "non_cancelled_order_value": "coalesce(sum(order_amount) FILTER (WHERE order_status <> 'CANCELLED'), 0)",
    "average_non_cancelled_order_value": _mean(
        "sum(order_amount) FILTER (WHERE order_status <> 'CANCELLED')",
        "count(order_amount) FILTER (WHERE order_status <> 'CANCELLED')",
        9,
    ),
    "processing_order_count": "count(*) FILTER (WHERE order_status = 'PROCESSING')",
    "processing_order_value": "coalesce(sum(order_amount) FILTER (WHERE order_status = 'PROCESSING'), 0)",
    "shipped_order_count": "count(*) FILTER (WHERE order_status = 'SHIPPED')",
    "shipped_order_value": "coalesce(sum(order_amount) FILTER (WHERE order_status = 'SHIPPED'), 0)",
    "delivered_order_count": "count(*) FILTER (WHERE order_status = 'DELIVERED')",
    "cancelled_order_count": "count(*) FILTER (WHERE order_status = 'CANCELLED')",
    "cancellation_rate": "CAST(count(*) FILTER (WHERE order_status = 'CANCELLED') AS DOUBLE) / nullif(count(*), 0)",
    "delivery_rate": "CAST(count(*) FILTER (WHERE order_status = 'DELIVERED') AS DOUBLE) / nullif(count(*), 0)",
}

_ITEM_AGGS = {
    "line_item_count": "count(*)",
    "non_cancelled_units": "coalesce(sum(quantity) FILTER (WHERE order_status <> 'CANCELLED'), 0)",
    "delivered_units": "coalesce(sum(quantity) FILTER (WHERE order_status = 'DELIVERED'), 0)",
    "product_order_value": "coalesce(sum(line_amount) FILTER (WHERE order_status <> 'CANCELLED'), 0)",
    "product_order_count": "count(DISTINCT order_id) FILTER (WHERE order_status <> 'CANCELLED')",
    "product_customer_count": "count(DISTINCT customer_id) FILTER (WHERE order_status <> 'CANCELLED')",
}


def _select_aggs(aggs: dict[str, str], names: list[str] | None = None) -> str:
    return ", ".join(f"{aggs[n]} AS {n}" for n in (names or list(aggs)))


_ORDERS_WITH_COUNTRY = """orders_geo AS (
  SELECT f.*, c.country_name, date_trunc('month', c.customer_since_date) AS customer_since_month,
    c.customer_id IS NOT NULL AS has_customer
  FROM fct_orders f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
)"""

_ITEMS_WITH_DIMS = """items_geo AS (
  SELECT f.*, c.country_name, p.product_category, p.product_name
  FROM fct_order_items f
  LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
  LEFT JOIN dim_products p ON f.product_id = p.product_id
)"""

QUERIES: dict[str, str] = {}

QUERIES["envelope_decode"] = f"""
SELECT topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS cdc_event_id,
  topic AS kafka_topic,
  json_extract_string(value, '$.source.table') AS source_table,
  coalesce(
    CAST(json_extract_string(value, '$.after.' || id_field) AS BIGINT),
    CAST(json_extract_string(key, '$.' || id_field) AS BIGINT)) AS entity_id,
  json_extract_string(value, '$.op') AS operation,
  coalesce(json_type(value, '$.after') = 'OBJECT', false) AS has_after,
  CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
  CAST(json_extract_string(value, '$.source.lsn') AS BIGINT) AS source_lsn,
  CAST(json_extract_string(value, '$.source.txId') AS BIGINT) AS source_transaction_id,
  json_extract_string(value, '$.source.snapshot') AS source_snapshot,
  CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) AS debezium_ts_ms,
  epoch_ms(CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT)) AS source_event_at,
  CAST(json_extract_string(value, '$.ts_ms') AS BIGINT)
    - CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT) AS processing_latency_ms
FROM (SELECT DISTINCT * FROM change_records) r
JOIN (VALUES ('{TOPIC_PREFIX}.customers', 'customer_id'), ('{TOPIC_PREFIX}.products', 'product_id'),
             ('{TOPIC_PREFIX}.orders', 'order_id'), ('{TOPIC_PREFIX}.order_items', 'order_item_id')) t(t_topic, id_field)
  ON r.topic = t.t_topic
"""

for _e in ("customers", "products", "orders", "order_items"):
    QUERIES[f"stg_{_e}_cdc"] = f"WITH {_stg(_e)}\nSELECT * FROM stg_{_e}"
    QUERIES[f"{_e}_current"] = f"WITH {_current(_e)}\nSELECT * FROM {_e}_current"

QUERIES["current_state_as_of"] = (
    f"WITH {_current('orders', cut=chr(39) + '2026-11-15 00:00:00' + chr(39))}\nSELECT * FROM orders_current"
)

QUERIES["order_status_history"] = f"WITH {_HISTORY}\nSELECT * FROM order_status_history"

QUERIES["dim_customers"] = f"{_STAR}\nSELECT * FROM dim_customers"
QUERIES["dim_products"] = f"{_STAR}\nSELECT * FROM dim_products"
QUERIES["fct_orders"] = f"{_STAR}\nSELECT * FROM fct_orders"
QUERIES["fct_order_items"] = f"{_STAR}\nSELECT * FROM fct_order_items"
QUERIES["fct_order_status_transitions"] = f"WITH {_HISTORY},\n{_TRANSITIONS}\nSELECT * FROM fct_order_status_transitions"
QUERIES["wide_order_items_analytics"] = f"{_STAR},\n{_WIDE}\nSELECT * FROM wide"

QUERIES["order_value_from_wide"] = f"""{_STAR},
{_WIDE}
SELECT count(*) AS order_count, coalesce(sum(total_amount), 0) AS order_value, coalesce(sum(line_total), 0) AS line_total
FROM (SELECT order_id, max(total_amount) AS total_amount, sum(line_amount) AS line_total FROM wide GROUP BY order_id)
"""

QUERIES["order_fact_metrics"] = f"{_STAR}\nSELECT {_select_aggs(_ORDER_AGGS)} FROM fct_orders"
QUERIES["item_fact_metrics"] = f"{_STAR}\nSELECT {_select_aggs(_ITEM_AGGS)} FROM fct_order_items"

QUERIES["order_metrics_by_country"] = (
    f"{_STAR},\n{_ORDERS_WITH_COUNTRY}\nSELECT country_name, {_select_aggs(_ORDER_AGGS)} FROM orders_geo GROUP BY 1"
)
QUERIES["country_order_summary"] = (
    f"{_STAR},\n{_ORDERS_WITH_COUNTRY}\nSELECT country_name, "
    f"{_select_aggs(_ORDER_AGGS, ['order_count', 'gross_order_value', 'cancellation_rate'])} FROM orders_geo GROUP BY 1"
)
QUERIES["filtered_metric_by_country"] = (
    f"{_STAR},\n{_ORDERS_WITH_COUNTRY}\nSELECT country_name, sum(order_amount) AS non_cancelled_order_value "
    "FROM orders_geo WHERE order_status <> 'CANCELLED' GROUP BY 1"
)
_DAY_METRICS = [
    "order_count", "distinct_customer_count", "gross_order_value", "non_cancelled_order_value",
    "average_non_cancelled_order_value", "delivered_order_count", "cancelled_order_count",
    "cancellation_rate", "delivery_rate",
]
QUERIES["metrics_by_order_day"] = (
    f"{_STAR}\nSELECT order_date AS metric_time__day, {_select_aggs(_ORDER_AGGS, _DAY_METRICS)} FROM fct_orders GROUP BY 1"
)
_MONTH_METRICS = [
    "order_count", "distinct_customer_count", "gross_order_value", "non_cancelled_order_value",
    "cancelled_order_count", "cancellation_rate",
]
QUERIES["metrics_by_order_month"] = (
    f"{_STAR}\nSELECT CAST(date_trunc('month', order_date) AS DATE) AS metric_time__month, "
    f"{_select_aggs(_ORDER_AGGS, _MONTH_METRICS)} FROM fct_orders GROUP BY 1"
)
QUERIES["metrics_by_order_status"] = (
    f"{_STAR}\nSELECT order_status, "
    f"{_select_aggs(_ORDER_AGGS, ['order_count', 'distinct_customer_count', 'gross_order_value'])} "
    "FROM fct_orders GROUP BY 1"
)
_FIVE = ["order_count", "gross_order_value", "non_cancelled_order_value", "cancelled_order_count", "cancellation_rate"]
QUERIES["order_metrics_by_country_day"] = (
    f"{_STAR},\n{_ORDERS_WITH_COUNTRY}\nSELECT country_name, order_date AS metric_time__day, "
    f"{_select_aggs(_ORDER_AGGS, _FIVE)} FROM orders_geo GROUP BY 1, 2"
)
QUERIES["order_metrics_by_customer_cohort"] = (
    f"{_STAR},\n{_ORDERS_WITH_COUNTRY}\nSELECT CAST(customer_since_month AS DATE) AS customer__customer_since_month, "
    f"{_select_aggs(_ORDER_AGGS, _FIVE)} FROM orders_geo GROUP BY 1"
)
QUERIES["item_metrics_by_category"] = (
    f"{_STAR},\n{_ITEMS_WITH_DIMS}\nSELECT product_category, {_select_aggs(_ITEM_AGGS)} FROM items_geo GROUP BY 1"
)
QUERIES["item_metrics_by_country"] = (
    f"{_STAR},\n{_ITEMS_WITH_DIMS}\nSELECT country_name, {_select_aggs(_ITEM_AGGS)} FROM items_geo GROUP BY 1"
)
QUERIES["item_metrics_by_day"] = (
    f"{_STAR}\nSELECT order_date AS metric_time__day, {_select_aggs(_ITEM_AGGS)} FROM fct_order_items GROUP BY 1"
)
QUERIES["item_metrics_by_product"] = (
    f"{_STAR},\n{_ITEMS_WITH_DIMS}\nSELECT product_id, any_value(product_name) AS product_name, "
    f"any_value(product_category) AS product_category, {_select_aggs(_ITEM_AGGS)} FROM items_geo GROUP BY 1"
)
QUERIES["metrics_across_facts"] = f"""{_STAR},
{_ORDERS_WITH_COUNTRY},
{_ITEMS_WITH_DIMS},
o AS (SELECT country_name, count(*) AS order_count, sum(order_amount) AS gross_order_value FROM orders_geo GROUP BY 1),
i AS (SELECT country_name, count(*) AS line_item_count,
        sum(line_amount) FILTER (WHERE order_status <> 'CANCELLED') AS product_order_value FROM items_geo GROUP BY 1)
SELECT coalesce(o.country_name, i.country_name) AS country_name,
  coalesce(o.order_count, 0) AS order_count, coalesce(o.gross_order_value, 0) AS gross_order_value,
  coalesce(i.line_item_count, 0) AS line_item_count, coalesce(i.product_order_value, 0) AS product_order_value
FROM o FULL OUTER JOIN i ON o.country_name IS NOT DISTINCT FROM i.country_name
"""
QUERIES["metrics_on_time_spine"] = f"""{_STAR},
spine AS (
  SELECT CAST(d AS DATE) AS metric_time__day
  FROM range(DATE '2026-12-01' - INTERVAL 4 YEAR, DATE '2026-12-01' + INTERVAL 31 DAY, INTERVAL 1 DAY) t(d)
)
SELECT s.metric_time__day, count(f.order_id) AS order_count, coalesce(sum(f.order_amount), 0) AS gross_order_value
FROM spine s LEFT JOIN fct_orders f ON f.order_date = s.metric_time__day
GROUP BY 1
"""
QUERIES["transition_dwell_summary"] = f"""WITH {_HISTORY},
{_TRANSITIONS}
SELECT previous_order_status, new_order_status, count(*) AS transition_count,
  avg(seconds_in_previous_status) AS avg_seconds, max(seconds_in_previous_status) AS max_seconds,
  count(DISTINCT order_id) AS orders
FROM fct_order_status_transitions WHERE transition_type <> 'initial_state'
GROUP BY 1, 2
"""
QUERIES["unknown_order_statuses"] = f"""WITH {_current('orders')}
SELECT status, count(*) AS order_count FROM orders_current
WHERE status IS NOT NULL AND status NOT IN ('PLACED', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED')
GROUP BY 1
"""
QUERIES["orphan_current_lines"] = f"""WITH {_current('orders')},
{_current('order_items')}
SELECT l.order_item_id, l.order_id, l.product_id, l.last_changed_at FROM order_items_current l
WHERE l.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_current o WHERE o.order_id = l.order_id)
"""
QUERIES["unmapped_customer_countries"] = f"""WITH {_current('customers')}
SELECT c.customer_id, b.country AS raw_country
FROM customers_current c JOIN customers_log b ON b.cdc_event_id = c.latest_cdc_event_id
WHERE c.country_name IS NULL
"""

QUERIES["snapshot_row_counts"] = """
SELECT 'shop_customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'shop_order_items', count(*) FROM shop_order_items
"""
_ORPHANS = """
SELECT 'orders.customer_id' AS relationship, o.order_id AS child_id, o.customer_id AS missing_id FROM shop_orders o
WHERE o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_items.order_id', i.order_item_id, i.order_id FROM shop_order_items i
WHERE i.order_id IS NULL OR i.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_items.product_id', i.order_item_id, i.product_id FROM shop_order_items i
WHERE i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
"""
QUERIES["orphan_rows"] = _ORPHANS
QUERIES["check_referential_integrity"] = f"""
SELECT r.relationship, count(o.relationship) AS orphan_count
FROM (VALUES ('orders.customer_id'), ('order_items.order_id'), ('order_items.product_id')) r(relationship)
LEFT JOIN ({_ORPHANS}) o ON o.relationship = r.relationship
GROUP BY 1
"""
QUERIES["check_order_totals"] = """
WITH lines AS (SELECT DISTINCT * FROM shop_order_items),
per_order AS (
  SELECT order_id, count(*) AS line_count,
    CASE WHEN count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL) > 0 THEN NULL
         ELSE sum(quantity * unit_price) END AS line_total,
    count(DISTINCT product_id) < count(product_id) AS repeated_product
  FROM lines GROUP BY 1
),
r AS (
  SELECT o.order_id, o.total_amount,
    CASE WHEN p.order_id IS NULL THEN 0 ELSE p.line_total END AS line_total,
    coalesce(p.line_count, 0) AS line_count, coalesce(p.repeated_product, false) AS repeated_product
  FROM shop_orders o LEFT JOIN per_order p ON o.order_id = p.order_id
)
SELECT * FROM r
WHERE line_total IS NULL OR total_amount IS NULL OR total_amount <> line_total
   OR line_count < 1 OR line_count > 6 OR repeated_product
"""
QUERIES["snapshot_profile"] = """
SELECT 'status' AS measure, status AS value, count(*) AS count FROM shop_orders GROUP BY 2
UNION ALL
SELECT 'lines_per_order', CAST(n AS VARCHAR), count(*) FROM (
  SELECT o.order_id, count(i.order_id) AS n FROM shop_orders o LEFT JOIN shop_order_items i ON i.order_id = o.order_id
  GROUP BY o.order_id) GROUP BY 2
UNION ALL
SELECT 'quantity', CAST(quantity AS VARCHAR), count(*) FROM shop_order_items GROUP BY 2
"""

_HEARTBEATS = """heartbeats AS (
  SELECT CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) AS ts_ms,
    epoch_ms(CAST(json_extract_string(value, '$.ts_ms') AS BIGINT)) AS heartbeat_event_at,
    "partition" AS kafka_partition, "offset" AS kafka_offset, timezone('UTC', "timestamp") AS kafka_timestamp
  FROM (SELECT DISTINCT * FROM heartbeat_records) h
)"""
QUERIES["heartbeat_decode"] = f"WITH {_HEARTBEATS}\nSELECT * FROM heartbeats"

_EVENTS = f"""{_log('orders')},
{_HEARTBEATS},
events AS (
  SELECT 'order' AS event_kind, operation, customer_id, total_amount, source_event_at FROM orders_log
  UNION ALL
  SELECT 'heartbeat', NULL, NULL, NULL, heartbeat_event_at FROM heartbeats
)"""
QUERIES["order_metric_events"] = f"WITH {_EVENTS}\nSELECT * FROM events"

_WINDOWS = f"""{_EVENTS},
windows AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, source_event_at) AS window_start,
    time_bucket(INTERVAL 5 MINUTE, source_event_at) + INTERVAL 5 MINUTE AS window_end,
    count(*) FILTER (WHERE event_kind = 'order' AND operation = 'c') AS order_count,
    CAST(coalesce(sum(total_amount) FILTER (WHERE event_kind = 'order' AND operation = 'c'), 0) AS DECIMAL(31,2))
      AS gross_revenue,
    CAST(CAST(CASE WHEN count(total_amount) FILTER (WHERE event_kind = 'order' AND operation = 'c') = 0 THEN NULL ELSE
      (2 * ((2 * CAST(sum(total_amount) FILTER (WHERE event_kind = 'order' AND operation = 'c') * 100 AS HUGEINT) * 10000
            + count(total_amount) FILTER (WHERE event_kind = 'order' AND operation = 'c'))
           // (2 * count(total_amount) FILTER (WHERE event_kind = 'order' AND operation = 'c'))) + 10000) // 20000
      END AS DECIMAL(38,0)) / 100 AS DECIMAL(31,2)) AS average_order_value,
    count(DISTINCT customer_id) FILTER (WHERE event_kind = 'order' AND operation = 'c') AS unique_customers,
    max(source_event_at) FILTER (WHERE event_kind = 'heartbeat') AS watermark_advanced_at
  FROM events GROUP BY 1, 2
)"""
QUERIES["order_metrics_5m_rebuild"] = f"WITH {_WINDOWS}\nSELECT * FROM windows"
QUERIES["order_metrics_5m"] = (
    f"WITH {_WINDOWS}\nSELECT * FROM windows "
    "WHERE window_end <= (SELECT max(source_event_at) FROM events) - INTERVAL 30 SECOND"
)

QUERIES["capture_latency_by_topic"] = """
SELECT topic AS kafka_topic,
  date_trunc('hour', epoch_ms(CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT))) AS event_hour,
  count(*) AS record_count,
  avg(CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) - CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT))
    AS avg_latency_ms,
  max(CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) - CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT))
    AS max_latency_ms,
  count(*) FILTER (WHERE CAST(json_extract_string(value, '$.ts_ms') AS BIGINT)
    - CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT) > 60000) AS over_minute_count
FROM (SELECT DISTINCT * FROM change_records) r
WHERE topic LIKE 'shopdb.public.%' AND json_extract_string(value, '$.source.ts_ms') IS NOT NULL
GROUP BY 1, 2
"""


def _bronze_sql(entity: str) -> str:
    cols = _TYPES[entity]
    key = cols[0][0]
    fields = []
    for name, typ in cols:
        raw = f"json_extract_string(value, '$.after.{name}')"
        if name == key:
            fields.append(
                f"coalesce(CAST({raw} AS BIGINT), CAST(json_extract_string(key, '$.{key}') AS BIGINT)) AS {name}"
            )
        elif typ == "VARCHAR":
            fields.append(f"{raw} AS {name}")
        elif typ == "TIMESTAMPTZ":
            fields.append(f"timezone('UTC', CAST({raw} AS TIMESTAMPTZ)) AS {name}")
        else:
            fields.append(f"CAST({raw} AS {typ}) AS {name}")
        if entity == "order_items" and name == "unit_price":
            fields.append(
                "CAST(CAST(json_extract_string(value, '$.after.quantity') AS INTEGER) * "
                "CAST(json_extract_string(value, '$.after.unit_price') AS DECIMAL(12,2)) AS DECIMAL(14,2)) AS line_amount"
            )
    src = [
        ("version", "VARCHAR"), ("connector", "VARCHAR"), ("name", "VARCHAR"), ("ts_ms", "BIGINT"),
        ("ts_us", "BIGINT"), ("ts_ns", "BIGINT"), ("snapshot", "VARCHAR"), ("db", "VARCHAR"),
        ("sequence", "VARCHAR"), ("schema", "VARCHAR"), ("table", "VARCHAR"), ("txId", "BIGINT"),
        ("lsn", "BIGINT"), ("xmin", "BIGINT"), ("origin", "VARCHAR"), ("origin_lsn", "BIGINT"),
    ]
    names = {"db": "database", "txId": "transaction_id"}
    for f, typ in src:
        raw = f"json_extract_string(value, '$.source.{f}')"
        expr = raw if typ == "VARCHAR" else f"CAST({raw} AS {typ})"
        fields.append(f"{expr} AS source_{names.get(f, f)}")
    fields += [
        "json_extract_string(value, '$.transaction.id') AS transaction_id",
        "CAST(json_extract_string(value, '$.transaction.total_order') AS BIGINT) AS transaction_total_order",
        "CAST(json_extract_string(value, '$.transaction.data_collection_order') AS BIGINT)"
        " AS transaction_data_collection_order",
        "CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) AS debezium_ts_ms",
        "CAST(json_extract_string(value, '$.ts_us') AS BIGINT) AS debezium_ts_us",
        "CAST(json_extract_string(value, '$.ts_ns') AS BIGINT) AS debezium_ts_ns",
        "epoch_ms(CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT)) AS source_event_at",
        "epoch_ms(CAST(json_extract_string(value, '$.ts_ms') AS BIGINT)) AS debezium_processed_at",
        'topic AS kafka_topic', '"partition" AS kafka_partition', '"offset" AS kafka_offset',
        "timezone('UTC', \"timestamp\") AS kafka_timestamp",
        "CAST(json_extract_string(value, '$.ts_ms') AS BIGINT)"
        " - CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT) AS processing_latency_ms",
    ]
    body = ",\n  ".join(fields)
    return f"""SELECT topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS cdc_event_id,
  json_extract_string(value, '$.op') AS operation,
  {body}
FROM (SELECT DISTINCT * FROM change_records) r
WHERE topic = '{TOPIC_PREFIX}.{entity}'"""


for _e in ("customers", "products", "orders", "order_items"):
    QUERIES[f"bronze_{_e}"] = _bronze_sql(_e)

QUERIES["stream_fanout"] = f"""
WITH {_WINDOWS}
SELECT 'bronze_' || substr(topic, {len(TOPIC_PREFIX) + 2}) AS sink_name, count(*) AS row_count
FROM (SELECT DISTINCT * FROM change_records) r WHERE topic LIKE '{TOPIC_PREFIX}.%' GROUP BY 1
UNION ALL
SELECT 'order_metrics_5m', count(*) FROM windows
WHERE window_end <= (SELECT max(source_event_at) FROM events) - INTERVAL 30 SECOND
"""

QUERIES["snapshot_backfill"] = f"""
WITH logged AS (
  SELECT coalesce(CAST(json_extract_string(value, '$.after.customer_id') AS BIGINT),
                  CAST(json_extract_string(key, '$.customer_id') AS BIGINT)) AS customer_id,
    json_extract_string(value, '$.op') AS operation,
    epoch_ms(CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT)) AS source_event_at,
    false AS is_backfill
  FROM (SELECT DISTINCT * FROM change_records) r WHERE topic = '{TOPIC_PREFIX}.customers'
)
SELECT * FROM logged
UNION ALL
SELECT DISTINCT s.customer_id, 'r', TIMESTAMP '2026-12-01 00:00:00', true
FROM shop_customers s
WHERE s.customer_id IS NOT NULL
  AND s.customer_id NOT IN (SELECT customer_id FROM logged WHERE customer_id IS NOT NULL)
"""


def _constraint_rows() -> str:
    parts = []
    for entity, cols in _TYPES.items():
        table = f"shop_{entity}"
        for name, _ in cols:
            parts.append(
                f"SELECT '{table}', 'not_null', '{name}', count(*) FILTER (WHERE {name} IS NULL) FROM {table}"
            )
        lengths = {
            "customers": {"first_name": 100, "last_name": 100, "email": 255, "country": 100},
            "products": {"product_name": 255, "category": 100},
            "orders": {"status": 30},
        }.get(entity, {})
        for name, n in lengths.items():
            parts.append(
                f"SELECT '{table}', 'max_length', '{name}', count(*) FILTER (WHERE length({name}) > {n}) FROM {table}"
            )
        key = cols[0][0]
        repeated = [("primary_key", key)] + ([("unique", "email")] if entity == "customers" else [])
        for kind, name in repeated:
            parts.append(
                f"SELECT '{table}', '{kind}', '{name}', coalesce(sum(n), 0) FROM "
                f"(SELECT count(*) AS n FROM {table} WHERE {name} IS NOT NULL GROUP BY {name} HAVING count(*) > 1)"
            )
    parts += [
        "SELECT 'shop_products', 'non_negative', 'unit_price', count(*) FILTER (WHERE unit_price < 0) FROM shop_products",
        "SELECT 'shop_order_items', 'non_negative', 'unit_price', count(*) FILTER (WHERE unit_price < 0)"
        " FROM shop_order_items",
        "SELECT 'shop_orders', 'non_negative', 'total_amount', count(*) FILTER (WHERE total_amount < 0) FROM shop_orders",
        "SELECT 'shop_order_items', 'positive', 'quantity', count(*) FILTER (WHERE quantity <= 0) FROM shop_order_items",
    ]
    return "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) t(table_name, constraint_name, column_name, violations)"


QUERIES["check_source_constraints"] = _constraint_rows()

QUERIES["capture_record_copies"] = f"""
WITH per_record AS (
  SELECT topic, "partition", "offset", count(*) AS copies FROM change_records
  WHERE topic LIKE '{TOPIC_PREFIX}.%' GROUP BY 1, 2, 3
),
landed AS (
  SELECT topic AS kafka_topic, sum(copies) AS records, count(*) AS distinct_records,
    sum(copies - 1) AS landed_copies
  FROM per_record GROUP BY 1
),
changes AS (
  SELECT topic AS kafka_topic,
    coalesce(
      CAST(json_extract_string(value, '$.after.' || id_field) AS BIGINT),
      CAST(json_extract_string(key, '$.' || id_field) AS BIGINT)) AS entity_id,
    json_extract_string(value, '$.op') AS operation,
    CAST(json_extract_string(value, '$.source.lsn') AS BIGINT) AS source_lsn,
    count(*) AS offsets
  FROM (SELECT DISTINCT * FROM change_records) r
  JOIN (VALUES ('{TOPIC_PREFIX}.customers', 'customer_id'), ('{TOPIC_PREFIX}.products', 'product_id'),
               ('{TOPIC_PREFIX}.orders', 'order_id'), ('{TOPIC_PREFIX}.order_items', 'order_item_id')) t(t_topic, id_field)
    ON r.topic = t.t_topic
  GROUP BY 1, 2, 3, 4
)
SELECT l.kafka_topic, l.records, l.distinct_records, l.landed_copies,
  coalesce(sum(c.offsets - 1), 0) AS resent_changes, count(*) FILTER (WHERE c.offsets > 1) AS changes_resent
FROM landed l LEFT JOIN changes c ON c.kafka_topic = l.kafka_topic
GROUP BY 1, 2, 3, 4
"""

QUERIES["order_status_funnel"] = f"""WITH {_HISTORY},
{_TRANSITIONS},
first_day AS (SELECT order_id, min(order_date) AS day FROM fct_order_status_transitions GROUP BY 1)
SELECT d.day AS order_date, t.new_order_status AS order_status, count(DISTINCT t.order_id) AS orders
FROM fct_order_status_transitions t LEFT JOIN first_day d ON d.order_id = t.order_id
GROUP BY 1, 2
"""


def _current_only(entity: str) -> str:
    """The current-state CTE alone (its staging CTE is defined elsewhere)."""
    full = _current(entity)
    return full[full.index(f"{entity}_current AS ("):]


def _history_only() -> str:
    return _HISTORY[_HISTORY.index("marked AS ("):]


_ALL_MODELS = (
    "WITH "
    + ",\n".join(_stg(e) for e in ("customers", "products", "orders", "order_items"))
    + ",\n"
    + ",\n".join(_current_only(e) for e in ("customers", "products", "orders", "order_items"))
    + f""",
{_history_only()},
{_DIM_CUSTOMERS},
{_DIM_PRODUCTS},
{_FCT_ORDERS},
{_FCT_ORDER_ITEMS},
{_TRANSITIONS},
time_spine_daily AS (
  SELECT CAST(d AS DATE) AS date_day
  FROM range(DATE '2026-12-01' - INTERVAL 4 YEAR, DATE '2026-12-01' + INTERVAL 31 DAY, INTERVAL 1 DAY) t(d)
)"""
)

# Model names as published, and the CTE holding each.
_MODEL_CTE = {
    "stg_customers_cdc": "stg_customers",
    "stg_products_cdc": "stg_products",
    "stg_orders_cdc": "stg_orders",
    "stg_order_items_cdc": "stg_order_items",
}

_OPS = "'r', 'c', 'u', 'd'"
_STATUSES = "'PLACED', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED'"
_TYPES_LIST = "'initial_state', 'status_change', 'deletion'"

# The declared checks: (layer, model, kind, column, accepted values or parent "model.column").
DECLARED_CHECKS = [
    ("staging", "stg_customers_cdc", "unique", "cdc_event_id", None),
    ("staging", "stg_customers_cdc", "not_null", "cdc_event_id", None),
    ("staging", "stg_customers_cdc", "not_null", "customer_id", None),
    ("staging", "stg_customers_cdc", "not_null", "cdc_operation", None),
    ("staging", "stg_customers_cdc", "accepted_values", "cdc_operation", _OPS),
    ("staging", "stg_products_cdc", "unique", "cdc_event_id", None),
    ("staging", "stg_products_cdc", "not_null", "cdc_event_id", None),
    ("staging", "stg_products_cdc", "not_null", "product_id", None),
    ("staging", "stg_products_cdc", "not_null", "cdc_operation", None),
    ("staging", "stg_products_cdc", "accepted_values", "cdc_operation", _OPS),
    ("staging", "stg_orders_cdc", "unique", "cdc_event_id", None),
    ("staging", "stg_orders_cdc", "not_null", "cdc_event_id", None),
    ("staging", "stg_orders_cdc", "not_null", "order_id", None),
    ("staging", "stg_orders_cdc", "not_null", "customer_id", None),
    ("staging", "stg_orders_cdc", "not_null", "cdc_operation", None),
    ("staging", "stg_orders_cdc", "accepted_values", "cdc_operation", _OPS),
    ("staging", "stg_orders_cdc", "relationships", "customer_id", "stg_customers_cdc.customer_id"),
    ("staging", "stg_order_items_cdc", "unique", "cdc_event_id", None),
    ("staging", "stg_order_items_cdc", "not_null", "cdc_event_id", None),
    ("staging", "stg_order_items_cdc", "not_null", "order_item_id", None),
    ("staging", "stg_order_items_cdc", "not_null", "order_id", None),
    ("staging", "stg_order_items_cdc", "not_null", "product_id", None),
    ("staging", "stg_order_items_cdc", "not_null", "cdc_operation", None),
    ("staging", "stg_order_items_cdc", "accepted_values", "cdc_operation", _OPS),
    ("staging", "stg_order_items_cdc", "relationships", "product_id", "stg_products_cdc.product_id"),
    ("silver", "customers_current", "unique", "customer_id", None),
    ("silver", "customers_current", "not_null", "customer_id", None),
    ("silver", "products_current", "unique", "product_id", None),
    ("silver", "products_current", "not_null", "product_id", None),
    ("silver", "orders_current", "unique", "order_id", None),
    ("silver", "orders_current", "not_null", "order_id", None),
    ("silver", "orders_current", "not_null", "customer_id", None),
    ("silver", "orders_current", "not_null", "status", None),
    ("silver", "orders_current", "accepted_values", "status", _STATUSES),
    ("silver", "orders_current", "relationships", "customer_id", "customers_current.customer_id"),
    ("silver", "order_items_current", "unique", "order_item_id", None),
    ("silver", "order_items_current", "not_null", "order_item_id", None),
    ("silver", "order_items_current", "not_null", "order_id", None),
    ("silver", "order_items_current", "not_null", "product_id", None),
    ("silver", "order_items_current", "not_null", "quantity", None),
    ("silver", "order_items_current", "not_null", "line_amount", None),
    ("silver", "order_items_current", "relationships", "order_id", "orders_current.order_id"),
    ("silver", "order_items_current", "relationships", "product_id", "products_current.product_id"),
    ("silver", "order_status_history", "unique", "cdc_event_id", None),
    ("silver", "order_status_history", "not_null", "cdc_event_id", None),
    ("silver", "order_status_history", "not_null", "order_id", None),
    ("silver", "order_status_history", "not_null", "order_status", None),
    ("silver", "order_status_history", "not_null", "transition_type", None),
    ("silver", "order_status_history", "not_null", "transition_sequence", None),
    ("silver", "order_status_history", "accepted_values", "order_status", _STATUSES + ", 'DELETED'"),
    ("silver", "order_status_history", "accepted_values", "transition_type", _TYPES_LIST),
    ("gold", "dim_customers", "unique", "customer_id", None),
    ("gold", "dim_customers", "not_null", "customer_id", None),
    ("gold", "dim_customers", "not_null", "full_name", None),
    ("gold", "dim_customers", "not_null", "country_name", None),
    ("gold", "dim_products", "unique", "product_id", None),
    ("gold", "dim_products", "not_null", "product_id", None),
    ("gold", "dim_products", "not_null", "product_name", None),
    ("gold", "dim_products", "not_null", "product_category", None),
    ("gold", "dim_products", "not_null", "current_unit_price", None),
    ("gold", "fct_orders", "unique", "order_id", None),
    ("gold", "fct_orders", "not_null", "order_id", None),
    ("gold", "fct_orders", "not_null", "customer_id", None),
    ("gold", "fct_orders", "not_null", "order_date", None),
    ("gold", "fct_orders", "not_null", "order_status", None),
    ("gold", "fct_orders", "not_null", "order_amount", None),
    ("gold", "fct_orders", "accepted_values", "order_status", _STATUSES),
    ("gold", "fct_orders", "relationships", "customer_id", "dim_customers.customer_id"),
    ("gold", "fct_order_items", "unique", "order_item_id", None),
    ("gold", "fct_order_items", "not_null", "order_item_id", None),
    ("gold", "fct_order_items", "not_null", "order_id", None),
    ("gold", "fct_order_items", "not_null", "customer_id", None),
    ("gold", "fct_order_items", "not_null", "product_id", None),
    ("gold", "fct_order_items", "not_null", "order_date", None),
    ("gold", "fct_order_items", "not_null", "order_status", None),
    ("gold", "fct_order_items", "not_null", "quantity", None),
    ("gold", "fct_order_items", "not_null", "unit_price", None),
    ("gold", "fct_order_items", "not_null", "line_amount", None),
    ("gold", "fct_order_items", "relationships", "order_id", "fct_orders.order_id"),
    ("gold", "fct_order_items", "relationships", "customer_id", "dim_customers.customer_id"),
    ("gold", "fct_order_items", "relationships", "product_id", "dim_products.product_id"),
    ("gold", "fct_order_status_transitions", "unique", "order_status_transition_id", None),
    ("gold", "fct_order_status_transitions", "not_null", "order_status_transition_id", None),
    ("gold", "fct_order_status_transitions", "not_null", "order_id", None),
    ("gold", "fct_order_status_transitions", "not_null", "customer_id", None),
    ("gold", "fct_order_status_transitions", "not_null", "new_order_status", None),
    ("gold", "fct_order_status_transitions", "not_null", "transition_sequence", None),
    ("gold", "fct_order_status_transitions", "not_null", "transition_type", None),
    ("gold", "fct_order_status_transitions", "not_null", "status_started_at", None),
    ("gold", "fct_order_status_transitions", "accepted_values", "new_order_status", _STATUSES + ", 'DELETED'"),
    ("gold", "fct_order_status_transitions", "accepted_values", "transition_type", _TYPES_LIST),
    ("gold", "fct_order_status_transitions", "relationships", "customer_id", "dim_customers.customer_id"),
    ("gold", "time_spine_daily", "unique", "date_day", None),
    ("gold", "time_spine_daily", "not_null", "date_day", None),
]

# Not-null checks that skip deletes in the delete-tolerant variant, and the condition that keeps a row.
_SKIP_DELETES = {
    ("stg_orders_cdc", "customer_id"): "NOT coalesce(is_deleted, false)",
    ("stg_order_items_cdc", "order_id"): "NOT coalesce(is_deleted, false)",
    ("stg_order_items_cdc", "product_id"): "NOT coalesce(is_deleted, false)",
    ("fct_order_status_transitions", "customer_id"): "coalesce(transition_type <> 'deletion', true)",
}


def _check_sql(model: str, kind: str, column: str, extra: str | None, tolerate_deletes: bool) -> str:
    table = _MODEL_CTE.get(model, model)
    head = f"SELECT '{model}' AS model, '{kind}' AS check_name, '{column}' AS column_name"
    if kind == "not_null":
        cond = f"{column} IS NULL"
        if tolerate_deletes and (model, column) in _SKIP_DELETES:
            cond += f" AND {_SKIP_DELETES[(model, column)]}"
        return f"{head}, count(*) FILTER (WHERE {cond}) AS failures FROM {table}"
    if kind == "unique":
        return (
            f"{head}, (SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
            f"GROUP BY 1 HAVING count(*) > 1)) AS failures"
        )
    if kind == "accepted_values":
        return (
            f"{head}, count(DISTINCT {column}) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN ({extra})) "
            f"AS failures FROM {table}"
        )
    parent, pcol = extra.split(".")
    if tolerate_deletes and (model, column) == ("fct_order_status_transitions", "customer_id"):
        parent, pcol = "stg_customers_cdc", "customer_id"
    ptable = _MODEL_CTE.get(parent, parent)
    return (
        f"{head}, count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN "
        f"(SELECT {pcol} FROM {ptable} WHERE {pcol} IS NOT NULL)) AS failures FROM {table}"
    )


def _suite_sql(layers: tuple[str, ...], tolerate_deletes: bool) -> str:
    rows = [
        _check_sql(model, kind, column, extra, tolerate_deletes)
        for layer, model, kind, column, extra in DECLARED_CHECKS
        if layer in layers
    ]
    body = "\nUNION ALL\n".join(f"({r})" for r in rows)
    return f"{_ALL_MODELS}\nSELECT *, failures = 0 AS passed FROM (\n{body}\n) checks"


QUERIES["staging_checks"] = _suite_sql(("staging",), False)
QUERIES["silver_checks"] = _suite_sql(("silver",), False)
QUERIES["gold_checks"] = _suite_sql(("gold",), False)
QUERIES["delete_aware_checks"] = _suite_sql(("staging", "silver", "gold"), True)

QUERIES["product_price_history"] = f"""WITH {_stg('products')},
live AS (
  SELECT * FROM stg_products WHERE NOT coalesce(is_deleted, false) AND unit_price IS NOT NULL
),
with_prev AS (
  SELECT *, lag(unit_price) OVER (PARTITION BY product_id
    ORDER BY source_event_at ASC NULLS FIRST, source_lsn ASC NULLS FIRST, kafka_offset ASC NULLS FIRST) AS prev_price
  FROM live
),
kept AS (SELECT * FROM with_prev WHERE prev_price IS NULL OR prev_price <> unit_price)
SELECT product_id, product_name,
  lag(unit_price) OVER w AS previous_unit_price, unit_price,
  CAST(row_number() OVER w AS INTEGER) AS price_sequence,
  lag(source_event_at) OVER w AS previous_price_started_at,
  source_event_at AS price_started_at,
  date_sub('second', lag(source_event_at) OVER w, source_event_at) AS seconds_at_previous_price,
  CAST(unit_price - lag(unit_price) OVER w AS DOUBLE) / nullif(CAST(lag(unit_price) OVER w AS DOUBLE), 0)
    AS price_change_ratio
FROM kept
WINDOW w AS (PARTITION BY product_id
  ORDER BY source_event_at ASC NULLS FIRST, source_lsn ASC NULLS FIRST, kafka_offset ASC NULLS FIRST)
"""

QUERIES["current_order_totals"] = f"""WITH {_current('orders')},
{_current('order_items')},
lines AS (SELECT order_id, sum(line_amount) AS line_total, count(*) AS line_count FROM order_items_current GROUP BY 1)
SELECT o.order_id, o.total_amount, coalesce(l.line_total, 0) AS line_total, coalesce(l.line_count, 0) AS line_count
FROM orders_current o LEFT JOIN lines l ON l.order_id = o.order_id
WHERE coalesce(l.line_count, 0) = 0 OR o.total_amount IS NULL OR l.line_total IS NULL
   OR o.total_amount <> l.line_total
"""

QUERIES["customer_order_recency"] = f"""{_STAR}
SELECT f.customer_id, any_value(c.country_name) AS country_name, count(*) AS order_count,
  coalesce(sum(f.order_amount), 0) AS order_value, min(f.order_date) AS first_order_date,
  max(f.order_date) AS last_order_date,
  CAST(date_diff('day', max(f.order_date), DATE '2026-12-01') AS INTEGER) AS days_since_last_order
FROM fct_orders f LEFT JOIN dim_customers c ON c.customer_id = f.customer_id
WHERE f.customer_id IS NOT NULL
GROUP BY f.customer_id
"""

QUERIES["query_metrics"] = f"""{_STAR}
SELECT c.full_name AS customer__full_name, is_cancelled AS retail_order__is_cancelled,
  count(*) AS order_count, coalesce(sum(order_amount), 0) AS gross_order_value,
  {_mean("sum(order_amount) FILTER (WHERE NOT is_cancelled)", "count(order_amount) FILTER (WHERE NOT is_cancelled)", 2)}
    AS average_non_cancelled_order_value
FROM fct_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2
"""

QUERIES["products_bought_together"] = f"""{_STAR},
bought AS (
  SELECT DISTINCT order_id, product_id FROM fct_order_items
  WHERE order_status <> 'CANCELLED' AND product_id IS NOT NULL
)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS order_count
FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""

_CUSTOMER_EVENTS = """(PARTITION BY customer_id
    ORDER BY source_event_at ASC NULLS FIRST, source_lsn ASC NULLS FIRST, kafka_offset ASC NULLS FIRST)"""
QUERIES["customers_history"] = f"""WITH {_stg('customers')},
profiles AS (
  SELECT *, CASE WHEN cdc_operation <> 'd' THEN row(first_name, last_name, email, country_name) END AS profile
  FROM stg_customers
),
marked AS (
  SELECT *, row_number() OVER {_CUSTOMER_EVENTS} AS n, lag(profile) OVER {_CUSTOMER_EVENTS} AS before FROM profiles
),
states AS (
  SELECT *, lead(source_event_at) OVER {_CUSTOMER_EVENTS} AS valid_to, lead(n) OVER {_CUSTOMER_EVENTS} IS NULL AS is_current
  FROM marked WHERE n = 1 OR before IS DISTINCT FROM profile
)
SELECT customer_id, row_number() OVER {_CUSTOMER_EVENTS} AS version_number, first_name, last_name, email, country_name,
  source_event_at AS valid_from, valid_to, is_current
FROM states WHERE profile IS NOT NULL
"""

_EXTRACT_AS_OF = "TIMESTAMP '2026-11-20 00:00:00'"
QUERIES["bronze_backfilled_customers"] = f"""WITH {_log('customers')}
SELECT operation, customer_id, first_name, last_name, email, country, created_at, updated_at, kafka_topic, source_event_at
FROM customers_log
UNION ALL
SELECT 'r', customer_id, first_name, last_name, email, country, timezone('UTC', created_at), timezone('UTC', updated_at),
  '{TOPIC_PREFIX}.customers', {_EXTRACT_AS_OF}
FROM customer_extract
WHERE customer_id NOT IN (SELECT customer_id FROM customers_log WHERE customer_id IS NOT NULL)
"""

_COMPARED = ("first_name", "last_name", "email", "country", "created_at", "updated_at")
_DIFFERING = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in _COMPARED)
QUERIES["source_state_reconciliation"] = f"""WITH {_log('customers')},
replica AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY source_event_at DESC NULLS LAST, source_lsn DESC NULLS LAST, kafka_offset DESC NULLS LAST) AS rn
    FROM customers_log WHERE source_event_at <= {_EXTRACT_AS_OF}
  ) WHERE rn = 1 AND operation <> 'd'
),
source AS (
  SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at)
  FROM customer_extract
),
compared AS (
  SELECT coalesce(s.customer_id, r.customer_id) AS customer_id,
    CASE WHEN r.customer_id IS NULL THEN 'missing' WHEN s.customer_id IS NULL THEN 'extra' ELSE 'changed' END AS difference,
    concat_ws(',', {_DIFFERING}) AS columns, s.updated_at AS source_updated_at, r.updated_at AS replica_updated_at
  FROM source s FULL JOIN replica r ON s.customer_id = r.customer_id
)
SELECT customer_id, difference, CASE WHEN difference = 'changed' THEN columns END AS changed_columns,
  source_updated_at, replica_updated_at
FROM compared WHERE columns <> ''
"""

QUERIES["capture_outages"] = f"""WITH {_HEARTBEATS},
gaps AS (
  SELECT ts_ms AS a, lead(ts_ms) OVER (ORDER BY ts_ms) AS b FROM heartbeats WHERE ts_ms IS NOT NULL
),
changes AS (
  SELECT CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT) AS ts_ms, timezone('UTC', "timestamp") AS arrived
  FROM (SELECT DISTINCT * FROM change_records) r WHERE topic LIKE '{TOPIC_PREFIX}.%'
)
SELECT epoch_ms(a) AS outage_start, epoch_ms(b) AS outage_end, (b - a) // 1000 AS silent_seconds,
  count(c.arrived) AS changes_committed, max(c.arrived) AS last_arrived_at
FROM gaps LEFT JOIN changes c ON c.ts_ms > a AND c.ts_ms < b
WHERE b - a > 60000
GROUP BY a, b
"""

QUERIES["window_arrival_lag"] = f"""WITH {_log('orders')},
{_HEARTBEATS},
arrivals AS (
  SELECT source_event_at AS event_at, kafka_timestamp FROM orders_log
  UNION ALL
  SELECT heartbeat_event_at, kafka_timestamp FROM heartbeats
)
SELECT time_bucket(INTERVAL 5 MINUTE, event_at) AS window_start, time_bucket(INTERVAL 5 MINUTE, event_at) + INTERVAL 5 MINUTE AS window_end,
  count(*) AS event_count, max(kafka_timestamp) AS last_arrived_at,
  epoch_ms(max(kafka_timestamp)) - epoch_ms(time_bucket(INTERVAL 5 MINUTE, event_at) + INTERVAL 5 MINUTE) AS arrival_lag_ms
FROM arrivals WHERE event_at IS NOT NULL GROUP BY time_bucket(INTERVAL 5 MINUTE, event_at)
"""

QUERIES["realtime_vs_current_orders"] = f"""WITH {_current('orders')},
{_FCT_ORDERS},
live AS (
  SELECT CAST(source_event_at AS DATE) AS day, count(*) AS n, coalesce(sum(total_amount), 0) AS amount
  FROM orders_log WHERE operation = 'c' AND source_event_at IS NOT NULL GROUP BY 1
),
now AS (
  SELECT order_date AS day, count(*) AS n, coalesce(sum(order_amount), 0) AS amount
  FROM fct_orders WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT coalesce(l.day, n.day) AS order_day, coalesce(l.n, 0) AS realtime_order_count, coalesce(l.amount, 0) AS realtime_revenue,
  coalesce(n.n, 0) AS current_order_count, coalesce(n.amount, 0) AS current_order_value,
  coalesce(l.n, 0) - coalesce(n.n, 0) AS count_difference, coalesce(l.amount, 0) - coalesce(n.amount, 0) AS value_difference
FROM live l FULL JOIN now n ON l.day = n.day
"""

_MERGE_CUTOFF = "TIMESTAMP '2026-11-21 14:21:00'"
_BEFORE = _current("orders").replace("orders_current", "before").replace("FROM stg_orders ", f"FROM stg_orders WHERE kafka_timestamp <= {_MERGE_CUTOFF}")
QUERIES["merge_current_orders"] = f"""WITH {_current('orders')},
{_BEFORE[_BEFORE.index("before AS"):]}
SELECT coalesce(a.order_id, b.order_id) AS order_id,
  CASE WHEN b.order_id IS NULL THEN 'insert' WHEN a.order_id IS NULL THEN 'delete' ELSE 'update' END AS action,
  a.latest_cdc_event_id, a.status, a.total_amount, a.last_changed_at
FROM orders_current a FULL JOIN before b ON a.order_id = b.order_id
WHERE a.latest_cdc_event_id IS DISTINCT FROM b.latest_cdc_event_id"""

QUERIES["orders_missed_by_live_metrics"] = f"""WITH {_log('orders')},
{_HEARTBEATS},
arrivals AS (
  SELECT kafka_timestamp AS arrived_at, source_event_at AS event_at FROM orders_log
  UNION ALL SELECT kafka_timestamp, heartbeat_event_at FROM heartbeats
),
moments AS (
  SELECT arrived_at, max(max(event_at)) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM arrivals GROUP BY arrived_at
),
inserts AS (
  SELECT o.order_id, o.source_event_at, o.total_amount, o.kafka_timestamp AS arrived_at,
    time_bucket(INTERVAL 5 MINUTE, o.source_event_at) AS window_start,
    coalesce(time_bucket(INTERVAL 5 MINUTE, o.source_event_at) + INTERVAL 5 MINUTE <= m.latest - INTERVAL 30 SECOND, false) AS late,
    row_number() OVER (PARTITION BY o.order_id ORDER BY o.kafka_timestamp, o.kafka_partition, o.kafka_offset) AS n
  FROM orders_log o JOIN moments m ON m.arrived_at = o.kafka_timestamp
  WHERE o.operation = 'c' AND o.order_id IS NOT NULL AND o.source_event_at IS NOT NULL
)
SELECT order_id, source_event_at, window_start, arrived_at, total_amount FROM inserts
WHERE n = 1 AND order_id IN (SELECT order_id FROM inserts GROUP BY order_id HAVING bool_and(late))"""

QUERIES["order_backlog_by_day"] = f"""WITH {_stg('orders')},
events AS (SELECT * FROM stg_orders WHERE source_event_at IS NOT NULL),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(source_event_at AS DATE)), max(CAST(source_event_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS backlog_date
  FROM events
),
states AS (
  SELECT backlog_date, is_deleted, {_status('status')} AS order_status, total_amount,
    row_number() OVER (PARTITION BY backlog_date, order_id
      ORDER BY source_event_at DESC, source_lsn DESC NULLS LAST, kafka_offset DESC NULLS LAST) AS rn
  FROM days JOIN events ON CAST(source_event_at AS DATE) <= backlog_date
)
SELECT backlog_date, order_status, count(*) AS order_count, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS order_value
FROM states WHERE rn = 1 AND NOT is_deleted GROUP BY 1, 2"""

_DECLARED_FIELDS = ", ".join(f"('{TOPIC_PREFIX}.{entity}', '{name}')" for entity, cols in _TYPES.items() for name, _ in cols)
QUERIES["payload_field_drift"] = f"""WITH images AS (
  SELECT topic, json_extract(value, '$.after') AS image, CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT) AS ts_ms
  FROM (SELECT DISTINCT * FROM change_records) r
  WHERE topic LIKE '{TOPIC_PREFIX}.%' AND json_type(value, '$.after') = 'OBJECT'
),
declared(topic, field) AS (VALUES {_DECLARED_FIELDS}),
fields AS (
  SELECT topic, unnest(json_keys(image)) AS field FROM images
  UNION SELECT topic, field FROM declared
)
SELECT i.topic AS kafka_topic, f.field AS field_name,
  CASE json_type(i.image, '$."' || f.field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
    WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE CASE WHEN list_contains(json_keys(i.image), f.field) THEN 'number' ELSE 'missing' END END AS value_kind,
  (i.topic, f.field) IN (SELECT (topic, field) FROM declared) AS is_declared,
  count(*) AS record_count, epoch_ms(min(ts_ms)) AS first_seen_at, epoch_ms(max(ts_ms)) AS last_seen_at
FROM images i JOIN fields f ON i.topic = f.topic
GROUP BY 1, 2, 3, 4"""

QUERIES["order_volume_alerts"] = f"""WITH {_WINDOWS},
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(window_start)), date_trunc('hour', max(window_start)), INTERVAL 1 HOUR)) AS hour_start
  FROM windows
),
counts AS (
  SELECT hour_start, CAST(coalesce(sum(order_count), 0) AS BIGINT) AS order_count
  FROM hours LEFT JOIN windows ON date_trunc('hour', window_start) = hour_start GROUP BY hour_start
),
judged AS (
  SELECT c.hour_start, any_value(c.order_count) AS order_count, CAST(median(b.order_count) AS BIGINT) AS expected_count
  FROM counts c CROSS JOIN range(1, 8) days(day) JOIN counts b ON b.hour_start = c.hour_start - day * INTERVAL 1 DAY
  GROUP BY c.hour_start HAVING count(*) = 7
)
SELECT *, CASE WHEN order_count > expected_count THEN 'high' ELSE 'low' END AS direction FROM judged
WHERE (order_count - expected_count) ** 2 > 16 * greatest(expected_count, 1)"""

QUERIES["orders_with_customer_at_purchase"] = f"""{_STAR},
profiles AS (
  SELECT o.order_id, c.*, row_number() OVER (PARTITION BY o.order_id ORDER BY
      coalesce(c.source_event_at <= o.order_placed_at, true) DESC,
      CASE WHEN coalesce(c.source_event_at <= o.order_placed_at, true) THEN c.source_event_at END DESC NULLS LAST,
      CASE WHEN coalesce(c.source_event_at <= o.order_placed_at, true) THEN c.source_lsn END DESC NULLS LAST,
      CASE WHEN coalesce(c.source_event_at <= o.order_placed_at, true) THEN c.kafka_offset END DESC NULLS LAST,
      c.source_event_at, c.source_lsn NULLS FIRST, c.kafka_offset) AS n
  FROM fct_orders o JOIN stg_customers c ON c.customer_id = o.customer_id
  WHERE o.order_placed_at IS NOT NULL
)
SELECT o.order_id, o.customer_id, o.order_placed_at, o.order_status, o.order_amount,
  CASE WHEN p.cdc_operation <> 'd' THEN p.first_name || ' ' || p.last_name END AS full_name,
  CASE WHEN p.cdc_operation <> 'd' THEN p.country_name END AS country_name, p.source_event_at AS profile_event_at
FROM fct_orders o LEFT JOIN profiles p ON p.order_id = o.order_id AND p.n = 1"""


_WIDE_NOW = f"{_STAR},\n{_WIDE}\nSELECT * FROM wide"
_WIDE_BEFORE = _WIDE_NOW.replace("FROM change_records)", f"FROM change_records WHERE timezone('UTC', \"timestamp\") <= {_MERGE_CUTOFF})")
QUERIES["merge_wide_order_items"] = f"""WITH before AS ({_WIDE_BEFORE}), after AS ({_WIDE_NOW})
SELECT coalesce(a.order_item_id, b.order_item_id) AS order_item_id,
  CASE WHEN b.order_item_id IS NULL THEN 'insert' WHEN a.order_item_id IS NULL THEN 'delete' ELSE 'update' END AS action,
  a.order_id, a.order_status, a.total_amount, a.line_amount
FROM after a FULL JOIN before b ON a.order_item_id = b.order_item_id
WHERE a IS DISTINCT FROM b"""

QUERIES["erase_deleted_customers"] = f"""WITH history AS ({QUERIES["bronze_customers"]}),
gone AS (
  SELECT customer_id FROM history WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY source_event_at DESC NULLS LAST, source_lsn DESC NULLS LAST, kafka_offset DESC) = 1 AND operation = 'd'
)
SELECT * REPLACE (
  CASE WHEN customer_id IN (FROM gone) THEN NULL ELSE first_name END AS first_name,
  CASE WHEN customer_id IN (FROM gone) THEN NULL ELSE last_name END AS last_name,
  CASE WHEN customer_id IN (FROM gone) THEN NULL ELSE email END AS email)
FROM history"""
