"""Column expressions shared by the table jobs (all built-in, JVM-side)."""

from changemart.functions.cdc import (
    cdc_event_id,
    epoch_ms_to_timestamp,
    is_delete,
    operation_name,
    processing_latency_ms,
)
from changemart.functions.text import (
    country_name,
    full_name,
    history_status,
    normalize_order_status,
    product_category,
    transition_type,
    unicode_trim,
)
from changemart.functions.dates import (
    seconds_between,
    time_of_day,
    time_spine_daily,
    utc_date,
)

__all__ = [
    "cdc_event_id",
    "epoch_ms_to_timestamp",
    "is_delete",
    "operation_name",
    "processing_latency_ms",
    "country_name",
    "full_name",
    "history_status",
    "normalize_order_status",
    "product_category",
    "transition_type",
    "unicode_trim",
    "seconds_between",
    "time_of_day",
    "time_spine_daily",
    "utc_date",
]
