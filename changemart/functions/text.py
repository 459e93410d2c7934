"""Text clean-up and classification expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters with the Unicode White_Space property
# (no-break and ideographic spaces included), which plain trim() keeps.
_OUTER_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"

# ISO country codes of the shop's markets and the names reported for them.
COUNTRY_NAMES = {
    "US": "United States",
    "CA": "Canada",
    "IN": "India",
    "AU": "Australia",
    "GB": "United Kingdom",
    "DE": "Germany",
    "FR": "France",
    "JP": "Japan",
}

# Order statuses a current order may hold, and the extra one a timeline uses.
ORDER_STATUSES = ("PLACED", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED")
DELETED_STATUS = "DELETED"
TRANSITION_TYPES = ("initial_state", "status_change", "deletion")


def unicode_trim(c: Column) -> Column:
    """Strip Unicode white space at both ends; NULL stays NULL."""
    return F.regexp_replace(c, _OUTER_WHITE_SPACE, "")


def normalize_order_status(status: Column) -> Column:
    """Trim, upper-case, and read PENDING as PLACED; other values pass through."""
    cleaned = F.upper(unicode_trim(status))
    return F.when(cleaned == "PENDING", F.lit("PLACED")).otherwise(cleaned)


def country_name(code: Column) -> Column:
    """Country name of a trimmed, upper-cased code; unknown codes and NULL give NULL."""
    cleaned = F.upper(unicode_trim(code))
    first, *rest = COUNTRY_NAMES.items()
    expr = F.when(cleaned == first[0], first[1])
    return reduce(lambda acc, kv: acc.when(cleaned == kv[0], kv[1]), rest, expr)


def product_category(category: Column) -> Column:
    """Trimmed, upper-cased category; NULL stays NULL."""
    return F.upper(unicode_trim(category))


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; NULL if either is NULL."""
    return F.concat(first, F.lit(" "), last)


def history_status(is_deleted: Column, status: Column) -> Column:
    """Status shown in a timeline: DELETED for a delete, else the normalized status."""
    return F.when(is_deleted, F.lit(DELETED_STATUS)).otherwise(normalize_order_status(status))


def transition_type(previous_status: Column, is_deleted: Column) -> Column:
    """initial_state without a previous status, else deletion, else status_change."""
    return (
        F.when(previous_status.isNull(), F.lit("initial_state"))
        .when(is_deleted, F.lit("deletion"))
        .otherwise(F.lit("status_change"))
    )
