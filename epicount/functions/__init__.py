"""Column expressions used by every query: typing text on use, and rates."""

from epicount.functions.parsing import (
    AGGREGATE_LABELS,
    HEADER_LOCATION,
    count_value,
    has_label,
    in_year,
    is_header,
    number_value,
    strict_date,
    unix_day,
    utc_day,
)

__all__ = [
    "AGGREGATE_LABELS",
    "HEADER_LOCATION",
    "count_value",
    "has_label",
    "in_year",
    "is_header",
    "number_value",
    "strict_date",
    "unix_day",
    "utc_day",
]
