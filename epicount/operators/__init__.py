"""DataFrame-to-DataFrame building blocks shared by the queries."""

from epicount.operators.aggregates import as_bigint, exact_sum, project_measure, sum_counts, sum_rates
from epicount.operators.filters import (
    DEFAULT_END,
    DEFAULT_START,
    EARLIEST_DATE,
    LATEST_DATE,
    drop_headers,
    exclude_aggregates,
    exclude_year,
    filter_date_range,
    range_rule_violation,
    validate_date_range,
)
from epicount.operators.ordering import number_rows
from epicount.operators.populations import (
    attach_population,
    drop_incomplete,
    latest_population,
)

__all__ = [
    "as_bigint",
    "DEFAULT_END",
    "DEFAULT_START",
    "EARLIEST_DATE",
    "LATEST_DATE",
    "attach_population",
    "drop_headers",
    "drop_incomplete",
    "exact_sum",
    "exclude_aggregates",
    "exclude_year",
    "latest_population",
    "number_rows",
    "project_measure",
    "range_rule_violation",
    "sum_counts",
    "sum_rates",
    "validate_date_range",
]
