"""Column expressions and run-date arithmetic used across the reports."""

from casewatch.functions.dates import (
    file_name_for,
    first_kept_date,
    format_date,
    parse_date,
    report_file_dates,
    shift_date,
    snapshot_key,
)
from casewatch.functions.expressions import (
    composite_key,
    location_label,
    nan_to_null,
    parent_code,
    per_capita_rate,
    rescale_rate,
    round_half_even,
    whole_number,
)

__all__ = [
    "composite_key",
    "file_name_for",
    "first_kept_date",
    "format_date",
    "location_label",
    "nan_to_null",
    "parent_code",
    "parse_date",
    "per_capita_rate",
    "report_file_dates",
    "rescale_rate",
    "round_half_even",
    "shift_date",
    "snapshot_key",
    "whole_number",
]
