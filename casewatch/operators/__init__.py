"""DataFrame-to-DataFrame operators shared by the reports."""

from casewatch.operators.checks import (
    FeedError,
    consistent_cells,
    require_no_rows,
    require_rows,
    unique_cells,
)
from casewatch.operators.joins import join_population, lookup_region
from casewatch.operators.lookback import anchor_dates, collect_anchors, lookback_table
from casewatch.operators.order import ordered_positions
from casewatch.operators.panel import (
    dealt,
    exclude_values,
    fill_with_group_min,
    latest_record,
    previous_row_change,
    rolling_change,
    running_total,
    sum_to_parent,
    tag,
    trailing_days,
)
from casewatch.operators.reshape import (
    distinct_labels,
    pivot_panel,
    transpose_panel,
    unpivot_panel,
)

__all__ = [
    "FeedError",
    "anchor_dates",
    "collect_anchors",
    "consistent_cells",
    "dealt",
    "distinct_labels",
    "exclude_values",
    "fill_with_group_min",
    "join_population",
    "latest_record",
    "lookback_table",
    "lookup_region",
    "ordered_positions",
    "pivot_panel",
    "previous_row_change",
    "require_no_rows",
    "require_rows",
    "rolling_change",
    "running_total",
    "sum_to_parent",
    "tag",
    "trailing_days",
    "transpose_panel",
    "unique_cells",
    "unpivot_panel",
]
