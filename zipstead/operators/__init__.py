"""Table operators that accept any columns."""

from zipstead.operators.aggregate import (
    distinct_rows,
    group_mean,
    group_mean_numeric,
    group_sum,
    grouped_rollup,
    mean_or_null,
    pivot_series,
    rollup_columns,
    sum_or_zero,
    yearly_rollup,
)
from zipstead.operators.basic import (
    drop_nulls,
    exclude_columns,
    filter_equals,
    filter_in,
    harmonize_keys,
    rename_columns,
    select_columns,
    suffix_columns,
)
from zipstead.operators.joins import (
    BROADCAST_MAX_ROWS,
    broadcast_if_small,
    crosswalk,
    enrich,
    left_join_all,
    outer_join_all,
)
from zipstead.operators.order import KEPT, drop_last_row_per_file, keep_first, keep_first_by_window, number_lines
from zipstead.operators.reshape import sort_by_keys, unpivot_columns, unpivot_dates

__all__ = [
    "BROADCAST_MAX_ROWS",
    "KEPT",
    "broadcast_if_small",
    "crosswalk",
    "distinct_rows",
    "drop_last_row_per_file",
    "drop_nulls",
    "enrich",
    "exclude_columns",
    "filter_equals",
    "filter_in",
    "group_mean",
    "group_mean_numeric",
    "group_sum",
    "grouped_rollup",
    "harmonize_keys",
    "keep_first",
    "keep_first_by_window",
    "left_join_all",
    "mean_or_null",
    "number_lines",
    "outer_join_all",
    "pivot_series",
    "rename_columns",
    "rollup_columns",
    "select_columns",
    "sort_by_keys",
    "suffix_columns",
    "sum_or_zero",
    "unpivot_columns",
    "unpivot_dates",
    "yearly_rollup",
]
