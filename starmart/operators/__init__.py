"""Generic DataFrame operators for star schemas."""

from starmart.operators.aggregates import (
    drill_across,
    group_sum,
    pivot_sum,
    rollup_levels,
    top_k,
    top_k_per_group,
)
from starmart.operators.filters import (
    all_present,
    any_null,
    dice_where,
    drop_null_keys,
    filter_any_null,
    slice_where,
)
from starmart.operators.lookup import (
    lookup,
)
from starmart.operators.quality import (
    conflicting_values,
    count_any_null,
    count_rows,
    duplicate_groups,
    null_counts,
)

__all__ = [
    "all_present",
    "any_null",
    "conflicting_values",
    "count_any_null",
    "count_rows",
    "dice_where",
    "drill_across",
    "drop_null_keys",
    "duplicate_groups",
    "filter_any_null",
    "group_sum",
    "lookup",
    "null_counts",
    "pivot_sum",
    "rollup_levels",
    "slice_where",
    "top_k",
    "top_k_per_group",
]
