"""DataFrame operators: filters, grouped and running aggregates, joins, windows, iteration."""

from rivulet.operators.aggregates import count_by, mean_by, sum_by, top_one, totals_by
from rivulet.operators.components import components
from rivulet.operators.filters import split_by, starts_with, tag_by, without_text
from rivulet.operators.iterate import IterationLimitExceeded, iterate_until
from rivulet.operators.joins import fits_broadcast, inner_join, join_spread
from rivulet.operators.running import (DEFAULT_ROWS_PER_BLOCK, BlockCut, RunningAgg,
                                       block_cut, running, running_count, running_first_row,
                                       running_max, running_max_row, running_merge, running_min,
                                       running_min_row, running_plain, running_sum,
                                       spare_small_keys, with_block)
from rivulet.operators.windows import mark_late, window_start_ms, window_sums

__all__ = [
    "components", "count_by", "mean_by", "sum_by", "top_one", "totals_by",
    "split_by", "starts_with", "tag_by", "without_text",
    "IterationLimitExceeded", "iterate_until",
    "fits_broadcast", "inner_join", "join_spread",
    "DEFAULT_ROWS_PER_BLOCK", "BlockCut", "RunningAgg", "block_cut", "running", "running_count",
    "running_first_row", "running_max", "running_max_row", "running_merge", "running_min", "running_min_row",
    "running_plain", "running_sum", "spare_small_keys", "with_block",
    "mark_late", "window_start_ms", "window_sums",
]
