"""Structured Streaming forms of the jobs: stateful running logs, windows and sinks."""

from rivulet.streaming.audience import (leading_site, start_site_audience, start_site_totals,
                                        start_site_users)
from rivulet.streaming.iteration import finish_rows, start_iteration
from rivulet.streaming.jobs import (as_tuples, distinct_users_from_visits_stream,
                                    even_odd_stream, first_visits_stream,
                                    monthly_extremes_stream, monthly_mean_stream,
                                    monthly_totals_stream, name_counts_stream,
                                    pair_counts_stream, site_counts_stream, socket_stream,
                                    start, table_stream, text_feed, text_name_counts_stream,
                                    text_stream, text_ticks)
from rivulet.streaming.leaders import start_leader_batches
from rivulet.streaming.live import LiveBatch, start_live
from rivulet.streaming.logs import LOGS, start_log
from rivulet.streaming.running import Fold, running_stream
from rivulet.streaming.versions import Versions, current
from rivulet.streaming.windows import open_windows, start_window_batches

__all__ = [
    "as_tuples", "current", "distinct_users_from_visits_stream", "even_odd_stream",
    "finish_rows", "first_visits_stream", "Fold", "leading_site", "LiveBatch", "LOGS",
    "monthly_extremes_stream", "monthly_mean_stream", "monthly_totals_stream",
    "name_counts_stream", "open_windows", "pair_counts_stream", "running_stream",
    "site_counts_stream", "socket_stream", "start", "start_iteration", "start_leader_batches",
    "start_live", "start_log", "start_site_audience", "start_site_totals", "start_site_users",
    "start_window_batches", "table_stream", "text_feed", "text_name_counts_stream",
    "text_stream", "text_ticks", "Versions",
]
