"""Continuous loads with Structured Streaming."""

from starmart.streaming.revenue_totals import (
    batch_revenue_totals,
    read_revenue_totals,
    revenue_line_stream,
    start_revenue_totals,
)
from starmart.streaming.trade_append import read_streamed_fact, start_trade_fact_append, trade_line_stream

__all__ = [
    "batch_revenue_totals",
    "read_revenue_totals",
    "read_streamed_fact",
    "revenue_line_stream",
    "start_revenue_totals",
    "start_trade_fact_append",
    "trade_line_stream",
]
