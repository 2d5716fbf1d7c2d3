"""Incremental batch updates to stored tables, and historical views."""

from kinseg.incremental.children import child_daily_rollup_merge, child_segment_merge
from kinseg.incremental.customers import customer_status_history, customer_upsert
from kinseg.incremental.erasure import erase_customers
from kinseg.incremental.purchases import (
    month_end_recency_backfill,
    purchase_features_incremental,
)
from kinseg.incremental.segments import daily_segment_changes

__all__ = [
    "child_daily_rollup_merge",
    "child_segment_merge",
    "customer_status_history",
    "customer_upsert",
    "daily_segment_changes",
    "erase_customers",
    "month_end_recency_backfill",
    "purchase_features_incremental",
]
