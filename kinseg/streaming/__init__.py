"""Structured Streaming jobs that incrementally update features, segments and visit tables.

Each job processes all available data in its ``landing`` folder and then stops, so it can be run on a schedule.
Without a landing folder it replays the stored source table to backfill its initial state.
Late-arriving rows are never dropped.
"""

from kinseg.streaming.features import stream_app_activity, stream_latest_balance
from kinseg.streaming.scoring import stream_child_segments, stream_profile_scoring
from kinseg.streaming.visits import (
    stream_menu_traffic,
    stream_visit_dedup,
    stream_visit_sessions,
)

__all__ = [
    "stream_app_activity",
    "stream_child_segments",
    "stream_latest_balance",
    "stream_menu_traffic",
    "stream_profile_scoring",
    "stream_visit_dedup",
    "stream_visit_sessions",
]
