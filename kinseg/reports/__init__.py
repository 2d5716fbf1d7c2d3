"""Reports for marketing and content teams, built on the features and segments."""

from kinseg.reports.app import menu_transitions, search_to_purchase
from kinseg.reports.buyers import (
    balance_at_purchase,
    purchase_cohort_retention,
    rfm_scores,
    win_back_targets,
)
from kinseg.reports.families import family_segment_matrix, household_groups
from kinseg.reports.reading import (
    approx_active_readers,
    books_finished_together,
    reading_mix_rollup,
    reading_streaks,
)
from kinseg.reports.segments import (
    parent_segment_summary,
    segment_monthly_revenue,
    segment_top_books,
    segment_top_materials,
)

__all__ = [
    "approx_active_readers",
    "balance_at_purchase",
    "books_finished_together",
    "family_segment_matrix",
    "household_groups",
    "menu_transitions",
    "parent_segment_summary",
    "purchase_cohort_retention",
    "reading_mix_rollup",
    "reading_streaks",
    "rfm_scores",
    "search_to_purchase",
    "segment_monthly_revenue",
    "segment_top_books",
    "segment_top_materials",
    "win_back_targets",
]
