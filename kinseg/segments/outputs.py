"""Output datasets published by a segmentation run, and their schemas."""

from kinseg.domain import CHILD_FEATURES, PARENTS
from kinseg.operators.centres import centres_schema
from kinseg.sources.sinks import DatedOutput

_PROFILE_SCHEMA = """
    prnts_cstmr_id string, recent_purchase_in_months long, total_purchase_count long, total_purchase_amount double,
    purchase_freque_last_6_months long, purchase_cost_last_6_months double, total_series_count long,
    remain_point long, age long, months_since_last_visit int, lounge_home_visit_count long,
    search_count_total long, mtrl_search_count long, ai_reading_coaching_total long
"""
_READING_SCHEMA = """
    chldn_cstmr_id string, age int, age_range string, gender string, privilege_code string, ct_click long,
    ct_completed long, avg_book_idx double, video_count long, ebook_count long, pbook_count long, lang long,
    social_history long, encyclopedia long, math_science long, culture_art long
"""
_SEGMENT_SCHEMA = "cluster int, cluster_label int"

SCORED_PARENTS = DatedOutput(
    "parents",
    "parents/parent_segments_{day}.csv",
    f"{_PROFILE_SCHEMA}, {_SEGMENT_SCHEMA}",
)
PARENT_CENTRES = DatedOutput(
    "parent_centres",
    "parent_centres/stnd_ymd={day}",
    centres_schema(PARENTS.scoring_features),
)
SCORED_CHILDREN = DatedOutput(
    "children", "children/stnd_ymd={day}", f"{_READING_SCHEMA}, {_SEGMENT_SCHEMA}"
)
UNSCORED_CHILDREN = DatedOutput(
    "child_quarantine", "child_quarantine/stnd_ymd={day}", _READING_SCHEMA
)
CHILD_CENTRES = DatedOutput(
    "child_centres", "child_centres/stnd_ymd={day}", centres_schema(CHILD_FEATURES)
)
