"""Trained alternatives to the labelled centres, and other models that use the same features."""

from kinseg.models.classifiers import (
    child_segment_probabilities,
    parent_segment_classifier,
)
from kinseg.models.learned_centres import (
    child_centre_refinement,
    parent_median_centres,
    parent_segment_discovery,
    segment_count_sweep,
)
from kinseg.models.lookalikes import lookalike_parents
from kinseg.models.propensity import repeat_purchase_propensity
from kinseg.models.recommendations import book_recommendations

__all__ = [
    "book_recommendations",
    "child_centre_refinement",
    "child_segment_probabilities",
    "lookalike_parents",
    "parent_median_centres",
    "parent_segment_classifier",
    "parent_segment_discovery",
    "repeat_purchase_propensity",
    "segment_count_sweep",
]
