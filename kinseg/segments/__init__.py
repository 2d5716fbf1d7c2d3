"""Segments defined by the labelled sets: centres, 2D projections and fit diagnostics."""

from kinseg.segments.diagnostics import (
    child_assignment_margins,
    child_segment_silhouette,
    label_agreement,
    parent_segment_outliers,
    parent_segments_standardised,
    sampled_scoring_agreement,
)
from kinseg.segments.drift import (
    child_centre_drift,
    parent_feature_drift,
    parent_segment_migration,
)
from kinseg.segments.labelled import (
    approx_segment_quantiles,
    child_segment_centres,
    feature_scaling_stats,
    parent_features_standardised,
    parent_segment_centres,
    sampled_centres,
    training_sample,
)
from kinseg.segments.maps import (
    child_projection_2d,
    neighbour_map_2d,
    parent_projection_2d,
    projected_segment_centres,
)
from kinseg.segments.scoring import vector_nearest_centre

__all__ = [
    "approx_segment_quantiles",
    "child_assignment_margins",
    "child_centre_drift",
    "child_projection_2d",
    "child_segment_centres",
    "child_segment_silhouette",
    "feature_scaling_stats",
    "label_agreement",
    "neighbour_map_2d",
    "parent_feature_drift",
    "parent_features_standardised",
    "parent_projection_2d",
    "parent_segment_centres",
    "parent_segment_migration",
    "parent_segment_outliers",
    "parent_segments_standardised",
    "projected_segment_centres",
    "sampled_centres",
    "sampled_scoring_agreement",
    "training_sample",
    "vector_nearest_centre",
]
