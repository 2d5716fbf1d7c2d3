"""Feature tables with one row per customer, built from the raw logs."""

from kinseg.features.age import parent_age
from kinseg.features.app_activity import app_activity_features
from kinseg.features.points import latest_point_balance
from kinseg.features.profile import buyer_profile
from kinseg.features.purchases import purchase_features
from kinseg.features.reading import child_reading_features

__all__ = [
    "app_activity_features",
    "buyer_profile",
    "child_reading_features",
    "latest_point_balance",
    "parent_age",
    "purchase_features",
]
