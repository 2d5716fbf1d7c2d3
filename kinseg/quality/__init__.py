"""Reports on source data quality issues and their impact on features and segments."""

from kinseg.quality.coverage import (
    contract_fanout_audit,
    profile_dropouts,
    training_label_conflicts,
)
from kinseg.quality.keys import approx_heavy_keys, orphan_key_report
from kinseg.quality.timeliness import late_arrival_report, source_date_audit

__all__ = [
    "approx_heavy_keys",
    "contract_fanout_audit",
    "late_arrival_report",
    "orphan_key_report",
    "profile_dropouts",
    "source_date_audit",
    "training_label_conflicts",
]
