"""Pipelines that score customers and publish the results."""

from kinseg.plans.backfill import dated_output_backfill
from kinseg.plans.drill import segmentation_run_restart
from kinseg.plans.lineage import trace_published_runs
from kinseg.plans.run import child_segmentation, parent_segmentation, segmentation_run
from kinseg.plans.systems import segment_from_systems

__all__ = [
    "child_segmentation",
    "dated_output_backfill",
    "parent_segmentation",
    "segment_from_systems",
    "segmentation_run",
    "segmentation_run_restart",
    "trace_published_runs",
]
