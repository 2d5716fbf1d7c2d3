"""Ingest raw data into the data lake, with type casting and validation."""

from kinseg.ingest.buyer_ids import buyer_id_repair
from kinseg.ingest.logs import child_actions_ingest, enriched_visits
from kinseg.ingest.training_files import labelled_exports
from kinseg.ingest.warehouse import copy_to_lake

__all__ = [
    "buyer_id_repair",
    "child_actions_ingest",
    "copy_to_lake",
    "enriched_visits",
    "labelled_exports",
]
