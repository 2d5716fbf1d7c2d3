"""Source table readers and output writers."""

from kinseg.sources.schemas import SourceError
from kinseg.sources.tables import Location, Source, SourceConfig, Tables, read_table

__all__ = ["Location", "Source", "SourceConfig", "SourceError", "Tables", "read_table"]
