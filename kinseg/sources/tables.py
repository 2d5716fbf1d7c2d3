"""Source table locations and readers."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from kinseg.session import map_in_parallel
from kinseg.sources.exports import read_csv_export, read_csvs_by_name
from kinseg.sources.schemas import (
    STATIC_TABLES,
    TABLE_ROLES,
    SCHEMAS,
    SourceError,
    conform_to_schema,
)

SOURCE_KINDS = ("parquet", "catalog", "sql", "jdbc", "csv")
JDBC_SPLIT_OPTIONS = ("partitionColumn", "lowerBound", "upperBound", "numPartitions")


@dataclass(frozen=True)
class Location:
    """Location and read options of a source table.

    ``address`` is a path for the kinds ``parquet`` and ``csv``, a table name for ``catalog`` and ``jdbc``, and
    a Spark SQL query for ``sql``, which can union several tables.
    If ``file_name`` is set, ``address`` is searched recursively for a CSV export with that name.
    ``options`` are passed to Spark's reader. JDBC needs ``url`` and, for non-static tables, ``JDBC_SPLIT_OPTIONS``.
    ``columns`` provides a SQL expression for each declared column that is missing or named differently in the source.
    """

    kind: str
    address: str
    file_name: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.kind not in SOURCE_KINDS:
            raise SourceError(
                f"unknown source kind {self.kind!r}; choose from {', '.join(SOURCE_KINDS)}"
            )


@dataclass(frozen=True)
class SourceConfig:
    """Source table locations. Tables without an explicit location default to ``<folder>/<name>.parquet``."""

    folder: str | None = None
    tables: Mapping[str, Location] = field(default_factory=dict)

    def __post_init__(self):
        if unknown := sorted(set(self.tables) - set(SCHEMAS)):
            raise SourceError(f"unknown source tables: {', '.join(unknown)}")

    @classmethod
    def from_json(cls, path: str) -> "SourceConfig":
        """Load ``{"folder": ..., "tables": {name: {"kind": ..., "address": ...}}}`` from a local file."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        tables = {
            name: Location(**location)
            for name, location in settings.get("tables", {}).items()
        }
        return cls(settings.get("folder"), tables)

    def table_for(self, name: str) -> str:
        """Resolve a role with no configured location to its shared table; return any other name unchanged."""
        return (
            TABLE_ROLES[name][0]
            if name in TABLE_ROLES and name not in self.tables
            else name
        )

    def locate(self, name: str) -> Location:
        """Return the configured or default location of a table."""
        if name in self.tables:
            return self.tables[name]
        if self.folder is None:
            raise SourceError(f"no location is configured for {name}")
        return Location("parquet", f"{self.folder.rstrip('/')}/{name}.parquet")


# The source argument of every job: a folder of Parquet tables, or a full configuration.
Source = str | SourceConfig


def as_config(source: Source) -> SourceConfig:
    """Normalise a source to a ``SourceConfig``."""
    return source if isinstance(source, SourceConfig) else SourceConfig(str(source))


def _read_source(spark: SparkSession, name: str, location: Location) -> DataFrame:
    if location.kind == "csv":
        if location.file_name:
            file_schemas = {location.file_name: SCHEMAS[name]}
            return read_csvs_by_name(
                spark, location.address, file_schemas, location.options
            )[location.file_name]
        return read_csv_export(spark, location.address, SCHEMAS[name], location.options)
    reader = spark.read.options(**location.options)
    if location.kind == "sql":
        return spark.sql(location.address)
    if location.kind == "catalog":
        return reader.table(location.address)
    if location.kind == "jdbc":
        provided_options = {option.lower() for option in location.options}
        missing_options = [
            option
            for option in JDBC_SPLIT_OPTIONS
            if option.lower() not in provided_options
        ]
        if missing_options and name not in STATIC_TABLES:
            raise SourceError(
                f"one task would read all of {name}; set the JDBC options {', '.join(missing_options)}"
            )
        return reader.format("jdbc").option("dbtable", location.address).load()
    return reader.parquet(location.address)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Lazily read a source table and validate it against its declared schema."""
    name = as_config(source).table_for(name)
    location = as_config(source).locate(name)
    try:
        df = _read_source(spark, name, location)
        if location.columns:
            df = df.selectExpr(
                *[
                    f"{location.columns.get(col, col)} AS {col}"
                    for col in SCHEMAS[name].names
                ]
            )
    except (PySparkException, Py4JJavaError) as error:
        raise SourceError(
            f"cannot read {name} from {location.kind} source {location.address}"
        ) from error
    return conform_to_schema(df, name)


class Tables:
    """A job's source tables, each loaded and validated once on first access: ``tables["order_history"]``."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = as_config(source)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        name = self._source.table_for(name)
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self._source, name)
        return self._opened[name]

    def require(self, *names: str) -> list[DataFrame]:
        """Load and validate the named tables up front, so an invalid source fails the job before any write."""
        map_in_parallel(
            self.spark,
            self.__getitem__,
            sorted(set(map(self._source.table_for, names)) - set(self._opened)),
        )
        return [self[name] for name in names]
