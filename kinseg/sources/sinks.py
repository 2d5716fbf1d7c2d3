"""Atomic publishing of date-partitioned CSV outputs and sets of Parquet tables."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinseg.session import map_in_parallel
from kinseg.sources.files import Folder, escape_glob

# RFC 4180 with a header. By default Spark trims whitespace on write, which would alter IDs.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Read options: preserve quoted line breaks, and fail on a mismatched header or malformed record.
STRICT_CSV = {
    **CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Null is written as an empty field and an empty string as "". The reader distinguishes them only if
# nullValue is non-empty, so use two Unicode non-characters as a sentinel.
_NULL_SENTINEL = chr(0xFFFF) * 2


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV part files with headers."""
    df.write.options(**CSV_DIALECT).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv`` losslessly from one or more folders."""
    paths = [
        escape_glob(folder) for folder in ([path] if isinstance(path, str) else path)
    ]
    return (
        spark.read.options(**STRICT_CSV, nullValue=_NULL_SENTINEL)
        .schema(schema)
        .csv(paths)
    )


def preview(df: DataFrame, title: str, n: int = 5) -> None:
    """Print the first ``n`` rows of ``df`` to the job log."""
    print(f"{title}:")
    df.show(n, truncate=False)


@dataclass(frozen=True)
class DatedOutput:
    """A dataset with one folder per run date. ``layout`` is the path template, with ``{day}`` for the date."""

    name: str
    layout: str
    schema: str

    def folder(self, run_date: date) -> str:
        """Return the folder for ``run_date``, relative to the output root."""
        return self.layout.format(day=run_date.isoformat())


# Callback that validates a staged output and raises to block publishing.
Audit = Callable[[DatedOutput, DataFrame], None]


class Publisher:
    """Writes dated outputs under one root using the write-audit-publish pattern.

    Rows are written to a hidden staging folder that is renamed into place on completion, so an interrupted run
    leaves a date readable, with either all its old rows or all its new ones. Republishing a date overwrites only
    that date; the previous files are archived under ``_superseded``.
    """

    def __init__(self, spark: SparkSession, root: str, audit: Audit | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._audit = audit

    def publish(self, output: DatedOutput, run_date: date, df: DataFrame) -> None:
        """Publish ``df`` to ``output``, replacing any existing data for ``run_date``."""
        schema = StructType.fromDDL(output.schema)
        with self.folder.staged(output.folder(run_date)) as staging_path:
            write_csv(df.select(*schema.names).to(schema), staging_path)
            if self._audit:
                self._audit(output, read_csv(self.spark, staging_path, schema))

    def read(self, output: DatedOutput, run_date: date) -> DataFrame:
        """Read the rows published for ``run_date``."""
        return read_csv(
            self.spark, self.folder.current(output.folder(run_date)), output.schema
        )

    def dates(self, output: DatedOutput) -> list[date]:
        """Return the sorted run dates for which ``output`` is published."""
        names = [
            *self.folder.names(output.layout.rpartition("/")[0]),
            *self.folder.waiting(),
        ]
        days = {
            date.fromisoformat(day)
            for name in names
            for day in re.findall(r"\d{4}-\d\d-\d\d", name)
        }
        return sorted(day for day in days if self.folder.holds(output.folder(day)))


def publish_tables(
    root: str,
    name: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, str] | None = None,
    audit: Callable[[dict[str, DataFrame]], None] | None = None,
) -> dict[str, DataFrame]:
    """Atomically replace the folder ``root/name`` with all ``tables`` as Parquet, and read them back.

    ``partition_by`` maps table names to partition columns. ``audit`` validates the staged tables and raises to
    block publishing.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = Folder(spark, root)

    def write_table(table: str, path: str) -> None:
        column = (partition_by or {}).get(table)
        # Rebalancing writes one file per small partition while still splitting large partitions across tasks.
        writer = (
            tables[table].hint("rebalance", column).write.partitionBy(column)
            if column
            else tables[table].write
        )
        writer.parquet(f"{path}/{table}.parquet")

    def read_tables(path: str) -> dict[str, DataFrame]:
        return {
            table: spark.read.schema(df.schema).parquet(
                escape_glob(f"{path}/{table}.parquet")
            )
            for table, df in tables.items()
        }

    with folder.staged(name) as staging_path:
        map_in_parallel(
            spark, lambda table: write_table(table, staging_path), list(tables)
        )
        if audit:
            audit(read_tables(staging_path))
    return read_tables(folder.path(name))
