"""Helpers for building small tables and comparing results."""

import math
import shutil
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kinseg.domain import DEFAULT_RUN_DATE
from kinseg.sources.schemas import TABLE_ROLES, SCHEMAS
from kinseg.statements import load_statements


def write_table(
    folder: Path | str, name: str, rows: Sequence[dict], file_name: str | None = None
) -> None:
    """Write a source table as Parquet, filling missing columns with null."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))
    pq.write_table(table, Path(folder) / f"{file_name or name}.parquet")


def read_rows(folder: Path | str, name: str) -> list[dict]:
    """Read a source table as a list of dictionaries."""
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def copy_tables_with_overrides(
    source: Path | str, folder: Path, **tables: Sequence[dict]
) -> str:
    """Copy all source tables to a new folder, replacing the rows of those given in ``tables``."""
    folder.mkdir()
    for name in SCHEMAS.keys() - TABLE_ROLES:
        if name in tables:
            write_table(folder, name, tables[name])
        else:
            shutil.copyfile(
                Path(source) / f"{name}.parquet", folder / f"{name}.parquet"
            )
    return str(folder)


def sql_for_date(name: str, run_date: date) -> str:
    """Return a job's SQL with the default run date replaced by ``run_date``."""
    return load_statements()[name].replace(
        DEFAULT_RUN_DATE.isoformat(), run_date.isoformat()
    )


def run_duckdb_sql(folder: Path | str, statement: str) -> pa.Table:
    """Run a DuckDB query over the source tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(statement))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by float columns last so the order is robust to rounding errors."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_col_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_col_indices]
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert (
        schemas[0] == schemas[1]
    ), f"columns differ: {set(schemas[0]) ^ set(schemas[1])}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def rows_to_matrix(rows: Sequence, columns: Sequence[str]) -> np.ndarray:
    """Convert selected columns of dicts or Spark rows to a float matrix, with NaN for null or non-finite values."""
    values = np.array(
        [[row[name] for name in columns] for row in rows], dtype=float
    ).reshape(-1, len(columns))
    return np.where(np.isfinite(values), values, np.nan)


def standardise_matrix(values: np.ndarray) -> np.ndarray:
    """Scale columns to zero mean and unit variance; missing values and constant columns become 0."""
    has_variance = np.nanmax(values, axis=0) > np.nanmin(values, axis=0)
    return np.nan_to_num(
        (values - np.nanmean(values, axis=0))
        / np.where(has_variance, np.nanstd(values, axis=0), np.inf)
    )


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance matrix between ``points`` and ``other_points`` by brute force."""
    return np.array(
        [np.sqrt(np.square(other_points - point).sum(axis=1)) for point in points]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_rows_scanned(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from storage."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
