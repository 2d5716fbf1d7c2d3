"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    split,
    struct,
    transform,
)

from kinseg.session import save_scratch

# Whitespace is the space character plus ASCII tab through carriage return. A word is a run of non-whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text on whitespace into an ordered array of words."""
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return struct("*").alias("row")


def unpack_row(
    df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unpack the ``pack_row`` struct and append ``result_columns``, which replace any columns of the same name."""
    result_columns = result_columns or {}
    replaced_names = {name.lower() for name in result_columns}
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    columns = {name: col("row").getField(name) for name in passthrough_names} | dict(
        result_columns
    )
    return df.select(*[column.alias(name) for name, column in columns.items()])


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to 4 MB for the rest of the session, unless already configured, and return ``df``.

    Spark's default 64 MB batches are held in several off-heap copies, in the executor and in each Python worker.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return df


def save_step(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, read it back, and have Spark clean up the upstream shuffle files.

    Downstream steps read the materialised table, so they do not need those files and are resilient to executor loss.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return save_scratch(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
