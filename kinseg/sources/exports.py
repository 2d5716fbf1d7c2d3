"""Locate CSV exports with headers, such as the labelled datasets, by name and read them with explicit schemas."""

import re
from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    format_string,
    least,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    replace,
    sequence,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from kinseg.functions.numeric import finite_or_null
from kinseg.session import map_in_parallel
from kinseg.sources.files import escape_glob
from kinseg.sources.schemas import SourceError
from kinseg.sources.sinks import STRICT_CSV

ROW_ID_COLUMN = "row_id"
# Duplicates of a record are numbered in batches of this size so the work can be distributed across tasks.
_COPIES_PER_RUN = 100_000
# Python's string representations of NaN and infinity. Java's representations are also accepted.
_SPECIAL_NUMBERS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}


def find_exports(
    spark: SparkSession, folder: str, names: Collection[str]
) -> dict[str, str]:
    """Map each exact base name to the path of its unique file, or directory of part files, under ``folder``.

    The recursive listing and filtering run in Spark, so the directory can contain any number of entries.
    """
    try:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(escape_glob(folder))
        )
    except AnalysisException as error:
        raise SourceError(f"cannot list the exports under {folder}") from error
    export_path = regexp_extract(
        "path", rf"(?s)\A(.*/(?:{'|'.join(map(re.escape, names))}))(?:/[^/]+)?\z", 1
    )
    matches_df = (
        files_df.select(export_path.alias("export"))
        .filter(col("export") != "")
        .groupBy(substring_index("export", "/", -1).alias("name"))
        .agg(F.min("export").alias("first"), F.max("export").alias("last"))
    )
    matches = {row.name: row for row in matches_df.collect()}
    for name in names:
        if name not in matches:
            raise SourceError(f"no export named {name} under {folder}")
        if matches[name].first != matches[name].last:
            raise SourceError(
                f"export {name} is found twice: {matches[name].first} and {matches[name].last}"
            )
    return {name: matches[name].first for name in names}


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def _require_integer(name: str) -> Column:
    value = finite_or_null(name)
    error_expr = raise_error(
        format_string(f"{name} must be a whole number, not %s", value)
    )
    return when(value.eqNullSafe(value.try_cast("int")), value).otherwise(error_expr)


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a deterministic ``row_id`` hashed from each record's content and duplicate index, independent of order."""
    row_json = to_json(struct(*df.columns))
    batch_starts = sequence(lit(1), "_copies", lit(_COPIES_PER_RUN))
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_first", explode(batch_starts))
        .repartition(row_json, "_first")
        .withColumn(
            "_copy",
            explode(
                sequence(
                    "_first", least("_copies", col("_first") + _COPIES_PER_RUN - 1)
                )
            ),
        )
        .withColumn(ROW_ID_COLUMN, xxhash64(row_json, "_copy"))
    )


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns in ``schema`` by header name, ignoring extra columns and column order.

    IDs remain strings. Empty fields, NaN and infinite values become null. The read fails on a malformed record, a
    fractional value in an integer column, or a part file with a mismatched header. A missing ``row_id`` column is
    generated independently of row order and partitioning. Large files are split across tasks unless a field
    contains a line break; if the ``multiLine`` option is not set, the input is scanned to detect this.
    """
    escaped_path = escape_glob(path)
    csv_options = STRICT_CSV | _SPECIAL_NUMBERS | dict(options or {})
    if "multiLine" not in (options or {}):
        csv_options["multiLine"] = _has_quoted_line_breaks(spark, escaped_path)
    header = (
        spark.read.options(**{**csv_options, "multiLine": False})
        .csv(escaped_path)
        .columns
    )
    if missing_columns := [
        name for name in schema.names if name not in header and name != ROW_ID_COLUMN
    ]:
        raise SourceError(f"the header of {path} lacks {', '.join(missing_columns)}")

    # Read integer columns as doubles because spreadsheet-style tools write 3 as 3.0 when a column contains nulls.
    dtypes = {
        field.name: DoubleType() if field.dataType == IntegerType() else field.dataType
        for field in schema
    }
    read_schema = StructType(
        [StructField(name, dtypes.get(name, StringType())) for name in header]
    )
    raw_df = spark.read.options(**csv_options).schema(read_schema).csv(escaped_path)
    converters = {IntegerType(): _require_integer, DoubleType(): finite_or_null}
    fields = [(field.name, field.dataType) for field in schema if field.name in header]
    typed_df = raw_df.select(
        *[
            converters.get(dtype, col)(name).cast(dtype).alias(name)
            for name, dtype in fields
        ]
    )
    return (
        typed_df
        if len(fields) == len(schema)
        else _with_row_id(typed_df).select(*schema.names)
    )


def read_csvs_by_name(
    spark: SparkSession,
    folder: str,
    schemas: Mapping[str, StructType],
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Find and read one export for each base name in ``schemas``, ignoring everything else in the folder."""
    paths = find_exports(spark, folder, schemas)
    exports = map_in_parallel(
        spark,
        lambda name: read_csv_export(spark, paths[name], schemas[name], options),
        list(paths),
    )
    return dict(zip(paths, exports, strict=True))
