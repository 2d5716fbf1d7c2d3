"""Helpers for parsing values from string columns."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, when

from kinseg.functions.numeric import finite_or_null

_DECIMAL_NUMBER = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def null_if_sentinel(text: Column, sentinel: str) -> Column:
    """Replace a source's missing-value ``sentinel`` with null."""
    return nullif(text, lit(sentinel))


def extract_query_param(query_string: Column, name: str) -> Column:
    """Extract the first non-empty value after ``name=`` in a query string, or null. The value is not URL-decoded."""
    return null_if_sentinel(
        regexp_extract(query_string, f"{re.escape(name)}=([^&]+)", 1), ""
    )


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, returning null for anything else.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal numbers.
    """
    return when(text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))
