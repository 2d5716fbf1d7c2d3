"""Bloom filters for map-side pre-filtering, so that only possible matches need a shuffle join.

A filter is stored as a table of 64-bit words. Its size is bounded, so it can always be broadcast. It has no
false negatives; the more keys it holds, the more false positives reach the exact join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

BLOOM_FILTER_SCHEMA = "_word long, _bits long"
_WORD_INDEX_BITS = 18
_BITS_PER_KEY = 4


def _word(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS)


def _bits(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def build_bloom_filter(keys: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Build a Bloom filter over the ``key`` column, or one filter per group if ``by`` is given."""
    key_hash = xxhash64(key)
    return keys.groupBy(*by, _word(key_hash).alias("_word")).agg(
        bit_or(_bits(key_hash)).alias("_bits")
    )


def build_match_all_filter(spark: SparkSession) -> DataFrame:
    """Build a Bloom filter with all bits set, which matches every value."""
    return spark.range(1 << _WORD_INDEX_BITS).select(
        col("id").alias("_word"), lit(-1).cast("long").alias("_bits")
    )


def flag_possible_matches(
    rows: DataFrame, values: Sequence[Column], bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, which is false only if none of a row's ``values`` is in the filter.

    The values must have the same data type as the filter's keys. No rows are shuffled.
    """
    filter_words = broadcast(bloom_filter.select("_word", "_bits"))
    key_hash = col("_hashed")
    might_contain = col("_bits").bitwiseAND(_bits(key_hash)).eqNullSafe(_bits(key_hash))
    rows = rows.withColumn(flag_col, lit(False))
    for value in values:
        hashed_df = rows.withColumn("_hashed", xxhash64(value)).withColumn(
            "_word", _word(key_hash)
        )
        flagged_df = hashed_df.join(filter_words, "_word", "left").withColumn(
            flag_col, col(flag_col) | might_contain
        )
        rows = flagged_df.drop("_hashed", "_word", "_bits")
    return rows
