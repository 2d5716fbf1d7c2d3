"""Exact deduplication using an extendible hash index (Fagin et al., 1979) stored in the shared folder.

The index consists of two tables. The *directory* maps hash key prefixes to buckets and doubles until no bucket
is overfull. The *pages* store the bucket entries. Each page is written by the task responsible for its key
range, which resolves hash collisions by chaining and comparing the texts byte for byte.

Duplicates share a key, so doubling cannot separate them. A bucket skewed by duplicates is instead salted across
overflow pages, and only the top-ranked duplicate on each page is compared across pages.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    dense_rank,
    explode,
    first,
    length,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from kinseg.llm.frames import (
    WHITESPACE_PATTERN,
    save_step,
    text_or_empty,
    unpack_row,
    pack_row,
)
from kinseg.operators.relational import skew_join

BUCKET_BYTES = 8 << 20
KEY_BITS = 62
# Per-entry overhead, so that empty texts also count towards page size.
_ENTRY_BYTES = 64


class HashDirectory(NamedTuple):
    """Directory with one row in ``slots`` per used ``depth``-bit key prefix. A bucket's id is its key range start."""

    slots: DataFrame
    depth: int
    key_bits: int


def _normalise_text(col_name: str) -> Column:
    return regexp_replace(text_or_empty(col_name), WHITESPACE_PATTERN, "")


def _hash_key(normalised_text: Column, key_bits: int) -> Column:
    return shiftrightunsigned(xxhash64(normalised_text), 64 - key_bits).alias("key")


def build_directory(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS
) -> HashDirectory:
    """Build the directory, doubling it until each bucket has one key or at most ``bucket_bytes`` of distinct text."""
    entry_sizes = docs.select(_normalise_text("text").alias("compared")).select(
        _hash_key(col("compared"), key_bits),
        (octet_length("compared") + _ENTRY_BYTES).alias("size"),
    )
    key_sizes = save_step(
        entry_sizes.groupBy("key").agg(
            F.max("size").alias("once"), F.sum("size").alias("with_copies")
        )
    )

    def compute_buckets(depth: int) -> DataFrame:
        return (
            key_sizes.groupBy(shiftright("key", key_bits - depth).alias("slot"))
            .agg(
                ((F.sum("once") > bucket_bytes) & (count("*") > 1)).alias("overfull"),
                ceil(F.sum("with_copies") / (2 * bucket_bytes)).alias("n_pages"),
            )
            .withColumns(
                {
                    "bucket": shiftleft("slot", key_bits - depth),
                    "local_depth": lit(depth),
                }
            )
        )

    # Start at the minimum depth for the total size, since a smaller directory would have to be doubled anyway.
    depth = min(
        key_bits,
        ((key_sizes.agg(F.sum("once")).first()[0] or 0) // bucket_bytes).bit_length(),
    )
    slots = save_step(compute_buckets(depth))
    while not (overfull := slots.filter("overfull")).isEmpty():
        depth += 1
        child_slots = explode(array(2 * col("slot"), 2 * col("slot") + 1))
        split_buckets = compute_buckets(depth).join(
            overfull.select(child_slots.alias("slot")), "slot", "left_semi"
        )
        slots = save_step(
            slots.filter("NOT overfull")
            .withColumn("slot", child_slots)
            .unionByName(split_buckets)
        )
    return HashDirectory(slots.drop("overfull"), depth, key_bits)


def _write_pages(
    docs: DataFrame, directory: HashDirectory, columns: Sequence[str]
) -> DataFrame:
    """Write one index entry per row, with its collision chain position and the top-ranked duplicate on its page."""
    keyed_docs = docs.select(
        pack_row(), _hash_key(_normalise_text("text"), directory.key_bits)
    )
    docs_with_slot = keyed_docs.withColumn(
        "slot", shiftright("key", directory.key_bits - directory.depth)
    )
    page = pmod(xxhash64("row.doc_id", spark_partition_id()), "n_pages")

    def project_row(names: Sequence[str]) -> Column:
        return struct(
            *[col("row").getField(name).alias(name) for name in dict.fromkeys(names)]
        ).alias("row")

    sort_key = struct(
        (-length(text_or_empty("row.text"))).alias("brevity"),
        col("row.doc_id").isNull().alias("nameless"),
        col("row.doc_id").alias("doc_id"),
        "page",
    )
    chain_window = Window.partitionBy("bucket", "page", "key").orderBy("compared")
    dedup_window = Window.partitionBy("bucket", "page", "key", "compared").orderBy(
        "merit"
    )
    group_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_overflow = col("n_pages") > 1
    return save_step(
        docs_with_slot.join(directory.slots, "slot")
        .select(
            project_row([*columns, "doc_id", "text"]),
            "key",
            "bucket",
            "n_pages",
            page.alias("page"),
        )
        .repartition("bucket", "page")
        .withColumns({"compared": _normalise_text("row.text"), "merit": sort_key})
        .withColumns(
            {
                "kept": row_number().over(dedup_window) == 1,
                "best": first("merit").over(group_window),
                "group_size": count("*").over(group_window),
            }
        )
        .withColumn("link", dense_rank().over(chain_window))
        .select(
            project_row(columns),
            *("bucket", "page", "key", "link", "kept", "best", "group_size"),
            sha2("compared", 256).alias("text_sha256"),
            has_overflow.alias("overflows"),
            when(has_overflow & col("kept"), col("compared")).alias("compared"),
        )
    )


def _deduplicate_overflow_pages(entries: DataFrame) -> DataFrame:
    """Recompute ``best``, ``group_size`` and ``kept`` for overflow entries across all pages of their bucket."""
    candidates = entries.filter("kept")
    groups = candidates.groupBy("key", "compared").agg(
        F.min("best").alias("best"), F.sum("group_size").alias("group_size")
    )
    group_lookup = skew_join(
        candidates.select("page", "key", "link", "compared"),
        groups,
        ["key", "compared"],
    )
    resolved = entries.drop("best", "group_size").join(
        group_lookup.drop("compared"), ["page", "key", "link"]
    )
    return resolved.withColumn("kept", col("kept") & (col("page") == col("best.page")))


def mark_exact_duplicates(
    docs: DataFrame,
    columns: Sequence[str] | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Return each row's ``columns`` (default: all) with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after removing whitespace. Each group keeps the row with the most
    code points, breaking ties by lowest ``doc_id``. Null text is treated as empty and null ids sort last. Identical
    rows are all counted and returned, but only one is marked as kept. Texts are compared in full regardless of
    length. Empty input returns no rows.

    ``bucket_bytes`` controls the amount of work per task. Increase it for a very large corpus to keep the directory
    small enough for Spark to broadcast. ``key_bits`` affects only the hash collision rate, never the result.
    """
    entries = _write_pages(
        docs, build_directory(docs, bucket_bytes, key_bits), columns or docs.columns
    )
    resolved = entries.filter("NOT overflows").unionByName(
        _deduplicate_overflow_pages(entries.filter("overflows"))
    )
    result_columns = {name: col(name) for name in ("group_size", "kept", "text_sha256")}
    return unpack_row(resolved, {"keep_id": col("best.doc_id"), **result_columns})


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, preserving all input columns regardless of their names."""
    return unpack_row(
        mark_exact_duplicates(
            docs.select("doc_id", "text", pack_row()), ["row"]
        ).filter("kept")
    )
