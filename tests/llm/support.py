"""Test corpus builders and pure Python reference implementations of the shared text functions."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinseg.operators.local import create_local_df
from kinseg.statements import load_statements

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, defaulting to "en" and "web"."""
    return create_local_df(
        spark,
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's intermediate or output columns."""
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in names])


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text of random lowercase words."""
    digits_to_letters = str.maketrans("0123456789", "aeioubdkmt")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def run_corpus_sql(corpus_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL statement against a corpus in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "conversations"):
            connection.read_parquet(
                str(Path(corpus_dir) / f"{table}.parquet")
            ).create_view(table)
        return pa.table(connection.sql(load_statements()[name]))
