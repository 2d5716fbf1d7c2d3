"""Test exact deduplication against SQL and Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from kinseg.llm import jobs
from kinseg.llm.exact_dedup import (
    build_directory,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.support import (
    run_corpus_sql,
    create_documents_df,
    generate_text,
    sha256,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows

EDGE_CASE_ROWS = [
    *[(1, "a b"), (2, "a\tb"), (3, "ab"), (4, "A b"), (5, "a\xa0b"), (None, "a\nb")],
    *[(6, None), (7, ""), (8, " \x0b\x0c\r")],
    *[(9, "twice"), (9, "twice"), (9, "same id"), (None, "nameless")],
    *[
        (10, "😀 é"),
        (11, "😀é"),
        (12, "long " * 100_000),
        (13, "long" * 100_000),
        (14, "long" * 100_000 + "!"),
    ],
]


def compute_expected_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return Counter(
        (doc_id, min(group)[2], len(group), rank == 0, sha256(normalized_text))
        for normalized_text, group in groups.items()
        for rank, (*_, doc_id) in enumerate(sorted(group))
    )


def test_sample_corpus_matches_sql(spark, sample_tables):
    assert_same_rows(
        jobs.exact_copies(spark, sample_tables),
        run_corpus_sql(sample_tables, "exact_copies"),
    )


@pytest.mark.parametrize(
    "settings", [{}, {"bucket_bytes": 1000, "key_bits": 2}], ids=["roomy", "colliding"]
)
def test_edge_cases_and_hot_key_match_reference(spark, settings):
    rows = EDGE_CASE_ROWS + [(100 + n, "hot" + " " * (n % 7)) for n in range(300)]
    marked_df = mark_exact_duplicates(
        create_documents_df(spark, rows), ["doc_id"], **settings
    )
    assert Counter(map(tuple, marked_df.collect())) == compute_expected_dedup(rows)


def test_directory_doubling_splits_only_oversized_buckets_and_duplicates_use_overflow_pages(
    spark,
):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, 6)) for n in range(150)] + [
        (1000 + n, "hot") for n in range(200)
    ]
    directory = build_directory(create_documents_df(spark, rows), bucket_bytes=2000)
    slots = directory.slots.collect()
    assert len({slot.local_depth for slot in slots}) > 1
    assert sorted(slot.slot for slot in slots) == list(range(2**directory.depth))
    slots_per_bucket = Counter((slot.bucket, slot.local_depth) for slot in slots)
    assert all(
        n == 2 ** (directory.depth - local_depth)
        for (_, local_depth), n in slots_per_bucket.items()
    )
    assert len({slot.bucket for slot in slots if slot.n_pages > 1}) == 1


def test_drop_duplicates_preserves_clashing_columns(spark):
    docs_df = with_clashing_columns(
        create_documents_df(spark, [(1, "ab"), (2, "a b")]),
        "kept",
        "row",
        "key",
        "page",
        "a.b",
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert deduped_df.collect() == docs_df.filter("doc_id = 2").collect()


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).collect() == []
