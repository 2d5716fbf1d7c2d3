"""Test token budgets against hand-computed values, and sampling against a full sort of each leaf."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from kinseg.llm import jobs
from kinseg.llm.mixing import MixtureLevel, MixtureConfig, sample_mixture, plan_mixture
from tests.llm.support import create_documents_df, generate_text, with_clashing_columns

BY_LANGUAGE_AND_SOURCE = MixtureLevel(
    "lang", {"en": 3, "de": 1, "xx": 0}
), MixtureLevel("source")


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (400, {"a": 20, "b": 280, "c": 50, "d": 50}),
        (1000, {"a": 20, "b": 400, "c": 100, "d": 480}),
    ],
    ids=["siblings make up a shortage", "then the other branches do"],
)
def test_reallocates_unfilled_budget_to_siblings_before_ancestors(
    spark, budget, expected
):
    source_sizes = [
        ("en", "a", 10),
        ("en", "b", 200),
        ("de", "c", 50),
        ("de", "d", 500),
        ("xx", "e", 500),
    ]
    docs_df = create_documents_df(
        spark,
        [
            (n, "w " * size, lang, source)
            for n, (lang, source, size) in enumerate(source_sizes)
        ],
    )
    plan_df = plan_mixture(
        docs_df, MixtureConfig(BY_LANGUAGE_AND_SOURCE, budget, max_epochs=2)
    )
    assert {leaf.path[1]: leaf.budget for leaf in plan_df.collect()} == expected


def test_leaf_samples_prefix_of_seeded_epoch_order_regardless_of_partitioning(spark):
    rng = random.Random(4)
    docs_df = create_documents_df(
        spark, [(n, generate_text(rng, rng.randint(1, 30))) for n in range(300)]
    )
    config = MixtureConfig([MixtureLevel("source")], share=1.4, max_epochs=3, seed=7)
    second_epoch_sort_key = (
        "shiftrightunsigned(xxhash64(7, 1L, xxhash64(doc_id, text)), 12)"
    )
    keyed_rows = docs_df.selectExpr(second_epoch_sort_key, "doc_id", "text").collect()
    remaining_tokens = int(0.4 * sum(len(row.text.split()) for row in keyed_rows))
    expected = {(n, 0) for n in range(300)}
    for _, doc_id, text in sorted(keyed_rows):
        if remaining_tokens > 0:
            expected.add((doc_id, 1))
        remaining_tokens -= len(text.split())

    def collect_samples(df):
        return sorted((row.doc_id, row.epoch) for row in df.collect())

    plan_df = plan_mixture(docs_df.repartition(5), config)
    assert collect_samples(sample_mixture(docs_df, config, plan_df)) == sorted(expected)
    assert collect_samples(sample_mixture(docs_df, replace(config, seed=8))) != sorted(
        expected
    )


def test_sample_corpus_meets_every_budget_within_one_document(spark, sample_tables):
    sizes_by_leaf = defaultdict(list)
    sample_counts = Counter()
    for row in jobs.source_mixture(spark, sample_tables).collect():
        sizes_by_leaf[row.domain, row.lang, row.source, row.leaf_budget].append(
            row.n_tokens
        )
        sample_counts[row.doc_id] += 1
    assert all(
        budget <= sum(sizes) < budget + max(sizes)
        for (*_, budget), sizes in sizes_by_leaf.items()
    )
    total_tokens = sum(
        len(row.text.split())
        for row in jobs.read_corpus_table(spark, sample_tables).collect()
    )
    assert sum(leaf[-1] for leaf in sizes_by_leaf) == int(0.8 * total_tokens)
    assert set(sample_counts.values()) == {1, 2}


def test_handles_edge_cases_when_budget_exceeds_available_tokens(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "c", None, None),
        (4, "long " * 100_000),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "path", "budget", "epoch"
    )
    sampled_rows = sample_mixture(
        docs_df, MixtureConfig(BY_LANGUAGE_AND_SOURCE, budget=10**9, max_epochs=2)
    ).collect()
    assert Counter(
        (row.doc_id, row.epoch, row.n_tokens, row.path, row.budget)
        for row in sampled_rows
    ) == {
        (doc_id, epoch, n_tokens, "mine", "mine"): n_rows
        for doc_id, n_tokens, n_rows in ((3, 2, 2), (None, 1, 1), (4, 100_000, 1))
        for epoch in (0, 1)
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mixture(
            create_documents_df(spark, []), MixtureConfig(BY_LANGUAGE_AND_SOURCE)
        ).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})
