"""Test the grouped prefix-filter Jaccard join against SQL and a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest

from kinseg.llm import jobs
from kinseg.llm.jaccard_join import JoinSettings, cluster_near_duplicates
from kinseg.llm.packed import ShardingConfig
from tests.llm.support import (
    run_corpus_sql,
    create_documents_df,
    split_lowercase_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def compute_expected_pairs(rows, width, threshold_pct):
    tokenized_docs = [split_lowercase_words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(1, len(words) - width + 1))
            if words
        }
        for words in tokenized_docs
    ]
    neighbors = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    expected = Counter()
    for i, (doc_id, _) in enumerate(rows):
        visited = frontier = {i}
        while frontier := set().union(*[neighbors[j] for j in frontier]) - visited:
            visited = visited | frontier
        member_ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        expected[
            doc_id,
            len(shingle_sets[i]),
            min(member_ids, default=None),
            len(neighbors[i]),
        ] += 1
    return expected


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, rng.randint(0, 2), 50)
    return " ".join(words)


def build_edge_case_corpus():
    rng = random.Random(6)
    template = generate_text(rng, 90)
    prefix = generate_text(rng, 60)
    chain_words = generate_text(rng, 400).split()
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "x " * 9,
        "x " * 30,
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g h i j k",
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    texts += [apply_random_edits(rng, template, rng.randint(0, 3)) for _ in range(150)]
    texts += [f"{prefix} {generate_text(rng, rng.randint(0, 30))}" for _ in range(40)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [generate_text(rng, rng.randint(5, 60), 2) for _ in range(60)]
    rows = [(7 * n % 401 - 50, text) for n, text in enumerate(texts)]
    return rows + [
        rows[20],
        (rows[21][0], "same id, other text"),
        (None, template),
        (None, "nameless"),
        (None, None),
    ]


def test_sample_corpus_matches_sql(spark, sample_tables):
    assert_same_rows(
        jobs.similar_documents(spark, sample_tables),
        run_corpus_sql(sample_tables, "similar_documents"),
    )


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(block_weight=8000, sharding=ShardingConfig(9000, 3)),
        JoinSettings(width=2, percent=50),
    ],
    ids=["many blocks and hops", "another similarity"],
)
def test_edge_cases_transitive_chains_and_skewed_cluster_match_reference(
    spark, settings
):
    rows = build_edge_case_corpus()
    clusters_df = cluster_near_duplicates(
        with_clashing_columns(
            create_documents_df(spark, rows), "key", "id", "count", "set"
        ),
        settings,
    )
    assert Counter(map(tuple, clusters_df.collect())) == compute_expected_pairs(
        rows, settings.width, settings.percent
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []
