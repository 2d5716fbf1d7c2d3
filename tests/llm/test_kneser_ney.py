"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from kinseg.llm import hash_arrays, jobs
from kinseg.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    score_texts,
    train_language_model,
)
from kinseg.llm.packed import ShardingConfig
from tests.llm.support import (
    create_documents_df,
    split_lowercase_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_rows

START, END = "<START>", "<END>"


class ReferenceKneserNey:
    def __init__(self, texts, order):
        sequences = [(START, *split_lowercase_words(text), END) for text in texts]
        self.order = order
        self.words = Counter(word for tokens in sequences for word in tokens[1:])
        self.counts = Counter(
            tokens[max(0, end - order) : end]
            for tokens in sequences
            for end in range(2, len(tokens) + 1)
        )
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for length in range(order, 0, -1):
            ngrams = {
                ngram: count
                for ngram, count in self.counts.items()
                if len(ngram) == length
            }
            count_of_counts = Counter(ngrams.values())
            self.discounts[length] = 0, *estimate_discounts(
                *[count_of_counts[n] for n in (1, 2, 3, 4)]
            )
            for ngram, count in ngrams.items():
                self.counts[ngram[1:]] += 1
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / (len(self.words) + 1)
        )
        count = self.counts[ngram]
        total = self.totals[ngram[:-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.freed[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def scores(self, text):
        tokens = START, *split_lowercase_words(text), END
        counts = [self.words[word] for word in tokens[1:]]
        smoothed_total = self.words.total() + 0.5 * (len(self.words) + 1)
        ngrams = [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]
        unigram_log10 = sum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_log10,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def assert_scores_match_reference(spark, train_texts, eval_texts, order, sharding):
    model = train_language_model(
        create_documents_df(spark, enumerate(train_texts)), order, sharding
    )
    docs_df = with_clashing_columns(
        create_documents_df(spark, [(None, text) for text in eval_texts]),
        "scores",
        "row",
        "n_tokens",
    )
    scored_rows = score_texts(docs_df, model).collect()
    reference = ReferenceKneserNey(train_texts, order)
    assert [(row.text, row.scores) for row in scored_rows] == [
        (text, "mine") for text in eval_texts
    ]
    for row in scored_rows:
        actual = row.n_tokens, row.n_known, row.unigram_log10, row.log10_probability
        assert actual == pytest.approx(reference.scores(row.text), rel=1e-9)


def test_discounts_match_hand_computed_values():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(100, 1, 90, 1)
        == FALLBACK_DISCOUNTS
    )


def test_reference_probabilities_sum_to_one():
    rng = random.Random(7)
    model = ReferenceKneserNey([generate_text(rng, 20, 12) for _ in range(40)], 3)
    for context in [(START,), (START, "wa"), ("wa", "we"), ("new", "wa")]:
        assert sum(
            model.probability((*context, word)) for word in (*model.words, "new")
        ) == pytest.approx(1)


def test_sample_corpus_matches_reference_and_beats_unigram_baseline_on_held_out_data(
    spark, tiny_tables
):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(tiny_tables, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceKneserNey(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    rows = jobs.language_model_scores(spark, tiny_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.words.total(),
        )
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(reference.scores(texts[row.doc_id]))
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize(
    ("order", "sharding"), [(1, ShardingConfig()), (4, ShardingConfig(4000, 3))]
)
def test_edge_cases_match_reference(spark, order, sharding):
    rng = random.Random(8)
    train_texts = [
        None,
        "",
        "A a É é",
        "one",
        "one",
        generate_text(rng, 30_000, 300),
        *[generate_text(rng, n % 9, 6) for n in range(200)],
    ]
    eval_texts = [*train_texts[:30], "never seen", generate_text(rng, 50, 8)]
    assert_scores_match_reference(spark, train_texts, eval_texts, order, sharding)


def test_fetches_model_from_unmounted_storage(spark, monkeypatch):
    monkeypatch.setattr(hash_arrays, "_MOUNTED_SCHEMES", ())
    assert_scores_match_reference(
        spark, ["a b a", "b a"], ["a b c"], 2, ShardingConfig()
    )


def test_handles_empty_inputs(spark):
    model = train_language_model(create_documents_df(spark, []), order=2)
    assert score_texts(create_documents_df(spark, []), model).collect() == []
    assert score_texts(create_documents_df(spark, [(1, "a b")]), model).first()[4:] == (
        3,
        0,
        0.0,
        0.0,
        1.0,
    )
