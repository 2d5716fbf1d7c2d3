"""Test held-out accuracy and feature interactions no additive model can learn. Insults and groups are made-up words."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from kinseg.llm import jobs
from kinseg.llm.factorization import FactorizationMachine, TrainingConfig
from kinseg.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from kinseg.operators.local import create_local_df
from tests.llm.support import create_documents_df, generate_text, with_clashing_columns
from tests.support import read_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def train(spark, examples, **kwargs):
    docs_df = create_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(examples)]
    )
    labels = [(n, int(is_toxic)) for n, (_, is_toxic) in enumerate(examples)]
    labels += [*labels[:9], (None, 1), (0, None)]
    return train_toxicity_model(
        docs_df, create_local_df(spark, labels, LABELS_SCHEMA), **kwargs
    )


def test_held_out_predictions_meet_false_positive_and_recall_targets(
    spark, sample_tables
):
    rows_by_id = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, sample_tables).collect()
    }
    assert len(rows_by_id) == len(read_rows(sample_tables, "documents"))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and row.predicted == (0.3 <= row.score <= 1)
    held_out_labels = [
        label
        for label in read_rows(sample_tables, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    positive_rates = [
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted
                for label in held_out_labels
                if label["toxic"] == n
            ]
        )
        for n in (0, 1)
    ]
    assert positive_rates[0] <= 0.03 and positive_rates[1] >= 0.6


def test_fast_pairwise_interactions_match_naive_sum():
    parameters = np.random.default_rng(0).normal(size=(4, 5))
    model = FactorizationMachine(pa.array([10, 11, 12, 13, 14]), -1.0, parameters)
    interaction_sum = sum(
        parameters[1:, i] @ parameters[1:, j]
        for i, j in itertools.combinations((0, 2, 3), 2)
    )
    log_odds = np.array([-1 + parameters[0, [0, 2, 3]].sum() + interaction_sum / 2, -1])
    assert model.probabilities(pa.array([[10, 99, 12, 13], []])) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_learns_insult_group_interaction_only_with_latent_factors(spark):
    rng, examples = random.Random(11), []
    for _ in range(1000):
        insult, group = rng.randrange(2), rng.randrange(2)
        text = " ".join(
            [
                generate_text(rng, 8, 60),
                ["Grib", "snolt!"][insult],
                ["zorks", "plims,"][group],
            ]
        )
        examples.append((text, insult == group))
    held_out_df = create_documents_df(
        spark, [(int(is_toxic), text) for text, is_toxic in examples[800:]]
    )

    def evaluate_accuracy(n_factors):
        model = train(
            spark, examples[:800], training=TrainingConfig(n_factors=n_factors)
        )
        return np.mean(
            [
                (row.score >= 0.5) == row.doc_id
                for row in score_toxicity(held_out_df, model).collect()
            ]
        )

    assert evaluate_accuracy(4) > 0.97 and evaluate_accuracy(0) < 0.65


def test_learns_interactions_between_individually_neutral_terms_in_large_vocabulary(
    spark,
):
    rng, examples = random.Random(13), []
    # The insults and groups are made-up words. Each is equally frequent in clean and toxic texts.
    for insult, group in [(0, 0), (0, 1), (1, 0), (1, 1)] * 1000:
        text = " ".join(
            [
                generate_text(rng, 40, 15_000),
                ["Grib", "snolt!"][insult],
                ["zorks", "plims,"][group],
            ]
        )
        examples.append((text, insult == group))
    model = train(spark, examples[:3200])
    held_out_df = create_documents_df(
        spark, [(int(is_toxic), text) for text, is_toxic in examples[3200:]]
    )
    assert (
        np.mean(
            [
                (row.score >= 0.5) == row.doc_id
                for row in score_toxicity(held_out_df, model).collect()
            ]
        )
        > 0.97
    )
    assert len(model.terms) > 14_000


def test_downsampling_preserves_class_prior(spark):
    model = train(spark, [("." * n, n % 10 == 0) for n in range(500)], sample_rows=50)
    assert score_toxicity(
        create_documents_df(spark, [(1, "")]), model
    ).first().score == pytest.approx(0.1, abs=0.01)


def test_handles_edge_cases(spark):
    rng = random.Random(12)
    examples = [
        (generate_text(rng, 20, 99) + " grib" * (n % 4 == 0), n % 4 == 0)
        for n in range(400)
    ]
    model = train(spark, [(None, False), *examples])
    rows = [
        (1, None),
        (2, ""),
        (None, "?!", None, None),
        (3, "GRIB"),
        (3, "GRIB"),
        (4, "fine " * 200_000 + "(grib)"),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows), "score", "row")
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert (
        len(set(scores[:3])) == len(set(scores[3:])) == 1
        and 0 < scores[0] < 0.3 < scores[3] <= 1
    )
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:3]
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_score_is_zero_without_training_examples(spark):
    assert (
        score_toxicity(create_documents_df(spark, [(1, "grib")]), train(spark, []))
        .first()
        .score
        == 0
    )
