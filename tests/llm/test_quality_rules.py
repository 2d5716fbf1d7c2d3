"""Test quality metrics against a Python reference, and the cutoff error bound with exact arithmetic and held-out data."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from kinseg.llm import jobs
from kinseg.llm.quality_rules import allowed_errors, apply_cutoffs, calibrate, measure
from kinseg.operators.local import create_local_df
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import read_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_counts(doc_id, text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *counts, len(words) < 20 or 100 * n_repeat_words > 30 * len(words)


def test_sample_corpus_matches_reference_and_retains_high_quality_documents(
    spark, sample_tables
):
    rows_by_id = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_tables).collect()
    }
    expected = [
        compute_expected_counts(doc["doc_id"], doc["text"])
        for doc in read_rows(sample_tables, "documents")
    ]
    assert sorted(row[:7] for row in rows_by_id.values()) == sorted(expected)
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_rows(sample_tables, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled_rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )


def test_edge_cases_match_reference(spark):
    ngram = "a b c d e f g h"
    texts = [
        None,
        "",
        " \n\n \n ",
        ngram,
        "x " * 8,
        "x " * 9,
        f"{ngram} 1 {ngram} i 2 {ngram} i",
    ]
    texts += [generate_text(random.Random(0), 60_000, 4), "é😀 <#>\r\né😀 <#>\né😀 <#>"]
    rows = [*enumerate(texts), (3, ngram), (None, "ab c " * 20 + "a bc", None, None)]
    metrics_df = measure(
        with_clashing_columns(
            create_documents_df(spark, rows), "stratum", "lines", "n_words"
        ),
        "lang",
    )
    result_df = apply_cutoffs(
        metrics_df, calibrate(metrics_df, create_local_df(spark, [], LABELS_SCHEMA))
    ).select(*COUNT_COLUMNS, "kept")
    expected = [compute_expected_counts(*row[:2]) for row in rows]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row, not row[-1]) for row in expected
    )


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(n):
        cdf, k = Fraction(0), 0
        while (
            cdf := cdf
            + math.comb(n, k) * Fraction(1, 4) ** k * Fraction(3, 4) ** (n - k)
        ) <= Fraction(1, 100):
            k += 1
        return k - 1

    sample_sizes = [0, 1, 16, 17, 100, 3000]
    bounds_df = create_local_df(spark, [(n,) for n in sample_sizes], "n long").select(
        "n", allowed_errors(col("n"), 0.25, 0.01)
    )
    assert dict(bounds_df.collect()) == {
        n: compute_exact_bound(n) for n in sample_sizes
    }


def test_calibrates_certified_cutoffs_per_stratum(spark):
    rng, rows, labels = random.Random(2), [], []
    for lang, n_docs, max_good_symbols in (
        ("plain", 500, 3),
        (None, 500, 25),
        ("scarce", 60, 3),
    ):
        for n in range(n_docs):
            is_good = n % 5 > 0
            n_symbols = (
                rng.randint(0, max_good_symbols)
                if is_good
                else 2 * max_good_symbols + 10
            )
            labels.append((len(rows), int(is_good)))
            rows.append(
                (len(rows), generate_text(rng, 60) + "#" * n_symbols, lang, "web")
            )
    metrics_df = measure(create_documents_df(spark, rows), "lang")
    calibration_df = calibrate(
        metrics_df,
        create_local_df(spark, [*labels[::2] * 2, (None, 1), (1, None)], LABELS_SCHEMA),
    )
    levels = {row.stratum: row.level for row in calibration_df.collect()}
    assert set(levels) == {"plain", None} and levels["plain"] < levels[None]
    for row in (
        apply_cutoffs(metrics_df, calibration_df).filter("doc_id % 2 = 1").collect()
    ):
        assert row.kept == (row.stratum == "scarce" or labels[row.doc_id][1] == 1)
        assert row.failed_rules == ([] if row.kept else ["symbols"])


def test_rejects_best_fitting_level_if_false_rejection_bound_is_not_met(spark):
    rng = random.Random(3)
    rows = [
        (n, generate_text(rng, 60) + "#" * (20 if n >= 180 else 0)) for n in range(300)
    ]
    labels_df = create_local_df(
        spark, [(n, int(n < 200)) for n in range(300)], LABELS_SCHEMA
    )
    metrics_df = measure(create_documents_df(spark, rows), "lang")
    assert (
        calibrate(metrics_df, labels_df, max_false_rejection=0.12)
        .first()
        .n_good_rejected
        == 0
    )
    assert (
        calibrate(metrics_df, labels_df, max_false_rejection=0.2)
        .first()
        .n_good_rejected
        == 20
    )
    with pytest.raises(ValueError):
        calibrate(metrics_df, labels_df, max_false_rejection=0)


def test_empty_input_returns_no_rows(spark):
    metrics_df = measure(create_documents_df(spark, []), "lang")
    assert (
        apply_cutoffs(
            metrics_df, calibrate(metrics_df, create_local_df(spark, [], LABELS_SCHEMA))
        ).collect()
        == []
    )
