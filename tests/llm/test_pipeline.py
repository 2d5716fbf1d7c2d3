"""Test the pipeline stages on a synthetic corpus and edge cases. The toxic term is a made-up word."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from kinseg.llm.frames import save_step
from kinseg.operators.local import create_local_df
from tests.llm.support import (
    create_documents_df,
    generate_text,
    sha256,
    with_clashing_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
CLEAN, TOXIC = range(100), range(100, 140)
EXACT_COPY, NEAR_COPY = 140, 141


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(13)
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        generate_text(rng, 80, 300) + " grib" * (doc_id in TOXIC)
        for doc_id in (*CLEAN, *TOXIC)
    ]
    texts += [texts[0].replace(" ", "", 30), f"{texts[1]} and more"]
    rows = [
        (doc_id, text, "de" if doc_id % 10 == 0 else "en", "web")
        for doc_id, text in enumerate(texts)
    ]
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(130)]
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, corpus, monkeypatch):
    def save_and_capture(df):
        stage_outputs.append(save_step(df))
        return stage_outputs[-1]

    stage_outputs = []
    monkeypatch.setattr(corpus_pipeline, "save_step", save_and_capture)
    tokenized_rows = corpus_pipeline.run(spark, corpus).collect()
    non_toxic, exact_deduped, near_deduped, sampled, _ = (
        Counter(row.doc_id for row in df.collect()) for df in stage_outputs
    )
    assert non_toxic == Counter([*CLEAN, EXACT_COPY, NEAR_COPY])
    assert exact_deduped == Counter([*CLEAN, NEAR_COPY])
    assert near_deduped == Counter(CLEAN)
    assert all(sampled[doc_id] == 2 for doc_id in CLEAN[::10]) and sampled.total() == 80
    assert all(
        df.columns == ["doc_id", "text", "lang", "source"] for df in stage_outputs[:-1]
    )
    assert Counter(row.decoded_sha256 for row in tokenized_rows) == Counter(
        sha256(row.text) for row in stage_outputs[3].collect()
    )


@pytest.mark.parametrize(
    ("name", "surviving"),
    [
        ("toxicity", [201, 202, None, 203, 203, 204]),
        ("exact_dedup", [201, None, 203]),
        ("jaccard_join", [201, 202, None, 203]),
        ("source_mixing", [None, None, 203, 203, 204, 204]),
        ("bpe", [201, 202, None, 203, 203, 204]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, name, surviving):
    long_text = generate_text(random.Random(14), 50_000)
    rows = [
        (201, None),
        (202, ""),
        (None, "nameless", None, None),
        (203, long_text),
        (203, long_text),
        (204, long_text, "en", "news"),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows),
        "score",
        "kept",
        "key",
        "row",
        "domain",
        "epoch",
        "ids",
    )
    result = STAGES[name](spark, docs_df, corpus).collect()
    assert Counter(row.doc_id for row in result) == Counter(surviving)
    assert name == "bpe" or set(result) <= set(docs_df.collect())
    assert STAGES[name](spark, docs_df.limit(0), corpus).collect() == []
