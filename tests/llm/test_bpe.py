"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference implementation."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from kinseg.llm import bpe, jobs
from kinseg.operators.local import create_local_df
from tests.llm.support import (
    create_documents_df,
    generate_text,
    sha256,
    with_clashing_columns,
)
from tests.support import read_rows


def vocabulary_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_file(bpe.DEFAULT_VOCABULARY))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


def test_sample_corpus_matches_reference_tokenizer(spark, tiny_tables, library):
    expected = []
    for doc in read_rows(tiny_tables, "documents"):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(doc["text"]),
            )
        )
    assert sorted(
        map(tuple, jobs.bpe_round_trip(spark, tiny_tables).collect())
    ) == sorted(expected)


def test_edge_cases_round_trip_and_match_reference_tokenizer(
    spark, vocabulary, library
):
    rng = random.Random(9)
    fragments = [
        *" \t\n\r\x00\x1c\x85\xa0 'sdé٣7!😀中\u0301\u088f",
        "  ",
        "'ll",
        "aa",
        "<|endoftext|>",
        "<|endoftext",
    ]
    code_points = [
        code_point
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "<|endoftext|>",
        generate_text(rng, 40_000),
        "".join(rng.choices("aeth", k=30_000)),
    ]
    texts += [char * n for char in "a=é " for n in (2, 3, 7, 64, 127, 128, 129, 1001)]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(500)]
    texts += ["".join(f"{chr(code_point)}'s " for code_point in code_points)]
    docs = with_clashing_columns(
        create_documents_df(spark, [(None, text) for text in texts]),
        "ids",
        "both",
        "row",
    )
    expected = [
        (
            text,
            "mine",
            library.encode(text or "", add_special_tokens=False).ids,
            text or "",
        )
        for text in texts
    ]
    for result_df in (
        bpe.round_trip(docs, vocabulary),
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary),
    ):
        assert result_df.select("text", "both", "ids", "decoded").collect() == expected


def test_decoding_invalid_and_unknown_ids_matches_reference_tokenizer(
    spark, vocabulary, library
):
    rng = random.Random(10)
    id_sequences = [rng.choices([*range(300), 50256, 60000], k=12) for _ in range(200)]
    ids_df = create_local_df(
        spark,
        [(ids,) for ids in (*id_sequences, None, [], [None, -1, 64])],
        "ids array<int>",
    )
    expected = [
        *library.decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "",
        "a",
    ]
    assert [row.decoded for row in bpe.decode(ids_df, vocabulary).collect()] == expected


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.round_trip(create_documents_df(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(vocabulary_file("word_bpe_49k.json"))
