"""Test detected secret spans against a Python regex reference. All credentials are fake test data."""

import re
from collections import Counter

from kinseg.llm import jobs
from kinseg.llm.secret_scan import find_secrets
from tests.llm.support import create_documents_df, sha256, with_clashing_columns
from tests.support import read_rows

# Each rule is (kind, regex pattern, value capture group, minimum value length).
BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HEX = "0b9a6c1d7e4f5a0c8d9e1f2a"


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in BASE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, rows):
    return find_secrets(
        create_documents_df(spark, rows), repository="lang", owner="source"
    ).collect()


def test_sample_corpus_matches_regex_reference(spark, sample_tables):
    rows_by_id = {
        row.doc_id: row for row in jobs.secret_spans(spark, sample_tables).collect()
    }
    for doc in read_rows(sample_tables, "documents"):
        spans, row = find_base_spans(doc["text"]), rows_by_id.pop(doc["doc_id"])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans))
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in BASE_RULES
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert not rows_by_id


def test_edge_cases_match_regex_reference(spark):
    texts = [
        None,
        "",
        f'😀é API_KEY" : "{HEX}" and {HEX}{HEX} but {HEX[1:]}',
        "token=token: abcdefg, paſſword=abcdefg, Secret=abcde, passwd=abcdef",
        "AKIA" + "Q7" * 8 + " AKIA" + "Q" * 15 + " xAKIAAKIA" + "Z2" * 6,
        "filler " * 50_000 + f"{HEX} " * 2000,
    ]
    rows = [*enumerate(texts), (2, texts[2]), (2, HEX), (None, HEX, None, None)]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "number", "secrets", "owner", "matches"
    )
    scanned_rows = find_secrets(docs_df, "lang", "source").collect()
    assert Counter(
        (row.doc_id, *[secret[:3] for secret in row.secrets]) for row in scanned_rows
    ) == Counter((row[0], *find_base_spans(row[1])) for row in rows)


def test_assignment_span_includes_key_but_length_check_and_fingerprint_use_value(
    spark, tmp_path
):
    rows = [(1, f'😀 token = "{HEX}"'), (2, f"API_KEY:{HEX}"), (3, "password=abcde")]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected_spans = {1: "assign:2:35,hex:11:35", 2: "assign:0:32,hex:8:32", 3: ""}
    actual = {
        row.doc_id: (row.spans, row.base_sha256)
        for row in jobs.secret_spans(spark, tmp_path).collect()
    }
    assert actual == {
        doc_id: (spans, sha256(spans)) for doc_id, spans in expected_spans.items()
    }
    assignments = [
        secret
        for row in scan(spark, rows)
        for secret in row.secrets
        if secret.kind == "assign"
    ]
    assert sorted(
        (secret.value_start, secret.fingerprint) for secret in assignments
    ) == [(8, sha256(HEX)), (11, sha256(HEX))]


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_secret = "Zq3Lm8Xw1Rt6Yp0Vb5Nc9Kd"
    leaked_secret = "Hs7Gf2Jd9Qa4Wz1Ex6Cr3Tv"
    rows = [
        (n, f"use {example_secret} or token={HEX}", f"repo{n % 2}", f"owner{n // 2}")
        for n in range(6)
    ]
    rows += [
        (10 + n, f"use {leaked_secret}", f"repo{n}", "careless") for n in range(8)
    ] * 2
    rows += [
        (20, "password=changeme at db://app:k3Yt9Qw2@db.example"),
        (21, "see docs/Version2/GettingStartedGuide"),
    ]
    rows += [(22, "secret=Pl4Ok8Ij2Uh6Yg1Tf5Rd9Es")]
    secrets_by_doc = {
        row.doc_id: [
            (secret.kind, secret.n_repositories, secret.n_owners, secret.verdict)
            for secret in row.secrets
        ]
        for row in scan(spark, rows)
    }
    assert secrets_by_doc[0] == [("assign", 6, 3, "example"), ("hex", 6, 3, "example")]
    assert secrets_by_doc[10] == [("opaque", 8, 1, "live")]
    assert secrets_by_doc[20] == [("assign", 1, 1, "weak"), ("login", 1, 1, "live")]
    assert secrets_by_doc[21] == []
    assert secrets_by_doc[22] == [("assign", 1, 1, "live")]


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []) == []
