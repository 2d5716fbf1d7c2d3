"""Test per-participant chat rendering against a Python reference. All chat turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest

from kinseg.llm import jobs
from kinseg.llm.chat import ChatTemplate, render_participant_perspectives
from kinseg.operators.local import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import read_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def get_ordered_messages(rows):
    """Return each conversation's deduplicated messages in turn order as (speaker, text) tuples."""
    conversations = defaultdict(set)
    for conv_id, turn, role, text in rows:
        role, text = role or "unknown", text or ""
        conversations[conv_id].add(
            (
                turn is None,
                turn,
                hashlib.md5(f"{role}\n{text}".encode()).digest(),
                role,
                text,
            )
        )
    return {
        conv_id: [message[3:] for message in sorted(messages)]
        for conv_id, messages in conversations.items()
    }


def compute_expected_examples(rows):
    examples = {}
    for conv_id, messages in get_ordered_messages(rows).items():
        for participant in {speaker for speaker, _ in messages} - {"system"}:
            rendered, spans = "", []
            for speaker, text in messages:
                role = {participant: "assistant", "system": "system"}.get(
                    speaker, f"user name={speaker}"
                )
                rendered += f"<|im_start|>{role}\n"
                if speaker == participant:
                    spans.append((len(rendered), len(f"{rendered}{text}<|im_end|>")))
                rendered += f"{text}<|im_end|>\n"
            examples[conv_id, participant] = rendered, spans
    return examples


def collect_examples(df):
    return {
        (row.conv_id, row.participant): (row.text, list(map(tuple, row.loss_spans)))
        for row in df.collect()
    }


def test_renders_each_speaker_as_assistant_once(spark):
    rows = [
        (1, 0, "system", "S"),
        (1, 1, "ann lee", "hi"),
        (1, 2, "bo", "yo"),
        (1, 3, "cy", "😀"),
        (1, 4, "bo", "ok"),
    ]
    template = ChatTemplate("S:", "%s:", "A:", ";", " ")
    assert collect_examples(
        render_participant_perspectives(
            create_local_df(spark, rows, TURNS_SCHEMA), template=template
        )
    ) == {
        (1, "ann lee"): ("S:S; A:hi; bo:yo; cy:😀; bo:ok; ", [(7, 10)]),
        (1, "bo"): ("S:S; ann_lee:hi; A:yo; cy:😀; A:ok; ", [(19, 22), (31, 34)]),
        (1, "cy"): ("S:S; ann_lee:hi; bo:yo; A:😀; bo:ok; ", [(26, 28)]),
    }


def test_sample_corpus_matches_reference(spark, sample_tables):
    rows = [tuple(row.values()) for row in read_rows(sample_tables, "conversations")]
    assert collect_examples(
        jobs.chat_perspectives(spark, sample_tables)
    ) == compute_expected_examples(rows)


def test_edge_cases_match_reference(spark):
    rows = [
        (1, 0, "a", None),
        (1, 1, None, ""),
        (1, None, "b", "last"),
        (1, 2, "a", "tie"),
        (1, 2, "b", "tie"),
    ]
    rows += [
        (1, 2, "b", "tie"),
        (None, 0, "a", "100%s " * 100_000),
        (2, 0, "system", "alone"),
    ]
    turns_df = with_clashing_columns(
        create_local_df(spark, rows, TURNS_SCHEMA), "participant", "message", "count"
    )
    assert collect_examples(
        render_participant_perspectives(turns_df)
    ) == compute_expected_examples(rows)


def test_splits_long_conversations_and_tied_turns_into_bounded_parts_without_data_loss(
    spark,
):
    rows = [
        (conv_id, n if conv_id else 7, "ab"[n % 2], f"<{n}>")
        for n in range(400)
        for conv_id in (0, 1)
    ]
    parts_df = render_participant_perspectives(
        create_local_df(spark, rows, TURNS_SCHEMA), turns_per_part=40
    ).orderBy("first_turn", "piece")
    reassembled = defaultdict(str)
    for part in parts_df.collect():
        assert part.n_turns <= 80
        reassembled[part.conv_id, part.participant] += part.text
    assert reassembled == {
        key: text for key, (text, _) in compute_expected_examples(rows).items()
    }


# These conversations are synthetic.
@pytest.mark.parametrize(
    "speakers",
    [
        {0: "system", **{n: "ab"[n % 2] for n in range(1, 1100)}, 512: "c"},
        {0: "system", 1000: "user", 2000: "bot"},
    ],
    ids=["a late third speaker", "sparse turn numbers"],
)
def test_includes_parts_where_participant_has_no_turns(spark, speakers):
    rows = [
        (conv_id, turn, speaker, f"<{turn}>")
        for turn, speaker in speakers.items()
        for conv_id in (1, None)
    ]
    rows += [
        (2, 0, "stranger", "elsewhere"),
        (3, 0, "system", "alone"),
        (3, 600, "system", "still alone"),
    ]
    reassembled = defaultdict(lambda: ("", []))
    for part in (
        render_participant_perspectives(create_local_df(spark, rows, TURNS_SCHEMA))
        .orderBy("first_turn", "piece")
        .collect()
    ):
        text, spans = reassembled[part.conv_id, part.participant]
        spans += [
            (len(text) + start, len(text) + end) for start, end in part.loss_spans
        ]
        reassembled[part.conv_id, part.participant] = text + part.text, spans
    assert reassembled == compute_expected_examples(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        render_participant_perspectives(
            create_local_df(spark, [], TURNS_SCHEMA)
        ).collect()
        == []
    )
