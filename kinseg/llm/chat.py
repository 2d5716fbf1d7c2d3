"""Convert a conversation with any number of speakers into one training example per speaker.

In each example, one participant takes the assistant role and the others are rendered as named users. The loss
is computed only on that participant's messages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    floor,
    format_string,
    greatest,
    length,
    lit,
    md5,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from kinseg.llm.frames import save_step, text_or_empty
from kinseg.operators.relational import skew_join

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
TURNS_PER_CHUNK = 512
_TIEBREAK_BITS = 52


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: a header for each role, an end-of-message marker and a trailing separator.

    In ``user``, ``%s`` is a placeholder for the speaker's name. The loss covers the assistant's text and ``end``.
    """

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name=%s\n"
    assistant: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


CHAT_ML = ChatTemplate()


def _chunk_conversations(
    turns: DataFrame, speaker_name: Column, turns_per_part: int
) -> DataFrame:
    """Split conversations into chunks of sorted ``messages``, each capped at roughly ``2 * turns_per_part``."""
    message = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").cast("long").alias("turn"),
        conv(
            substring(
                md5(concat_ws("\n", speaker_name, text_or_empty())),
                1,
                _TIEBREAK_BITS // 4,
            ),
            16,
            10,
        )
        .cast("long")
        .alias("tie"),
        speaker_name.alias("speaker"),
        text_or_empty().alias("text"),
    )
    chunk_key = struct(
        "conv_id", floor(greatest("turn", lit(0)) / turns_per_part).alias("number")
    )
    messages = turns.select(chunk_key.alias("stretch"), message.alias("message"))
    # Only duplicate turn numbers can make a chunk oversized. Split such chunks by turn, then by tie-break hash range.
    oversized_chunks = save_step(
        messages.groupBy("stretch").count().filter(col("count") > 2 * turns_per_part)
    )
    tie_range = floor(
        col("message.tie") / (1 << _TIEBREAK_BITS) * ceil(col("count") / turns_per_part)
    )
    split_key = when(
        col("count").isNotNull(), struct("message.turn", tie_range.alias("tie_range"))
    )
    return (
        skew_join(messages, oversized_chunks, ["stretch"], "left")
        .groupBy("stretch", split_key.alias("cut"))
        .agg(sort_array(collect_set("message")).alias("messages"))
        .select(
            "stretch.conv_id",
            coalesce("cut.tie_range", lit(0)).alias("piece"),
            "messages",
        )
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    is_assistant = message.speaker == col("participant")
    user_header = format_string(
        template.user, regexp_replace(message.speaker, r"[\x20\x09-\x0D]", "_")
    )
    header = (
        when(is_assistant, template.assistant)
        .when(message.speaker == SYSTEM, template.system)
        .otherwise(user_header)
    )
    return struct(
        header.alias("header"),
        concat(message.text, lit(template.end)).alias("body"),
        is_assistant.alias("own"),
    )


def _loss_spans(rendered: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.offset + length(message.header)
        end = start + length(message.body)
        with_span = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message.own, with_span).otherwise(acc.spans)
        return struct(
            (end + len(template.separator)).alias("offset"), spans.alias("spans")
        )

    initial = struct(lit(0), array()).cast(
        "struct<offset: long, spans: array<struct<start: long, end: long>>>"
    )
    return aggregate(rendered, initial, accumulate_spans).spans


def render_participant_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Render the ``text`` and training ``loss_spans`` for each conversation and ``participant``.

    ``turns`` needs ``conv_id``, ``turn``, ``text`` and the ``speaker`` column; other columns are ignored. Spans are
    code point offsets with an exclusive end. The ``system`` speaker keeps its role and is not a participant.

    A conversation whose turn numbers exceed ``turns_per_part`` is split into chunks, one per row. Every participant
    gets every chunk, with empty ``loss_spans`` where they have no messages, so concatenating their texts by
    ``first_turn`` and ``piece`` reconstructs the full conversation. Span offsets are relative to their chunk.

    Null text is treated as empty and a null speaker as ``unknown``. Null turns sort last in the first chunk, and rows
    with a null ``conv_id`` form one conversation. Ties on turn are broken by the MD5 of speaker and text. Duplicate
    rows are dropped. Empty input and conversations with only system messages produce no rows.
    """
    speaker_name = coalesce(col(speaker).cast("string"), lit(UNKNOWN_SPEAKER))
    # Wrap the id in a struct to make the join null-safe.
    join_key = struct("conv_id").alias("conversation")
    participants = (
        turns.filter(speaker_name != SYSTEM)
        .select(join_key, speaker_name.alias("participant"))
        .distinct()
    )
    chunks = _chunk_conversations(turns, speaker_name, turns_per_part).select(
        "*", join_key
    )
    message_texts = transform(
        "rendered",
        lambda message: concat(message.header, message.body, lit(template.separator)),
    )
    return (
        skew_join(chunks, participants, ["conversation"])
        .withColumn(
            "rendered",
            transform("messages", lambda message: _render_message(message, template)),
        )
        .select(
            "conv_id",
            "participant",
            col("messages")[0].turn.alias("first_turn"),
            "piece",
            size("messages").cast("long").alias("n_turns"),
            array_join(message_texts, "").alias("text"),
            _loss_spans(col("rendered"), template).alias("loss_spans"),
        )
    )
