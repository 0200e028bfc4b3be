"""Chat formatting with multi-party perspective rotation, in pure Spark SQL.

Each conversation is rendered once per participant. That participant takes the assistant role, the other speakers become
named users, and the loss mask covers only the participant's turns. This lets a model train on every speaker's turns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.columns import column, text_or_empty, with_struct_fields
from quartermill.llm.skew import lookup, exclusive_running_totals
from quartermill.sources.scratch import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_LAST_TURN = 2**63 - 1
_SPANS_SCHEMA = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start``, a header, a newline, the text, ``end`` and a newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant_header: str = "assistant"
    user_header_prefix: str = "user name="


def render_per_participant(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 512,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render a table with one row per turn into one row per conversation, ``part`` and ``participant``.

    ``text`` is the rendered conversation. ``loss_spans`` holds the end-exclusive code point ranges to train on: the
    participant's messages and their end markers. ``turn_mask`` is the equivalent per-turn mask. Other input columns
    are dropped.

    Conversations longer than ``max_turns`` are split into consecutive parts of that size, numbered from 0, to bound
    the size of rows and tasks. A part's participants are its speakers. The ``system`` speaker keeps its own header and
    is not a participant, so a part with only system turns produces no rows.

    Input rows are deduplicated. Null turn numbers sort last, and ties are broken by a hash of the speaker and text.
    A null speaker becomes ``unknown``, and turns with a null conversation id form one conversation. Template markers
    inside a text or speaker name are escaped by inserting a space, which prevents injection of fake turns.
    """
    speaker = F.coalesce(column(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER))
    cleaned_df = turns_df.select(
        F.struct(column(conversation_col).alias("id")).alias("conversation"),
        F.coalesce(column(turn_col).cast("long"), F.lit(_LAST_TURN)).alias("turn"),
        speaker.alias("speaker"),
        text_or_empty(text_col).alias("content"),
    ).withColumn("tie", F.xxhash64("speaker", "content"))
    conversations_df = (
        _with_parts(cleaned_df, max_turns)
        .groupBy("conversation", "part")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("turn", "tie", "speaker", "content"))
            ).alias("turns")
        )
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    per_participant_df = conversations_df.withColumn(
        "participant", F.explode(participants)
    )
    messages = F.transform(
        "turns", lambda turn: _render_message(turn, F.col("participant"), template)
    )
    return with_struct_fields(
        per_participant_df, F.struct(messages.alias("messages"))
    ).select(
        F.col("conversation.id").alias(conversation_col),
        "part",
        "participant",
        F.array_join(
            F.transform(
                "messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))
            ),
            "",
        ).alias("text"),
        _compute_loss_spans(F.col("messages")).alias("loss_spans"),
        F.col("messages.trained").alias("turn_mask"),
    )


def _with_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add the ``part`` column. Only turns of long conversations are ranked, with their text projected out."""
    counts_df = turns_df.groupBy("conversation").count()
    long_df = materialize(
        counts_df.filter(F.col("count") > max_turns).select("conversation"),
        "long-conversations",
    )
    if long_df.isEmpty():
        return turns_df.withColumn("part", F.lit(0))
    keys = ["conversation", "turn", "tie"]
    buckets = {
        f"{name}_{bits}": F.shiftright(name, bits)
        for name, bits in (("turn", 32), ("turn", 16), ("tie", 48))
    }
    distinct_df = (
        lookup(turns_df.select(*keys), long_df, ["conversation"])
        .distinct()
        .withColumns(buckets | {"amount": F.lit(1)})
    )
    ranked_df = exclusive_running_totals(
        materialize(distinct_df, "turns"),
        keys[0],
        ["turn_32", "turn_16", "turn", "tie_48", "tie"],
    )
    parts_df = ranked_df.select(
        *keys, F.floor(F.col("before") / max_turns).cast("int").alias("part")
    ).filter("part > 0")
    return lookup(turns_df, parts_df, keys, "left").fillna(0, "part")


def _render_message(
    turn: Column, participant: Column, template: ChatTemplate
) -> Column:
    """Render a turn from the given participant's perspective."""
    speaker = turn["speaker"]
    is_assistant = turn["speaker"] == participant
    name = _sanitize_special_tokens(F.regexp_replace(speaker, r"\s+", "_"), template)
    header = (
        F.when(is_assistant, template.assistant_header)
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit(template.user_header_prefix), name))
    )
    return F.struct(
        F.concat(F.lit(template.start), header, F.lit("\n")).alias("head"),
        F.concat(
            _sanitize_special_tokens(turn["content"], template), F.lit(template.end)
        ).alias("body"),
        is_assistant.alias("trained"),
    )


def _sanitize_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for marker in filter(None, (template.start, template.end)):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return text


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + F.length(message["head"])
        end = start + F.length(message["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("offset"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("offset"), F.array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return F.aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])
