"""Convert a multi-speaker conversation into one training example per speaker.

The target speaker is rendered as the assistant and the others as named users. The loss mask covers
only the assistant's turns. Implemented entirely with Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from quirework.operators.joins import LookupTable
from quirework.operators.ranking import with_running_totals

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, a role line, the text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape template markers in ``text`` by inserting a space, to prevent turn injection."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def rendered(self, turn: Column, assistant: Column) -> Column:
        """Render a turn as a struct of ``header``, ``body`` and ``own`` (true for the assistant)."""
        speaker = turn["speaker"]
        name = regexp_replace(self.defused(speaker), r"\s+", "_")
        role = (
            when(speaker == assistant, "assistant")
            .when(speaker == SYSTEM_ROLE, SYSTEM_ROLE)
            .otherwise(concat(lit("user name="), name))
        )
        return struct(
            concat(lit(self.opening), role, lit("\n")).alias("header"),
            concat(self.defused(turn["text"]), lit(self.closing + "\n")).alias("body"),
            (speaker == assistant).alias("own"),
        )


def render_speaker_views(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 128
) -> DataFrame:
    """Render each conversation once per non-system ``speaker``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, where the role identifies the
    speaker. Each output row is one ``part`` of at most ``turns_per_part`` turns. Parts are numbered
    from 0, and concatenating their ``text`` in order gives the full conversation. ``mask`` is the
    loss mask: zero-based ``[start, end)`` character spans covering the speaker's text and closing
    markers.

    Null text is treated as empty, a null or blank role becomes "unknown", and rows with a null id
    form one conversation. Null turn numbers sort last; ties are broken by speaker and then by the
    MD5 of the text. Rows are not deduplicated. Conversations with only system turns are dropped.
    """
    normalized_turns = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(nullif(trim("role"), lit("")), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    ).withColumn("digest", md5("text"))

    turn_counts = normalized_turns.groupBy("conversation").agg(count("*").alias("size"))
    long_conversations = LookupTable(
        turn_counts.filter(col("size") > turns_per_part), ["conversation"], uses="size"
    )
    turns_with_size = long_conversations.attach(normalized_turns, "left")
    views = _build_single_part_views(
        turns_with_size.filter(col("size").isNull())
    ).unionByName(
        _build_multipart_views(
            long_conversations.attach(normalized_turns), turns_per_part
        )
    )
    return _render_views(views.filter(col("speaker") != SYSTEM_ROLE), template)


_TURN_ORDER = ("unnumbered", "turn", "speaker", "digest")


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct(*_TURN_ORDER, "text"))).alias("turns")


def _build_single_part_views(turns: DataFrame) -> DataFrame:
    """Aggregate each single-part conversation into one row, then explode it by speaker."""
    conversations = turns.groupBy("conversation").agg(_collect_sorted_turns())
    speakers = explode(array_distinct("turns.speaker"))
    return conversations.withColumn("speaker", speakers).withColumn(
        "part", lit(0).cast("bigint")
    )


def _build_multipart_views(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations using distributed row numbering; join each part to all speakers."""
    numbered = with_running_totals(turns, _TURN_ORDER, ["conversation"], place=lit(1))
    part = floor((col("place") - 1) / turns_per_part).alias("part")
    parts = numbered.groupBy("conversation", part).agg(_collect_sorted_turns())
    last_part = floor((col("size") - 1) / turns_per_part)
    speakers = turns.select("conversation", "speaker", "size").distinct()
    speaker_parts = speakers.withColumn(
        "part", explode(sequence(lit(0), last_part))
    ).drop("size")
    return parts.join(speaker_parts, ["conversation", "part"])


def _render_views(views: DataFrame, template: ChatTemplate) -> DataFrame:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + length(turn["header"])
        next_offset = start + length(turn["body"])
        span = struct(start.alias("start"), (next_offset - 1).alias("end"))
        spans = when(turn["own"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(next_offset.alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("at"), empty_spans.alias("spans"))
    rendered = transform("turns", lambda turn: template.rendered(turn, col("speaker")))
    texts = transform("rendered", lambda turn: concat(turn["header"], turn["body"]))
    return views.withColumn("rendered", rendered).select(
        "conversation.conv_id",
        "speaker",
        "part",
        size("rendered").alias("n_turns"),
        array_join(texts, "").alias("text"),
        aggregate("rendered", initial_state, accumulate_spans)["spans"].alias("mask"),
    )
