"""Test chat rendering against a plain Python reference. All speakers and turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import batched

import pytest
from pyspark.sql.functions import spark_partition_id

from quirework.llm.chat import ChatTemplate, render_speaker_views
from tests.archives import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    NO_COALESCE_SETTINGS,
    generate_text,
    with_conflicting_columns,
)
from tests.plans import (
    KEYLESS_JOIN_OPERATORS,
    PYTHON_OPERATORS,
    get_query_plan,
    find_operators_in_plans,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_rendering(rows: list[tuple], turns_per_part: int) -> list[tuple]:
    conversations = {}
    for conv_id, turn, role, text in rows:
        speaker, text = (role or "").strip(" ") or "unknown", text or ""
        sort_key = (
            turn is None,
            turn or 0,
            speaker,
            hashlib.md5(text.encode()).hexdigest(),
        )
        conversations.setdefault(conv_id, []).append((sort_key, speaker, text))
    rendered = []
    for conv_id, turns in conversations.items():
        for assistant in {speaker for _, speaker, _ in turns} - {"system"}:
            for part_index, part in enumerate(batched(sorted(turns), turns_per_part)):
                dialogue, mask = "", []
                for _, speaker, text in part:
                    user_role = f"user name={speaker.replace(' ', '_')}"
                    role = {assistant: "assistant", "system": "system"}.get(
                        speaker, user_role
                    )
                    dialogue += f"<|im_start|>{role}\n"
                    if speaker == assistant:
                        mask.append((len(dialogue), len(f"{dialogue}{text}<|im_end|>")))
                    dialogue += f"{text}<|im_end|>\n"
                rendered.append(
                    (conv_id, assistant, part_index, len(part), dialogue, mask)
                )
    return rendered


def test_renders_each_speaker_as_assistant(spark):
    rows = [
        (1, 2, "Bo", "Hi <<forged>>"),
        (1, 0, "system", "Be kind"),
        (1, 1, "Al\nB", "𝔄?"),
    ]
    result = render_speaker_views(
        make_df(spark, TURNS_SCHEMA, rows), ChatTemplate("<<", ">>")
    ).collect()
    assert {row.speaker: row.text for row in result} == {
        "Al\nB": "<<system\nBe kind>>\n<<assistant\n𝔄?>>\n<<user name=Bo\nHi < <forged> >>>\n",
        "Bo": "<<system\nBe kind>>\n<<user name=Al_B\n𝔄?>>\n<<assistant\nHi < <forged> >>>\n",
    }
    masked_spans = {
        row.speaker: [row.text[start:end] for start, end in row.mask] for row in result
    }
    assert masked_spans == {"Al\nB": ["𝔄?>>"], "Bo": ["Hi < <forged> >>>"]}


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_renders_edge_case_turns_and_skewed_conversations(
    spark, request, written_plans, limits
):
    if limits:
        request.getfixturevalue(limits)
        request.getfixturevalue("configure")(NO_COALESCE_SETTINGS)
    rng = random.Random(0)
    roles = ["user", "assistant", "system", "Cy Fir", " Di", "", None]
    rows = [
        (
            rng.choice([7] * 30 + [None] * 4 + list(range(40))),
            rng.choice([None, *range(-2, 30)]),
            rng.choice(roles),
            rng.choice([None, "", generate_text(rng, 5), generate_text(rng, 9)]),
        )
        for _ in range(400)
    ]
    rows += rows[:20] + [
        (100, 0, "system", "Alone"),
        (101, 0, "user", generate_text(rng, 50_000)),
    ]
    result_df = render_speaker_views(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows)), turns_per_part=8
    )
    assert_rows(result_df, reference_rendering(rows, 8))
    assert (
        find_operators_in_plans(
            PYTHON_OPERATORS + KEYLESS_JOIN_OPERATORS,
            [*written_plans, get_query_plan(result_df)],
        )
        == []
    )
    if limits:
        hot_key_df = result_df.withColumn("task", spark_partition_id()).filter(
            "conv_id = 7"
        )
        assert hot_key_df.select("task").distinct().count() > 3


def test_empty_input_returns_no_rows(spark):
    assert render_speaker_views(make_df(spark, TURNS_SCHEMA, [])).collect() == []
