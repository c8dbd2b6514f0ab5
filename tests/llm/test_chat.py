"""Tests for chat layout normalization and the chat template. All conversations are synthetic."""

import hashlib
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from starhash.llm.chat_layouts import normalize_turns, parse_json_turns
from starhash.llm.chat_template import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
)
from tests.support import make_df, get_query_plan, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, prompt string, part int, head string"
EXPECTED_TURNS = [(0, "user", "Q"), (1, "assistant", "A")]
USER_MESSAGE = {"role": "user", "content": "Q"}
RECORD_CASES = [
    (
        "messages",
        {"messages": [USER_MESSAGE, {"content": "A", "role": "assistant", "x": 1}]},
        EXPECTED_TURNS,
    ),
    (
        "speakers",
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        EXPECTED_TURNS,
    ),
    (
        "request_log",
        {
            "request": {"messages": [USER_MESSAGE]},
            "response": {"message": {"content": "A"}},
        },
        EXPECTED_TURNS,
    ),
    (
        "prompt_completion",
        {"completion": "A", "prompt": "Q", "meta": {"a": [1]}},
        EXPECTED_TURNS,
    ),
    (
        "prompt_response",
        {"prompt": "Q", "response": "A", "text": "stray"},
        EXPECTED_TURNS,
    ),
    (
        "instruction_output",
        {"instruction": "Q", "input": "", "output": "A"},
        EXPECTED_TURNS,
    ),
    (
        "instruction_response",
        {"system": "S", "instruction": "Q", "context": "C", "response": 42},
        [(0, "system", "S"), (1, "user", "Q\n\nC"), (2, "assistant", "42")],
    ),
    ("turn_rows", {"turn": 4, "role": "tool", "text": "T"}, [(4, "tool", "T")]),
    (None, {"prompt": "Q", "completion": None}, [(None, None, None)]),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_parses_mixed_json_records_into_canonical_turns(spark):
    lines = [json.dumps(record) for _, record, _ in RECORD_CASES] + ["{broken", None]
    turns_df = parse_json_turns(
        make_df(spark, list(enumerate(lines)), "conv_id long, raw string"), "raw"
    )
    expected = [
        (conv_id, *turn, layout)
        for conv_id, (layout, _, turns) in enumerate(RECORD_CASES)
        for turn in turns
    ]
    assert collect_sorted_rows(turns_df) == expected + [
        (len(RECORD_CASES) + i, *[None] * 4) for i in range(2)
    ]


def test_normalize_turns_infers_layout_from_schema(spark):
    schema = "conv_id long, messages array<struct<role: string, content: string>>, text string"
    rows = [
        (1, [{"role": "human", "content": None}, None], "stray"),
        (2, None, None),
        (3, [], ""),
    ]
    turns_df = normalize_turns(make_df(spark, rows, schema))
    assert collect_sorted_rows(turns_df) == [(1, 0, "user", ""), (1, 1, "", "")]
    with pytest.raises(ValueError, match="No chat layout"):
        normalize_turns(make_df(spark, [], "conv_id long, prompt string"))


def test_template_adds_markers_escapes_content_and_computes_loss_spans(spark):
    turns_df = make_df(
        spark, [(1, 1, "assistant", "😀</s>\\"), (1, 0, "user", "[INST]")], TURNS_SCHEMA
    )
    for template, loss_suffix in [
        (ChatTemplate(), ""),
        (ChatTemplate(learn_closing=True), "</s>"),
    ]:
        (row,) = format_conversations(turns_df, template).collect()
        expected = (
            r"<s>[INST]user[/INST][\INST]</s><s>[INST]assistant[/INST]😀<\/s>\\</s>"
        )
        assert row.formatted == expected
        assert [expected[start:end] for start, end in row.loss_spans] == [
            rf"😀<\/s>\\{loss_suffix}"
        ]


def test_round_trip_preserves_adversarial_and_edge_case_turns(spark):
    rng = random.Random(1)
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<",
        "/s>",
        "[",
        "\\",
        "\n",
        "$1",
        "é😀",
        " ",
    ]

    def random_text() -> str | None:
        return rng.choice([None, "", *["".join(rng.choices(fragments, k=6))] * 4])

    turn_numbers = [None, *range(-3, 20)]
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(["assistant", random_text()]),
            random_text(),
        )
        for conv_id in rng.choices([None, *range(30)], k=400)
    ]
    rows += [
        *rows[:20],
        (99, 0, "assistant", "long\\" * 200_000),
        (98, 0, "user", "alone"),
    ]
    formatted_df = format_conversations(
        normalize_turns(make_df(spark, rows, TURNS_SCHEMA)), part_turns=4
    )
    audit_df = audit_conversations(formatted_df)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(audit_df))
    assert audit_df.count() == len({row[0] for row in rows})
    for conv_id, *metrics, _ in audit_df.collect():
        turns = [
            (99 if n is None else n, r or "", t or "")
            for c, n, r, t in rows
            if c == conv_id
        ]
        transcript = "".join(
            f"{role}\n{content}\n" for _, role, content in sorted(turns)
        )
        loss_text = "".join(
            content for _, role, content in sorted(turns) if role == "assistant"
        )
        assert metrics == [
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        ]


def test_long_conversation_is_split_into_bounded_parts(spark):
    turns_df = spark.range(5000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' role", "'hi' text"
    )
    parts_df = format_conversations(turns_df)
    assert tuple(parts_df.agg(F.count("*"), F.max(F.length("formatted"))).first()) == (
        20,
        256 * 26,
    )


def test_handles_empty_input_and_rejects_ambiguous_template(spark):
    turns_df = normalize_turns(make_df(spark, [], TURNS_SCHEMA))
    assert audit_conversations(format_conversations(turns_df)).collect() == []
    with pytest.raises(ValueError):
        ChatTemplate(closing="##", controls=("##", "[/INST]"))
