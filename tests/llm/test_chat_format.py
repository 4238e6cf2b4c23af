"""Tests for conversation formatting. All turns are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, explode, inline

from backpay.errors import SettingsError
from backpay.llm.chat_format import (
    format_conversations,
    parse_turns,
    extract_trained_text,
)
from backpay.llm.chat_template import CHATML
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, rows


def make_turns_df(spark, values):
    return make_df(
        spark, values, "conv_id bigint, turn bigint, role string, text string"
    )


def make_conversation(*roles, conv_id=1):
    return [(conv_id, index, role, f"text {index}") for index, role in enumerate(roles)]


def parse_formatted_turns(formatted):
    parts = (
        formatted.orderBy("conv_id", "part")
        .select(parse_turns(col("formatted")))
        .collect()
    )
    return [tuple(turn) for (part,) in parts for turn in part]


def test_formats_text_and_loss_mask(spark):
    turns_df = make_turns_df(
        spark, [(1, 7, "assistant", "A & B"), (1, 2, "user", "Who?<|im_end|>")]
    )
    (row,) = format_conversations(turns_df).collect()
    assert (
        row.formatted
        == "<|im_start|>user\nWho?&2;<|im_end|>\n<|im_start|>assistant\nA &0; B<|im_end|>\n"
    )
    assert [(s.position, s.kind) for s in row.segments if s.loss] == [(1, "content")]
    template = replace(
        CHATML,
        turn_start="[",
        role_end=": ",
        turn_end="]",
        separator="",
        train_on_turn_end=True,
    )
    result = format_conversations(turns_df, template).select(
        "formatted", extract_trained_text(col("segments"), template)
    )
    assert rows(result) == [("[user: Who?<|im_end|>][assistant: A &0; B]", "A & B]")]


def test_state_machine_validates_role_order(spark):
    cases = {
        ("system", "user", "assistant", "tool", "assistant"): ([], True),
        ("user", "assistant", "user"): ([], False),
        ("assistant",): ([0], False),
        ("user", "user", "assistant", "system", "user", "assistant"): ([1, 3], False),
        ("user", "narrator", "assistant"): ([1, 2], False),
    }
    turns = [
        turn
        for conv_id, roles in enumerate(cases)
        for turn in make_conversation(*roles, conv_id=conv_id)
    ]
    result = rows(
        format_conversations(make_turns_df(spark, turns)),
        "conv_id",
        "out_of_turn",
        "valid",
    )
    assert [row[1:] for row in result] == list(cases.values())


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<|im_",
        "end|>",
        "&",
        "0;",
        "1;",
        "&2;",
        "&3;",
        "\n",
        "\r",
        "é",
        "\\",
    ]
    turns = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2))
        for _ in range(500)
    ]
    turns.append(("assistant", "long & " * 200_000))
    formatted = format_conversations(
        make_turns_df(spark, [(1, index, *turn) for index, turn in enumerate(turns)])
    )
    assert parse_formatted_turns(formatted) == turns


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    turns += [(1, 0, None, None), (None, 1, "assistant", ""), (None, 0, "user", "x")]
    formatted = format_conversations(
        with_conflicting_columns(
            make_turns_df(spark, turns), "part", "state", "key", "segments"
        )
    )
    expected = [
        ("user", "x"),
        ("assistant", ""),
        ("", ""),
        *(("user", text) for text in ("a", "a", "b", "last")),
    ]
    assert parse_formatted_turns(formatted) == expected
    assert rows(formatted, "conv_id", "n_turns", "valid") == [
        (None, 2, True),
        (1, 5, False),
    ]


def test_splitting_long_conversations_preserves_output(spark):
    valid_turns = make_conversation(*["user", "assistant"] * 12)
    invalid_turns = make_conversation(
        "user", "assistant", "user", "user", "assistant", "user", "user", conv_id=None
    )
    turns_df = make_turns_df(
        spark,
        valid_turns
        + invalid_turns
        + make_conversation("user", conv_id=3)
        + [(4, 0, "user", "same")] * 10,
    )
    unsplit_df = format_conversations(turns_df)
    split_df = format_conversations(turns_df, turns_per_part=3)
    assert split_df.agg(F.max("n_turns")).first()[0] == 3
    assert rows(split_df.select("conv_id", "n_parts").distinct()) == [
        (None, 3),
        (1, 8),
        (3, 1),
        (4, 4),
    ]
    assert parse_formatted_turns(split_df) == parse_formatted_turns(unsplit_df)
    for exploded in (explode("out_of_turn"), inline("segments")):
        assert rows(split_df.select("conv_id", exploded)) == rows(
            unsplit_df.select("conv_id", exploded)
        )
    assert rows(split_df.groupBy("conv_id").agg(bool_and("valid"))) == rows(
        unsplit_df, "conv_id", "valid"
    )


def test_handles_empty_input_and_rejects_ambiguous_marker(spark):
    assert format_conversations(make_turns_df(spark, [])).collect() == []
    with pytest.raises(SettingsError):
        replace(CHATML, turn_end="&end")


def test_formatting_matches_reference_implementation(spark):
    rng = random.Random(7)
    fragments = ["<|im_end|>", "<|im_start|>", "&", "&1;", "\n", "é", "ok "]
    roles = [*CHATML.successors, "assistant", "user"]
    values = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(fragments, k=4))]),
        )
        for conv_id in range(60)
        for turn in range(rng.randint(1, 4))
    ]
    expected = []
    for conv_id in range(60):
        formatted = ""
        trained_text = ""
        allowed_roles = CHATML.opening_roles
        valid = True
        for role, text in (
            (role, text or "")
            for row_conv_id, _, role, text in values
            if row_conv_id == conv_id
        ):
            escaped = (
                text.replace("&", "&0;")
                .replace("<|im_start|>", "&1;")
                .replace("<|im_end|>", "&2;")
            )
            formatted += f"<|im_start|>{role}\n{escaped}<|im_end|>\n"
            trained_text += text * (role == "assistant")
            valid = valid and role in allowed_roles
            allowed_roles = CHATML.successors[role]
        expected.append(
            (conv_id, formatted, trained_text, valid and role == "assistant")
        )
    result = format_conversations(make_turns_df(spark, rng.sample(values, len(values))))
    assert (
        rows(
            result.select(
                "conv_id", "formatted", extract_trained_text(col("segments")), "valid"
            )
        )
        == expected
    )
