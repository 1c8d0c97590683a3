import random
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from harvestlens.llm.chat import (
    INSTRUCT,
    RoleFormat,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from harvestlens.llm.queries import conversation_digests, read_conversations
from tests.llm.brute_force import sha256
from tests.llm.corpus import read_table_rows


# All chat turns in this file are synthetic test data.
def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(dict.fromkeys(["turns", "segments", "valid"], lit("other")))


def test_segment_loss_flags_follow_template(spark):
    turns_df = make_turns_df(
        spark, [(1, 1, "assistant", "a </s>"), (1, 0, "user", "[INST] \\")]
    )
    example = format_conversations(turns_df).first()
    assert example.formatted == r"<s>[INST][\INST] \\[/INST][ANSWER]a <\/s></s>"
    assert [segment.text for segment in example.segments if segment.loss] == [
        r"a <\/s>"
    ]

    eos_loss_template = replace(
        INSTRUCT,
        roles={
            **INSTRUCT.roles,
            "assistant": RoleFormat("<|bot|>", "<|end|>", True, True),
        },
    )
    assert (
        format_conversations(turns_df, eos_loss_template)
        .select(extract_loss_text(col("segments")))
        .first()[0]
        == "a </s><|end|>"
    )


@pytest.mark.parametrize("part_turns", [2, 100])
def test_role_validation_reports_first_out_of_order_turn(spark, part_turns):
    invalid_at_by_roles = {
        ("user", "assistant"): None,
        ("system", "user", "assistant", "user", "assistant"): None,
        ("assistant", "user", "assistant"): 0,
        ("user", "user", "assistant"): 1,
        ("user", "assistant", "system", "user", "assistant"): 2,
        ("user", "assistant", "user"): 3,
        ("user", "tool", "assistant"): 1,
        (None,): 0,
    }
    rows = [
        (conv_id, turn, role, "hi")
        for conv_id, roles in enumerate(invalid_at_by_roles)
        for turn, role in enumerate(roles)
    ]
    actual = sorted(
        format_conversations(make_turns_df(spark, rows), part_turns=part_turns)
        .filter("part = 0")
        .collect()
    )
    assert [(row.valid, row.invalid_at) for row in actual] == [
        (position is None, position) for position in invalid_at_by_roles.values()
    ]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(0)
    fragments = [*INSTRUCT.markers, *"\\<>[]/s\n\r$é🙂", "INST", "SYS>>", "\\\\"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (
                rng.choice([*INSTRUCT.roles, make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(500)
    ]
    conversations.append([("assistant", "long </s>\n" * 100_000)])
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    examples_df = format_conversations(make_turns_df(spark, rows))
    actual = sorted(
        examples_df.select(
            "conv_id", parse_turns(col("formatted")), extract_loss_text(col("segments"))
        ).collect()
    )
    assert [list(map(tuple, row[1])) for row in actual] == conversations
    assert [row[2] for row in actual] == [
        "".join(text for role, text in messages if role == "assistant")
        for messages in conversations
    ]


def test_orders_nulls_ties_and_duplicate_rows_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        *[(None, 0, None, None)] * 2,
    ]
    actual = (
        format_conversations(make_turns_df(spark, rows))
        .select("conv_id", parse_turns(col("formatted")))
        .collect()
    )
    assert actual == [
        (None, [("", ""), ("", ""), ("user", "a"), ("user", "b"), ("user", "last")])
    ]
    assert format_conversations(make_turns_df(spark, [])).collect() == []


def test_concatenated_parts_match_unsplit_conversation(spark):
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], f"{turn} </s>")
        for conv_id in (1, None)
        for turn in range(40)
    ]
    rows += [
        (None, None, None, None),
        *[(None, 20, "user", "again")] * 9,
        (2, 0, "user", "short"),
    ]
    unsplit_by_id = {
        row.conv_id: row
        for row in format_conversations(make_turns_df(spark, rows)).collect()
    }
    actual = (
        format_conversations(make_turns_df(spark, rows), part_turns=7)
        .orderBy("conv_id", "part")
        .collect()
    )
    part_counts = {None: 8, 1: 6, 2: 1}
    assert [row[:3] for row in actual] == [
        (conv_id, part, num_parts)
        for conv_id, num_parts in part_counts.items()
        for part in range(num_parts)
    ]
    for conv_id, example in unsplit_by_id.items():
        parts = [row for row in actual if row.conv_id == conv_id]
        assert [
            segment for row in parts for segment in row.segments
        ] == example.segments
        assert {(row.valid, row.invalid_at) for row in parts} == {
            (example.valid, example.invalid_at)
        }


def test_report_hashes_multipart_conversation_as_a_whole(spark):
    messages = [(("user", "assistant")[turn % 2], f"{turn}\\") for turn in range(9000)]
    rows = [
        (1, 0, "user", "hi"),
        *((2, turn, *message) for turn, message in enumerate(messages)),
    ]
    short_row, long_row = sorted(
        conversation_digests(make_turns_df(spark, rows)).collect()
    )
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for _, text in messages[1::2])
    assert (
        short_row[:5] == (1, 1, sha256("user\nhi\n"), 0, sha256(""))
        and not short_row.valid
    )
    assert (
        long_row[:5] == (2, 9000, sha256(transcript), len(loss_text), sha256(loss_text))
        and long_row.valid
    )


@pytest.mark.parametrize("preamble", ["<", "<\\>", "[INST]", "[INST]!", "]["])
def test_rejects_ambiguous_template(preamble):
    with pytest.raises(ValueError):
        replace(INSTRUCT, preamble=preamble)


def test_report_round_trips_conversations_without_python_udfs(spark, medium_dir):
    rows = sorted(
        read_table_rows(medium_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    expected = []
    for conv_id, group in groupby(rows, lambda row: row[0]):
        messages = [row[2:] for row in group]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in messages))
        expected.append(
            (conv_id, len(messages), digest, len(loss_text), sha256(loss_text))
        )
    report_df = conversation_digests(read_conversations(spark, medium_dir))
    assert sorted(row[:5] for row in report_df.collect()) == expected
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()
