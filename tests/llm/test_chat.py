"""Example-based and round-trip tests for chat formatting. All turns are synthetic."""

import hashlib
import random
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from creditloom.llm.chat import (
    BYTES_PER_TURN,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from creditloom.llm.chat_audit import audit_conversations
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, physical_plan, rows_of

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_adjacent_same_role_turns_and_masks_only_assistant_text(spark):
    turns = [(1, 2, "assistant", "é"), (1, 3, "assistant", "b\\n")]
    turns += [(1, 0, "user", "hi <|im_end|>")]
    formatted = format_conversations(make_df(spark, TURN_SCHEMA, turns))
    (row,) = formatted.collect()
    assert row.formatted == (
        "<|im_start|>user\nhi <\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\né<|im_sep|>b\\n<|im_end|>\n"
    )
    assert row.n_messages == 2
    data = row.formatted.encode()
    assert [data[start:][:length].decode() for start, length in row.loss_mask] == [
        "é",
        "b\\n",
    ]
    assert "Python" not in physical_plan(formatted)


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(2)
    tokens = [
        "<",
        "|",
        ">",
        "\\",
        "\n",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<|im_start|>",
        "$1",
        "😀",
    ]
    roles = ["user", "assistant", "assistant", "assistant\n", "<|im_end|>", "a b+%", ""]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(tokens, k=rng.randrange(6))))
            for _ in range(rng.randint(1, 9))
        ]
        for conv_id in range(150)
    }
    rows = [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    text = F.col("formatted")
    mask = F.col("loss_mask")
    formatted = format_conversations(
        make_df(spark, TURN_SCHEMA, rng.sample(rows, len(rows)))
    )
    parsed = formatted.select(
        "conv_id", parse_turns(text), extract_loss_text(text, mask)
    )
    assert set(rows_of(parsed)) == {
        (
            conv_id,
            tuple(turns),
            "".join(content for role, content in turns if role == "assistant"),
        )
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "<\\\\|" * 50_000
    rows = [
        (None, None, "assistant", long_text),
        (None, 5, None, None),
        (None, 0, "user", "b"),
    ]
    rows += [(None, 0, "user", "a"), (None, 0, "user", "a")]
    turns = with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows))
    audit = audit_conversations(format_conversations(turns))
    transcript = f"user\na\nuser\na\nuser\nb\n\n\nassistant\n{long_text}\n"
    assert audit.first()[:5] == (
        None,
        5,
        sha256(transcript),
        len(long_text),
        sha256(long_text),
    )


def test_splits_oversized_conversation_into_parts(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(2500)
    ]
    parts = format_conversations(make_df(spark, TURN_SCHEMA, rows))
    assert set(rows_of(parts, "part", "n_messages")) == {(0, 1024), (1, 1024), (2, 452)}
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    assert audit_conversations(parts).first()[:3] == (1, 2500, sha256(transcript))


@pytest.mark.parametrize("turn", [7, None])
def test_part_size_is_bounded_when_turn_numbers_are_identical(spark, turn):
    rows = [(1, turn, "assistant", f"{n // 2:04}") for n in range(2500)]
    other_rows = [(conv_id, 0, "user", "hi") for conv_id in range(2, 50)]
    parts = format_conversations(make_df(spark, TURN_SCHEMA, rows[::-1] + other_rows))
    n_turns = F.size(parse_turns(F.col("formatted"), F.col("open_role")))
    sizes = parts.filter("conv_id = 1").select("part", n_turns, "n_messages")
    assert set(rows_of(sizes)) == {(0, 1024, 1), (1, 1024, 0), (2, 452, 0)}
    audits = {row.conv_id: row for row in audit_conversations(parts).collect()}
    assert len(audits) == 49 and audits[1].loss_sha256 == sha256(
        "".join(row[3] for row in rows)
    )


@pytest.mark.parametrize("turns_per_part", [1, 3, 1024])
def test_concatenated_output_is_independent_of_part_size(spark, turns_per_part):
    rng, rows, expected = random.Random(4), [], {}
    for conv_id, n_turns in ((None, 400), *enumerate(range(1, 12))):
        roles = rng.choices(["user", "assistant", ""], k=n_turns)
        texts = rng.choices(["", "<", "hi\n"], k=n_turns)
        turns = [
            (conv_id, n, *role_and_text)
            for n, role_and_text in enumerate(zip(roles, texts))
        ]
        rows += turns
        expected[conv_id] = "".join(
            f"<|im_start|>{role}\n{'<|im_sep|>'.join(turn[3] for turn in group)}<|im_end|>\n"
            for role, group in groupby(turns, itemgetter(2))
        )
    parts = format_conversations(
        make_df(spark, TURN_SCHEMA, rows), turns_per_part=turns_per_part
    )
    concatenated = dict.fromkeys(expected, "")
    for part in parts.orderBy("part").collect():
        concatenated[part.conv_id] += part.formatted
    assert concatenated == expected
    for audit in audit_conversations(parts).collect():
        transcript = "".join(
            f"{role}\n{text}\n" for cid, _, role, text in rows if cid == audit.conv_id
        )
        assert audit.turns_sha256 == sha256(transcript)
        assert audit.n_messages == expected[audit.conv_id].count("<|im_start|>")


def test_merges_turns_with_non_consecutive_numbers(spark):
    rows = [(1, turn, "user", "hi") for turn in (-5, 1023, 1024, 10**12, None)]
    parts = format_conversations(make_df(spark, TURN_SCHEMA, rows))
    assert set(rows_of(parts, "part", "n_messages")) == {(0, 1)}


def test_long_turns_reduce_turns_per_part(spark):
    rows = [(1, turn, "assistant", "é" * BYTES_PER_TURN) for turn in range(5)]
    parts = format_conversations(make_df(spark, TURN_SCHEMA, rows), turns_per_part=4)
    assert set(rows_of(parts.select("part", F.size("loss_mask")))) == {
        (0, 2),
        (1, 2),
        (2, 1),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(make_df(spark, TURN_SCHEMA, []))
        ).count()
        == 0
    )
