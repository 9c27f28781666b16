import random
from hashlib import sha256

from pyspark.sql.functions import lit

from outlay.llm.chat import audit_conversations, format_conversations
from tests.builders import table
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, generate_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# All conversations in this file are synthetic test data.
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<",
    "\\",
    "/turn>",
    "turn>",
    "text>",
    "\n",
    "$1",
    "🎉",
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    turns = [
        (1, 3, "assistant", "</turn>"),
        (1, 0, "user", "Hi 🎉"),
        (1, 2, "assistant", "Yes."),
        (1, 1, "user", "There?"),
    ]
    conflicting_columns = dict.fromkeys(
        ["part", "turns", "pieces", "formatted"], lit("mine")
    )
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, turns).withColumns(conflicting_columns)
    )
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<turn>user<text>Hi 🎉<text>There?</turn>\n"
        "<turn>assistant<text>Yes.<text><\\/turn></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Yes.",
        "<\\/turn>",
    ]
    assert "Python" not in get_physical_plan(formatted_df)


def test_round_trip_preserves_turns_with_adversarial_input(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=8)) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, generate_text(50_000, 1)]
    roles = ["user", "assistant", "assistant", None, "<text>\n"]
    turns = [
        (rng.choice([None, 1, 2, 3]), rng.choice([None, *range(-9, 60)]), role, text)
        for text, role in zip(texts, rng.choices(roles, k=len(texts)))
    ]
    turns += [*turns[:20], (4, 0, "user", "unanswered")]
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, turns).repartition(4), turns_per_part=16
    )

    expected = {}
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = [turn[1:] for turn in turns if turn[0] == conv_id]
        sorted_turns = sorted(
            (n is None, n or 0, role or "", text or "") for n, role, text in conv_turns
        )
        role_text_pairs = [turn[2:] for turn in sorted_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in role_text_pairs)
        loss_text = "".join(
            text for role, text in role_text_pairs if role == "assistant"
        )
        expected[conv_id] = (
            len(role_text_pairs),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )
    assert {
        row[0]: row[1:5] for row in audit_conversations(formatted_df).collect()
    } == expected


def test_splits_long_conversation_into_bounded_parts(spark):
    turns = spark.range(5000).selectExpr(
        "1 conv_id", "id turn", "'assistant' role", "'ok' text"
    )
    part_sizes = [len(row.loss_spans) for row in format_conversations(turns).collect()]
    assert (sum(part_sizes), max(part_sizes)) == (5000, 512)


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(
        format_conversations(table(spark, TURNS_SCHEMA, []))
    ).isEmpty()
