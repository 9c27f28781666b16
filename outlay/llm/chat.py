"""Format conversations as training text and parse them back, using only Spark expressions.

Consecutive turns with the same role are merged into one message::

    <turn>user<text>Hello<text>Are you there?</turn>
    <turn>assistant<text>Yes.</turn>

If a role or text contains one of the three markers, it is escaped with a backslash after the
``<``. Already escaped markers get an additional backslash. This prevents turn injection, is fully
reversible, and leaves all other text unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from outlay.llm.expressions import (
    prevent_inlining,
    let,
    running_sums,
    substrings,
    text_or_empty,
)
from outlay.plans.joins import lookup

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"

_MARKER_TAIL = r"\\*(?:/?turn|text)>"


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_part: int = 512
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as training text.

    Returns ``(conv_id, part, is_whole, formatted, loss_spans)``. ``loss_spans`` holds the
    zero-based ``(start, end)`` code point offsets of the texts from ``loss_role``. Conversations
    are split into self-contained parts by ``floor(turn / turns_per_part)``, so long ones are
    distributed across tasks. ``is_whole`` is true for single-part conversations.

    Null roles and texts are treated as empty. Rows with duplicate turn numbers are all kept,
    ordered by role and text. Rows with a null turn form a final part with a null part number.
    Rows with a null id are treated as one conversation.
    """
    record = struct(
        "turn", coalesce("role", lit("")).alias("role"), text_or_empty().alias("text")
    )
    part = floor(col("turn") / turns_per_part).alias("part")
    by_part = turns.select("conv_id", part, record.alias("said")).groupBy(
        "conv_id", "part"
    )
    multipart = (
        by_part.count()
        .groupBy("conv_id")
        .agg(count("*").alias("parts"))
        .filter("parts > 1")
    )
    sorted_turns = by_part.agg(sort_array(collect_list("said")).alias("turns"))
    parts = lookup(sorted_turns, multipart, ["conv_id"])
    segments = transform(
        _merge_turns(col("turns")),
        lambda message: _message_segments(message, loss_role),
    )
    return parts.withColumn("pieces", prevent_inlining(flatten(segments))).select(
        "conv_id",
        "part",
        col("parts").isNull().alias("is_whole"),
        array_join("pieces.text", "").alias("formatted"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted part back into its array of ``(role, text)`` turns."""

    def to_turns(fields: Column) -> Column:
        role = unescape(substr(fields[0], lit(len(OPEN) + 1))).alias("role")
        texts = F.slice(fields, 2, size(fields))
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    messages = split(formatted, CLOSE)
    return flatten(
        transform(messages, lambda message: let(split(message, TEXT), to_turns))
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the texts covered by the loss mask."""
    return array_join(transform(substrings(formatted, loss_spans), unescape), "")


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Parse the formatted parts and compute counts and checksums for each conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. SHA-256 needs
    its input in order, so the parts of a multipart conversation are collected into one row. For
    single-part conversations, only the digests are shuffled.
    """

    def hash_if_whole(text: Column) -> Column:
        return when(col("is_whole"), sha2(text, 256)).otherwise(text)

    def finalize_digest(field_name: str) -> Column:
        concatenated = array_join(sort_array(collect_list("texts"))[field_name], "")
        return when(F.max("is_whole"), concatenated).otherwise(sha2(concatenated, 256))

    formatted, eol = col("formatted"), lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], eol, turn["text"], eol)
    )
    texts = struct(
        col("part").isNull(),
        "part",
        hash_if_whole(array_join(lines, "")).alias("transcript"),
        hash_if_whole(col("loss")).alias("loss"),
    )
    return (
        parts.withColumn("turns", prevent_inlining(parse_turns(formatted)))
        .withColumn(
            "loss", prevent_inlining(extract_loss_text(formatted, col("loss_spans")))
        )
        .withColumn("texts", texts)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            finalize_digest("transcript").alias("turns_sha256"),
            F.sum(length("loss")).alias("loss_chars"),
            finalize_digest("loss").alias("loss_sha256"),
            F.sum(length(formatted)).alias("formatted_chars"),
        )
    )


def escape(text: Column) -> Column:
    """Escape all chat template markers in ``text``."""
    return regexp_replace(text, f"<({_MARKER_TAIL})", r"<\\$1")


def unescape(text: Column) -> Column:
    """Restore text that was escaped with :func:`escape`."""
    return regexp_replace(text, rf"<\\({_MARKER_TAIL})", "<$1")


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into ``(role, texts)`` messages."""

    def make_message(role: Column, texts: Column) -> Column:
        return struct(role.alias("role"), texts.alias("texts"))

    def append_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        merged = make_message(turn["role"], array_append(last["texts"], turn["text"]))
        return when(
            last["role"] == turn["role"],
            array_append(F.slice(messages, 1, size(messages) - 1), merged),
        ).otherwise(
            array_append(messages, make_message(turn["role"], array(turn["text"])))
        )

    empty_messages = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(turns, empty_messages, append_turn)


def _message_segments(message: Column, loss_role: str) -> Column:
    """Render a message as an array of ``(text, in_loss)`` segments."""

    def segment(text: Column, in_loss: Column = lit(False)) -> Column:
        return array(struct(text.alias("text"), in_loss.alias("in_loss")))

    def render_text(text: Column) -> Column:
        return concat(
            segment(lit(TEXT)), segment(escape(text), message["role"] == loss_role)
        )

    header = concat(lit(OPEN), escape(message["role"]))
    body = flatten(transform(message["texts"], render_text))
    return concat(segment(header), body, segment(lit(CLOSE)))


def _loss_spans(segments: Column) -> Column:
    def to_spans(offsets: Column) -> Column:
        def to_span(segment: Column, i: Column) -> Column:
            bounds = struct(offsets[i].alias("start"), offsets[i + 1].alias("end"))
            return when(segment["in_loss"], bounds)

        return array_compact(transform(segments, to_span))

    return let(
        running_sums(transform(segments, lambda seg: length(seg["text"]))), to_spans
    )
