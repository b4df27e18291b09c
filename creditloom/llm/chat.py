"""Spark expressions to format conversations as training text with a loss mask and parse them back.

A message is `<|im_start|>role\\ntext<|im_end|>\\n`. Consecutive turns with the same role are merged
into one message, with their texts separated by `<|im_sep|>`. To prevent special-token injection,
an extra backslash is inserted wherever `<` is followed by zero or more backslashes and then `|`.
All other text is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.corpus import let, null_to_empty
from creditloom.operators.sequences import look_back, nearest, total
from creditloom.operators.skew import HotKeys, find_hot_keys

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# When sizing parts, a long turn counts as one turn per this many bytes.
BYTES_PER_TURN = 2**14

# Hot conversations are split across tasks by turn number, role and a text prefix of this length.
_HEADER_CHARS = 64

_TURN_ORDER_COLUMNS = ("lacks_turn", "turn", "role")
_MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"


def escape(text: Column) -> Column:
    """Escape the text so that it contains no `<|`. Reversed by `unescape`."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render `turns` (`conv_id`, `turn`, `role`, `text`) as one row per conversation and `part`.

    Each row has `n_messages` (the number of messages that start in it), the `formatted` text and a
    `loss_mask`: the spans (`start`, `length`, in UTF-8 bytes) covering text from `trained_roles`.

    Parts exist only to avoid collecting a very long conversation into one row; most conversations
    have just part 0. A new part starts every `turns_per_part` turns, or sooner if they are long.
    Concatenating the parts in order gives the same text regardless of the split points, so a
    message can span parts. In later parts, `open_role` is the role of the preceding message.

    A null text or role is treated as empty. Turns with the same number are ordered by role and
    text, duplicate rows are kept, and null turn numbers sort last. Turns with a null `conv_id` form
    one conversation. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    normalized_turns = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("lacks_turn"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.url_encode(null_to_empty("role")).alias("role"),
        null_to_empty("text").alias("text"),
    )
    encoded_roles = [F.url_encode(F.lit(role)) for role in trained_roles]
    messages = F.col("messages")

    def aggregate_parts(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        ordered_turns = F.sort_array(
            F.collect_list(F.struct(*_TURN_ORDER_COLUMNS, "text"))
        )
        parts = _assign_parts(df, hot_keys, turns_per_part).groupBy("conv_id", "part")
        return parts.agg(
            _merge_turns(ordered_turns).alias("messages"),
            F.min_by("previous_role", "before").alias("open_role"),
            F.max("is_last").alias("is_last"),
        )

    is_continuation = messages[0].role.eqNullSafe(F.col("open_role"))

    def render_message(message: Column, index: Column) -> Column:
        header = F.concat(F.lit(START), message.role, F.lit("\n"))
        prefix = (
            F.when((index == 0) & is_continuation, SEPARATOR)
            .when((index == 0) & F.col("open_role").isNull(), header)
            .otherwise(F.concat(F.lit(END), header))
        )
        suffix = F.when(
            F.col("is_last") & (index + 1 == F.size(messages)), END
        ).otherwise("")
        return _render_message_segments(message, prefix, suffix, encoded_roles)

    return (
        find_hot_keys(normalized_turns, ["conv_id"])
        .apart(normalized_turns, aggregate_parts, store_hot_rows=True)
        .select(
            "conv_id",
            "part",
            (F.size(messages) - is_continuation.cast("int")).alias("n_messages"),
            F.flatten(F.transform(messages, render_message)).alias("pieces"),
            F.url_decode("open_role").alias("open_role"),
        )
        .select(
            "conv_id",
            "part",
            "n_messages",
            F.concat_ws("", "pieces.text").alias("formatted"),
            _build_loss_mask(F.col("pieces")).alias("loss_mask"),
            "open_role",
        )
    )


def _assign_parts(
    turns: DataFrame, hot_keys: HotKeys, turns_per_part: int
) -> DataFrame:
    """Add `before` (the total weight of preceding turns), `part`, `previous_role` and `is_last`."""
    weight = F.greatest(F.ceil(F.octet_length("text") / BYTES_PER_TURN), F.lit(1))
    order_by = [*_TURN_ORDER_COLUMNS, "text"]
    aggregates = {"before": total(weight), "previous_role": nearest("role")}
    if hot_keys:
        total_weights = turns.groupBy(F.col("conv_id").alias("hot_id")).agg(
            F.sum(weight).alias("in_all")
        )
        turns = turns.withColumn("opening", F.substring("text", 1, _HEADER_CHARS))
        slices = find_hot_keys(turns, ["conv_id"], [*_TURN_ORDER_COLUMNS, "opening"])
        # Safe to broadcast: one row per hot conversation, and `find_hot_keys` caps their number.
        with_totals = look_back(turns, ["conv_id"], order_by, aggregates, slices).join(
            F.broadcast(total_weights), F.col("conv_id").eqNullSafe(F.col("hot_id"))
        )
    else:
        conversation_weight = F.sum(weight).over(Window.partitionBy("conv_id"))
        with_totals = look_back(
            turns, ["conv_id"], order_by, aggregates, hot_keys
        ).withColumn("in_all", conversation_weight)
    preceding_weight = F.coalesce("before", F.lit(0))
    part = F.call_function("div", preceding_weight, F.lit(turns_per_part))
    return with_totals.withColumns(
        {
            "before": preceding_weight,
            "part": part,
            "is_last": preceding_weight + weight == F.col("in_all"),
        }
    )


def _merge_turns(ordered_turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return F.array(F.struct(turn.role.alias("role"), texts.alias("texts")))

        last_message = F.try_element_at(messages, F.lit(-1))
        text = F.array(escape(turn.text))
        preceding = F.slice(messages, 1, F.size(messages) - 1)
        return F.when(
            last_message.role == turn.role,
            F.concat(preceding, build_message(F.concat(last_message.texts, text))),
        ).otherwise(F.concat(messages, build_message(text)))

    return F.aggregate(ordered_turns, F.array().cast(_MESSAGES_SCHEMA), append_turn)


def _render_message_segments(
    message: Column, prefix: Column, suffix: Column, trained_roles: Sequence[Column]
) -> Column:
    """Render a message as text segments, each flagged with whether the loss mask covers it."""

    def build_segment(text: Column, is_trained: Column) -> Column:
        return F.struct(text.alias("text"), is_trained.alias("is_trained"))

    def render_turn(text: Column, index: Column) -> Column:
        delimiter = F.when(index + 1 < F.size(message.texts), SEPARATOR).otherwise(
            suffix
        )
        return F.array(
            build_segment(text, message.role.isin(*trained_roles)),
            build_segment(delimiter, F.lit(False)),
        )

    body = F.flatten(F.transform(message.texts, render_turn))
    return F.concat(F.array(build_segment(prefix, F.lit(False))), body)


def _build_loss_mask(segments: Column) -> Column:
    def build_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, segment: Column) -> Column:
        length = F.octet_length(segment.text)
        span = F.array(F.struct(acc.position.alias("start"), length.alias("length")))
        spans = F.when(segment.is_trained, F.concat(acc.spans, span)).otherwise(
            acc.spans
        )
        return build_state(acc.position + length, spans)

    return F.aggregate(
        segments, build_state(F.lit(0), F.array().cast(_SPANS_SCHEMA)), update_state
    ).spans


def parse_turns(formatted: Column, open_role: Column | None = None) -> Column:
    """Parse `formatted` text back into an ordered array of turns (`role`, `text`).

    To parse a part other than the first on its own, also pass its `open_role`.
    """
    if open_role is not None:
        header = F.concat(F.lit(START), F.url_encode(open_role), F.lit("\n"))
        with_header = F.overlay(formatted, header, 1, len(SEPARATOR))
        formatted = F.when(formatted.startswith(SEPARATOR), with_header).otherwise(
            formatted
        )

    def parse_message(role_and_body: Column) -> Column:
        role = F.url_decode(role_and_body[0]).alias("role")
        texts = F.split(role_and_body[1], rf"\Q{SEPARATOR}\E")
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    messages = F.regexp_extract_all(
        formatted, F.lit(rf"(?s)\Q{START}\E(.*?)(?:\Q{END}\E|\z)")
    )
    return F.flatten(
        F.transform(
            messages, lambda message: let(F.split(message, "\n", 2), parse_message)
        )
    )


def extract_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""

    def extract_spans(data: Column) -> Column:
        def decode_span(span: Column) -> Column:
            return unescape(
                F.substring(data, span.start + 1, span.length).cast("string")
            )

        return F.transform(loss_mask, decode_span)

    return F.concat_ws("", let(formatted.cast("binary"), extract_spans))
