"""Convert a chat event log to training text with a loss mask, using only built-in Spark functions.

An event has a `conv_id`, a sequence number `seq`, a `kind`, and optionally a `role` and a `text`.
It applies to the message at position `turn`; `message_id` distinguishes messages with the same
turn.

| kind | effect on the message |
| --- | --- |
| `message` | Creates it with its initial text |
| `delta` | Appends streamed text |
| `edit` | Replaces its text |
| `regenerate` | Discards the response so it can be streamed again |
| `delete` | Removes it until it is recreated, edited or regenerated |
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    floor,
    isnotnull,
    length,
    lit,
    min_by,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from habitscope.llm.chat_template import ChatTemplate

CONV_ID = "conv_id"
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
LOSS_ROLE = "assistant"
# Conversations are reconstructed and rendered in parts of this many turns to limit data skew.
TURNS_PER_PART = 128

_PART_KEYS = (CONV_ID, "part")
_MESSAGE_KEYS = (*_PART_KEYS, "turn", "message_id")
_LAST_PART = 2**63 - 1


def reconstruct_messages(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay events into final messages: `conv_id`, `part`, `turn`, `message_id`, `role`, `text`.

    Events are applied in `seq` order, nulls first; on ties, deltas come last, ordered by text.
    Redelivered events are deduplicated, and events of an unknown or null kind are ignored. Each
    message takes its latest non-null role. Null roles and texts become empty strings, a null
    `conv_id` is its own conversation, and messages without a turn come last. Other columns are
    ignored.
    """
    kind = col("kind")
    part = coalesce(floor(col("turn") / turns_per_part), lit(_LAST_PART)).alias("part")
    valid_df = events_df.filter(kind.isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
    log_df = valid_df.select(
        CONV_ID, part, "turn", "message_id", "seq", "kind", "role", "text"
    )
    log_df = log_df.repartition(*_PART_KEYS).distinct()

    # The latest non-delta event supersedes all earlier events.
    newest_first = Window.partitionBy(*_MESSAGE_KEYS).orderBy(
        desc("seq"), kind != DELTA, kind, desc("text"), "role"
    )
    newer_events_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    ranked_df = log_df.withColumns(
        {
            "age": row_number().over(newest_first),
            "is_live": count_if(kind != DELTA).over(newer_events_window) == 0,
        }
    )
    live_chunks = collect_list(when(col("is_live"), struct("age", "text")))
    latest_role = min_by("role", when(isnotnull("role"), col("age")))
    messages_df = ranked_df.groupBy(*_MESSAGE_KEYS).agg(
        coalesce(latest_role, lit("")).alias("role"),
        array_join(sort_array(live_chunks, asc=False)["text"], "").alias("text"),
        bool_or(col("is_live") & (kind == DELETE)).alias("is_deleted"),
    )
    return messages_df.filter(~col("is_deleted")).drop("is_deleted")


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the output of `reconstruct_messages` with a chat template, in a single shuffle.

    Returns `conv_id`, `part`, `text` and `loss_spans`. A conversation is the concatenation of its
    parts; most have only one. Each loss span gives the 0-based `start` and the `length`, in code
    points of `text`, of one assistant message. Messages with the same turn are ordered by role and
    text. A log that is empty or has only deleted messages produces no rows.
    """
    order_cols = [asc_nulls_last("turn"), "role", "text"]
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_df = reconstruct_messages(events_df, turns_per_part).withColumn(
        "body", template.escape(col("text"))
    )
    turns_df = turns_df.withColumn(
        "rendered", template.render(col("role"), col("body"))
    )
    turns_df = turns_df.select(
        *_PART_KEYS,
        "role",
        "rendered",
        length("body").alias("length"),
        F.sum(length("rendered")).over(running_window).alias("end"),
    )
    start = (
        (col("end") - len(template.turn_end) - col("length")).cast("int").alias("start")
    )
    loss_span = when(col("role") == LOSS_ROLE, struct(start, "length"))
    return turns_df.groupBy(*_PART_KEYS).agg(
        concat_ordered("rendered", "end").alias("text"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def audit_chats(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted chats and compute per-conversation checksums to compare with the source.

    `turns_sha256` hashes the role, newline, text and newline of all `n_turns` turns. `loss_sha256`
    hashes the `loss_chars` unescaped characters in the loss spans. `formatted_chars` is the length
    of the formatted text. Parts are parsed before the shuffle, but each checksum takes its input as
    a single value, which is limited to 2 GB.
    """
    text = col("text")

    def format_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def extract_loss_text(span: Column) -> Column:
        return template.unescape(text.substr(span["start"] + 1, span["length"]))

    parsed_df = parts_df.withColumn("turns", template.parse(text)).select(
        *_PART_KEYS,
        size("turns").alias("n_turns"),
        array_join(transform("turns", format_turn), "").alias("transcript"),
        array_join(transform("loss_spans", extract_loss_text), "").alias("loss"),
        length(text).alias("formatted_chars"),
    )
    return parsed_df.groupBy(CONV_ID).agg(
        F.sum("n_turns").alias("n_turns"),
        sha2(concat_ordered("transcript", "part"), 256).alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        sha2(concat_ordered("loss", "part"), 256).alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def concat_ordered(text_col: str, order_col: str) -> Column:
    """Return an aggregate expression that concatenates `text_col`, ordered by `order_col`."""
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], ""
    )
