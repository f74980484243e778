"""Operators on time-ordered event sequences, partitioned by key."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    isnull,
    left,
    lit,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    when,
)

from habitscope.functions.columns import alias_columns, null_to_zero
from habitscope.functions.text import count_occurrences, string_suffix
from habitscope.operators.joins import lookup_join
from habitscope.operators.ordering import SortOrder, to_sort_keys
from habitscope.operators.skew import SLICE, slice_hot_groups
from habitscope.operators.windows import (
    lag,
    lead,
    group_aggregate,
    preceding,
    with_window_columns,
)
from habitscope.storage import materialize

PIECE_ROWS = 100_000
HISTORY_LENGTH = 8

SEQUENCE_COLUMNS = (
    "seq_no",
    "gap",
    "dwell",
    "gap_change",
    "dwell_change",
    "previous_type",
    "type_step",
    "next_type",
    "history",
    "before_last",
)


def with_sequence_columns(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    type_col: str,
    output_cols: Collection[str] = SEQUENCE_COLUMNS,
    history_length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Add sequence columns over a window partitioned by `keys` and ordered by time, then type.

    `output_cols` selects from the columns below. Values are null when the previous or next event
    they depend on does not exist.

    - seq_no: 0-based position.
    - gap, dwell: time since the previous event and until the next.
    - gap_change, dwell_change: this event's value minus the previous event's.
    - previous_type, type_step: the previous event's type, and that type minus the current type.
    - next_type: the next event's type.
    - history: the latest `history_length` types, comma-separated, from this event backwards.
    - before_last: time until the key's last event.
    """
    if not output_cols:
        return events
    lagged_types = {
        f"_type_{offset}": lag(type_col, offset) for offset in range(1, history_length)
    }
    window_exprs = {
        "_earlier": preceding(F.sum, lit(1)),
        "_previous": lag(time_col),
        "_second_previous": lag(time_col, 2),
        "_next": lead(time_col),
        "_previous_type": lag(type_col),
        "_next_type": lead(type_col),
        **lagged_types,
        "_last": group_aggregate(F.max, col(time_col)),
    }
    event_time = col(time_col)
    previous_time = col("_previous")
    gap = event_time - previous_time
    dwell = col("_next") - event_time
    previous_gap = previous_time - col("_second_previous")
    column_specs = {
        "seq_no": (null_to_zero("_earlier"), ["_earlier"]),
        "gap": (gap, ["_previous"]),
        "dwell": (dwell, ["_next"]),
        "gap_change": (gap - previous_gap, ["_previous", "_second_previous"]),
        "dwell_change": (dwell - gap, ["_previous", "_next"]),
        "previous_type": (col("_previous_type"), ["_previous_type"]),
        "type_step": (col("_previous_type") - col(type_col), ["_previous_type"]),
        "next_type": (col("_next_type"), ["_next_type"]),
        "history": (concat_ws(",", type_col, *lagged_types), lagged_types),
        "before_last": (col("_last") - event_time, ["_last"]),
    }
    required_exprs = {
        dep: window_exprs[dep] for name in output_cols for dep in column_specs[name][1]
    }
    windowed = with_window_columns(events, keys, [time_col, type_col], required_exprs)
    return windowed.select(
        *events.columns, *(column_specs[name][0].alias(name) for name in output_cols)
    )


def with_gaps(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """For each named condition, add the time since the key's previous matching event.

    The column is null on events that do not meet its condition. All conditions share one sort.
    """
    match_times = {
        name: when(condition, col(time_col)) for name, condition in conditions.items()
    }
    previous_times = {
        name: preceding(F.max, value) for name, value in match_times.items()
    }
    windowed = with_window_columns(events, keys, [time_col], previous_times)
    return windowed.withColumns(
        {name: value - col(name) for name, value in match_times.items()}
    )


def concat_text_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    text: Column,
    separator: str = "",
) -> DataFrame:
    """Concatenate each group's non-null strings in order, in chunks of at most `PIECE_ROWS` rows.

    Returns the keys, `piece` (the chunk's sort key within its group) and `text`. Use this instead
    of `concat_texts` when a group's full text may exceed Spark's 2 GB limit for a single value.
    """
    sliced = slice_hot_groups(rows, keys, order)
    sliced_rows = sliced.rows if sliced else rows.withColumn(SLICE, lit(0))
    window = Window.partitionBy(*keys, SLICE).orderBy(
        *(key.forwards() for key in to_sort_keys(order))
    )
    numbered = sliced_rows.withColumn("_row", row_number().over(window)).withColumn(
        "text", text
    )

    chunk_index = floor(col("_row") / PIECE_ROWS).alias("_part")
    chunks = numbered.groupBy(*keys, SLICE, chunk_index).agg(
        _ordered_concat("_row", separator).alias("text")
    )
    chunk_id = shiftleft(col(SLICE).cast("bigint"), 32) + col("_part")
    return chunks.select(*keys, chunk_id.alias("piece"), "text")


def summarize_text_chunks(
    pieces: DataFrame, keys: Sequence[str], suffix_length: int, pattern: str
) -> DataFrame:
    """Return each group's full `text`, its suffix (`ending`) and the pattern's `occurrences`.

    Takes the output of `concat_text_chunks` and searches each chunk within its partition. Unless
    `text` is selected, the only text shuffled is each chunk's prefix and suffix.
    The pattern must not overlap itself, so that a match never depends on matches in earlier chunks.
    """
    boundary_length = len(pattern) - 1
    if any(
        pattern.endswith(pattern[:length]) for length in range(1, boundary_length + 1)
    ):
        raise ValueError(f"The pattern {pattern!r} can overlap itself")
    text = col("text")
    chunk_exprs = {
        "inside": count_occurrences(text, pattern),
        "head": left(text, lit(boundary_length)),
        "tail": string_suffix(text, max(boundary_length, suffix_length)),
    }
    window = (
        Window.partitionBy(*keys).orderBy("piece").rowsBetween(-boundary_length - 1, -1)
    )
    preceding_suffix = string_suffix(
        array_join(collect_list("tail").over(window), ""), boundary_length
    )
    boundary_matches = count_occurrences(concat(preceding_suffix, "head"), pattern)
    chunk_stats = pieces.withColumns(chunk_exprs).withColumn("across", boundary_matches)
    return chunk_stats.groupBy(*keys).agg(
        _ordered_concat("piece", "").alias("text"),
        string_suffix(_ordered_concat("piece", "", "tail"), suffix_length).alias(
            "ending"
        ),
        F.sum(col("inside") + col("across")).alias("occurrences"),
    )


def concat_texts(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    text: Column,
    name: str,
    separator: str = "",
) -> DataFrame:
    """Concatenate each group's non-null strings in order, returning one row per group.

    An all-null group yields an empty string. Skewed groups are sorted and concatenated across
    multiple tasks; the final aggregation only concatenates the resulting chunks.
    """
    chunks = concat_text_chunks(rows, keys, order, text, separator)
    full_text = coalesce(_ordered_concat("piece", separator), lit(""))
    return chunks.groupBy(*keys).agg(full_text.alias(name))


def suffix_transition_rates(
    events: DataFrame, key: str, target: int, longest: int = HISTORY_LENGTH
) -> DataFrame:
    """Compute the transition rate to `target` for each key's last 1 to `longest` event types.

    Takes the `history` and `next_type` columns from `with_sequence_columns` and returns one row per
    key and suffix `length`, with the `rate` computed over all sequences. A shorter sequence uses
    all its types. Occurrences may overlap and may end a sequence, but never span two sequences.
    """
    # One aggregation feeds both sides of the join: only a sequence's last event keeps its key,
    # and all other events are grouped by history alone.
    terminal_key = when(isnull("next_type"), col(key)).alias(key)
    counts = {"seen": count("*"), "followed": count_if(col("next_type") == target)}
    history_counts = materialize(
        events.groupBy("history", terminal_key).agg(*alias_columns(counts))
    )

    # `history` is ordered newest first, so each sequence suffix is a prefix of that string.
    pattern = call_function("substring_index", "history", lit(","), "length").alias(
        "pattern"
    )
    suffix_lengths = explode(sequence(lit(1), size(split("history", ","))))
    rates = (
        history_counts.withColumn("length", suffix_lengths)
        .groupBy(pattern)
        .agg((F.sum("followed") / F.sum("seen")).alias("rate"))
        .filter(col("rate") > 0)
    )
    suffixes = (
        history_counts.filter(col(key).isNotNull())
        .withColumn("length", explode(sequence(lit(1), lit(longest))))
        .select(key, "length", pattern)
    )
    return lookup_join(suffixes, rates, ["pattern"]).select(
        key, "length", null_to_zero("rate").alias("rate")
    )


def _ordered_concat(order_col: str, separator: str, text: str = "text") -> Column:
    """Concatenate a group's non-null `text` values sorted by `order_col`; null if there are none."""
    sorted_texts = sort_array(collect_list(struct(order_col, text)))[text]
    return when(count(text) > 0, array_join(sorted_texts, separator))
