"""Per-user tables derived from the video log, other than model features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    greatest,
    when,
)

from habitscope.functions import times
from habitscope.functions.columns import alias_columns, null_to_zero
from habitscope.functions.numbers import floor_divide
from habitscope.functions.text import has_tags, split_tags
from habitscope.operators.cleaning import normalize_missing
from habitscope.operators.combine import union_train_test
from habitscope.operators.joins import left_join_all
from habitscope.operators.sequences import concat_texts, concat_text_chunks
from habitscope.plans.retention.events import LABEL, TIME, USER, summarize_users

TAG_ORDER = (TIME, "vid", "tag")


def find_inconsistent_users(raw_log: DataFrame) -> DataFrame:
    """Return users with conflicting attributes or labels, or with activity on multiple days."""
    checked_cols = {
        "genders": col("gender"),
        "ages": col("age"),
        "educations": col("education"),
        "label_values": col(LABEL),
        "active_days": floor_divide(col(TIME), 1000 * times.SECONDS_PER_DAY),
    }
    # Five distinct counts expand the input rows, so pre-aggregate to a few rows per user first.
    preaggregated_df = (
        normalize_missing(raw_log).groupBy(USER, *alias_columns(checked_cols)).count()
    )
    distinct_counts = {name: count_distinct(name) for name in checked_cols}
    users = preaggregated_df.groupBy(USER).agg(
        F.sum("count").alias("event_count"), *alias_columns(distinct_counts)
    )
    return users.filter(greatest(*checked_cols) > 1)


def user_tag_chunks(events: DataFrame) -> DataFrame:
    """Return each user's tags as bounded `text` chunks, to be space-joined in `piece` order."""
    tag_events = events.select(USER, *TAG_ORDER).filter(has_tags(col("tag")))
    return concat_text_chunks(
        tag_events, [USER], TAG_ORDER, _space_separated_tags(), " "
    )


def user_tag_documents(events: DataFrame) -> DataFrame:
    """Concatenate each user's tags into one document in time order, and add the tag count."""
    tag_events = events.select(USER, *TAG_ORDER)
    tags = split_tags(col("tag"))
    documents = concat_texts(
        tag_events, [USER], TAG_ORDER, _space_separated_tags(), "tag_document", " "
    )
    tag_counts = tag_events.groupBy(USER).agg(
        null_to_zero(F.sum(array_size(tags))).alias("tag_count")
    )
    return left_join_all(documents, [tag_counts], [USER])


def users_with_embeddings(
    train_events: DataFrame, test_events: DataFrame, embeddings: DataFrame
) -> DataFrame:
    """Return the union of training and test users, with label, event count and embeddings.

    Use `split_train_test` to separate them again.
    """
    event_count = col("event_count").alias("video_nums_0")
    train = summarize_users(train_events).select(USER, LABEL, event_count)
    test = test_events.groupBy(USER).agg(count("*").alias("video_nums_0"))
    return left_join_all(union_train_test(train, test), [embeddings], [USER])


def _space_separated_tags() -> Column:
    return when(has_tags(col("tag")), array_join(split_tags(col("tag")), " "))
