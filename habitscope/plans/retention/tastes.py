"""User embeddings from latent semantic analysis of the classes, creators and tags in user events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from habitscope.functions.columns import alias_columns
from habitscope.functions.text import split_tags
from habitscope.learning.decomposition import (
    MATRIX,
    ROW,
    TERM,
    compute_truncated_svd,
    tf_idf,
)
from habitscope.operators.joins import left_join_all
from habitscope.operators.reshape import to_long
from habitscope.plans.retention.events import USER

EMBEDDING_DIMENSIONS = 4


def build_user_embeddings(
    events: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Return one row per user with `<term_type>_emb_<n>` columns for class, creator and tag.

    Embeddings are the leading components of each term type's TF-IDF matrix, and are null for users
    with no terms of that type. Both played and unplayed events count, and labels are not used.
    """
    terms_by_type = {
        "class": array("classification"),
        "creator": array("creator"),
        "tag": split_tags(col("tag")),
    }
    long_df = to_long(events, [USER], terms_by_type, MATRIX, "terms")
    user_terms = long_df.select(
        MATRIX, col(USER).alias(ROW), explode("terms").alias(TERM)
    ).dropna()
    pivot_aggs = {
        f"{term_type}_emb_{n}": F.max(when(col(MATRIX) == term_type, col("vector")[n]))
        for term_type in terms_by_type
        for n in range(dimensions)
    }
    vectors = compute_truncated_svd(tf_idf(user_terms), dimensions)
    embeddings = vectors.groupBy(col(ROW).alias(USER)).agg(*alias_columns(pivot_aggs))
    return left_join_all(events.select(USER).distinct(), [embeddings], [USER])
