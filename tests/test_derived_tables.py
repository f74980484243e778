"""Tests for user embeddings, cross-fitted prior features and chunked text."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from habitscope.learning import decomposition
from habitscope.plans.retention import log_queries, model_queries, viewers
from habitscope.plans.retention.events import parse_events
from habitscope.plans.retention.features import build_viewer_features
from habitscope.plans.retention.priors import cross_fitted_priors
from habitscope.plans.retention.tastes import build_user_embeddings
from habitscope.plans.travel.queries import action_sequence_pieces
from habitscope.sources.schemas import TABLE_SCHEMAS
from habitscope.sources.tables import read_table
from habitscope.sql_definitions import load_sql_definition
from tests.compare import run_sql
from tests.frames import (
    counting_bytes_shuffled,
    create_input_df,
    physical_plan,
    collect_sorted,
)

TERM_SQL_EXPRESSIONS = {
    "class": "classification",
    "creator": "creator",
    "tag": "unnest(string_split(tag, '$'))",
}


def test_user_embeddings_match_leading_eigenvectors(spark, small_tables):
    embeddings_df = model_queries.fit_user_embeddings(spark, small_tables)
    assert dict(embeddings_df.dtypes) == TABLE_SCHEMAS["user_embeddings"]
    embeddings_pdf = embeddings_df.toPandas().set_index("uid").sort_index()
    all_logs_sql = "(FROM video_log UNION ALL BY NAME FROM video_log_test)"
    for family, term_expr in TERM_SQL_EXPRESSIONS.items():
        statement = f"FROM (SELECT uid, {term_expr} AS term FROM {all_logs_sql}) WHERE term NOT IN ('', '-')"
        terms_pdf = run_sql(statement, small_tables).to_pandas()
        counts = pd.crosstab(terms_pdf.uid, terms_pdf.term)
        weights = (
            counts * (1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum())))
        ).to_numpy()
        weights = weights / np.linalg.norm(weights, axis=1, keepdims=True)
        gram = weights @ weights.T
        eigenvalues = np.linalg.eigvalsh(gram)[::-1][:4]

        actual = embeddings_pdf.filter(like=f"{family}_emb").dropna()
        assert actual.index.equals(counts.index)
        actual = actual.to_numpy()
        assert actual.T @ actual == pytest.approx(
            np.diag(eigenvalues), rel=1e-3, abs=1e-6
        )
        assert np.all(
            np.linalg.norm(gram @ actual - actual * eigenvalues, axis=0)
            < 0.01 * eigenvalues**1.5
        )


def test_components_beyond_rank_are_zero_and_missing_families_are_null(spark):
    rows = [
        {"uid": 1, "creator": "a"},
        {"uid": 2, "creator": "a"},
        {"uid": 3, "creator": "-"},
    ]
    user1, user2, user3 = collect_sorted(
        build_user_embeddings(parse_events(create_input_df(spark, "video_log", rows)))
    )
    assert user1[1:] == user2[1:] and set(user3[1:]) == set(user1[1:5]) == {None}
    assert np.abs(user1[5:9]) == pytest.approx([1, 0, 0, 0])


def test_block_svd_iterations_shuffle_less_than_one_double_per_row(spark, at_scale):
    term_expr = "string(floor(12 * pow(pmod(hash(id), 1000) / 1000, 3))) AS term"
    terms_df = spark.range(120_000).selectExpr(
        "'m' AS matrix", "id % 30000 AS row", term_expr
    )
    weights = decomposition.tf_idf(terms_df, block_size=50_000)
    with counting_bytes_shuffled(spark) as shuffle_bytes:
        components_df = decomposition.compute_truncated_svd(weights, 2)
    # Exclude the largest shuffle: the blocks are partitioned once and not shuffled again.
    assert sum(shuffle_bytes) - max(shuffle_bytes) < 8 * 30_000

    actual = np.array(
        [vector for _, vector in collect_sorted(components_df, "row", "vector")]
    )
    terms_pdf = terms_df.toPandas()
    counts = terms_pdf.groupby(["row", "term"]).size().unstack(fill_value=0).to_numpy()
    dense = counts * (1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))))
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    eigenvalues = np.linalg.eigvalsh(dense.T @ dense)[::-1][:2]
    assert actual.T @ actual == pytest.approx(np.diag(eigenvalues), rel=1e-3, abs=1e-6)
    residuals = np.linalg.norm(
        dense @ (dense.T @ actual) - actual * eigenvalues, axis=0
    )
    assert np.all(residuals < 0.01 * eigenvalues**1.5)


def test_users_without_terms_get_null_embeddings(spark):
    events_df = parse_events(create_input_df(spark, "video_log", [{"uid": 1}]))
    assert collect_sorted(build_user_embeddings(events_df)) == [(1, *[None] * 12)]


def test_log_is_not_shuffled_before_aggregation(spark, small_tables, monkeypatch):
    plans = []
    original_materialize = viewers.materialize

    def record_plan_and_materialize(df):
        if "played" in df.columns:
            plans.append(physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(viewers, "materialize", record_plan_and_materialize)
    log_df = read_table(spark, small_tables, "video_log")
    build_viewer_features(log_df, blocks=["breadth", "tag_diversity"])
    assert ["Exchange" in plan for plan in plans] == [False, False]


def test_user_label_does_not_leak_into_own_prior_features(spark, small_tables):
    def compute_prior_features(log_df) -> dict:
        events_df = parse_events(log_df)
        priors = cross_fitted_priors(events_df, events_df.limit(0), folds=5, seed=1)
        return {
            row.uid: row[1:]
            for row in build_viewer_features(log_df, priors, ["priors"]).collect()
        }

    log_df = read_table(spark, small_tables, "video_log")
    uid = log_df.where("whether_to_keep = '1'").agg(F.max("uid")).first()[0]
    flipped_label = when(col("uid") == uid, "0").otherwise(col("whether_to_keep"))
    before = compute_prior_features(log_df)
    after = compute_prior_features(log_df.withColumn("whether_to_keep", flipped_label))
    assert before[uid] == after[uid] and before != after


@pytest.mark.parametrize(
    ("query", "whole", "separator"),
    [
        (log_queries.tag_document_pieces, "tag_documents", " "),
        (action_sequence_pieces, "action_sequence_strings", ""),
    ],
)
def test_chunks_concatenate_to_full_text(
    spark, small_tables, at_scale, query, whole, separator
):
    chunks_pdf = pd.DataFrame(
        collect_sorted(query(spark, small_tables)), columns=["user", "piece", "text"]
    )
    expected = (
        run_sql(load_sql_definition(whole), small_tables)
        .to_pandas()
        .iloc[:, :2]
        .to_numpy()
    )
    text_by_user = chunks_pdf.groupby("user").text.agg(separator.join).to_dict()
    assert text_by_user == {user: text for user, text in expected if text}
    assert len(chunks_pdf) > len(text_by_user)
