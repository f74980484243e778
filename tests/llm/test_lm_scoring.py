from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from habitscope.llm.arrays import KeyCounts, merge_key_counts
from habitscope.llm.bloom_counts import build_filter, compute_filter_size, probe_levels
from habitscope.llm.lm_scoring import (
    ScoringSettings,
    fit_language_model,
    score_documents,
)
from habitscope.llm.queries import language_model_scores
from tests.frames import create_df, collect_sorted
from tests.llm.corpus import (
    documents,
    tokenize_lowercase,
    create_numbered_documents,
    make_edge_case_rows,
    read_parquet_rows,
)


def tokens(text: str | None) -> list[str | None]:
    return [*tokenize_lowercase(text), None]


def build_unigram_scorer(train_texts: list[str | None]):
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1

    def score(text: str | None) -> tuple:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        return (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            pytest.approx(base_score),
        )

    return score


def compute_exact_trigram_scores(
    train_texts: list[str], texts: list[str]
) -> list[float]:
    """Compute reference scores by applying the model's formula to exact n-gram counts."""

    def iter_trigrams(text: str):
        padded = [None, None, *tokens(text)]
        return zip(padded, padded[1:], padded[2:])

    counts = Counter(
        ngram[i:]
        for text in train_texts
        for ngram in iter_trigrams(text)
        for i in range(3)
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / smoothed_total
        context_count = len(train_texts) if ngram[-2] is None else counts[ngram[:-1]]
        weight = 0.3 / (context_count + 5)
        return weight * counts[ngram] + (
            1 - weight * context_count
        ) * compute_probability(ngram[1:])

    return [
        sum(math.log10(compute_probability(ngram)) for ngram in iter_trigrams(text))
        for text in texts
    ]


def test_merge_key_counts_flushes_at_size_limit():
    batches = np.random.default_rng(0).integers(0, 500, (30, 40))
    partial_counts = list(merge_key_counts(map(KeyCounts.of, batches), limit=100))
    assert max(len(counts.keys) for counts in partial_counts) < 140
    assert dict(zip(*KeyCounts.merged(partial_counts))) == Counter(batches.ravel())


def test_bloom_filter_never_underestimates_and_has_low_error_rate(spark):
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(-(2**63), 2**63, (2, 20_000))
    levels = np.minimum(rng.geometric(0.5, len(keys)), 30)
    levels_df = create_df(
        spark, zip(keys.tolist(), levels.tolist()), key="bigint", level="int"
    )
    bitset = build_filter(levels_df, compute_filter_size(levels.sum()))
    max_levels = np.full(len(keys), 30)
    estimated_levels = probe_levels(bitset, keys, max_levels)
    assert (
        np.all(estimated_levels >= levels) and np.mean(estimated_levels > levels) < 0.02
    )
    assert np.mean(probe_levels(bitset, absent_keys, max_levels) > 0) < 0.02


@pytest.mark.parametrize("filter_bytes", [ScoringSettings.max_filter_bytes, 8192])
def test_scores_approximate_exact_trigram_scores(spark, small_tables, filter_bytes):
    texts = [row["text"] for row in read_parquet_rows(small_tables)]
    settings = ScoringSettings(order=3, max_filter_bytes=filter_bytes)
    model = fit_language_model(create_numbered_documents(spark, texts[:150]), settings)
    assert model.bloom.words.nbytes <= filter_bytes
    assert (model.tail is None) == (filter_bytes > 8192)
    scored = collect_sorted(
        score_documents(create_numbered_documents(spark, texts), model),
        "doc_id",
        "score",
    )
    relative_errors = (
        np.array(scored)[:, 1] / compute_exact_trigram_scores(texts[:150], texts) - 1
    )
    # A single Bloom filter false positive can raise a short text's score by a few percent.
    assert (
        np.abs(relative_errors).mean() < 0.01 and np.abs(relative_errors).max() < 0.06
    )


def test_scores_edge_case_rows_when_model_exceeds_broadcast_limits(spark, at_scale):
    train_rows = [row for row in make_edge_case_rows() if row[0] != 5]
    settings = ScoringSettings(max_filter_bytes=8192, frequent_words=10)
    model = fit_language_model(documents(spark, train_rows), settings)
    assert (
        model.min_level > 1
        and model.bloom.words.nbytes <= 8192
        and len(model.frequent[0]) <= 10
    )

    scored = score_documents(documents(spark, make_edge_case_rows()), model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    texts = dict(row[:2] for row in make_edge_case_rows())
    unigram_scorer = build_unigram_scorer([row[1] for row in train_rows])
    for row in scored:
        assert (
            row[1:4] == unigram_scorer(texts[row.doc_id]) and -math.inf < row.score < 0
        )


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).collect() == []
    assert collect_sorted(
        score_documents(create_numbered_documents(spark, ["a b"]), model)
    ) == [(0, 3, 0, 0.0, 0.0)]


def test_model_outperforms_unigram_baseline_on_sample_corpus(spark, medium_tables):
    texts = {row["doc_id"]: row["text"] for row in read_parquet_rows(medium_tables)}
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    unigram_scorer = build_unigram_scorer(list(train_texts.values()))
    train_tokens = sum(len(tokens(text)) for text in train_texts.values())
    rows = language_model_scores(spark, medium_tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == unigram_scorer(
            texts[row.doc_id]
        )
        assert (row.held_out, row.train_tokens) == (
            row.doc_id not in train_texts,
            train_tokens,
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8
