from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from habitscope.llm.quality import drop_low_quality, judge_documents
from habitscope.llm.queries import quality_verdicts
from tests.llm.corpus import (
    documents,
    load_texts_by_label,
    make_near_duplicates,
    create_numbered_documents,
    make_edge_case_rows,
    read_parquet_rows,
    words,
)


def compute_base_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = list(zip(*(tokens[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    char_count = sum(map(len, tokens))
    return (
        len(tokens),
        char_count,
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def english(small_tables) -> list[str]:
    return [
        row["text"] for row in read_parquet_rows(small_tables) if row["lang"] == "en"
    ]


def test_perplexity_bounds_are_applied_per_language(spark, medium_tables):
    corpus = [tuple(row.values())[:4] for row in read_parquet_rows(medium_tables)]
    high_quality_ids = {
        row["doc_id"]
        for row in read_parquet_rows(medium_tables, "labels")
        if row["quality"]
    }
    prose_by_lang = {
        lang: text
        for doc_id, text, lang, _ in corpus
        if doc_id in high_quality_ids and len(words(text)) > 300
    }
    # Synthetic low-quality text.
    noise = "".join(random.Random(0).choices("aZ9.,?  ", k=2000))
    listings = [
        " ".join(f"ITEM{page}{n}!" for n in range(100, 400)) for page in range(10)
    ]
    extra_rows = [
        (-1, noise, "en", "web"),
        (-2, listings[0], "en", "web"),
        (-3, prose_by_lang["de"], "de", "web"),
    ]
    extra_rows += [
        (-page, text, "en", "web") for page, text in enumerate(listings[1:], 4)
    ]
    results = (
        judge_documents(documents(spark, corpus + extra_rows))
        .filter("doc_id < 0")
        .collect()
    )
    rows_by_id = {row.doc_id: row for row in results}
    assert not any(row.base_failed for row in results)
    assert (
        rows_by_id[-1].perplexity
        > rows_by_id[-1].max_perplexity
        != rows_by_id[-3].max_perplexity
    )
    assert rows_by_id[-2].perplexity < rows_by_id[-2].min_perplexity
    assert [rows_by_id[doc_id].kept for doc_id in (-1, -2, -3)] == [False, False, True]


def test_quality_filter_handles_edge_case_rows(spark, at_scale):
    df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (None, "ten words and no id to go with any of them", None, None),
        ],
    )
    expected = Counter(
        (row.doc_id, *compute_base_quality_metrics(row.text)) for row in df.collect()
    )
    results = judge_documents(df).collect()
    assert Counter(row[:7] for row in results) == expected
    assert all(
        row.kept != row.base_failed and row.max_perplexity is None for row in results
    )
    assert all(1 <= row.perplexity < math.inf for row in results)

    filtered_df = drop_low_quality(df)
    assert filtered_df.dtypes == df.dtypes
    assert [row.text[:9] for row in filtered_df.collect()] == ["ten words"]


def test_quality_filter_handles_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_filters_low_quality_documents_from_sample_corpus(spark, medium_tables):
    results = {
        row.doc_id: row for row in quality_verdicts(spark, medium_tables).collect()
    }
    expected = {
        row["doc_id"]: compute_base_quality_metrics(row["text"])
        for row in read_parquet_rows(medium_tables)
    }
    assert {doc_id: row[1:7] for doc_id, row in results.items()} == expected
    assert not any(row.kept and row.base_failed for row in results.values())
    kept_by_label = defaultdict(list)
    for label in read_parquet_rows(medium_tables, "labels"):
        if not results[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(results[label["doc_id"]].kept)
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.2


@pytest.mark.parametrize("crowd", ["near copies", "spam"])
def test_rejects_low_quality_when_one_third_is_spam_or_near_duplicates(
    spark, medium_tables, crowd
):
    texts_by_label = load_texts_by_label(medium_tables)
    num_injected = sum(map(len, texts_by_label.values())) // 2
    prose = next(text for text in texts_by_label[1] if 200 < len(words(text)) < 300)
    # Synthetic low-quality text.
    rng, symbols = random.Random(0), ["###", "$$$", "%%%", "&&&", "***"]
    spam_words = [
        word + rng.choice(symbols) for text in texts_by_label[1] for word in words(text)
    ]
    spam = [" ".join(rng.choices(spam_words, k=150)) for _ in range(num_injected)]
    texts_by_label[crowd] = (
        spam if crowd == "spam" else make_near_duplicates(prose, num_injected)
    )
    labels = [label for label, texts in texts_by_label.items() for _ in texts]
    kept_by_label = defaultdict(list)
    for row in judge_documents(
        create_numbered_documents(spark, sum(texts_by_label.values(), []))
    ).collect():
        if not row.base_failed:
            kept_by_label[labels[row.doc_id]].append(row.kept)
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.2
    assert (
        np.mean(kept_by_label[crowd]) < 0.05
        if crowd == "spam"
        else all(kept_by_label[crowd])
    )


def test_rejects_garbled_text_with_unchanged_word_shapes(spark, medium_tables):
    texts_by_label = load_texts_by_label(medium_tables)
    corpus = sum(texts_by_label.values(), [])
    doc_frequencies = Counter(
        word for text in corpus for word in sorted(set(words(text)))
    )
    common_words = dict(doc_frequencies.most_common(128))
    rng = random.Random(0)

    # Synthetic corrupted text.
    def garble(word: str) -> str:
        letters = (rng.choice("qxzjkvw") if char.islower() else char for char in word)
        return word if word in common_words else "".join(letters)

    prose = [text for text in texts_by_label[1] if len(words(text)) > 200][:20]
    garbled = [" ".join(map(garble, words(text))) for text in prose]
    results = (
        judge_documents(create_numbered_documents(spark, garbled + corpus))
        .filter("doc_id < 20")
        .collect()
    )
    assert [row.kept for row in results] == [False] * 20
    assert all(row.unseen_share > row.max_unseen_share for row in results)
