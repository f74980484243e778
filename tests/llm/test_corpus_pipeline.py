from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from habitscope.llm.queries import read_documents
from habitscope.storage import materialize
from tests.conftest import sample_data_dir
from tests.llm.corpus import (
    documents,
    load_texts_by_label,
    make_near_duplicates,
    create_numbered_documents,
    make_edge_case_rows,
    read_parquet_rows,
    words,
)
from tests.llm.test_packing import encode_document
from tests.llm.test_quality import compute_base_quality_metrics
from tests.llm.test_simhash import compute_simhash, cluster_fingerprints_brute_force


def test_each_stage_processes_previous_stage_output(spark, small_tables):
    corpus = [
        (row["doc_id"] + 100, *list(row.values())[1:4])
        for row in read_parquet_rows(small_tables)
    ]
    stage_dfs = [documents(spark, [*corpus, *corpus[:5], *make_edge_case_rows()])]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small_tables)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, clean, deduped, mixed, sequences = (df.collect() for df in stage_dfs)

    assert set(clean) < {
        row for row in raw if not compute_base_quality_metrics(row.text)[-1]
    }
    component_ids = cluster_fingerprints_brute_force(
        {row.doc_id: compute_simhash(row.text) for row in clean}
    )
    assert (
        sorted(row.doc_id for row in deduped)
        == sorted(set(component_ids.values()))
        != sorted(component_ids)
    )
    assert set(mixed) < set(deduped) and max(Counter(mixed).values()) == 3

    packed_tokens = Counter()
    expected_tokens = Counter()
    for piece in (piece for sequence in sequences for piece in sequence.pieces):
        packed_tokens[piece.doc_id] += piece.length
    for row in mixed:
        expected_tokens[row.doc_id] += len(encode_document(row.text))
    assert packed_tokens == expected_tokens


def test_empty_corpus_returns_no_rows(spark, small_tables, tmp_path):
    read_documents(spark, small_tables).limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("copies", [100, 500, 5000])
def test_quality_filter_and_dedup_retain_heavily_duplicated_clean_text(spark, copies):
    data_dir = sample_data_dir("sf0.1")
    texts_by_label = load_texts_by_label(data_dir)
    original = next(text for text in texts_by_label[1] if 200 < len(words(text)) < 300)
    df = create_numbered_documents(
        spark,
        sum(
            texts_by_label.values(), [original, *make_near_duplicates(original, copies)]
        ),
    )
    clean_df = corpus_pipeline.filter_by_quality(spark, df, data_dir)
    duplicates_df = materialize(clean_df.filter(f"doc_id <= {copies}"))
    assert duplicates_df.count() == copies + 1
    deduped = corpus_pipeline.remove_near_duplicates(
        spark, duplicates_df, data_dir
    ).collect()
    assert original in {row.text for row in deduped} and len(deduped) <= copies
