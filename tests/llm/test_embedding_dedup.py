from __future__ import annotations

import numpy as np
import pytest

from habitscope.llm.embedding_dedup import (
    EmbeddingSearch,
    find_embedding_duplicates,
    estimate_link_recall,
)
from habitscope.llm.itq import fit_quantizer, learn_rotation
from habitscope.llm.queries import embedding_groups
from habitscope.llm.vectors import normalize_rows
from tests.frames import create_df, collect_sorted
from tests.llm.corpus import (
    find_connected_components,
    read_parquet_rows,
    add_conflicting_columns,
)


def embeddings(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, vec_id="bigint", embedding="array<double>")
    )


def rotate_vectors(
    vectors: np.ndarray, cosines, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to the input vectors."""
    unit_vectors = normalize_rows(vectors)
    cosines = np.reshape(cosines, (-1, 1))
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def deduplicate_brute_force(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_rotation_is_orthogonal_and_reduces_quantization_error():
    rng = np.random.default_rng(0)
    points = (
        np.sign(rng.normal(size=(2000, 8))) @ np.linalg.qr(rng.normal(size=(8, 8)))[0]
    )
    rotation = learn_rotation(points, np.eye(8))
    assert rotation @ rotation.T == pytest.approx(np.eye(8))
    error_before, error_after = (
        np.mean((np.abs(points @ matrix) - 1) ** 2) for matrix in (np.eye(8), rotation)
    )
    assert error_after < 0.8 * error_before


@pytest.mark.parametrize("width, offset", [(3, 0), (64, 0), (64, 0.5), (200, 0)])
def test_codes_are_balanced_and_held_out_pairs_collide_at_threshold(width, offset):
    rng = np.random.default_rng(1)
    train, held_out = normalize_rows(rng.normal(offset, size=(4000, width))).reshape(
        2, 2000, width
    )
    quantizer = fit_quantizer(train, 50_000, threshold=0.9, recall=0.98)
    assert np.abs(quantizer.bits(held_out).mean(axis=0) - 0.5).mean() < 0.1
    keys, neighbor_keys = (
        quantizer.encode(batch)[1]
        for batch in (held_out, rotate_vectors(held_out, 0.9, rng))
    )
    assert (keys == neighbor_keys).any(axis=1).mean() > 0.95


def test_dense_clusters_split_into_tiles_and_blocks_match_brute_force(spark, at_scale):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(100, 16))
    tight_cluster = rotate_vectors(np.repeat(centroids[:1], 150, axis=0), 0.995, rng)
    loose_clusters = rotate_vectors(
        np.repeat(centroids[:2], 100, axis=0), rng.uniform(0.85, 0.99, 200), rng
    )
    duplicates = np.repeat(centroids[2:3], 100, axis=0)
    vectors = rng.permutation(
        np.vstack([centroids, 5 * tight_cluster, loose_clusters, duplicates])
    )
    settings = EmbeddingSearch(recall=0.999, bucket_entries=32, block_rows=16)
    actual = collect_sorted(
        find_embedding_duplicates(
            embeddings(spark, enumerate(vectors.tolist())), settings
        )
    )
    expected = deduplicate_brute_force(vectors)
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.999 * sum(row[1] for row in expected)
    assert [row[2:] for row in actual] == [row[2:] for row in expected]


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(2500, 64))
    vectors = np.vstack(
        [base_vectors, rotate_vectors(base_vectors, [0.901, 0.899] * 1250, rng)]
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_embedding_duplicates(df)
    neighbor_counts = np.array([row[1] for row in collect_sorted(result_df)])
    assert neighbor_counts[1::2].sum() == 0 and neighbor_counts[::2].mean() > 0.95
    assert estimate_link_recall(df, result_df, 0.9) == pytest.approx(
        neighbor_counts[::2].mean(), abs=0.03
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, vector) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [3.0, 4.0]), (20, [3.0, 4.0]), (20, None), (21, [3e300, 4e300])]
    rows += [
        (22, [4e-300, 3e-300]),
        (23, [-3.0, -4.0]),
        (24, [3.0, 4.0, 0.0]),
        (None, [3.0, 4.0]),
    ]
    clustered = [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 23, 24, None)]
    assert (
        collect_sorted(find_embedding_duplicates(embeddings(spark, rows)))
        == singletons[:12] + clustered + singletons[12:]
    )


def test_handles_input_without_valid_vectors(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []
    assert collect_sorted(
        find_embedding_duplicates(embeddings(spark, [(1, None)]))
    ) == [(1, 0, 1, True)]


def test_fits_quantizer_on_single_value():
    assert fit_quantizer(np.array([[2.0]]), 1, threshold=0.9, recall=0.98).tables > 0


def test_sample_embedding_groups_match_brute_force(spark, small_tables):
    rows = sorted(
        read_parquet_rows(small_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert collect_sorted(
        embedding_groups(spark, small_tables)
    ) == deduplicate_brute_force(vectors)
