from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from habitscope.llm.queries import simhash_groups
from habitscope.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_fingerprint_links,
    near_duplicate_groups,
)
from tests.frames import create_df, collect_sorted
from tests.llm.corpus import (
    documents,
    find_connected_components,
    tokenize_lowercase,
    make_edge_case_rows,
    read_parquet_rows,
)


def compute_simhash(text: str | None) -> int:
    words = tokenize_lowercase(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints_brute_force(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "radius, fixed", [(0, 0), (2, 0), (4, 0), (4, build_covering_masks(4)[5])]
)
def test_every_bit_difference_is_disjoint_from_some_mask(radius, fixed):
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    differences = np.array(
        [sum(bits) for bits in combinations(free_bits, radius)], np.uint64
    )
    masks = build_covering_masks(radius, fixed)
    assert all(mask & fixed == fixed for mask in masks)
    assert np.any([differences & np.uint64(mask) == 0 for mask in masks], axis=0).all()


@pytest.mark.parametrize("bucket_entries", [2048, 8])
def test_fingerprint_links_match_brute_force_clusters(spark, bucket_entries):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for step in range(600):
        parent = fingerprints[0] if step % 3 == 0 else rng.choice(fingerprints)
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), 2 + step % 4))
        )
    fingerprints = dict(enumerate(set(fingerprints)))
    rows = [(node, value - (value >> 63 << 64)) for node, value in fingerprints.items()]
    fingerprints_df = create_df(spark, rows, node="bigint", fingerprint="bigint")
    links = (
        find_fingerprint_links(fingerprints_df, 4, bucket_entries).distinct().collect()
    )
    assert find_connected_components(
        fingerprints, links
    ) == cluster_fingerprints_brute_force(fingerprints)


def test_deduplication_handles_edge_case_rows(spark):
    fingerprints = {
        doc_id: compute_simhash(text) for doc_id, text, *_ in make_edge_case_rows()
    }
    groups = cluster_fingerprints_brute_force(
        {doc_id: value for doc_id, value in fingerprints.items() if doc_id is not None}
    )
    df = documents(spark, make_edge_case_rows())
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in near_duplicate_groups(df).collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, fingerprints[doc_id], groups.get(doc_id))
        for doc_id, *_ in make_edge_case_rows()
    )

    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {*groups.values(), None}
    )


def test_deduplicates_when_one_third_of_rows_are_duplicates(spark, at_scale):
    rows = [
        (n, f"text {n}" if n % 3 else "The  same\nTEXT", "en", "web")
        for n in range(3, 903)
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (1, "the same text", "en", "web")])
    )
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (n,) for n in (1, *range(3, 903)) if n % 3
    ]


def test_deduplication_is_independent_of_row_order(spark):
    rows = [
        (1, "delivered again", "en", source) for source in ("web", None, "books", "web")
    ]
    rows.append((2, "something else entirely", "en", "web"))
    forward, backward = (
        collect_sorted(
            drop_near_duplicates(documents(spark, ordered_rows)), "doc_id", "source"
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward
    assert [doc_id for doc_id, _ in forward] == [1, 2]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_groups_match_reference_on_sample_corpus(spark, medium_tables):
    fingerprints = {
        row["doc_id"]: compute_simhash(row["text"])
        for row in read_parquet_rows(medium_tables)
    }
    groups = cluster_fingerprints_brute_force(fingerprints)
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert collect_sorted(simhash_groups(spark, medium_tables)) == expected
