from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from habitscope.llm import mixing
from habitscope.llm.entropy_balance import Constraint, Moments, solve_dual
from habitscope.llm.mixing import Mixture, mix_documents, plan_mix, round_rates
from habitscope.llm.queries import MIXTURE, source_mix
from tests.frames import collect_sorted
from tests.llm.corpus import documents, make_edge_case_rows, read_parquet_rows, words


def test_targets_follow_code_point_order_and_redistribute_excess():
    sizes = {None: 500, "b": 10, "a": 50, "B": 440}
    assert MIXTURE.targets(sizes) == pytest.approx(
        {"B": 410, "a": 150, "b": 30, None: 410}
    )
    assert Mixture({"a": 1}, total_share=0.1).targets(sizes) == {
        "B": 0,
        "a": 100,
        "b": 0,
        None: 0,
    }


@pytest.mark.parametrize("seed", range(40))
def test_newton_solver_satisfies_hard_constraints_on_random_input(seed):
    rng = np.random.default_rng(seed)
    sources = np.append(np.arange(8), rng.integers(0, 8, seed))
    membership = np.hstack([np.eye(8)[sources], np.eye(3)[np.arange(len(sources)) % 3]])
    tokens = np.ceil(rng.lognormal(8, 3, len(sources)))
    totals = tokens @ membership
    targets = MIXTURE.targets(
        {f"s{i}": size for i, size in enumerate(totals[:8])}
    ).values()

    def compute_moments(multipliers):
        log_rates = membership @ multipliers
        excess = np.maximum(log_rates - np.log(3), 0)
        sampled = tokens * np.exp(log_rates - excess)
        return Moments(
            sampled @ (1 + excess),
            sampled @ membership,
            membership.T * sampled * (excess == 0) @ membership,
        )

    hard_constraints = [
        Constraint(target, start=np.log(target / total))
        for target, total in zip(targets, totals)
    ]
    soft_constraints = [Constraint(total, mixing.STEADY_SLACK) for total in totals[8:]]
    actual = compute_moments(
        solve_dual(compute_moments, hard_constraints + soft_constraints)
    ).tokens[:8]
    assert actual == pytest.approx(list(targets), rel=1e-5)


def test_rounding_preserves_total_size_and_expected_copies_per_document():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.integers(1, 1000, 300))[::-1]
    rates = rng.uniform(0, 3, 300)
    copies = np.array([round_rates(sizes, rates, rng.random(300)) for _ in range(400)])
    assert np.all(np.abs(copies - rates) < 1)
    assert np.abs((copies - rates) @ sizes).max() < 100
    assert np.abs(copies.mean(axis=0) - rates)[:250].max() < 0.12


def make_skewed_rows() -> list[tuple]:
    """Return rows for a large, mostly English source and a small, mostly German source."""
    big_rows = [
        (i, "w " * (16 + i % 16), "en" if i % 5 else "de", "big") for i in range(3000)
    ]
    small_rows = [
        (-i, "w " * (16 + i % 16), "de" if i % 3 else "en", "small")
        for i in range(1, 1200)
    ]
    return big_rows + small_rows


def test_mix_matches_source_weights_and_preserves_language_distribution(spark):
    rows = make_skewed_rows()
    mixture = Mixture({"big": 1, "small": 1})
    sampled_sizes, input_sizes = Counter(), Counter()
    for _, text, lang, source in rows:
        input_sizes[lang] += len(words(text))
    for row in mix_documents(documents(spark, rows), mixture).collect():
        sampled_sizes.update(
            dict.fromkeys([row.lang, row.source], len(words(row.text)))
        )
    assert [sampled_sizes["big"], sampled_sizes["small"]] == pytest.approx(
        [input_sizes.total() / 2] * 2, abs=100
    )
    # A single sampling rate per source would increase the German share by 30%.
    assert sampled_sizes["de"] == pytest.approx(input_sizes["de"], rel=0.03)


def test_mix_plan_is_independent_of_row_order_and_partitioning(spark, at_scale):
    dfs = documents(spark, make_skewed_rows()), documents(
        spark, make_skewed_rows()[::-1]
    ).repartition(3)
    original_plan, reordered_plan = (
        collect_sorted(plan_mix(df, MIXTURE), "doc_id", "copies") for df in dfs
    )
    assert original_plan == reordered_plan


def test_edge_case_rows_are_planned_and_replicated_unchanged(spark):
    df = documents(spark, make_edge_case_rows())
    plan = plan_mix(df, MIXTURE).collect()
    expected_sizes = Counter(
        (doc_id, len(words(text))) for doc_id, text, *_ in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.size) for row in plan) == expected_sizes
    assert all(0 <= row.copies <= (3 if row.size else 0) for row in plan)
    assert [row.copies for row in plan if row.source is None] == [3, 3]

    mixed_df = mix_documents(df, MIXTURE)
    assert mixed_df.dtypes == df.dtypes
    mixed_rows = mixed_df.collect()
    assert set(mixed_rows) <= set(df.collect())
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_rows) == planned_copies


def test_handles_null_text_and_empty_input(spark):
    null_text_df = documents(spark, [(1, None, None, None)])
    assert collect_sorted(
        plan_mix(null_text_df, MIXTURE), "size", "target", "copies"
    ) == [(0, 0.0, 0)]
    assert mix_documents(documents(spark, []), MIXTURE).collect() == []


def test_rejects_too_many_groups(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_GROUPS", 2)
    with pytest.raises(ValueError, match="at most 2"):
        plan_mix(documents(spark, [(1, "a", "en", "web")]), MIXTURE)


def test_sample_corpus_mix_meets_source_targets(spark, medium_tables):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in read_parquet_rows(medium_tables):
        source_sizes[row["source"]] += len(words(row["text"]))
    targets = MIXTURE.targets(source_sizes)
    for row in source_mix(spark, medium_tables).collect():
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            targets[row.source],
        )
        assert row.taken <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01)


def test_documents_exceeding_bucket_quota_are_sampled_at_their_rate(spark):
    lengths = [3000] * 20 + [4 + i % 8 for i in range(30_000)]
    df = documents(
        spark,
        [(doc_id, "w " * size, "en", None) for doc_id, size in enumerate(lengths)],
    )
    mixture = Mixture({None: 1}, total_share=0.125)
    plan = plan_mix(df, mixture).collect()
    assert sum(row.copies for row in plan if row.size == 3000) in (2, 3)
    assert sum(row.copies * row.size for row in plan) == pytest.approx(
        plan[0].target, abs=100
    )
    actual_copies = Counter(
        row.doc_id for row in mix_documents(df, mixture).select("doc_id").collect()
    )
    assert actual_copies == {row.doc_id: row.copies for row in plan if row.copies}


def test_oversized_document_keeps_sampling_rate_if_it_fits_target():
    sizes = np.array([100_000, 40_000])
    rates = np.array([0.15, 1.077])
    draws = np.random.default_rng(0).random((4000, 2))
    copies = [mixing.round_oversized(sizes, rates, pair, 1e6, 1e6) for pair in draws]
    assert np.mean(copies, axis=0) == pytest.approx(rates, abs=0.02)
    assert not any(
        mixing.round_oversized(sizes, rates, pair, 100, 1e6)[0] for pair in draws
    )
