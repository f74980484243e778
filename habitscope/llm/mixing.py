"""Resample sources to match target mixture weights.

Sizes are measured in words. Reweighting sources alone would also skew the language and document
length distributions, so entropy balancing finds sampling rates that meet every source's target and
preserve those distributions as far as the targets allow. The rates are then rounded to copy counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    ceil,
    col,
    concat_ws,
    count,
    element_at,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    posexplode,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from habitscope.functions.columns import map_literal, null_to_zero
from habitscope.llm.documents import DOC_ID, LANG, SOURCE, TEXT
from habitscope.llm.entropy_balance import Constraint, solve_sampling_rates
from habitscope.llm.texts import split_words, make_text_udf
from habitscope.operators.joins import lookup_join
from habitscope.storage import materialize

# Limit on sources, languages and length bands combined, as the Newton system over them is dense.
MAX_GROUPS = 4096
# Approximate size of a rounding batch (the `lot` column). Batches spread large sources over tasks.
DOCUMENTS_PER_BATCH = 1024
WORDS_PER_BATCH = 4_000_000
# A document is oversized above this fraction of the words that its batch can round up or down.
OVERSIZE_SHARE = 0.25
# Uncompensated rounding error allowed per oversized batch, as a fraction of the source's target.
OVERSIZE_TOLERANCE = 0.01
# Slack that lets the preserved distributions deviate to meet source targets; see `Constraint`.
STEADY_SLACK = 0.05

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing a corpus.

    `weights` maps sources to weights, or is a function that builds that mapping from the sources
    (sorted by code point, null last). Sources without a weight are excluded. The word budget is
    `total_share` of the corpus, and no document is sampled more than `max_copies` times. The mix
    preserves the distributions of document length and of each `steady` column.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    total_share: float = 1.0
    max_copies: int = 3
    steady: Sequence[str] = (LANG,)
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, float]:
        """Return the target word count per source, redistributing any shortfall by weight."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = self.weights(sources) if callable(self.weights) else self.weights
        included = [source for source in sources if weights.get(source, 0) > 0]
        remaining_words = self.total_share * sum(sizes.values())
        remaining_weight = sum(weights[source] for source in included)
        targets = dict.fromkeys(sources, 0.0)
        for source in sorted(
            included, key=lambda source: sizes[source] / weights[source]
        ):
            allocation = remaining_words * weights[source] / remaining_weight
            targets[source] = min(allocation, float(self.max_copies * sizes[source]))
            remaining_words -= targets[source]
            remaining_weight -= weights[source]
        return targets


def plan_mix(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies` per row.

    A source's sampled size differs from its `target` by less than one document per batch, and
    usually by a few words. Oversized documents are rounded separately, at their own rate, as long
    as the rest of the source can offset the error. The result is independent of row order and
    partitioning.

    Null is treated as a separate source or language. A null or empty text has size 0 and no copies.
    Duplicate rows and rows with a null id each count as a document. Empty input gives an empty
    result. Raises `ValueError` if there are more than `MAX_GROUPS` groups.
    """
    sized = materialize(_with_size_and_groups(documents, mixture))
    planned = _with_copy_counts(sized, _plan_cells(sized, mixture), mixture.seed)
    return planned.select(
        DOC_ID, SOURCE, "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row, with all columns, by its `plan_mix` copy count. Reads the input twice.

    The texts are shuffled once, which also interleaves the sources across output partitions.
    """
    cells = _plan_cells(materialize(_with_size_and_groups(documents, mixture)), mixture)
    rows = _with_size_and_groups(documents, mixture, struct("*").alias("row"))
    planned = _with_copy_counts(rows, cells, mixture.seed)
    return planned.select(inline(array_repeat("row", "copies")))


def round_rates(sizes: np.ndarray, rates: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Stochastically round rates to preserve the total size, given random draws between 0 and 1.

    A rate is rounded up with probability equal to its fractional part, rescaled to the remaining
    word budget, unless that would make the total unreachable. When documents are sorted largest
    first, the small ones offset the rounding error of the large ones.
    """
    copies = np.floor(rates).astype(np.int32)
    fractions = np.where(sizes > 0, rates - copies, 0)
    budget = expected_words = float(fractions @ sizes)
    available_words = int(sizes[fractions > 0].sum())
    for index in np.flatnonzero(fractions):
        size = int(sizes[index])
        fraction = float(fractions[index])
        available_words -= size
        surplus = max(size - budget, 0)
        shortfall = max(budget - available_words, 0)
        is_sampled = draws[index] * expected_words < fraction * budget
        if surplus < shortfall or (surplus == shortfall and is_sampled):
            copies[index] += 1
            budget -= size
        expected_words -= fraction * size
    return copies


def round_oversized(
    sizes: np.ndarray,
    rates: np.ndarray,
    draws: np.ndarray,
    max_surplus: float,
    max_shortfall: float,
) -> np.ndarray:
    """Round by systematic sampling, using each fractional part as a probability regardless of size.

    The total changes by less than the largest size. If the error exceeds `max_surplus` or
    `max_shortfall` words, the source cannot offset it, so this falls back to `round_rates`.
    """
    copies = np.floor(rates)
    cumulative_fractions = np.cumsum(np.append(draws.sum() % 1, rates - copies))
    copies = (copies + np.diff(np.floor(cumulative_fractions))).astype(np.int32)
    is_within_tolerance = -max_shortfall <= (copies - rates) @ sizes <= max_surplus
    return copies if is_within_tolerance else round_rates(sizes, rates, draws)


def _with_size_and_groups(
    documents: DataFrame, mixture: Mixture, *extra_cols: Column
) -> DataFrame:
    """Compute each row's `size` and the names of its `groups`, with the source group first."""
    word_count = make_text_udf(
        lambda texts: {"size": split_words(texts)[1]}, "size: bigint"
    )
    group_names = [_group_name(name, col(name)) for name in (SOURCE, *mixture.steady)]
    sized = documents.select(
        DOC_ID,
        SOURCE,
        word_count(TEXT)["size"].alias("size"),
        array(*group_names).alias("groups"),
        *extra_cols,
    )
    # Each length band spans a factor of four.
    length_band = _group_name("", shiftright(length(F.bin("size")), 1))
    return sized.withColumn("groups", array_append("groups", length_band))


def _group_name(attribute: str, value: Column) -> Column:
    return concat_ws("=", lit(attribute), value.cast("string"))


def _with_copy_counts(sized: DataFrame, cells: DataFrame, seed: int) -> DataFrame:
    """Inner join rows to `cells` and round `adjusted_rate` to `copies` within each batch."""

    def round_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(
            [("size", "descending"), ("draw", "ascending"), ("rate", "ascending")]
        )
        columns = [batch[name].to_numpy() for name in ("size", "adjusted_rate", "draw")]
        tolerance = batch["leeway"][0].as_py()
        copies = (
            round_oversized(*columns, *tolerance)
            if tolerance
            else round_rates(*columns)
        )
        return batch.append_column("copies", pa.array(copies))

    has_words = col("size") > 0
    with_rates = lookup_join(
        sized, cells.drop(SOURCE), ["groups"], "inner"
    ).withColumns(
        {
            "rate": when(has_words, col("rate")).otherwise(0.0),
            "adjusted_rate": when(has_words, col("adjusted_rate")).otherwise(0.0),
            "lot": pmod(xxhash64(DOC_ID), "lots"),
            "draw": shiftrightunsigned(xxhash64(lit(seed), DOC_ID), 11) / 2**53,
        }
    )
    schema = with_rates.withColumn("copies", lit(None).cast("int")).schema
    return with_rates.groupBy(SOURCE, "oversized_band", "lot").applyInArrow(
        round_batch, schema
    )


def _plan_cells(sized: DataFrame, mixture: Mixture) -> DataFrame:
    """Plan each cell's rates and batches. `adjusted_rate` offsets oversized rounding error."""
    cells = materialize(_with_oversized_batches(_compute_cell_rates(sized, mixture)))
    is_oversized = isnotnull("oversized_band")
    rate = col("rate")
    cells = cells.withColumn("adjusted_rate", rate)
    if not cells.filter(is_oversized).isEmpty():
        rounded = _with_copy_counts(sized, cells.filter(is_oversized), mixture.seed)
        rounding_error = F.sum(
            (col("copies") - rate).cast("decimal(18, 12)") * col("size")
        )
        surpluses = rounded.groupBy(SOURCE).agg(
            rounding_error.cast("double").alias("surplus")
        )
        surplus, fraction = col("surplus"), rate % 1
        adjustment = (
            when(is_oversized | (fraction == 0), 0.0)
            .when(surplus > 0, -fraction * (surplus / greatest(surplus, "owed")))
            .when(
                surplus < 0, (1 - fraction) * (-surplus / greatest(-surplus, "spare"))
            )
        )
        cells = lookup_join(cells, surpluses, [SOURCE], null_safe=True)
        cells = cells.withColumn("adjusted_rate", rate + null_to_zero(adjustment))
    return cells.drop("surplus", "owed", "spare")


def _with_oversized_batches(cells: DataFrame) -> DataFrame:
    """Batch cells with oversized documents separately, per source and `oversized_band`.

    The source's other cells can drop `owed` words by rounding down or add `spare` words by rounding
    up. Each oversized batch gets a share of both as its error tolerance (`leeway`), in proportion
    to its document length.
    """
    by_source = Window.partitionBy(SOURCE)
    by_band = Window.partitionBy(SOURCE, "oversized_band")
    removable = col("rate") % 1 * col("tokens")
    addable = (ceil("rate") - col("rate")) * col("tokens")
    margin = least(
        F.sum(removable).over(by_source), F.sum(addable).over(by_source)
    ) / col("lots")
    is_long = (
        (col("lots") > 1) & (removable > 0) & (col("longest") > OVERSIZE_SHARE * margin)
    )
    cells = cells.withColumn("oversized_band", when(is_long, element_at("groups", -1)))

    is_oversized = isnotnull("oversized_band")
    num_docs = F.sum("documents").over(by_band)
    num_words = F.sum("tokens").over(by_band)
    num_batches = ceil(
        greatest(num_docs / DOCUMENTS_PER_BATCH, num_words / WORDS_PER_BATCH)
    )
    cells = cells.withColumns(
        {
            "lots": when(is_oversized, num_batches).otherwise(col("lots")),
            "longest": when(is_oversized, F.max("longest").over(by_band)),
            "band_cells": count("*").over(by_band),
            "owed": null_to_zero(F.sum(when(~is_oversized, removable)).over(by_source)),
            "spare": null_to_zero(F.sum(when(~is_oversized, addable)).over(by_source)),
        }
    )
    max_error = F.sum(col("longest") * col("lots") / col("band_cells")).over(by_source)
    share = col("longest") / max_error
    min_tolerance = OVERSIZE_TOLERANCE * col("target")
    tolerance = array(
        *(greatest(share * col(c), min_tolerance) for c in ("owed", "spare"))
    )
    cells = cells.withColumn("leeway", when(is_oversized, tolerance))
    return cells.drop("tokens", "documents", "longest", "band_cells")


def _compute_cell_rates(sized: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute `rate` per cell (group combination), with its source's size, target and batches."""
    totals = F.sum("size").alias("tokens"), count("*").alias("documents")
    max_size = F.max("size").alias("longest")
    cells = materialize(sized.groupBy(SOURCE, "groups").agg(*totals, max_size))
    groups = _collect_group_totals(cells)
    sources = [group for group in groups if group.is_source]
    targets = mixture.targets({source.source: source.tokens for source in sources})
    scale = sum(targets.values()) / max(sum(source.tokens for source in sources), 1)

    constraints = {}
    for group in groups:
        target = targets[group.source] if group.is_source else scale * group.tokens
        if target > 0 and group.is_source:
            constraints[group.name] = Constraint(
                target, start=math.log(target / group.tokens)
            )
        elif target > 0:
            constraints[group.name] = Constraint(target, STEADY_SLACK)

    source_stats = {
        row.name: {
            "source_size": row.tokens,
            "target": targets[row.source],
            "lots": math.ceil(
                max(row.documents / DOCUMENTS_PER_BATCH, row.tokens / WORDS_PER_BATCH)
            ),
        }
        for row in sources
    }
    stats_map = map_literal(
        source_stats, "struct<source_size: bigint, target: double, lots: bigint>"
    )
    rate = solve_sampling_rates(cells, constraints, mixture.max_copies).alias("rate")
    with_rates = cells.select("*", rate, stats_map[col("groups")[0]].alias("facts"))
    return with_rates.select(*cells.columns, "rate", "facts.*")


def _collect_group_totals(cells: DataFrame) -> list[Row]:
    memberships = cells.select("*", posexplode("groups").alias("place", "name"))
    totals = memberships.groupBy("name", (col("place") == 0).alias("is_source")).agg(
        first(SOURCE).alias(SOURCE),
        *(F.sum(c).alias(c) for c in ("tokens", "documents")),
    )
    groups = totals.orderBy("name").limit(MAX_GROUPS + 1).collect()
    if len(groups) > MAX_GROUPS:
        raise ValueError(
            f"A mix can balance at most {MAX_GROUPS} sources and other groups"
        )
    return groups
