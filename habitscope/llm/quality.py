"""Document quality filtering: count-based heuristics, then per-language perplexity thresholds.

Low perplexity indicates templates, lists and keyword spam. High perplexity indicates noise or a
mislabeled language. Separate bounds apply to word perplexity, computed over the full vocabulary,
and to word-class perplexity, which reflects style. The out-of-vocabulary (OOV) rate has its own
upper bound.

A model assigns low perplexity to its own training data, even noise. Unless a model is supplied,
each language's near-duplicate clusters are therefore split into two folds, and each fold is scored
by the model trained on the other. This prevents leakage: no document is scored by a model trained
on its own cluster. Each cluster counts as one document when fitting models and thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    first,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    sqrt,
)

from habitscope.llm.documents import (
    CONTENT,
    DOC_ID,
    LANG,
    TEXT,
    content_hash,
    drop_rejected_documents,
)
from habitscope.llm.kneser_ney import KneserNey, ModelSize, fit_halves, half_tag
from habitscope.llm.model_tail import TAIL_ENTRIES, build_tail_lookup, with_tail_entries
from habitscope.llm.near_copies import CLUSTER_ID, NearDuplicateClusters
from habitscope.llm.text_statistics import STATISTICS, compute_text_statistics
from habitscope.llm.texts import Words, make_text_udf
from habitscope.llm.word_classes import language_tag
from habitscope.operators.joins import lookup_join
from habitscope.storage import materialize, releasing_shuffles


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` percent of
    them in repeated phrases.

    Perplexity bounds are derived from each language's core interval: the shortest range of log
    perplexity containing more than half of its documents, which is robust to a minority of
    outliers. The bounds extend `fence` interval widths beyond it, with the margin clamped to a
    factor between `min_margin` and `max_margin` (`min_margin` takes precedence). The margin widens
    for documents shorter than `steady_words`, whose perplexity is noisier. A language or fold only
    gets bounds if at least `min_documents` of its near-duplicate clusters pass the base rules.
    `model_size` sets the size of the per-fold models.

    The OOV rate may likewise exceed its core interval by `fence` widths or by `unseen_margin`,
    whichever is larger. Word perplexity varies by topic, so its upper margin can be up to a factor
    of `word_margin`. Its lower margin always uses that factor, because a clean document that quotes
    a training document has very low word perplexity.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    fence: float = 3.0
    min_margin: float = 1.5
    steady_words: int = 100
    min_documents: int = 20
    model_size: ModelSize = ModelSize()
    max_margin: float = 2.0
    unseen_margin: float = 0.2
    word_margin: float = 4.0


def judge_documents(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNey | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, text statistics, `base_failed` and `kept` flags, and scores.

    The scores are `perplexity`, `unseen_share` and `word_perplexity`, along with their `min_` and
    `max_` bounds, which are null if there is too little data to fit them. Pass a `model` trained on
    a trusted corpus to use it for scoring; the bounds are still computed from `documents`.

    Null text is treated as empty and fails the base rules. A null language forms its own group.
    Duplicate rows and rows with a null ID are evaluated normally; near duplicates count once when
    fitting the bounds. Bounds are inclusive. Empty input returns an empty result.
    """
    result_cols = [
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    ]
    result_cols += ["unseen_share", "max_unseen_share"]
    result_cols += ["word_perplexity", "min_word_perplexity", "max_word_perplexity"]
    return _apply_quality_rules(documents, rules, model).select(
        DOC_ID, *STATISTICS, *result_cols
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNey | None = None,
) -> DataFrame:
    """Return the rows that pass `judge_documents`, preserving all input columns."""
    rejected_df = _apply_quality_rules(documents, rules, model).filter(~col("kept"))
    return drop_rejected_documents(documents, rejected_df, content_hash(LANG, TEXT))


def _apply_quality_rules(
    documents: DataFrame, rules: QualityRules, model: KneserNey | None
) -> DataFrame:
    word_count = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    with releasing_shuffles(documents.sparkSession):
        metrics_df = materialize(
            _compute_quality_metrics(documents, rules.model_size, model)
        )
    metrics_df = metrics_df.withColumn(
        "base_failed", (word_count < rules.min_words) | is_repetitive
    )

    noise_scale = sqrt(greatest(lit(1.0), rules.steady_words / (word_count + 1)))

    def compute_margin(width: Column, max_factor: float) -> Column:
        capped_margin = least(rules.fence * width, log(lit(max_factor)))
        return noise_scale * greatest(capped_margin, log(lit(rules.min_margin)))

    low = col("log_perplexity_core")[0]
    high = col("log_perplexity_core")[1]
    word_low = col("log_word_core")[0]
    word_high = col("log_word_core")[1]
    oov_low = col("unseen_core")[0]
    oov_high = col("unseen_core")[1]
    oov_margin = noise_scale * greatest(
        rules.fence * (oov_high - oov_low), lit(rules.unseen_margin)
    )
    bounds = {
        "min_perplexity": exp(low - compute_margin(high - low, rules.max_margin)),
        "max_perplexity": exp(high + compute_margin(high - low, rules.max_margin)),
        "min_word_perplexity": exp(
            word_low - noise_scale * log(lit(rules.word_margin))
        ),
        "max_word_perplexity": exp(
            word_high + compute_margin(word_high - word_low, rules.word_margin)
        ),
        "max_unseen_share": oov_high + oov_margin,
    }
    measures = {
        "log_perplexity_core": log("perplexity"),
        "log_word_core": log("word_perplexity"),
        "unseen_core": col("unseen_share"),
    }
    intervals_df = _compute_shortest_half_bounds(
        metrics_df, rules.min_documents, **measures
    )
    with_bounds_df = lookup_join(metrics_df, intervals_df, ["tag"]).withColumns(bounds)
    is_in_bounds = col("unseen_share") <= col("max_unseen_share")
    for name in ("perplexity", "word_perplexity"):
        is_in_bounds &= col(name).between(col(f"min_{name}"), col(f"max_{name}"))
    return with_bounds_df.withColumn(
        "kept", ~col("base_failed") & coalesce(is_in_bounds, lit(True))
    )


def _compute_quality_metrics(
    documents: DataFrame, model_size: ModelSize, model: KneserNey | None
) -> DataFrame:
    """Compute each row's text statistics and scores, with the `tag` of the scoring model."""
    clusters = NearDuplicateClusters.of(documents)
    tag = language_tag(LANG)
    if model is None:
        fold = pmod(CLUSTER_ID, lit(2))
        model = fit_halves(
            clusters.one_of_each(), clusters.variants(), fold, model_size
        )
        tag = half_tag(1 - fold)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model.to_arrays())

    def find_missing_keys(texts: pa.Array, tags: pa.Array) -> dict[str, pa.Array]:
        local_model = KneserNey.from_arrays(broadcast_model.value)
        return {"keys": local_model.missing_keys(Words.of(texts), tags.to_numpy())}

    def compute_metrics(
        texts: pa.Array, tags: pa.Array, tail_entries: pa.Array
    ) -> dict[str, np.ndarray]:
        local_model = KneserNey.from_arrays(broadcast_model.value)
        words = Words.of(texts)
        scores = local_model.scores(
            words, tags.to_numpy(), build_tail_lookup(tail_entries)
        )
        return {**compute_text_statistics(texts, words), **scores}

    missing_keys = make_text_udf(find_missing_keys, "keys: array<bigint>")(TEXT, "tag")[
        "keys"
    ]
    tagged_df = clusters.rows.select(
        DOC_ID, TEXT, CONTENT, CLUSTER_ID, tag.alias("tag")
    )
    tagged_df = with_tail_entries(tagged_df, model.tail, missing_keys)
    score_fields = (
        "perplexity: double",
        "word_perplexity: double",
        "unseen_share: double",
    )
    fields = ", ".join([*(f"{name}: bigint" for name in STATISTICS), *score_fields])
    metrics = make_text_udf(compute_metrics, fields)(TEXT, "tag", TAIL_ENTRIES)
    return tagged_df.withColumn("found", metrics).select(
        DOC_ID, CONTENT, CLUSTER_ID, "tag", "found.*"
    )


def _compute_shortest_half_bounds(
    metrics_df: DataFrame, min_documents: int, **measures: Column
) -> DataFrame:
    """Compute each measure's shortest-half interval per `tag`, using one document per cluster."""

    def find_shortest_half(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("level")
        values = histogram["level"].to_numpy()
        counts = histogram["count"].to_numpy()
        cum_counts = np.cumsum(counts)
        ends = np.searchsorted(
            cum_counts, cum_counts - counts + cum_counts[-1] // 2 + 1
        )
        ends = ends[ends < len(values)]
        start = np.argmin(values[ends] - values[: len(ends)])
        interval = pa.array([[values[start], values[ends[start]]]])
        result = (
            histogram.select(["tag", "measure"])
            .slice(0, 1)
            .append_column("core", interval)
        )
        return result if cum_counts[-1] >= min_documents else result.slice(0, 0)

    # Round to three decimals so each language has a few thousand bins, regardless of corpus size.
    agg_exprs = [
        min_by(F.round(value, 3), CONTENT).alias(name)
        for name, value in measures.items()
    ]
    clusters_df = (
        metrics_df.filter(~col("base_failed"))
        .groupBy("tag", CLUSTER_ID)
        .agg(*agg_exprs)
    )
    long_df = clusters_df.unpivot("tag", list(measures), "measure", "level")
    histograms = (
        long_df.groupBy("tag", "measure", "level").count().groupBy("tag", "measure")
    )
    intervals_df = histograms.applyInArrow(
        find_shortest_half, "tag bigint, measure string, core array<double>"
    )
    return (
        intervals_df.groupBy("tag").pivot("measure", list(measures)).agg(first("core"))
    )
