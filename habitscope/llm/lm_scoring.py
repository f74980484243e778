"""Score documents with a word n-gram model stored in a log-frequency Bloom filter.

Each n-gram order is interpolated with the lower orders, down to add-one smoothed unigrams, using a
weight that grows with the context count. Counts come from the broadcast filter, so scoring needs no
shuffle until the corpus outgrows it. An exact add-one unigram score serves as a baseline that shows
how much the context contributes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
)

from habitscope.functions.columns import null_to_zero
from habitscope.llm.arrays import SortedArrays, lookup_sorted, run_sums, sort_by_key
from habitscope.llm.bloom_counts import (
    build_filter,
    quantize_count,
    compute_filter_size,
    probe_levels,
)
from habitscope.llm.documents import DOC_ID, TEXT, content_hash
from habitscope.llm.model_tail import (
    EMPTY_ENTRIES,
    TAIL_ENTRIES,
    group_missing_keys_by_text,
    build_tail_lookup,
    with_tail_entries,
)
from habitscope.llm.ngram_counts import Tokens, count_ngrams
from habitscope.llm.texts import make_text_udf
from habitscope.operators.joins import salted_join
from habitscope.storage import materialize

# Keep scoring batches small, since each worker also holds a copy of the filter in memory.
SCORING_BATCH_BYTES = 512 * 1024


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for a language model over n-grams of up to `order` tokens.

    The interpolation weight approaches `context_weight` for very frequent contexts, and is half of
    that for a context seen `half_weight_count` times.

    The filter grows with the corpus up to `max_filter_bytes`. Beyond that, the levels (quantized
    counts) of the rarest n-grams are joined to the texts that contain them. Exact counts are also
    broadcast for at most `frequent_words` words; counts for all other words are joined.
    """

    order: int = 2
    context_weight: float = 0.3
    half_weight_count: float = 5.0
    max_filter_bytes: int = 256 * 1024 * 1024
    frequent_words: int = 1_000_000


class BloomModel(NamedTuple):
    """A Bloom filter's bit array (`words`) and the mean count per n-gram order and level."""

    words: np.ndarray
    level_counts: np.ndarray
    unigram_total: int
    context_weight: float
    half_weight_count: float

    def probabilities(
        self, tokens: Tokens, tail: SortedArrays = EMPTY_ENTRIES
    ) -> np.ndarray:
        """Return each token's conditional probability, using levels from the filter and `tail`."""
        unigrams, *higher_orders = tokens.ngrams(len(self.level_counts))
        max_level = self.level_counts.shape[1] - 1
        levels = self._levels(unigrams, np.full(len(unigrams), max_level), tail)
        counts = self.level_counts[0][levels]
        end_level, end_count = levels[-1], counts[-1]
        probs = (counts + 1) / self.unigram_total
        for keys, level_counts in zip(higher_orders, self.level_counts[1:]):
            # An n-gram is no more frequent than its parts; this cuts probes and false positives.
            upper_bounds = np.minimum(tokens.preceding(levels, end_level), levels)
            levels = self._levels(keys, upper_bounds, tail)
            context_counts = tokens.preceding(counts, end_count)
            counts = np.minimum(level_counts[levels], context_counts)
            weight_per_count = self.context_weight / (
                context_counts + self.half_weight_count
            )
            probs = (
                weight_per_count * counts
                + (1 - weight_per_count * context_counts) * probs
            )
        return probs

    def keys_below(self, tokens: Tokens, level: int) -> pa.Array:
        """Return, per text, the n-gram keys whose level in the filter is below `level`."""
        order = len(self.level_counts)
        keys = np.column_stack(tokens.ngrams(order)).ravel()
        is_below = probe_levels(self.words, keys, np.full(len(keys), level)) < level
        return group_missing_keys_by_text(keys, is_below, tokens.counts * order)

    def _levels(
        self, keys: np.ndarray, upper_bounds: np.ndarray, tail: SortedArrays
    ) -> np.ndarray:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        unique_bounds = np.zeros(len(unique_keys), np.int64)
        unique_bounds[inverse] = upper_bounds
        probed = probe_levels(self.words, unique_keys, unique_bounds)
        return np.maximum(
            probed, lookup_sorted(*tail, unique_keys, 0).astype(np.int64)
        )[inverse]


@dataclass(frozen=True)
class LanguageModel:
    """A Bloom filter model with exact word counts: `frequent` in sorted arrays, `rare` in a table.

    The filter stores n-grams at or above `min_level`. If that exceeds 1, `tail` stores the rest.
    """

    bloom: BloomModel
    min_level: int
    tail: DataFrame | None
    train_tokens: int
    frequent: SortedArrays
    rare: DataFrame


def fit_language_model(
    documents: DataFrame, settings: ScoringSettings = ScoringSettings()
) -> LanguageModel:
    """Fit the model on all rows, including duplicates. Empty input leaves every token unknown."""
    ngram_counts = materialize(count_ngrams(documents, settings.order))
    ngrams = ngram_counts.withColumn("level", quantize_count("count"))
    agg_exprs = count("*").alias("ngrams"), F.sum("count").alias("tokens")
    histogram = ngrams.groupBy("length", "level").agg(*agg_exprs).collect()
    unigrams = [row for row in histogram if row.length == 1]

    level_counts = np.zeros(
        (settings.order, max((row.level for row in histogram), default=0) + 1)
    )
    for row in histogram:
        level_counts[row.length - 1, row.level] = row.tokens / row.ngrams

    def get_filter_size(level: int) -> int:
        return compute_filter_size(
            sum(row.ngrams * row.level for row in histogram if row.level >= level)
        )

    def get_vocab_size(level: int) -> int:
        return sum(row.ngrams for row in unigrams if row.level >= level)

    min_level = _find_min_level(
        histogram, get_filter_size, settings.max_filter_bytes // 8
    )
    is_in_filter = col("level") >= min_level
    filter_words = build_filter(ngrams.filter(is_in_filter), get_filter_size(min_level))
    tail = ngrams.filter(~is_in_filter).select("key", col("level").alias("value"))
    train_tokens = sum(row.tokens for row in unigrams)
    unigram_total = train_tokens + get_vocab_size(1) + 1
    weights = settings.context_weight, settings.half_weight_count

    is_frequent = col("level") >= _find_min_level(
        unigrams, get_vocab_size, settings.frequent_words
    )
    vocabulary = ngrams.filter(col("length") == 1)
    frequent = vocabulary.filter(is_frequent).select("key", "count").toArrow()
    return LanguageModel(
        BloomModel(filter_words, level_counts, unigram_total, *weights),
        min_level,
        tail if min_level > 1 else None,
        train_tokens,
        sort_by_key(frequent["key"].to_numpy(), frequent["count"].to_numpy()),
        vocabulary.filter(~is_frequent).select("key", "count"),
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (in vocabulary), `base_score` and `score` per row.

    Both scores are log10 probabilities of the whole text: `base_score` uses exact add-one unigrams
    and `score` uses the Bloom filter model. A null or empty text consists of only the end token.
    Duplicate rows and rows with a null id are scored normally. Empty input gives an empty result.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (tuple(model.bloom), model.frequent)
    )
    min_level = model.min_level

    def find_missing_keys(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "keys": BloomModel(*model_bc.value[0]).keys_below(
                Tokens.of(texts), min_level
            )
        }

    def score_batch(
        texts: pa.Array, tail_entries: pa.Array
    ) -> dict[str, np.ndarray | pa.Array]:
        bloom, frequent = model_bc.value
        tokens = Tokens.of(texts)
        unique_keys, inverse = np.unique(tokens.keys, return_inverse=True)
        counts = lookup_sorted(*frequent, unique_keys, 0)[inverse]
        probabilities = BloomModel(*bloom).probabilities(
            tokens, build_tail_lookup(tail_entries)
        )
        return {
            "n_tokens": tokens.counts,
            "known": run_sums(counts > 0, tokens.counts),
            "logs": run_sums(np.log10(counts + 1), tokens.counts),
            "others": group_missing_keys_by_text(
                tokens.keys, counts == 0, tokens.counts
            ),
            "score": run_sums(np.log10(probabilities), tokens.counts),
        }

    missing_keys = make_text_udf(find_missing_keys, "keys: array<bigint>")(TEXT)["keys"]
    texts = documents.select(DOC_ID, TEXT, content_hash(TEXT))
    texts = with_tail_entries(texts, model.tail, missing_keys)
    schema = "n_tokens: bigint, known: bigint, logs: double, others: array<bigint>, score: double"
    scores_col = make_text_udf(score_batch, schema, SCORING_BATCH_BYTES)(
        TEXT, TAIL_ENTRIES
    )
    scored = texts.select(DOC_ID, scores_col.alias("found"))
    # Materialize the generated row ids so that they stay stable across task retries.
    rows = materialize(
        scored.select(DOC_ID, "found.*", monotonically_increasing_id().alias("row"))
    )
    model_bc.destroy()

    unmatched_keys = rows.select("row", explode("others").alias("key"))
    rare = salted_join(unmatched_keys, model.rare, ["key"], "inner").groupBy("row")
    rare = rare.agg(
        count("*").alias("rare"), F.sum(log10(col("count") + 1)).alias("more")
    )
    log_normalizer = col("n_tokens") * math.log10(model.bloom.unigram_total)
    return rows.join(rare, "row", "left").select(
        DOC_ID,
        "n_tokens",
        (col("known") + null_to_zero("rare")).alias("n_known"),
        (col("logs") + null_to_zero("more") - log_normalizer).alias("base_score"),
        "score",
    )


def _find_min_level(
    histogram: Sequence[Row], get_size: Callable[[int], int], limit: int
) -> int:
    """Return the lowest level such that the n-grams at or above it fit within `limit`."""
    stop_level = max((row.level for row in histogram), default=0) + 1
    return next(
        (level for level in range(1, stop_level) if get_size(level) <= limit),
        stop_level,
    )
