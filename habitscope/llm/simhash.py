"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

A covering family (Pagh, "Locality-sensitive Hashing without False Negatives", 2016) is a set of bit
masks such that any `radius` bit positions are all excluded by at least one mask. Fingerprints
within that Hamming distance therefore match under some mask, so bucketing by masked fingerprint
produces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    posexplode,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from habitscope.functions.columns import array_literal
from habitscope.llm.arrays import run_ids, run_positions, run_starts, union_sets
from habitscope.llm.buckets import (
    BUCKET,
    MAX_BUCKET_ENTRIES,
    SKEWED_BUCKET_SIZE,
    Columns,
    iter_bucket_pairs,
    hamming_distances,
    scan_buckets,
    with_skewed_bucket_size,
)
from habitscope.llm.components import connected_components
from habitscope.llm.documents import (
    CONTENT,
    DOC_ID,
    TEXT,
    content_hash,
    deduplicate_documents,
    drop_rejected_documents,
)
from habitscope.llm.texts import (
    HASH_SEED,
    get_bytes_and_offsets,
    split_words,
    make_text_udf,
)
from habitscope.operators.joins import salted_join
from habitscope.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. Shingles are n-grams
    of `shingle_words` words, ASCII-lowercased and joined with single spaces. A shorter text forms a
    single shingle. Null text and text without words have fingerprint 0.
    """
    batch_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return make_text_udf(batch_fn, "fingerprint: bigint")(text)["fingerprint"]


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build a covering family of 2^(radius + 1) - 1 masks that all include `fixed_mask`.

    Each free bit is labeled with a binary vector of length radius + 1, and mask v contains the bits
    whose label has an odd dot product with v. For any `radius` labels, some v is orthogonal to all
    of them, so any `radius` free bits are excluded by at least one mask.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(_BITS) if not fixed_mask >> bit & 1]
    labels = {bit: vectors[index % len(vectors)] for index, bit in enumerate(free_bits)}
    return [
        fixed_mask
        | sum((label & vector).bit_count() % 2 << bit for bit, label in labels.items())
        for vector in vectors
    ]


def find_fingerprint_links(
    nodes_df: DataFrame, max_distance: int, max_bucket_entries: int = MAX_BUCKET_ENTRIES
) -> DataFrame:
    """Return edges connecting the `node`s of all distinct `fingerprint`s within `max_distance`.

    Each bucket emits a spanning forest, so there is at most one edge per entry. Skewed buckets are
    split by a second covering family over the bits outside their mask, which leaves only about a
    quarter of all bits free to vary.
    """

    def build_spanning_forest(batch: Columns) -> Iterator[Columns]:
        nodes = batch["node"]
        fingerprints = batch["fingerprint"]
        roots = np.arange(len(nodes))
        for left, right in iter_bucket_pairs(batch[BUCKET]):
            is_match = (
                hamming_distances(fingerprints[left], fingerprints[right])
                <= max_distance
            )
            union_sets(roots, left[is_match], right[is_match])
        is_non_root = nodes[roots] != nodes
        yield {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}

    masks = build_covering_masks(max_distance)
    coarse_masks = array_literal(_to_signed_int64(masks), "bigint")
    fine_masks = array_literal(
        [_to_signed_int64(build_covering_masks(max_distance, m)) for m in masks],
        "array<bigint>",
    )
    bucket_key = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))

    entries_df = nodes_df.select(
        "node", "fingerprint", posexplode(coarse_masks).alias("table", "mask")
    )
    entries_df = with_skewed_bucket_size(
        entries_df.withColumn(BUCKET, bucket_key), "fingerprint", max_bucket_entries
    )
    selected_masks = when(isnull(SKEWED_BUCKET_SIZE), array("mask")).otherwise(
        fine_masks[col("table")]
    )
    entries_df = entries_df.select(
        "node", "fingerprint", explode(selected_masks).alias("mask")
    )
    return scan_buckets(
        entries_df, bucket_key, build_spanning_forest, "node bigint, root bigint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum ID).

    Documents are connected if their fingerprints differ in at most `max_distance` bits.
    Fingerprints are deduplicated before the search, so a group of any size costs one entry per
    distinct fingerprint.

    All texts without words form one group. Rows that share an ID each get an output row, and
    fingerprints with the same minimum ID are connected. A row with a null ID adds no edges; it gets
    the group of an identical fingerprint, or null if there is none. Empty input returns an empty
    result.
    """
    return _cluster_fingerprints(
        _materialize_fingerprints(documents, shingle_words), max_distance
    ).drop(CONTENT)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the minimum-ID document of each group from `near_duplicate_groups`, with all columns.

    Rows with the same ID and text are deduplicated deterministically. Rows with a null ID that
    belong to no group are also kept.
    """
    fingerprints_df = _materialize_fingerprints(documents, shingle_words)
    near_duplicates_df = _cluster_fingerprints(fingerprints_df, max_distance).filter(
        ~col(DOC_ID).eqNullSafe(col("component_id"))
    )
    filtered_df = drop_rejected_documents(
        documents, near_duplicates_df, content_hash(TEXT)
    )
    duplicate_keys_df = (
        fingerprints_df.groupBy(DOC_ID, CONTENT).count().filter(col("count") > 1)
    )
    return deduplicate_documents(filtered_df, duplicate_keys_df, content_hash(TEXT))


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(TEXT, shingle_words).alias("fingerprint")
    return materialize(documents.select(DOC_ID, content_hash(TEXT), fingerprint))


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    min_id = F.min(DOC_ID).cast("bigint").alias("node")
    nodes_df = materialize(
        fingerprints_df.dropna(subset=DOC_ID).groupBy("fingerprint").agg(min_id)
    )
    components_df = connected_components(find_fingerprint_links(nodes_df, max_distance))
    component_id = coalesce("component", "node").alias("component_id")
    labels_df = nodes_df.join(components_df, "node", "left").select(
        "fingerprint", component_id
    )
    return salted_join(fingerprints_df, labels_df, ["fingerprint"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    hashes, shingle_counts = _shingle_hashes(texts, shingle_words)
    # Counting byte values first takes 8 passes over the hashes, versus 64 for counting bits.
    bin_offsets = run_ids(shingle_counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return {"fingerprint": bits.view("<i8").ravel()}


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the shingle count per text."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    data, offsets = get_bytes_and_offsets(words)
    joined_words = np.insert(data, offsets[1:], ord(" ")).tobytes()
    word_starts = offsets + np.arange(len(offsets))

    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_word_idx = np.repeat(run_starts(word_counts), shingle_counts) + run_positions(
        shingle_counts
    )
    starts = word_starts[first_word_idx]
    ends = word_starts[first_word_idx + np.repeat(widths, shingle_counts)] - 1
    hashes = (
        xxh64_intdigest(joined_words[start:end], HASH_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, "<u8", len(first_word_idx)), shingle_counts


def _to_signed_int64(masks: list[int]) -> list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()
