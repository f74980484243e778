"""Cluster near-duplicates with MinHash LSH, so that statistics can count a duplicated text once.

Texts in the same language are linked if all min-hashes in any band match. This is deliberately
looser than the SimHash radius: if even a few percent of a large duplicate group were left out of
its cluster, a model would still memorize their text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, xxhash64

from habitscope.llm.arrays import run_starts, splitmix64_hash
from habitscope.llm.components import connected_components
from habitscope.llm.documents import CONTENT, DOC_ID, LANG, TEXT, content_hash
from habitscope.llm.ngram_counts import Tokens
from habitscope.llm.texts import make_text_udf
from habitscope.operators.joins import LookupTable, lookup_join
from habitscope.storage import materialize

CLUSTER_ID = "copy_class"

SHINGLE_TOKENS = 3
# A pair is linked with probability 0.99 at a Jaccard similarity of 0.7, and 0.002 at 0.1.
BANDS = 16
HASHES_PER_BAND = 4

_MINHASH_MULTIPLIERS = (
    splitmix64_hash(np.arange(1, BANDS * HASHES_PER_BAND + 1)).astype(np.uint32) | 1
)


class NearDuplicateClusters(NamedTuple):
    """Clustered documents. `rows` has `doc_id`, `text`, `lang`, `CONTENT` hash and `CLUSTER_ID`.

    The cluster id is the minimum content hash in the text's connected component. The full set of
    texts is shuffled only if there are too many duplicate hashes to broadcast.
    """

    rows: DataFrame
    signatures: DataFrame

    @classmethod
    def of(cls, documents: DataFrame) -> NearDuplicateClusters:
        rows = documents.select(DOC_ID, TEXT, LANG, content_hash(LANG, TEXT))
        bands = make_text_udf(_band_hashes, "bands: array<bigint>")(TEXT)["bands"]
        signatures = materialize(rows.select(CONTENT, LANG, bands.alias("bands")))
        clusters = connected_components(_find_lsh_links(signatures)).toDF(
            CONTENT, CLUSTER_ID
        )
        rows = lookup_join(rows, clusters, [CONTENT])
        return cls(
            rows.withColumn(CLUSTER_ID, coalesce(CLUSTER_ID, CONTENT)), signatures
        )

    def one_of_each(self) -> DataFrame:
        """Return one row per cluster, without `doc_id`. Only exact duplicate texts are grouped."""
        counts = self.signatures.groupBy(CONTENT).count()
        duplicates = LookupTable.of(counts.filter(col("count") > 1).select(CONTENT))
        canonical = self.rows.filter(col(CONTENT) == col(CLUSTER_ID)).drop(DOC_ID)
        deduped = duplicates.attach_to(canonical, [CONTENT], "left_semi").distinct()
        return duplicates.attach_to(canonical, [CONTENT], "left_anti").union(
            materialize(deduped)
        )

    def variants(self) -> DataFrame:
        """Return the rows whose text differs from their cluster's canonical text."""
        return self.rows.filter(col(CONTENT) != col(CLUSTER_ID))


def _find_lsh_links(signatures: DataFrame) -> DataFrame:
    """Link each text to the minimum content hash in each shared bucket, at most once per band."""
    entries = signatures.withColumn("band", explode("bands"))
    entries = entries.select(CONTENT, xxhash64(LANG, "band").alias("bucket"))
    agg_exprs = F.min(CONTENT).alias("least"), (F.min(CONTENT) < F.max(CONTENT)).alias(
        "is_shared"
    )
    shared_buckets = (
        entries.groupBy("bucket").agg(*agg_exprs).filter("is_shared").drop("is_shared")
    )
    return lookup_join(entries, shared_buckets, ["bucket"], "inner").select(
        CONTENT, "least"
    )


def _band_hashes(texts: pa.Array) -> dict[str, pa.Array]:
    tokens = Tokens.of(texts)
    shingles = (tokens.ngrams(SHINGLE_TOKENS)[-1] >> 32).astype(np.uint32)
    starts = run_starts(tokens.counts)
    bands = np.tile(splitmix64_hash(np.arange(BANDS)), (len(texts), 1))
    for factors in _MINHASH_MULTIPLIERS.reshape(HASHES_PER_BAND, BANDS):
        min_hashes = [
            np.minimum.reduceat(shingles * factor, starts) for factor in factors
        ]
        bands = splitmix64_hash(bands + np.stack(min_hashes, axis=1))
    return {
        "bands": pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * BANDS, bands.ravel()
        )
    }
