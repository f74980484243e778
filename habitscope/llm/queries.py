"""Corpus queries with production settings. Each reads its input tables from a data directory.

Tokenizer files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment
variable.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, octet_length

from habitscope.llm.documents import DOC_ID, TEXT
from habitscope.llm.embedding_dedup import find_embedding_duplicates
from habitscope.llm.licenses import scan_licenses
from habitscope.llm.lm_scoring import fit_language_model, score_documents
from habitscope.llm.mixing import Mixture, Source, Weights, plan_mix
from habitscope.llm.packing import pack_documents, build_piece_index
from habitscope.llm.quality import judge_documents
from habitscope.llm.sharding import SHARD, SLOT, ShardLayout, write_shards
from habitscope.llm.simhash import near_duplicate_groups
from habitscope.llm.token_counts import count_tokens
from habitscope.storage import new_shared_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1
SHARDS = 64


def rotating_weights(sources: Sequence[Source]) -> Weights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


MIXTURE = Mixture(rotating_weights)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2048-token sequences."""
    path = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(documents, path, SEQUENCE_TOKENS, END_ID)


def is_held_out() -> Column:
    """Flag the one in seven documents held out from language model training."""
    return (crc32(col(DOC_ID).cast("string")) % 7).eqNullSafe(2)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the 512-token limit."""
    path = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts_df = count_tokens(read_documents(spark, data_dir), path)
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (`taken`), with source weights cycling 1, 2, 3."""
    plan_df = plan_mix(read_documents(spark, data_dir), MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        DOC_ID, "size", "source_size", "target", sampled_words, "source", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and quality filter result."""
    return judge_documents(read_documents(spark, data_dir))


def document_shards(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write 64 shards, then read back each document's shard, slot, size and checksum."""
    output_path = output_path or new_shared_path(spark, "shards")
    sharded_df = write_shards(
        read_documents(spark, data_dir), ShardLayout.even(SHARDS), output_path
    )
    text = coalesce(TEXT, lit(""))
    n_bytes = octet_length(text).cast("bigint").alias("n_bytes")
    return sharded_df.select(
        DOC_ID, SHARD, SLOT, n_bytes, crc32(text).alias("text_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document piece in the packed sequences."""
    return build_piece_index(
        pack_for_training(read_documents(spark, data_dir), tokenizer_dir)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the most restrictive license family."""
    return scan_licenses(read_documents(spark, data_dir))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree at a 0.9 cosine threshold and its component's minimum ID."""
    return find_embedding_duplicates(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model fitted on the training split."""
    documents = read_documents(spark, data_dir)
    model = fit_language_model(documents.filter(~is_held_out()))
    return score_documents(documents, model).select(
        DOC_ID,
        is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
