"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's documents and the table directory. Its
output is materialized to shared storage before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitscope.llm.mixing import mix_documents
from habitscope.llm.quality import drop_low_quality
from habitscope.llm.queries import MIXTURE, pack_for_training, read_documents
from habitscope.llm.simhash import drop_near_duplicates
from habitscope.storage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those outside their language's perplexity band."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of similar SimHash fingerprints and drop duplicate rows."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, keeping its id. Null is treated as its own source."""
    return mix_documents(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document copies into 2048-token sequences, one row each with ids and documents."""
    sequences = pack_for_training(docs)
    return sequences.withColumn("doc_ids", sequences["pieces.doc_id"])


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packed sequences; empty if every document is filtered out."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
