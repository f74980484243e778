"""Exact per-document token counts, computed in a single pass without a shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length

from habitscope.functions.columns import null_to_zero
from habitscope.llm.documents import DOC_ID, TEXT
from habitscope.llm.encoder import broadcast_encoder


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 size (`n_bytes`) and token count (`n_tokens`).

    Tokenization uses no special tokens, truncation or padding. Texts are encoded in equal-sized
    batches, with long texts split across batches, and only the counts are returned to Spark.

    Null text is treated as empty, and invalid bytes are tokenized as U+FFFD. Duplicate rows and
    rows with a null ID are counted normally. Empty input returns an empty result.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    @arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(get_encoder().lengths(texts.fill_null("")))

    return documents.select(
        DOC_ID,
        null_to_zero(octet_length(TEXT)).cast("bigint").alias("n_bytes"),
        token_count(make_valid_utf8(TEXT)).alias("n_tokens"),
    )
