from __future__ import annotations

from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from habitscope.llm.encoder import SPLIT_RULES, SplitRule, load_encoder
from habitscope.llm.queries import COUNTING_TOKENIZER, token_counts, tokenizer_path
from habitscope.llm.token_counts import count_tokens
from tests.frames import physical_plan, collect_sorted
from tests.llm.corpus import documents, make_edge_case_rows, read_parquet_rows

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *" \n\t\r.,'sA1é\u0301\u00a0\u0085\u2003\u3000▁Σ🙂",
    "the",
    "'ll",
    "<|endoftext|>",
    "<s>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


@cache
def whole_text_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def tiny_batch_encoder(name: str):
    path = Path(tokenizer_path(name))
    return load_encoder(path.suffix, path.read_bytes(), batch_bytes=16)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, max_size=5))
def test_chunking_and_batching_preserve_token_ids(name, texts):
    encoder = tiny_batch_encoder(name)
    column = pa.array(texts, pa.string())
    expected = list(map(whole_text_encoder(name), texts))
    assert encoder.rule in SPLIT_RULES
    assert [ids.tolist() for ids in encoder.ids(column)] == expected
    assert encoder.lengths(column).tolist() == list(map(len, expected))


def test_text_is_not_split_when_tokens_span_spaces():
    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    tokenizer.add_tokens(["New York"])
    tokenizer.enable_truncation(1)
    encoder = load_encoder(".json", tokenizer.to_str().encode())
    assert encoder.rule == SplitRule()
    assert encoder.lengths(pa.array(["New York", "New York is"])).tolist() == [1, 2]


@pytest.mark.parametrize("name", [TOKENIZER_FILES[0], TOKENIZER_FILES[2]])
def test_edge_case_counts_match_whole_text_encoding(spark, name):
    counts_df = count_tokens(
        documents(spark, make_edge_case_rows()), tokenizer_path(name)
    )
    texts = [(doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()]
    expected = [
        (doc_id, len(text.encode()), len(whole_text_encoder(name)(text)))
        for doc_id, text in texts
    ]
    assert Counter(collect_sorted(counts_df)) == Counter(expected)
    assert "Exchange" not in physical_plan(counts_df)


def test_invalid_bytes_count_as_the_replacement_character(spark):
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(x'61ff') AS text")
    token_count = len(whole_text_encoder(TOKENIZER_FILES[0])("a\ufffd"))
    assert collect_sorted(
        count_tokens(invalid_utf8_df, tokenizer_path(TOKENIZER_FILES[0]))
    ) == [(1, 2, token_count)]


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_path(TOKENIZER_FILES[0])).collect()
        == []
    )
    with pytest.raises(ValueError, match="ends in"):
        count_tokens(documents(spark, []), "vocabulary.txt")


def test_token_counts_match_reference_on_sample_corpus(spark, small_tables):
    expected = []
    for row in read_parquet_rows(small_tables):
        token_count = len(whole_text_encoder(COUNTING_TOKENIZER)(row["text"]))
        expected.append(
            (row["doc_id"], len(row["text"].encode()), token_count, token_count > 512)
        )
    assert collect_sorted(token_counts(spark, small_tables)) == sorted(expected)
