from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from habitscope.llm.packing import Piece, SumOfSquaresPacker, pack_documents
from habitscope.llm.queries import PACKING_TOKENIZER, packed_pieces, tokenizer_path
from tests.frames import physical_plan, collect_sorted
from tests.llm.corpus import (
    documents,
    create_numbered_documents,
    make_edge_case_rows,
    read_parquet_rows,
)
from tests.llm.test_token_counts import whole_text_encoder


def encode_document(text: str | None) -> list[int]:
    return [*whole_text_encoder(PACKING_TOKENIZER)(text or ""), 1]


def pack(df, sequence_length: int):
    return pack_documents(
        df, tokenizer_path(PACKING_TOKENIZER), sequence_length, end_id=1, pad_id=7
    )


def make_unsplit_piece(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, length, 0, np.arange(length))


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_every_placement_minimizes_sum_of_squares(lengths):
    packer, level_counts = SumOfSquaresPacker(12, max_open=100), Counter()

    def simulate_placement(level: int, length: int) -> Counter:
        updated_counts = level_counts - Counter([level]) + Counter([level + length])
        del updated_counts[12]
        return updated_counts

    for doc_id, length in enumerate(lengths):
        candidates = [level for level in (0, *level_counts) if level + length <= 12]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert packer.best_level(length) == best_level
        packer.place(make_unsplit_piece(doc_id, length))
        level_counts = simulate_placement(best_level, length)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(1, 70), max_size=60), st.integers(0, 20), st.integers(1, 40)
)
def test_every_token_is_packed_exactly_once(lengths, max_open, min_gap):
    packer = SumOfSquaresPacker(32, max_open, min_gap)
    sequences = list(
        packer.pack(make_unsplit_piece(*entry) for entry in enumerate(lengths))
    )
    assert all(
        0 < sum(len(piece.ids) for piece in sequence) <= 32 for sequence in sequences
    )
    pieces = [piece for sequence in sequences for piece in sequence]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, token) for piece in pieces for token in piece.ids
    )
    assert packed_tokens == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]


def test_padding_stays_low_when_no_two_documents_fit_in_one_sequence():
    sequences = list(
        SumOfSquaresPacker(2048, 64).pack(
            make_unsplit_piece(doc_id, 1100) for doc_id in range(1000)
        )
    )
    assert 1100 * 1000 / (2048 * len(sequences)) > 0.97


def test_edge_case_rows_round_trip_through_packing(spark):
    sequences_df = pack(documents(spark, make_edge_case_rows()), 100)
    assert "Exchange" not in physical_plan(sequences_df)
    rows = sequences_df.collect()
    packed_tokens = Counter()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        token_ids = np.frombuffer(row.token_ids, "<u4").tolist()
        offset = 0
        for piece in row.pieces:
            assert piece.offset == offset
            offset += piece.length
            tokens = enumerate(token_ids[piece.offset : offset], piece.start)
            packed_tokens.update((piece.doc_id, *token) for token in tokens)
        assert offset == row.n_tokens and set(token_ids[offset:]) <= {7}
    tokens = (
        (doc_id, *token)
        for doc_id, text, *_ in make_edge_case_rows()
        for token in enumerate(encode_document(text))
    )
    assert packed_tokens == Counter(tokens)


def test_pads_only_non_power_of_two_lengths(spark):
    byte_sizes = [
        len(pack(create_numbered_documents(spark, [text]), 16).first().token_ids)
        for text in ("a b c", "a b")
    ]
    assert byte_sizes == [4 * 4, 16 * 4]


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(doc_id, "word " * (doc_id * 7 % 23), "en", "web") for doc_id in range(40)]
    forward_df, reversed_df = (
        pack(documents(spark, input_rows).coalesce(1), 32)
        for input_rows in (rows, rows[::-1])
    )
    assert collect_sorted(forward_df) == collect_sorted(reversed_df)


def test_empty_input_returns_no_rows(spark):
    assert pack(documents(spark, []), 16).collect() == []


def test_packs_sample_corpus_with_high_utilization(spark, small_tables):
    expected = {
        row["doc_id"]: encode_document(row["text"])
        for row in read_parquet_rows(small_tables)
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = Counter()
    for piece in packed_pieces(spark, small_tables).orderBy("start").collect():
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids, "<u4")[piece.start :][: piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    assert (
        max(sequence_lengths.values()) <= 2048
        and sequence_lengths.total() / (2048 * len(sequence_lengths)) > 0.98
    )
