"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Each input partition is an independent stream that one task tokenizes and packs without a shuffle.
The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) balances the
number of open context windows (bins) across fill levels, so most documents fill a window exactly.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from habitscope.llm.documents import DOC_ID, TEXT
from habitscope.llm.encoder import broadcast_encoder
from habitscope.llm.texts import iter_text_batches

ID_BYTES = 4
# Total capacity of a task's open windows: 64 MB of token ids.
MAX_BUFFERED_TOKENS = 16 * 1024 * 1024
# Smaller gaps are padded rather than filled with a tiny document fragment.
MIN_FILLED_GAP = 32

_OUTPUT_BATCH_TOKENS = 1024 * 1024
_NO_WINDOW = 2**30
_PIECE_FIELDS = (DOC_ID, "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token index `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, stop: int | None = None) -> Piece:
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start:stop].copy(),
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared open-window counts per fill level."""

    def __init__(
        self, capacity: int, max_open: int, min_filled_gap: int = MIN_FILLED_GAP
    ) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._min_filled_gap = max(min_filled_gap, 1)
        self._clear()

    def pack(self, documents: Iterable[Piece]) -> Iterator[Window]:
        """Yield windows as they fill. Only documents longer than a window are split on arrival."""
        for document in documents:
            for start in range(0, len(document.ids), self._capacity):
                yield from self.place(document.part(start, start + self._capacity))
            if self._open > self._max_open:
                yield from self.drain()
        yield from self.drain()

    def best_level(self, length: int) -> int:
        """Return the best fill level for a piece (0 is a new window). Ties go to the fullest."""
        max_level = self._capacity - length
        cost_deltas = self._leaving[: max_level + 1] + self._entering[length:]
        return max_level - int(cost_deltas[::-1].argmin())

    def place(self, piece: Piece) -> list[Window]:
        """Add a piece to a window at the best level, and return that window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._levels[level].pop()
            self._recount(level, -1)
        window.append(piece)
        level += len(piece.ids)
        if level == self._capacity:
            return [window]
        self._levels[level].append(window)
        self._recount(level, 1)
        return []

    def drain(self) -> Iterator[Window]:
        """Flush all open windows, splitting the emptiest ones to fill large gaps in the others."""
        windows = deque(chain.from_iterable(self._levels))
        self._clear()
        while windows:
            fullest = windows.pop()
            gap = self._capacity - sum(len(piece.ids) for piece in fullest)
            while windows and gap >= self._min_filled_gap:
                piece = windows[0].pop()
                if len(piece.ids) > gap:
                    windows[0].append(piece.part(gap))
                elif not windows[0]:
                    windows.popleft()
                fullest.append(piece.part(0, gap))
                gap -= len(fullest[-1].ids)
            yield fullest

    def _clear(self) -> None:
        self._open = 0
        self._levels: list[list[Window]] = [[] for _ in range(self._capacity)]
        # Sum-of-squares delta when a window leaves or enters a level. New and full windows cost 0.
        self._leaving = np.full(self._capacity + 1, _NO_WINDOW, np.int32)
        self._entering = np.ones(self._capacity + 1, np.int32)
        self._leaving[0] = self._entering[self._capacity] = 0

    def _recount(self, level: int, delta: int) -> None:
        self._open += delta
        num_windows = len(self._levels[level])
        self._leaving[level] = 1 - 2 * num_windows if num_windows else _NO_WINDOW
        self._entering[level] = 1 + 2 * num_windows


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int,
    end_id: int,
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per training sequence: `sequence_id`, `n_tokens`, `token_ids` and `pieces`.

    Each document is encoded as its token ids followed by `end_id`, and every token belongs to
    exactly one piece. `token_ids` holds little-endian uint32 ids, padded to `sequence_length`
    unless `n_tokens` is a power of two. Each piece records its `doc_id`, its `start` and `length`
    within the document, the document's length (`doc_tokens`), and its `offset` in the sequence.

    A null or empty text is encoded as just `end_id`. Every row is packed, including duplicates and
    rows with a null id. Empty input gives no sequences. The result depends on input partitioning
    but not on row order within a partition, so task retries are deterministic.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        end_token = np.array([end_id], np.uint32)
        for batch in batches:
            for texts, doc_ids in iter_text_batches(batch[TEXT], batch[DOC_ID]):
                for doc_id, ids in zip(doc_ids.to_pylist(), get_encoder().ids(texts)):
                    yield Piece(
                        doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token])
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        seq_ids = count(first_batch["stream"][0].as_py() << 32)
        packer = SumOfSquaresPacker(
            sequence_length, MAX_BUFFERED_TOKENS // sequence_length
        )
        windows = packer.pack(tokenize_batches(chain([first_batch], batches)))
        rows = (
            _build_sequence(i, window, sequence_length, pad_id)
            for i, window in zip(seq_ids, windows)
        )
        while batch_rows := list(
            islice(rows, _OUTPUT_BATCH_TOKENS // sequence_length + 1)
        ):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), schema=_SEQUENCE_SCHEMA
            )

    texts = documents.select(
        col(DOC_ID).cast("bigint"), make_valid_utf8(TEXT).alias(TEXT)
    )
    sorted_texts = texts.sortWithinPartitions(xxhash64(DOC_ID, TEXT))
    with_partition_id = sorted_texts.withColumn("stream", spark_partition_id())
    return with_partition_id.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def build_piece_index(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with the CRC-32 of its token ids as stored in the sequence."""
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    ids = col("token_ids").substr(
        col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    checksum = crc32(ids).alias("ids_crc32")
    return pieces.select(
        DOC_ID, "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _build_sequence(
    sequence_id: int, window: Window, capacity: int, pad_id: int
) -> tuple:
    ids = np.full(capacity, pad_id, "<u4")
    pieces = []
    num_tokens = 0
    for piece in window:
        ids[num_tokens : num_tokens + len(piece.ids)] = piece.ids
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, num_tokens)
        )
        num_tokens += len(piece.ids)
    length = num_tokens if num_tokens.bit_count() == 1 else capacity
    return sequence_id, num_tokens, ids[:length].tobytes(), pieces
