"""Exact tokenization in evenly sized batches, regardless of text length.

Texts are split into segments at boundaries that no token can span. Each batch holds a few megabytes
of segments, which are deduplicated before tokenization. Since words repeat, this is several times
faster than encoding whole texts and produces the same token ids.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, product
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from habitscope.llm.arrays import run_sums
from habitscope.llm.texts import BATCH_BYTES, build_byte_mask, get_bytes_and_offsets

# Each worker caches the token ids of up to this many short segments, using about 80 MB.
MAX_CACHED_SEGMENTS = 400_000
MAX_CACHED_SEGMENT_CHARS = 32
# The tokenizer allocates about a kilobyte per encoded text, however short.
_SEGMENTS_PER_CALL = 4096

BatchEncode = Callable[[list[str]], list[list[int]]]


class SplitRule(NamedTuple):
    """Split before `spaces` that follow a visible character, and `marks` that follow a letter."""

    spaces: bytes = b""
    marks: bytes = b""

    def cuts(self, data: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return the offsets in [start, stop) at which the UTF-8 bytes can be split."""
        positions = start + np.flatnonzero(
            build_byte_mask(self.spaces + self.marks).take(data[start:stop])
        )
        prev1, prev2, prev3 = (
            data.take(positions - lag, mode="clip") for lag in (1, 2, 3)
        )
        # All non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
        after_visible = (
            (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
        return positions[
            np.where(
                build_byte_mask(self.spaces)[data[positions]],
                after_visible,
                after_letter,
            )
        ]


# Ordered from finest to coarsest.
SPLIT_RULES = (SplitRule(b" \t\r\n", b".,"), SplitRule(b" "))

# Split rules are validated on every pair of these pieces, joined by each of these separators.
_PROBE_PIECES = ("", "the", "It's", "com", "2024", "end.", "'", "...", "é", "漢", "▁")
_PROBE_SEPARATORS = (
    " ",
    "   ",
    "\n",
    "\n\n",
    " \n ",
    "\r\n",
    "\t",
    "\xa0 ",
    ".",
    ", ",
    ".\n",
    "...",
)


class SegmentEncoder:
    """Tokenizes Arrow string arrays segment by segment. Inputs must not contain nulls."""

    def __init__(
        self,
        encode: BatchEncode,
        rule: SplitRule,
        prefix: str = "",
        batch_bytes: int = BATCH_BYTES,
    ) -> None:
        self.rule = rule
        self._encode = encode
        self._prefix = prefix
        self._batch_bytes = batch_bytes
        self._known: dict[str, bytes] = {}

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count without materializing its token ids."""
        lengths = np.zeros(len(texts), np.int64)
        for _, _, token_counts in self._encoded_batches(texts):
            lengths += token_counts
        return lengths

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        lengths = np.zeros(len(texts), np.int64)
        chunks = [np.zeros(0, np.uint8)]
        for packed_ids, indices, token_counts in self._encoded_batches(texts):
            chunks.append(get_bytes_and_offsets(packed_ids.take(indices))[0])
            lengths += token_counts
        return np.split(np.concatenate(chunks).view(np.uint32), np.cumsum(lengths))[:-1]

    def _encoded_batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
        """Yield (ids per distinct segment, dictionary indices, tokens per text) for each batch."""
        for segments, segments_per_text in self._segment_batches(texts):
            dict_encoded = pc.dictionary_encode(segments)
            packed_ids = self._packed_ids(
                dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            )
            tokens_per_segment = (
                pc.binary_length(packed_ids).take(dict_encoded.indices).to_numpy() // 4
            )
            yield packed_ids, dict_encoded.indices, run_sums(
                tokens_per_segment, segments_per_text
            )

    def _segment_batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the segments that end in each `batch_bytes` window, and their count per text."""
        if self._prefix:
            texts = pc.if_else(
                pc.equal(texts, ""),
                texts,
                pc.binary_replace_slice(texts, 0, 0, self._prefix),
            )
        data, offsets = get_bytes_and_offsets(texts)
        segment_start = 0
        for window_start in range(1, len(data) + 1, self._batch_bytes):
            window_stop = min(window_start + self._batch_bytes, len(data) + 1)
            is_end = np.zeros(window_stop - window_start, bool)
            is_end[self.rule.cuts(data, window_start, window_stop) - window_start] = (
                True
            )
            is_end[
                offsets[(offsets >= window_start) & (offsets < window_stop)]
                - window_start
            ] = True
            ends = window_start + np.flatnonzero(is_end)
            if len(ends):
                buffers = pa.py_buffer(np.append(segment_start, ends)), pa.py_buffer(
                    data
                )
                segments = pa.LargeStringArray.from_buffers(len(ends), *buffers)
                yield segments, np.diff(np.searchsorted(ends, offsets, "right"))
                segment_start = ends[-1]

    def _packed_ids(self, segments: np.ndarray) -> pa.Array:
        packed_ids = list(map(self._known.get, segments))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        uncached = segments[miss_indices].tolist()
        chunks = (
            uncached[i : i + _SEGMENTS_PER_CALL]
            for i in range(0, len(miss_indices), _SEGMENTS_PER_CALL)
        )
        for index, segment, ids in zip(
            miss_indices, uncached, chain.from_iterable(map(self._encode, chunks))
        ):
            packed_ids[index] = array("I", ids).tobytes()
            if (
                len(self._known) < MAX_CACHED_SEGMENTS
                and len(segment) <= MAX_CACHED_SEGMENT_CHARS
            ):
                self._known[segment] = packed_ids[index]
        return pa.array(packed_ids, pa.large_binary())


def load_encoder(
    file_type: str, model: bytes, batch_bytes: int = BATCH_BYTES
) -> SegmentEncoder:
    """Load an encoder from the contents of a `.json` (tokenizers) or `.model` (SentencePiece) file.

    Uses the finest split rule that reproduces the tokenizer's ids on a set of edge cases, including
    its added tokens. Falls back to encoding whole texts if no rule does.
    """
    encode_texts, encode_segments, prefix, added_tokens = _BACKEND_LOADERS[file_type](
        model
    )
    probes = [
        "".join(parts)
        for parts in product(_PROBE_PIECES, _PROBE_SEPARATORS, _PROBE_PIECES)
    ]
    probes += [
        f"a{sep}{token}{sep}b" for token in added_tokens for sep in ("", " ", "\n")
    ]
    expected = encode_texts(probes)
    for rule in SPLIT_RULES:
        actual = SegmentEncoder(encode_segments, rule, prefix).ids(pa.array(probes))
        if [ids.tolist() for ids in actual] == expected:
            return SegmentEncoder(encode_segments, rule, prefix, batch_bytes)
    return SegmentEncoder(encode_texts, SplitRule(), batch_bytes=batch_bytes)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], SegmentEncoder]:
    """Broadcast a local tokenizer file and return a getter for each worker's cached encoder."""
    file_type = Path(path).suffix
    if file_type not in _BACKEND_LOADERS:
        raise ValueError(
            f"A tokenizer file ends in one of {list(_BACKEND_LOADERS)}, unlike {path}"
        )
    broadcast = spark.sparkContext.broadcast({"model": Path(path).read_bytes()})

    def get_encoder() -> SegmentEncoder:
        # Workers reuse broadcast values across tasks, which also preserves the encoder's cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = load_encoder(
                file_type, broadcast.value["model"]
            )
        return broadcast.value["encoder"]

    return get_encoder


class _TokenizerBackend(NamedTuple):
    """Encode functions for whole texts and for segments of texts with `prefix` prepended."""

    whole: BatchEncode
    segmentwise: BatchEncode
    prefix: str
    added_tokens: Sequence[str]


def _load_tokenizers_backend(model: bytes) -> _TokenizerBackend:
    from tokenizers import Tokenizer

    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return _TokenizerBackend(encode, encode, "", added_tokens)


def _load_sentencepiece_backend(model: bytes) -> _TokenizerBackend:
    from sentencepiece import SentencePieceProcessor

    encode = SentencePieceProcessor(model_proto=model, num_threads=1).encode
    num_dummy_tokens = len(encode("a"))

    def encode_segments(segments: list[str]) -> list[list[int]]:
        # Prepend a dummy character so SentencePiece's leading space is not added to every segment.
        return [
            ids[num_dummy_tokens:]
            for ids in encode([f"a{segment}" for segment in segments])
        ]

    return _TokenizerBackend(encode, encode_segments, " ", ())


_BACKEND_LOADERS = {
    ".json": _load_tokenizers_backend,
    ".model": _load_sentencepiece_backend,
}
