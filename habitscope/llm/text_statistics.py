"""Text quality statistics: counts of words, symbols, duplicate lines and repeated phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from habitscope.llm.arrays import run_ids, run_sums, splitmix64_hash
from habitscope.llm.texts import Words, build_byte_mask, get_bytes_and_offsets

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 5

_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def compute_text_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` for each text.

    Counts words, code points in words, `SYMBOLS` characters, non-blank lines that duplicate an
    earlier line, and words covered by a repeated n-gram of `PHRASE_WORDS` words.
    """
    data, offsets = get_bytes_and_offsets(words.distinct)
    symbol_counts = run_sums(build_byte_mask(SYMBOLS)[data], np.diff(offsets))
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    return {
        "n_words": words.counts,
        "word_chars": run_sums(word_lengths[words.indexes], words.counts),
        "n_symbols": run_sums(symbol_counts[words.indexes], words.counts),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": run_sums(_is_in_repeated_phrase(words), words.counts),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "")
    text_ids = pc.list_parent_indices(lines_per_text).filter(is_non_blank).to_numpy()
    line_codes = pc.dictionary_encode(lines).indices.filter(is_non_blank).to_numpy()
    keys = np.sort(text_ids << 32 | line_codes)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _is_in_repeated_phrase(words: Words) -> np.ndarray:
    text_ids = run_ids(words.counts)
    end_text_ids = text_ids[PHRASE_WORDS - 1 :]
    starts = np.flatnonzero(text_ids[: len(end_text_ids)] == end_text_ids)
    word_hashes = splitmix64_hash(np.arange(1, len(words.distinct) + 1))[words.indexes]
    hashes = text_ids[: len(end_text_ids)]
    for offset in range(PHRASE_WORDS):
        hashes = (
            hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(end_text_ids)]
        )

    # Sort by hash to make identical phrases adjacent, then compare words to rule out collisions.
    starts = starts[np.argsort(hashes[starts])]
    is_hash_match = np.diff(hashes[starts]) == 0
    left = starts[:-1][is_hash_match]
    right = starts[1:][is_hash_match]
    is_equal = text_ids[left] == text_ids[right]
    for offset in range(PHRASE_WORDS):
        is_equal &= words.indexes[left + offset] == words.indexes[right + offset]

    repeat_starts = np.concatenate([left[is_equal], right[is_equal]])
    is_covered = np.zeros(len(text_ids), bool)
    for offset in range(PHRASE_WORDS):
        is_covered[repeat_starts + offset] = True
    return is_covered
