"""Vectorized word-shape features.

A shape maps uppercase letters to ``X``, other letters to ``x`` and digits to ``d``. A short shape collapses each run
of the same character class. For example, ``McKay,`` has the shape ``XxXxx,`` and the short shape ``XxXx,``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from remitlens.llm.batches import lengths_to_offsets, segment_sums

# Leading and trailing characters to strip from words.
PUNCTUATION = "\"'`.,;:!?()[]{}<>*#$%&|“”‘’«»"

_LENGTH_CLASSES = (1, 2, 3, 4, 6, 9, 13, 20, 32)

# An odd 64-bit multiplier that spreads small numbers over all bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase ``words`` and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))


def word_features(words: pa.Array, cues: pa.Array) -> np.ndarray:
    """Return one row of feature hashes per word.

    The features are: the short shape; the full shape if the word has a digit; leading and trailing punctuation; the
    character classes present, plus bucketed lengths if the word has a digit; and the word's index in ``cues``.
    """
    trimmed = pc.utf8_trim(words, PUNCTUATION)
    shapes, offsets = _encode_word_shapes(trimmed)
    has_digit, has_upper, has_lower = (
        segment_sums((shapes == ord(char_class)).astype(np.int64), offsets) > 0
        for char_class in "dXx"
    )
    is_run_start = np.append(shapes != np.roll(shapes, 1), True)
    is_run_start[offsets] = True
    run_offsets = lengths_to_offsets(is_run_start)[offsets]
    length_bucket, run_count_bucket = (
        np.searchsorted(_LENGTH_CLASSES, np.diff(bounds))
        for bounds in (offsets, run_offsets)
    )

    raw_shapes, raw_offsets = _encode_word_shapes(words)
    punctuation_codes = np.append(
        np.where(np.isin(raw_shapes, list(b"dXx")), 0, raw_shapes), 0
    ).astype(np.int64)
    columns = (
        _hash_segments(shapes[is_run_start[:-1]], run_offsets),
        _hash_segments(shapes, offsets) * has_digit,
        punctuation_codes[raw_offsets[:-1]] << 21
        | punctuation_codes[raw_offsets[1:] - 1],
        has_digit * (4 + 8 * length_bucket + 128 * run_count_bucket)
        + 2 * has_upper
        + has_lower,
        pc.index_in(pc.utf8_lower(trimmed), cues).fill_null(len(cues)).to_numpy(),
    )
    return np.column_stack(
        [
            column.astype(np.uint64) * len(columns) + i
            for i, column in enumerate(columns)
        ]
    )


def _encode_word_shapes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word shapes as code points, and the offsets of the word boundaries."""
    codes = np.frombuffer(
        "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.int32
    )
    shape_lookup = np.bincount(codes)
    for code in np.flatnonzero(shape_lookup).tolist():
        char = chr(code)
        shape_lookup[code] = ord(
            "X"
            if char.isupper()
            else "x" if char.isalpha() else "d" if char.isdigit() else char
        )
    return shape_lookup.astype(np.int32).take(codes), lengths_to_offsets(
        pc.utf8_length(words).to_numpy()
    )


def _hash_segments(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each segment of code points delimited by ``offsets``."""
    positions = np.arange(len(codes)) - np.repeat(offsets[:-1], np.diff(offsets))
    mixed = (positions << 21 | codes).astype(np.uint64) * _HASH_MULTIPLIER
    return segment_sums((mixed ^ mixed >> np.uint64(29)) * _HASH_MULTIPLIER, offsets)
