"""4-bit quantized sketches of unit vectors, used to prune vectors that cannot have a near neighbor.

Each sketch also stores its angular quantization error. By the triangle inequality, the angle between two vectors
is at least the angle between their sketches minus both errors, so screening produces no false negatives.
"""

import math

import numpy as np

from remitlens.llm.forest import l2_normalize

_MAX_QUANTIZATION_LEVEL = 7
_ANGLE_STEP = math.pi / 255

# Exceeds the worst-case float32 rounding error in a cosine similarity.
_COSINE_TOLERANCE = 1e-3


def sketch(unit_vectors: np.ndarray) -> np.ndarray:
    """Quantize each unit vector to a row of bytes: the angular error (rounded up), then two components per byte."""
    padded = np.pad(unit_vectors, ((0, 0), (0, unit_vectors.shape[1] % 2)))
    quantized = np.rint(
        padded / np.abs(padded).max(axis=1, keepdims=True) * _MAX_QUANTIZATION_LEVEL
    )
    angular_errors = np.arccos(
        np.minimum((l2_normalize(quantized) * padded).sum(axis=1), 1)
    )
    high_nibbles, low_nibbles = np.hsplit(quantized + _MAX_QUANTIZATION_LEVEL, 2)
    return np.column_stack(
        [np.ceil(angular_errors / _ANGLE_STEP), 16 * high_nibbles + low_nibbles]
    ).astype(np.uint8)


def screen_candidates(
    sketches: np.ndarray,
    group_ids: np.ndarray,
    left: slice,
    right: slice,
    min_cosine: float,
) -> np.ndarray:
    """Return a boolean mask of vectors that may reach ``min_cosine`` in a pair between ``left`` and ``right``.

    Pairs within the same group are ignored. Memory use is proportional to the product of the two slice lengths.
    """
    packed = sketches[:, 1:]
    angular_errors = sketches[:, 0] * _ANGLE_STEP
    unit_vectors = (
        np.hstack([packed >> 4, packed & 15]).astype(np.float32)
        - _MAX_QUANTIZATION_LEVEL
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    cosines = unit_vectors[left] @ unit_vectors[right].T
    cosines[group_ids[left, None] == group_ids[right]] = -np.inf

    max_cosines = np.full(len(unit_vectors), -np.inf)
    max_cosines[left] = cosines.max(axis=1, initial=-np.inf)
    max_cosines[right] = np.maximum(
        max_cosines[right], cosines.max(axis=0, initial=-np.inf)
    )
    angle_thresholds = np.minimum(
        math.acos(min_cosine) + angular_errors + angular_errors.max(), math.pi
    )
    return max_cosines >= np.cos(angle_thresholds) - _COSINE_TOLERANCE
