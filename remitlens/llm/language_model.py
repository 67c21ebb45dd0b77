"""Linear softmax language classifier over averaged hashed subword embeddings (Joulin et al., 2017)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from remitlens.llm.batches import (
    Kernel,
    WordCache,
    Words,
    lengths_to_offsets,
    segment_sums,
)

UNDETERMINED = "und"

# Odd 64-bit multipliers: one for the rolling subword hash, the other to mix that hash into its high bits.
_ROLL = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)

_CHARACTERS_PER_STEP = 2**16
_WORDS_PER_STEP = 2**17
_CALIBRATION_INTERVAL = 5
_MAX_SNIPPET_WORDS = 48
_TEMPERATURES = np.geomspace(0.1, 10, 41)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for model size, training and calibration.

    A prediction is rejected if it scores below ``min_confidence``, or if the text's familiarity (the fraction of
    its subwords seen in training) is below ``familiarity_margin`` times the 1st percentile of the calibration
    texts. An even mix of two known languages scores just under 0.5 and is not rejected by default.
    """

    bucket_bits: int = 20
    dimensions: int = 16
    longest_subword: int = 4
    steps: int = 16_000
    learning_rate: float = 0.2
    min_confidence: float = 0.4
    familiarity_margin: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. ``rows`` maps hash buckets to embedding rows; row 0 is reserved for unseen subwords."""

    training: TrainingConfig
    languages: list[str]
    rows: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    min_familiarity: float = 0.0

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        labels: Sequence[str],
        training: TrainingConfig = TrainingConfig(),
    ) -> "LanguageModel":
        """Train on ``texts``, holding out every fifth text of each language for calibration."""
        languages, targets = np.unique(np.array(labels, object), return_inverse=True)
        class_indices = [
            np.flatnonzero(targets == language) for language in range(len(languages))
        ]
        holdout_indices = [
            i
            for indices in class_indices
            for i in indices[
                _CALIBRATION_INTERVAL - 1 :: _CALIBRATION_INTERVAL
            ].tolist()
        ]
        train_indices = np.setdiff1d(np.arange(len(texts)), holdout_indices)
        rng = np.random.default_rng(training.seed)

        sample_indices = rng.choice(
            train_indices, training.steps if len(train_indices) else 0
        )
        snippets = _normalize_texts(
            _sample_snippets(texts, sample_indices, rng)
        ).to_pylist()
        examples = [
            buckets[buckets > 0]
            for buckets in (_hash_subwords(f" {text} ", training) for text in snippets)
        ]
        rows = np.zeros(1 + 2**training.bucket_bits, np.int32)
        for buckets in examples:
            rows[buckets] = 1
        rows *= np.cumsum(rows, dtype=np.int32)
        embeddings = np.zeros((rows.max() + 1, training.dimensions), np.float32)
        weights = rng.normal(0, 1, (training.dimensions, len(languages))).astype(
            np.float32
        )
        model = cls(training, languages.tolist(), rows, embeddings, weights)
        model._descend(examples, targets[sample_indices])
        if not holdout_indices:
            return model
        holdout_texts = pa.array([texts[i] for i in holdout_indices], pa.string())
        return model._calibrated(
            holdout_texts,
            _sample_snippets(texts, holdout_indices, rng),
            targets[holdout_indices],
        )

    def new_predictor(self) -> Kernel:
        """Create a kernel that maps texts to predicted languages, calibrated probabilities and rejection flags."""
        word_cache = WordCache(self._word_sums, capacity=200_000)
        labels = pa.array([*self.languages, UNDETERMINED], pa.string())

        def predict(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            if not self.languages:
                return (
                    labels.take(np.zeros(len(texts), int)),
                    np.zeros(len(texts)),
                    ~has_letter,
                )
            logits, familiarity = self._evaluate(texts, word_cache)
            scores = np.where(
                has_letter, _softmax(logits / self.temperature).max(axis=1), 0.0
            )
            rejected = (
                ~has_letter
                | (scores < self.training.min_confidence)
                | (familiarity < self.min_familiarity)
            )
            return (
                labels.take(
                    np.where(has_letter, logits.argmax(axis=1), len(self.languages))
                ),
                scores,
                rejected,
            )

        return predict

    def _descend(self, examples: list[np.ndarray], targets: np.ndarray) -> None:
        """Minimize cross-entropy with SGD, one example per step, decaying the learning rate linearly to zero."""
        embeddings = self.embeddings
        weights = self.weights
        for step, (buckets, target) in enumerate(zip(examples, targets)):
            rows, counts = np.unique(self.rows[buckets], return_counts=True)
            frequencies = (counts / max(len(buckets), 1)).astype(np.float32)
            vectors = embeddings[rows]
            mean_embedding = frequencies @ vectors
            error = _softmax(mean_embedding @ weights)
            error[target] -= 1
            error *= self.training.learning_rate * (1 - step / len(examples))
            embeddings[rows] = vectors - np.outer(frequencies, weights @ error)
            weights -= np.outer(mean_embedding, error) / self.training.dimensions

    def _calibrated(
        self, full_texts: pa.Array, snippets: pa.Array, targets: np.ndarray
    ) -> "LanguageModel":
        """Return a copy with a maximum-likelihood temperature and a familiarity threshold fitted on held-out data."""
        logits, familiarity = self._evaluate(
            pa.concat_arrays([full_texts, snippets]), WordCache(self._word_sums)
        )
        # Smooth the targets as in Platt scaling, so an error-free calibration set does not cause overconfidence.
        smoothing = 1 / (len(logits) + 2)
        soft_targets = np.eye(len(self.languages))[np.tile(targets, 2)] * (
            1 - smoothing
        ) + smoothing / len(self.languages)
        temperature = max(
            _TEMPERATURES,
            key=lambda t: (soft_targets * np.log(_softmax(logits / t) + 1e-300)).sum(),
        )
        min_familiarity = self.training.familiarity_margin * np.quantile(
            familiarity[: len(full_texts)], 0.01
        )
        return replace(
            self, temperature=float(temperature), min_familiarity=float(min_familiarity)
        )

    def _evaluate(
        self, texts: pa.Array, word_cache: WordCache
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits of each text's mean embedding and the fraction of its subwords seen in training."""
        words = Words.of(texts)
        width = self.training.dimensions + 2
        per_word = word_cache(words.distinct).flatten().to_numpy().reshape(-1, width)
        sums = np.zeros((len(texts), width))
        for start in range(0, len(words.codes), _WORDS_PER_STEP):
            codes = words.codes[start : start + _WORDS_PER_STEP]
            sums += segment_sums(
                per_word.take(codes, axis=0),
                np.clip(words.offsets - start, 0, len(codes)),
            )
        means = sums / np.maximum(sums[:, -1:], 1)
        return means[:, :-2] @ self.weights, means[:, -2]

    def _word_sums(self, words: pa.Array) -> pa.Array:
        """Return each word's summed subword embeddings, count of subwords seen in training and total subword count."""
        normalized = _normalize_texts(words)
        width = self.training.dimensions + 2
        text = " ".join(["", *normalized.to_numpy(zero_copy_only=False), ""])
        offsets = lengths_to_offsets(pc.utf8_length(normalized).to_numpy() + 1)
        sums = np.zeros((len(words), width), np.float32)
        for start in range(0, offsets[-1], _CHARACTERS_PER_STEP):
            end = min(start + _CHARACTERS_PER_STEP, offsets[-1])
            buckets = _hash_subwords(
                text[start : end + self.training.longest_subword], self.training
            )[:, : end - start]
            rows = self.rows.take(buckets)
            vectors = sum(
                self.embeddings.take(ngram_rows, axis=0) for ngram_rows in rows
            )
            per_position = np.column_stack(
                [
                    vectors,
                    *((x > 0).sum(axis=0, dtype=np.float32) for x in (rows, buckets)),
                ]
            )
            first = np.searchsorted(offsets, start, side="right") - 1
            last = np.searchsorted(offsets, end)
            sums[first:last] += segment_sums(
                per_position, np.clip(offsets[first : last + 1], start, end) - start
            )
        return pa.FixedSizeListArray.from_arrays(sums.ravel(), width)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ``texts`` and replace each run of characters other than Unicode letters and marks with a space."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " ")


def _hash_subwords(text: str, training: TrainingConfig) -> np.ndarray:
    """Return 1-based hash buckets by subword length and start position, with 0 where there is no valid subword.

    A subword may start or end with a word-boundary space, but cannot contain interior spaces.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    is_letter = code_points != ord(" ")
    buckets = np.zeros((training.longest_subword, len(code_points)), np.int32)
    hashes, is_valid = code_points, is_letter
    for shift in range(training.longest_subword):
        if shift:
            hashes = hashes[:-1] * _ROLL + code_points[shift:]
            is_valid = (
                is_letter[:-1] | is_letter[1:]
                if shift == 1
                else is_valid[:-1] & is_letter[shift - 1 : -1]
            )
        buckets[shift, : len(hashes)] = (
            ((hashes * _MIX) >> np.uint64(64 - training.bucket_bits)) + 1
        ) * is_valid
    return buckets


def _sample_snippets(
    texts: Sequence[str], indices: Sequence[int], rng: np.random.Generator
) -> pa.Array:
    """Sample a span of words from each selected text, favouring short spans because they are harder to classify."""
    snippets = []
    for i, (length_exponent, start_fraction) in zip(
        indices, rng.random((len(indices), 2))
    ):
        words = texts[i].split()
        length = min(int(_MAX_SNIPPET_WORDS**length_exponent), len(words))
        start = int(start_fraction * (len(words) - length + 1))
        snippets.append(" ".join(words[start : start + length]))
    return pa.array(snippets, pa.string())


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
