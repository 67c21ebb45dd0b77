"""A conditional random field (CRF) that tags the words of each line using shape features over a context window."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.llm.batches import WordCache, Words, lengths_to_offsets
from remitlens.llm.columns import sanitize_utf8
from remitlens.llm.pii import crf
from remitlens.llm.pii.patterns import Span
from remitlens.llm.pii.shapes import PUNCTUATION, normalize_words, word_features

DEFAULT_MAX_EXAMPLES = 5_000

# Context window: the relative positions of the words used to predict a word's label.
_WINDOW_OFFSETS = (-3, -2, -1, 0, 1, 2)
_WINDOW_RADIUS = max(map(abs, _WINDOW_OFFSETS))

_MIN_CUE_COUNT = 6
_EPOCHS, _LEARNING_RATE, _L2 = 80, 0.3, 0.02

_WORD = re.compile(r"[^ \t-\r]+")


class Tagger:
    """A PII tagger trained on ``examples``, each a pair of a short text and its PII spans.

    Frequent training words become cues with their own weights. All other words are represented by shape only.
    """

    def __init__(self, examples: Sequence[tuple[str, Sequence[Span]]]):
        texts = pa.array([text for text, _ in examples], pa.string())
        self.kinds = [
            "",
            *sorted({span.kind for _, spans in examples for span in spans}),
        ]
        labels = np.array(
            [label for example in examples for label in self._word_labels(*example)],
            np.intp,
        )

        words = Words.of(pc.split_pattern(texts, "\n").flatten())
        word_counts = Counter(
            normalize_words(words.distinct).take(words.codes).to_pylist()
        )
        self._cues = pa.array(
            [word for word, count in word_counts.items() if count >= _MIN_CUE_COUNT],
            pa.string(),
        )
        self._features = pc.unique(word_features(words.distinct, self._cues).ravel())
        # Reserve two rows after the known features: one for unknown features and one for padding at line boundaries.
        self._weights = np.zeros(
            (len(_WINDOW_OFFSETS), len(self._features) + 2, len(self.kinds)), np.float32
        )
        self._transitions = np.zeros((len(self.kinds), len(self.kinds)), np.float32)
        if len(labels):
            self._maximize_likelihood(words, labels)

    def new_decoder(self) -> Callable[[pa.Array], list[list[Span]]]:
        """Return a function that predicts the spans in each text and caches word features across calls."""
        profile_cache = WordCache(self._profiles)

        def decode(texts: pa.Array) -> list[list[Span]]:
            lines_by_text = pc.split_pattern(texts, "\n")
            lines = lines_by_text.flatten()
            text_offsets = lines_by_text.offsets.to_numpy()
            words = Words.of(lines)
            features, window = self._encode(words, profile_cache)
            labels = crf.viterbi(
                self._emissions(features, window),
                self._transitions,
                crf.PackedBatch(words.offsets),
            )

            spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
            line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
            for line_idx in np.unique(
                np.searchsorted(words.offsets, np.flatnonzero(labels), side="right") - 1
            ):
                text_idx = np.searchsorted(text_offsets, line_idx, side="right") - 1
                line_labels = labels[
                    words.offsets[line_idx] : words.offsets[line_idx + 1]
                ].tolist()
                line_offset = int(
                    line_starts[line_idx] - line_starts[text_offsets[text_idx]]
                )
                spans_by_text[text_idx] += self._spans(
                    lines[line_idx].as_py(), line_labels, line_offset
                )
            return spans_by_text

        return decode

    def _word_labels(self, text: str, spans: Sequence[Span]) -> list[int]:
        def get_label(start: int, end: int) -> int:
            return next(
                (
                    self.kinds.index(span.kind)
                    for span in spans
                    if span.start < end and start < span.end
                ),
                0,
            )

        return [get_label(*word.span()) for word in _WORD.finditer(text)]

    def _spans(self, line: str, labels: list[int], line_offset: int) -> list[Span]:
        """Merge consecutive words with the same PII label into spans, excluding surrounding punctuation."""
        spans = []
        for label, run in groupby(
            zip(labels, _WORD.finditer(line)), key=lambda pair: pair[0]
        ):
            if label:
                words = [word for _, word in run]
                span_text = line[words[0].start() : words[-1].end()].rstrip(PUNCTUATION)
                end = line_offset + words[0].start() + len(span_text)
                # Keep a leading parenthesis if it closes within the span, e.g. around an area code.
                if length := len(
                    span_text.lstrip(
                        PUNCTUATION.replace("(", "")
                        if ")" in span_text
                        else PUNCTUATION
                    )
                ):
                    spans.append(
                        Span(self.kinds[label], end - length, end, learned=True)
                    )
        return spans

    def _profiles(self, words: pa.Array) -> pa.Array:
        """Pack each word's feature ids into a byte string (its profile). Most words share one of a few profiles."""
        hashes = word_features(words, self._cues)
        feature_ids = (
            pc.index_in(hashes.ravel(), self._features)
            .fill_null(len(self._features))
            .to_numpy()
        )
        return pa.Array.from_buffers(
            pa.binary(4 * hashes.shape[1]),
            len(words),
            [None, pa.py_buffer(feature_ids)],
        )

    def _encode(
        self, words: Words, get_profiles: Callable[[pa.Array], pa.Array]
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the feature ids of each distinct profile, and the per-token profile ids at each window offset."""
        encoded = get_profiles(words.distinct).dictionary_encode()
        width = encoded.dictionary.type.byte_width // 4
        features = np.frombuffer(
            b"".join(encoded.dictionary.to_pylist()), np.int32
        ).reshape(-1, width)
        padding_row = np.full((1, width), len(self._features) + 1)

        lengths = np.diff(words.offsets)
        positions = np.arange(len(words.codes)) + np.repeat(
            np.arange(1, len(lengths) + 1) * _WINDOW_RADIUS, lengths
        )
        padded = np.full(
            len(words.codes) + (len(lengths) + 1) * _WINDOW_RADIUS,
            len(features),
            np.int32,
        )
        padded[positions] = encoded.indices.to_numpy().take(words.codes)
        return np.concatenate([features, padding_row]), [
            padded.take(positions + offset) for offset in _WINDOW_OFFSETS
        ]

    def _emissions(self, features: np.ndarray, window: list[np.ndarray]) -> np.ndarray:
        scores = np.zeros((len(window[0]), len(self.kinds)), np.float32)
        for weights, profile_ids in zip(self._weights, window):
            scores += weights[features].sum(axis=1).take(profile_ids, axis=0)
        return scores

    def _maximize_likelihood(self, words: Words, labels: np.ndarray) -> None:
        """Maximize the conditional log-likelihood with Adam. The loss gradient is expected minus observed counts."""
        features, window = self._encode(words, self._profiles)
        batch = crf.PackedBatch(words.offsets)
        n_labels = len(self.kinds)
        observed_transitions = crf.transition_counts(labels, words.offsets, n_labels)
        optimizers = _Adam(self._weights), _Adam(self._transitions)
        for _ in range(_EPOCHS):
            emissions = self._emissions(features, window).astype(np.float64)
            errors, expected_transitions = crf.forward_backward(
                emissions, self._transitions.astype(np.float64), batch
            )
            errors[np.arange(len(labels)), labels] -= 1
            gradient = np.zeros(self._weights.shape)
            for label, token_errors in enumerate(errors.T.copy()):
                for window_idx, profile_ids in enumerate(window):
                    feature_errors = np.bincount(
                        profile_ids, token_errors, len(features)
                    ).repeat(features.shape[1])
                    gradient[window_idx, :, label] = np.bincount(
                        features.ravel(), feature_errors, gradient.shape[1]
                    )
            optimizers[0].step(gradient)
            optimizers[1].step(expected_transitions - observed_transitions)


def train_tagger(
    labelled_df: DataFrame, max_examples: int = DEFAULT_MAX_EXAMPLES
) -> Tagger:
    """Train a tagger on up to ``max_examples`` sentences, sampled by hash from rows with ``text`` and ``spans``.

    Each span has a kind, start and end. Null ``spans`` count as empty. With no examples, the model detects nothing.
    """
    examples_df = labelled_df.select(
        sanitize_utf8("text").alias("text"), "spans"
    ).orderBy(F.xxhash64("text", "spans"))
    return Tagger(
        [
            (row.text, row.spans or [])
            for row in examples_df.limit(max_examples).collect()
        ]
    )


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) with L2 regularization. Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        gradient = gradient + _L2 * self._weights
        self._steps += 1
        self._mean = 0.7 * self._mean + 0.3 * gradient
        self._square = 0.9 * self._square + 0.1 * gradient**2
        first_moment = self._mean / (1 - 0.7**self._steps)
        second_moment = self._square / (1 - 0.9**self._steps)
        self._weights -= _LEARNING_RATE * first_moment / (np.sqrt(second_moment) + 1e-8)
