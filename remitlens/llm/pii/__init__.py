"""Detect and redact personally identifiable information (PII).

Patterns with validation rules detect email addresses, IP addresses, card numbers and international phone numbers.
A conditional random field detects entities that depend on token shape and context: names, street addresses, dates
of birth, identity numbers, local phone numbers and secrets.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.llm.batches import Kernel, apply_arrow_kernel
from remitlens.llm.columns import sanitize_utf8, unique_column_name
from remitlens.llm.pii.patterns import Span, find_pattern_spans
from remitlens.llm.pii.tagger import Tagger

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, learned: boolean>>"
)


def detect_pii(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """Add the PII ``spans`` detected in each full text, sorted by start offset. Null texts have no spans.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``learned`` flag set for model
    predictions. All pattern spans are kept, even if they overlap. A model span is dropped if a pattern span covers it.
    """

    def create_kernel() -> Kernel:
        detect_spans = _create_span_detector(tagger)
        return lambda texts: [detect_spans(texts)]

    return apply_arrow_kernel(
        docs, sanitize_utf8(text_col), _SPANS_SCHEMA, create_kernel
    )


def redact(
    docs: DataFrame, tagger: Tagger, text_col: str = "text", length: str | None = None
) -> DataFrame:
    """Replace each span found by :func:`detect_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null texts and texts without PII are unchanged.
    If ``docs`` has the column named by ``length``, it is set to the new length wherever the text changes.
    """

    def create_kernel() -> Kernel:
        detect_spans = _create_span_detector(tagger)

        def kernel(texts: pa.Array) -> list[list[str | None]]:
            return [
                [
                    mask(texts[row].as_py(), spans) if spans else None
                    for row, spans in enumerate(detect_spans(texts))
                ]
            ]

        return kernel

    masked_col = unique_column_name(docs, "masked")
    redacted = apply_arrow_kernel(
        docs, sanitize_utf8(text_col), f"{masked_col} string", create_kernel
    )
    if length in docs.columns:
        redacted = redacted.withColumn(length, F.coalesce(F.length(masked_col), length))
    return redacted.withColumn(text_col, F.coalesce(masked_col, text_col)).drop(
        masked_col
    )


def mask(text: str, spans: list[Span]) -> str:
    """Replace ``spans`` in ``text`` with placeholders. The spans must be sorted by start offset."""
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _create_span_detector(tagger: Tagger) -> Callable[[pa.Array], list[list[Span]]]:
    decode = tagger.new_decoder()

    def detect_spans(texts: pa.Array) -> list[list[Span]]:
        spans_by_row = decode(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            spans_by_row[row] = _merge_spans(
                find_pattern_spans(texts[row].as_py()), spans_by_row[row]
            )
        return spans_by_row

    return detect_spans


def _merge_spans(pattern_spans: list[Span], model_spans: list[Span]) -> list[Span]:
    merged, max_pattern_end = [], 0
    for span in sorted(pattern_spans + model_spans, key=lambda span: span.start):
        if not span.learned:
            max_pattern_end = max(max_pattern_end, span.end)
        if not span.learned or span.end > max_pattern_end:
            merged.append(span)
    return merged
