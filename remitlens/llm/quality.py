"""Rule-based quality filtering for documents and their source hosts.

A host whose pages mostly fail the rules is a low-quality source, even if some of its pages pass. Raw failure
rates would reject small hosts because of a single bad page, so each rate is shrunk towards a beta prior
fitted to all hosts (empirical Bayes).
"""

from collections import Counter
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlens.functions.columns import (
    ColumnOrName,
    as_column,
    is_true,
    true_condition_names,
)
from remitlens.llm.batches import apply_arrow_kernel
from remitlens.llm.columns import sanitize_utf8
from remitlens.plans.checkpoints import materialize
from remitlens.plans.sizing import broadcast_if_small

SYMBOLS = b"#*$%&|<>"

_SIGNALS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# ASCII whitespace and UTF-8 continuation bytes.
_NOT_A_WORD_CHARACTER = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A host is rejected if its pass rate after shrinkage is below ``min_host_pass_ratio`` times the average host's
    pass rate. ``min_prior_documents`` is the minimum strength of the prior, as a pseudo-count of documents.
    """

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_symbols_per_100_words: int = 20
    max_duplicate_lines_per_100_words: int = 10
    min_host_pass_ratio: float = 0.5
    min_prior_documents: float = 10.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the columns added by :func:`with_signals`."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeated_word_percent * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_lines_per_100_words * n_words,
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterized by its mean and its strength in documents (alpha + beta)."""

    mean: float
    strength: float

    def shrink(self, n_failures: ColumnOrName, n_documents: ColumnOrName) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (as_column(n_failures) + self.mean * self.strength) / (
            as_column(n_documents) + self.strength
        )


def with_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the quality signal columns used by the rules. Words are split on ASCII whitespace; null text has no words.

    ``word_chars`` counts code points in words and ``n_symbols`` counts characters in ``SYMBOLS``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a
    word trigram that occurs more than once in the text.
    """
    return apply_arrow_kernel(
        docs, sanitize_utf8(text), _SIGNALS_SCHEMA, lambda: _compute_batch_signals
    )


def extract_host(source_col: ColumnOrName) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or bare source name. Return null if there is none."""
    return F.nullif(
        F.regexp_extract(
            F.lower(F.trim(as_column(source_col).cast("string"))), _HOST_PATTERN, 1
        ),
        F.lit(""),
    )


def fit_prior(host_stats: DataFrame, min_strength: float) -> BetaPrior:
    """Fit a beta prior to ``host_documents`` and ``host_failures`` by the method of moments.

    Hosts are weighted equally so that the largest does not dominate. Sampling variance is subtracted first;
    if no variance remains, the prior strength is the total document count.
    """
    failure_rate = F.col("host_failures") / F.col("host_documents")
    moments = host_stats.agg(
        F.avg(failure_rate),
        F.var_samp(failure_rate),
        F.avg(1 / F.col("host_documents")),
        F.sum("host_documents"),
    )
    mean, variance, sampling_noise, n_documents = (
        value or 0.0 for value in moments.first()
    )
    strength = n_documents
    if 0 < mean < 1 and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        if correlation > 0:
            strength = min(strength, 1 / correlation - 1)
    return BetaPrior(mean, max(strength, min_strength))


def evaluate_hosts(
    checked_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate documents with ``failed_rules`` by ``host`` into counts, a smoothed failure rate and a rejection flag."""
    counts = (
        F.count("*").alias("host_documents"),
        F.count_if(F.size("failed_rules") > 0).alias("host_failures"),
    )
    host_stats = materialize(
        checked_df.filter(F.col("host").isNotNull()).groupBy("host").agg(*counts)
    )
    prior = fit_prior(host_stats, rules.min_prior_documents)
    failure_rate = prior.shrink("host_failures", "host_documents")
    is_rejected = 1 - failure_rate < rules.min_host_pass_ratio * (1 - prior.mean)
    return host_stats.withColumns(
        {"host_failure_rate": failure_rate, "host_rejected": is_rejected}
    )


def evaluate_documents(
    signals_df: DataFrame,
    rules: QualityRules = QualityRules(),
    source_col: str = "source",
) -> DataFrame:
    """Add ``failed_rules``, ``host``, ``host_failure_rate``, ``host_rejected`` and ``kept`` to ``signals_df``.

    A document is kept if it passes every rule and its host is not rejected. A document without a source has no
    host, so only the rules apply. Duplicate rows are counted separately. ``signals_df`` is materialized once, so
    drop the text first if it is not needed downstream. Skewed hosts are aggregated map-side, and adaptive query
    execution splits their join partitions if the host results are too large to broadcast.
    """
    checked_df = materialize(
        _with_failures(signals_df, rules, source_col).drop(
            "host_failure_rate", "host_rejected"
        )
    )
    host_results = evaluate_hosts(checked_df, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    is_rejected = is_true("host_rejected")
    return checked_df.join(
        broadcast_if_small(host_results), "host", "left"
    ).withColumns(
        {
            "host_rejected": is_rejected,
            "kept": (F.size("failed_rules") == 0) & ~is_rejected,
        }
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_documents` would keep, unchanged.

    Signals are computed twice, for host statistics and for document filtering, to avoid materializing the corpus.
    Only the rejected host names are joined back, so no text is shuffled as long as they can be broadcast.
    """
    signals_df = with_signals(docs.select(F.struct("*").alias("row")), f"row.{text}")
    checked_df = _with_failures(signals_df, rules, f"row.{source_col}")
    rejected_hosts = materialize(
        evaluate_hosts(checked_df, rules).filter("host_rejected").select("host")
    )
    passed_df = checked_df.filter(F.size("failed_rules") == 0)
    return passed_df.join(
        broadcast_if_small(rejected_hosts), "host", "left_anti"
    ).select("row.*")


def _with_failures(
    signals_df: DataFrame, rules: QualityRules, source_col: str
) -> DataFrame:
    return signals_df.withColumns(
        {
            "host": extract_host(source_col),
            "failed_rules": true_condition_names(rules.failures()),
        }
    )


def _compute_batch_signals(texts: pa.Array) -> zip:
    return zip(*map(_compute_signals, texts.cast(pa.binary()).to_pylist()))


def _compute_signals(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_A_WORD_CHARACTER)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_trigrams() -> zip:
        return zip(words, islice(words, 1, None), islice(words, 2, None))

    trigram_counts = Counter(iter_trigrams())
    if len(trigram_counts) >= len(words) - 2:
        return 0
    is_repeated_trigram = (
        np.fromiter(map(trigram_counts.get, iter_trigrams()), np.int64) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated_trigram, [1, 1, 1]))
