"""Language identification using a classifier trained on a bounded sample of labelled documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.llm.batches import apply_arrow_kernel
from remitlens.llm.columns import sanitize_utf8, hash_uniform
from remitlens.llm.language_model import LanguageModel, TrainingConfig
from remitlens.plans.checkpoints import materialize
from remitlens.plans.ranking import top_n_per_key
from remitlens.plans.sizing import broadcast_if_small


@dataclass(frozen=True)
class SampleBounds:
    """Limits on the collected training sample: documents per language, total documents and characters per document."""

    per_language: int = 2_000
    in_all: int = 40_000
    excerpt_chars: int = 1_000


def train(
    labelled: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    training: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on ``text_col`` and ``label_col`` using a sample balanced across languages.

    Rows with a null label or no letters are dropped, and texts are deduplicated. Sampling uses a hash of the
    text, so it is independent of partitioning. An empty sample produces a model with no languages.
    """
    examples = labelled.select(
        sanitize_utf8(text_col).alias("text"),
        F.col(label_col).cast("string").alias("label"),
    )
    examples = examples.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample_key = hash_uniform(F.lit(training.seed), "text")
    label_counts = materialize(
        examples.groupBy("label").agg(F.approx_count_distinct("text").alias("texts"))
    )
    start = 1 + F.pmod(
        F.hash("text"),
        F.greatest(F.length("text") - bounds.excerpt_chars + 1, F.lit(1)),
    )
    # Downsample first so only about twice the per-language limit is ranked, however large a language is.
    candidates = (
        examples.join(broadcast_if_small(label_counts), "label")
        .filter(sample_key * F.col("texts") < 2 * bounds.per_language)
        .select(
            "label",
            sample_key.alias("draw"),
            F.substring("text", start, bounds.excerpt_chars).alias("text"),
        )
        .distinct()
    )
    ranked = top_n_per_key(candidates, ["label"], ["draw"], bounds.per_language, "rank")
    sample = ranked.orderBy("rank", "label").limit(bounds.in_all).collect()
    return LanguageModel.fit(
        [row.text for row in sample], [row.label for row in sample], training
    )


def identify(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Classify each full text, adding its language ``lang_pred``, a calibrated ``score`` and a ``rejected`` flag.

    A text is rejected if its score is low or too few of its subwords were seen in training. Null texts and texts
    without letters are labelled ``und``, score 0 and are rejected. A model with no languages labels every text
    ``und``, but does not reject those that contain letters.
    """
    return apply_arrow_kernel(
        docs,
        sanitize_utf8(text_col),
        "lang_pred string, score double, rejected boolean",
        model.new_predictor,
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`identify` does not reject, unchanged."""
    return (
        identify(docs.select(F.struct("*").alias("row")), model, f"row.{text_col}")
        .filter("NOT rejected")
        .select("row.*")
    )
