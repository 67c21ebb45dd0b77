"""Logistic regression over text tokens such as ``payer=PY101`` or ``defect=missing_auth``."""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlens.functions.columns import ColumnOrName, as_column
from remitlens.learning.cutoffs import record_cutoff, validate_training_cutoff
from remitlens.plans.checkpoints import materialize
from remitlens.plans.literals import literal_table
from remitlens.sources import storage
from remitlens.sources.storage import Location


def token(name: str, *values: ColumnOrName) -> Column:
    """Build a feature token by joining ``name`` and ``values`` with ``=``."""
    return F.concat_ws(
        "=", F.lit(name), *(as_column(value).cast("string") for value in values)
    )


class TokenClassifier:
    """Predicts a class index from the array column ``tokens``.

    Tokens are hashed into a fixed number of features, so no vocabulary is collected and the model size
    is independent of the data volume.
    """

    def __init__(self, model: LogisticRegressionModel):
        self._model = model

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        seed_tokens: Sequence[Sequence[str]],
        num_features: int,
        l2_penalty: float = 1.0,
        max_iterations: int = 40,
    ) -> "TokenClassifier":
        """Fit to ``examples``, which have ``tokens``, a zero-based ``label`` and a ``count`` used as sample weight.

        ``seed_tokens`` lists typical tokens for each class. Each entry adds one pseudo-example, so a class
        missing from the training data still has a nonzero probability. ``l2_penalty`` is the precision of a
        Gaussian prior on the coefficients; it limits overfitting to rare tokens and matters less as the data grows.
        """
        seed_rows = (
            {"tokens": list(tokens), "label": i, "count": 1}
            for i, tokens in enumerate(seed_tokens)
        )
        seed_examples = literal_table(
            examples.sparkSession,
            seed_rows,
            "tokens array<string>, label int, count long",
        )
        training = materialize(
            examples.select(*seed_examples.columns).union(seed_examples)
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=l2_penalty / training.agg(F.sum("count")).first()[0],
            standardization=False,
            maxIter=max_iterations,
        )
        return cls(estimator.fit(_with_features(training, num_features)))

    @classmethod
    def load_or_fit(
        cls,
        spark: SparkSession,
        folder: Location,
        cutoff: str,
        fit_fn: Callable[[], "TokenClassifier"],
    ) -> "TokenClassifier":
        """Load the classifier from ``folder``, first training one with ``fit_fn`` and saving it if none exists.

        ``fit_fn`` must train on data before ``cutoff``. Raises ``ValueError`` if the saved model has a later cutoff.
        """
        path = storage.join_path(folder, "classifier")
        if not storage.is_committed(spark, storage.join_path(path, "data")):
            record_cutoff(spark, folder, cutoff)
            fit_fn()._model.write().overwrite().save(path)
        validate_training_cutoff(spark, folder, cutoff)
        # Always reload: a freshly fitted model would serialize its training summary to every task.
        return cls(LogisticRegressionModel.load(path))

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add the array column ``probabilities``, with one entry per class."""
        scored = self._model.transform(_with_features(df, self._model.numFeatures))
        return scored.select(
            *df.columns, vector_to_array("probability").alias("probabilities")
        )


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    ).transform(df)
