"""Record a model's evaluation metrics for the claims it has just scored."""

import logging

from pyspark.sql import DataFrame

from remitlens.sources.storage import Location, write_table

log = logging.getLogger(__name__)


def record_evaluation(metrics: DataFrame, model_folder: Location) -> None:
    """Write the single-row ``metrics`` to the ``evaluation`` table in ``model_folder``, and log them."""
    stored = write_table(metrics, model_folder, "evaluation")
    log.info("evaluated the model in %s: %s", model_folder, stored.first().asDict())
