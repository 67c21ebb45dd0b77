"""Track each saved model's training cutoff date, so that it never scores its own training data."""

from datetime import date

from pyspark.sql import SparkSession

from remitlens.sources import storage
from remitlens.sources.storage import Location

ALL_HISTORY = date.max.isoformat()

_CUTOFF_FILE = "_CUTOFF"


def record_cutoff(spark: SparkSession, model_folder: Location, cutoff: str) -> None:
    """Write the training ``cutoff`` (an exclusive ISO date) for the model about to be saved."""
    storage.write_text(spark, storage.join_path(model_folder, _CUTOFF_FILE), cutoff)


def validate_training_cutoff(
    spark: SparkSession, model_folder: Location, cutoff: str
) -> None:
    """Raise ``ValueError`` if the saved model may have been trained on data from ``cutoff`` or later."""
    trained_until = (
        storage.read_text(spark, storage.join_path(model_folder, _CUTOFF_FILE))
        or ALL_HISTORY
    )
    if date.fromisoformat(cutoff) < date.fromisoformat(trained_until):
        raise ValueError(
            f"the model in {model_folder} was trained up to {trained_until}; use a new folder to score from {cutoff}"
        )
