"""Shared setup helpers for the predefined queries."""

from pyspark.sql import SparkSession

from remitlens.models import ClaimModels, DenialModels
from remitlens.plans.checkpoints import new_work_dir
from remitlens.sources.inputs import Inputs
from remitlens.sources.storage import join_path
from remitlens.sources.warehouse import Warehouse


def load_claim_models(spark: SparkSession, data_dir: str) -> ClaimModels:
    return ClaimModels.read(Inputs(spark, data_dir))


def load_denial_models(spark: SparkSession, data_dir: str) -> DenialModels:
    return DenialModels.read(Inputs(spark, data_dir))


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir``, defaulting to a unique path on shared storage."""
    return output_dir or new_work_dir(spark, prefix)


def open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Open the warehouse under ``output_dir``, defaulting to a new work directory."""
    return Warehouse(
        spark, join_path(resolve_output_dir(spark, output_dir, "run"), "warehouse")
    )
