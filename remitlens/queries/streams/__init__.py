"""Streaming jobs that process all available input files and then stop.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from remitlens.queries._setup import resolve_output_dir
from remitlens.sources.inputs import Inputs
from remitlens.streaming.claims import DefectRates, DuplicateMonitor
from remitlens.streaming.remits import DailyDenials, DenialFeedback, RemitIngest


def stream_remit_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and stage each remit exactly once, quarantining invalid records."""
    job = RemitIngest(spark, resolve_output_dir(spark, output_dir, "remit-ingest"))
    job.start_on(Inputs(spark, data_dir)).awaitTermination()
    return job.accepted()


def stream_denial_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each denial as it arrives."""
    job = DenialFeedback(
        spark, resolve_output_dir(spark, output_dir, "denial-feedback")
    )
    job.start_on(Inputs(spark, data_dir)).awaitTermination()
    return job.feedback()


def stream_daily_denials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily denial totals per payer, separately counting late remits that arrive after their window closes."""
    job = DailyDenials(spark, resolve_output_dir(spark, output_dir, "daily-denials"))
    job.start_on(Inputs(spark, data_dir)).awaitTermination()
    return job.totals()


def stream_duplicate_watch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track visits billed on multiple claims, along with the original claim for each."""
    job = DuplicateMonitor(
        spark, resolve_output_dir(spark, output_dir, "duplicate-watch")
    )
    job.start_on(Inputs(spark, data_dir)).awaitTermination()
    return job.groups()


def stream_defect_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a rolling seven-day count of defective incoming claims per department."""
    job = DefectRates(spark, resolve_output_dir(spark, output_dir, "defect-rates"))
    job.start_on(Inputs(spark, data_dir)).awaitTermination()
    return job.windows()
