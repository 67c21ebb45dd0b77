"""Streaming jobs that detect claim issues before the payer responds. Late-arriving rows are never dropped."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitlens.functions.dates import to_day
from remitlens.functions.money import total_dollars
from remitlens.models import read_lookups
from remitlens.operators import detection, staging
from remitlens.operators.duplicates import VISIT_KEYS, submission_order
from remitlens.operators.rules import first_cause
from remitlens.operators.staging import Lookups
from remitlens.sources.batch_tables import KeyedTable
from remitlens.sources.inputs import Inputs
from remitlens.sources.storage import join_path
from remitlens.streaming.runtime import StreamJob, read_input_stream


class DuplicateMonitor(StreamJob):
    """Detects visits billed on multiple claims and upserts each duplicate group whenever it changes."""

    feeds = ("raw_claims",)

    @cached_property
    def _groups(self) -> KeyedTable:
        return KeyedTable(self.spark, join_path(self.folder, "groups"), VISIT_KEYS)

    def start_on(self, inputs: Inputs) -> StreamingQuery:
        return self.start(read_input_stream(inputs, "raw_claims"), read_lookups(inputs))

    def start(self, claims: DataFrame, lookups: Lookups) -> StreamingQuery:
        """Start the query on the ``claims`` stream.

        The aggregation state per visit is a count and three min/max values rather than a list of claims, so its
        size is constant. Every row contributes to the min/max values, but only a claim's first row is counted.
        """
        staged = staging.stage_claims(claims, lookups).select(
            *VISIT_KEYS, "claim_id", "submission_date"
        )
        distinct_claims = staged.dropDuplicates([*VISIT_KEYS, "claim_id"]).withColumn(
            "is_new", F.lit(True)
        )
        groups = (
            distinct_claims.unionByName(staged.withColumn("is_new", F.lit(False)))
            .groupBy(*VISIT_KEYS)
            .agg(
                F.count_if("is_new").alias("claims"),
                F.min(submission_order())["claim_id"].alias("original_claim_id"),
                F.min("submission_date").alias("first_submission"),
                F.max("submission_date").alias("last_submission"),
            )
        )
        return self._start(groups.filter("claims > 1"), "update", self._groups.replace)

    def groups(self) -> DataFrame:
        """Return the visits with at least two distinct claims so far."""
        return self._groups.read()


class DefectRates(StreamJob):
    """Maintains sliding-window counts of incoming and defective claims per department."""

    feeds = ("raw_claims",)

    @cached_property
    def _windows(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            join_path(self.folder, "windows"),
            ["window_start", "department_id"],
        )

    def start_on(self, inputs: Inputs) -> StreamingQuery:
        return self.start(read_input_stream(inputs, "raw_claims"), read_lookups(inputs))

    def start(
        self, claims: DataFrame, lookups: Lookups, window_days: int = 7
    ) -> StreamingQuery:
        """Start the query on the ``claims`` stream. Each delivery is counted once and evaluated independently."""
        evidence = detection.claim_evidence(
            staging.stage_claims(claims, lookups, ["received_at"]), lookups, None
        )
        is_defective = first_cause(self.rules).isNotNull().alias("is_defective")
        windows = (
            evidence.select(
                "claim_id",
                "received_at",
                "department_id",
                "billed_amount",
                is_defective,
            )
            .dropDuplicates(["claim_id", "received_at"])
            .groupBy(
                F.window("received_at", f"{window_days} days", "1 day"), "department_id"
            )
            .agg(
                F.count("*").alias("claims"),
                F.count_if("is_defective").alias("defective_claims"),
                total_dollars("billed_amount", F.col("is_defective")).alias(
                    "defective_dollars"
                ),
            )
        )
        windows_by_start_date = windows.select(
            to_day("window.start").alias("window_start"), "*"
        ).drop("window")
        return self._start(windows_by_start_date, "update", self._windows.replace)

    def windows(self) -> DataFrame:
        """Return the sliding windows so far, one starting each midnight, including those still open."""
        return self._windows.read()
