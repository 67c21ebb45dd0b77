"""Streaming jobs on remits. Each job counts a remit exactly once, even if it is redelivered or arrives late."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitlens.functions.columns import is_true
from remitlens.functions.dates import to_day, days_between
from remitlens.functions.money import total_dollars
from remitlens.models import ClaimModels
from remitlens.operators import detection, staging
from remitlens.operators.deliveries import get_latest_claims
from remitlens.operators.rules import first_cause
from remitlens.plans.checkpoints import new_scratch_dir
from remitlens.plans.joins import join_skewed
from remitlens.sources.batch_tables import BATCH, AppendTable, BucketedTable, KeyedTable
from remitlens.sources.inputs import Inputs
from remitlens.sources.storage import join_path
from remitlens.streaming.runtime import StreamJob, read_input_stream


class RemitIngest(StreamJob):
    """Deduplicates and stages remits, quarantining those missing a remit ID, claim ID or decision."""

    feeds = ("raw_remits",)

    @cached_property
    def _accepted(self) -> AppendTable:
        return AppendTable(self.spark, join_path(self.folder, "accepted"))

    @cached_property
    def _rejected(self) -> AppendTable:
        return AppendTable(self.spark, join_path(self.folder, "rejected"))

    def start_on(self, inputs: Inputs) -> StreamingQuery:
        return self.start(
            read_input_stream(inputs, "raw_remits"), inputs.read("ref_carc")
        )

    def start(self, remits: DataFrame, reason_codes: DataFrame) -> StreamingQuery:
        """Start the query on the ``remits`` stream, using the static ``reason_codes`` lookup table."""
        reject_reasons = {
            "remit_id": "no_remit_id",
            "claim_id": "no_claim_id",
            "denial_flag": "no_decision",
        }
        reject_reason = F.coalesce(
            *(
                F.when(F.isnull(column), reason)
                for column, reason in reject_reasons.items()
            )
        )

        def write_batch(batch_id: int, batch: DataFrame) -> None:
            self._accepted.append(
                batch_id,
                staging.stage_remits(
                    batch.filter("reject_reason IS NULL"), reason_codes
                ),
            )
            self._rejected.append(batch_id, batch.filter("reject_reason IS NOT NULL"))

        return self._start(
            _deduplicate_remits(remits, *remits.columns).withColumn(
                "reject_reason", reject_reason
            ),
            "append",
            write_batch,
        )

    def accepted(self) -> DataFrame:
        """Return the staged remits ingested so far."""
        return self._accepted.read().drop(BATCH)

    def rejected(self) -> DataFrame:
        """Return the remits rejected so far, with all original columns and their ``reject_reason``."""
        return self._rejected.read().drop(BATCH)


class DenialFeedback(StreamJob):
    """Classifies each denial for its department as soon as the remit arrives, using the batch job's rules."""

    feeds = ("raw_remits",)

    @cached_property
    def _feedback(self) -> AppendTable:
        return AppendTable(self.spark, join_path(self.folder, "feedback"))

    def start_on(self, inputs: Inputs) -> StreamingQuery:
        return self.start(
            read_input_stream(inputs, "raw_remits"),
            ClaimModels.read(inputs),
            inputs.read("ref_carc"),
        )

    def start(
        self, remits: DataFrame, claim_models: ClaimModels, reason_codes: DataFrame
    ) -> StreamingQuery:
        """Start the query on the ``remits`` stream.

        The latest version of each claim in the static ``claim_models`` is computed once at startup and written to a
        bucketed table with its resubmission flag. A micro-batch then shuffles only its own denials.
        """
        staged = staging.stage_claims(
            claim_models.claims, claim_models.lookups, keep=["received_at"]
        )
        latest_claims = get_latest_claims(
            staged.drop(*staging.LOOKUP_ATTRIBUTES, "units", "billed_amount")
        )
        claims_table = BucketedTable(
            self.spark, new_scratch_dir(self.spark, "current-claims"), ["claim_id"]
        )
        claims_table.append(
            1, detection.mark_resubmissions(latest_claims, claim_models.resubmissions)
        )
        denials_table = AppendTable(self.spark, join_path(self.folder, "denials"))
        days_to_remit = days_between("submission_date", "remit_date")

        def classify_batch(batch_id: int, batch: DataFrame) -> None:
            # Write the batch and read it back so its size is known and the join can adapt to skew on claim_id.
            denials_table.append(batch_id, batch)
            denials = denials_table.read([batch_id])
            joined = join_skewed(
                denials.drop(BATCH),
                claims_table.lookup(denials).drop(BATCH),
                "claim_id",
                "left",
            )
            with_lookups = staging.with_lookup_attributes(
                joined, claim_models.lookups, "left"
            )
            enriched = staging.with_reason_text(with_lookups, reason_codes).withColumn(
                "days_to_remit", days_to_remit
            )
            cause = F.when(F.isnull("department_id"), "no_claim").otherwise(
                first_cause(self.rules)
            )
            feedback = staging.with_dx_validity(
                enriched, claim_models.lookups.dx_pairs
            ).select(
                "remit_id",
                "claim_id",
                "department_id",
                "carc_code",
                "denied_amount",
                F.coalesce(cause, F.lit("unclassified")).alias("outcome"),
            )
            self._feedback.append(batch_id, feedback)

        columns = ("remit_id", "claim_id", "remit_date", "carc_code", "billed_amount")
        denials = _deduplicate_remits(remits.filter("denial_flag"), *columns)
        denial_facts = denials.withColumns(
            {
                "remit_date": to_day("remit_date"),
                "denied_amount": F.col("billed_amount"),
            }
        )
        return self._start(denial_facts, "append", classify_batch)

    def feedback(self) -> DataFrame:
        """Return one row per denial so far. The ``outcome`` is its cause, 'unclassified' or 'no_claim'."""
        return self._feedback.read().drop(BATCH)


class DailyDenials(StreamJob):
    """Maintains remit counts, denial counts and denied dollars per payer and remit date."""

    feeds = ("raw_remits",)

    @cached_property
    def _totals(self) -> KeyedTable:
        return KeyedTable(
            self.spark, join_path(self.folder, "totals"), ["payer_id", "remit_day"]
        )

    def start_on(self, inputs: Inputs) -> StreamingQuery:
        return self.start(read_input_stream(inputs, "raw_remits"))

    def start(
        self, remits: DataFrame, allowed_lateness_days: int = 30
    ) -> StreamingQuery:
        """Start the query on the ``remits`` stream, counting late remits separately.

        A remit is late if it is received more than ``allowed_lateness_days`` after its remit date. This is checked
        per row because a watermark would drop late rows uncounted and make the totals depend on file order.
        """
        is_late = days_between("remit_date", "received_at") > allowed_lateness_days
        is_denial = ~is_late & is_true("denial_flag")
        dated_remits = remits.filter("remit_date IS NOT NULL")
        totals = (
            _deduplicate_remits(
                dated_remits,
                "remit_id",
                "payer_id",
                "remit_date",
                "received_at",
                "denial_flag",
                "billed_amount",
            )
            .groupBy("payer_id", to_day("remit_date").alias("remit_day"))
            .agg(
                F.count_if(~is_late).alias("remits"),
                F.count_if(is_denial).alias("denials"),
                total_dollars("billed_amount", is_denial).alias("denied_dollars"),
                F.count_if(is_late).alias("late_remits"),
            )
        )
        return self._start(totals, "update", self._totals.replace)

    def totals(self) -> DataFrame:
        """Return the totals so far, including days still within the allowed lateness."""
        return self._totals.read()


def _deduplicate_remits(remits: DataFrame, *columns: str) -> DataFrame:
    """Return the ``columns`` of each remit's first delivery. Remits with a null ID are deduplicated on all columns."""
    fallback_key = F.when(
        F.isnull("remit_id"), F.to_json(F.struct(*remits.columns))
    ).alias("_anonymous")
    return (
        remits.select(*columns, fallback_key)
        .dropDuplicates(["remit_id", "_anonymous"])
        .drop("_anonymous")
    )
