"""Incremental detection of preventable denials."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlens.functions.columns import coalesce_zero
from remitlens.functions.dates import to_day
from remitlens.functions.money import total_dollars
from remitlens.incremental.loads import CLAIM_SPREAD, validate_load_order
from remitlens.operators import detection, duplicates, facts
from remitlens.operators.rules import STANDARD_RULES, Rules, distinct_causes
from remitlens.operators.staging import Lookups, stage_claims
from remitlens.plans.checkpoints import materialize, release, scratch_tables
from remitlens.plans.concurrency import run_concurrently
from remitlens.plans.key_filter import KeyFilter
from remitlens.sources.batch_tables import BATCH, BucketedTable, KeyedTable
from remitlens.sources.storage import Location, join_path

# service_date comes first so a load can skip stored visits older than its earliest service date.
_DATE_FIRST_VISIT_KEYS = ("service_date", "patient_id", "payer_id", "cpt_code")


class IncrementalDetection:
    """Maintain flagged denials incrementally, matching a full recompute after every load.

    A claim is reclassified only when a load contains a row for it, a denial for it, or an earlier
    submission for the same visit, as nothing else can change its classification. All denials are stored
    so they can be joined to late-arriving claims.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Location,
        lookups: Lookups,
        reasons: DataFrame,
        rules: Rules = STANDARD_RULES,
    ):
        self._lookups = lookups
        self._reasons = reasons
        self._rules = rules
        self._claims = BucketedTable(
            spark, join_path(base_dir, "claims"), ["claim_id"], CLAIM_SPREAD
        )
        self._denials = BucketedTable(
            spark, join_path(base_dir, "denials"), ["claim_id"], CLAIM_SPREAD
        )
        self._first_bills = BucketedTable(
            spark, join_path(base_dir, "first_bills"), _DATE_FIRST_VISIT_KEYS
        )
        self._resubmissions = BucketedTable(
            spark, join_path(base_dir, "resubmissions"), ["claim_id"]
        )
        self._verdicts = KeyedTable(
            spark, join_path(base_dir, "detected_leakage"), ["claim_id"]
        )

    def apply_load(
        self, load_number: int, claims: DataFrame, remits: DataFrame
    ) -> None:
        """Merge a load. Load numbers must increase; an interrupted load resumes and a completed one is skipped."""
        prior_loads = self._verdicts.changes.batches()
        if load_number in prior_loads:
            return
        validate_load_order(
            load_number, prior_loads, self._claims, self._denials, self._first_bills
        )
        run_concurrently(
            claims.sparkSession,
            lambda: self._claims.append(load_number, claims),
            lambda: self._denials.append(load_number, remits.filter("denial_flag")),
        )
        self._store_resubmissions(load_number, prior_loads)

        denials = self._affected_denials(load_number, prior_loads)
        denied_claims = facts.join_denials_to_claims(
            self._claims.lookup(denials), denials
        )
        resubmissions = (
            self._resubmissions.lookup(denials).select("claim_id").distinct()
        )
        evidence = detection.denial_evidence(
            denied_claims, resubmissions, self._lookups, self._reasons
        )
        # Also store denials with no detected cause, so they overwrite stale flagged rows.
        classified = detection.classify(evidence, self._rules).select(
            *detection.DENIAL_COLUMNS, "detected_cause"
        )
        self._verdicts.replace(load_number, classified)
        release(denials)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the flagged denials as of load ``as_of`` (default: the latest load)."""
        return detection.flagged(self._verdicts.read(as_of))

    def changes(self) -> DataFrame:
        """Return one row per load, claim and cause where the flagged row count changed."""
        cause_conditions = {
            cause: F.col("detected_cause") == cause
            for cause in distinct_causes(self._rules)
        }
        cause_totals = (
            F.struct(
                F.lit(cause).alias("detected_cause"),
                F.count_if(condition).alias("rows"),
                total_dollars("denied_amount", condition).alias("dollars"),
            )
            for cause, condition in cause_conditions.items()
        )
        versions = (
            self._verdicts.changes.read()
            .groupBy("claim_id", BATCH)
            .agg(F.array(*cause_totals).alias("tallies"))
        )
        previous_totals = F.lag("tallies").over(
            Window.partitionBy("claim_id").orderBy(BATCH)
        )
        return (
            versions.withColumn("previous", previous_totals)
            .select("*", F.posexplode("tallies").alias("place", "tally"))
            .select(
                F.col(BATCH).cast("int").alias("load_number"),
                "claim_id",
                "tally.detected_cause",
                coalesce_zero(F.get("previous", "place")["rows"]).alias("rows_before"),
                F.col("tally.rows").alias("rows_after"),
                F.col("tally.dollars").alias("dollars_after"),
            )
            .filter("rows_before <> rows_after")
        )

    def _store_resubmissions(self, load_number: int, prior_loads: list[int]) -> None:
        """Store a superset of the claims that become resubmissions in this load.

        Loads are append-only, so a resubmission never reverts to an original. Among previously loaded rows, only
        a visit's first submission can still become a resubmission, so this load's first submissions are stored
        too. Both tables share a single search for duplicate visits.
        """
        claims = self._claims.read([load_number])
        staged = stage_claims(claims, self._lookups, keep=[BATCH])
        submissions = staged.select(
            *_DATE_FIRST_VISIT_KEYS, "claim_id", "submission_date", BATCH
        )
        # The duplicate search tolerates false positives, so it can use unstaged claims.
        visits = claims.withColumn("service_date", to_day("service_date")).select(
            *_DATE_FIRST_VISIT_KEYS
        )
        with scratch_tables() as checkpoint:
            combined = submissions
            if prior_loads:
                prior = checkpoint(self._first_bills.lookup(visits, prior_loads))
                combined, visits = submissions.unionByName(prior), visits.union(
                    prior.select(*_DATE_FIRST_VISIT_KEYS)
                )
            dup_filter = KeyFilter.of_repeats(visits, duplicates.VISIT_KEYS, checkpoint)
            # Force a sort-merge join: candidates are far smaller on disk than in memory and could be auto-broadcast.
            candidates = checkpoint(dup_filter.passed(combined)).hint("merge")
            originals = duplicates.get_original_submissions(
                candidates.filter(F.col(BATCH) == load_number), screened=True
            )
            run_concurrently(
                claims.sparkSession,
                lambda: self._first_bills.append(
                    load_number,
                    originals.unionByName(dup_filter.stopped(submissions)).drop(BATCH),
                ),
                lambda: self._resubmissions.append(
                    load_number,
                    duplicates.find_resubmitted_claims(candidates, screened=True),
                ),
            )

    def _affected_denials(self, load_number: int, prior_loads: list[int]) -> DataFrame:
        """Return all denials for a superset of the claims whose classification this load can change."""
        new_ids = (
            table.read([load_number]).select("claim_id")
            for table in (self._claims, self._denials, self._resubmissions)
        )
        denials = self._denials.read([load_number])
        if prior_loads:
            denials = denials.unionByName(
                self._denials.sift(reduce(DataFrame.union, new_ids), prior_loads)
            )
        return materialize(denials)
