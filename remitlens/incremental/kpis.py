"""Incrementally maintained monthly KPI mart."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlens.incremental.loads import CLAIM_SPREAD, validate_load_order
from remitlens.operators import kpis, staging
from remitlens.operators.staging import Lookups
from remitlens.plans.concurrency import run_concurrently
from remitlens.sources.batch_tables import BATCH, BucketedTable, KeyedTable
from remitlens.sources.storage import Location, join_path


class IncrementalMart:
    """Maintain the monthly mart incrementally, matching a full recompute after every load.

    The mart holds sums over claim-remit pairs. Each load adds the pairs involving one of its rows,
    regardless of which side arrived first, and only the affected months are replaced.
    """

    def __init__(self, spark: SparkSession, base_dir: Location, lookups: Lookups):
        self._lookups = lookups
        self._claims = BucketedTable(
            spark, join_path(base_dir, "claims"), ["claim_id"], CLAIM_SPREAD
        )
        self._remit_summaries = BucketedTable(
            spark, join_path(base_dir, "remit_summaries"), ["claim_id"]
        )
        self._months = KeyedTable(
            spark, join_path(base_dir, "mart_rcm_kpis"), ["service_month"]
        )

    def apply_load(
        self, load_number: int, claims: DataFrame, remits: DataFrame
    ) -> None:
        """Merge a load. Load numbers must increase; an interrupted load resumes and a completed one is skipped."""
        prior_loads = self._months.changes.batches()
        if load_number in prior_loads:
            return
        validate_load_order(
            load_number, prior_loads, self._claims, self._remit_summaries
        )
        staged = staging.stage_claims(claims, self._lookups).select(
            *kpis.KPI_CLAIM_COLUMNS
        )
        run_concurrently(
            claims.sparkSession,
            lambda: self._claims.append(load_number, staged),
            lambda: self._remit_summaries.append(
                load_number, kpis.summarize_remits(remits)
            ),
        )

        new_claims = self._claims.read([load_number])
        new_summaries = self._remit_summaries.read([load_number])
        subtotals = [
            _aggregate_pair_totals(
                new_claims,
                self._remit_summaries.lookup(new_claims, [*prior_loads, load_number]),
            )
        ]
        if prior_loads:
            subtotals.append(
                _aggregate_pair_totals(
                    self._claims.lookup(new_summaries, prior_loads), new_summaries
                )
            )
            subtotals.append(self._months.read().withColumn("new_pairs", F.lit(0)))
        monthly_totals = kpis.merge_monthly_totals(
            reduce(DataFrame.unionByName, subtotals)
        )
        self._months.replace(
            load_number, monthly_totals.filter("new_pairs > 0").drop("new_pairs")
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the mart as of load ``as_of`` (default: the latest load)."""
        return kpis.kpis_from_totals(self._months.read(as_of)).orderBy(
            F.asc_nulls_last("service_month")
        )

    def history(self) -> DataFrame:
        """Return a mart snapshot per load, with ``added_claims`` counting the pairs it added to each month."""
        month_window = Window.partitionBy("service_month").orderBy(BATCH)
        versions = self._months.changes.read().withColumns(
            {
                "replaced_by": F.lead(BATCH).over(month_window),
                "added": F.col("pairs") - F.lag("pairs", 1, 0).over(month_window),
            }
        )
        effective_loads = F.filter(
            F.lit(self._months.changes.batches()),
            lambda load: (load >= F.col(BATCH))
            & (F.isnull("replaced_by") | (load < F.col("replaced_by"))),
        )
        snapshots = versions.withColumn(
            "load_number", F.explode(effective_loads)
        ).withColumn(
            "added_claims",
            F.when(F.col("load_number") == F.col(BATCH), F.col("added")).otherwise(0),
        )
        return kpis.kpis_from_totals(snapshots, "load_number", "added_claims")


def _aggregate_pair_totals(claims: DataFrame, remit_summaries: DataFrame) -> DataFrame:
    return kpis.monthly_totals(claims, remit_summaries).withColumn(
        "new_pairs", F.col("pairs")
    )
