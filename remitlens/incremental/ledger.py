"""Per-claim ledger of posted remits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlens.functions.columns import coalesce_zero
from remitlens.functions.dates import to_day
from remitlens.functions.money import cents, dollars
from remitlens.operators.deliveries import deduplicate_remits
from remitlens.plans.filters import KEY_HASH
from remitlens.plans.joins import join_skewed
from remitlens.sources.batch_tables import BucketedTable, KeyedTable
from remitlens.sources.storage import Location, join_path


class ClaimLedger:
    """Track the remit count, denial count, net paid amount and latest decision for each claim.

    New remits are written to a journal first, then applied to the balances. If the job fails between
    the two steps, the next post replays the pending batches, so every remit is counted exactly once.
    """

    def __init__(self, spark: SparkSession, base_dir: Location):
        self._journal = BucketedTable(
            spark, join_path(base_dir, "journal"), ["remit_id"]
        )
        self._balances = KeyedTable(
            spark, join_path(base_dir, "balances"), ["claim_id"], bucketed=True
        )

    def post(self, remits: DataFrame) -> None:
        """Post a batch of remits, ignoring those without a claim id. Batches may arrive in any order."""
        valid_remits = remits.filter("claim_id IS NOT NULL")
        new_remits = deduplicate_remits(
            valid_remits,
            "claim_id",
            "remit_date",
            "carc_code",
            "denial_flag",
            "paid_amount",
        )
        if self._journal.batches():
            existing_ids = self._journal.lookup(remits).select("remit_id")
            new_remits = join_skewed(new_remits, existing_ids, "remit_id", "left_anti")
        self._journal.append(self._journal.next_batch(), new_remits)

        for batch in sorted(
            set(self._journal.batches()) - set(self._balances.changes.batches())
        ):
            self._balances.replace(
                batch, self._balances_after(self._journal.read([batch]))
            )

    def read(self) -> DataFrame:
        """Return the ledger, with one row per claim that has a remit."""
        is_denied = F.col("latest.denial_flag")
        return self._balances.read().select(
            "claim_id",
            "remits",
            "denials",
            dollars("paid_cents").alias("net_paid"),
            F.col("latest.remit_id").alias("last_remit_id"),
            F.col("latest.remit_day").alias("last_remit_date"),
            F.col("latest.carc_code").alias("last_carc_code"),
            F.when(is_denied, "denied")
            .when(~is_denied, "accepted")
            .otherwise("unknown")
            .alias("claim_status"),
        )

    def _balances_after(self, entries: DataFrame) -> DataFrame:
        """Compute updated balances for the claims affected by the journal ``entries``."""
        # Structs compare field by field, nulls first, so an undated or late-arriving older remit never replaces a newer one.
        decision = F.struct(
            to_day("remit_date").alias("remit_day"),
            "remit_id",
            "carc_code",
            "denial_flag",
        )
        balance_rows = entries.select(
            "claim_id",
            F.lit(1).alias("remits"),
            coalesce_zero(F.col("denial_flag").cast("int")).alias("denials"),
            coalesce_zero(cents("paid_amount")).alias("paid_cents"),
            decision.alias("latest"),
            F.lit(True).alias("is_new"),
        )
        if not self._balances.is_empty():
            balance_rows = balance_rows.unionByName(
                self._balances.lookup(entries), allowMissingColumns=True
            )
        sums = (F.sum(name).alias(name) for name in ("remits", "denials", "paid_cents"))
        # max() on a struct needs a sort-based aggregation, which is faster on a hash than on ids with a common prefix.
        by_claim = balance_rows.groupBy(
            F.xxhash64("claim_id").alias(KEY_HASH), "claim_id"
        )
        balances = by_claim.agg(
            *sums, *(F.max(name).alias(name) for name in ("latest", "is_new"))
        )
        return balances.filter("is_new").drop(KEY_HASH, "is_new")
