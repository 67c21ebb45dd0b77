"""Incrementally maintained table of current claims."""

from pyspark.sql import DataFrame, SparkSession

from remitlens.operators.deliveries import get_latest_claims
from remitlens.sources.batch_tables import KeyedTable
from remitlens.sources.storage import Location


class CurrentClaims:
    """The most recently received version of each claim, regardless of delivery batching or order."""

    def __init__(self, spark: SparkSession, base_dir: Location):
        self._table = KeyedTable(spark, base_dir, ["claim_id"], bucketed=True)

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert claims, writing only new claims and newer versions of existing ones."""
        upserts = get_latest_claims(deliveries)
        if not self._table.is_empty():
            existing = self._table.lookup(deliveries).selectExpr(
                "claim_id", "received_at AS stored_at"
            )
            joined = upserts.join(existing, "claim_id", "left")
            upserts = joined.filter(
                "stored_at IS NULL OR received_at > stored_at"
            ).select(*deliveries.columns)
        self._table.replace(self._table.changes.next_batch(), upserts)

    def read(self) -> DataFrame:
        """Return the current claims."""
        return self._table.read()
