"""Split a table's history into loads by arrival time for backfills, and validate load order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.functions.dates import start_of_day
from remitlens.sources.batch_tables import AppendTable

# Salt each claim's stored rows across this many buckets to limit skew from hot keys.
CLAIM_SPREAD = 8


def split_by_received_date(
    deliveries: DataFrame, cutoffs: Sequence[str]
) -> list[DataFrame]:
    """Split rows by ``received_at`` into ``len(cutoffs) + 1`` loads. Each ISO date cutoff starts a new load."""
    loads, remaining = [], deliveries
    for cutoff in sorted(cutoffs):
        is_before_cutoff = F.col("received_at") < start_of_day(cutoff)
        loads.append(remaining.filter(is_before_cutoff))
        remaining = deliveries.filter(~is_before_cutoff)
    return [*loads, remaining]


def validate_load_order(
    load_number: int, completed_loads: Sequence[int], *upstream_tables: AppendTable
) -> None:
    """Raise ``ValueError`` if the load is older than a completed load or would skip a partially applied one."""
    if completed_loads and load_number < completed_loads[-1]:
        raise ValueError(
            f"load {load_number} is older than load {completed_loads[-1]}, which has been applied"
        )
    partial_loads = {load for table in upstream_tables for load in table.batches()} - {
        *completed_loads,
        load_number,
    }
    if partial_loads:
        raise ValueError(
            f"load {min(partial_loads)} stopped halfway; apply it again before load {load_number}"
        )
