"""Report job: build all dashboard tables from the fact tables written by a pipeline run.

It reads no claim or remit files, so it is much cheaper than the run itself.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from remitlens.operators import dashboard, measures, monitoring, worklists
from remitlens.operators.rules import CAUSES
from remitlens.plans.concurrency import map_concurrently
from remitlens.sources.storage import Location, write_table
from remitlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ALERTS = ("rule_coverage_alert", "leakage_growth_alert")


def build_dashboard_tables(
    denials: DataFrame,
    detected: DataFrame,
    mart: DataFrame,
    causes: Sequence[str] = CAUSES,
) -> dict[str, DataFrame]:
    """Return the dimension, measure, visual and alert tables, keyed by name."""
    facts = measures.union_fact_tables(denials, detected)
    return {
        **dashboard.build_shared_dimensions(denials, causes),
        "dim_date": dashboard.build_date_dimension(denials, mart),
        "denial_measures": measures.denial_measure_cube(facts),
        "kpi_measures": measures.kpi_measures(mart),
        "command_center": dashboard.command_center(mart, facts),
        "top_leakage_pattern": dashboard.build_top_pattern_cards(detected),
        "leakage_matrix": dashboard.leakage_matrix(detected, causes),
        "root_cause_tree": dashboard.root_cause_tree(detected),
        "claim_worklist": worklists.top_denials_by_amount(detected),
        "rule_coverage_alert": monitoring.rule_coverage_alert(facts),
        "leakage_growth_alert": monitoring.leakage_growth_alert(mart, facts),
    }


def refresh_dashboard(
    warehouse: Warehouse, folder: Location, causes: Sequence[str] = CAUSES
) -> dict[str, DataFrame]:
    """Overwrite each table from :func:`build_dashboard_tables` in ``folder``, and return their scans by name."""
    warehouse.require_finished_run()
    denials, detected, mart = (
        warehouse[name] for name in ("fct_denials", "detected_leakage", "mart_rcm_kpis")
    )
    tables = build_dashboard_tables(denials, detected, mart, causes)
    stored = map_concurrently(
        warehouse.spark, lambda name: write_table(tables[name], folder, name), tables
    )
    log.info("wrote %d dashboard tables to %s", len(stored), folder)
    return dict(zip(tables, stored))


def get_alert_months(tables: dict[str, DataFrame]) -> dict[str, list[str]]:
    """Return the months (e.g. '2025-03') in which each alert in the dashboard ``tables`` is triggered."""
    return {
        name: sorted(
            f"{row.service_month:%Y-%m}"
            for row in tables[name].filter("alert").collect()
        )
        for name in ALERTS
    }
