"""Command-line interface. Writes JSON results to stdout and logs to stderr."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from remitlens.functions.draws import DEFAULT_SEED
from remitlens.jobs.backtest import backtest
from remitlens.jobs.build import MODELS, build, select_models
from remitlens.jobs.daily import run_daily
from remitlens.jobs.export import export_feed, publish_feed
from remitlens.jobs.ingest import ingest
from remitlens.jobs.load import apply_load
from remitlens.jobs.quarantine import release_quarantine
from remitlens.jobs.report import get_alert_months, refresh_dashboard
from remitlens.jobs.score import score
from remitlens.models import DenialModels
from remitlens.operators.detection import (
    MIN_PATTERN_CLAIMS,
    MIN_PATTERN_DOLLARS,
    find_leakage_patterns,
    get_top_patterns,
)
from remitlens.operators.injection import ERROR_RATE
from remitlens.operators.reconciliation import CHECKS, known_causes, reconcile
from remitlens.operators.rules import (
    STANDARD_RULES,
    Rules,
    distinct_causes,
    parse_rules,
)
from remitlens.queries.catalog import all_queries
from remitlens.session import build_session
from remitlens.sources.database import URL_VARIABLE, Database
from remitlens.sources.inputs import Inputs
from remitlens.sources.schemas import SCHEMAS
from remitlens.sources.storage import join_path, write_table
from remitlens.sources.warehouse import Warehouse
from remitlens.streaming.claims import DefectRates, DuplicateMonitor
from remitlens.streaming.matching import ClaimRemitMatch
from remitlens.streaming.remits import DailyDenials, DenialFeedback, RemitIngest

log = logging.getLogger(__name__)

Options = argparse.Namespace

STREAMS = {
    "remit_ingest": RemitIngest,
    "denial_feedback": DenialFeedback,
    "daily_denials": DailyDenials,
    "claim_remit_match": ClaimRemitMatch,
    "duplicate_watch": DuplicateMonitor,
    "defect_rates": DefectRates,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the command or a check fails."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    try:
        return options.command(spark or build_session(options.master), options)
    except Exception:
        log.exception("the command failed")
        return 1


def _cmd_run(spark: SparkSession, options: Options) -> int:
    """Ingest, build, detect and export; print the ten costliest patterns."""
    _print_rows(get_top_patterns(_run_daily(spark, options)))
    return 0


def _cmd_score(spark: SparkSession, options: Options) -> int:
    """Score the tables of the last run against the labels; print the scorecard."""
    score(
        _create_inputs(spark, options), Warehouse(spark, options.warehouse), emit=print
    )
    return 0


def _all(spark: SparkSession, options: Options) -> int:
    """Run and, if that succeeds, score; print the scorecard."""
    _run_daily(spark, options)
    return _cmd_score(spark, options)


def _cmd_report(spark: SparkSession, options: Options) -> int:
    """Write the dashboard's tables from those of the last run; print the months with an alert."""
    tables = refresh_dashboard(
        Warehouse(spark, options.warehouse),
        options.output,
        distinct_causes(options.rules),
    )
    print(json.dumps(get_alert_months(tables)))
    return 0


def _cmd_load(spark: SparkSession, options: Options) -> int:
    """Merge one delivery into the incremental tables; print the ten costliest patterns so far."""
    tables = apply_load(_read_models(spark, options), options.number, options.output)
    _print_rows(
        get_top_patterns(
            find_leakage_patterns(
                tables["detected_leakage"], options.min_dollars, options.min_claims
            )
        )
    )
    return 0


def _cmd_watch(spark: SparkSession, options: Options) -> int:
    """Start or resume a streaming job on the input folders."""
    job = STREAMS[options.stream](
        spark,
        join_path(options.output, options.stream),
        options.interval,
        options.rules,
    )
    job.start_on(_create_inputs(spark, options)).awaitTermination()
    return 0


def _cmd_release(spark: SparkSession, options: Options) -> int:
    """Release the quarantined claims whose keys can be repaired and export again; print what changed."""
    warehouse = _open_warehouse(spark, options)
    changes = release_quarantine(warehouse, options.rules)
    export_feed(warehouse, options.exports)
    print(
        json.dumps(
            {
                "released_rows": warehouse["released_claims"].count(),
                "changed_flags": changes.count(),
            }
        )
    )
    return 0


def _cmd_reconcile(spark: SparkSession, options: Options) -> int:
    """Check the invariants of the warehouse; print one line per check."""
    warehouse = _open_warehouse(spark, options)
    build(warehouse, [model for model in MODELS if not model.is_stored])
    checks = {
        **CHECKS,
        "known_causes": partial(known_causes, causes=distinct_causes(options.rules)),
    }
    results = _print_rows(reconcile(spark, warehouse.tables(), checks))
    return 0 if all(result["passed"] for result in results) else 1


def _cmd_publish(spark: SparkSession, options: Options) -> int:
    """Load the exports into a database; print its row counts."""
    print(
        json.dumps(
            publish_feed(spark, options.exports, Database.from_environment(options.url))
        )
    )
    return 0


def _cmd_backtest(spark: SparkSession, options: Options) -> int:
    """Plant errors in the clean claims, detect them and print the scorecard."""
    _print_rows(
        backtest(
            _read_models(spark, options), options.output, options.rate, options.seed
        )
    )
    return 0


def _cmd_query(spark: SparkSession, options: Options) -> int:
    """Run a ready-made query and write its result to OUTPUT/NAME.parquet."""
    query = all_queries()[options.name]
    is_stateful = "output_dir" in inspect.signature(query).parameters
    query_kwargs = (
        {"output_dir": join_path(options.output, options.name)} if is_stateful else {}
    )
    result = write_table(
        query(spark, options.input, **query_kwargs), options.output, options.name
    )
    print(json.dumps({"query": options.name, "row_count": result.count()}))
    return 0


def _run_daily(spark: SparkSession, options: Options) -> DataFrame:
    return run_daily(
        _create_inputs(spark, options),
        Warehouse(spark, options.warehouse),
        options.exports,
        options.min_dollars,
        options.min_claims,
        rules=options.rules,
        models=select_models(*options.models),
        in_place=options.in_place,
        without_arrival_times=options.without_arrival_times,
    )


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    """Open the last run's warehouse, attaching the inputs if that run read them in place."""
    warehouse = Warehouse(spark, options.warehouse)
    if "raw_claims" not in warehouse:
        ingest(_create_inputs(spark, options), warehouse, in_place=True)
    return warehouse


def _create_inputs(spark: SparkSession, options: Options) -> Inputs:
    return Inputs(spark, options.input, dict(options.table))


def _read_models(spark: SparkSession, options: Options) -> DenialModels:
    return DenialModels.read(_create_inputs(spark, options), options.rules)


def _print_rows(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame, print it as JSON Lines and return the rows."""
    rows = [row.asDict() for row in df.collect()]
    for row in rows:
        print(json.dumps(row))
    return rows


def _parse_table_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(SCHEMAS)}"
        )
    return table, path


def _load_rules(path: str) -> Rules:
    try:
        return [*STANDARD_RULES, *parse_rules(Path(path).read_text(encoding="utf-8"))]
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _parser() -> argparse.ArgumentParser:
    model_names = [model.name for model in MODELS]
    arg_specs = {
        "name": {
            "choices": list(all_queries()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "stream": {
            "choices": list(STREAMS),
            "metavar": "STREAM",
            "help": "one of: %(choices)s",
        },
        "number": {
            "type": int,
            "metavar": "NUMBER",
            "help": "above that of the last load, such as 20250331",
        },
        "--input": {
            "required": True,
            "help": "folder with <table>.parquet for each input table",
        },
        "--table": {
            "type": _parse_table_path,
            "action": "append",
            "default": [],
            "metavar": "TABLE=PATH",
            "help": "read one input table from another place",
        },
        "--warehouse": {"required": True, "help": "folder of the warehouse tables"},
        "--exports": {"required": True, "help": "folder of the report feed"},
        "--output": {"required": True, "help": "folder to write to"},
        "--min-dollars": {
            "type": float,
            "default": MIN_PATTERN_DOLLARS,
            "help": "dollar floor of a pattern",
        },
        "--min-claims": {
            "type": int,
            "default": MIN_PATTERN_CLAIMS,
            "help": "claim floor of a pattern",
        },
        "--rules": {
            "type": _load_rules,
            "default": STANDARD_RULES,
            "metavar": "FILE",
            "help": "TOML file of rules to try after the standard ones",
        },
        "--models": {
            "nargs": "+",
            "choices": model_names,
            "default": model_names,
            "help": "models to build",
        },
        "--in-place": {
            "action": "store_true",
            "help": "read the inputs where they are instead of copying them",
        },
        "--without-arrival-times": {
            "action": "store_true",
            "help": "accept files that lack received_at",
        },
        "--interval": {
            "help": "keep running at this pace, such as '5 minutes'; by default stop once caught up"
        },
        "--url": {"help": f"JDBC URL; by default ${URL_VARIABLE}"},
        "--rate": {
            "type": float,
            "default": ERROR_RATE,
            "help": "share of the clean claims to give an error",
        },
        "--seed": {
            "type": int,
            "default": DEFAULT_SEED,
            "help": "seed of the random draws",
        },
    }
    input_flags = ("--input", "--table")
    detection_flags = (*input_flags, "--rules", "--min-dollars", "--min-claims")
    run_flags = (
        *detection_flags,
        "--warehouse",
        "--exports",
        "--models",
        "--in-place",
        "--without-arrival-times",
    )
    commands: dict[
        str, tuple[Callable[[SparkSession, Options], int], Sequence[str]]
    ] = {
        "run": (_cmd_run, run_flags),
        "score": (_cmd_score, (*input_flags, "--warehouse")),
        "all": (_all, run_flags),
        "report": (_cmd_report, ("--warehouse", "--output", "--rules")),
        "load": (_cmd_load, ("number", *detection_flags, "--output")),
        "watch": (
            _cmd_watch,
            ("stream", *input_flags, "--output", "--interval", "--rules"),
        ),
        "release": (
            _cmd_release,
            (*input_flags, "--warehouse", "--exports", "--rules"),
        ),
        "reconcile": (_cmd_reconcile, (*input_flags, "--warehouse", "--rules")),
        "publish": (_cmd_publish, ("--exports", "--url")),
        "backtest": (
            _cmd_backtest,
            (*input_flags, "--output", "--rules", "--rate", "--seed"),
        ),
        "query": (_cmd_query, ("name", "--input", "--output")),
    }

    parser = argparse.ArgumentParser(
        prog="remitlens",
        description="Find and track preventable claim denials.",
        epilog="@FILE stands for the options in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument("--quiet", action="store_true", help="log only problems")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **arg_specs[flag])
    return parser
