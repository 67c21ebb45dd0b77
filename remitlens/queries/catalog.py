"""Look up the built-in queries and their SQL statements by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

THEMES = (
    "jobs",
    "models",
    "detection",
    "dashboard",
    "audits",
    "scoring",
    "analysis",
    "injection",
    "incremental",
    "streams",
    "learning",
)

_USES_PATTERN = re.compile(r"^-- uses:(.*)", re.MULTILINE)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries keyed by name, in ``THEMES`` order."""
    modules = (import_module(f"{__package__}.{theme}") for theme in THEMES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return the equivalent standalone DuckDB statement over the input tables for each query that has one.

    The statements are deliberately naive and serve as reference implementations in tests.
    """
    sql_by_name = _read_sql_files()
    return {
        name: _prepend_dependencies(sql_by_name[name], sql_by_name)
        for name in all_queries()
        if name in sql_by_name
    }


def _prepend_dependencies(sql: str, sql_by_name: dict[str, str]) -> str:
    """Return ``sql`` with its direct and transitive ``-- uses:`` dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_dependencies(statement: str) -> None:
        for name in " ".join(_USES_PATTERN.findall(statement)).split():
            add_dependencies(sql_by_name[name])
            ctes.setdefault(name, f"{name} AS (\n{sql_by_name[name]})")

    add_dependencies(sql)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql_files() -> dict[str, str]:
    folders = (
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    )
    files = (
        entry
        for folder in folders
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in files
    }
