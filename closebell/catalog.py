"""The named queries on quotes: the public functions of each package's ``queries`` module.

A query takes a session and a data folder. Where DuckDB SQL can state its result, that
statement lies in the package's ``sql`` folder under the query's name, as an independent check.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "alerts",
    "analytics",
    "control",
    "history",
    "models",
    "payloads",
    "plans",
    "sketches",
    "sources",
    "streaming",
    "vault",
)

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Every query by name, grouped by package."""
    found = {}
    for package in PACKAGES:
        module = import_module(f"{__package__}.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = function
    return found


def load_sql_statements() -> dict[str, str]:
    """A self-contained DuckDB statement over the exported tables, for each query that has one."""
    paths = sorted(
        path for name in PACKAGES for path in _PACKAGE_DIR.glob(f"{name}/sql/*.sql")
    )
    return {path.stem: with_shared_views(path.read_text()) for path in paths}


def with_shared_views(sql: str) -> str:
    """Put the views that a ``-- uses:`` line names, from the top-level ``sql`` folder, in front."""
    views: dict[str, str] = {}

    def add_views_of(text: str) -> None:
        for line in _USES_DIRECTIVE_PATTERN.findall(text):
            for name in line.split(", "):
                definition = (_PACKAGE_DIR / "sql" / f"{name}.sql").read_text()
                add_views_of(definition)
                views.setdefault(name, f"{name} AS (\n{definition})")

    add_views_of(sql)
    definitions = ",\n".join(views.values())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql}\n)" if views else sql
