"""Discovery of predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

AREAS = (
    "ingest",
    "productivity",
    "roster",
    "bonus",
    "dashboard",
    "quality",
    "floor",
    "models",
    "streams",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = (import_module(f"{__package__}.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statements(*extra_packages: str) -> dict[str, str]:
    """Load DuckDB SQL statements by name. They query views named after the input tables.

    The tests use these as reference implementations, so they prioritize clarity over performance.
    A ``${name}`` placeholder expands to the statement in the file with that name.
    """
    packages = [*(f"{__package__}.{area}" for area in AREAS), *extra_packages]
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in packages
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }

    def render_sql(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{render_sql(match[1])})", templates[name]
        )

    return {name: render_sql(name) for name in templates}
