"""Look up the predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.plans import (
    features,
    ingest,
    models,
    outliers,
    streams,
    summaries,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

SQL_FOLDER = files(__package__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (ingest, summaries, outliers, trends, features, models, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Check whether ``name`` has reference SQL. Sampled and approximate queries have none."""
    return (SQL_FOLDER / f"{name}.sql").is_file()


def get_reference_sql(name: str) -> str:
    """Build a query's reference SQL as one DuckDB statement over views named after the tables.

    A file references another as ``{name}``; each such file becomes one common table expression.
    """
    ctes: dict[str, str] = {}

    def load_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            sql = (SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
            ctes[cte_name] = re.sub(
                r"\{([a-z_]+)\}", lambda match: load_cte(match[1]), sql
            )
        return cte_name

    load_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
