"""Named query discovery for the CLI and tests."""

import importlib
import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "curation",
    "marts",
    "dashboard",
    "loads",
    "inventory",
    "takeover",
    "zones",
    "exploration",
    "quality",
    "trends",
    "routes",
    "operations",
    "sketches",
    "models",
)


class NamedQuery(NamedTuple):
    """A query function and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def discover_queries() -> dict[str, NamedQuery]:
    """Return all public ``(spark, data_dir)`` functions defined in the topic modules, keyed by name."""
    queries = {}
    for module in (
        importlib.import_module(f"{__package__}.{topic}") for topic in TOPICS
    ):
        for name, member in vars(module).items():
            is_public_function = (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and name[0] != "_"
            )
            if is_public_function and list(inspect.signature(member).parameters) == [
                "spark",
                "data_dir",
            ]:
                queries[name] = NamedQuery(
                    member, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
