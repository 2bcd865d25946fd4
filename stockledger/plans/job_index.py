"""Name -> job lookup for the command line: every read and check job that
takes only a session and a store folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import admin, exchange, reads, stock

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    found: dict[str, Job] = {}
    for module in (reads, exchange, stock, admin):
        for name, value in vars(module).items():
            if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == module.__name__:
                if name != "store":
                    found[name] = value
    return dict(sorted(found.items()))
