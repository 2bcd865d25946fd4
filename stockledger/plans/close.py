"""The nightly close over a store folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.ids import max_of
from ..operators import closing
from ..session import new_work_path
from ..sources import commits, writers
from .reads import store

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def close_day(spark: SparkSession, folder: str, root: str, day: str, as_of: dt.datetime = DEFAULT_AS_OF) -> str:
    """Close ``day``: write products, entries, refused and report, and commit them together under ``root``.

    Returns the folder they are in.  The day starts from the products of the
    last committed one.  A day that was already committed is returned as it is,
    so a repeated run adds nothing; one that failed starts afresh.
    """
    done = commits.committed(spark, root)
    if day in dict(done):
        return dict(done)[day]
    s, run = store(spark, folder), commits.new_run(root, day)
    products = spark.read.parquet(f"{done[-1][1]}/products") if done else s.products

    def keep(name: str, rows: DataFrame) -> DataFrame:
        writers.write_table(rows, f"{run}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{run}/{name}")

    result = closing.close_day(s, products, as_of, max_of(commits.entries_with(s.history, done), "id"), keep)
    for name in ("entries", "refused", "report"):
        writers.write_table(getattr(result, name), f"{run}/{name}")
    commits.commit(spark, root, day, run)
    return run


def ledger(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The store's ledger with the entries of every committed day."""
    return commits.entries_with(store(spark, folder).history, commits.committed(spark, root))


def nightly_close(spark: SparkSession, folder: str) -> DataFrame:
    """How each category's stock moves in a close of the day, run into the scratch folder."""
    return spark.read.parquet(f"{close_day(spark, folder, new_work_path(spark, 'close'), 'today')}/report")
