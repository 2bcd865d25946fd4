"""Several tables that become visible together.

A run writes its tables to a folder of its own and then adds one row to the
root's commit record.  Readers only look at folders that the record names, so a
run that failed at any point leaves nothing behind that counts, and repeating
it is safe.  If two runs of one name both commit, the first counts.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "name string, folder string, committed_at timestamp"


def new_run(root: str, name: str) -> str:
    """A fresh folder for one run's tables."""
    return f"{root.rstrip('/')}/runs/{name}-{uuid.uuid4().hex}"


def commit(spark: SparkSession, root: str, name: str, folder: str) -> None:
    """Make a run's folder count under ``name``."""
    row = spark.range(1).select(F.lit(name).alias("name"), F.lit(folder).alias("folder"),
                                F.current_timestamp().alias("committed_at"))
    row.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/commits")


def committed(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(name, folder) of every committed run, oldest first: one row a run."""
    try:
        rows = spark.read.schema(COMMITS).parquet(f"{root.rstrip('/')}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    first = rows.groupBy("name").agg(F.min(F.struct("committed_at", "folder")).alias("first"))
    return [(r.name, r.folder) for r in first.select("name", "first.*").orderBy("committed_at", "name").collect()]


def entries_with(history: DataFrame, runs: list[tuple[str, str]]) -> DataFrame:
    """The ledger ``history`` and the entries of committed runs."""
    if not runs:
        return history
    added = history.sparkSession.read.schema(history.schema).parquet(*[f"{folder}/entries" for _, folder in runs])
    return history.unionByName(added)
