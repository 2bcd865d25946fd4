"""Writers: publish result tables to new locations.

Jobs never overwrite or delete anything: every writer refuses an existing
target, except the ledger writer, which only appends new files.  The ledger is laid out
by month of ``created_at`` and sorted by product inside each month, so scans
for a product or a period skip most row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_PARTITION = "month"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: str | None = None) -> None:
    """Write one table as Parquet to ``path`` (by default refusing an existing path)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def ledger_layout(rows: DataFrame) -> DataFrame:
    """Ledger rows with their month key, clustered by month and product.

    Ranges of month, product and id spread a month, and a busy product in it,
    over many tasks and files.
    """
    return (rows.withColumn(LEDGER_PARTITION, F.date_format("created_at", "yyyy-MM"))
            .repartitionByRange(LEDGER_PARTITION, "product_id", "id")
            .sortWithinPartitions(LEDGER_PARTITION, "product_id", "id"))


def write_ledger(rows: DataFrame, path: str) -> None:
    """Lay out a whole ledger by month at a new location."""
    write_table(ledger_layout(rows), path, partition_by=LEDGER_PARTITION)


def append_ledger(rows: DataFrame, path: str) -> None:
    """Append new ledger rows to a month-partitioned ledger; existing files are untouched."""
    write_table(ledger_layout(rows), path, mode="append", partition_by=LEDGER_PARTITION)


def read_ledger(spark, path: str) -> DataFrame:
    """Read a month-partitioned ledger back with the history columns."""
    from .tables import HISTORY

    return spark.read.parquet(path).select(*HISTORY.fieldNames())


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame of text lines whose partitions are already in order."""
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)
