"""Helpers shared by the operators: table reading, worker set-up and text columns."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path

# White space that separates words: the ASCII set, as a Java regex.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a store folder, with Python workers able to import this package."""
    import_on_workers(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def import_on_workers(spark: SparkSession) -> None:
    """Put this installation's folder on the Python path of the session's workers.

    On a cluster the package is installed at the same place on every node or
    shipped with ``--py-files``; a missing folder on the path is harmless.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, root])


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared scratch folder and read it back.

    Cuts the lineage: a lost executor costs no recomputation of earlier steps.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def key_groups(batches, columns: list[str]):
    """Split sorted Arrow batches into one table per value of the key columns."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in columns])
        starts = np.append(0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)
        for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
            key = tuple(keys[:, start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)
