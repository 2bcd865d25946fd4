"""Token totals by source, language and tokenizer version, kept by signed changes.

Totals are never recounted.  A batch of changes is summed to one signed row
per group and written once; the totals are the sum of all committed batches.
A batch counts when its commit row is written, after its sums.  Repeating a
batch, or two runs racing to write it, changes nothing: for each batch only
its first commit by name counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import new_work_path
from .subwords import encoder
from .workers import import_on_workers, table, text_or_empty, tokenizer_path

GROUP = ["source", "lang", "tokenizer_version"]
SUMS = "source string, lang string, tokenizer_version string, documents bigint, tokens bigint, batch string, run string"
COMMITS = "batch string, run string"
ROWS = 1000


def count_tokens(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """Replace a text by its number of subword ids, in ``tokens``; a null text has none."""
    import_on_workers(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in (text_column.lower(), "tokens")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], text_or_empty(text_column).alias("_counted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                counts = pa.array(encoder(tokenizer_file).encode(part.columns[-1]).lengths, pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], counts], names=[*part.schema.names[:-1], "tokens"])

    return rows.mapInArrow(run, StructType([*rows.drop("_counted").schema.fields, StructField("tokens", LongType())]))


def signed(changes: DataFrame) -> DataFrame:
    """Signed sums of ``changes`` (change, source, lang, tokenizer_version, tokens, old_tokens).

    An ``insert`` adds a document and its tokens, a ``delete`` takes them
    away, and a ``revise`` adds the difference to ``old_tokens``.  Other
    changes and null counts add nothing; null group values form a group.
    """
    tokens, old = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).otherwise(0)
    moved = F.when(F.col("change") == "revise", tokens - old).otherwise(sign * tokens)
    return changes.groupBy(*GROUP).agg(F.sum(sign).cast("bigint").alias("documents"), F.sum(moved).alias("tokens"))


def _rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows written so far, none if nothing was."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commit(spark: SparkSession, store: str, batch: str, changes: DataFrame) -> bool:
    """Apply a batch of changes to the totals in folder ``store``; False if it was already applied."""
    if not _rows(spark, f"{store}/commits", COMMITS).filter(F.col("batch") == batch).isEmpty():
        return False
    run = uuid.uuid4().hex
    named = [F.lit(batch).alias("batch"), F.lit(run).alias("run")]
    signed(changes).select("*", *named).write.mode("append").parquet(f"{store}/sums")
    spark.range(1).select(*named).write.mode("append").parquet(f"{store}/commits")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of every group, over all committed batches; groups that came to nothing are left out."""
    valid = _rows(spark, f"{store}/commits", COMMITS).groupBy("batch").agg(F.min("run").alias("run"))
    sums = _rows(spark, f"{store}/sums", SUMS).join(valid, ["batch", "run"], "left_semi")
    return (sums.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter("documents <> 0 OR tokens <> 0"))


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents, loaded into new totals as one batch of inserts."""
    path = tokenizer_path()
    counted = count_tokens(table(spark, folder, "documents").select("source", "lang", "text"), path)
    changes = counted.select(F.lit("insert").alias("change"), "source", "lang",
                             F.lit(path.rsplit("/", 1)[-1]).alias("tokenizer_version"), "tokens",
                             F.lit(None).cast("bigint").alias("old_tokens"))
    store = new_work_path(spark, "token-totals")
    commit(spark, store, "documents", changes)
    return totals(spark, store)
