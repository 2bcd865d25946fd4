"""Deal a corpus into shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked.  A row's
rank as a fraction of its source's size says how far through the source it
lies, so sorting all rows by that fraction interleaves the sources in
proportion, and equal cuts of the order give shards that match the mixture.

Nothing is ranked in one piece.  Both orders follow a value spread evenly over
0 to 1, so it cuts them into even buckets, as many as the square root of the
rows: a bucket's start is the number of rows in earlier ones, and only the rows
inside a bucket are sorted.  A source with most of the rows is spread like any
other.  How many rows of a source come before a given fraction follows from
its size, so the second order needs no counting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .workers import table, text_or_empty

SHARDS = 40
SEED = 20_240_229
ROWS_IN_FILE = 100_000


def _with_rank(rows: DataFrame, ties: list[Column]) -> DataFrame:
    """Add ``_rank`` (from 0) within each ``_source`` of ``_of`` rows by ``_draw`` (0 to 1, evenly spread), then ``ties``."""
    held = rows.withColumn("_bucket", F.floor(F.col("_draw") * F.ceil(F.sqrt("_of"))))
    counts = held.groupBy(F.col("_source").alias("_s"), F.col("_bucket").alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy("_s").orderBy("_b"))
    starts = counts.select("_s", "_b", (upto - F.col("_n")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_source", "_bucket").orderBy("_draw", *ties))
    return (held.withColumn("_place", place)
            .join(starts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
            .withColumn("_rank", F.col("_start") + F.col("_place") - 1).drop("_s", "_b", "_start", "_place", "_bucket"))


def _bucket_starts(sizes: DataFrame, buckets: int) -> DataFrame:
    """Rows of all sources before each bucket of the common order.

    Row r of a source of n lies at (2r + 1) / 2n.  Sources of equal size lie
    alike, and there are fewer different sizes than buckets times 1.5.
    """
    alike = sizes.groupBy("_of").agg(F.count(F.lit(1)).alias("_m"))
    each = alike.select("_of", "_m", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_b"))
    before = F.expr(f"_m * ((2 * _of * _b + {buckets - 1}) div {2 * buckets})")
    return each.groupBy("_b").agg(F.sum(before).alias("_start"))


def interleave(rows: DataFrame, shards: int = SHARDS, key: str = "doc_id", stratum: str = "source",
               seed: int = SEED) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0, without gaps) to every row.

    Shards differ by at most one row, and each holds every stratum in its share
    of all rows, give or take two.  The same rows and seed give the same
    shards; rows equal in all orderable columns may change places.  Null keys and
    strata count like any other value, and an empty table stays empty.
    """
    taken = {c.lower() for c in rows.columns}
    if taken & {"shard", "slot"}:
        raise ValueError("shard and slot are added, so the rows can't have columns of these names")
    held = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"),
                       F.col(f"`{key}`").alias("_key"), F.col(f"`{stratum}`").alias("_source"))
    draw = F.xxhash64("_key", F.lit(seed))
    # The upper 52 bits as a number from 0 to 1; the whole hash decides among rows that share them.
    shuffled = (F.shiftright(draw, 12) + F.lit(1 << 51)) / F.lit(float(1 << 52))
    ties = [F.col("_key"), F.xxhash64("_row")]
    sizes = rows.groupBy(F.col(f"`{stratum}`").alias("_s")).agg(F.count(F.lit(1)).alias("_of"))
    sized = held.join(sizes, F.col("_source").eqNullSafe(F.col("_s"))).drop("_s").withColumn("_draw", shuffled)
    ranked = _with_rank(sized, [draw, *ties])
    total = max(rows.count(), 1)
    buckets = math.isqrt(total - 1) + 1
    through = (2 * F.col("_rank") + 1) / (2 * F.col("_of"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(through, "_source", *ties))
    placed = (ranked.withColumn("_bucket", F.expr(f"(2 * _rank + 1) * {buckets} div (2 * _of)")).withColumn("_place", place)
              .join(_bucket_starts(sizes, buckets), F.col("_bucket") == F.col("_b"))
              .withColumn("_at", F.col("_start") + F.col("_place") - 1))
    shard = F.expr(f"_at * {shards} div {total}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("_at") - first)
            .select("_row.*", F.col("shard").cast("int").alias("shard"), "slot"))


def write_shards(rows: DataFrame, path: str, **settings) -> None:
    """Write whole rows to a new folder with one subfolder for each shard, files sorted by slot.

    ``settings`` are those of :func:`interleave`.
    """
    block = F.expr(f"slot div {ROWS_IN_FILE}")
    (interleave(rows, **settings).repartition("shard", block).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size (UTF-8 bytes of the text and 16 more) and the text's CRC-32.

    Only these columns are shuffled, not the texts; a null text counts as empty.
    """
    text = text_or_empty()
    docs = table(spark, folder, "documents").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "source", (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"))
