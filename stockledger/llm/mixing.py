"""Mix sources to target weights by hash thresholds.

Every document has a fixed hash.  A source's share is met by taking each of
its documents a whole number of times, and once more where the hash lies below
a threshold.  The threshold comes from a histogram: sizes are summed by source
and hash bucket, the running sum finds the bucket in which the budget ends,
and only that boundary bucket is summed again by finer buckets.  What remains
of the budget is smaller than the next document, so it is spent the same way
on the smaller documents above the threshold, in nested budgets.  No document
is sorted, and a larger target keeps every document a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .workers import WORD, table, text_or_empty, written

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BUCKET_BITS = 12
NESTED_BUDGETS = 3
# Then documents that the mix already has may be repeated to come closer to a target.
REPEATING_BUDGETS = 2


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Per source: its size and target.

    Weights go round the sources in code-point order, null last.  The targets
    share the total size; none exceeds ``most`` times its source's size, and
    what is cut off goes to the others by weight.  The windows run over one
    row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    # The level at which the sources not yet at their limit share the rest; the highest one is where nothing
    # exceeds a limit any more.
    level = (F.sum("source_size").over(everything) - before) / left
    return (sources.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _bucket(level: int) -> Column:
    """The hash's ``level``-th group of bits, from the top."""
    return F.shiftrightunsigned("hash", 64 - BUCKET_BITS * level).bitwiseAND((1 << BUCKET_BITS) - 1)


def _boundary(rows: DataFrame, level: int) -> DataFrame:
    """Per source: the bucket in which its budget ends, and what is left of the budget there."""
    top = 1 << BUCKET_BITS
    sums = rows.groupBy("source", "budget", _bucket(level).alias("bucket")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    return (sums.withColumn("upto", upto)
            .groupBy("source", "budget").agg(
                F.coalesce(F.min(F.when(F.col("upto") > F.col("budget"), F.col("bucket"))), F.lit(top)).alias("edge"),
                F.coalesce(F.max(F.when(F.col("upto") <= F.col("budget"), F.col("upto"))), F.lit(0)).alias("spent"))
            .select("source", "edge", (F.col("budget") - F.col("spent")).alias("left")))


def _with(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Add per-source columns; null is a source of its own."""
    other = per_source.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _spend(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source: the threshold up to which its budget buys documents no larger than the budget, and the rest."""
    rows = _with(docs, budgets).filter(F.col("size") <= F.col("budget"))
    first = _boundary(rows, 1).withColumnRenamed("edge", "edge1")
    inside = _with(rows.drop("budget"), first).filter(_bucket(1) == F.col("edge1"))
    second = _boundary(inside.withColumnRenamed("left", "budget"), 2)
    fine = 1 << BUCKET_BITS
    both = _with(first.withColumnRenamed("left", "left1"), second)
    return both.select("source", (F.col("edge1") * fine + F.coalesce("edge", F.lit(0))).alias("threshold"),
                       F.coalesce("left", "left1").alias("left"))


def _spread() -> Column:
    """A document's fixed place among the documents of its source."""
    return F.xxhash64(F.lit("mix"), F.col("doc_id"), F.col("source"), text_or_empty())


def mix(docs: DataFrame, size: Column, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``size`` measures a
    document.  Returns doc_id, size, source, source_size, target, hash and
    ``copies``.  Reruns agree, since the hash depends on a document's id and
    text alone; rows repeated exactly share one decision.  Documents of size 0
    are taken like others and cost nothing.  An empty table gives no rows.
    """
    sized = written(docs.select("doc_id", "source", size.cast("bigint").alias("size"), _spread().alias("hash")),
                    "sizes")
    targets = source_targets(sized, weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    plan = written(targets.withColumn("whole", whole).withColumn(
        "budget", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    fine = F.shiftrightunsigned("hash", 64 - 2 * BUCKET_BITS)
    copies, state = F.col("whole"), ["source_size", "target", "budget"]
    for k in range(NESTED_BUDGETS + REPEATING_BUDGETS):
        may_grow = (copies < most) & (copies == F.col("whole")) if k < NESTED_BUDGETS else copies < most
        open_docs = _with(sized, plan.drop(*state)).filter(may_grow)
        spent = _spend(open_docs.select("source", "size", "hash"), plan.select("source", "budget"))
        plan = written(
            _with(plan, spent.withColumnRenamed("threshold", f"threshold{k}"))
            .withColumn(f"budget{k}", F.col("budget"))
            .withColumn("budget", F.coalesce("left", "budget")).drop("left"), "thresholds")
        bought = (F.col("size") <= F.col(f"budget{k}")) & (fine < F.col(f"threshold{k}")) & may_grow
        copies = copies + F.coalesce(bought.cast("int"), F.lit(0))
    return _with(sized, plan).select("doc_id", "size", "source", "source_size", "target", "hash",
                                     copies.cast("int").alias("copies"))


def words_in(column: str = "text") -> Column:
    """Number of words in a text; null has none."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    mixed = mix(table(spark, folder, "documents"), words_in())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents the mix takes, each repeated as often as it is taken."""
    mixed = mix(docs, words_in()).filter("copies > 0").select("doc_id", "hash", "copies").distinct()
    marked = docs.withColumn("_hash", _spread())
    same = marked["doc_id"].eqNullSafe(mixed["doc_id"]) & (marked["_hash"] == mixed["hash"])
    return (marked.join(mixed.select("doc_id", "hash", "copies"), same)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), mixed["copies"])))
            .select(*[marked[c] for c in docs.columns]))
