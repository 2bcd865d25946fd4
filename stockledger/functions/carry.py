"""Values carried along an order: running sums and latest values per key.

A window over a whole key would put a busy product into one task.  These
helpers cut each key's order into spans, summarise the spans, run the window
over the summaries and add the result to what a window finds inside each span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_dir

DAY_MICROS = 86_400_000_000
UNDATED_SPAN = 1_000_000
ROWS_A_TASK = 250_000


def tasks_for(rows: DataFrame) -> int | None:
    """How many tasks keep each one's share of ``rows`` small enough to sort; None if the session's number does.

    Rows are counted at once, which is quick for a stored table.
    """
    tasks = -(-rows.count() // ROWS_A_TASK)
    return tasks if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def with_running_sums(rows: DataFrame, keys: Sequence[str], span: Sequence[Column], order: Sequence[Column],
                      sums: dict[str, Column], tasks: int | None = None) -> DataFrame:
    """Add, for each of ``sums``, its total over the key's rows up to and including each row.

    ``span`` must rise with ``order``; it is what rows of one task share.
    Rows are dealt to ``tasks`` tasks (:func:`tasks_for`), or as the session deals them.
    """
    parts = [f"_span{i}" for i in range(len(span))]
    held = rows.withColumns({**dict(zip(parts, span)), **{f"_v_{n}": v for n, v in sums.items()}})
    if tasks:
        held = held.repartition(tasks, *keys, *parts)
    totals = held.groupBy(*keys, *parts).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    if tasks:
        totals = totals.repartition(tasks, *keys)
    before = Window.partitionBy(*keys).orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *parts, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums])
    upto = Window.partitionBy(*keys, *parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = held.withColumns({f"_i_{n}": F.sum(f"_v_{n}").over(upto) for n in sums})
    return (inside.join(offsets, [*keys, *parts]).withColumns({n: F.col(f"_o_{n}") + F.col(f"_i_{n}") for n in sums})
            .drop(*parts, *[f"_{k}_{n}" for k in "voi" for n in sums]))


def by_day(time: Column, tie: Column) -> list[Column]:
    """Spans of a ledger's order: undated entries first, in ranges of ``tie``, then one span a day."""
    dated = time.isNotNull()
    return [dated.cast("int"), F.floor(F.when(dated, F.unix_micros(time) / DAY_MICROS).otherwise(tie / UNDATED_SPAN))]


def in_ranges(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Deal rows to tasks by ranges of ``order`` and add the ``range`` each is in, a span for the other helpers.

    Ranges hold about equally many rows however the values are spread.  The
    result is checkpointed, so that every later step sees the same ranges.
    """
    scratch_dir(rows.sparkSession)
    return rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()


def with_latest(rows: DataFrame, key: str, span: Column, order: Sequence[Column], values: dict[str, Column],
                following: dict[str, Column] | None = None) -> DataFrame:
    """Add, for each of ``values``, the key's latest non-null value up to and including each row.

    ``following`` adds a column's value in the key's next row, null in the last.
    ``span`` must be one value that rises with ``order``.
    """
    following = following or {}
    place = F.struct(*order)
    held = rows.withColumn("_span", span).withColumns({f"_v_{n}": v for n, v in {**values, **following}.items()})
    ends = held.groupBy(key, "_span").agg(
        *[F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), place)).alias(f"_e_{n}") for n in values],
        *[F.min_by(f"_v_{n}", place).alias(f"_e_{n}") for n in following])
    spans = Window.partitionBy(key).orderBy("_span")
    earlier = spans.rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(key, "_span", *[F.last(f"_e_{n}", ignorenulls=True).over(earlier).alias(f"_b_{n}") for n in values],
                       *[F.lead(f"_e_{n}").over(spans).alias(f"_b_{n}") for n in following])
    inside = Window.partitionBy(key, "_span").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = held.withColumns({**{f"_i_{n}": F.last(f"_v_{n}", ignorenulls=True).over(upto) for n in values},
                              **{f"_i_{n}": F.lead(f"_v_{n}").over(inside) for n in following}})
    names = [*values, *following]
    return (found.join(ends, [key, "_span"])
            .withColumns({n: F.coalesce(f"_i_{n}", f"_b_{n}") for n in names})
            .drop("_span", *[f"_{k}_{n}" for k in "vib" for n in names]))
