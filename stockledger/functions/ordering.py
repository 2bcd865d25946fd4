"""Global positions and pages over a sorted listing.

A numbered listing needs each row's place in one global order.  A window
without a partition would pull every row into a single task.  Instead an order
names spans: values that rise with it, such as the hour of a row.  A row's
position is the number of rows in earlier spans plus its place in its own, so
only the spans' counts are put in one order, and nothing runs before the
listing is read.  A span with very many rows, such as the hour of a large
import, is split by finer ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
ID_SPAN = 1_000_000
LAST = 1 << 62
CROWDED_ROWS = 4_000_000  # a span with more rows is split


@dataclass(frozen=True)
class Order:
    """A total order and the spans that split it.

    ``coarse`` never falls along ``columns`` and ``fine``, whole numbers, never
    within a coarse span; neither is ever null.  The coarse spans are so few,
    such as the hours of a century, that every task can hold their counts,
    whatever the number of rows.  An order without spans is for inputs of a
    fixed size, such as one row per category.
    """

    columns: Sequence[Column]
    coarse: Sequence[Column] = ()
    fine: Sequence[Column] = ()


def newest(time: Column, micros: int = 1) -> Column:
    """A span for newest first: pieces of ``micros`` counted backwards, rows without a time last."""
    return F.coalesce(-F.floor(F.unix_micros(time) / micros), F.lit(LAST))


def text_span(text: Column) -> Column:
    """A span for ascending text: its first three characters."""
    one, two, three = [F.ascii(F.substring(text, k, 1)).cast("bigint") for k in (1, 2, 3)]
    return F.coalesce(F.shiftleft(one, 42) + F.shiftleft(two, 21) + three, F.lit(-1))


def newest_first(time: str = "created_at", key: str = "id") -> Order:
    """Latest ``time`` first, rows without one last, then the greatest number ``key`` first."""
    return Order([F.col(time).desc_nulls_last(), F.col(key).desc()],
                 [newest(F.col(time), HOUR_MICROS)],
                 [newest(F.col(time)), F.coalesce(-F.floor(F.col(key) / ID_SPAN), F.lit(LAST))])


def with_position(df: DataFrame, order: Order, name: str = "pos", after: int = 0, upto: int | None = None,
                  crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """Add a 1-based position column following ``order``.

    With ``upto``, only the rows at positions ``after + 1`` to ``upto`` are
    kept, and only their spans are sorted.
    """
    if order.coarse:
        numbered = _numbered(df, order, name, after, upto, crowded_rows)
    else:
        numbered = df.withColumn(name, F.row_number().over(Window.orderBy(*order.columns)).cast("bigint"))
    return numbered if upto is None else numbered.filter((F.col(name) > after) & (F.col(name) <= upto))


def _numbered(df: DataFrame, order: Order, name: str, after: int, upto: int | None, crowded_rows: int) -> DataFrame:
    coarse = {f"_coarse{i}": c for i, c in enumerate(order.coarse)}
    rows = df.withColumns(coarse)
    earlier = Window.orderBy(*coarse).rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy(*coarse).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    if upto is not None:
        counts = counts.filter((F.col("_before") < upto) & (F.col("_before") + F.col("_n") > after))
    crowded = F.col("_n") > crowded_rows
    fine = {f"_fine{i}": F.when(crowded, c).otherwise(0) for i, c in enumerate(order.fine)}
    spans = [*coarse, *fine]
    rows = rows.join(F.broadcast(counts), list(coarse)).withColumns(fine)  # few by the order's definition
    place = F.row_number().over(Window.partitionBy(*spans).orderBy(*order.columns))
    placed = rows.withColumn(name, F.col("_before") + place)
    if fine:
        inside = Window.partitionBy(*coarse).orderBy(*spans).rowsBetween(Window.unboundedPreceding, -1)
        split = (rows.filter(crowded).groupBy(*spans).agg(F.count(F.lit(1)).alias("_m"))
                 .select(*spans, F.sum("_m").over(inside).alias("_inside")))
        placed = (placed.join(split, spans, "left")
                  .withColumn(name, F.col(name) + F.coalesce("_inside", F.lit(0))).drop("_inside"))
    return placed.drop(*spans, "_before", "_n")


# Beyond this many rows before a page's end, a top-k would keep too many rows
# per task; deeper pages sort only the spans that the page lies in.
DEEP_PAGE_ROWS = 100_000


def page(df: DataFrame, order: Order, page_no: int | None, page_size: int, name: str = "pos") -> DataFrame:
    """Rows ``page_no * page_size + 1`` to ``(page_no + 1) * page_size`` of the order.

    A NULL or negative page returns every row, numbered.  A shallow page is a
    top-k with offset, so only ``(page_no + 1) * page_size`` rows per task are
    kept.
    """
    if page_no is None or page_no < 0:
        return with_position(df, order, name)
    start = page_no * page_size
    if start + page_size > DEEP_PAGE_ROWS:
        return with_position(df, order, name, start, start + page_size)
    top = df.orderBy(*order.columns).offset(start).limit(page_size)
    # At most page_size rows remain, so a window over them is bounded.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order.columns)) + F.lit(start))
