"""Stock at given moments: questions about the past, low-stock periods and stocktakes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.carry import by_day, tasks_for, with_running_sums
from .dashboard import ledger_delta
from .fold import MAX_STOCK


def stock_moves(history: DataFrame) -> DataFrame:
    """What each ledger entry does to its product's stock: product_id, at, delta."""
    return history.select("product_id", F.col("created_at").alias("at"),
                          ledger_delta(F.col("action"), F.col("quantity")).alias("delta"))


def stock_at_moments(questions: DataFrame, moves: DataFrame) -> DataFrame:
    """Stock of a product at a moment, for every question (product_id, asked_at).

    Questions take their place among the moves as rows that move nothing, and
    the running sum that reaches them is the answer.  Moves without a time
    come before all questions.
    """
    lines = moves.select("product_id", "at", "delta", F.lit(0).alias("asked")).unionByName(
        questions.select("product_id", F.col("asked_at").alias("at"), F.lit(0).cast("bigint").alias("delta"),
                         F.lit(1).alias("asked")))
    order = [F.col("at").asc_nulls_first(), F.col("asked").asc()]
    summed = with_running_sums(lines, ["product_id"], by_day(F.col("at"), F.lit(0)), order, {"stock": F.col("delta")})
    return summed.filter("asked = 1").select("product_id", F.col("at").alias("asked_at"), "stock")


STOCK_AT_MOMENTS_SQL = """
WITH q AS (SELECT DISTINCT product_id, date AS asked_at FROM history WHERE date IS NOT NULL)
SELECT q.product_id, q.asked_at,
       coalesce(sum(CASE WHEN h.action IN ('created', 'stock_in') THEN h.quantity
                         WHEN h.action = 'stock_out' THEN -h.quantity ELSE 0 END), 0)::BIGINT AS stock
FROM q LEFT JOIN history h ON h.product_id = q.product_id AND (h.created_at <= q.asked_at OR h.created_at IS NULL)
GROUP BY 1, 2
"""


def month_moves(moves: DataFrame) -> DataFrame:
    """Moves added up by product and month (UTC), dated to the month's last microsecond.

    They replace the moves of past months in :func:`stock_at_moments` for
    questions after them, and late moves are simply added:
    ``month_moves(months.unionByName(late))``.
    """
    month = F.date_trunc("month", F.col("at"))
    end = month + F.expr("INTERVAL 1 MONTH") - F.expr("INTERVAL '0.000001' SECOND")
    return moves.groupBy("product_id", end.alias("at")).agg(F.sum("delta").alias("delta"))


def month_end_stock(months: DataFrame) -> DataFrame:
    """Every product's stock at the end of each month in which it moved; it stays so until the next."""
    return with_running_sums(months, ["product_id"], [F.coalesce(F.year("at"), F.lit(0))], [F.col("at").asc_nulls_first()],
                             {"stock": F.col("delta")}).select("product_id", F.col("at").alias("month_end"), "stock")


def low_stock_periods(history: DataFrame, products: DataFrame) -> DataFrame:
    """Every period in which a product was at or below its minimum, with the lowest stock in it.

    An entry begins a period if the level before it was above the minimum or
    there was none.  Numbering the beginnings puts each entry into the period
    that began last, and the first entry back above the minimum ends it.
    A larger ledger is dealt to more tasks, so that none has more to sort.
    """
    tasks = tasks_for(history)
    time = ["created_at", "id"]
    spans, order = by_day(F.col("created_at"), F.col("id")), [F.col("created_at").asc_nulls_first(), F.col("id").asc()]
    minimum = products.select(F.col("id").alias("product_id"), "min_stock")
    levels = with_running_sums(
        history.select("id", "product_id", "created_at", ledger_delta(F.col("action"), F.col("quantity")).alias("delta")),
        ["product_id"], spans, order, {"stock": F.col("delta"), "entries": F.lit(1)}, tasks).join(minimum, "product_id")
    low = F.col("stock") <= F.col("min_stock")
    begins = low & ((F.col("entries") == 1) | (F.col("stock") - F.col("delta") > F.col("min_stock")))
    numbered = with_running_sums(levels.withColumns({"low": low, "begins": begins}), ["product_id"], spans, order,
                                 {"period": F.col("begins").cast("int")}, tasks).filter("period > 0")
    if tasks:
        numbered = numbered.repartition(tasks, "product_id", "period")
    entry = F.struct(*time)
    periods = numbered.groupBy("product_id", "period").agg(
        F.min(F.when(F.col("low"), entry)).alias("first"), F.min(F.when(~F.col("low"), entry)).alias("after"),
        F.min(F.when(F.col("low"), F.col("stock"))).alias("lowest"))
    return periods.select("product_id", F.col("first.id").alias("from_id"), F.col("first.created_at").alias("started_at"),
                          F.col("after.id").alias("to_id"), F.col("after.created_at").alias("ended_at"), "lowest")


LOW_STOCK_PERIODS_SQL = """
WITH s AS (
  SELECT h.id, h.product_id, h.created_at, p.min_stock,
         sum(CASE WHEN h.action IN ('created', 'stock_in') THEN h.quantity WHEN h.action = 'stock_out' THEN -h.quantity ELSE 0 END)
           OVER (PARTITION BY h.product_id ORDER BY h.created_at NULLS FIRST, h.id ROWS UNBOUNDED PRECEDING)::BIGINT AS stock
  FROM history h JOIN products p ON p.id = h.product_id),
l AS (SELECT *, stock <= min_stock AS low,
             lag(stock <= min_stock) OVER (PARTITION BY product_id ORDER BY created_at NULLS FIRST, id) AS was,
             row_number() OVER (PARTITION BY product_id ORDER BY created_at NULLS FIRST, id) AS rn FROM s),
e AS (SELECT *, lead(id) OVER w AS to_id, lead(created_at) OVER w AS ended_at, lead(rn) OVER w AS until
      FROM l WHERE low IS DISTINCT FROM coalesce(was, false)
      WINDOW w AS (PARTITION BY product_id ORDER BY rn))
SELECT e.product_id, e.id AS from_id, e.created_at AS started_at, e.to_id, e.ended_at, min(l.stock) AS lowest
FROM e JOIN l ON l.product_id = e.product_id AND l.rn >= e.rn AND l.rn < coalesce(e.until, 9223372036854775807)
WHERE e.low GROUP BY ALL
"""


def judge_counts(counts: DataFrame, products: DataFrame) -> DataFrame:
    """One row per count (rows with the same seq are one) with ``reason``, NULL where it can be booked."""
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    return (counts.select("seq", "user_id", "product_id", "quantity", "created_at").dropDuplicates(["seq"])
            .join(known, "product_id", "left")
            .withColumn("reason", F.when(F.col("user_id").isNull(), "missing_actor")
                        .when(F.col("_known").isNull(), "unknown_product")
                        .when(F.col("quantity").isNull() | (F.col("quantity") < 0), "invalid_quantity")).drop("_known"))


def book_stocktake(judged: DataFrame, history: DataFrame) -> DataFrame:
    """Per counted product: what was counted, what the ledger expected then, and the stock after later moves."""
    latest = (judged.filter("reason IS NULL").groupBy("product_id")
              .agg(F.max(F.struct("created_at", "seq", "quantity")).alias("count")))
    upto = F.col("created_at").isNull() | (F.col("created_at") <= F.col("count.created_at"))
    moved = (history.select("product_id", "created_at", ledger_delta(F.col("action"), F.col("quantity")).alias("delta"))
             .join(latest, "product_id").groupBy("product_id")
             .agg(F.sum(F.when(upto, F.col("delta"))).alias("before"), F.sum(F.when(~upto, F.col("delta"))).alias("later")))
    counted, none = F.col("count.quantity"), F.lit(0).cast("bigint")
    expected = F.coalesce("before", none)
    return latest.join(moved, "product_id", "left").select(
        "product_id", "count.seq", counted.alias("counted"), expected.alias("expected"),
        (counted - expected).alias("difference"), (counted + F.coalesce("later", none)).alias("stock_after"))


BOOK_STOCKTAKE_SQL = """
WITH c AS (
  SELECT DISTINCT a.seq, a.product_id, a.quantity, a.created_at FROM adjustments a JOIN products p ON p.id = a.product_id
  WHERE a.user_id IS NOT NULL AND a.quantity >= 0),
t AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, seq DESC) = 1),
d AS (SELECT *, CASE WHEN action IN ('created', 'stock_in') THEN quantity WHEN action = 'stock_out' THEN -quantity ELSE 0 END AS delta
      FROM history),
s AS (
  SELECT t.product_id, t.seq, t.quantity AS counted,
         coalesce(sum(d.delta) FILTER (WHERE d.created_at <= t.created_at OR d.created_at IS NULL), 0)::BIGINT AS expected,
         coalesce(sum(d.delta) FILTER (WHERE d.created_at > t.created_at), 0)::BIGINT AS later
  FROM t LEFT JOIN d ON d.product_id = t.product_id GROUP BY 1, 2, 3)
SELECT product_id, seq, counted, expected, counted - expected AS difference, counted + later AS stock_after FROM s
"""


def corrections(booked: DataFrame, judged: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Ledger rows (with seq, without id) that bring the ledger to what was found; none where nothing differs."""
    more = F.col("difference") > 0
    return (booked.filter("difference <> 0 AND abs(difference) <= " + str(MAX_STOCK))
            .join(judged.select("seq", "user_id"), "seq")
            .select("seq", "user_id", "product_id", F.when(more, "stock_in").otherwise("stock_out").alias("action"),
                    F.abs("difference").cast("int").alias("quantity"), F.lit("Stocktake correction").alias("notes"),
                    F.lit(None).cast("string").alias("contact_person"), F.lit(None).cast("decimal(10,2)").alias("price_per_unit"),
                    F.lit(None).cast("timestamp").alias("date"), F.lit(as_of).cast("timestamp").alias("created_at")))


def products_after_stocktake(booked: DataFrame, products: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(the products with their new stock, those whose new stock a product row can't hold; these stay unchanged)."""
    fits = F.col("stock_after").between(-MAX_STOCK - 1, MAX_STOCK)
    new = booked.filter(fits).select(F.col("product_id").alias("id"), F.col("stock_after").cast("int").alias("_new"))
    set_ = F.col("_new").isNotNull()
    values = {"quantity": F.coalesce("_new", "quantity"),
              "updated_at": F.when(set_, F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at"))}
    joined = products.join(new, "id", "left")
    return joined.select(*[values.get(c, F.col(c)).alias(c) for c in products.columns]), booked.filter(~fits)
