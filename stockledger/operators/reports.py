"""Ledger reports for stock planning: monthly movement per product, dead
stock, and activity per contact person.

All three aggregate the ledger first (partial, map-side), so a product or
contact with a large share of the rows never concentrates in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import js_trim
from .dashboard import MONEY_SUM, ledger_delta, stock_value


def ledger_by_month(history: DataFrame) -> DataFrame:
    """Per product and month of entry: units received, units issued, the
    month's net movement and the ledger balance at the month's end.

    The month is the UTC month of created_at.  Undated entries come first, as
    a row without a month, so every closing balance includes them.
    Months are aggregated before the running balance, so the window only
    sees one row per product and month.
    """
    q = F.col("quantity").cast("bigint")
    monthly = (history
               .groupBy("product_id", F.date_format("created_at", "yyyy-MM").alias("month"))
               .agg(F.sum(F.when(F.col("action") == "stock_in", q).otherwise(F.lit(0).cast("bigint"))).alias("received"),
                    F.sum(F.when(F.col("action") == "stock_out", q).otherwise(F.lit(0).cast("bigint"))).alias("issued"),
                    F.sum(ledger_delta(F.col("action"), F.col("quantity"))).alias("net")))
    upto = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("closing_balance", F.sum("net").over(upto)).select(
        "product_id", "month", "received", "issued", "net", "closing_balance")


LEDGER_BY_MONTH_SQL = """
WITH m AS (
  SELECT product_id, strftime(timezone('UTC', created_at), '%Y-%m') AS month,
         sum(CASE WHEN action = 'stock_in' THEN quantity ELSE 0 END)::BIGINT AS received,
         sum(CASE WHEN action = 'stock_out' THEN quantity ELSE 0 END)::BIGINT AS issued,
         sum(CASE WHEN action IN ('created', 'stock_in') THEN quantity
                  WHEN action = 'stock_out' THEN -quantity ELSE 0 END)::BIGINT AS net
  FROM history GROUP BY 1, 2)
SELECT product_id, month, received, issued, net,
       sum(net) OVER (PARTITION BY product_id ORDER BY month NULLS FIRST ROWS UNBOUNDED PRECEDING)::BIGINT AS closing_balance
FROM m
"""


def dead_stock(products: DataFrame, history: DataFrame, as_of: dt.datetime, days: int = 90) -> DataFrame:
    """Products with stock on hand and no receipt or issue in the ``days`` before ``as_of``.

    Reports the last movement (NULL if none) and the stock's value at
    catalogue price.
    """
    moves = (history.filter(F.col("action").isin("stock_in", "stock_out"))
             .groupBy("product_id").agg(F.max("created_at").alias("last_movement")))
    since = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {days} DAYS")
    joined = products.select(F.col("id").alias("product_id"), "name", "quantity", "price").join(
        moves, "product_id", "left")
    idle = F.col("last_movement").isNull() | (F.col("last_movement") < since)
    return joined.filter((F.col("quantity") > 0) & idle).select(
        "product_id", "name", "quantity", "last_movement",
        stock_value(F.col("quantity"), F.col("price")).cast(MONEY_SUM).alias("stock_value"))


DEAD_STOCK_SQL = """
WITH m AS (SELECT product_id, max(created_at) AS last_movement FROM history
           WHERE action IN ('stock_in', 'stock_out') GROUP BY product_id)
SELECT p.id AS product_id, p.name, p.quantity, m.last_movement,
       CAST(p.quantity * p.price AS DECIMAL(31,2)) AS stock_value
FROM products p LEFT JOIN m ON m.product_id = p.id
WHERE p.quantity > 0
  AND (m.last_movement IS NULL OR m.last_movement < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 90 DAY)
"""


def contact_key(col: Column) -> Column:
    """A contact person's name, trimmed and lower-cased, so spellings that
    differ only in case or padding count as one person."""
    return F.lower(js_trim(col))


def contact_activity(history: DataFrame) -> DataFrame:
    """Per contact person: receipts and issues with their units, and the
    value of receipts at their logged unit price.  Blank contacts are left out."""
    q = F.col("quantity").cast("bigint")
    is_in = F.col("action") == "stock_in"
    is_out = F.col("action") == "stock_out"
    rows = history.withColumn("contact", contact_key(F.col("contact_person"))).filter(
        F.col("contact").isNotNull() & (F.col("contact") != "") & (is_in | is_out))
    return rows.groupBy("contact").agg(
        F.count_if(is_in).alias("receipts"),
        F.coalesce(F.sum(F.when(is_in, q)), F.lit(0).cast("bigint")).alias("units_received"),
        F.coalesce(F.sum(F.when(is_in, stock_value(F.col("quantity"), F.coalesce("price_per_unit", F.lit(0))))),
                   F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("receipt_value"),
        F.count_if(is_out).alias("issues"),
        F.coalesce(F.sum(F.when(is_out, q)), F.lit(0).cast("bigint")).alias("units_issued"))


CONTACT_ACTIVITY_SQL = """
WITH r AS (
  SELECT lower(regexp_replace(contact_person,
           '^[\\s\\x{000B}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+|[\\s\\x{000B}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+$',
           '', 'g')) AS contact, action, quantity, price_per_unit
  FROM history WHERE action IN ('stock_in', 'stock_out'))
SELECT contact, count(*) FILTER (WHERE action = 'stock_in')::BIGINT AS receipts,
       coalesce(sum(quantity) FILTER (WHERE action = 'stock_in'), 0)::BIGINT AS units_received,
       coalesce(sum(quantity * coalesce(price_per_unit, 0)) FILTER (WHERE action = 'stock_in'), 0)::DECIMAL(31,2)
         AS receipt_value,
       count(*) FILTER (WHERE action = 'stock_out')::BIGINT AS issues,
       coalesce(sum(quantity) FILTER (WHERE action = 'stock_out'), 0)::BIGINT AS units_issued
FROM r WHERE contact IS NOT NULL AND contact <> ''
GROUP BY contact
"""


def price_drift(history: DataFrame, products: DataFrame, share_percent: int = 20) -> DataFrame:
    """Receipts whose logged unit price differs from the catalogue price by more
    than ``share_percent`` percent of it.

    Receipts without a logged price, of unknown products, or of products whose
    catalogue price is 0 are left out.  The test is exact: |unit - catalogue|
    x 100 > catalogue x share_percent.
    """
    receipts = history.filter((F.col("action") == "stock_in") & F.col("price_per_unit").isNotNull()).select(
        "id", "product_id", F.col("price_per_unit").alias("unit_price"))
    prices = products.select(F.col("id").alias("product_id"), F.col("price").alias("catalogue_price"))
    joined = receipts.join(prices, "product_id", "inner").filter(F.col("catalogue_price") > 0)
    difference = F.col("unit_price") - F.col("catalogue_price")
    drifted = F.abs(difference) * F.lit(100) > F.col("catalogue_price") * F.lit(share_percent)
    return joined.filter(drifted).select("id", "product_id", "unit_price", "catalogue_price",
                                         difference.cast("decimal(11,2)").alias("difference"))


PRICE_DRIFT_SQL = """
SELECT h.id, h.product_id, h.price_per_unit AS unit_price, p.price AS catalogue_price,
       CAST(h.price_per_unit - p.price AS DECIMAL(11,2)) AS difference
FROM history h JOIN products p ON p.id = h.product_id
WHERE h.action = 'stock_in' AND h.price_per_unit IS NOT NULL AND p.price > 0
  AND abs(h.price_per_unit - p.price) * 100 > p.price * 20
"""


def reorder_forecast(products: DataFrame, history: DataFrame, as_of: dt.datetime, days: int = 90) -> DataFrame:
    """Units each product issued in the last ``days`` days, and the days until it falls to its minimum at that rate.

    0 for a product already there, NULL for one that nothing was issued of.
    """
    end = F.lit(as_of).cast("timestamp")
    start = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp")
    recent = history.filter((F.col("action") == "stock_out") & (F.col("quantity") > 0)
                            & (F.col("created_at") >= start) & (F.col("created_at") < end))
    issued = recent.groupBy("product_id").agg(F.sum("quantity").alias("_issued"))
    joined = products.select(F.col("id").alias("product_id"), "quantity", "min_stock").join(issued, "product_id", "left")
    spare = F.col("quantity").cast("bigint") - F.col("min_stock")
    left = F.when(spare <= 0, F.lit(0.0)).otherwise((spare * days).cast("double") / F.col("_issued"))
    return joined.select("product_id", F.coalesce("_issued", F.lit(0)).cast("bigint").alias("issued"), left.alias("days_left"))


REORDER_FORECAST_SQL = """
WITH o AS (
  SELECT product_id, sum(quantity)::BIGINT AS issued FROM history
  WHERE action = 'stock_out' AND quantity > 0 AND timezone('UTC', created_at) < TIMESTAMP '2026-07-01'
    AND timezone('UTC', created_at) >= TIMESTAMP '2026-07-01' - INTERVAL 90 DAY
  GROUP BY product_id)
SELECT p.id AS product_id, coalesce(o.issued, 0)::BIGINT AS issued,
       CASE WHEN p.quantity <= p.min_stock THEN 0.0
            ELSE (p.quantity::BIGINT - p.min_stock) * 90 / o.issued::DOUBLE END::DOUBLE AS days_left
FROM products p LEFT JOIN o ON o.product_id = p.id
"""
