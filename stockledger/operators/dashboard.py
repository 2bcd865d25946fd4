"""Stock valuation, headline figures, per-category totals and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import Order, with_position
from ..functions.text import collated

MONEY_SUM = "decimal(31,2)"


def stock_value(quantity: Column, price: Column) -> Column:
    """quantity x price as an exact decimal (quantity may be a 64-bit stock)."""
    return quantity.cast("decimal(19,0)") * price


def total_value(products: DataFrame) -> DataFrame:
    return products.agg(
        F.coalesce(F.sum(stock_value(F.col("quantity"), F.col("price"))),
                   F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("total_value"))


TOTAL_VALUE_SQL = """
SELECT coalesce(sum(quantity * price), 0)::DECIMAL(31,2) AS total_value FROM products
"""


def total_quantity(products: DataFrame) -> DataFrame:
    return products.agg(
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0).cast("bigint"))
        .alias("total_quantity"))


TOTAL_QUANTITY_SQL = """
SELECT coalesce(sum(quantity), 0)::BIGINT AS total_quantity FROM products
"""


def dashboard_kpis(products: DataFrame) -> DataFrame:
    """One pass over the catalogue: count, units, value and low-stock count."""
    return products.agg(
        F.count(F.lit(1)).alias("product_count"),
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0).cast("bigint")).alias("total_quantity"),
        F.coalesce(F.sum(stock_value(F.col("quantity"), F.col("price"))),
                   F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("total_value"),
        F.count_if(F.col("quantity") <= F.col("min_stock")).alias("low_stock_count"))


DASHBOARD_KPIS_SQL = """
SELECT count(*)::BIGINT AS product_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(quantity * price), 0)::DECIMAL(31,2) AS total_value,
       count(*) FILTER (WHERE quantity <= min_stock)::BIGINT AS low_stock_count
FROM products
"""


def stock_by_category(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Product count and units per category row, in name order; empty ones show 0.

    Products are aggregated per category id first (partial, map-side), so the
    join with the category list only sees one row per used id.
    """
    per_category = (products.filter(F.col("category_id").isNotNull())
                    .groupBy(F.col("category_id"))
                    .agg(F.count(F.lit(1)).alias("product_count"),
                         F.sum(F.col("quantity").cast("bigint")).alias("total_quantity")))
    rows = (categories.select(F.col("id").alias("category_id"), "name")
            .join(per_category, "category_id", "left")
            .select("category_id", "name",
                    F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"),
                    F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity")))
    # One row per category: a small fixed-size list, numbered with one window.
    return with_position(rows, Order([collated(F.col("name")), F.col("category_id")])).select(
        "pos", "category_id", "name", "product_count", "total_quantity")


STOCK_BY_CATEGORY_SQL = """
SELECT row_number() OVER (ORDER BY c.name COLLATE en, c.id) AS pos, c.id AS category_id, c.name,
       count(p.id)::BIGINT AS product_count, coalesce(sum(p.quantity), 0)::BIGINT AS total_quantity
FROM categories c LEFT JOIN products p ON p.category_id = c.id
GROUP BY c.id, c.name
"""


def ledger_delta(action: Column, quantity: Column) -> Column:
    """Signed stock movement of a ledger row: + for created and stock_in, - for stock_out."""
    q = quantity.cast("bigint")
    return (F.when(action.isin("created", "stock_in"), q)
            .when(action == "stock_out", -q)
            .otherwise(F.lit(0).cast("bigint")))


def ledger_stock(history: DataFrame) -> DataFrame:
    """Ledger-implied stock per product id (partial aggregation, skew-safe)."""
    return (history.groupBy("product_id")
            .agg(F.sum(ledger_delta(F.col("action"), F.col("quantity"))).alias("ledger")))


def stock_reconciliation(products: DataFrame, history: DataFrame) -> DataFrame:
    """Products whose recorded quantity differs from the stock their ledger implies."""
    ledger = ledger_stock(history)
    joined = (products.select(F.col("id").alias("product_id"), "sku", F.col("quantity").alias("recorded"))
              .join(ledger, "product_id", "left")
              .withColumn("ledger", F.coalesce("ledger", F.lit(0).cast("bigint"))))
    return (joined.filter(F.col("recorded").cast("bigint") != F.col("ledger"))
            .select("product_id", "sku", "recorded", "ledger",
                    (F.col("recorded").cast("bigint") - F.col("ledger")).alias("difference")))


STOCK_RECONCILIATION_SQL = """
WITH l AS (
  SELECT product_id, sum(CASE WHEN action IN ('created', 'stock_in') THEN quantity
                              WHEN action = 'stock_out' THEN -quantity ELSE 0 END)::BIGINT AS ledger
  FROM history GROUP BY product_id)
SELECT p.id AS product_id, p.sku, p.quantity AS recorded, coalesce(l.ledger, 0)::BIGINT AS ledger,
       (p.quantity - coalesce(l.ledger, 0))::BIGINT AS difference
FROM products p LEFT JOIN l ON l.product_id = p.id
WHERE p.quantity <> coalesce(l.ledger, 0)
"""
