"""Catalogue reads: listing, search, filters, paging and dimension usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import Order, newest_first, page, with_position
from ..functions.text import (blank_text, collated, empty_to_null, fallback, like_contains,
                              price_label)



def scan_products(products: DataFrame) -> DataFrame:
    """The whole catalogue newest first, optional text fields shown as ''."""
    shown = products.select(
        "id", "name", "sku", "quantity", "min_stock", "price",
        *[F.coalesce(F.col(c), F.lit("")).alias(c)
          for c in ("category_id", "location_id", "description", "brand", "specification")],
        "unit_of_measure", "created_at")
    return with_position(shown, newest_first()).select("pos", *shown.columns)


SCAN_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS pos,
       id, name, sku, quantity, min_stock, price,
       coalesce(category_id, '') AS category_id, coalesce(location_id, '') AS location_id,
       coalesce(description, '') AS description, coalesce(brand, '') AS brand,
       coalesce(specification, '') AS specification, unit_of_measure, created_at
FROM products
"""


def list_dimension(dim: DataFrame) -> DataFrame:
    """Categories or locations by name (Unicode root collation), then id.

    The dimension lists are small fixed-size tables, so they are numbered
    with one window.
    """
    return with_position(dim.select("id", "name"), Order([collated(F.col("name")), F.col("id")])).select("pos", "id", "name")


LIST_CATEGORIES_SQL = """
SELECT row_number() OVER (ORDER BY name COLLATE en, id) AS pos, id, name FROM categories
"""

LIST_LOCATIONS_SQL = """
SELECT row_number() OVER (ORDER BY name COLLATE en, id) AS pos, id, name FROM locations
"""


def category_filter(category_id: str | Column | None) -> Column:
    """Equality on category id; an empty parameter means no filter."""
    if isinstance(category_id, Column):
        return F.col("category_id") == category_id
    if not category_id:
        return F.lit(True)
    return F.col("category_id") == F.lit(category_id)


def search_filter(term: str | None) -> Column:
    """Case-insensitive LIKE '%term%' on name, SKU or brand; blank means no filter.

    ``%`` and ``_`` in the term stay wildcards; every other character,
    backslash included, is literal.  The term is matched untrimmed.
    """
    if blank_text(term):
        return F.lit(True)
    pattern = like_contains(term)
    hit = None
    for c in ("name", "sku", "brand"):
        cond = F.coalesce(F.col(c).ilike(pattern), F.lit(False))
        hit = cond if hit is None else (hit | cond)
    return hit


def product_filter(term: str | None = None, category_id: str | None = None) -> Column:
    return category_filter(category_id) & search_filter(term)


def filter_by_category(products: DataFrame, category_id: str | Column | None) -> DataFrame:
    return (products.filter(category_filter(category_id))
            .select("id", "name", "sku", "quantity", "category_id"))


def busiest_category(products: DataFrame, categories: DataFrame) -> Column:
    """Id of the category with the most products (ties: smallest id), as a scalar subquery."""
    counts = (products.filter(F.col("category_id").isNotNull())
              .groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
              .join(categories.select(F.col("id").alias("category_id")), "category_id", "left_semi"))
    return counts.orderBy(F.col("n").desc(), F.col("category_id")).select("category_id").limit(1).scalar()


FILTER_BY_CATEGORY_SQL = """
WITH chosen AS (
  SELECT p.category_id AS cid FROM products p JOIN categories c ON c.id = p.category_id
  GROUP BY p.category_id ORDER BY count(*) DESC, p.category_id LIMIT 1)
SELECT id, name, sku, quantity, category_id FROM products WHERE category_id = (SELECT cid FROM chosen)
"""


def search_products(products: DataFrame, term: str | None = "bolt",
                    category_id: str | None = "") -> DataFrame:
    return (products.filter(product_filter(term, category_id))
            .select("id", "name", "sku", "brand", "category_id"))


SEARCH_PRODUCTS_SQL = """
SELECT id, name, sku, brand, category_id FROM products
WHERE lower(name) LIKE '%bolt%' OR lower(sku) LIKE '%bolt%' OR lower(brand) LIKE '%bolt%'
"""


def count_products(products: DataFrame, term: str | None = "bolt",
                   category_id: str | None = "") -> DataFrame:
    return (products.filter(product_filter(term, category_id))
            .agg(F.count(F.lit(1)).alias("product_count")))


COUNT_PRODUCTS_SQL = """
SELECT count(*) AS product_count FROM products
WHERE lower(name) LIKE '%bolt%' OR lower(sku) LIKE '%bolt%' OR lower(brand) LIKE '%bolt%'
"""


def page_products(products: DataFrame, page_no: int | None = 3, page_size: int = 50,
                  term: str | None = "", category_id: str | None = "") -> DataFrame:
    matching = (products.filter(product_filter(term, category_id))
                .select("id", "name", "sku", "quantity", "created_at"))
    return page(matching, newest_first(), page_no, page_size).select(
        "pos", "id", "name", "sku", "quantity", "created_at")


PAGE_PRODUCTS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS pos,
         id, name, sku, quantity, created_at FROM products)
WHERE pos BETWEEN 151 AND 200
"""


def _dimension_names(dim: DataFrame, key: str, name: str) -> DataFrame:
    return dim.select(F.col("id").alias(key), F.col("name").alias(name))


def product_listing(products: DataFrame, categories: DataFrame, locations: DataFrame) -> DataFrame:
    """The product list rows with dimension names and display text."""
    joined = (products
              .join(_dimension_names(categories, "category_id", "_cat"), "category_id", "left")
              .join(_dimension_names(locations, "location_id", "_loc"), "location_id", "left"))
    unit = F.when(F.col("unit_of_measure") == "", F.lit("pcs")).otherwise(F.col("unit_of_measure"))
    return joined.select(
        "id", "name", "sku",
        F.coalesce(F.col("_cat"), F.lit("N/A")).alias("category_name"),
        F.coalesce(F.col("_loc"), F.lit("N/A")).alias("location_name"),
        (F.col("quantity") <= F.col("min_stock")).alias("low_stock"),
        fallback(F.col("brand"), "-").alias("brand_text"),
        F.concat(F.col("quantity").cast("string"), F.lit(" "), unit).alias("quantity_text"),
        price_label(F.col("price")).alias("price_text"))


PRODUCT_LISTING_SQL = """
SELECT p.id, p.name, p.sku, coalesce(c.name, 'N/A') AS category_name,
       coalesce(l.name, 'N/A') AS location_name, p.quantity <= p.min_stock AS low_stock,
       CASE WHEN p.brand IS NULL OR p.brand = '' THEN '-' ELSE p.brand END AS brand_text,
       CAST(p.quantity AS VARCHAR) || ' ' ||
         CASE WHEN p.unit_of_measure = '' THEN 'pcs' ELSE p.unit_of_measure END AS quantity_text,
       '₹' || CAST(p.price AS VARCHAR) AS price_text
FROM products p LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN locations l ON l.id = p.location_id
"""


def chosen_product_ids() -> Column:
    """Stand-in selection for detail cards: product 7 and every id ending in 00."""
    return (F.col("id") == 7) | (F.col("id") % 100 == 0)


def product_detail(products: DataFrame, categories: DataFrame, locations: DataFrame,
                   chosen: Column | None = None) -> DataFrame:
    """Detail cards for the chosen products."""
    picked = products.filter(chosen if chosen is not None else chosen_product_ids())
    joined = (picked
              .join(_dimension_names(categories, "category_id", "_cat"), "category_id", "left")
              .join(_dimension_names(locations, "location_id", "_loc"), "location_id", "left"))
    return joined.select(
        "id", "name", "sku",
        fallback(F.col("_cat"), "-").alias("category_name"),
        fallback(F.col("_loc"), "-").alias("location_name"),
        F.concat(F.col("quantity").cast("string"), F.lit(" "), F.col("unit_of_measure")).alias("stock_text"),
        F.concat(F.col("min_stock").cast("string"), F.lit(" "), F.col("unit_of_measure")).alias("min_text"),
        price_label(F.col("price")).alias("price_text"),
        *[empty_to_null(F.col(c)).alias(c) for c in ("brand", "description", "specification")])


PRODUCT_DETAIL_SQL = """
SELECT p.id, p.name, p.sku,
       CASE WHEN c.name IS NULL OR c.name = '' THEN '-' ELSE c.name END AS category_name,
       CASE WHEN l.name IS NULL OR l.name = '' THEN '-' ELSE l.name END AS location_name,
       CAST(p.quantity AS VARCHAR) || ' ' || p.unit_of_measure AS stock_text,
       CAST(p.min_stock AS VARCHAR) || ' ' || p.unit_of_measure AS min_text,
       '₹' || CAST(p.price AS VARCHAR) AS price_text,
       nullif(p.brand, '') AS brand, nullif(p.description, '') AS description,
       nullif(p.specification, '') AS specification
FROM products p LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN locations l ON l.id = p.location_id
WHERE p.id = 7 OR p.id % 100 = 0
"""


def low_stock_alerts(products: DataFrame) -> DataFrame:
    return (products.filter(F.col("quantity") <= F.col("min_stock"))
            .select("id", "name", "quantity", "min_stock", "unit_of_measure"))


LOW_STOCK_ALERTS_SQL = """
SELECT id, name, quantity, min_stock, unit_of_measure FROM products WHERE quantity <= min_stock
"""


def dimension_usage(dim: DataFrame, products: DataFrame, key: str) -> DataFrame:
    """Per category (or location): products using it and whether it may be deleted.

    Products are pre-aggregated per key before the join, so the join sees one
    row per used key however skewed the catalogue is.
    """
    used = (products.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("product_count")))
    counted = dim.select("id", "name").join(used, "id", "left")
    n = F.coalesce(F.col("product_count"), F.lit(0)).cast("bigint")
    return counted.select("id", "name", n.alias("product_count"), (n == 0).alias("deletable"))


CATEGORY_USAGE_SQL = """
SELECT c.id, c.name, count(p.id)::BIGINT AS product_count, count(p.id) = 0 AS deletable
FROM categories c LEFT JOIN products p ON p.category_id = c.id GROUP BY c.id, c.name
"""

LOCATION_USAGE_SQL = """
SELECT c.id, c.name, count(p.id)::BIGINT AS product_count, count(p.id) = 0 AS deletable
FROM locations c LEFT JOIN products p ON p.location_id = c.id GROUP BY c.id, c.name
"""


def validate_products(products: DataFrame) -> DataFrame:
    """The entry form's rule: name, SKU, category and location must be non-empty."""
    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    reason = (F.when(missing("name"), "missing_name")
              .when(missing("sku"), "missing_sku")
              .when(missing("category_id"), "missing_category")
              .when(missing("location_id"), "missing_location"))
    return products.select("id", reason.isNull().alias("valid"), reason.alias("reason"))


VALIDATE_PRODUCTS_SQL = """
SELECT id, reason IS NULL AS valid, reason FROM (
  SELECT id, CASE WHEN name IS NULL OR name = '' THEN 'missing_name'
                  WHEN sku IS NULL OR sku = '' THEN 'missing_sku'
                  WHEN category_id IS NULL OR category_id = '' THEN 'missing_category'
                  WHEN location_id IS NULL OR location_id = '' THEN 'missing_location' END AS reason
  FROM products)
"""
