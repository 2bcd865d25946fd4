"""Catalogue changes: new products, partial edits, deletions, dimension
changes and the ledger column migration.

Each operator takes the current tables and a DataFrame of changes and returns
new rows or verdicts; the writers publish new tables to new locations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import id_by_seq, min_of
from ..functions.text import empty_to_null
from .catalog import dimension_usage

PRODUCT_CREATED = "Product created"
DETAILS_UPDATED = "Product details updated"
PRODUCT_DELETED = "Product deleted"
# Defaults of a new product entered through the form.
DRAFT_DEFAULTS = {"quantity": 0, "min_stock": 10, "price": "0.00", "unit_of_measure": "pcs"}
# Product fields a patch may change (quantity changes are refused).
PATCHABLE = ("name", "sku", "min_stock", "price", "category_id", "location_id", "description",
             "brand", "specification", "unit_of_measure")
PRODUCT_COLUMNS = ("id", "user_id", "name", "sku", "quantity", "min_stock", "price", "category_id",
                   "location_id", "description", "brand", "specification", "unit_of_measure",
                   "created_at", "updated_at")


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def create_products(drafts: DataFrame, max_product_id: int | Column, as_of: dt.datetime) -> DataFrame:
    """Verdict and new product row per draft; ids rise with seq above ``max_product_id``."""
    reason = (F.when(F.col("user_id").isNull(), "missing_actor")
              .when(F.col("name").isNull(), "missing_name")
              .when(F.col("sku").isNull(), "missing_sku"))
    judged = drafts.withColumn("reason", reason)
    fields = [
        F.col("user_id"), F.col("name"), F.col("sku"),
        F.coalesce("quantity", F.lit(DRAFT_DEFAULTS["quantity"])).cast("int").alias("quantity"),
        F.coalesce("min_stock", F.lit(DRAFT_DEFAULTS["min_stock"])).cast("int").alias("min_stock"),
        F.coalesce("price", F.lit(DRAFT_DEFAULTS["price"]).cast("decimal(10,2)")).alias("price"),
        empty_to_null(F.col("category_id")).alias("category_id"),
        empty_to_null(F.col("location_id")).alias("location_id"),
        F.coalesce("unit_of_measure", F.lit(DRAFT_DEFAULTS["unit_of_measure"])).alias("unit_of_measure"),
        _ts(as_of).alias("created_at")]
    names = ["user_id", "name", "sku", "quantity", "min_stock", "price", "category_id", "location_id",
             "unit_of_measure", "created_at"]
    accepted = judged.filter(F.col("reason").isNull()).select(
        "seq", "reason", id_by_seq(max_product_id, min_of(drafts, "seq")).alias("id"), *fields)
    refused = judged.filter(F.col("reason").isNotNull()).select(
        "seq", "reason", F.lit(None).cast("bigint").alias("id"),
        *[F.lit(None).cast(t).alias(n) for n, t in zip(
            names, ["string", "string", "string", "int", "int", "decimal(10,2)", "string", "string",
                    "string", "timestamp"])])
    return accepted.unionByName(refused).select(
        "seq", F.col("reason").isNull().alias("accepted"), "reason", "id", *names)


def created_products_rows(created: DataFrame, drafts: DataFrame) -> DataFrame:
    """Full products rows for accepted drafts (descriptive fields from the draft)."""
    extra = drafts.select("seq", "description", "brand", "specification")
    return (created.filter("accepted").join(extra, "seq")
            .withColumn("updated_at", F.col("created_at")).select(*PRODUCT_COLUMNS))


def opening_ledger_rows(new_products: DataFrame) -> DataFrame:
    """One created ledger row (without id) per new product: opening quantity, owner as actor."""
    return new_products.select(
        F.col("user_id"), F.col("id").alias("product_id"), F.lit("created").alias("action"),
        "quantity", F.lit(PRODUCT_CREATED).alias("notes"),
        F.lit(None).cast("string").alias("contact_person"),
        F.lit(None).cast("decimal(10,2)").alias("price_per_unit"),
        F.lit(None).cast("timestamp").alias("date"), "created_at")


def judge_patches(patches: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``reason``: unknown_product, else quantity_change; NULL when accepted."""
    known = products.select(F.col("id"), F.lit(True).alias("_known"))
    return (patches.join(known, "id", "left")
            .withColumn("reason", F.when(F.col("_known").isNull(), "unknown_product")
                        .when(F.col("quantity").isNotNull(), "quantity_change"))
            .drop("_known"))


def patch_products(patches: DataFrame, products: DataFrame, as_of: dt.datetime) -> DataFrame:
    """New full rows of every product with an accepted patch.

    Per field, the accepted patch with the greatest seq that supplies it
    wins (NULL means not supplied); '' clears a category or location.
    Patches are pre-aggregated per product id before meeting the catalogue.
    """
    return apply_patches(judge_patches(patches, products).filter(F.col("reason").isNull()), products, as_of)


def apply_patches(accepted: DataFrame, products: DataFrame, as_of: dt.datetime) -> DataFrame:
    """New full rows of the products that accepted patches touch."""
    latest = accepted.groupBy("id").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_new_{c}")
        for c in PATCHABLE])
    joined = products.join(latest, "id", "inner")
    cols = []
    for c in PRODUCT_COLUMNS:
        if c in PATCHABLE:
            value = F.coalesce(F.col(f"_new_{c}"), F.col(c))
            if c in ("category_id", "location_id"):
                value = F.when(F.col(f"_new_{c}") == "", F.lit(None).cast("string")).otherwise(value)
            cols.append(value.alias(c))
        elif c == "updated_at":
            cols.append(_ts(as_of).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


PATCH_PRODUCTS_SQL = """
WITH a AS (
  SELECT pp.* FROM product_patches pp JOIN products p ON p.id = pp.id WHERE pp.quantity IS NULL),
l AS (
  SELECT id, arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS name,
         arg_max(sku, seq) FILTER (WHERE sku IS NOT NULL) AS sku,
         arg_max(min_stock, seq) FILTER (WHERE min_stock IS NOT NULL) AS min_stock,
         arg_max(price, seq) FILTER (WHERE price IS NOT NULL) AS price,
         arg_max(category_id, seq) FILTER (WHERE category_id IS NOT NULL) AS category_id,
         arg_max(location_id, seq) FILTER (WHERE location_id IS NOT NULL) AS location_id,
         arg_max(description, seq) FILTER (WHERE description IS NOT NULL) AS description,
         arg_max(brand, seq) FILTER (WHERE brand IS NOT NULL) AS brand,
         arg_max(specification, seq) FILTER (WHERE specification IS NOT NULL) AS specification,
         arg_max(unit_of_measure, seq) FILTER (WHERE unit_of_measure IS NOT NULL) AS unit_of_measure
  FROM a GROUP BY id)
SELECT p.id, p.user_id, coalesce(l.name, p.name) AS name, coalesce(l.sku, p.sku) AS sku, p.quantity,
       coalesce(l.min_stock, p.min_stock) AS min_stock, coalesce(l.price, p.price) AS price,
       CASE WHEN l.category_id = '' THEN NULL ELSE coalesce(l.category_id, p.category_id) END AS category_id,
       CASE WHEN l.location_id = '' THEN NULL ELSE coalesce(l.location_id, p.location_id) END AS location_id,
       coalesce(l.description, p.description) AS description, coalesce(l.brand, p.brand) AS brand,
       coalesce(l.specification, p.specification) AS specification,
       coalesce(l.unit_of_measure, p.unit_of_measure) AS unit_of_measure, p.created_at,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at
FROM products p JOIN l ON l.id = p.id
"""


def patch_ledger_rows(patches: DataFrame, products: DataFrame) -> DataFrame:
    """One updated ledger row (without id) per accepted patch."""
    accepted = judge_patches(patches, products).filter(F.col("reason").isNull())
    return accepted.select(
        "seq", "user_id", F.col("id").alias("product_id"), F.lit("updated").alias("action"),
        F.lit(0).alias("quantity"), F.lit(DETAILS_UPDATED).alias("notes"))


def touch_updated_at(patches: DataFrame, products: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every product with ``touched`` and its new ``updated_at``."""
    touched = (judge_patches(patches, products).filter(F.col("reason").isNull())
               .select("id").distinct().withColumn("touched", F.lit(True)))
    joined = products.select("id", "updated_at").join(touched, "id", "left")
    t = F.coalesce("touched", F.lit(False))
    return joined.select("id", t.alias("touched"),
                         F.when(t, _ts(as_of)).otherwise(F.col("updated_at")).alias("updated_at"))


TOUCH_UPDATED_AT_SQL = """
WITH t AS (SELECT DISTINCT pp.id FROM product_patches pp JOIN products p ON p.id = pp.id
           WHERE pp.quantity IS NULL)
SELECT p.id, t.id IS NOT NULL AS touched,
       CASE WHEN t.id IS NOT NULL THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' ELSE p.updated_at END AS updated_at
FROM products p LEFT JOIN t ON t.id = p.id
"""


def delete_products(doomed: DataFrame, actor: str | Column | None, as_of: dt.datetime) -> DataFrame:
    """Deletion tombstones for the products in ``doomed`` (column ``id``)."""
    return doomed.select(
        F.col("id").alias("product_id"), F.lit(actor).cast("string").alias("user_id"),
        F.lit("deleted").alias("action"), F.lit(0).alias("quantity"),
        F.lit(PRODUCT_DELETED).alias("notes"), _ts(as_of).alias("created_at"))


def products_without(products: DataFrame, doomed: DataFrame) -> DataFrame:
    return products.join(doomed.select("id"), "id", "left_anti")


def history_without(history: DataFrame, doomed: DataFrame) -> DataFrame:
    """The ledger without the entries of deleted products (cascade)."""
    return history.join(doomed.select(F.col("id").alias("product_id")), "product_id", "left_anti")


def delete_dimension(dim: DataFrame, products: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Outcome of deleting the listed categories (or locations) under both modes.

    restrict deletes only unused entries; set_null deletes all and clears the
    key on the products that used them.
    """
    usage = dimension_usage(dim, products, key).join(listed.select("id").distinct(), "id", "left_semi")
    restrict = usage.select("id", F.lit("restrict").alias("mode"), F.col("deletable").alias("deleted"),
                            F.lit(0).cast("bigint").alias("products_cleared"))
    set_null = usage.select("id", F.lit("set_null").alias("mode"), F.lit(True).alias("deleted"),
                            F.col("product_count").alias("products_cleared"))
    return restrict.unionByName(set_null)


def tables_after_dimension_delete(dim: DataFrame, products: DataFrame, listed: DataFrame, key: str,
                                  mode: str) -> tuple[DataFrame, DataFrame]:
    """(new dimension table, new products table) for one mode."""
    ids = listed.select("id").distinct()
    if mode == "restrict":
        used = products.filter(F.col(key).isNotNull()).select(F.col(key).alias("id")).distinct()
        gone = ids.join(used, "id", "left_anti")
        return dim.join(gone, "id", "left_anti"), products
    gone = ids.withColumn("_gone", F.lit(True))
    cleared = (products.join(gone.withColumnRenamed("id", key), key, "left")
               .withColumn(key, F.when(F.col("_gone"), F.lit(None).cast("string")).otherwise(F.col(key)))
               .drop("_gone").select(*products.columns))
    return dim.join(ids, "id", "left_anti"), cleared


def backfill_contact_person(legacy: DataFrame) -> DataFrame:
    """Fill contact_person from received_by, else issued_to; drop both old columns."""
    cols = ("id", "user_id", "product_id", "action", "quantity", "notes", "contact_person",
            "price_per_unit", "date", "created_at")
    return legacy.select(*[F.coalesce("contact_person", "received_by", "issued_to").alias(c)
                           if c == "contact_person" else F.col(c) for c in cols])


BACKFILL_CONTACT_PERSON_SQL = """
SELECT id, user_id, product_id, action, quantity, notes,
       coalesce(contact_person, received_by, issued_to) AS contact_person, price_per_unit, date, created_at
FROM legacy_history
"""
