"""One-off clean-ups: products that exist twice, and the ledger of the old system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import js_trim
from .accounts import canonical_accounts
from .changes import backfill_contact_person
from .exchange import sku_key
from .fold import MAX_STOCK
from .stock import LEDGER_ACTIONS


def merge_duplicate_products(products: DataFrame, history: DataFrame) -> DataFrame:
    """What merging products of the same SKU into the oldest one does to each of them.

    Returns product_id, kept_id, reason (NULL if merged), quantity and
    entries after the merge.  A group is refused as a whole, with the first
    that applies of units, locations and quantity_overflow.
    """
    entries = history.groupBy("product_id").agg(F.count(F.lit(1)).alias("_entries"))
    age = F.struct(F.col("created_at").isNull(), "created_at", "id")
    rows = (products.select("id", "quantity", "location_id", "created_at", sku_key(F.col("sku")).alias("_key"),
                            F.lower(js_trim(F.col("unit_of_measure"))).alias("_unit"), age.alias("_age"))
            .filter("_key <> ''").join(entries, F.col("id") == F.col("product_id"), "left")
            .withColumn("_entries", F.coalesce("_entries", F.lit(0).cast("bigint"))))
    total = F.sum(F.col("quantity").cast("bigint"))
    groups = (rows.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_age")["id"].alias("kept_id"), total.alias("_quantity"),
        F.sum("_entries").alias("_all_entries"),
        F.when(~F.min("_unit").eqNullSafe(F.max("_unit")), "units").when(F.min("location_id") != F.max("location_id"), "locations")
        .when(~total.between(-MAX_STOCK - 1, MAX_STOCK), "quantity_overflow").alias("reason")).filter("_n > 1"))
    kept = F.col("id") == F.col("kept_id")

    def after(own: str, whole: str) -> Column:
        return F.when(F.col("reason").isNotNull(), F.col(own)).when(kept, F.col(whole)).otherwise(0)

    return rows.join(groups, "_key").select(F.col("id").alias("product_id"), "kept_id", "reason",
                                            after("quantity", "_quantity").cast("int").alias("quantity"),
                                            after("_entries", "_all_entries").alias("entries"))


MERGE_DUPLICATE_PRODUCTS_SQL = """
WITH p AS (
  SELECT *, lower(trim(sku, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160) || chr(65279))) AS k,
         lower(trim(unit_of_measure, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160) || chr(65279))) AS u,
         (SELECT count(*) FROM history h WHERE h.product_id = products.id) AS n
  FROM products),
g AS (
  SELECT k, arg_min(id, row(created_at IS NULL, created_at, id)) AS kept_id, sum(quantity) AS q, sum(n) AS n,
         CASE WHEN count(DISTINCT u) > 1 THEN 'units' WHEN count(DISTINCT location_id) > 1 THEN 'locations'
              WHEN sum(quantity) NOT BETWEEN -2147483648 AND 2147483647 THEN 'quantity_overflow' END AS reason
  FROM p WHERE k <> '' GROUP BY k HAVING count(*) > 1)
SELECT p.id AS product_id, g.kept_id, g.reason,
       CASE WHEN g.reason IS NOT NULL THEN p.quantity WHEN p.id = g.kept_id THEN g.q ELSE 0 END::INT AS quantity,
       CASE WHEN g.reason IS NOT NULL THEN p.n WHEN p.id = g.kept_id THEN g.n ELSE 0 END::BIGINT AS entries
FROM p JOIN g ON g.k = p.k
"""


def merged_products(plan: DataFrame, products: DataFrame) -> DataFrame:
    """The products table without removed ones; kept ones have the group's stock and, if they had none, its location."""
    moved = plan.filter("reason IS NULL")
    places = (products.join(moved.select(F.col("product_id").alias("id"), "kept_id"), "id")
              .groupBy(F.col("kept_id").alias("id")).agg(F.max("location_id").alias("_place")))
    kept = moved.filter("product_id = kept_id").select(F.col("product_id").alias("id"), F.col("quantity").alias("_all")).join(places, "id")
    gone = moved.filter("product_id <> kept_id").select(F.col("product_id").alias("id"))
    values = {"quantity": F.coalesce("_all", "quantity"), "location_id": F.coalesce("location_id", "_place")}
    return products.join(gone, "id", "left_anti").join(kept, "id", "left").select(
        *[values.get(c, F.col(c)).alias(c) for c in products.columns])


def merged_ledger(plan: DataFrame, history: DataFrame) -> DataFrame:
    """The ledger with the entries of removed products moved to the kept ones."""
    moved = plan.filter("reason IS NULL AND product_id <> kept_id").select("product_id", "kept_id")
    return history.join(moved, "product_id", "left").select(
        *[F.coalesce("kept_id", "product_id").alias(c) if c == "product_id" else F.col(c) for c in history.columns])


def migrate_ledger(legacy: DataFrame, history: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Entries of the old ledger as today's would hold them, each with ``reason``, NULL if it can join.

    Contacts are filled in and actors replaced by the oldest account of the
    same person.  Reasons: id_taken, invalid_action, unknown_actor, unknown_product.
    """
    found = F.lit(True)
    actors = canonical_accounts(users).select("user_id", "canonical_id")
    taken, known = history.select("id", found.alias("_taken")), products.select(F.col("id").alias("product_id"), found.alias("_known"))
    rows = (backfill_contact_person(legacy).join(actors, "user_id", "left").join(taken, "id", "left")
            .join(known, "product_id", "left"))
    reason = (F.when(F.col("_taken"), "id_taken")
              .when(~F.coalesce(F.col("action").isin(*LEDGER_ACTIONS), F.lit(False)), "invalid_action")
              .when(F.col("canonical_id").isNull(), "unknown_actor").when(F.col("_known").isNull(), "unknown_product"))
    values = {"user_id": F.coalesce("canonical_id", "user_id")}
    return rows.select(*[values.get(c, F.col(c)).alias(c) for c in history.columns], reason.alias("reason"))


MIGRATE_LEDGER_SQL = """
WITH c AS (SELECT id, first_value(id) OVER (PARTITION BY coalesce(email, id) ORDER BY created_at, id) AS canonical_id FROM users)
SELECT l.id, r.reason IS NULL AS accepted, r.reason, coalesce(c.canonical_id, l.user_id) AS user_id,
       coalesce(l.contact_person, l.received_by, l.issued_to) AS contact_person
FROM legacy_history l LEFT JOIN c ON c.id = l.user_id,
LATERAL (SELECT CASE WHEN l.id IN (SELECT id FROM history) THEN 'id_taken'
                     WHEN l.action NOT IN ('created', 'stock_in', 'stock_out', 'deleted', 'updated') THEN 'invalid_action'
                     WHEN c.id IS NULL THEN 'unknown_actor'
                     WHEN l.product_id NOT IN (SELECT id FROM products) THEN 'unknown_product' END AS reason) r
"""
