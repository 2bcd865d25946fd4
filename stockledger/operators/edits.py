"""Product edits judged by the store's own rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.carry import with_latest
from ..functions.text import empty_to_null
from .accounts import effective_admins
from .changes import DETAILS_UPDATED, apply_patches

# Edits of one product that share a task: those of so many consecutive sequence numbers.
SEQ_SPAN = 100_000

EDIT_COLUMNS = ("seq", "id", "accepted", "reason", "name_after", "category_after", "location_after")


def governed_product_edits(patches: DataFrame, products: DataFrame, users: DataFrame, user_roles: DataFrame,
                           categories: DataFrame, locations: DataFrame) -> DataFrame:
    """One verdict per edit, with the product's name, category and location after it.

    A product's edits are judged in seq order, each against what the accepted
    ones before it left.  Reasons, first failing rule wins: unknown_product,
    quantity_change, not_admin, rename, unknown_category, unknown_location.

    Only a super admin can change a name, and whether a super admin's edit is
    accepted depends on no other edit.  So the name that an edit meets is the
    last one that such an accepted edit supplied, which a window finds; there
    is no need to walk through the edits one by one.
    """
    admins = effective_admins(users, user_roles).filter("is_admin").select("user_id", F.lit(True).alias("_admin"))
    supers = user_roles.filter("role = 'super_admin'").select("user_id", F.lit(True).alias("_super")).distinct()
    stored = products.select("id", F.lit(True).alias("_known"), F.col("name").alias("_name"),
                             F.col("category_id").alias("_category"), F.col("location_id").alias("_location"))
    category_ids = categories.select(F.col("id").alias("category_id"), F.lit(True).alias("_in_categories"))
    location_ids = locations.select(F.col("id").alias("location_id"), F.lit(True).alias("_in_locations"))
    rows = (patches.select("seq", "id", "user_id", "name", "category_id", "location_id",
                           F.col("quantity").isNotNull().alias("_counts"))
            .join(stored, "id", "left").join(admins, "user_id", "left").join(supers, "user_id", "left")
            .join(category_ids, "category_id", "left").join(location_ids, "location_id", "left"))

    def missing(column: str, found: str):
        return (F.col(column) != "") & F.col(found).isNull()

    early = (F.when(F.col("_known").isNull(), "unknown_product").when(F.col("_counts"), "quantity_change")
             .when(F.col("_admin").isNull(), "not_admin"))
    late = (F.when(missing("category_id", "_in_categories"), "unknown_category")
            .when(missing("location_id", "_in_locations"), "unknown_location"))
    rows = rows.withColumn("_early", early).withColumn("_late", late)
    span, order = F.floor(F.col("seq") / SEQ_SPAN), [F.col("seq")]
    settled = F.col("_super") & F.col("_early").isNull() & F.col("_late").isNull()
    rows = with_latest(rows, "id", span, order, {"_new_name": F.when(settled, F.col("name"))})
    current = F.coalesce("_new_name", "_name")
    renames = F.col("_super").isNull() & F.col("name").isNotNull() & ~F.col("name").eqNullSafe(current)
    rows = rows.withColumn("reason", F.coalesce("_early", F.when(renames, "rename"), "_late"))
    accepted = F.col("reason").isNull()
    rows = with_latest(rows, "id", span, order, {"_new_category": F.when(accepted, F.col("category_id")),
                                                 "_new_location": F.when(accepted, F.col("location_id"))})
    return rows.select("seq", "id", accepted.alias("accepted"), "reason", current.alias("name_after"),
                       empty_to_null(F.coalesce("_new_category", "_category")).alias("category_after"),
                       empty_to_null(F.coalesce("_new_location", "_location")).alias("location_after"))


def products_after_edits(verdicts: DataFrame, patches: DataFrame, products: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The whole products table with the accepted edits applied and their products stamped with ``as_of``."""
    changed = apply_patches(patches.join(verdicts.filter("accepted").select("seq"), "seq", "left_semi"), products, as_of)
    return products.join(changed.select("id"), "id", "left_anti").unionByName(changed)


def edit_ledger_rows(verdicts: DataFrame, patches: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One ``updated`` ledger row (with seq, without id) per accepted edit."""
    return (patches.select("seq", "user_id", F.col("id").alias("product_id"))
            .join(verdicts.filter("accepted").select("seq"), "seq", "left_semi")
            .select("seq", "user_id", "product_id", F.lit("updated").alias("action"), F.lit(0).alias("quantity"),
                    F.lit(DETAILS_UPDATED).alias("notes"), F.lit(None).cast("string").alias("contact_person"),
                    F.lit(None).cast("decimal(10,2)").alias("price_per_unit"), F.lit(None).cast("timestamp").alias("date"),
                    F.lit(as_of).cast("timestamp").alias("created_at")))
