"""The day's close: edits, stock requests and imports applied to one store, in this order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import max_of, min_of
from . import changes, edits, exchange, stock
from .dashboard import MONEY_SUM, stock_value

ENTRY_COLUMNS = ("id", "user_id", "product_id", "action", "quantity", "notes", "contact_person", "price_per_unit",
                 "date", "created_at")


class Close(NamedTuple):
    products: DataFrame  # the catalogue after the run
    entries: DataFrame  # new ledger entries with their ids
    refused: DataFrame  # edits, requests and import records that were refused, with reasons
    report: DataFrame  # how each category's stock moved


def _entries(edited: DataFrame, moved: DataFrame, created: DataFrame, patches: DataFrame, requests: DataFrame,
             newest_entry: int | Column, newest_product: int | Column) -> DataFrame:
    """Ledger entries of all three batches, each in a range of ids of its own above ``newest_entry``."""
    def span(batch: DataFrame) -> Column:
        return batch.agg(F.coalesce(F.max("seq") - F.min("seq") + 1, F.lit(0)).cast("bigint")).scalar()

    after_edits = F.lit(newest_entry) + span(patches)
    numbered = [
        edited.withColumn("id", F.lit(newest_entry) + F.col("seq") - min_of(patches, "seq") + 1),
        moved.withColumn("id", after_edits + F.col("seq") - min_of(requests, "seq") + 1),
        created.withColumn("id", after_edits + span(requests) + F.col("product_id") - F.lit(newest_product))]
    one, two, three = (rows.select(*ENTRY_COLUMNS) for rows in numbered)
    return one.unionByName(two).unionByName(three)


def category_movements(products: DataFrame, edited: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Stock of each category before and after, and what moved it.

    ``products`` is the closing catalogue, ``edited`` the one before stock
    moved; products only in the first were imported.  Products count in the
    category they end in.
    """
    accepted = verdicts.filter("accepted").groupBy("product_id").agg(*[
        F.sum(F.when(F.col("action") == a, F.col("quantity").cast("bigint")).otherwise(0)).alias(n)
        for a, n in (("stock_in", "_in"), ("stock_out", "_out"))])
    before = edited.select("id", F.col("quantity").cast("bigint").alias("_before"), F.lit(True).alias("_old"))
    rows = (products.select("id", "category_id", F.col("quantity").cast("bigint").alias("_after"),
                            stock_value(F.col("quantity"), F.col("price")).alias("_value"))
            .join(before, "id", "left").join(accepted.withColumnRenamed("product_id", "id"), "id", "left"))
    imported = F.when(F.col("_old").isNull(), F.col("_after"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return rows.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("product_count"), total(F.col("_before")).alias("opening"),
        total(imported).alias("imported"), total(F.col("_in")).alias("received"), total(F.col("_out")).alias("issued"),
        total(F.col("_after")).alias("closing"), F.coalesce(F.sum("_value"), F.lit(0)).cast(MONEY_SUM).alias("closing_value"))


def close_day(tables, products: DataFrame, as_of: dt.datetime, newest_entry: int | Column,
              keep: Callable[[str, DataFrame], DataFrame]) -> Close:
    """Apply the day's three batches to ``products``; later ones see what earlier ones changed.

    ``tables`` has the batches and the store's other tables.  ``keep`` writes a
    step's result and returns what was written, so that everything after it
    derives from the same rows.
    """
    patches, requests = tables.product_patches, tables.adjustments
    judged = keep("edits", edits.governed_product_edits(patches, products, tables.users, tables.user_roles,
                                                        tables.categories, tables.locations))
    edited = keep("edited", edits.products_after_edits(judged, patches, products, as_of))
    verdicts = keep("verdicts", stock.judge_in_order(requests, edited))
    moved = stock.products_after(verdicts, edited, as_of)
    newest_product = max_of(products, "id")
    records = keep("records", exchange.judged_import(tables.import_files, tables.categories, tables.locations))
    imported = keep("imported", exchange.new_products(records, exchange.IMPORT_LAYOUT, newest_product)
                    .withColumn("updated_at", F.col("created_at")).select(*changes.PRODUCT_COLUMNS))
    closing = keep("products", moved.select(*changes.PRODUCT_COLUMNS).unionByName(imported))
    entries = _entries(edits.edit_ledger_rows(judged, patches, as_of), stock.request_ledger_rows(verdicts, requests),
                       changes.opening_ledger_rows(imported), patches, requests, newest_entry, newest_product)

    def refusals(batch: str, rows: DataFrame, key: Column, reason: Column) -> DataFrame:
        return rows.select(F.lit(batch).alias("batch"), key.cast("string").alias("item"), reason.alias("reason"))

    refused = (refusals("edit", judged.filter("NOT accepted"), F.col("seq"), F.col("reason"))
               .union(refusals("request", verdicts.filter("NOT accepted"), F.col("seq"), F.col("reason")))
               .union(refusals("import", records.filter("NOT imported"),
                               F.concat_ws(":", "file_name", "row_number"), F.array_join("issues", "; "))))
    return Close(closing, entries, refused, category_movements(closing, edited, verdicts))
