"""Jobs that apply changes and publish the resulting tables.

Each job reads a store folder, computes its results once, writes them to a
new output folder and returns the path of its main result.  Results that feed
several outputs are written first and read back, so every output derives
from one materialised table and a lost executor never makes two outputs
disagree.  Appending to a ledger is always the last step: a job that failed
before it can be run again without doubling rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import max_of
from ..operators import accounts, catalog, changes, cleanup, exchange, integrity, moments, stock
from ..operators.fold import MAX_STOCK
from ..sources import commits, writers
from .reads import store

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
HISTORY_COLUMNS = ("id", "user_id", "product_id", "action", "quantity", "notes", "contact_person",
                   "price_per_unit", "date", "created_at")


def _append_to_ledger(spark: SparkSession, history: DataFrame, rows: DataFrame, out: str,
                      ledger_path: str | None) -> str:
    """Append ``rows`` (with seq, no id) to a month-laid-out ledger.

    Without ``ledger_path`` the ledger is first laid out under ``out/ledger``
    from ``history``; with it, the rows go to that existing ledger.
    """
    if ledger_path is None:
        ledger_path = f"{out}/ledger"
        writers.write_ledger(history, ledger_path)
    current = writers.read_ledger(spark, ledger_path)
    writers.append_ledger(_numbered_ledger_rows(rows, current), ledger_path)
    return ledger_path


def _numbered_ledger_rows(rows: DataFrame, history: DataFrame) -> DataFrame:
    from ..functions.ids import next_ids

    return next_ids(rows, "seq", max_of(history, "id")).select(*HISTORY_COLUMNS)


def apply_adjustments(spark: SparkSession, folder: str, out: str,
                      as_of: dt.datetime = DEFAULT_AS_OF, only_action: str | None = None,
                      ledger_path: str | None = None) -> str:
    """Judge a request batch and publish verdicts, refusals, products and ledger rows.

    Outputs under ``out``: verdicts, refused, products (new table) and, unless
    ``ledger_path`` is given, ledger (the history laid out by month, with the
    accepted requests appended).  With ``ledger_path`` (a month-partitioned
    ledger written by an earlier run) the accepted requests are appended
    there instead and the existing ledger is not copied.  ``only_action``
    restricts the batch to ``stock_in`` or ``stock_out`` requests.  Receipts
    alone have no upper limit on stock, so their products table holds 64-bit
    quantities.
    """
    s = store(spark, folder)
    requests = s.adjustments
    moves = stock.MOVES
    if only_action:
        requests = requests.filter(F.col("action") == only_action)
        moves = (only_action,)
    unlimited = only_action == "stock_in"
    verdicts_path = f"{out}/verdicts"
    writers.write_table(stock.judge_in_order(requests, s.products, moves,
                                             None if unlimited else MAX_STOCK), verdicts_path)
    verdicts = spark.read.parquet(verdicts_path)
    writers.write_table(verdicts.filter("NOT accepted").join(
        stock.distinct_requests(requests).drop("product_id", "action", "quantity"), "seq"),
        f"{out}/refused")
    writers.write_table(stock.products_after(verdicts, s.products, as_of, unlimited), f"{out}/products")
    _append_to_ledger(spark, s.history, stock.request_ledger_rows(verdicts, requests), out, ledger_path)
    return verdicts_path


def write_tables(spark: SparkSession, folder: str, out: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 ledger_path: str | None = None) -> str:
    """Persist the batch's new products table and append its rows to the month-laid-out ledger."""
    apply_adjustments(spark, folder, out, as_of, ledger_path=ledger_path)
    return ledger_path or f"{out}/ledger"


def stock_in(spark: SparkSession, folder: str, out: str, as_of: dt.datetime = DEFAULT_AS_OF) -> str:
    """Receive stock: raise quantities by accepted receipts and log them."""
    return apply_adjustments(spark, folder, out, as_of, only_action="stock_in")


def stock_out(spark: SparkSession, folder: str, out: str, as_of: dt.datetime = DEFAULT_AS_OF) -> str:
    """Issue stock: lower quantities by the issues the evolving balance allows and log them."""
    return apply_adjustments(spark, folder, out, as_of, only_action="stock_out")


def append_history(spark: SparkSession, folder: str, out: str, ledger_path: str | None = None) -> str:
    """Append checked incoming entries to the ledger and write the refused ones with reasons.

    The accepted entries get ids above those of the ledger they are appended
    to: the month-laid-out one at ``ledger_path``, or a new one under ``out``.
    """
    s = store(spark, folder)
    if ledger_path is None:
        ledger_path = f"{out}/ledger"
        writers.write_ledger(s.history, ledger_path)
    newest = max_of(writers.read_ledger(spark, ledger_path), "id")
    judged_path = f"{out}/judged"
    writers.write_table(stock.append_history(s.adjustments, s.history, s.products, newest), judged_path)
    judged = spark.read.parquet(judged_path)
    details = stock.distinct_requests(s.adjustments).drop("product_id", "action", "quantity", "created_at")
    writers.write_table(judged.filter("NOT accepted").join(details, "seq"), f"{out}/refused")
    writers.append_ledger(judged.filter("accepted").join(details, "seq").select(*HISTORY_COLUMNS), ledger_path)
    return judged_path


def import_products(spark: SparkSession, folder: str, out: str, export_layout: bool = False,
                    ledger_path: str | None = None) -> str:
    """Import uploads; publish products, opening ledger rows, issues and summaries.

    With ``export_layout`` only files saved by the export (header starting
    with Category) are imported, reading their fields in the export layout.
    """
    s = store(spark, folder)
    files, layout = s.import_files, exchange.IMPORT_LAYOUT
    if export_layout:
        files, layout = exchange.export_layout_files(files), exchange.EXPORT_LAYOUT
    judged_path = f"{out}/judged"
    writers.write_table(exchange.judged_import(files, s.categories, s.locations, layout), judged_path)
    judged = spark.read.parquet(judged_path)
    created = exchange.new_products(judged, layout, max_of(s.products, "id"))
    writers.write_table(created.select(*exchange.IMPORTED_PRODUCT_COLUMNS), f"{out}/imported")
    imported = spark.read.parquet(f"{out}/imported")
    new_products = imported.withColumn("updated_at", F.col("created_at")).select(*changes.PRODUCT_COLUMNS)
    writers.write_table(s.products.unionByName(new_products), f"{out}/products")
    opening = changes.opening_ledger_rows(new_products).withColumn("seq", F.col("product_id"))
    issues = judged.select("file_name", "row_number", F.explode("issues").alias("issue"))
    writers.write_table(issues, f"{out}/issues")
    writers.write_table(exchange.import_summary(files, s.categories, s.locations, layout), f"{out}/summary")
    _append_to_ledger(spark, s.history, opening, out, ledger_path)
    return f"{out}/imported"


def export_csv(spark: SparkSession, folder: str, out: str, as_of: dt.datetime = DEFAULT_AS_OF) -> str | None:
    """Write the catalogue export under its dated name; nothing when there are no products.

    The dated name is a folder of part files in record order; concatenated in
    name order they give the header and one line per product.
    """
    s = store(spark, folder)
    lines = exchange.export_lines(s.products, s.categories, s.locations)
    if lines is None:
        return None
    path = f"{out}/{exchange.export_file_name(as_of)}"
    writers.write_lines(lines, path)
    return path


def validate_products(spark: SparkSession, folder: str, out: str) -> str:
    """Split the catalogue into valid and invalid rows (with the reason)."""
    s = store(spark, folder)
    verdicts = catalog.validate_products(s.products)
    tagged = s.products.join(verdicts, "id")
    writers.write_table(tagged.filter("valid").drop("valid", "reason"), f"{out}/valid")
    writers.write_table(tagged.filter("NOT valid").drop("valid"), f"{out}/invalid")
    return out


def quarantine(spark: SparkSession, folder: str, out: str) -> str:
    """Write each table's clean rows and its violating rows apart."""
    s = store(spark, folder)
    for table in integrity.TABLE_RULES:
        clean, bad = integrity.quarantine(s.table(table), table)
        writers.write_table(clean, f"{out}/clean/{table}")
        writers.write_table(bad, f"{out}/quarantine/{table}")
    return out


def patch_products(spark: SparkSession, folder: str, out: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   ledger_path: str | None = None) -> str:
    """Apply product edits: new products table, updated ledger rows, refused patches."""
    s = store(spark, folder)
    patched = changes.patch_products(s.product_patches, s.products, as_of)
    writers.write_table(s.products.join(patched.select("id"), "id", "left_anti").unionByName(patched),
                        f"{out}/products")
    logged = (changes.patch_ledger_rows(s.product_patches, s.products)
              .select("seq", "user_id", "product_id", "action", "quantity", "notes",
                      F.lit(None).cast("string").alias("contact_person"),
                      F.lit(None).cast("decimal(10,2)").alias("price_per_unit"),
                      F.lit(None).cast("timestamp").alias("date"),
                      F.lit(as_of).cast("timestamp").alias("created_at")))
    writers.write_table(changes.judge_patches(s.product_patches, s.products).filter("reason IS NOT NULL"),
                        f"{out}/refused")
    _append_to_ledger(spark, s.history, logged, out, ledger_path)
    return f"{out}/products"


def backfill_contact_person(spark: SparkSession, folder: str, out: str) -> str:
    """Migrate the legacy ledger without its two old contact columns."""
    writers.write_ledger(changes.backfill_contact_person(store(spark, folder).legacy_history), f"{out}/ledger")
    return f"{out}/ledger"


def upsert_roles(spark: SparkSession, folder: str, out: str) -> str:
    """New role table plus the ignored changes with their reason."""
    s = store(spark, folder)
    writers.write_table(accounts.upsert_roles(s.user_roles, s.role_changes, s.users), f"{out}/user_roles")
    writers.write_table(accounts.ignored_role_changes(s.role_changes, s.users), f"{out}/ignored")
    return f"{out}/user_roles"


def merge_accounts(spark: SparkSession, folder: str, out: str) -> str:
    """Move rows of newer email-linked accounts onto the oldest one, table by table."""
    s = store(spark, folder)
    plan_path = f"{out}/plan"
    writers.write_table(accounts.merge_plan(s.users, s.user_roles), plan_path)
    plan = spark.read.parquet(plan_path)
    tables = {name: s.table(name) for name in accounts.OWNED_TABLES}
    for name, df in accounts.merged_tables(tables, plan).items():
        if name == "history":
            writers.write_ledger(df, f"{out}/history")
        else:
            writers.write_table(df, f"{out}/{name}")
    return plan_path


def create_products(spark: SparkSession, folder: str, out: str, drafts: DataFrame,
                    as_of: dt.datetime = DEFAULT_AS_OF, ledger_path: str | None = None) -> str:
    """Add products from drafts with an opening ledger row each; refused drafts apart."""
    s = store(spark, folder)
    judged_path = f"{out}/created"
    writers.write_table(changes.create_products(drafts, max_of(s.products, "id"), as_of), judged_path)
    judged = spark.read.parquet(judged_path)
    new_products = changes.created_products_rows(judged, drafts)
    writers.write_table(s.products.unionByName(new_products), f"{out}/products")
    opening = changes.opening_ledger_rows(new_products).withColumn("seq", F.col("product_id"))
    writers.write_table(judged.filter("NOT accepted").select("seq", "reason"), f"{out}/refused")
    _append_to_ledger(spark, s.history, opening, out, ledger_path)
    return judged_path


def delete_products(spark: SparkSession, folder: str, out: str, doomed: DataFrame,
                    actor: str | Column | None, as_of: dt.datetime = DEFAULT_AS_OF) -> str:
    """Remove products and their ledger entries; tombstones are written apart, not logged."""
    s = store(spark, folder)
    ids = doomed.select("id").distinct().join(s.products.select("id"), "id", "left_semi")
    writers.write_table(changes.products_without(s.products, ids), f"{out}/products")
    writers.write_ledger(changes.history_without(s.history, ids), f"{out}/ledger")
    writers.write_table(changes.delete_products(ids, actor, as_of), f"{out}/tombstones")
    return f"{out}/tombstones"


def add_dimension(spark: SparkSession, folder: str, out: str, kind: str, names: DataFrame,
                  as_of: dt.datetime = DEFAULT_AS_OF) -> str:
    """Append typed category (``kind='categories'``) or location names to their table."""
    s = store(spark, folder)
    namespace = "category" if kind == "categories" else "location"
    added = exchange.new_dimension_rows(names, namespace, as_of, s.table(kind))
    writers.write_table(s.table(kind).unionByName(added.select("id", "user_id", "name", "created_at")),
                        f"{out}/{kind}")
    return f"{out}/{kind}"


def delete_dimension(spark: SparkSession, folder: str, out: str, kind: str, listed: DataFrame,
                     mode: str = "restrict") -> str:
    """Delete listed categories or locations; ``restrict`` keeps used ones, ``set_null`` clears products."""
    s = store(spark, folder)
    key = "category_id" if kind == "categories" else "location_id"
    dim, products = changes.tables_after_dimension_delete(s.table(kind), s.products, listed, key, mode)
    writers.write_table(dim, f"{out}/{kind}")
    writers.write_table(products, f"{out}/products")
    writers.write_table(changes.delete_dimension(s.table(kind), s.products, listed, key)
                        .filter(F.col("mode") == mode), f"{out}/outcome")
    return f"{out}/outcome"


def delete_users(spark: SparkSession, folder: str, out: str, doomed: DataFrame) -> str:
    """Remove accounts with everything that cascades; write the six new tables and row counts."""
    s = store(spark, folder)
    tables = {name: s.table(name) for name in
              ("users", "user_roles", "categories", "locations", "products", "history")}
    counts, after = accounts.delete_users(tables, doomed)
    for name, df in after.items():
        if name == "history":
            writers.write_ledger(df, f"{out}/history")
        else:
            writers.write_table(df, f"{out}/{name}")
    writers.write_table(counts, f"{out}/counts")
    return f"{out}/counts"


def book_stocktake(spark: SparkSession, folder: str, out: str, counts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   ledger_path: str | None = None) -> str:
    """Book counts (seq, user_id, product_id, quantity, created_at): new products, corrections in the ledger,
    refused counts, and products whose stock no longer fits (``too_large``)."""
    s = store(spark, folder)
    writers.write_table(moments.judge_counts(counts, s.products), f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    writers.write_table(moments.book_stocktake(judged, s.history), f"{out}/booked")
    booked = spark.read.parquet(f"{out}/booked")
    products, too_large = moments.products_after_stocktake(booked, s.products, as_of)
    writers.write_table(products, f"{out}/products")
    writers.write_table(too_large, f"{out}/too_large")
    writers.write_table(judged.filter("reason IS NOT NULL"), f"{out}/refused")
    changed = booked.join(too_large.select("product_id"), "product_id", "left_anti")
    _append_to_ledger(spark, s.history, moments.corrections(changed, judged, as_of), out, ledger_path)
    return f"{out}/booked"


def merge_duplicate_products(spark: SparkSession, folder: str, out: str) -> str:
    """Merge products of the same SKU: new products table and ledger, and the plan with the refused groups."""
    s = store(spark, folder)
    writers.write_table(cleanup.merge_duplicate_products(s.products, s.history), f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    writers.write_table(cleanup.merged_products(plan, s.products), f"{out}/products")
    writers.write_ledger(cleanup.merged_ledger(plan, s.history), f"{out}/ledger")
    return f"{out}/plan"


def migrate_ledger(spark: SparkSession, folder: str, root: str) -> str:
    """Bring the old ledger over in one run that counts as a whole or not at all; repeating it adds nothing.

    The run's ``entries`` join the ledger by its commit (see ``close.ledger``);
    ``refused`` has the others with their reasons.
    """
    done = dict(commits.committed(spark, root))
    if "old ledger" in done:
        return done["old ledger"]
    s, run = store(spark, folder), commits.new_run(root, "old-ledger")
    ledger = commits.entries_with(s.history, list(done.items()))
    writers.write_table(cleanup.migrate_ledger(s.legacy_history, ledger, s.users, s.products), f"{run}/judged")
    judged = spark.read.parquet(f"{run}/judged")
    writers.write_table(judged.filter("reason IS NULL").drop("reason"), f"{run}/entries")
    writers.write_table(judged.filter("reason IS NOT NULL"), f"{run}/refused")
    commits.commit(spark, root, "old ledger", run)
    return run
