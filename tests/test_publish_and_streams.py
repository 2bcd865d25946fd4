"""Published tables, streaming restarts and physical plan shapes."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stockledger.operators import catalog, stock
from stockledger.plans import publish, reads
from stockledger.plans.reads import store
from stockledger.sources import writers
from stockledger.sources.tables import ADJUSTMENTS, HISTORY, PRODUCTS
from stockledger.streaming import adjustments as stream_adj
from stockledger.streaming import dashboard as stream_dash

T0 = dt.datetime(2026, 5, 1)


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_published_batch_is_consistent(spark, sf001, out_dir):
    verdicts_path = publish.apply_adjustments(spark, sf001, f"{out_dir}/apply")
    verdicts = spark.read.parquet(verdicts_path)
    s = store(spark, sf001)
    new_products = spark.read.parquet(f"{out_dir}/apply/products")
    assert new_products.count() == s.products.count()
    finals = stock.final_balances(verdicts).filter("_changed = 1")
    joined = finals.join(new_products.select(F.col("id").alias("product_id"), "quantity"), "product_id")
    assert joined.filter("final_quantity <> quantity").count() == 0
    ledger_rows = writers.read_ledger(spark, f"{out_dir}/apply/ledger")
    accepted = verdicts.filter("accepted").count()
    assert ledger_rows.count() == s.history.count() + accepted
    assert ledger_rows.select("id").distinct().count() == ledger_rows.count()
    top = s.history.agg(F.max("id")).first()[0]
    new = ledger_rows.filter(F.col("id") > top)
    assert new.filter("action = 'stock_out' AND price_per_unit IS NOT NULL").count() == 0
    assert new.filter("notes IS NULL OR notes = ''").count() == 0
    assert spark.read.parquet(f"{out_dir}/apply/refused").count() == verdicts.filter("NOT accepted").count()
    assert glob.glob(f"{out_dir}/apply/ledger/month=*")


def test_quarantine_splits_rows(spark, sf001, out_dir):
    publish.quarantine(spark, sf001, f"{out_dir}/q")
    s = store(spark, sf001)
    for table in ("products", "history", "user_roles"):
        clean = spark.read.parquet(f"{out_dir}/q/clean/{table}").count()
        bad = spark.read.parquet(f"{out_dir}/q/quarantine/{table}").count()
        assert clean + bad == s.table(table).count()


def _tiny_catalogue(spark):
    return spark.createDataFrame([
        (1, "u1", "Hammer", "H1", 10, 3, decimal.Decimal("2.00"), None, None, None, None, None, "pcs", T0, T0),
        (2, "u1", "Saw", "S1", 0, 0, decimal.Decimal("5.00"), None, None, None, None, None, "pcs", T0, T0),
    ], PRODUCTS)


def _requests(spark, rows):
    # Made-up requests: repeats of a seq, blank contacts, an unknown product and a NULL actor.
    return spark.createDataFrame(
        [(seq, user, pid, action, qty, None, contact, None, None, T0 + dt.timedelta(minutes=-seq))
         for seq, user, pid, action, qty, contact in rows], ADJUSTMENTS)


FEED = [
    [(1, "u1", 1, "stock_out", 4, "Dock"), (2, "u1", 2, "stock_out", 1, "Dock"), (3, "u1", 1, "stock_in", 2, " ")],
    [(3, "u1", 1, "stock_in", 2, " "), (4, None, 1, "stock_in", 2, "Dock"), (5, "u1", 9, "stock_in", 2, "Dock")],
    [(6, "u1", 1, "stock_out", 8, "Dock"), (7, "u1", 1, "stock_out", 6, "Dock"), (8, "u1", 2, "stock_in", 3, "Dock"),
     (8, "u1", 2, "stock_in", 3, "Dock"), (9, "u1", 2, "stock_in", 2147483645, "Dock")],
]


def test_stream_equals_batch_across_restarts(spark, out_dir):
    products = _tiny_catalogue(spark)
    feed, out, ckpt = f"{out_dir}/feed", f"{out_dir}/out", f"{out_dir}/ckpt"
    for part in FEED:
        _requests(spark, part).coalesce(1).write.mode("append").parquet(feed)
        stream_adj.start_adjustment_stream(spark, feed, products, out, ckpt).awaitTermination()
    streamed = sorted(tuple(r) for r in stream_adj.read_verdicts(spark, out).collect())
    batch_input = _requests(spark, [r for part in FEED for r in part])
    batch = sorted(tuple(r) for r in stock.apply_adjustments(batch_input, products).collect())
    assert streamed == batch
    assert len(streamed) == 9
    assert [r[5] for r in streamed if r[0] == 9] == ["quantity_overflow"]
    ledger_rows = stream_adj.read_ledger_rows(spark, out)
    assert ledger_rows.count() == sum(1 for r in streamed if r[4])


def test_stream_dashboard_equals_ledger_stock(spark, out_dir):
    products = _tiny_catalogue(spark)
    ledger_path, out, ckpt = f"{out_dir}/ledger", f"{out_dir}/out", f"{out_dir}/ckpt"
    parts = [
        [(1, "u1", 1, "created", 10, None, None, None, None, T0), (2, "u1", 2, "created", 0, None, None, None, None, T0)],
        [(3, "u1", 1, "stock_out", 9, None, None, None, None, T0), (4, "u1", 7, "stock_in", 5, None, None, None, None, T0)],
        [(5, "u1", 2, "stock_in", 4, None, None, None, None, T0 - dt.timedelta(days=3)),
         (6, "u1", 1, "updated", 0, None, None, None, None, T0)],
    ]
    for rows in parts:
        spark.createDataFrame(rows, HISTORY).coalesce(1).write.mode("append").parquet(ledger_path)
        stream_dash.start_dashboard_stream(spark, ledger_path, products, out, ckpt).awaitTermination()
    got = stream_dash.read_figures(spark, products, out).first()
    # Stocks: product 1 -> 1 (min 3, low), product 2 -> 4 (min 0); product 7 is not in the catalogue.
    assert (got.product_count, got.total_quantity, got.total_value, got.low_stock_count) == (
        2, 5, decimal.Decimal("22.00"), 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_and_prune_columns(spark, sf001):
    s = store(spark, sf001)
    plan = _plan(catalog.filter_by_category(s.products, "c-x"))
    assert "EqualTo(category_id,c-x)" in plan
    assert "ReadSchema: struct<id:bigint,name:string,sku:string,quantity:int,category_id:string>" in plan


def test_pages_use_top_k(spark, sf001):
    plan = _plan(catalog.page_products(store(spark, sf001).products))
    assert "TakeOrderedAndProject" in plan


def test_no_python_rows_outside_the_guard(spark, sf001):
    for job in (reads.search_history, reads.running_stock_level, reads.dashboard_kpis):
        plan = _plan(job(spark, sf001))
        assert "PythonUDF" not in plan and "MapInPandas" not in plan and "BatchEvalPython" not in plan


def test_change_publishers_write_consistent_tables(spark, sf0001, out_dir):
    s = store(spark, sf0001)
    drafts = s.product_patches.drop("id")
    created = spark.read.parquet(publish.create_products(spark, sf0001, f"{out_dir}/create", drafts))
    products = spark.read.parquet(f"{out_dir}/create/products")
    assert products.count() == s.products.count() + created.filter("accepted").count()
    doomed = s.products.filter("quantity <= 0").select("id")
    publish.delete_products(spark, sf0001, f"{out_dir}/delete", doomed, "u0")
    left = writers.read_ledger(spark, f"{out_dir}/delete/ledger")
    assert left.join(doomed.withColumnRenamed("id", "product_id"), "product_id", "left_semi").count() == 0
    listed = s.categories.limit(3).select("id")
    publish.delete_dimension(spark, sf0001, f"{out_dir}/cats", "categories", listed, "set_null")
    cleared = spark.read.parquet(f"{out_dir}/cats/products")
    assert cleared.join(listed.withColumnRenamed("id", "category_id"), "category_id", "left_semi").count() == 0
    judged = spark.read.parquet(publish.append_history(spark, sf0001, f"{out_dir}/append"))
    assert writers.read_ledger(spark, f"{out_dir}/append/ledger").count() == (
        s.history.count() + judged.filter("accepted").count())
    publish.stock_in(spark, sf0001, f"{out_dir}/in")
    raised = spark.read.parquet(f"{out_dir}/in/products").selectExpr("id", "quantity AS q2")
    assert raised.join(s.products, "id").filter("q2 < quantity").count() == 0


def test_account_and_role_publishers(spark, sf001, out_dir):
    s = store(spark, sf001)
    plan = spark.read.parquet(publish.merge_accounts(spark, sf001, f"{out_dir}/merge"))
    merged = plan.filter("status = 'merged'").select(F.col("account_id").alias("user_id"))
    for name in ("products", "categories", "locations", "user_roles"):
        table = spark.read.parquet(f"{out_dir}/merge/{name}")
        assert table.count() == s.table(name).count()
        assert table.join(merged, "user_id", "left_semi").count() == 0
    roles = spark.read.parquet(f"{out_dir}/merge/user_roles")
    assert roles.select("user_id").distinct().count() == roles.count()
    history = writers.read_ledger(spark, f"{out_dir}/merge/history")
    assert history.join(merged, "user_id", "left_semi").count() == 0

    upserted = spark.read.parquet(publish.upsert_roles(spark, sf001, f"{out_dir}/roles"))
    assert upserted.select("user_id").distinct().count() == upserted.count()
    assert upserted.filter(~F.col("role").isin("admin", "user", "super_admin")).count() == 0
    ignored = spark.read.parquet(f"{out_dir}/roles/ignored")
    assert ignored.filter("reason IS NULL").count() == 0

    from stockledger.operators import accounts

    doomed = accounts.doomed_recent_users(s.users)
    counts = {r.table_name: (r.rows_before, r.rows_after)
              for r in spark.read.parquet(publish.delete_users(spark, sf001, f"{out_dir}/users", doomed)).collect()}
    assert counts["users"][0] - counts["users"][1] == doomed.count()
    assert all(after <= before for before, after in counts.values())


def test_dimension_additions_and_export_layout_import(spark, sf001, out_dir):
    s = store(spark, sf001)
    # Made-up typed names, one of them blank.
    names = spark.createDataFrame([("typed", 2, "u1", " Fasteners "), ("typed", 3, "u1", "   ")],
                                  "file_name string, row_number int, user_id string, name string")
    cats = spark.read.parquet(publish.add_dimension(spark, sf001, f"{out_dir}/cats", "categories", names))
    assert cats.count() == s.categories.count() + 1
    assert cats.filter("name = 'Fasteners'").count() >= 1
    imported = spark.read.parquet(publish.import_products(spark, sf001, f"{out_dir}/imp", export_layout=True))
    summary = spark.read.parquet(f"{out_dir}/imp/summary")
    assert summary.agg(F.coalesce(F.sum("imported"), F.lit(0))).first()[0] == imported.count()


def test_second_batch_appends_to_the_existing_ledger(spark, sf0001, out_dir):
    s = store(spark, sf0001)
    publish.apply_adjustments(spark, sf0001, f"{out_dir}/first")
    ledger_path = f"{out_dir}/first/ledger"
    after_first = writers.read_ledger(spark, ledger_path).count()
    verdicts = spark.read.parquet(publish.apply_adjustments(spark, sf0001, f"{out_dir}/second",
                                                            ledger_path=ledger_path))
    rows = writers.read_ledger(spark, ledger_path)
    assert rows.count() == after_first + verdicts.filter("accepted").count()
    assert rows.select("id").distinct().count() == rows.count()
    assert not glob.glob(f"{out_dir}/second/ledger")
    assert after_first > s.history.count()


def test_ledger_appends_keep_ids_unique_and_spread_months(spark, sf0001, out_dir):
    ledger = publish.write_tables(spark, sf0001, f"{out_dir}/first")
    files = set(glob.glob(f"{ledger}/month=*/*.parquet"))
    publish.append_history(spark, sf0001, f"{out_dir}/second", ledger_path=ledger)
    publish.import_products(spark, sf0001, f"{out_dir}/third", ledger_path=ledger)
    ids = [r.id for r in writers.read_ledger(spark, ledger).select("id").collect()]
    assert len(ids) == len(set(ids))
    assert files <= set(glob.glob(f"{ledger}/month=*/*.parquet"))


def test_a_large_month_is_written_by_several_tasks(spark, out_dir):
    rows = spark.range(20_000).selectExpr(
        "id", "'u' AS user_id", "7L AS product_id", "'stock_in' AS action", "1 AS quantity", "'' AS notes",
        "'' AS contact_person", "1.0BD AS price_per_unit", "TIMESTAMP '2026-01-02' AS date",
        "TIMESTAMP '2026-01-02' AS created_at")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"  # would join these small partitions again
    spark.conf.set(merge, "false")
    try:
        assert writers.ledger_layout(rows).select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set(merge, "true")
