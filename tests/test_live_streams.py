"""Live streams with restarts, late products and repeated deliveries, against the batch jobs over the same rows."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from stockledger.operators import stock
from stockledger.sources.tables import ADJUSTMENTS, DIMENSION, HISTORY, PRODUCTS
from stockledger.streaming import live_ledger, panels

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def product(i, name, quantity, minimum, category=None):
    return (i, "u", name, f"S{i}", quantity, minimum, decimal.Decimal(i), category, None, None, None, None, "pcs", T0, T0)


# Invented: the products 1 to 4 arrive one after another, 5 never does.
ARRIVALS = [[product(1, "Nail", 5, 3, "a")], [product(2, "Saw", 0, 0, "a"), product(3, "Axe", 9, 2, "gone")],
            [product(4, "Glue", 3, 50)]]


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path)


def test_live_ledger_equals_the_batch_with_late_products(spark, out_dir):
    pick = random.Random(3)
    rows = [(seq, pick.choice(["u", "u", "v", None]), pick.choice([1, 1, 2, 3, 4, 5]), pick.choice(["stock_in", "stock_out", "move"]),
             pick.choice([1, 2, 6, 0, None]), pick.choice([None, "", "note"]), pick.choice(["Dock", " ", "Bay"]),
             pick.choice([None, decimal.Decimal(0), decimal.Decimal("2.50")]), None, T0) for seq in range(1, 121)]
    history = spark.createDataFrame([(70, "u", 1, "created", 5, None, None, None, None, T0)], HISTORY)
    requests, products, out = f"{out_dir}/requests", f"{out_dir}/products", f"{out_dir}/out"
    for i, arrived in enumerate(ARRIVALS):
        part = rows[40 * i:40 * i + 40] + rows[40 * i + 30:40 * i + 35]  # some are delivered again
        spark.createDataFrame(part, ADJUSTMENTS).write.mode("append").parquet(requests)
        spark.createDataFrame(arrived, PRODUCTS).write.mode("append").parquet(products)
        live_ledger.start_ledger_stream(spark, requests, products, history, out, f"{out_dir}/checkpoint").awaitTermination()
    catalogue = spark.createDataFrame(sum(ARRIVALS, []), PRODUCTS)
    asked = spark.createDataFrame(rows, ADJUSTMENTS)
    verdicts = stock.judge_in_order(asked, catalogue)
    expected = sorted(map(str, stock.request_ledger_rows(verdicts, asked).collect()))
    entries = live_ledger.appended_entries(spark, out)
    assert sorted(map(str, entries.drop("id").collect())) == expected and len(expected) > 10
    ids = [r.id for r in entries.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > 70
    refused = {r.seq: r.reason for r in live_ledger.refused_requests(spark, out).collect()}
    batch = {r.seq: r.reason for r in verdicts.filter("NOT accepted AND product_id < 5").collect()}
    assert refused == batch
    waiting = {r.seq for r in live_ledger.waiting_requests(spark, requests, out).collect()}
    assert waiting == {r[0] for r in rows if r[2] == 5}
    assert live_ledger.whole_ledger(spark, history, out).count() == 1 + len(ids)


def test_panels_follow_products_and_entries_in_any_order(spark, out_dir):
    pick = random.Random(4)
    rows = [(i, "u", pick.choice([1, 2, 3, 4, 5]), pick.choice(["created", "stock_in", "stock_out", "updated"]), pick.randint(0, 9),
             None, None, None, None, T0) for i in range(1, 91)]
    categories = spark.createDataFrame([("a", "u", "Tools", T0), ("b", "u", "Tools", T0)], DIMENSION)
    # The last delivery moves a product to another category and renames it.
    moved = [product(1, "Nails", 5, 3, "b")]
    ledger, products, out = f"{out_dir}/ledger", f"{out_dir}/products", f"{out_dir}/out"
    for i, arrived in enumerate([ARRIVALS[2], ARRIVALS[0] + ARRIVALS[1], moved]):
        spark.createDataFrame(rows[30 * i:30 * i + 30], HISTORY).write.mode("append").parquet(ledger)
        spark.createDataFrame(arrived, PRODUCTS).write.mode("append").parquet(products)
        panels.start_panel_stream(spark, ledger, products, out, f"{out_dir}/checkpoint").awaitTermination()
    sign = {"created": 1, "stock_in": 1, "stock_out": -1, "updated": 0}
    level = {p: sum(sign[r[3]] * r[4] for r in rows if r[2] == p) for p in range(1, 5)}
    lows = {1: ("Nails", 3), 2: ("Saw", 0), 3: ("Axe", 2), 4: ("Glue", 50)}
    expected = {("category", "a", "Tools", 1, level[2], None), ("category", "b", "Tools", 1, level[1], None)} | {
        ("low_stock", str(p), name, None, level[p], minimum) for p, (name, minimum) in lows.items() if level[p] <= minimum}
    got = [tuple(r) for r in panels.current_panels(spark, categories, out).collect()]
    assert set(got) == expected and len(got) == len(expected)
    assert panels.current_panels(spark, categories.filter(F.lit(False)), out).filter("panel = 'category'").count() == 0
