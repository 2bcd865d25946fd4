"""Streams keep the state of neighbouring products together, so that a large catalogue costs few calls."""

from __future__ import annotations

import datetime as dt
import decimal

import pandas as pd
import pytest

from stockledger.sources.tables import ADJUSTMENTS, HISTORY, PRODUCTS
from stockledger.streaming import adjustments, dashboard, live_ledger, panels

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
MANY = 2000


@pytest.fixture
def feeds(spark, tmp_path):
    """Made-up tables: many products in stock, with one receipt and one entry each."""
    rows = range(1, MANY + 1)
    products = spark.createDataFrame([(i, "u", f"Nail {i}", f"S{i}", 5, 3, decimal.Decimal(2), "a", None, None, None, None,
                                       "pcs", T0, T0) for i in rows], PRODUCTS)
    requests = spark.createDataFrame([(i, "u", i, "stock_in", 1, None, "Dock", None, None, T0) for i in rows], ADJUSTMENTS)
    history = spark.createDataFrame([(i, "u", i, "created", 4, None, None, None, None, T0) for i in rows], HISTORY)
    paths = {}
    for name, table in {"products": products, "requests": requests, "history": history}.items():
        paths[name] = f"{tmp_path}/{name}"
        table.coalesce(1).write.parquet(paths[name])
    return products, history, paths, str(tmp_path)


def keys_held(query) -> int:
    query.awaitTermination()
    return max(o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"])


def test_requests(spark, feeds):
    products, _, paths, out = feeds
    query = adjustments.start_adjustment_stream(spark, paths["requests"], products, f"{out}/out", f"{out}/checkpoint")
    assert keys_held(query) < MANY / 100
    verdicts = adjustments.read_verdicts(spark, f"{out}/out")
    assert verdicts.filter("accepted AND balance_after = 6").count() == verdicts.count() == MANY


def test_dashboard(spark, feeds):
    products, _, paths, out = feeds
    query = dashboard.start_dashboard_stream(spark, paths["history"], products, f"{out}/out", f"{out}/checkpoint")
    assert keys_held(query) < MANY / 100
    assert tuple(dashboard.read_figures(spark, products, f"{out}/out").first()) == (MANY, 4 * MANY, 8 * MANY, 0)


def test_live_ledger(spark, feeds):
    _, history, paths, out = feeds
    query = live_ledger.start_ledger_stream(spark, paths["requests"], paths["products"], history, f"{out}/out",
                                            f"{out}/checkpoint")
    assert keys_held(query) < MANY / 100
    assert live_ledger.appended_entries(spark, f"{out}/out").count() == MANY


def test_panels(spark, feeds):
    _, _, paths, out = feeds
    query = panels.start_panel_stream(spark, paths["history"], paths["products"], f"{out}/out", f"{out}/checkpoint")
    assert keys_held(query) < MANY / 100
    changes = spark.read.schema(panels.CHANGES).parquet(f"{out}/out")
    assert changes.selectExpr("sum(products)", "sum(units)").first() == (MANY, 4 * MANY)


class HeldState:
    """A state store for one shelf that shows what was put into it."""

    def __init__(self):
        self.value, self.values = None, []

    def exists(self):
        return self.value is not None or bool(self.values)

    def get(self):
        return iter(self.values) if self.value is None else self.value

    def update(self, value):
        self.value = value

    def appendValue(self, value):
        self.values.append(value)

    def appendList(self, values):
        self.values.extend(values)

    def clear(self):
        self.values = []


def test_requests_wait_as_one_value():
    """Made-up requests for a product that arrives later."""
    guard = live_ledger.LiveGuard()
    guard.guard, guard.waiting = HeldState(), HeldState()
    requests = pd.DataFrame([(seq, 1, "u", "stock_in", 1, None, "Dock", decimal.Decimal("2.50") if seq % 2 else None, None, 5, False)
                             for seq in range(100)], columns=list(live_ledger.WAITING)).assign(is_product=False)
    assert not list(guard.handleInputRows((0,), iter([requests]), None))
    assert len(guard.waiting.values) == 1
    arrived = pd.DataFrame({"product_id": [1], "quantity": [5], "price_per_unit": [decimal.Decimal(3)], "is_product": [True]})
    [verdicts] = guard.handleInputRows((0,), iter([arrived.reindex(columns=requests.columns)]), None)
    assert verdicts["balance_after"].tolist() == list(range(6, 106)) and not guard.waiting.exists()
    assert verdicts["price_per_unit"].tolist() == [decimal.Decimal(3), decimal.Decimal("2.50")] * 50
