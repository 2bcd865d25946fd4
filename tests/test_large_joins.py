"""Joins with a catalogue too large to broadcast let ledger rows pass by instead of sorting them."""

from __future__ import annotations

import pytest

from stockledger.functions import carry
from stockledger.operators import integrity, ledger, moments
from stockledger.sources.tables import DIMENSION, HISTORY, PRODUCTS, USER_ROLES, USERS


@pytest.fixture
def tables(spark):
    """Made-up rows: entry 3 names a product that doesn't exist, entry 4 an account that doesn't."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = {"products": (PRODUCTS, [{"id": 1, "name": "Nail", "min_stock": 5}, {"id": 2, "name": "Saw", "min_stock": 0}]),
            "history": (HISTORY, [{"id": i, "user_id": u, "product_id": p, "action": "created", "quantity": 4}
                                  for i, u, p in [(1, "u", 1), (2, "u", 2), (3, "u", 9), (4, "gone", 1)]]),
            "users": (USERS, [{"id": "u"}]), "user_roles": (USER_ROLES, []), "categories": (DIMENSION, []),
            "locations": (DIMENSION, [])}
    yield {name: spark.createDataFrame([tuple(row.get(f) for f in schema.names) for row in some], schema)
           for name, (schema, some) in rows.items()}
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def run(df) -> tuple[list, str]:
    """(the rows in order, the plan that Spark ended up with)."""
    rows = sorted(df.collect(), key=str)
    return rows, df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_report(tables):
    rows, plan = run(ledger.history_report(tables["history"], tables["products"]))
    assert [(r.id, r.product_name) for r in rows] == [(1, "Nail"), (2, "Saw"), (3, "Unknown Product"), (4, "Nail")]
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_enriched(tables):
    rows, plan = run(ledger.history_enriched(tables["history"], tables["products"], tables["categories"]))
    assert [(r.id, r.product_name) for r in rows] == [(1, "Nail"), (2, "Saw"), (4, "Nail")]
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_enriched_joins_the_ledger_once(tables):
    categories = tables["users"].sparkSession.createDataFrame([("a", "u", "Tools", None)], DIMENSION)
    _, plan = run(ledger.history_enriched(tables["history"], tables["products"], categories))
    assert plan.index("ShuffledHashJoin [product_id") < plan.index("ShuffledHashJoin [category_id")


def test_low_stock_periods(tables):
    rows, plan = run(moments.low_stock_periods(tables["history"], tables["products"]))
    assert [(r.product_id, r.from_id, r.to_id, r.lowest) for r in rows] == [(1, 1, 4, 4)]
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_low_stock_periods_of_a_larger_ledger(spark, monkeypatch):
    """Made-up entries: a larger ledger is dealt to more tasks, with the same periods."""
    products = spark.createDataFrame([(1, 5), (2, 0)], "id long, min_stock int")
    history = spark.createDataFrame([(i, 1 + i % 2, "stock_out" if i % 5 > 2 else "stock_in", i % 7, None) for i in range(60)],
                                    "id long, product_id long, action string, quantity int, created_at timestamp")
    few, _ = run(moments.low_stock_periods(history, products))
    monkeypatch.setattr(carry, "ROWS_A_TASK", 1)
    many, plan = run(moments.low_stock_periods(history, products))
    assert few == many and len(few) > 1
    assert "60), REPARTITION_BY_NUM" in plan


def test_orphans(tables):
    orphans = integrity.orphan_references(tables)
    rows, _ = run(orphans)
    assert [tuple(r) for r in rows] == [("history", "product_id", "3", "9"), ("history", "user_id", "4", "gone")]
    assert "ShuffledHashJoin [product_id" in orphans._jdf.queryExecution().executedPlan().toString()
