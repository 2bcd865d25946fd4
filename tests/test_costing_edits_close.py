"""Cost layers, governed edits, duplicate SKUs and the nightly close against plain walks over the same rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockledger.operators import costing
from stockledger.plans import admin, close, reads
from stockledger.plans.reads import store

from .conftest import data_root

HISTORY = ("id long, product_id long, action string, quantity int, price_per_unit decimal(10,2), created_at timestamp")


def test_cost_layers_equal_a_walk_unit_by_unit(spark):
    pick = random.Random(5)
    rows = [(i, pick.choice([1, 1, 1, 2, 3, 9]), pick.choice(["created", "stock_in", "stock_out", "updated"]),
             pick.choice([0, -2, 1, 2, 3, 7, None]), None, None if i % 9 == 0 else f"2026-01-0{pick.randint(1, 5)}")
            for i in range(1, 300)]
    history = spark.createDataFrame(rows, "id long, product_id long, action string, quantity int, p int, t string").select(
        "id", "product_id", "action", "quantity", F.when(F.col("id") % 4 > 0, F.col("id") % 5).cast("decimal(10,2)")
        .alias("price_per_unit"), F.col("t").cast("timestamp").alias("created_at"))
    products = spark.createDataFrame([(1, 100), (2, 200), (3, 300)], "id long, price int").select(
        "id", F.col("price").cast("decimal(10,2)").alias("price"))
    units = defaultdict(lambda: ([], []))
    for i, p, action, q, _, t in sorted(rows, key=lambda r: (r[5] is not None, r[5] or "", r[0])):
        if action != "updated" and q and q > 0:
            units[p][action == "stock_out"].extend([i] * q)
    expected = Counter()
    for p, (came, went) in units.items():
        for n in range(max(len(came), len(went))):
            expected[p, came[n] if n < len(came) else None, went[n] if n < len(went) else None] += 1
    layers = costing.fifo_cost_layers(history, products)
    got = layers.collect()
    assert {(r.product_id, r.in_id, r.out_id): r.units for r in got} == dict(expected) and len(got) == len(expected)
    for r in got:
        known = {1: 100, 2: 200, 3: 300}.get(r.product_id)
        cost = None if r.in_id is None else r.in_id % 5 if r.in_id % 4 else known
        assert (None if r.unit_cost is None else int(r.unit_cost)) == cost
    total = costing.cost_summary(layers).agg(F.sum(F.expr("issued + left + issued_unreceived"))).first()[0]
    assert total == sum(expected.values())


def test_a_busy_products_layers_come_from_several_tasks(spark):
    history = spark.range(40_000).select(
        "id", F.lit(7).cast("long").alias("product_id"), F.when(F.col("id") % 2 == 0, "stock_in").otherwise("stock_out").alias("action"),
        F.lit(3).alias("quantity"), F.lit(1).cast("decimal(10,2)").alias("price_per_unit"),
        F.timestamp_seconds(F.col("id") * 60).alias("created_at"))
    # Small as they are, these partitions would be joined again and either side of the join sent to all tasks.
    plain = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in plain}
    for k, v in plain.items():
        spark.conf.set(k, v)
    try:
        layers = costing.fifo_cost_layers(history, spark.createDataFrame([], "id long, price decimal(10,2)"))
        assert layers.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert layers.agg(F.sum("units")).first()[0] == 60_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_governed_edits_equal_a_walk_in_order(spark, folder):
    path = os.path.join(data_root(), folder)
    s = store(spark, path)
    admins = {r.user_id for r in admin.effective_admins(spark, path).collect() if r.is_admin}
    supers = {r.user_id for r in s.user_roles.collect() if r.role == "super_admin"}
    categories, locations = ({r.id for r in t.collect()} for t in (s.categories, s.locations))
    state = {r.id: [r.name, r.category_id, r.location_id] for r in s.products.collect()}
    expected = []
    for p in sorted(s.product_patches.collect(), key=lambda p: p.seq):
        now = state.get(p.id)
        reason = ("unknown_product" if now is None else "quantity_change" if p.quantity is not None
                  else "not_admin" if p.user_id not in admins
                  else "rename" if p.name is not None and p.name != now[0] and p.user_id not in supers
                  else "unknown_category" if p.category_id and p.category_id not in categories
                  else "unknown_location" if p.location_id and p.location_id not in locations else None)
        if reason is None:
            given = (p.name, p.category_id, p.location_id)
            now[:] = [old if new is None else new if i == 0 else new or None for i, (old, new) in enumerate(zip(now, given))]
        expected.append((p.seq, p.id, reason is None, reason, *(now or [None] * 3)))
    assert sorted(tuple(r) for r in admin.governed_product_edits(spark, path).collect()) == expected
    assert {r[3] for r in expected} >= {None, "rename", "not_admin", "quantity_change"}
