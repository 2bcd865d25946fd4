"""Laws across jobs: totals add up, nothing is lost between outcomes, and
results do not depend on how the work is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockledger.operators import dashboard, stock
from stockledger.plans.reads import store


def test_category_totals_plus_uncategorised_equal_catalogue(spark, sf001):
    s = store(spark, sf001)
    per_category = dashboard.stock_by_category(s.categories, s.products).agg(F.sum("total_quantity")).first()[0]
    known = s.categories.select(F.col("id").alias("category_id"))
    outside = (s.products.join(known, "category_id", "left_anti")
               .agg(F.coalesce(F.sum("quantity"), F.lit(0))).first()[0])
    total = dashboard.total_quantity(s.products).first()[0]
    assert per_category + outside == total


def test_verdicts_do_not_depend_on_partitioning(spark, sf001):
    s = store(spark, sf001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {tuple(r) for r in stock.apply_adjustments(s.adjustments, s.products).collect()}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = {tuple(r) for r in stock.apply_adjustments(s.adjustments.repartition(7), s.products).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_dimensions_are_broadcast(spark, sf001):
    from stockledger.operators import catalog

    s = store(spark, sf001)
    df = catalog.product_listing(s.products, s.categories, s.locations)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2


def test_owner_mode_limits_reads_and_inserts_to_own_rows(spark):
    from stockledger.operators import accounts

    users = spark.createDataFrame([("a", "a@x", None, None), ("b", "b@x", None, None)],
                                  "id string, email string, raw_user_meta_data string, created_at timestamp")
    roles = spark.createDataFrame([("a", "admin", None, None)],
                                  "user_id string, role string, created_at timestamp, updated_at timestamp")
    requests = spark.createDataFrame([
        (1, "b", "products", "SELECT", "b"), (2, "b", "products", "SELECT", "a"),
        (3, "b", "products", "INSERT", "b"), (4, "b", "products", "UPDATE", "b"),
        (5, "a", "products", "UPDATE", "b"), (6, "a", "history", "DELETE", "a"),
        (7, None, "products", "SELECT", None), (8, "b", "Products", "SELECT", "b")],
        "seq long, user_id string, table_name string, operation string, row_owner string")
    shared = {r.seq: r.allowed for r in accounts.authorize_changes(requests, users, roles).collect()}
    owner = {r.seq: r.allowed for r in accounts.authorize_changes(requests, users, roles, "owner").collect()}
    assert shared == {1: True, 2: True, 3: False, 4: False, 5: True, 6: False, 7: False, 8: False}
    assert owner == {1: True, 2: False, 3: True, 4: False, 5: True, 6: False, 7: False, 8: False}
