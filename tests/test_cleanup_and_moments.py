"""Publishing of stocktakes, merged products and the old ledger; month-end stock; category suggestions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stockledger.operators import classes, moments
from stockledger.plans import close, publish, reads
from stockledger.plans.reads import store


def test_stocktake_brings_the_ledger_to_what_was_found(spark, sf0001, tmp_path):
    s, out = store(spark, sf0001), str(tmp_path / "out")
    publish.book_stocktake(spark, sf0001, out, s.adjustments)
    booked = spark.read.parquet(f"{out}/booked")
    too_large = {r.product_id for r in spark.read.parquet(f"{out}/too_large").collect()}
    ledger = spark.read.parquet(f"{out}/ledger")
    level = {r.product_id: r.stock for r in moments.stock_moves(ledger).groupBy("product_id").agg(F.sum("delta").alias("stock")).collect()}
    products = {r.id: r.quantity for r in spark.read.parquet(f"{out}/products").collect()}
    before = {r.id: r.quantity for r in s.products.collect()}
    for r in booked.collect():
        assert products[r.product_id] == (before[r.product_id] if r.product_id in too_large else r.stock_after)
        if r.product_id not in too_large:
            assert level.get(r.product_id, 0) == r.stock_after
    assert products.keys() == before.keys() and booked.count() > 0


def test_merged_products_keep_all_stock_and_entries(spark, tmp_path, sf0001):
    s = store(spark, sf0001)
    # Invented copies of some products, which share their SKU in other case.
    copies = s.products.filter("id % 7 = 0").withColumns({"id": F.col("id") + 1_000_000, "sku": F.lower("sku"), "quantity": F.lit(5)})
    folder = str(tmp_path / "store")
    s.products.union(copies.select(*s.products.columns)).write.parquet(f"{folder}/products.parquet")
    s.history.write.parquet(f"{folder}/history.parquet")
    out = str(tmp_path / "out")
    plan = spark.read.parquet(publish.merge_duplicate_products(spark, folder, out))
    merged, all_products = spark.read.parquet(f"{out}/products"), store(spark, folder).products
    removed = plan.filter("reason IS NULL AND product_id <> kept_id").count()
    assert removed > 0 and merged.count() == all_products.count() - removed
    assert merged.agg(F.sum("quantity")).first() == all_products.agg(F.sum("quantity")).first()
    ledger = spark.read.parquet(f"{out}/ledger")
    assert ledger.count() == s.history.count()
    counts = {r.product_id: r["count"] for r in ledger.groupBy("product_id").count().collect()}
    assert all(r.entries == counts.get(r.product_id, 0) for r in plan.filter("reason IS NULL").collect())


def test_the_old_ledger_joins_once(spark, sf0001, tmp_path):
    root = str(tmp_path / "ledger")
    run = publish.migrate_ledger(spark, sf0001, root)
    added = spark.read.parquet(f"{run}/entries").count()
    assert publish.migrate_ledger(spark, sf0001, root) == run
    s = store(spark, sf0001)
    assert 0 < added and close.ledger(spark, sf0001, root).count() == s.history.count() + added
    assert added + spark.read.parquet(f"{run}/refused").count() == s.legacy_history.count()


def test_month_ends_answer_later_questions_and_take_late_entries(spark, sf0001):
    moves = moments.stock_moves(store(spark, sf0001).history).filter("at IS NOT NULL")
    questions = moves.filter("at >= '2025-01-01'").select("product_id", F.col("at").alias("asked_at")).distinct()
    expected = sorted(map(tuple, moments.stock_at_moments(questions, moves).collect()))
    past, recent = moves.filter("at < '2025-01-01'"), moves.filter("at >= '2025-01-01'")
    on_time, late = past.filter("delta % 3 = 0"), past.filter("delta % 3 <> 0")
    months = moments.month_moves(moments.month_moves(on_time).unionByName(late))
    assert sorted(map(tuple, moments.stock_at_moments(questions, months.unionByName(recent)).collect())) == expected
    ends = {(r.product_id, r.month_end): r.stock for r in moments.month_end_stock(months).collect()}
    asked = spark.createDataFrame(list(ends), "product_id long, asked_at timestamp")
    assert {(r.product_id, r.asked_at): r.stock for r in moments.stock_at_moments(asked, moves).collect()} == ends


def test_suggestions_equal_plain_naive_bayes(spark, sf0001):
    s = store(spark, sf0001)
    real = {r.id for r in s.categories.collect()}
    rows = s.products.select("id", "name", "category_id").collect()
    words = {r.id: r.name.lower().replace(" ", " ").split() for r in rows}
    seen, examples = defaultdict(Counter), Counter()
    for r in rows:
        if r.category_id in real:
            seen[r.category_id].update(words[r.id])
            examples[r.category_id] += 1
    known = {w for c in seen.values() for w in c}

    def score(category, text):
        m = sum(seen[category].values())
        return math.log(examples[category] / sum(examples.values())) + sum(
            math.log((seen[category][w] + 1) / (m + len(known))) for w in text if w in known)

    got = {r.product_id: r for r in reads.suggest_categories(spark, sf0001).collect()}
    assert set(got) == {r.id for r in rows if r.category_id not in real} and got
    for i, r in got.items():
        best = max(score(c, words[i]) for c in examples)
        assert math.isclose(r.score, best, rel_tol=1e-9) and math.isclose(score(r.category_id, words[i]), best, rel_tol=1e-9)
    assert classes.suggestion_accuracy(s.products, s.categories).first().share_right > 1 / len(examples)
