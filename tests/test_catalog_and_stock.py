"""Hand-worked catalogue and stock cases, and laws of the stock guard."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockledger.functions.ordering import page, with_position
from stockledger.operators import catalog, dashboard, ledger, stock
from stockledger.sources.tables import ADJUSTMENTS, DIMENSION, HISTORY, PRODUCTS

T0 = dt.datetime(2025, 1, 1)


def catalogue(spark):
    def product(pid, name, sku, qty, min_stock, price, cat, loc, brand=None):
        return (pid, "u1", name, sku, qty, min_stock, decimal.Decimal(price), cat, loc, None, brand, None,
                "pcs", T0 + dt.timedelta(days=pid), T0)

    products = spark.createDataFrame([
        product(1, "Hammer", "H_1", 10, 10, "12.50", "c1", "l1"),
        product(2, "Saw", "HX1", 11, 10, "100.00", "c1", None),
        product(3, "Glue", "G-1", 0, 0, "3.00", "c2", "l1"),
        product(4, "Rope", "G-1", 7, 2, "0.10", None, "l1"),
    ], PRODUCTS)
    cats = spark.createDataFrame([("c1", "u0", "Tools", T0), ("c2", "u0", "adhesives", T0),
                                  ("c3", "u0", "Empty", T0)], DIMENSION)
    locs = spark.createDataFrame([("l1", "u0", "Depot", T0), ("l2", "u0", "Annex", T0)], DIMENSION)
    return products, cats, locs


def test_dashboard_figures(spark):
    products, cats, _ = catalogue(spark)
    k = dashboard.dashboard_kpis(products).first()
    assert (k.product_count, k.total_quantity, k.total_value, k.low_stock_count) == (
        4, 28, decimal.Decimal("1225.70"), 2)
    rows = [(r.name, r.product_count, r.total_quantity)
            for r in dashboard.stock_by_category(cats, products).orderBy("pos").collect()]
    assert rows == [("adhesives", 1, 0), ("Empty", 0, 0), ("Tools", 2, 21)]


def test_empty_catalogue_figures(spark):
    products, _, _ = catalogue(spark)
    k = dashboard.dashboard_kpis(products.filter("false")).first()
    assert (k.product_count, k.total_quantity, k.total_value, k.low_stock_count) == (0, 0, 0, 0)


def test_search_keeps_wildcards_live(spark):
    products, _, _ = catalogue(spark)
    assert sorted(r.id for r in catalog.search_products(products, "h_1").collect()) == [1, 2]
    assert sorted(r.id for r in catalog.search_products(products, " ").collect()) == [1, 2, 3, 4]
    assert [r.id for r in catalog.search_products(products, "G-1", "c2").collect()] == [3]


def test_dimension_usage(spark):
    products, cats, locs = catalogue(spark)
    assert [r.id for r in catalog.dimension_usage(cats, products, "category_id").filter("deletable").collect()] == ["c3"]
    assert [r.id for r in catalog.dimension_usage(locs, products, "location_id").filter("deletable").collect()] == ["l2"]


def requests(spark, rows):
    return spark.createDataFrame(
        [(seq, user, pid, action, qty, None, contact, None, None, T0) for seq, user, pid, action, qty, contact in rows],
        ADJUSTMENTS)


def test_guard_follows_evolving_balance(spark):
    products, _, _ = catalogue(spark)
    feed = requests(spark, [
        (1, "u1", 1, "stock_out", 15, "Dock"), (2, "u1", 1, "stock_out", 4, "Dock"),
        (3, "u1", 1, "stock_in", 0, ""), (4, "u1", 1, "stock_in", 5, " "),
        (5, "u1", 1, "stock_out", 6, "Dock"), (6, "u1", 1, "stock_in", 3, "Dock"),
        (6, "u1", 1, "stock_in", 3, "Dock"), (7, None, 1, "stock_in", 3, "Dock"),
        (8, "u1", 99, "stock_in", 3, "Dock"), (9, "u1", 1, "Stock_In", 3, "Dock")])
    got = {r.seq: (r.accepted, r.reason, r.balance_after)
           for r in stock.apply_adjustments(feed, products).collect()}
    assert got == {
        1: (False, "insufficient_stock", 10), 2: (True, None, 6), 3: (False, "invalid_quantity", 6),
        4: (False, "missing_contact", 6), 5: (True, None, 0), 6: (True, None, 3),
        7: (False, "missing_actor", 3), 8: (False, "unknown_product", None),
        9: (False, "invalid_action", 3)}


def brute_force_guard(opening: dict[int, int], rows):
    balance = dict(opening)
    out, seen = {}, set()
    for seq, user, pid, action, qty, contact in sorted(rows, key=lambda r: r[0]):
        if seq in seen:
            continue
        seen.add(seq)
        known = pid in balance
        if user is None:
            reason = "missing_actor"
        elif not known:
            reason = "unknown_product"
        elif action not in ("stock_in", "stock_out"):
            reason = "invalid_action"
        elif qty is None or qty <= 0:
            reason = "invalid_quantity"
        elif action == "stock_out" and qty > balance[pid]:
            reason = "insufficient_stock"
        elif contact is None or contact.strip() == "":
            reason = "missing_contact"
        elif action == "stock_in" and balance[pid] + qty > 2_147_483_647:
            reason = "quantity_overflow"
        else:
            reason = None
            balance[pid] += qty if action == "stock_in" else -qty
        out[seq] = (reason is None, reason, balance[pid] if known else None)
    return out


request_rows = st.lists(st.tuples(
    st.integers(1, 40), st.sampled_from(["u1", "u2", None]), st.integers(1, 5),
    st.sampled_from(["stock_in", "stock_out", "stock_out", "transfer"]),
    st.one_of(st.none(), st.integers(-2, 12), st.just(2_000_000_000)),
    st.sampled_from(["Dock", "", None, "  "])), max_size=40)


@settings(max_examples=25, deadline=None)
@given(request_rows)
def test_guard_matches_brute_force(spark, rows):
    by_seq = {}
    for r in rows:
        by_seq.setdefault(r[0], r)
    rows = [by_seq[r[0]] for r in rows]
    products, _, _ = catalogue(spark)
    opening = {1: 10, 2: 11, 3: 0, 4: 7}
    got = {r.seq: (r.accepted, r.reason, r.balance_after)
           for r in stock.apply_adjustments(requests(spark, rows), products).collect()}
    assert got == brute_force_guard(opening, rows)


def test_final_stock_law(spark, sf001):
    from stockledger.plans.reads import store

    s = store(spark, sf001)
    verdicts = stock.apply_adjustments(s.adjustments, s.products)
    finals = stock.final_balances(verdicts)
    moves = (verdicts.filter("accepted").groupBy("product_id")
             .agg({"quantity": "sum"}).withColumnRenamed("sum(quantity)", "_q"))
    signed = verdicts.filter("accepted").selectExpr(
        "product_id", "CASE WHEN action = 'stock_in' THEN quantity ELSE -quantity END AS d")
    net = signed.groupBy("product_id").sum("d").withColumnRenamed("sum(d)", "net")
    check = (finals.join(net, "product_id", "left")
             .join(s.products.selectExpr("id AS product_id", "quantity AS opening"), "product_id"))
    bad = check.filter("final_quantity <> opening + coalesce(net, 0) OR final_quantity < 0 AND net IS NOT NULL")
    assert moves.count() > 0
    assert bad.filter("final_quantity <> opening + coalesce(net, 0)").count() == 0
    negative = verdicts.filter("accepted AND action = 'stock_out' AND balance_after < 0")
    assert negative.count() == 0


def test_pages_partition_the_listing(spark, sf001):
    from stockledger.plans.reads import store

    products = store(spark, sf001).products.filter("id % 7 = 0")
    order = catalog.newest_first()
    everything = {(r.pos, r.id) for r in with_position(products.select("id", "created_at"), order).collect()}
    paged = set()
    for p in range(0, 9):
        paged |= {(r.pos, r.id) for r in page(products.select("id", "created_at"), order, p, 50).collect()}
    assert paged == everything
    assert sorted(pos for pos, _ in everything) == list(range(1, len(everything) + 1))


def test_positions_cross_spans_ties_and_missing_times(spark):
    hours = [T0, T0, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(hours=30), None]
    rows = [(i * 700_000, hours[i % 5]) for i in range(40)]
    df = spark.createDataFrame(rows, "id bigint, created_at timestamp")
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or T0).timestamp(), -r[0]))
    got = {r.pos: r.id for r in with_position(df, catalog.newest_first()).collect()}
    assert [got[k] for k in range(1, 41)] == [key for key, _ in expected]
    for crowded in (3, 100):
        part = with_position(df, catalog.newest_first(), after=7, upto=29, crowded_rows=crowded).collect()
        assert {r.pos: r.id for r in part} == {k: got[k] for k in range(8, 30)}


def test_orphans_are_found_among_many_missing_values(spark):
    from stockledger.operators.integrity import FOREIGN_KEYS, orphan_references

    none = {t: spark.createDataFrame([], "id string, user_id string, product_id string, category_id string, location_id string")
            for t in {key[0] for key in FOREIGN_KEYS} | {"users"}}
    products = spark.range(0, 40_000, 2).select(F.col("id").cast("string"), *[F.lit(None).cast("string").alias(c) for c in (
        "user_id", "product_id", "category_id", "location_id")])
    history = spark.range(40_000).select(F.col("id").cast("string"), F.lit(None).cast("string").alias("user_id"),
                                         F.col("id").cast("string").alias("product_id"))
    found = orphan_references({**none, "products": products, "history": history})
    assert {int(r.child_key) for r in found.collect()} == set(range(1, 40_000, 2))


def test_running_stock_is_partition_independent(spark, sf001):
    from stockledger.plans.reads import store

    s = store(spark, sf001)
    fine = {(r.id, r.stock_after) for r in ledger.running_stock_level(s.history, s.products, 3_600_000_000).collect()}
    coarse = {(r.id, r.stock_after)
              for r in ledger.running_stock_level(s.history, s.products, 10**15).collect()}
    assert fine == coarse


def test_label_payload_for_priced_receipt(spark):
    import json

    products, _, _ = catalogue(spark)
    history = spark.createDataFrame(
        [(20, "u1", 1, "stock_in", 3, "Stock added", "Dock", decimal.Decimal("12.50"), None, T0),
         (21, "u1", 1, "stock_in", 3, None, "Dock", decimal.Decimal("0.00"), None, T0),
         (22, "u1", 2, "created", 11, "Product created", None, None, T0, T0)], HISTORY)
    got = {r.id: (r.label_name, json.loads(r.payload)) for r in ledger.label_payloads(history, products).collect()}
    name, payload = got[20]
    assert name == "qr-stock_in-20.png"
    assert list(payload) == ["transactionId", "action", "product", "sku", "quantity", "date", "timestamp",
                             "receivedBy", "pricePerUnit", "totalCost", "notes"]
    assert (payload["receivedBy"], payload["pricePerUnit"], payload["totalCost"], payload["notes"]) == (
        "Dock", 12.5, "37.50", "Stock added")
    assert payload["timestamp"] == "2025-01-01T00:00:00.000000+00:00"
    assert "pricePerUnit" not in got[21][1] and got[21][1]["notes"] == ""
    assert got[22][1]["sku"] == "HX1" and "issuedTo" not in got[22][1]


def test_deep_pages_match_shallow_pages(spark, sf001):
    from stockledger.functions import ordering
    from stockledger.plans.reads import store

    products = store(spark, sf001).products.select("id", "created_at")
    order = catalog.newest_first()
    shallow = {(r.pos, r.id) for r in page(products, order, 5, 40).collect()}
    saved = ordering.DEEP_PAGE_ROWS
    try:
        ordering.DEEP_PAGE_ROWS = 10
        deep = {(r.pos, r.id) for r in page(products, order, 5, 40).collect()}
    finally:
        ordering.DEEP_PAGE_ROWS = saved
    assert shallow == deep and len(deep) == 40


def test_listing_and_detail_display_text(spark):
    products, cats, locs = catalogue(spark)
    extra = spark.createDataFrame(
        [(500, "u1", "Tape", "T-1", 5, 9, decimal.Decimal("1234.50"), "gone", "", None, "", "", "", T0, T0)],
        PRODUCTS)
    rows = {r.id: r for r in catalog.product_listing(products.unionByName(extra), cats, locs).collect()}
    assert (rows[500].category_name, rows[500].location_name, rows[500].brand_text) == ("N/A", "N/A", "-")
    assert (rows[500].quantity_text, rows[500].price_text, rows[500].low_stock) == ("5 pcs", "₹1234.50", True)
    assert (rows[1].quantity_text, rows[1].price_text, rows[1].category_name) == ("10 pcs", "₹12.50", "Tools")
    detail = {r.id: r for r in catalog.product_detail(products.unionByName(extra), cats, locs,
                                                      F.col("id").isin(2, 500)).collect()}
    assert (detail[500].category_name, detail[500].location_name, detail[500].stock_text) == ("-", "-", "5 ")
    assert detail[500].brand is None and detail[500].specification is None
    assert (detail[2].location_name, detail[2].min_text, detail[2].price_text) == ("-", "10 pcs", "₹100.00")
