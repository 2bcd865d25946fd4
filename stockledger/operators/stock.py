"""Stock movements: validation, previews, the guarded batch apply, receipts,
issues, replenishment and ledger appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import id_by_seq, min_of
from ..functions.text import is_blank
from .fold import MOVES, judge_in_order

LEDGER_ACTIONS = ("created", "stock_in", "stock_out", "deleted", "updated")
STOCK_ADDED = "Stock added"
STOCK_REMOVED = "Stock removed"

VERDICT_COLUMNS = ("seq", "product_id", "action", "quantity", "accepted", "reason", "balance_after")


def distinct_requests(adjustments: DataFrame) -> DataFrame:
    """One row per seq; rows sharing a seq are repeated deliveries of one request."""
    return adjustments.dropDuplicates(["seq"])


def apply_adjustments(adjustments: DataFrame, products: DataFrame) -> DataFrame:
    """Verdict and balance for every request, judged per product in seq order."""
    return judge_in_order(adjustments, products).select(*VERDICT_COLUMNS)


def final_balances(verdicts: DataFrame) -> DataFrame:
    """Per known product with requests: the balance after its last request and
    the accepted stock-out total (partial aggregation, so busy products do not
    concentrate in one task)."""
    return (verdicts.filter(F.col("balance_after").isNotNull())
            .groupBy("product_id")
            .agg(F.max_by("balance_after", "seq").alias("final_quantity"),
                 F.sum(F.when(F.col("accepted") & (F.col("action") == "stock_out"),
                              F.col("quantity").cast("bigint")).otherwise(F.lit(0).cast("bigint")))
                 .alias("accepted_out"),
                 F.max(F.col("accepted").cast("int")).alias("_changed")))


def request_ledger_rows(verdicts: DataFrame, requests: DataFrame) -> DataFrame:
    """Ledger rows (without id) for accepted requests, with the request's details.

    Empty notes become Stock added or Stock removed; a receipt without a
    price takes the catalogue price; an issue carries no price.
    """
    accepted = verdicts.filter("accepted").select("seq", "catalogue_price")
    details = distinct_requests(requests).select(
        "seq", "user_id", "product_id", "action", "quantity", "notes", "contact_person",
        "price_per_unit", "date", "created_at")
    rows = accepted.join(details, "seq")
    is_in = F.col("action") == "stock_in"
    notes = F.when(F.col("notes").isNull() | (F.col("notes") == ""),
                   F.when(is_in, F.lit(STOCK_ADDED)).otherwise(F.lit(STOCK_REMOVED))).otherwise(F.col("notes"))
    price = F.when(is_in, F.coalesce("price_per_unit", "catalogue_price")).otherwise(
        F.lit(None).cast("decimal(10,2)"))
    return rows.select("seq", "user_id", "product_id", "action", "quantity", notes.alias("notes"),
                       "contact_person", price.cast("decimal(10,2)").alias("price_per_unit"),
                       "date", "created_at")


def products_after(verdicts: DataFrame, products: DataFrame, as_of: dt.datetime,
                   unlimited: bool = False) -> DataFrame:
    """The products table with final balances; touched rows get ``updated_at = as_of``.

    ``quantity`` keeps its type, which the guard's limit protects; verdicts
    judged without a limit (``unlimited``) need BIGINT.
    """
    kept = "bigint" if unlimited else products.schema["quantity"].dataType
    finals = final_balances(verdicts).filter("_changed = 1").select(
        F.col("product_id").alias("id"), "final_quantity")
    joined = products.join(finals, "id", "left")
    changed = F.col("final_quantity").isNotNull()
    return joined.select(
        *[F.coalesce("final_quantity", F.col("quantity").cast("bigint")).cast(kept).alias("quantity")
          if c == "quantity" else
          F.when(changed, F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at")
          if c == "updated_at" else F.col(c)
          for c in products.columns])


def validate_adjustments(adjustments: DataFrame, products: DataFrame) -> DataFrame:
    """Each request judged alone against the stored quantity; nothing applied."""
    req = distinct_requests(adjustments)
    stock = products.select(F.col("id").alias("product_id"), F.col("quantity").alias("_stock"),
                            F.lit(True).alias("_known"))
    joined = req.join(stock, "product_id", "left")
    q = F.col("quantity")
    out = F.col("action") == "stock_out"
    reason = (F.when(F.col("user_id").isNull(), "missing_actor")
              .when(F.col("_known").isNull(), "unknown_product")
              .when(~F.col("action").isin(*MOVES), "invalid_action")
              .when(q.isNull() | (q <= 0), "invalid_quantity")
              .when(out & (q > F.col("_stock")), "insufficient_stock")
              .when(is_blank(F.col("contact_person")), "missing_contact"))
    moved = F.when(out, F.col("_stock").cast("bigint") - q).otherwise(F.col("_stock").cast("bigint") + q)
    return joined.select("seq", "product_id", reason.isNull().alias("accepted"), reason.alias("reason"),
                         F.when(reason.isNull(), moved).alias("new_quantity"))


VALIDATE_ADJUSTMENTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM adjustments),
j AS (
  SELECT r.seq, r.product_id, r.quantity, r.action, p.quantity AS stock,
    CASE WHEN r.user_id IS NULL THEN 'missing_actor'
         WHEN p.id IS NULL THEN 'unknown_product'
         WHEN r.action NOT IN ('stock_in', 'stock_out') THEN 'invalid_action'
         WHEN r.quantity IS NULL OR r.quantity <= 0 THEN 'invalid_quantity'
         WHEN r.action = 'stock_out' AND r.quantity > p.quantity THEN 'insufficient_stock'
         WHEN r.contact_person IS NULL
              OR regexp_matches(r.contact_person, '^[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]*$')
              THEN 'missing_contact' END AS reason
  FROM r LEFT JOIN products p ON p.id = r.product_id)
SELECT seq, product_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN
         CASE WHEN action = 'stock_out' THEN stock - quantity ELSE stock + quantity END END::BIGINT AS new_quantity
FROM j
"""


def adjustment_preview(adjustments: DataFrame, products: DataFrame) -> DataFrame:
    """Resulting stock, low-stock warning and receipt cost of each well-formed request."""
    req = distinct_requests(adjustments).filter(F.col("action").isin(*MOVES) & (F.col("quantity") > 0))
    prods = products.select(F.col("id").alias("product_id"), F.col("quantity").alias("_stock"),
                            "min_stock", F.col("price").alias("_price"))
    joined = req.join(prods, "product_id", "inner")
    is_in = F.col("action") == "stock_in"
    q = F.col("quantity").cast("bigint")
    result = F.when(is_in, F.col("_stock") + q).otherwise(F.col("_stock") - q)
    unit = F.coalesce("price_per_unit", "_price")
    cost = F.when(is_in & (unit != 0), (unit * F.col("quantity").cast("decimal(10,0)")).cast("decimal(21,2)"))
    return joined.select("seq", "product_id", result.alias("resulting_stock"),
                         (result <= F.col("min_stock")).alias("low_warning"), cost.alias("total_cost"))


ADJUSTMENT_PREVIEW_SQL = """
WITH r AS (SELECT DISTINCT * FROM adjustments)
SELECT r.seq, r.product_id,
       CASE WHEN r.action = 'stock_in' THEN p.quantity + r.quantity ELSE p.quantity - r.quantity END::BIGINT AS resulting_stock,
       CASE WHEN r.action = 'stock_in' THEN p.quantity + r.quantity ELSE p.quantity - r.quantity END <= p.min_stock AS low_warning,
       CASE WHEN r.action = 'stock_in' AND coalesce(r.price_per_unit, p.price) <> 0
            THEN CAST(coalesce(r.price_per_unit, p.price) * r.quantity AS DECIMAL(21,2)) END AS total_cost
FROM r JOIN products p ON p.id = r.product_id
WHERE r.action IN ('stock_in', 'stock_out') AND r.quantity > 0
"""


def stock_in(adjustments: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted receipts as ledger rows.  Receipts never depend on the balance,
    so this is a plain join and filter."""
    req = distinct_requests(adjustments.filter(F.col("action") == "stock_in"))
    prices = products.select(F.col("id").alias("product_id"), F.col("price").alias("_price"))
    ok = (F.col("user_id").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") > 0)
          & ~is_blank(F.col("contact_person")))
    rows = req.join(prices, "product_id", "inner").filter(ok)
    notes = F.when(F.col("notes").isNull() | (F.col("notes") == ""), F.lit(STOCK_ADDED)).otherwise(F.col("notes"))
    return rows.select("seq", "product_id", "user_id", "quantity", notes.alias("notes"), "contact_person",
                       F.coalesce("price_per_unit", "_price").alias("price_per_unit"), "date")


STOCK_IN_SQL = """
WITH r AS (SELECT DISTINCT * FROM adjustments WHERE action = 'stock_in')
SELECT r.seq, r.product_id, r.user_id, r.quantity,
       CASE WHEN r.notes IS NULL OR r.notes = '' THEN 'Stock added' ELSE r.notes END AS notes,
       r.contact_person, coalesce(r.price_per_unit, p.price) AS price_per_unit, r.date
FROM r JOIN products p ON p.id = r.product_id
WHERE r.user_id IS NOT NULL AND r.quantity > 0 AND r.contact_person IS NOT NULL
  AND NOT regexp_matches(r.contact_person, '^[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]*$')
"""


def stock_out(adjustments: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted issues as ledger rows with the balance after each."""
    outs = adjustments.filter(F.col("action") == "stock_out")
    verdicts = judge_in_order(outs, products, moves=("stock_out",)).filter("accepted")
    details = distinct_requests(outs).select("seq", "user_id", "notes", "contact_person", "date")
    notes = F.when(F.col("notes").isNull() | (F.col("notes") == ""), F.lit(STOCK_REMOVED)).otherwise(F.col("notes"))
    return verdicts.join(details, "seq").select(
        "seq", "product_id", "user_id", "quantity", notes.alias("notes"), "contact_person", "date",
        "balance_after")


def replenishment_after_batch(adjustments: DataFrame, products: DataFrame) -> DataFrame:
    """Products ending at or below their minimum after the batch is applied."""
    finals = final_balances(judge_in_order(adjustments, products))
    joined = products.select(F.col("id").alias("product_id"), "name", "quantity", "min_stock").join(
        finals, "product_id", "left")
    final_q = F.coalesce(F.col("final_quantity"), F.col("quantity").cast("bigint"))
    return (joined.withColumn("final_quantity", final_q)
            .filter(F.col("final_quantity") <= F.col("min_stock"))
            .select("product_id", "name", "final_quantity", "min_stock",
                    (F.col("min_stock").cast("bigint") - F.col("final_quantity")).alias("shortfall"),
                    F.coalesce("accepted_out", F.lit(0).cast("bigint")).alias("accepted_out")))


def append_history(adjustments: DataFrame, history: DataFrame, products: DataFrame,
                   max_history_id: int | Column) -> DataFrame:
    """Checked ledger entries; accepted ones get ids above ``max_history_id`` in seq order."""
    req = distinct_requests(adjustments)
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    joined = req.join(known, "product_id", "left")
    reason = (F.when(F.col("user_id").isNull(), "missing_actor")
              .when(~F.coalesce(F.col("action").isin(*LEDGER_ACTIONS), F.lit(False)), "invalid_action")
              .when(F.col("_known").isNull(), "unknown_product")
              .when(F.col("quantity").isNull(), "missing_quantity"))
    judged = joined.select("seq", "product_id", "action", "quantity", "created_at", reason.alias("reason"))
    new_id = F.when(F.col("reason").isNull(), id_by_seq(max_history_id, min_of(adjustments, "seq")))
    return judged.withColumn("id", new_id).select(
        "seq", F.col("reason").isNull().alias("accepted"), "reason", "id", "product_id", "action",
        "quantity", "created_at")


APPEND_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM adjustments),
j AS (
  SELECT r.*, CASE WHEN r.user_id IS NULL THEN 'missing_actor'
                   WHEN r.action NOT IN ('created', 'stock_in', 'stock_out', 'deleted', 'updated') THEN 'invalid_action'
                   WHEN p.id IS NULL THEN 'unknown_product'
                   WHEN r.quantity IS NULL THEN 'missing_quantity' END AS reason
  FROM r LEFT JOIN products p ON p.id = r.product_id)
SELECT seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(id) FROM history) + seq - (SELECT min(seq) FROM r) + 1 END AS id,
       product_id, action, quantity, created_at
FROM j
"""


def history_with_new_rows(history: DataFrame, new_rows: DataFrame, max_history_id: int | Column,
                          first_seq: int | Column) -> DataFrame:
    """The ledger with new rows appended, ids above every existing id in seq order."""
    numbered = new_rows.withColumn("id", id_by_seq(max_history_id, first_seq))
    cols = ("id", "user_id", "product_id", "action", "quantity", "notes", "contact_person",
            "price_per_unit", "date", "created_at")
    return history.select(*cols).unionByName(numbered.select(*cols))


def month_of(ts: Column) -> Column:
    """The ledger's layout key: month of created_at as yyyy-MM."""
    return F.date_format(ts, "yyyy-MM")


_BLANK_SQL = ("regexp_matches({c}, '^[\\s\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}"
              "\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{FEFF}}]*$')")


def _walk_sql(where: str, moves: str) -> str:
    blank = _BLANK_SQL.format(c="k.contact_person")
    return f"""
WITH RECURSIVE r AS (SELECT DISTINCT * FROM adjustments WHERE {where}),
k AS (
  SELECT r.*, p.quantity AS opening, p.price AS catalogue_price, p.id IS NOT NULL AS known,
         row_number() OVER (PARTITION BY r.product_id ORDER BY r.seq) AS rn
  FROM r LEFT JOIN products p ON p.id = r.product_id),
walk AS (
  SELECT product_id, 0::BIGINT AS rn, NULL::BIGINT AS seq, NULL::VARCHAR AS reason,
         max(opening)::BIGINT AS bal
  FROM k GROUP BY product_id
  UNION ALL
  SELECT k.product_id, k.rn, k.seq, s.reason,
         CASE WHEN s.reason IS NULL THEN
           CASE WHEN k.action = 'stock_out' THEN w.bal - k.quantity ELSE w.bal + k.quantity END
         ELSE w.bal END
  FROM walk w JOIN k ON k.product_id = w.product_id AND k.rn = w.rn + 1,
  LATERAL (SELECT CASE WHEN k.user_id IS NULL THEN 'missing_actor'
                       WHEN NOT k.known THEN 'unknown_product'
                       WHEN k.action NOT IN ({moves}) THEN 'invalid_action'
                       WHEN k.quantity IS NULL OR k.quantity <= 0 THEN 'invalid_quantity'
                       WHEN k.action = 'stock_out' AND k.quantity > w.bal THEN 'insufficient_stock'
                       WHEN k.contact_person IS NULL OR {blank} THEN 'missing_contact'
                       WHEN k.action = 'stock_in' AND w.bal + k.quantity > 2147483647
                         THEN 'quantity_overflow' END AS reason) s)
SELECT w.seq, w.product_id, k.action, k.quantity, w.reason IS NULL AS accepted, w.reason,
       w.bal AS balance_after, k.user_id, k.notes, k.contact_person, k.date, k.price_per_unit,
       k.catalogue_price, k.created_at
FROM walk w JOIN k ON k.seq = w.seq
WHERE w.rn > 0
"""


APPLY_ADJUSTMENTS_SQL = f"""
SELECT seq, product_id, action, quantity, accepted, reason, balance_after
FROM ({_walk_sql("TRUE", "'stock_in', 'stock_out'")})
"""

STOCK_OUT_SQL = f"""
SELECT seq, product_id, user_id, quantity,
       CASE WHEN notes IS NULL OR notes = '' THEN 'Stock removed' ELSE notes END AS notes,
       contact_person, date, balance_after
FROM ({_walk_sql("action = 'stock_out'", "'stock_out'")})
WHERE accepted
"""

REPLENISHMENT_AFTER_BATCH_SQL = f"""
WITH v AS ({_walk_sql("TRUE", "'stock_in', 'stock_out'")}),
f AS (
  SELECT product_id, arg_max(balance_after, seq) AS final_quantity,
         sum(CASE WHEN accepted AND action = 'stock_out' THEN quantity ELSE 0 END)::BIGINT AS accepted_out
  FROM v WHERE balance_after IS NOT NULL GROUP BY product_id)
SELECT p.id AS product_id, p.name, coalesce(f.final_quantity, p.quantity)::BIGINT AS final_quantity,
       p.min_stock, (p.min_stock - coalesce(f.final_quantity, p.quantity))::BIGINT AS shortfall,
       coalesce(f.accepted_out, 0)::BIGINT AS accepted_out
FROM products p LEFT JOIN f ON f.product_id = p.id
WHERE coalesce(f.final_quantity, p.quantity) <= p.min_stock
"""

# The accepted requests as ledger entries.
APPENDED_ENTRIES_SQL = f"""
SELECT seq, (SELECT max(id) FROM history) + seq + 1 AS id, user_id, product_id, action, quantity,
       CASE WHEN notes IS NULL OR notes = '' THEN
         CASE WHEN action = 'stock_in' THEN 'Stock added' ELSE 'Stock removed' END ELSE notes END AS notes,
       contact_person,
       CASE WHEN action = 'stock_in' THEN coalesce(price_per_unit, catalogue_price) END AS price_per_unit,
       date, created_at
FROM ({_walk_sql("TRUE", "'stock_in', 'stock_out'")}) WHERE accepted
"""

WRITE_TABLES_SQL = f"""
WITH v AS ({_walk_sql("TRUE", "'stock_in', 'stock_out'")})
SELECT id, user_id, product_id, action, quantity, notes, contact_person, price_per_unit, date, created_at
FROM history
UNION ALL
SELECT (SELECT max(id) FROM history) + seq - (SELECT min(seq) FROM adjustments) + 1 AS id, user_id, product_id, action,
       quantity,
       CASE WHEN notes IS NULL OR notes = '' THEN
         CASE WHEN action = 'stock_in' THEN 'Stock added' ELSE 'Stock removed' END ELSE notes END AS notes,
       contact_person,
       CASE WHEN action = 'stock_in' THEN coalesce(price_per_unit, catalogue_price) END AS price_per_unit,
       date, created_at
FROM v WHERE accepted
"""
