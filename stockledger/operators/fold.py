"""The stock guard: requests judged per product in arrival order.

A stock-out is accepted only when the balance left by the earlier accepted
requests covers it, so each request depends on every earlier verdict of its
product.  That is not a prefix sum (a refused request leaves the balance
alone), so it runs as one ordered pass per product:

* products (opening balance and price) and requests are unioned and shuffled
  once by product id, then sorted within partitions by (product, kind, seq),
  so every product arrives as one contiguous run, opening row first;
* ``mapInPandas`` walks the runs batch by batch, keeping only the current
  product's balance and last seq, so a busy product streams through in
  constant memory instead of being gathered into one group;
* repeated deliveries of a seq are adjacent after the sort and are skipped.

Everything that does not depend on the balance (actor, action, quantity and
contact checks) is computed by Spark before the pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..session import ship_by_value

VERDICT_SCHEMA = ("seq long, product_id long, action string, quantity int, accepted boolean, "
                  "reason string, balance_after long, catalogue_price decimal(10,2)")

MOVES = ("stock_in", "stock_out")
# Largest stock a product row can hold (its quantity column is a 32-bit INT).
MAX_STOCK = 2_147_483_647


def _fold(max_stock: int | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The pass over sorted runs; ``max_stock`` None lets balances grow without a limit."""
    limit = float("inf") if max_stock is None else max_stock
    return lambda batches: _walk(batches, limit)


def _walk(batches: Iterator[pd.DataFrame], limit: float) -> Iterator[pd.DataFrame]:
    current = None
    known = False
    balance = 0
    price = None
    last_seq = None
    for pdf in batches:
        n = len(pdf)
        pid = pdf["product_id"].tolist()
        kind = pdf["_kind"].tolist()
        seq = pdf["seq"].tolist()
        qty = pdf["quantity"].astype("float64").fillna(0).astype("int64").tolist()
        opening = pdf["_opening"].astype("float64").fillna(0).astype("int64").tolist()
        prices = pdf["_price"].tolist()
        no_actor = pdf["_no_actor"].tolist()
        bad_action = pdf["_bad_action"].tolist()
        bad_qty = pdf["_bad_qty"].tolist()
        no_contact = pdf["_no_contact"].tolist()
        is_out = pdf["_is_out"].tolist()
        keep = [False] * n
        accepted = [False] * n
        reasons = [None] * n
        balances = [None] * n
        row_prices = [None] * n
        for i in range(n):
            p = pid[i]
            if p != current:
                current, known, balance, price, last_seq = p, False, 0, None, None
            if kind[i] == 0:
                known, balance, price = True, opening[i], prices[i]
                continue
            s = seq[i]
            if s == last_seq:
                continue
            last_seq = s
            keep[i] = True
            if no_actor[i]:
                reasons[i] = "missing_actor"
            elif not known:
                reasons[i] = "unknown_product"
                continue
            elif bad_action[i]:
                reasons[i] = "invalid_action"
            elif bad_qty[i]:
                reasons[i] = "invalid_quantity"
            elif is_out[i] and qty[i] > balance:
                reasons[i] = "insufficient_stock"
            elif no_contact[i]:
                reasons[i] = "missing_contact"
            elif not is_out[i] and balance + qty[i] > limit:
                reasons[i] = "quantity_overflow"
            else:
                balance = balance - qty[i] if is_out[i] else balance + qty[i]
                accepted[i] = True
            if known:
                balances[i] = balance
                row_prices[i] = price
        mask = np.array(keep, dtype=bool)
        if not mask.any():
            continue
        out = pdf.loc[mask, ["seq", "product_id", "action"]].copy()
        out["quantity"] = pdf.loc[mask, "quantity"].astype("float64").astype("Int32")
        out["accepted"] = np.array(accepted, dtype=bool)[mask]
        out["reason"] = np.array(reasons, dtype=object)[mask]
        out["balance_after"] = pd.array(np.array(balances, dtype=object)[mask], dtype="Int64")
        out["catalogue_price"] = np.array(row_prices, dtype=object)[mask]
        yield out


def judge_in_order(requests: DataFrame, products: DataFrame,
                   moves: Sequence[str] = MOVES, max_stock: int | None = MAX_STOCK) -> DataFrame:
    """One verdict per distinct seq, judged per product in seq order.

    Reasons, first failing rule wins: missing_actor, unknown_product,
    invalid_action (not one of ``moves``, exact), invalid_quantity,
    insufficient_stock, missing_contact, and quantity_overflow for a receipt
    that would lift the balance above ``max_stock``.  ``balance_after`` is the
    product's balance after the request is judged (NULL for unknown products).
    """
    req = requests.select(
        "product_id", F.lit(1).alias("_kind"), "seq", "action", "quantity",
        F.lit(None).cast("bigint").alias("_opening"),
        F.lit(None).cast("decimal(10,2)").alias("_price"),
        F.col("user_id").isNull().alias("_no_actor"),
        F.coalesce(~F.col("action").isin(*moves), F.lit(True)).alias("_bad_action"),
        F.coalesce(F.col("quantity") <= 0, F.lit(True)).alias("_bad_qty"),
        is_blank(F.col("contact_person")).alias("_no_contact"),
        F.coalesce(F.col("action") == "stock_out", F.lit(False)).alias("_is_out"))
    opening = products.select(
        F.col("id").alias("product_id"), F.lit(0).alias("_kind"), F.lit(-1).cast("bigint").alias("seq"),
        F.lit(None).cast("string").alias("action"), F.lit(None).cast("int").alias("quantity"),
        F.col("quantity").cast("bigint").alias("_opening"), F.col("price").alias("_price"),
        F.lit(False).alias("_no_actor"), F.lit(False).alias("_bad_action"),
        F.lit(False).alias("_bad_qty"), F.lit(False).alias("_no_contact"), F.lit(False).alias("_is_out"))
    runs = (req.unionByName(opening)
            .repartition("product_id")
            .sortWithinPartitions("product_id", "_kind", "seq"))
    ship_by_value(__name__)
    return runs.mapInPandas(_fold(max_stock), VERDICT_SCHEMA)
