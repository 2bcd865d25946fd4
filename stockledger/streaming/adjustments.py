"""Stock requests judged continuously as they arrive.

The feed is read as a stream with an explicit schema.  A stateful processor
(``transformWithStateInPandas``) keeps ``(known, balance, last_seq, price)`` of
each product in checkpointed RocksDB state, by shelves of neighbouring
products, and judges new requests in seq order with the same rules and reasons
as the batch job.  The catalogue enters once, as the initial state of the first
run, so later triggers never rescan it.  A request at or below ``last_seq``
was already judged (a repeated delivery) and is skipped, so restarts neither
lose nor repeat verdicts.  Entry times, which can run backwards, play no part.

Verdicts go to Spark's Parquet file sink, whose commit log makes every
micro-batch's rows visible exactly once, also after a replay; nothing is ever
deleted.  Each verdict row carries the ledger fields, so the accepted rows
are the ledger rows to append.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..functions.text import is_blank
from ..operators.fold import MAX_STOCK, MOVES
from ..operators.stock import STOCK_ADDED, STOCK_REMOVED
from ..sources.tables import ADJUSTMENTS
from .shelves import cards_of, keep_cards, on_shelves, prepare_state, whole

VERDICT_COLUMNS = ("seq", "product_id", "action", "quantity", "accepted", "reason", "balance_after")
STREAM_OUTPUT = ("seq long, product_id long, action string, quantity int, accepted boolean, "
                 "reason string, balance_after long, user_id string, notes string, "
                 "contact_person string, price_per_unit decimal(10,2), date timestamp, "
                 "created_at timestamp")
STATE_SCHEMA = ("product array<long>, known array<boolean>, balance array<long>, last_seq array<long>, "
                "price array<decimal(10,2)>")


def judge_rows(rows: pd.DataFrame, cards: dict[int | None, list]) -> pd.DataFrame:
    """Verdicts of new requests, judged in seq order against their products' cards.

    A card holds (known, balance, last_seq, price) and is brought up to date.
    """
    rows = rows.sort_values("seq", kind="stable")
    fresh, reasons, balances, prices = [], [], [], []
    columns = (whole(rows["product_id"]), rows["seq"].tolist(), rows["user_id"].isna().tolist(), rows["action"].tolist(),
               rows["quantity"].astype("float64").fillna(0).astype("int64").tolist(), rows["no_contact"].tolist())
    for product, seq, no_actor, action, q, no_contact in zip(*columns):
        card = cards.setdefault(product, [False, 0, None, None])
        known, balance, last_seq, price = card
        fresh.append(last_seq is None or seq > last_seq)
        if not fresh[-1]:
            continue
        reason = None
        if no_actor:
            reason = "missing_actor"
        elif not known:
            reason = "unknown_product"
        elif action not in MOVES:
            reason = "invalid_action"
        elif q <= 0:
            reason = "invalid_quantity"
        elif action == "stock_out" and q > balance:
            reason = "insufficient_stock"
        elif no_contact:
            reason = "missing_contact"
        elif action == "stock_in" and balance + q > MAX_STOCK:
            reason = "quantity_overflow"
        else:
            balance = balance - q if action == "stock_out" else balance + q
        card[1:3] = balance, int(seq)
        reasons.append(reason)
        balances.append(balance if known else None)
        prices.append(price)
    judged = rows[np.array(fresh, dtype=bool)]
    accepted = np.array([r is None for r in reasons], dtype=bool)
    received = (judged["action"] == "stock_in").to_numpy(dtype=bool)
    notes, given = judged["notes"], judged["price_per_unit"]
    unnoted = accepted & (notes.isna() | (notes == "")).to_numpy(dtype=bool)
    unit_price = np.where(given.notna(), given.to_numpy(dtype=object), np.array(prices, dtype=object))
    return pd.DataFrame({
        "seq": judged["seq"].astype("int64"), "product_id": judged["product_id"].astype("Int64"), "action": judged["action"],
        "quantity": judged["quantity"].astype("float64").astype("Int32"), "accepted": accepted,
        "reason": np.array(reasons, dtype=object), "balance_after": pd.array(balances, dtype="Int64"),
        "user_id": judged["user_id"],
        "notes": np.where(unnoted, np.where(received, STOCK_ADDED, STOCK_REMOVED), notes.to_numpy(dtype=object)),
        "contact_person": judged["contact_person"], "price_per_unit": np.where(accepted & received, unit_price, None),
        "date": judged["date"], "created_at": judged["created_at"]})


class StockGuard(StatefulProcessor):
    """Balance guard for a shelf of products; opening balances arrive as initial state."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("guard", STATE_SCHEMA)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        cards = cards_of(self.state)
        opening = initialState["quantity"].astype("Int64").fillna(0)
        for product, quantity, price in zip(whole(initialState["product_id"]), opening, initialState["price"]):
            cards.setdefault(product, [True, int(quantity), None, price])
        keep_cards(self.state, cards)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        cards = cards_of(self.state)
        verdicts = judge_rows(pd.concat(list(rows), ignore_index=True), cards)
        keep_cards(self.state, cards)
        if len(verdicts):
            yield verdicts

    def close(self) -> None:
        pass


def judged_stream(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Verdicts of a streaming request feed (append mode, one row per new seq)."""
    requests = feed.withColumn("no_contact", is_blank(F.col("contact_person")))
    opening = products.select(F.col("id").alias("product_id"), F.col("quantity").cast("bigint").alias("quantity"),
                              "price")
    prepare_state(feed.sparkSession, __name__)
    return on_shelves(requests).groupBy("shelf").transformWithStateInPandas(
        statefulProcessor=StockGuard(), outputStructType=STREAM_OUTPUT, outputMode="Append",
        timeMode="None", initialState=on_shelves(opening).groupBy("shelf"))


def read_feed(spark: SparkSession, feed_path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ADJUSTMENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(feed_path)


LEDGER_COLUMNS = ("seq", "user_id", "product_id", "action", "quantity", "notes", "contact_person",
                  "price_per_unit", "date", "created_at")


def start_adjustment_stream(spark: SparkSession, feed_path: str, products: DataFrame, out_path: str,
                            checkpoint_path: str, available_now: bool = True,
                            files_per_trigger: int | None = 1) -> StreamingQuery:
    """Start judging the feed; judged requests land in ``out_path`` (a file sink)."""
    verdicts = judged_stream(read_feed(spark, feed_path, files_per_trigger), products)
    writer = (verdicts.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _read_sink(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(STREAM_OUTPUT).parquet(out_path)


def read_verdicts(spark: SparkSession, out_path: str) -> DataFrame:
    """All verdicts committed so far by the stream."""
    return _read_sink(spark, out_path).select(*VERDICT_COLUMNS)


def read_ledger_rows(spark: SparkSession, out_path: str) -> DataFrame:
    """Ledger rows of the accepted requests committed so far (without ledger ids)."""
    return _read_sink(spark, out_path).filter("accepted").select(*LEDGER_COLUMNS)
