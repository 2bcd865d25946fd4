"""Stock moves run live: requests are judged as they arrive and accepted ones become ledger entries once.

Requests and products are both streams, merged by shelves of neighbouring
products.  A stateful processor keeps each product's balance; requests for a
product that hasn't arrived yet wait in its shelf's state and are judged, in
seq order, when it does.  So
new products can be sold minutes after they were added, without a restart.

Judged requests go to Spark's file sink, whose commit log makes the rows of a
micro-batch count exactly once, also after a stop or a replay.  The accepted
ones are ledger entries: their ids follow from their seq and from the newest
entry before the first start, which is written down then.  The ledger so far
is only read.  While the stream is in use, nothing else may append to it.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..functions.text import is_blank
from ..sources.tables import ADJUSTMENTS, PRODUCTS
from .adjustments import LEDGER_COLUMNS, STATE_SCHEMA, STREAM_OUTPUT, judge_rows
from .shelves import cards_of, keep_cards, on_shelves, prepare_state, whole

WAITING = ("seq", "product_id", "user_id", "action", "quantity", "notes", "contact_person", "price_per_unit", "date",
           "created_at", "no_contact")
# Requests that began to wait together are kept as one value, in the Feather format: the state store takes far longer for
# a row than a row takes up.
WAITING_SCHEMA = "requests binary"
# Python sees times as microseconds, which no time zone shifts.
TIMES = ("date", "created_at")
MOVES = STREAM_OUTPUT.replace(" timestamp", " long")


def packed(requests: pd.DataFrame) -> tuple[bytes]:
    """Requests as one value of the state store."""
    buffer = io.BytesIO()
    requests.reset_index(drop=True).to_feather(buffer)
    return (buffer.getvalue(),)


def unpacked(values: Iterator[tuple[bytes]]) -> list[pd.DataFrame]:
    return [pd.read_feather(io.BytesIO(requests)) for requests, in values]


class LiveGuard(StatefulProcessor):
    """The balances of a shelf's products, and the requests that wait for the others."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.guard = handle.getValueState("guard", STATE_SCHEMA)
        self.waiting = handle.getListState("waiting", WAITING_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        arrived, requests = batch[batch["is_product"]], batch.loc[~batch["is_product"], list(WAITING)]
        cards = cards_of(self.guard)
        before = len(cards)
        opening = arrived["quantity"].astype("float64").fillna(0)
        for product, quantity, price in zip(whole(arrived["product_id"]), opening, arrived["price_per_unit"]):
            cards.setdefault(product, [True, int(quantity), None, price])
        if len(cards) > before and self.waiting.exists():
            held = unpacked(self.waiting.get())
            requests = pd.concat([*held, requests] if len(requests) else held, ignore_index=True)
            self.waiting.clear()
        here = requests["product_id"].isin(list(cards))
        verdicts = judge_rows(requests[here], cards)
        keep_cards(self.guard, cards)
        if not here.all():
            self.waiting.appendValue(packed(requests[~here]))
        if len(verdicts):
            yield verdicts.astype(dict.fromkeys(TIMES, "Int64"))

    def close(self) -> None:
        pass


def judged_moves(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Verdicts of two streams: requests, and the products they are for."""
    asked = requests.withColumns({"no_contact": is_blank(F.col("contact_person")), **{t: F.unix_micros(t) for t in TIMES}}).select(
        *WAITING, F.lit(False).alias("is_product"))
    arrived = products.select(F.col("id").alias("product_id"), "quantity", F.col("price").alias("price_per_unit"),
                              F.lit(True).alias("is_product"))
    prepare_state(requests.sparkSession, __name__, judge_rows.__module__)
    both = asked.unionByName(arrived, allowMissingColumns=True).filter("product_id IS NOT NULL")
    moves = on_shelves(both).groupBy("shelf").transformWithStateInPandas(
        statefulProcessor=LiveGuard(), outputStructType=MOVES, outputMode="Append", timeMode="None")
    return moves.withColumns({t: F.timestamp_micros(t) for t in TIMES})


def _newest_entry(spark: SparkSession, history: DataFrame, out_path: str) -> int:
    """The newest id of the ledger before the stream's first start."""
    path = f"{out_path}/newest_before"
    try:
        return spark.read.schema("id long").parquet(path).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    history.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("id")).write.parquet(path)
    return spark.read.schema("id long").parquet(path).first()[0]


def start_ledger_stream(spark: SparkSession, requests_path: str, products_path: str, history: DataFrame, out_path: str,
                        checkpoint_path: str, available_now: bool = True,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Start judging; each start goes on where the last one stopped.  ``seq`` must not be negative."""
    def feed(path: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(path)

    newest = _newest_entry(spark, history, out_path)
    moves = judged_moves(feed(requests_path, ADJUSTMENTS), feed(products_path, PRODUCTS))
    numbered = moves.withColumn("id", F.when(F.col("accepted"), F.col("seq") + newest + 1))
    writer = (numbered.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out_path}/judged").option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _judged(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(f"{STREAM_OUTPUT}, id long").parquet(f"{out_path}/judged")


def appended_entries(spark: SparkSession, out_path: str) -> DataFrame:
    """Ledger entries that the stream has added so far, with their requests' seq."""
    return _judged(spark, out_path).filter("accepted").select("seq", "id", *LEDGER_COLUMNS[1:])


def whole_ledger(spark: SparkSession, history: DataFrame, out_path: str) -> DataFrame:
    """The ledger before the stream and all entries added since."""
    return history.unionByName(appended_entries(spark, out_path).drop("seq"))


def refused_requests(spark: SparkSession, out_path: str) -> DataFrame:
    """Refused requests with their reasons."""
    return _judged(spark, out_path).filter("NOT accepted").drop("id", "accepted")


def waiting_requests(spark: SparkSession, requests_path: str, out_path: str) -> DataFrame:
    """Requests whose product hasn't arrived."""
    return (spark.read.schema(ADJUSTMENTS).parquet(requests_path).dropDuplicates(["seq"])
            .join(_judged(spark, out_path).select("seq"), "seq", "left_anti"))
