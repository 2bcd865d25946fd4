"""Dashboard figures kept current while ledger entries stream in.

A stateful processor (``transformWithStateInPandas``) keeps each product's
ledger-implied stock together with its price and minimum, by shelves of
neighbouring products; the catalogue enters once as the initial state of the
first run.  For every product whose
stock moves in a micro-batch it emits how the four figures move: units,
value at catalogue price and the change in the low-stock count.  Ledger rows
of products missing from the catalogue have no state and are ignored.

Each trigger sums those rows into one delta row and appends it, tagged with
the batch id, together with a snapshot of the current figures.  A replayed
batch appends an identical row again; readers keep one row per batch id, so
nothing is ever deleted.  The current figures are the catalogue's base
figures (every product at stock 0) plus all delta rows, and a trigger's work
grows with the shelves it changed, not with the catalogue.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..operators.dashboard import MONEY_SUM, ledger_delta
from ..sources.tables import HISTORY
from .shelves import cards_of, keep_cards, on_shelves, prepare_state, whole

CHANGE_SCHEMA = "product_id long, d_quantity long, d_value decimal(31,2), d_low long"
STATE_SCHEMA = "product array<long>, stock array<long>, price array<decimal(10,2)>, min_stock array<int>"


class StockFigures(StatefulProcessor):
    """Ledger stock of a shelf's catalogue products, emitting figure changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("stock", STATE_SCHEMA)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        cards = cards_of(self.state)
        for product, price, minimum in zip(whole(initialState["product_id"]), initialState["price"],
                                           whole(initialState["min_stock"])):
            cards.setdefault(product, [0, price, minimum])
        keep_cards(self.state, cards)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        moves = Counter()
        for pdf in rows:
            moves.update(pdf.groupby("product_id")["delta"].sum().to_dict())
        cards = cards_of(self.state)
        changes = []
        for product, moved in moves.items():
            if product not in cards or moved == 0:
                continue
            old, price, minimum = cards[product]
            new = cards[product][0] = old + int(moved)
            lower = 0 if minimum is None else int(new <= minimum) - int(old <= minimum)
            changes.append((int(product), int(moved), None if price is None else Decimal(int(moved)) * price, lower))
        if changes:
            keep_cards(self.state, cards)
            yield pd.DataFrame(changes, columns=["product_id", "d_quantity", "d_value", "d_low"])

    def close(self) -> None:
        pass


def stock_changes(ledger_stream: DataFrame, products: DataFrame) -> DataFrame:
    """Per micro-batch, how each moved catalogue product changes the figures."""
    deltas = ledger_stream.select("product_id", ledger_delta(F.col("action"), F.col("quantity")).alias("delta"))
    seed = products.select(F.col("id").alias("product_id"), "price", "min_stock")
    prepare_state(ledger_stream.sparkSession, __name__)
    return on_shelves(deltas).groupBy("shelf").transformWithStateInPandas(
        statefulProcessor=StockFigures(), outputStructType=CHANGE_SCHEMA, outputMode="Append",
        timeMode="None", initialState=on_shelves(seed).groupBy("shelf"))


def figure_deltas(changes: DataFrame) -> DataFrame:
    """One row: how a batch's stock changes move the four figures."""
    return changes.agg(
        F.coalesce(F.sum("d_quantity"), F.lit(0)).cast("bigint").alias("d_quantity"),
        F.coalesce(F.sum("d_value"), F.lit(0)).cast(MONEY_SUM).alias("d_value"),
        F.coalesce(F.sum("d_low"), F.lit(0)).cast("bigint").alias("d_low"))


def base_figures(products: DataFrame) -> DataFrame:
    """The figures before any ledger row: every product at stock 0."""
    return products.agg(
        F.count(F.lit(1)).alias("product_count"),
        F.lit(0).cast("bigint").alias("total_quantity"),
        F.lit(0).cast(MONEY_SUM).alias("total_value"),
        F.count_if(F.col("min_stock") >= 0).alias("low_stock_count"))


def current_figures(products: DataFrame, deltas: DataFrame) -> DataFrame:
    """Base figures plus every delta row written so far."""
    base = base_figures(products)
    moves = deltas.select(F.lit(0).cast("bigint").alias("product_count"),
                          F.col("d_quantity").alias("total_quantity"),
                          F.col("d_value").alias("total_value"),
                          F.col("d_low").alias("low_stock_count"))
    return base.unionByName(moves).agg(
        F.sum("product_count").cast("bigint").alias("product_count"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_value").cast(MONEY_SUM).alias("total_value"),
        F.sum("low_stock_count").cast("bigint").alias("low_stock_count"))


def start_dashboard_stream(spark: SparkSession, ledger_path: str, products: DataFrame, out_path: str,
                           checkpoint_path: str, available_now: bool = True,
                           files_per_trigger: int | None = 1) -> StreamingQuery:
    """Start keeping the figures; delta rows and figure snapshots land under ``out_path``."""
    reader = spark.readStream.schema(HISTORY)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    changes = stock_changes(reader.parquet(ledger_path), products)

    def publish(batch: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        figure_deltas(batch).select(tag, "*").write.mode("append").parquet(f"{out_path}/deltas")
        deltas = read_deltas(batch.sparkSession, out_path)
        current_figures(products, deltas).select(tag, "*").write.mode("append").parquet(f"{out_path}/figures")

    writer = changes.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


DELTA_SCHEMA = "batch_id long, d_quantity long, d_value decimal(31,2), d_low long"


def read_deltas(spark: SparkSession, out_path: str) -> DataFrame:
    """One delta row per committed batch (none before the first batch)."""
    from pyspark.errors import AnalysisException

    try:
        deltas = spark.read.schema(DELTA_SCHEMA).parquet(f"{out_path}/deltas")
    except AnalysisException:
        return spark.createDataFrame([], DELTA_SCHEMA)
    return deltas.dropDuplicates(["batch_id"])


def read_figures(spark: SparkSession, products: DataFrame, out_path: str) -> DataFrame:
    """The figures after everything streamed so far."""
    return current_figures(products, read_deltas(spark, out_path))
