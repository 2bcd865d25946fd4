"""The dashboard's two lists, kept current while ledger entries and products stream in.

A stateful processor keeps, by shelves of neighbouring products, the stock that
the ledger implies for each and, once the product has arrived, its name,
category and minimum.  Whenever either changes it emits what the change means for the product's category; a product
that moves to another category is taken back from the old one.  Entries that
come before their product are added up and count from its arrival on.

The rows go to Spark's file sink, which keeps those of each micro-batch exactly
once.  A category's figures are the sum of its changes, and a product's line in
the low-stock list is its latest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..operators.dashboard import ledger_delta
from ..sources.tables import HISTORY, PRODUCTS
from .shelves import cards_of, keep_cards, on_shelves, prepare_state, whole

STATE_SCHEMA = ("product array<long>, stock array<long>, version array<long>, known array<boolean>, name array<string>, "
                "category_id array<string>, min_stock array<int>")
CHANGES = ("category_id string, products long, units long, product_id long, version long, name string, stock long, "
           "min_stock int")


def _text(value) -> str | None:
    return None if pd.isna(value) else str(value)


class StockCard(StatefulProcessor):
    """Stock and cards of a shelf's products, emitting what changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("card", STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        moves, arrived = Counter(), {}
        for pdf in rows:
            moves.update(pdf.groupby("product_id")["delta"].sum().to_dict())
            new = pdf[pdf["is_product"]]
            arrived.update(zip(whole(new["product_id"]), zip(map(_text, new["name"]), map(_text, new["category_id"]),
                                                             whole(new["min_stock"]))))
        cards = cards_of(self.state)
        out = []
        for product, moved in moves.items():
            old = cards.get(product, [0, 0, False, None, None, None])
            stock, version, was_known, *card = old
            known, card = (True, [*arrived[product]]) if product in arrived else (was_known, card)
            new = [stock + int(moved), version + 1, known, *card]
            if (new[0], *new[2:]) == (old[0], *old[2:]):
                continue
            cards[product] = new
            if not known:
                continue
            name, category, minimum = card
            line = (int(product), new[1], name, new[0], minimum)
            if was_known and old[4] == category:
                out.append((category, 0, int(moved), *line))
            else:
                out.append((category, 1, new[0], *line))
                if was_known:
                    out.append((old[4], -1, -stock, None, None, None, None, None))
        keep_cards(self.state, cards)
        if out:
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in CHANGES.split(", ")])
            yield frame.astype({"product_id": "Int64", "version": "Int64", "stock": "Int64", "min_stock": "Int32"})

    def close(self) -> None:
        pass


def start_panel_stream(spark: SparkSession, ledger_path: str, products_path: str, out_path: str, checkpoint_path: str,
                       available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start following both feeds; each start goes on where the last one stopped."""
    def feed(path: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(path)

    moves = feed(ledger_path, HISTORY).select("product_id", ledger_delta(F.col("action"), F.col("quantity")).alias("delta"),
                                              F.lit(False).alias("is_product"))
    cards = feed(products_path, PRODUCTS).select(F.col("id").alias("product_id"), F.lit(0).cast("bigint").alias("delta"),
                                                 F.lit(True).alias("is_product"), "name", "category_id", "min_stock")
    prepare_state(spark, __name__)
    changes = on_shelves(moves.unionByName(cards, allowMissingColumns=True)).groupBy("shelf").transformWithStateInPandas(
        statefulProcessor=StockCard(), outputStructType=CHANGES, outputMode="Append", timeMode="None")
    writer = (changes.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_panels(spark: SparkSession, categories: DataFrame, out_path: str) -> DataFrame:
    """Both lists after everything streamed so far."""
    changes = spark.read.schema(CHANGES).parquet(out_path)
    sums = changes.filter("category_id IS NOT NULL").groupBy(F.col("category_id").alias("id")).agg(
        F.sum("products").alias("product_count"), F.sum("units").alias("quantity"))
    none = F.lit(0).cast("bigint")
    by_category = categories.select("id", "name").join(sums, "id", "left").select(
        F.lit("category").alias("panel"), F.col("id").alias("item_id"), "name",
        F.coalesce("product_count", none).alias("product_count"), F.coalesce("quantity", none).alias("quantity"),
        F.lit(None).cast("int").alias("min_stock"))
    latest = changes.filter("product_id IS NOT NULL").groupBy("product_id").agg(
        F.max_by(F.struct("name", "stock", "min_stock"), "version").alias("card"))
    low = latest.filter("card.stock <= card.min_stock").select(
        F.lit("low_stock").alias("panel"), F.col("product_id").cast("string").alias("item_id"), "card.name",
        F.lit(None).cast("bigint").alias("product_count"), F.col("card.stock").alias("quantity"), "card.min_stock")
    return by_category.unionByName(low)
