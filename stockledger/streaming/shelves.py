"""Stream state for products, kept by the shelf.

Spark calls a stateful processor once per key and fetches and stores each
key's state on its own, which costs far more than a product's few numbers.
Products of neighbouring ids therefore share a key: a shelf holds at most 4096,
so its state stays small and the number of shelves grows with the catalogue.
"""

from __future__ import annotations

from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ValueState

from ..session import ship_by_value

SHELF_BITS = 12
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def on_shelves(rows: DataFrame, product: str = "product_id") -> DataFrame:
    """The rows with the ``shelf`` of their product."""
    shelf: Column = F.shiftright(product, SHELF_BITS)
    return rows.withColumn("shelf", shelf)


def prepare_state(spark: SparkSession, *modules: str) -> None:
    """Keep state in RocksDB and let workers run the processors of these modules."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    for module in (__name__, *modules):
        ship_by_value(module)


def whole(column: pd.Series) -> list[int | None]:
    """Whole numbers as Python has them, null as None."""
    return [None if v is pd.NA else int(v) for v in column.astype("Int64")]


def cards_of(state: ValueState) -> dict[int | None, list[Any]]:
    """The values kept for each product of the current shelf."""
    if not state.exists():
        return {}
    products, *columns = state.get()
    return dict(zip(products, map(list, zip(*columns))))


def keep_cards(state: ValueState, cards: dict[int | None, list[Any]]) -> None:
    if cards:
        state.update((list(cards), *map(list, zip(*cards.values()))))
