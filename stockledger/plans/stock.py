"""Jobs over a store folder: stock requests and ledger appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.ids import max_of, min_of
from ..operators import stock
from .reads import store


def apply_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return stock.apply_adjustments(s.adjustments, s.products)


def validate_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return stock.validate_adjustments(s.adjustments, s.products)


def adjustment_preview(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return stock.adjustment_preview(s.adjustments, s.products)


def stock_in(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return stock.stock_in(s.adjustments, s.products)


def stock_out(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return stock.stock_out(s.adjustments, s.products)


def replenishment_after_batch(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return stock.replenishment_after_batch(s.adjustments, s.products)


def append_history(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return stock.append_history(s.adjustments, s.history, s.products, max_of(s.history, "id"))


def write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after appending the accepted requests of the batch apply."""
    s = store(spark, folder)
    verdicts = stock.judge_in_order(s.adjustments, s.products)
    rows = stock.request_ledger_rows(verdicts, s.adjustments)
    return stock.history_with_new_rows(s.history, rows, max_of(s.history, "id"), min_of(s.adjustments, "seq"))
