"""Jobs over a store folder: catalogue, dashboard and ledger reads.

Each job takes a session and the folder holding the store's tables, applies
its default parameters and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog, classes, costing, dashboard, ledger, moments, reports
from ..session import prepare
from ..sources.tables import Store


def store(spark: SparkSession, folder: str) -> Store:
    prepare(spark)
    return Store(spark, folder)


def scan_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.scan_products(store(spark, folder).products)


def list_categories(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.list_dimension(store(spark, folder).categories)


def list_locations(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.list_dimension(store(spark, folder).locations)


def filter_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    chosen = catalog.busiest_category(s.products, s.categories)
    return catalog.filter_by_category(s.products, chosen)


def search_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.search_products(store(spark, folder).products)


def count_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.count_products(store(spark, folder).products)


def page_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.page_products(store(spark, folder).products)


def product_listing(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return catalog.product_listing(s.products, s.categories, s.locations)


def product_detail(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return catalog.product_detail(s.products, s.categories, s.locations)


def low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.low_stock_alerts(store(spark, folder).products)


def category_usage(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return catalog.dimension_usage(s.categories, s.products, "category_id")


def location_usage(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return catalog.dimension_usage(s.locations, s.products, "location_id")


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.validate_products(store(spark, folder).products)


def total_value(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.total_value(store(spark, folder).products)


def total_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.total_quantity(store(spark, folder).products)


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_kpis(store(spark, folder).products)


def stock_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return dashboard.stock_by_category(s.categories, s.products)


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return dashboard.stock_reconciliation(s.products, s.history)


def scan_history(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.scan_history(store(spark, folder).history)


def history_product_names(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return ledger.history_product_names(s.history, s.products)


def history_enriched(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return ledger.history_enriched(s.history, s.products, s.categories)


def search_history(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return ledger.search_history(s.history, s.products, s.categories)


def count_history(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return ledger.count_history(s.history, s.products, s.categories)


def page_history(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return ledger.page_history(s.history, s.products, s.categories)


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.product_history(store(spark, folder).history)


def running_stock_level(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return ledger.running_stock_level(s.history, s.products)


def history_report(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return ledger.history_report(s.history, s.products)


def product_ledger_report(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.product_ledger_report(store(spark, folder).history)


def label_payloads(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return ledger.label_payloads(s.history, s.products)


def page_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return ledger.page_summary(s.products, s.history)


def ledger_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ledger_by_month(store(spark, folder).history)


def dead_stock(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return reports.dead_stock(s.products, s.history, dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))


def contact_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contact_activity(store(spark, folder).history)


def price_drift(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return reports.price_drift(s.history, s.products)


def fifo_cost_layers(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return costing.fifo_cost_layers(s.history, s.products)


def reorder_forecast(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return reports.reorder_forecast(s.products, s.history, dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))


def abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return classes.abc_classes(s.products, s.history, dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))


def suggest_categories(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return classes.suggest_categories(s.products, s.categories)


def low_stock_periods(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return moments.low_stock_periods(s.history, s.products)


def stock_at_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Stock of each product at the business dates of its own ledger entries."""
    history = store(spark, folder).history
    questions = history.filter("date IS NOT NULL").select("product_id", F.col("date").alias("asked_at")).distinct()
    return moments.stock_at_moments(questions, moments.stock_moves(history))
