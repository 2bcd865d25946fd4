"""Every job on a store whose tables are all empty: nothing fails, totals are
zero and the summaries say so."""

from __future__ import annotations

import decimal
import tempfile

import pytest

from stockledger.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="module")
def empty_store(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(folder, name))
    return folder


def test_streams_on_empty_feed(spark, empty_store):
    from stockledger.plans.reads import store
    from stockledger.streaming import adjustments, dashboard

    s = store(spark, empty_store)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    adjustments.start_adjustment_stream(spark, table_path(empty_store, "adjustments"), s.products,
                                        f"{out}/v", f"{out}/vc").awaitTermination()
    dashboard.start_dashboard_stream(spark, table_path(empty_store, "history"), s.products,
                                     f"{out}/d", f"{out}/dc").awaitTermination()
    assert adjustments.read_verdicts(spark, f"{out}/v").count() == 0
    figures = dashboard.read_figures(spark, s.products, f"{out}/d").first()
    assert (figures.product_count, figures.total_quantity, figures.low_stock_count) == (0, 0, 0)
