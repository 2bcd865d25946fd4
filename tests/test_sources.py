"""Table readers: explicit schemas, and column pruning reaching the scan."""

from __future__ import annotations

import pytest

from stockledger.sources.tables import SCHEMAS, Store, read_table


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_tables_read_with_their_declared_schema(spark, sf0001, name):
    df = read_table(spark, sf0001, name)
    assert df.schema == SCHEMAS[name]
    assert df.count() >= 0


def test_store_gives_tables_by_name(spark, sf0001):
    s = Store(spark, sf0001)
    assert s.products.columns == SCHEMAS["products"].fieldNames()
    with pytest.raises(AttributeError):
        s.no_such_table


def test_narrow_selects_read_narrow(spark, sf0001):
    plan = Store(spark, sf0001).history.select("id", "product_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,product_id:bigint>" in plan
