"""Integrity checks: declared column rules and foreign keys.

Each check emits one row per violation; tables are scanned once per rule set
and uniqueness is a partial aggregation on the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stock import LEDGER_ACTIONS

ROLES = ("admin", "user", "super_admin")

# Per table: key column, required columns, and checked enumerations.
TABLE_RULES = {
    "products": ("id", ("id", "user_id", "name", "sku", "quantity", "min_stock", "price",
                        "unit_of_measure"), {}),
    "history": ("id", ("id", "user_id", "product_id", "action", "quantity"), {"action": LEDGER_ACTIONS}),
    "categories": ("id", ("id", "user_id", "name"), {}),
    "locations": ("id", ("id", "user_id", "name"), {}),
    "user_roles": ("user_id", ("user_id", "role"), {"role": ROLES}),
}
# Incoming ledger rows are checked like history rows, keyed by their seq.
INCOMING_RULES = ("seq", ("user_id", "product_id", "action", "quantity"), {"action": LEDGER_ACTIONS})


def _row_violations(df: DataFrame, table: str, key: str, required, enums) -> DataFrame:
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in required]
    checks += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.lit(f"check:{c}"))
               for c, allowed in enums.items()]
    return df.select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col(key).cast("string"), F.lit("NULL")).alias("row_key"),
        F.explode(F.array_compact(F.array(*checks))).alias("rule"))


def _duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    return (df.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1")
            .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                    F.lit(f"unique:{key}").alias("rule")))


def constraint_violations(tables: dict[str, DataFrame], incoming: DataFrame | None = None) -> DataFrame:
    """One row per (table, row key, broken rule)."""
    parts = []
    for table, (key, required, enums) in TABLE_RULES.items():
        if table in tables:
            parts.append(_row_violations(tables[table], table, key, required, enums))
            parts.append(_duplicate_keys(tables[table], table, key))
    if incoming is not None:
        key, required, enums = INCOMING_RULES
        parts.append(_row_violations(incoming, "adjustments", key, required, enums))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def quarantine(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(clean rows, violating rows with their rules) of one table."""
    key, required, enums = TABLE_RULES[table]
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in required]
    rules += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.lit(f"check:{c}"))
              for c, allowed in enums.items()]
    tagged = df.withColumn("_rules", F.array_compact(F.array(*rules)))
    dup = _duplicate_keys(df, table, key).select(F.col("row_key").alias("_dup"))
    tagged = (tagged.join(dup, F.col(key).cast("string") == F.col("_dup"), "left")
              .withColumn("_rules", F.when(F.col("_dup").isNotNull(),
                                           F.array_append("_rules", F.lit(f"unique:{key}")))
                          .otherwise(F.col("_rules"))).drop("_dup"))
    clean = tagged.filter(F.size("_rules") == 0).drop("_rules")
    bad = tagged.filter(F.size("_rules") > 0).withColumnRenamed("_rules", "rules")
    return clean, bad


def _sql_rows(table: str, key: str, required, enums) -> str:
    parts = [f"SELECT '{table}' AS table_name, coalesce(CAST({key} AS VARCHAR), 'NULL') AS row_key, "
             f"'not_null:{c}' AS rule FROM {table} WHERE {c} IS NULL" for c in required]
    for c, allowed in enums.items():
        values = ", ".join(f"'{v}'" for v in allowed)
        parts.append(f"SELECT '{table}', coalesce(CAST({key} AS VARCHAR), 'NULL'), 'check:{c}' "
                     f"FROM {table} WHERE {c} IS NOT NULL AND {c} NOT IN ({values})")
    return "\nUNION\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = "\nUNION\n".join(
    [_sql_rows(t, k, r, e) for t, (k, r, e) in TABLE_RULES.items()]
    + [f"SELECT '{t}', CAST({k} AS VARCHAR), 'unique:{k}' FROM {t} WHERE {k} IS NOT NULL "
       f"GROUP BY {k} HAVING count(*) > 1" for t, (k, _, _) in TABLE_RULES.items()]
    + [_sql_rows("adjustments", *INCOMING_RULES)])

# Foreign keys: child table, child column, child row key, parent table, parent column.
FOREIGN_KEYS = (
    ("user_roles", "user_id", "user_id", "users", "id"),
    ("categories", "user_id", "id", "users", "id"),
    ("locations", "user_id", "id", "users", "id"),
    ("products", "user_id", "id", "users", "id"),
    ("history", "user_id", "id", "users", "id"),
    ("history", "product_id", "id", "products", "id"),
    ("products", "category_id", "id", "categories", "id"),
    ("products", "location_id", "id", "locations", "id"),
)


BITMAP_BITS = 32_768  # size of the bitmaps that Spark builds


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL references without a parent row, over all foreign keys.

    The distinct referenced values are compared with the parents' keys first.
    Rows are then searched for the missing values only: a bitmap of their
    hashes drops nearly all other rows before the join that finds the orphans,
    so a ledger without many broken references is read but not shuffled.
    Referenced products are too many to gather first, so their ids are compared
    row by row.
    """
    refs = None
    by_row = []
    by_child: dict[str, list[tuple[str, str, str, str]]] = {}
    for child, column, child_key, parent, parent_col in FOREIGN_KEYS:
        if parent == "products":
            known = tables[parent].select(F.col(parent_col).alias("_known"))
            rows = tables[child].select(F.col(child_key).alias("_key"), F.col(column).alias("_value")).filter("_value IS NOT NULL")
            by_row.append(rows.join(known, F.col("_value") == F.col("_known"), "left_anti").select(
                F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                F.col("_key").cast("string").alias("child_key"), F.col("_value").cast("string").alias("missing_value")))
        else:
            by_child.setdefault(child, []).append((column, child_key, parent, parent_col))
    for child, keys in by_child.items():
        entries = [F.struct(F.lit(column).alias("child_column"), F.col(child_key).cast("string").alias("child_key"),
                            F.lit(parent).alias("parent_table"), F.col(column).cast("string").alias("value"))
                   for column, child_key, parent, _ in keys]
        part = (tables[child].select(F.explode(F.array(*entries)).alias("r"))
                .select(F.lit(child).alias("child_table"), "r.*").filter(F.col("value").isNotNull()))
        refs = part if refs is None else refs.unionByName(part)
    parents = None
    for parent, parent_col in sorted({(p, c) for keys in by_child.values() for _, _, p, c in keys}):
        part = tables[parent].select(F.lit(parent).alias("parent_table"),
                                     F.col(parent_col).cast("string").alias("value")).filter(F.col("value").isNotNull())
        parents = part if parents is None else parents.unionByName(part)
    reference = ["parent_table", "value"]
    missing = refs.select(*reference).distinct().join(parents, reference, "left_anti")
    bit = F.pmod(F.xxhash64(*reference), F.lit(BITMAP_BITS))
    marks = missing.agg(F.bitmap_construct_agg(bit)).scalar()
    octet = F.conv(F.hex(F.substring(marks, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(octet, (bit % 8).cast("int")) == 1
    orphans = refs.filter(marked).join(parents, reference, "left_anti")
    orphans = orphans.select("child_table", "child_column", "child_key", F.col("value").alias("missing_value"))
    return reduce(DataFrame.unionByName, by_row, orphans)


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{column}' AS child_column, CAST(c.{child_key} AS VARCHAR) AS child_key, "
    f"CAST(c.{column} AS VARCHAR) AS missing_value FROM {child} c "
    f"WHERE c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_col} = c.{column})"
    for child, column, child_key, parent, parent_col in FOREIGN_KEYS)
