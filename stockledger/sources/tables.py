"""Explicit schemas and readers for the store's tables.

Every table is read with its declared schema (no inference), so a scan reads
only the columns a job selects and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()
_STR = T.StringType()
_LONG = T.LongType()
_INT = T.IntegerType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("id", _LONG), ("user_id", _STR), ("name", _STR), ("sku", _STR),
    ("quantity", _INT), ("min_stock", _INT), ("price", MONEY),
    ("category_id", _STR), ("location_id", _STR), ("description", _STR),
    ("brand", _STR), ("specification", _STR), ("unit_of_measure", _STR),
    ("created_at", _TS), ("updated_at", _TS),
)

HISTORY = _schema(
    ("id", _LONG), ("user_id", _STR), ("product_id", _LONG), ("action", _STR),
    ("quantity", _INT), ("notes", _STR), ("contact_person", _STR),
    ("price_per_unit", MONEY), ("date", _TS), ("created_at", _TS),
)

LEGACY_HISTORY = T.StructType(HISTORY.fields + [
    T.StructField("received_by", _STR, True), T.StructField("issued_to", _STR, True),
])

DIMENSION = _schema(("id", _STR), ("user_id", _STR), ("name", _STR), ("created_at", _TS))

USERS = _schema(("id", _STR), ("email", _STR), ("raw_user_meta_data", _STR), ("created_at", _TS))

USER_ROLES = _schema(("user_id", _STR), ("role", _STR), ("created_at", _TS), ("updated_at", _TS))

ADJUSTMENTS = _schema(
    ("seq", _LONG), ("user_id", _STR), ("product_id", _LONG), ("action", _STR),
    ("quantity", _INT), ("notes", _STR), ("contact_person", _STR),
    ("price_per_unit", MONEY), ("date", _TS), ("created_at", _TS),
)

PRODUCT_PATCHES = _schema(
    ("seq", _LONG), ("id", _LONG), ("user_id", _STR), ("name", _STR), ("sku", _STR),
    ("quantity", _INT), ("min_stock", _INT), ("price", MONEY),
    ("category_id", _STR), ("location_id", _STR), ("description", _STR),
    ("brand", _STR), ("specification", _STR), ("unit_of_measure", _STR),
)

ROLE_CHANGES = _schema(
    ("seq", _LONG), ("actor_id", _STR), ("user_id", _STR), ("role", _STR),
    ("requested_at", _TS),
)

CHANGE_REQUESTS = _schema(
    ("seq", _LONG), ("user_id", _STR), ("table_name", _STR), ("operation", _STR),
    ("row_owner", _STR),
)

IMPORT_FILES = _schema(
    ("file_name", _STR), ("uploaded_by", _STR), ("uploaded_at", _TS), ("content", _STR),
)

SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "history": HISTORY,
    "legacy_history": LEGACY_HISTORY,
    "categories": DIMENSION,
    "locations": DIMENSION,
    "users": USERS,
    "user_roles": USER_ROLES,
    "adjustments": ADJUSTMENTS,
    "product_patches": PRODUCT_PATCHES,
    "role_changes": ROLE_CHANGES,
    "change_requests": CHANGE_REQUESTS,
    "import_files": IMPORT_FILES,
}

# The editable product fields of a draft or patch, in form order.
EDITABLE_FIELDS = (
    "name", "sku", "quantity", "min_stock", "price", "category_id", "location_id",
    "description", "brand", "specification", "unit_of_measure",
)


def table_path(folder: str, name: str) -> str:
    """Location of one table: a Parquet file or folder named after it."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one store table with its explicit schema.

    A products table that a batch has published holds 64-bit quantities.
    """
    path, schema = table_path(folder, name), SCHEMAS[name]
    if name == "products" and spark.read.parquet(path).schema["quantity"].dataType == _LONG:
        schema = T.StructType([T.StructField(f.name, _LONG if f.name == "quantity" else f.dataType) for f in schema])
    return spark.read.schema(schema).parquet(path)


class Store:
    """Lazy access to the tables of one store folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
