"""Identifier assignment for new rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordering import ID_SPAN, Order, with_position


def next_ids(df: DataFrame, order: str, above: int | Column, name: str = "id") -> DataFrame:
    """Number rows ``above + 1, above + 2, ...`` following the whole numbers in column ``order``.

    ``above`` is a number or a scalar column such as :func:`max_of`.  Ids are
    dense, unique and rise with the order; reruns on the same input give the
    same ids.
    """
    span = F.coalesce(F.floor(F.col(order) / ID_SPAN), F.lit(-1 << 62))
    positioned = with_position(df, Order([F.col(order)], [span]), "_new_pos")
    return positioned.withColumn(name, F.col("_new_pos") + F.lit(above)).drop("_new_pos")


def next_ids_by_group(df: DataFrame, group: str, order: str, above: int | Column, name: str = "id") -> DataFrame:
    """Number rows ``above + 1, above + 2, ...`` by (group, order), without sorting all rows.

    For groups that fit a task, such as the records of one file: a row's id is
    the number of rows in earlier groups plus its place in its own.  Only the
    groups' counts, one narrow row each, are put in one order.  Null is a
    group of its own and comes first.
    """
    sizes = df.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_group", (F.sum("_n").over(Window.orderBy("_group")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group).orderBy(order))
    return (df.withColumn("_place", place).join(offsets, F.col(group).eqNullSafe(F.col("_group")))
            .withColumn(name, F.col("_before") + F.col("_place") + F.lit(above))
            .drop("_group", "_before", "_place"))


def max_of(df: DataFrame, column: str) -> Column:
    """Largest value of an integer column (0 for an empty table), as a scalar subquery."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def min_of(df: DataFrame, column: str) -> Column:
    """Smallest value of an integer column (0 for an empty table), as a scalar subquery."""
    return df.agg(F.coalesce(F.min(column), F.lit(0)).cast("bigint")).scalar()


def id_by_seq(above: int | Column, first_seq: int | Column) -> Column:
    """An id above ``above`` that rises with the row's unique ``seq``, without sorting any rows.

    ``first_seq`` is the smallest seq of the whole batch; refused rows leave gaps.
    """
    return F.col("seq") - F.lit(first_seq) + F.lit(above) + F.lit(1)


def uuid_from(*parts: Column, namespace: str) -> Column:
    """A UUID-shaped id derived from a namespace and key columns.

    Deterministic, so a rerun yields the same ids; SHA-256 makes clashes with
    existing random ids practically impossible.
    """
    digest = F.sha2(F.concat_ws("\u0001", F.lit(namespace), *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.substring(digest, 17, 4), F.substring(digest, 21, 12))
