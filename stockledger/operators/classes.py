"""Sorting products: ABC classes by value issued, and likely categories for those without one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.carry import in_ranges, with_running_sums
from ..functions.text import WS_CLASS
from .dashboard import MONEY_SUM, stock_value


def abc_classes(products: DataFrame, history: DataFrame, as_of: dt.datetime, days: int = 365, a: int = 80,
                b: int = 95) -> DataFrame:
    """Products by value issued in the last ``days`` days, with the class that their place in it gives.

    The products before an A make up less than ``a`` percent of all value
    issued, those before a B less than ``b``.
    """
    end, start = (F.lit(t).cast("timestamp") for t in (as_of, as_of - dt.timedelta(days=days)))
    issued = (history.filter((F.col("action") == "stock_out") & (F.col("quantity") > 0)
                             & (F.col("created_at") >= start) & (F.col("created_at") < end))
              .groupBy("product_id").agg(F.sum("quantity").alias("_units")))
    value = F.coalesce(stock_value(F.col("_units"), F.col("price")), F.lit(0)).cast(MONEY_SUM)
    valued = products.select(F.col("id").alias("product_id"), "price").join(issued, "product_id", "left").select(
        "product_id", value.alias("issued_value"))
    ranges = in_ranges(valued, F.col("issued_value").desc(), F.col("product_id").asc())
    placed = with_running_sums(ranges, [], [F.col("range")], [F.col("issued_value").desc(), F.col("product_id").asc()],
                               {"pos": F.lit(1), "upto": F.col("issued_value")})
    whole = ranges.agg(F.coalesce(F.sum(F.when(F.col("issued_value") > 0, F.col("issued_value"))), F.lit(0))).scalar()
    before = (F.col("upto") - F.col("issued_value")) * 100
    letter = (F.when(F.col("issued_value") <= 0, "C").when(before < whole * a, "A").when(before < whole * b, "B").otherwise("C"))
    return placed.select("product_id", "issued_value", F.col("pos").cast("bigint").alias("pos"), letter.alias("abc_class"))


ABC_CLASSES_SQL = """
WITH o AS (
  SELECT product_id, sum(quantity) AS units FROM history
  WHERE action = 'stock_out' AND quantity > 0 AND timezone('UTC', created_at) < TIMESTAMP '2026-07-01'
    AND timezone('UTC', created_at) >= TIMESTAMP '2026-07-01' - INTERVAL 365 DAY
  GROUP BY product_id),
v AS (SELECT p.id, coalesce(o.units * p.price, 0)::DECIMAL(31,2) AS value FROM products p LEFT JOIN o ON o.product_id = p.id),
r AS (SELECT *, row_number() OVER w AS pos, sum(value) OVER w - value AS before,
             (SELECT sum(value) FROM v WHERE value > 0) AS whole
      FROM v WINDOW w AS (ORDER BY value DESC, id ROWS UNBOUNDED PRECEDING))
SELECT id AS product_id, value AS issued_value, pos,
       CASE WHEN value <= 0 THEN 'C' WHEN before * 100 < whole * 80 THEN 'A' WHEN before * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""


def _words(rows: DataFrame, *kept: str) -> DataFrame:
    """One row per word of each product's name."""
    words = F.filter(F.split(F.lower("name"), f"{WS_CLASS}+"), lambda w: w != "")
    return rows.select(*kept, F.explode(words).alias("word"))


def likely_categories(examples: DataFrame, others: DataFrame) -> DataFrame:
    """The likeliest category of each of ``others`` (id, name), learnt from ``examples`` (category_id, name).

    Naive Bayes over the words of names.  A category gains on the others only
    by words that its examples have, so names meet just those categories by
    word; what a category loses for each known word depends on its size alone.
    """
    words = _words(examples, "category_id")
    counts = words.groupBy("category_id", "word").agg(F.count(F.lit(1)).alias("n"))
    distinct = counts.agg(F.count_distinct("word")).scalar()
    everyone = Window.partitionBy()  # one row per category
    sizes = counts.groupBy("category_id").agg(F.sum("n").alias("m"))
    prior = (examples.groupBy("category_id").agg(F.count(F.lit(1)).alias("c")).join(sizes, "category_id", "left")
             .select("category_id", F.ln(F.col("c") / F.sum("c").over(everyone)).alias("prior"),
                     F.ln(F.coalesce("m", F.lit(0)) + distinct).alias("loss")))
    asked = _words(others, "id").join(counts.select("word").distinct(), "word")
    known = asked.groupBy("id").agg(F.count(F.lit(1)).alias("k"))
    gains = (asked.join(counts, "word").groupBy("id", "category_id").agg(F.sum(F.ln(F.col("n") + 1)).alias("gain")))
    choices = prior.agg(F.collect_list(F.struct("category_id", "prior", "loss"))).scalar()  # as many as categories
    pairs = (others.select("id").join(known, "id", "left").select("id", "k", F.explode(choices).alias("c"))
             .select("id", "k", "c.*").join(gains, ["id", "category_id"], "left"))
    k = F.coalesce("k", F.lit(0))
    score = F.col("prior") + F.coalesce("gain", F.lit(0.0)) - F.when(k > 0, k * F.col("loss")).otherwise(0.0)
    best = pairs.groupBy("id").agg(F.max(F.struct(score.alias("score"), "category_id")).alias("best"))
    return best.select(F.col("id").alias("product_id"), "best.category_id", "best.score")


def _examples(products: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    real = categories.select(F.col("id").alias("category_id"))
    return products.join(real, "category_id", "left_semi"), products.join(real, "category_id", "left_anti")


def suggest_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """A category for every product that has none, or one that no longer exists, from the names of the others."""
    examples, others = _examples(products, categories)
    return likely_categories(examples.select("category_id", "name"), others.select("id", "name"))


def suggestion_accuracy(products: DataFrame, categories: DataFrame, tenths: int = 1) -> DataFrame:
    """How often suggestions are right for so many tenths of the examples, held out from learning."""
    examples = _examples(products, categories)[0].withColumn("_held", F.pmod(F.xxhash64("id"), F.lit(10)) < tenths)
    held = examples.filter("_held").select("id", "name", F.col("category_id").alias("right"))
    found = likely_categories(examples.filter("NOT _held"), held)
    return found.join(held, found["product_id"] == held["id"]).agg(
        F.count(F.lit(1)).alias("examples"), F.avg((F.col("category_id") == F.col("right")).cast("int")).alias("share_right"))
