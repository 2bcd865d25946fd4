"""Which receipt each issued unit came from, oldest first, and what it cost.

Every product has two lines of units, those that came in and those that went
out, each in order of entry.  The n-th unit out is the n-th unit in, so an
entry covers a stretch of its line, and two entries share the units where
their stretches overlap.  Instead of joining stretches, both lines' starting
points are put in one order: between two neighbouring points the entry coming
in and the entry going out are the latest that started.

The points are dealt to tasks by ranges of product and place, so a busy product
is spread over as many tasks as its entries need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.carry import by_day, in_ranges, with_latest, with_running_sums

INCOMING = ("created", "stock_in")


def _stretches(history: DataFrame) -> DataFrame:
    """Entries that move units, each with the place of its first unit in its line."""
    side = F.when(F.col("action").isin(*INCOMING), "in").when(F.col("action") == "stock_out", "out")
    entries = (history.filter(F.col("quantity") > 0)
               .select("id", "product_id", "created_at", F.col("quantity").cast("bigint").alias("units"),
                       F.col("price_per_unit").alias("price"), side.alias("side")).filter("side IS NOT NULL"))
    order = [F.col("created_at").asc_nulls_first(), F.col("id").asc()]
    summed = with_running_sums(entries, ["product_id", "side"], by_day(F.col("created_at"), F.col("id")), order,
                               {"upto": F.col("units")})
    return summed.select("product_id", "side", (F.col("upto") - F.col("units")).alias("start"), "upto",
                         F.struct("id", "price").alias("entry"))


def fifo_cost_layers(history: DataFrame, products: DataFrame) -> DataFrame:
    """One row per pair of entries that share units, with the units' cost.

    Units never issued have no ``out_id``; units issued beyond all that came
    in have no ``in_id`` and no cost.  A receipt without a price costs the
    product's catalogue price.
    """
    stretches = _stretches(history)
    # Where a line ends, a point without an entry takes over.
    totals = stretches.groupBy("product_id").agg(*[
        F.coalesce(F.max(F.when(F.col("side") == s, F.col("upto"))), F.lit(0)).alias(s) for s in ("in", "out")])
    nobody = F.lit(None).cast("bigint").alias("id")
    nothing = F.struct(nobody, F.lit(None).cast("decimal(10,2)").alias("price"))
    closing = totals.select("product_id", F.explode(F.array(*[
        F.struct(F.lit(s).alias("side"), F.col(s).alias("start")) for s in ("in", "out")])).alias("p")).select(
        "product_id", "p.side", "p.start", nothing.alias("entry"))
    # The catalogue price stands before both lines, so that it is carried along too.
    prices = products.select(F.col("id").alias("product_id"), F.lit("catalogue").alias("side"),
                             F.lit(-1).cast("bigint").alias("start"), F.struct(nobody, "price").alias("entry"))
    points = in_ranges(stretches.drop("upto").unionByName(closing).unionByName(prices), "product_id", "start")
    both = with_latest(points, "product_id", F.col("range"), [F.col("start"), F.col("side")],
                       {s: F.when(F.col("side") == s, F.col("entry")) for s in ("in", "out", "catalogue")},
                       {"next": F.col("start")})
    shared = both.filter("next > start AND (`in`.id IS NOT NULL OR out.id IS NOT NULL)")
    cost = F.when(F.col("in.id").isNotNull(), F.coalesce("in.price", "catalogue.price"))
    return shared.select("product_id", F.col("in.id").alias("in_id"), F.col("out.id").alias("out_id"),
                         (F.col("next") - F.col("start")).alias("units"), cost.cast("decimal(10,2)").alias("unit_cost"))


def cost_summary(layers: DataFrame) -> DataFrame:
    """Per product: units issued and their cost, units left and their value.

    Issued units that never came in are counted apart, since they have no cost.
    """
    value = (F.col("unit_cost") * F.col("units").cast("decimal(19,0)")).cast("decimal(31,2)")
    issued, left = F.col("out_id").isNotNull() & F.col("in_id").isNotNull(), F.col("out_id").isNull()

    def total(of, when):
        return F.coalesce(F.sum(F.when(when, of)), F.lit(0))

    return layers.groupBy("product_id").agg(
        total(F.col("units"), issued).alias("issued"), total(value, issued).cast("decimal(31,2)").alias("issued_cost"),
        total(F.col("units"), left).alias("left"), total(value, left).cast("decimal(31,2)").alias("left_value"),
        total(F.col("units"), F.col("in_id").isNull()).alias("issued_unreceived"))


# Compares the running totals of both lines pair by pair.
FIFO_COST_LAYERS_SQL = """
WITH e AS (
  SELECT id, product_id, quantity::BIGINT AS q, price_per_unit, action = 'stock_out' AS goes,
         sum(quantity::BIGINT) OVER (PARTITION BY product_id, action = 'stock_out'
                                     ORDER BY created_at NULLS FIRST, id ROWS UNBOUNDED PRECEDING)::BIGINT AS upto
  FROM history WHERE quantity > 0 AND action IN ('created', 'stock_in', 'stock_out')),
t AS (SELECT product_id, coalesce(max(upto) FILTER (WHERE NOT goes), 0) AS came,
             coalesce(max(upto) FILTER (WHERE goes), 0) AS went FROM e GROUP BY 1),
pairs AS (
  SELECT i.product_id, i.id AS in_id, o.id AS out_id,
         least(i.upto, o.upto) - greatest(i.upto - i.q, o.upto - o.q) AS units, i.price_per_unit
  FROM e i JOIN e o ON i.product_id = o.product_id AND NOT i.goes AND o.goes
                   AND i.upto - i.q < o.upto AND o.upto - o.q < i.upto
  UNION ALL
  SELECT e.product_id, CASE WHEN NOT goes THEN id END, CASE WHEN goes THEN id END,
         least(q, upto - CASE WHEN goes THEN came ELSE went END), CASE WHEN NOT goes THEN price_per_unit END
  FROM e JOIN t ON t.product_id = e.product_id WHERE upto > CASE WHEN goes THEN came ELSE went END)
SELECT s.product_id, in_id, out_id, units::BIGINT AS units,
       CASE WHEN in_id IS NOT NULL THEN coalesce(price_per_unit, p.price) END AS unit_cost
FROM pairs s LEFT JOIN products p ON p.id = s.product_id
"""
