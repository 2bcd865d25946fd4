"""Stock ledger reads: scans, joins with the catalogue, search, paging,
running stock levels, report rows and label payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import newest_first, page, with_position
from ..functions.text import blank_text, fallback
from .dashboard import ledger_delta

HISTORY_COLUMNS = ("id", "user_id", "product_id", "action", "quantity", "notes",
                   "contact_person", "price_per_unit", "date", "created_at")
UNKNOWN_PRODUCT = "Unknown Product"
# Width of one time bucket for the two-level running sum (one day).
DAY_MICROS = 86_400_000_000
# Width, in ids, of one bucket of undated ledger rows.
UNDATED_ID_SPAN = 1_000_000


def scan_history(history: DataFrame) -> DataFrame:
    """The whole ledger newest first, in the history screen's shape."""
    shown = history.select(
        "id", "product_id", "action", "quantity",
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
        F.col("created_at").alias("timestamp"), "contact_person",
        F.when(F.col("price_per_unit") == 0, F.lit(None)).otherwise(F.col("price_per_unit"))
        .cast("decimal(10,2)").alias("price_per_unit"),
        "date", "created_at")
    return with_position(shown, newest_first()).select(
        "pos", "id", "product_id", "action", "quantity", "notes", "timestamp",
        "contact_person", "price_per_unit", "date")


SCAN_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS pos,
       id, product_id, action, quantity, coalesce(notes, '') AS notes, created_at AS "timestamp",
       contact_person, nullif(price_per_unit, 0) AS price_per_unit, date
FROM history
"""


def _product_names(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))


def history_product_names(history: DataFrame, products: DataFrame) -> DataFrame:
    """Every ledger entry with its product's name, or Unknown Product."""
    return (history.select("id", "product_id", "action", "quantity", "created_at")
            .join(_product_names(products), "product_id", "left")
            .select("id", "product_id",
                    F.coalesce("product_name", F.lit(UNKNOWN_PRODUCT)).alias("product_name"),
                    "action", "quantity", "created_at"))


HISTORY_PRODUCT_NAMES_SQL = """
SELECT h.id, h.product_id, coalesce(p.name, 'Unknown Product') AS product_name, h.action,
       h.quantity, h.created_at
FROM history h LEFT JOIN products p ON p.id = h.product_id
"""


def history_enriched(history: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Entries of existing products with product name, category id and category name.

    The catalogue gets its category names first, so that the wide ledger is joined, and shuffled, only once.
    """
    return (history.select(*HISTORY_COLUMNS)
            .join(_catalogue_names(products, categories), "product_id", "inner")
            .select(*HISTORY_COLUMNS, "product_name", "category_id", "category_name"))


HISTORY_ENRICHED_SQL = """
SELECT h.*, p.name AS product_name, p.category_id, c.name AS category_name
FROM history h JOIN products p ON p.id = h.product_id
LEFT JOIN categories c ON c.id = p.category_id
"""


def _contains_term(col: Column, term: str) -> Column:
    return F.coalesce(F.lower(col).contains(F.lower(F.lit(term))), F.lit(False))


def history_search_filter(term: str) -> Column:
    """Literal, case-insensitive substring in product name, category, notes or contact."""
    hit = None
    for c in ("product_name", "category_name", "notes", "contact_person"):
        cond = _contains_term(F.col(c), term)
        hit = cond if hit is None else (hit | cond)
    return hit


def _catalogue_names(products: DataFrame, categories: DataFrame) -> DataFrame:
    prods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                            "category_id")
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return prods.join(cats, "category_id", "left")


def matching_entries(history: DataFrame, products: DataFrame, categories: DataFrame,
                     term: str) -> DataFrame:
    """history_enriched rows matching a non-blank term, filtered before the big join.

    Products whose name or category matches are found on the catalogue side
    (a set no larger than the catalogue, usually small enough to broadcast);
    ledger rows are kept when their product is in that set or their notes or
    contact match.  Only the surviving rows are joined with the catalogue.
    """
    names = _catalogue_names(products, categories)
    hits = (names.filter(_contains_term(F.col("product_name"), term)
                         | _contains_term(F.col("category_name"), term))
            .select(F.col("product_id").alias("_hit_id"), F.lit(True).alias("_hit")))
    candidates = (history.select(*HISTORY_COLUMNS)
                  .join(hits, F.col("product_id") == F.col("_hit_id"), "left")
                  .filter(F.coalesce("_hit", F.lit(False)) | _contains_term(F.col("notes"), term)
                          | _contains_term(F.col("contact_person"), term))
                  .drop("_hit_id", "_hit"))
    return (candidates.join(names, "product_id", "inner")
            .select(*HISTORY_COLUMNS, "product_name", "category_id", "category_name"))


def search_history(history: DataFrame, products: DataFrame, categories: DataFrame,
                   term: str | None = "dock") -> DataFrame:
    if blank_text(term):
        rows = history_enriched(history, products, categories)
    else:
        rows = matching_entries(history, products, categories, term)
    return rows.select("id", "product_id", "product_name", "category_name", "action", "notes",
                       "contact_person", "created_at")


SEARCH_HISTORY_SQL = """
SELECT h.id, h.product_id, p.name AS product_name, c.name AS category_name, h.action, h.notes,
       h.contact_person, h.created_at
FROM history h JOIN products p ON p.id = h.product_id
LEFT JOIN categories c ON c.id = p.category_id
WHERE contains(lower(p.name), 'dock') OR contains(lower(c.name), 'dock')
   OR contains(lower(h.notes), 'dock') OR contains(lower(h.contact_person), 'dock')
"""


def count_history(history: DataFrame, products: DataFrame, categories: DataFrame,
                  term: str | None = "dock") -> DataFrame:
    if blank_text(term):
        rows = history
    else:
        rows = search_history(history, products, categories, term)
    return rows.agg(F.count(F.lit(1)).alias("entry_count"))


COUNT_HISTORY_SQL = f"SELECT count(*)::BIGINT AS entry_count FROM ({SEARCH_HISTORY_SQL})"


def page_history(history: DataFrame, products: DataFrame, categories: DataFrame,
                 page_no: int | None = 2, page_size: int = 50,
                 term: str | None = "dock") -> DataFrame:
    if blank_text(term):
        rows = history.select("id", "product_id", "action", "quantity", "notes",
                              "contact_person", "created_at")
    else:
        rows = matching_entries(history, products, categories, term).select(
            "id", "product_id", "action", "quantity", "notes", "contact_person", "created_at")
    paged = page(rows, newest_first(), page_no, page_size)
    return paged.select("pos", "id", "product_id", "action", "quantity",
                        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
                        "contact_person", "created_at")


PAGE_HISTORY_SQL = f"""
SELECT pos, id, product_id, action, quantity, coalesce(notes, '') AS notes, contact_person, created_at
FROM (
  SELECT s.*, h.quantity,
         row_number() OVER (ORDER BY s.created_at DESC NULLS LAST, s.id DESC) AS pos
  FROM ({SEARCH_HISTORY_SQL}) s JOIN history h ON h.id = s.id)
WHERE pos BETWEEN 101 AND 150
"""


def product_history(history: DataFrame, product_id: int = 7) -> DataFrame:
    """One product's entries, newest first, unpaged."""
    rows = history.filter(F.col("product_id") == F.lit(product_id)).select(
        "id", "action", "quantity", "notes", "contact_person", "price_per_unit", "date", "created_at")
    return with_position(rows, newest_first()).select(
        "pos", "id", "action", "quantity", "notes", "contact_person", "price_per_unit", "date",
        "created_at")


PRODUCT_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS pos,
       id, action, quantity, notes, contact_person, price_per_unit, date, created_at
FROM history WHERE product_id = 7
"""


def running_stock_level(history: DataFrame, products: DataFrame,
                        bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Stock after every ledger entry, per product in (created_at, id) order.

    A running sum partitioned only by product would put a busy product's whole
    ledger into one task.  Instead the order is cut into time buckets: bucket
    totals are aggregated (partial, map-side), a small window turns them into
    per-bucket offsets, and the running sum inside each (product, bucket) is
    added to its offset.  Undated entries sort first and are bucketed by id.
    """
    dated = F.col("created_at").isNotNull()
    rows = history.select(
        "id", "product_id", "created_at",
        ledger_delta(F.col("action"), F.col("quantity")).alias("delta"),
        dated.cast("int").alias("_b1"),
        F.when(dated, F.floor(F.unix_micros("created_at") / F.lit(bucket_micros)))
        .otherwise(F.floor(F.col("id") / F.lit(UNDATED_ID_SPAN))).cast("bigint").alias("_b2"))
    keys = ["product_id", "_b1", "_b2"]
    totals = rows.groupBy(*keys).agg(F.sum("delta").alias("_bt"))
    before = Window.partitionBy("product_id").orderBy("_b1", "_b2").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("_off", F.coalesce(F.sum("_bt").over(before), F.lit(0).cast("bigint")))
               .join(products.select(F.col("id").alias("product_id"), "min_stock"), "product_id", "left")
               .select(*keys, "_off", "min_stock"))
    within = Window.partitionBy(*keys).orderBy(
        F.col("created_at").asc_nulls_first(), F.col("id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = rows.withColumn("_run", F.sum("delta").over(within))
    out = running.join(offsets, keys, "inner").withColumn("stock_after", F.col("_run") + F.col("_off"))
    return out.select("id", "product_id", "delta", "stock_after",
                      (F.col("stock_after") <= F.col("min_stock")).alias("at_or_below_min"))


RUNNING_STOCK_LEVEL_SQL = """
SELECT h.id, h.product_id,
       CASE WHEN h.action IN ('created', 'stock_in') THEN h.quantity
            WHEN h.action = 'stock_out' THEN -h.quantity ELSE 0 END::BIGINT AS delta,
       sum(CASE WHEN h.action IN ('created', 'stock_in') THEN h.quantity
                WHEN h.action = 'stock_out' THEN -h.quantity ELSE 0 END)
         OVER (PARTITION BY h.product_id ORDER BY h.created_at ASC NULLS FIRST, h.id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS stock_after,
       (sum(CASE WHEN h.action IN ('created', 'stock_in') THEN h.quantity
                 WHEN h.action = 'stock_out' THEN -h.quantity ELSE 0 END)
         OVER (PARTITION BY h.product_id ORDER BY h.created_at ASC NULLS FIRST, h.id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) <= p.min_stock AS at_or_below_min
FROM history h LEFT JOIN products p ON p.id = h.product_id
"""


def _dash(col: Column) -> Column:
    return fallback(col, "-")


def history_report(history: DataFrame, products: DataFrame) -> DataFrame:
    """The history screen's rows with dash placeholders."""
    unit_price = F.when(F.col("price_per_unit") == 0, F.lit(None)).otherwise(F.col("price_per_unit"))
    qty = F.when(F.col("quantity") > 0, F.col("quantity"))
    return (history.join(_product_names(products), "product_id", "left")
            .select("id",
                    F.coalesce("product_name", F.lit(UNKNOWN_PRODUCT)).alias("product_name"),
                    "action", "created_at",
                    F.to_date(F.coalesce("date", "created_at")).alias("shown_date"),
                    qty.alias("quantity"),
                    unit_price.cast("decimal(10,2)").alias("unit_price"),
                    (unit_price * qty.cast("decimal(10,0)")).cast("decimal(21,2)").alias("line_total"),
                    _dash(F.col("contact_person")).alias("contact"),
                    _dash(F.col("notes")).alias("notes")))


HISTORY_REPORT_SQL = """
SELECT h.id, coalesce(p.name, 'Unknown Product') AS product_name, h.action, h.created_at,
       CAST(timezone('UTC', coalesce(h.date, h.created_at)) AS DATE) AS shown_date,
       CASE WHEN h.quantity > 0 THEN h.quantity END AS quantity,
       nullif(h.price_per_unit, 0) AS unit_price,
       CAST(nullif(h.price_per_unit, 0) * CASE WHEN h.quantity > 0 THEN h.quantity END AS DECIMAL(21,2)) AS line_total,
       CASE WHEN h.contact_person IS NULL OR h.contact_person = '' THEN '-' ELSE h.contact_person END AS contact,
       CASE WHEN h.notes IS NULL OR h.notes = '' THEN '-' ELSE h.notes END AS notes
FROM history h LEFT JOIN products p ON p.id = h.product_id
"""

# Display labels of the ledger actions.
ACTION_LABELS = {
    "stock_in": "Stock In",
    "stock_out": "Stock Out",
    "created": "Created",
    "updated": "Updated",
    "deleted": "Deleted",
}


def product_ledger_report(history: DataFrame, product_id: int = 7) -> DataFrame:
    """One product's ledger as its detail page shows it, newest first."""
    label = F.col("action")
    for action, text in reversed(list(ACTION_LABELS.items())):
        label = F.when(F.col("action") == action, F.lit(text)).otherwise(label)
    q = F.col("quantity").cast("string")
    qty_text = (F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("-"))
                .when(F.col("action") == "stock_in", F.concat(F.lit("+"), q))
                .when(F.col("action") == "stock_out", F.concat(F.lit("-"), q))
                .otherwise(q))
    price = (F.when(F.col("price_per_unit").isNull() | (F.col("price_per_unit") == 0), F.lit("-"))
             .otherwise(F.concat(F.lit("₹"), F.col("price_per_unit").cast("string"))))
    rows = history.filter(F.col("product_id") == F.lit(product_id)).select(
        "id", label.alias("action_label"), qty_text.alias("quantity_text"), "created_at",
        _dash(F.col("contact_person")).alias("contact"), price.alias("price_text"),
        _dash(F.col("notes")).alias("notes"))
    return with_position(rows, newest_first()).select(
        "pos", "id", "action_label", "quantity_text", "created_at", "contact", "price_text", "notes")


PRODUCT_LEDGER_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS pos, id,
       CASE action WHEN 'stock_in' THEN 'Stock In' WHEN 'stock_out' THEN 'Stock Out'
                   WHEN 'created' THEN 'Created' WHEN 'updated' THEN 'Updated'
                   WHEN 'deleted' THEN 'Deleted' ELSE action END AS action_label,
       CASE WHEN quantity IS NULL OR quantity <= 0 THEN '-'
            WHEN action = 'stock_in' THEN '+' || quantity
            WHEN action = 'stock_out' THEN '-' || quantity ELSE CAST(quantity AS VARCHAR) END AS quantity_text,
       created_at,
       CASE WHEN contact_person IS NULL OR contact_person = '' THEN '-' ELSE contact_person END AS contact,
       CASE WHEN price_per_unit IS NULL OR price_per_unit = 0 THEN '-'
            ELSE '₹' || CAST(price_per_unit AS VARCHAR) END AS price_text,
       CASE WHEN notes IS NULL OR notes = '' THEN '-' ELSE notes END AS notes
FROM history WHERE product_id = 7
"""


def label_payloads(history: DataFrame, products: DataFrame) -> DataFrame:
    """JSON label payloads and file names for receipt and creation entries.

    Fields without a value are left out of the JSON object.
    """
    prods = products.select(F.col("id").alias("product_id"), F.col("name").alias("_pname"),
                            F.col("sku").alias("_sku"))
    rows = history.filter(F.col("action").isin("stock_in", "created")).join(prods, "product_id", "left")
    has_contact = F.col("contact_person").isNotNull() & (F.col("contact_person") != "")
    priced = ((F.col("action") == "stock_in") & F.col("price_per_unit").isNotNull()
              & (F.col("price_per_unit") != 0))
    total = (F.col("price_per_unit") * F.col("quantity").cast("decimal(10,0)")).cast("decimal(21,2)")
    payload = F.struct(
        F.col("id").alias("transactionId"),
        F.col("action").alias("action"),
        F.coalesce("_pname", F.lit(UNKNOWN_PRODUCT)).alias("product"),
        fallback(F.col("_sku"), "N/A").alias("sku"),
        F.col("quantity").alias("quantity"),
        F.date_format(F.coalesce("date", "created_at"), "yyyy-MM-dd").alias("date"),
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'").alias("timestamp"),
        F.when(has_contact & (F.col("action") == "stock_in"), F.col("contact_person")).alias("receivedBy"),
        F.when(has_contact & (F.col("action") == "created"), F.col("contact_person")).alias("issuedTo"),
        F.when(priced, F.col("price_per_unit")).alias("pricePerUnit"),
        F.when(priced & (F.col("quantity") != 0), total.cast("string")).alias("totalCost"),
        F.coalesce("notes", F.lit("")).alias("notes"))
    return rows.select(
        "id",
        F.concat(F.lit("qr-"), F.col("action"), F.lit("-"), F.col("id").cast("string"), F.lit(".png"))
        .alias("label_name"),
        F.to_json(payload).alias("payload"))


def page_summary(products: DataFrame, history: DataFrame, page_no: int = 0,
                 page_size: int = 50) -> DataFrame:
    """Page count and shown row range for the product and history lists."""
    def summary(df: DataFrame, name: str) -> DataFrame:
        total = F.count(F.lit(1))
        return df.agg(total.alias("total")).select(
            F.lit(name).alias("list_name"), "total",
            F.ceil(F.col("total") / F.lit(page_size)).cast("bigint").alias("pages"),
            F.lit(page_no * page_size + 1).cast("bigint").alias("first_row"),
            F.least(F.lit((page_no + 1) * page_size).cast("bigint"), F.col("total")).alias("last_row"))

    return summary(products.select("id"), "products").unionByName(summary(history.select("id"), "history"))


PAGE_SUMMARY_SQL = """
SELECT 'products' AS list_name, count(*)::BIGINT AS total, ceil(count(*) / 50)::BIGINT AS pages,
       1::BIGINT AS first_row, least(50, count(*))::BIGINT AS last_row FROM products
UNION ALL
SELECT 'history', count(*)::BIGINT, ceil(count(*) / 50)::BIGINT, 1::BIGINT, least(50, count(*))::BIGINT
FROM history
"""


LABEL_PAYLOADS_SQL = """
WITH h AS (
  SELECT h.*, coalesce(p.name, 'Unknown Product') AS product_name,
         CASE WHEN p.sku IS NULL OR p.sku = '' THEN 'N/A' ELSE p.sku END AS shown_sku,
         h.contact_person IS NOT NULL AND h.contact_person <> '' AS has_contact,
         h.action = 'stock_in' AND h.price_per_unit IS NOT NULL AND h.price_per_unit <> 0 AS priced
  FROM history h LEFT JOIN products p ON p.id = h.product_id
  WHERE h.action IN ('stock_in', 'created'))
SELECT id, 'qr-' || action || '-' || id || '.png' AS label_name,
       '{"transactionId":' || id
       || ',"action":' || CAST(to_json(action) AS VARCHAR)
       || ',"product":' || CAST(to_json(product_name) AS VARCHAR)
       || ',"sku":' || CAST(to_json(shown_sku) AS VARCHAR)
       || coalesce(',"quantity":' || quantity, '')
       || coalesce(',"date":"' || strftime(timezone('UTC', coalesce(date, created_at)), '%Y-%m-%d') || '"', '')
       || coalesce(',"timestamp":"' || strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00"', '')
       || CASE WHEN has_contact AND action = 'stock_in'
               THEN ',"receivedBy":' || CAST(to_json(contact_person) AS VARCHAR) ELSE '' END
       || CASE WHEN has_contact AND action = 'created'
               THEN ',"issuedTo":' || CAST(to_json(contact_person) AS VARCHAR) ELSE '' END
       || CASE WHEN priced THEN ',"pricePerUnit":' || CAST(price_per_unit AS VARCHAR) ELSE '' END
       || CASE WHEN priced AND quantity <> 0
               THEN ',"totalCost":"' || CAST(CAST(price_per_unit * quantity AS DECIMAL(21,2)) AS VARCHAR) || '"'
               ELSE '' END
       || ',"notes":' || CAST(to_json(coalesce(notes, '')) AS VARCHAR) || '}' AS payload
FROM h
"""
