"""Column expressions for the store's text rules.

The store's client trims with the JavaScript white-space set (which also
covers tab, no-break space, the Unicode space separators, line and paragraph
separators and the byte-order mark), lower-cases for case-insensitive
matching and sorts names with the Unicode root collation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character of the JavaScript white-space set, as a Java regex class.
WS_CLASS = r"[\s\p{Zs}\x{2028}\x{2029}\x{FEFF}]"
_BLANK_RE = rf"^{WS_CLASS}*$"

# The same set for checking Python-side parameters.
_PY_WS = ("\t\n\x0b\x0c\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
          "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff")

# Collation used for every name-ordered list.
NAME_COLLATION = "UNICODE"

CURRENCY = "₹"


def js_trim(col: Column) -> Column:
    """Strip leading and trailing white space as the client's trim does."""
    return F.btrim(col, F.lit(_PY_WS))


def is_blank(col: Column) -> Column:
    """True when the value is NULL, empty or only white space."""
    return col.isNull() | col.rlike(_BLANK_RE)


def blank_text(value: str | None) -> bool:
    """Python-side check for a blank parameter such as a search term."""
    return value is None or value.strip(_PY_WS) == ""


def py_trim(value: str) -> str:
    return value.strip(_PY_WS)


def empty_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None)).otherwise(col)


def fallback(col: Column, text: str) -> Column:
    """The value, or ``text`` when it is NULL or empty."""
    return F.when(col.isNull() | (col == ""), F.lit(text)).otherwise(col)


def collated(col: Column) -> Column:
    """Sort key under the Unicode root collation."""
    return F.collate(col, NAME_COLLATION)


def money_text(col: Column) -> Column:
    """A DECIMAL(10,2) as plain text with exactly two decimals, e.g. 12.50."""
    return col.cast("string")


def price_label(col: Column) -> Column:
    """Currency symbol followed by the price with two decimals."""
    return F.concat(F.lit(CURRENCY), money_text(col))


def short_number_text(col: Column) -> Column:
    """A scale-2 decimal without trailing zeros or a bare point: 12.5, 100, 0."""
    return F.regexp_replace(col.cast("string"), r"\.?0+$", "")


def like_contains(term: str) -> str:
    """A LIKE pattern matching ``term`` anywhere; % and _ stay wildcards.

    Backslash is Spark's LIKE escape character, so it is doubled to stay a
    literal character.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def csv_field(col: Column) -> Column:
    """A text field as the export writes it.

    NULL and empty become empty; a value holding a comma, line feed or double
    quote is wrapped in double quotes with inner quotes doubled.
    """
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = col.contains(",") | col.contains("\n") | col.contains('"')
    return (F.when(col.isNull() | (col == ""), F.lit(""))
            .when(needs_quotes, quoted)
            .otherwise(col))
