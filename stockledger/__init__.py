"""Inventory analytics on Apache Spark.

Set-based DataFrame jobs over a multi-user stock-keeping store: catalogue
search and paging, stock valuation and low-stock alerts, a guarded stock
ledger, CSV import and export, integrity checks, and role and account
reconciliation.  Every job takes DataFrames (or a table folder) and returns
DataFrames; writers publish results to new locations and never overwrite
their inputs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
