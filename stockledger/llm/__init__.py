"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames, and the
``(spark, folder)`` job that applies it to a store's whole table with the
default parameters.  Nothing outside this package imports it.
"""
