"""Column helpers on odd values: white space, blanks, number text, CSV fields,
lenient numbers and UUID-shaped ids."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from stockledger.functions.ids import next_ids_by_group, uuid_from
from stockledger.functions.numbers import lenient_int, lenient_money
from stockledger.functions.text import (blank_text, csv_field, is_blank, js_trim, like_contains,
                                        short_number_text)


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_trim_covers_the_client_white_space(spark):
    values = [" a ", "\ta\t", "\u00a0a\u3000", "\ufeffa\u2028", "a b", "", None]
    got = [r[0] for r in _one_column(spark, values).select(js_trim(F.col("v"))).collect()]
    assert got == ["a", "a", "a", "a", "a b", "", None]


def test_blank_values_and_terms(spark):
    values = [None, "", " ", "\t\u00a0", "x", " x "]
    got = [r[0] for r in _one_column(spark, values).select(is_blank(F.col("v"))).collect()]
    assert got == [True, True, True, True, False, False]
    assert blank_text(None) and blank_text(" \u3000") and not blank_text(" a")


def test_short_number_text(spark):
    values = ["12.50", "100.00", "0.00", "10.10", "-0.50", "1000.01"]
    df = _one_column(spark, [decimal.Decimal(v) for v in values], "decimal(10,2)")
    assert [r[0] for r in df.select(short_number_text(F.col("v"))).collect()] == [
        "12.5", "100", "0", "10.1", "-0.5", "1000.01"]


def test_csv_field_quotes_only_when_needed(spark):
    values = ["plain", "a,b", 'say "hi"', "two\nlines", "cr\ronly", "", None]
    got = [r[0] for r in _one_column(spark, values).select(csv_field(F.col("v"))).collect()]
    assert got == ["plain", '"a,b"', '"say ""hi"""', '"two\nlines"', "cr\ronly", "", ""]


def test_lenient_numbers(spark):
    values = ["12abc", "3.9", "1,200", "$5", ".5", "-4", "1e2", "+7", "", None, "99999999999", "1e400",
              "19.995", "-0.005"]
    df = _one_column(spark, values)
    q, q_bad = lenient_int(F.col("v"))
    p, p_bad = lenient_money(F.col("v"))
    rows = df.select(q.alias("q"), q_bad.alias("qb"), p.alias("p"), p_bad.alias("pb")).collect()
    assert [r.q for r in rows] == [12, 3, 1, 0, 0, -4, 1, 7, 0, 0, None, 1, 19, 0]
    assert [r.qb for r in rows] == [False] * 10 + [True] + [False] * 3
    d = decimal.Decimal
    assert [r.p for r in rows] == [d("12.00"), d("3.90"), d("1.00"), d("0.00"), d("0.50"), d("-4.00"),
                                   d("100.00"), d("7.00"), d("0.00"), d("0.00"), None, None,
                                   d("20.00"), d("-0.01")]
    assert [r.pb for r in rows][10:12] == [True, True]


def test_like_pattern_keeps_wildcards_and_literal_backslash(spark):
    df = _one_column(spark, ["a_c", "abc", "a\\c", "A%C"])
    got = [r[0] for r in df.filter(F.col("v").ilike(like_contains("a_c"))).collect()]
    assert got == ["a_c", "abc", "a\\c", "A%C"]
    got = [r[0] for r in df.filter(F.col("v").ilike(like_contains("a\\c"))).collect()]
    assert got == ["a\\c"]


def test_uuid_shape_and_determinism(spark):
    df = spark.createDataFrame([("f", 2), ("f", 3)], "f string, r int")
    ids = [r[0] for r in df.select(uuid_from(F.col("f"), F.col("r"), namespace="category")).collect()]
    again = [r[0] for r in df.select(uuid_from(F.col("f"), F.col("r"), namespace="category")).collect()]
    assert ids == again and len(set(ids)) == 2
    assert all(len(i) == 36 and [len(p) for p in i.split("-")] == [8, 4, 4, 4, 12] for i in ids)


def test_ids_by_group_are_dense_and_ordered(spark):
    rows = spark.createDataFrame([("b", 2), ("a", 5), (None, 1), ("b", 1), ("a", 3), ("b", 1)], "file string, row int")
    numbered = next_ids_by_group(rows, "file", "row", 10).orderBy("id")
    assert [tuple(r) for r in numbered.collect()] == [
        (None, 1, 11), ("a", 3, 12), ("a", 5, 13), ("b", 1, 14), ("b", 1, 15), ("b", 2, 16)]
    assert next_ids_by_group(rows.limit(0), "file", "row", 10).count() == 0
