from __future__ import annotations

import pytest

# Invented rows with everything that goes wrong in practice: nulls, empty and long texts, repeats, odd characters.
PARAGRAPH = "the quick brown fox jumps over the lazy dog while seven wizards mix eleven jugs of strong brew tonight "


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(1, PARAGRAPH * 3, "en", "a", 0), (2, PARAGRAPH * 3, "en", "a", 0), (2, PARAGRAPH * 3, "en", "a", 0),
            (3, PARAGRAPH * 3 + "and one more", "en", None, 0), (4, None, None, "b", None), (5, "", "en", "b", 0),
            (6, " \t\n", "de", "b", 0), (7, "word " * 30_000, "en", "a", 0), (None, "no id at all", "en", "a", 0),
            (8, "İΣς <|endoftext|> ́ é́! 日本語 12,5%", "ja", "c", 0), (9, "solo", None, "", 0)]
    rows += [(100 + i, f"wort{i} und die katze schläft über dem ofen {i}" if i % 2 else
              f"word{i} and the cat sleeps above the oven {i}", "de" if i % 2 else "en", "s", 0) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return docs.selectExpr("*", "'x' AS score", "'y' AS `row`", "1 AS `start`", "2 AS `size`", "3 AS `copies`").cache()
