"""Turn a store's documents into training sequences.

The stages run in order, each over everything its predecessor kept: texts
without a known language go, one document of every near-duplicate class
stays, sources are mixed to their target weights, and the rest is packed.
Between stages the documents are written as Parquet to the shared scratch
folder and read again, so a lost executor never sends the work back to the
start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.llm.languages import with_known_language
from stockledger.llm.mixing import mixed_documents
from stockledger.llm.packing import packed_documents
from stockledger.llm.shingle_join import without_similar
from stockledger.llm.workers import table, written

STAGES = [
    ("languages", with_known_language),
    ("near duplicates", without_similar),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
