"""Document fingerprints from terms of medium rarity (I-Match).

Terms are counted over all documents, and only those within a band of document
frequency make the lexicon: very common terms say nothing, very rare ones are
noise.  A fingerprint hashes a document's distinct lexicon terms once for each
of many randomised subsets of the lexicon; an edit changes only the subsets
its terms belong to.  Subsets are nested: long documents use thinner ones, so
that each holds about one of the document's terms, and a fingerprint covers
two neighbouring thicknesses to stay comparable after an edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .workers import import_on_workers, table, text_or_empty

# Share of documents a lexicon term occurs in.  The lower bound also bounds the lexicon: at most the mean number of
# distinct terms per document, divided by it.
RAREST, COMMONEST = 0.002, 0.1
SUBSETS = 64
ROWS = 2000
BUCKET_ROWS = 500
MOST_BUCKETS = 4096
PUNCTUATION = '.,!?;:#*%&$()[]{}"\'«»“”‘’…|-'


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every distinct lower-case term of each text, sorted."""
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    coded = words.values.dictionary_encode()
    bare = pc.utf8_trim(pc.utf8_lower(coded.dictionary), PUNCTUATION)
    code = pd.util.hash_array(bare.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    code[pc.equal(bare, "").to_numpy(zero_copy_only=False)] = 0
    flat = code[coded.indices.to_numpy(zero_copy_only=False)]
    doc = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    doc, flat = doc[flat != 0], flat[flat != 0]
    order = np.lexsort((flat, doc))
    doc, flat = doc[order], flat[order]
    fresh = np.ones(len(doc), dtype=bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (flat[1:] != flat[:-1])
    return doc[fresh], flat[fresh]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term, count = np.unique(terms(batch.column(0))[1].view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(count)], names=["term", "docs"])


def lexicon(texts: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Sorted hashes of the terms that occur in this share of all ``texts``, in at least two."""
    total = texts.count()
    counts = texts.mapInArrow(_count_terms, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs"))
    band = counts.filter(F.col("docs").between(max(2, rarest * total), max(2, commonest * total)))
    return np.sort(band.select("term").toPandas()["term"].to_numpy(dtype=np.int64).view(np.uint64))


def fingerprints(texts: list[str], known: np.ndarray) -> list[str]:
    """Fingerprint of each text; one without lexicon terms is known by its whole text."""
    doc, term = terms(pa.array(texts, pa.large_string()))
    at = np.searchsorted(known, term)
    inside = known[np.minimum(at, len(known) - 1)] == term if len(known) else np.zeros(len(term), dtype=bool)
    doc, term = doc[inside], term[inside]
    size = np.bincount(doc, minlength=len(texts))
    # Thickness 2**-level: between a half and one term of the document in each subset.
    level = np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64)
    marks = np.zeros((2, len(texts), SUBSETS), dtype=np.uint16)
    low = (term >> np.uint64(32)).astype(np.uint32)
    limit = (np.uint64(1 << 32) >> level.astype(np.uint64))[doc]
    for k in range(SUBSETS):
        draw = (low ^ np.uint32(k * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
        draw = (draw ^ (draw >> np.uint32(15))) * np.uint32(0xC2B2AE35)
        draw ^= draw >> np.uint32(16)
        for thinner in (0, 1):
            chosen = np.flatnonzero(draw < (limit >> np.uint64(thinner)))
            total = np.zeros(len(texts), dtype=np.uint64)
            np.add.at(total, doc[chosen], (term[chosen] | np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
            marks[thinner, :, k] = np.where(total > 0, (total >> np.uint64(48)) | np.uint64(1), 0)
    return [f"{depth:02x}{marks[0, i].tobytes().hex()}{marks[1, i].tobytes().hex()}" if terms_ else
            "text" + hashlib.sha256(texts[i].encode("utf-8", "surrogatepass")).hexdigest()
            for i, (depth, terms_) in enumerate(zip(level.tolist(), size.tolist()))]


def likeness(one: str, other: str) -> float:
    """Share of equal subsets among those in which either fingerprint has terms, where their thickness meets."""
    if one == other:
        return 1.0
    if one.startswith("text") or other.startswith("text"):
        return 0.0
    depth = max(int(one[:2], 16), int(other[:2], 16))
    width = 4 * SUBSETS
    parts = []
    for text in (one, other):
        at = depth - int(text[:2], 16)
        if at > 1:
            return 0.0
        parts.append(np.frombuffer(bytes.fromhex(text[2 + at * width:2 + (at + 1) * width]), dtype=np.uint16))
    used = (parts[0] > 0) | (parts[1] > 0)
    return float((parts[0] == parts[1])[used].mean()) if used.any() else 0.0


def fingerprint(docs: DataFrame, known: np.ndarray, text_column: str = "text") -> DataFrame:
    """Add ``fingerprint`` to every row; a null text counts as empty, equal texts have equal fingerprints."""
    import_on_workers(docs.sparkSession)
    found = F.pandas_udf(lambda texts: pd.Series(fingerprints(texts.tolist(), known), dtype=object), "string")
    return docs.withColumn("fingerprint", found(text_or_empty(text_column)))


def with_next(docs: DataFrame) -> DataFrame:
    """Deal documents (doc_id, text) into runs of descending ids, each closed by the head of the next run.

    Rows come sorted by ``run``, ``place`` and text within a partition;
    ``closing`` marks the copied heads.  After the last document comes the
    first.  Null ids come last, rows of equal id in text order.
    """
    place = F.coalesce(-F.col("doc_id"), F.lit((1 << 63) - 1))
    placed = docs.withColumn("place", place)
    runs = min(MOST_BUCKETS, docs.count() // BUCKET_ROWS + 1)
    edges = placed.agg(F.percentile_approx("place", [k / runs for k in range(1, runs)] or [0.5], 10_000)).first()[0]
    edges = sorted(set(edges or [])) if runs > 1 else []
    number = F.lit(0) if not edges else F.size(F.filter(F.lit(edges), lambda e: e < F.col("place")))
    placed = placed.withColumn("run", number)
    heads = placed.groupBy("run").agg(F.min("place").alias("place"))  # one row per run
    before = Window.orderBy("run")
    goes_to = F.coalesce(F.lag("run").over(before), F.max("run").over(Window.partitionBy()))
    heads = heads.select("place", goes_to.alias("to"))
    closing = (placed.join(F.broadcast(heads), "place").groupBy("place", "to", "doc_id").agg(F.min("text").alias("text"))
               .select("doc_id", "text", F.lit((1 << 63) - 1).alias("place"), F.col("to").alias("run"),
                       F.lit(True).alias("closing")))
    both = placed.select("doc_id", "text", "place", "run", F.lit(False).alias("closing")).union(closing)
    return both.repartition("run").sortWithinPartitions("run", "closing", "place", "text")


def _compare_edits(known: np.ndarray):
    def compare(rows: pa.Table) -> pa.RecordBatch:
        """All rows but the last, each with the one after it."""
        texts = rows["text"].to_pylist()
        edited = [t[:len(t) - len(t) // 3] + after[:len(t) // 3] for t, after in zip(texts, texts[1:])]
        own, changed = fingerprints(texts, known), fingerprints(edited, known)
        output = [rows["doc_id"].to_pylist()[:-1], [len(t) for t in texts[:-1]],
                  [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited], own[:-1], changed,
                  list(map(likeness, own, changed)), list(map(likeness, own, own[1:]))]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        keep = pa.array([not c for c in rows["closing"].to_pylist()[:-1]])
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(output, kinds)], names=names).filter(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows = pa.Table.from_batches([part] if last is None else [last, part])
                last = part.slice(part.num_rows - 1)
                if rows.num_rows > 1:
                    yield compare(rows)

    return run


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How well fingerprints hold under edits, for every document.

    The edit replaces the last third of a text by the start of the next
    document's.  ``near_edited`` is the likeness of the two fingerprints,
    ``near_next`` that of unrelated neighbours.
    """
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("bigint").alias("doc_id"),
                                                    text_or_empty().alias("text"))
    return with_next(docs).mapInArrow(
        _compare_edits(lexicon(docs.select("text"))),
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")
