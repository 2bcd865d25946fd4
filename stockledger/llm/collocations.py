"""Word sequences that belong together, from sorted streams of phrase counts.

A phrase is a collocation if its words rarely occur apart, so every phrase
needs the counts of its parts and of the phrases that extend it.  These come
from sorted streams, the way large language models' n-grams are estimated on
disk, and never from a table of all phrases in memory:

* every word gives one record, the phrase of up to four words that starts
  there.  Sorted by their words, these records hold all phrases that begin
  alike next to each other, so one pass counts phrases of every length;
* the counts are kept in two orders, by first words and by last words.  In the
  first a phrase follows its own beginnings and comes before its extensions to
  the right, in the second its endings and extensions to the left.  One pass
  over each, with one open phrase for each length, reads them off in lockstep.

Most phrases are rare, and none is frequent whose beginning is rare.  A first
pass counts phrases in a fixed number of bins for each length, and a record
ends before the phrase falls into a bin that is too small.  Bins never
undercount, so no frequent phrase is lost; on a corpus that fills them the
streams only grow longer, to one full record for each word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .workers import import_on_workers, table, text_or_empty, written

LONGEST = 4
LEAST = 30
TOP = 2000
COVERED = 80  # percent of a phrase's occurrences that make a longer phrase stand for it
BYTES = 8 << 20
BIN_BITS, BLOCK_BITS = 24, 15
UNKNOWN = "und"
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
Batches = Iterator[pa.RecordBatch]

# What each byte does: 0 belongs to a word, 1 separates words, 2 ends a piece, which no phrase crosses.
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[[0x20, 0x09]] = 1
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """The words of some texts in order, as codes into distinct words and languages."""
    word: np.ndarray
    lang: np.ndarray
    joined: np.ndarray  # whether the next word follows in the same piece
    words: pa.Array
    langs: pa.Array


def split(langs: pa.Array, texts: pa.Array) -> Words:
    """Cut texts into lower-case words."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    kind = KINDS[data]
    inside = kind == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[heads] = inside[heads]
    at = np.flatnonzero(first)
    letters = LOWER[data[inside]]
    ends = np.append((np.cumsum(inside, dtype=np.int64)[at] - 1), len(letters))
    found = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
    doc = np.searchsorted(bounds, at, side="right") - 1
    piece = np.cumsum(kind == 2, dtype=np.int64)[at]
    joined = np.zeros(len(at), dtype=bool)
    joined[:-1] = (doc[1:] == doc[:-1]) & (piece[1:] == piece[:-1])
    named = langs.dictionary_encode()
    return Words(found.indices.to_numpy().astype(np.int64), named.indices.to_numpy().astype(np.int64)[doc], joined,
                 found.dictionary, named.dictionary)


def _parts(batches: Batches) -> Iterator[Words]:
    """Words of (lang, text) batches, a bounded number of bytes at a time; a longer text is taken alone."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + BYTES, side="right")))
            part = split(batch.column(0).slice(start, end - start), batch.column(1).slice(start, end - start))
            if len(part.word):
                yield part
            start = end


def _bins(part: Words) -> Iterator[np.ndarray]:
    """For phrases of 2, 3 and more words, the bin of the one that starts at each word."""
    word = pd.util.hash_array(part.words.to_numpy(zero_copy_only=False).astype(object), categorize=False)[part.word]
    mixed = pd.util.hash_array(part.langs.to_numpy(zero_copy_only=False).astype(object), categorize=False)[part.lang] ^ word
    for step in range(1, LONGEST):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + np.roll(word, -step)
        mixed ^= mixed >> np.uint64(29)
        yield ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def _within(part: Words) -> Iterator[np.ndarray]:
    """For phrases of 2, 3 and more words, whether the one that starts at each word lies in one piece."""
    inside = np.ones(len(part.word), dtype=bool)
    for step in range(1, LONGEST):
        inside = inside & np.roll(part.joined, 1 - step)
        inside[-step:] = False
        yield inside


def frequent_bins(texts: DataFrame, least: int) -> np.ndarray:
    """One bit for each bin, a row for each length: whether it counts at least ``least`` phrases.

    6 MB whatever the corpus.
    """
    least = min(least, 255)

    def count(batches: Batches) -> Batches:
        seen = np.zeros((LONGEST - 1, 1 << BIN_BITS), dtype=np.uint8)
        for part in _parts(batches):
            for length, (bins, inside) in enumerate(zip(_bins(part), _within(part))):
                bins, n = np.unique(bins[inside], return_counts=True)
                seen[length, bins] = np.minimum(seen[length, bins] + n, least)
        blocks = seen.reshape(-1, 1 << BLOCK_BITS)
        for block in np.flatnonzero(blocks.any(axis=1)).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([blocks[block].tobytes()])],
                                             names=["block", "counts"])

    def add(batches: Batches) -> Batches:
        block, total = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(total >= least).tobytes()])],
                                              names=["block", "bits"])

        for batch in batches:
            for i in range(batch.num_rows):
                if (key := batch.column(0)[i].as_py()) != block:
                    if block is not None:
                        yield done()
                    block, total = key, np.zeros(1 << BLOCK_BITS, dtype=np.uint16)
                total = np.minimum(total + np.frombuffer(batch.column(1)[i].as_py(), dtype=np.uint8), least).astype(np.uint16)
        if block is not None:
            yield done()

    counted = texts.mapInArrow(count, "block int, counts binary").repartition("block").sortWithinPartitions("block")
    bits = np.zeros(((LONGEST - 1) << (BIN_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), dtype=np.uint8)
    for row in counted.mapInArrow(add, "block int, bits binary").collect():
        bits[row.block] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.reshape(LONGEST - 1, -1)


def _starts(frequent: np.ndarray) -> Callable[[Batches], Batches]:
    """Count the phrases that start at each word, as long as they may be frequent."""
    def run(batches: Batches) -> Batches:
        for part in _parts(batches):
            columns, on = [part.word + 1], np.ones(len(part.word), dtype=bool)
            for length, (bins, inside) in enumerate(zip(_bins(part), _within(part))):
                bit = frequent[length, bins >> 3] >> (7 - (bins & 7)).astype(np.uint8) & 1
                on = on & np.roll(on, -1) & inside & (bit == 1)  # without its last or first word it may be frequent too
                columns.append(np.where(on, np.roll(part.word, -length - 1) + 1, 0))
            key, base = part.lang, len(part.words) + 1
            for column in columns:
                key = np.unique(key * base + column, return_inverse=True)[1]
            _, at, n = np.unique(key, return_index=True, return_counts=True)
            words = [part.words.take(pa.array(c[at] - 1, mask=c[at] == 0)).cast(pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([part.langs.take(pa.array(part.lang[at])).cast(pa.string()), *words, pa.array(n)],
                                             names=["lang", *WORDS, "n"])
    return run


def _counted(least: int) -> Callable[[Batches], Batches]:
    """Counts of phrases of every length from sorted starts.

    Only phrases that a batch holds whole can be left out as rare; those at its
    ends may go on in the next and are added up afterwards.
    """
    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            n = batch.column(LONGEST + 1).to_numpy()
            new = np.ones(rows, dtype=bool)
            new[1:] = False
            for depth in range(LONGEST + 1):
                column = pc.fill_null(batch.column(depth), "")
                new[1:] |= pc.not_equal(column.slice(1), column.slice(0, rows - 1)).to_numpy(zero_copy_only=False)
                if not depth:
                    continue
                start = np.flatnonzero(new)
                total = np.add.reduceat(n, start)
                keep = total >= least
                keep[[0, -1]] = True
                keep &= pc.is_valid(batch.column(depth)).to_numpy(zero_copy_only=False)[start]
                at = pa.array(start[keep])
                words = [batch.column(d).take(at) if d <= depth else pa.nulls(len(at), pa.string()) for d in range(LONGEST + 1)]
                yield pa.RecordBatch.from_arrays([*words, pa.array(total[keep])], names=["lang", *WORDS, "n"])
    return run


def phrase_counts(texts: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Occurrences of all phrases of 1 to 4 words that occur ``least`` times, and words per language.

    ``texts`` has lang and text, neither null.  Returns (lang, words, f) and (lang, n).
    """
    import_on_workers(texts.sparkSession)
    order = ["lang", *WORDS]
    schema = ", ".join(f"{c} string" for c in order) + ", n bigint"
    starts = written(texts.mapInArrow(_starts(frequent_bins(texts, least)), schema), "phrase-starts")
    stream = starts.repartitionByRange(*order).sortWithinPartitions(*order)
    counts = stream.mapInArrow(_counted(least), schema).groupBy(*order).agg(F.sum("n").alias("f")).filter(F.col("f") >= least)
    return (written(counts.select("lang", F.array_compact(F.array(*WORDS)).alias("words"), "f"), "phrase-counts"),
            starts.groupBy("lang").agg(F.sum("n").alias("n")))


def _lockstep(batches: Batches) -> Batches:
    """From counts in order of their words: each phrase's beginnings, and its most frequent extension by a word.

    All beginnings of a frequent phrase are frequent, so they have just passed
    and are still open.
    """
    names = ["lang", "words", "f", "parts", "longer"]
    kinds = [pa.string(), pa.list_(pa.string()), pa.int64(), pa.list_(pa.int64()), pa.int64()]
    opened, out = [], []  # rows of output, each an extension of the one before

    for batch in batches:
        for lang, words, f in zip(*[c.to_pylist() for c in batch.columns]):
            while opened and (opened[-1][0] != lang or opened[-1][1] != words[:len(opened)]):
                out.append(opened.pop())
            if opened:
                opened[-1][4] = max(opened[-1][4], f)
            opened.append([lang, words, f, [row[2] for row in opened], 0])
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 5, kinds)], names=names)
        out = []
    if opened:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*opened), kinds)], names=names)


def _stream(counts: DataFrame) -> DataFrame:
    """Counts in the order of their words, with beginnings and extensions."""
    return (counts.repartition("lang", F.col("words")[0]).sortWithinPartitions("lang", "words")
            .mapInArrow(_lockstep, "lang string, words array<string>, f bigint, parts array<bigint>, longer bigint"))


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """The best ``top`` phrases of 2 to 4 words of each language (docs: lang, text).

    A phrase occurring ``a`` times is cut in two parts, of ``l`` and ``r``
    occurrences, where that gives the lowest score, 2,000,000 * a / (l + r)
    rounded down; of equal cuts the first counts.  Phrases are left out if a
    longer frequent one holds ``covered`` percent of their occurrences.  ``n``
    is the number of words of the language.

    Null texts count as empty and a null language as ``und``; an empty
    table has no phrases.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), text_or_empty().alias("text"))
    counts, sizes = phrase_counts(texts, least)
    left = _stream(counts)
    right = _stream(counts.withColumn("words", F.reverse("words"))).select(
        "lang", F.reverse("words").alias("words"), F.col("parts").alias("ends"), F.col("longer").alias("longer_left"))
    both = left.join(right, ["lang", "words"]).filter(F.size("words") > 1)
    wide = F.col("f").cast("decimal(19,0)")
    longer = F.greatest("longer", "longer_left").cast("decimal(19,0)")
    cuts = F.expr("""array_min(transform(sequence(1, size(words) - 1), k -> struct(
        (2000000BD * cast(f AS decimal(19,0))) div (cast(parts[k - 1] AS decimal(19,0)) + ends[size(words) - k - 1]) AS score,
        k, parts[k - 1] AS l, ends[size(words) - k - 1] AS r)))""")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (both.filter(longer * 100 < wide * covered).withColumn("cut", cuts)
            .select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .join(sizes, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(table(spark, folder, "documents"))
