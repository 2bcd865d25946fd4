"""Find all document pairs whose word n-grams overlap, with a MinHash LSH forest.

1. Equal texts form a class; one text stands for each.
2. Every text gets a MinHash signature.  Each tree of the forest reads the
   signatures as a prefix trie, starting at a different place.
3. In each tree a text's prefix is shortened to the depth that the target
   recall needs, and the text meets all rows under it, in blocks where they
   are many; rows whose signatures agree well enough are joined into one
   group.  The number of trees follows from the depth and the recall.
4. All texts of a group are compared exactly, in blocks, so every link inside
   a group is found however many partners a text has.

Only ids and signatures travel through the forest, and a group's links are
counted, not listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components, least_reachable
from .workers import import_on_workers, table, text_or_empty, written

WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.999
# Depth to which prefixes are shortened: unrelated texts have parted there.
PREFIX = 4
STEP = 6  # signature places between the starts of two trees
# Signatures of a pair at the threshold agree at least this much, but for 1 pair in 10,000.
DEVIATIONS = 4.0
BLOCK_TEXTS = 1000
BLOCK_BYTES = 16_000_000
RARE = 24  # texts up to which the pairs of an n-gram or a prefix are listed one by one


def trees_for(similarity: float, recall: float) -> int:
    """Trees needed so that a pair at the threshold shares a prefix in one of them."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** PREFIX))


def shingles(texts: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every n-gram, number of n-grams per text).

    A text of fewer than ``n`` words has one n-gram, all its words; an empty
    one has none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.cast(pa.large_string())))
    coded = words.values.dictionary_encode()
    known = coded.dictionary.to_numpy(zero_copy_only=False)
    code = pd.util.hash_array(known.astype(object), categorize=False)
    code[known == ""] = 0
    flat = code[coded.indices.to_numpy(zero_copy_only=False)]
    bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
    size = np.diff(bounds)
    blank = np.zeros(len(size), dtype=bool)
    blank[size > 0] = flat[bounds[:-1][size > 0]] == 0
    count = np.where(blank, 0, np.where(size >= n, size - n + 1, np.minimum(size, 1)))
    short = np.repeat(np.minimum(size, n), count)
    ends = np.cumsum(count)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[:-1] - (ends - count), count)
    flat = np.append(flat, np.zeros(n, dtype=np.uint64))
    mixed = short.astype(np.uint64)
    for k in range(n):
        mixed = (mixed ^ np.where(k < short, flat[at + k], np.uint64(0))) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed, count


def _signer(places: int, n: int):
    rng = np.random.default_rng(5)
    flip = rng.integers(0, 1 << 32, places, dtype=np.uint32)
    spread = rng.integers(0, 1 << 31, places, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows = batch.slice(at, 2000)
                hashes, count = shingles(rows.column(1), n)
                used = np.flatnonzero(count)
                if not len(used):
                    continue
                starts = (np.cumsum(count) - count)[used]
                low = (hashes >> np.uint64(32)).astype(np.uint32)
                least = np.empty((len(used), places), dtype=np.uint8)
                for k in range(places):
                    value = (low ^ flip[k]) * spread[k]
                    value ^= value >> np.uint32(16)
                    value *= np.uint32(0x85EBCA6B)
                    top = np.minimum.reduceat(value, starts)
                    least[:, k] = ((top * np.uint32(0xC2B2AE35)) >> np.uint32(24)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(used)), pa.array([r.tobytes() for r in least], pa.binary())],
                    names=["id", "signature"])

    return sign


def _agreeing(marks: np.ndarray, start: np.ndarray, size: np.ndarray, low: np.ndarray, high: np.ndarray,
              block: np.ndarray, agree: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows of the same run (first row, rows) whose signatures agree at this share of places."""
    least = agree * marks.shape[1]
    pairs = [np.zeros((2, 0), dtype=np.int64)]
    few = (size > 1) & (size <= RARE)
    left = np.repeat((start + size)[few], size[few])  # end of each row's run
    rows = left - np.concatenate([np.arange(n, 0, -1) for n in size[few]] or [left])
    for step in range(1, RARE):
        inside = rows + step < left
        rows, left = rows[inside], left[inside]
        near = rows[(marks[rows] == marks[rows + step]).sum(axis=1) >= least]
        pairs.append(np.stack([near, near + step]))
    for first, n in zip(start[size > RARE], size[size > RARE]):
        run = slice(first, first + n)
        one, two = (first + np.flatnonzero(block[run] == side[first]) for side in (low, high))
        common = np.zeros((len(one), len(two)), dtype=np.min_scalar_type(marks.shape[1]))
        for a, b in zip(marks[one].T.copy(), marks[two].T.copy()):
            common += a[:, None] == b
        a, b = np.nonzero(common >= least)
        pairs.append(np.stack([one[a], two[b]]))
    a, b = np.concatenate(pairs, axis=1)
    return a, b


def _meeting(agree: float):
    """Edges between rows under one prefix whose signatures agree; a run of rows may span batches."""
    def link(columns: list[np.ndarray]) -> pa.RecordBatch:
        prefix, low, high, block, ids, marks = columns
        start = _runs(prefix, low, high)
        a, b = _agreeing(marks, start, np.diff(start, append=len(ids)), low, high, block, agree)
        used, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
        distinct, at = np.unique(ids[used], return_inverse=True)  # a text has a row under each of its prefixes
        root = least_reachable(distinct, *at[ends].reshape(2, -1))
        met = root != distinct
        return pa.RecordBatch.from_arrays([pa.array(distinct[met]), pa.array(root[met])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            marks = np.frombuffer(b"".join(batch.column(5).to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1)
            columns = [*(c.to_numpy() for c in batch.columns[:5]), marks]
            if held:
                columns = [np.concatenate(pair) for pair in zip(held, columns)]
            last = _runs(*columns[:3])[-1]
            held = [c[last:] for c in columns]
            if last:
                yield link([c[:last] for c in columns])
        if held:
            yield link(held)

    return run


def _runs(*keys: np.ndarray) -> np.ndarray:
    """First row of every run of equal keys."""
    return np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0)))


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Deal rows (id, blocks) to all pairs of blocks of their key, as (low, high), and sort them by these.

    Block i meets every block j: as the low side for j >= i, as the high side below.
    """
    kept = [c for c in rows.columns if c not in (key, "blocks")]
    dealt = (rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
                     *kept))
    return dealt.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def candidates(signed: DataFrame, trees: int, agree: float) -> DataFrame:
    """Edges (a, b) that connect all rows (id, signature) which share a prefix in a tree and agree well enough."""
    prefixes = F.array(*(F.xxhash64(F.lit(tree), F.substring("signature", tree * STEP + 1, PREFIX))
                         for tree in range(trees)))
    forest = signed.select(F.explode(prefixes).alias("prefix"), "id", "signature")
    crowded = written(forest.groupBy("prefix").count().filter(F.col("count") > BLOCK_TEXTS)
                      .select("prefix", F.ceil(F.col("count") / BLOCK_TEXTS).cast("int").alias("blocks")), "crowded")
    rows = forest.join(crowded, "prefix", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return _in_blocks(rows, "prefix").mapInArrow(_meeting(agree), "a bigint, b bigint")


def overlaps(hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Jaccard similarity of every two texts, from their n-gram hashes."""
    texts = len(count)
    doc = np.repeat(np.arange(texts), count)
    order = np.lexsort((doc, hashes))
    hashes, doc = hashes[order], doc[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    hashes, doc = hashes[fresh], doc[fresh]
    size = np.bincount(doc, minlength=texts)
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, dtype=np.int64)
    spread = np.diff(first, append=len(hashes))
    common = np.zeros(texts * texts, dtype=np.float32)
    for k in range(2, RARE + 1):
        at = first[spread == k]
        if len(at):
            rows = doc[at[:, None] + np.arange(k)]
            pairs = (rows[:, :, None] * texts + rows[:, None, :]).ravel()
            np.add.at(common, pairs, np.float32(1))
    common = common.reshape(texts, texts)
    frequent = np.flatnonzero(spread > RARE)
    for part in range(0, len(frequent), 2048):
        chosen = frequent[part:part + 2048]
        present = np.zeros((texts, len(chosen)), dtype=np.float32)
        for column, g in enumerate(chosen):
            present[doc[first[g]:first[g] + spread[g]], column] = 1
        common += present @ present.T
    return common / np.maximum(size[:, None] + size[None, :] - common, 1)


def _comparer(similarity: float, n: int):
    def compare(rows: pa.Table) -> pa.RecordBatch:
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        key = np.stack([rows[c].to_numpy() for c in ("group", "low", "high")])
        block = rows["block"].to_numpy()
        change = np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))
        group = np.cumsum(change)
        hashes, count = shingles(rows["text"].combine_chunks(), n)
        hashes = hashes ^ (np.repeat(group, count).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        linked = overlaps(hashes, count) >= similarity - 1e-6
        np.fill_diagonal(linked, False)
        across = key[1] != key[2]
        linked &= ~(across[:, None] & (block[:, None] == block[None, :]))
        root = least_reachable(ids, *np.nonzero(linked))
        links = linked @ copies.astype(np.float64)
        found = links > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[found]), pa.array(root[found]), pa.array(links[found].astype(np.int64))],
            names=["a", "b", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = size = 0
        last = None
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("group", "low", "high"))))
            sizes = pc.binary_length(batch["text"]).to_pylist()
            begin = 0
            for at, key in enumerate(keys):
                if key != last and (rows >= BLOCK_TEXTS or size >= BLOCK_BYTES):
                    held.append(batch.slice(begin, at - begin))
                    yield compare(pa.Table.from_batches(held))
                    held, rows, size, begin = [], 0, 0, at
                last = key
                rows += 1
                size += sizes[at]
            held.append(batch.slice(begin))
        if rows:
            yield compare(pa.Table.from_batches(held))

    return run


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, n: int = WORDS,
                      recall: float = TARGET_RECALL) -> DataFrame:
    """Links between the documents (doc_id, text) whose word ``n``-grams have at least this Jaccard similarity.

    Returns one row per input row: doc_id, ``n_links`` (other documents linked
    directly, equal texts included) and ``class_id`` (smallest id reachable by
    links, itself included).  Null and empty texts link with nothing.  Rows
    with a null id are returned with null class and no links.  Rows that share
    an id count as one document, equal rows as one text.  Words are separated
    by ASCII white space and compared as they are.
    """
    import_on_workers(docs.sparkSession)
    text = text_or_empty()
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    real = F.col("doc_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]")
    keys = written(rows.select("doc_id", F.when(real, F.md5("text")).alias("mark")), "marks")
    classes = written(keys.filter("mark IS NOT NULL").groupBy("mark").agg(
        F.min("doc_id").alias("id"), F.count_distinct("doc_id").alias("copies")), "classes")

    trees = trees_for(similarity, recall)
    places = trees * STEP
    # One row per distinct text: the id's own row, once if it is repeated, and not every copy's.
    first = classes.select("mark", F.col("id").alias("doc_id"), "copies")
    texts = (rows.filter(real).withColumn("mark", F.md5("text")).join(first, ["mark", "doc_id"])
             .dropDuplicates(["mark", "doc_id"])
             .select(F.col("doc_id").alias("id"), "mark", "text", "copies"))
    signed = written(texts.select("id", "text").mapInArrow(_signer(places, n), "id bigint, signature binary"),
                     "signatures")
    agree = similarity - DEVIATIONS * math.sqrt(similarity * (1 - similarity) / places)
    groups = components(candidates(signed, trees, agree))

    members = written(texts.join(groups, "id").select("id", "text", "copies", F.col("component").alias("group")),
                      "members")
    sizes = members.groupBy("group").agg(F.count("*").alias("texts"), F.sum(F.octet_length("text")).alias("bytes"))
    blocks = F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("bytes") / BLOCK_BYTES)).cast("int")
    dealt = _in_blocks(members.join(sizes.select("group", blocks.alias("blocks")), "group")
                       .select("group", "id", "copies", "text", "blocks"), "group")
    found = written(dealt.mapInArrow(_comparer(similarity, n), "a bigint, b bigint, links bigint"), "links")

    joined = components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    per_class = (classes.join(links, "id", "left").join(joined, "id", "left")
                 .select("mark", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("class_id")))
    return keys.join(per_class, "mark", "left").select(
        "doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_id", "doc_id").alias("class_id"))


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate class and number of links: 5-word n-grams, similarity 0.8."""
    found = similar_documents(table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def without_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate class, the one of smallest id, once.

    Documents without an id are kept, since they can't be compared.  Of rows
    that share an id, each different text is kept.
    """
    import_on_workers(spark)
    kept = (similar_documents(docs).filter("doc_id = class_id").select(F.col("doc_id").alias("_kept")).distinct())
    named = (docs.filter("doc_id IS NOT NULL").withColumn("_mark", F.md5("text")).repartition("doc_id")
             .dropDuplicates(["doc_id", "_mark"]).drop("_mark"))
    return (named.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi")
            .unionByName(docs.filter("doc_id IS NULL")))
