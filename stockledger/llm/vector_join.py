"""Find all pairs of vectors of high cosine similarity, exactly.

On the unit sphere a cosine is a distance, so the search is a metric range
join.  Pivots drawn from the data part the vectors: each belongs to the cell
of its nearest pivot.  The triangle inequality says into which other cells a
vector must be copied, because a partner could live there.  Cells, cut into
blocks where they are large, are then joined independently of each other:
every vector finds all its partners in its own cell.

In many dimensions unrelated vectors are nearly equally far from all pivots,
and most are copied everywhere: the work then grows with the square of the
rows, as for any exact join of such data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components, least_reachable
from .workers import import_on_workers, key_groups, table, written

COSINE = 0.95
CELL_ROWS = 10_000
MOST_PIVOTS = 1024
BLOCK_ROWS = 10_000
STRIP = 1000
SLACK = 1e-4  # single precision decides outside this distance of the threshold, double inside


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, safe for very large and small components."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _cells(pivots: dict[int, np.ndarray], radius: float):
    """Rows of each vector's own cell and of the cells where a partner may live."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
            for dims in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == dims))
                vectors = rows.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
                centres = pivots.get(int(dims), np.ones((1, dims)) / math.sqrt(dims))
                squares = np.maximum(2 - 2 * unit(vectors) @ centres.T, 0)
                home = squares.argmin(axis=1)
                nearest = squares[np.arange(len(home)), home][:, None]
                between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[home]
                # A partner x of y in cell i has |x-p_i| <= |x-p_home|, so |y-p_i| <= |y-p_home| + 2r; on a straight
                # line between the pivots the same inequality gives the tighter second bound.
                copied = np.sqrt(squares) <= np.sqrt(nearest) + 2 * radius
                copied &= squares - nearest <= 2 * radius * between + 1e-9
                copied[np.arange(len(home)), home] = True
                row, cell = np.nonzero(copied)
                data = rows.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), dims, dtype=np.int32)), pa.array(cell.astype(np.int32)),
                     pa.array(cell == home[row]), data.column(0),
                     pa.array([v.tobytes() for v in vectors], pa.binary()).take(pa.array(row))],
                    names=["dims", "cell", "home", "id", "vector"])

    return deal


def _links(cosine: float):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, ["dims", "cell", "row_block", "column_block"]):
            ids = group["id"].to_numpy()
            vectors = unit(np.frombuffer(b"".join(group["vector"].to_pylist())).reshape(len(ids), -1))
            seeks = group["seeks"].to_numpy()
            mine, theirs = np.flatnonzero(seeks), np.flatnonzero(~seeks)
            single = vectors.astype(np.float32)
            other = single[theirs].T.copy()
            for at in range(0, len(mine), STRIP):
                strip = mine[at:at + STRIP]
                close = single[strip] @ other
                a, b = np.nonzero(close >= cosine - SLACK)
                doubtful = np.flatnonzero(close[a, b] < cosine + SLACK)
                a, b = strip[a], theirs[b]
                sure = np.ones(len(a), dtype=bool)
                sure[doubtful] = np.einsum("ij,ij->i", vectors[a[doubtful]], vectors[b[doubtful]]) >= cosine
                sure &= ids[a] != ids[b]
                a, b = a[sure], b[sure]
                if not len(a):
                    continue
                used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
                root = least_reachable(ids[used], place[:len(a)], place[len(a):])
                links = np.bincount(place[:len(a)], minlength=len(used))
                yield pa.RecordBatch.from_arrays([pa.array(ids[used]), pa.array(root), pa.array(links)],
                                                 names=["a", "b", "links"])

    return join


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between the rows of ``vectors`` (vec_id, embedding) of at least this cosine, in double precision.

    Returns per row: vec_id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (vec_id = component_id).  Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing, nor do vectors of
    different length with each other.  Repeated rows count once; rows with a
    null id have no links and a null component.
    """
    import_on_workers(vectors.sparkSession)
    ids = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                         F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sound = written(ids.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
                    .dropDuplicates(), "vectors")
    wanted = min(MOST_PIVOTS, sound.count() // CELL_ROWS + 1)
    pivots: dict[int, list] = {}
    for row in sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("embedding").collect():
        pivots.setdefault(len(row[0]), []).append(row[0])
    radius = math.sqrt(2 - 2 * cosine) + 1e-9
    dealt = written(sound.select("vec_id", "embedding").mapInArrow(
        _cells({n: unit(np.array(p)) for n, p in pivots.items()}, radius),
        "dims int, cell int, home boolean, id bigint, vector binary"), "cells")

    sizes = dealt.groupBy("dims", "cell").agg(
        F.ceil(F.count_if("home") / BLOCK_ROWS).cast("int").alias("row_blocks"),
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("column_blocks"))
    placed = dealt.join(F.broadcast(sizes), ["dims", "cell"])  # at most MOST_PIVOTS rows, or one for each length
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    seeking = (placed.filter("home").withColumn("row_block", block("row_blocks"))
               .withColumn("column_block", upto("column_blocks")).withColumn("seeks", F.lit(True)))
    found = (placed.filter("row_blocks > 0").withColumn("column_block", block("column_blocks"))
             .withColumn("row_block", upto("row_blocks")).withColumn("seeks", F.lit(False)))
    key = ["dims", "cell", "row_block", "column_block"]
    links = written(seeking.select(*key, "seeks", "id", "vector").union(found.select(*key, "seeks", "id", "vector"))
                    .repartition(*key).sortWithinPartitions(*key)
                    .mapInArrow(_links(cosine), "a bigint, b bigint, links bigint"), "links")
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    joined = components(links.select("a", "b")).withColumnRenamed("id", "vec_id")
    return (ids.select("vec_id").join(counts, "vec_id", "left").join(joined, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates (cosine 0.95) and their component."""
    return similar_vectors(table(spark, folder, "embeddings"))
