"""A Merkle tree over a dataset's rows that stores only every few levels.

Each row's hash is a leaf, leaves are ordered by id within each part of the
data, and neighbours are hashed in pairs up to the part's root; the parts'
roots form a small tree of their own.  Anyone who holds the root can check one
row with the few sibling hashes on its way up.

Storing all levels would double the leaves.  Here only every ``LEVELS``-th one
is written.  A stored node stands for an aligned subtree of at most
``2 ** LEVELS`` stored nodes below it; when proofs are wanted, each subtree is
hashed again from those, gives its siblings, and is forgotten.  Subtrees are
independent rows of a DataFrame, so a part with most of the data is spread over
all tasks, and a lost executor costs only its own subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from .workers import import_on_workers, table, written

LEVELS = 8
Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
HEX = 64
# One step of a proof: on which side the sibling stands (``-`` if a node has none), then its hash.
LEFT, RIGHT, NONE = "<", ">", "-"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def grow(nodes: list[str], levels: int | None) -> list[list[str]]:
    """The levels above ``nodes``, lowest first: so many, or up to a single node."""
    rows = [nodes]
    while len(rows[-1]) > 1 if levels is None else len(rows) <= levels:
        low = rows[-1]
        rows.append([digest("".join(low[i:i + 2])) for i in range(0, len(low), 2)])
    return rows


def steps(rows: list[list[str]], at: int) -> str:
    """The siblings of node ``at`` of the lowest row, up to the highest row."""
    out = []
    for row in rows[:-1]:
        other = at ^ 1
        out.append(NONE if other >= len(row) else (RIGHT if other > at else LEFT) + row[other])
        at >>= 1
    return "".join(out)


def siblings(proof: str) -> str:
    """The hashes of a proof's siblings, one after another."""
    return proof.replace(LEFT, "").replace(RIGHT, "").replace(NONE, "")


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    node, at = leaf, 0
    while at < len(proof):
        side = proof[at]
        other = "" if side == NONE else proof[at + 1:at + 1 + HEX]
        node = digest(other + node if side == LEFT else node + other)
        at += 1 + len(other)
    return node


def field(value: Column) -> Column:
    """A field as it enters a leaf: its UTF-8 length, a colon and its text; ``-`` if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(*values: Column) -> Column:
    """SHA-256 over a row's fields, as lower-case hex."""
    return F.sha2(F.concat(*[field(v) for v in values]).cast("binary"), 256)


def numbered(leaves: DataFrame, part: str, order: list[str]) -> DataFrame:
    """Write the leaves in order; add their place ``at`` (from 0) in their part and the part's ``size``.

    Tasks hold ranges of the order, so a leaf's place is that in its task after
    the leaves of its part in earlier tasks.
    """
    ranges = leaves.repartitionByRange(part, *order).sortWithinPartitions(part, *order)
    tagged = written(ranges.select("*", F.spark_partition_id().alias("_task"),
                                   F.monotonically_increasing_id().alias("_row")), "manifest-leaves")
    spans = tagged.groupBy(F.col(part).alias("_part"), F.col("_task").alias("_in")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))  # about one row a task
    here = Window.partitionBy("_part")
    before = F.sum("_n").over(here.orderBy("_in")) - F.col("_n")
    spans = spans.select("_part", "_in", "_first", before.alias("_before"), F.sum("_n").over(here).alias("size"))
    return (tagged.join(spans, F.col(part).eqNullSafe(F.col("_part")) & (F.col("_task") == F.col("_in")))
            .withColumn("at", F.col("_row") - F.col("_first") + F.col("_before"))
            .drop("_part", "_in", "_first", "_before", "_row", "_task"))


def _subtrees(nodes: DataFrame, levels: int) -> DataFrame:
    """Stored nodes gathered into aligned subtrees of at most ``2 ** levels``, as arrays ordered by place."""
    rest = [c for c in nodes.columns if c not in ("part", "size", "at")]
    rows = F.sort_array(F.collect_list(F.struct("at", *rest)))
    return nodes.groupBy("part", "size", F.shiftright("at", levels).alias("up")).agg(rows.alias("rows"))


def _height(size: int, levels: int) -> int | None:
    """Levels from a subtree's stored nodes to its top; None, up to the root, in a part that is down to one subtree."""
    return None if size <= 1 << levels else levels


def _tops(levels: int) -> Work:
    """Hash each subtree up to its top."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size, nodes = (c[i].as_py() for c in batch.columns[2:])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), pa.array([-(-size >> levels)], pa.int64()), batch.column(1).slice(i, 1),
                     pa.array([grow(nodes, _height(size, levels))[-1][0]])], names=["part", "size", "at", "node"])
    return run


def store(leaves: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """The stored levels over written ``leaves`` (part, size, at, node and any more), lowest first.

    The last level holds one node for each part, its root.
    """
    import_on_workers(leaves.sparkSession)
    kind = leaves.schema["part"].dataType.simpleString()
    kept, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(kept) == 1:
        below = _subtrees(kept[-1].select("part", "size", "at", "node"), levels)
        tops = below.select("part", "up", "size", "rows.node").mapInArrow(
            _tops(levels), f"part {kind}, size bigint, at bigint, node string")
        kept.append(written(tops, "manifest-level"))
        largest = -(-largest >> levels)
    return kept


def _regenerate(levels: int) -> Work:
    """Hash each subtree again and put its siblings before the proof of its top."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size, above, nodes = (c[i].as_py() for c in batch.columns[3:])
                rows = grow(nodes, _height(size, levels))
                found = pa.array([[steps(rows, k) + above for k in range(len(nodes))]], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([*[c.slice(i, 1) for c in batch.columns[:3]], found],
                                                 names=["part", "up", "rows", "proofs"])
    return run


def proofs(stored: list[DataFrame], above: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Every leaf with all its columns and its ``proof``, the steps from it to the top.

    ``above`` (part, proof) holds the steps that follow each part's root, empty
    for a tree that stands alone.
    """
    found = above.select("part", F.lit(0).cast("bigint").alias("at"), "proof")
    for level in reversed(stored[:-1]):
        tops = found.select(F.col("part").alias("_part"), F.col("at").alias("_at"), "proof")
        subtrees = _subtrees(level, levels)
        schema = subtrees.select("part", "up", "rows").schema.add("proofs", ArrayType(StringType()))
        found = (subtrees.join(tops, F.col("part").eqNullSafe(F.col("_part")) & (F.col("up") == F.col("_at")))
                 .select("part", "up", "rows", "size", "proof", "rows.node").mapInArrow(_regenerate(levels), schema)
                 .select("part", F.explode(F.arrays_zip("rows", "proofs")).alias("_leaf"))
                 .select("part", "_leaf.rows.*", F.col("_leaf.proofs").alias("proof")))
    return found


def manifest(leaves: DataFrame, part: str, order: list[str], levels: int = LEVELS) -> tuple[DataFrame, DataFrame]:
    """Build the tree over ``leaves`` (a ``node`` hash and any other columns).

    Returns the parts (part, subroot, root) and the leaves with their proofs.
    Leaves of a part are ordered by the ``order`` columns, nulls first, parts by
    name; equal leaves may change places, which changes nothing.  An empty
    table has no parts and no root.
    """
    placed = numbered(leaves, part, order).withColumnRenamed(part, "part")
    stored = store(placed, levels)
    everyone = Window.partitionBy()  # one row for each part
    parts = stored[-1].select(
        F.lit(0).alias("part"), F.count(F.lit(1)).over(everyone).alias("size"),
        (F.row_number().over(Window.orderBy("part")) - 1).cast("bigint").alias("at"), "node", F.col("part").alias("name"))
    top = store(written(parts, "manifest-parts"), levels)
    named = proofs(top, top[-1].select("part", F.lit("").alias("proof")), levels)
    named = written(named.select(F.col("name").alias("part"), F.col("node").alias("subroot"), "proof"), "manifest-roots")
    return named.select("part", "subroot", top[-1].select("node").scalar().alias("root")), proofs(stored, named.select("part", "proof"), levels)


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, nodes = batch.column(batch.num_columns - 1).to_pylist(), batch.column(batch.num_columns - 2).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array([digest(siblings(p)) for p in found], pa.string()),
             pa.array([fold(n, p) for n, p in zip(nodes, found)], pa.string())],
            names=[*batch.schema.names[:-2], "proof_sha256", "folded_root"])


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document against the root, after every seventh one (by its id's CRC-32) was tampered with.

    Tampering adds 1 to ``n_chars``; a null count stays, so such a document
    still verifies.  Proofs come from the untampered tree.
    """
    docs = table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = F.col("n_chars").cast("decimal(20,0)") + 1
    tampered = F.when(hit, leaf_hash(*fields[:3], changed, fields[4]))
    leaves = written(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang",
                                 leaf_hash(*fields).alias("node"), tampered.alias("tampered")), "manifest-rows")
    parts, proven = manifest(leaves, "lang", ["doc_id", "node"])
    rows = proven.select("doc_id", "part", "node", F.coalesce("tampered", "node").alias("shown"), "proof").mapInArrow(
        _checked, f"doc_id bigint, part {leaves.schema['lang'].dataType.simpleString()}, node string, "
                  "proof_sha256 string, folded_root string")
    named = parts.withColumnRenamed("part", "lang")
    return rows.join(named, F.col("part").eqNullSafe(F.col("lang"))).select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
