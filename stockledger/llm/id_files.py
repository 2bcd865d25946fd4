"""Write documents as compressed token-id frames, in ascending id order, and read them back.

The documents are sorted by ranges of their id; a task writes its range as
frames of whole documents (see ``id_codec``).  A frame is one row of a Parquet
table in shared storage, with the ids and lengths of its documents, so writing
survives lost executors and any frame can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_path
from .id_codec import decode, encode
from .subwords import encoder
from .workers import import_on_workers, table, text_or_empty, tokenizer_path

END_ID = 2
FRAME_IDS = 5_000_000  # the more blocks are coded side by side, the less an id takes
ROWS = 1000
FRAME = "part int, frame int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, ids binary"


def _framer(path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        docs, lengths, flats, held = [], [], [], 0

        def frame() -> pa.RecordBatch:
            row = {"part": part, "frame": number, "doc_ids": docs, "lengths": lengths, "n_ids": held,
                   "ids": encode(np.concatenate(flats))}
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                ids = encoder(path).encode(rows.column(1))
                docs += rows.column(0).to_pylist()
                lengths += (ids.lengths + 1).tolist()
                flats.append(np.insert(ids.flat, ids.ends, end_id))
                held += len(flats[-1])
                if held >= FRAME_IDS:
                    yield frame()
                    docs, lengths, flats, held, number = [], [], [], 0, number + 1
        if docs:
            yield frame()

    return write


def write_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write every document (doc_id, text) as its subword ids and ``end_id`` to a new folder.

    Null ids come first; documents of equal id are ordered by text.  A null or
    empty text is one end id.
    """
    import_on_workers(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_framer(tokenizer_file, end_id), FRAME).write.parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode(row["ids"]).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(row["lengths"], pa.int64()),
                 pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a written folder: doc_id, ``start`` (ids of all before it), n_tokens and ids.

    Ids are little-endian unsigned 32-bit.  A damaged block raises an error.
    """
    import_on_workers(spark)
    frames = spark.read.schema(FRAME).parquet(path)
    upto = Window.orderBy("part", "frame")  # one row for millions of ids
    starts = frames.select("part", "frame", (F.sum("n_ids").over(upto) - F.col("n_ids")).alias("start"))
    return (frames.join(starts, ["part", "frame"]).select("doc_ids", "lengths", "ids", "start")
            .mapInArrow(_read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from the id files, with the CRC-32 of its ids."""
    path = new_work_path(spark, "token-ids")
    write_ids(table(spark, folder, "documents"), path, tokenizer_path())
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
