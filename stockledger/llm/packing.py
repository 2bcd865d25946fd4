"""Pack documents into training sequences of several context sizes.

Each document becomes its subword ids plus an end id.  Pieces are routed to
context-size tiers by their length (2048, 1024, 512, 256), every tier is
packed with its longest pieces first, and the gaps of long windows are filled
with the longest shorter pieces that fit.  Only where nothing fits is a piece
cut.  Finished sequences are dealt into step groups of equal token count and
similar attention cost.

A task packs the rows it scans, block by block, and hands what is left over
to its next block: nothing is shuffled, memory is bounded by a block, and a
lost task is redone from its input alone.  Only a task's last sequence can be
left partly filled.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .subwords import encoder
from .workers import import_on_workers, table, text_or_empty, tokenizer_path

WINDOW = 2048
SMALLEST_TIER = 256
END_ID = 1
# A gap below this many tokens in a full-size window is padded rather than filled by a cut.
LEAST_CUT = 16
BLOCK_TOKENS = 4_000_000
SLOTS_PER_STEP = 8
ENCODE_ROWS = 1000

SCHEMA = ("{id} {type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, context int, step_id bigint")


class Stock:
    """Pieces (document, start, length) on shelves by length."""

    def __init__(self):
        self.shelves: dict[int, list] = {}
        self.lengths: list[int] = []
        self.tokens = 0

    def put(self, doc, start: int, length: int) -> None:
        if length not in self.shelves:
            self.shelves[length] = []
            insort(self.lengths, length)
        self.shelves[length].append((doc, start, length))
        self.tokens += length

    def take(self, most: int) -> tuple | None:
        """The longest piece of at most ``most`` tokens."""
        at = bisect_right(self.lengths, most)
        if not at:
            return None
        length = self.lengths[at - 1]
        piece = self.shelves[length].pop()
        if not self.shelves[length]:
            del self.shelves[length]
            self.lengths.pop(at - 1)
        self.tokens -= length
        return piece


def pack_block(stock: Stock, last: bool) -> Iterator[tuple[int, list]]:
    """Fill windows from the stock as (tier, pieces); unless ``last``, a window that runs dry goes back."""
    tier = WINDOW
    while stock.lengths:
        while tier > SMALLEST_TIER and stock.lengths[-1] <= tier // 2:
            tier //= 2
        pieces, gap = [], tier
        while gap and stock.lengths:
            piece = stock.take(gap)
            if piece is None:
                if tier == WINDOW and gap < LEAST_CUT:
                    break
                doc, start, length = stock.take(WINDOW)
                stock.put(doc, start + gap, length - gap)
                piece = doc, start, gap
            pieces.append(piece)
            gap -= piece[2]
        if gap and not stock.lengths and not last:
            for piece in pieces:
                stock.put(*piece)
            return
        yield tier, pieces


def step_groups(windows: list[tuple[int, list]]) -> list[int]:
    """A step group for each window: equal tokens, and attention cost dealt back and forth."""
    slots, filled = [], 0
    for at in sorted(range(len(windows)), key=lambda i: -windows[i][0]):  # halves and quarters share a slot
        if filled % WINDOW == 0:
            slots.append([])
        slots[-1].append(at)
        filled += windows[at][0]
    cost = [sum(p[2] ** 2 for at in slot for p in windows[at][1]) for slot in slots]
    groups = max(1, -(-len(slots) // SLOTS_PER_STEP))
    out = [0] * len(windows)
    for rank, slot in enumerate(sorted(range(len(slots)), key=cost.__getitem__)):
        turn, place = divmod(rank, groups)
        for at in slots[slot]:
            out[at] = place if turn % 2 == 0 else groups - 1 - place
    return out


def _packer(path: str, schema: pa.Schema):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 33
        stock, sequences, steps = Stock(), 0, 0

        def block(last: bool) -> pa.RecordBatch:
            nonlocal sequences, steps
            windows = list(pack_block(stock, last))
            rows: list[tuple] = []
            groups = step_groups(windows)
            for (tier, pieces), group in zip(windows, groups):
                offset = 0
                for (doc_id, ids), start, length in pieces:
                    piece = ids[start:start + length].astype("<u4").tobytes()
                    rows.append((doc_id, start, length, piece, len(ids), base + sequences, offset, tier,
                                 base + steps + group))
                    offset += length
                sequences += 1
            steps += max(groups, default=-1) + 1
            columns = zip(*rows) if rows else [[] for _ in schema]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, ENCODE_ROWS):
                rows = batch.slice(at, ENCODE_ROWS)
                ids = encoder(path).encode(rows.column(1))
                for doc_id, start, end in zip(rows.column(0).to_pylist(), ids.starts.tolist(), ids.ends.tolist()):
                    doc = doc_id, np.append(ids.flat[start:end], np.uint16(END_ID))
                    size = end - start + 1
                    for cut in range(0, size, WINDOW):
                        stock.put(doc, cut, min(WINDOW, size - cut))
                if stock.tokens >= BLOCK_TOKENS:
                    yield block(last=False)
        yield block(last=True)

    return pack


def pack(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document; one row per piece.

    Returns the document's id, ``start`` (its ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` inside the sequence, ``context`` (the tier's
    window) and ``step_id``.  A null or empty text is one end id.  Repeated
    rows and null ids are packed like any other row; other columns are not
    read.  An empty table gives no rows.
    """
    import_on_workers(docs.sparkSession)
    kind = docs.schema[id_column].dataType
    rows = docs.select(F.col(id_column), text_or_empty(text_column).alias("text"))
    schema = SCHEMA.format(id=f"`{id_column}`", type=kind.simpleString())
    from pyspark.sql.pandas.types import to_arrow_type

    arrow = pa.schema([(id_column, to_arrow_type(kind)), ("start", pa.int64()), ("length", pa.int64()),
                       ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                       ("offset", pa.int64()), ("context", pa.int32()), ("step_id", pa.int64())])
    return rows.mapInArrow(_packer(os.fspath(tokenizer_file), arrow), schema)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, each piece with its ids' CRC-32."""
    packed = pack(table(spark, folder, "documents"), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "context", "step_id")


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all given documents, with their ids."""
    return pack(docs, tokenizer_path())
