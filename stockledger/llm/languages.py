"""Identify the languages of mixed-language text.

A word's script narrows its candidate languages, character n-grams score it
under each candidate, and a Viterbi pass over a document's words, which pays a
penalty for every change of language, labels spans.  A document's language is
the one with most letters.

The n-gram model is fitted on a bounded number of labelled documents per
language; everything else runs over whole texts inside the scan, with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .workers import WORD, import_on_workers, table, text_or_empty

# First and last code point of the letters of each script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 300
ORDERS = (1, 2, 3)
TABLE_BITS = 16
SWITCH_PENALTY = 12.0
# A script counts as a language's own from this share of its letters.
SCRIPT_SHARE = 0.02
ROWS = 2000
ADDED = "lang_pred string, score double, spans array<struct<lang: string, first_word: int, words: int>>"
SPACE = 32


def script_of(points: np.ndarray) -> np.ndarray:
    """Script number (from 1) of each code point; 0 for anything else."""
    out = np.zeros(len(points), dtype=np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            out[(points >= first) & (points <= last)] = number
    return out


class Words:
    """Code points, letters and n-gram slots of a list of words."""

    def __init__(self, words: list[str]):
        text = " " + " ".join(words).lower() + " "
        self.points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        space = self.points == SPACE
        self.starts = np.flatnonzero(space)[:-1]  # the space before each word belongs to it
        letters = np.frombuffer("".join("1" if c.isalpha() else "0" for c in text).encode(), dtype=np.uint8) == 49
        self.letters = np.add.reduceat(letters.astype(np.int64), self.starts)
        script = np.where(letters, script_of(self.points), 0)
        self.script = np.maximum.reduceat(script, self.starts)
        self.space = space

    def slots(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per order: the n-gram slot at each place, and whether the n-gram lies in one word."""
        n = len(self.points)
        for order in ORDERS:
            mixed = np.full(n, order, dtype=np.uint32)
            inside = np.ones(n, dtype=bool)
            inside[n - order + 1:] = False
            for k in range(order):
                mixed[:n - k] = (mixed[:n - k] ^ self.points[k:]) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
                if 0 < k < order - 1:
                    inside[:n - k] &= ~self.space[k:]
            if order == 1:
                inside &= ~self.space
            yield mixed >> np.uint32(32 - TABLE_BITS), inside


class LanguageModel:
    """Naive Bayes over character n-grams, with the scripts each language uses."""

    def __init__(self, languages: list[str], words: list[str], language: np.ndarray, count: np.ndarray):
        self.languages = languages
        size = len(languages)
        self.tables = []
        if not size:
            return
        seen = Words(words)
        word_of = np.searchsorted(seen.starts, np.arange(len(seen.points)), side="right") - 1
        for slot, inside in seen.slots():
            sums = np.full((1 << TABLE_BITS, size), 0.5)
            np.add.at(sums, (slot[inside], language[word_of[inside]]), count[word_of[inside]])
            self.tables.append(np.log(sums / sums.sum(axis=0)).astype(np.float32))
        used = np.zeros((len(SCRIPTS) + 1, size))
        np.add.at(used, (seen.script, language), seen.letters * count)
        used[0] = 0
        self.uses = used > SCRIPT_SHARE * np.maximum(used.sum(axis=0), 1)

    def score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(log score of each word under each language, letters of each word)."""
        seen = Words(words)
        total = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        for table_, (slot, inside) in zip(self.tables, seen.slots()):
            total += np.add.reduceat(np.where(inside[:, None], table_[slot], np.float32(0)), seen.starts, axis=0)
        total /= len(ORDERS)
        total[seen.letters == 0] = 0
        own = self.uses[seen.script]
        own[~own.any(axis=1)] = True  # a script no language uses says nothing
        total[~own] -= 4 * SWITCH_PENALTY
        return total, seen.letters


def label_words(scores: np.ndarray, lengths: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best language of every word: Viterbi over all documents at once, one word of each per step."""
    order = np.argsort(-lengths, kind="stable")
    sizes, starts = lengths[order], (np.cumsum(lengths) - lengths)[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")  # documents longer than each step
    best_before = np.zeros(len(scores), dtype=np.uint16)
    switched = np.zeros(scores.shape, dtype=bool)
    value = np.zeros((len(sizes), scores.shape[1]), dtype=np.float32)
    for t in range(longest):
        now = value[:active[t]]
        at = starts[:active[t]] + t
        top = now.max(axis=1)
        best_before[at] = now.argmax(axis=1)
        floor = (top - penalty)[:, None]
        switched[at] = now < floor
        np.maximum(now, floor, out=now)
        now += scores[at]
        now -= top[:, None]
    labels = np.zeros(len(scores), dtype=np.uint16)
    current = value.argmax(axis=1) if len(sizes) else np.zeros(0, dtype=np.int64)
    for t in range(longest - 1, -1, -1):
        at, now = starts[:active[t]] + t, current[:active[t]]
        labels[at] = now
        current[:active[t]] = np.where(switched[at, now], best_before[at], now)
    return labels


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most about ``per_language`` documents (text, lang) of each language.

    The sample is the documents of smallest hash, so reruns agree; the
    word counts that reach the caller are bounded by it.
    """
    spread = F.xxhash64("text")
    usable = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", spread.alias("spread"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("spread"))
    edges = (usable.select("lang", "spread").withColumn("place", place).filter(F.col("place") <= per_language)
             .groupBy("lang").agg(F.max("spread").alias("edge")))
    counts = (usable.join(F.broadcast(edges), "lang").filter("spread <= edge").dropDuplicates(["lang", "spread"])
              .select("lang", F.explode(F.regexp_extract_all("text", F.lit(f"({WORD})"))).alias("word"))
              .groupBy("lang", "word").count().orderBy("lang", "word").toPandas())
    languages = sorted(counts["lang"].unique())
    index = {name: i for i, name in enumerate(languages)}
    return LanguageModel(languages, [w.replace(" ", "") for w in counts["word"]],
                         counts["lang"].map(index).to_numpy(dtype=np.int64), counts["count"].to_numpy(dtype=np.float64))


def _labeller(model: LanguageModel):
    names = pa.array([*model.languages, UNKNOWN], pa.string())
    unknown = len(model.languages)

    def spans_of(labels: np.ndarray, lengths: np.ndarray) -> pa.Array:
        ends = np.cumsum(lengths)
        change = np.ones(len(labels), dtype=bool)
        change[1:] = labels[1:] != labels[:-1]
        change[(ends - lengths)[lengths > 0]] = True
        first = np.flatnonzero(change)
        size = np.diff(first, append=len(labels))
        doc = np.searchsorted(ends, first, side="right")
        parts = pa.StructArray.from_arrays(
            [names.take(pa.array(labels[first])), pa.array(first - (ends - lengths)[doc], pa.int32()),
             pa.array(size, pa.int32())], names=["lang", "first_word", "words"])
        offsets = np.concatenate([[0], np.searchsorted(first, ends)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts)

    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = pc.ascii_split_whitespace(batch.column(batch.num_columns - 1).cast(pa.large_string()))
        coded = words.values.dictionary_encode()
        bounds = words.offsets.to_numpy()
        at = coded.indices.to_numpy(zero_copy_only=False)
        lengths = np.diff(bounds)
        letters = np.zeros((len(lengths), unknown + 1), dtype=np.int64)
        labels = np.zeros(len(at), dtype=np.uint16)
        if len(at) and unknown:
            scores, size = model.score(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
            labels = label_words(scores[at], lengths)
            doc = np.repeat(np.arange(len(lengths)), lengths)
            flat = np.bincount(doc * (unknown + 1) + labels, weights=size[at], minlength=letters.size)
            letters = flat.reshape(letters.shape).astype(np.int64)
        total = letters.sum(axis=1)
        best = np.where(total > 0, letters.argmax(axis=1), unknown)
        share = letters.max(axis=1) / np.maximum(total, 1)
        spans = spans_of(labels, lengths)
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], names.take(pa.array(best)), pa.array(share, pa.float64()), spans],
            names=[*batch.schema.names[:-1], "lang_pred", "score", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                yield label(batch.slice(at, ROWS))

    return run


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share of the letters) and ``spans`` (lang, first_word, words).

    All other columns are kept; columns of ``docs`` with these names are
    replaced.  Null texts, texts without letters, and every text when the
    model knows no language, give ``und`` with score 0.
    """
    import_on_workers(docs.sparkSession)
    added = StructType.fromDDL(ADDED)
    kept = [c for c in docs.columns if c.lower() not in added.names]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], text_or_empty(text_column).alias("_whole_text"))
    return rows.mapInArrow(_labeller(model), StructType(rows.drop("_whole_text").schema.fields + added.fields))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from the labels of three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit(docs.filter(F.col("doc_id").isNotNull() & ~held_out))
    found = identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents in which a learnt language is found; only texts without one go.

    When no document has a label, no language is learnt, and every text with a
    letter stays.
    """
    import_on_workers(spark)
    model = fit(docs.select("text", "lang"))
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    found = identify(docs.withColumn("_source_row", F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
                     .select("_source_row", "text"), model)
    return found.filter(F.col("lang_pred") != UNKNOWN).select("_source_row.*")
