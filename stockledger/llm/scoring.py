"""Score texts by a language model learnt from the corpus.

A word's probability mixes two views: its count among all training words, and
what a self-attention model over subword ids expects after the text before it.
The counts serve known words, the model unknown and rare ones and the context.
The weight of each view is fitted.  Both are chances of whole words that add up
to at most 1: the counts keep a small part for all unknown words together,
which the model deals out by spelling, and a spelling's chance is that of its
ids times that of a word with so many groups of letters, digits or signs.
(Words that differ only in the case of letters beyond A to Z share their ids.)

Each task starts from the same untrained attention model and learns from all its
training texts; the mean of the tasks' weights is the model.  On the way every
word is guessed before it is learnt, which weighs the two views.

Words are counted over all training documents.  Those that make up at least a
millionth of the training words, a million at most, go to every task; the
occurrences of rarer words are joined with their counts in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .attention import IDS, STEPS, AttentionModel
from .subwords import Ragged, encoder
from .workers import import_on_workers, table, text_or_empty, tokenizer_path, written

MOST_COMMON = 1_000_000
SMOOTHING = 0.1
HELD_WORDS = 500_000  # distinct words a task counts before it passes them on
END = 1  # stands for a text's end among the word hashes
ROWS = 1000
GAPS = np.arange(-20, 20, 0.05)  # how much likelier (log10) a word is by its context than by its count
PARTS = ("row bigint, n_words bigint, n_known bigint, base double, score double, "
         "rare_words array<bigint>, rare_scores array<float>")


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """Hash of each word, A-Z in lower case."""
    words = pc.ascii_lower(distinct).to_numpy(zero_copy_only=False).astype(object)
    return pd.util.hash_array(words, categorize=False).view(np.int64)


def _counter(path: str):
    """Counts of words, by hash, and of subword ids."""
    def out(is_id: bool, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_id)), pa.array(keys), pa.array(n)],
                                          names=["is_id", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id, texts = np.zeros(IDS, dtype=np.int64), 0
        keys, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.column(0).slice(at, ROWS).cast(pa.large_string())
                words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(part)).values
                coded = words.filter(pc.not_equal(words, "")).dictionary_encode()
                count = np.bincount(coded.indices.to_numpy(zero_copy_only=False), minlength=len(coded.dictionary))
                ids = encoder(path).encode(coded.dictionary)
                by_id += np.bincount(ids.flat, np.repeat(count, ids.lengths), IDS).astype(np.int64)
                texts += len(part)
                keys, place = np.unique(np.concatenate([keys, word_hashes(coded.dictionary)]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, count]), len(keys)).astype(np.int64)
                if len(keys) > HELD_WORDS:
                    yield out(False, keys, counts)
                    keys, counts = keys[:0], counts[:0]
        if texts:
            yield out(False, np.append(keys, END), np.append(counts, texts))
            used = np.flatnonzero(by_id)
            yield out(True, used, by_id[used])

    return run


def _learner(path: str, model: AttentionModel, known: np.ndarray, counts: np.ndarray, whole: float, last: float):
    """By place: the weights after all texts of a task, times their length; that length; its words by gap."""
    def gaps(texts: pa.Array, guess_ids) -> np.ndarray:
        coded, bounds, ids = encoder(path).encode_words(texts)
        by_id, _ = guess_ids(ids.flat, np.diff(np.concatenate([[0], ids.ends])[bounds]))
        common, count = _common_counts(word_hashes(coded.dictionary), known, counts)
        index = coded.indices.to_numpy(zero_copy_only=False)
        used = (common & (pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) > 0))[index]
        # Each word is counted without itself.
        gap = _by_word(path, ids, by_id, last)[used] - np.log10((count[index][used] - 1 + SMOOTHING) / whole)
        return np.bincount(np.searchsorted(GAPS[1:], gap), minlength=len(GAPS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, early, words = 0, [], np.zeros(len(GAPS))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                texts = batch.column(0).slice(at, ROWS).cast(pa.large_string())
                unready = model.steps < STEPS
                found = gaps(texts, model.go_on)
                seen += pc.sum(pc.binary_length(texts)).as_py() or 0
                if unready:
                    early.append(texts)
                else:
                    words += found
        if seen:
            texts = pa.concat_arrays(early)
            ids = encoder(path).encode(texts)
            model.begin(ids.flat, ids.lengths)  # a task with few texts repeats them
            words += gaps(texts, model.score)  # the guesses of an untrained model say nothing
            values = np.concatenate([*(w.ravel() * float(seen) for w in model.weights.values()), [seen], words])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

    return run


def learn_context(training: DataFrame, path: str, id_counts: np.ndarray, known: np.ndarray, counts: np.ndarray,
                  whole: float, last: float) -> tuple[AttentionModel, np.ndarray]:
    """The attention model learnt from all texts, and how many of their known words have each of ``GAPS``."""
    model = AttentionModel(id_counts)
    learnt = training.mapInArrow(_learner(path, model, known, counts, whole, last), "place bigint, value double")
    sums = learnt.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")["value"].to_numpy()
    if not len(sums):
        return model, np.zeros(len(GAPS))
    *parts, seen, words = np.split(sums, np.cumsum([*(w.size for w in model.weights.values()), 1]))
    for (name, old), part in zip(model.weights.items(), parts):
        model.weights[name] = (part / seen).reshape(old.shape).astype(np.float32)
    model.moments = {}  # only training needs them
    return model, words


def last_group(path: str, id_counts: np.ndarray, words: int) -> float:
    """The chance that a word ends after a group of letters, digits or signs: words by groups in the training texts."""
    closes = encoder(path).closes
    groups = int(id_counts[:len(closes)][closes].sum())
    return min(max(words, 1) / max(groups, 1), 1 - 1e-6)


def _by_word(path: str, ids: Ragged, by_id: np.ndarray, last: float) -> np.ndarray:
    """log10 of each word's chance from those of its ids."""
    # Every group closes with an id of its own kind, so spellings of equally many groups add up to at most 1.
    by_id = by_id + np.where(encoder(path).closes[ids.flat], np.log10(1 - last), 0)
    upto = np.concatenate([[0.0], np.cumsum(by_id, dtype=np.float64)])
    return upto[ids.ends] - upto[ids.starts] + np.log10(last / (1 - last))


def _by_context(path: str, model: AttentionModel, texts: pa.Array, last: float):
    """(words, where each text's begin, log10 of the attention model's chance for each word, for each text's end)."""
    coded, bounds, ids = encoder(path).encode_words(texts)
    by_id, at_end = model.score(ids.flat, np.diff(np.concatenate([[0], ids.ends])[bounds]))
    return coded, bounds, _by_word(path, ids, by_id, last), at_end


def _common_counts(hashes: np.ndarray, known: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whether each word is among the known ones, its count)."""
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    common = known[place] == hashes
    return common, np.where(common, counts[place], 0)


def fitted_share(by_count: np.ndarray, guess: np.ndarray, words: np.ndarray | None = None) -> float:
    """Weight of the counts that makes words of these log10 chances likeliest in the mixture.

    ``words`` says how many words have each pair of chances, one by default.
    """
    share = 0.5
    words = np.ones(len(guess)) if words is None else words
    for _ in range(50 if words.any() else 0):
        by_model = (1 - share) * 10.0 ** (guess - by_count)
        share = float(np.clip(np.average(share / (share + by_model), weights=words), 0.01, 0.99))
    return share


def _scorer(path: str, model: AttentionModel, known: np.ndarray, counts: np.ndarray, whole: float, last: float,
            count_share: float):
    def score(batch: pa.RecordBatch, first: int) -> pa.RecordBatch:
        texts = pc.ascii_trim_whitespace(batch.column(0).cast(pa.large_string()))
        coded, bounds, guess, at_end = _by_context(path, model, texts, last)
        filled = (pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) > 0)
        index = coded.indices.to_numpy(zero_copy_only=False)
        hashes = word_hashes(coded.dictionary)
        common, count = _common_counts(hashes, known, counts)
        count = count[index]
        by_count = np.log10((count + SMOOTHING) / whole)
        mixed = np.logaddexp2(np.log2(count_share) + by_count / np.log10(2),
                              np.log2(1 - count_share) + guess / np.log10(2)) * np.log10(2)
        real, sure = filled[index], (filled & common)[index]
        total = lambda values: np.diff(np.concatenate([[0.0], np.cumsum(values)])[bounds])
        rare = np.flatnonzero(real & ~sure)
        offsets = pa.array(np.searchsorted(rare, bounds), pa.int32())
        end_count = counts[np.searchsorted(known, END)]
        end = np.log10((end_count + SMOOTHING) / whole)
        end_mixed = np.log10(count_share * 10 ** end + (1 - count_share) * 10.0 ** at_end)
        columns = [np.arange(first, first + len(texts)), total(real).astype(np.int64), total(sure).astype(np.int64),
                   total(np.where(sure, by_count, 0)) + end, total(np.where(sure, mixed, 0)) + end_mixed]
        lists = [pa.ListArray.from_arrays(offsets, pa.array(hashes[index[rare]])),
                 pa.ListArray.from_arrays(offsets, pa.array(guess[rare].astype(np.float32)))]
        return pa.RecordBatch.from_arrays(
            [*batch.columns[1:], *map(pa.array, columns), *lists],
            names=[*batch.schema.names[1:], "row", "n_words", "n_known", "base", "score", "rare_words", "rare_scores"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                yield score(part, row)
                row += part.num_rows

    return run


def score_texts(docs: DataFrame, learn: Column, tokenizer_file: str) -> DataFrame:
    """Score every document (doc_id, text) by a model that learns from those where ``learn`` holds.

    Returns doc_id, learnt, n_tokens (words and one end), n_known (tokens that
    occur in the training texts), train_tokens, ``base_score`` (log10 by
    smoothed counts alone) and ``score`` (log10 by the mixture).  Null and
    empty texts are one end.  With nothing to learn from, every token is
    unknown.
    """
    import_on_workers(docs.sparkSession)
    rows = docs.select(text_or_empty().alias("text"), F.col("doc_id"), F.coalesce(learn, F.lit(False)).alias("learnt"))
    training = rows.filter("learnt").select("text")
    tallies = written(training.mapInArrow(_counter(tokenizer_file), "is_id boolean, word bigint, n bigint")
                      .groupBy("is_id", "word").agg(F.sum("n").alias("n")), "words")
    counts = tallies.filter("NOT is_id").select("word", "n")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = tokens + SMOOTHING * (distinct + 1)
    common = counts.filter((F.col("n") >= max(2, tokens / MOST_COMMON)) | (F.col("word") == END)).toPandas()
    if END not in set(common["word"]):
        common = pd.DataFrame({"word": [END], "n": [0]})
    common = common.sort_values("word")
    by_id = tallies.filter("is_id").toPandas()
    id_counts = np.bincount(by_id["word"], by_id["n"], IDS)
    texts = int(common.loc[common["word"] == END, "n"].sum())
    known = common["word"].to_numpy(), common["n"].to_numpy(), whole, last_group(tokenizer_file, id_counts, tokens - texts)
    model, words = learn_context(training, tokenizer_file, id_counts, *known)
    count_share = fitted_share(np.zeros(len(GAPS)), GAPS, words)
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = written(rows.mapInArrow(
        _scorer(tokenizer_file, model, *known, count_share),
        f"doc_id {kind}, learnt boolean, {PARTS}"), "scores")

    # Rare words occur a bounded number of times each, so no key of this join is hot.
    rare = (parts.select("row", F.explode(F.arrays_zip("rare_words", "rare_scores")).alias("r"))
            .select("row", F.col("r.rare_words").alias("word"), F.col("r.rare_scores").alias("guess"))
            .join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0))))
    chance = (F.col("n") + SMOOTHING) / F.lit(whole)
    spelling = F.pow(F.lit(10.0), F.col("guess").cast("double"))
    by_count = F.when(F.col("n") > 0, chance).otherwise(F.lit(SMOOTHING / whole) * spelling)
    mixed = F.log10(count_share * by_count + (1 - count_share) * spelling)
    sums = rare.groupBy("row").agg(F.sum(F.log10(chance)).alias("more_base"), F.sum(mixed).alias("more_score"),
                                   F.count_if(F.col("n") > 0).alias("more_known"))
    more = lambda name: F.coalesce(name, F.lit(0))
    end_known = 1 if tokens else 0
    return parts.join(sums, "row", "left").select(
        "doc_id", "learnt", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + more("more_known") + end_known).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + more("more_base")).alias("base_score"), (F.col("score") + more("more_score")).alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model learnt from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(table(spark, folder, "documents"), ~held_out, tokenizer_path())
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
