"""Subword ids of many texts at once, encoding each distinct word only once.

A vocabulary that drops white space encodes every word on its own, so a text's
ids are its words' ids in a row.  Words are split and deduplicated in Arrow,
only words a worker has not met are given to the tokenizer, and the ids are
put together with numpy.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Trailing punctuation that always forms a token group of its own after a letter or digit.
TAIL = '.,!?;:#*%&$)"'
# Latin letters and digits: neither lower-casing nor composition turns them into something else.
LAST = "[0-9A-Za-zÀ-ÖØ-öø-ÿ]$"
LATIN = re.compile("[a-zß-öø-ÿ]+").fullmatch
# Distinct words a worker remembers before it starts afresh (about 150 bytes each).
REMEMBERED_WORDS = 400_000
_CHUNK = 64


class Ragged:
    """Rows of ids in one flat array."""

    def __init__(self, flat: np.ndarray, lengths: np.ndarray):
        self.flat, self.lengths = flat, lengths
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths

    def take(self, index: np.ndarray) -> Ragged:
        lengths = self.lengths[index]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0, dtype=np.int64)
        at += np.repeat(self.starts[index] - (ends - lengths), lengths)
        return Ragged(self.flat[at], lengths)


def _ragged(rows: list) -> Ragged:
    lengths = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
    flat = np.fromiter((i for row in rows for i in row), dtype=np.uint16, count=int(lengths.sum()))
    return Ragged(flat, lengths)


class WordEncoder:
    """Encodes texts with a word-wise BPE tokenizer file of at most 65,536 ids."""

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        # Lower-case Latin letters pass the file's normalizer and splitter unchanged.
        self.plain = Tokenizer(self.full.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        size = self.full.get_vocab_size()
        if size > 1 << 16:
            raise ValueError("ids of this vocabulary do not fit 16 bits")
        self.closes = np.zeros(size, dtype=bool)
        for token, i in self.full.get_vocab().items():
            self.closes[i] = token.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool = np.zeros(1 << 20, dtype=np.uint16)
        self.used = 0
        self.starts = np.zeros(1 << 18, dtype=np.int64)
        self.sizes = np.zeros(1 << 18, dtype=np.int64)

    def _remember(self, words: list[str], ids: Ragged) -> None:
        first, n, m = len(self.known), len(words), len(ids.flat)
        while self.used + m > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        while first + n > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        self.pool[self.used:self.used + m] = ids.flat
        self.starts[first:first + n] = self.used + ids.starts
        self.sizes[first:first + n] = ids.lengths
        self.used += m
        self.known.update(zip(words, range(first, first + n)))

    def _encode_one_by_one(self, words: list[str]) -> Ragged:
        return _ragged([e.ids for e in self.full.encode_batch_fast(words, add_special_tokens=False)])

    def _encode_latin(self, words: list[str]) -> Ragged:
        """Lower-case Latin words, many in one text: the last token of each closes a word."""
        texts = [" ".join(words[i:i + _CHUNK]) for i in range(0, len(words), _CHUNK)]
        ids = _ragged([e.ids for e in self.plain.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.flatnonzero(self.closes[ids.flat]) + 1
        return Ragged(ids.flat, np.diff(ends, prepend=0))

    def _learn(self, words: list[str]) -> None:
        latin = [w for w in words if LATIN(w)]
        if latin:
            self._remember(latin, self._encode_latin(latin))
        rest = [w for w in words if not LATIN(w)]
        if rest:
            self._remember(rest, self._encode_one_by_one(rest))

    def _words(self, words: pa.Array) -> Ragged:
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        missing = [w for w in distinct if w not in self.known]
        if missing and len(self.known) + len(missing) > REMEMBERED_WORDS:
            self._forget()
            missing = distinct
        if missing:
            self._learn(missing)
        at = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        pool = Ragged.__new__(Ragged)
        pool.flat, pool.starts, pool.lengths = self.pool, self.starts, self.sizes
        return pool.take(at[coded.indices.to_numpy(zero_copy_only=False)])

    def encode_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, Ragged]:
        """(words, dictionary-encoded; where each text's words begin; ids of each word)."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary
        # A word and its closing punctuation are looked up apart: far fewer distinct words.
        stems = pc.utf8_rtrim(distinct, TAIL)
        cut = pc.match_substring_regex(stems, LAST)
        stems = pc.if_else(cut, stems, distinct)
        # The vocabulary is lower case, so case is folded before words are compared.
        stems = pc.if_else(pc.match_substring_regex(stems, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"), pc.utf8_lower(stems), stems)
        size = pc.binary_length(distinct).to_numpy(zero_copy_only=False)
        kept = pc.binary_length(stems).to_numpy(zero_copy_only=False)
        tails = pa.array([w[len(w) - n:] if n else "" for w, n in zip(distinct.to_numpy(zero_copy_only=False).tolist(), (size - kept).tolist())],
                         pa.large_string())
        head, tail = self._words(stems), self._words(tails)
        pair = np.arange(2 * len(distinct)).reshape(2, -1).T.ravel()  # stem 0, tail 0, stem 1, tail 1, ...
        both = Ragged(np.concatenate([head.flat, tail.flat]), np.concatenate([head.lengths, tail.lengths])).take(pair)
        by_word = Ragged(both.flat, both.lengths.reshape(-1, 2).sum(axis=1))
        bounds = words.offsets.to_numpy()
        return coded, bounds - bounds[0], by_word.take(coded.indices.to_numpy(zero_copy_only=False))

    def encode(self, texts: pa.Array) -> Ragged:
        """Ids of each text, as the tokenizer gives them without special tokens; null is empty."""
        _, bounds, ids = self.encode_words(texts)
        return Ragged(ids.flat, np.diff(np.concatenate([[0], ids.ends])[bounds]))


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder; it lives as long as the worker, over many tasks."""
    return WordEncoder(path)
