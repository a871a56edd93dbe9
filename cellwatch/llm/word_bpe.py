"""BPE with word ends: encode and decode whole texts, many words at a time.

The words of many texts that were not met before lie in one flat array of
symbols.  Each round finds the lowest-ranked pair of every unfinished word by
binary search over the sorted pair keys of the merge table and merges it in all
words at once.  Finished words are remembered, so a frequent word costs one
look-up.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import load, text_or_empty
from .tokens import rank_file

VOCABULARY = "word_bpe_49k.json"
# Texts are split into words and encoded in groups of about this size, and this
# many characters of distinct words are remembered: both bound a worker's memory.
CHARS_AT_ONCE = 1 << 21
REMEMBERED_CHARS = 1 << 24

_NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class MergeTable:
    """The merges of a vocabulary as sorted arrays."""

    def __init__(self, ids: dict[str, int], merges: list[list[str]], word_end: str):
        self.inner = np.array([ids[c] for c in byte_characters()], dtype=np.int64)
        self.last = np.array([ids[c + word_end] for c in byte_characters()], dtype=np.int64)
        self.size = max(ids.values()) + 1
        left, right, made = (np.array([ids[s] for s in side], dtype=np.int64)
                             for side in (*zip(*merges), [a + b for a, b in merges]))
        order = np.argsort(left * self.size + right)
        self.keys, self.ranks = (left * self.size + right)[order], order
        self.made = made
        # A merge whose symbol takes part in an earlier-ranked merge must be done one at a time.
        first_use = np.full(self.size, _NO_RANK)
        np.minimum.at(first_use, left, np.arange(len(merges)))
        np.minimum.at(first_use, right, np.arange(len(merges)))
        self.alone = first_use[made] < np.arange(len(merges))

    def rank(self, pairs: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], _NO_RANK)

    def encode(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each non-empty word."""
        data = [w.encode() for w in words]
        sizes = np.array([len(d) for d in data], dtype=np.int64)
        flat = np.frombuffer(b"".join(data), dtype=np.uint8)
        symbols = self.inner[flat]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[flat[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            rank = np.full(len(symbols), _NO_RANK)
            within = np.flatnonzero(word[:-1] == word[1:])
            rank[within] = self.rank(symbols[within] * self.size + symbols[within + 1])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            finished = lowest == _NO_RANK
            done.append((word[finished], symbols[finished]))
            at = self._merged(rank, lowest, word)
            symbols[at] = self.made[rank[at]]
            finished[at + 1] = True
            symbols, word = symbols[~finished], word[~finished]
        word, symbols = (np.concatenate(part) if part else np.array([], dtype=np.int64) for part in
                         (list(zip(*done)) or [(), ()]))
        order = np.argsort(word, kind="stable")
        return np.split(symbols[order], np.cumsum(np.bincount(word, minlength=len(words)))[:-1])

    def _merged(self, rank: np.ndarray, lowest: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Where this round merges: from the left, without overlaps."""
        at = np.flatnonzero((rank == lowest) & (rank < _NO_RANK))
        new_run = np.diff(at, prepend=-2) != 1
        run = np.maximum.accumulate(np.where(new_run, at, -1))
        leftmost = np.diff(word[at], prepend=-1) != 0
        return at[((at - run) % 2 == 0) & (leftmost | ~self.alone[rank[at]])]


@lru_cache(maxsize=1)
def _unknown_codes() -> np.ndarray:
    return np.array([unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)])


def has_unknown_characters(text: str) -> bool:
    """Whether ``text`` holds characters that this Python's Unicode tables do not know yet."""
    return bool(_unknown_codes()[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")].any())


class WordEncoder:
    """Encodes whole texts with the vocabulary file ``content`` as its own library does."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        ids = spec["model"]["vocab"]
        self.library = Tokenizer.from_str(content.decode())
        self.table = MergeTable(ids, spec["model"]["merges"], spec["model"]["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("|".join(f"({re.escape(s)})" for s in self.special).replace("(", "(?:"))
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.text_of = [""] * (max(*ids.values(), *self.special.values()) + 1)
        for token, k in (ids | self.special).items():
            self.text_of[k] = token
        self.forget()

    def forget(self) -> None:
        self.known = {s: np.array([k], dtype="<u4").tobytes() for s, k in self.special.items()}
        self.chars = 0

    def plain_words(self, text: str) -> list[str]:
        """Words of a text without special tokens, in lower case and composed form."""
        if not text.isascii():
            if has_unknown_characters(text):
                # Newer characters are told apart by the library's own tables.
                text = self.library.normalizer.normalize_str(text)
                return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
            # Each letter by itself: a capital sigma at a word's end is no exception.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.word.findall(text.lower())

    def words(self, text: str) -> list[str]:
        """Words and special tokens of a text."""
        found, at = [], 0
        for m in self.specials.finditer(text):
            found += [*self.plain_words(text[at:m.start()]), m.group()]
            at = m.end()
        return found + self.plain_words(text[at:] if at else text)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for group in _groups(texts):
            split = [self.words(text) for text in group]
            new = list(set().union(*split) - self.known.keys())
            if new:
                self.known.update(zip(new, (ids.astype("<u4").tobytes() for ids in self.table.encode(new))))
                self.chars += sum(map(len, new))
            for words in split:
                yield b"".join(map(self.known.__getitem__, words))
            if self.chars > REMEMBERED_CHARS:
                self.forget()

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` joined by spaces: this vocabulary has no decoder that would undo its word ends."""
        return " ".join(map(self.text_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def _groups(texts: Iterable[str]) -> Iterator[list[str]]:
    group, chars = [], 0
    for text in texts:
        group.append(text)
        chars += len(text)
        if chars > CHARS_AT_ONCE:
            yield group
            group, chars = [], 0
    yield group


@lru_cache(maxsize=1)
def word_encoder(content: bytes) -> WordEncoder:
    """One encoder per worker process."""
    return WordEncoder(content)


def encoded(text: str | Column, content: bytes) -> Column:
    """Ids of a text column as little-endian unsigned 32-bit integers."""
    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(list(word_encoder(content).encode(texts)), dtype=object)

    return of(text)


def decoded(ids: str | Column, content: bytes) -> Column:
    """Text of an ids column."""
    @F.pandas_udf("string")
    def of(rows: pd.Series) -> pd.Series:
        return rows.map(word_encoder(content).decode)

    return of(ids)


def encode_words(docs: DataFrame, content: bytes) -> DataFrame:
    """Encode ``docs`` (doc_id, text) to doc_id and ids, one row for each row; null and empty texts have no ids."""
    return docs.select("doc_id", encoded(text_or_empty(), content).alias("ids"))


def encode_word_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of all documents and the text they decode to, as checksums."""
    content = rank_file(VOCABULARY)
    return encode_words(load(spark, base_dir, "documents"), content).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded("ids", content).cast("binary"), 256).alias("decoded_sha256"))
