"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of four-character grams.  A gram is packed exactly
into 64 bits; the grams of all languages lie in one sorted array per order,
beside a matrix of log probabilities with a column per language, so a text is
scored with one binary search per character for nearly all of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .common import load

ORDER = 4
# Texts that the model of each language is fitted on, whatever the size of the corpus.
MAX_TEXTS = 1500
DISCOUNT = 0.75
UNKNOWN = "und"
# Share of the texts in a learnt language that may lie beyond the entropy limit.
FALSE_REJECTS = 0.001

SPACE = 32
_BMP = [chr(c) for c in range(1 << 16)]
FOLDED = np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 and ord(c.lower()) < 1 << 16
                   else ord(c) if c.isalpha() else SPACE for c in _BMP], dtype=np.uint64)
del _BMP


def grams(text: str) -> np.ndarray:
    """The packed four-character grams of ``text``: letters in lower case, one space for all between them.

    One gram for each letter or space; the first ones reach back into spaces.
    Empty if the text has no letter.  Letters beyond the basic plane count as
    spaces.
    """
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    code = FOLDED[np.where(code < 1 << 16, code, SPACE)]
    gap = code == SPACE
    code = code[~(gap & np.concatenate(([True], gap[:-1])))]
    if not len(code):
        return code
    code = np.concatenate((np.full(ORDER - 1, SPACE, dtype=np.uint64), code))
    packed = code[ORDER - 1:].copy()
    for back in range(1, ORDER):
        packed |= code[ORDER - 1 - back:-back] << np.uint64(16 * back)
    return packed


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class KneserNey:
    """``keys[n]`` and ``logs[n]``: grams of n characters and their log2 probabilities by language;
    ``contexts[n]`` and ``backoff[n]``: their first n - 1 characters and the log2 weight of the lower order."""

    languages: list[str]
    keys: dict[int, np.ndarray]
    logs: dict[int, np.ndarray]
    contexts: dict[int, np.ndarray]
    backoff: dict[int, np.ndarray]
    floor: float
    mean: np.ndarray
    limit: float = np.inf
    sharpness: float = 8.0

    @staticmethod
    def fit(languages: list[str], packed: list[np.ndarray], counts: list[np.ndarray]) -> KneserNey:
        """Fit from each language's distinct grams and their counts."""
        seen = {ORDER: [(k, c.astype(np.float64)) for k, c in zip(packed, counts)]}
        for n in range(ORDER - 1, 0, -1):  # below the top, how many characters a gram follows
            seen[n] = [tuple(np.unique(k & np.uint64((1 << 16 * n) - 1), return_counts=True)) for k, _ in seen[n + 1]]
        letters = max(2, len(np.unique(np.concatenate([k for k, _ in seen[1]]))))
        model = KneserNey(languages, {}, {}, {}, {}, -np.log2(letters), np.zeros(len(languages)))
        for n in range(1, ORDER + 1):
            keys = np.unique(np.concatenate([k for k, _ in seen[n]]))
            contexts = np.unique(keys >> np.uint64(16))
            own = np.zeros((len(keys), len(languages)))
            backoff = np.zeros((len(contexts), len(languages)))
            for lang, (k, c) in enumerate(seen[n]):
                at = np.searchsorted(contexts, k >> np.uint64(16))
                total = np.bincount(at, c, len(contexts))
                own[np.searchsorted(keys, k), lang] = (c - DISCOUNT) / total[at]
                kinds = np.bincount(at, minlength=len(contexts))
                backoff[:, lang] = np.log2(np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1))
            lower = model._log_probability(keys & np.uint64((1 << 16 * (n - 1)) - 1), n - 1)
            rest = backoff[np.searchsorted(contexts, keys >> np.uint64(16))] + lower
            model.keys[n], model.contexts[n] = keys, contexts
            model.logs[n], model.backoff[n] = np.log2(own + np.exp2(rest)).astype(np.float32), backoff.astype(np.float32)
        return model

    def _log_probability(self, packed: np.ndarray, n: int) -> np.ndarray:
        if n == 0:
            return np.full((len(packed), len(self.languages)), self.floor, dtype=np.float32)
        at, found = _lookup(self.keys[n], packed)
        logs = self.logs[n][at]
        if not found.all():
            rare = packed[~found]
            at, known = _lookup(self.contexts[n], rare >> np.uint64(16))
            weight = np.where(known[:, None], self.backoff[n][at], 0)
            logs[~found] = weight + self._log_probability(rare & np.uint64((1 << 16 * (n - 1)) - 1), n - 1)
        return logs

    def entropies(self, text: str) -> tuple[np.ndarray, int]:
        """Cross-entropy of the whole text by language, in bits per character, and the number of characters."""
        packed = grams(text) if self.languages else ()
        total = np.zeros(len(self.languages))
        for k in range(0, len(packed), 1 << 18):
            total -= self._log_probability(packed[k:k + (1 << 18)], ORDER).sum(0, dtype=np.float64)
        return total / max(len(packed), 1), len(packed)

    def calibrate(self, texts: list[str], truth: list[int]) -> None:
        """Set the scale of the confidence and the rejection limit on texts the models have not seen.

        The limit is a quantile of their excess entropy.  Few texts do not reach
        that far, so it is at least the quantile of Student's distribution with
        their spread.
        """
        if not texts:
            return
        rows = [self.entropies(t) for t in texts]
        bits, size, own = np.array([b for b, _ in rows]), np.array([n for _, n in rows]), np.array(truth)
        right = bits[np.arange(len(own)), own]
        self.mean = np.array([right[own == k].mean() if (own == k).any() else right.mean()
                              for k in range(len(self.languages))])
        excess = (right - self.mean[own]) * np.sqrt(size)
        free = len(own) - len(set(truth))
        if free > 0:
            z = NormalDist().inv_cdf(1 - FALSE_REJECTS)
            student = z + (z ** 3 + z) / (4 * free) + (5 * z ** 5 + 16 * z ** 3 + 3 * z) / (96 * free ** 2)
            spread = np.sqrt((excess ** 2).sum() / free * (1 + 1 / len(own)))
            self.limit = float(max(np.quantile(excess, 1 - FALSE_REJECTS), student * spread))
        losses = {s: -np.log(np.maximum(self._posterior(bits, s)[np.arange(len(own)), own], 1e-12)).mean()
                  for s in (1.0, 2.0, 4.0, 8.0, 16.0, 32.0)}
        self.sharpness = min(losses, key=losses.get)

    @staticmethod
    def _posterior(bits: np.ndarray, sharpness: float) -> np.ndarray:
        weight = np.exp2(-sharpness * (bits - bits.min(-1, keepdims=True)))
        return weight / weight.sum(-1, keepdims=True)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence (0 to 1) and whether the text passes for that language at all.

        If no language was learnt, every text with a letter passes.
        """
        if not self.languages:
            return UNKNOWN, 0.0, len(grams(text or "")) > 0
        bits, size = self.entropies(text or "")
        if not size:
            return UNKNOWN, 0.0, False
        best = int(bits.argmin())
        fits = (bits[best] - self.mean[best]) * np.sqrt(size) <= self.limit
        return self.languages[best], float(self._posterior(bits, self.sharpness)[best]), bool(fits)

    def predict(self, text: str | Column) -> Column:
        """Struct of language, confidence and accepted for a text column."""
        @F.pandas_udf("language string, confidence double, accepted boolean")
        def of(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.identify(t) for t in texts], columns=["language", "confidence", "accepted"])

        return of(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, which the models never learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit_languages(docs: DataFrame, max_texts: int = MAX_TEXTS) -> KneserNey:
    """Fit on about ``max_texts`` of each language of ``docs`` (doc_id, text, lang) outside the held-out third.

    Rows without lang or without a letter in the text are skipped.  An eighth of
    the sample is kept from the counts and calibrates confidence and rejection;
    the first text of a language is always counted, so each language is learnt.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out()).select("doc_id", "text", "lang")
    sizes = stored(known.groupBy("lang").agg(F.count("*").alias("texts"), F.min("doc_id").alias("first")))
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 40))
    sample = known.join(F.broadcast(sizes), "lang").where(
        (F.col("doc_id") == F.col("first")) | (place * F.col("texts").cast("double") < F.lit(float(max_texts << 40))))
    aside = (F.pmod(F.xxhash64("doc_id"), F.lit(8)) == 0) & (F.col("doc_id") != F.col("first"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pd.DataFrame({"lang": batch["lang"].to_pylist(), "text": batch["text"].to_pylist()})
            for lang, rows in texts.groupby("lang"):
                keys, n = np.unique(np.concatenate([grams(t) for t in rows["text"]]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(n)],
                                                 names=["lang", "gram", "n"])

    found = (sample.where(~aside).select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    langs = found["lang"].to_numpy(zero_copy_only=False)
    keys, n = found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy()
    languages = sorted(set(langs.tolist()))
    if not languages:
        return KneserNey([], {}, {}, {}, {}, 0.0, np.zeros(0))
    parts = []
    for lang in languages:
        own = langs == lang
        order = np.argsort(keys[own])
        parts.append((keys[own][order], n[own][order]))
    model = KneserNey.fit(languages, [k for k, _ in parts], [c for _, c in parts])
    rest = [r for r in sample.where(aside).select("lang", "text").collect() if r["lang"] in languages and len(grams(r["text"]))]
    model.calibrate([r["text"] for r in rest], [languages.index(r["lang"]) for r in rest])
    return model


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document by the models of the learnt ones."""
    docs = load(spark, base_dir, "documents")
    found = fit_languages(docs).predict("text")
    return (docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                    F.col("found.confidence").alias("score"), F.col("found.accepted").alias("accepted")))
