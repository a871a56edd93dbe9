"""Quality classifier by nearest-neighbour voting over latent-semantic vectors.

A text's terms are trigrams of character classes and repetitions of words.
Their tf-idf matrix over labelled texts is reduced to its strongest latent
dimensions.  The labelled vectors are small enough to send to every worker,
where each document is compared with all of them in one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import hash_sample, load, text_or_empty

# Labelled texts kept as neighbours; their vectors take 1 MB.
MAX_LABELLED = 6000
DIMENSIONS = 32
NEIGHBOURS = 15
SHARPNESS = 64
ACCEPTED = 0.3

CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:'\"()-?")
LETTER, SYMBOL = 0, len(CLASSES)
CLASS_OF = np.full(256, SYMBOL, dtype=np.int16)
CLASS_OF[128:] = LETTER
for _k, _chars in enumerate(CLASSES):
    CLASS_OF[list(_chars.encode())] = _k
TERMS = 7 ** 3 + 1


def term_counts(text: str) -> np.ndarray:
    """How often each term occurs in the whole of ``text``; the last term is a word said twice in a row."""
    kinds = CLASS_OF[np.frombuffer(f" {text} ".encode(), dtype=np.uint8)]
    counts = np.zeros(TERMS, dtype=np.float32)
    if len(kinds) > 2:
        counts[:-1] = np.bincount(kinds[:-2] * 49 + kinds[1:-1] * 7 + kinds[2:], minlength=TERMS - 1)
    words = text.split()
    counts[-1] = sum(map(eq, words, words[1:]))
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class NeighbourModel:
    """Latent dimensions of the terms and the labelled vectors in them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = NEIGHBOURS

    @staticmethod
    def fit(counts: np.ndarray, labels: np.ndarray) -> NeighbourModel:
        weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
        terms = _unit(np.log1p(counts) * weight)
        _, latent = np.linalg.eigh(terms.T @ terms)
        projection = (weight[:, None] * latent[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
        return NeighbourModel(projection, _unit(np.log1p(counts) @ projection), labels.astype(np.float32))

    def vote(self, texts: list[str]) -> np.ndarray:
        """Share of label 1 among each text's neighbours, weighted exponentially by their cosine."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosine = _unit(np.log1p([term_counts(t) for t in texts]) @ self.projection) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.exp(SHARPNESS * (np.take_along_axis(cosine, near, axis=1).astype(np.float64) - 1))
        return (weight * self.labels[near]).sum(1) / weight.sum(1)

    def score(self, text: str | Column) -> Column:
        """Probability of label 1 for a text column; a null text counts as empty."""
        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            blocks = [self.vote(texts.iloc[k:k + 256].fillna("").tolist()) for k in range(0, len(texts), 256)]
            return pd.Series(np.concatenate(blocks) if blocks else [], dtype="float64")

        return of(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, which the model never learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> NeighbourModel:
    """Fit on ``labels`` (doc_id, quality) of ``docs`` (doc_id, text) outside the held-out fifth.

    At most about ``max_labelled`` labelled rows are used, chosen by a hash of
    doc_id; rows without a label are skipped.  Without labels every score is 0.5.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", "quality")
    sample = hash_sample(known, "doc_id", max_labelled)

    @F.pandas_udf("binary")
    def counts(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: term_counts(text).tobytes())

    rows = (docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(sample), "doc_id")
            .select("doc_id", "quality", counts("text").alias("counts")).orderBy("doc_id").collect())
    return NeighbourModel.fit(
        np.frombuffer(b"".join(r["counts"] for r in rows), dtype=np.float32).reshape(-1, TERMS),
        np.array([r["quality"] for r in rows]))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    docs = load(spark, base_dir, "documents")
    model = fit_quality(docs, load(spark, base_dir, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))
