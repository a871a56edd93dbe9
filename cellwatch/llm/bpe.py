"""Byte-level BPE encoding and decoding of whole texts, also of very long ones.

A long text is cut into overlapping chunks that are pre-tokenised in parallel.
A run of the split pattern that starts in the middle of a text soon meets the
boundaries of the run before it, and from the first shared boundary on both
agree.  The text is cut there for good and the pieces are encoded in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .common import load, shuffle_partitions, text_or_empty
from .tokens import SPLIT_PATTERN, encoder, rank_file, token_bytes

RANKS = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10
# Matches that begin so close to the end of a chunk may look further than it goes.
LOOKAHEAD_CHARS = 16


def encoded(text: str | Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Ids of a text column as little-endian unsigned 32-bit integers."""
    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        encode = encoder(ranks, pattern).encode_ordinary
        return texts.map(lambda text: np.array(encode(text), dtype="<u4").tobytes())

    return of(text)


def decoded(ids: str | Column, ranks: bytes) -> Column:
    """Raw bytes of an ids column: the bytes of its tokens, joined."""
    @F.pandas_udf("binary")
    def of(rows: pd.Series) -> pd.Series:
        token = token_bytes(ranks).__getitem__
        return rows.map(lambda row: b"".join(map(token, np.frombuffer(row, dtype="<u4").tolist())))

    return of(ids)


def _joined(parts: Column) -> Column:
    @F.pandas_udf("binary")
    def of(rows: pd.Series) -> pd.Series:
        return rows.map(b"".join)

    return of(parts)


def _slices(texts: DataFrame, ranges, columns: str) -> DataFrame:
    """Cut each row of ``texts``: ``ranges(row)`` yields its slices' (number, start, end)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [(row["key"], k, a, row["text"][a:b]) for k, a, b in ranges(row)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int32(), pa.int64(), pa.string()))],
                    names=["key", "part", "start", "text"])

    parts = texts.mapInArrow(cut, columns)
    return parts.repartition(shuffle_partitions(texts.sparkSession), "key", "part")


def resynchronised_cuts(texts: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Where each text of ``texts`` (key, text) can be cut without changing its tokens.

    Returns key and cuts, an ascending array that begins with 0.  If two runs
    share no boundary in their overlap, what follows stays in one piece.
    """
    parts = _slices(texts, lambda row: [(k, a, a + chunk + overlap)
                                        for k, a in enumerate(range(0, len(row["text"]), chunk))],
                    "key string, part int, start bigint, text string")

    @F.pandas_udf("head array<bigint>, tail array<bigint>")
    def boundaries(start: pd.Series, text: pd.Series) -> pd.DataFrame:
        split, rows = regex.compile(pattern), []
        for at, piece in zip(start, text):
            found = np.array([m.start() for m in split.finditer(piece)], dtype=np.int64)
            tail = found[(found >= chunk) & (found < len(piece) - LOOKAHEAD_CHARS)]
            # White space at the end of a piece is split in another way than before a word.
            tail = tail[[not piece[k - 1].isspace() for k in tail]] if len(tail) else tail
            rows.append((at + found[found < overlap], at + tail))
        return pd.DataFrame(rows, columns=["head", "tail"])

    order = Window.partitionBy("key").orderBy("part")
    shared = F.array_min(F.array_intersect("found.head", F.lag("found.tail").over(order)))
    return (parts.select("key", "part", boundaries("start", "text").alias("found"))
            .withColumn("cut", F.when(F.col("part") == 0, F.lit(0)).otherwise(shared))
            .withColumn("lost", F.max(F.col("cut").isNull()).over(order))
            .where(~F.col("lost")).groupBy("key").agg(F.array_sort(F.collect_set("cut")).alias("cuts")))


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN,
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Encode ``docs`` (doc_id, text) to doc_id and ids, one row for each row.

    A null or empty text has no ids.  Equal long texts are encoded once.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    short = texts.where(F.length("text") <= chunk).select("doc_id", encoded("text", ranks, pattern).alias("ids"))
    long = texts.where(F.length("text") > chunk).withColumn("key", F.sha2("text", 256))
    once = stored(long.select("key", "text").dropDuplicates(["key"]))
    cuts = resynchronised_cuts(once, pattern, chunk, overlap)
    pieces = _slices(once.join(cuts, "key"), lambda row: [
        (k, a, b) for k, (a, b) in enumerate(zip(row["cuts"], [*row["cuts"][1:], len(row["text"])]))],
        "key string, part int, start bigint, text string")
    ids = (pieces.select("key", F.struct("part", encoded("text", ranks, pattern).alias("ids")).alias("piece"))
           .groupBy("key").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
           .select("key", _joined(F.col("pieces.ids")).alias("ids")))
    return short.unionByName(long.select("doc_id", "key").join(ids, "key").select("doc_id", "ids"))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of all documents and the bytes they decode to, as checksums."""
    ranks = rank_file(RANKS)
    ids = encode_texts(load(spark, base_dir, "documents"), ranks)
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decoded("ids", ranks), 256).alias("decoded_sha256"))
