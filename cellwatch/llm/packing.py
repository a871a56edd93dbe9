"""Best-fit packing of tokenised documents into training sequences.

The plan is made over the histogram of piece lengths, not over the pieces:
best fit needs to know how many pieces have each length, and a histogram has
at most ``capacity`` rows whatever the size of the corpus.  Pieces then take
the planned places by joining on their rank among the pieces of their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .common import load, rank_within, text_or_empty
from .tokens import encoder, rank_file

CAPACITY = 1024
END_ID = 2
RANKS = "byte_bpe_50k.tiktoken"
_RANK_BITS = 40

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def encode_pieces(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut what exceeds ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length and ids (little-endian unsigned 32-bit).  Every document ends with
    ``end_id``, so a null or empty text is one piece of length 1.  Only the
    first piece of a cut document may be shorter than ``capacity``.  Repeated
    rows give repeated pieces.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks).encode_ordinary
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py()), end_id], dtype="<u4")
                n = len(ids)
                cuts = [0, *range(n % capacity or capacity, n, capacity), n]
                rows += [(doc_id, k, a, b - a, ids[a:b].tobytes())
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5,
                                                (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(pieces, PIECES)


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit-decreasing plan for ``histogram`` (length -> number of pieces).

    Returns runs, one row each: length, first rank, first sequence, pieces per
    sequence, first offset.  Piece ``r`` of a run with first rank ``r0`` goes to
    sequence ``first + (r - r0) // per`` at ``offset + (r - r0) % per * length``.
    Sequences with equal free space are kept as ranges of numbers, so the work
    depends on the number of different lengths only.
    """
    free: dict[int, list[tuple[int, int]]] = {}
    spaces: list[int] = []
    runs, used = [], 0

    def put_back(space: int, first: int, last: int) -> None:
        if space and first < last:
            if not free.get(space):
                free[space] = []
                insort(spaces, space)
            free[space].append((first, last))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, last = free[space].pop()
                if not free[space]:
                    spaces.pop(at)
            else:
                space, first = capacity, used
                used = last = used + -(-left // (capacity // length))
            per = min(space // length, left)
            filled = min(last - first, left // per)
            runs.append((length, rank, first, per, capacity - space))
            put_back(space - per * length, first, first + filled)
            put_back(space, first + filled, last)
            rank, left = rank + filled * per, left - filled * per
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces`` (doc_id, piece, length, ...).

    Places in a sequence are gapless from 0.  Other columns pass through.  An
    empty table stays empty.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan_sequences(histogram, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    first = (runs[:, 0] << _RANK_BITS) + runs[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, nth = length.to_numpy(), rank.to_numpy()
        run = runs[np.searchsorted(first, (size << _RANK_BITS) + nth, side="right") - 1]
        done = nth - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + done // run[:, 3],
                             "offset": run[:, 4] + done % run[:, 3] * size})

    ranked = rank_within(pieces, "length", ["doc_id", "piece"], "_rank")
    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Pack ``docs`` and return each piece's place with a checksum of its ids."""
    pieces = encode_pieces(docs, ranks).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in as few sequences of 1024 tokens as best fit finds."""
    return pack_digests(load(spark, base_dir, "documents"), rank_file(RANKS))
