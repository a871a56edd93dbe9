"""Document fingerprints from content-defined chunks.

A gear hash over the last 16 bytes decides where a text is cut, so an edit
moves only the boundaries near it and the chunks after it stay the same.
Boundaries are normalised: before the usual chunk size a rarer hash value is
needed than after it, which keeps sizes close to it.  A fingerprint is the set
of chunk digests with their lengths.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 16
SHORTEST, USUAL, LONGEST = WINDOW, 64, 255
RARE, COMMON = np.uint32(1 << 24), np.uint32(1 << 28)
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """The end of each chunk of ``data``; chunks have 16 to 255 bytes, the last may be shorter."""
    gear = GEAR[np.frombuffer(data, dtype=np.uint8)]
    for back in (1, 2, 4, 8):
        gear[back:] += gear[:-back] << np.uint32(back)
    common = np.flatnonzero(gear < COMMON)
    rare = (common[gear[common] < RARE] + 1).tolist()
    common = (common + 1).tolist()
    ends, start, size = [], 0, len(data)
    while size - start > SHORTEST:
        end = min(start + LONGEST, size)
        i = bisect_left(rare, start + SHORTEST)
        if i < len(rare) and rare[i] < start + USUAL:
            end = rare[i]
        else:
            i = bisect_left(common, start + USUAL)
            if i < len(common) and common[i] < end:
                end = common[i]
        ends.append(end)
        start = end
    if start < size:
        ends.append(size)
    return ends


def text_fingerprint(text: str | None) -> str:
    """Hex digits of the sorted chunk records of ``text``; a null or empty text has none.

    A record has 64 bits: 56 of the chunk's digest and its length in the lowest
    byte.  A chunk that occurs again counts once.
    """
    data = (text or "").encode()
    ends = chunk_ends(data)
    digest = xxhash.xxh3_64_intdigest
    records = {digest(data[a:b]) & ~0xFF | b - a for a, b in zip([0, *ends], ends)}
    return np.array(sorted(records), dtype="<u8").tobytes().hex()


def fingerprint_likeness(one: str, other: str) -> float:
    """How much of the longer of two fingerprints the other one contains, by bytes (0 to 1).

    Equal fingerprints give 1, also when both are empty.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), dtype="<u8") for x in (one, other))
    length = lambda records: int((records & np.uint64(0xFF)).sum())
    return length(np.intersect1d(a, b, assume_unique=True)) / max(length(a), length(b))


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text column."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(text_fingerprint)

    return of(text)


def likeness(one: str | Column, other: str | Column) -> Column:
    """Containment of two fingerprint columns."""
    @F.pandas_udf("double")
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_likeness(x, y) for x, y in zip(a, b)], dtype="float64")

    return of(one, other)
