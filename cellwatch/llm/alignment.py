"""How two tokenizers cut the same text: aligned groups, and how often their tokens meet in a corpus.

One pass over the documents aligns them and stores what came out: each text as
numbers of its segments, and the token pairs that overlap in every segment.  The
distinct pairs get gapless numbers by minimal perfect hashing, so counts are
dense vectors that are summed up in a tree.  Figures that need the counts of the
whole corpus are then added up from the stored numbers, without a tokenizer.

A pair table is made in slices of bounded size, by a hash of the pair; the
stored numbers are read once for each slice and its sums are added.  One slice
holds all pairs of most corpora: there are at most as many pairs as tokens of one
vocabulary times tokens of the other that can overlap.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .common import load, shuffle_partitions, text_or_empty
from .perfect_hash import PerfectHash
from .tokens import encoder, rank_file, token_bytes

RANKS, MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# About 150 MB of keys, counts and flags on each worker.
SLICE_PAIRS = 1 << 23
# Texts are cut and aligned in groups of about this size, and this many characters
# of distinct segments are remembered: both bound a worker's memory.
CHARS_AT_ONCE = 1 << 20
REMEMBERED_CHARS = 1 << 23
SEGMENTS_AT_ONCE = 256
# Segments of texts in one stored row, some 400 kB.
ROW_SEGMENTS = 1 << 16
_BLOCK = 1 << 13  # counts in a row of a summed vector
_SIDE = 32  # bits of a pair that hold the second tokenizer's id
_TEXT_CHARS = 100  # what a text's own figures take, in characters


class _Numbers(dict):
    """Gapless numbers in order of appearance."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class _SegmentNumbers(_Numbers):
    """Numbers of segments; -1 for what is empty or ends with a space, which gets none."""

    def __missing__(self, key):
        return super().__missing__(key) if key and not key[-1].isspace() else -1


def _summed(figures: np.ndarray, starts: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Sums of the runs of ``figures`` from ``starts``, at the places that are ``filled``; the others are 0."""
    found = np.zeros((len(filled), figures.shape[1]), dtype=np.int64)
    if len(starts):
        found[filled] = np.add.reduceat(figures, starts)
    return found


class Aligner:
    """Aligns texts under a byte-level rank file and a sentence-piece model.

    Both tokenizers cut before a space that follows a word, so texts are cut
    there into segments, and one that comes again is not aligned again.  The
    second tokenizer puts a space before what it encodes, so a space at the end
    is no segment.

    ``number`` gives a segment's row in ``figures`` (tokens of either side,
    groups and links) and ``groups``; segments stand there without the space that
    each begins with.  ``links`` holds the pair numbers of all rows in order, as
    ``pair_number`` gives them.  A segment that a tokenizer changes has zeros.
    """

    def __init__(self, ranks: bytes, model: bytes):
        self.first = encoder(ranks)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        self.bytes = token_bytes(ranks), [
            bytes([int(p[3:-1], 16)]) if self.second.is_byte(k) else p.replace("▁", " ").encode()
            for k, p in enumerate(pieces)]
        self.sizes = [np.array([len(t) for t in side], dtype=np.int64) for side in self.bytes]
        # Each id as it stands in the groups: within its side of a group, and as the last there.
        self.spelt = [b"%d%s" % (k, mark) for side, last in zip(self.bytes, b"|;")
                      for mark in (b",", bytes([last])) for k in range(len(side))]
        self.crossing = any(re.search("[^▁]▁", p) for p in pieces)
        self.cut = re.compile(r"(?!)" if self.crossing else r"(?<=\S)(?= (?s:.))").split
        self.forget()

    def forget(self) -> None:
        """Start anew."""
        self.number, self.pair_number = _SegmentNumbers(), _Numbers()
        self.groups: list[bytes] = []
        self.figures = np.zeros((0, 4), dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int64)
        self.chars = 0
        self.changes = False  # whether a tokenizer changes any of the segments

    def learn(self, segments: list[str]) -> None:
        """Align new segments, all in one go; where a tokenizer changes something, in halves."""
        if not segments:
            return
        text = " " + " ".join(segments)
        ids = self.first.encode_ordinary(text), self._second_ids(segments)
        if any(text.encode() != b"".join(map(side.__getitem__, own)) for side, own in zip(self.bytes, ids)):
            if len(segments) == 1:
                self.groups.append(b"")
                self.figures = np.concatenate([self.figures, np.zeros((1, 4), dtype=np.int64)])
            else:
                self.learn(segments[:len(segments) // 2])
                self.learn(segments[len(segments) // 2:])
            return
        self.chars += len(text)
        self._align(*(np.array(own, dtype=np.int64) for own in ids),
                    np.cumsum([len(s) + 1 for s in (segments if text.isascii() else map(str.encode, segments))], dtype=np.int64))

    def _second_ids(self, segments: list[str]) -> list[int]:
        """Ids under the second tokenizer, whose time for a character grows with the text: a few segments at a time."""
        parts = [" ".join(segments[k:k + SEGMENTS_AT_ONCE]) for k in range(0, len(segments), SEGMENTS_AT_ONCE)]
        return list(chain.from_iterable(map(self.second.encode, parts)))

    def _align(self, a: np.ndarray, b: np.ndarray, segment_ends: np.ndarray) -> None:
        """Append what two cuts of the same bytes have in common.

        Between neighbouring token ends of either side lies one link; a group
        ends where both sides end a token.
        """
        a_ends, b_ends = (np.cumsum(size[own]) for size, own in zip(self.sizes, (a, b)))
        side = np.zeros(segment_ends[-1] + 1, dtype=np.int8)
        side[a_ends] += 1
        side[b_ends] += 2
        ends = np.flatnonzero(side)
        in_a, in_b, closes = ((side[ends] & x == x).astype(np.int64) for x in (1, 2, 3))
        pairs, link = np.unique(a[np.cumsum(in_a) - in_a] << _SIDE | b[np.cumsum(in_b) - in_b], return_inverse=True)
        first = np.searchsorted(ends, np.concatenate([[0], segment_ends[:-1]]), side="right")
        figures = np.column_stack([in_a, in_b, closes, np.ones_like(closes)])
        self.figures = np.concatenate([self.figures, np.add.reduceat(figures, first)])
        known = np.array(list(map(self.pair_number.__getitem__, pairs.tolist())), dtype=np.int64)
        self.links = np.concatenate([self.links, known[link]])

        # The ids in the order of the groups: a group's tokens of one side, then those of the other.
        group = np.cumsum(closes) - closes
        a_last, b_last = (np.flatnonzero(closes[own == 1] == 1) + 1 for own in (in_a, in_b))
        a_place = np.arange(len(a)) + np.concatenate([[0], b_last])[group[in_a == 1]]
        b_place = np.arange(len(b)) + a_last[group[in_b == 1]]
        spelt = np.empty(len(a) + len(b), dtype=np.int64)
        spelt[a_place] = a + len(self.sizes[0]) * closes[in_a == 1]
        spelt[b_place] = 2 * len(self.sizes[0]) + b + len(self.sizes[1]) * closes[in_b == 1]
        words = list(map(self.spelt.__getitem__, spelt.tolist()))
        tokens = np.concatenate([[0], np.cumsum(np.add.reduceat(in_a + in_b, first))]).tolist()
        self.groups += [b"".join(words[i:j])[:-1] for i, j in zip(tokens, tokens[1:])]

    def aligned(self, texts: list[str]) -> list[list[int]]:
        """Align a group of texts, each to the rows of its segments; none if a tokenizer changes it.

        Rows hold until the next ``forget``.
        """
        known, number = len(self.number), self.number.__getitem__
        rows, ends = [], []
        for k, text in enumerate(texts):
            own = [-1] if self.crossing else list(map(number, text.split(" ")))
            if -1 in own:  # a space beside another one, or at the end
                segments = [s[1:] for s in self.cut(" " + text)] if text else []
                if segments and (self.crossing or segments[-1][-1].isspace()):
                    ends.append((k, segments.pop()))
                own = list(map(number, segments))
            rows.append(own)
        self.learn(list(islice(self.number, known, None)))
        # Two spaces would become one token, so what ends with one goes by itself, and so does what has no cuts.
        for k, segment in ends:
            if segment not in self.number:
                self.number[segment] = len(self.number)
                self.learn([segment])
            rows[k].append(self.number[segment])
        self.changes |= not self.figures[known:, 3].all()
        if self.changes:
            rows = [own if self.figures[own, 3].all() else [] for own in rows]
        return rows


def _groups(rows: Iterable[tuple[pa.Scalar, pa.Scalar]]) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts in groups of about ``CHARS_AT_ONCE``."""
    ids, texts, chars = [], [], 0
    for doc_id, text in rows:
        ids.append(doc_id.as_py())
        texts.append(text.as_py())
        chars += len(texts[-1]) + _TEXT_CHARS
        if chars > CHARS_AT_ONCE:
            yield ids, texts
            ids, texts, chars = [], [], 0
    if ids:
        yield ids, texts


@lru_cache(maxsize=1)
def aligner(ranks: bytes, model: bytes) -> Aligner:
    """One aligner per worker process."""
    return Aligner(ranks, model)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 in the smallest type that holds them all, after a byte with its size."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def _unpacked(data: pa.BinaryScalar) -> np.ndarray:
    data = data.as_buffer()
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


FIGURES = ("n_a", "n_b", "n_groups", "n_links")


def aligned_groups(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Align ``docs`` (doc_id, text); one row for each group of texts.

    Returns first (a number for the group's first text, the others follow),
    texts (their ids, own figures and checksums), segments (how many each has) and
    rows (all of them in order, as rows of the group's distinct segments), sizes
    and links (how many each distinct segment has and all in order, as places in
    pairs), pairs and counts (how often each pair occurs in the group).
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, first = aligner(ranks, model), TaskContext.get().partitionId() << 33
        work.forget()
        for ids, texts in _groups((pair for batch in batches for pair in zip(batch["doc_id"], batch["text"]))):
            found = work.aligned(texts)
            sizes = np.array(list(map(len, found)), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // ROW_SEGMENTS)) + 1
            ends = np.cumsum(work.figures[:, 3])
            names = np.fromiter(work.pair_number, dtype=np.int64, count=len(work.pair_number))
            for i, j in zip([0, *cuts], [*cuts, len(ids)]):
                yield row(work, first + i, ids[i:j], found[i:j], sizes[i:j], ends, names)
            first += len(ids)
            if work.chars > REMEMBERED_CHARS:
                work.forget()
        work.forget()  # the worker lives on, and later steps need its memory

    def row(work: Aligner, first: int, ids: list[int], found: list[list[int]], segments: np.ndarray,
            ends: np.ndarray, names: np.ndarray) -> pa.RecordBatch:
        flat = np.fromiter(chain.from_iterable(found), dtype=np.int64, count=segments.sum())
        figures = _summed(work.figures[flat], (np.cumsum(segments) - segments)[segments > 0], segments > 0)
        digests = [hashlib.sha256(b";".join(map(work.groups.__getitem__, own))).hexdigest() if own else "" for own in found]
        texts = pa.StructArray.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, figures.T), pa.array(digests, pa.string())],
                                           names=["doc_id", *FIGURES, "groups_sha256"])
        used, rows, uses = np.unique(flat, return_inverse=True, return_counts=True)
        sizes = work.figures[used, 3]
        links = work.links[np.repeat(ends[used] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())]
        counts = np.bincount(links, np.repeat(uses, sizes), len(names)).astype(np.int64)
        pairs = np.flatnonzero(counts)
        data = [_packed(segments), _packed(rows), _packed(sizes), _packed((np.cumsum(counts > 0) - 1)[links]),
                names[pairs].tobytes(), _packed(counts[pairs])]
        return pa.RecordBatch.from_arrays(
            [pa.array([first]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), texts),
             *(pa.array([d], pa.binary()) for d in data)],
            names=["first", "texts", "segments", "rows", "sizes", "links", "pairs", "counts"])

    figures = ", ".join(f"{name}: bigint" for name in ("doc_id", *FIGURES))
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        align, f"first bigint, texts array<struct<{figures}, groups_sha256: string>>, segments binary, rows binary, "
               "sizes binary, links binary, pairs binary, counts binary")


class Tally:
    """Counts by key in sorted arrays; what was added last is folded in when it outgrows the rest."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.folded = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        if sum(len(k) for k, _ in self.parts) > 2 * self.folded + (1 << 20):
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate([np.array([], dtype=np.int64), *side]) for side in zip(*self.parts or [((), ())]))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order].astype(np.int64), counts[order].astype(np.int64)
        keys, counts = keys[counts > 0], counts[counts > 0]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        self.parts = [(keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts)]
        self.folded = len(starts)
        return self.parts[0]


def pair_counts(groups: DataFrame) -> DataFrame:
    """How often each pair of tokens overlaps, by task: pair, count.  A pair may come in several rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(side) for side in tally.totals()], names=["pair", "count"])

        for batch in batches:
            for pairs, counts in zip(batch["pairs"], batch["counts"]):
                tally.add(np.frombuffer(pairs.as_buffer(), dtype=np.int64), _unpacked(counts))
                if tally.folded > SLICE_PAIRS:
                    yield rows()
                    tally = Tally()
        yield rows()

    return groups.select("pairs", "counts").mapInArrow(count, "pair bigint, count bigint")


class PairTable(NamedTuple):
    """Counts of one slice of the pairs, at the pairs' perfect hash numbers."""

    hash: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray

    def lookup(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for those of other slices."""
        at = self.hash.number(pairs)
        return np.where((at >= 0) & (self.pairs[at] == pairs), self.counts[at], 0) if len(self.pairs) else at * 0


def perfect_hashes(pairs: DataFrame) -> DataFrame:
    """One row for each ``slice`` of the distinct ``pairs``: its hash's levels and the pairs in their order."""
    def build(part: pd.DataFrame) -> pd.DataFrame:
        keys = part["pair"].to_numpy()
        numbers = (found := PerfectHash.of(keys)).number(keys)
        placed = np.empty_like(keys)
        placed[numbers] = keys
        return pd.DataFrame({"slice": part["slice"][:1], "levels": [[w.tobytes() for w in found.levels]],
                             "pairs": [placed.tobytes()]})

    return pairs.groupBy("slice").applyInPandas(build, "slice int, levels array<binary>, pairs binary")


def summed_vector(counted: DataFrame, table: PairTable, fan_in: int) -> np.ndarray:
    """Add up ``counted`` (pair, count) at the pairs' numbers.

    Each task fills a dense vector.  ``fan_in`` tasks at a time, then all, the
    vectors are added block by block, so no task reads more than a few blocks
    of many vectors.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(table.pairs), dtype=np.int64)
        for batch in batches:
            pairs, counts = (batch[name].to_numpy() for name in ("pair", "count"))
            np.add.at(vector, table.hash.number(pairs), counts)
        yield from blocks((k, vector[k * _BLOCK:(k + 1) * _BLOCK]) for k in range(-(-len(vector) // _BLOCK)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield from blocks(sums.items())

    def blocks(rows) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for k, counts in rows:
            if counts.any():
                yield pa.RecordBatch.from_arrays([pa.array([task // fan_in], pa.int32()), pa.array([k], pa.int32()),
                                                  pa.array([counts.tobytes()], pa.binary())],
                                                 names=["lane", "block", "counts"])

    columns, tasks = "lane int, block int, counts binary", shuffle_partitions(counted.sparkSession)
    some = counted.mapInArrow(fill, columns).repartition(tasks, "lane", "block").mapInArrow(add, columns)
    total = np.zeros(len(table.pairs), dtype=np.int64)
    for row in some.repartition(tasks, "block").mapInArrow(add, columns).collect():
        total[row["block"] * _BLOCK:][:_BLOCK] = np.frombuffer(row["counts"], dtype=np.int64)
    return total


def pair_tables(counted: DataFrame, slice_pairs: int = SLICE_PAIRS, fan_in: int = 32) -> Iterator[PairTable]:
    """Tables of the total counts of stored ``counted`` (pair, count), one slice at a time."""
    distinct = stored(counted.select("pair").distinct())
    slices = -(-distinct.count() // slice_pairs)
    number = F.pmod(F.xxhash64("pair"), F.lit(max(slices, 1))).cast("int")
    hashes = stored(perfect_hashes(distinct.withColumn("slice", number)))
    for k in range(slices):
        for row in hashes.where(F.col("slice") == k).collect():
            table = PairTable(PerfectHash([np.frombuffer(w, dtype="<u8") for w in row["levels"]]),
                              np.frombuffer(row["pairs"], dtype=np.int64), np.array([]))
            yield table._replace(counts=summed_vector(counted.where(number == k), table, fan_in))


def align_documents(docs: DataFrame, ranks: bytes, model: bytes, slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """Align each text of ``docs`` (doc_id, text) under both tokenizers.

    Returns doc_id, n_a, n_b, n_groups, n_links (overlapping token pairs),
    n_best (links whose pair is counted highest among those of its second
    token, ties included), count_sum (the pairs' counts in all texts, over the
    links) and groups_sha256, the checksum of the groups ``a1,a2|b1;a3|b2``.
    Null and empty texts, and those that a tokenizer does not give back byte by
    byte, have zeros and an empty checksum.  Repeated rows stay and count.
    """
    groups = stored(aligned_groups(docs, ranks, model))
    counted = stored(pair_counts(groups))
    best = np.zeros(sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size(), dtype=np.int64)
    slices = 0
    for table in pair_tables(counted, slice_pairs):
        np.maximum.at(best, table.pairs & (1 << _SIDE) - 1, table.counts)
        slices += 1
    if slices < 2:
        only = table if slices else PairTable(PerfectHash(), np.array([], dtype=np.int64), np.array([], dtype=np.int64))
        return _measured(groups, only, best).drop("row")
    parts = [stored(_measured(groups, table, best)) for table in pair_tables(counted, slice_pairs)]
    rest = parts[0].drop("n_best", "count_sum")
    sums = parts[0].select("row", "n_best", "count_sum")
    for part in parts[1:]:
        sums = sums.unionByName(part.select("row", "n_best", "count_sum"))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rest.join(sums, "row").select(*(c for c in parts[0].columns if c != "row"))


def _measured(groups: DataFrame, table: PairTable, best: np.ndarray) -> DataFrame:
    """The texts of stored ``groups``, with the sums of what ``table`` knows about their pairs."""
    names = ["doc_id", *FIGURES, "n_best", "count_sum", "groups_sha256", "row"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts, pairs, *packed in zip(*(batch[c] for c in (
                    "first", "texts", "pairs", "segments", "rows", "sizes", "links"))):
                pairs = np.frombuffer(pairs.as_buffer(), dtype=np.int64)
                segments, rows, sizes, links = map(_unpacked, packed)
                counts = table.lookup(pairs)
                known = np.column_stack([(counts > 0) & (counts == best[pairs & (1 << _SIDE) - 1]), counts])
                of_segments = _summed(known[links], np.cumsum(sizes) - sizes, sizes > 0)
                sums = _summed(of_segments[rows], (np.cumsum(segments) - segments)[segments > 0], segments > 0)
                own = dict(zip(("doc_id", *FIGURES, "groups_sha256"), texts.values.flatten()))
                own |= {"n_best": pa.array(sums[:, 0]), "count_sum": pa.array(sums[:, 1]),
                        "row": pa.array(first.as_py() + np.arange(len(segments)))}
                yield pa.RecordBatch.from_arrays([own[name] for name in names], names=names)

    return groups.mapInArrow(measure, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'bigint'}" for c in names))


def align_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alignment figures of all documents."""
    return align_documents(load(spark, base_dir, "documents"), rank_file(RANKS), rank_file(MODEL))
