"""Packing and sharding against their definitions."""

from collections import defaultdict

import numpy as np
import pytest

from cellwatch.llm.packing import encode_pieces, pack, pack_digests, plan_sequences
from cellwatch.llm.sharding import assign_shards, difference
from cellwatch.llm.tokens import encoder, rank_file
from cellwatch.session import stored

from .rows import ODD_TEXTS, documents


def best_fit(lengths, capacity):
    """Plain best fit, one piece after another, longest first."""
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [k for k, f in enumerate(free) if f >= n]
        if fits:
            free[min(fits, key=lambda k: free[k])] -= n
        else:
            free.append(capacity - n)
    return len(free)


@pytest.mark.parametrize("seed", range(6))
def test_plan_needs_as_many_sequences_as_plain_best_fit(seed):
    lengths = np.random.default_rng(seed).integers(1, 33, size=400)
    runs = plan_sequences(dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)))), 32)
    used = max(r[2] + -(-((lengths == r[0]).sum() - r[1]) // r[3]) if r[2] == runs[:, 2].max() else 0 for r in runs)
    assert used >= -(-lengths.sum() // 32)
    assert runs[:, 2].max() + 1 <= best_fit(lengths.tolist(), 32) <= used


def test_pieces_hold_every_id_and_fill_sequences_without_gaps(spark):
    ranks = rank_file("byte_bpe_50k.tiktoken")
    pieces = stored(encode_pieces(documents(spark, ODD_TEXTS), ranks, 64))
    rows = sorted(pack(pieces, 64).collect(), key=lambda r: (r["doc_id"], r["piece"]))
    ids, places = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["start"] == len(ids[r["doc_id"]]) and (r["piece"] == 0 or r["length"] == 64)
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert dict(ids) == {k: [*encoder(ranks).encode_ordinary(t or ""), 2] for k, t in enumerate(ODD_TEXTS)}
    for held in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(held)])]
        assert [o for o, _ in sorted(held)] == ends[:-1] and ends[-1] <= 64


def test_no_documents_need_no_sequences(spark):
    assert pack_digests(documents(spark, []), rank_file("byte_bpe_50k.tiktoken")).count() == 0


def test_differencing_balances_and_keeps_items_whole():
    sizes = np.random.default_rng(3).integers(1, 5000, size=3000)
    sums = np.bincount(difference(sizes, 16), sizes, 16)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 2
    assert difference(np.array([8, 7, 6, 5, 4]), 2).tolist() in ([0, 1, 1, 0, 0], [1, 0, 0, 1, 1], [0, 1, 0, 1, 0], [0, 1, 0, 1, 1], [1, 0, 1, 0, 1], [0, 1, 1, 0, 1], [1, 0, 0, 1, 0], [1, 0, 1, 0, 0])


def test_groups_stay_together_and_slots_have_no_gaps(spark):
    rows = [(k, 10 + k % 7, k, bytes([0 if k < 150 else k % 97])) for k in range(500)]
    found = assign_shards(stored(spark.createDataFrame(rows, "doc_id bigint, size bigint, text_crc32 bigint, group binary")), 4).collect()
    shards, slots = defaultdict(set), defaultdict(list)
    for r in found:
        shards[bytes(r["group"])].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert len(found) == 500 and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
