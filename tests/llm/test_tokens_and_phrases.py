"""Word BPE, aligned tokenizers and collocations against plain versions over small made-up tables."""

import hashlib
import json
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cellwatch.llm import alignment, phrases
from cellwatch.llm.perfect_hash import PerfectHash
from cellwatch.llm.phrases import collocations, count_pairs
from cellwatch.llm.tokens import encoder, rank_file, token_bytes
from cellwatch.llm.word_bpe import VOCABULARY, MergeTable, byte_characters, decoded, encode_words

from .rows import ODD_TEXTS, documents, words


def random_texts(letters: str, count: int, length: int = 60) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(letters, k=rng.randint(1, length))) for _ in range(count)]


# ---- word BPE ----------------------------------------------------------------

def test_words_are_encoded_and_decoded_like_the_library(spark):
    content = rank_file(VOCABULARY)
    library = Tokenizer.from_str(content.decode())
    texts = [*ODD_TEXTS, "<|endoftext|>Don't<|startoftext|> <|end", "ΣΊΣΥΦΟΣ ΑΣ! é İ 12,5%", "aaa " * 7 + "a" * 999,
             "new letters: Ᲊ \U00010d50 ՘x", *random_texts("aabbthe'dsl \n!1éΣ́<|>", 500),
             *random_texts("thesingraoul", 500)]
    ids = encode_words(documents(spark, texts), content)
    rows = ids.select("doc_id", "ids", decoded("ids", content).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        assert r["back"] == library.decode(want, skip_special_tokens=False)


def test_a_merge_that_makes_way_for_an_earlier_one_is_done_alone():
    """In this made-up table ``abc`` is made late, though ``abc a`` merges before it."""
    merges = [["a", "b"], ["abc", "a"], ["b", "c"], ["a", "bc"], ["c", "a"]]
    ids = {s: k for k, s in enumerate([c + end for end in ("", "$") for c in byte_characters()])}
    for pair in merges:
        ids.setdefault("".join(pair), len(ids))
        ids.setdefault("".join(pair) + "$", len(ids))
    table = MergeTable(ids, merges[1:], "$")
    assert table.alone.tolist() == [False, False, True, False]
    model = {"type": "BPE", "vocab": ids, "merges": merges[1:], "end_of_word_suffix": "$"}
    library = Tokenizer.from_str(json.dumps({"version": "1.0", "added_tokens": [], "model": model}))
    texts = random_texts("abc", 300, 12)
    for text, got in zip(texts, table.encode(texts)):
        assert got.tolist() == library.encode(text).ids


# ---- aligned tokenizers ------------------------------------------------------

@pytest.mark.parametrize("count", [0, 1, 70, 50_000])
def test_perfect_hash_numbers_keys_without_gaps(count):
    keys = np.unique(np.random.default_rng(1).integers(1 << 62, size=count))
    made = PerfectHash.of(keys)
    assert sorted(made.number(keys).tolist()) == list(range(len(keys))) and made.size == len(keys)
    assert len(made.number(np.array([5, 6]))) == 2
    assert sum(w.nbytes for w in made.levels) <= len(keys) + 64


def spans(ids, texts):
    ends = np.cumsum([len(texts[k]) for k in ids]).tolist()
    return list(zip([0, *ends], ends, ids))


def plainly_aligned(texts: list[str | None]) -> list[tuple]:
    """Every pair of tokens is compared; texts that a tokenizer changes have none."""
    ranks, pieces = rank_file(alignment.RANKS), SentencePieceProcessor(model_proto=rank_file(alignment.MODEL))
    a_bytes = token_bytes(ranks)
    b_bytes = [bytes([int(pieces.id_to_piece(k)[3:-1], 16)]) if pieces.is_byte(k)
               else pieces.id_to_piece(k).replace("▁", " ").encode() for k in range(pieces.get_piece_size())]
    found, total = [], Counter()
    for text in texts:
        a, b = encoder(ranks).encode_ordinary(f" {text}"), pieces.encode(text or "")
        data = f" {text}".encode()
        if not text or b"".join(a_bytes[k] for k in a) != data or b"".join(b_bytes[k] for k in b) != data:
            found.append(None)
            continue
        a, b = spans(a, a_bytes), spans(b, b_bytes)
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        total.update(links)
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = [[",".join(str(k) for _, e, k in side if lo < e <= hi) for side in (a, b)] for lo, hi in zip([0, *cuts], cuts)]
        found.append((len(a), len(b), len(groups), links, ";".join("|".join(g) for g in groups)))
    most = defaultdict(int)
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    return [(*f[:3], len(f[3]), sum(total[p] == most[p[1]] for p in f[3]), sum(total[p] for p in f[3]),
             hashlib.sha256(f[4].encode()).hexdigest()) if f else (0,) * 6 + ("",) for f in found]


@pytest.mark.parametrize("slice_pairs", [1 << 20, 150])
def test_alignment_equals_comparing_all_tokens(spark, slice_pairs):
    texts = [*(t for t in ODD_TEXTS if t is None or len(t) < 9000), "a▁b", "</s> <unk> <|endoftext|>", "\n \n  x\t y ",
             "漢字 éè \U0001f600!", *random_texts("the ing \n.é漢", 60)]
    docs = documents(spark, texts)
    got = alignment.align_documents(docs.unionByName(docs.where("doc_id = 3")), rank_file(alignment.RANKS),
                                    rank_file(alignment.MODEL), slice_pairs)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == \
        [(k, *row) for k, row in sorted(zip([*range(len(texts)), 3], plainly_aligned([*texts, texts[3]])), key=lambda r: r[0])]


@pytest.mark.parametrize("slice_pairs", [1 << 20, 150])
def test_alignment_reads_each_text_once(spark, slice_pairs):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    docs = documents(spark, random_texts("the ing \n.é", 40)).withColumn("text", counted("text"))
    assert alignment.align_documents(docs, rank_file(alignment.RANKS), rank_file(alignment.MODEL), slice_pairs).count() == 40
    assert read.value == 40


def test_alignment_of_nothing(spark):
    files = rank_file(alignment.RANKS), rank_file(alignment.MODEL)
    assert alignment.align_documents(documents(spark, ["x"]).where("false"), *files).count() == 0
    assert alignment.align_documents(documents(spark, [None]), *files).collect() == [(0, 0, 0, 0, 0, 0, 0, "")]


# ---- collocations ------------------------------------------------------------

def plain_collocations(rows, least: int, top: int) -> list[tuple]:
    """Count every phrase of one to four words in memory."""
    found, texts = [], defaultdict(list)
    for text, lang in rows:
        texts[lang or "und"].append(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    for lang, own in texts.items():
        f, n = Counter(), 0
        for piece in (p for text in own for p in re.split("[.,;:!?\n\x0b\x0c\r]", text)):
            w = re.findall("[^ \t]+", piece)
            n += len(w)
            f.update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * a >= 80 * f[p[i:i + k]]}
        best = []
        for p in phrases.keys() - inner:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("words_each", [40, 1 << 18])
def test_collocations_equal_counting_all_phrases(spark, words_each):
    rng = random.Random(5)
    vocabulary = ["The", "the", "of", "é", "ß", "İ", "a b", "x\x00", " ", *words(4, 30).split()]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    rows = [("".join(w + rng.choice([" "] * 12 + ["\t", ". ", ",", "\n", "  ", "?!"]) for w in rng.choices(
        vocabulary, weights, k=rng.randint(0, 200))), rng.choice(["en", "en", "xx", None])) for _ in range(150)]
    rows += [(None, "en"), ("", "only empty"), ("one two three four five. " * 30, "en")] + [rows[0]] * 5
    docs = spark.createDataFrame(rows, "text string, lang string").withColumns({"rank": F.lit(1), "count": F.lit("x")})
    got = collocations(docs, least=6, top=100, words_each=words_each)
    want = plain_collocations(rows, 6, 100)
    assert len(want) > 200 and sorted(map(tuple, got.collect())) == want


def test_passages_are_moved_once_and_small(spark, monkeypatch):
    """A number takes two bytes among a few thousand words, and longer phrases are counted where the passages lie."""
    plans, count = [], phrases.longer_phrases

    def seen(*args):
        plans.append((found := count(*args))._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(phrases, "longer_phrases", seen)
    docs = spark.createDataFrame([(words(200, 900), "en")] * 9, "text string, lang string")
    row, = phrases.passages(docs.coalesce(1)).collect()
    assert len(row["numbers"]) == 2 * sum(row["counts"])
    assert collocations(docs, least=5).count() > 0
    assert len(plans) == 2 and all("Join" not in plan and plan.count("Exchange") == 1 for plan in plans)


def test_words_get_their_ranks_where_the_passages_lie(spark):
    docs = spark.createDataFrame([(words(200, 900), lang) for lang in ("en", "xx", None)], "text string, lang string")
    cut = phrases.passages(docs).localCheckpoint()
    known = cut.where("lang != 'xx'").selectExpr("lang", "explode(words) key").where("key < 'n'").withColumn(
        "rank", F.row_number().over(Window.orderBy("lang", "key")).cast("bigint")).localCheckpoint()
    found, joined = phrases.word_ranks(cut, known), phrases._joined_ranks(cut, known)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    ranks = [r.tolist() for r in phrases._ranks(found.toArrow().to_batches()) if (r != phrases._NONE).any()]
    assert len(ranks) == 2 and sorted(ranks) == sorted(r.tolist() for r in phrases._ranks(joined.toArrow().to_batches()))


def test_counted_phrases_are_shuffled_in_few_bytes():
    rng = np.random.default_rng(4)
    ranks = rng.zipf(1.3, 100_000).clip(max=100_000).astype("<u4")
    for length, most in ((2, 6), (3, 9), (4, 12)):
        named = phrases._named(ranks, np.arange(len(ranks) - 4), length)
        found = phrases._summed([(*named, np.ones(len(ranks) - 4, dtype=np.int64))] * 2)
        packed = phrases._packed(*found)
        assert len(packed) < most * len(found[0])
        back = phrases._unpacked(pa.py_buffer(packed), len(found[0]))
        assert Counter(dict(zip(zip(*map(np.ndarray.tolist, back[:2])), back[2].tolist()))) == Counter(
            [*zip(*map(np.ndarray.tolist, named))] * 2)


@pytest.mark.parametrize("setting", ["SMALL_TABLE", "GATHERED"])
def test_large_tables_and_many_blocks_give_the_same_phrases(spark, monkeypatch, setting):
    monkeypatch.setattr(phrases, setting, 1)
    rows = [(text, lang) for text in random_texts("ab cd. ", 60) for lang in ("en", None)]
    got = collocations(spark.createDataFrame(rows, "text string, lang string"), least=3, top=50, words_each=40)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 3, 50)


@pytest.mark.parametrize("bits", [8, 64, 1 << 20])
def test_a_full_bitmap_loses_no_phrase(spark, monkeypatch, bits):
    monkeypatch.setattr(phrases, "MOST_BITS", bits)
    rows = [(text, "en") for text in random_texts("ab cd. ", 60)]
    got = collocations(spark.createDataFrame(rows, "text string, lang string"), least=3, top=50)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 3, 50)


def test_no_texts_have_no_collocations(spark):
    docs = spark.createDataFrame([("a b", "en")], "text string, lang string")
    assert collocations(docs.where("false")).count() == collocations(docs).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(2)
    left, right = (rng.geometric(0.05, 5000).astype("<u4") for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist()))
    for side in (2, 16, 1024):
        keys, counts, place = count_pairs(left, right, side)
        assert {(k >> 32, k & 0xFFFFFFFF): n for k, n in zip(keys.tolist(), counts.tolist())} == want
        assert (np.diff(keys) > 0).all() and ((left[place].astype(np.int64) << 32 | right[place]) == keys).all()
