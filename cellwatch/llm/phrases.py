"""Collocations: phrases of two to four words that stay together, by language.

Texts are cut into passages, stored rows of word numbers that tasks can read
again.  Frequent words get ranks by falling count, so a pair of ranks lies in a
tile of the rank plane: tiles that a passage fills well are counted with a dense
``bincount`` over their cells, the rest as sorted coordinates.  Numbers of a
passage's own pairs stand for two words each, so the same counting gives its
phrases of three words, and then those of four.

A phrase is only as frequent as its parts, so nothing is lost by dropping what has
rare parts before.  Tasks look up the ranks of words in a table.  A bitmap of
hashes, whose size is bounded, tells which shorter phrases may be frequent; rare
ones that it lets through only make phrases that turn out to be rare.  Counts of
many passages are added up in blocks of packed phrases, which are small to shuffle.
Counts fall with the rank, so a rank's count is found among the ranks where it
changes; ``n`` words have at most ``sqrt(2 n)`` different counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored, stored_meanwhile
from .common import load, text_or_empty

LEAST_COUNT = 30
# A phrase goes if a longer one around it occurs in this share (in %) of its places.
CONTAINED_PCT = 80
SCORE_SCALE = 2_000_000
TOP = 2000
PASSAGE_WORDS = 1 << 18
TILE_SIDE = 1 << 10
# Frequent words that every task may hold: some 80 MB.
SMALL_TABLE = 4_000_000

# Bits for each frequent phrase in a bitmap of their hashes, and its most bits (16 MB).
PHRASE_BITS = 32
MOST_BITS = 1 << 27

# Counted phrases that a task gathers before it passes them on.
GATHERED = 1 << 21
# Counted passages for each block of phrases that is added up at once, and the fewest blocks.
PASSAGES_EACH = 16
LEAST_BLOCKS = 1 << 8

_RANK_BITS = 32
_NONE = (1 << _RANK_BITS) - 1  # rank of rare words and pairs, and of the breaks between pieces
# Characters that end a piece become full stops, which no word contains; tabs become spaces.
_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"." * 9 + b" ")


def passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Cut ``docs`` (text, lang) into rows of about ``words`` words of one language.

    Returns passage, lang, numbers (of the passage's own words, in the smallest
    type that holds them; 0 is a break), words and counts.  Only breaks cut a text.  A-Z become lower case.
    A null text is empty, a null language is ``und``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, made = TaskContext.get().partitionId() << 33, 0
        open_: dict[str, list[bytes]] = defaultdict(list)

        def row(lang: str) -> pa.RecordBatch:
            nonlocal made
            number: dict[bytes, int] = defaultdict(lambda: len(number))
            number[b"."] = 0
            numbers = np.fromiter(map(number.__getitem__, open_.pop(lang)), dtype="<u4")
            made += 1
            return pa.RecordBatch.from_arrays(
                [pa.array([first + made]), pa.array([lang]), pa.array([numbers.astype(_number_type(len(number))).tobytes()], pa.binary()),
                 pa.array([[w.decode() for w in number]], pa.list_(pa.string())),
                 pa.array([np.bincount(numbers, minlength=len(number))], pa.list_(pa.int64()))],
                names=["passage", "lang", "numbers", "words", "counts"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found = text.as_py().encode().lower().translate(_BREAKS).replace(b".", b" . ").split()
                for part in _at_breaks([*found, b"."], words):
                    open_[lang] += part
                    if len(open_[lang]) >= words:
                        yield row(lang)
        yield from [row(lang) for lang in list(open_)]

    return docs.select(text_or_empty().alias("text"), F.coalesce("lang", F.lit("und")).alias("lang")).mapInArrow(
        cut, "passage bigint, lang string, numbers binary, words array<string>, counts array<bigint>")


def _number_type(words: int) -> np.dtype:
    """What holds the numbers of so many words."""
    return np.min_scalar_type(max(words - 1, 0))


def _at_breaks(found: list[bytes], words: int) -> Iterator[list[bytes]]:
    """Cut a text's words into parts of at least ``words``, each part but the first beginning with a break."""
    start = 0
    while len(found) - start > words:
        end = found.index(b".", start + words - 1)
        if not end > start:
            break
        yield found[start:end]
        start = end
    yield found[start:]


def ranked(counted: DataFrame) -> DataFrame:
    """Store ``counted`` with a gapless ``rank`` from 0, by falling ``count``."""
    part, nth = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    ordered = stored(counted.repartitionByRange(F.desc("count"), *(c for c in counted.columns if c != "count"))
                     .sortWithinPartitions(F.desc("count"))
                     .withColumn("_row", F.monotonically_increasing_id())
                     .withColumns({"_part": part, "_nth": nth}).drop("_row"))
    before = (ordered.groupBy("_part").count().select("_part", (F.sum("count").over(
        Window.orderBy("_part")) - F.col("count")).alias("_before")))
    return stored(ordered.join(F.broadcast(before), "_part").withColumn("rank", F.col("_before") + F.col("_nth"))
                  .drop("_part", "_nth", "_before"))


def count_of(rank: Column, table: DataFrame) -> Column:
    """The count that belongs to a rank of the ranked ``table``."""
    steps = np.array(sorted(map(tuple, table.groupBy("count").agg(F.min("rank")).select("min(rank)", "count").collect())),
                     dtype=np.int64).reshape(-1, 2)

    @F.pandas_udf("bigint")
    def of(ranks: pd.Series) -> pd.Series:
        return pd.Series(steps[np.searchsorted(steps[:, 0], ranks.to_numpy(), side="right") - 1, 1])

    return of(rank)


def count_pairs(left: np.ndarray, right: np.ndarray, side: int = TILE_SIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks: as ascending keys, their counts and the place of one occurrence."""
    key = left.astype(np.int64) << _RANK_BITS | right.astype(np.int64)
    tiles, tile, filled = np.unique((left // side).astype(np.int64) << _RANK_BITS | right // side,
                                    return_inverse=True, return_counts=True)
    found = []
    for k in np.flatnonzero(filled * 16 > side * side):
        at = np.flatnonzero(tile == k)
        cell = (left[at] % side).astype(np.int64) * side + right[at] % side
        counts = np.bincount(cell, minlength=side * side)
        place = np.zeros(side * side, dtype=np.int64)
        place[cell] = at
        used = np.flatnonzero(counts)
        found.append((key[place[used]], counts[used], place[used]))
    at = np.flatnonzero(filled[tile] * 16 <= side * side)
    keys, place, counts = np.unique(key[at], return_index=True, return_counts=True)
    found.append((keys, counts, at[place]))
    keys, counts, place = map(np.concatenate, zip(*found))
    order = np.argsort(keys)
    return keys[order], counts[order], place[order]


def _adjacent(ranks: np.ndarray, step: int = 1) -> np.ndarray:
    """Places whose rank and the next ``step`` ones are all there."""
    there = ranks != _NONE
    full = there.copy()
    for k in range(1, step + 1):
        full[:-k] &= there[k:]
        full[-k:] = False
    return np.flatnonzero(full)


def word_ranks(cut: DataFrame, words: DataFrame) -> DataFrame:
    """Stored passages as numbers and ``ranks``, which gives each number's rank among the frequent ``words``.

    Tasks look words up in a table that proves small, so passages stay where they are.
    """
    if words.count() > SMALL_TABLE:
        return _joined_ranks(cut, words)
    table = words.select("lang", "key", "rank").toArrow().combine_chunks().sort_by("lang")
    keys, rank_of = table["key"].combine_chunks(), table["rank"].to_numpy().astype("<u4")
    own, start = {}, 0
    for lang in table["lang"].value_counts().to_pylist():
        own[lang["values"]] = start, lang["counts"]
        start += lang["counts"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                start, size = own.get(lang.as_py(), (0, 0))
                place = pc.index_in(rows["words"].flatten(), keys.slice(start, size)).fill_null(-1).to_numpy()
                ranks = np.full(len(place), _NONE, dtype="<u4")
                ranks[place >= 0] = rank_of[start + place[place >= 0]]
                ends = np.cumsum(pc.list_value_length(rows["words"]).to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [rows["numbers"], pa.array([r.tobytes() for r in np.split(ranks, ends[:-1])], pa.binary())],
                    names=["numbers", "ranks"])

    return cut.select("lang", "numbers", "words").mapInArrow(look_up, "numbers binary, ranks binary")


def _joined_ranks(cut: DataFrame, words: DataFrame) -> DataFrame:
    """What ``word_ranks`` returns, by a shuffle of the passages and their words."""
    @F.pandas_udf("binary")
    def of(size: pd.Series, at: pd.Series, rank: pd.Series) -> pd.Series:
        rows = []
        for own, places, ranks in zip(size, at, rank):
            new = np.full(own, _NONE, dtype="<u4")
            new[places] = ranks
            rows.append(new.tobytes())
        return pd.Series(rows)

    entries = cut.select("passage", "lang", F.posexplode("words").alias("at", "key"))
    found = entries.join(words.select("lang", "key", F.col("rank").cast("int").alias("rank")), ["lang", "key"]).groupBy(
        "passage").agg(F.collect_list("at").alias("at"), F.collect_list("rank").alias("rank"))
    return (cut.select("passage", "numbers", F.size("words").alias("size")).join(found, "passage")
            .select("numbers", of("size", "at", "rank").alias("ranks")))


def _ranks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Each passage as the ranks of its words."""
    for batch in batches:
        for numbers, ranks in zip(batch["numbers"], batch["ranks"]):
            ranks = np.frombuffer(ranks.as_buffer(), dtype="<u4")
            yield ranks[np.frombuffer(numbers.as_buffer(), dtype=_number_type(len(ranks)))]


def _pairs(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    return words[at].astype(np.int64) << _RANK_BITS | words[at + 1]


Counted = tuple[np.ndarray, np.ndarray, np.ndarray]  # start, end and count of phrases


def _summed(parts: list[Counted]) -> Counted:
    """Add up counts of the same phrases, which come out in ascending order."""
    start, end, counts = map(np.concatenate, zip(*parts))
    order = np.lexsort((end, start))
    start, end, counts = start[order], end[order], counts[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    at = np.flatnonzero(new)
    return start[at], end[at], np.add.reduceat(counts, at) if len(at) else counts


def _packed(start: np.ndarray, end: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending phrases in few bytes: steps between first words, the other words and counts, equal bytes side by side."""
    columns = np.stack([np.diff(start >> _RANK_BITS, prepend=0), start, end >> _RANK_BITS, end, counts]).astype("<u4")
    return pa.compress(columns.view("u1").reshape(5, -1, 4).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.Buffer, size: int) -> Counted:
    """The ``size`` phrases that ``_packed`` gave."""
    planes = np.frombuffer(pa.decompress(packed, 20 * size, "zstd"), dtype="u1").reshape(5, 4, size)
    first, second, third, fourth, counts = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[..., 0].astype(np.int64)
    return np.cumsum(first) << _RANK_BITS | second, third << _RANK_BITS | fourth, counts


def totals(ranked_passages: DataFrame, count: Callable[[np.ndarray], Counted], least: int) -> DataFrame:
    """Phrases that ``count`` finds ``least`` times or more in all passages: start, end, count.

    Most phrases are rare and there are many, so they are shuffled in packed blocks, dealt by a hash.
    """
    blocks = max(LEAST_BLOCKS, 1 << (ranked_passages.count() // PASSAGES_EACH).bit_length())

    def dealt(parts: list[Counted]) -> pa.RecordBatch:
        found = _summed(parts)
        block = _slots(*found[:2], blocks)
        order = np.argsort(block, kind="stable")
        sizes = np.bincount(block, minlength=blocks)
        used, ends = np.flatnonzero(sizes), np.cumsum(sizes)
        packed = [_packed(*(column[order[ends[k] - sizes[k]:ends[k]]] for column in found)) for k in used]
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used]), pa.array(packed, pa.binary())],
                                          names=["block", "size", "packed"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, gathered = [], 0
        for words in _ranks(batches):
            parts.append(count(words))
            gathered += len(parts[-1][0])
            if gathered >= GATHERED:
                yield dealt(parts)
                parts, gathered = [], 0
        if gathered:
            yield dealt(parts)

    def add_up(block: pa.Table) -> pa.Table:
        found = _summed([_unpacked(packed.as_buffer(), size.as_py()) for packed, size in zip(block["packed"], block["size"])])
        return pa.table([column[found[2] >= least] for column in found], names=["start", "end", "count"])

    return (ranked_passages.mapInArrow(deal, "block bigint, size bigint, packed binary")
            .groupBy("block").applyInArrow(add_up, "start bigint, end bigint, count bigint"))


def frequent_pairs(ranked_passages: DataFrame, least: int) -> DataFrame:
    """Pairs of frequent words that follow each other ``least`` times or more: start, end, count."""
    def count(words: np.ndarray) -> Counted:
        at = _adjacent(words)
        _, counts, place = count_pairs(words[at], words[at + 1])
        return *_named(words, at[place], 2), counts

    return totals(ranked_passages, count, least)


def _pairs(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    return words[at].astype(np.int64) << _RANK_BITS | words[at + 1]


def _named(words: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of two to four words as two numbers: their first two ranks and the others, ``_NONE`` for what is not there."""
    if length == 4:
        return _pairs(words, at), _pairs(words, at + 2)
    third = words[at + 2].astype(np.int64) if length == 3 else np.full(len(at), _NONE, dtype=np.int64)
    return _pairs(words, at), third << _RANK_BITS | _NONE


def _slots(start: np.ndarray, end: np.ndarray, bits: int) -> np.ndarray:
    """Places of phrases among ``bits``, a power of two."""
    mixed = start.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + end.astype(np.uint64)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)).astype(np.int64) & bits - 1


def bitmap(phrases: DataFrame) -> np.ndarray:
    """Bytes of a bitmap in which the slot of each of the ``phrases`` (start, end) is set."""
    bits = min(1 << (PHRASE_BITS * max(phrases.count(), 1 << 10) - 1).bit_length(), MOST_BITS)

    @F.pandas_udf("bigint")
    def slot(start: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series(_slots(start.to_numpy(), end.to_numpy(), bits) + 1)  # Spark's bitmaps begin at 1

    found = np.zeros(-(-bits // 32768) * 4096, dtype=np.uint8)
    for row in (phrases.select(slot("start", "end").alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()):
        found[(row["bucket"] - 1) * 4096:][:4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return found[:max(bits // 8, 1)]


def longer_phrases(ranked_passages: DataFrame, frequent: np.ndarray, length: int, least: int) -> DataFrame:
    """Phrases of ``length`` words, 3 or 4, that occur ``least`` times or more: start, end, count.

    Only those are counted whose two parts of one word less are set in the bitmap ``frequent``.
    """
    def count(words: np.ndarray) -> Counted:
        at = _adjacent(words, length - 2)
        slots = _slots(*_named(words, at, length - 1), 8 * len(frequent))
        part = np.full(len(words), _NONE, dtype="<u4")
        part[at[frequent[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1]] = 0
        at = _adjacent(part)
        numbers = np.unique(np.concatenate([_pairs(words, at), _pairs(words, at + length - 2)]), return_inverse=True)[1]
        _, counts, place = count_pairs(numbers[:len(at)], numbers[len(at):])
        return *_named(words, at[place], length), counts

    return totals(ranked_passages, count, least)


def _by_pair_ranks(longer: DataFrame, pairs: DataFrame) -> DataFrame:
    """Frequent ``longer`` phrases named by ranks: of their pairs in order (first, second and third, which is null
    for three words), and of the first and last word (head and tail)."""
    def ranks(name: str, *more: str) -> DataFrame:
        return pairs.select(F.col("key").alias(f"_{name}"), F.col("rank").alias(name), *more)

    start, end, none = F.col("start"), F.col("end"), F.lit(_NONE)
    third_word, fourth_word = F.shiftrightunsigned(end, _RANK_BITS), end.bitwiseAND(none)
    return (longer.withColumns({
        "_first": start, "_second": F.shiftleft(start, _RANK_BITS).bitwiseOR(third_word),
        "_third": F.when(fourth_word != none, end), "head": F.shiftrightunsigned(start, _RANK_BITS),
        "tail": F.when(fourth_word == none, third_word).otherwise(fourth_word)})
        .join(ranks("first", "lang"), "_first").join(ranks("second"), "_second").join(ranks("third"), "_third", "left")
        .select("lang", "first", "second", "third", "head", "tail", "count"))


def _score(a: Column, l: Column, r: Column) -> Column:
    """``SCORE_SCALE * a`` divided by ``l + r``, rounded down: in two steps, so that no product passes 64 bits."""
    def div(x: Column, y: Column) -> Column:
        return F.call_function("div", x, y)

    first, second = 2000, SCORE_SCALE // 2000
    return div(a * first, l + r) * second + div(a * first % (l + r) * second, l + r)


def _worst_cut(*cuts: tuple[Column, Column]) -> Column:
    """The cut (count of the first part, of the rest) with the lowest score; of several the first."""
    return F.array_min(F.array(*(F.struct(_score(F.col("count"), l, r).alias("score"), F.lit(k).alias("k"),
                                          l.alias("l"), r.alias("r")) for k, (l, r) in enumerate(cuts))))


def _not_contained(phrases: DataFrame, longer: DataFrame, inner: list[list[Column]], on: list[str]) -> DataFrame:
    """Drop ``phrases`` that are mostly part of a phrase one word longer, whose ``inner`` phrases are named by ``on``."""
    around = (longer.select(F.explode(F.array(*(F.struct(*(c.alias(n) for c, n in zip(names, on))) for names in inner)))
                            .alias("inner"), "count")
              .groupBy("inner").agg(F.max("count").alias("around")).select("inner.*", "around"))
    return (phrases.join(around, on, "left")
            .where(F.coalesce(F.col("around") * 100 < F.col("count") * CONTAINED_PCT, F.lit(True))).drop("around"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, words_each: int = PASSAGE_WORDS) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (text, lang) that occur ``least`` times or more.

    Returns lang, rank (from 1), phrase, a (its count), l and r (counts of its
    two parts at the cut where they hold together least), n (all words of the
    language) and score.  Phrases do not pass ``.,;:!?`` or line ends.  Repeated
    rows count again.  An empty table gives no rows.
    """
    with stored_meanwhile(passages(docs, words_each)) as cut:
        words = ranked(cut.select("lang", F.explode(F.arrays_zip(F.col("words").alias("key"), "counts")).alias("e"))
                       .groupBy("lang", "e.key").agg(F.sum("e.counts").alias("count"))
                       .where((F.col("count") >= least) & (F.col("key") != ".")))
        numbered = stored(word_ranks(cut, words))
        n = stored(cut.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda s, c: s + c)
                                                 - F.get("counts", F.lit(0))).alias("n")))
    languages = words.select(F.col("rank").alias("head"), "lang")
    pairs = ranked(frequent_pairs(numbered, least)
                   .withColumn("head", F.shiftrightunsigned("start", _RANK_BITS)).join(languages, "head")
                   .select("lang", F.col("start").alias("key"), "count"))
    named = pairs.select(F.col("key").alias("start"), F.lit(-1).cast("bigint").alias("end"))
    triples = stored(longer_phrases(numbered, bitmap(named), 3, least))
    fours = longer_phrases(numbered, bitmap(triples), 4, least)
    longer = stored(_by_pair_ranks(triples.unionByName(fours), pairs))
    three, four = longer.where(F.col("third").isNull()), longer.where(F.col("third").isNotNull())

    def word(name: str) -> Column:
        return count_of(F.col(name), words)

    def pair(name: str) -> Column:
        return count_of(F.col(name), pairs)

    def triple(first: str, second: str, name: str) -> DataFrame:
        return three.select(F.col("first").alias(first), F.col("second").alias(second), F.col("count").alias(name))

    twos = pairs.select("lang", F.col("rank").alias("first"), F.lit(None).cast("bigint").alias("second"),
                        F.lit(None).cast("bigint").alias("third"), F.shiftrightunsigned("key", _RANK_BITS).alias("head"),
                        F.col("key").bitwiseAND(_NONE).alias("tail"), "count")
    first, second, third = (F.col(c) for c in ("first", "second", "third"))
    scored = [
        _not_contained(twos, three, [[first], [second]], ["first"])
        .withColumns({"_head": word("head"), "_tail": word("tail")})
        .withColumn("cut", _worst_cut((F.col("_head"), F.col("_tail")))),
        _not_contained(three, four, [[first, second], [second, third]], ["first", "second"])
        .withColumns({"_head": word("head"), "_tail": word("tail"), "_first": pair("first"), "_second": pair("second")})
        .withColumn("cut", _worst_cut((F.col("_head"), F.col("_second")), (F.col("_first"), F.col("_tail")))),
        four.join(triple("first", "second", "_start"), ["first", "second"])
        .join(triple("second", "third", "_end"), ["second", "third"])
        .withColumns({"_head": word("head"), "_tail": word("tail"), "_first": pair("first"), "_third": pair("third")})
        .withColumn("cut", _worst_cut((F.col("_head"), F.col("_end")), (F.col("_first"), F.col("_third")),
                                      (F.col("_start"), F.col("_tail")))),
    ]
    phrases = [part.select(*twos.columns, "cut") for part in scored]
    order = [F.desc("cut.score"), F.desc("count")]
    best = stored(phrases[0].unionByName(phrases[1]).unionByName(phrases[2])
                  .withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
                  .where(F.col("place") <= top))
    spelt = _spelt(best, words, pairs)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (spelt.withColumn("rank", place.cast("bigint")).where(F.col("rank") <= top).join(n, "lang")
            .select("lang", "rank", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score"))


def _spelt(phrases: DataFrame, words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``phrase``, the words of each of a few ``phrases``."""
    def second_word(of: str) -> DataFrame:
        return pairs.select(F.col("rank").alias(of), F.col("key").bitwiseAND(_NONE).alias(f"after_{of}"))

    ranks = F.when(F.col("second").isNull(), F.array("head", "tail")) \
        .when(F.col("third").isNull(), F.array("head", "after_first", "tail")) \
        .otherwise(F.array("head", "after_first", "after_second", "tail"))
    letters = (phrases.join(second_word("first"), "first").join(second_word("second"), "second", "left")
               .select(*phrases.columns, F.posexplode(ranks).alias("at", "rank"))
               .join(words.select("rank", "key"), "rank"))
    return (letters.groupBy(*phrases.columns).agg(F.array_sort(F.collect_list(F.struct("at", "key"))).alias("spelt"))
            .select(*phrases.columns, F.array_join("spelt.key", " ").alias("phrase")))


def mine_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading phrases of each language in all documents."""
    return collocations(load(spark, base_dir, "documents"))
