"""Similarity join of documents by the Jaccard index of their word n-grams.

Candidates share a band of MinHash values.  A candidate pair is compared 16
values at a time and dropped as soon as the posterior probability that it
reaches the threshold falls below a tolerance; what is left is verified on the
whole sets of n-grams.

Pairs inside a group of near copies grow with its square, so they are never
listed.  Each text is first linked to the most similar of a few leaders of its
bands.  Where bands still hold several classes, the texts outside the largest
one are compared with all around them, in blocks that return only links.  A
pair that shares a band thus ends up in one class or has been compared.  At
last all texts of a class are compared with each other, in blocks that return
only how many links each text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .common import load, text_or_empty
from .components import connected_components

WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
HASHES, BAND_ROWS, BANDS = 128, 4, 24
STEP = 16  # MinHash values per 64-bit word, four bits each
LEADERS = 3
# Texts on either side of a comparison within one task.
BLOCK = 512
# Bytes of n-gram sets on either side, for long texts.
BLOCK_BYTES = 32 << 20
# Distinct n-grams that are counted in one matrix product.
SLICE = 4096

_RANDOM = np.random.default_rng(7)
MULTIPLY = _RANDOM.integers(1 << 32, size=HASHES, dtype=np.uint32) | np.uint32(1)
ADD = _RANDOM.integers(1 << 32, size=HASHES, dtype=np.uint32)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words in the whole text.

    Words are what white space separates.  A text with fewer words is one run;
    an empty text has none.
    """
    found = text.encode().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    n = min(words, len(hashes))
    if not n:
        return hashes
    runs = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        runs = (runs ^ hashes[k:k + len(runs)]) * MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def minhash(runs: np.ndarray) -> np.ndarray:
    """The least value of each hash function over ``runs``."""
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    low = (runs >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(low), 1024):
        np.minimum(least, (low[k:k + 1024, None] * MULTIPLY + ADD).min(0), out=least)
    return least


def sketches(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, a key that equal n-gram sets share, band hashes and packed MinHash values."""
    band = np.arange(BANDS, dtype=np.uint64)[:, None]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bands, packed = [], [], []
            for text in batch["text"]:
                runs = shingles(text.as_py(), words)
                least = minhash(runs)
                keys.append(xxhash.xxh3_128_digest(runs.tobytes()))
                mixed = band
                for row in least[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T:
                    mixed = (mixed ^ row[:, None]) * MIX
                    mixed = mixed ^ mixed >> np.uint64(31)
                bands.append(mixed[:, 0].view(np.int64) if len(runs) else [])
                bits = (least * np.uint32(0x9E3779B1) >> np.uint32(28)).astype(np.uint64).reshape(-1, STEP)
                packed.append((bits << np.arange(0, 64, 4, dtype=np.uint64)).sum(1, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(packed, pa.list_(pa.int64()))], names=["doc_id", "key", "bands", "values"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        sketch, "doc_id bigint, key binary, bands array<bigint>, values array<bigint>")


def most_misses(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """After each step, the most differing values with which a pair may still reach ``threshold``.

    The similarity has a uniform prior; four-bit values also agree by chance.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    agree = similarity + (1 - similarity) / 16
    limits = []
    for seen in range(STEP, HASHES + 1, STEP):
        misses = np.arange(seen + 1)[:, None]
        log = (seen - misses) * np.log(agree) + misses * np.log1p(-agree)
        weight = np.exp(log - log.max(1, keepdims=True))
        posterior = weight[:, similarity >= threshold].sum(1) / weight.sum(1)
        limits.append(int(np.flatnonzero(posterior >= tolerance).max()))
    return limits


def misses(one: str, other: str, steps: int) -> Column:
    """How many of the first ``steps`` x 16 MinHash values of two columns differ."""
    total = F.lit(0)
    for k in range(steps):
        x = F.col(one)[k].bitwiseXOR(F.col(other)[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        total = total + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def may_reach(one: str, other: str, threshold: float) -> Column:
    """Incremental comparison: false from the first step whose posterior is below the tolerance."""
    passes = F.lit(True)
    for k, limit in enumerate(most_misses(threshold), 1):
        passes = passes & (misses(one, other, k) <= limit)
    return passes


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) whose whole n-gram sets reach ``threshold``."""
    @F.pandas_udf("double")
    def jaccard(one: pd.Series, other: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(one, other):
            a, b = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(both / max(len(a) + len(b) - both, 1))
        return pd.Series(found, dtype="float64")

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("runs").alias(f"runs_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", jaccard("runs_a", "runs_b").alias("similarity")).where(F.col("similarity") >= threshold))


def links_apart(texts: DataFrame, threshold: float, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between different classes of each group of ``texts`` (doc_id, group, class, values, runs).

    The largest class of a group is not compared with itself.  All others are
    compared with the whole group, block by block, and only one link from a text
    to each class of a block is returned, so no list of pairs arises.
    """
    limits = most_misses(threshold)
    sizes = texts.groupBy("group", "class").count()
    groups = sizes.groupBy("group").agg(F.max_by("class", F.struct("count", "class")).alias("main"),
                                        F.sum("count").alias("all"), F.max("count").alias("most"))
    number = lambda rows: F.ceil(rows / F.lit(block)).cast("int")
    known = texts.join(groups, "group").withColumn("there", number(F.col("all"))).withColumn(
        "asking", number(F.col("all") - F.col("most"))).where("asking > 0")
    spread = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["group", "i", "j", "doc_id", "class", "values", "runs"]
    whole = known.withColumn("j", spread("there")).withColumn("i", each("asking")).select(columns)
    apart = (known.where(F.col("class") != F.col("main"))
             .withColumn("i", spread("asking")).withColumn("j", each("there")).select(columns)
             .toDF(*columns))  # columns of its own: both sides come from one table

    def unpacked(rows: pd.Series) -> np.ndarray:
        words = np.stack(rows.to_numpy()).view(np.uint64)[:, :, None]
        return (words >> np.arange(0, 64, 4, dtype=np.uint64) & np.uint64(15)).astype(np.uint8)

    def compare(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asking):
            theirs, classes, ids = unpacked(rows["values"]), rows["class"].to_numpy(), rows["doc_id"].to_numpy()
            sets = [np.frombuffer(r, dtype=np.uint64) for r in rows["runs"]]
            sizes = np.array([len(s) for s in sets])
            for node, own, values, runs in zip(asking["doc_id"], asking["class"], unpacked(asking["values"]), asking["runs"]):
                runs = np.frombuffer(runs, dtype=np.uint64)
                least, most = np.minimum(sizes, len(runs)), np.maximum(sizes, len(runs))
                left = np.flatnonzero((classes != own) & (least >= threshold * most))
                wrong = np.zeros(len(left), dtype=np.int64)
                for step, limit in enumerate(limits):
                    wrong = wrong + (theirs[left, step] != values[step]).sum(1)
                    left, wrong = left[wrong <= limit], wrong[wrong <= limit]
                linked = set()
                for k in left[np.argsort(wrong, kind="stable")].tolist():
                    if classes[k] not in linked:
                        both = np.count_nonzero(runs[np.minimum(np.searchsorted(runs, sets[k]), len(runs) - 1)] == sets[k])
                        if both >= threshold * (len(runs) + sizes[k] - both):
                            linked.add(classes[k])
                            found.append((min(node, ids[k]), max(node, ids[k])))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return whole.groupBy("group", "i", "j").cogroup(apart.groupBy("group", "i", "j")).applyInPandas(
        compare, "a bigint, b bigint").distinct()


def alike(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of ``sets`` (distinct values each) reach ``threshold`` with which others, as a matrix."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = uses > 1  # a value of one set only is in no intersection
    rows, column = rows[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    both = np.zeros((len(sets), len(sets)))
    for start in range(0, int(several.sum()), SLICE):
        a, b = np.searchsorted(column, (start, start + SLICE))
        held = np.zeros((len(sets), int(column[b - 1]) - start + 1), dtype=np.float32)
        held[rows[a:b], column[a:b] - start] = 1
        both += held @ held.T
    found = both / (sizes[:, None] + sizes - both) >= threshold
    np.fill_diagonal(found, False)
    return found


def link_counts(classes: DataFrame, sets: DataFrame, threshold: float, block: int = BLOCK) -> DataFrame:
    """node and n_links: how many texts of its class each text of ``classes`` (node, component) is linked to.

    Every pair of a class is compared on the whole n-gram sets (doc_id, runs).  A
    class larger than a block is compared block by block, small ones are
    compared many to a task; only counts leave a task.
    """
    known = classes.join(sets.withColumnRenamed("doc_id", "node"), "node")
    sizes = stored(classes.join(sets.select(F.col("doc_id").alias("node"), F.octet_length("runs").alias("bytes")), "node")
                   .groupBy("component").agg(F.greatest(F.count("*") / block, F.sum("bytes") / BLOCK_BYTES).alias("load")))
    tasks = int(np.ceil(sizes.agg(F.sum("load")).first()[0] or 1))
    large = sizes.where("load > 1").select("component", F.ceil("load").cast("int").alias("blocks"))
    placed = (known.join(F.broadcast(large), "component", "left")
              .withColumn("own", F.coalesce(F.pmod(F.xxhash64("node"), "blocks"), F.lit(0)).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
              .withColumn("task", F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("component"), F.lit(tasks)))
                          .otherwise(F.col("component")))
              .select("task", F.col("blocks").isNull().alias("small"), F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j"), "own", "component", "node", "runs"))

    def count(texts: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, rows in texts.groupby("component"):
            links = alike([np.frombuffer(r, dtype=np.uint64) for r in rows["runs"]], threshold)
            if rows["i"].iloc[0] != rows["j"].iloc[0]:  # pairs within one block are counted where it meets itself
                own = rows["own"].to_numpy()
                links &= own[:, None] != own
            found.append(pd.DataFrame({"node": rows["node"], "n_links": links.sum(1)}))
        return pd.concat(found)

    return (placed.groupBy("task", "small", "i", "j").applyInPandas(count, "node bigint, n_links bigint")
            .groupBy("node").agg(F.sum("n_links").alias("n_links")))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS) -> DataFrame:
    """Classes of near duplicates among ``docs`` (doc_id, text).

    Returns one row per document: doc_id, class_id (the least doc_id that a chain
    of links reaches) and n_links, to how many other texts its text is similar.
    Texts with equal n-gram sets, null and empty ones among them, are copies:
    one class without a link.  doc_id should be unique; rows that share one share
    its class.
    """
    @F.pandas_udf("binary")
    def runs(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingles(text, words).tobytes())

    rows = stored(sketches(docs, words))
    texts = rows.groupBy("key").agg(F.min(F.struct("doc_id", "bands", "values")).alias("text")).select("key", "text.*")
    texts = stored(texts)
    banded = texts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().where("count > 1").select("band")
    members = stored(banded.join(shared, "band").join(texts.select("doc_id", "values"), "doc_id"))
    involved = members.select("doc_id").distinct()
    sets = stored(docs.select("doc_id", text_or_empty().alias("text")).join(involved, "doc_id")
                  .select("doc_id", runs("text").alias("runs")).dropDuplicates(["doc_id"]))

    # Link each text to the most similar leader of its bands, for a few choices of leaders.
    near = None
    for turn in range(LEADERS):
        leaders = members.groupBy("band").agg(F.min_by(
            F.struct(F.col("doc_id").alias("b"), F.col("values").alias("theirs")),
            F.xxhash64("doc_id", "band", F.lit(turn))).alias("leader")).select("band", "leader.*")
        best = (members.join(leaders, "band").where((F.col("doc_id") != F.col("b")) & may_reach("values", "theirs", threshold))
                .groupBy("doc_id").agg(F.min_by("b", F.struct(misses("values", "theirs", HASHES // STEP), "b")).alias("b")))
        near = best if near is None else near.union(best)
    ordered = lambda pairs, a, b: pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    first = stored(verified(ordered(near, "doc_id", "b"), sets, threshold).select("a", "b"))

    # Bands that hold several classes still: compare what is apart from the bulk of them with everything around it.
    classes = connected_components(first)
    placed = stored(members.join(classes, F.col("doc_id") == F.col("node"), "left")
                    .select("doc_id", "band", "values", F.coalesce("component", "doc_id").alias("class")))
    mixed = (placed.groupBy("band").agg(F.min("doc_id").alias("b"), F.min("class").alias("low"), F.max("class").alias("high"))
             .where("low < high").select("band", "b"))
    around = connected_components(placed.join(mixed, "band").select(F.col("doc_id").alias("a"), "b")).distinct()
    grouped = stored(around.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
                     .join(placed.drop("band").dropDuplicates(["doc_id"]), "doc_id").join(sets, "doc_id"))
    second = stored(links_apart(grouped, threshold))

    links = first.union(second).distinct()
    classes = stored(connected_components(links).distinct())
    degree = link_counts(classes, sets, threshold)
    by_text = (texts.select("key", F.col("doc_id").alias("node")).join(classes, "node", "left").join(degree, "node", "left")
               .select("key", F.coalesce("component", "node").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    return rows.select("doc_id", "key").join(by_text, "key").select("doc_id", "class_id", "n_links")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document: five-word runs, similarity of 0.8 or more."""
    return near_duplicates(load(spark, base_dir, "documents"))
