"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` with the documents that the stage
before it kept and returns the documents that it keeps, in the same columns;
the last one returns where each piece of a document lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.common import load
from cellwatch.llm.language import fit_languages
from cellwatch.llm.near_duplicates import near_duplicates
from cellwatch.llm.packing import RANKS, pack_digests
from cellwatch.llm.quality import ACCEPTED, fit_quality
from cellwatch.llm.tokens import rank_file
from cellwatch.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, load(spark, sf_dir, "labels"))
    return docs.where(model.score("text") >= ACCEPTED)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or unlike every learnt language; without a learnt one, only the former."""
    return docs.where(fit_languages(docs).predict("text")["accepted"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates: the one with the least doc_id.

    Rows are numbered, so texts that share a doc_id are told apart and of
    repeated rows one stays.
    """
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()))
    classes = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    kept = (classes.join(rows.select("row", F.col("doc_id").alias("id")), "row")
            .groupBy("class_id").agg(F.min(F.struct("id", "row")).alias("least")).select("least.row"))
    return rows.join(kept, "row", "left_semi").select(docs.columns)


def pack_kept(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack_digests(docs, rank_file(RANKS))


STAGES = [
    ("quality classifier", keep_good),
    ("language id", keep_known_languages),
    ("n-gram jaccard join", keep_one_of_each),
    ("best-fit packing", pack_kept),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each over the written result of the one before."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
