"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import prepare

# Texts handed to Python at a time: bounds a worker's memory when many texts
# of a batch are very long.
TEXTS_PER_BATCH = 1000


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with the session set up for text batches."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, the same ones whenever the table is the same.

    Rows are taken by a hash of ``key``; a table with fewer rows is taken whole.
    The count may exceed ``rows`` by a few standard deviations of the hash.
    """
    total = df.count()
    if total <= rows:
        return df
    share = int(rows / total * (1 << 40))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40)) < share)


def rank_within(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the gapless position (from 0) of each row within its ``group``.

    Each group is cut into as many slices as there are shuffle partitions.  Rows
    are numbered within their slice and the counts of the slices before are
    added, so a group that holds most rows is still numbered by many tasks.
    ``df`` is read twice and must be a stored table.  Rows that agree in
    ``order`` get different positions, in any order.
    """
    slices = shuffle_partitions(df.sparkSession)
    cut = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = (cut.groupBy(group, "_slice").count()
              .withColumn("_before", F.coalesce(F.sum("count").over(
                  Window.partitionBy(group).orderBy("_slice")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("count"))
    local = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)) - 1
    return (cut.withColumn("_local", local).join(before, [group, "_slice"])
            .withColumn(name, F.col("_before") + F.col("_local"))
            .drop("_slice", "_local", "_before"))
