"""Parameterised reads of feeds and stored tables with declared schemas."""

from __future__ import annotations

import os
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import prepare


def table_path(base_dir: str, name: str) -> str:
    """Location of a table: ``<base>/<name>.parquet`` if present, else ``<base>/<name>``."""
    flat = os.path.join(base_dir, f"{name}.parquet")
    return flat if os.path.exists(flat) else os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a source feed or stored table with its declared schema.

    Parquet pushes filters and prunes columns, so callers select and filter
    on the returned frame and the scan reads only what they use.
    """
    prepare(spark)
    schema = schemas.SOURCES.get(name) or schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def scan_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    columns: list[str] | None = None,
    where: str | None = None,
    args: dict[str, Any] | None = None,
) -> DataFrame:
    """Parameterised read: declared schema, optional projection and a filter.

    ``where`` is a SQL predicate with named parameter markers (``:cell``);
    values come in ``args`` and are bound by Spark, never pasted into text.
    """
    df = read_table(spark, base_dir, name)
    if where:
        view = f"scan_{name}_{abs(hash((base_dir, name))) % 10**8}"
        df.createOrReplaceTempView(view)
        df = spark.sql(f"SELECT * FROM {view} WHERE {where}", args=args or {})
    if columns:
        df = df.select(*columns)
    return df


def write_table(df: DataFrame, base_dir: str, name: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write a stored table as Parquet; facts are partitioned by their UTC date."""
    path = os.path.join(base_dir, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def lit_ts(value: str):
    """A UTC timestamp literal from ISO text such as ``2026-03-03T00:00:00Z``."""
    return F.to_timestamp(F.lit(value))
