"""Session settings that every job relies on."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
_SHIPPED_KEY = "cellwatch.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of the session.

    When it runs from a source tree rather than an installed wheel, the
    package is zipped once per session into a fresh temporary folder and
    added with ``addPyFile``; Arrow-batched UDFs need it on the executors.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" not in pkg_dir:
        out = os.path.join(tempfile.mkdtemp(prefix="cellwatch-py-"), "cellwatch.zip")
        root = os.path.dirname(pkg_dir)
        with zipfile.ZipFile(out, "w") as zf:
            for folder, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, root))
        spark.sparkContext.addPyFile(out)
    spark.conf.set(_SHIPPED_KEY, "true")


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    All stored timestamps are UTC instants; hour and minute buckets are UTC
    buckets.  Callers pass their own session, so each entry point calls this.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    ship_package(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path set by the operator.
    A local session that names none gets a fresh temporary folder of this
    process; on a cluster, whose executors cannot see it, that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="cellwatch-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A per-run folder under the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, name)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts the lineage without computing the frame twice, as ``checkpoint()``
    does.  Spark deletes the folder, which only this call uses, when the
    application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written once as Parquet under the checkpoint folder; the folder is deleted at the end of the block.

    Readers fetch only the columns they use, in splits of bounded size, while a
    cached frame keeps its partitions and is read whole.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/meanwhile-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether the folder ``path`` exists and holds anything, on any file system that Spark reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(files.exists(folder)) and len(files.listStatus(folder)) > 0
