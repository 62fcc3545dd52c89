"""Read the stored tables with their declared schemas."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tasklens.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables get their declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables only below this folder, so that
    every executor can read them and lost executors do not lose results.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return path


def new_version_path(spark: SparkSession, table: str, stamp: str | None = None) -> str:
    """A fresh, never-used path for a new version of ``table`` in the shared folder."""
    version = stamp + "-" + uuid.uuid4().hex[:12] if stamp else uuid.uuid4().hex
    return os.path.join(shared_dir(spark), "tasklens", table, version)


def write_version(df: DataFrame, spark: SparkSession, table: str, stamp: str | None = None) -> DataFrame:
    """Write ``df`` as a new table version and return a reader over it.

    Reading the written table back cuts the lineage, so a lost executor only
    re-runs the work after this point.
    """
    path = new_version_path(spark, table, stamp)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
