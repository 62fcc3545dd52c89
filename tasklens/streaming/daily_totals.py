"""Per-person daily totals kept current while task rows stream in.

Each micro-batch is cleaned with the log's rules, deduplicated against the
keys already counted in the months that it touches, and its partial totals are written to a partition
named by the batch id.  A replayed batch overwrites only its own partition,
so a restart never double counts; the current totals are the sum of all
partitions.  Late rows for any earlier date are simply counted: there is no
watermark and nothing is dropped for lateness.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklens.operators.cleaning import apply_defaults, dedup_tasks, is_valid
from tasklens.schema import TASK_SCHEMA
from tasklens.sources.tables import write_version
from tasklens.streaming.key_index import remember_keys, unseen_rows, write_partitions


def _batch_writer(state_dir: str):
    keys_dir = os.path.join(state_dir, "keys")
    totals_dir = os.path.join(state_dir, "totals")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # unseen_rows first looks for the batch's months, so repeated rows are removed after it, once
        rows = unseen_rows(apply_defaults(batch).filter(is_valid()), keys_dir, batch_id)
        rows = write_version(dedup_tasks(rows), spark, "new_task_rows")
        remember_keys(rows, keys_dir, batch_id)
        totals = rows.groupBy("user_id", "date").agg(
            F.sum("time_taken").alias("minutes"), F.count(F.lit(1)).alias("tasks"),
            F.count_if("completed").alias("completed"))
        write_partitions(totals.withColumn("batch_id", F.lit(batch_id)), totals_dir, "batch_id")

    return write


def run_daily_totals(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1):
    """Process every file now in ``source_dir`` (one or more per micro-batch) and stop."""
    stream = spark.readStream.schema(TASK_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (stream.writeStream.foreachBatch(_batch_writer(state_dir))
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_daily_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current totals: the sum of every batch's partial totals."""
    parts = spark.read.parquet(os.path.join(state_dir, "totals"))
    return parts.groupBy("user_id", "date").agg(
        F.sum("minutes").alias("minutes"), F.sum("tasks").alias("tasks"), F.sum("completed").alias("completed"))
