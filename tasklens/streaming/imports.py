"""Append uploaded CSV lines to the log as they arrive.

Each micro-batch parses its lines, quarantines unparseable ones, collapses
repeated deliveries and keeps the first line of each dedup key.  Lines whose
key the log already has add nothing.  Added rows get ids above the log's
maximum, numbered in arrival order.

The log is a table partitioned by the batch that added its rows.  Beside it
lie an index of its dedup keys by month and the last task id of each batch, so
a batch never reads the log itself.  It looks only at what earlier batches
left and overwrites its own partitions: a replayed batch writes exactly what it
wrote before, and a restart neither loses nor repeats a line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklens.operators.cleaning import repair_end_time
from tasklens.operators.schedule import dense_ids
from tasklens.schema import IMPORT_SCHEMA, TASK_COLUMNS
from tasklens.sources.imports import ARRIVAL, classify_lines
from tasklens.sources.tables import write_version
from tasklens.streaming.key_index import remember_keys, unseen_rows, write_partitions

ADDED_COLUMNS = ["file_id", "line_no"] + TASK_COLUMNS
#: The partition of rows that were in the log before any batch.
STARTING_ROWS = -1


def _keys(log_path: str) -> str:
    return log_path.rstrip("/") + "_keys"


def _last_ids(log_path: str) -> str:
    return log_path.rstrip("/") + "_last_ids"


def start_log(log: DataFrame, log_path: str) -> None:
    """Write ``log`` as the table that batches append to, with its index of keys and its largest id."""
    rows = log.select(F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("int").alias("line_no"), *TASK_COLUMNS)
    _write_batch(rows, STARTING_ROWS, log_path)
    _finish_batch(log.sparkSession.read.parquet(log_path), STARTING_ROWS, log_path)


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    write_partitions(rows.withColumn("batch_id", F.lit(batch_id)), path, "batch_id")


def _finish_batch(added: DataFrame, batch_id: int, log_path: str) -> None:
    """Record the keys and the largest id of the rows that a batch has added."""
    remember_keys(added, _keys(log_path), batch_id)
    _write_batch(added.agg(F.coalesce(F.max("task_id"), F.lit(0)).alias("last_id")), batch_id, _last_ids(log_path))


def _batch_writer(log_path: str, state_dir: str):
    quarantine_dir = os.path.join(state_dir, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = write_version(classify_lines(batch), spark, "classified_lines")
        clean = repair_end_time(classified.filter(F.col("reason") == "clean"))
        fresh = unseen_rows(clean, _keys(log_path), batch_id)
        last_ids = spark.read.parquet(_last_ids(log_path)).filter(F.col("batch_id") < batch_id)
        added = dense_ids(fresh.drop("task_id"), ARRIVAL, last_ids.agg(F.max("last_id")).first()[0] + 1).select(*ADDED_COLUMNS)
        _write_batch(added, batch_id, log_path)
        _finish_batch(added, batch_id, log_path)
        bad = classified.filter(F.col("reason").isin("bad_date", "invalid"))
        _write_batch(bad.select("file_id", "line_no", "user_id", "reason"), batch_id, quarantine_dir)

    return write


def run_stream_import(spark: SparkSession, source_dir: str, log_path: str, state_dir: str, files_per_batch: int = 1):
    """Append the line files now in ``source_dir`` to the log that ``start_log`` wrote, and stop."""
    stream = spark.readStream.schema(IMPORT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (stream.writeStream.foreachBatch(_batch_writer(log_path, state_dir))
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_added(spark: SparkSession, log_path: str) -> DataFrame:
    """Every row that batches added to the log so far, with its file and line."""
    return spark.read.parquet(log_path).filter(F.col("batch_id") > STARTING_ROWS).select(*ADDED_COLUMNS)
