"""The dedup keys of all rows that a stream has taken in, split by month.

A batch reads the keys of the months that its own rows fall in, and writes
its new ones under its batch id.  A replayed batch looks at earlier batches
only and writes the same partitions again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklens.operators.cleaning import DEDUP_KEY

_MONTH = "CAST(date_format(date, 'yyyyMM') AS INT) AS month"


def write_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Write ``rows`` and replace only those partitions of the table that they belong to."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))


def unseen_rows(rows: DataFrame, index_path: str, batch_id: int) -> DataFrame:
    """The ``rows`` whose key no batch before ``batch_id`` has brought."""
    try:
        index = rows.sparkSession.read.parquet(index_path)
    except AnalysisException as error:  # no earlier batch has written keys yet
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return rows
    months = [r["month"] for r in rows.select(F.expr(_MONTH)).distinct().collect()]
    seen = index.filter(F.col("month").isin(months) & (F.col("batch_id") < batch_id))
    return rows.join(seen.select(*DEDUP_KEY), DEDUP_KEY, "left_anti")


def remember_keys(rows: DataFrame, index_path: str, batch_id: int) -> None:
    keys = rows.select(*DEDUP_KEY, F.expr(_MONTH), F.lit(batch_id).alias("batch_id"))
    write_partitions(keys, index_path, "month", "batch_id")
