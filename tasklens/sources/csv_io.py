"""Task logs as header CSV files: export the clean log, and read a CSV back.

Fields are quoted wherever needed and outer whitespace is kept, so commas,
quotes, newlines and padded text survive a round trip.  Tags are joined with
commas, so the only values that cannot survive are a tag that itself holds
a comma and a tag list made of one empty tag.  Null and empty text
stay distinct: empty text is written quoted, null as an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklens.operators.cleaning import clean_tasks
from tasklens.schema import REQUIRED_FIELDS, TASK_COLUMNS
from tasklens.sources.imports import parse_completed, parse_date, parse_datetime, parse_number

_EMPTY = "\u0001"
_CSV_OPTIONS = dict(
    header=True, quote='"', escape='"', multiLine=True,
    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
)


def as_text(df: DataFrame) -> DataFrame:
    """Every column of the log as CSV text in the declared order."""
    ts = "yyyy-MM-dd HH:mm:ss"
    cols = []
    for c in TASK_COLUMNS:
        v = F.col(c)
        if c == "date":
            v = F.date_format(v, "yyyy-MM-dd")
        elif c in ("start_time", "end_time"):
            v = F.date_format(v, ts)
        elif c == "tags":
            v = F.coalesce(F.array_join(v, ","), F.lit(""))
        elif c == "completed":
            v = F.when(v, "True").when(~v, "False")
        else:
            v = v.cast("string")
        cols.append(v.alias(c))
    return df.select(*cols)


def write_task_csv(df: DataFrame, path: str) -> None:
    """Write the log as header CSV into ``path`` (a new folder)."""
    as_text(df).write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_task_csv(spark: SparkSession, path: str, user_id: int = 0) -> DataFrame:
    """Read a header CSV log (all fields as text), type it and clean it.

    Columns are found by their header names, in any order; unknown ones are
    ignored.  A missing required column raises an error.  A file without
    ``user_id`` belongs to the given one, and without ``task_id`` its rows are
    numbered in file order.  An absent category becomes 'General'; other absent
    columns get the defaults of cleaning.  Text fields are taken exactly as
    written (no trimming), so an exported clean log reads back into the same
    rows.
    """
    # A quoted empty field reads as the marker, an unquoted one as null; the
    # marker then turns back into empty text, so '' and null stay distinct.
    raw = spark.read.options(**_CSV_OPTIONS).option("emptyValue", _EMPTY).csv(path)
    if missing := [c for c in REQUIRED_FIELDS if c not in raw.columns]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    absent = {"user_id": F.lit(str(user_id)), "task_id": (F.monotonically_increasing_id() + 1).cast("string"),
              "category": F.lit("General")}
    raw = raw.select(*[
        F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) if c in raw.columns
        else absent.get(c, F.lit(None).cast("string")).alias(c) for c in TASK_COLUMNS])
    typed = raw.select(
        F.col("task_id").try_cast("long").alias("task_id"),
        F.col("user_id").try_cast("long").alias("user_id"),
        parse_date(F.col("date")).alias("date"),
        "task",
        parse_datetime(F.col("start_time")).alias("start_time"),
        parse_datetime(F.col("end_time")).alias("end_time"),
        parse_number(F.col("time_taken")).alias("time_taken"),
        "category", "priority", "mood",
        *[parse_number(F.col(c)).try_cast("int").alias(c) for c in ("energy_level", "focus_level")],
        "intent",
        parse_number(F.col("difficulty")).try_cast("int").alias("difficulty"),
        F.when(F.coalesce(F.col("tags"), F.lit("")) == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.col("tags"), ",")).alias("tags"),
        "notes", "task_type",
        parse_completed(F.col("completed")).alias("completed"),
    )
    return clean_tasks(typed)
