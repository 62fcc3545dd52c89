"""Cleaning, validation and data-quality reports of the stored task log.

``clean_tasks`` is the single entry point every analysis reads through: it
fills defaults, drops rows that cannot be placed on a timeline, removes
repeated entries and repairs end times.  It is one projection, one filter and
one window partitioned by the full dedup key, so no person's whole log ever
lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tasklens.functions import WS_CLASS, normalize_name, strip_ws
from tasklens.schema import FILL_DEFAULTS, INTENTS, LEVEL_RANGES, MOODS, PRIORITIES, TASK_COLUMNS

DEDUP_KEY = ["user_id", "date", "task", "start_time", "time_taken"]


def minutes_after(start, minutes) -> Column:
    """``start`` plus a number of minutes, to the microsecond."""
    micros = F.round(F.col(minutes) * 60_000_000.0).cast("long") if isinstance(minutes, str) \
        else F.round(minutes * 60_000_000.0).cast("long")
    start = F.col(start) if isinstance(start, str) else start
    return F.timestamp_add("MICROSECOND", micros, start)


def apply_defaults(df: DataFrame) -> DataFrame:
    """Normalise names, turn NaN minutes into null and fill the declared defaults."""
    tt = F.col("time_taken")
    cols = []
    for c in TASK_COLUMNS:
        if c == "task":
            cols.append(normalize_name("task").alias("task"))
        elif c == "time_taken":
            cols.append(F.when(~F.isnan(tt), tt).alias("time_taken"))
        elif c == "tags":
            cols.append(F.coalesce(F.col("tags"), F.array().cast(ArrayType(StringType()))).alias("tags"))
        elif c == "completed":
            cols.append(F.coalesce(F.col("completed"), F.lit(False)).alias("completed"))
        elif c in FILL_DEFAULTS:
            cols.append(F.coalesce(F.col(c), F.lit(FILL_DEFAULTS[c])).alias(c))
        else:
            cols.append(F.col(c))
    extra = [c for c in df.columns if c not in TASK_COLUMNS]
    return df.select(*cols, *extra)


def is_valid() -> Column:
    """A row can be placed on a timeline: name, date and start present, minutes > 0."""
    return (
        F.col("task").isNotNull()
        & F.col("date").isNotNull()
        & F.col("start_time").isNotNull()
        & F.coalesce(F.col("time_taken") > 0, F.lit(False))
    )


def repair_end_time(df: DataFrame) -> DataFrame:
    """A missing end, or one before the start, becomes start + minutes; equal ends stay."""
    end, start = F.col("end_time"), F.col("start_time")
    return df.withColumn(
        "end_time",
        F.when(end.isNull() | (end < start), minutes_after("start_time", "time_taken")).otherwise(end),
    )


def dedup_tasks(df: DataFrame, key=DEDUP_KEY, order="task_id") -> DataFrame:
    """Keep the first row (smallest ``order``) per dedup key.

    Rows are dealt out before any sort, so that no task sorts a whole stretch
    of the log's files.  Minutes take no part in that: Spark deals by a
    floating-point key only after normalising it, and would deal the rows twice.
    """
    w = Window.partitionBy(*key).orderBy(*([order] if isinstance(order, str) else order))
    dealt = df.repartition(*[c for c in key if c != "time_taken"])
    return dealt.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def clean_tasks(df: DataFrame) -> DataFrame:
    """The clean log: defaults filled, invalid rows dropped, repeats removed, ends repaired.

    Idempotent: cleaning a clean log returns the same rows.
    """
    typed = apply_defaults(df).filter(is_valid())
    return repair_end_time(dedup_tasks(typed)).select(*TASK_COLUMNS)


def cleaning_audit(df: DataFrame) -> DataFrame:
    """Per person: rows in, rows dropped for a bad date, as invalid, as duplicates, rows out."""
    typed = apply_defaults(df)
    reason = (
        F.when(F.col("date").isNull(), "bad_date")
        .when(~is_valid(), "invalid")
        .otherwise("valid")
    )
    w = Window.partitionBy(*DEDUP_KEY).orderBy("task_id")
    tagged = typed.select("user_id", "task_id", *[c for c in DEDUP_KEY if c != "user_id"], reason.alias("reason"))
    tagged = tagged.withColumn(
        "reason",
        F.when((F.col("reason") == "valid") & (F.row_number().over(w) > 1), "duplicate").otherwise(F.col("reason")),
    )
    return tagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("reason") == "bad_date").alias("bad_date"),
        F.count_if(F.col("reason") == "invalid").alias("invalid"),
        F.count_if(F.col("reason") == "duplicate").alias("duplicates"),
        F.count_if(F.col("reason") == "valid").alias("rows_out"),
    )


def quality_report(df: DataFrame) -> DataFrame:
    """Per person and column: how many rows hold nulls, and how many task names are blank."""
    aggs = []
    for c in TASK_COLUMNS:
        missing = F.col(c).isNull()
        if c == "time_taken":
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(f"nulls|{c}"))
    aggs.append(F.count_if(F.col("task").isNotNull() & (strip_ws("task") == "")).alias("blank_task|task"))
    wide = df.groupBy("user_id").agg(*aggs)
    stack = ", ".join(f"'{n.split('|')[0]}', '{n.split('|')[1]}', `{n}`" for n in wide.columns[1:])
    long = wide.selectExpr("user_id", f"stack({len(wide.columns) - 1}, {stack}) as (issue, column, count)")
    return long.filter("count > 0")


def domain_violations(df: DataFrame) -> DataFrame:
    """One row per (task, column) whose stored value lies outside the declared domain."""
    checks = []
    for c, (lo, hi) in LEVEL_RANGES.items():
        v = F.col(c)
        bad = v.isNotNull() & (v != -1) & ~v.between(lo, hi)
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column"), v.cast("string").alias("value"))))
    tt = F.col("time_taken")
    bad_tt = tt.isNotNull() & (F.isnan(tt) | (tt < 0.0) | (tt > 1440.0))
    checks.append(F.when(bad_tt, F.struct(F.lit("time_taken").alias("column"), tt.cast("string").alias("value"))))
    for c, allowed in (("priority", PRIORITIES), ("intent", INTENTS), ("mood", MOODS)):
        v = F.col(c)
        checks.append(F.when(v.isNotNull() & ~v.isin(*allowed), F.struct(F.lit(c).alias("column"), v.alias("value"))))
    found = df.select("task_id", "user_id", F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return found.select("task_id", F.col("v.column").alias("column"), "user_id", F.col("v.value").alias("value"))


# Reference SQL (DuckDB) for the clean log, used as a common table expression
# ``clean`` by the tests of every query that reads the clean log.
CLEAN_TASKS_SQL = rf"""
SELECT task_id, user_id, date, task, start_time,
       CASE WHEN end_time IS NULL OR end_time < start_time
            THEN start_time + to_microseconds(CAST(round(time_taken * 60000000.0) AS BIGINT))
            ELSE end_time END AS end_time,
       time_taken, category, priority, mood, energy_level, focus_level, intent, difficulty,
       tags, notes, task_type, completed
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, date, task, start_time, time_taken
                               ORDER BY task_id) AS rn
  FROM (
    SELECT task_id, user_id, date,
           regexp_replace(lower(task), '\A{WS_CLASS}+|{WS_CLASS}+\z', '', 'g') AS task,
           start_time, end_time,
           CASE WHEN isnan(time_taken) THEN NULL ELSE time_taken END AS time_taken,
           category,
           coalesce(priority, 'Medium') AS priority,
           coalesce(mood, '😐 Neutral') AS mood,
           coalesce(energy_level, 5) AS energy_level,
           coalesce(focus_level, 5) AS focus_level,
           coalesce(intent, 'Complete') AS intent,
           coalesce(difficulty, 3) AS difficulty,
           coalesce(tags, []::VARCHAR[]) AS tags,
           coalesce(notes, '') AS notes,
           coalesce(task_type, 'manual') AS task_type,
           coalesce(completed, false) AS completed
    FROM task_log
  ) t
  WHERE task IS NOT NULL AND date IS NOT NULL AND start_time IS NOT NULL AND time_taken > 0
) d
WHERE rn = 1
"""

CLEANING_AUDIT_SQL = rf"""
WITH t AS (
  SELECT task_id, user_id, date,
         regexp_replace(lower(task), '\A{WS_CLASS}+|{WS_CLASS}+\z', '', 'g') AS task,
         start_time, CASE WHEN isnan(time_taken) THEN NULL ELSE time_taken END AS time_taken
  FROM task_log
), r AS (
  SELECT *, CASE WHEN date IS NULL THEN 'bad_date'
                 WHEN task IS NULL OR start_time IS NULL OR coalesce(time_taken > 0, false) = false THEN 'invalid'
                 WHEN row_number() OVER (PARTITION BY user_id, date, task, start_time, time_taken ORDER BY task_id) > 1
                   THEN 'duplicate'
                 ELSE 'valid' END AS reason
  FROM t
)
SELECT user_id, count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE reason = 'bad_date')::BIGINT AS bad_date,
       count(*) FILTER (WHERE reason = 'invalid')::BIGINT AS invalid,
       count(*) FILTER (WHERE reason = 'duplicate')::BIGINT AS duplicates,
       count(*) FILTER (WHERE reason = 'valid')::BIGINT AS rows_out
FROM r GROUP BY user_id
"""
