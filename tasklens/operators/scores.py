"""Productivity score, dashboard bands, quick counts and goal progress.

All of these are single-pass grouped aggregates, so Spark runs them as a
partial aggregation on every partition followed by a small final merge: a
person holding a large share of the rows costs no more than anyone else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklens.functions import exact_sum, r1
from tasklens.schema import PRODUCTIVE_CATEGORIES

BY = ("user_id",)


def _week_monday(as_of: dt.date) -> dt.date:
    return as_of - dt.timedelta(days=as_of.weekday())


def score_parts(productive=PRODUCTIVE_CATEGORIES) -> list[Column]:
    """Aggregates behind the productivity score (unrounded)."""
    done = F.col("completed")
    return [
        exact_sum(F.when(done & F.col("category").isin(*productive), F.col("time_taken")).otherwise(0.0))
        .alias("_productive"),
        exact_sum("time_taken").alias("_total"),
        F.count_if(done).alias("_completed"),
        F.count(F.lit(1)).alias("_rows"),
    ]


def score_columns(weights=(0.7, 0.3)) -> list[Column]:
    """Rounded score, productive minutes, total minutes and completion percent."""
    wt, wc = weights
    completion = F.col("_completed") / F.col("_rows")
    time_part = F.when(F.col("_total") == 0, 0.0).otherwise(F.col("_productive") / F.col("_total"))
    score = (time_part * wt + completion * wc) * 100.0
    return [
        r1(score).alias("score"),
        r1(F.col("_productive")).alias("productive_minutes"),
        r1(F.col("_total")).alias("total_minutes"),
        r1(completion * 100.0).alias("completion_pct"),
    ]


def _check_weights(weights) -> None:
    if len(weights) != 2 or any(not (0.0 <= w <= 1.0) for w in weights) or abs(sum(weights) - 1.0) > 1e-4:
        raise ValueError(f"weights must be two values in [0, 1] summing to 1, got {weights!r}")


def productivity_score(df: DataFrame, by=BY, productive=PRODUCTIVE_CATEGORIES, weights=(0.7, 0.3)) -> DataFrame:
    """(productive / total x w_time + completion x w_rate) x 100 per person.

    Productive minutes are completed minutes in the productive categories
    (exact, case-sensitive match).  All outputs are rounded to one decimal.
    """
    _check_weights(weights)
    return df.groupBy(*by).agg(*score_parts(productive)).select(*by, *score_columns(weights))


def score_band(score) -> Column:
    return (
        F.when(score >= 90, "Excellent").when(score >= 70, "High").when(score >= 40, "Medium").otherwise("Low")
    )


def completion_badge(pct) -> Column:
    return (
        F.when(pct >= 80, "Excellent").when(pct >= 60, "Good").when(pct >= 40, "Fair").otherwise("Needs Work")
    )


def performance_bands(df: DataFrame, by=BY) -> DataFrame:
    """Score band from the rounded score; completion badge from the unrounded percent."""
    agg = df.groupBy(*by).agg(*score_parts())
    p = F.col("_completed") / F.col("_rows") * 100.0
    return agg.select(*by, *score_columns()[:1], p.alias("_p")).select(
        *by, "score", score_band(F.col("score")).alias("score_band"), completion_badge(F.col("_p")).alias("completion_badge")
    )


def quick_stats(df: DataFrame, as_of: dt.date, by=BY) -> DataFrame:
    """Tasks dated today, completed today and dated since this week's Monday (no upper bound)."""
    today = F.col("date") == F.lit(as_of)
    return df.groupBy(*by).agg(
        F.count_if(today).alias("tasks_today"),
        F.count_if(today & F.col("completed")).alias("completed_today"),
        F.count_if(F.col("date") >= F.lit(_week_monday(as_of))).alias("tasks_since_monday"),
    )


def goal_progress(df: DataFrame, as_of: dt.date, daily_goal=5, weekly_goal=40.0, target=80.0, by=BY) -> DataFrame:
    """Progress against a daily task goal, a weekly hours goal and a completion target, capped at 1."""
    agg = df.groupBy(*by).agg(
        F.count_if(F.col("date") == F.lit(as_of)).alias("tasks_today"),
        (F.sum(F.when(F.col("date") >= F.lit(_week_monday(as_of)), F.col("time_taken")).otherwise(0.0)) / 60.0)
        .alias("week_hours"),
        (F.count_if("completed") / F.count(F.lit(1)) * 100.0).alias("completion_pct"),
    )
    return agg.select(
        *by,
        "tasks_today",
        F.least(F.col("tasks_today") / float(daily_goal), F.lit(1.0)).alias("daily_progress"),
        "week_hours",
        F.least(F.col("week_hours") / float(weekly_goal), F.lit(1.0)).alias("weekly_progress"),
        "completion_pct",
        F.least(F.col("completion_pct") / float(target), F.lit(1.0)).alias("target_progress"),
    )


def overview_metrics(df: DataFrame, by=BY) -> DataFrame:
    """Task count, hours, completed count and mean minutes per task."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("tasks"),
        (F.sum("time_taken") / 60.0).alias("hours"),
        F.count_if("completed").alias("completed"),
        F.avg("time_taken").alias("mean_minutes"),
    )


def global_overview(df: DataFrame) -> DataFrame:
    """The whole table as one log: productivity score plus overview totals and the number of people."""
    agg = df.agg(*score_parts(), F.count_distinct("user_id").alias("users"))
    return agg.select(
        *score_columns(),
        F.col("_rows").alias("tasks"),
        F.col("_completed").alias("completed"),
        (F.col("_total") / 60.0).alias("hours"),
        "users",
    )


PRODUCTIVITY_SCORE_SQL = """
SELECT user_id,
       round_even(((CASE WHEN total = 0 THEN 0.0 ELSE productive / total END) * 0.7
                   + (done::DOUBLE / n) * 0.3) * 100.0 * 10, 0) / 10 AS score,
       round_even(productive * 10, 0) / 10 AS productive_minutes,
       round_even(total * 10, 0) / 10 AS total_minutes,
       round_even((done::DOUBLE / n) * 100.0 * 10, 0) / 10 AS completion_pct
FROM (
  SELECT user_id,
         sum(CASE WHEN completed AND category IN ('Coding', 'Academics', 'Development', 'Project')
                  THEN time_taken ELSE 0.0 END::DECIMAL(38,9))::DOUBLE AS productive,
         sum(time_taken::DECIMAL(38,9))::DOUBLE AS total, count(*) FILTER (WHERE completed) AS done, count(*) AS n
  FROM clean GROUP BY user_id
) a
"""

QUICK_STATS_SQL = """
SELECT user_id,
       count(*) FILTER (WHERE date = DATE '2024-06-30')::BIGINT AS tasks_today,
       count(*) FILTER (WHERE date = DATE '2024-06-30' AND completed)::BIGINT AS completed_today,
       count(*) FILTER (WHERE date >= DATE '2024-06-24')::BIGINT AS tasks_since_monday
FROM clean GROUP BY user_id
"""

OVERVIEW_METRICS_SQL = """
SELECT user_id, count(*)::BIGINT AS tasks, sum(time_taken) / 60.0 AS hours,
       count(*) FILTER (WHERE completed)::BIGINT AS completed, avg(time_taken) AS mean_minutes
FROM clean GROUP BY user_id
"""

GOAL_PROGRESS_SQL = """
SELECT user_id, tasks_today, least(tasks_today / 5.0, 1.0) AS daily_progress,
       week_hours, least(week_hours / 40.0, 1.0) AS weekly_progress,
       completion_pct, least(completion_pct / 80.0, 1.0) AS target_progress
FROM (
  SELECT user_id, count(*) FILTER (WHERE date = DATE '2024-06-30')::BIGINT AS tasks_today,
         sum(CASE WHEN date >= DATE '2024-06-24' THEN time_taken ELSE 0.0 END) / 60.0 AS week_hours,
         (count(*) FILTER (WHERE completed))::DOUBLE / count(*) * 100.0 AS completion_pct
  FROM clean GROUP BY user_id
) a
"""

PERFORMANCE_BANDS_SQL = """
SELECT user_id, score,
       CASE WHEN score >= 90 THEN 'Excellent' WHEN score >= 70 THEN 'High'
            WHEN score >= 40 THEN 'Medium' ELSE 'Low' END AS score_band,
       CASE WHEN p >= 80 THEN 'Excellent' WHEN p >= 60 THEN 'Good'
            WHEN p >= 40 THEN 'Fair' ELSE 'Needs Work' END AS completion_badge
FROM (
  SELECT user_id,
         round_even(((CASE WHEN total = 0 THEN 0.0 ELSE productive / total END) * 0.7
                     + (done::DOUBLE / n) * 0.3) * 100.0 * 10, 0) / 10 AS score,
         done::DOUBLE / n * 100.0 AS p
  FROM (
    SELECT user_id,
           sum(CASE WHEN completed AND category IN ('Coding', 'Academics', 'Development', 'Project')
                    THEN time_taken ELSE 0.0 END::DECIMAL(38,9))::DOUBLE AS productive,
           sum(time_taken::DECIMAL(38,9))::DOUBLE AS total, count(*) FILTER (WHERE completed) AS done, count(*) AS n
    FROM clean GROUP BY user_id
  ) a
) b
"""

GLOBAL_OVERVIEW_SQL = """
SELECT round_even(((CASE WHEN total = 0 THEN 0.0 ELSE productive / total END) * 0.7
                   + (done::DOUBLE / n) * 0.3) * 100.0 * 10, 0) / 10 AS score,
       round_even(productive * 10, 0) / 10 AS productive_minutes,
       round_even(total * 10, 0) / 10 AS total_minutes,
       round_even((done::DOUBLE / n) * 100.0 * 10, 0) / 10 AS completion_pct,
       n AS tasks, done AS completed, total / 60.0 AS hours, users
FROM (
  SELECT sum(CASE WHEN completed AND category IN ('Coding', 'Academics', 'Development', 'Project')
                  THEN time_taken ELSE 0.0 END::DECIMAL(38,9))::DOUBLE AS productive,
         sum(time_taken::DECIMAL(38,9))::DOUBLE AS total, (count(*) FILTER (WHERE completed))::BIGINT AS done, count(*)::BIGINT AS n,
         count(DISTINCT user_id)::BIGINT AS users
  FROM clean
) a
"""
