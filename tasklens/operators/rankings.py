"""Top-k lists and best/worst findings per person.

Ties are always broken by the smallest key, so every result is deterministic.
Best/worst picks are ``min_by`` over a (value, key) struct: an ordinary
aggregate that Spark combines map-side, with no sort of a person's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasklens.functions import hour_label
from tasklens.operators.breakdowns import heatmap_cells

BY = ("user_id",)


def _best(key: str, value: str, *extra: str) -> Column:
    """Aggregate: struct(key, value, extra...) of the row with the largest value, smallest key on ties."""
    return F.min_by(F.struct(key, value, *extra), F.struct((-F.col(value)).alias("v"), F.col(key).alias("k")))


def _worst(key: str, value: str, *extra: str) -> Column:
    return F.min_by(F.struct(key, value, *extra), F.struct(F.col(value).alias("v"), F.col(key).alias("k")))


def _rates(df: DataFrame, key: Column | str, name: str, by) -> DataFrame:
    """Rows, completion percent and mean minutes per (person, key)."""
    return df.groupBy(*by, F.col(key).alias(name) if isinstance(key, str) else key.alias(name)).agg(
        F.count(F.lit(1)).alias("tasks"),
        (F.count_if("completed") / F.count(F.lit(1)) * 100.0).alias("completion_pct"),
        F.avg("time_taken").alias("mean_minutes"),
    )


def recent_tasks(df: DataFrame, category: str | None = None, pending_only: bool = False, n: int = 20,
                 by=BY) -> DataFrame:
    """Each person's ``n`` latest tasks by date (task id breaks ties) with a priority class.

    ``row_number() <= n`` is planned as a group limit, so each partition
    keeps only its local top ``n`` per person before the shuffle.
    """
    if category is not None:
        df = df.filter(F.col("category") == F.lit(category))
    if pending_only:
        df = df.filter(~F.col("completed"))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("date"), "task_id"))
    up = F.upper(F.col("priority"))
    pclass = F.when(up.contains("HIGH"), "high").when(up.contains("MEDIUM"), "medium").otherwise("low")
    return df.select(*by, rank.alias("rank"), "task_id", "date", "task", pclass.alias("priority_class")).filter(
        F.col("rank") <= n
    )


def best_category(df: DataFrame, by=BY) -> DataFrame:
    """Category with the highest completion percent (smallest name on ties)."""
    rates = _rates(df.filter(F.col("category").isNotNull()), "category", "category", by)
    best = rates.groupBy(*by).agg(_best("category", "completion_pct").alias("b"))
    return best.select(*by, "b.category", "b.completion_pct")


def busiest_hour(df: DataFrame, by=BY) -> DataFrame:
    """Start hour with the most minutes; label 'HH:00 - HH:00' without wrapping."""
    agg = df.groupBy(*by, F.hour("start_time").alias("hour")).agg(F.sum("time_taken").alias("minutes"))
    best = agg.groupBy(*by).agg(_best("hour", "minutes").alias("b"))
    return best.select(*by, "b.hour", hour_label(F.col("b.hour"), wrap=False, sep=" - ").alias("label"), "b.minutes")


def busiest_date(df: DataFrame, by=BY) -> DataFrame:
    """Date with the most minutes (earliest on ties), labelled like 'Sun, Jun 30'."""
    agg = df.groupBy(*by, "date").agg(F.sum("time_taken").alias("minutes"))
    best = agg.groupBy(*by).agg(_best("date", "minutes").alias("b"))
    return best.select(*by, "b.date", F.date_format("b.date", "EEE, MMM dd").alias("label"), "b.minutes")


def best_mood(df: DataFrame, min_tasks: int = 3, by=BY) -> DataFrame:
    """Mood with the highest completion percent among moods used at least ``min_tasks`` times."""
    rates = _rates(df, "mood", "mood", by).filter(F.col("tasks") >= min_tasks)
    best = rates.groupBy(*by).agg(_best("mood", "completion_pct", "tasks").alias("b"))
    return best.select(*by, "b.mood", "b.completion_pct", "b.tasks")


def heatmap_peaks(df: DataFrame, by=BY) -> DataFrame:
    """Busiest hour, busiest weekday and busiest cell of the weekday-by-hour grid."""
    cells = heatmap_cells(df, by)
    hours = cells.groupBy(*by, "hour").agg(F.sum("minutes").alias("m")).groupBy(*by).agg(
        _best("hour", "m").alias("h"))
    days = cells.groupBy(*by, "weekday").agg(F.sum("minutes").alias("m")).groupBy(*by).agg(
        _best("weekday", "m").alias("d"))
    cell = cells.select(*by, F.struct("weekday", "hour").alias("wh"), "minutes").groupBy(*by).agg(
        _best("wh", "minutes").alias("c"))
    return hours.join(days, list(by)).join(cell, list(by)).select(
        *by,
        F.col("h.hour").alias("peak_hour"),
        F.col("d.weekday").alias("peak_weekday"),
        F.col("c.wh.weekday").alias("peak_cell_weekday"),
        F.col("c.wh.hour").alias("peak_cell_hour"),
        F.col("c.minutes").alias("peak_cell_minutes"),
    )


RECENT_TASKS_SQL = """
SELECT user_id, rank, task_id, date, task,
       CASE WHEN upper(priority) LIKE '%HIGH%' THEN 'high' WHEN upper(priority) LIKE '%MEDIUM%' THEN 'medium'
            ELSE 'low' END AS priority_class
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC, task_id) AS rank FROM clean) a
WHERE rank <= 20
"""

BEST_CATEGORY_SQL = """
SELECT user_id, arg_min(category, (-pct, category)) AS category, max(pct) AS completion_pct
FROM (SELECT user_id, category, (count(*) FILTER (WHERE completed))::DOUBLE / count(*) * 100.0 AS pct
      FROM clean WHERE category IS NOT NULL GROUP BY ALL) a GROUP BY user_id
"""

BUSIEST_HOUR_SQL = """
SELECT user_id, h AS hour, printf('%02d:00 - %02d:00', h, h + 1) AS label, minutes FROM (
  SELECT user_id, arg_min(hour, (-m, hour))::INTEGER AS h, max(m) AS minutes
  FROM (SELECT user_id, hour(start_time) AS hour, sum(time_taken) AS m FROM clean GROUP BY ALL) a GROUP BY user_id) b
"""

BUSIEST_DATE_SQL = """
SELECT user_id, d AS date, strftime(d, '%a, %b %d') AS label, minutes FROM (
  SELECT user_id, arg_min(date, (-m, date)) AS d, max(m) AS minutes
  FROM (SELECT user_id, date, sum(time_taken) AS m FROM clean GROUP BY ALL) a GROUP BY user_id) b
"""

BEST_MOOD_SQL = """
SELECT user_id, arg_min(mood, (-pct, mood)) AS mood, max(pct) AS completion_pct,
       arg_min(n, (-pct, mood))::BIGINT AS tasks
FROM (SELECT user_id, mood, (count(*) FILTER (WHERE completed))::DOUBLE / count(*) * 100.0 AS pct, count(*) AS n
      FROM clean GROUP BY ALL HAVING count(*) >= 3) a GROUP BY user_id
"""

HEATMAP_PEAKS_SQL = """
WITH cells AS (SELECT user_id, CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
                      sum(time_taken) AS minutes FROM clean GROUP BY ALL),
h AS (SELECT user_id, arg_min(hour, (-m, hour)) AS peak_hour
      FROM (SELECT user_id, hour, sum(minutes) AS m FROM cells GROUP BY ALL) a GROUP BY user_id),
d AS (SELECT user_id, arg_min(weekday, (-m, weekday)) AS peak_weekday
      FROM (SELECT user_id, weekday, sum(minutes) AS m FROM cells GROUP BY ALL) a GROUP BY user_id),
c AS (SELECT user_id, arg_min(weekday, (-minutes, weekday, hour)) AS peak_cell_weekday,
             arg_min(hour, (-minutes, weekday, hour)) AS peak_cell_hour, max(minutes) AS peak_cell_minutes
      FROM cells GROUP BY user_id)
SELECT * FROM h JOIN d USING (user_id) JOIN c USING (user_id)
"""
