"""Time and task breakdowns per person: by category, priority, mood, difficulty,
day, week and weekday-by-hour.

Each breakdown first aggregates rows into a small per-person table (Spark
combines map-side, so skewed people are pre-aggregated before the shuffle);
ranks and shares are then windows over those aggregates, never over raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasklens.functions import exact_avg, exact_sum, pct, r1
from tasklens.sources.tables import write_version

BY = ("user_id",)


def _share(col: str, by) -> F.Column:
    return F.col(col) / F.sum(col).over(Window.partitionBy(*by)) * 100.0


def category_distribution(df: DataFrame, by=BY) -> DataFrame:
    """Task count, share of tasks and rank per non-null category, largest first."""
    agg = df.filter(F.col("category").isNotNull()).groupBy(*by, "category").agg(F.count(F.lit(1)).alias("tasks"))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("tasks"), "category"))
    return agg.select(*by, "category", "tasks", _share("tasks", by).alias("share_pct"), rank.alias("rank"))


def priority_distribution(df: DataFrame, by=BY) -> DataFrame:
    """Task count and rank per stored priority value."""
    agg = df.groupBy(*by, "priority").agg(F.count(F.lit(1)).alias("tasks"))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("tasks"), "priority"))
    return agg.select(*by, "priority", "tasks", rank.alias("rank"))


def category_time(df: DataFrame, by=BY) -> DataFrame:
    """Minutes, task count and share of minutes per non-null category."""
    agg = df.filter(F.col("category").isNotNull()).groupBy(*by, "category").agg(
        F.sum("time_taken").alias("minutes"), F.count(F.lit(1)).alias("tasks")
    )
    return agg.select(*by, "category", "minutes", "tasks", _share("minutes", by).alias("share_pct"))


def category_time_trend(df: DataFrame, by=BY) -> DataFrame:
    """Minutes per category and Monday-start week, with 0 for weeks in which a category the person uses is missing.

    The grid of weeks and categories comes from the weekly sums, not from the
    log, so it is as small as they are.
    """
    week = F.date_sub("date", F.weekday("date"))
    sums = df.filter(F.col("category").isNotNull()).groupBy(*by, week.alias("week_start"), "category").agg(
        F.sum("time_taken").alias("minutes"))
    lists = sums.groupBy(*by).agg(F.collect_set("category").alias("c"), F.collect_set("week_start").alias("w"))
    grid = lists.select(*by, F.explode("w").alias("week_start"), "c").select(*by, "week_start", F.explode("c").alias("category"))
    full = grid.join(sums, [*by, "week_start", "category"], "left").fillna(0.0, "minutes")
    total = F.sum("minutes").over(Window.partitionBy(*by, "week_start"))
    return full.select(*by, "category", "week_start", "minutes", (F.col("minutes") / total * 100).alias("share_pct"))


CATEGORY_TIME_TREND_SQL = """
WITH s AS (SELECT user_id, category, date_trunc('week', date)::DATE AS week_start, sum(time_taken) AS minutes
           FROM clean WHERE category IS NOT NULL GROUP BY ALL),
     g AS (SELECT * FROM (SELECT DISTINCT user_id, category FROM s) JOIN (SELECT DISTINCT user_id, week_start FROM s) USING (user_id))
SELECT user_id, category, week_start, coalesce(minutes, 0) AS minutes,
       coalesce(minutes, 0) / sum(minutes) OVER (PARTITION BY user_id, week_start) * 100 AS share_pct
FROM g LEFT JOIN s USING (user_id, category, week_start)
"""


def task_statistics(df: DataFrame, by=BY) -> DataFrame:
    """Most frequent category, category count, truncated minutes and hours, counts and completion."""
    # Minutes are summed as exact decimals so that truncation does not depend
    # on the order in which partitions add up floating-point values.
    per_cat = df.groupBy(*by, "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("time_taken").cast("decimal(38,9)")).alias("m"),
        F.count_if("completed").alias("c"),
    )
    named = F.col("category").isNotNull()
    agg = per_cat.groupBy(*by).agg(
        F.min_by(F.col("category"), F.struct(F.when(named, -F.col("n")).otherwise(F.lit(2**62)).alias("v"), F.col("category"))).alias("_top"),
        F.count("category").alias("n_categories"),
        F.sum("m").alias("_minutes"),
        F.sum("c").alias("completed"),
        F.sum("n").alias("tasks"),
    )
    return agg.select(
        *by,
        F.col("_top").alias("top_category"),
        "n_categories",
        F.floor("_minutes").cast("long").alias("total_minutes"),
        F.floor(F.col("_minutes") / 60).cast("long").alias("total_hours"),
        "completed",
        "tasks",
        F.floor(F.col("completed") / F.col("tasks") * 100.0).alias("completion_pct"),
    )


def _latest_dates(agg: DataFrame, n: int, by) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(F.desc("date"))
    return agg.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def daily_time_trend(df: DataFrame, days: int = 30, by=BY) -> DataFrame:
    """Minutes per day over each person's ``days`` latest logged dates."""
    agg = df.groupBy(*by, "date").agg(F.sum("time_taken").alias("minutes"))
    return _latest_dates(agg, days, by)


def daily_completion_trend(df: DataFrame, days: int = 30, by=BY) -> DataFrame:
    """Completion percent per day over each person's ``days`` latest logged dates."""
    agg = df.groupBy(*by, "date").agg(pct(F.count_if("completed"), F.count(F.lit(1))).alias("completion_pct"))
    return _latest_dates(agg, days, by)


def completion_status(df: DataFrame, by=BY) -> DataFrame:
    """Always two rows per person: Completed and Pending counts."""
    agg = df.groupBy(*by).agg(
        F.count_if("completed").alias("done"), F.count_if(~F.col("completed")).alias("open")
    )
    return agg.selectExpr(*by, "stack(2, 'Completed', done, 'Pending', open) as (status, tasks)")


def recent_activity(df: DataFrame, as_of: dt.date, days: int = 14, by=BY) -> DataFrame:
    """Minutes per logged day within the ``days`` dates ending at ``as_of``."""
    start = as_of - dt.timedelta(days=days - 1)
    return (
        df.filter(F.col("date").between(F.lit(start), F.lit(as_of)))
        .groupBy(*by, "date")
        .agg(F.sum("time_taken").alias("minutes"))
    )


def week_start(c="date") -> F.Column:
    """Monday on or before the date."""
    return F.date_sub(F.col(c), F.weekday(F.col(c)))


def date_components(df: DataFrame) -> DataFrame:
    """Calendar parts of every task: the start's hour, and weekday (Monday = 0), its name and the week of the date."""
    return df.select(
        "task_id", F.hour("start_time").alias("hour"), F.weekday("date").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"), week_start().alias("week_start"))


DATE_COMPONENTS_SQL = """
SELECT task_id, hour(start_time)::INTEGER AS hour, (isodow(date) - 1)::INTEGER AS day_of_week, dayname(date) AS day_name,
       date_trunc('week', date)::DATE AS week_start FROM clean
"""


def weekly_trend(df: DataFrame, by=BY) -> DataFrame:
    """Per Monday-start week: minutes, hours, completions, tasks, completion % and minutes per task."""
    agg = df.groupBy(*by, week_start().alias("week_start")).agg(
        exact_sum("time_taken").alias("minutes"),
        F.count_if("completed").alias("completed"),
        F.count(F.lit(1)).alias("tasks"),
    )
    return agg.select(
        *by,
        "week_start",
        "minutes",
        (F.col("minutes") / 60.0).alias("hours"),
        "completed",
        "tasks",
        r1(F.col("completed") / F.col("tasks") * 100.0).alias("completion_pct"),
        r1(F.col("minutes") / F.col("tasks")).alias("minutes_per_task"),
    )


def mood_impact(df: DataFrame, by=BY) -> DataFrame:
    """Rounded mean minutes and completion percent per recorded mood ('unknown' left out)."""
    agg = df.filter(F.col("mood") != "unknown").groupBy(*by, "mood").agg(
        exact_avg("time_taken").alias("_mean"), F.count_if("completed").alias("_done"), F.count(F.lit(1)).alias("tasks")
    )
    return agg.select(
        *by, "mood", r1(F.col("_mean")).alias("mean_minutes"),
        r1(F.col("_done") / F.col("tasks") * 100.0).alias("completion_pct"), "tasks",
    )


def difficulty_profile(df: DataFrame, by=BY) -> DataFrame:
    """Mean minutes, completion percent and count per difficulty 1-5."""
    agg = df.filter(F.col("difficulty").between(1, 5)).groupBy(*by, "difficulty").agg(
        F.avg("time_taken").alias("mean_minutes"), F.count_if("completed").alias("_done"), F.count(F.lit(1)).alias("tasks")
    )
    return agg.select(
        *by, "difficulty", "mean_minutes", (F.col("_done") / F.col("tasks") * 100.0).alias("completion_pct"), "tasks"
    )


def heatmap_cells(df: DataFrame, by=BY) -> DataFrame:
    """Sparse weekday (from date, Monday = 0) by start-hour minute totals."""
    return df.groupBy(*by, F.weekday("date").alias("weekday"), F.hour("start_time").alias("hour")).agg(
        F.sum("time_taken").alias("minutes")
    )


def activity_heatmap(df: DataFrame, by=BY) -> DataFrame:
    """Full 7 x 24 grid per person; empty cells are 0.

    The grid is generated per person with ``explode(sequence(...))`` and
    joined to the sparse totals on (person, weekday, hour), so the join key
    spreads even the busiest person over many partitions.
    """
    cells = heatmap_cells(df, by)
    people = cells.select(*by).distinct()
    grid = people.select(*by, F.explode(F.sequence(F.lit(0), F.lit(167))).alias("_cell")).select(
        *by, (F.col("_cell") / 24).cast("int").alias("weekday"), (F.col("_cell") % 24).cast("int").alias("hour")
    )
    return grid.join(cells, [*by, "weekday", "hour"], "left").select(
        *by, "weekday", "hour", F.coalesce(F.col("minutes"), F.lit(0.0)).alias("minutes")
    )


def priority_category_rollup(df: DataFrame, by=BY) -> DataFrame:
    """Minutes by priority (share of the person's) and by priority x category (share of the priority)."""
    base = df.filter(F.col("priority").isin("Low", "Medium", "High")).groupBy(*by, "priority", "category").agg(
        F.sum("time_taken").alias("minutes")
    )
    prio = base.groupBy(*by, "priority").agg(F.sum("minutes").alias("minutes"))
    prio_rows = prio.select(
        *by, F.lit("priority").alias("level"), "priority", F.lit(None).cast("string").alias("category"),
        "minutes", _share("minutes", by).alias("share_pct"),
    )
    cat_rows = base.filter(F.col("category").isNotNull()).alias("c").join(
        prio.withColumnRenamed("minutes", "_parent"), [*by, "priority"]
    ).select(
        *by, F.lit("category").alias("level"), "priority", "category", "minutes",
        (F.col("minutes") / F.col("_parent") * 100.0).alias("share_pct"),
    )
    return prio_rows.unionByName(cat_rows)


def distinct_categories(df: DataFrame, by=BY) -> DataFrame:
    """Distinct non-null categories with first use (smallest task id) and rank by first use."""
    agg = df.filter(F.col("category").isNotNull()).groupBy(*by, "category").agg(
        F.min("task_id").alias("first_task_id"), F.count(F.lit(1)).alias("tasks")
    )
    rank = F.row_number().over(Window.partitionBy(*by).orderBy("first_task_id"))
    return agg.select(*by, "category", "first_task_id", rank.alias("first_rank"), "tasks")


def task_names(df: DataFrame, by=BY) -> DataFrame:
    """Distinct normalised task names, latest first.

    Names are ranked within their last date, and the number of names with
    later dates is added, so a person's names are spread by date over tasks.
    """
    agg = df.groupBy(*by, "task").agg(F.max("date").alias("last_date"), F.count(F.lit(1)).alias("uses"))
    agg = write_version(agg, df.sparkSession, "task_names")
    later = Window.partitionBy(*by).orderBy(F.desc("last_date")).rowsBetween(Window.unboundedPreceding, -1)
    before = agg.groupBy(*by, "last_date").agg(F.count(F.lit(1)).alias("_n")).select(
        *by, "last_date", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_later"))
    within = F.row_number().over(Window.partitionBy(*by, "last_date").orderBy("task"))
    return agg.withColumn("_within", within).join(before, [*by, "last_date"]).select(
        *by, "task", "last_date", "uses", (F.col("_within") + F.col("_later")).cast("int").alias("rank"))


CATEGORY_DISTRIBUTION_SQL = """
SELECT user_id, category, tasks, tasks * 100.0 / sum(tasks) OVER (PARTITION BY user_id) AS share_pct,
       row_number() OVER (PARTITION BY user_id ORDER BY tasks DESC, category) AS rank
FROM (SELECT user_id, category, count(*)::BIGINT AS tasks FROM clean WHERE category IS NOT NULL
      GROUP BY user_id, category) a
"""

PRIORITY_DISTRIBUTION_SQL = """
SELECT user_id, priority, tasks, row_number() OVER (PARTITION BY user_id ORDER BY tasks DESC, priority) AS rank
FROM (SELECT user_id, priority, count(*)::BIGINT AS tasks FROM clean GROUP BY user_id, priority) a
"""

CATEGORY_TIME_SQL = """
SELECT user_id, category, minutes, tasks, minutes / sum(minutes) OVER (PARTITION BY user_id) * 100.0 AS share_pct
FROM (SELECT user_id, category, sum(time_taken) AS minutes, count(*)::BIGINT AS tasks FROM clean
      WHERE category IS NOT NULL GROUP BY user_id, category) a
"""

TASK_STATISTICS_SQL = """
WITH c AS (SELECT user_id, category, count(*) AS n FROM clean GROUP BY user_id, category),
top AS (SELECT user_id, arg_min(category, (-n, category)) AS top_category, count(category)::BIGINT AS n_categories
        FROM c WHERE category IS NOT NULL GROUP BY user_id),
t AS (SELECT user_id, sum(time_taken::DECIMAL(38,9)) AS m, count(*) FILTER (WHERE completed)::BIGINT AS completed,
             count(*)::BIGINT AS tasks FROM clean GROUP BY user_id)
SELECT t.user_id, top.top_category, coalesce(top.n_categories, 0)::BIGINT AS n_categories,
       floor(m)::BIGINT AS total_minutes, floor(m / 60)::BIGINT AS total_hours, completed, tasks,
       floor(completed::DOUBLE / tasks * 100.0)::BIGINT AS completion_pct
FROM t LEFT JOIN top USING (user_id)
"""

DAILY_TIME_TREND_SQL = """
SELECT user_id, date, minutes FROM (
  SELECT user_id, date, sum(time_taken) AS minutes,
         row_number() OVER (PARTITION BY user_id ORDER BY date DESC) AS rn
  FROM clean GROUP BY user_id, date) a WHERE rn <= 30
"""

DAILY_COMPLETION_TREND_SQL = """
SELECT user_id, date, completion_pct FROM (
  SELECT user_id, date, (count(*) FILTER (WHERE completed))::DOUBLE / count(*) * 100.0 AS completion_pct,
         row_number() OVER (PARTITION BY user_id ORDER BY date DESC) AS rn
  FROM clean GROUP BY user_id, date) a WHERE rn <= 30
"""

COMPLETION_STATUS_SQL = """
SELECT user_id, 'Completed' AS status, count(*) FILTER (WHERE completed)::BIGINT AS tasks FROM clean GROUP BY user_id
UNION ALL
SELECT user_id, 'Pending' AS status, count(*) FILTER (WHERE NOT completed)::BIGINT AS tasks FROM clean GROUP BY user_id
"""

RECENT_ACTIVITY_SQL = """
SELECT user_id, date, sum(time_taken) AS minutes FROM clean
WHERE date BETWEEN DATE '2024-06-17' AND DATE '2024-06-30' GROUP BY user_id, date
"""

WEEKLY_TREND_SQL = """
SELECT user_id, week_start, minutes, minutes / 60.0 AS hours, completed, tasks,
       round_even(completed::DOUBLE / tasks * 100.0 * 10, 0) / 10 AS completion_pct,
       round_even(minutes / tasks * 10, 0) / 10 AS minutes_per_task
FROM (SELECT user_id, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start,
             sum(time_taken::DECIMAL(38,9))::DOUBLE AS minutes, count(*) FILTER (WHERE completed)::BIGINT AS completed,
             count(*)::BIGINT AS tasks
      FROM clean GROUP BY ALL) a
"""

MOOD_IMPACT_SQL = """
SELECT user_id, mood, round_even(sum(time_taken::DECIMAL(38,9))::DOUBLE / count(*) * 10, 0) / 10 AS mean_minutes,
       round_even((count(*) FILTER (WHERE completed))::DOUBLE / count(*) * 100.0 * 10, 0) / 10 AS completion_pct,
       count(*)::BIGINT AS tasks
FROM clean WHERE mood <> 'unknown' GROUP BY user_id, mood
"""

DIFFICULTY_PROFILE_SQL = """
SELECT user_id, difficulty, avg(time_taken) AS mean_minutes,
       (count(*) FILTER (WHERE completed))::DOUBLE / count(*) * 100.0 AS completion_pct, count(*)::BIGINT AS tasks
FROM clean WHERE difficulty BETWEEN 1 AND 5 GROUP BY user_id, difficulty
"""

ACTIVITY_HEATMAP_SQL = """
WITH cells AS (SELECT user_id, CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
                      sum(time_taken) AS minutes FROM clean GROUP BY ALL),
grid AS (SELECT u.user_id, w.weekday::INTEGER AS weekday, h.hour::INTEGER AS hour
         FROM (SELECT DISTINCT user_id FROM clean) u, range(7) w(weekday), range(24) h(hour))
SELECT g.user_id, g.weekday, g.hour, coalesce(c.minutes, 0.0) AS minutes
FROM grid g LEFT JOIN cells c USING (user_id, weekday, hour)
"""

PRIORITY_CATEGORY_ROLLUP_SQL = """
WITH b AS (SELECT user_id, priority, category, sum(time_taken) AS minutes FROM clean
           WHERE priority IN ('Low', 'Medium', 'High') GROUP BY ALL),
p AS (SELECT user_id, priority, sum(minutes) AS minutes FROM b GROUP BY ALL)
SELECT user_id, 'priority' AS level, priority, NULL::VARCHAR AS category, minutes,
       minutes / sum(minutes) OVER (PARTITION BY user_id) * 100.0 AS share_pct FROM p
UNION ALL
SELECT b.user_id, 'category', b.priority, b.category, b.minutes, b.minutes / p.minutes * 100.0
FROM b JOIN p USING (user_id, priority) WHERE b.category IS NOT NULL
"""

DISTINCT_CATEGORIES_SQL = """
SELECT user_id, category, first_task_id,
       row_number() OVER (PARTITION BY user_id ORDER BY first_task_id) AS first_rank, tasks
FROM (SELECT user_id, category, min(task_id) AS first_task_id, count(*)::BIGINT AS tasks FROM clean
      WHERE category IS NOT NULL GROUP BY ALL) a
"""

TASK_NAMES_SQL = """
SELECT user_id, task, last_date, uses,
       row_number() OVER (PARTITION BY user_id ORDER BY last_date DESC, task) AS rank
FROM (SELECT user_id, task, max(date) AS last_date, count(*)::BIGINT AS uses FROM clean GROUP BY ALL) a
"""
