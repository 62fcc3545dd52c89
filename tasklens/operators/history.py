"""How each person's work develops: switches within a day, reviews of weeks, and spells of burnout risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasklens.operators.breakdowns import week_start
from tasklens.operators.wellbeing import burnout_points, daily_minutes

WINS = 3


def context_switches(log: DataFrame) -> DataFrame:
    """Per person and date: tasks, changes of category from one task to the next, and the longest stretch of one.

    Tasks without a category are left out.  A stretch is as long as its tasks
    together, whatever lies between them.
    """
    day = ["user_id", "date"]
    order = Window.partitionBy(*day).orderBy("start_time", "task_id")
    changed = F.coalesce((F.lag("category").over(order) != F.col("category")).cast("int"), F.lit(0))
    rows = log.filter(F.col("category").isNotNull()).withColumn("changed", changed)
    stretches = rows.withColumn("stretch", F.sum("changed").over(order)).groupBy(*day, "stretch").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("time_taken").alias("minutes"))
    return stretches.groupBy(*day).agg(
        F.sum("tasks").alias("tasks"), (F.count(F.lit(1)) - 1).alias("switches"), F.max("minutes").alias("longest_focus_minutes"))


def weekly_review(log: DataFrame) -> DataFrame:
    """Hours, completion, the category that changed most, finished tasks and the streak of every week with tasks.

    Changes are against the calendar week before, where no tasks mean no
    minutes and an unknown completion.
    """
    week = ["user_id", "week_start"]
    rows = log.withColumn("week_start", week_start())
    totals = rows.groupBy(*week).agg(
        (F.sum("time_taken") / 60).alias("hours"), (F.count_if("completed") / F.count(F.lit(1)) * 100).alias("completion_pct"))
    order = Window.partitionBy("user_id").orderBy("week_start")
    follows = F.lag("week_start").over(order) == F.date_sub("week_start", 7)
    totals = totals.select(
        *week, "hours", (F.col("hours") - F.when(follows, F.lag("hours").over(order)).otherwise(0.0)).alias("hours_change"),
        "completion_pct", (F.col("completion_pct") - F.when(follows, F.lag("completion_pct").over(order))).alias("completion_change"),
        F.date_sub("week_start", (7 * F.row_number().over(order)).cast("int")).alias("streak"))
    in_streak = Window.partitionBy("user_id", "streak").orderBy("week_start")
    totals = totals.withColumn("streak_weeks", F.row_number().over(in_streak)).drop("streak")

    spent = rows.filter(F.col("category").isNotNull()).groupBy(*week, "category").agg(F.sum("time_taken").alias("m"))
    before = spent.select("user_id", F.date_add("week_start", 7).alias("week_start"), "category", (-F.col("m")).alias("m"))
    change = spent.unionByName(before).groupBy(*week, "category").agg(F.sum("m").alias("m"))
    most = F.struct(-F.abs(F.round("m", 3)), "category")
    shifts = change.groupBy(*week).agg(F.min_by("category", most).alias("shift_category"), F.min_by("m", most).alias("shift_minutes"))

    done = rows.filter("completed").groupBy(*week, "task").agg(F.round(F.sum("time_taken"), 3).alias("m"))
    place = F.row_number().over(Window.partitionBy(*week).orderBy(F.desc("m"), "task"))
    best = done.withColumn("place", place).filter(F.col("place") <= WINS).groupBy(*week).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "task"))), lambda t: t["task"]).alias("wins"))
    return totals.join(shifts, week, "left").join(best, week, "left").select(
        *week, "hours", "hours_change", "completion_pct", "completion_change", "shift_category", "shift_minutes",
        F.coalesce("wins", F.array().cast("array<string>")).alias("wins"), "streak_weeks")


def burnout_spells(log: DataFrame, as_of: dt.date) -> DataFrame:
    """Longest runs of dates on which a person's burnout risk was High, as it stood on each date.

    Every date from the first task to ``as_of`` counts, with or without tasks.
    After the first aggregate, a person has one row per date.
    """
    daily = daily_minutes(log).filter(F.col("date") <= F.lit(as_of))
    calendar = daily.groupBy("user_id").agg(F.min("date").alias("first")).select(
        "user_id", F.explode(F.sequence("first", F.lit(as_of))).alias("date"))
    days = Window.partitionBy("user_id").orderBy("date")
    recent, ever = days.rowsBetween(-13, 0), days.rowsBetween(Window.unboundedPreceding, 0)
    # before the first task there are no rows, and those dates are without tasks, too
    risk = calendar.join(daily, ["user_id", "date"], "left").select(
        "user_id", "date", F.count_if(F.col("m") > 480).over(recent).alias("heavy_days"), F.avg("m").over(recent).alias("_mean"),
        (14 - F.count("m").over(recent)).alias("unlogged_days"), F.sum("rest").over(ever).alias("_rest"), F.sum("m").over(ever).alias("_total"))
    high = risk.withColumn("points", burnout_points()).filter("points >= 4")
    run = F.date_sub("date", F.row_number().over(days))
    return high.withColumn("run", run).groupBy("user_id", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days"),
        F.max("points").alias("peak_points")).withColumn("resolved", F.col("end_date") < F.lit(as_of)).drop("run")


CONTEXT_SWITCHES_SQL = """
WITH r AS (SELECT *, coalesce((lag(category) OVER day <> category)::INTEGER, 0) AS changed
           FROM clean WHERE category IS NOT NULL WINDOW day AS (PARTITION BY user_id, date ORDER BY start_time, task_id)),
     s AS (SELECT *, sum(changed) OVER (PARTITION BY user_id, date ORDER BY start_time, task_id) AS stretch FROM r),
     g AS (SELECT user_id, date, stretch, count(*) AS n, sum(time_taken) AS m FROM s GROUP BY ALL)
SELECT user_id, date, sum(n)::BIGINT AS tasks, (count(*) - 1)::BIGINT AS switches, max(m) AS longest_focus_minutes FROM g GROUP BY ALL
"""

WEEKLY_REVIEW_SQL = """
WITH r AS (SELECT *, date_trunc('week', date)::DATE AS week_start FROM clean),
     w AS (SELECT user_id, week_start, sum(time_taken) / 60 AS hours,
                  count(*) FILTER (WHERE completed) / count(*) * 100 AS completion_pct FROM r GROUP BY ALL),
     c AS (SELECT user_id, week_start, category, sum(time_taken) AS m FROM r WHERE category IS NOT NULL GROUP BY ALL),
     d AS (SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.week_start, b.week_start + 7) AS week_start,
                  coalesce(a.category, b.category) AS category, coalesce(a.m, 0) - coalesce(b.m, 0) AS m
           FROM c a FULL JOIN c b ON a.user_id = b.user_id AND a.category = b.category AND a.week_start = b.week_start + 7),
     s AS (SELECT DISTINCT ON (user_id, week_start) * FROM d ORDER BY user_id, week_start, abs(round(m, 3)) DESC, category),
     t AS (SELECT user_id, week_start, task, round(sum(time_taken), 3) AS m FROM r WHERE completed GROUP BY ALL),
     v AS (SELECT user_id, week_start, list(task ORDER BY m DESC, task)[:3] AS wins FROM t GROUP BY ALL),
     g AS (SELECT user_id, week_start, week_start - 7 * (row_number() OVER (PARTITION BY user_id ORDER BY week_start))::INTEGER AS k FROM w)
SELECT w.user_id, w.week_start, w.hours, w.hours - coalesce(p.hours, 0) AS hours_change, w.completion_pct,
       w.completion_pct - p.completion_pct AS completion_change, s.category AS shift_category, s.m AS shift_minutes,
       coalesce(v.wins, []) AS wins, (row_number() OVER (PARTITION BY w.user_id, g.k ORDER BY w.week_start))::INTEGER AS streak_weeks
FROM w JOIN g USING (user_id, week_start) LEFT JOIN w p ON p.user_id = w.user_id AND p.week_start = w.week_start - 7
LEFT JOIN s ON s.user_id = w.user_id AND s.week_start = w.week_start
LEFT JOIN v ON v.user_id = w.user_id AND v.week_start = w.week_start
"""
