"""Peak hours, weekly summary, burnout risk, workload advice and unlogged days.

Rules read per-day aggregates, never raw rows, so the work after the first
shuffle is bounded by people x days rather than by tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasklens.functions import exact_avg, hour_label, r1
from tasklens.schema import REST_CATEGORIES

BY = ("user_id",)


def _days(n: int) -> dt.timedelta:
    return dt.timedelta(days=n)


def peak_hours(df: DataFrame, top: int = 3, min_tasks: int = 2, by=BY) -> DataFrame:
    """Best start hours by completion % + min(mean hours, 2) x 10, rounded; ties to the earlier hour."""
    agg = df.groupBy(*by, F.hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("completed").alias("done"), exact_avg("time_taken").alias("mean")
    ).filter(F.col("n") >= min_tasks)
    score = r1(F.col("done") / F.col("n") * 100.0 + F.least(F.col("mean") / 60.0, F.lit(2.0)) * 10.0)
    scored = agg.select(*by, "hour", score.alias("score"))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "hour"))
    return scored.select(*by, rank.alias("rank"), "hour", hour_label(F.col("hour"), True, "-").alias("label"),
                         "score").filter(F.col("rank") <= top)


def weekly_summary(df: DataFrame, as_of: dt.date, by=BY) -> DataFrame:
    """Per logged day of the last seven days, and for the whole week (date null, label 'week')."""
    rows = df.filter(F.col("date").between(F.lit(as_of - _days(6)), F.lit(as_of)))
    agg = rows.rollup(*by, "date").agg(
        F.sum("time_taken").alias("_m"), F.count_if("completed").alias("completed"),
        F.count(F.lit(1)).alias("tasks"), F.grouping_id().alias("_g"),
    )
    if by:
        agg = agg.filter(F.col("_g") < 2 ** (len(by) + 1) - 1)  # drop the grand total across people
    label = F.when(F.col("_g") == 0, F.date_format("date", "EEEE, MMM dd")).otherwise(F.lit("week"))
    return agg.select(
        *by, "date", label.alias("label"), (F.col("_m") / 60.0).alias("hours"), "completed", "tasks",
        (F.col("completed") / F.col("tasks") * 100.0).alias("completion_pct"),
    )


def daily_minutes(df: DataFrame, by=BY) -> DataFrame:
    """Minutes per logged date, in all (``m``) and in rest categories (``rest``)."""
    rest = F.when(F.col("category").isin(*REST_CATEGORIES), F.col("time_taken")).otherwise(0.0)
    return df.groupBy(*by, "date").agg(F.sum("time_taken").alias("m"), F.sum(rest).alias("rest"))


def burnout_points() -> Column:
    """Points from the columns heavy_days, _mean, unlogged_days, _rest and _total; see ``burnout_risk``."""
    return (
        F.when(F.col("heavy_days") >= 3, 2).otherwise(0)
        + F.when(F.col("heavy_days") >= 5, 3).otherwise(0)
        + F.when(F.col("_mean") > 540, 1).otherwise(0)
        + F.when(F.col("unlogged_days") >= 3, 1).otherwise(0)
        + F.when(F.col("_rest") / F.col("_total") < 0.05, 1).otherwise(0)
    ).cast("int")


def burnout_risk(df: DataFrame, as_of: dt.date, by=BY) -> DataFrame:
    """Burnout points and a Low / Medium / High level.

    +2 for >= 3 heavy recent days (> 480 minutes), +3 more for >= 5, +1 when
    recent logged days average over 9 hours, +1 for >= 3 unlogged days among
    the 14 ending at ``as_of``, +1 when rest categories hold under 5% of all
    minutes.  Recent means ``date >= as_of - 13`` with no upper bound.
    """
    start = as_of - _days(13)
    daily = daily_minutes(df, by)
    recent = F.col("date") >= F.lit(start)
    agg = daily.groupBy(*by).agg(
        F.count_if(recent & (F.col("m") > 480)).alias("heavy_days"),
        F.avg(F.when(recent, F.col("m"))).alias("_mean"),
        F.count_if(F.col("date").between(F.lit(start), F.lit(as_of))).alias("_logged"),
        F.sum("rest").alias("_rest"),
        F.sum("m").alias("_total"),
    )
    agg = agg.withColumn("unlogged_days", (14 - F.col("_logged")).cast("long"))
    out = agg.select(*by, "heavy_days", "unlogged_days", burnout_points().alias("points"))
    return out.withColumn(
        "level", F.when(F.col("points") >= 4, "High").when(F.col("points") >= 2, "Medium").otherwise("Low")
    )


def workload_advice(df: DataFrame, as_of: dt.date, by=BY) -> DataFrame:
    """At most one warning, one suggestion and one positive finding about the last week."""
    recent = df.filter(F.col("date") >= F.lit(as_of - _days(6)))
    cats = recent.filter(F.col("category").isNotNull()).groupBy(*by, "category").agg(F.sum("time_taken").alias("m"))
    top = cats.groupBy(*by).agg(
        F.min_by(F.struct("category", "m"), F.struct((-F.col("m")).alias("v"), F.col("category").alias("k"))).alias("t"),
        F.sum("m").alias("_named"),
    ).select(*by, F.col("t.category").alias("top_category"), (F.col("t.m") / F.col("_named")).alias("s"))
    stats = recent.groupBy(*by).agg(
        (F.count_if("completed") / F.count(F.lit(1))).alias("c"),
        (F.sum("time_taken") / F.count_distinct("date")).alias("d"),
        F.avg("time_taken").alias("m"),
    ).join(top, list(by), "left")
    c, d, m, s = F.col("c"), F.col("d"), F.col("m"), F.col("s")
    warning = F.when(c < 0.6, "low_completion").when(d > 480, "heavy_days")
    suggestion = (F.when(m > 90, "long_tasks").when(m < 15, "short_tasks").when(s > 0.7, "dominant_category")
                  .when(d < 120, "light_days"))
    positive = F.when(c > 0.9, "high_completion")
    slots = F.array(
        F.struct(F.lit("warning").alias("slot"), warning.alias("code")),
        F.struct(F.lit("suggestion").alias("slot"), suggestion.alias("code")),
        F.struct(F.lit("positive").alias("slot"), positive.alias("code")),
    )
    fired = stats.select(*by, "top_category", F.explode(slots).alias("x")).filter(F.col("x.code").isNotNull()).select(
        *by, "x.slot", "x.code",
        F.when(F.col("x.code") == "dominant_category", F.col("top_category")).alias("category"),
    )
    idle = df.select(*by).distinct().join(recent.select(*by).distinct(), list(by), "left_anti").select(
        *by, F.lit("suggestion").alias("slot"), F.lit("not_enough_data").alias("code"),
        F.lit(None).cast("string").alias("category"),
    )
    return fired.unionByName(idle)


def unlogged_days(df: DataFrame, as_of: dt.date, days: int = 14, by=BY) -> DataFrame:
    """Dates among the ``days`` ending at ``as_of`` with no task, per person in the log."""
    start = as_of - _days(days - 1)
    people = df.select(*by).distinct()
    window = people.select(*by, F.explode(F.sequence(F.lit(start), F.lit(as_of))).alias("date"))
    logged = df.filter(F.col("date").between(F.lit(start), F.lit(as_of))).select(*by, "date").distinct()
    return window.join(logged, [*by, "date"], "left_anti")


PEAK_HOURS_SQL = """
SELECT user_id, rank, hour, printf('%02d:00-%02d:00', hour, (hour + 1) % 24) AS label, score FROM (
  SELECT user_id, hour, score, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, hour) AS rank FROM (
    SELECT user_id, hour(start_time)::INTEGER AS hour,
           round_even(((count(*) FILTER (WHERE completed))::DOUBLE / count(*) * 100.0
                       + least(sum(time_taken::DECIMAL(38,9))::DOUBLE / count(*) / 60.0, 2.0) * 10.0) * 10, 0) / 10
             AS score
    FROM clean GROUP BY ALL HAVING count(*) >= 2) a) b
WHERE rank <= 3
"""

WEEKLY_SUMMARY_SQL = """
WITH r AS (SELECT * FROM clean WHERE date BETWEEN DATE '2024-06-24' AND DATE '2024-06-30')
SELECT user_id, date, strftime(date, '%A, %b %d') AS label, sum(time_taken) / 60.0 AS hours,
       count(*) FILTER (WHERE completed)::BIGINT AS completed, count(*)::BIGINT AS tasks,
       (count(*) FILTER (WHERE completed))::DOUBLE / count(*) * 100.0 AS completion_pct
FROM r GROUP BY user_id, date
UNION ALL
SELECT user_id, NULL, 'week', sum(time_taken) / 60.0, count(*) FILTER (WHERE completed)::BIGINT, count(*)::BIGINT,
       (count(*) FILTER (WHERE completed))::DOUBLE / count(*) * 100.0
FROM r GROUP BY user_id
"""

BURNOUT_RISK_SQL = """
WITH d AS (SELECT user_id, date, sum(time_taken) AS m,
                  sum(CASE WHEN category IN ('Break', 'Personal') THEN time_taken ELSE 0.0 END) AS rest
           FROM clean GROUP BY ALL),
u AS (SELECT user_id,
             count(*) FILTER (WHERE date >= DATE '2024-06-17' AND m > 480)::BIGINT AS heavy_days,
             avg(CASE WHEN date >= DATE '2024-06-17' THEN m END) AS mean_m,
             (14 - count(*) FILTER (WHERE date BETWEEN DATE '2024-06-17' AND DATE '2024-06-30'))::BIGINT AS unlogged_days,
             sum(rest) / sum(m) AS rest_share
      FROM d GROUP BY user_id),
p AS (SELECT user_id, heavy_days, unlogged_days,
             (CASE WHEN heavy_days >= 3 THEN 2 ELSE 0 END + CASE WHEN heavy_days >= 5 THEN 3 ELSE 0 END
              + CASE WHEN mean_m > 540 THEN 1 ELSE 0 END + CASE WHEN unlogged_days >= 3 THEN 1 ELSE 0 END
              + CASE WHEN rest_share < 0.05 THEN 1 ELSE 0 END)::INTEGER AS points
      FROM u)
SELECT *, CASE WHEN points >= 4 THEN 'High' WHEN points >= 2 THEN 'Medium' ELSE 'Low' END AS level FROM p
"""

WORKLOAD_ADVICE_SQL = """
WITH r AS (SELECT * FROM clean WHERE date >= DATE '2024-06-24'),
cat AS (SELECT user_id, category, sum(time_taken) AS m FROM r WHERE category IS NOT NULL GROUP BY ALL),
top AS (SELECT user_id, arg_min(category, (-m, category)) AS top_category, max(m) / sum(m) AS s
        FROM cat GROUP BY user_id),
st AS (SELECT user_id, (count(*) FILTER (WHERE completed))::DOUBLE / count(*) AS c,
              sum(time_taken) / count(DISTINCT date) AS d, avg(time_taken) AS m
       FROM r GROUP BY user_id),
x AS (SELECT st.*, top.top_category, top.s FROM st LEFT JOIN top USING (user_id)),
slots AS (
  SELECT user_id, 'warning' AS slot,
         CASE WHEN c < 0.6 THEN 'low_completion' WHEN d > 480 THEN 'heavy_days' END AS code, top_category FROM x
  UNION ALL
  SELECT user_id, 'suggestion', CASE WHEN m > 90 THEN 'long_tasks' WHEN m < 15 THEN 'short_tasks'
                                     WHEN s > 0.7 THEN 'dominant_category' WHEN d < 120 THEN 'light_days' END,
         top_category FROM x
  UNION ALL
  SELECT user_id, 'positive', CASE WHEN c > 0.9 THEN 'high_completion' END, top_category FROM x)
SELECT user_id, slot, code, CASE WHEN code = 'dominant_category' THEN top_category END AS category
FROM slots WHERE code IS NOT NULL
UNION ALL
SELECT DISTINCT user_id, 'suggestion', 'not_enough_data', NULL FROM clean
WHERE user_id NOT IN (SELECT user_id FROM r)
"""

UNLOGGED_DAYS_SQL = """
SELECT u.user_id, CAST(g.d AS DATE) AS date
FROM (SELECT DISTINCT user_id FROM clean) u,
     generate_series(DATE '2024-06-17', DATE '2024-06-30', INTERVAL 1 DAY) g(d)
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.user_id = u.user_id AND c.date = CAST(g.d AS DATE))
"""
