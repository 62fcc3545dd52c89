"""Daily and weekly series per person, rolling means and exponential smoothing.

Series are built from one daily aggregate (person x date), so their size
depends on the number of days, not on the number of tasks.  Gap dates are
generated per person with ``explode(sequence(first, last))``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BY = ("user_id",)
METRICS = ("tasks", "completion_pct", "minutes")


def daily_aggregate(df: DataFrame, by=BY) -> DataFrame:
    """One row per (person, logged date): task count, completed count and minutes."""
    return df.groupBy(*by, "date").agg(
        F.count(F.lit(1)).cast("double").alias("tasks"),
        F.count_if("completed").cast("double").alias("done"),
        F.sum("time_taken").alias("minutes"),
    )


def fill_gaps(daily: DataFrame, by=BY, step_days: int = 1, key: str = "date") -> DataFrame:
    """Every date (or week) from each person's first to last, with 0 where nothing was logged."""
    bounds = daily.groupBy(*by).agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    spine = bounds.select(
        *by, F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step_days} DAYS"))).alias(key)
    )
    filled = spine.join(daily, [*by, key], "left")
    values = [c for c in daily.columns if c not in (*by, key)]
    return filled.select(*by, key, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in values])


def daily_rate() -> Column:
    """Completion percent of a gap-filled day; 0 on days without tasks."""
    return F.when(F.col("tasks") > 0, F.col("done") / F.col("tasks") * 100.0).otherwise(0.0)


def daily_series(df: DataFrame, by=BY) -> DataFrame:
    """Long table (person, metric, date, value) with every date between first and last present."""
    return long_metrics(fill_gaps(daily_aggregate(df, by), by), by)


def long_metrics(daily: DataFrame, by=BY) -> DataFrame:
    """The three metrics of a daily aggregate as rows (person, metric, date, value)."""
    return daily.withColumn("completion_pct", daily_rate()).selectExpr(
        *by, "stack(3, 'tasks', tasks, 'completion_pct', completion_pct, 'minutes', minutes) as (metric, value)", "date"
    ).select(*by, "metric", "date", "value")


def weekly_series(df: DataFrame, by=BY) -> DataFrame:
    """Weekly series labelled by the closing Sunday; the weekly rate is the mean of daily rates."""
    daily = daily_aggregate(df, by).withColumn("rate", F.col("done") / F.col("tasks") * 100.0)
    week = F.date_add(F.date_sub("date", F.weekday("date")), 6)
    weekly = daily.groupBy(*by, week.alias("week")).agg(
        F.sum("tasks").alias("tasks"), F.sum("minutes").alias("minutes"), F.avg("rate").alias("completion_pct")
    )
    filled = fill_gaps(weekly, by, 7, "week")
    return filled.selectExpr(
        *by, "stack(3, 'tasks', tasks, 'minutes', minutes, 'completion_pct', completion_pct) as (metric, value)", "week"
    ).select(*by, "metric", "week", "value")


def metric_series(df: DataFrame, metric: str, by=BY) -> DataFrame:
    """One gap-filled daily metric as (person, date, value)."""
    filled = fill_gaps(daily_aggregate(df, by), by)
    value = daily_rate() if metric == "completion_pct" else F.col(metric)
    return filled.select(*by, "date", value.alias("value"))


def effective_window(n: Column, window: int) -> Column:
    """The window used for a series of n points: ``window`` if n >= window, else max(3, n div 2)."""
    return F.when(n >= window, F.lit(window)).otherwise(F.greatest(F.lit(3), (n / 2).cast("int")))


def array_mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / F.size(arr)


def rolling_mean(series: DataFrame, window: int = 7, by=BY) -> DataFrame:
    """Trailing mean with partial windows at the start; short series use a smaller window."""
    frame = max(window, 3)
    w_order = Window.partitionBy(*by).orderBy("date")
    w_all = Window.partitionBy(*by)
    recent = F.collect_list("value").over(w_order.rowsBetween(1 - frame, 0))
    w = effective_window(F.count(F.lit(1)).over(w_all), window)
    k = F.least(w, F.size(recent))
    return series.select(*by, "date", array_mean(F.slice(recent, -k, k)).alias("value"))


def smoothed(xs: Column, alpha: float) -> Column:
    """Array of s[t]: s[1] = x[1], s[t] = alpha x[t] + (1 - alpha) s[t-1]."""
    return F.aggregate(
        xs,
        F.array().cast("array<double>"),
        lambda acc, x: F.concat(
            acc,
            F.array(F.when(F.size(acc) == 0, x).otherwise(alpha * x + (1.0 - alpha) * F.element_at(acc, -1))),
        ),
    )


def series_arrays(series: DataFrame, by=BY) -> DataFrame:
    """One row per person: values in date order, their dates, count and last date."""
    g = series.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("date", "value"))).alias("_s"))
    return g.select(
        *by,
        F.transform("_s", lambda s: s["value"]).alias("xs"),
        F.transform("_s", lambda s: s["date"]).alias("dates"),
        F.size("_s").alias("n"),
        F.element_at("_s", -1)["date"].alias("last_date"),
    )


def exp_smoothing(series: DataFrame, alpha: float = 0.3, by=BY) -> DataFrame:
    """Exponentially smoothed values per person and date."""
    arr = series_arrays(series, by).select(*by, "dates", smoothed(F.col("xs"), alpha).alias("s"))
    return arr.select(*by, F.explode(F.arrays_zip("dates", "s")).alias("z")).select(
        *by, F.col("z.dates").alias("date"), F.col("z.s").alias("value")
    )


DAILY_SERIES_SQL = """
WITH d AS (SELECT user_id, date, count(*)::DOUBLE AS tasks, (count(*) FILTER (WHERE completed))::DOUBLE AS done,
                  sum(time_taken) AS minutes FROM clean GROUP BY ALL),
b AS (SELECT user_id, min(date) AS lo, max(date) AS hi FROM d GROUP BY user_id),
s AS (SELECT user_id, CAST(g.d AS DATE) AS date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)),
f AS (SELECT s.user_id, s.date, coalesce(d.tasks, 0.0) AS tasks, coalesce(d.done, 0.0) AS done,
             coalesce(d.minutes, 0.0) AS minutes FROM s LEFT JOIN d USING (user_id, date))
SELECT user_id, 'tasks' AS metric, date, tasks AS value FROM f
UNION ALL SELECT user_id, 'completion_pct', date, CASE WHEN tasks > 0 THEN done / tasks * 100.0 ELSE 0.0 END FROM f
UNION ALL SELECT user_id, 'minutes', date, minutes FROM f
"""

WEEKLY_SERIES_SQL = """
WITH d AS (SELECT user_id, date, count(*)::DOUBLE AS tasks, sum(time_taken) AS minutes,
                  (count(*) FILTER (WHERE completed))::DOUBLE / count(*) * 100.0 AS rate FROM clean GROUP BY ALL),
w AS (SELECT user_id, CAST(date - CAST(isodow(date) - 1 AS INTEGER) + 6 AS DATE) AS week, sum(tasks) AS tasks,
             sum(minutes) AS minutes, avg(rate) AS rate FROM d GROUP BY ALL),
b AS (SELECT user_id, min(week) AS lo, max(week) AS hi FROM w GROUP BY user_id),
s AS (SELECT user_id, CAST(g.d AS DATE) AS week FROM b, generate_series(b.lo, b.hi, INTERVAL 7 DAY) g(d)),
f AS (SELECT s.user_id, s.week, coalesce(w.tasks, 0.0) AS tasks, coalesce(w.minutes, 0.0) AS minutes,
             coalesce(w.rate, 0.0) AS rate FROM s LEFT JOIN w USING (user_id, week))
SELECT user_id, 'tasks' AS metric, week, tasks AS value FROM f
UNION ALL SELECT user_id, 'minutes', week, minutes FROM f
UNION ALL SELECT user_id, 'completion_pct', week, rate FROM f
"""

_MINUTES_SERIES_SQL = """
d AS (SELECT user_id, date, sum(time_taken) AS minutes FROM clean GROUP BY ALL),
b AS (SELECT user_id, min(date) AS lo, max(date) AS hi FROM d GROUP BY user_id),
x AS (SELECT b.user_id, CAST(g.d AS DATE) AS date, coalesce(d.minutes, 0.0) AS v
      FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
      LEFT JOIN d ON d.user_id = b.user_id AND d.date = CAST(g.d AS DATE))
"""

ROLLING_MEAN_SQL = f"""
WITH {_MINUTES_SERIES_SQL},
n AS (SELECT user_id, count(*) AS n FROM x GROUP BY user_id),
r AS (SELECT x.*, row_number() OVER (PARTITION BY x.user_id ORDER BY date) AS k,
             CASE WHEN n.n >= 7 THEN 7 ELSE greatest(3, n.n // 2) END AS w FROM x JOIN n USING (user_id))
SELECT a.user_id, a.date, avg(b.v) AS value
FROM r a JOIN r b ON a.user_id = b.user_id AND b.k BETWEEN a.k - a.w + 1 AND a.k
GROUP BY a.user_id, a.date
"""

EXP_SMOOTHING_SQL = f"""
WITH {_MINUTES_SERIES_SQL},
l AS (SELECT user_id, list(v ORDER BY date) AS xs, list(date ORDER BY date) AS ds FROM x GROUP BY user_id),
s AS (SELECT user_id, ds,
             list_reduce(list_transform(xs, lambda v: [v]),
                         lambda acc, y: list_append(acc, 0.3 * y[1] + 0.7 * acc[len(acc)])) AS ss FROM l)
SELECT user_id, unnest(ds) AS date, unnest(ss) AS value FROM s
"""
