"""Daily forecasts per person: moving average and exponential smoothing with
weekday seasonality and a damped trend, plus summaries, bands, trend lines,
verdicts and advice built on them.

Each person's series is one bounded array (one value per day), so the
recurrences run as JVM higher-order functions over that array; forecast
steps are generated with ``explode(sequence(1, h))``.  No Python runs per
row, and optional noise is a seeded hash, so results are repeatable.
"""

from __future__ import annotations

import math
import zlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasklens.functions import r1
from tasklens.operators import series as S
from tasklens.schema import WEEKDAY_FACTORS

BY = ("user_id",)


def season(date: Column) -> Column:
    """Weekday factor of a date (Monday first)."""
    return F.element_at(F.array(*[F.lit(f) for f in WEEKDAY_FACTORS]), F.weekday(date) + 1)


def _uniform(seed: int, parts: list[Column], salt: int) -> Column:
    """Deterministic uniform in (0, 1) from a hash of the seed and the row's identity."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *parts)
    return (F.pmod(h, F.lit(2 ** 52)).cast("double") + 0.5) / float(2 ** 52)


def _smoothed_at(xs: Column, k: Column, alpha: float) -> Column:
    """s[k] of the exponential smoothing of xs, folded as one scalar over x[1..k]."""
    return F.aggregate(
        F.slice(xs, 1, k),
        F.lit(None).cast("double"),
        lambda acc, x: F.when(acc.isNull(), x).otherwise(alpha * x + (1.0 - alpha) * acc),
    )


def _noise(seed: int, parts: list[Column], method: str) -> Column:
    """Random variation scaled by the series' volatility (columns _mean, _sd, n)."""
    mean, sd, n, x1 = F.col("_mean"), F.col("_sd"), F.col("n"), F.col("_x1")
    u1, u2 = _uniform(seed, parts, 1), _uniform(seed, parts, 2)
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
    if method == "moving_average":
        vol = F.when(sd > 0, sd).otherwise(0.15 * mean)
        return F.when(n < 2, 0.1 * x1 * z).when(vol > 0, 0.2 * vol * z).otherwise((u1 * 2 - 1) * 2.0)
    return F.when(n < 2, 0.1 * x1 * z).when(sd > 0, 0.15 * sd * z).otherwise((u1 * 2 - 1) * 3.0)


def forecast(series: DataFrame, method: str, horizon: int | Column = 7, window: int = 7, alpha: float = 0.3,
             lower: float | None = 0.0, upper: float | None = None, seed: int | None = None,
             by=BY) -> DataFrame:
    """Forecast ``horizon`` days after each person's last series date.

    ``series`` holds (by..., date, value).  Step i is dated last date + i and
    multiplied by that weekday's factor.  Series of one point ramp from x to
    1.1 x; empty series give no rows.  Values are bounded to [lower, upper].
    ``horizon`` may be one of the columns ``by``, for a horizon of each series' own.

    The plan has three projections: per-person arrays, then the few scalars
    each method needs (level, trend, last smoothed value), then one row per
    step.  Each scalar is computed once per person, not once per step.
    """
    if isinstance(horizon, int) and horizon < 1:
        raise ValueError("horizon must be at least 1")
    arr = S.series_arrays(series, by).filter(F.col("n") >= 1)
    xs, n = F.col("xs"), F.col("n")
    xn, x1 = F.element_at(xs, -1), F.element_at(xs, 1)
    if method == "moving_average":
        k = F.least(S.effective_window(n, window), n)
        m = F.least(F.lit(7), n)
        t_recent = (xn - F.element_at(xs, (n - m + 1).cast("int"))) / m
        t_all = (xn - x1) / n * 0.5
        scalars = [
            S.array_mean(F.slice(xs, -k, k)).alias("_level"),
            F.when(n >= 3, (t_recent + t_all) / 2.0).otherwise(t_all).alias("_trend"),
        ]
    elif method == "exp_smoothing":
        scalars = [
            _smoothed_at(xs, n, alpha).alias("_sn"),
            F.when(n >= 3, _smoothed_at(xs, n - 2, alpha)).alias("_sn2"),
            F.when(n >= 7, _smoothed_at(xs, n - 6, alpha)).alias("_sn6"),
        ]
    else:
        raise ValueError(f"unknown method {method!r}")
    if seed is not None:
        scalars += [S.array_mean(xs).alias("_mean")]
    base = arr.select(*by, "n", "last_date", x1.alias("_x1"), *scalars)
    if seed is not None:
        mean = F.col("_mean")
        var = F.aggregate(xs, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / F.greatest(n - 1, F.lit(1))
        base = base.join(arr.select(*by, "xs"), list(by)).withColumn("_sd", F.sqrt(var)).drop("xs")
    if method == "exp_smoothing":
        sn, x1c = F.col("_sn"), F.col("_x1")
        a = F.when(n >= 3, (sn - F.col("_sn2")) / 3.0)
        b = F.when(n >= 7, (sn - F.col("_sn6")) / 7.0 * 0.7)
        c = (sn - x1c) / n * 0.5
        count = F.when(n >= 7, 3).when(n >= 3, 2).otherwise(1)
        base = base.withColumn("_trend", (F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)) + c) / count)

    last_step = F.lit(horizon) if isinstance(horizon, int) else horizon
    steps = base.withColumn("step", F.explode(F.sequence(F.lit(1), last_step)))
    i = F.col("step")
    date = F.date_add("last_date", i)
    fac = season(date)
    if method == "moving_average":
        main = F.col("_level") * fac + F.col("_trend") * i * 0.8
    else:
        main = (F.col("_sn") + F.col("_trend") * i * 0.6) * fac
    x1c = F.col("_x1")
    ramp = x1c * (1.0 + 0.1 * (i - 1) / F.greatest(last_step - 1, F.lit(1))) * fac
    value = F.when(n >= 2, main).otherwise(ramp)
    if seed is not None:
        value = value + _noise(seed, [*[F.col(c) for c in by], i], method)
    if lower is not None:
        value = F.when(value < lower, F.lit(lower)).otherwise(value)
    if upper is not None:
        value = F.when(value > upper, F.lit(upper)).otherwise(value)
    return steps.select(*by, "step", date.alias("date"), value.alias("value"))


# -- the four dashboard forecasts ---------------------------------------------

def productivity_series(daily: DataFrame, by=BY) -> DataFrame:
    """Completion percent of logged days only (gaps skipped)."""
    return daily.select(*by, "date", (F.col("done") / F.col("tasks") * 100.0).alias("value"))


def dashboard_inputs(daily: DataFrame, by=BY) -> dict[str, DataFrame]:
    """The four metric series, all derived from one daily aggregate."""
    filled = S.fill_gaps(daily, by)
    return {
        "productivity": productivity_series(daily, by),
        "workload_hours": filled.select(*by, "date", F.col("minutes").alias("value")),
        "tasks": filled.select(*by, "date", F.col("tasks").alias("value")),
        "completion_rate": filled.select(*by, "date", S.daily_rate().alias("value")),
    }


def dashboard_forecast(metric: str, inputs: DataFrame, horizon: int = 7, seed: int | None = None,
                       by=BY) -> DataFrame:
    """One metric's forecast with the settings the dashboard uses for it; each metric draws its own noise."""
    own_seed = None if seed is None else zlib.crc32(f"{seed} {metric}".encode())
    if metric == "productivity":
        return forecast(inputs, "exp_smoothing", horizon, alpha=0.4, upper=100.0, seed=own_seed, by=by)
    if metric == "workload_hours":
        return forecast(inputs, "moving_average", horizon, window=7, seed=own_seed, by=by)
    if metric == "tasks":
        out = forecast(inputs, "exp_smoothing", horizon, alpha=0.3, seed=own_seed, by=by)
        return out.withColumn("value", F.rint("value").cast("long"))
    if metric == "completion_rate":
        return forecast(inputs, "exp_smoothing", horizon, alpha=0.35, upper=100.0, seed=own_seed, by=by)
    raise ValueError(metric)


def forecast_panel(df: DataFrame, horizon: int = 7, min_rows: int = 3, history: int = 30,
                   seed: int | None = None, daily: DataFrame | None = None, by=BY) -> DataFrame:
    """History (last ``history`` points) and forecasts of the four metrics, with the step number.

    Workload is reported in hours.  ``daily`` may be passed in when the
    caller has already materialised the daily aggregate, so that all four
    metrics share it.
    """
    if not 3 <= horizon <= 30:
        raise ValueError("horizon must be within 3..30")
    if daily is None:
        daily = S.daily_aggregate(df, by)
    eligible = daily.groupBy(*by).agg(F.sum("tasks").alias("_n")).filter(F.col("_n") >= min_rows).select(*by)
    daily = daily.join(eligible, list(by), "left_semi")
    parts = []
    for metric, inputs in dashboard_inputs(daily, by).items():
        scale = 1.0 / 60.0 if metric == "workload_hours" else 1.0
        fc = dashboard_forecast(metric, inputs, horizon, seed, by)
        parts.append(fc.select(*by, F.lit(metric).alias("metric"), F.lit("forecast").alias("kind"), "date",
                               "step", (F.col("value").cast("double") * scale).alias("value")))
        recent = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("date")))
        hist = inputs.withColumn("_rn", recent).filter(F.col("_rn") <= history)
        parts.append(hist.select(*by, F.lit(metric).alias("metric"), F.lit("history").alias("kind"), "date",
                                 F.lit(None).cast("int").alias("step"), (F.col("value") * scale).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_accuracy(daily: DataFrame, held_out: int = 7, by=BY) -> DataFrame:
    """How far both methods miss each person's last ``held_out`` logged days, per metric.

    ``daily`` is the daily aggregate.  The forecasts see only earlier days and
    reach to the last held-out date; only logged dates are compared.  People
    without earlier days have no rows.
    """
    latest = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("date")))
    ranked = daily.withColumn("_latest", latest)
    actual = S.long_metrics(ranked.filter(F.col("_latest") <= held_out), by).withColumnRenamed("value", "actual")
    earlier = ranked.filter(F.col("_latest") > held_out).drop("_latest")
    reach = ranked.groupBy(*by).agg(F.datediff(
        F.max("date"), F.max(F.when(F.col("_latest") > held_out, F.col("date")))).alias("horizon"))
    training = S.long_metrics(S.fill_gaps(earlier, by), by).join(reach, list(by))
    key = [*by, "metric"]
    methods = [forecast(training, method, F.col("horizon"), window=7, alpha=0.3, by=(*key, "horizon")).withColumn(
        "method", F.lit(method)) for method in ("moving_average", "exp_smoothing")]
    value = F.when(F.col("metric") == "completion_pct", F.least("value", F.lit(100.0))).otherwise(F.col("value"))
    tested = methods[0].unionByName(methods[1]).withColumn("value", value).join(actual, [*key, "date"])
    return tested.groupBy(*key, "method").agg(
        F.avg(F.abs(F.col("value") - F.col("actual"))).alias("mae"),
        F.avg("value").alias("mean_forecast"), F.avg("actual").alias("mean_actual"))


# -- summaries and rules over a panel -----------------------------------------

def _delta_trend(metric: Column, delta: Column) -> Column:
    up_down = {
        "productivity": (1.0, "increasing", "decreasing", "stable"),
        "workload_hours": (10.0 / 60.0, "increasing", "decreasing", "stable"),
        "completion_rate": (2.0, "improving", "declining", "stable"),
    }
    out = F.lit(None).cast("string")
    for name, (th, up, down, flat) in up_down.items():
        out = F.when(metric == name, F.when(delta > th, up).when(delta < -th, down).otherwise(flat)).otherwise(out)
    return out


def forecast_summary(panel: DataFrame, by=BY) -> DataFrame:
    """Per person and metric: mean, total, change, trend and best / worst weekday, rounded."""
    fc = panel.filter(F.col("kind") == "forecast")
    best = F.min_by(F.struct("date", "value"), F.struct((-F.col("value")).alias("v"), F.col("date").alias("d")))
    worst = F.min_by(F.struct("date", "value"), F.struct(F.col("value").alias("v"), F.col("date").alias("d")))
    agg = fc.groupBy(*by, "metric").agg(
        F.avg("value").alias("_mean"), F.sum("value").alias("_total"),
        (F.max_by("value", "step") - F.min_by("value", "step")).alias("_delta"),
        best.alias("_best"), worst.alias("_worst"),
    )
    metric = F.col("metric")

    def is_(*names):
        return metric.isin(*names)

    return agg.select(
        *by, "metric",
        r1(F.col("_mean")).alias("mean"),
        F.when(is_("workload_hours", "tasks"), r1(F.col("_total"))).alias("total"),
        F.when(is_("productivity"), r1(F.abs(F.col("_delta")))).alias("change"),
        _delta_trend(metric, F.col("_delta")).alias("trend"),
        F.date_format("_best.date", "EEEE").alias("best_weekday"),
        r1(F.col("_best.value")).alias("best_value"),
        F.when(is_("productivity"), F.date_format("_worst.date", "EEEE")).alias("worst_weekday"),
        F.when(is_("productivity"), r1(F.col("_worst.value"))).alias("worst_value"),
    )


def _wide_summary(summary: DataFrame, by) -> DataFrame:
    def pick(m, c):
        return F.max(F.when(F.col("metric") == m, F.col(c)))

    return summary.groupBy(*by).agg(
        pick("productivity", "trend").alias("p_trend"), pick("productivity", "change").alias("p_change"),
        pick("productivity", "best_weekday").alias("p_best"),
        pick("workload_hours", "mean").alias("w_mean"), pick("workload_hours", "best_weekday").alias("w_best"),
        pick("completion_rate", "mean").alias("c_mean"),
    )


def forecast_insights(summary: DataFrame, by=BY) -> DataFrame:
    """Every rule that matches the rounded summary, or 'stable' when none does."""
    w = _wide_summary(summary, by)
    rules = [
        ("productivity_up", (F.col("p_trend") == "increasing") & (F.col("p_change") > 5)),
        ("productivity_down", (F.col("p_trend") == "decreasing") & (F.col("p_change") > 5)),
        ("overload", F.col("w_mean") > 9),
        ("underload", F.col("w_mean") < 4),
        ("low_completion", F.col("c_mean") < 60),
        ("high_completion", F.col("c_mean") > 85),
        ("peak_alignment", F.col("p_best") == F.col("w_best")),
    ]
    codes = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))
    codes = F.when(F.size(codes) == 0, F.array(F.lit("stable"))).otherwise(codes)
    return w.select(*by, F.explode(codes).alias("code"))


def forecast_advice(summary: DataFrame, by=BY) -> DataFrame:
    """Workload, momentum and completion advice from the summary."""
    w = _wide_summary(summary, by)
    minutes = F.col("w_mean") * 60.0
    rows = F.array_compact(F.array(
        F.struct(F.lit("workload").alias("topic"),
                 F.when(minutes > 480, "high").when(minutes > 360, "moderate").otherwise("sustainable").alias("code")),
        F.when(F.col("p_trend").isin("increasing", "decreasing"),
               F.struct(F.lit("momentum").alias("topic"), F.col("p_trend").alias("code"))),
        F.when(F.col("c_mean") < 60, F.struct(F.lit("completion").alias("topic"), F.lit("low").alias("code")))
        .when(F.col("c_mean") > 85, F.struct(F.lit("completion").alias("topic"), F.lit("high").alias("code"))),
    ))
    return w.select(*by, F.explode(rows).alias("r")).select(*by, "r.topic", "r.code")


def forecast_bands(panel: DataFrame, by=BY) -> DataFrame:
    """value x (1 -/+ c), c by the forecast's sample deviation; percent metrics clipped to 0-100."""
    fc = panel.filter(F.col("kind") == "forecast")
    sd = F.stddev_samp("value").over(Window.partitionBy(*by, "metric"))
    c = F.when(sd > 10, 0.25).when(sd > 0, 0.15).otherwise(0.10)
    pct_metric = F.col("metric").isin("productivity", "completion_rate")

    def bound(x):
        return F.when(pct_metric, F.least(F.greatest(x, F.lit(0.0)), F.lit(100.0))).otherwise(x)

    banded = fc.withColumn("_c", c)
    return banded.select(
        *by, "metric", "step", "value",
        bound(F.col("value") * (1 - F.col("_c"))).alias("lower"),
        bound(F.col("value") * (1 + F.col("_c"))).alias("upper"),
    )


def forecast_trend_line(panel: DataFrame, by=BY) -> DataFrame:
    """Least-squares line value = intercept + slope x (step - 1) through each forecast."""
    fc = panel.filter(F.col("kind") == "forecast").withColumn("_k", (F.col("step") - 1).cast("double"))
    return fc.groupBy(*by, "metric").agg(
        F.regr_slope("value", "_k").alias("slope"), F.regr_intercept("value", "_k").alias("intercept"),
        F.count(F.lit(1)).alias("_h"),
    ).filter(F.col("_h") > 1).drop("_h")


def forecast_outlook(panel: DataFrame, recent_points: int = 7, by=BY) -> DataFrame:
    """Forecast means against the mean of the last ``recent_points`` history points."""
    fm = panel.filter(F.col("kind") == "forecast").groupBy(*by, "metric").agg(F.avg("value").alias("forecast_mean"))
    last = F.row_number().over(Window.partitionBy(*by, "metric").orderBy(F.desc("date")))
    base = (
        panel.filter(F.col("kind") == "history").withColumn("_rn", last).filter(F.col("_rn") <= recent_points)
        .groupBy(*by, "metric").agg(F.avg("value").alias("baseline"))
    )
    j = fm.join(base, [*by, "metric"], "left")
    fmean, b, metric = F.col("forecast_mean"), F.col("baseline"), F.col("metric")
    change = F.when(b == 0, 0.0).otherwise((fmean - b) / b * 100.0)
    verdict = (
        F.when(metric == "productivity",
               F.when(change > 5, "improving").when(change < -5, "declining").otherwise("steady"))
        .when(metric == "workload_hours",
              F.when(fmean * 60 > 480, "high").when(fmean * 60 > 360, "moderate").otherwise("low"))
        .when(metric == "tasks",
              F.when(fmean > 1.2 * b, "rising").when(fmean < 0.8 * b, "falling").otherwise("steady"))
        .otherwise(F.when(fmean >= 80, "excellent").when(fmean >= 60, "good").otherwise("low"))
    )
    aspect = F.when(metric == "workload_hours", "workload").otherwise(metric)
    return j.select(*by, aspect.alias("aspect"), verdict.alias("verdict"), "forecast_mean", "baseline")
