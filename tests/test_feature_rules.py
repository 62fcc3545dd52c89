"""Worked cases for text features, imputed levels, insights and forecast rules, on small rows made for them."""

import datetime as dt
import math

import pytest

from tasklens.operators import forecast, insights

DAY = dt.date(2024, 1, 1)  # a Monday


@pytest.fixture
def tasks(spark):
    """Person 1 has three tasks, person 2 one; levels of -1 were not recorded."""
    rows = [
        (1, 1, "plan trip", ["travel"], None, 4, -1, 2, "Personal", "Low", None, "Plan"),
        (2, 1, "plan budget", None, "", 8, 6, None, None, "High", "mood a", "Plan"),
        (3, 1, "read", [], None, None, 9, 7, "Personal", "High", "mood a", "Learn"),
        (4, 2, "read", [], None, -1, -1, -1, "Coding", "High", "mood b", "Learn"),
    ]
    return spark.createDataFrame(rows, """task_id long, user_id long, task string, tags array<string>, notes string,
        energy_level int, focus_level int, difficulty int, category string, priority string, mood string, intent string""")


def test_insights_need_enough_rows(spark):
    start = dt.datetime(2024, 1, 1, 9)
    rows = [(1, i % 2 + 1, 5, "A" if i % 2 else "B", start, 90.0, i % 2 == 0) for i in range(20)]
    rows += [(2, 1, 5, "A", start, 30.0, True)] * 19
    log = spark.createDataFrame(rows, """user_id long, difficulty int, energy_level int, category string,
        start_time timestamp_ntz, time_taken double, completed boolean""")
    got = {(r.user_id, r.finding): (r.subject, r.value) for r in insights.insights_report(log).collect()}
    assert [k for k in got if k[0] == 2] == [(2, "need_more_data")]
    assert got[1, "best_difficulty"] == ("1", 100.0) and got[1, "worst_difficulty"] == ("2", 0.0)
    assert got[1, "best_category"] == ("B", 100.0) and got[1, "duration_kind"] == ("long", None)
    assert (1, "best_hour") not in got and (1, "need_more_data") not in got


def _panel(spark, forecasts, history=()):
    rows = [(1, m, "forecast", DAY + dt.timedelta(days=i), i + 1, float(v)) for m, vs in forecasts.items() for i, v in enumerate(vs)]
    rows += [(1, m, "history", DAY - dt.timedelta(days=i + 1), None, float(v)) for m, vs in dict(history).items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "user_id long, metric string, kind string, date date, step int, value double")


def test_summary_insights_and_advice(spark):
    panel = _panel(spark, {"productivity": [50, 60, 70], "workload_hours": [9, 10, 11], "tasks": [1, 2, 3],
                           "completion_rate": [50, 50, 50]})
    summary = forecast.forecast_summary(panel)
    got = {r.metric: r for r in summary.collect()}
    assert (got["productivity"].mean, got["productivity"].change, got["productivity"].trend) == (60.0, 20.0, "increasing")
    assert (got["productivity"].best_weekday, got["productivity"].worst_weekday) == ("Wednesday", "Monday")
    assert (got["tasks"].total, got["workload_hours"].total, got["completion_rate"].trend) == (6.0, 30.0, "stable")
    codes = {r.code for r in forecast.forecast_insights(summary).collect()}
    assert codes == {"productivity_up", "overload", "low_completion", "peak_alignment"}
    advice = {(r.topic, r.code) for r in forecast.forecast_advice(summary).collect()}
    assert advice == {("workload", "high"), ("momentum", "increasing"), ("completion", "low")}


def test_bands_lines_and_outlook(spark):
    panel = _panel(spark, {"productivity": [90, 90, 90], "tasks": [10, 12, 14]},
                   {"productivity": [100, 100], "tasks": [5, 5, 5, 5, 5, 5, 5, 500]})
    bands = {(r.metric, r.step): (r.lower, r.upper) for r in forecast.forecast_bands(panel).collect()}
    assert bands["productivity", 1] == (pytest.approx(81.0), pytest.approx(99.0))  # no deviation: a tenth
    assert bands["tasks", 1] == (pytest.approx(8.5), pytest.approx(11.5))
    lines = {r.metric: (r.slope, r.intercept) for r in forecast.forecast_trend_line(panel).collect()}
    assert lines["tasks"] == (pytest.approx(2.0), pytest.approx(10.0))
    outlook = {r.aspect: (r.verdict, r.baseline) for r in forecast.forecast_outlook(panel).collect()}
    assert outlook == {"productivity": ("declining", 100.0), "tasks": ("rising", 5.0)}  # the eighth day back is too old


def test_noise_on_a_single_day(spark):
    series = spark.createDataFrame([(1, DAY, 10.0)], "user_id long, date date, value double")
    for method in ("moving_average", "exp_smoothing"):
        values = [r.value for r in forecast.forecast(series, method, 3, seed=1).collect()]
        assert len(values) == 3 and all(v is not None for v in values)
