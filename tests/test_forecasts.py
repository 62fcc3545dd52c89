import datetime as dt

import pytest
from conftest import SMALL, duck, with_clean

from tasklens.operators import series
from tasklens.plans import jobs
from tasklens.schema import WEEKDAY_FACTORS


def _smooth(xs, a):
    s = [xs[0]]
    for x in xs[1:]:
        s.append(a * x + (1 - a) * s[-1])
    return s


def _forecast(dates, xs, method, h=7, window=7, alpha=0.3, lo=0.0, hi=None):
    """Plain-Python forecast of one series, written straight from the rules."""
    n = len(xs)
    out = []
    for i in range(1, h + 1):
        day = dates[-1] + dt.timedelta(days=i)
        f = WEEKDAY_FACTORS[day.weekday()]
        if n == 1:
            v = xs[0] * (1 + 0.1 * (i - 1) / (h - 1)) * f
        elif method == "ma":
            w = window if n >= window else max(3, n // 2)
            k = min(w, n)
            level = sum(xs[-k:]) / k
            terms = []
            if n >= 3:
                m = min(7, n)
                terms.append((xs[-1] - xs[n - m]) / m)
            terms.append((xs[-1] - xs[0]) / n * 0.5)
            v = level * f + sum(terms) / len(terms) * i * 0.8
        else:
            s = _smooth(xs, alpha)
            terms = []
            if n >= 3:
                terms.append((s[-1] - s[n - 3]) / 3)
            if n >= 7:
                terms.append((s[-1] - s[n - 7]) / 7 * 0.7)
            terms.append((s[-1] - s[0]) / n * 0.5)
            v = (s[-1] + sum(terms) / len(terms) * i * 0.6) * f
        v = max(v, lo)
        if hi is not None:
            v = min(v, hi)
        out.append((day, v))
    return out


def _series(metric):
    rows = duck(SMALL).execute(with_clean(series.DAILY_SERIES_SQL)).fetchall()
    by_user = {}
    for user, m, d, v in sorted(rows, key=lambda r: (r[0], r[2])):
        if m == metric:
            by_user.setdefault(user, ([], []))
            by_user[user][0].append(d)
            by_user[user][1].append(v)
    return by_user


CASES = [
    ("forecast_moving_average", "tasks", "ma", {}),
    ("forecast_workload", "minutes", "ma", {}),
    ("forecast_exp_smoothing", "minutes", "es", {"alpha": 0.3}),
    ("forecast_completion_rate", "completion_pct", "es", {"alpha": 0.35, "hi": 100.0}),
]


@pytest.mark.parametrize("name,metric,method,kw", CASES, ids=[c[0] for c in CASES])
def test_forecast_matches_rules(spark, name, metric, method, kw):
    got = {(r.user_id, r.step): (r.date, r.value) for r in getattr(jobs, name)(spark, SMALL).collect()}
    expected = {}
    for user, (dates, xs) in _series(metric).items():
        for step, (day, v) in enumerate(_forecast(dates, xs, method, **kw), start=1):
            expected[(user, step)] = (day, v)
    assert set(got) == set(expected)
    for k, (day, v) in expected.items():
        assert got[k][0] == day
        assert got[k][1] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_task_count_forecast_is_whole(spark):
    vals = [r.value for r in jobs.forecast_task_count(spark, SMALL).collect()]
    assert vals and all(isinstance(v, int) and v >= 0 for v in vals)


def test_worked_forecasts(spark):
    s = spark.createDataFrame([(1, dt.date(2024, 1, 1), 10.0), (1, dt.date(2024, 1, 2), 20.0),
                               (1, dt.date(2024, 1, 3), 30.0)], "user_id long, date date, value double")
    from tasklens.operators import forecast

    ma = [r.value for r in forecast.forecast(s, "moving_average", 3).orderBy("step").collect()]
    es = [r.value for r in forecast.forecast(s, "exp_smoothing", 3, alpha=0.3).orderBy("step").collect()]
    assert ma == pytest.approx([25, 26, 24])
    assert es == pytest.approx([20.28075, 18.477, 13.047])


def test_noise_is_repeatable(spark):
    a = sorted(map(tuple, jobs.forecast_with_noise(spark, SMALL, seed=3).collect()))
    b = sorted(map(tuple, jobs.forecast_with_noise(spark, SMALL, seed=3).collect()))
    c = sorted(map(tuple, jobs.forecast_with_noise(spark, SMALL, seed=4).collect()))
    assert a == b and a != c
    for row in a:
        if row[1] in ("productivity", "completion_rate"):
            assert 0.0 <= row[4] <= 100.0


def test_panel_summary_and_rules(spark):
    panel = jobs._panel(spark, SMALL)
    rows = panel.collect()
    assert {r.metric for r in rows} == {"productivity", "workload_hours", "tasks", "completion_rate"}
    summary = jobs.forecast_summary(spark, SMALL).collect()
    assert {r.trend for r in summary if r.metric == "productivity"} <= {"increasing", "decreasing", "stable"}
    codes = jobs.forecast_insights(spark, SMALL).collect()
    users = {r.user_id for r in summary}
    assert {r.user_id for r in codes} == users
