import datetime as dt

from conftest import SMALL

from tasklens.operators import forecast, series
from tasklens.plans import jobs

AT = dt.datetime(2024, 1, 9)
FILES = "file_id long, user_id long, received_at timestamp, content string"


def test_stored_files_load(spark):
    rows = jobs.load_task_files(spark, SMALL)
    assert rows.count() == rows.select("file_id", "record_no").distinct().count() > 0


def _log(spark, minutes):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=d), True, float(m)) for d, m in minutes.items()]
    return spark.createDataFrame(rows, "user_id long, date date, completed boolean, time_taken double")


def test_forecast_errors_on_held_out_days(spark):
    got = forecast.forecast_accuracy(series.daily_aggregate(_log(spark, {d: 60 for d in range(8)}))).collect()
    minutes = [r for r in got if r.metric == "minutes"]
    assert {r.method for r in minutes} == {"moving_average", "exp_smoothing"}
    for r in minutes:
        assert (round(r.mae, 4), round(r.mean_forecast, 4), r.mean_actual) == (10.0429, 55.0714, 60.0)
    assert len(got) == 6
    assert forecast.forecast_accuracy(series.daily_aggregate(_log(spark, {d: 60 for d in range(7)}))).count() == 0


def test_held_out_days_do_not_change_forecasts(spark):
    days = [0, 1, 2, 5, 6, 8, 9, 10, 14, 15, 16]
    runs = [forecast.forecast_accuracy(series.daily_aggregate(_log(spark, {
        d: 30 + d if k < 4 else late for k, d in enumerate(days)}))).filter("metric = 'minutes'").collect() for late in (5, 500)]
    first, second = ({r.method: r.mean_forecast for r in rows} for rows in runs)
    assert first == second
