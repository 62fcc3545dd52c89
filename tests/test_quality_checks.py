"""Worked cases for the reports on dirty rows and uploads, on small rows made up for them."""

import datetime as dt

from tasklens.operators import cleaning
from tasklens.schema import TASK_COLUMNS, TASK_SCHEMA

DAY = dt.date(2024, 1, 1)


def _rows(spark, schema, *rows):
    return spark.createDataFrame([[row.get(c) for c in schema.names] for row in rows], schema)


def test_report_counts_nulls_and_blank_names_per_person(spark):
    whole = dict(zip(TASK_COLUMNS, [None] * len(TASK_COLUMNS)), user_id=1, date=DAY, task="a", time_taken=5.0)
    log = _rows(spark, TASK_SCHEMA, dict(whole, task_id=1), dict(whole, task_id=2, task=" \t", time_taken=float("nan")),
                dict(whole, task_id=3, user_id=2, task=None))
    got = {(r.user_id, r.issue, r.column): r["count"] for r in cleaning.quality_report(log).collect()}
    assert got[1, "blank_task", "task"] == 1 and got[1, "nulls", "time_taken"] == 1 and got[1, "nulls", "mood"] == 2
    assert got[2, "nulls", "task"] == 1 and (2, "blank_task", "task") not in got and (1, "nulls", "date") not in got


def test_values_outside_their_domain_are_listed(spark):
    log = _rows(spark, TASK_SCHEMA, dict(task_id=1, user_id=1, difficulty=7, energy_level=-1, focus_level=10, time_taken=1441.0),
                dict(task_id=2, user_id=1, priority="low", intent="Learn", time_taken=float("nan")),
                dict(task_id=3, user_id=1, difficulty=5, priority="Low", time_taken=1440.0))
    got = {(r.task_id, r.column, r.value) for r in cleaning.domain_violations(log).collect()}
    assert got == {(1, "difficulty", "7"), (1, "time_taken", "1441.0"), (2, "priority", "low"), (2, "time_taken", "NaN")}
