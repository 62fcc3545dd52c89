import datetime as dt

import pytest
from conftest import SF, assert_same, duck, with_clean

from tasklens.operators import breakdowns, history, wellbeing
from tasklens.plans import jobs

CASES = [
    ("date_components", breakdowns.DATE_COMPONENTS_SQL, ["task_id"]),
    ("context_switches", history.CONTEXT_SWITCHES_SQL, ["user_id", "date"]),
    ("weekly_review", history.WEEKLY_REVIEW_SQL, ["user_id", "week_start"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, key):
    assert_same(getattr(jobs, name)(spark, SF), duck(SF).execute(with_clean(sql)).df(), key)


def _log(spark, *rows):
    """Made-up tasks of one person: date, start hour, minutes and category."""
    values = [(i, 1, dt.date(2024, *d), dt.datetime(2024, *d, h), float(m), c) for i, (d, h, m, c) in enumerate(rows)]
    return spark.createDataFrame(values, "task_id long, user_id long, date date, start_time timestamp_ntz, time_taken double, category string")


def test_switches_of_a_worked_day(spark):
    log = _log(spark, ((1, 1), 9, 60, "Coding"), ((1, 1), 10, 30, "Coding"), ((1, 1), 11, 15, "Meeting"), ((1, 1), 12, 45, "Coding"))
    assert [tuple(r)[2:] for r in history.context_switches(log).collect()] == [(4, 2, 90.0)]


def test_a_worked_spell_of_burnout_risk(spark):
    log = _log(spark, *(((6, d), 9, 500, "Coding") for d in range(3, 8)))
    found = history.burnout_spells(log, dt.date(2024, 6, 30)).collect()
    assert [tuple(r) for r in found] == [(1, dt.date(2024, 6, 5), dt.date(2024, 6, 18), 14, 7, True)]


def test_open_spells_are_those_at_risk_today(spark):
    log = jobs.written_clean_log(spark, SF).filter(f"date <= DATE '{jobs.AS_OF}'")
    spells = history.burnout_spells(log, jobs.AS_OF).collect()
    at_risk = {r.user_id for r in wellbeing.burnout_risk(log, jobs.AS_OF).filter("level = 'High'").collect()}
    assert {r.user_id for r in spells if not r.resolved} == at_risk
    assert all(r.days == (r.end_date - r.start_date).days + 1 and r.peak_points >= 4 for r in spells) and spells
