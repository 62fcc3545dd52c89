"""How cleaning deals out the rows of a log."""

import datetime as dt

from tasklens.operators import cleaning
from tasklens.schema import TASK_SCHEMA


def test_rows_are_dealt_once_and_before_they_are_sorted(spark, capsys):
    start = dt.datetime(2024, 1, 1, 9)
    rows = [{"task_id": i, "user_id": 1, "date": start.date(), "task": name, "start_time": start, "time_taken": 30.0}
            for i, name in enumerate(["read", " Read ", "plan"])]
    log = cleaning.clean_tasks(spark.createDataFrame([tuple(r.get(c) for c in TASK_SCHEMA.names) for r in rows], TASK_SCHEMA))
    log.explain()
    above, _, below = capsys.readouterr().out.partition("Exchange hashpartitioning")
    assert "Sort" in above
    assert below and "Sort" not in below and "Exchange" not in below
    assert sorted(r.task_id for r in log.collect()) == [0, 2]
