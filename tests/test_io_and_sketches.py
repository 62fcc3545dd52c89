import datetime as dt
import os
import tempfile

import pytest
from conftest import SF, SMALL
from pyspark.sql import functions as F
from tasklens.plans import jobs
from tasklens.sources import csv_io


def test_export_round_trip(spark):
    log = jobs.clean_log(spark, SMALL)
    path = os.path.join(tempfile.mkdtemp(prefix="tasklens-export-"), "tasks_20240630")
    csv_io.write_task_csv(log, path)
    back = csv_io.read_task_csv(spark, path)
    # comma-joined tags cannot carry a tag containing a comma, or a lone empty tag
    lossy = "exists(tags, t -> t like '%,%') or tags = array('')"
    # the text form keeps whole seconds, so compare end times at that precision
    log = log.withColumn("end_time", log.end_time.cast("timestamp").cast("long").cast("timestamp").cast("timestamp_ntz"))
    a = sorted(map(tuple, log.filter(f"not ({lossy})").collect()))
    b = sorted(map(tuple, back.join(log.filter(lossy).select("task_id"), "task_id", "left_anti").collect()))
    assert len(a) == len(b)
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, [(x[0], [(i, u, v) for i, (u, v) in enumerate(zip(x, y)) if u != v]) for x, y in diffs[:3]]


def test_export_text_columns(spark):
    out = jobs.export_snapshot(spark, SMALL)
    assert all(t == "string" for _, t in out.dtypes)
    assert set(r.completed for r in out.select("completed").distinct().collect()) <= {"True", "False"}


def test_export_cleans_the_log_once(spark):
    read = jobs.export_snapshot(spark, SMALL).inputFiles()
    assert read and not any("task_log" in f for f in read)


def test_approx_quantiles_within_rank_error(spark):
    log = jobs.clean_log(spark, SF)
    got = {(r.user_id, r.category): r for r in jobs.approx_duration_quantiles(spark, SF).collect()}
    vals = {}
    for r in log.filter("category is not null").select("user_id", "category", "time_taken").collect():
        vals.setdefault((r.user_id, r.category), []).append(r.time_taken)
    assert set(got) == set(vals)
    for key, v in vals.items():
        v.sort()
        n = len(v)
        row = got[key]
        assert row.tasks == n
        for q, x in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (key, q)
        assert row.p25 <= row.p50 <= row.p75 <= row.p90


def test_approx_distinct_within_error(spark):
    log = jobs.clean_log(spark, SF)
    exact = {(r.user_id, r.month): r.d for r in log.selectExpr(
        "user_id", "trunc(date, 'month') as month", "task").groupBy("user_id", "month").agg(
        F.count_distinct("task").alias("d")).collect()}
    for r in jobs.approx_distinct_tasks(spark, SF).collect():
        d = exact[(r.user_id, r.month)]
        assert abs(r.distinct_tasks - d) <= max(1, 0.05 * d)


def test_csv_columns_are_found_by_name(spark, tmp_path):
    from tasklens.sources.csv_io import read_task_csv

    # A made-up file without ids, in another column order, with an unknown column.
    (tmp_path / "log.csv").write_text(
        "time_taken,task,colour,date,start_time,completed\n30,Write report,red,2024-01-02,2024-01-02 09:00:00,True\n"
        "15,Call,blue,2024-01-02,2024-01-02 10:00:00,False\n")
    rows = read_task_csv(spark, str(tmp_path / "log.csv"), user_id=7).orderBy("task_id").collect()
    assert [(r.user_id, r.task, r.time_taken, r.category, r.completed) for r in rows] == [
        (7, "write report", 30.0, "General", True), (7, "call", 15.0, "General", False)]
    (tmp_path / "bad.csv").write_text("task,date\nCall,2024-01-02\n")
    with pytest.raises(ValueError, match="start_time"):
        read_task_csv(spark, str(tmp_path / "bad.csv"))
