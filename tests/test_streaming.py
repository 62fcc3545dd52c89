"""Streams that stop, start again and repeat a batch end with the same log."""

import os

import pytest
from conftest import SMALL
from pyspark.sql import functions as F

from tasklens.plans import jobs
from tasklens.sources.tables import read_table
from tasklens.streaming import daily_totals, imports


def _by_key(rows):
    return sorted((r.file_id, r.line_no, r.task_id) for r in rows)


@pytest.fixture
def halves(spark):
    """The uploaded lines in two parts, as they arrived, and the log before them."""
    lines = read_table(spark, SMALL, "task_imports")
    middle = lines.agg(F.median(F.unix_micros("received_at"))).first()[0]
    early = F.unix_micros("received_at") <= middle
    return jobs.clean_log(spark, SMALL), lines.filter(early), lines.filter(~early)


def test_import_appends_to_the_log_across_a_restart(spark, halves, tmp_path):
    log, first, second = halves
    source, log_path, state = (str(tmp_path / n) for n in ("lines", "log", "state"))
    imports.start_log(log, log_path)
    first.coalesce(1).write.parquet(source)
    imports.run_stream_import(spark, source, log_path, state)
    after_first = _by_key(imports.read_added(spark, log_path).collect())
    second.coalesce(1).write.mode("append").parquet(source)
    imports.run_stream_import(spark, source, log_path, state)
    imports.run_stream_import(spark, source, log_path, state)  # nothing new has arrived
    added = _by_key(imports.read_added(spark, log_path).collect())
    merged = jobs.import_merge(spark, SMALL).count()
    assert after_first and set(after_first) < set(added)
    ids = [task_id for _, _, task_id in added]
    top = log.agg(F.max("task_id")).first()[0]
    assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))
    assert spark.read.parquet(log_path).count() == log.count() + len(added) == merged


def test_a_repeated_batch_changes_nothing(spark, halves, tmp_path):
    log, first, second = halves
    log_path = str(tmp_path / "log")
    imports.start_log(log, log_path)
    write = imports._batch_writer(log_path, str(tmp_path / "state"))
    write(first, 0)
    write(second, 1)
    before = _by_key(imports.read_added(spark, log_path).collect())
    write(second, 1)
    assert _by_key(imports.read_added(spark, log_path).collect()) == before


def test_daily_totals_go_on_after_a_restart(spark, tmp_path):
    log = read_table(spark, SMALL, "task_log")
    source, state = str(tmp_path / "rows"), str(tmp_path / "state")
    middle = log.agg(F.median("task_id")).first()[0]
    for part in (log.filter(F.col("task_id") <= middle), log.filter(F.col("task_id") > middle)):
        part.coalesce(1).write.mode("append").parquet(source)
        daily_totals.run_daily_totals(spark, source, state)
    got = {(r.user_id, r.date): r.tasks for r in daily_totals.read_daily_totals(spark, state).collect()}
    clean = jobs.clean_log(spark, SMALL).groupBy("user_id", "date").count().collect()
    assert os.path.isdir(state) and got == {(r.user_id, r.date): r["count"] for r in clean}
