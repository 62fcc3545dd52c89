import datetime as dt
import random

from conftest import SF, assert_same, duck, with_clean

from tasklens.operators import schedule
from tasklens.plans import jobs
from tasklens.sources.tables import read_table, write_version


def test_overlap_check_matches_pairwise_sql(spark):
    expected = duck(SF).execute(with_clean(schedule.OVERLAP_CHECK_SQL)).df()
    got = jobs.overlap_check(spark, SF)
    assert_same(got, expected, ["task_id"])
    assert sum(r.collisions for r in got.collect()) % 2 == 0


def test_overlaps_at_one_instant(spark):
    """Touching tasks don't collide; a task without length collides only with those that it lies inside."""
    day = dt.date(2024, 1, 1)
    at = lambda minute: dt.datetime(2024, 1, 1, 9) + dt.timedelta(minutes=minute)
    spans = [(0, 30), (30, 60), (30, 30), (30, 30), (15, 45), (45, 45), (45, 120), (60, 60), (119, 120), (120, 130)]
    rows = [(i, 1, day, at(s), at(e)) for i, (s, e) in enumerate(spans)]
    log = spark.createDataFrame(rows, "task_id long, user_id long, date date, start_time timestamp_ntz, end_time timestamp_ntz")
    expected = {i: sum(s < f and e > b for j, (b, f) in enumerate(spans) if j != i) for i, (s, e) in enumerate(spans)}
    assert {r.task_id: r.collisions for r in schedule.overlap_check(log).collect()} == expected


def test_overlap_check_cleans_the_log_once(spark):
    read = jobs.overlap_check(spark, SF).inputFiles()
    assert read and not any("task_log" in f for f in read)


def test_apply_task_edits_matches_sql(spark):
    expected = duck(SF).execute(with_clean(schedule.APPLY_TASK_EDITS_SQL)).df()
    got = jobs.apply_task_edits(spark, SF).drop("tags")
    assert_same(got, expected.drop(columns=["tags"]), ["task_id"])


def _brute_force_admission(log_rows, requests):
    """One request at a time against the log and the requests accepted so far."""
    taken = {}
    for r in log_rows:
        taken.setdefault((r.user_id, r.date), []).append((r.start_time, r.end_time))
    out = {}
    for q in sorted(requests, key=lambda q: q.request_id):
        if q.status == "invalid":
            out[q.request_id] = "invalid"
            continue
        slot = taken.setdefault((q.user_id, q.date), [])
        if any(q.start_time < e and q.end_time > s for s, e in slot):
            out[q.request_id] = "collision"
        else:
            out[q.request_id] = "accepted"
            slot.append((q.start_time, q.end_time))
    return out


def test_add_tasks_equals_one_by_one_insertion(spark):
    log = jobs.clean_log(spark, SF)
    requests = read_table(spark, SF, "task_requests")
    status = schedule.admit_requests(log, requests)
    rows = status.join(requests.select("request_id", "date"), "request_id").collect()
    expected = _brute_force_admission(log.select("user_id", "date", "start_time", "end_time").collect(), rows)
    assert {r.request_id: r.status for r in rows} == expected
    assert {"accepted", "collision", "invalid"} <= set(expected.values())


def test_collision_demo(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, 1, day, "Daily Standup", 30.0, "09:00"), (2, 1, day, "Work on Project X", 120.0, "10:00"),
            (3, 1, day, "Quick Meeting", 15.0, "09:15"), (4, 1, day, "Review Docs", 60.0, "09:30"),
            (5, 1, day, "Between", 30.0, "09:30"), (6, 1, day, "noon", 10.0, "9:5"),
            (7, 1, day, "a", 60.0, "13:00"), (8, 1, day, "b", 60.0, "13:30"), (9, 1, day, "c", 45.0, "14:15")]
    req = spark.createDataFrame(rows, "request_id long, user_id long, date date, task string, time_taken double, "
                                      "start_clock string").selectExpr("*", "cast(null as string) end_clock")
    empty = spark.createDataFrame([], "user_id long, date date, start_time timestamp_ntz, end_time timestamp_ntz")
    got = {r.request_id: r.status for r in schedule.admit_requests(empty, req).collect()}
    assert got == {1: "accepted", 2: "accepted", 3: "collision", 4: "collision", 5: "accepted", 6: "invalid",
                   7: "accepted", 8: "collision", 9: "accepted"}


def _requests(spark, *rows):
    """Made-up requests of one person on one day: id, start, end or None, minutes."""
    day = dt.date(2024, 1, 1)
    return spark.createDataFrame([(i, 1, day, "x", m, s, e) for i, s, e, m in rows],
                                 "request_id long, user_id long, date date, task string, time_taken double, start_clock string, end_clock string")


def test_a_busy_day_is_admitted_in_groups(spark):
    draw = random.Random(1)
    clock = lambda: f"{draw.randrange(24):02}:{draw.randrange(60):02}"
    rows = [(i, clock(), draw.choice([None, None, clock()]), float(draw.choice([0.5, 5, 20, 90]))) for i in range(150)]
    requests = _requests(spark, *rows)
    log = spark.createDataFrame([], "user_id long, date date, start_time timestamp_ntz, end_time timestamp_ntz")
    status = schedule.admit_requests(log, requests).join(requests.select("request_id", "date"), "request_id").collect()
    assert {r.request_id: r.status for r in status} == _brute_force_admission([], status)
    unknown = _requests(spark, (1, "09:00", None, 60.0), (2, "09:30", None, float("nan")), (3, "09:30", "09:40", float("nan")))
    got = {r.request_id: r.status for r in schedule.admit_requests(log, unknown).collect()}
    assert got == {1: "accepted", 2: "accepted", 3: "collision"}


def test_free_slots_follow_worked_example(spark):
    at = lambda h, m=0: dt.datetime(2024, 1, 1, h, m)
    day = dt.date(2024, 1, 1)
    log = spark.createDataFrame([(1, day, at(9), at(10)), (1, day, at(10, 20), at(11)), (1, day, at(22), at(23, 50))],
                                "user_id long, date date, start_time timestamp_ntz, end_time timestamp_ntz")
    requests = _requests(spark, (1, "09:30", None, 30.0), (2, "09:30", None, 20.0), (3, "22:30", None, 11.0),
                         (4, "22:30", None, 10.0), (5, "09:10", "09:20", float("nan")), (6, "12:00", None, 5.0))
    slots = schedule.suggest_free_slots(log, requests, schedule.admit_requests(log, requests)).collect()
    assert {r.request_id: (r.slot_start, r.slot_end) for r in slots} == {
        1: (at(11), at(11, 30)), 2: (at(10), at(10, 20)), 3: (None, None), 4: (at(23, 50), at(0) + dt.timedelta(days=1)), 5: (None, None)}


def test_free_slots_equal_brute_force(spark):
    log, requests = jobs.written_clean_log(spark, SF), read_table(spark, SF, "task_requests")
    status = write_version(schedule.admit_requests(log, requests), spark, "status")
    taken = {}
    for r in log.select("user_id", "date", "start_time", "end_time").collect() + status.filter("status = 'accepted'").join(
            requests.select("request_id", "date"), "request_id").select("user_id", "date", "start_time", "end_time").collect():
        taken.setdefault((r.user_id, r.date), []).append((r.start_time, r.end_time))
    asked = {r.request_id: r for r in requests.collect()}
    slots = schedule.suggest_free_slots(log, requests, status).collect()
    assert len(slots) == status.filter("status = 'collision'").count() > 0
    for r in slots:
        q = asked[r.request_id]
        busy, length = taken[q.user_id, q.date], dt.timedelta(minutes=q.time_taken)
        midnight = dt.datetime.combine(q.date, dt.time()) + dt.timedelta(days=1)
        free = [t for t in [r.wanted_start, *(e for _, e in busy)] if t >= r.wanted_start and t + length <= midnight
                and not any(t < e and t + length > s for s, e in busy)]
        assert r.slot_start == min(free, default=None) and r.slot_end == (min(free) + length if free else None)


def test_import_merge_is_idempotent(spark):
    clean_rows, _ = jobs._ingest(spark, SF)
    log = jobs.clean_log(spark, SF)
    first = log.selectExpr("max(task_id) + 1 as first")
    merged = schedule.import_merge(log, clean_rows, first)
    again = schedule.import_merge(merged, clean_rows, merged.selectExpr("max(task_id) + 1 as first"))
    assert again.count() == merged.count()
    new = merged.join(log.select("task_id"), "task_id", "left_anti").select("task_id").collect()
    ids = sorted(r.task_id for r in new)
    top = read_table(spark, SF, "task_log").agg({"task_id": "max"}).collect()[0][0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_dense_ids_keep_every_row_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(200_000).selectExpr("id", "xxhash64(id) AS x")
        got = schedule.dense_ids(rows, ["x"], 5).orderBy("x").select("task_id").toPandas()["task_id"]
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert got.tolist() == list(range(5, 200_005))


def test_accepted_requests_are_logged_with_repaired_ends(spark):
    requests = read_table(spark, SF, "task_requests")
    log = jobs.clean_log(spark, SF)
    rows = schedule.accepted_rows(requests, schedule.admit_requests(log, requests), log)
    assert rows.filter("end_time < start_time").count() == 0
    assert rows.count() > 0


def test_busy_time_counts_overlaps_once(spark):
    day = dt.date(2024, 1, 1)
    at = lambda h, m: dt.datetime(2024, 1, 1, h, m)
    rows = [(1, 1, day, at(9, 0), at(10, 0), 60.0), (2, 1, day, at(9, 30), at(10, 30), 60.0),
            (3, 1, day, at(10, 30), at(11, 0), 30.0), (4, 1, day, at(12, 0), at(12, 15), 15.0)]
    log = spark.createDataFrame(rows, "task_id long, user_id long, date date, start_time timestamp_ntz, "
                                      "end_time timestamp_ntz, time_taken double")
    r = schedule.busy_time(log).first()
    assert (r.blocks, r.busy_minutes, r.longest_minutes, r.logged_minutes) == (2, 135.0, 120.0, 165.0)


def _rows(spark, schema, *rows):
    return spark.createDataFrame([[row.get(c) for c in schema.names] for row in rows], schema)


def test_one_call_handles_many_days():
    import pandas as pd

    requests = pd.DataFrame([(1, 1, 10, 5, 1, 5, 9), (1, 1, 10, 5, 2, 8, 12), (1, 1, 11, 5, 3, 8, 12), (2, 2, 10, 5, 4, 5, 9)],
                            columns=["batch", "user_id", "day", "group", "request_id", "s", "e"])
    admitted = schedule._admit_in_order(requests)
    assert dict(zip(admitted["request_id"], admitted["accepted"])) == {1: True, 2: False, 3: True, 4: True}
    asked = pd.DataFrame([(1, 1, 10, 0, 4, 5), (2, 1, 11, 0, 4, 5), (3, 1, 12, 0, 4, 5), (4, 1, 10, 0, 3, 8)],
                         columns=["request_id", "user_id", "day", "part", "length", "wanted"])
    busy = pd.DataFrame([(1, 11, 0, 2, 20), (1, 10, 0, 13, 15), (1, 10, 0, 5, 10)], columns=["user_id", "day", "part", "s", "e"])
    slots = schedule._first_free(asked, busy)
    assert dict(zip(slots["request_id"], slots["slot"])) == {1: 15, 2: 20, 3: 5, 4: 10}
