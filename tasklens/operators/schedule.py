"""Schedule collisions, batch admission of new tasks, edits and import merges.

Two tasks collide when they share person and date and ``a.start < b.end``
and ``a.end > b.start``; touching ends do not collide.  Collisions are
counted with prefix statistics over time (``intervals.prefix_stat``), never
with an interval self-join, so a busy day costs a sort, not a product.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tasklens.functions import normalize_name, strip_ws
from tasklens.operators.cleaning import DEDUP_KEY, dedup_tasks, minutes_after, repair_end_time
from tasklens.operators.intervals import minute_bucket, prefix_stat
from tasklens.schema import TASK_COLUMNS
from tasklens.sources.tables import write_version

KEYS = ["user_id", "date"]
#: Rejected requests of one day that are handled in one task.
REQUESTS_AT_ONCE = 10_000
#: Requests, mostly of different days, that one call of a Python function handles on average.
REQUESTS_IN_CALL = 5_000


def overlap_check(df: DataFrame) -> DataFrame:
    """Per task: how many other tasks of the same person and date collide with it.

    With clean rows (start <= end) the count for a is #{b.start < a.end} -
    #{b.end <= a.start}, without a itself.  Starts and ends are counted in one
    pass over time.  At one instant, ends come first and starts last; a task
    without length is a start and an end at once and lies between them.
    ``df`` must be a stored table.
    """
    start, end, point = F.col("start_time"), F.col("end_time"), F.col("start_time") == F.col("end_time")

    def event(t, turn, starts, ends):
        return F.struct(t.alias("t"), F.lit(turn).alias("turn"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))

    events = df.select("task_id", *KEYS, F.explode(F.when(point, F.array(event(start, 1, 1, 1))).otherwise(
        F.array(event(start, 2, 1, 0), event(end, 0, 0, 1)))).alias("e")).select("task_id", *KEYS, "e.*")
    events = events.withColumn("b", minute_bucket(F.col("t")))
    minutes = Window.partitionBy(*KEYS).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    earlier = events.groupBy(*KEYS, "b").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")).select(
        *KEYS, "b", *[F.coalesce(F.sum(c).over(minutes), F.lit(0)).alias(f"earlier_{c}") for c in ("starts", "ends")])
    within = Window.partitionBy(*KEYS, "b").orderBy("t", "turn").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.select("task_id", *KEYS, "b", "turn", *[F.sum(c).over(within).alias(c) for c in ("starts", "ends")])
    counted = counted.join(earlier, [*KEYS, "b"])
    begun, ended = F.col("starts") + F.col("earlier_starts"), F.col("ends") + F.col("earlier_ends")
    n = F.when(F.col("turn") == 0, begun - 1).when(F.col("turn") == 1, begun - ended).otherwise(-ended)
    return counted.groupBy("task_id", *KEYS).agg(F.sum(n).alias("collisions")).withColumn("collides", F.col("collisions") > 0)


# -- batch admission -------------------------------------------------------------

_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"


def _at(date_col: str, clock_col: str):
    return F.try_to_timestamp(F.concat_ws(" ", F.col(date_col).cast("string"), F.col(clock_col)),
                              F.lit("yyyy-MM-dd HH:mm")).cast("timestamp_ntz")


def _known_minutes():
    return F.nanvl("time_taken", F.lit(None).cast("double"))


def request_intervals(requests: DataFrame) -> DataFrame:
    """Requests with their interval and whether they are well-formed.

    NaN minutes are well-formed but end nothing: without an end of its own, such a request collides with nothing.
    """
    start_ok = F.coalesce(F.col("start_clock").rlike(_CLOCK), F.lit(False))
    end_ok = F.coalesce(F.col("end_clock").rlike(_CLOCK), F.lit(False))
    tt_ok = F.coalesce(F.col("time_taken") > 0, F.lit(False))
    name_ok = F.coalesce(strip_ws("task") != "", F.lit(False))
    start = F.when(start_ok, _at("date", "start_clock"))
    valid = name_ok & start_ok & tt_ok
    end = F.when(end_ok, _at("date", "end_clock")).otherwise(minutes_after(start, _known_minutes()))
    return requests.withColumn("_valid", valid).withColumn("start_time", F.when(F.col("_valid"), start)).withColumn(
        "end_time", F.when(F.col("_valid"), end))


def _micros(c: str):
    """Wall-clock timestamp as a number (sessions run in UTC, so no zone shifts apply)."""
    return F.unix_micros(F.col(c).cast("timestamp"))


def overlap_groups(rows: DataFrame, pid: str) -> DataFrame:
    """Add ``group`` to rows (user_id, date, ``pid``, lo, hi): intervals that overlap, directly or through others, share it.

    A group begins where no earlier interval of the day reaches, and is named
    by that time.  Both steps are prefix statistics, so one busy day is spread
    over many tasks.  ``rows`` must be a stored table.
    """
    spark = rows.sparkSession
    probes = rows.select(*KEYS, F.col(pid).alias("pid"), F.col("lo").alias("t"))
    reached = prefix_stat(rows.select(*KEYS, F.col("lo").alias("t"), F.col("hi").alias("v")), probes, KEYS, strict=True, stat="max")
    placed = rows.join(reached.toDF(pid, "reached"), pid)
    placed = write_version(placed, spark, "reached_intervals")
    begins = placed.filter(F.col("reached").isNull() | (F.col("reached") <= F.col("lo"))).select(
        *KEYS, F.col("lo").alias("t"), F.col("lo").alias("v"))
    group = prefix_stat(begins, probes, KEYS, strict=False, stat="max")
    return rows.join(group.toDF(pid, "group"), pid)


def _batch(keys: list[str], rows: int):
    """A number that deals groups of ``keys``, with ``rows`` requests in all, to calls: most groups are too small for one each."""
    return F.pmod(F.xxhash64(*keys), F.lit(rows // REQUESTS_IN_CALL + 1))


def _groups(frame: pd.DataFrame, keys: list[str]):
    """(key, rows) of each group of ``frame``, which is sorted by ``keys``."""
    columns = [frame[k].to_numpy("int64") for k in keys]
    changes = np.any([c[1:] != c[:-1] for c in columns], axis=0) if len(frame) else []
    begins = [0, *(np.flatnonzero(changes) + 1).tolist(), len(frame)]
    return [(tuple(int(c[a]) for c in columns), slice(a, b)) for a, b in zip(begins, begins[1:]) if a < b]


_FOLD_SCHEMA = StructType([StructField("request_id", LongType()), StructField("accepted", BooleanType())])


def _admitted(s_arr: np.ndarray, e_arr: np.ndarray) -> np.ndarray:
    """Greedy one-by-one admission of requests that overlap, directly or through others.

    Accepted intervals of positive length never overlap one another, so they
    are kept sorted by start and only the nearest one needs checking.
    """
    starts: list[int] = []
    ends: list[int] = []
    points: list[int] = []
    reversed_: list[tuple[int, int]] = []
    out = np.zeros(len(s_arr), dtype=bool)
    for k, (s, e) in enumerate(zip(s_arr.tolist(), e_arr.tolist())):
        idx = bisect.bisect_left(starts, e)
        hit = idx > 0 and ends[idx - 1] > s
        if not hit and s < e:
            j = bisect.bisect_right(points, s)
            hit = j < len(points) and points[j] < e
        if not hit:
            hit = any(s < be and e > bs for bs, be in reversed_)
        if hit:
            continue
        out[k] = True
        if s < e:
            starts.insert(idx, s)
            ends.insert(idx, e)
        elif s == e:
            bisect.insort(points, s)
        else:
            reversed_.append((s, e))
    return out


def _admit_in_order(pdf: pd.DataFrame) -> pd.DataFrame:
    """Admit the requests of each group (user_id, day, group) in the order of their ids."""
    keys = ["user_id", "day", "group"]
    pdf = pdf.sort_values([*keys, "request_id"])
    s, e = pdf["s"].to_numpy("int64"), pdf["e"].to_numpy("int64")
    out = np.zeros(len(pdf), dtype=bool)
    for _, rows in _groups(pdf, keys):
        out[rows] = _admitted(s[rows], e[rows])
    return pd.DataFrame({"request_id": pdf["request_id"].to_numpy(dtype="int64"), "accepted": out})


def admit_requests(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Status of every request: 'invalid', 'collision' or 'accepted', with the interval tested.

    Collisions with the log use a prefix maximum: a request collides with a
    logged task iff the largest end among tasks starting before the request's
    end exceeds the request's start.  Only days with requests are looked at.
    Requests that pass this check are accepted at once if they overlap no other
    request; those that do are folded in submission order, group by group.
    """
    spark = log.sparkSession
    req = write_version(request_intervals(requests), spark, "request_intervals")
    timed = req.filter("_valid AND end_time IS NOT NULL")
    days = write_version(timed.select(*KEYS).distinct(), spark, "requested_days")
    logged = log.select(*KEYS, F.col("start_time").alias("t"), F.col("end_time").alias("v")).join(days, KEYS, "left_semi")
    logged = write_version(logged, spark, "logged_intervals")
    probes = timed.select(*KEYS, F.col("request_id").alias("pid"), F.col("end_time").alias("t"))
    latest_end = prefix_stat(logged, probes, KEYS, strict=True, stat="max")
    checked = timed.join(latest_end.withColumnRenamed("pid", "request_id"), "request_id", "left").filter(
        F.col("max").isNull() | (F.col("max") <= F.col("start_time")))
    free = write_version(checked.select(
        *KEYS, "request_id", "start_time", "end_time", F.least("start_time", "end_time").alias("lo"),
        F.greatest("start_time", "end_time").alias("hi")), spark, "requests_off_the_log")
    grouped = write_version(overlap_groups(free, "request_id"), spark, "overlapping_requests")
    group = [*KEYS, "group"]
    sizes = write_version(grouped.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")), spark, "overlap_sizes")
    crowded = grouped.join(sizes.filter("_n > 1").select(*group), group, "left_semi").select(
        "user_id", F.unix_date("date").alias("day"), _micros("group").alias("group"), "request_id",
        _micros("start_time").alias("s"), _micros("end_time").alias("e"))
    n = sizes.filter("_n > 1").agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    folded = crowded.groupBy(_batch(["user_id", "day", "group"], n).alias("batch")).applyInPandas(_admit_in_order, _FOLD_SCHEMA)
    alone = grouped.join(sizes.filter("_n = 1").select(*group), group, "left_semi").select("request_id", F.lit(True).alias("accepted"))
    admitted = write_version(folded.unionByName(alone), spark, "admitted_requests")
    status = (
        F.when(~F.col("_valid"), "invalid")
        .when(F.col("end_time").isNull() | F.coalesce(F.col("accepted"), F.lit(False)), "accepted")
        .otherwise("collision")
    )
    return req.join(admitted, "request_id", "left").select(
        "request_id", "user_id", status.alias("status"), "start_time", "end_time")


# -- free slots ------------------------------------------------------------------

_SLOTS = "request_id long, slot long"


def _first_free(requests: pd.DataFrame, busy: pd.DataFrame) -> pd.DataFrame:
    """The earliest start, at or after the wanted one, from which a request's length is free on its day.

    A length L starting at t hits the interval (s, e) iff s - L < t < e.  Taken
    by s, the first interval that leaves room before it ends the search.
    """
    keys = ["user_id", "day", "part"]
    requests, busy = requests.sort_values(keys), busy.sort_values([*keys, "s"])
    days, s, e = dict(_groups(busy, keys)), busy["s"].to_numpy("int64"), busy["e"].to_numpy("int64")
    wanted, lengths = requests["wanted"].to_numpy("int64"), requests["length"].to_numpy("int64")
    slots = []
    for key, rows in _groups(requests, keys):
        taken = days.get(key, slice(0, 0))
        starts = np.append(s[taken], np.iinfo("int64").max)
        reached = np.maximum.accumulate(np.append(np.iinfo("int64").min, e[taken]))
        for first, length in zip(wanted[rows], lengths[rows]):
            at = np.maximum(reached, first)
            slots.append(int(at[np.argmax(starts - length >= at)]))
    return pd.DataFrame({"request_id": requests["request_id"].to_numpy("int64"), "slot": np.array(slots, dtype="int64")})


def suggest_free_slots(log: DataFrame, requests: DataFrame, status: DataFrame) -> DataFrame:
    """For every request with status 'collision', the next time of the same day that is free for as long.

    Logged tasks and accepted requests are busy; touching them is allowed, and
    suggestions reserve nothing.  The slot is null if nothing fits before
    midnight or the minutes are NaN.  Busy intervals that overlap travel as one,
    so a day has no more of them than gaps; many requests of one day are split.
    """
    spark = log.sparkSession
    wanted = requests.withColumn("wanted_start", _at("date", "start_clock"))
    length = _micros("until") - _micros("wanted_start")
    asked = wanted.withColumn("until", minutes_after("wanted_start", _known_minutes())).join(
        status.filter("status = 'collision'").select("request_id"), "request_id").select(
        "request_id", *KEYS, "wanted_start", length.alias("length"))
    asked = write_version(asked, spark, "rejected_requests")
    sizes = asked.filter("length IS NOT NULL").groupBy(*KEYS).agg(F.ceil(F.count(F.lit(1)) / REQUESTS_AT_ONCE).alias("parts"))
    sizes = write_version(sizes, spark, "rejected_days")

    accepted = status.filter("status = 'accepted' AND end_time IS NOT NULL").join(requests.select("request_id", "date"), "request_id")
    busy = log.select(*KEYS, "start_time", "end_time").unionByName(accepted.select(*KEYS, "start_time", "end_time"))
    busy = busy.join(sizes.select(*KEYS), KEYS, "left_semi").withColumn("id", F.monotonically_increasing_id())
    busy = write_version(busy.withColumnsRenamed({"start_time": "lo", "end_time": "hi"}), spark, "busy_intervals")
    forward = write_version(busy.filter("lo < hi"), spark, "busy_spans")
    merged = overlap_groups(forward, "id").groupBy(*KEYS, "group").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    spans = merged.select(*KEYS, "lo", "hi").unionByName(busy.filter("lo >= hi").select(*KEYS, "lo", "hi").distinct())
    spans = spans.select(*KEYS, _micros("lo").alias("s"), _micros("hi").alias("e")).join(sizes, KEYS)
    key, day = ["user_id", "day", "part"], F.unix_date("date").alias("day")
    spans = spans.select("user_id", day, "s", "e", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    parted = asked.filter("length IS NOT NULL").join(sizes, KEYS).withColumn("part", F.pmod(F.xxhash64("request_id"), F.col("parts")))
    parted = parted.select("request_id", "user_id", day, "part", "length", _micros("wanted_start").alias("wanted"))
    batch = _batch(key, asked.count()).alias("batch")
    found = parted.groupBy(batch).cogroup(spans.groupBy(batch)).applyInPandas(_first_free, _SLOTS)
    fits = F.col("slot") + F.col("length") <= F.unix_micros(F.date_add("date", 1).cast("timestamp"))
    start = F.when(fits, F.timestamp_add("MICROSECOND", F.col("slot") - _micros("wanted_start"), F.col("wanted_start")))
    return asked.join(found, "request_id", "left").withColumn("slot_start", start).select(
        "request_id", "user_id", "wanted_start", "slot_start",
        F.timestamp_add("MICROSECOND", F.col("length"), F.col("slot_start")).alias("slot_end"))


def dense_ids(df: DataFrame, order: list, first: DataFrame | int) -> DataFrame:
    """Add ``task_id`` = first, first + 1, ... in ``order``, without a single-partition window.

    Rows are range-partitioned and sorted by ``order``, numbered within their
    partition, and written.  The sizes of earlier partitions (a table with one
    row per partition) are counted on that written copy, so they belong to the
    same partitions as the numbers.  ``first`` is an int or a one-row DataFrame
    holding column ``first``.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local = write_version(ranged.withColumn("_row", F.monotonically_increasing_id()), df.sparkSession, "numbered_rows")
    part, row = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    sizes = local.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", F.coalesce(
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).alias("_offset"))
    numbered = local.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    if isinstance(first, int):
        base = F.lit(first)
    else:
        numbered = numbered.crossJoin(F.broadcast(first.select("first")))
        base = F.col("first")
    return numbered.withColumn("task_id", (base + F.col("_offset") + row).cast("long")).drop(
        "_part", "_row", "_offset", "first")


def next_id(log: DataFrame) -> DataFrame:
    """One row with column ``first``: the id after the log's largest."""
    return log.agg((F.coalesce(F.max("task_id"), F.lit(0)) + 1).alias("first"))


def accepted_rows(requests: DataFrame, status: DataFrame, log: DataFrame) -> DataFrame:
    """Accepted requests as clean log rows, numbered above the log's largest id in request order."""
    return dense_ids(_request_rows(requests, status), ["request_id"], next_id(log)).select(*TASK_COLUMNS)


def _request_rows(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Accepted requests as clean log rows with ``request_id`` in place of a task id; an unknown length can't be logged."""
    acc = status.filter("status = 'accepted' AND end_time IS NOT NULL").select("request_id", "start_time", "end_time")
    rows = requests.drop("start_time", "end_time").filter("NOT isnan(time_taken)").join(acc, "request_id").select(
        "request_id", "user_id", "date", normalize_name("task").alias("task"), "start_time", "end_time",
        "time_taken", F.coalesce("category", F.lit("Other")).alias("category"),
        F.coalesce("priority", F.lit("Medium")).alias("priority"),
        F.coalesce("mood", F.lit("😐 Neutral")).alias("mood"),
        F.coalesce("energy_level", F.lit(5)).alias("energy_level"),
        F.coalesce("focus_level", F.lit(5)).alias("focus_level"),
        F.coalesce("intent", F.lit("Complete")).alias("intent"),
        F.coalesce("difficulty", F.lit(3)).alias("difficulty"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        F.coalesce(strip_ws("notes"), F.lit("")).alias("notes"),
        F.lit("manual").alias("task_type"), F.lit(False).alias("completed"),
    )
    return repair_end_time(rows)


def busy_time(log: DataFrame) -> DataFrame:
    """Busy time per person and date, with tasks that overlap or touch counted as one block.

    A block begins where no earlier task of the day reaches; the running
    maximum of ends finds these places in one sorted pass.
    """
    order = Window.partitionBy(*KEYS).orderBy("start_time", "end_time", "task_id")
    reached = F.max("end_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start_time") <= reached, 0).otherwise(1)
    rows = log.select(*KEYS, "task_id", "start_time", "end_time", "time_taken").withColumn("begins", begins)
    blocks = rows.withColumn("block", F.sum("begins").over(order)).groupBy(*KEYS, "block").agg(
        ((F.max(_micros("end_time")) - F.min(_micros("start_time"))) / 60e6).alias("minutes"), F.sum("time_taken").alias("logged"))
    return blocks.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("minutes").alias("busy_minutes"),
        F.max("minutes").alias("longest_minutes"), F.sum("logged").alias("logged_minutes"))


BUSY_TIME_SQL = """
WITH r AS (SELECT *, max(end_time) OVER (PARTITION BY user_id, date ORDER BY start_time, end_time, task_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM clean),
     b AS (SELECT *, sum(CASE WHEN start_time <= reached THEN 0 ELSE 1 END)
                     OVER (PARTITION BY user_id, date ORDER BY start_time, end_time, task_id) AS block FROM r),
     m AS (SELECT user_id, date, block, epoch_us(max(end_time) - min(start_time)) / 60e6 AS minutes, sum(time_taken) AS logged
           FROM b GROUP BY ALL)
SELECT user_id, date, count(*)::BIGINT AS blocks, sum(minutes) AS busy_minutes, max(minutes) AS longest_minutes,
       sum(logged) AS logged_minutes FROM m GROUP BY ALL
"""


def apply_task_edits(log: DataFrame, edits: DataFrame) -> DataFrame:
    """Remove deleted tasks and mark completed ones; repeated and unknown edits are harmless."""
    deleted = edits.filter(F.col("action") == "delete").select("task_id").distinct()
    done = edits.filter(F.col("action") == "complete").select("task_id").distinct().withColumn("_done", F.lit(True))
    kept = log.join(deleted, "task_id", "left_anti").join(done, "task_id", "left")
    return kept.withColumn("completed", F.col("completed") | F.coalesce(F.col("_done"), F.lit(False))).select(
        *TASK_COLUMNS)


def new_import_rows(log: DataFrame, imports: DataFrame) -> DataFrame:
    """Import rows whose dedup key is in neither the log nor an earlier import row."""
    fresh = imports.join(log.select(*DEDUP_KEY), DEDUP_KEY, "left_anti")
    return dedup_tasks(fresh, DEDUP_KEY, ["received_at", "file_id", "line_no"])


def numbered_import_rows(log: DataFrame, imports: DataFrame, first_id: DataFrame) -> DataFrame:
    """The import rows that the log lacks, numbered from ``first_id`` in arrival order."""
    new = new_import_rows(log, imports)
    return dense_ids(new, ["received_at", "file_id", "line_no"], first_id).select(*TASK_COLUMNS)


def import_merge(log: DataFrame, imports: DataFrame, first_id: DataFrame) -> DataFrame:
    """The log plus new import rows, numbered from ``first_id`` in arrival order."""
    return log.select(*TASK_COLUMNS).unionByName(numbered_import_rows(log, imports, first_id))


def refresh_log(log: DataFrame, edits: DataFrame, imports: DataFrame, requests: DataFrame,
                first_id: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new log with ``source``, status of every request) after edits, uploads and requests, in this order.

    Each step sees the log that the one before left, so a deleted task blocks
    nothing.  Ids of added rows start at ``first_id``: uploads in order of
    arrival, then requests.  Accepted requests that repeat a task are not added.
    """
    spark = log.sparkSession
    edited = write_version(apply_task_edits(log, edits), spark, "edited_log")
    uploaded = numbered_import_rows(edited, imports, first_id)
    merged = write_version(edited.withColumn("source", F.lit("log")).unionByName(
        uploaded.withColumn("source", F.lit("import"))), spark, "merged_log")
    status = write_version(admit_requests(merged, requests), spark, "request_status")
    rows = _request_rows(requests, status).join(merged.select(*DEDUP_KEY), DEDUP_KEY, "left_anti")
    following = first_id.unionByName(next_id(merged)).agg(F.max("first").alias("first"))
    added = dense_ids(dedup_tasks(rows, order="request_id"), ["request_id"], following).select(*TASK_COLUMNS)
    return merged.unionByName(added.withColumn("source", F.lit("request"))), status


OVERLAP_CHECK_SQL = """
SELECT a.task_id, a.user_id, a.date, count(b.task_id)::BIGINT AS collisions, count(b.task_id) > 0 AS collides
FROM clean a LEFT JOIN clean b
  ON a.user_id = b.user_id AND a.date = b.date AND a.task_id <> b.task_id
 AND a.start_time < b.end_time AND a.end_time > b.start_time
GROUP BY a.task_id, a.user_id, a.date
"""

APPLY_TASK_EDITS_SQL = """
SELECT task_id, user_id, date, task, start_time, end_time, time_taken, category, priority, mood, energy_level,
       focus_level, intent, difficulty, tags, notes, task_type,
       completed OR task_id IN (SELECT task_id FROM task_edits WHERE action = 'complete') AS completed
FROM clean WHERE task_id NOT IN (SELECT task_id FROM task_edits WHERE action = 'delete')
"""
