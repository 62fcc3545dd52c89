"""Prefix statistics over time points, split into minute buckets.

``prefix_stat`` answers, for every probe point, "how many reference points
(or what largest reference value) lie before me in my group?"  A plain
window over the group would put a whole busy group (one person's day) in
one task, and an interval self-join would emit every pair in the group.
Instead the work is split by minute: totals of earlier minutes come from a
small per-minute aggregate, and only points within the same minute are
ordered together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = dt.date(2000, 1, 1)


def minute_bucket(ts: Column) -> Column:
    """Minutes since 2000-01-01 of a wall-clock timestamp; increases with time."""
    return (F.datediff(F.to_date(ts), F.lit(_EPOCH)).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)).cast("long")


def prefix_stat(ref: DataFrame, probes: DataFrame, keys: list[str], strict: bool, stat: str = "count") -> DataFrame:
    """For each probe, a statistic of the reference points of its group before it.

    ``ref`` has ``keys``, ``t`` and (for ``stat='max'``) ``v``; ``probes`` has
    ``keys``, ``pid`` and ``t``.  A reference point counts when ``ref.t <
    probe.t`` (``strict``) or ``<=``.  ``stat`` is ``'count'`` or ``'max'``
    (of ``v``; null when there is none).  Returns ``pid`` and ``stat``.
    """
    value = F.lit(1).cast("long") if stat == "count" else F.col("v")
    r = ref.select(*keys, "t", value.alias("v"), minute_bucket(F.col("t")).alias("b"),
                   F.lit(None).cast("long").alias("pid"), F.lit(1).alias("is_ref"))
    p = probes.select(*keys, "t", F.lit(None).cast(r.schema["v"].dataType).alias("v"),
                      minute_bucket(F.col("t")).alias("b"), "pid", F.lit(0).alias("is_ref"))
    combine = F.sum if stat == "count" else F.max

    # totals of every earlier minute of the group
    per_bucket = r.unionByName(p).groupBy(*keys, "b").agg(combine("v").alias("bv"))
    earlier = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*keys, "b", combine("bv").over(earlier).alias("prior"))

    # points of the same minute, ordered by time; ties put probes first when strict
    tie = F.col("is_ref") if strict else F.desc("is_ref")
    within = Window.partitionBy(*keys, "b").orderBy("t", tie).rowsBetween(Window.unboundedPreceding, 0)
    running = r.unionByName(p).select(*keys, "b", "pid", "is_ref", combine("v").over(within).alias("run"))
    probed = running.filter(F.col("is_ref") == 0).join(prior, [*keys, "b"])
    if stat == "count":
        out = F.coalesce(F.col("prior"), F.lit(0)) + F.coalesce(F.col("run"), F.lit(0))
    else:
        out = F.greatest(F.col("prior"), F.col("run"))
    return probed.select("pid", out.alias(stat))
