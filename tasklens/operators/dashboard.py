"""One dashboard row per person, assembled from the score, band, count and risk operators.

Every part comes from the same operator that answers it on its own, over the
same clean log, and the parts are joined on the person; each part is a
grouped aggregate, so the joins see one row per person.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklens.operators import scores, wellbeing


def user_dashboard(df: DataFrame, as_of: dt.date) -> DataFrame:
    parts = df.groupBy("user_id").agg(*scores.score_parts(), F.avg("time_taken").alias("mean_minutes"))
    p = F.col("_completed") / F.col("_rows") * 100.0
    head = parts.select(
        "user_id", *scores.score_columns(),
        (F.col("_total") / 60.0).alias("hours"), F.col("_rows").alias("tasks"), "mean_minutes", p.alias("_p"))
    head = head.withColumn("score_band", scores.score_band(F.col("score"))).withColumn(
        "completion_badge", scores.completion_badge(F.col("_p")))
    quick = scores.quick_stats(df, as_of)
    burnout = wellbeing.burnout_risk(df, as_of).select("user_id", F.col("level").alias("burnout_level"))
    return head.join(quick, "user_id").join(burnout, "user_id").select(
        "user_id", "score", "productive_minutes", "total_minutes", "completion_pct", "score_band",
        "completion_badge", "tasks_today", "completed_today", "tasks_since_monday", "tasks", "hours",
        "mean_minutes", "burnout_level")
