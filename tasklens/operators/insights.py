"""Completion insights per person: which difficulty, energy level, category and
start hour go with finishing tasks, and how long tasks run.

Every insight aggregates to one row per (person, level) first; best and worst
are then ``min_by`` aggregates over those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklens.operators.rankings import _best, _rates, _worst

BY = ("user_id",)


def _best_worst(rates: DataFrame, key: str, by, *extra: str) -> DataFrame:
    return rates.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_levels"),
        _best(key, "completion_pct", *extra).alias("best"),
        _worst(key, "completion_pct", *extra).alias("worst"),
    ).filter(F.col("_levels") >= 2)


def insight_difficulty(df: DataFrame, by=BY) -> DataFrame:
    """Difficulty with the best and the worst completion percent (needs two levels)."""
    bw = _best_worst(_rates(df, "difficulty", "difficulty", by), "difficulty", by)
    return bw.select(
        *by,
        F.col("best.difficulty").alias("best_difficulty"), F.col("best.completion_pct").alias("best_pct"),
        F.col("worst.difficulty").alias("worst_difficulty"), F.col("worst.completion_pct").alias("worst_pct"),
    )


def insight_energy(df: DataFrame, by=BY) -> DataFrame:
    """Energy level with the best completion, and the drop from best to worst in percent."""
    bw = _best_worst(_rates(df, "energy_level", "energy_level", by), "energy_level", by)
    hi, lo = F.col("best.completion_pct"), F.col("worst.completion_pct")
    return bw.select(
        *by,
        F.col("best.energy_level").alias("best_energy"), hi.alias("best_pct"),
        F.when(hi != 0, (hi - lo) / hi * 100.0).alias("drop_pct"),
    )


def insight_duration(df: DataFrame, long_minutes: float = 60.0, by=BY) -> DataFrame:
    """Mean and exact median minutes; 'long' when the mean exceeds ``long_minutes``."""
    agg = df.groupBy(*by).agg(F.avg("time_taken").alias("mean_minutes"), F.median("time_taken").alias("median_minutes"))
    return agg.withColumn("kind", F.when(F.col("mean_minutes") > long_minutes, "long").otherwise("short"))


def insight_category(df: DataFrame, by=BY) -> DataFrame:
    """Best and worst category by completion, with their counts and mean minutes (needs two)."""
    rates = _rates(df.filter(F.col("category").isNotNull()), "category", "category", by)
    bw = _best_worst(rates, "category", by, "tasks", "mean_minutes")
    return bw.selectExpr(*by, "stack(2, 'best', best, 'worst', worst) as (side, s)").select(
        *by, "side", "s.category", "s.completion_pct", "s.tasks", "s.mean_minutes"
    )


def insight_time_of_day(df: DataFrame, by=BY) -> DataFrame:
    """Start hours with the best and the worst completion percent (needs two hours)."""
    bw = _best_worst(_rates(df, F.hour("start_time"), "hour", by), "hour", by)
    return bw.select(
        *by,
        F.col("best.hour").alias("best_hour"), F.col("best.completion_pct").alias("best_pct"),
        F.col("worst.hour").alias("worst_hour"), F.col("worst.completion_pct").alias("worst_pct"),
    )


def insights_report(df: DataFrame, min_rows: int = 20, by=BY) -> DataFrame:
    """All insights as (person, finding, subject, value) rows; short logs get 'need_more_data'.

    People with short logs are taken out of the few rows of each insight, so
    the log itself is never joined.
    """
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))

    def rows(frame: DataFrame, *specs) -> DataFrame:
        structs = [
            F.struct(F.lit(name).alias("finding"), subj.cast("string").alias("subject"), val.cast("double").alias("value"))
            for name, subj, val in specs
        ]
        return frame.select(*by, F.explode(F.array(*structs)).alias("f")).select(*by, "f.*")

    null = F.lit(None)
    parts = [
        rows(insight_difficulty(df, by),
             ("best_difficulty", F.col("best_difficulty"), F.col("best_pct")),
             ("worst_difficulty", F.col("worst_difficulty"), F.col("worst_pct"))),
        rows(insight_energy(df, by),
             ("best_energy", F.col("best_energy"), F.col("best_pct")),
             ("energy_drop", null, F.col("drop_pct"))),
        rows(insight_duration(df, by=by),
             ("mean_minutes", null, F.col("mean_minutes")),
             ("median_minutes", null, F.col("median_minutes")),
             ("duration_kind", F.col("kind"), null)),
        rows(insight_category(df, by).groupBy(*by).pivot("side", ["best", "worst"]).agg(
                 F.first(F.struct("category", "completion_pct")))
             .select(*by, F.col("best.category").alias("bc"), F.col("best.completion_pct").alias("bp"),
                     F.col("worst.category").alias("wc"), F.col("worst.completion_pct").alias("wp")),
             ("best_category", F.col("bc"), F.col("bp")),
             ("worst_category", F.col("wc"), F.col("wp"))),
        rows(insight_time_of_day(df, by),
             ("best_hour", F.col("best_hour"), F.col("best_pct")),
             ("worst_hour", F.col("worst_hour"), F.col("worst_pct"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    short = sizes.filter(F.col("_n") < min_rows).select(
        *by, F.lit("need_more_data").alias("finding"), F.lit(None).cast("string").alias("subject"),
        F.lit(None).cast("double").alias("value"))
    return out.join(sizes.filter(F.col("_n") >= min_rows).select(*by), list(by), "left_semi").unionByName(short)


def _rates_sql(key: str, where: str = "TRUE") -> str:
    return (
        f"SELECT user_id, {key} AS k, count(*) AS n, "
        f"(count(*) FILTER (WHERE completed))::DOUBLE / count(*) * 100.0 AS pct, avg(time_taken) AS mm "
        f"FROM clean WHERE {where} GROUP BY ALL"
    )


INSIGHT_DIFFICULTY_SQL = f"""
SELECT user_id, arg_min(k, (-pct, k)) AS best_difficulty, max(pct) AS best_pct,
       arg_min(k, (pct, k)) AS worst_difficulty, min(pct) AS worst_pct
FROM ({_rates_sql('difficulty')}) a GROUP BY user_id HAVING count(*) >= 2
"""

INSIGHT_ENERGY_SQL = f"""
SELECT user_id, arg_min(k, (-pct, k)) AS best_energy, max(pct) AS best_pct,
       CASE WHEN max(pct) <> 0 THEN (max(pct) - min(pct)) / max(pct) * 100.0 END AS drop_pct
FROM ({_rates_sql('energy_level')}) a GROUP BY user_id HAVING count(*) >= 2
"""

INSIGHT_DURATION_SQL = """
SELECT user_id, avg(time_taken) AS mean_minutes, quantile_cont(time_taken, 0.5) AS median_minutes,
       CASE WHEN avg(time_taken) > 60 THEN 'long' ELSE 'short' END AS kind
FROM clean GROUP BY user_id
"""

INSIGHT_CATEGORY_SQL = f"""
WITH r AS ({_rates_sql('category', 'category IS NOT NULL')}),
b AS (SELECT user_id, arg_min(k, (-pct, k)) AS bk, arg_min(k, (pct, k)) AS wk FROM r GROUP BY user_id
      HAVING count(*) >= 2)
SELECT r.user_id, 'best' AS side, r.k AS category, r.pct AS completion_pct, r.n::BIGINT AS tasks,
       r.mm AS mean_minutes FROM r JOIN b ON r.user_id = b.user_id AND r.k = b.bk
UNION ALL
SELECT r.user_id, 'worst', r.k, r.pct, r.n::BIGINT, r.mm FROM r JOIN b ON r.user_id = b.user_id AND r.k = b.wk
"""

INSIGHT_TIME_OF_DAY_SQL = f"""
SELECT user_id, arg_min(k, (-pct, k))::INTEGER AS best_hour, max(pct) AS best_pct,
       arg_min(k, (pct, k))::INTEGER AS worst_hour, min(pct) AS worst_pct
FROM ({_rates_sql('hour(start_time)')}) a GROUP BY user_id HAVING count(*) >= 2
"""
