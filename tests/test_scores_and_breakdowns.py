import pytest
from conftest import SF, assert_same, duck, with_clean

from tasklens.operators import breakdowns, scores
from tasklens.plans import jobs

CASES = [
    ("productivity_score", scores.PRODUCTIVITY_SCORE_SQL, ["user_id"]),
    ("performance_bands", scores.PERFORMANCE_BANDS_SQL, ["user_id"]),
    ("quick_stats", scores.QUICK_STATS_SQL, ["user_id"]),
    ("goal_progress", scores.GOAL_PROGRESS_SQL, ["user_id"]),
    ("overview_metrics", scores.OVERVIEW_METRICS_SQL, ["user_id"]),
    ("global_overview", scores.GLOBAL_OVERVIEW_SQL, ["score"]),
    ("category_distribution", breakdowns.CATEGORY_DISTRIBUTION_SQL, ["user_id", "category"]),
    ("priority_distribution", breakdowns.PRIORITY_DISTRIBUTION_SQL, ["user_id", "priority"]),
    ("category_time", breakdowns.CATEGORY_TIME_SQL, ["user_id", "category"]),
    ("task_statistics", breakdowns.TASK_STATISTICS_SQL, ["user_id"]),
    ("daily_time_trend", breakdowns.DAILY_TIME_TREND_SQL, ["user_id", "date"]),
    ("daily_completion_trend", breakdowns.DAILY_COMPLETION_TREND_SQL, ["user_id", "date"]),
    ("completion_status", breakdowns.COMPLETION_STATUS_SQL, ["user_id", "status"]),
    ("recent_activity", breakdowns.RECENT_ACTIVITY_SQL, ["user_id", "date"]),
    ("weekly_trend", breakdowns.WEEKLY_TREND_SQL, ["user_id", "week_start"]),
    ("mood_impact", breakdowns.MOOD_IMPACT_SQL, ["user_id", "mood"]),
    ("difficulty_profile", breakdowns.DIFFICULTY_PROFILE_SQL, ["user_id", "difficulty"]),
    ("activity_heatmap", breakdowns.ACTIVITY_HEATMAP_SQL, ["user_id", "weekday", "hour"]),
    ("priority_category_rollup", breakdowns.PRIORITY_CATEGORY_ROLLUP_SQL, ["user_id", "level", "priority", "category"]),
    ("distinct_categories", breakdowns.DISTINCT_CATEGORIES_SQL, ["user_id", "category"]),
    ("task_names", breakdowns.TASK_NAMES_SQL, ["user_id", "task"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, key):
    expected = duck(SF).execute(with_clean(sql)).df()
    assert_same(getattr(jobs, name)(spark, SF), expected, key)


def test_worked_score_example(spark):
    rows = [
        (1, 1, "2024-01-01", "a", "2024-01-01 09:00:00", 120.0, "Coding", True),
        (2, 1, "2024-01-01", "b", "2024-01-01 13:00:00", 30.0, "Meeting", True),
        (3, 1, "2024-01-02", "c", "2024-01-02 09:00:00", 60.0, "Coding", False),
        (4, 1, "2024-01-02", "d", "2024-01-02 12:00:00", 30.0, "Break", True),
    ]
    df = spark.createDataFrame(rows, "task_id long, user_id long, date string, task string, start string, "
                                     "time_taken double, category string, completed boolean")
    df = df.selectExpr("task_id", "user_id", "cast(date as date) date", "task",
                       "cast(start as timestamp_ntz) start_time", "time_taken", "category", "completed")
    got = scores.productivity_score(df).collect()[0]
    assert (got.score, got.productive_minutes, got.total_minutes, got.completion_pct) == (57.5, 120.0, 240.0, 75.0)


def test_weights_are_checked(spark):
    df = spark.range(1).selectExpr("id as user_id", "1.0 as time_taken", "true as completed", "'Coding' as category")
    with pytest.raises(ValueError):
        scores.productivity_score(df, weights=(0.8, 0.3))
