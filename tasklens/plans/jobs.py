"""Jobs over the stored tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  The clean log is the same plan in
every job (``clean_log``), so Catalyst prunes the columns a job does not use
and pushes its date filters through the cleaning window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklens.operators import (
    breakdowns, cleaning, features, filters, forecast, history, insights, rankings, recommend, schedule, scores, series,
    dashboard, models, sketches, wellbeing,
)
from tasklens.sources import csv_io, imports, model_store, uploads
from tasklens.schema import DEFAULT_AS_OF
from tasklens.sources.tables import new_version_path, read_table, write_version

AS_OF = DEFAULT_AS_OF


def task_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_log")


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_tasks(task_log(spark, data_dir))


def written_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log written once to the shared folder, for jobs that read it in several branches."""
    return write_version(clean_log(spark, data_dir), spark, "clean_tasks")


# -- cleaning and quality ----------------------------------------------------

def clean_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stored log and write it as a new table version (never over the input)."""
    return write_version(clean_log(spark, data_dir), spark, "clean_tasks")


def cleaning_audit(spark, data_dir):
    return cleaning.cleaning_audit(task_log(spark, data_dir))


def quality_report(spark, data_dir):
    return cleaning.quality_report(task_log(spark, data_dir))


def domain_violations(spark, data_dir):
    return cleaning.domain_violations(task_log(spark, data_dir))


# -- scores ----------------------------------------------------------------

def productivity_score(spark, data_dir):
    return scores.productivity_score(clean_log(spark, data_dir))


def performance_bands(spark, data_dir):
    return scores.performance_bands(clean_log(spark, data_dir))


def quick_stats(spark, data_dir):
    return scores.quick_stats(clean_log(spark, data_dir), AS_OF)


def goal_progress(spark, data_dir):
    return scores.goal_progress(clean_log(spark, data_dir), AS_OF)


def overview_metrics(spark, data_dir):
    return scores.overview_metrics(clean_log(spark, data_dir))


def global_overview(spark, data_dir):
    return scores.global_overview(clean_log(spark, data_dir))


# -- breakdowns --------------------------------------------------------------

def category_distribution(spark, data_dir):
    return breakdowns.category_distribution(clean_log(spark, data_dir))


def priority_distribution(spark, data_dir):
    return breakdowns.priority_distribution(clean_log(spark, data_dir))


def category_time(spark, data_dir):
    return breakdowns.category_time(clean_log(spark, data_dir))


def category_time_trend(spark, data_dir):
    return breakdowns.category_time_trend(clean_log(spark, data_dir))


def task_statistics(spark, data_dir):
    return breakdowns.task_statistics(clean_log(spark, data_dir))


def daily_time_trend(spark, data_dir):
    return breakdowns.daily_time_trend(clean_log(spark, data_dir))


def daily_completion_trend(spark, data_dir):
    return breakdowns.daily_completion_trend(clean_log(spark, data_dir))


def completion_status(spark, data_dir):
    return breakdowns.completion_status(clean_log(spark, data_dir))


def recent_activity(spark, data_dir):
    return breakdowns.recent_activity(clean_log(spark, data_dir), AS_OF)


def date_components(spark, data_dir):
    return breakdowns.date_components(clean_log(spark, data_dir))


def context_switches(spark, data_dir):
    return history.context_switches(clean_log(spark, data_dir))


def weekly_review(spark, data_dir):
    return history.weekly_review(written_clean_log(spark, data_dir))


def weekly_trend(spark, data_dir):
    return breakdowns.weekly_trend(clean_log(spark, data_dir))


def mood_impact(spark, data_dir):
    return breakdowns.mood_impact(clean_log(spark, data_dir))


def difficulty_profile(spark, data_dir):
    return breakdowns.difficulty_profile(clean_log(spark, data_dir))


def activity_heatmap(spark, data_dir):
    return breakdowns.activity_heatmap(clean_log(spark, data_dir))


def priority_category_rollup(spark, data_dir):
    return breakdowns.priority_category_rollup(clean_log(spark, data_dir))


def distinct_categories(spark, data_dir):
    return breakdowns.distinct_categories(clean_log(spark, data_dir))


def task_names(spark, data_dir):
    return breakdowns.task_names(clean_log(spark, data_dir))


# -- filters -----------------------------------------------------------------

def filter_date_range(spark, data_dir):
    return filters.filter_date_range(clean_log(spark, data_dir), None, AS_OF).select("task_id", "user_id", "date")


def filter_days_back(spark, data_dir):
    return filters.filter_days_back(clean_log(spark, data_dir), AS_OF, 7).select("task_id", "user_id", "date")


def filter_recent(spark, data_dir):
    now = dt.datetime.combine(AS_OF, dt.time(12, 0))
    return filters.filter_recent(clean_log(spark, data_dir), now, 7).select("task_id", "user_id", "date")


def filter_facets(spark, data_dir):
    """The dashboard facet filter with last 30 days, High priority, pending tasks."""
    out = filters.filter_facets(clean_log(spark, data_dir), AS_OF, period_days=30, priority="High", status="pending")
    return out.select("task_id", "user_id", "matched", "total")


def pending_today(spark, data_dir):
    return filters.pending_today(clean_log(spark, data_dir), AS_OF)


def focus_energy_points(spark, data_dir):
    return filters.focus_energy_points(clean_log(spark, data_dir))


# -- rankings and insights ----------------------------------------------------

def recent_tasks(spark, data_dir):
    return rankings.recent_tasks(clean_log(spark, data_dir))


def best_category(spark, data_dir):
    return rankings.best_category(clean_log(spark, data_dir))


def busiest_hour(spark, data_dir):
    return rankings.busiest_hour(clean_log(spark, data_dir))


def busiest_date(spark, data_dir):
    return rankings.busiest_date(clean_log(spark, data_dir))


def best_mood(spark, data_dir):
    return rankings.best_mood(clean_log(spark, data_dir))


def heatmap_peaks(spark, data_dir):
    return rankings.heatmap_peaks(clean_log(spark, data_dir))


def insight_difficulty(spark, data_dir):
    return insights.insight_difficulty(clean_log(spark, data_dir))


def insight_energy(spark, data_dir):
    return insights.insight_energy(clean_log(spark, data_dir))


def insight_duration(spark, data_dir):
    return insights.insight_duration(clean_log(spark, data_dir))


def insight_category(spark, data_dir):
    return insights.insight_category(clean_log(spark, data_dir))


def insight_time_of_day(spark, data_dir):
    return insights.insight_time_of_day(clean_log(spark, data_dir))


def insights_report(spark, data_dir):
    return insights.insights_report(clean_log(spark, data_dir))


# -- wellbeing ---------------------------------------------------------------

def peak_hours(spark, data_dir):
    return wellbeing.peak_hours(clean_log(spark, data_dir))


def weekly_summary(spark, data_dir):
    return wellbeing.weekly_summary(clean_log(spark, data_dir), AS_OF)


def burnout_risk(spark, data_dir):
    return wellbeing.burnout_risk(clean_log(spark, data_dir), AS_OF)


def burnout_spells(spark, data_dir):
    return history.burnout_spells(clean_log(spark, data_dir), AS_OF)


def workload_advice(spark, data_dir):
    return wellbeing.workload_advice(clean_log(spark, data_dir), AS_OF)


def unlogged_days(spark, data_dir):
    return wellbeing.unlogged_days(clean_log(spark, data_dir), AS_OF)


# -- series and forecasts ----------------------------------------------------

def daily_series(spark, data_dir):
    return series.daily_series(clean_log(spark, data_dir))


def weekly_series(spark, data_dir):
    return series.weekly_series(clean_log(spark, data_dir))


def rolling_mean(spark, data_dir):
    return series.rolling_mean(series.metric_series(clean_log(spark, data_dir), "minutes"), 7)


def exp_smoothing(spark, data_dir):
    return series.exp_smoothing(series.metric_series(clean_log(spark, data_dir), "minutes"), 0.3)


def forecast_moving_average(spark, data_dir):
    return forecast.forecast(series.metric_series(clean_log(spark, data_dir), "tasks"), "moving_average", 7, window=7)


def forecast_exp_smoothing(spark, data_dir):
    return forecast.forecast(series.metric_series(clean_log(spark, data_dir), "minutes"), "exp_smoothing", 7, alpha=0.3)


def forecast_workload(spark, data_dir):
    return forecast.dashboard_forecast("workload_hours", series.metric_series(clean_log(spark, data_dir), "minutes"))


def forecast_productivity(spark, data_dir):
    daily = series.daily_aggregate(clean_log(spark, data_dir))
    return forecast.dashboard_forecast("productivity", forecast.productivity_series(daily))


def forecast_task_count(spark, data_dir):
    return forecast.dashboard_forecast("tasks", series.metric_series(clean_log(spark, data_dir), "tasks"))


def forecast_completion_rate(spark, data_dir):
    return forecast.dashboard_forecast(
        "completion_rate", series.metric_series(clean_log(spark, data_dir), "completion_pct"))


def _panel(spark, data_dir, seed=None):
    """The forecast panel over a daily aggregate written once and shared by all four metrics."""
    daily = write_version(series.daily_aggregate(clean_log(spark, data_dir)), spark, "daily_aggregate")
    return forecast.forecast_panel(None, daily=daily, seed=seed)


def forecast_panel(spark, data_dir):
    """History and forecasts of the four dashboard metrics, written as a table.

    The daily aggregate is written once and read back, so the four metric
    branches share it instead of each re-reading and re-cleaning the log.
    """
    return write_version(_panel(spark, data_dir), spark, "forecast_panel").drop("step")


def forecast_summary(spark, data_dir):
    return forecast.forecast_summary(_panel(spark, data_dir))


def forecast_insights(spark, data_dir):
    return forecast.forecast_insights(forecast.forecast_summary(_panel(spark, data_dir)))


def forecast_advice(spark, data_dir):
    return forecast.forecast_advice(forecast.forecast_summary(_panel(spark, data_dir)))


def forecast_bands(spark, data_dir):
    return forecast.forecast_bands(_panel(spark, data_dir))


def forecast_trend_line(spark, data_dir):
    return forecast.forecast_trend_line(_panel(spark, data_dir))


def forecast_outlook(spark, data_dir):
    return forecast.forecast_outlook(_panel(spark, data_dir))


def forecast_accuracy(spark, data_dir):
    """Errors of both forecast methods on each person's last seven logged days."""
    daily = write_version(series.daily_aggregate(clean_log(spark, data_dir)), spark, "daily_aggregate")
    return forecast.forecast_accuracy(daily)


def forecast_with_noise(spark, data_dir, seed: int = 42):
    """The dashboard forecasts with seeded noise; the same seed gives the same values."""
    panel = _panel(spark, data_dir, seed=seed)
    return panel.filter("kind = 'forecast'").select("user_id", "metric", "step", "date", "value")


# -- schedule, edits and imports ------------------------------------------------

def overlap_check(spark, data_dir):
    log = clean_log(spark, data_dir).select("task_id", "user_id", "date", "start_time", "end_time")
    return schedule.overlap_check(write_version(log, spark, "task_intervals"))


def add_tasks(spark, data_dir):
    """Admit the submitted requests in order and write the new log version with the accepted rows."""
    log = written_clean_log(spark, data_dir)
    requests = read_table(spark, data_dir, "task_requests")
    status = write_version(schedule.admit_requests(log, requests), spark, "request_status")
    new_log = log.unionByName(schedule.accepted_rows(requests, status, task_log(spark, data_dir)))
    write_version(new_log, spark, "task_log")
    return status


def suggest_free_slots(spark, data_dir):
    """Offer the next free time of the day for every request that collides."""
    log, requests = written_clean_log(spark, data_dir), read_table(spark, data_dir, "task_requests")
    status = write_version(schedule.admit_requests(log, requests), spark, "request_status")
    return schedule.suggest_free_slots(log, requests, status)


def busy_time(spark, data_dir):
    return schedule.busy_time(clean_log(spark, data_dir))


def apply_task_edits(spark, data_dir):
    """Apply completion marks and deletions; the edited log is written as a new version."""
    edits = read_table(spark, data_dir, "task_edits")
    return write_version(schedule.apply_task_edits(clean_log(spark, data_dir), edits), spark, "task_log")


def _ingest(spark, data_dir, per_file=False):
    return imports.ingest_task_files(read_table(spark, data_dir, "task_imports"), per_file)


def ingest_task_files(spark, data_dir):
    """Parse uploaded lines; clean rows and quarantined lines are written as tables."""
    clean, quarantine = _ingest(spark, data_dir)
    write_version(quarantine, spark, "import_quarantine")
    return write_version(clean, spark, "import_rows").drop("received_at")


def load_task_files(spark, data_dir):
    """Load whole CSV files by their header names.

    Clean rows, quarantined records and the files that lack a required column
    are written as tables.
    """
    records = write_version(uploads.file_records(read_table(spark, data_dir, "task_files")), spark, "file_records")
    rejected = records.select("file_id", F.explode("missing").alias("missing_column"))
    write_version(rejected, spark, "rejected_files")
    clean, quarantine = imports.ingest_task_files(records.filter("missing IS NULL"))
    write_version(quarantine.withColumnRenamed("line_no", "record_no"), spark, "file_quarantine")
    return write_version(clean.withColumnRenamed("line_no", "record_no"), spark, "file_rows").drop("received_at")


def validate_files(spark, data_dir):
    return imports.validate_files(read_table(spark, data_dir, "task_imports"))


def import_preview(spark, data_dir):
    return imports.import_preview(read_table(spark, data_dir, "task_imports"))


def import_merge(spark, data_dir):
    """Merge clean import rows into the clean log and write the merged log as a new version."""
    clean_rows, _ = _ingest(spark, data_dir)
    first = schedule.next_id(task_log(spark, data_dir))
    merged = schedule.import_merge(clean_log(spark, data_dir), clean_rows, first)
    return write_version(merged, spark, "task_log")


def refresh_log(spark, data_dir):
    """Apply edits, merge uploads and admit requests in one run; the result is a new log version.

    Rejected requests and quarantined upload lines are written as tables.
    """
    clean_rows, quarantine = _ingest(spark, data_dir)
    write_version(quarantine, spark, "import_quarantine")
    edits, requests = (read_table(spark, data_dir, t) for t in ("task_edits", "task_requests"))
    log, status = schedule.refresh_log(
        clean_log(spark, data_dir), edits, clean_rows, requests, schedule.next_id(task_log(spark, data_dir)))
    write_version(status.filter("status != 'accepted'"), spark, "rejected_requests")
    return write_version(log, spark, "task_log")


# -- features and recommendations ------------------------------------------------

def _docs(log):
    return log.select("user_id", "task_id", features.combined_text(log).alias("text"))


def label_dictionary(spark, data_dir):
    return features.label_dictionary(clean_log(spark, data_dir))


def label_encode(spark, data_dir):
    log = clean_log(spark, data_dir)
    enc = features.label_encode(log, features.label_dictionary(log))
    return enc.select("task_id", *[f"{c}_encoded" for c in features.CATEGORICALS])


def combined_text(spark, data_dir):
    return _docs(clean_log(spark, data_dir))


def tfidf_vocabulary(spark, data_dir):
    docs = write_version(_docs(clean_log(spark, data_dir)), spark, "task_texts")
    return features.tfidf_vocabulary(docs, min_df=2)


def tfidf_vectors(spark, data_dir):
    docs = write_version(_docs(clean_log(spark, data_dir)), spark, "task_texts")
    return features.tfidf_vectors(docs, min_df=2)


def feature_matrix(spark, data_dir):
    columns = ["task_id", "task", "tags", "notes", *features.CATEGORICALS, *features.LEVELS]
    log = write_version(clean_log(spark, data_dir).select(*columns), spark, "feature_log")
    return features.feature_matrix(log, features.label_dictionary(log))


def model_features(spark, data_dir):
    log = clean_log(spark, data_dir)
    return features.model_features(log, features.label_dictionary(log))


def impute_features(spark, data_dir):
    return features.impute_features(clean_log(spark, data_dir))


def similarity_features(spark, data_dir):
    return features.similarity_features(written_clean_log(spark, data_dir))


def recommendation_context(spark, data_dir):
    return recommend.recommendation_context(clean_log(spark, data_dir), read_table(spark, data_dir, "rec_queries"))


def recommend_tasks(spark, data_dir):
    return recommend.recommend_tasks(written_clean_log(spark, data_dir), read_table(spark, data_dir, "rec_queries"))


def recommendation_reasons(spark, data_dir):
    log = written_clean_log(spark, data_dir)
    queries = read_table(spark, data_dir, "rec_queries")
    return recommend.recommendation_reasons(log, queries, recommend.recommend_tasks(log, queries))


# -- models --------------------------------------------------------------------

def _completion(spark, data_dir):
    columns = ["task_id", "date", "start_time", "time_taken", *features.CATEGORICALS, *features.LEVELS, "completed"]
    log = write_version(clean_log(spark, data_dir).select(*columns), spark, "completion_log")
    dictionary = write_version(features.label_dictionary(log), spark, "label_dictionary")
    feats = write_version(features.model_features(log, dictionary), spark, "model_features")
    return model_store.fitted("completion_model", feats, dictionary, models.train_completion)


def _duration(spark, data_dir):
    columns = ["task_id", *features.CATEGORICALS, "difficulty", "time_taken"]
    log = write_version(clean_log(spark, data_dir).select(*columns), spark, "duration_log")
    dictionary = write_version(features.label_dictionary(log), spark, "label_dictionary")
    feats = write_version(models.duration_features(log, dictionary), spark, "duration_features")
    return model_store.fitted("duration_model", feats, dictionary, models.train_duration)


def _no_rows(spark, schema):
    return spark.createDataFrame([], schema)


def train_completion_model(spark, data_dir):
    """Train the completion forest, store it with its dictionary, and report held-out accuracy."""
    model, metrics = _completion(spark, data_dir)[:2]
    if model is None:
        return _no_rows(spark, "rows_train long, rows_test long, accuracy double, majority_share double")
    return metrics


def train_duration_model(spark, data_dir):
    """Train the duration forest, store it with its dictionary, and report held-out MAE."""
    model, metrics = _duration(spark, data_dir)[:2]
    if model is None:
        return _no_rows(spark, "rows_train long, rows_test long, mae double, baseline_mae double")
    return metrics


def predict_completion(spark, data_dir):
    """Completion chances of the requests, by the model stored for this log, or a new one."""
    model, _, dictionary = _completion(spark, data_dir)
    return models.predict_completion(model, read_table(spark, data_dir, "task_requests"), dictionary)


def predict_duration(spark, data_dir):
    """Minutes that the requests will take, by the model stored for this log, or a new one."""
    model, _, dictionary = _duration(spark, data_dir)
    return models.predict_duration(model, read_table(spark, data_dir, "task_requests"), dictionary)


# -- sketches, dashboard and export ----------------------------------------------

def approx_duration_quantiles(spark, data_dir):
    return sketches.approx_duration_quantiles(clean_log(spark, data_dir))


def approx_distinct_tasks(spark, data_dir):
    return sketches.approx_distinct_tasks(clean_log(spark, data_dir))


def user_dashboard(spark, data_dir, as_of=AS_OF):
    """Dashboard table stamped with ``as_of``: the log is cleaned once and every figure reads that copy."""
    log = written_clean_log(spark, data_dir)
    board = dashboard.user_dashboard(log, as_of)
    return write_version(board, spark, "user_dashboard", stamp=as_of.strftime("%Y%m%d"))


def export_snapshot(spark, data_dir, as_of=AS_OF):
    """Export the clean log as header CSV into a folder named for ``as_of`` (yyyyMMdd).

    The log is cleaned once; the files and the returned rows both read that copy.
    """
    log = written_clean_log(spark, data_dir)
    folder = new_version_path(spark, "exports") + "/tasks_" + as_of.strftime("%Y%m%d")
    csv_io.write_task_csv(log, folder)
    return csv_io.as_text(log)
