"""Task-log schema, defaults and declared value domains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Default "today" for every job that depends on the clock.
DEFAULT_AS_OF = dt.date(2024, 6, 30)

TASK_COLUMNS = [
    "task_id", "user_id", "date", "task", "start_time", "end_time", "time_taken",
    "category", "priority", "mood", "energy_level", "focus_level", "intent",
    "difficulty", "tags", "notes", "task_type", "completed",
]

TASK_SCHEMA = StructType([
    StructField("task_id", LongType()),
    StructField("user_id", LongType()),
    StructField("date", DateType()),
    StructField("task", StringType()),
    StructField("start_time", TimestampNTZType()),
    StructField("end_time", TimestampNTZType()),
    StructField("time_taken", DoubleType()),
    StructField("category", StringType()),
    StructField("priority", StringType()),
    StructField("mood", StringType()),
    StructField("energy_level", IntegerType()),
    StructField("focus_level", IntegerType()),
    StructField("intent", StringType()),
    StructField("difficulty", IntegerType()),
    StructField("tags", ArrayType(StringType())),
    StructField("notes", StringType()),
    StructField("task_type", StringType()),
    StructField("completed", BooleanType()),
])

# Raw uploaded CSV lines: every CSV field arrives as text.
CSV_FIELDS = [
    "date", "task", "start_time", "end_time", "time_taken", "category", "priority",
    "mood", "energy_level", "focus_level", "intent", "difficulty", "tags", "notes",
    "task_type", "completed",
]

# Columns that an uploaded file must have.
REQUIRED_FIELDS = ["task", "date", "start_time", "time_taken"]

IMPORT_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("user_id", LongType()),
        StructField("received_at", TimestampType()),
    ]
    + [StructField(c, StringType()) for c in CSV_FIELDS]
)

# Whole uploaded CSV files.
FILE_SCHEMA = StructType([
    StructField("file_id", LongType()),
    StructField("user_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("content", StringType()),
])

REQUEST_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("user_id", LongType()),
    StructField("submitted_at", TimestampType()),
    StructField("task", StringType()),
    StructField("time_taken", DoubleType()),
    StructField("date", DateType()),
    StructField("start_clock", StringType()),
    StructField("end_clock", StringType()),
    StructField("category", StringType()),
    StructField("priority", StringType()),
    StructField("mood", StringType()),
    StructField("energy_level", IntegerType()),
    StructField("focus_level", IntegerType()),
    StructField("intent", StringType()),
    StructField("difficulty", IntegerType()),
    StructField("tags", ArrayType(StringType())),
    StructField("notes", StringType()),
])

EDIT_SCHEMA = StructType([
    StructField("edit_id", LongType()),
    StructField("user_id", LongType()),
    StructField("task_id", LongType()),
    StructField("action", StringType()),
    StructField("edited_at", TimestampType()),
])

REC_QUERY_SCHEMA = StructType([
    StructField("query_id", LongType()),
    StructField("user_id", LongType()),
    StructField("context_task", StringType()),
    StructField("category_override", StringType()),
    StructField("priority_override", StringType()),
    StructField("top_n", IntegerType()),
    StructField("exclude_completed", BooleanType()),
])

TABLE_SCHEMAS = {
    "task_log": TASK_SCHEMA,
    "task_imports": IMPORT_SCHEMA,
    "task_files": FILE_SCHEMA,
    "task_requests": REQUEST_SCHEMA,
    "task_edits": EDIT_SCHEMA,
    "rec_queries": REC_QUERY_SCHEMA,
}

# Values the cleaner fills in for nulls (category deliberately stays null).
FILL_DEFAULTS = {
    "priority": "Medium",
    "mood": "😐 Neutral",
    "intent": "Complete",
    "task_type": "manual",
    "notes": "",
    "energy_level": 5,
    "focus_level": 5,
    "difficulty": 3,
}

# Declared value lists of the entry form.
PRIORITIES = ["Low", "Medium", "High"]
MOODS = ["😊 Happy", "😐 Neutral", "😞 Tired", "😤 Frustrated", "💪 Energized"]
INTENTS = ["Complete", "Learn", "Review", "Plan", "Practice", "Explore"]

# Declared numeric ranges (inclusive).
LEVEL_RANGES = {"energy_level": (1, 10), "focus_level": (1, 10), "difficulty": (1, 5)}
DURATION_RANGE = (0.0, 1440.0)

# Categories whose completed minutes count as productive.
PRODUCTIVE_CATEGORIES = ["Coding", "Academics", "Development", "Project"]
# Categories that count as rest for burnout scoring.
REST_CATEGORIES = ["Break", "Personal"]

# Weekday seasonality factors of the forecasts, Monday to Sunday.
WEEKDAY_FACTORS = [0.95, 1.05, 1.10, 1.05, 0.90, 0.60, 0.50]
