import datetime
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_ROOT, "sf0.01")
SMALL = os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tasklens-test-"))
    yield session


def duck(data_dir: str):
    """A DuckDB connection with the stored tables registered as views."""
    con = duckdb.connect()
    for name in ("task_log", "task_imports", "task_requests", "task_edits", "rec_queries"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def with_clean(sql: str) -> str:
    """Prefix a query with the clean log as common table expression ``clean``."""
    from tasklens.operators.cleaning import CLEAN_TASKS_SQL

    body = sql.strip()
    if body[:4].upper() == "WITH":
        return f"WITH clean AS ({CLEAN_TASKS_SQL}),\n{body[4:]}"
    return f"WITH clean AS ({CLEAN_TASKS_SQL})\n{body}"


def _norm(v):
    import math

    import pandas as pd

    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        # dates arrive as midnight timestamps from one side and as dates from the other
        return v.date() if v.time() == datetime.time(0) else v
    if hasattr(v, "item"):
        return v.item()
    return v


def assert_same(actual, expected, key, tol=1e-9):
    """Compare a Spark DataFrame with rows from DuckDB (a pandas frame), keyed and sorted."""
    import math

    a = actual.toPandas()
    e = expected
    assert sorted(a.columns) == sorted(e.columns), (list(a.columns), list(e.columns))
    assert len(a) == len(e), (len(a), len(e))
    cols = list(a.columns)

    def rows(df):
        out = [tuple(_norm(r[c]) for c in cols) for _, r in df.iterrows()]
        ki = [cols.index(k) for k in key]
        return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in (r[i] for i in ki)))

    for ra, re_ in zip(rows(a), rows(e)):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)
