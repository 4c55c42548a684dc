"""Shared fixtures: one local Spark session, the data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("firm_years", "watchlist", "feature_catalog", "tree_nodes")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerlens-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("ledgerlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    return v


def rows_of(df, columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def assert_same_rows(spark_df, oracle_rows, oracle_cols, key=None, digits=6, rel=1e-9):
    """Spark rows equal oracle rows as bags, doubles compared with a tolerance."""
    cols = list(spark_df.columns)
    assert cols == list(oracle_cols), f"columns differ: {cols} vs {oracle_cols}"
    got = rows_of(spark_df, cols)
    assert len(got) == len(oracle_rows), f"row counts differ: {len(got)} vs {len(oracle_rows)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in (r[i] for i in idx))

    got.sort(key=sort_key)
    exp = sorted((tuple(r) for r in oracle_rows), key=sort_key)
    for g, e in zip(got, exp):
        for name, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"{name}: {a} vs {b} in {g} / {e}"
                elif math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), f"{name}: {a} vs {b}"
                elif math.isinf(a) or math.isinf(b):
                    assert a == b, f"{name}: {a} vs {b}"
                else:
                    assert abs(a - b) <= max(1e-6, rel * max(abs(a), abs(b))), \
                        f"{name}: {a} vs {b} in {g} / {e}"
            else:
                assert a == b, f"{name}: {a!r} vs {b!r} in {g} / {e}"


def check_against_sql(spark_df, base_dir, sql, key=None):
    con = duck(base_dir)
    res = con.execute(sql)
    oracle_cols = [d[0] for d in res.description]
    rows = res.fetchall()
    assert_same_rows(spark_df, rows, oracle_cols, key=key)
