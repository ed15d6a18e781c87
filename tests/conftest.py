import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from eventide.session import local_session

LANDING = ["visit_lines", "reading_lines", "item_lines", "device_lines", "amount_lines", "text_lines",
           "control_lines", "relay_lines"]


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventide-test-")
    session = local_session(master="local[4]", shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="eventide-out-")


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDING:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.toPandas().itertuples(index=False)), key=repr)


def sql_rows(base_dir: str, sql: str):
    cur = duck(base_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=repr)


def assert_matches_sql(df, base_dir: str, sql: str):
    cols, expected = sql_rows(base_dir, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    missing = set(expected) - set(got)
    extra = set(got) - set(expected)
    assert not missing and not extra, (sorted(missing, key=repr)[:3], sorted(extra, key=repr)[:3])
