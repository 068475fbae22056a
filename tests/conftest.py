"""Shared fixtures: one local session, the test data folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from stepwise.session import CHECKPOINT_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="stepwise-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get(CHECKPOINT_CONF, None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="stepwise-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


def duck_views(data_dir: str):
    con = duckdb.connect()
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple(("~" if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(got, want, rel=1e-9, abs_=1e-9):
    """Row multisets equal, floats compared with a tolerance."""
    got = sorted((tuple(r) for r in got), key=lambda r: (_key(r), repr(r)))
    want = sorted((tuple(r) for r in want), key=lambda r: (_key(r), repr(r)))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert close(g, w, rel, abs_), f"{g} != {w}"


def assert_matches_sql(df, con, sql, rel=1e-9, abs_=1e-9):
    res = con.execute(sql)
    want = res.fetchall()
    assert df.columns == [d[0] for d in res.description]
    assert_same_rows(df.collect(), want, rel, abs_)
