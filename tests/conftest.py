"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB helper."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from rivulet.session import build_session

TABLES = ["name_lines", "people", "locations", "ride_lines", "transactions", "site_hits",
          "ticks", "keyed_ticks", "number_lines", "seeds"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rivulet-tests-")
    session = build_session("local[8]", app_name="rivulet-tests", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": os.path.join(scratch, "wh")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(base_dir: str):
    """A DuckDB connection with one view per input table in ``base_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _naive_utc(s: pd.Series) -> pd.Series:
    s = pd.to_datetime(s)
    if getattr(s.dt, "tz", None) is not None:
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return s


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Sort rows by every column so that results compare as multisets."""
    df = df.copy()
    for c in df.columns:
        if df[c].map(lambda v: hasattr(v, "__len__") and not isinstance(v, (str, bytes))).any():
            df[c] = df[c].map(tuple)  # lists neither sort nor compare as cells
        if pd.api.types.infer_dtype(df[c], skipna=True) == "date":  # Spark's dates; DuckDB's are timestamps
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
        if pd.api.types.infer_dtype(df[c], skipna=True) == "decimal":
            df[c] = df[c].astype("float64")
        if str(df[c].dtype).startswith("datetime"):
            df[c] = _naive_utc(df[c])
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    pd.testing.assert_frame_equal(normalise(got), normalise(expected), check_dtype=False,
                                  check_exact=False, rtol=1e-12)


def rows(df) -> list[tuple]:
    """Collected rows of a Spark DataFrame as sorted tuples (nulls first)."""
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is not None, v) for v in t))
