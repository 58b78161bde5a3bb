import os

import pytest

from cabinlens.session import build_session


def _root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", shuffle_partitions=8, app_name="cabinlens-tests")
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows data folder")
    return path


def duckdb_query(data_dir: str, sql: str):
    """Run DuckDB SQL over the folder's tables registered as views; returns a pandas frame."""
    import duckdb

    con = duckdb.connect()
    for name in ("train_raw", "test_raw", "stored_params", "model_nodes"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def assert_frames_match(spark_df, expected, key=None, digits=6):
    """Compare a Spark result with a pandas frame as multisets of rounded rows."""
    import math

    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))

    def norm(v):
        if v is None:
            return None
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            return v.tz_convert("UTC").tz_localize(None)
        if isinstance(v, float):
            if math.isnan(v):
                return None
            if v.is_integer():
                return int(v)
            return round(v, digits)
        if hasattr(v, "item"):
            return norm(v.item())
        return v

    def rows(frame):
        out = []
        for rec in frame.itertuples(index=False):
            out.append(tuple(norm(v) for v in rec))
        return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))

    g, e = rows(got), rows(expected.astype(object).where(expected.notna(), None))
    assert len(g) == len(e), (len(g), len(e))
    assert g == e
