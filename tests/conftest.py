"""Shared fixtures: one local session, the test-data folders and a DuckDB helper."""

from __future__ import annotations

import io
import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from vitrine.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="vitrine-test-")
    session = build_session("vitrine-tests", master="local[*]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.checkpoint.dir": checkpoints,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


def data_dir(scale: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under ``TEST_DATA_DIR``."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"{path} does not exist")
    return path


def frame(spark, csv_text: str, ddl: str):
    """A DataFrame from inline CSV (empty field = null) with the given DDL schema."""
    fields = [f.strip().split(" ", 1) for f in ddl.split(",")]
    pdf = pd.read_csv(io.StringIO(csv_text.strip()), dtype=str, keep_default_na=False)
    rows = []
    for rec in pdf.itertuples(index=False):
        row = []
        for (name, typ), value in zip(fields, rec):
            if value == "":
                row.append(None)
            elif typ in ("bigint", "int"):
                row.append(int(value))
            elif typ == "double":
                row.append(float(value))
            elif typ.startswith("timestamp"):
                row.append(pd.Timestamp(value).to_pydatetime())
            else:
                row.append(value)
        rows.append(tuple(row))
    return spark.createDataFrame(rows, ddl)


def rows_of(df, order=None) -> list[tuple]:
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is None, v if v is not None else 0) for v in t)) if order is None else out


def same_value(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    return a == b


def assert_rows(actual: list[tuple], expected: list[tuple], tol=1e-6):
    assert len(actual) == len(expected), (actual, expected)
    for got, want in zip(actual, expected):
        assert len(got) == len(want), (got, want)
        assert all(same_value(g, w, tol) for g, w in zip(got, want)), (got, want)
