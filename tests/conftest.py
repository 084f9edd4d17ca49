"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with NULLs and repeated rows and keys).
"""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import SparkSession

from churnlab.spec import months_between


MONTHS = months_between(202001, 202109)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.local.dir", f"{scratch}/local")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="session")
def planted_dir(spark, tmp_path_factory):
    """A panel made up for the tests: activity falls in the two months before a
    customer leaves, and a few customers leave every month."""
    rng = random.Random(11)
    rows = []
    for e in range(600):
        cid = 100000000 + e
        start = rng.randrange(0, 6)
        stop = len(MONTHS) if rng.random() < 0.7 else rng.randrange(start + 3, len(MONTHS))
        for i in range(start, stop):
            leaving = stop < len(MONTHS) and i >= stop - 2
            ctrx = rng.randrange(0, 5) if leaving else rng.randrange(20, 60)
            rows.append((cid, MONTHS[i], ctrx, float(rng.randrange(0, 100000)), rng.randrange(18, 80)))
    df = spark.createDataFrame(rows, "numero_de_cliente long, foto_mes int, ctrx_quarter int, mpayroll double, cliente_edad int")
    path = str(tmp_path_factory.mktemp("planted"))
    df.write.parquet(f"{path}/snapshots.parquet")
    return path
