"""Shared fixtures: a local Spark session in UTC and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``
(and, when present, ``odd``: a small copy of the tables with NULLs, repeated
rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

REPO = Path(__file__).resolve().parent.parent


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir: Path) -> str:
    path = data_dir / "odd"
    if not path.exists():
        pytest.skip("no odd tables")
    return str(path)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Python workers import the package from the repository.
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(REPO), os.environ.get("PYTHONPATH")]))
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("receiptlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
