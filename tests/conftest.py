import os
from pathlib import Path

import pytest

from spendmart.session import build_session
from spendmart.storage.warehouse import Warehouse
from tests.support import awkward


def pytest_generate_tests(metafunc):
    """Parametrize end-to-end tests over TEST_DATA_SETS: "awkward[:seed]", "empty" or a folder in TEST_DATA_DIR."""
    if "data_dir" in metafunc.fixturenames:
        datasets = os.environ.get("TEST_DATA_SETS", "awkward").split(",")
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    name, _, seed = request.param.partition(":")
    folder = tmp_path_factory.mktemp(name)
    if name == "awkward":
        awkward.write_edge_case_tables(folder, int(seed or 1))
    elif name == "empty":
        awkward.write_empty_tables(folder)
    else:
        folder = Path(os.environ["TEST_DATA_DIR"], name)
    return str(folder)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset that is large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        # On small test data, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving exposes any expression that treats a wall-clock time as an instant.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so that small inputs span several tasks, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
