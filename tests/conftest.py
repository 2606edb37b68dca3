import os
from pathlib import Path

import pyarrow.dataset
import pytest
from pyspark.sql import DataFrameWriter

from tests.support.shops import awkward_shop, make_valid_shop, write_source
from tillhouse.session import get_spark

JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)
SHOP_BUILDERS = {"awkward": awkward_shop, "empty": dict}


def pytest_addoption(parser):
    parser.addoption(
        "--sources",
        default="awkward",
        help="inputs for the comparison tests, comma-separated: awkward, empty or folders of TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "source" in metafunc.fixturenames:
        metafunc.parametrize(
            "source",
            metafunc.config.getoption("sources").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_spark("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def source(request, tmp_path_factory, data_dir) -> str:
    """Return the source directory, parametrized over the inputs listed in ``--sources``."""
    if request.param in SHOP_BUILDERS:
        return write_source(
            tmp_path_factory.mktemp("source"), SHOP_BUILDERS[request.param]()
        )
    return str(data_dir / request.param)


@pytest.fixture
def sample(data_dir) -> str:
    """Return the path to a realistic dataset large enough for statistical assertions."""
    return str(data_dir / "sf0.01")


@pytest.fixture
def make_source(tmp_path_factory):
    """Return a factory that writes the valid shop data, with optional dataset overrides, to a new source directory."""
    return lambda **overrides: write_source(
        tmp_path_factory.mktemp("source"), make_valid_shop() | overrides
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def set_conf(spark):
    """Override Spark SQL settings for one test and restore them on teardown."""
    original_settings = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def written_rows(monkeypatch) -> list[tuple[str, int]]:
    """Record the directory name and row count of every table written during a test, including scratch tables."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_parquet(writer, path)
        table_dir = Path(path.removeprefix("file:"))
        writes.append((table_dir.name, pyarrow.dataset.dataset(table_dir).count_rows()))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return writes


@pytest.fixture
def many_partitions(set_conf):
    """Disable AQE partition coalescing so small inputs span multiple tasks, as large inputs would."""
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
