import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from webstrata.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers need to import the fake transports from this package.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [str(Path(__file__).parents[1]), os.getenv("PYTHONPATH")])
    )
    session = (
        session_builder("webstrata-tests")
        .master("local[*]")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Results must not depend on the session time zone, so test with an unusual one.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory):
    """Map dataset names to table directories: sample crawls, edge-case data and empty tables."""
    return {
        "sample": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
