import os
from pathlib import Path

import pytest

from tests.support import PLANS
from tests.tables import EdgeCaseRows, write_tables
from vicinage.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to catch timestamp logic that depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories: two sample scale factors and three synthetic datasets."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(samples_dir / "sf0.01"),
        "small_sample": str(samples_dir / "sf0.001"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **EdgeCaseRows(400).tables()
        ),
        "one_row": write_tables(
            tmp_path_factory.mktemp("one_row"), **EdgeCaseRows(1, 0).tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=PLANS)
def search_plan(request, spark):
    """Run the test once for each neighbour search plan."""
    with session_settings(spark, PLANS[request.param]):
        yield request.param
