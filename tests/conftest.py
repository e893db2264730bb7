import os
from contextlib import ExitStack

import pytest

from brickyard.session import build_session, session_settings
from tests import awkward
from tests.builders import write_tables
from tests.support import sample_folder

# Datasets for end-to-end job tests: subdirectories of TEST_DATA_DIR, "awkward" or "empty".
SAMPLES = os.environ.get("TEST_SAMPLES", "sf0.01,odd,awkward").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Disable the C2 JIT compiler: its overhead outweighs the speedup on tables this small.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", params=SAMPLES)
def data_dir(request, spark, tmp_path_factory) -> str:
    if request.param in ("awkward", "empty"):
        tables = awkward.tables() if request.param == "awkward" else {}
        return write_tables(tmp_path_factory.mktemp(request.param), **tables)
    if request.param == "odd" and not os.path.isdir(sample_folder("odd")):
        pytest.skip("TEST_DATA_DIR has no sample with odd rows")
    return sample_folder(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))
