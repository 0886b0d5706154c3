import os

import pytest

from recordflow.session import build_session
from tests.helpers import get_data_dir, get_physical_plan


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request) -> str:
    """Provide the standard dataset directory and, if available, its variant with nulls and duplicates."""
    path = get_data_dir(request.param)
    if request.param == "odd" and not os.path.isdir(path):
        pytest.skip("there is no copy of the tables with odd rows")
    return path


@pytest.fixture
def short_stretches(monkeypatch):
    """Split even tiny groups into many chunks to simulate skewed groups at scale."""
    monkeypatch.setattr("recordflow.operators.ordered.STRETCH_ROWS", 3)


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that the test writes, including intermediate tables."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or get_writer(df)),
    )
    return plans
