import pytest
from hypothesis import settings

from recordflow.session import spark_settings

# Disable deadlines because lazy imports inflate the first example's run time.
settings.register_profile("unhurried", deadline=None)
settings.load_profile("unhurried")


@pytest.fixture
def no_automatic_broadcasts(spark):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def small_portions(spark, monkeypatch):
    """Force every shard to read its rows in small batches, as it does for a hot key present in every block."""
    monkeypatch.setattr("recordflow.llm.arrays.PORTION_BYTES", 1)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.fixture
def at_scale(monkeypatch, no_automatic_broadcasts):
    """Lower all size thresholds so that a small corpus is partitioned and shuffled like a large one."""
    monkeypatch.setattr("recordflow.llm.frames.BROADCAST_BYTES", -1)
    monkeypatch.setattr("recordflow.llm.blocks.BLOCK_BYTES", 3000)
    monkeypatch.setattr("recordflow.llm.mixing.STRETCH_ROWS", 4)
    monkeypatch.setattr("recordflow.llm.jaccard.GROUP_SETS", 6)
    monkeypatch.setattr("recordflow.llm.neighbours.CELL_COMPONENTS", 64 * 100)
    monkeypatch.setattr("recordflow.llm.counting.PARCEL_ROWS", 8)
    monkeypatch.setattr("recordflow.llm.counting.REQUEST_BYTES", 20_000)
