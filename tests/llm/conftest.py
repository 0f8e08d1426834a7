import pytest

from aulario.session import overridden


@pytest.fixture
def unmerged(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large tables."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with overridden(spark, settings):
        yield
