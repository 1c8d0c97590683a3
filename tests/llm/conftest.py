import pytest

from harvestlens.session import MAX_GROUP_ROWS


@pytest.fixture
def narrow_lanes(spark):
    """Force skew handling by treating any group of more than two rows as too large for one task."""
    spark.conf.set(MAX_GROUP_ROWS, "2")
    yield
    spark.conf.unset(MAX_GROUP_ROWS)
