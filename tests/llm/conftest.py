import pytest

from closebell.operators.skew import ROWS_PER_TASK_SETTING


@pytest.fixture
def small_tasks(spark):
    """Treat keys with a few dozen rows as skewed and disable automatic broadcast joins."""
    settings = {
        ROWS_PER_TASK_SETTING: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
