"""Spark configuration and query plan capture fixtures for the corpus operator tests."""

import pytest

from pulsemart.llm import frames


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Use few shuffle partitions: the inputs are tiny but should still span multiple tasks."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("setting")("spark.sql.shuffle.partitions", "3")


@pytest.fixture
def staged_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate table written during the test."""
    plans, original_write = [], frames.written

    def capture_plan_and_write(df, purpose, **options):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(df, purpose, **options)

    monkeypatch.setattr(frames, "written", capture_plan_and_write)
    return plans
