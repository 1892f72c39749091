"""Default dates and output location for plans."""

from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from pulsemart.sources.folders import new_scratch_path
from pulsemart.sources.store import Store

# Plans never read the system clock, which keeps their results reproducible. These defaults match the
# date range of the sample tables: their first day and their last sync, in UTC.
FIRST_DAY = date(2024, 4, 1)
NOW = datetime(2025, 6, 20, 22)
AS_OF = NOW.date()


def get_past_week_range(as_of: date) -> tuple[date, date]:
    """Return the past week as the service defines it: from seven days before ``as_of`` through ``as_of``."""
    return as_of - timedelta(weeks=1), as_of


def get_output_store(spark: SparkSession, out_dir: str | None) -> Store:
    """Return the store at ``out_dir``, or a new one in the shared scratch space if no directory is given."""
    return Store(spark, out_dir or new_scratch_path(spark, "output"))
