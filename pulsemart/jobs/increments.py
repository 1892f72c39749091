"""Incremental reads, so that rerunning a job on a growing source costs only as much as the new data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import timestamp_literal
from pulsemart.sources.store import Snapshot


def read_incremental(
    source_df: DataFrame,
    snapshot: Snapshot,
    table: str,
    key_columns: Sequence[str],
    time_column: str,
) -> DataFrame:
    """Return the rows of ``source_df`` at or after the earliest timestamp whose key is not yet in ``table``.

    This watermark is computed from the key and time columns alone. The filter is pushed down to the scan, so the
    payloads of earlier rows are skipped. Late-arriving rows are never missed; they only move the watermark back.
    """
    if table not in snapshot:
        return source_df
    keys_df = source_df.select(*dict.fromkeys([*key_columns, time_column])).distinct()
    watermark = (
        snapshot.not_in(table, keys_df, key_columns).agg(F.min(time_column)).first()[0]
    )
    return source_df.filter(
        F.col(time_column) >= timestamp_literal(watermark)
        if watermark
        else F.lit(False)
    )
