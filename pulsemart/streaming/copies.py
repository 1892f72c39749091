"""Deduplicate redelivered rows in a stream, even when a single row has many duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import timestamp_literal
from pulsemart.sources.store import Snapshot


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each ID, which must not be null. State never expires, as duplicates can arrive at any time.

    Streaming ``dropDuplicates`` has no partial aggregation and would shuffle all duplicates of a row
    to one task, so each task deduplicates its own Arrow batches first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


def filter_unseen_activities(
    activities_df: DataFrame, snapshot: Snapshot, seen_table: str
) -> DataFrame:
    """Return activities whose ID is not in ``seen_table``. Duplicates share ``synced_at``, so older stored rows are skipped."""
    min_synced_at = (
        activities_df.agg(F.min("synced_at")).first()[0]
        if seen_table in snapshot
        else None
    )
    if min_synced_at is None:
        return activities_df
    recent_df = snapshot.read(seen_table).filter(
        F.col("synced_at") >= timestamp_literal(min_synced_at)
    )
    return activities_df.join(recent_df, "activity_id", "left_anti").select(
        *activities_df.columns
    )
