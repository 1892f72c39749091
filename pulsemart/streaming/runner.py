"""Write streams to a store with exactly-once semantics."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pulsemart.sources.folders import Folder, join_path
from pulsemart.sources.store import Commit, Store

_NO_BATCH_ID = -1

logger = logging.getLogger(__name__)


def run_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[DataFrame, Commit], object],
    mode: str = "append",
) -> None:
    """Process all data that arrived since the last run, with one commit per micro-batch, and then stop.

    The checkpoint is kept in the store. Spark replays any batch it has not recorded as complete.
    Each commit records its batch ID, so replaying an already committed batch writes nothing.
    """
    batch_id_key = f"last batch of {name}"
    checkpoint_dir = join_path(store.root, "checkpoints", name)
    if (
        batch_id_key in store.snapshot().notes
        and not Folder(store.spark, checkpoint_dir).exists()
    ):
        raise FileNotFoundError(
            f"Without {checkpoint_dir}, new batches would pass for repeats. Start in a new store."
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.commit() as commit:
            apply_batch(batch_df, commit)
            commit.notes[batch_id_key] = batch_id

    def commit_batch_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.snapshot().notes.get(batch_id_key, _NO_BATCH_ID):
            commit_batch(batch_df, batch_id)
        else:
            # Stateful operators save their state only when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(commit_batch_if_new)
        .trigger(availableNow=True)
    )
    writer.option("checkpointLocation", checkpoint_dir).start().awaitTermination()
    if batch_id_key not in store.snapshot().notes:
        logger.warning("Nothing has arrived yet for %s; its tables are empty", name)
        commit_batch(store.spark.createDataFrame([], stream_df.schema), _NO_BATCH_ID)


def run_in_arrival_order(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_arrivals: Callable[[DataFrame, Commit], object],
) -> None:
    """Like ``run_stream``, but for order-dependent processing, since file age does not reflect row order.

    Micro-batches are buffered in an inbox table. Once all available data is buffered, ``process_arrivals``
    receives it as a single batch, in the same commit that drops the inbox. The result is therefore
    independent of batch sizes and interruptions.
    """
    inbox_table = f"{name}_inbox"
    run_stream(
        stream_df,
        store,
        name,
        lambda batch_df, commit: commit.append(inbox_table, batch_df),
    )
    if inbox_table in store.snapshot():
        with store.commit() as commit:
            process_arrivals(commit.read(inbox_table), commit)
            commit.drop(inbox_table)


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, store: Store, table_name: str, key: Sequence[str]
) -> None:
    """Keep a table in sync with a streaming aggregate by upserting only the rows changed in each micro-batch."""
    run_stream(
        aggregate_df,
        store,
        table_name,
        lambda updates_df, commit: commit.upsert(table_name, updates_df, key),
        mode="update",
    )
