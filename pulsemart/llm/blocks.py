"""Count and score a corpus against a lookup table that is too large to broadcast.

A model scores *units* of text, such as words or bytes in context. Joining every unit of every
document to the score table would shuffle many times the size of the corpus. Instead, documents are
grouped into blocks of bounded size, and each block looks up each of its distinct units only once.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.frames import staged
from pulsemart.llm.texts import sum_segments, iter_text_slices, sanitize_text

BLOCK_BYTES = 32 << 20

# Splits a slice of texts into units. Returns the units and the start offset of each text, followed by the end offset.
UnitSplitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# Per-row overhead added to the text size, so that blocks of empty texts are bounded too.
_ROW_OVERHEAD_BYTES = 64
# Larger slices have a smaller fraction of distinct units, which means fewer lookups.
_SLICE_BYTES = 3 << 20
_MAX_PARTIAL_COUNTS = 8
# The staged blocks and their counts are as large as the corpus, and are retained until scoring finishes.
_COMPRESSION = "zstd"


def assign_blocks(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add a unique ``row`` ID and a ``block`` ID to (id, text, trains) rows without a shuffle, materialized to keep the IDs stable."""

    def compute_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cumulative_bytes = 0
        for sizes in batches:
            end_offsets = cumulative_bytes + np.cumsum(
                sizes.to_numpy() + _ROW_OVERHEAD_BYTES, dtype=np.int64
            )
            cumulative_bytes = end_offsets.max(initial=cumulative_bytes)
            yield pa.array(end_offsets // block_bytes)

    df = documents.withColumns(
        {"text": sanitize_text("text"), "trains": F.coalesce("trains", F.lit(False))}
    )
    df = df.withColumn(
        "block", F.arrow_udf(compute_block_ids, "bigint")(F.octet_length("text"))
    )
    block_id = F.shiftleft(F.spark_partition_id().cast("bigint"), 32) + F.col("block")
    return staged(
        df.withColumns({"block": block_id, "row": F.monotonically_increasing_id()}),
        "blocks",
        _COMPRESSION,
    )


def count_units(blocks: DataFrame, cut: UnitSplitter, unit_type: str) -> DataFrame:
    """Return (block, unit, count) for every distinct unit in each block. Only training rows contribute to the counts."""
    counts_df = blocks.select("block", "trains", "text").mapInArrow(
        partial(_count_block_units, cut=cut),
        f"unit {unit_type}, count bigint, block bigint",
    )
    return staged(counts_df, "unit-counts", _COMPRESSION)


def sum_unit_scores(
    blocks: DataFrame, cut: UnitSplitter, counts_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    """Return, per ``row``, ``n_units`` and the sum over its units of each score column in ``scores_df`` (unit, doubles).

    ``scores_df`` must have one row for every unit in ``counts_df``. Even the most frequent unit is joined only once per block.
    """
    score_columns = scores_df.drop("unit").columns
    block_scores_df = counts_df.select("block", "unit").join(scores_df, "unit")

    def score_block(block_rows: pa.Table, block_scores: pa.Table) -> pa.Table:
        score_lookup = (
            block_scores.to_pandas().drop_duplicates("unit").set_index("unit")
        )
        slice_results = []
        for texts in iter_text_slices(
            block_rows["text"].cast(pa.large_string()).combine_chunks(), _SLICE_BYTES
        ):
            units, offsets = cut(texts)
            encoded = units.dictionary_encode()
            slice_scores = score_lookup.reindex(
                encoded.dictionary.to_numpy(zero_copy_only=False)
            )
            totals = {
                name: sum_segments(
                    slice_scores[name].to_numpy()[encoded.indices.to_numpy()], offsets
                )
                for name in score_columns
            }
            slice_results.append(pa.table({"n_units": np.diff(offsets), **totals}))
        return pa.concat_tables(slice_results).append_column("row", block_rows["row"])

    schema = ", ".join(
        ["n_units bigint", *[f"{name} double" for name in score_columns], "row bigint"]
    )
    texts_df = blocks.select("block", "row", "text")
    return (
        texts_df.groupBy("block")
        .cogroup(block_scores_df.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def _count_block_units(
    batches: Iterator[pa.RecordBatch], cut: UnitSplitter
) -> Iterator[pa.RecordBatch]:
    for block_id, slices in groupby(
        _iter_block_slices(batches), key=lambda block_slice: block_slice[0]
    ):
        partial_counts = []
        for _, texts, is_training in slices:
            units, offsets = cut(texts)
            encoded = units.dictionary_encode()
            training_indices = encoded.indices.to_numpy()[
                np.repeat(is_training, np.diff(offsets))
            ]
            counts = np.bincount(training_indices, minlength=len(encoded.dictionary))
            partial_counts.append(
                pa.table({"unit": encoded.dictionary, "count": counts})
            )
            if len(partial_counts) > _MAX_PARTIAL_COUNTS:
                partial_counts = [_merge_counts(partial_counts)]
        block_counts = _merge_counts(partial_counts).sort_by("unit")
        yield from block_counts.append_column(
            "block", pa.array(np.full(len(block_counts), block_id))
        ).to_batches()


def _iter_block_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        is_training = np.asarray(batch["trains"])
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(block_ids)]
        ):
            for texts in iter_text_slices(batch["text"][start:end], _SLICE_BYTES):
                yield block_ids[start], texts, is_training[start : start + len(texts)]
                start += len(texts)


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("unit", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"unit": totals["unit"], "count": totals["count_sum"]})
