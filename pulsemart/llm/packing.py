"""Pack tokenised documents into fixed-capacity sequences, splitting only the documents that exceed the capacity.

Only the piece count per length is collected to the driver. The packing plan built from those counts gives the
n-th piece of each length a slot, and pieces are joined to their slots by their rank within that length.
"""

import os
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.llm.frames import staged
from pulsemart.llm.packing_plan import PackingPattern, plan_sequences
from pulsemart.llm.texts import apply_text_udf
from pulsemart.llm.tokens import ID_BYTES, WordCachingTokenizer

SEQUENCE_CAPACITY = 1_024
EOS_TOKEN_ID = 2
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger batches have a lower proportion of distinct words to tokenise.
_TOKENISE_BATCH_BYTES = 6 << 20
# Pieces are ranked in about this many slices, plus one per length. The minimum size avoids tiny slices.
_TARGET_SLICES = 50_000
_MIN_SLICE_ROWS = 128
_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = EOS_TOKEN_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split into pieces of at most ``capacity``, remainder first.

    Returns one row per piece: the document id, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids_crc32`` and ``token_ids`` (little-endian unsigned 32-bit integers). ``tokenizer_file`` is read
    on the driver and defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory.

    A null or empty text yields one piece containing only ``end_id``. Null ids are preserved, duplicate rows are
    each split, other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    split_batch = partial(
        _tokenise_and_split,
        WordCachingTokenizer(tokenizer_path.read_text(encoding="utf-8")),
        capacity,
        end_id,
    )
    schema = "pieces array<struct<piece: int, start: bigint, length: bigint, token_ids: binary>>"
    tokenised = documents.select(
        id_column,
        apply_text_udf(text_column, split_batch, schema, _TOKENISE_BATCH_BYTES),
    ).toDF("id", "cut")
    return tokenised.select("id", F.inline("cut.pieces")).select(
        F.col("id").alias(id_column),
        "piece",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "token_ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a dense, zero-based ``sequence_id`` and an ``offset`` in it, with no gaps between pieces.

    ``length`` must be between 1 and ``capacity``. Pieces of equal length are ordered by a hash of their columns,
    so the result does not depend on partitioning; duplicate rows each get their own slot. All columns pass
    through, except that existing output columns are overwritten. Empty input gives empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashable_columns = [
        f"`{name}`"
        for name, dtype in pieces.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    keyed_pieces = pieces.select(
        F.struct("*"), F.col("length").cast("bigint"), F.xxhash64(*hashable_columns)
    )
    keyed_pieces = staged(keyed_pieces.toDF("row", "length", "order"), "pieces")

    # There are at most `capacity` valid lengths, so one extra row is enough to detect invalid ones.
    counts = dict(
        keyed_pieces.groupBy(F.coalesce("length", F.lit(0))).count().take(capacity + 1)
    )
    slots = pd.DataFrame(
        _iter_slots(plan_sequences(counts, capacity)), columns=_SLOT_FIELDS
    )
    slots = pieces.sparkSession.createDataFrame(
        slots, ", ".join(f"{name} bigint" for name in _SLOT_FIELDS)
    )

    assigned = (
        _rank_within_length(keyed_pieces, counts)
        .join(F.broadcast(slots), "length")
        .where("first_rank <= rank AND rank < end_rank")
    )
    return assigned.select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) DIV times").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % times * length").alias("offset"),
    )


def assemble_sequences(
    packed_pieces: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, concatenated ``token_ids`` and ``segments`` for masking."""
    segment_struct = F.struct("offset", "length", id_column, "piece", "token_ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment_struct)).alias("parts"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.transform("parts", lambda segment: segment.dropFields("token_ids")).alias(
            "segments"
        ),
    )


def _tokenise_and_split(
    tokenizer: WordCachingTokenizer, capacity: int, end_id: int, texts: pa.Array
) -> dict[str, list]:
    def split_ids(ids: bytes) -> list[tuple]:
        n_tokens = len(ids) // ID_BYTES
        spans = pairwise(
            [0, *range(n_tokens % capacity or capacity, n_tokens + 1, capacity)]
        )
        return [
            (n, start, end - start, ids[start * ID_BYTES : end * ID_BYTES])
            for n, (start, end) in enumerate(spans)
        ]

    return {
        "pieces": [
            split_ids(ids + end_id.to_bytes(ID_BYTES, "little"))
            for ids in tokenizer.encode(texts)
        ]
    }


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_FIELDS`` tuple for each run of each pattern, with the range of ranks it covers for its length."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for runs, copies in patterns:
        offset = 0
        for length, repeats in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * copies, repeats, sequence_id, offset
            next_rank[length] += repeats * copies
            offset += repeats * length
        sequence_id += copies


def _rank_within_length(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are split into separately ranked slices to avoid skew."""
    rows_per_slice = max(_MIN_SLICE_ROWS, sum(counts.values()) // _TARGET_SLICES)
    slice_counts = pd.DataFrame(
        {
            "length": counts.keys(),
            "slices": [count // rows_per_slice + 1 for count in counts.values()],
        }
    )
    slice_counts = pieces.sparkSession.createDataFrame(
        slice_counts, "length bigint, slices bigint"
    )
    sliced = pieces.join(F.broadcast(slice_counts), "length").withColumn(
        "slice", F.pmod("order", "slices")
    )

    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    slice_offsets = (
        sliced.groupBy("length", "slice")
        .count()
        .select("length", "slice", preceding_rows.alias("before"))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("order")
    )
    return sliced.join(F.broadcast(slice_offsets), ["length", "slice"]).withColumn(
        "rank", F.col("before") + rank_in_slice - 1
    )
