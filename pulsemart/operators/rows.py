"""Helpers for selecting rows by key. Each reduces a group before the shuffle, regardless of its size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bloom filter size in 64-bit words. With 30 million keys it still rejects 97% of non-matching rows.
_BLOOM_WORDS = 1 << 22
_BLOOM_BITS_PER_KEY = 4


def get_latest_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, plus any ``aggregates`` over its group."""
    value_columns = [name for name in df.columns if name not in key_columns]
    latest = df.groupBy(*key_columns).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_row"),
        *aggregates
    )
    return latest.select(
        *key_columns, "_row.*", *latest.columns[len(key_columns) + 1 :]
    )


def get_top_n_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based row number in ``rank_column``.

    Spark plans this as a window group limit, so each task shuffles only its local top rows per key.
    """
    ranked = df.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(*key_columns).orderBy(*order_by)),
    )
    return ranked.filter(F.col(rank_column) <= n)


def deduplicate_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming equal keys mean identical rows. Faster than ``distinct`` on wide, nested rows."""
    return get_top_n_per_key(df, key_columns, [F.asc(key_columns[0])], 1, "_copy").drop(
        "_copy"
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of at most ``_BLOOM_WORDS`` rows, regardless of the number of keys.
    """
    key_hash = F.xxhash64(*key_columns)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_WORDS))
    bit_positions = [
        F.shiftright(key_hash, 32 + 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but never pushes
    such a filter down through a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))
