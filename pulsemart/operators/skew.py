"""Skew-aware operators for keys where one value, such as a shared account, may hold a large share of the rows.

Sums and maxima need no skew handling, as Spark partially aggregates before the shuffle. These operators
cover row-level work: deduplication, joins, and running totals. Hot keys are detected by sampling.
Only hot keys are split across tasks; all other keys use the standard single-shuffle plan.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulsemart.sources.folders import written

# A key with at most this many rows is not worth splitting, regardless of the data distribution.
HOT_KEY_ROWS_SETTING = "spark.pulsemart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 2_000

MAX_BROADCAST_ROWS = 100_000

# The sample fraction is chosen to yield about this many rows for the smallest possible hot key.
_SAMPLED_ROWS_PER_HOT_KEY = 20
# Salts are hash-partitioned, so each task needs several to balance the load.
_SALTS_PER_TASK = 4

_assumed_hot_keys: ContextVar[Mapping[str, "HotKeys"]] = ContextVar("assumed hot keys")


@dataclass(frozen=True)
class HotKeys:
    """The values of ``column`` with more than half of ``task_share`` rows, and their estimated row counts.

    ``task_share`` is the average row count per task, so there are fewer than two hot keys per task.
    ``has_hot_copies`` is true if the duplicates of a single row exceed the same threshold.
    Hot key detection affects only the query plan, never the results.
    """

    column: str
    sizes: Mapping[int | str, float]
    has_hot_copies: bool = False
    task_share: float = 0

    @classmethod
    def find(cls, df: DataFrame, column: str, row_id: Column | str) -> Self:
        """Detect hot keys from a sample of ``column`` and ``row_id``.

        Within a key, only duplicate rows may share a ``row_id``. Neither column may be null.
        """
        if cached := _assumed_hot_keys.get({}).get(column):
            return cached
        threshold = _get_hot_key_threshold(df)
        num_partitions = get_shuffle_partitions(df)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        top_groups = (
            df.select(column, row_id)
            .toDF("key", "row_id")
            .sample(fraction, seed=0)
            .rollup("key", "row_id")
            .agg((F.count("*") / fraction).alias("size"))
            .filter(F.col("size") > threshold)
            .orderBy(F.desc("size"))
            .take(4 * num_partitions + 1)
        )
        # The first and largest group is the rollup's grand total.
        task_share = top_groups[0].size / num_partitions if top_groups else 0
        hot_groups = [
            group
            for group in top_groups
            if group.key is not None and group.size > task_share / 2
        ]
        sizes = {group.key: group.size for group in hot_groups if group.row_id is None}
        return cls(
            column,
            sizes,
            has_hot_copies=len(hot_groups) > len(sizes),
            task_share=task_share,
        )

    @contextmanager
    def assumed(self) -> Iterator[None]:
        """Make operators called within this context reuse these hot keys for the column instead of resampling."""
        token = _assumed_hot_keys.set({**_assumed_hot_keys.get({}), self.column: self})
        try:
            yield
        finally:
            _assumed_hot_keys.reset(token)

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.col(self.column).isin(*self.sizes)


@dataclass(frozen=True)
class Running:
    """A running aggregate whose partial results can be combined across slices (range partitions)."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool = True

    @classmethod
    def sum(cls, value: Column) -> Self:
        """Create a running sum that ignores nulls."""
        return cls(
            value,
            F.sum,
            lambda offset, partial: F.coalesce(offset + partial, offset, partial),
        )

    @classmethod
    def max(cls, value: Column, includes_row: bool = True) -> Self:
        """Create a running maximum, optionally excluding the current row."""
        return cls(value, F.max, F.greatest, includes_row)

    @classmethod
    def count(cls) -> Self:
        """Create a running count, equivalent to a 1-based row number."""
        return cls.sum(F.lit(1))

    def over(self, window: WindowSpec) -> Column:
        """Apply the aggregate over an ordered window."""
        frame_end = Window.currentRow if self.includes_row else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Count a narrow lookup table and add a broadcast hint if it is small. Broadcast joins are unaffected by skew."""
    return (
        F.broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


def distinct_by_key(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Deduplicate rows, keeping each non-hot key in one partition for a downstream aggregation.

    A plain ``distinct`` spreads a key across partitions, so grouping would reshuffle nearly all rows.
    It is still the best plan for heavily duplicated rows, which it collapses before the shuffle.
    """
    if hot_keys.has_hot_copies:
        return df.distinct()
    if not hot_keys.sizes:
        return df.repartition(hot_keys.column).distinct()
    salted_df = df.withColumn(
        "_salt", F.when(hot_keys.holds_row(), F.hash(*df.columns))
    )
    return salted_df.repartition(hot_keys.column, "_salt").distinct().drop("_salt")


def get_top_n_distinct(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[Column],
    count: int,
    number: str,
) -> DataFrame:
    """Return the top ``count`` distinct rows per key, with a 1-based rank in the ``number`` column.

    Only duplicates may tie in ``order_by``. Each task shuffles only its local top rows per key, but that
    includes their duplicates, so heavily duplicated input is deduplicated first.
    """
    rank = F.dense_rank().over(Window.partitionBy(hot_keys.column).orderBy(*order_by))
    return (
        _drop_hot_key_duplicates(df, hot_keys)
        .withColumn(number, rank)
        .filter(F.col(number) <= count)
        .distinct()
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    """Deduplicate ``df`` and inner or left join it to ``lookup_df`` in a single shuffle.

    The join keys must include the hot key column. Hot keys are salted across all tasks, and only
    their lookup rows are replicated.
    """
    num_salts = F.when(
        hot_keys.holds_row(), _SALTS_PER_TASK * get_shuffle_partitions(df)
    ).otherwise(1)
    salted_df = _drop_hot_key_duplicates(df, hot_keys).withColumn(
        "_salt", F.pmod(F.hash(*df.columns), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.repartition(*on, "_salt")
        .distinct()
        .join(replicated_df, [*on, "_salt"], how)
        .drop("_salt")
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    aggs: Mapping[str, Running],
    hot_keys: HotKeys,
) -> DataFrame:
    """Deduplicate rows and add running aggregates per ``key``, which must include the hot key column.

    Only duplicates may tie in ``order_by``. Non-hot keys use a standard window. Hot keys are range-partitioned
    into equal-sized slices; each is windowed separately and combined with the aggregate of the preceding slices.
    """
    # Slicing requires a write, which only pays off for keys with more rows than an average task.
    hot_keys = replace(
        hot_keys,
        sizes={
            value: size
            for value, size in hot_keys.sizes.items()
            if size > hot_keys.task_share
        },
    )
    if not hot_keys.sizes:
        return _apply_running_window(
            df.repartition(*key).distinct(), key, order_by, aggs
        )
    non_hot_df = _apply_running_window(
        df.filter(~hot_keys.holds_row()).repartition(*key).distinct(),
        key,
        order_by,
        aggs,
    )
    slices = min(
        get_shuffle_partitions(df),
        int(sum(hot_keys.sizes.values()) / _get_hot_key_threshold(df)) + 2,
    )
    return non_hot_df.unionByName(
        _apply_sliced_running_window(
            df.filter(hot_keys.holds_row()).distinct(), key, order_by, aggs, slices
        )
    )


def _drop_hot_key_duplicates(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    return df.distinct() if hot_keys.has_hot_copies else df


def _get_hot_key_threshold(df: DataFrame) -> int:
    return max(
        1,
        int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))),
    )


def _apply_running_window(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    aggs: Mapping[str, Running],
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*order_by)
    return df.withColumns({name: agg.over(window) for name, agg in aggs.items()})


def _apply_sliced_running_window(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    aggs: Mapping[str, Running],
    slices: int,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them consistent across the two reads.
    sliced_df = written(
        df.repartitionByRange(slices, *key, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "hot",
    )
    slice_key = [*key, "_slice"]

    preceding_slices = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = sliced_df.groupBy(*slice_key).agg(
        *[
            agg.aggregate(agg.aggregate(agg.value))
            .over(preceding_slices)
            .alias(f"_before_{name}")
            for name, agg in aggs.items()
        ]
    )
    partials_df = _apply_running_window(sliced_df, slice_key, order_by, aggs).join(
        offsets_df, slice_key
    )
    return partials_df.select(
        *df.columns,
        *[
            agg.combine(F.col(f"_before_{name}"), F.col(name)).alias(name)
            for name, agg in aggs.items()
        ],
    )
