"""Test that skew handling spreads hot keys across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsemart.operators import skew
from pulsemart.operators.skew import (
    HotKeys,
    Running,
    distinct_by_key,
    get_top_n_distinct,
    salted_join,
    with_running_aggregates,
)
from tests.support.compare import assert_same_rows

HOT_ACCOUNT_ZERO = HotKeys("user_id", {0: 1e6})
# Results must be the same whether or not the hot keys were detected correctly.
HOT_KEY_CASES = [
    HotKeys("user_id", {}),
    HOT_ACCOUNT_ZERO,
    HotKeys("user_id", {0: 1e6, 5: 1e6, 77: 1e6}, has_hot_copies=True),
    HotKeys("user_id", {-1: 1e6}),
]


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows belong to account 0."""
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 100 + 1) AS user_id",
        "if(id < 900 OR id % 7 = 0, NULL, hash(id) % 50) AS amount",
    )


@pytest.fixture
def with_copies(rows):
    return rows.union(rows.filter("id % 4 = 0"))


def test_hot_key_must_exceed_half_task_share_and_min_row_threshold(rows, setting):
    assert HotKeys.find(rows, "user_id", "id").sizes == {}
    setting(skew.HOT_KEY_ROWS_SETTING, "5")
    assert HotKeys.find(rows, "user_id", "id") == HotKeys(
        "user_id", {0: 1000}, task_share=375
    )
    assert HotKeys.find(
        rows.filter("user_id > 0 OR id < 450"), "user_id", "id"
    ).sizes == {0: 150}
    assert (
        HotKeys.find(rows.filter("user_id > 0 OR id < 360"), "user_id", "id").sizes
        == {}
    )


@pytest.mark.parametrize(
    ("row_id", "has_hot_copies"), [("id", False), ("if(id % 3 = 0, 0, id)", True)]
)
def test_sampling_distinguishes_hot_key_from_heavily_duplicated_rows(
    spark, row_id, has_hot_copies
):
    skewed_df = spark.range(300_000).selectExpr(
        f"{row_id} AS row_id", "if(id % 3 = 0, 0, id % 1000 + 1) AS user_id"
    )
    hot_keys = HotKeys.find(skewed_df, "user_id", "row_id")
    assert (hot_keys.sizes, hot_keys.has_hot_copies) == (
        {0: pytest.approx(100_000, rel=0.2)},
        has_hot_copies,
    )


@pytest.mark.parametrize("hot", HOT_KEY_CASES)
def test_removes_duplicates(rows, with_copies, hot):
    assert_same_rows(distinct_by_key(with_copies, hot), rows)
    ranked_df = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy("user_id").orderBy("id"))
    )
    assert_same_rows(
        get_top_n_distinct(with_copies, hot, [F.asc("id")], 3, "place"),
        ranked_df.filter("place <= 3"),
    )


@pytest.mark.parametrize("hot", HOT_KEY_CASES)
def test_running_aggregates_match_window_functions(rows, with_copies, hot):
    amount = F.col("amount")
    window = Window.partitionBy("user_id").orderBy("id")
    aggregates = {
        "place": Running.count(),
        "so_far": Running.sum(amount),
        "best": Running.max(amount),
        "best_before": Running.max(amount, includes_row=False),
    }
    expected_df = rows.select(
        "*",
        *[
            aggregate.over(window)
            for aggregate in (F.count("*"), F.sum(amount), F.max(amount))
        ],
        F.max(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_same_rows(
        with_running_aggregates(
            with_copies, ["user_id"], [F.asc("id")], aggregates, hot
        ),
        expected_df,
    )


@pytest.mark.parametrize("hot", HOT_KEY_CASES)
def test_salted_join_matches_unsalted_join(spark, rows, with_copies, hot):
    lookup_df = spark.range(50).selectExpr("id AS user_id", "id * 2 AS extra")
    for how in ("inner", "left"):
        assert_same_rows(
            salted_join(with_copies, lookup_df, ["user_id"], how, hot),
            rows.join(lookup_df, "user_id", how),
        )


def test_hot_key_is_spread_across_partitions(spark, rows, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "32")
    for result_df in (
        distinct_by_key(rows, HOT_ACCOUNT_ZERO),
        salted_join(
            rows,
            spark.range(101).toDF("user_id"),
            ["user_id"],
            "inner",
            HOT_ACCOUNT_ZERO,
        ),
        with_running_aggregates(
            rows,
            ["user_id"],
            [F.asc("id")],
            {"place": Running.count()},
            HOT_ACCOUNT_ZERO,
        ).filter("place > 0"),
    ):
        partition_counts_df = (
            result_df.withColumn("task", F.spark_partition_id())
            .filter("user_id = 0")
            .groupBy("task")
            .count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] < 200


def test_broadcasts_only_lookups_within_row_limit(rows, monkeypatch):
    assert skew.broadcast_if_small(rows) is not rows
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2999)
    assert skew.broadcast_if_small(rows) is rows


def test_assumed_hot_keys_skip_sampling(spark):
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('made to fail')) AS key", "id"
    )
    known_hot_keys = HotKeys("key", {7: 5_000.0})
    with known_hot_keys.assumed():
        assert HotKeys.find(failing_df, "key", "id") is known_hot_keys
    assert (
        HotKeys.find(spark.range(1).selectExpr("id AS key", "id"), "key", "id").sizes
        == {}
    )
