"""Tests for salted joins, staging and connected components."""

import random

from pyspark.sql import functions as F

from pulsemart.llm.components import connected_components
from pulsemart.llm.frames import salted_join, staged
from tests.llm.support import components, make_df
from tests.support.compare import assert_same_rows, to_tuples


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, setting
):
    setting("spark.sql.shuffle.partitions", "16")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(30_000, numPartitions=2).selectExpr(
        "id", "IF(id % 3 = 0, 1, nullif(id % 500, 2)) AS key"
    )
    lookup_df = spark.range(400, numPartitions=2).selectExpr(
        "id AS key", "-id AS value"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(
            count
            for _, count in to_tuples(joined_df.groupBy(F.spark_partition_id()).count())
        )
        < 5_000
    )


def test_staging_writes_under_checkpoint_dir_and_preserves_spark_conf(spark):
    original_conf = spark.conf.getAll
    (file,) = staged(spark.range(3, numPartitions=1), "probe").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file
    assert spark.conf.getAll == original_conf


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(14)] + [(1_500, n) for n in range(1_000, 2_000)]
    edges += [(rng.randrange(-60, -1), rng.randrange(-60, -1)) for _ in range(30)] + [
        (77, 77),
        (1, 0),
        (1, 0),
    ]
    labels = dict(
        to_tuples(connected_components(make_df(spark, edges, "a bigint, b bigint")))
    )
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    expected = components(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )
    assert labels.keys() == expected.keys()
    for component in set(expected.values()):
        (label,) = {labels[node] for node in component}
        assert label in component
