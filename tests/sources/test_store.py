"""Tests that commits are atomic and that upserts read back the same as a full table rewrite."""

from datetime import date
from pathlib import Path

import pytest

from pulsemart.sources import store as store_module
from pulsemart.sources.folders import new_scratch_path
from tests.support.rows import collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key bigint, value string"
    ).coalesce(1)


def test_commit_rolls_back_on_error(store, pairs):
    with store.commit() as commit:
        commit.replace("first", pairs((1, "old")))
    with pytest.raises(RuntimeError), store.commit() as commit:
        commit.replace_all({"first": pairs((1, "new")), "second": pairs()})
        commit.notes["progress"] = 1
        assert collect_sorted_rows(commit.read("first")) == [(1, "new")]
        raise RuntimeError

    snapshot = store.snapshot()
    assert (
        snapshot.table_names(),
        snapshot.notes,
        collect_sorted_rows(snapshot.read("first")),
    ) == (["first"], {}, [(1, "old")])


def test_snapshot_is_isolated_from_later_commits(store, pairs):
    with store.commit() as commit:
        commit.replace("pairs", pairs((1, "old")))
    snapshot = store.snapshot()
    with store.commit() as commit:
        commit.upsert("pairs", pairs((1, "new")), ["key"])
    assert (
        collect_sorted_rows(snapshot.read("pairs")),
        collect_sorted_rows(store.read("pairs")),
    ) == ([(1, "old")], [(1, "new")])


def test_concurrent_commit_that_finishes_second_fails(store, pairs):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.replace("pairs", pairs((1, "slow")))
        with store.commit() as fast_commit:
            fast_commit.replace("pairs", pairs((1, "quick")))
    assert collect_sorted_rows(store.read("pairs")) == [(1, "quick")]


@pytest.mark.parametrize("pending", [1, 10])
def test_upsert_replaces_all_rows_for_key_with_or_without_compaction(
    store, pairs, monkeypatch, pending
):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", pending)
    with store.commit() as commit:
        commit.upsert(
            "pairs",
            pairs((0, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "a"), (None, "a")),
            ["key"],
        )
        commit.upsert("pairs", pairs((1, "c"), (None, "c")), ["key"])
        commit.append("pairs", pairs((1, "d")))
        commit.upsert(
            "pairs", pairs((3, "e")), ["key"], replaced=pairs((2, ""), (3, ""))
        )
    assert collect_sorted_rows(store.read("pairs")) == [
        (None, "c"),
        (0, "a"),
        (1, "c"),
        (1, "d"),
        (3, "e"),
    ]


def test_append_new_skips_existing_keys(store, pairs):
    with store.commit() as commit:
        commit.append_new("pairs", pairs((1, "a")), ["key"])
        assert collect_sorted_rows(
            commit.append_new("pairs", pairs((1, "b"), (2, "b")), ["key"])
        ) == [(2, "b")]
    assert collect_sorted_rows(store.read("pairs")) == [(1, "a"), (2, "b")]


def test_rejects_schema_or_upsert_key_mismatch(store, pairs):
    with store.commit() as commit:
        for _ in range(2):
            commit.upsert("pairs", pairs((1, "a")), ["key"])
        with pytest.raises(ValueError, match="columns"):
            commit.append("pairs", pairs((1, "a")).drop("value"))
        with pytest.raises(ValueError, match="keyed"):
            commit.upsert("pairs", pairs((1, "a")), ["value"])


def test_partitioned_tables_preserve_column_order_types_and_nulls(spark, store):
    df = spark.createDataFrame(
        [(None, "007", 1), (date(2025, 6, 1), "1e3", 2)], "day date, code string, n int"
    )
    with store.commit() as commit:
        assert commit.replace("days", df.limit(0), ["day", "code"]).isEmpty()
        commit.append("days", df)
    assert collect_sorted_rows(store.read("days")) == collect_sorted_rows(df)


def test_table_names_cannot_escape_store_root(store, pairs, tmp_path):
    names = ["../../outside", "a*b", "A", "a", ""]
    with store.commit() as commit:
        commit.replace_all({name: pairs((1, name)) for name in names})
    assert [store.read(name).first().value for name in names] == names
    assert [path.name for path in tmp_path.iterdir()] == ["store"]


def test_snapshot_does_not_require_old_manifests(store):
    for commit_number in range(3):
        with store.commit() as commit:
            commit.notes["number"] = commit_number
    Path(store.root, "commits", "00000001.json").unlink()
    assert store.snapshot().notes == {"number": 2}


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_appends_are_compacted_and_still_support_upserts(spark, store, monkeypatch):
    monkeypatch.setattr("pulsemart.sources.store.MERGED_AT_ONCE", 2)

    def make_row_df(key: int, value: str):
        return spark.range(key, key + 1, numPartitions=1).selectExpr(
            "id", f"'{value}' AS value"
        )

    with store.commit() as commit:
        for key in range(7):
            assert collect_sorted_rows(
                commit.append("log", make_row_df(key, "old"))
            ) == [(key, "old")]
        assert (
            len({file.rpartition("/")[0] for file in commit.read("log").inputFiles()})
            == 3
        )
        commit.upsert("log", make_row_df(6, "new"), ["id"])
    assert collect_sorted_rows(store.read("log")) == [
        *[(key, "old") for key in range(6)],
        (6, "new"),
    ]
