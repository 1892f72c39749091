"""Keep the stored activity and daily tables in sync with the fetched data.

A merge upserts only the rows whose keys appear in its input, in one atomic commit: readers see either the
old table or the new one, and an interrupted or completed merge is safe to rerun. The ``outcome`` column
records the action taken by the last merge that matched the row.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.numbers import total
from pulsemart.jobs.export_tables import storage_table_name
from pulsemart.jobs.load import LoadReport, load_runs
from pulsemart.jobs.refresh import publish_loaded, get_published_entries
from pulsemart.operators.daily_rows import DAY_KEY, daily_changes, get_latest_candidates
from pulsemart.operators.pages import activity_changes, get_fetched_versions
from pulsemart.operators.rows import deduplicate_by_key
from pulsemart.session import run_concurrently
from pulsemart.sources.folders import Folder, written
from pulsemart.sources.staging import find_staged_files, write_runs
from pulsemart.sources.store import Commit, Snapshot, Store

STAGED_RUNS = "staged_runs"
ACTIVITIES = "activities"
DAILY_STATS = "daily_stats"

_MERGE_KEYS = {ACTIVITIES: ["activity_id"], DAILY_STATS: DAY_KEY}
_INITIAL_OUTCOMES = {ACTIVITIES: "untouched", DAILY_STATS: "unchanged"}


def seed(store: Store, table: str, seed_df: DataFrame) -> None:
    """Initialize a table from the deduplicated rows of ``seed_df``, unless it already exists."""
    if table not in store.snapshot():
        with store.commit() as commit:
            _seed_table(commit, table, seed_df)


def merge_pages(pages: DataFrame, store: Store) -> None:
    """Upsert activities from fetched pages, ignoring stale versions."""
    with store.commit() as commit:
        _merge_pages(commit, pages)


def merge_responses(calls: DataFrame, store: Store) -> None:
    """Update the stored days field by field from newer API responses, and insert any missing days."""
    with store.commit() as commit:
        _merge_responses(commit, calls)


def sync_to_dashboard(
    activities: DataFrame,
    pages: DataFrame,
    daily: DataFrame,
    calls: DataFrame,
    store: Store,
    now: datetime,
) -> LoadReport:
    """Update both tables, export them to staging folders, load the exports and publish, all in one commit.

    ``activities`` and ``daily`` seed the tables on the first run. The exported runs are keyed by ``now``,
    so a rerun with the same timestamp finds them in the ledger and loads nothing.
    """

    def seed_and_merge(
        table: str,
        seed_df: DataFrame,
        merge_fn: Callable[[Commit, DataFrame], None],
        feed_df: DataFrame,
    ) -> None:
        _seed_table(commit, table, seed_df)
        merge_fn(commit, feed_df)

    with store.commit() as commit:
        merge_specs = [
            (ACTIVITIES, activities, _merge_pages, pages),
            (DAILY_STATS, daily, _merge_responses, calls),
        ]
        run_concurrently(
            store.spark, [partial(seed_and_merge, *args) for args in merge_specs]
        )
        commit.attach(
            STAGED_RUNS,
            partial(
                write_runs, {table: commit.read(table) for table in _MERGE_KEYS}, now
            ),
        )
        Folder(store.spark, commit.folder(STAGED_RUNS)).create()
        report = load_runs(
            commit, find_staged_files(store.spark, commit.folder(STAGED_RUNS))
        )
        publish_loaded(commit, now.date(), now)
    return report


def get_synced_entries(snapshot: Snapshot) -> DataFrame:
    """Return each published entry with control totals for the account's loaded rows, to verify that none were lost."""
    daily_totals_df = (
        snapshot.read(storage_table_name(DAILY_STATS))
        .groupBy("user_id")
        .agg(F.count("*").alias("daily_rows"))
    )
    activities_by_user = snapshot.read(storage_table_name(ACTIVITIES)).groupBy(
        "user_id"
    )
    activity_totals_df = activities_by_user.agg(
        F.count("*").alias("activity_rows"),
        total(F.length("activity_name")).alias("name_chars"),
    )
    entries_df = (
        get_published_entries(snapshot)
        .drop("exported_at")
        .join(daily_totals_df, "user_id", "left")
        .join(activity_totals_df, "user_id", "left")
    )
    return entries_df.fillna(0, ["daily_rows", "activity_rows", "name_chars"])


def _seed_table(commit: Commit, table: str, seed_df: DataFrame) -> None:
    if table not in commit:
        outcome = F.lit(_INITIAL_OUTCOMES[table])
        commit.replace(
            table,
            deduplicate_by_key(seed_df, _MERGE_KEYS[table]).withColumn(
                "outcome", outcome
            ),
        )


def _merge_pages(commit: Commit, pages: DataFrame) -> None:
    _upsert_changes(
        commit,
        ACTIVITIES,
        get_fetched_versions(pages, commit.read(ACTIVITIES).columns),
        activity_changes,
    )


def _merge_responses(commit: Commit, calls: DataFrame) -> None:
    _upsert_changes(commit, DAILY_STATS, get_latest_candidates(calls), daily_changes)


def _upsert_changes(
    commit: Commit,
    table: str,
    updates_df: DataFrame,
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    # Materialize the updates so their size is known. If they are small, Spark broadcasts them instead of shuffling the table.
    updates_df = written(updates_df, table)
    merge_key = _MERGE_KEYS[table]
    matched_df = (
        commit.read(table).drop("outcome").join(updates_df, merge_key, "left_semi")
    )
    commit.upsert(table, compute_changes(matched_df, updates_df), merge_key)
