"""The scheduled refresh: load the staged exports, compute the views, publish them, and then commit."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.jobs.export_tables import (
    LOADS,
    find_loaded_tables,
    read_loaded_table,
    storage_table_name,
)
from pulsemart.jobs.load import LEDGER, LoadReport, load_runs
from pulsemart.jobs.publish import (
    MAIN_VIEWS,
    dashboard_view,
    documents_table,
    read_documents,
    write_documents,
)
from pulsemart.operators import cards
from pulsemart.operators.csv_files import DECLARED_TABLES
from pulsemart.operators.documents import (
    KINDS,
    WEEK_HISTORY,
    DocumentKind,
    extract_headline_values,
    to_documents,
)
from pulsemart.operators.export_runs import get_successful_runs
from pulsemart.session import run_concurrently
from pulsemart.sources.folders import written
from pulsemart.sources.store import Commit, Snapshot, Store

# Tracks each account's latest successful run and the loaded files that its documents were built from.
PUBLISHED_ACCOUNTS = "published_accounts"


def refresh(
    files: DataFrame,
    store: Store,
    as_of: date,
    published_at: datetime,
    restore: bool = True,
    tables: Sequence[str] | None = None,
) -> LoadReport:
    """Run one refresh. Tables, ledger and documents are committed atomically; on any error, nothing changes.

    The saved state tracks which runs have been processed; without it, or with ``restore`` off, this is an initial
    load. A run with a malformed file is skipped without blocking other runs and is counted in the report.
    """
    with store.commit(restore) as commit:
        report = load_runs(commit, files, tables=tables)
        publish_loaded(commit, as_of, published_at)
    return report


def republish(store: Store, as_of: date, published_at: datetime) -> None:
    """Rebuild and publish all documents from the loaded or landed data."""
    with store.commit() as commit:
        commit.drop(PUBLISHED_ACCOUNTS)
        publish_loaded(commit, as_of, published_at)


def publish_loaded(commit: Commit, as_of: date, published_at: datetime) -> None:
    """Publish the three main views and the KPI card metrics from the loaded tables.

    An account with no new run or load keeps its documents, except date-dependent ones when ``as_of`` changes.
    """
    accounts, changed_accounts = _accounts(commit), None
    if PUBLISHED_ACCOUNTS in commit:
        changed_accounts = written(
            accounts.subtract(commit.read(PUBLISHED_ACCOUNTS)), "changed-accounts"
        )
    has_changes = changed_accounts is None or not changed_accounts.isEmpty()

    def publish_kind(kind: DocumentKind) -> None:
        as_of_marker = "any day" if kind is WEEK_HISTORY else as_of.isoformat()
        full_refresh = (
            changed_accounts is None
            or commit.notes.get(documents_table(kind.doc_id)) != as_of_marker
        )
        if full_refresh or has_changes:
            accounts_to_refresh = accounts if full_refresh else changed_accounts
            view_df = _build_view(
                commit, kind, accounts_to_refresh, as_of, only_theirs=not full_refresh
            )
            write_documents(
                commit,
                kind,
                to_documents(kind, view_df, published_at, accounts_to_refresh),
                full_refresh,
            )
            commit.notes[documents_table(kind.doc_id)] = as_of_marker

    state_update_tasks = (
        [partial(commit.replace, PUBLISHED_ACCOUNTS, accounts)] if has_changes else []
    )
    run_concurrently(
        commit.spark,
        [*state_update_tasks, *[partial(publish_kind, kind) for kind in KINDS]],
    )


def get_published_entries(snapshot: Snapshot) -> DataFrame:
    """Return the label and value of each published entry in the main views, with the account's latest successful run."""
    documents = read_documents(snapshot, [kind.doc_id for kind in MAIN_VIEWS])
    return extract_headline_values(
        documents.join(snapshot.read(PUBLISHED_ACCOUNTS), "user_id"),
        keep=["exported_at"],
    )


def register_views(snapshot: Snapshot, as_of: date, tables: Iterable[str] = ()) -> None:
    """Register temp views for the declared tables, any loaded ``tables``, the dashboard views and the published cards."""
    declared_tables = [
        table for table in DECLARED_TABLES if storage_table_name(table) in snapshot
    ]
    temp_views = {
        table: read_loaded_table(snapshot, table)
        for table in (*find_loaded_tables(snapshot, tables), *declared_tables)
    }
    if declared_tables == list(DECLARED_TABLES):
        temp_views |= {
            kind.doc_id: _build_view(snapshot, kind, _accounts(snapshot), as_of)
            for kind in KINDS
        }
    documents = read_documents(snapshot)
    temp_views |= {
        builder.__name__: builder(documents)
        for builder in (cards.kpi_cards, cards.goal_cards, cards.history_bars)
    }
    for name, df in temp_views.items():
        df.createOrReplaceTempView(f"`{name}`")


def _accounts(snapshot: Snapshot) -> DataFrame:
    declared_table = F.when(~F.col("is_detected"), F.col("table_name"))
    export_time_columns = {
        table: F.when(declared_table == table, F.col("exported_at"))
        for table in DECLARED_TABLES
    }
    export_times_df = (
        snapshot.read(LOADS)
        .withColumns(export_time_columns)
        .select("user_id", "exported_at", *export_time_columns)
    )
    # A store populated by the landing job tracks individual files rather than runs, so it has no ledger.
    if LEDGER in snapshot:
        export_times_df = export_times_df.unionByName(
            get_successful_runs(snapshot.read(LEDGER)), allowMissingColumns=True
        )
    return export_times_df.groupBy("user_id").agg(
        *[F.max(name).alias(name) for name in ("exported_at", *export_time_columns)]
    )


def _build_view(
    snapshot: Snapshot,
    kind: DocumentKind,
    accounts: DataFrame,
    as_of: date,
    only_theirs: bool = False,
) -> DataFrame:
    daily, activities = snapshot.read(storage_table_name("daily_stats")), snapshot.read(
        storage_table_name("activities")
    )
    if only_theirs:
        daily, activities = (
            df.join(accounts, "user_id", "left_semi") for df in (daily, activities)
        )
    return dashboard_view(
        kind, accounts, daily, activities, as_of, dates_may_conflict=True
    )
