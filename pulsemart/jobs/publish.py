"""Publish the dashboard views as cached documents, and fetch them.

Documents are read far more often than written. Each kind therefore has its own table, sorted by
account and rewritten in full, so that a page view is a filtered scan that skips all other accounts.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.operators import goals, kpis
from pulsemart.operators.documents import (
    DOCUMENT_SCHEMA,
    HEALTH_KPIS,
    KINDS,
    KPI_DASHBOARD,
    WEEK_HISTORY,
    WEEK_PROGRESS,
    DocumentKind,
    to_documents,
)
from pulsemart.operators.metrics import Periods
from pulsemart.session import run_concurrently
from pulsemart.sources.folders import written
from pulsemart.sources.store import Commit, Snapshot, Store

# The three views that the dashboard is built on: KPIs, this week's goals and the goal history.
MAIN_VIEWS = (HEALTH_KPIS, WEEK_PROGRESS, WEEK_HISTORY)
DOC_IDS = tuple(kind.doc_id for kind in KINDS)

Views = Mapping[DocumentKind, DataFrame]


def dashboard_view(
    kind: DocumentKind,
    accounts: DataFrame,
    daily: DataFrame,
    activities: DataFrame,
    as_of: date,
    dates_may_conflict: bool = False,
) -> DataFrame:
    """Build the view for one document kind."""
    if kind is WEEK_PROGRESS:
        return goals.week_progress(accounts, activities, as_of)
    if kind is WEEK_HISTORY:
        return goals.compute_week_history(activities)
    compute_kpis = {
        HEALTH_KPIS: kpis.period_compare,
        KPI_DASHBOARD: kpis.dashboard_figures,
    }[kind]
    return compute_kpis(daily, Periods(as_of), dates_may_conflict=dates_may_conflict)


def build_dashboard_views(
    accounts: DataFrame, daily: DataFrame, activities: DataFrame, as_of: date
) -> Views:
    """Build the query plans for ``MAIN_VIEWS`` concurrently."""
    tasks = [
        partial(dashboard_view, kind, accounts, daily, activities, as_of)
        for kind in MAIN_VIEWS
    ]
    return dict(zip(MAIN_VIEWS, run_concurrently(accounts.sparkSession, tasks)))


def publish(
    store: Store,
    views: Views,
    published_at: datetime,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Publish views without loading any data, and return the committed documents.

    Documents are upserted by account and kind. If any view fails, the error
    is raised and the existing documents are left unchanged.
    """

    def publish_kind(kind: DocumentKind) -> None:
        write_documents(
            commit, kind, to_documents(kind, views[kind], published_at, accounts)
        )

    with store.commit() as commit:
        run_concurrently(store.spark, [partial(publish_kind, kind) for kind in views])
    return read_documents(commit, [kind.doc_id for kind in views])


def documents_table(doc_id: str) -> str:
    """Return the table name for a document kind. A commit note under this name may record its last refresh's as-of date."""
    return f"documents_{doc_id}"


def write_documents(
    commit: Commit, kind: DocumentKind, documents: DataFrame, full_refresh: bool = False
) -> None:
    """Upsert documents by account, or overwrite the whole table if ``full_refresh`` is set."""
    table = documents_table(kind.doc_id)
    if table in commit and not full_refresh:
        documents = written(documents, table)
        documents = (
            commit.read(table).join(documents, "user_id", "left_anti").union(documents)
        )
    commit.replace(table, documents.orderBy("user_id"))
    commit.notes.pop(table, None)


def read_documents(snapshot: Snapshot, doc_ids: Sequence[str] = DOC_IDS) -> DataFrame:
    """Read the published documents of the given kinds. Unknown or unpublished kinds yield no rows."""
    dfs = [
        snapshot.read(table)
        for table in map(documents_table, doc_ids)
        if table in snapshot
    ]
    return reduce(
        lambda acc, df: acc.union(df),
        dfs or [snapshot.spark.createDataFrame([], DOCUMENT_SCHEMA)],
    )


def fetch_documents(
    snapshot: Snapshot, user_id: int, doc_ids: Sequence[str] = DOC_IDS
) -> DataFrame:
    """Fetch one account's documents of the given kinds without a join or shuffle. An unknown account yields no rows."""
    return read_documents(snapshot, doc_ids).filter(F.col("user_id") == user_id)
