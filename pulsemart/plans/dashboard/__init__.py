"""Plans for the published dashboard documents, the cards derived from them, and the health report."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.functions.dates import timestamp_literal
from pulsemart.jobs import export
from pulsemart.jobs.publish import build_dashboard_views, publish, read_documents
from pulsemart.jobs.refresh import refresh
from pulsemart.operators import cards, reports
from pulsemart.operators.documents import KPI_DASHBOARD, WEEK_HISTORY, WEEK_PROGRESS
from pulsemart.plans import goals, kpis
from pulsemart.plans.defaults import AS_OF, NOW, get_output_store
from pulsemart.sources.tables import read_table, read_tables

_REPORT_SOURCES = ("accounts", "api_calls", "activities", "devices")


def publish_dashboard_documents(
    spark: SparkSession, data_dir: str, now: datetime = NOW, out_dir: str | None = None
) -> DataFrame:
    """Publish each account's KPI, goal and history documents directly from the tables, skipping the load step.

    Serving the dashboard then takes three key lookups and no query. Accounts without data still get documents,
    with empty lists.
    """
    accounts, daily_stats, activities = read_tables(
        spark, data_dir, "accounts", "daily_stats", "activities"
    )
    views = build_dashboard_views(accounts, daily_stats, activities, now.date())
    return publish(get_output_store(spark, out_dir), views, now, accounts)


def kpi_cards(
    spark: SparkSession, data_dir: str, now: datetime = NOW, out_dir: str | None = None
) -> DataFrame:
    """Publish the KPIs and derive the labels, trend arrows and status for each card's three views.

    One row per account, metric and view. Lower is better for stress, body fat and heart rate; higher is better
    for all other metrics.
    """
    view = kpis.kpi_dashboard(spark, data_dir, now.date())
    return cards.kpi_cards(
        publish(get_output_store(spark, out_dir), {KPI_DASHBOARD: view}, now)
    )


def goal_cards(
    spark: SparkSession, data_dir: str, now: datetime = NOW, out_dir: str | None = None
) -> DataFrame:
    """Publish the current week's progress and derive the labels and bar widths for the goal cards.

    One row per account and goal. The main bar is capped at 100%, and a second bar shows the excess.
    """
    view = goals.week_progress(spark, data_dir, now.date())
    return cards.goal_cards(
        publish(get_output_store(spark, out_dir), {WEEK_PROGRESS: view}, now)
    )


def history_bars(
    spark: SparkSession, data_dir: str, now: datetime = NOW, out_dir: str | None = None
) -> DataFrame:
    """Publish the goal history and derive each week's bar widths and the headline total.

    One row per account and week, numbered newest first. Only the latest week has the headline.
    """
    view = goals.week_progress_history(spark, data_dir)
    return cards.history_bars(
        publish(get_output_store(spark, out_dir), {WEEK_HISTORY: view}, now)
    )


def dashboard_page_views(
    spark: SparkSession, data_dir: str, now: datetime = NOW, out_dir: str | None = None
) -> DataFrame:
    """Run an initial and an incremental refresh, then build each account's page from its documents.

    The first refresh covers export runs before yesterday. The second covers all runs but recomputes only accounts
    with a new run, which is the dashboard's steady state. One row per account, tab and item; the ``fetch``
    command returns the same rows for a single account.
    """
    store = get_output_store(spark, out_dir)
    export_files = read_table(spark, data_dir, "export_files")
    for batch_df in (
        export_files.filter(
            F.col("exported_at") < timestamp_literal(now.date() - timedelta(days=1))
        ),
        export_files,
    ):
        refresh(batch_df, store, now.date(), now)
    return cards.build_page_items(read_documents(store.snapshot()))


def health_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Write a nested report per account with daily metrics, the weekly trend, activities and devices.

    Sections are independent: a failed or missing API call leaves only its own fields null.
    """
    store = get_output_store(spark, out_dir)
    export.write_reports(
        reports.build_health_reports(
            *read_tables(spark, data_dir, *_REPORT_SOURCES), as_of
        ),
        store,
    )
    return reports.build_report_outline(store.read(export.REPORTS))


def health_report_pages(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Write each account's health report as an HTML file, with a placeholder message for sections without data.

    The pages are self-contained and need no scripts, so they can be emailed or served as is.
    """
    store = get_output_store(spark, out_dir)
    export.write_report_pages(
        reports.build_health_reports(
            *read_tables(spark, data_dir, *_REPORT_SOURCES), as_of
        ),
        store,
    )
    return store.read(export.REPORT_PAGES)
