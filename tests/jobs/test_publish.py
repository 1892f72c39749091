"""Tests for publishing dashboard documents and building cards from them."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pulsemart.jobs.publish import fetch_documents, publish, read_documents
from pulsemart.operators import cards, goals
from pulsemart.operators.documents import (
    HEALTH_KPIS,
    KPI_DASHBOARD,
    WEEK_HISTORY,
    WEEK_PROGRESS,
)
from pulsemart.plans.dashboard import publish_dashboard_documents
from pulsemart.plans.statements import build_statement
from tests.support.compare import is_close, run_sql, to_tuples
from tests.support.rows import NOW, TODAY, collect_sorted_rows, make_table_df

VIEWS = {
    HEALTH_KPIS: "kpi_period_compare",
    WEEK_PROGRESS: "week_progress",
    WEEK_HISTORY: "week_progress_history",
}


def iso(value) -> str:
    return (
        value.isoformat(timespec="seconds")
        if isinstance(value, datetime)
        else value.isoformat()
    )


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_each_account_has_three_documents_matching_their_views(
    spark, samples, awkward_dir, source
):
    data_dir = awkward_dir if source == "awkward" else str(samples / "sf0.01")
    documents = {
        (row.user_id, row.doc_id): row
        for row in publish_dashboard_documents(spark, data_dir).collect()
    }
    user_ids = [
        user_id
        for (user_id,) in to_tuples(run_sql("SELECT user_id FROM accounts", data_dir))
    ]
    assert len(documents) == 3 * len(user_ids)

    for kind, view in VIEWS.items():
        entries_by_user = defaultdict(list)
        for entry in json.loads(
            json.dumps(
                run_sql(build_statement(view), data_dir).to_pylist(), default=iso
            )
        ):
            entries_by_user[entry.pop("user_id")].append(entry)
        for user_id in user_ids:
            expected = sorted(
                entries_by_user[user_id],
                key=lambda entry: entry[kind.label],
                reverse=kind is WEEK_HISTORY,
            )
            document = documents[user_id, kind.doc_id]
            assert is_close(json.loads(document.data), expected)
            assert document.labels == [entry[kind.label] for entry in expected]
            assert document.figures == [entry[kind.figure] for entry in expected]
            assert (document.entry_count, document.updated_at) == (len(expected), NOW)


def test_publish_upserts_documents_atomically(spark, store):
    def build_week_progress(*user_ids: int):
        accounts_df = make_table_df(
            spark, "accounts", *[{"user_id": user_id} for user_id in user_ids]
        )
        return goals.week_progress(
            accounts_df, make_table_df(spark, "activities"), TODAY
        )

    later = NOW + timedelta(hours=1)
    publish(store, {WEEK_PROGRESS: build_week_progress(1, 2)}, NOW)
    publish(store, {WEEK_PROGRESS: build_week_progress(2)}, later)
    failing_df = build_week_progress(1, 2).withColumn(
        "progress", F.raise_error("made to fail").cast("double")
    )
    with pytest.raises(Exception, match="made to fail"):
        publish(store, {WEEK_PROGRESS: failing_df}, later + timedelta(hours=1))
    assert collect_sorted_rows(
        read_documents(store.snapshot()), "user_id", "updated_at"
    ) == [(1, NOW), (2, later)]


@pytest.mark.parametrize(
    ("kind", "draw"),
    [
        (KPI_DASHBOARD, cards.kpi_cards),
        (WEEK_PROGRESS, cards.goal_cards),
        (WEEK_HISTORY, cards.history_bars),
    ],
)
def test_missing_or_empty_document_produces_no_cards(spark, kind, draw):
    documents = [(1, kind.doc_id, None), (2, kind.doc_id, "[]"), (3, "another", "[{}]")]
    assert draw(
        spark.createDataFrame(documents, "user_id bigint, doc_id string, data string")
    ).isEmpty()


def test_history_entry_without_metrics_produces_empty_bars(spark):
    documents = [
        (1, WEEK_HISTORY.doc_id, '[{"week_start": "2025-06-16", "cardio_pct": null}]')
    ]
    bars = cards.history_bars(
        spark.createDataFrame(documents, "user_id bigint, doc_id string, data string")
    ).first()
    assert bars[3:] == (0.0, 0.0, 0.0, 0.0, 0.0, "0%", False)


def test_document_lookup_uses_single_filtered_scan_after_many_publishes(
    spark, store, setting
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    for user_id in range(36, 48):
        accounts_df = spark.range(user_id, user_id + 2, numPartitions=1)
        view_df = accounts_df.selectExpr(
            "id AS user_id", "'Sauna' AS goal_name", f"{user_id}D AS percentage"
        )
        publish(store, {WEEK_PROGRESS: view_df}, NOW)
    document_df = fetch_documents(store.snapshot(), 42, [WEEK_PROGRESS.doc_id])
    plan = document_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan") == 1
        and "EqualTo(user_id,42)" in plan
        and "Join" not in plan
    )
    assert (
        collect_sorted_rows(document_df, "figures") == [([42.0],)]
        and len(document_df.inputFiles()) == 1
    )
    assert (
        fetch_documents(store.snapshot(), 7).isEmpty()
        and fetch_documents(store.snapshot(), 42, ["?"]).isEmpty()
    )
