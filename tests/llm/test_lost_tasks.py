"""Tests that operators assigning row IDs return the same result when tasks fail after emitting rows and are retried."""

from pyspark.sql import functions as F

from pulsemart.llm.lm_scoring import score_documents
from pulsemart.llm.packing import split_into_pieces, pack_pieces
from tests.jobs.test_lost_tasks import inject_task_failure
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_df, split_words
from tests.support.compare import assert_same_rows


def test_packing_is_unaffected_by_task_retries(spark):
    documents = make_df(spark, EDGE_CASE_DOCUMENTS)
    assert_same_rows(
        pack_pieces(split_into_pieces(inject_task_failure(documents))),
        pack_pieces(split_into_pieces(documents)),
    )


def test_scoring_is_unaffected_by_task_retries(spark):
    scored = score_documents(
        inject_task_failure(make_df(spark, EDGE_CASE_DOCUMENTS)), F.lit(True), depth=1
    )
    token_counts = [
        (doc_id, len(split_words(text)) + 1) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    expected = [
        (doc_id, count, sum(count for _, count in token_counts))
        for doc_id, count in token_counts
    ]
    assert_same_rows(scored.select("doc_id", "n_known", "train_tokens"), expected)
