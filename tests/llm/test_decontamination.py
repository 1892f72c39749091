"""Tests for decontamination: WAND retrieval against brute-force scoring, and leak detection on synthetic documents."""

import math
from collections import Counter

import numpy as np
import pytest

from pulsemart.llm import decontamination as leaks
from pulsemart.llm import queries
from pulsemart.llm.wand import InvertedIndex
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support.compare import assert_same_rows, to_tuples

ITEM_SCHEMA = "item_id bigint, question string, answer string"
QUESTION = generate_text(100, 24)
ANSWER = generate_text(101, 16)
LONG_QUESTION = generate_text(102, 700)
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, LONG_QUESTION, "yes"),
    (3, "Which river runs through Velden?", None),
    (None, None, generate_text(103, 20)),
    (5, None, None),
    (6, "", "of the"),
    *[
        (10 + n, generate_text(110 + n, 30), generate_text(210 + n, 3))
        for n in range(40)
    ],
]
EDITED_ITEM_TEXT = " ".join(
    "changed" if i % 12 == 7 else word
    for i, word in enumerate(f"{QUESTION} {ANSWER}".split())
)
DOCUMENTS = EDGE_CASE_DOCUMENTS + [
    *[
        (
            100 + offset,
            f"{generate_text(900, offset)} {QUESTION} {ANSWER} {generate_text(901, 5)}",
        )
        for offset in range(0, 140, 7)
    ],
    (300, f"{generate_text(1, 30_000)} {QUESTION}\n{ANSWER}"),
    (301, "“" + f"{QUESTION} {ANSWER}".upper().replace(" ", "” — “")),
    (302, f"{generate_text(2, 50)} {EDITED_ITEM_TEXT}"),
    (303, f"{QUESTION} {generate_text(3, 200)}"),
    (304, f"{generate_text(4, 33)} {LONG_QUESTION} yes"),
    (305, "which river runs through velden"),
    (305, "which river runs through velden"),
    (305, "the same id with a clean text"),
    (None, generate_text(103, 20)),
    (306, " ".join(QUESTION.split()[:7]) + " " + generate_text(5, 80)),
    (
        307,
        " ; ".join(
            f"{a} {b} filler" for a, b in zip(QUESTION.split(), QUESTION.split()[1:])
        ),
    ),
]
CONTAMINATED_PAIRS = [
    (doc_id, 1) for doc_id in (*range(100, 240, 7), 300, 301, 302, 303)
]
CONTAMINATED_PAIRS += [(304, 2), (305, 3), (305, 3), (None, None)]


@pytest.mark.parametrize("block_postings", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.15, 0.5])
def test_wand_matches_brute_force_scoring(block_postings, threshold):
    rng = np.random.default_rng(block_postings)
    term_probs = 0.6 / np.arange(1, 401) ** 0.7
    weights = (
        (rng.random((300, 400)) < term_probs)
        * rng.random((300, 400))
        * -np.log(term_probs)
    )
    weights /= weights.sum(axis=1, keepdims=True)
    query_matrix = rng.random((200, 400)) < 2 * term_probs
    query_matrix[:50] |= weights[:50] > 0

    entry, term = np.nonzero(weights)
    index = InvertedIndex(term * -7, entry, weights[entry, term], block_postings)
    query, term = np.nonzero(query_matrix)
    term_ids = index.term_numbers(term * -7)
    hits = index.search(query[term_ids >= 0], term_ids[term_ids >= 0], threshold)

    scores = query_matrix @ weights.T
    assert sorted(zip(hits.query, hits.entry)) == list(
        zip(*np.nonzero(scores >= threshold))
    )
    assert hits.score == pytest.approx(scores[hits.query, hits.entry])
    assert hits.n_scored < np.count_nonzero(scores)


def test_bm25_weights_are_normalised_by_entry_self_score(spark):
    texts = ["a b a b c", "a b d e", "x y z a b q"]
    items = make_df(
        spark,
        [(n, text, "") for n, text in enumerate(texts)],
        "item bigint, question string, answer string",
    )
    bigram_counts = [Counter(zip(text.split(), text.split()[1:])) for text in texts]
    expected = []
    for item, term_freqs in enumerate(bigram_counts):
        doc_freqs = [
            sum(term in counts for counts in bigram_counts) for term in term_freqs
        ]
        idfs = [
            math.log(1 + (3.5 - doc_freq) / (doc_freq + 0.5)) for doc_freq in doc_freqs
        ]
        scores = [
            idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * term_freqs.total() / 4))
            for idf, tf in zip(idfs, term_freqs.values())
        ]
        expected += [(item, score / sum(scores)) for score in scores]
    assert_same_rows(
        leaks.build_bm25_postings(items).select("item", "weight"), expected
    )


def test_finds_leaks_regardless_of_position_and_index_sharding(spark):
    documents = with_extra_columns(
        make_df(spark, DOCUMENTS), "item_id", "contaminated", "found"
    )
    items = with_extra_columns(make_df(spark, ITEMS, ITEM_SCHEMA), "item", "doc_id")
    matches = leaks.find_leaks(documents, items).collect()
    assert_same_rows(
        [row[:2] for row in matches if row.contaminated], CONTAMINATED_PAIRS
    )
    scores = {row.doc_id: row[2:5] for row in matches}
    assert (scores[300], scores[303], scores[305]) == (
        (1.0, 1.0, 1.0),
        (1.0, 1.0, 0.0),
        (1.0, 1.0, None),
    )
    assert scores[307] == (1.0, 0.0, 0.0)
    assert_same_rows(leaks.find_leaks(documents, items, shard_bytes=5_000), matches)


def test_drops_only_rows_whose_text_is_contaminated(spark):
    clean_df = leaks.drop_contaminated(
        with_extra_columns(make_df(spark, DOCUMENTS), "document"),
        make_df(spark, ITEMS, ITEM_SCHEMA),
    )
    assert_same_rows(
        clean_df,
        [
            (*row, "extra")
            for row in [*EDGE_CASE_DOCUMENTS, DOCUMENTS[-4], *DOCUMENTS[-2:]]
        ],
    )


def test_flags_long_quotes_regardless_of_item_coverage(spark):
    def embed_quote(item, start, n_words):
        return f"{generate_text(6, start % 150)} before {' '.join(item.split()[start : start + n_words])} after"

    # The synthetic quotes start at every word offset, so they cross entry, passage and part boundaries.
    quotes = [(2, embed_quote(LONG_QUESTION, start, 13)) for start in range(688)]
    quotes += [
        (2, embed_quote(LONG_QUESTION, 200, 300)),
        (1, embed_quote(f"{QUESTION} {ANSWER}", 17, 13)),
    ]
    clean_rows = [(-1, embed_quote(LONG_QUESTION, 100, 12))]
    documents = make_df(
        spark, [(n, text) for n, (_, text) in enumerate(quotes)] + clean_rows
    )
    items = make_df(spark, ITEMS, ITEM_SCHEMA)
    matches = leaks.find_leaks(documents, items).filter("contaminated").collect()
    assert_same_rows(
        [row[:2] for row in matches],
        [(n, item_id) for n, (item_id, _) in enumerate(quotes)],
    )
    assert (
        0 < min(row.bm25_share for row in matches) < leaks.LeakCriteria().min_bm25_share
    )
    assert_same_rows(leaks.drop_contaminated(documents, items), clean_rows)


def test_split_uses_last_sentence_as_answer(spark):
    texts = [
        "Why? Think. Because of v1.2 ",
        "Line one\nline two",
        "Only one.",
        "",
        None,
    ]
    actual = leaks.split_question_answer(
        make_df(spark, list(enumerate(texts)), "item_id bigint, text string")
    )
    expected_pairs = [
        ("Why? Think. ", "Because of v1.2 "),
        ("Line one\n", "line two"),
        ("Only one.", None),
        ("", None),
    ]
    assert_same_rows(
        actual, [(n, *pair) for n, pair in enumerate([*expected_pairs, (None, None)])]
    )


@pytest.mark.parametrize(("documents", "items"), [([], ITEMS), (DOCUMENTS[-3:], [])])
def test_empty_input_returns_no_rows(spark, documents, items):
    assert (
        leaks.find_leaks(
            make_df(spark, documents), make_df(spark, items, ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_flags_exactly_the_sample_documents_that_quote_an_item(spark, samples):
    sample_dir = samples / "sf0.01"
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            ",".join(
                str(item_id)
                for item_id, item in sorted(items)
                if item.upper() in text.upper()
            ),
        )
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    actual = to_tuples(
        queries.benchmark_leaks(spark, str(sample_dir)).select(
            "doc_id", "items", "contaminated"
        )
    )
    assert_same_rows(
        actual, [(doc_id, item_ids, bool(item_ids)) for doc_id, item_ids in expected]
    )
    assert any(contaminated for *_, contaminated in actual)
