"""Tests for the unigram and context-tree weighting language models against reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pulsemart.llm import queries
from pulsemart.llm.context_trees import compute_code_lengths
from pulsemart.llm.lm_scoring import score_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    make_df,
    read_sample_rows,
    with_extra_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, to_tuples

UNIGRAM_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


class ReferenceCTW:
    """Sequential context-tree weighting (CTW) model that scores one bit at a time using block probability ratios."""

    def __init__(self, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.estimated, self.children, self.weighted = (
            defaultdict(float) for _ in range(3)
        )

    def log10_probability(self, text, learn):
        data = b"\xff" * self.depth + ascii_lower(text).encode() + b"\xff"
        log_prob = 0.0
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for bit_index in range(8):
                path = [
                    (data[pos - depth : pos], bits[:bit_index])
                    for depth in range(self.depth, -1, -1)
                ]
                log_prob += self._step(path, int(bits[bit_index]), learn)
        return log_prob / math.log(10)

    def _step(self, path, bit, learn):
        log_ratio = 0.0
        for node in path:
            estimated = self.estimated[node] + math.log(
                (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            )
            children = self.children[node] + log_ratio
            mixture = max(estimated, children) + math.log(
                (1 + math.exp(-abs(estimated - children))) / 2
            )
            weighted = estimated if node is path[0] else mixture
            log_ratio = weighted - self.weighted[node]
            if learn:
                self.counts[node][bit] += 1
                self.estimated[node], self.children[node], self.weighted[node] = (
                    estimated,
                    children,
                    weighted,
                )
        return log_ratio


def reference_unigram_scores(rows, is_train):
    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_train(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, not is_train(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


@pytest.mark.parametrize(("depth", "block_bytes"), [(5, 700), (2, 1 << 20)])
def test_edge_case_scores_match_sequential_reference(spark, depth, block_bytes):
    rows = [row for row in EDGE_CASE_DOCUMENTS if row[0] != 7] + [
        (12, "abcabd" * 40),
        (13, "abdabc" * 9),
    ]
    documents = with_extra_columns(
        make_df(spark, rows), "score", "block", "row", "trains", "id"
    )
    scored = score_documents(
        documents, F.col("doc_id") % 2 == 0, depth, block_bytes
    ).toArrow()

    def is_train(doc_id):
        return doc_id is not None and doc_id % 2 == 0

    assert_same_rows(
        scored.select(UNIGRAM_COLUMNS), reference_unigram_scores(rows, is_train)
    )
    reference_model = ReferenceCTW(depth)
    for doc_id, text in rows:
        if is_train(doc_id):
            reference_model.log10_probability(text, learn=True)
    expected = sorted(
        (str(doc_id), reference_model.log10_probability(text, learn=False))
        for doc_id, text in rows
    )
    actual = sorted(
        (str(doc_id), score)
        for doc_id, score in to_tuples(scored.select(["doc_id", "score"]))
    )
    assert [score for _, score in actual] == pytest.approx(
        [score for _, score in expected], rel=1e-5
    )


def test_conditional_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    seen_context = b"abab"
    unseen_context = b"zzab"
    counts = Counter(
        bytes(rng.choices(b"ab", k=4) + rng.choices(b"abc", [5, 2, 1]))
        for _ in range(500)
    )
    counts.update(
        {
            context + bytes([symbol]): 0
            for context in (seen_context, unseen_context)
            for symbol in range(256)
        }
    )
    ngrams = make_df(
        spark,
        [(int.from_bytes(ngram, "little"), n) for ngram, n in counts.items()],
        "unit long, count long",
    )
    code_lengths = {
        ngram.to_bytes(5, "little"): length
        for ngram, length in to_tuples(compute_code_lengths(ngrams, 4))
    }
    for context in (seen_context, unseen_context):
        assert sum(
            2 ** -code_lengths[context + bytes([symbol])] for symbol in range(256)
        ) == pytest.approx(1, abs=1e-5)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = score_documents(make_df(spark, EDGE_CASE_DOCUMENTS), F.lit(False), depth=1)
    expected = [
        (doc_id, len((text or "").encode()) + 1, 8.0, 0, 0.0)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        scored.select("doc_id", "n_bytes", "bits_per_byte", "n_known", "base_score"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_df(spark, []), F.lit(True)).count() == 0


def test_compresses_held_out_samples_better_than_zlib(spark, samples):
    rows = read_sample_rows(samples / "sf0.001", "documents", "doc_id", "text")
    scored = queries.language_model_scores(spark, str(samples / "sf0.001")).toArrow()
    expected = reference_unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    assert_same_rows(scored.select(UNIGRAM_COLUMNS), expected)
    held_out = scored.to_pandas().query("held_out")
    deflated = zlib.compress(
        "".join(ascii_lower(dict(rows)[doc_id]) for doc_id in held_out.doc_id).encode(),
        9,
    )
    assert (held_out.bits_per_byte * held_out.n_bytes).sum() < 0.85 * 8 * len(deflated)
