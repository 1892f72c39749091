"""Round-trip tests for sequence packing: tokenisation, splitting, planning and placement."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulsemart.llm import packing, queries
from pulsemart.llm.packing_plan import PackingPattern, plan_sequences, sequence_count
from pulsemart.llm.tokens import WordCachingTokenizer
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    read_sample_rows,
    with_extra_columns,
)
from tests.support.compare import assert_same_rows, to_tuples

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def get_tokenizer_path(name=packing.DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            piece_tokens = ids[max(0, end - capacity) : end]
            yield doc_id, piece, end - len(piece_tokens), len(piece_tokens), zlib.crc32(
                piece_tokens
            ), piece_tokens.tobytes()


def assert_gapless(packed, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_tuples(packed.select(["sequence_id", "offset", "length"]))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_word_caching_tokenizer_matches_full_text_encoding(name):
    rng = random.Random(0)
    fragments = [" ", " ", "  ", "\n", "\t", "\xa0", "\u2009", "\u3000", "\x85"]
    fragments += ["a", "Word", "'s", "é", "7", "—", "。", "日", "🙂"]
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randrange(12)))
        for _ in range(3_000)
    ]
    actual = WordCachingTokenizer(get_tokenizer_path(name).read_text()).encode(
        pa.array(texts, pa.large_string())
    )
    expected = Tokenizer.from_file(str(get_tokenizer_path(name))).encode_batch(
        texts, add_special_tokens=False
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
        encoding.ids for encoding in expected
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 6) | st.integers(1, 10**12)))
def test_plan_uses_each_piece_once_and_respects_capacity(counts):
    planned_counts = Counter()
    for runs, n_sequences in plan_sequences(counts, 40):
        assert (
            n_sequences > 0
            and 0 < sum(length * n_pieces for length, n_pieces in runs) <= 40
        )
        for length, n_pieces in runs:
            planned_counts[length] += n_pieces * n_sequences
    assert planned_counts == counts


def test_plan_fills_gaps_with_one_two_or_three_pieces():
    plan = plan_sequences(
        {90: 5, 10: 5, 80: 2, 13: 2, 7: 2, 51: 3, 16: 6, 17: 3, 60: 1, 30: 1}, 100
    )
    assert plan == [
        PackingPattern(((90, 1), (10, 1)), 5),
        PackingPattern(((80, 1), (13, 1), (7, 1)), 2),
        PackingPattern(((51, 1), (17, 1), (16, 2)), 3),
        PackingPattern(((60, 1), (30, 1)), 1),
    ]


def test_exact_fit_outperforms_plain_best_fit():
    """Best-fit packing would pair the length-40 pieces and need 7,000 sequences."""
    assert sequence_count(plan_sequences({40: 6_000, 30: 12_000}, 100)) == 6_000


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(40 + n, " a" * n) for n in (62, 63, 64, 127)]
        + [(n, "same") for n in range(200, 900)]
    )
    pieces = packing.split_into_pieces(
        with_extra_columns(make_df(spark, rows), "length", "piece", "id"), capacity=64
    )
    packed = packing.pack_pieces(
        with_extra_columns(pieces, "offset", "row", "rank", "order"), capacity=64
    )
    assert_same_rows(
        packed.select(*PIECE_COLUMNS, "token_ids"), reference_pieces(rows, 64)
    )
    assert_gapless(packed, 64)
    sequences = dict(
        to_tuples(packing.assemble_sequences(packed).select("sequence_id", "token_ids"))
    )
    for sequence_id, offset, ids in to_tuples(
        packed.select("sequence_id", "offset", "token_ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_placement_is_independent_of_partitioning(spark):
    pieces = spark.range(3_000).selectExpr(
        "id", "IF(id % 3 = 0, 7, id * id % 50 + 1) AS length"
    )
    assert_same_rows(
        packing.pack_pieces(pieces.coalesce(1), 50),
        packing.pack_pieces(pieces.repartition(5), 50),
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_pieces(make_df(spark, [(length,), (3,)], "length bigint"), 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack_pieces(packing.split_into_pieces(make_df(spark, []))).count() == 0
    )


def test_sample_packing_is_within_one_percent_of_optimal(spark, samples):
    packed = queries.packed_pieces(spark, str(samples / "sf0.01")).toArrow()
    rows = read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text")
    expected = [piece[:5] for piece in reference_pieces(rows, 1024)]
    assert_same_rows(packed.select(PIECE_COLUMNS), expected)
    assert (
        assert_gapless(packed, 1024)
        <= 1.01 * sum(piece[3] for piece in expected) / 1024
    )
