"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random

import pytest
import xxhash

from pulsemart.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    components,
    brute_force_components,
    make_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, to_tuples

LONG_TEXT = generate_text(20, 3_000)
ROWS = EDGE_CASE_DOCUMENTS + [
    (30, LONG_TEXT),
    (29, LONG_TEXT.upper()),
    (31, f"{LONG_TEXT} and one more"),
    (None, f"first {LONG_TEXT}"),
]


def reference_fingerprint(text, shingle_size=3):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_components(
        [value for _, value in fingerprints], lambda a, b: (a ^ b).bit_count() <= 3
    )
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in groups[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def test_groups_match_reference_on_edge_cases(spark):
    groups_df = simhash.find_near_duplicate_groups(
        with_extra_columns(
            make_df(spark, ROWS), "fingerprint", "component_id", "document"
        )
    )
    expected = [
        (doc_id, signed(value), group_id)
        for doc_id, value, group_id in reference_groups(ROWS)
    ]
    assert_same_rows(groups_df, expected)
    assert [group_id for _, _, group_id in expected[-4:]] == [29] * 4


@pytest.mark.parametrize("size", [1, 5])
def test_fingerprint_supports_custom_shingle_size(spark, size):
    rows = [row for row in EDGE_CASE_DOCUMENTS if row[0] != 7]
    fingerprints_df = make_df(spark, rows).select(
        "doc_id", simhash.fingerprint("text", size)
    )
    assert_same_rows(
        fingerprints_df,
        [(doc_id, signed(reference_fingerprint(text, size))) for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    ("radius", "tile_rows"), [(3, 4_096), (3, 8), (3, 1), (6, 30), (0, 30)]
)
def test_tile_pruning_preserves_connected_components(spark, radius, tile_rows):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, 2**63, *[rng.getrandbits(64) for _ in range(150)]]
    for _ in range(600):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    values = set(map(signed, values))
    fingerprints_df = make_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    actual = components(
        values,
        to_tuples(simhash.build_fingerprint_edges(fingerprints_df, radius, tile_rows)),
    )
    assert actual == brute_force_components(
        values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius
    )


def test_dense_group_produces_few_edges(spark):
    values = {(1 << a) ^ (1 << b) for a in range(63) for b in range(63)}
    edges = to_tuples(
        simhash.build_fingerprint_edges(
            make_df(spark, [(value,) for value in values], "fingerprint bigint")
        )
    )
    assert len(set(components(values, edges).values())) == 1
    assert len(edges) < 3 * len(values)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduplicated_df = simhash.drop_near_duplicates(
        with_extra_columns(make_df(spark, ROWS), "first", "_copy", "_document")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "first", "_copy", "_document"]
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(i,) for i in (1, 4, 5, 6, 7, 8, 10, 11, 11, None, -(2**63), 29)],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(make_df(spark, [])).count() == 0


def test_groups_match_reference_on_sample_data(spark, samples):
    expected = reference_groups(
        read_sample_rows(samples / "sf0.001", "documents", "doc_id", "text")
    )
    groups_df = queries.simhash_groups(spark, str(samples / "sf0.001"))
    assert_same_rows(
        groups_df,
        [(doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected],
    )
