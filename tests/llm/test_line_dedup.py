"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from functools import cache
from itertools import combinations, product

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from pulsemart.llm import line_dedup
from pulsemart.llm.line_dedup import LineMatchCriteria, dedup_lines, pigeonhole_masks
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    brute_force_components,
    make_df,
    generate_text,
    with_extra_columns,
)
from tests.support.compare import assert_same_rows


def normalised(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


@cache
def plain_fingerprint(normal):
    features = [
        (xxhash.xxh64_intdigest(word, 42), len(word))
        for word in set(normal.encode().split())
    ]
    total_weight = sum(weight for _, weight in features)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(w for word_hash, w in features if word_hash >> bit & 1)
        > total_weight
    )


def edit_distance(left, right):
    code_points = np.array(list(map(ord, right)))
    offsets = np.arange(len(right) + 1)
    row = offsets
    for char in left:
        row = np.concatenate(
            [
                row[:1] + 1,
                np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char))),
            ]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def reference_dedup(rows, criteria):
    def are_similar(left, right):
        max_distance = max(len(left), len(right)) * (1 - criteria.min_similarity) + 1e-9
        return (
            abs(len(left) - len(right)) <= max_distance
            and edit_distance(left, right) <= max_distance
        )

    variants = {normalised(line) for _, text in rows for line in text.split("\n")}
    clusters = brute_force_components(
        [variant for variant in variants if len(variant) >= criteria.min_chars],
        are_similar,
    )
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        kept_lines, removed_indices = [], []
        for i, line in enumerate(text.split("\n")):
            cluster = clusters.get(normalised(line))
            (
                removed_indices.append(i)
                if cluster in seen - {None}
                else kept_lines.append(line)
            )
            seen.add(cluster)
        result.append((doc_id, "\n".join(kept_lines), removed_indices))
    return result


def mutate_line(line, rng):
    words = line.split()
    for _ in range(rng.randint(0, 2)):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "a", "to", "it", str(rng.randrange(99))]
        )
    if rng.random() < 0.15:
        words = words[9:] + words[:9]
    return " ".join(words)


@pytest.mark.parametrize(
    ("match", "part_rows"),
    [(LineMatchCriteria(), 128), (LineMatchCriteria(6, 0.9, min_chars=12), 4)],
)
def test_dedup_matches_brute_force_reference(spark, monkeypatch, match, part_rows):
    """Rotated lines have the same fingerprint as their original, but must fail the edit-distance check."""
    monkeypatch.setattr(line_dedup, "_PART_ROWS", part_rows)
    monkeypatch.setattr(line_dedup, "_CROWDED_BUCKET_ROWS", 10 * part_rows)
    rng = random.Random(5)
    originals = [generate_text(seed, rng.randint(18, 30)) for seed in range(25)] + [
        "Home",
        "top of page",
    ]
    lines = [
        mutate_line(line, rng)
        for line in rng.choices(originals, [12] + [1] * 26, k=240)
    ]
    rows = [(100 - i, "\n".join(lines[4 * i : 4 * i + 4])) for i in range(60)]
    expected = reference_dedup(rows, match)
    assert_same_rows(dedup_lines(make_df(spark, rows), match), expected)
    assert (
        sum(len(removed) for *_, removed in expected)
        > len(lines) - len(set(map(normalised, lines))) + 30
    )


def test_removes_similar_lines_regardless_of_fingerprint_distance(spark):
    # The lines and their typos are synthetic.
    def replace_words(line):
        return " ".join(
            "other" if i % 8 == 3 else word for i, word in enumerate(line.split())
        )

    def add_typos(line):
        return "".join("0" if i % 16 == 5 else char for i, char in enumerate(line))

    def truncate(line):
        return line[: -(len(line) // 6)]

    cases = product([replace_words, add_typos, truncate], [8, 10, 12, 20, 40, 70, 160])
    pairs = [
        (line := normalised(generate_text(seed, size)), normalised(edit(line)))
        for seed, (edit, size) in enumerate(cases)
    ]
    pairs += [
        ("newsletter", "newsleter"),
        (
            "今日は天気がとても良いので散歩します",
            "今日は天気がとても悪いので散歩します",
        ),
    ]
    assert all(edit_distance(*pair) <= 0.2 * max(map(len, pair)) for pair in pairs)
    assert (
        sum(
            (plain_fingerprint(a) ^ plain_fingerprint(b)).bit_count() > 10
            for a, b in pairs
        )
        >= 5
    )
    rows = list(enumerate(map("\n".join, pairs)))
    assert_same_rows(
        dedup_lines(make_df(spark, rows)),
        [(n, first, [1]) for n, (first, _) in enumerate(pairs)],
    )


def test_handles_edge_cases_and_long_lines_without_python_udfs(spark, staged_plans):
    long_line = dict(EDGE_CASE_DOCUMENTS)[7]
    rows = EDGE_CASE_DOCUMENTS + [
        (20, f"a {long_line[:100_000]} to {long_line[100_000:]}\nits own ending"),
        (21, "Fresh line.\n\n-----\r\nFRESH   line!\n-----\n\nONE\nlast\n"),
        (22, generate_text(13, 90)),
    ]
    expected_changes = {
        9: ("", [0]),
        20: ("its own ending", [0]),
        21: ("Fresh line.\n\n-----\r\n-----\n\nlast\n", [3, 6]),
    }
    expected = [
        (i, *expected_changes.get(i, ("", [0]) if i is None and text else (text, [])))
        for i, text in rows
    ]
    extra_columns = ("_removed", "_lines", "document", "line")
    result = dedup_lines(
        with_extra_columns(make_df(spark, rows), "removed_lines", *extra_columns)
    )
    assert_same_rows(
        result, [(*row, *["extra"] * len(extra_columns)) for row in expected]
    )
    plans = [*staged_plans, result._jdf.queryExecution().sparkPlan().toString()]
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))
    assert (
        plans[0].count("regexp_extract_all") == 1
    ), "every line is split into words once"


@pytest.mark.parametrize("n_variants", [10**3, 10**6, 3 * 10**7])
def test_lsh_has_high_recall_and_low_false_positive_rate_with_few_bands(
    spark, n_variants
):
    # The lines and their edits are synthetic.
    rng = random.Random(3)
    edits = [
        lambda line: " ".join(
            generate_text(rng.random(), 1) if n % 7 == 3 else word
            for n, word in enumerate(line.split())
        ),
        lambda line: "".join(
            rng.choice(["", "0", f"0{c}"]) if n % 20 == 5 else c
            for n, c in enumerate(line)
        ),
        lambda line: line[len(line) // 5 :],
    ]
    cases = enumerate(product(edits, [5, 10, 20, 50, 120], range(60)))
    pairs = [
        (line := normalised(generate_text(seed, size)), normalised(edit(line)))
        for seed, (edit, size, _) in cases
    ]
    pairs.append(("im in", "in in"))
    rows = [
        (2 * n + side, len(line), line)
        for n, pair in enumerate(pairs)
        for side, line in enumerate(pair)
    ]
    variants = make_df(spark, rows, "variant bigint, length int, normal string")
    bands = range(len(line_dedup.signature_bands(n_variants)))
    band_keys = [set() for _ in rows]
    assert len(bands) <= 48
    for row in (
        line_dedup.line_signatures(variants, LineMatchCriteria(), n_variants)
        .toArrow()
        .to_pylist()
    ):
        band_keys[row["variant"]] |= {row[f"band_{band}"] for band in bands} - {None}
    similar_indices = [
        n
        for n, pair in enumerate(pairs)
        if edit_distance(*pair) <= 0.2 * max(map(len, pair))
    ]
    assert (
        sum(bool(band_keys[2 * n] & band_keys[2 * n + 1]) for n in similar_indices)
        >= 0.99 * len(similar_indices)
        > 800
    )
    assert (
        band_keys[-2] & band_keys[-1]
    ), "very short lines meet although their grams have moved"
    if n_variants > 10**7:
        assert (
            np.mean(
                [bool(left & right) for left, right in combinations(band_keys[::2], 2)]
            )
            < 0.005
        )


def test_near_duplicates_use_few_buckets_and_each_pair_is_compared_once(
    spark, monkeypatch
):
    row_counts = Counter()
    original_staged = line_dedup.staged

    def stage_and_count(df, purpose, *args):
        staged_df = original_staged(df, purpose, *args)
        row_counts[purpose] += staged_df.count()
        return staged_df

    monkeypatch.setattr(line_dedup, "staged", stage_and_count)
    lines = [normalised(generate_text(seed, 70)).split() for seed in range(20)]
    edited_lines = [
        line[:-1] if n % 2 else line[35:] + line[:35] for n, line in enumerate(lines)
    ]
    result = dedup_lines(
        make_df(spark, list(enumerate(map(" ".join, lines + edited_lines))))
    )
    assert sorted(row.doc_id for row in result.collect() if row.removed_lines) == list(
        range(21, 40, 2)
    )
    assert row_counts["line-buckets"] < 60 and row_counts["line-pairs"] == 20


def test_clusters_lines_sharing_a_passage_without_materialising_all_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_staged = line_dedup.staged

    def stage_and_count(df, *args):
        staged_df = original_staged(df, *args)
        pair_counts.append(
            staged_df.count() if {"a", "b"} <= set(staged_df.columns) else 0
        )
        return staged_df

    monkeypatch.setattr(line_dedup, "staged", stage_and_count)
    rows = [
        (n, normalised(f"{generate_text(n, 13 + n % 5)} {generate_text(-1, 30)}"))
        for n in range(2, 242)
    ]
    pairs = (
        make_df(spark, rows)
        .toDF("a", "one")
        .join(make_df(spark, rows).toDF("b", "other"), F.expr("a < b"))
    )
    similar_pairs = pairs.where(
        "levenshtein(one, other, int(greatest(length(one), length(other)) / 5)) >= 0"
    )
    edges = {frozenset(pair) for pair in similar_pairs.select("a", "b").collect()}
    clusters = brute_force_components(
        [n for n, _ in rows], lambda *pair: frozenset(pair) in edges
    )
    representative_ids = {clusters[n]: n for n, _ in reversed(rows)}.values()
    expected = [
        (n, line, []) if n in representative_ids else (n, "", [0]) for n, line in rows
    ]
    assert_same_rows(dedup_lines(make_df(spark, rows)), expected)
    assert 20 < len(representative_ids) < len(rows) - 20
    assert sum(pair_counts) < 25 * len(rows)


def test_each_bucket_pass_scans_and_shuffles_sketches_once(spark, monkeypatch, setting):
    plans, original_staged = [], line_dedup.staged

    def capture_plan_and_stage(df, purpose, *args):
        if purpose == "line-candidates":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_staged(df, purpose, *args)

    monkeypatch.setattr(line_dedup, "staged", capture_plan_and_stage)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    line = generate_text(1, 40)
    assert_same_rows(
        dedup_lines(make_df(spark, [(1, f"{line}\n{line} too")])), [(1, line, [1])]
    )
    assert {
        (plan.count("Generate explode"), plan.count("- Exchange hashpartitioning"))
        for plan in plans
    } == {(1, 1)}


def test_oversized_buckets_pass_through_without_joining_all_bands(spark, staged_plans):
    """The sketches are synthetic: 6,000 share one bucket, and only 100 pairs among the rest are similar."""
    row_id = F.col("id")
    sketch_hashes = [
        F.xxhash64(F.when(row_id < 200, row_id % 100).otherwise(row_id), F.lit(n))
        for n in range(6)
    ]
    bands = [
        F.when(row_id >= 1_000, -1),
        F.when(row_id < 1_000, row_id % 100).otherwise(row_id),
    ]
    sketches = spark.range(7_000).select(
        row_id, row_id, row_id, F.lit(50), *sketch_hashes, *bands
    )
    sketches = sketches.toDF("sketch", *line_dedup._SKETCH_COLUMNS, "band_0", "band_1")
    band_keys = [F.col("band_0"), F.col("band_1")]
    actual = line_dedup._filter_with_candidates(
        sketches, band_keys, 1, LineMatchCriteria(), line_dedup._sketches_match
    )
    assert_same_rows(
        actual,
        [(n % 100, n) for n in range(200)] + [(-1, n) for n in range(1_000, 7_000)],
    )
    assert "LeftOuter" not in "".join(staged_plans)


def test_fingerprint_codegen_stays_under_jit_method_size_limit(spark, setting, capsys):
    setting("spark.sql.adaptive.enabled", "false")
    line = normalised(generate_text(1, 40))
    variants = make_df(
        spark, [(1, len(line), line)], "variant bigint, length int, normal string"
    )
    fingerprints = line_dedup.line_fingerprints(variants.repartition(2, "variant"))
    fingerprints.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )
    assert fingerprints.first().fingerprint % 2**64 == plain_fingerprint(line)


def test_selects_candidate_pairs_by_matching_hashes_within_jit_method_size_limit(
    spark, setting, capsys
):
    """The sketches are synthetic. Each pair in bucket N has exactly N matching 4-bit hashes."""
    setting("spark.sql.adaptive.enabled", "false")
    rng, rows = random.Random(4), []
    for bucket, part in product(range(97), range(8)):
        hashes, matching_indices = [rng.randrange(16) for _ in range(96)], rng.sample(
            range(96), bucket
        )
        for sketch in (
            hashes,
            [
                value if n in matching_indices else value ^ rng.randint(1, 15)
                for n, value in enumerate(hashes)
            ],
        ):
            packed = np.frombuffer(
                bytes.fromhex("".join(f"{value:x}" for value in sketch)), np.int64
            ).tolist()
            rows.append((bucket, part, len(rows), rng.getrandbits(63), 50, *packed))
    schema = ", ".join(
        f"{name} bigint" for name in ["bucket", "part", *line_dedup._SKETCH_COLUMNS]
    )
    pairs = line_dedup._initial_candidate_pairs(
        make_df(spark, rows, schema), LineMatchCriteria()
    )
    assert_same_rows(
        pairs,
        [
            (variant, variant + 1)
            for bucket, _, variant, *_ in rows[::2]
            if bucket >= 36
        ],
    )
    pairs.explain("codegen")
    generated_code = capsys.readouterr().out
    assert (
        "bitCount" in generated_code
        and max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < 8_000
    )


def test_line_normalisation_matches_reference(spark):
    lines = ["", " ", " A  b\tc, d - É 1 ", "a \u0301b 日本 𠀀 🙂 x", "Wörd " * 200_000]
    actual = make_df(spark, list(enumerate(lines))).select(
        "doc_id", line_dedup._normalise_line("text").alias("normal")
    )
    assert_same_rows(actual, list(enumerate(map(normalised, lines))))


@pytest.mark.parametrize("n_variants", [10, 10**7, 10**12])
def test_pigeonhole_masks_cover_any_difference_within_hamming_radius(n_variants):
    masks = pigeonhole_masks(3, n_variants)
    rng = random.Random(0)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(flipped_bits & ~mask == 0 for mask in masks)
    assert (
        n_variants / 2 ** (64 - max((mask % 2**64).bit_count() for mask in masks))
        < 4_096
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_df(spark, [])).count() == 0
