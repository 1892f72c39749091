"""Tests for the edit-distance fast paths against exact Levenshtein distance. All texts and edits are synthetic."""

import random

from pyspark.sql import functions as F

from pulsemart.llm.edit_distance import (
    anchored_distance,
    ends_exceed_distance,
    unmatched_bytes,
    within_edit_distance,
    wordwise_distance,
)
from tests.llm.support import make_df, generate_text
from tests.support.compare import to_tuples


def with_distances(spark, pairs):
    return make_df(spark, pairs, "left string, right string").withColumn(
        "distance", F.levenshtein("left", "right")
    )


def test_within_edit_distance_is_exact_at_the_threshold(spark):
    rng = random.Random(1)
    pairs = [("", ""), ("", "a" * 200), ("a" * 200, ""), ("ab " * 90, "ab " * 80)]
    for i in range(300):
        alphabet = rng.choice(
            [
                "ab ",
                "abcdefghijklmnopqrstuvwxyz   ",
                "aéßжш日本語天気 ",
                "abcdefgh𠀀𠀁 ",
            ]
        )
        affixes = [
            "".join(rng.choices(alphabet, k=rng.randrange(rng.choice([2, 12, 60]))))
            for _ in range(4)
        ]
        # Periodic passages make anchors match at the wrong offsets.
        passage = (
            "".join(rng.choices(alphabet, k=rng.choice([1, 3, 7, 20, 200, 200]))) * 200
        )[: 90 + i % 110]
        right_chars = list(affixes[2] + passage[rng.choice([0, 0, 9]) :] + affixes[3])
        for _ in range(rng.choice([0, 0, 2, 20])):
            right_chars[rng.randrange(len(right_chars))] = rng.choice(["", "x", "x y"])
        pairs.append((affixes[0] + passage + affixes[1], "".join(right_chars)))
    pairs += [
        (line := generate_text(1, 400), line.replace("a", "0")),
        (line, line[:-300].replace(" ", "\n")),
    ]
    cases = with_distances(spark, pairs).withColumn(
        "allowed", F.expr("explode(array(distance - 1, distance, 0, 25))")
    )
    is_within = within_edit_distance(
        F.col("left"), F.col("right"), F.col("allowed")
    ).alias("found")
    results = to_tuples(
        cases.filter("allowed >= 0").select(F.expr("distance <= allowed"), is_within)
    )
    assert set(results) == {(True, True), (False, False)}


def test_anchored_bound_is_tight_for_near_duplicates_with_shifted_words(spark):
    def apply_edits(line):
        edits = {3: "", 11: "other ", 19: "two more "}
        return "".join(
            edits.get(i % 24, f"{word} ") for i, word in enumerate(line.split())
        )

    pairs = with_distances(
        spark,
        [
            (line := generate_text(seed, 40 + 10 * seed), apply_edits(line))
            for seed in range(20)
        ],
    )
    bounds = to_tuples(
        pairs.select(
            "distance", anchored_distance(F.col("left"), F.col("right")).alias("bound")
        )
    )
    assert all(distance <= bound <= 1.1 * distance for distance, bound in bounds)


def test_wordwise_bound_is_tight_for_repetitive_near_duplicates(spark):
    runs = [" ".join([word] * 120) for word in generate_text(2, 4).split()]
    pairs = [
        (line := " ".join(runs), line.replace(runs[0], runs[0].replace(" ", "s ")))
    ]
    pairs += [
        (
            line := " ".join([f"{generate_text(3, 9)} 日本𠀀"] * 30),
            line.replace("日本", "日本語です"),
        )
    ]
    edge_cases = [
        ("", ""),
        ("", "a b"),
        (" a  b ", ""),
        ("a" * 2_000, "a " * 900),
        (line, line[700:]),
    ]
    left, right, distance = map(F.col, ("left", "right", "distance"))
    bound = wordwise_distance(left, right, 128).alias("bound")
    tight_bounds, loose_bounds = (
        to_tuples(with_distances(spark, cases).select(distance, bound))
        for cases in (pairs, edge_cases)
    )
    assert all(
        0 < exact <= upper_bound <= 1.1 * exact for exact, upper_bound in tight_bounds
    )
    assert all(exact <= upper_bound for exact, upper_bound in loose_bounds)
    for is_likely in (True, False):
        checks = [
            within_edit_distance(left, right, distance - delta, is_likely).alias(
                f"less_{delta}"
            )
            for delta in (0, 1)
        ]
        assert set(
            to_tuples(with_distances(spark, pairs + edge_cases[1:]).select(*checks))
        ) == {(True, False)}


def test_upper_and_lower_bounds_hold_for_random_texts(spark):
    rng = random.Random(2)
    pairs = [("", ""), ("", "a b"), (" a  b\n", ""), ("é " * 80, "è " * 3)]
    for _ in range(2_000):
        alphabet = rng.choice(["ab ", "abcdefgh  \n", "éèж日本𠀀𠀁 "])
        parts = [
            "".join(rng.choices(alphabet, k=rng.randrange(rng.choice([2, 40]))))
            for _ in range(5)
        ]
        pairs.append((parts[0] + parts[4] + parts[1], parts[2] + parts[4] + parts[3]))
    left, right, distance = map(F.col, ("left", "right", "distance"))
    violates_bound = (unmatched_bytes(left, right) < distance) | ends_exceed_distance(
        left, right, distance
    )
    assert set(
        to_tuples(with_distances(spark, pairs).select(violates_bound.alias("fault")))
    ) == {(False,)}


def test_bounds_accept_near_duplicates_and_reject_partial_overlaps(spark):
    def apply_edits(line):
        edits = {3: "", 15: "other ", 27: "two more "}
        return "".join(
            edits.get(i % 40, f"{word} ") for i, word in enumerate(line.split())
        )

    passage = generate_text(0, 60)
    seeds = range(1, 21)
    near_duplicates = [
        (line := generate_text(seed, 40 + 10 * seed), apply_edits(line))
        for seed in seeds
    ]
    partial_overlaps = [
        (
            f"{generate_text(seed, 45)} {passage}",
            f"{generate_text(100 + seed, 45)} {passage}",
        )
        for seed in seeds
    ]
    partial_overlaps += [(a[::-1], b[::-1]) for a, b in partial_overlaps]
    left = F.col("left")
    right = F.col("right")
    max_distance = F.expr("int(length(left) / 5)")
    checks = [
        (unmatched_bytes(left, right) <= max_distance).alias("near"),
        ends_exceed_distance(left, right, max_distance).alias("far"),
    ]
    assert set(to_tuples(with_distances(spark, near_duplicates).select(*checks))) == {
        (True, False)
    }
    assert set(to_tuples(with_distances(spark, partial_overlaps).select(*checks))) == {
        (False, True)
    }
