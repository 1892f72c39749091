"""Tests for quality rule evaluation, filtering policies and rule ablations."""

from collections import Counter

import pytest

from pulsemart.llm import quality_rules as rules
from pulsemart.llm import queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, to_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
CLEAN_TEXT = generate_text(1, 120) + "."
LINES = [generate_text(seed, 10) + "." for seed in range(12)]
# One synthetic text per rule, constructed to fail that rule.
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(2, 49),
    "repeated_phrases": f"{generate_text(3, 40)} {generate_text(3, 40)}",
    "odd_word_length": " ".join(word * 3 for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(",", "###"),
    "few_letters": " ".join(
        f"{word} {index}" for index, word in enumerate(CLEAN_TEXT.split())
    ),
    "shouting": CLEAN_TEXT.upper(),
    "one_word_dominates": CLEAN_TEXT.replace(" ", " cheap "),
    "repeated_lines": "\n".join(LINES[:6] + LINES[:4]),
    "bullet_list": "\n".join(f"• {line}" for line in LINES),
    "teasers": "\n".join(f"{line}.." for line in LINES),
    "garbled": CLEAN_TEXT.replace("k", "�"),
    "no_stop_words": " ".join(
        word for word in CLEAN_TEXT.split() if word not in rules.STOP_WORDS
    ),
    "few_sentences": "\n".join(line.rstrip(".") for line in LINES),
}


def reference_base_metrics(doc_id, text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    rows = EDGE_CASE_DOCUMENTS + [(20, "a b"), (21, "c a b c"), (22, "a a a a")]
    rows += [(23, "x\n \nx\n \nx \n<#>\nx\r"), (24, "a b")]
    evaluated_df = rules.evaluate_rules(
        with_extra_columns(make_df(spark, rows), "N_WORDS", "failure_bits", "_fields")
    )
    assert_same_rows(
        evaluated_df.select(*BASE_COLUMNS),
        [reference_base_metrics(*row) for row in rows],
    )
    assert to_tuples(evaluated_df.select("_fields").distinct()) == [("extra",)]


def test_each_rule_rejects_its_failing_text_and_accepts_clean_text(spark):
    documents_df = make_df(
        spark,
        [*FAILING_TEXT_BY_RULE.items(), ("", CLEAN_TEXT)],
        "rule string, text string",
    )
    for row in rules.apply_policy(
        rules.evaluate_rules(documents_df), rules.STRICT_POLICY
    ).collect():
        assert row.rule in row.failed_rules.split(",")
        assert row.kept == (row.rule == "")


def test_ablations_match_rerunning_each_policy_without_each_rule(spark):
    evaluated_df = rules.evaluate_rules(
        make_df(
            spark,
            list(
                enumerate(
                    [*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT, CLEAN_TEXT, None]
                )
            ),
        )
    )
    failure_masks = [bits for (bits,) in to_tuples(evaluated_df.select("failure_bits"))]

    def count_passing(active_rules):
        return sum(
            not any(bits >> rule.bit & 1 for rule in active_rules)
            for bits in failure_masks
        )

    expected = [
        (
            policy.version,
            rule.name,
            len(failure_masks),
            count_passing(policy.rules),
            len(failure_masks) - count_passing([rule]),
        )
        + (
            count_passing(set(policy.rules) - {rule}) - count_passing(policy.rules),
            count_passing(set(policy.rules) - {rule}),
        )
        for policy in rules.POLICIES
        for rule in policy.rules
    ]
    assert_same_rows(rules.compute_rule_ablations(evaluated_df), expected)


def test_filter_by_policy_preserves_input_columns(spark):
    documents_df = with_extra_columns(
        make_df(
            spark, [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (2, None), (None, CLEAN_TEXT)]
        ),
        "n_words",
        "_row",
    )
    assert_same_rows(
        rules.filter_by_policy(documents_df),
        [(doc_id, CLEAN_TEXT, "extra", "extra") for doc_id in (1, 1, None)],
    )


def test_empty_input_returns_no_rows(spark):
    evaluated_df = rules.evaluate_rules(make_df(spark, []))
    assert (
        evaluated_df.count() == rules.compute_rule_ablations(evaluated_df).count() == 0
    )


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        rules.evaluate_rules(
            make_df(spark, []), [*rules.RULES, rules.Rule(0, "again", "false")]
        )


def test_sample_metrics_match_reference_and_predictions_agree_with_labels(
    spark, samples
):
    data_dir = samples / "sf0.01"
    result = queries.quality_ledger(spark, str(data_dir)).toArrow()
    expected = [
        reference_base_metrics(*row)
        for row in read_sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected]
    assert_same_rows(result.select([*BASE_COLUMNS, "base_failed"]), expected)
    labels = read_sample_rows(data_dir, "labels", "doc_id", "quality")
    predictions = {
        doc_id: kept
        for doc_id, n, kept in to_tuples(result.select(["doc_id", "n_words", "kept"]))
        if n >= 50
    }
    confusion = Counter((label, predictions.get(doc_id)) for doc_id, label in labels)
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )
