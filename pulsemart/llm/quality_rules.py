"""Heuristic quality rules, evaluated into per-document metrics and a failure bitmask.

The texts are scanned once, by ``evaluate_rules``. A policy is only a mask over the failure bits, so
applying a new policy version or running a rule ablation needs no second pass over the corpus.
Most thresholds follow the Gopher (Rae et al., 2021) and C4 (Raffel et al., 2020) filters.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.frames import unique_column_name, with_struct_fields
from pulsemart.llm.texts import (
    sizes_to_offsets,
    apply_text_udf,
    offsets_to_segment_ids,
    sum_segments,
    split_words,
    get_text_buffers,
)

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the be to of and that have with a in is
    der die das und den zu mit nicht von ist
    le la les de des et un une du en
    el los las que y por del se con para
""".split()

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "n_letter_words",
    "n_capital_words",
    "n_stop_words",
    "n_garbled_words",
    "n_top_word",
    "n_lines",
    "line_chars",
    "n_dup_lines",
    "dup_line_chars",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_sentence_lines",
)


@dataclass(frozen=True)
class Rule:
    """A SQL failure condition on the metric columns. Persisted results rely on ``bit`` never changing."""

    bit: int
    name: str
    fails_if: str

    def __post_init__(self) -> None:
        if not 0 <= self.bit < 63:
            raise ValueError(f"The bit of rule {self.name} must be from 0 to 62")


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule(3, "symbols", "100 * n_symbols > 10 * n_words"),
    Rule(4, "few_letters", "100 * n_letter_words < 80 * n_words"),
    Rule(5, "shouting", "100 * n_capital_words > 30 * n_words"),
    Rule(6, "one_word_dominates", "100 * n_top_word > 30 * n_words"),
    Rule(
        7,
        "repeated_lines",
        "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 30 * line_chars",
    ),
    Rule(8, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "teasers", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(10, "garbled", "100 * n_garbled_words > 5 * n_words"),
    Rule(11, "no_stop_words", "n_stop_words < 2"),
    Rule(12, "few_sentences", "100 * n_sentence_lines < 12 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned rule set that keeps only the documents passing all of its rules."""

    version: str
    rules: Sequence[Rule]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum({1 << rule.bit for rule in self.rules})

    def keeps(self) -> Column:
        """Return a predicate on ``failure_bits`` that is true for rows passing the policy."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("v1", RULES[:2])
STANDARD_POLICY = Policy("v2", RULES[:11])
# Also requires full sentences in one of the languages covered by STOP_WORDS.
STRICT_POLICY = Policy("v3", RULES)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` of each full text and the ``failure_bits`` of ``rules``, without a shuffle.

    Words are split on ASCII whitespace and lines on ``\\n``; blank lines are ignored.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once in the text, and
    ``n_dup_lines`` counts the lines that duplicate an earlier line.

    A null or empty text gets 0 for every metric and fails ``too_short``. Rows are evaluated independently, so
    duplicates are preserved and empty input gives empty output. Other columns pass through, except that output
    columns overwrite input columns of the same name.
    """
    if len({rule.bit for rule in rules}) < len(rules):
        raise ValueError("Every rule needs a bit of its own")
    schema_ddl = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    rule_bits = [
        F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    ]
    failure_bits = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), rule_bits, F.lit(0).cast("bigint")
    )
    return with_struct_fields(
        documents, apply_text_udf(text_column, _compute_metrics, schema_ddl)
    ).withColumn("failure_bits", failure_bits)


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept``, the ``policy`` version and comma-separated ``failed_rules`` to the ``evaluate_rules`` output."""
    failed_names = [
        F.when(F.getbit("failure_bits", F.lit(rule.bit)) == 1, rule.name)
        for rule in policy.rules
    ]
    return rule_results.withColumns(
        {
            "kept": policy.keeps(),
            "policy": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed_names),
        }
    )


def filter_by_policy(
    documents: DataFrame, policy: Policy = STANDARD_POLICY, text_column: str = "text"
) -> DataFrame:
    """Return the documents that pass ``policy``, with their columns unchanged."""
    row_column = unique_column_name(documents, "_row")
    wrapped = documents.select(
        F.struct("*").alias(row_column), F.col(text_column).alias("text")
    )
    return (
        evaluate_rules(wrapped, policy.rules)
        .where(policy.keeps())
        .select(f"{row_column}.*")
    )


def compute_rule_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule in each policy from the row counts per distinct ``failure_bits`` value.

    Returns one row per policy and rule: ``n_documents``, ``n_kept`` (pass the policy), ``n_failed`` (fail the rule),
    ``n_failed_alone`` (fail only this rule of the policy) and ``n_kept_without`` (pass if the rule is removed).
    Empty input gives empty output.
    """
    policy_rules = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule.name).alias("rule"),
            F.lit(policy.mask).cast("bigint").alias("mask"),
            F.lit(1 << rule.bit).cast("bigint").alias("bit"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    failures = F.col("failure_bits").bitwiseAND(F.col("mask"))
    bit = F.col("bit")
    conditions = {
        "n_documents": F.lit(True),
        "n_kept": failures == 0,
        "n_failed": failures.bitwiseAND(bit) != 0,
        "n_failed_alone": failures == bit,
        "n_kept_without": failures.bitwiseAND(F.bitwise_not(bit)) == 0,
    }
    bitmask_counts = (
        rule_results.groupBy("failure_bits")
        .count()
        .select("*", F.inline(F.array(*policy_rules)))
    )
    return bitmask_counts.groupBy("policy", "rule").agg(
        *[
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ]
    )


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_text_buffers(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    return {
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        **_compute_word_metrics(texts),
        **_compute_line_metrics(texts),
    }


def _compute_word_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    encoded = words.strings().dictionary_encode()
    vocabulary = pc.ascii_rtrim(encoded.dictionary, " ")
    codes = encoded.indices.to_numpy()
    vocabulary_metrics = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_letter_words": pc.match_substring_regex(vocabulary, r"\pL"),
        "n_capital_words": pc.and_(
            pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(vocabulary), 1)
        ),
        "n_stop_words": pc.is_in(
            pc.ascii_lower(vocabulary), pa.array(STOP_WORDS, vocabulary.type)
        ),
        "n_garbled_words": pc.match_substring_regex(
            vocabulary, r"[\x00-\x08\x0E-\x1F\x{FFFD}]"
        ),
    }
    sums = {
        name: sum_segments(np.asarray(values)[codes], words.bounds)
        for name, values in vocabulary_metrics.items()
    }

    # Encode (text, word) pairs so that the counts below are scoped to a single text.
    text_ids = offsets_to_segment_ids(words.bounds)
    text_word_codes = _encode_pairs(text_ids, codes)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts, text_ids, np.bincount(text_word_codes)[text_word_codes]
    )
    repeat_counts = sum_segments(
        _repeated_ngram_mask(text_word_codes, text_ids), words.bounds
    )
    return {
        "n_words": np.diff(words.bounds),
        "n_top_word": top_word_counts,
        "n_repeat_words": repeat_counts,
        **sums,
    }


def _repeated_ngram_mask(codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    trigrams = _encode_pairs(_encode_pairs(codes[:-2], codes[1:-1]), codes[2:])
    repeat_starts = np.flatnonzero(
        (np.bincount(trigrams)[trigrams] > 1) & (text_ids[:-2] == text_ids[2:])
    )
    mask = np.zeros(len(codes), bool)
    mask[repeat_starts[:, None] + np.arange(3)] = True
    return mask


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = sizes_to_offsets(pc.list_value_length(line_lists).to_numpy())
    trimmed = pc.ascii_trim_whitespace(lines)
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    line_lengths = pc.utf8_length(lines).to_numpy()
    is_duplicate = pd.Index(
        _encode_pairs(
            offsets_to_segment_ids(offsets),
            lines.dictionary_encode().indices.to_numpy(),
        )
    ).duplicated()
    line_metrics = {
        "n_lines": has_word,
        "line_chars": line_lengths,
        "n_dup_lines": is_duplicate,
        "dup_line_chars": is_duplicate * line_lengths,
        "n_bullet_lines": pc.match_substring_regex(trimmed, r"^([•◦▪‣]|[-*] )"),
        "n_ellipsis_lines": pc.match_substring_regex(trimmed, r"(\.\.\.|…)$"),
        "n_sentence_lines": pc.match_substring_regex(trimmed, r"""[.!?"'”»。！？]$"""),
    }
    return {
        name: sum_segments(np.asarray(values) * has_word, offsets)
        for name, values in line_metrics.items()
    }


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 31-bit codes, giving each distinct pair a dense integer id."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
