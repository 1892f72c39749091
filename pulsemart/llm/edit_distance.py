"""Exact edit distance threshold checks, using only column expressions.

The full Levenshtein matrix takes quadratic time. Splitting both texts into the same number of segments and summing
the segment distances gives an upper bound, so cheap splits are tried first to accept long pairs early. The distances
between prefixes and between suffixes are lower bounds, which can reject a pair before the full matrix is computed.
"""

from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemart.functions.reuse import evaluate_once

# Up to this length, the full matrix is as cheap as any bound.
_SHORT_CHARS = 96
# Above this length, an inconclusive bound costs little compared with the full matrix.
_LONG_CHARS = 4_096
# Minimum spacing between splits of near-duplicates, and an anchor length chosen to exceed that of a common word.
_STEP_CHARS, _ANCHOR_CHARS = 20, 10
# Segments spanning more steps than this are too dissimilar to be worth comparing.
_MAX_STEPS = 6
# Segment lengths for texts with denser edits, and the minimum segment count that makes splitting worthwhile.
_PIECE_CHARS, _MIN_PIECES = (128, 1024), 12
# Short words match by chance, so each search window is a multiple of the word length plus the gap, capped in bytes.
_REACH, _MAX_GAP_BYTES = 4, 96
# Unrelated text takes under one edit per character, so a prefix or suffix needs this many characters per allowed edit.
_END_CHARS_PER_EDIT = 1.6
# Prefixes or suffixes are not worth comparing if they share most of the anchors at these relative positions.
_PROBE_POSITIONS = (0.2, 0.45, 0.7)


def within_edit_distance(
    left: Column, right: Column, max_edits: Column, expect_match: bool = True
) -> Column:
    """Check whether the edit distance between two texts is at most ``max_edits``, which must be non-negative.

    Upper bounds can only accept a pair, so unless ``expect_match`` is set they are evaluated only for long texts.
    """
    bound_checks = [
        unmatched_bytes(left, right) <= max_edits,
        anchored_distance(left, right) <= max_edits,
    ]
    for chars in _PIECE_CHARS:
        for distance_fn in (wordwise_distance, _piecewise_distance):
            bound_checks.append(
                (F.length(left) > _MIN_PIECES * chars)
                & (distance_fn(left, right, chars) <= max_edits)
            )
    levenshtein_check = _within_levenshtein(left, right, max_edits)
    exact_check = ~ends_exceed_distance(left, right, max_edits) & levenshtein_check
    any_bound_passes = reduce(lambda acc, check: acc | check, bound_checks)
    early_accept = (
        any_bound_passes
        if expect_match
        else (F.length(left) > _LONG_CHARS) & any_bound_passes
    )
    return F.when(F.length(left) <= _SHORT_CHARS, levenshtein_check).otherwise(
        early_accept | exact_check
    )


def ends_exceed_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether the prefixes or suffixes alone prove that the edit distance exceeds ``max_edits``.

    Trimming the same number of characters from the same side of both texts never increases their distance.
    """

    def exceeds_threshold(pair: Column) -> Column:
        one, other = pair[0], pair[1]
        starts = [
            (F.length(one) * fraction).cast("int") for fraction in _PROBE_POSITIONS
        ]
        n_found = sum(
            F.contains(other, F.substr(one, start, F.lit(_ANCHOR_CHARS))).cast("int")
            for start in starts
        )
        return (2 * n_found < len(_PROBE_POSITIONS)) & ~_within_levenshtein(
            one, other, max_edits
        )

    def either_end_exceeds(n_trimmed: Column) -> Column:
        pairs = [
            F.array(*[take(text, F.length(text) - n_trimmed) for text in (left, right)])
            for take in (F.left, F.right)
        ]
        return F.exists(F.array(*pairs), exceeds_threshold)

    excess_chars = (
        F.greatest(F.length(left), F.length(right)) - max_edits * _END_CHARS_PER_EDIT
    )
    return evaluate_once(
        F.greatest(excess_chars, F.lit(0)).cast("int"), either_end_exceeds
    )


def unmatched_bytes(left: Column, right: Column) -> Column:
    """Return an upper bound on the edit distance by greedily matching words in order and summing the gaps.

    No matrix is needed: each gap costs the byte length of its longer side. Slicing bytes avoids scanning the prefix.
    """

    def sum_gaps(right_bytes: Column) -> Column:
        def match_word(acc: Column, word: Column) -> Column:
            def advance(skipped: Column) -> Column:
                return F.array(
                    start + skipped + size, F.lit(0), edits + F.greatest(gap, skipped)
                )

            start = acc[0]
            gap = acc[1]
            edits = acc[2]
            size = F.octet_length(word)
            window = F.substr(
                right_bytes, start, F.least(gap, F.lit(_MAX_GAP_BYTES)) + _REACH * size
            ).cast("string")
            match_offset = F.octet_length(
                F.call_function("substring_index", window, word, F.lit(1))
            )
            return (
                F.when(
                    F.substr(right_bytes, start, size).cast("string") == word,
                    F.array(start + size, F.lit(0), edits + gap),
                )
                .when(F.contains(window, word), evaluate_once(match_offset, advance))
                .otherwise(F.array(start, gap + size, edits))
            )

        def finalize(acc: Column) -> Column:
            start, gap, edits = acc[0], acc[1], acc[2]
            return edits + F.greatest(gap, F.octet_length(right_bytes) + 1 - start)

        words = F.regexp_extract_all(left, F.lit("[^ ]++ ?| "), 0)
        return F.aggregate(
            words, F.array(F.lit(1), F.lit(0), F.lit(0)), match_word, finalize
        )

    return evaluate_once(right.cast("binary"), sum_gaps)


def anchored_distance(left: Column, right: Column) -> Column:
    """Return an upper bound on the edit distance by splitting both texts where an anchor of ``left`` matches nearby."""

    def sum_distances(step: Column) -> Column:
        segment_edits = partial(_segment_distance, most_chars=_MAX_STEPS * step)

        def match_anchor(acc: Column, anchor_pos: Column) -> Column:
            def advance(match_offset: Column) -> Column:
                segments = F.substr(left, acc["left"], n_chars), F.substr(
                    right, acc["right"], match_offset
                )
                edits = evaluate_once(
                    F.array(*segments), lambda pair: segment_edits(pair[0], pair[1])
                )
                next_acc = _named_struct(
                    left=anchor_pos,
                    right=acc["right"] + match_offset,
                    edits=acc["edits"] + edits,
                )
                return F.when(match_offset >= 0, next_acc).otherwise(acc)

            n_chars = anchor_pos - acc["left"]
            window = F.substr(right, acc["right"], 2 * (n_chars + step))
            return evaluate_once(
                F.instr(window, F.substr(left, anchor_pos, F.lit(_ANCHOR_CHARS))) - 1,
                advance,
            )

        def finalize(acc: Column) -> Column:
            return acc["edits"] + segment_edits(
                F.substr(left, acc["left"]), F.substr(right, acc["right"])
            )

        positions = F.sequence(
            F.lit(1), F.greatest(F.length(left) - _ANCHOR_CHARS, F.lit(1)), step
        )
        return F.aggregate(
            positions,
            _named_struct(left=F.lit(1), right=F.lit(1), edits=F.lit(0)),
            match_anchor,
            finalize,
        )

    # Each split scans the texts from the start up to its position, so longer texts use a larger step.
    return evaluate_once(
        F.greatest(F.sqrt(F.length(left)).cast("int"), F.lit(_STEP_CHARS)),
        sum_distances,
    )


def wordwise_distance(left: Column, right: Column, chars: int) -> Column:
    """Return an upper bound on the edit distance by splitting each text's words evenly into segments.

    Segments are about ``chars`` long. They stay aligned in repetitive texts, where anchors match at wrong positions.
    """

    def sum_distances(tokenized: Column) -> Column:
        def get_segment(words: Column, index: Column) -> Column:
            start, end = (
                F.floor(F.size(words) * boundary / tokenized["pieces"])
                for boundary in (index - 1, index)
            )
            return F.array_join(F.slice(words, start + 1, end - start), "")

        def add_distance(acc: Column, index: Column) -> Column:
            segments = F.array(
                get_segment(tokenized["left"], index),
                get_segment(tokenized["right"], index),
            )
            return acc + evaluate_once(
                segments,
                lambda pair: _segment_distance(pair[0], pair[1], _MAX_STEPS * chars),
            )

        return F.aggregate(
            F.sequence(F.lit(1), tokenized["pieces"]), F.lit(0), add_distance
        )

    n_segments = F.floor(F.length(left) / chars) + 1
    return evaluate_once(
        _named_struct(
            left=F.split(left, "(?= )"),
            right=F.split(right, "(?= )"),
            pieces=n_segments,
        ),
        sum_distances,
    )


def _within_levenshtein(left: Column, right: Column, max_edits: Column) -> Column:
    return F.call_function("levenshtein", left, right, max_edits) >= 0


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _segment_distance(one: Column, other: Column, most_chars: Column | int) -> Column:
    """Return the edit distance, or the longer length if the segments differ and one is null or over ``most_chars``."""
    max_length = F.greatest(F.length(one), F.length(other))
    return F.coalesce(
        F.when(one == other, 0).when(
            max_length <= most_chars, F.levenshtein(one, other)
        ),
        max_length,
    )


def _piecewise_distance(left: Column, right: Column, chars: int) -> Column:
    segments = [
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chars}}}"), 0)
        for text in (left, right)
    ]
    edits = F.zip_with(
        *segments, lambda one, other: _segment_distance(one, other, chars)
    )
    return F.aggregate(edits, F.lit(0), lambda acc, x: acc + x)
