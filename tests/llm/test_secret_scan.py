"""Test secret patterns against reference regular expressions, and inferred formats on held-out tokens.

All credentials in this module are synthetic.
"""

import hashlib
import random
import re
import string

import pytest

from pulsemart.llm import queries
from pulsemart.llm.automata import END_SYMBOL, FormatModel, learn_automaton

ALPHANUMERIC = string.ascii_letters + string.digits
CREDENTIAL_SCHEMA = "format string, credential string"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX = "0123456789abcdef" * 2


def reference_spans(text):
    patterns = [
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_credential(rng):
    return f"zq-{''.join(rng.choices(string.digits, k=10))}-{''.join(rng.choices(ALPHANUMERIC, k=24))}"


def test_automaton_learns_prefix_as_state_chain_and_body_as_self_loop():
    rng = random.Random(0)
    automaton = learn_automaton(
        "key_" + "".join(rng.choices("0123456789abcdef", k=20)) for _ in range(200)
    )
    assert [set(state) for state in automaton] == [
        {"k"},
        {"e"},
        {"y"},
        {"_"},
        {*"0123456789abcdef", END_SYMBOL},
    ]
    assert sum(count for state in automaton for _, count in state.values()) == 200 * 25
    model = FormatModel(automaton)
    assert model.log2_likelihood("key_" + HEX[:20]) == pytest.approx(-4 * 20 - 6, abs=2)
    assert (
        model.log2_likelihood("kez_" + HEX[:20]) < -200
        and model.log2_likelihood("key_" + "g" * 20) < -200
    )
