"""Probabilistic automata for string formats, learned by ALERGIA (Carrasco and Oncina, 1994)."""

import math
from collections import Counter, deque
from collections.abc import Iterable, Iterator

# End-of-string marker.
END_SYMBOL = ""

# One transition table per state, mapping each observed symbol to (next state, count). State 0 is the start state.
Automaton = list[dict[str, tuple[int, int]]]

# Approximate alphabet size, used to smooth the probability of symbols that a state has never seen.
_ALPHABET_SIZE = 64


class _State:
    """A node of the prefix tree, which becomes an automaton state after merging."""

    def __init__(self) -> None:
        self.counts: Counter[str] = Counter()
        self.successors: dict[str, _State] = {}


def learn_automaton(examples: Iterable[str], alpha: float = 0.05) -> Automaton:
    """Build a prefix tree from the examples and merge states that are indistinguishable at significance level ``alpha``.

    A fixed prefix stays a chain of states, while a random body collapses into a loop over its alphabet.
    Each state's parent is tried first as a merge target, so that rare branches cannot overgeneralize a prefix.
    """
    root = _build_prefix_tree(sorted(examples))
    hoeffding_factor = math.sqrt(math.log(2 / alpha) / 2)
    state_ids = {root: 0}
    frontier = deque((root, symbol) for symbol in root.successors)
    while frontier:
        parent, symbol = frontier.popleft()
        state = parent.successors[symbol]
        merge_target = next(
            (
                candidate
                for candidate in (parent, *reversed(state_ids))
                if _are_compatible(candidate, state, hoeffding_factor)
            ),
            None,
        )
        if merge_target is None:
            state_ids[state] = len(state_ids)
            frontier.extend((state, next_symbol) for next_symbol in state.successors)
        else:
            parent.successors[symbol] = merge_target
            frontier.extend(
                (from_state, next_symbol)
                for from_state, next_symbol in _merge_branch(state, merge_target)
                if from_state in state_ids
            )
    return [
        {
            symbol: (state_ids[state.successors.get(symbol, state)], count)
            for symbol, count in state.counts.items()
        }
        for state in state_ids
    ]


class FormatModel:
    """Scores strings with an automaton. An unseen symbol gets a very low probability and leaves the state unchanged."""

    def __init__(self, automaton: Automaton):
        self._states = []
        for state_id, transitions in enumerate(automaton):
            total = sum(count for _, count in transitions.values()) + 1
            scored_transitions = {
                symbol: (next_state, math.log2(count / total))
                for symbol, (next_state, count) in transitions.items()
            }
            self._states.append(
                (scored_transitions, (state_id, -math.log2(total * _ALPHABET_SIZE)))
            )

    def log2_likelihood(self, text: str, floor: float = -math.inf) -> float:
        """Return the log2 probability of the whole text, stopping early once the running total falls below ``floor``."""
        state, total = 0, 0.0
        for symbol in (*text, END_SYMBOL):
            transitions, fallback = self._states[state]
            state, log_prob = transitions.get(symbol, fallback)
            total += log_prob
            if total < floor:
                break
        return total


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.successors:
                state.successors[symbol] = _State()
            state = state.successors[symbol]
        state.counts[END_SYMBOL] += 1
    return root


def _are_compatible(target: _State, branch: _State, hoeffding_factor: float) -> bool:
    """Apply Hoeffding's test to the next-symbol and character-class frequencies of both states and their shared successors."""
    pairs = [(target, branch)]
    while pairs:
        left, right = pairs.pop()
        n_left = left.counts.total()
        n_right = right.counts.total()
        tolerance = hoeffding_factor * (n_left**-0.5 + n_right**-0.5)
        if tolerance >= 1:
            continue
        freq_diffs: Counter = Counter()
        for symbol in left.counts | right.counts:
            freq_diffs[symbol] = (
                left.counts[symbol] / n_left - right.counts[symbol] / n_right
            )
            freq_diffs[
                symbol.isdigit(), symbol.islower(), symbol.isupper()
            ] += freq_diffs[symbol]
        if max(map(abs, freq_diffs.values())) > tolerance:
            return False
        shared_symbols = left.successors.keys() & right.successors.keys()
        pairs += [
            (left.successors[symbol], right.successors[symbol])
            for symbol in shared_symbols
        ]
    return True


def _merge_branch(branch: _State, target: _State) -> Iterator[tuple[_State, str]]:
    """Merge the counts of ``branch`` and its descendants into ``target``, yielding each newly added transition."""
    pairs = [(target, branch)]
    while pairs:
        target_state, source_state = pairs.pop()
        target_state.counts.update(source_state.counts)
        for symbol, successor in source_state.successors.items():
            if symbol in target_state.successors:
                pairs.append((target_state.successors[symbol], successor))
            else:
                target_state.successors[symbol] = successor
                yield target_state, symbol
