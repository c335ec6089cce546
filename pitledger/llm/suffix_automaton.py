"""Generalized suffix automaton over symbol sequences, with matching statistics queries.

Based on Blumer et al., "The smallest automaton recognizing the subwords of a text".
"""

from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np

from pitledger.llm.ragged import Ragged


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton stored in flat arrays, using at most about 70 bytes per reference symbol.

    Transitions are keyed by ``state * len(alphabet) + symbol_index``.
    """

    alphabet: np.ndarray
    move_keys: np.ndarray
    move_targets: np.ndarray
    links: np.ndarray
    longest: np.ndarray
    longest_repeated: np.ndarray

    @classmethod
    def build(cls, reference: Ragged, row_counts: np.ndarray) -> Self:
        """Build the automaton over all rows of ``reference``, given each row's occurrence count."""
        alphabet, symbols = np.unique(reference.values, return_inverse=True)
        transitions, links, max_lens, end_states = _build_automaton(
            symbols.tolist(), reference.offsets.tolist()
        )
        links = np.array(links, np.int32)
        max_lens = np.array(max_lens, np.int32)

        sources = np.repeat(
            np.arange(len(transitions)), np.fromiter(map(len, transitions), np.int64)
        )
        keys = sources * len(alphabet) + np.fromiter(
            chain.from_iterable(transitions), np.int64
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        key_order = np.argsort(keys, kind="stable")

        # A state's substrings occur once per prefix ending in that state, plus at least once per
        # incoming suffix link. Any state with an incoming link therefore occurs at least twice.
        occurrences = np.bincount(
            end_states, np.repeat(row_counts, reference.lengths), len(transitions)
        )
        occurrences = occurrences + np.bincount(links[1:], minlength=len(transitions))
        max_repeat_lens = np.where(
            occurrences > 1, max_lens, max_lens[np.maximum(links, 0)]
        )
        return cls(
            alphabet,
            keys[key_order],
            targets[key_order],
            links,
            max_lens,
            max_repeat_lens,
        )

    def matching_statistics(
        self, texts: Ragged, repeated_only: bool = False
    ) -> np.ndarray:
        """Return the length of the longest reference match ending at each position of ``texts``.

        With ``repeated_only``, a match must occur at least twice in the reference, which excludes
        self-matches for texts that are part of it. Vectorized across rows, one symbol at a time.
        """
        statistics = np.zeros(len(texts.values), np.int64)
        if not len(self.alphabet):
            return statistics
        symbols, in_alphabet = _search_sorted(self.alphabet, texts.values)
        pos, ends = texts.offsets[:-1], texts.offsets[1:]
        states, match_lens = np.zeros((2, len(texts)), np.int64)
        while (active := pos < ends).any():
            pos = pos[active]
            ends = ends[active]
            states = states[active]
            match_lens = match_lens[active]
            key_idx, found = _search_sorted(
                self.move_keys, states * len(self.alphabet) + symbols[pos]
            )
            found &= in_alphabet[pos]
            consumed = found | (states == 0)
            fallback_states = np.maximum(self.links[states], 0)
            states = np.where(
                found, self.move_targets[key_idx], fallback_states
            ).astype(np.int64)
            match_lens = np.where(found, match_lens + 1, self.longest[fallback_states])
            max_lens = self.longest_repeated if repeated_only else self.longest
            statistics[pos] = np.minimum(match_lens, max_lens[states])
            pos = pos + consumed
        return statistics


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries


def _build_automaton(symbols: list[int], offsets: list[int]) -> tuple[list, ...]:
    """Return per-state transitions, suffix links and max lengths, and each prefix's end state."""
    transitions = [{}]
    links = [-1]
    max_lens = [0]
    end_states = []

    def get_or_clone_target(state: int, symbol: int) -> int:
        """Return a transition's target, cloning it first if it also represents longer strings."""
        target = transitions[state][symbol]
        if max_lens[target] == max_lens[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        max_lens.append(max_lens[state] + 1)
        links.append(links[target])
        links[target] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
        return clone

    for start, end in pairwise(offsets):
        last = 0
        for length, symbol in enumerate(symbols[start:end], 1):
            if symbol in transitions[last]:
                last = get_or_clone_target(last, symbol)
            else:
                state, last = last, len(transitions)
                transitions.append({})
                max_lens.append(length)
                links.append(0)
                while (
                    state >= 0 and transitions[state].setdefault(symbol, last) == last
                ):
                    state = links[state]
                if state >= 0:
                    links[last] = get_or_clone_target(state, symbol)
            end_states.append(last)
    return transitions, links, max_lens, end_states
