"""Counts the phrases in a longest-match parse of texts against a reference text."""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class SuffixAutomaton:
    """Recognises the substrings of a reference text, and starts a new phrase whenever a match cannot be extended.

    `symbols` maps bytes to symbol ids, with 0 for bytes not in the text. A state is its row offset in the transition
    table `moves`, which holds the next state for each symbol. States below `restarted` mark a phrase's first byte.
    """

    symbols: np.ndarray
    moves: np.ndarray
    restarted: int

    @classmethod
    def of(cls, text: bytes) -> Self:
        """Build the automaton, which has fewer than twice as many states as the text has bytes."""
        alphabet = sorted(set(text))
        symbols = np.zeros(256, np.uint8)
        symbols[alphabet] = range(1, len(alphabet) + 1)
        transitions = _build_transitions(
            symbols[np.frombuffer(text, np.uint8)].tolist()
        )

        # Row s copies the state reached from the initial state on symbol s. Every mismatch on s transitions to it.
        width = len(alphabet) + 1
        rows = [
            {},
            *(transitions[transitions[0][symbol]] for symbol in range(1, width)),
            *transitions,
        ]
        transition_table = np.tile(np.arange(width, dtype=np.int32), (len(rows), 1))
        for row, row_transitions in zip(transition_table, rows):
            for symbol, state in row_transitions.items():
                row[symbol] = width + state
        return cls(symbols, transition_table.ravel() * np.int32(width), width * width)

    def count_phrases(self, columns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the phrases in each text. Texts are the columns of a byte matrix, sorted by descending length."""
        states = np.zeros(len(lengths), np.int32)
        phrase_counts = np.zeros(len(lengths), np.int32)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for row, count in zip(columns, active_counts):
            states = self.moves.take(states[:count] + self.symbols.take(row[:count]))
            phrase_counts[:count] += states < self.restarted
        return phrase_counts


def _build_transitions(text: list[int]) -> list[dict[int, int]]:
    """Build each state's transitions with the online algorithm of Blumer et al. (1985). The initial state is 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
