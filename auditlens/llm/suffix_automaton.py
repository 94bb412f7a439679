"""Generalised suffix automaton: a compact automaton that recognises every substring of a set of sequences."""

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Each state represents substrings with the same end positions; its suffix link leads to shorter suffixes."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for sequence in sequences:
            state = _ROOT
            for token in sequence:
                state = self._extend(state, token)

        # Record each end position at the state of the prefix ending there, and propagate it along the suffix links.
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_idx, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while state != _ROOT:
                    self._ends[state].append((sequence_idx, end))
                    state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token. Runs in linear time."""
        state = length = _ROOT
        for token in tokens:
            while state != _ROOT and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._moves[state].get(token, _ROOT)
            length = length + 1 if state != _ROOT else 0
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each (sequence, end) to the longest suffix length of the match there, if at least `min_length`."""
        match_lengths: dict[tuple[int, int], int] = {}
        while state != _ROOT and length >= min_length:
            for end_position in self._ends[state]:
                match_lengths.setdefault(end_position, length)
            state = self._link[state]
            length = self._longest[state]
        return match_lengths

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state({}, _ROOT, self._longest[last_state] + 1)
        state = last_state
        while state >= _ROOT and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= _ROOT:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the successor if needed."""
        successor = self._moves[state][token]
        if self._longest[successor] == self._longest[state] + 1:
            return successor
        clone = self._add_state(
            dict(self._moves[successor]),
            self._link[successor],
            self._longest[state] + 1,
        )
        self._link[successor] = clone
        while state >= _ROOT and self._moves[state].get(token) == successor:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
