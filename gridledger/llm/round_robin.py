"""Closed-form deficit round-robin scheduling (Shreedhar and Varghese, 1995) over token queues.

In every round, each queue adds its quantum to its deficit, sends as many whole tokens as that covers and carries
over the remainder. When a queue is exhausted, its share is redistributed starting with the next round. Quanta are
constant between these events, so any task can independently compute every queue's deficit at any round.

A queue may contain any number of sub-queues (lanes), arranged in a binary merge tree. At each node, the two branches
split every turn using the same algorithm, with their token shares as quanta. Each lane therefore has its own
quantum and deficit, which depend only on its path from the root.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil
from typing import NamedTuple

import numpy as np

# Quanta and deficits are fixed-point integers at this scale, so rounding is identical across tasks.
UNITS_PER_TOKEN = 2**24


def allocate_quanta(
    weights: Sequence[float], remaining: Sequence[int], tokens_per_round: int
) -> list[int]:
    """Split a round among non-empty queues by weight. Zero-weight queues wait until the others are exhausted."""
    active_weights = [
        Fraction(weight) if tokens else Fraction(0)
        for weight, tokens in zip(weights, remaining)
    ]
    if not any(active_weights):
        active_weights = [Fraction(tokens > 0) for tokens in remaining]
    total_weight = sum(active_weights)
    return [
        ceil(tokens_per_round * UNITS_PER_TOKEN * weight / total_weight)
        for weight in active_weights
    ]


class MergeBranch(NamedTuple):
    """One branch of a two-way merge, holding `own` of the `total` tokens. If `second` is set, its sibling sends first."""

    own: int
    total: int
    second: bool

    def sent(self, merged_sent: np.ndarray) -> np.ndarray:
        """Return how many of the `merged_sent` tokens came from this branch."""
        return _scale(merged_sent, self.own, self._first_deficit, self.total)

    def places_in_both(self, positions: np.ndarray) -> np.ndarray:
        """Map token positions in this branch to positions in the merged schedule of both branches."""
        return _scale(positions + 1, self.total, -self._first_deficit - 1, self.own)

    @property
    def _first_deficit(self) -> int:
        """Initial deficit. The two branches' values sum to just under one token, so they fill every turn exactly."""
        return (self.total - self.second) // 2


class RoundRobin:
    """A schedule that interleaves token queues of the given `lengths` into a single stream."""

    def __init__(
        self, lengths: Sequence[int], weights: Sequence[float], tokens_per_round: int
    ):
        self._lengths = np.array(lengths, np.int64)
        self._rounds, credits, first_rounds, phases = 0, [0] * len(lengths), [], []
        while any(
            remaining := [
                max(length - credit // UNITS_PER_TOKEN, 0)
                for length, credit in zip(lengths, credits)
            ]
        ):
            quanta = allocate_quanta(weights, remaining, tokens_per_round)
            first_rounds.append(self._rounds)
            phases.append(
                [
                    (
                        *divmod(credit, UNITS_PER_TOKEN),
                        *divmod(quantum, UNITS_PER_TOKEN),
                    )
                    for credit, quantum in zip(credits, quanta)
                ]
            )
            phase_rounds = min(
                ceil(Fraction(length * UNITS_PER_TOKEN - credit, quantum))
                for length, credit, quantum in zip(lengths, credits, quanta)
                if quantum
            )
            credits = [
                credit + phase_rounds * quantum
                for credit, quantum in zip(credits, quanta)
            ]
            self._rounds += phase_rounds
        self._first_rounds = np.array(first_rounds, np.int64)
        self._phases = np.array(phases, np.int64)

    def turns(
        self, queue: int, start: int, end: int, branches: Sequence[MergeBranch] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queue offset and stream offset of each turn that sends the queue's tokens in [start, end).

        If `branches` gives a root-to-leaf path, the range and queue offsets refer to that lane instead.
        """
        rounds = np.unique(self._rounds_spanning(queue, start, end, branches))
        sent = np.stack([self._sent(queue, rounds), self._sent(queue, rounds + 1)])
        offsets_in_turn = np.zeros_like(rounds)
        for branch in branches:
            merged_sent, sent = sent, branch.sent(sent)
            if branch.second:
                offsets_in_turn += (merged_sent[1] - merged_sent[0]) - (
                    sent[1] - sent[0]
                )
        has_tokens = sent[1] > sent[0]
        rounds = rounds[has_tokens]
        # Queues before this one have already had their turn in the same round.
        stream_offsets = sum(
            self._sent(other, rounds + (other < queue))
            for other in range(len(self._lengths))
        )
        return sent[0, has_tokens], stream_offsets + offsets_in_turn[has_tokens]

    def _rounds_spanning(
        self, queue: int, start: int, end: int, branches: Sequence[MergeBranch]
    ) -> np.ndarray:
        """Return candidate rounds for the tokens in [start, end), enumerating rounds or tokens, whichever are fewer."""

        def find_rounds(positions: np.ndarray) -> np.ndarray:
            for branch in reversed(branches):
                positions = branch.places_in_both(positions)
            return self._round_of(queue, positions)

        first_round, last_round = find_rounds(np.array([start, end - 1]))
        return (
            find_rounds(np.arange(start, end))
            if last_round - first_round > end - start
            else np.arange(first_round, last_round + 1)
        )

    def _round_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        rounds = np.zeros_like(positions)
        for bit in reversed(range(self._rounds.bit_length())):
            candidates = rounds + 2**bit
            rounds = np.where(
                self._sent(queue, candidates) <= positions, candidates, rounds
            )
        return rounds

    def _sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the cumulative number of tokens the queue has sent before each of `rounds`."""
        phase = np.searchsorted(self._first_rounds, rounds, "right") - 1
        sent, deficit, whole_quantum, fractional_quantum = self._phases[phase, queue].T
        elapsed = rounds - self._first_rounds[phase]
        token_budget = (
            sent
            + elapsed * whole_quantum
            + (deficit + elapsed * fractional_quantum) // UNITS_PER_TOKEN
        )
        return np.minimum(token_budget, self._lengths[queue])


def _scale(values: np.ndarray, factor: int, offset: int, divisor: int) -> np.ndarray:
    """Compute `(values * factor + offset) // divisor`. The product may overflow, but the estimate's residual does not."""
    estimate = (values * (factor / divisor)).astype(np.int64)
    return estimate + (values * factor - estimate * divisor + offset) // divisor
