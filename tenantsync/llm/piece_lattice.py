"""Segmentation lattice over subword pieces, with A* search to sample paths without replacement.

A path's probability is proportional to the exponential of its total piece score. Adding Gumbel noise to every path's
log-probability and taking the top k samples k paths without replacement (Kool, van Hoof and Welling, "Stochastic Beams
and Where to Find Them", 2019). The noise is sampled top-down, so A* search finds those paths without enumerating the
rest (Maddison, Tarlow and Minka, "A* Sampling", 2014).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from random import Random
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tenantsync.llm.arrays import combine_hashes, mix64, counts_to_offsets

_WORD_END = -1


class PieceTrie:
    """Byte trie for vectorized piece matching. State 0 is the root; arc ``i`` leads to state ``i + 1``."""

    def __init__(self, pieces: dict[bytes, int]):
        states = {b"": 0}
        for surface in pieces:
            for end in range(1, len(surface) + 1):
                states.setdefault(surface[:end], len(states))
        self._arcs = pd.Index(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in states if prefix]
        )
        self._pieces = np.array([pieces.get(prefix, -1) for prefix in states], np.int32)
        self._joined = np.zeros(1 << 16, bool)
        self._joined[
            [prefix[-2] << 8 | prefix[-1] for prefix in states if len(prefix) > 1]
        ] = True

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points, with one entry before each byte and one after the last.

        A position is safe if no piece contains the pair of bytes around it.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_boundary

    def matches(
        self, data: np.ndarray, positions: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (length, indices into ``positions``, piece ids) for the matches of each length, starting at 1.

        ``max_lengths`` limits the match length at each start position.
        """
        active = np.arange(len(positions))
        states = 0
        length = 1
        while len(active):
            states = (
                self._arcs.get_indexer(
                    states * 256 + data[positions[active] + length - 1].astype(np.int64)
                )
                + 1
            )
            pieces = self._pieces[states]
            yield length, active[pieces >= 0], pieces[pieces >= 0]
            can_extend = (states > 0) & (max_lengths[active] > length)
            active = active[can_extend]
            states = states[can_extend]
            length = length + 1


class Sample(NamedTuple):
    ids: np.ndarray
    log_probability: float
    log_inclusion: float


class _PathDeviations(NamedTuple):
    """The set of paths that first deviate from a sampled ``path`` at a step in ``[first, end)``.

    If ``edge`` is set, only paths that deviate through that edge are included. ``costs`` holds the negative
    log-probabilities of the sampled path's edges.
    """

    path: np.ndarray
    costs: np.ndarray
    first: int
    end: int
    edge: int | None = None


class Lattice:
    """Segmentation lattices for a batch of texts.

    Texts are split into words at boundaries that no piece spans, and each distinct word's lattice is built once.
    A node is a byte position in a word. Each edge holds a piece and its log-probability given the node, marginalized
    over all completions of the word, which makes the A* heuristic exact. Nodes with no matching piece use byte
    fallback.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        trie: PieceTrie,
        scores: np.ndarray,
        byte_ids: np.ndarray,
    ):
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = counts_to_offsets([len(text) for text in texts])
        is_word_start = trie.cuts(data)
        is_word_start[text_starts] = True
        self._word_starts = np.flatnonzero(is_word_start)
        self._first_words = np.searchsorted(self._word_starts, text_starts)
        buffers = [None, pa.py_buffer(self._word_starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self._word_starts) - 1, buffers
        ).dictionary_encode()
        entry_nodes = self._connect(words.dictionary, trie, scores, byte_ids)
        self._entries = entry_nodes[words.indices.to_numpy()]

    def sample(self, seeds: np.ndarray, k: int) -> Iterator[list[Sample]]:
        """Yield up to ``k`` distinct paths per text, in sampling order. Results depend only on the text and seed."""
        rollouts = [
            self._dive(combine_hashes(seeds, np.uint64(sample_index)))
            for sample_index in range(k)
        ]
        for seed, word_range in zip(
            seeds.tolist(), pairwise(self._first_words.tolist()), strict=True
        ):
            yield self._search(*word_range, rollouts, Random(seed))

    def _connect(
        self, words: pa.Array, trie: PieceTrie, scores: np.ndarray, byte_ids: np.ndarray
    ) -> np.ndarray:
        """Build the edges and return each word's first node. Nodes are ordered by the bytes left in their word."""
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())
        bytes_left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))
        positions = np.argsort(
            bytes_left.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
        )
        max_lengths = bytes_left[positions]
        node_at = np.empty(len(data) + 1, np.int64)
        node_at[positions] = np.arange(len(data))

        edges = list(trie.matches(data, positions, max_lengths))
        degrees = np.zeros(len(data), np.int64)
        for _, nodes, _ in edges:
            degrees[nodes] += 1
        edges.append(
            (1, np.flatnonzero(degrees == 0), byte_ids[data[positions[degrees == 0]]])
        )
        self._first_edges = counts_to_offsets(np.maximum(degrees, 1))
        self._pieces, self._targets = (
            np.empty(self._first_edges[-1], np.int32) for _ in range(2)
        )
        free_slots = self._first_edges[1:] - 1
        for length, nodes, pieces in edges:
            slots = free_slots[nodes]
            self._pieces[slots] = pieces
            self._targets[slots] = np.where(
                max_lengths[nodes] > length,
                node_at[positions[nodes] + length],
                _WORD_END,
            )
            free_slots[nodes] = slots - 1

        weights = scores[self._pieces]
        log_beta = np.zeros(len(data) + 1)
        for low, high in pairwise(counts_to_offsets(np.bincount(max_lengths)[1:])):
            start = self._first_edges[low]
            end = self._first_edges[high]
            weights[start:end] += log_beta[self._targets[start:end]]
            log_beta[low:high] = np.logaddexp.reduceat(
                weights[start:end], self._first_edges[low:high] - start
            )
        # Keep costs positive at nodes with multiple edges, however unlikely the alternatives: zero means certain.
        min_costs = np.repeat(
            np.where(degrees > 1, 1e-300, 0.0), np.diff(self._first_edges)
        )
        self._costs = np.maximum(
            np.repeat(log_beta[:-1], np.diff(self._first_edges)) - weights, min_costs
        )
        self._chances = np.exp(-self._costs)
        self._chances[self._first_edges[1:] - 1] = np.inf
        return node_at[counts_to_offsets(lengths)[:-1]]

    def _dive(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path through every word. Return the edges in order and, for each, a position within its word.

        The child that inherits a node's perturbed score is sampled by probability, and A* expands it next. The search
        therefore completes any hypothesis with a random rollout, so rollouts can be precomputed in a vectorized pass.
        """
        text_starts = self._word_starts[self._first_words[:-1]].astype(np.uint64)
        salts = np.repeat(seeds - text_starts, np.diff(self._first_words))
        nodes = self._entries
        positions = self._word_starts[:-1]
        selected = np.full(self._word_starts[-1], -1, np.int32)
        while len(nodes):
            draws = (mix64(salts + positions.view(np.uint64)) >> 11) * 2.0**-53
            edges = self._first_edges[nodes]
            pending = np.arange(len(nodes))
            while len(pending):
                draws -= self._chances[edges[pending]]
                remaining = np.flatnonzero(draws >= 0)
                pending = pending[remaining]
                draws = draws[remaining]
                edges[pending] += 1
            selected[positions], nodes = edges, self._targets[edges]
            active = np.flatnonzero(nodes != _WORD_END)
            nodes = nodes[active]
            positions = positions[active] + 1
            salts = salts[active]
        edge_positions = np.flatnonzero(selected >= 0)
        return selected[edge_positions], edge_positions

    def _search(
        self, first_word: int, end_word: int, rollouts: Sequence[tuple], rng: Random
    ) -> list[Sample]:
        """Sample distinct paths for one text with A* search.

        The heap partitions the unsampled paths into disjoint sets, each keyed by its maximum perturbed score. When a
        set is split, one subset, sampled by probability, inherits that score. The others get Gumbel-perturbed scores
        truncated at it.
        """
        heap = [(-_sample_gumbel(rng, 0.0), 0, None)]
        samples = []
        tiebreaker = count(1)

        def push_deviations(
            deviations: _PathDeviations, conditional_log_p: float
        ) -> None:
            perturbed = _sample_gumbel(
                rng, conditional_log_p - deviations.costs[: deviations.first].sum()
            )
            heapq.heappush(
                heap,
                (_log_add(negated_score, -perturbed), next(tiebreaker), deviations),
            )

        def push_step_range(deviations: _PathDeviations) -> None:
            if cost := deviations.costs[deviations.first : deviations.end].sum():
                push_deviations(deviations, math.log(-math.expm1(-cost)))

        while heap and len(samples) < len(rollouts):
            negated_score, _, deviations = heapq.heappop(heap)
            prefix, next_word = [], first_word
            if deviations:
                path, costs, first, end, edge = deviations
                step = (
                    first
                    if edge is not None
                    else first + _sample_deviation_step(costs[first:end], rng)
                )
                targets = self._targets[path[:step]].tolist()
                word = first_word + targets.count(_WORD_END)
                if edge is None:
                    node = (
                        targets[-1]
                        if targets and targets[-1] != _WORD_END
                        else self._entries[word]
                    )
                    edge, *siblings = self._in_random_order(
                        node, rng, excluded=path.item(step)
                    )
                    for sibling in siblings:
                        push_deviations(
                            _PathDeviations(path, costs, step, step + 1, sibling),
                            -self._costs.item(sibling),
                        )
                    push_step_range(_PathDeviations(path, costs, first, step))
                    push_step_range(_PathDeviations(path, costs, step + 1, end))
                prefix = [*path[:step].tolist(), edge]
                next_word = word + 1
            fixed_prefix_length = len(prefix)
            while prefix and (node := self._targets.item(prefix[-1])) != _WORD_END:
                prefix.append(self._in_random_order(node, rng)[0])
            edges, positions = rollouts[len(samples)]
            start, stop = positions.searchsorted(
                self._word_starts[[next_word, end_word]]
            )
            path = np.concatenate([np.array(prefix, np.int64), edges[start:stop]])
            costs = self._costs[path]
            samples.append((self._pieces[path], -float(costs.sum())))
            push_step_range(
                _PathDeviations(path, costs, fixed_prefix_length, len(path))
            )
        threshold = -heap[0][0] if heap else -math.inf
        return [
            Sample(ids, log_p, _log_inclusion_probability(log_p - threshold))
            for ids, log_p in samples
        ]

    def _in_random_order(
        self, node: int, rng: Random, excluded: int | None = None
    ) -> list[int]:
        """Return a node's outgoing edges, except ``excluded``, in probability-weighted random order."""
        edges = (
            edge
            for edge in range(*self._first_edges[node : node + 2].tolist())
            if edge != excluded
        )
        return sorted(
            edges, key=lambda edge: -_sample_gumbel(rng, -self._costs.item(edge))
        )


def _sample_deviation_step(costs: np.ndarray, rng: Random) -> int:
    """Sample the step at which a random walk first deviates from a path, given that it deviates."""
    cumulative_costs = costs.cumsum()
    sampled_cost = -math.log1p(rng.random() * math.expm1(-cumulative_costs[-1]))
    return int(
        cumulative_costs.searchsorted(
            min(sampled_cost, math.nextafter(cumulative_costs[-1], 0)), side="right"
        )
    )


def _sample_gumbel(rng: Random, location: float) -> float:
    return location - math.log(-math.log(rng.random() or 2.0**-54))


def _log_add(log_a: float, log_b: float) -> float:
    return max(log_a, log_b) + math.log1p(math.exp(-abs(log_a - log_b)))


def _log_inclusion_probability(margin: float) -> float:
    """Return the log-probability that a path's Gumbel-perturbed score exceeds a threshold.

    ``margin`` is the path's unperturbed log-probability minus the threshold.
    """
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
