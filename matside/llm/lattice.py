"""Lattices of all segmentations of byte strings into vocabulary pieces, with Viterbi and n-best decoding.

A node is a position in a string and an edge is a piece. A forward Viterbi pass computes the best path score for every
node. An edge's *slack* is the score lost by reaching its target through that edge instead of the best incoming edge.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd

from matside.llm import arrays

# UTF-8 sequence length by leading byte; 0 for continuation bytes.
CHARACTER_BYTES = bytes([1] * 0x80 + [0] * 0x40 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10)


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie of pieces. Transition ``256 * state + byte`` at index ``i`` of ``steps`` leads to state ``i + 1``."""

    steps: pd.Index
    piece_after: np.ndarray
    byte_pieces: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(
        cls, vocab: dict[int, bytes], byte_pieces: Sequence[int], scores: np.ndarray
    ) -> "PieceTrie":
        """Build a trie from a vocabulary. ``byte_pieces`` are the byte fallback for out-of-vocabulary characters."""
        transitions: dict[int, int] = {}
        piece_by_state = {}
        for piece_id, piece in vocab.items():
            state = 0
            for byte in piece:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            piece_by_state[state] = piece_id
        piece_after = np.array(
            [piece_by_state.get(state, -1) for state in transitions.values()], np.int32
        )
        return cls(
            pd.Index(list(transitions)),
            piece_after,
            np.array(byte_pieces, np.int32),
            scores,
        )

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece match in ``data`` that ends at or before ``limits[start]``."""
        char_lengths = arrays.translate(data, CHARACTER_BYTES)
        starts = np.flatnonzero(char_lengths).astype(np.int32)
        transitions = np.full(len(starts), -1)
        needs_fallback = np.ones(len(data), bool)
        matches = []
        for length in count(1):
            transitions = self.steps.get_indexer(
                256 * (transitions + 1) + data[starts + (length - 1)]
            )
            pieces = np.where(transitions >= 0, self.piece_after[transitions], -1)
            match_starts = starts[pieces >= 0]
            matches.append((match_starts, match_starts + length, pieces[pieces >= 0]))
            needs_fallback[
                match_starts[char_lengths[match_starts] == length, None]
                + np.arange(length)
            ] = False
            active = np.flatnonzero(
                (transitions >= 0) & (starts + length < limits[starts])
            )
            starts = starts[active]
            transitions = transitions[active]
            if not len(starts):
                break
        fallback = np.flatnonzero(needs_fallback).astype(np.int32)
        return tuple(
            map(
                np.concatenate,
                zip(
                    *matches, (fallback, fallback + 1, self.byte_pieces[data[fallback]])
                ),
            )
        )


class Lattice:
    """Segmentation lattices for a batch of non-empty strings, with vectorised decoding.

    Nodes are numbered by their offset in the string first, so each step of the forward pass is one slice of the edges.
    Nodes at offset 0 have ids less than ``strings``.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        self.strings = len(lengths)
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        layer_offsets = arrays.sizes_to_offsets(
            np.cumsum(np.bincount(lengths)[::-1])[::-1]
        )
        positions = arrays.concat_ranges(np.zeros_like(lengths), lengths)
        ranks = np.repeat(length_ranks, lengths)
        node_before, node_after = (
            (layer_offsets[positions + step] + ranks).astype(np.int32)
            for step in (0, 1)
        )
        self.last_nodes = layer_offsets[lengths] + length_ranks

        starts, ends, pieces = trie.occurrences(
            data, np.repeat(offsets[1:].astype(np.int32), lengths)
        )
        targets = node_after[ends - 1]
        order = np.argsort(targets, kind="stable")
        self.sources = node_before[starts[order]]
        self.pieces = pieces[order]
        targets = targets[order]
        self.edges_into = arrays.sizes_to_offsets(
            np.bincount(targets, minlength=layer_offsets[-1])
        )

        self.best = np.full(layer_offsets[-1], -np.inf)
        self.best[: self.strings] = 0
        path_scores = trie.scores[self.pieces]
        for start, stop in pairwise(self.edges_into[layer_offsets[1:]].tolist()):
            path_scores[start:stop] += self.best[self.sources[start:stop]]
            np.maximum.at(self.best, targets[start:stop], path_scores[start:stop])
        self.slack = self.best[targets] - path_scores

        # Break ties between incoming edges by taking the last one, consistent with the A* search.
        self.best_edge = np.zeros(layer_offsets[-1], np.int64)
        tight_edges = np.flatnonzero(self.slack == 0)
        np.maximum.at(self.best_edge, targets[tight_edges], tight_edges)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pieces of each string's Viterbi path, their offsets, and the margin over the second-best path."""
        string_ids = np.arange(self.strings)
        nodes = self.last_nodes
        backtrace = [(string_ids[:0], nodes[:0])]
        while len(string_ids):
            backtrace.append((string_ids, nodes))
            nodes = self.sources[self.best_edge[nodes]]
            string_ids = string_ids[nodes >= self.strings]
            nodes = nodes[nodes >= self.strings]
        string_ids, nodes = (np.concatenate(column[::-1]) for column in zip(*backtrace))
        nodes = nodes[np.argsort(string_ids, kind="stable")]
        offsets = arrays.sizes_to_offsets(
            np.bincount(string_ids, minlength=self.strings)
        )

        # The second-best path enters one node of the best path through a different edge.
        in_degrees = self.edges_into[nodes + 1] - self.edges_into[nodes]
        edges = arrays.concat_ranges(self.edges_into[nodes], in_degrees)
        alternative_slack = np.where(
            edges == np.repeat(self.best_edge[nodes], in_degrees),
            np.inf,
            self.slack[edges],
        )
        margins = np.minimum.reduceat(
            alternative_slack, arrays.sizes_to_offsets(in_degrees)[offsets[:-1]]
        )
        return self.pieces[self.best_edge[nodes]], offsets, margins

    def ranked_paths(
        self, string_ids: Sequence[int]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all segmentations of a sequence of strings, best first, as ``(loss, pieces per string)``.

        Runs A* backwards from the last node. A node's forward score is an exact heuristic, so hypotheses are ranked by
        total slack. Ties go to the newest hypothesis, so each result takes a single traversal.
        """
        counter = count()
        heap = [
            (0.0, 0, len(string_ids) - 1, int(self.last_nodes[string_ids[-1]]), None)
        ]
        while heap:
            loss, _, index, node, suffix = heapq.heappop(heap)
            if node < self.strings and index == 0:
                path: list[list[int]] = [[] for _ in string_ids]
                while suffix:
                    index, piece, suffix = suffix
                    path[index].append(piece)
                yield loss, path
                continue
            if node < self.strings:
                index -= 1
                node = self.last_nodes[string_ids[index]]
            edges = slice(*self.edges_into[node : node + 2].tolist())
            incoming_edges = zip(
                *(
                    field[edges].tolist()
                    for field in (self.slack, self.sources, self.pieces)
                )
            )
            for slack, source, piece in incoming_edges:
                heapq.heappush(
                    heap,
                    (
                        loss + slack,
                        -next(counter),
                        index,
                        source,
                        (index, piece, suffix),
                    ),
                )
