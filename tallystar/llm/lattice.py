"""Segmentation lattice over a subword vocabulary, with path sampling without replacement.

Texts are split into *chunks* at boundaries that no piece can span, which include the start of every word. Chunks are
segmented independently, so each batch builds one lattice per distinct chunk and traverses them all at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.llm.arrays import (
    to_binary_array,
    cell_sizes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    seeded_uniform,
    to_utf8_bytes,
)

# Pruning cutoff in nats: with 53-bit noise, a branch this much less likely than its path's start cannot be selected.
_HORIZON = 40
# Fixed-point unit for summing log probabilities, so a text's sums do not depend on earlier texts in the batch.
_TICK = 2.0**-32


@dataclass(frozen=True)
class PieceVocabulary:
    """Subword vocabulary: the bytes and log weight of each id, the byte fallback ids, and a trie of the other pieces.

    Trie level ``n`` stores the prefixes of ``n + 1`` bytes, encoded as ``256 * parent + byte``, and their piece ids
    (-1 if the prefix is not a piece). ``joinable`` flags the byte pairs that are adjacent in at least one piece.
    """

    spellings: pa.Array
    log_weights: np.ndarray
    byte_ids: np.ndarray
    trie: list[tuple[pa.Array, np.ndarray]]
    joinable: np.ndarray

    @classmethod
    def of(
        cls, pieces: dict[bytes, int], byte_ids: list[int], log_weights: np.ndarray
    ) -> PieceVocabulary:
        spellings = [b""] * len(log_weights)
        for spelling, piece_id in [
            *pieces.items(),
            *((bytes([byte]), n) for byte, n in enumerate(byte_ids)),
        ]:
            spellings[piece_id] = spelling
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        trie, parents = [], {b"": 0}
        for length in range(1, max(map(len, pieces)) + 1):
            prefixes = sorted(
                {piece[:length] for piece in pieces if len(piece) >= length}
            )
            keys = pa.array(
                [256 * parents[prefix[:-1]] + prefix[-1] for prefix in prefixes],
                pa.int32(),
            )
            trie.append(
                (
                    keys,
                    np.array([pieces.get(prefix, -1) for prefix in prefixes], np.int32),
                )
            )
            parents = {prefix: idx for idx, prefix in enumerate(prefixes)}
            if length > 1:
                joinable[
                    [prefix[-2] for prefix in prefixes],
                    [prefix[-1] for prefix in prefixes],
                ] = True
        return cls(
            pa.array(spellings, pa.binary()),
            log_weights,
            np.array(byte_ids, np.int32),
            trie,
            joinable.ravel(),
        )

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, stripping the leading space added by encoding. Unknown ids are skipped."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        data, offsets = to_utf8_bytes(self.spellings.take(valid_ids).fill_null(b""))
        decoded = to_binary_array(
            data, offsets[lengths_to_offsets(cell_sizes(id_lists))]
        )
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )


class Lattice:
    """Lattice edges grouped by source node, each with its exact probability conditional on that node.

    A node is a byte position in a distinct chunk. Nodes are ordered by distance from the end of the chunk, so the
    backward scores (the total weight of all completions, an exact A* heuristic) can be computed level by level.
    """

    def __init__(self, chunks: pa.Array, vocab: PieceVocabulary):
        data, offsets = to_utf8_bytes(chunks)
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        remaining = remaining[positions]
        node_at = np.zeros(len(data) + 1, np.int64)
        node_at[positions] = np.arange(len(data))
        self.entries = node_at[offsets[:-1]]
        self.end = len(data)

        matches = _match_pieces(data, positions, remaining, vocab)
        degrees = np.zeros(len(data), np.int64)
        for nodes, _, _ in matches:
            degrees[nodes] += 1
        self.first_edges = lengths_to_offsets(degrees)
        self.ids, self.lengths, self.targets = (
            np.empty(degrees.sum(), dtype) for dtype in (np.int32, np.int32, int)
        )
        next_slots = self.first_edges[:-1].copy()
        for nodes, ids, length in reversed(matches):
            edges = next_slots[nodes]
            next_slots[nodes] = edges + 1
            self.ids[edges], self.lengths[edges] = ids, length
            self.targets[edges] = np.where(
                remaining[nodes] == length, self.end, node_at[positions[nodes] + length]
            )
        self._weigh(
            vocab.log_weights[self.ids],
            lengths_to_offsets(np.bincount(remaining)[1:]),
            degrees,
        )

    def _weigh(
        self, weights: np.ndarray, level_offsets: np.ndarray, degrees: np.ndarray
    ) -> None:
        backward_scores = np.zeros(self.end + 1)
        for low, high in zip(
            level_offsets[:-1].tolist(), level_offsets[1:].tolist(), strict=True
        ):
            edges = slice(self.first_edges[low], self.first_edges[high])
            weights[edges] += backward_scores[self.targets[edges]]
            backward_scores[low:high] = np.logaddexp.reduceat(
                weights[edges], self.first_edges[low:high] - edges.start
            )
        weights -= np.repeat(backward_scores[:-1], degrees)
        self.costs = np.rint(weights / -_TICK).astype(np.int64)
        self._cumulative = np.exp(weights)
        nodes, rank = np.flatnonzero(degrees > 2), 1
        while len(nodes):
            edges = self.first_edges[nodes] + rank
            self._cumulative[edges] += self._cumulative[edges - 1]
            rank += 1
            nodes = nodes[degrees[nodes] > rank + 1]
        self._cumulative[self.first_edges[1:] - 1] = np.inf
        self.sources = np.repeat(np.arange(self.end), degrees)

    def walk(
        self,
        path_edges: np.ndarray,
        nodes: np.ndarray,
        positions: np.ndarray,
        salts: np.ndarray,
    ) -> None:
        """Sample edges from each node to the end of its chunk, writing them to ``path_edges`` by byte position."""
        while len(nodes):
            draws = seeded_uniform(salts + positions)
            edges = self.first_edges[nodes]
            pending = np.flatnonzero(draws > self._cumulative[edges])
            while len(pending):
                next_edges = edges[pending] + 1
                edges[pending] = next_edges
                pending = pending.compress(
                    draws[pending] > self._cumulative[next_edges]
                )
            path_edges[positions] = edges
            nodes = self.targets[edges]
            active = np.flatnonzero(nodes != self.end)
            nodes = nodes[active]
            positions = (positions + self.lengths[edges])[active]
            salts = salts[active]


def _match_pieces(
    data: np.ndarray, starts: np.ndarray, remaining: np.ndarray, vocab: PieceVocabulary
) -> list[tuple]:
    """Return ``(nodes, ids, length)`` per piece length, preceded by byte fallbacks for out-of-vocabulary characters."""
    char_widths = (
        1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")[data[starts]]
    )
    nodes = np.arange(len(starts))
    states = np.zeros(len(starts), np.int32)
    matches = []
    needs_fallback = np.ones(len(starts), bool)
    for length, (keys, piece_ids) in enumerate(vocab.trie, 1):
        first_eligible = np.searchsorted(nodes, np.searchsorted(remaining, length))
        nodes = nodes[first_eligible:]
        states = states[first_eligible:]
        states = (
            pc.index_in(256 * states + data[starts[nodes] + length - 1], keys)
            .fill_null(-1)
            .to_numpy()
        )
        active = np.flatnonzero(states >= 0)
        nodes, states = nodes[active], states[active]
        ids = piece_ids[states]
        terminal = np.flatnonzero(ids >= 0)
        matches.append((nodes[terminal], ids[terminal], length))
        needs_fallback[matches[-1][0]] &= char_widths[matches[-1][0]] != length
    nodes = np.flatnonzero(needs_fallback)
    return [(nodes, vocab.byte_ids[data[starts[nodes]]], 1), *matches]


class PathSample(NamedTuple):
    """One path per text, with its log probability and Gumbel key. The key is -inf once a text's paths are exhausted."""

    ids: np.ndarray
    offsets: np.ndarray
    log_probabilities: np.ndarray
    keys: np.ndarray


class AgendaEntries(NamedTuple):
    """A* agenda entries. Each follows a text's earlier path to a byte position (``places``), then takes a new edge."""

    texts: np.ndarray
    paths: np.ndarray
    places: np.ndarray
    edges: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray) -> AgendaEntries:
        return AgendaEntries(*(column[selection] for column in self))


def _gumbel_noise(seeds: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(seeded_uniform(seeds)))


class PerturbedSearch:
    """Batched A* search for the paths with the highest Gumbel-perturbed log probability.

    These paths form a sample without replacement (Kool et al., 2019). Noise is sampled top-down: a branch's key is
    the maximum key of its paths, so its best child inherits the key and the search can run from a branch directly to
    the end of the text. Sibling branches along the way are added to the agenda, with keys truncated at the inherited key.
    """

    def __init__(self, texts: pa.Array, seeds: np.ndarray, vocab: PieceVocabulary):
        data, bounds = to_utf8_bytes(texts)
        nonempty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][nonempty], ord(" "))
        self._bounds = bounds + lengths_to_offsets(nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocab.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self._bounds] = True
        self._cuts = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, self._cuts).dictionary_encode()
        self._lattice = Lattice(chunks.dictionary, vocab)
        self._entries = self._lattice.entries[chunks.indices.to_numpy()]
        self._seeds = mix64(seeds)
        self._paths: list[np.ndarray] = []
        self._agenda = AgendaEntries(*np.zeros((4, 0), np.int64), np.zeros(0))

    def next_keys(self) -> np.ndarray:
        """Return the Gumbel key of each text's best remaining path."""
        if not self._paths:
            return _gumbel_noise(self._seeds)
        keys = np.full(len(self._seeds), -np.inf)
        np.maximum.at(keys, self._agenda.texts, self._agenda.keys)
        return keys

    def next_sample(self) -> PathSample:
        lattice = self._lattice
        starts = self._bounds[:-1]
        keys = self.next_keys()
        salts = mix64(self._seeds + len(self._paths) + 1) - starts
        path_edges = np.full(self._bounds[-1], -1, np.int32)
        resume_pos = np.where(keys > -np.inf, starts, self._bounds[1:])

        best = self._pop(keys)
        for path_idx, path in enumerate(self._paths):
            branches = best.take(best.paths == path_idx)
            prefix_pos = concat_ranges(
                starts[branches.texts], branches.places - starts[branches.texts]
            )
            path_edges[prefix_pos] = path[prefix_pos]
        path_edges[best.places] = best.edges
        resume_pos[best.texts] = best.places + lattice.lengths[best.edges]
        best = best.take(lattice.targets[best.edges] != lattice.end)
        lattice.walk(
            path_edges,
            lattice.targets[best.edges],
            resume_pos[best.texts],
            salts[best.texts],
        )

        first_chunks = np.searchsorted(self._cuts, resume_pos)
        counts = np.searchsorted(self._cuts, self._bounds[1:]) - first_chunks
        chunks = concat_ranges(first_chunks, counts)
        lattice.walk(
            path_edges,
            self._entries[chunks],
            self._cuts[chunks],
            np.repeat(salts, counts),
        )

        pos = np.flatnonzero(path_edges >= 0)
        edges = path_edges[pos].astype(int)
        offsets = np.searchsorted(pos, self._bounds)
        costs = lattice.costs[edges]
        self._push(
            pos,
            edges,
            lengths_to_offsets(costs),
            offsets,
            np.searchsorted(pos, resume_pos),
            keys,
            salts,
        )
        self._paths.append(path_edges)
        return PathSample(
            lattice.ids[edges], offsets, 0 - _TICK * row_sums(costs, offsets), keys
        )

    def _pop(self, keys: np.ndarray) -> AgendaEntries:
        agenda = self._agenda
        best = np.flatnonzero(agenda.keys == keys[agenda.texts])
        best = best[agenda.keys[best] > -np.inf]
        best = best[np.unique(agenda.texts[best], return_index=True)[1]]
        agenda.keys[best] = -np.inf
        return agenda.take(best)

    def _push(
        self,
        positions: np.ndarray,
        edges: np.ndarray,
        cum_costs: np.ndarray,
        offsets: np.ndarray,
        first_steps: np.ndarray,
        keys: np.ndarray,
        salts: np.ndarray,
    ) -> None:
        """Add the unexplored sibling edges of the new paths to the agenda, starting at ``first_steps``."""
        lattice = self._lattice
        cutoffs = np.minimum(
            np.searchsorted(cum_costs, cum_costs[first_steps] + int(_HORIZON / _TICK)),
            offsets[1:],
        )
        steps = concat_ranges(first_steps, cutoffs - first_steps)
        text_ids = np.repeat(np.arange(len(keys)), cutoffs - first_steps)
        nodes = lattice.sources[edges[steps]]
        sibling_counts = lattice.first_edges[nodes + 1] - lattice.first_edges[nodes] - 1
        siblings = concat_ranges(lattice.first_edges[nodes], sibling_counts)
        steps = np.repeat(steps, sibling_counts)
        text_ids = np.repeat(text_ids, sibling_counts)
        siblings += siblings >= edges[steps]
        branch_pos = positions[steps]
        log_masses = -_TICK * (
            cum_costs[steps]
            - cum_costs[offsets[:-1]][text_ids]
            + lattice.costs[siblings]
        )
        raw_keys = log_masses + _gumbel_noise(
            mix64(salts[text_ids] + branch_pos) + lattice.ids[siblings]
        )
        truncated = -np.logaddexp(-keys[text_ids], -raw_keys)
        new_entries = AgendaEntries(
            text_ids,
            np.full(len(text_ids), len(self._paths)),
            branch_pos,
            siblings,
            truncated,
        )
        self._agenda = AgendaEntries(
            *map(np.concatenate, zip(self._agenda, new_entries, strict=True))
        )


def log_inclusion(log_probabilities: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the log probability that a path's key exceeds its threshold, the highest key excluded from the sample."""
    gaps = log_probabilities - thresholds
    return np.where(gaps < -30, gaps, np.log(-np.expm1(-np.exp(gaps.clip(-30, 30)))))
