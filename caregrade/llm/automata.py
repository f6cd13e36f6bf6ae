"""A minimal word acceptor, composed with a single-edit transducer and with itself.

The acceptor has one initial state for each of many small word lists, and the lists share all
states that accept the same suffixes. It is stored in arrays and built one character position at a
time. See Revuz, "Minimisation of Acyclic Deterministic Automata in Linear Time" (1992).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from caregrade.llm.batches import offsets, segment_ids, concat_ranges

_ALPHABET_SIZE = 2**21
# Both acceptors are in their final state, 0, and the transducer has made its edit.
_ACCEPT_STATE = 1


class Acceptor(NamedTuple):
    """A deterministic automaton whose only final state is 0.

    The arcs of state ``s`` run from ``first_arcs[s]`` to ``first_arcs[s + 1]``, sorted by their
    ``keys``, which encode the source state and label. ``skipped`` counts the lexicographically
    smaller words that each arc skips, so its sum along a path is the word's index in its list.
    ``heights`` holds each state's distance from the final state.
    """

    initials: np.ndarray
    heights: np.ndarray
    first_arcs: np.ndarray
    keys: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray


class _Layer(NamedTuple):
    """The composed ``states`` at one input position, and their arcs to the next layer."""

    states: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray


def build_minimal_acceptor(words: Sequence[str], list_starts: np.ndarray) -> Acceptor:
    """Build the minimal acceptor for concatenated lists of sorted, distinct, same-length words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = lengths.max()
    chars = np.full((len(words), width), -1)
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    chars[segment_ids(lengths), concat_ranges(width - lengths, lengths)] = code_points

    # Whether each word starts a list or differs from the previous word before each column.
    diverged = np.zeros((len(words), width + 1), bool)
    diverged[list_starts, 0], diverged[1:, 1:] = True, chars[1:] != chars[:-1]
    diverged = np.logical_or.accumulate(diverged, axis=1)

    state = np.zeros(len(words), np.int64)
    heights = [0]
    arcs = []
    for column in reversed(range(width)):
        rows = np.flatnonzero(diverged[:, column + 1] & (chars[:, column] >= 0))
        label = chars[rows, column]
        target = state[rows]
        is_node_start = diverged[rows, column]
        node_rows = rows[is_node_start]
        node = is_node_start.cumsum() - 1
        class_ids = _factorize_runs(
            target * _ALPHABET_SIZE + label, np.flatnonzero(is_node_start)
        )
        state[node_rows] = len(heights) + class_ids
        representatives = np.unique(class_ids, return_index=True)[1]
        new_arcs = (
            state[node_rows][node] * _ALPHABET_SIZE + label,
            target,
            rows - node_rows[node],
        )
        arcs.append(np.stack(new_arcs)[:, representatives[class_ids[node]] == node])
        heights += [width - column] * len(representatives)

    keys, targets, skipped = np.concatenate(arcs, axis=1)
    first_arcs = keys.searchsorted(np.arange(len(heights) + 1) * _ALPHABET_SIZE)
    return Acceptor(
        state[list_starts], np.array(heights), first_arcs, keys, targets, skipped
    )


def find_single_edit_pairs(
    acceptor: Acceptor, list_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the word pairs at edit distance one within the given pairs of lists.

    Each column of ``list_pairs`` holds two list indices: a list paired with itself, for
    substitutions, or with a list of words one character shorter, for deletions. Returns each
    accepted path's column and the indices of its two words within their lists. A deletion from a
    run of identical characters produces one path per character in the run.
    """
    pair_ids = current = np.arange(list_pairs.shape[1])
    word_indices = np.zeros_like(list_pairs)
    matches = []
    for layer in _trim_layers(list(_compose(acceptor, *acceptor.initials[list_pairs]))):
        matches.append(
            np.vstack((pair_ids, word_indices))[
                :, layer.states[current] == _ACCEPT_STATE
            ]
        )
        degrees = np.bincount(layer.sources, minlength=len(layer.states))
        paths = segment_ids(degrees[current])
        arcs = concat_ranges(offsets(degrees)[current], degrees[current])
        pair_ids = pair_ids[paths]
        current = layer.targets[arcs]
        word_indices = word_indices[:, paths] + layer.skipped[:, arcs]
    accepted = np.concatenate(matches, axis=1)
    return accepted[0], accepted[1:]


def _compose(
    acceptor: Acceptor, input_states: np.ndarray, output_states: np.ndarray
) -> Iterator[_Layer]:
    """Yield the acceptor-transducer-acceptor layers reachable from the given state pairs.

    The transducer copies its input except for exactly one edit: deleting a character or
    substituting a greater one. The inverse edits would only produce the same pairs reversed.
    """
    _, heights, first_arcs, keys, targets, skipped = acceptor

    def pack_state(
        in_state: np.ndarray, out_state: np.ndarray, edited: np.ndarray | int
    ) -> np.ndarray:
        return (in_state * len(heights) + out_state) * 2 + edited

    states = pack_state(input_states, output_states, 0)
    while len(states):
        degrees = np.diff(first_arcs)[states // 2 // len(heights)]
        source = segment_ids(degrees)
        (in_state, out_state), edited = (
            divmod(states[source] // 2, len(heights)),
            states[source] % 2,
        )
        in_arcs = concat_ranges(first_arcs[states // 2 // len(heights)], degrees)
        match_keys = out_state * _ALPHABET_SIZE + keys[in_arcs] % _ALPHABET_SIZE
        match_start = keys.searchsorted(match_keys)
        match_end = keys.searchsorted(match_keys, "right")

        copies = np.flatnonzero(match_start < match_end)
        deletions = np.flatnonzero(heights[in_state] > heights[out_state])
        can_substitute = (edited == 0) & (heights[in_state] == heights[out_state])
        num_substitutions = (first_arcs[out_state + 1] - match_end) * can_substitute
        transitions = np.concatenate(
            (copies, segment_ids(num_substitutions), deletions)
        )
        out_arcs = np.concatenate(
            (match_start[copies], concat_ranges(match_end, num_substitutions))
        )

        target_states = pack_state(
            targets[in_arcs[transitions]],
            np.concatenate((targets[out_arcs], out_state[deletions])),
            np.pad(
                edited[copies], (0, len(transitions) - len(copies)), constant_values=1
            ),
        )
        next_states, target = np.unique(target_states, return_inverse=True)
        skip_counts = np.stack(
            (
                skipped[in_arcs[transitions]],
                np.pad(skipped[out_arcs], (0, len(deletions))),
            )
        )
        yield _Layer(states, source[transitions], target, skip_counts)
        states = next_states


def _trim_layers(layers: list[_Layer]) -> list[_Layer]:
    """Keep only the arcs that can reach the accept state, sorted by source state."""
    trimmed, is_live = [], np.zeros(0, bool)
    for states, sources, targets, skipped in reversed(layers):
        live_arcs = np.flatnonzero(is_live[targets])
        live_arcs = live_arcs[np.argsort(sources[live_arcs])]
        trimmed.append(
            _Layer(
                states, sources[live_arcs], targets[live_arcs], skipped[:, live_arcs]
            )
        )
        is_live = states == _ACCEPT_STATE
        is_live[sources[live_arcs]] = True
    return trimmed[::-1]


def _factorize_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Dictionary-encode consecutive runs of values, assigning ids by first appearance."""
    byte_offsets = np.append(starts, len(values)) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return runs.dictionary_encode().indices.to_numpy()
