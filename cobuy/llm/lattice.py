"""Segmentation lattices over a SentencePiece vocabulary.

Texts are split into *units* between adjacent bytes that never occur together in a piece. Units are
segmented independently, so a chunk of texts needs only one lattice per distinct unit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from cobuy.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)

_SPACE_MARK = "▁"
_DEAD, _ROOT = 0, 1

# Rank offset of the Zipf distribution used to convert piece ranks to probabilities.
_RANK_OFFSET = 10


@dataclass(frozen=True)
class Vocabulary:
    """Piece bytes and log probabilities, with a trie of the reversed pieces.

    The trie consumes one nibble per transition to keep the ``children`` table small.
    """

    content: np.ndarray
    bounds: np.ndarray
    log_probs: np.ndarray
    byte_ids: np.ndarray
    end_id: int
    joinable: np.ndarray
    children: np.ndarray
    piece_at: np.ndarray

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of piece ids to bytes."""
        lengths = np.diff(self.bounds)[ids]
        byte_indices = concat_ranges(self.bounds[ids], lengths)
        return to_binary_array(
            self.content[byte_indices], lengths_to_offsets(row_sums(lengths, offsets))
        )


@lru_cache(maxsize=2)
def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a model with byte fallback. The file must exist at the same path on every executor."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces, byte_ids, normal_ids = [], {}, []
    for piece_id in range(model.get_piece_size()):
        piece_text = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            pieces.append(bytes.fromhex(piece_text[3:5]))
            byte_ids[pieces[-1]] = piece_id
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            pieces.append(b"")
        else:
            pieces.append(piece_text.replace(_SPACE_MARK, " ").encode())
            normal_ids.append(piece_id)
    if len(byte_ids) != 256:
        raise ValueError(
            f"{model_file} has no byte fallback, so it cannot encode every text"
        )

    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    byte_pairs = {pair for piece in pieces for pair in zip(piece, piece[1:])}
    joinable[tuple(zip(*byte_pairs))] = True
    scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
    fallback_ids = np.array([byte_ids[value] for value in sorted(byte_ids)], np.int32)
    return Vocabulary(
        np.frombuffer(b"".join(pieces), np.uint8),
        lengths_to_offsets(list(map(len, pieces))),
        _log_probs(len(pieces), normal_ids, scores, [*fallback_ids, model.eos_id()]),
        fallback_ids,
        model.eos_id(),
        joinable.ravel(),
        *_build_reverse_trie({piece_id: pieces[piece_id] for piece_id in normal_ids}),
    )


class Lattice:
    """Segmentation lattices for the distinct units in a batch of texts.

    Text ``i`` consists of ``units[unit_bounds[i] : unit_bounds[i + 1]]``, with each unit identified
    by its final node. A node is a byte position within a unit; node 0 is the shared start node.
    Nodes are ordered by depth, so each step of a forward or backward pass handles one slice.
    The incoming edges of node ``n`` are ``edge_bounds[n] : edge_bounds[n + 1]``.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array) -> None:
        distinct_units, codes, self.unit_bounds = _split_units(vocabulary, texts)
        content, offsets = flatten_bytes(distinct_units)
        depth = concat_ranges(np.ones(len(distinct_units), np.int64), np.diff(offsets))
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        byte_to_node = np.empty(len(content), np.int32)
        byte_to_node[order] = np.arange(1, len(content) + 1)
        self.units = byte_to_node[offsets[1:] - 1][codes]
        self._layers = (1 + np.cumsum(np.bincount(depth))).tolist()

        matches = _matches(vocabulary, content, depth)
        in_degree = np.zeros(len(content), np.int32)
        for ends, _, _ in matches:
            in_degree[ends] += 1
        self.edge_bounds = lengths_to_offsets(np.append(0, in_degree[order]))
        self.piece, self.source = np.empty((2, self.edge_bounds[-1]), np.int32)
        next_edge = self.edge_bounds[byte_to_node]
        for ends, length, piece_ids in matches:
            edge_ids = next_edge[ends]
            next_edge[ends] += 1
            self.piece[edge_ids] = piece_ids
            self.source[edge_ids] = np.where(
                depth[ends] > length, byte_to_node[ends - length], 0
            )
        self.target = offsets_to_row_indices(self.edge_bounds)

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths from the start to each node."""
        alpha = np.zeros(len(self.edge_bounds) - 1)
        weights = log_probs[self.piece]
        for start, stop in zip(self._layers, self._layers[1:]):
            edges = slice(self.edge_bounds[start], self.edge_bounds[stop])
            offsets = self.edge_bounds[start:stop] - edges.start
            path_scores = alpha[self.source[edges]] + weights[edges]
            max_scores = np.maximum.reduceat(path_scores, offsets)
            path_scores -= max_scores[self.target[edges] - start]
            alpha[start:stop] = max_scores + np.log(
                np.add.reduceat(np.exp(path_scores), offsets)
            )
        return alpha

    def marginals(self, alpha: np.ndarray) -> np.ndarray:
        """Return each text's log probability, marginalized over all segmentations."""
        return row_sums(alpha[self.units], self.unit_bounds)

    def edge_log_shares(self, log_probs: np.ndarray, alpha: np.ndarray) -> np.ndarray:
        """Return each edge's log probability, conditional on reaching its target node."""
        return alpha[self.source] + log_probs[self.piece] - alpha[self.target]

    def expected_uses(
        self, log_probs: np.ndarray, text_weights: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts over all segmentations, weighted by ``text_weights``."""
        alpha = self.forward(log_probs)
        edge_flow = np.exp(self.edge_log_shares(log_probs, alpha))
        node_mass = np.zeros(len(alpha))
        np.add.at(
            node_mass, self.units, np.repeat(text_weights, np.diff(self.unit_bounds))
        )
        for start, stop in reversed(list(zip(self._layers, self._layers[1:]))):
            edges = slice(self.edge_bounds[start], self.edge_bounds[stop])
            edge_flow[edges] *= node_mass[self.target[edges]]
            np.add.at(node_mass, self.source[edges], edge_flow[edges])
        return np.bincount(self.piece, edge_flow, len(log_probs))


def _log_probs(
    size: int, normal_ids: list[int], scores: np.ndarray, unscored_ids: list[int]
) -> np.ndarray:
    """Convert piece scores to normalized log probabilities.

    Unigram scores are already log probabilities, whereas BPE scores only rank the pieces. Fallback
    bytes and the EOS piece have no score, so they get that of the least likely piece.
    """
    if not 0.5 < np.exp(scores).sum() < 1.5 or scores.min() < -100:
        scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + _RANK_OFFSET)
    log_probs = np.full(size, -np.inf)
    log_probs[normal_ids] = scores
    log_probs[unscored_ids] = scores.min()
    return log_probs - np.logaddexp.reduce(log_probs)


def _build_reverse_trie(pieces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    transitions: dict[int, int] = {}
    terminal_states = []
    for piece in pieces.values():
        state = _ROOT
        for nibble in piece[::-1].hex():
            state = transitions.setdefault(
                state * 16 + int(nibble, 16), len(transitions) + 2
            )
        terminal_states.append(state)
    children = np.full(16 * (len(transitions) + 2), _DEAD, np.int32)
    children[list(transitions)] = list(transitions.values())
    piece_at = np.full(len(transitions) + 2, -1, np.int32)
    piece_at[terminal_states] = list(pieces)
    return children, piece_at


def _split_units(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    content, offsets = flatten_bytes(texts)
    boundaries = np.ones(len(content) + 1, bool)
    boundaries[1:-1] = ~vocabulary.joinable.take(
        content[:-1].astype(np.uint16) << 8 | content[1:]
    )
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    units = to_binary_array(content, boundaries).dictionary_encode()
    return (
        units.dictionary,
        units.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _matches(
    vocabulary: Vocabulary, content: np.ndarray, depth: np.ndarray
) -> list[tuple[np.ndarray, int, np.ndarray]]:
    """Return matches as (end positions, length, piece ids) for each piece length, longest first.

    Positions where no piece ends use byte fallback, so every node is reachable.
    """
    matches = []
    unmatched = np.ones(len(content), bool)
    ends = np.arange(len(content))
    state = np.full(len(content), _ROOT, np.int32)
    while len(ends):
        length = len(matches) + 1
        byte = content[ends - (length - 1)]
        state = vocabulary.children.take(state * 16 + (byte >> 4))
        state = vocabulary.children.take(state * 16 + (byte & 15))
        piece_ids = vocabulary.piece_at.take(state)
        matched = np.flatnonzero(piece_ids >= 0)
        matches.append((ends[matched], length, piece_ids[matched]))
        unmatched[matches[-1][0]] = False
        active = np.flatnonzero((state != _DEAD) & (depth[ends] > length))
        ends, state = ends[active], state[active]
    return [
        *matches[::-1],
        (np.flatnonzero(unmatched), 1, vocabulary.byte_ids[content[unmatched]]),
    ]
