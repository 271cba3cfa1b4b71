"""A character-level BiLSTM-CRF tagger implemented in NumPy.

Tags follow the BIO scheme: 0 is O (outside), and entity type ``k`` uses ``2k + 1`` (B) for the
first character of a span and ``2k + 2`` (I) for the rest. Arrays have shape (step, direction,
feature, window), so each step is a single matmul over both directions and a batch of windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from cobuy.llm.arrays import run_offsets
from cobuy.llm.learning import Adam

Span = tuple[int, int, int]

# Symbol used to pad both ends of every text.
PADDING = 0

_EMBEDDING = 8
_HIDDEN = 12
_WINDOWS_PER_PASS = 512
_OTHER_LETTER, _OTHER_MARK = 1, 2
_GRADIENT_NORM = 5.0


@cache
def _build_symbol_table() -> np.ndarray:
    """Build the lookup table from code point to symbol.

    Digits, uppercase letters and whitespace each collapse to one symbol. Other printable ASCII
    characters map to themselves.
    """

    def to_symbol(char: str) -> int:
        if char.isdecimal():
            return ord("0")
        if char.isupper():
            return ord("A")
        if char.isspace():
            return ord(" ")
        if char.isascii() and char.isprintable():
            return ord(char)
        return _OTHER_LETTER if char.isalpha() else _OTHER_MARK

    return np.array(
        [to_symbol(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )


def text_to_symbols(text: str) -> np.ndarray:
    """Encode text as model input, with one symbol per code point."""
    return _build_symbol_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


def spans_to_tags(length: int, spans: Iterable[Span]) -> np.ndarray:
    """Convert ``(entity_type, start, end)`` spans to per-character BIO tags."""
    tags = np.zeros(length, np.uint8)
    for entity_type, start, end in spans:
        tags[start:end] = 2 * entity_type + 2
        tags[start : min(start + 1, end)] = 2 * entity_type + 1
    return tags


def tags_to_spans(tags: np.ndarray) -> list[Span]:
    """Convert BIO tags to spans; the inverse of :func:`spans_to_tags`."""
    entity_types = (tags.astype(int) - 1) // 2
    bounds = np.union1d(run_offsets(entity_types), np.flatnonzero(tags % 2)).tolist()
    return [
        (int(entity_types[start]), start, end)
        for start, end in pairwise(bounds)
        if tags[start]
    ]


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF model. A cell's input is its last hidden state, a bias of 1 and the embedding."""

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_entity_types: int, rng: np.random.Generator) -> Tagger:
        n_tags = 2 * n_entity_types + 1
        gates = rng.normal(0, 0.25, (2, 4 * _HIDDEN, _HIDDEN + 1 + _EMBEDDING))
        gates[:, _HIDDEN : 2 * _HIDDEN, _HIDDEN] = 0.5
        weights = (
            rng.normal(0, 0.7, (128, _EMBEDDING)),
            gates,
            rng.normal(0, 0.1, (2, n_tags, _HIDDEN + 1)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.gates, self.readout, self.transitions]

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Fit the weights to batches of symbols and tags, each of shape (step, window)."""
        optimizer = Adam(self.weights)
        for step, (symbols, tags) in zip(range(steps), batches):
            _, gradients = self.loss_and_gradients(symbols, tags)
            norm = (
                sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
            )
            scale = _GRADIENT_NORM / max(norm, _GRADIENT_NORM)
            optimizer.step(
                [scale * g for g in gradients], 0.04 * min(1, 2 * (1 - step / steps))
            )

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean loss per window and its gradient for each weight array.

        The loss is the CRF negative log-likelihood plus a per-character cross-entropy term. The
        second term makes ordinary text score confidently as O, which keeps decoding cheap.
        """
        history = [[array.copy() for array in step] for step in self._steps(symbols)]
        states, gates, cells = map(np.stack, zip(*history))
        outputs = states[:, :, : _HIDDEN + 1]
        direction_scores = self.readout @ outputs
        scores = direction_scores[:, 0] + direction_scores[::-1, 1]
        crf_loss, d_scores, d_transitions = _crf_gradients(
            scores, self.transitions, tags
        )
        char_loss, d_char_scores = _character_gradients(scores, tags)
        d_scores += d_char_scores
        d_scores = np.stack([d_scores, d_scores[::-1]], 1).astype(states.dtype)
        d_outputs = self.readout.swapaxes(1, 2)[:, :_HIDDEN] @ d_scores
        d_gates = self._through_time(d_outputs, gates, cells)

        inputs = states.copy()
        inputs[0, :, :_HIDDEN] = 0
        inputs[1:, :, :_HIDDEN] = states[:-1, :, :_HIDDEN]
        d_inputs = self.gates.swapaxes(1, 2)[:, _HIDDEN + 1 :] @ d_gates
        input_ids = np.stack([symbols, symbols[::-1]], 1).ravel()
        d_embedding = [
            np.bincount(input_ids, d_inputs[:, :, i].ravel(), 128)
            for i in range(_EMBEDDING)
        ]
        return crf_loss + char_loss, [
            np.stack(d_embedding, 1),
            (d_gates @ inputs.swapaxes(2, 3)).sum(0),
            (d_scores @ outputs.swapaxes(2, 3)).sum(0),
            d_transitions,
        ]

    def emissions(self, symbols: np.ndarray, margin: int = 0) -> np.ndarray:
        """Return emission scores (step, tag, window) for symbols (step, window), margins trimmed."""
        length, n_windows = symbols.shape
        scores = np.zeros(
            (length - 2 * margin, len(self.transitions), n_windows), np.float32
        )
        for step, (state, _, _) in zip(
            range(-margin, len(scores)), self._steps(symbols)
        ):
            if step >= 0:
                forward, backward = self.readout @ state[:, : _HIDDEN + 1]
                scores[step] += forward
                scores[-1 - step] += backward
        return scores

    def tag(
        self, texts: list[str], stride: int = 192, margin: int = 32
    ) -> Iterator[list[Span]]:
        """Yield the predicted spans for each text.

        Texts are scored in sliding windows with ``margin`` characters of context on each side. Each
        character takes its scores from the window whose central region contains it. Viterbi
        decoding then runs over the whole text, so a span can cross any number of windows.
        """
        window_counts = [-(-len(text) // stride) for text in texts]
        padded_texts = [
            np.pad(text_to_symbols(text), (margin, count * stride - len(text) + margin))
            for text, count in zip(texts, window_counts)
        ]
        windows = [
            symbols[i * stride : (i + 1) * stride + 2 * margin]
            for symbols, count in zip(padded_texts, window_counts)
            for i in range(count)
        ]
        scored_windows = self._score_windows(windows, margin)
        for text, count in zip(texts, window_counts):
            text_windows = [next(scored_windows) for _ in range(count)]
            if any(has_candidate for _, has_candidate in text_windows):
                yield tags_to_spans(
                    self.best_path(
                        np.concatenate([s for s, _ in text_windows])[: len(text)]
                    )
                )
            else:
                yield []

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Return the Viterbi path for scores (step, tag), assuming O before and after the text.

        A run of entity tags can only be on the best path if it scores at least as well as all O.
        Viterbi therefore runs only on segments where the upper bounds on that gain sum to at least
        0. All other positions are tagged O.
        """
        cum_gains = np.append(
            0, np.cumsum(self._gains(scores[:, :, None]), dtype=np.float64)
        )
        suffix_max = np.maximum.accumulate(cum_gains[::-1])[::-1]
        is_candidate = suffix_max[1:] >= np.minimum.accumulate(cum_gains)[:-1]
        tags = np.zeros(len(scores), np.uint8)
        bounds = run_offsets(is_candidate)
        for start, stop in pairwise(bounds):
            if is_candidate[start]:
                tags[start:stop] = viterbi(scores[start:stop], self.transitions)
        return tags

    def _gains(self, scores: np.ndarray) -> np.ndarray:
        """Return a per-character upper bound on the score gained by using an entity tag over O."""
        relative = self.transitions - self.transitions[0, 0]
        exit_scores = relative[1:, 0]
        bonuses = (
            np.maximum(
                relative[0, 1:], (relative[1:, 1:] - exit_scores[:, None]).max(0)
            )
            + exit_scores
        )
        best_scores = np.full_like(scores[:, 0], -np.inf)
        for tag, bonus in enumerate(bonuses, 1):
            np.maximum(best_scores, scores[:, tag] + bonus, out=best_scores)
        return best_scores - scores[:, 0]

    def _score_windows(
        self, windows: list[np.ndarray], margin: int
    ) -> Iterator[tuple[np.ndarray, bool]]:
        for start in range(0, len(windows), _WINDOWS_PER_PASS):
            scores = self.emissions(
                np.array(windows[start : start + _WINDOWS_PER_PASS]).T, margin
            )
            yield from zip(
                scores.transpose(2, 0, 1), (self._gains(scores) >= 0).any(0).tolist()
            )

    def _steps(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run the LSTM, yielding the state (output and input), gates and cell state at each step.

        The yielded buffers are reused between steps. The input, forget and output gates use
        ``(1 + tanh) / 2`` as their sigmoid, so a single call activates all gates.
        """
        shape = (2, _HIDDEN, symbols.shape[1])
        state = np.zeros((2, self.gates.shape[2], shape[2]), self.gates.dtype)
        state[:, _HIDDEN] = 1
        gates = np.empty((2, 4 * _HIDDEN, shape[2]), state.dtype)
        cell = np.zeros(shape, state.dtype)
        scratch = np.empty(shape, state.dtype)
        input_gate, forget_gate, output_gate, cell_gate = np.split(gates, 4, axis=1)
        sigmoids = gates[:, : 3 * _HIDDEN]
        for step_symbols in np.stack([symbols, symbols[::-1]], 1).astype(
            np.intp, order="C"
        ):
            state[:, _HIDDEN + 1 :] = self.embedding.take(step_symbols, 0).swapaxes(
                1, 2
            )
            np.tanh(np.matmul(self.gates, state, out=gates), out=gates)
            sigmoids *= 0.5
            sigmoids += 0.5
            cell *= forget_gate
            cell += np.multiply(input_gate, cell_gate, out=scratch)
            np.multiply(output_gate, np.tanh(cell, out=scratch), out=state[:, :_HIDDEN])
            yield state, gates, cell

    def _through_time(
        self, d_outputs: np.ndarray, gates: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Backpropagate the output gradients through time to the gate pre-activations."""
        input_gate, forget_gate, output_gate, cell_gate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        d_gates = np.concatenate(
            [cell_gate, prev_cells, tanh_cells, input_gate * (1 - cell_gate**2)], axis=2
        )
        sigmoids = gates[:, :, : 3 * _HIDDEN]
        d_gates[:, :, : 3 * _HIDDEN] *= 2 * sigmoids * (1 - sigmoids)
        dh_dc = output_gate * (1 - tanh_cells**2)
        recurrent_weights = np.ascontiguousarray(self.gates.swapaxes(1, 2)[:, :_HIDDEN])
        d_cell = d_hidden_next = 0
        for step in reversed(range(len(gates))):
            d_output = d_outputs[step] + d_hidden_next
            d_cell = d_cell + d_output * dh_dc[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_output, d_cell], axis=1)
            d_hidden_next = recurrent_weights @ d_gates[step]
            d_cell = d_cell * forget_gate[step]
        return d_gates


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the best tag sequence for scores (step, tag), assuming O before and after it."""
    best_scores = transitions[0] + scores[0]
    backpointers = []
    for step_scores in scores[1:]:
        path_scores = best_scores[:, None] + transitions
        backpointers.append(path_scores.argmax(0))
        best_scores = path_scores.max(0) + step_scores
    path = [(best_scores + transitions[:, 0]).argmax()]
    for prev_tags in reversed(backpointers):
        path.append(prev_tags[path[-1]])
    return np.array(path[::-1], np.uint8)


def _character_gradients(
    scores: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the character-level cross-entropy, averaged over windows, and its gradient."""
    scores = scores - scores.max(1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(1, keepdims=True))
    one_hot = tags[:, None] == np.arange(scores.shape[1])[:, None]
    return (
        -scores[one_hot].sum() / tags.shape[1],
        (np.exp(scores) - one_hot) / tags.shape[1],
    )


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean loss and the score and transition gradients by scaled forward-backward."""
    n_windows = tags.shape[1]
    scores = (scores - scores.max(1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    scales = np.empty(tags.shape)
    for step in range(len(tags)):
        if step:
            alpha[step] *= exp_transitions.T @ alpha[step - 1]
        scales[step] = alpha[step].sum(0)
        alpha[step] /= scales[step]
    exp_scores /= scales[:, None]
    for step in range(len(tags) - 1, 0, -1):
        beta[step - 1] = exp_transitions @ (exp_scores[step] * beta[step])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(0)
    expected_counts = exp_transitions * (
        alpha[:-1] @ (exp_scores * beta)[1:].swapaxes(1, 2)
    ).sum(0)
    loss = (
        np.log(scales).sum()
        - (one_hot * scores).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss / n_windows,
        (alpha * beta - one_hot) / n_windows,
        (expected_counts - observed_counts) / n_windows,
    )
