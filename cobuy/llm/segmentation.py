"""SentencePiece encoding and decoding, with segmentations sampled without replacement.

The Gumbel-top-k trick samples k segmentations without replacement by adding Gumbel noise to their
log probabilities and taking the top k. The noise is drawn top-down during an A* search over the
lattice (Kool, van Hoof and Welling, 2019). The forward sums are an exact heuristic, so each
hypothesis popped from the agenda yields one result; its unexplored branches join the agenda.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from cobuy.errors import require_at_least
from cobuy.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    concat_ranges,
)
from cobuy.llm.columns import quoted
from cobuy.llm.lattice import Lattice, Vocabulary, load_vocabulary
from cobuy.llm.workers import text_chunks, with_text_columns
from cobuy.plans.arrow_tasks import Batches, map_batches

_SAMPLE_FIELDS = "rank int, ids binary, log_prob double, log_inclusion double"
_CHUNK_BYTES = 1 << 19


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    samples: int = 3,
    *,
    key: str = "doc_id",
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each full ``text``, or all if it has fewer.

    Returns ``key``, ``rank`` (1-based, in sampling order), ``ids`` (little-endian uint32 piece
    ids), ``log_prob`` (conditional on the text) and ``log_inclusion``, the log inclusion
    probability. Weighting samples by ``exp(log_prob - log_inclusion)`` gives unbiased estimates.
    With ``verify``, each sample is decoded and ``round_trips`` reports whether it matches the text.

    Sampling depends only on ``seed``, the key and the text, so duplicate rows get identical
    samples; null keys are treated like any other key. Empty text yields one empty segmentation, and
    null text yields one with null ids. Texts are not normalized. Other columns are ignored.
    """
    require_at_least(1, samples=samples)
    fields = _SAMPLE_FIELDS + ", round_trips boolean" * verify
    schema = StructType([docs.schema[key], *StructType.fromDDL(fields)])

    def sample_partition(batches: Batches) -> Batches:
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            texts, keys, seeds = chunk.columns
            search = _BatchedSearch(
                load_vocabulary(model_file), texts, seeds.to_numpy().view(np.uint64)
            )
            rows, rank, ids, *scores = search.top(samples)
            ids = pc.if_else(texts.is_valid().take(rows), ids, None)
            columns = [keys.take(rows), rank, ids, *scores]
            if verify:
                columns.append(
                    pc.equal(_decode(model_file, ids), texts.take(rows)).fill_null(True)
                )
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    seeded_df = docs.select("text", quoted(key), xxhash64(lit(seed), quoted(key)))
    return map_batches(seeded_df.toDF("text", "key", "seed"), sample_partition, schema)


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, the exact inverse of encoding.

    Null ids decode to null. Control pieces decode to empty strings, and invalid UTF-8 fallback
    bytes become U+FFFD. Other columns pass through; an existing ``text`` column is replaced.
    """
    return with_text_columns(
        encoded_df,
        "ids",
        lambda ids: [_decode(model_file, ids)],
        "text string",
        keep_text=False,
    )


def _decode(model_file: str, ids: pa.Array) -> pa.Array:
    buffer, offsets = flatten_bytes(ids)
    text_bytes = load_vocabulary(model_file).spell(
        buffer.view("<u4").astype(int), offsets // 4
    )
    texts = [
        row.removeprefix(b" ").decode(errors="replace")
        for row in text_bytes.to_pylist()
    ]
    return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)


class _Hypothesis(NamedTuple):
    """The set of segmentations that start with ``prefix`` and whose next edge is not ``banned``.

    Paths run from the end of a text to its start. ``perturbed`` is the maximum Gumbel-perturbed log
    probability in the set.
    """

    perturbed: float
    prefix: np.ndarray
    banned: tuple[int, ...]


class _BatchedSearch:
    """A* searches for a batch of texts, run in lockstep to vectorize path sampling."""

    def __init__(
        self, vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray
    ) -> None:
        texts = texts.cast(pa.string()).fill_null("")
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        lattice = self._lattice = Lattice(vocabulary, prefixed)
        alpha = lattice.forward(vocabulary.log_probs)
        self._log_share = np.minimum(
            lattice.edge_log_shares(vocabulary.log_probs, alpha), 0
        )
        self._share = np.exp(self._log_share)
        is_only_edge = np.diff(lattice.edge_bounds)[lattice.target] == 1
        self._log_rest = np.where(
            is_only_edge, -np.inf, np.log(np.maximum(1 - self._share, 1e-300))
        )
        self._stop_below = self._share.copy()
        self._stop_below[lattice.edge_bounds[2:] - 1] = np.inf
        unit_counts = np.diff(lattice.unit_bounds)
        self._units = lattice.units[
            -concat_ranges(1 - lattice.unit_bounds[1:], unit_counts)
        ]
        self._seeds = seeds
        self._random = [
            np.random.Generator(np.random.SFC64(seed)) for seed in seeds.tolist()
        ]

    def top(self, k: int) -> list[pa.Array]:
        """Return the row, rank, ids, log probability and log inclusion of each text's top paths."""
        empty_prefix = np.zeros(0, np.int64)
        agendas = [
            [_Hypothesis(rng.gumbel(), empty_prefix, ())] for rng in self._random
        ]
        paths_by_row: list[list[np.ndarray]] = [[] for _ in agendas]
        for rank in range(k):
            edges, offsets = self._walk_all_units(rank)
            for row, agenda in enumerate(agendas):
                if agenda:
                    best = agenda.pop()
                    paths_by_row[row].append(self._complete(row, best, edges, offsets))
                    agenda += self._passed_by(
                        row, best, paths_by_row[row][-1], k - rank
                    )
                    agenda.sort(key=lambda hypothesis: hypothesis.perturbed)

        counts = np.array([len(paths) for paths in paths_by_row])
        rows = np.repeat(np.arange(len(paths_by_row)), counts)
        paths = [path[::-1] for paths in paths_by_row for path in paths]
        log_probs = np.array([self._log_share[path].sum() for path in paths])
        thresholds = np.array(
            [agenda[-1].perturbed if agenda else -np.inf for agenda in agendas]
        )
        ids = self._lattice.piece[np.concatenate(paths)].astype("<u4")
        return [
            pa.array(rows),
            pa.array(concat_ranges(np.ones_like(counts), counts), pa.int32()),
            to_binary_array(ids, lengths_to_offsets(list(map(len, paths)))),
            pa.array(log_probs),
            pa.array(_log_gumbel_survival(log_probs - thresholds[rows])),
        ]

    def _walk_all_units(self, rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path through every unit of every text; return the edges and per-unit offsets."""
        lattice = self._lattice
        states = mix64(self._seeds + np.uint64(rank)).view(np.int64)
        states = concat_ranges(states, np.diff(lattice.unit_bounds)).view(np.uint64)
        active_units = np.arange(len(self._units))
        nodes = self._units
        steps = []
        lengths = np.zeros(len(active_units), np.int64)
        while len(active_units):
            states = mix64(states)
            sampled_edges = self._choose(
                nodes, (states >> np.uint64(11)).view(np.int64) * 2.0**-53
            )
            steps.append((active_units, sampled_edges))
            lengths[active_units] = len(steps)
            nodes = lattice.source[sampled_edges]
            remaining = np.flatnonzero(nodes > 0)
            active_units = active_units[remaining]
            nodes = nodes[remaining]
            states = states[remaining]
        offsets = lengths_to_offsets(lengths)
        edges = np.empty(offsets[-1], np.int64)
        for step, (units, sampled_edges) in enumerate(steps):
            edges[offsets[units] + step] = sampled_edges
        return edges, offsets

    def _choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Select an incoming edge for each node by inverse CDF sampling from uniform draws."""
        sampled_edges = self._lattice.edge_bounds.take(nodes)
        draws = draws - self._stop_below[sampled_edges]
        pending = np.flatnonzero(draws >= 0)
        draws = draws[pending]
        while len(pending):
            sampled_edges[pending] = candidates = sampled_edges[pending] + 1
            draws -= self._stop_below[candidates]
            remaining = np.flatnonzero(draws >= 0)
            pending = pending[remaining]
            draws = draws[remaining]
        return sampled_edges

    def _complete(
        self,
        row: int,
        hypothesis: _Hypothesis,
        sampled_edges: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Sample a hypothesis's best path: finish its unit, then append the presampled edges."""
        lattice = self._lattice
        unit, end_unit = lattice.unit_bounds[row : row + 2]
        branch_edges = []
        if hypothesis.banned:
            unit += np.count_nonzero(lattice.source[hypothesis.prefix] == 0) + 1
            node = lattice.target[hypothesis.banned[0]]
            while node:
                edges = self._open_edges(node, hypothesis.banned)
                perturbed = self._log_share[edges] + self._random[row].gumbel(
                    size=len(edges)
                )
                branch_edges.append(edges[perturbed.argmax()])
                node = lattice.source[branch_edges[-1]]
        suffix = sampled_edges[offsets[unit] : offsets[end_unit]]
        return np.concatenate(
            [hypothesis.prefix, np.array(branch_edges, np.int64), suffix]
        )

    def _passed_by(
        self, row: int, parent: _Hypothesis, path: np.ndarray, max_branches: int
    ) -> list[_Hypothesis]:
        """Return the top hypotheses that branch off ``path`` after ``parent``'s prefix."""
        prefix_len = len(parent.prefix)
        edge_log_probs = self._log_share[path]
        sibling_log_probs = self._log_rest[path[prefix_len:]]
        if parent.banned:
            next_edge = path[prefix_len]
            siblings = self._open_edges(
                self._lattice.target[next_edge], (*parent.banned, next_edge)
            )
            sibling_log_probs[0] = np.logaddexp.reduce(self._log_share[siblings])
        log_masses = (np.cumsum(edge_log_probs) - edge_log_probs)[
            prefix_len:
        ] + sibling_log_probs
        perturbed = log_masses - np.log(
            self._random[row].standard_exponential(len(log_masses))
        )
        branches = []
        for _ in range(min(max_branches, len(perturbed))):
            step = perturbed.argmax()
            if perturbed[step] == -np.inf:
                break
            truncated = -np.logaddexp(-parent.perturbed, -perturbed[step])
            banned = (*(() if step else parent.banned), path[prefix_len + step])
            branches.append(_Hypothesis(truncated, path[: prefix_len + step], banned))
            perturbed[step] = -np.inf
        return branches

    def _open_edges(self, node: int, banned: tuple[int, ...]) -> list[int]:
        edges = range(*self._lattice.edge_bounds[node : node + 2])
        return [edge for edge in edges if edge not in banned]


def _log_gumbel_survival(margins: np.ndarray) -> np.ndarray:
    """Compute ``log(1 - exp(-exp(margins)))``, avoiding overflow and underflow."""
    exact = np.log(-np.expm1(-np.exp(np.clip(margins, -30, 30))))
    return np.where(margins < -30, margins, exact)
