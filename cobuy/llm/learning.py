"""Sampling and optimization utilities shared by the small models in this package."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    crc32,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)

_HASH_RANGE = 1 << 52


def deterministic_uniform(seed: int, *columns: str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1), so that retries draw the same sample."""
    return pmod(xxhash64(*columns, lit(seed)), lit(_HASH_RANGE)) / _HASH_RANGE


def sample_excerpt(text: Column, length: int) -> Column:
    """Extract a training example of up to ``length`` characters at a hash-derived offset."""
    num_positions = greatest(char_length(text) - length + 1, lit(1))
    return substring(text, (pmod(crc32(text), num_positions) + 1).cast("int"), length)


class Adam:
    """Adam optimizer that updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), grad in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    weights = np.exp(logits - logits.max(-1, keepdims=True))
    return weights / weights.sum(-1, keepdims=True)
