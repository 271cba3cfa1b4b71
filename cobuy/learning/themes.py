"""Topic modelling with latent Dirichlet allocation (LDA), treating baskets as documents.

The model is a table with one row per item, holding its expected count in each topic. Each training
pass joins it to the packed basket blocks, infers each basket's topics with collapsed variational
updates (Asuncion et al., 2009), and sums the results per item. Only the per-topic totals are
collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    expr,
    lit,
    zip_with,
)

from cobuy.errors import require_at_least
from cobuy.operators.baskets import normalize_baskets
from cobuy.plans.blocks import BasketBlocks, BlockContents
from cobuy.plans.staging import StagedFrame, stage, stage_with_ids

# Baskets are small and cover few topics, so use a sparse topic prior.
_TOPIC_PRIOR = 0.1
_ITEM_PRIOR = 0.01

_UPDATES_PER_BASKET = 6


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model. In both DataFrames, ``weights`` has one value per topic.

    Attributes:
        items: each ``item`` with its probability under each topic.
        baskets: each input row with its topic mixture, which sums to 1 and is uniform for an
            empty basket.
    """

    items: DataFrame
    baskets: DataFrame


def fit_topic_model(
    baskets: DataFrame, themes: int, *, passes: int = 10, seed: int = 0
) -> TopicModel:
    """Fit an LDA model with ``themes`` topics and infer each basket's topic mixture.

    Each of the ``passes`` trains on all baskets and items, without sampling.
    """
    require_at_least(1, themes=themes, passes=passes)
    indexed_baskets = stage_with_ids(normalize_baskets(baskets), "_basket").frame
    blocks = BasketBlocks(
        indexed_baskets.selectExpr("_basket AS basket", "1 AS copies", "items")
    )
    draws = (
        f"pmod(xxhash64({seed}, {topic}, item), 1000) / 1000" for topic in range(themes)
    )
    initial_counts = array(*(expr(f"support * pow({draw}, 3)") for draw in draws))
    model = _stage_model(blocks.items, initial_counts, themes)

    for _ in range(passes):
        infer = partial(_topic_responsibilities, mass=_topic_totals(model))
        topic_counts = blocks.sum_per_item(model.frame, col("uses"), themes, infer)
        previous_model = model
        model = _stage_model(topic_counts, col("sums"), themes)
        previous_model.release()

    infer = partial(_topic_mixtures, mass=_topic_totals(model))
    mixtures = blocks.per_basket(model.frame, col("uses"), infer).toDF(
        "_basket", "weights"
    )
    mixture = coalesce("weights", array_repeat(lit(1 / themes), themes)).alias(
        "weights"
    )
    mass = lit(_topic_totals(model).tolist())
    weights = zip_with("uses", mass, lambda count, total: (count + _ITEM_PRIOR) / total)
    return TopicModel(
        model.frame.select("item", weights.alias("weights")),
        indexed_baskets.join(mixtures, "_basket", "left").select(
            *baskets.columns, mixture
        ),
    )


def _stage_model(
    items: DataFrame, topic_counts: Column, num_topics: int
) -> StagedFrame:
    model = items.select("item", "number", "blocks", topic_counts.alias("uses"))
    return stage(
        model, **{f"theme_{i}": F.sum(col("uses")[i]) for i in range(num_topics)}
    )


def _topic_totals(model: StagedFrame) -> np.ndarray:
    counts = [
        model.metrics[f"theme_{topic}"] or 0 for topic in range(len(model.metrics))
    ]
    return np.array(counts) + _ITEM_PRIOR * model.rows


def _topic_responsibilities(baskets: BlockContents, mass: np.ndarray) -> np.ndarray:
    """Compute the posterior topic probabilities for each item in each basket."""
    likelihoods = (baskets.vectors + _ITEM_PRIOR) / mass
    responsibilities = _normalize_rows(likelihoods)
    for _ in range(_UPDATES_PER_BASKET):
        other_item_counts = (
            baskets.per_item(baskets.totals(responsibilities)) - responsibilities
        )
        responsibilities = _normalize_rows(
            likelihoods * (other_item_counts + _TOPIC_PRIOR)
        )
    return responsibilities


def _topic_mixtures(baskets: BlockContents, mass: np.ndarray) -> np.ndarray:
    return _normalize_rows(
        baskets.totals(_topic_responsibilities(baskets, mass)) + _TOPIC_PRIOR
    )


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / np.einsum("ij->i", weights)[:, None]
