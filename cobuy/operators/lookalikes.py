"""Find customers with similar purchase histories using an exact Jaccard join with prefix filtering.

Articles are ordered by ascending frequency. Two histories with a large overlap must share two
articles within a short prefix of each (Wang, Li and Feng, 2012), so hot articles do not generate
candidate pairs. Customers use numeric surrogate keys until the final join, and a long history is
never collected into a single row.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, count, desc, explode, size

from cobuy.errors import require_at_least
from cobuy.operators.baskets import filter_complete_purchases
from cobuy.operators.histories import gather_histories, with_widths
from cobuy.plans.joins import join_lookup, splittable_join
from cobuy.plans.staging import materialize, stage


def find_lookalike_customers(
    purchases: DataFrame, min_shared: int, min_similarity: Fraction
) -> DataFrame:
    """Return pairs ``customer_a < customer_b`` with ``shared`` count and Jaccard ``similarity``."""
    require_at_least(2, min_shared=min_shared)
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    numerator, denominator = min_similarity.as_integer_ratio()
    histories = gather_histories(filter_complete_purchases(purchases))
    history_parts = with_widths(histories.parts).filter(col("width") >= min_shared)
    overlap_bounds = _with_overlap_bounds(history_parts, min_shared)

    def select_prefixes(side: str, overlap_ratio: Fraction) -> DataFrame:
        """Return rows that can be among the first two in an overlap of this fraction of a history."""
        in_prefix = f"remaining * {overlap_ratio.denominator} >= width * {overlap_ratio.numerator}"
        prefix_rows = overlap_bounds.filter(in_prefix).select(
            "article_id", "holder", "width", "remaining"
        )
        return prefix_rows.toDF(
            "article_id", side, f"{side}_width", f"{side}_remaining"
        )

    total_width = "(small_width + large_width)"
    pair_cols = ["small", "small_width", "large", "large_width"]
    candidates = (
        select_prefixes("small", Fraction(2 * numerator, numerator + denominator))
        .join(select_prefixes("large", min_similarity).hint("merge"), "article_id")
        .filter(
            "small_width < large_width OR small_width = large_width AND small < large"
        )
        .filter(
            f"least(small_remaining, large_remaining) * {numerator + denominator} >= {total_width} * {numerator}"
        )
        .groupBy(*pair_cols)
        .count()
        .filter("count > 1")
    )
    for side in ("small", "large"):
        parts = history_parts.selectExpr(
            f"holder AS {side}", f"entries AS {side}_entries"
        )
        candidates = splittable_join(candidates, parts, [side], "inner")
    similar_pairs = (
        candidates.withColumn(
            "shared", size(array_intersect("small_entries", "large_entries"))
        )
        .groupBy(*pair_cols)
        .agg(F.sum("shared").alias("shared"))
        .filter(
            f"shared >= {min_shared} AND shared * {numerator + denominator} >= {total_width} * {numerator}"
        )
    )
    for side in ("small", "large"):
        customer_ids = histories.customers.toDF(side, f"{side}_id")
        similar_pairs = splittable_join(similar_pairs, customer_ids, [side], "inner")
    return similar_pairs.selectExpr(
        "least(small_id, large_id) AS customer_a",
        "greatest(small_id, large_id) AS customer_b",
        "shared",
        f"shared / ({total_width} - shared) AS similarity",
    )


def _with_overlap_bounds(history_parts: DataFrame, min_shared: int) -> DataFrame:
    """Return one row per history and ``article_id``, with an overlap upper bound in ``remaining``.

    The bound counts the row's article, those at least as frequent, and one rarer article. For a
    split history the window runs over distinct buyer counts, which are few even for long histories.
    """
    history_articles = history_parts.select(
        "holder", "is_split", "width", explode("entries").alias("article_id")
    )
    buyer_counts = stage(
        history_articles.groupBy("article_id").agg(count("*").alias("buyers"))
    )
    article_rows = join_lookup(
        history_articles, buyer_counts, "article_id", load="buyers"
    )
    frequency_window = Window.partitionBy("holder").orderBy(desc("buyers"))
    unsplit_rows = article_rows.filter("NOT is_split").withColumn(
        "remaining", count("*").over(frequency_window) + 1
    )
    split_rows = materialize(article_rows.filter("is_split"))
    split_bounds = stage(
        split_rows.groupBy("holder", "buyers")
        .count()
        .withColumn("remaining", F.sum("count").over(frequency_window) + 1)
    )
    return materialize(
        join_lookup(split_rows, split_bounds, ["holder", "buyers"], load="count")
        .drop("count")
        .unionByName(unsplit_rows)
        .filter(col("remaining") >= min_shared)
        .select("article_id", "holder", "width", "remaining")
    )
