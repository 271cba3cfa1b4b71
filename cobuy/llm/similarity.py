"""Exact Jaccard self-join on word shingles, returned as connected components of documents.

Signatures generate the candidates (see ``candidates``). Each candidate node is then verified
against one centre node chosen from its signatures, which clusters any number of near-duplicates
into a *star* with one comparison per member. Nodes that share a signature but not a star are
compared in bounded-size tiles, unless too few of their shingles occur outside their own star. A
tile emits one edge per component merge, which preserves connectivity without materializing all
matching pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, explode, expr, struct

from cobuy.llm.candidates import (
    DIGEST_COLUMNS,
    Candidates,
    find_candidates,
    with_digests,
)
from cobuy.llm.columns import quoted
from cobuy.llm.components import connected_components
from cobuy.llm.overlaps import count_degrees_in_blocks, find_links_in_blocks
from cobuy.plans.joins import join_lookup, splittable_join, union_all
from cobuy.plans.ranking import top_per_group
from cobuy.plans.staging import StagedFrame, stage


def similarity_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, *, count_links: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent``; shingles are compared by 64-bit hash. Null or blank texts have no shingles
    and never match. The output has one row per input row, even for duplicate ids. ``component_id``
    is null only if every id in the component is null. Other columns are ignored.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. This
    requires comparing all distinct texts in a component, which clustering alone avoids.
    """
    candidates = find_candidates(docs, width, percent)
    result_df = _assign_components(candidates, percent)
    columns = ["doc_id", "n_shingles", "component_id"]
    if count_links:
        result_df = join_lookup(
            result_df, _link_counts(candidates, percent), DIGEST_COLUMNS, "left"
        )
        columns.append("ifnull(n_links, 0) AS n_links")
    candidates.release()
    return result_df.selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate to one row per :func:`similarity_groups` component, preserving all columns.

    Keeps the row with the smallest ``doc_id``, or exactly one of them if there is a tie. Rows with
    null or blank text are always kept.
    """
    candidates = find_candidates(docs, width, percent)
    components = _assign_components(candidates, percent)
    candidates.release()
    is_canonical = col("n_shingles") == 0
    is_canonical |= col("doc_id").eqNullSafe(col("component_id")) & col("in_first_set")
    components = stage(
        components.select(
            struct("doc_id").alias("id"), *DIGEST_COLUMNS, is_canonical.alias("leads")
        )
    )
    flagged_ids = stage(
        components.frame.groupBy("id")
        .agg(bool_or("leads").alias("contested"), count("*").alias("rows"))
        .filter("rows > 1 OR NOT contested")
        .drop("rows")
    )
    keyed_df = docs.select(
        struct(col("doc_id").cast("long").alias("doc_id")).alias("id"),
        struct(*map(quoted, docs.columns)).alias("row"),
    )
    unambiguous_df = join_lookup(keyed_df, flagged_ids, "id", "left_anti").select(
        "row.*"
    )
    ambiguous_ids = stage(flagged_ids.frame.filter("contested"))
    if not ambiguous_ids.rows:
        return unambiguous_df

    # When an id is not unique, use the text digest to identify the canonical row.
    ambiguous_df = join_lookup(keyed_df, ambiguous_ids, "id", "left_semi")
    ambiguous_df = with_digests(ambiguous_df, "row.text", width)
    canonical_keys = stage(
        join_lookup(
            components.frame.filter("leads"), ambiguous_ids, "id", "left_semi"
        ).distinct()
    )
    canonical_df = join_lookup(
        ambiguous_df, canonical_keys, ["id", *DIGEST_COLUMNS], "left_semi"
    )
    non_blank_df = canonical_df.filter("n_shingles > 0").withColumn(
        "digest", struct(*DIGEST_COLUMNS)
    )
    deduped_df = top_per_group(non_blank_df, "digest", [col("row.text")], 1)
    blank_df = canonical_df.filter("n_shingles = 0")
    return unambiguous_df.union(
        union_all(df.select("row") for df in (deduped_df, blank_df)).select("row.*")
    )


def _assign_components(candidates: Candidates, percent: int) -> DataFrame:
    """Add ``component_id`` and ``in_first_set``, which flags the component's canonical set."""
    star_edges = stage(_links_to_centres(candidates.sets.frame, percent))
    blocks = _build_candidate_blocks(
        candidates, connected_components(star_edges.frame), percent
    )
    merge_edges_df = find_links_in_blocks(blocks, candidates.sets, percent)
    roots = connected_components(star_edges.frame.union(merge_edges_df))

    members_df = join_lookup(candidates.nodes.frame, roots, "node", "left")
    members_df = members_df.withColumn("root", coalesce("root", "node"))
    min_member = F.min(
        struct(col("doc_id").isNull(), "doc_id", *DIGEST_COLUMNS, "node")
    )
    canonical_nodes = stage(members_df.groupBy("root").agg(min_member.alias("first")))
    labels_df = join_lookup(members_df, canonical_nodes, "root").selectExpr(
        *DIGEST_COLUMNS,
        "first.doc_id AS component_id",
        "first.node = node AS in_first_set",
    )
    return join_lookup(
        candidates.rows.frame, stage(labels_df), DIGEST_COLUMNS, "left"
    ).withColumn("component_id", coalesce("component_id", "doc_id"))


def _link_counts(candidates: Candidates, percent: int) -> StagedFrame:
    members_df = _build_candidate_blocks(candidates, None, percent).frame
    members_df = join_lookup(
        members_df, candidates.nodes.select("node", "copies"), "node"
    )
    degrees = stage(count_degrees_in_blocks(members_df, candidates.sets, percent))
    counts_df = join_lookup(candidates.nodes.frame, degrees, "node", "left")
    return stage(
        counts_df.selectExpr(
            *DIGEST_COLUMNS, "copies - 1 + ifnull(partners, 0) AS n_links"
        )
    )


def _links_to_centres(sets_df: DataFrame, percent: int) -> DataFrame:
    centres_df = sets_df.filter("is_centre").selectExpr(
        "node AS centre", "shingles AS theirs"
    )
    overlap_sql = "bigint(size(array_intersect(shingles, theirs)))"
    return (
        splittable_join(sets_df, centres_df, ["centre"], "inner")
        .filter(
            f"{100 + percent} * {overlap_sql} >= {percent}L * (size(shingles) + size(theirs))"
        )
        .select("node", "centre")
    )


def _build_candidate_blocks(
    candidates: Candidates, roots: StagedFrame | None, percent: int
) -> StagedFrame:
    """Group the nodes that could link two stars into comparison blocks.

    The blocking key, ``circle``, is the most frequent star for one of the node's signatures.

    A link between stars can only use shingles that occur in both. Their count bounds the size of a
    node's possible matches, which prunes nodes that only quote a common passage, and near-duplicates
    that differ too much from their original to match each other. If ``roots`` is None, each node is
    treated as its own star.
    """

    def with_star(df: DataFrame) -> DataFrame:
        if roots is None:
            return df.withColumn("star", col("node"))
        joined_df = join_lookup(df, roots, "node", "left")
        return joined_df.withColumn("star", coalesce("root", "node")).drop("root")

    def find_cross_star_keys(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
        is_cross_star = expr("min(star) < max(star) AS mixed")
        return df.groupBy(key).agg(is_cross_star, *map(expr, agg_exprs)).filter("mixed")

    def filter_cross_star(df: DataFrame, key: str) -> DataFrame:
        return splittable_join(df, find_cross_star_keys(df, key), [key], "left_semi")

    postings_df = stage(
        filter_cross_star(with_star(candidates.postings.frame), "signature")
    ).frame
    candidate_nodes = stage(postings_df.select("node", "star").distinct())
    shingles_df = join_lookup(candidates.sets.frame, candidate_nodes, "node")
    shingles_df = shingles_df.select(
        "node", "star", explode("shingles").alias("shingle")
    )
    shared_shingles_df = filter_cross_star(shingles_df, "shingle")
    postings_df = stage(
        join_lookup(
            postings_df, stage(shared_shingles_df.groupBy("node").count()), "node"
        )
        .filter(f"100 * count >= {percent} * size")
        .withColumn("largest", expr(f"count * {100 + percent} div {percent} - size"))
    ).frame

    star_stats_df = postings_df.groupBy("signature", "star").agg(
        count("*").alias("nodes"), F.min("size").alias("size")
    )
    block_key_sql = "max(struct(nodes, star)).star AS circle"
    signatures = stage(
        find_cross_star_keys(
            star_stats_df, "signature", "min(size) AS smallest", block_key_sql
        )
    )
    members_df = join_lookup(postings_df, signatures, "signature").filter(
        "largest >= smallest"
    )
    return stage(members_df.select("circle", "node", "star", "size").distinct())
