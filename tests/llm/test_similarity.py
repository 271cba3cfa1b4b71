from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cobuy.llm import queries, similarity
from cobuy.llm.arrays import lengths_to_offsets
from cobuy.llm.components import connected_components
from cobuy.llm.queries_sql import SIMILAR_DOCUMENT_GROUPS_SQL
from cobuy.llm.signatures import PartEnum, ShingleSets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_matches_sql


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"x{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def generate_corpus() -> list[tuple]:
    """Generate near-duplicates around the threshold, an edit chain and shared boilerplate."""
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text(n % 12, 30 + 25 * (n % 12)), n % 7, rng)
        for n in range(130)
    ]
    texts += [apply_random_edits(generate_text(50, 150), 1, rng) for _ in range(60)] + [
        generate_text(51, 40).upper()
    ] * 20
    texts += [f"{generate_text(52, 120)} {generate_text(60 + n, n)}" for n in range(40)]
    texts += [
        generate_text(53, 120),
        "one",
        "ONE",
        "one two",
        "one two three four",
        "one one one one one",
    ]
    edited_text = generate_text(53, 120)
    for _ in range(25):
        texts.append(edited_text := apply_random_edits(edited_text, 1, rng))
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (901, ""),
        (None, generate_text(53, 120)),
    ]


def links(a: set, b: set, threshold_pct: int) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)


def brute_force_clusters(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> tuple[list[set], list[int]]:
    """Return each row's shingle set and cluster label, using all-pairs Jaccard similarity."""
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        - {()}
        for words in (split_words(text, lower=True) for _, text in rows)
    ]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if links(a, b, threshold_pct):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return shingle_sets, labels


def get_min_id_per_cluster(
    rows: list[tuple], labels: list[int]
) -> dict[int, int | None]:
    label_id_pairs = [
        (label, doc_id)
        for (doc_id, _), label in zip(rows, labels)
        if doc_id is not None
    ]
    return dict.fromkeys(labels) | dict(sorted(label_id_pairs, reverse=True))


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_sets_at_threshold_share_required_signatures(spark, percent):
    scheme = PartEnum(percent)
    rng = np.random.default_rng(percent)
    min_shared_by_size = dict(
        spark.range(1, 900).select("id", scheme.min_shared("id")).collect()
    )
    for overlap in [*range(1, 120), *rng.integers(120, 400, 200)]:
        max_distance = overlap * (100 - percent) // percent
        hashes = rng.integers(1 << 64, size=overlap + max_distance, dtype=np.uint64)
        offset = rng.choice([0, rng.integers(max_distance + 1)])
        pair = [hashes[: overlap + offset], hashes[offset:]]
        signatures = [
            [
                set(
                    scheme.sign(
                        ShingleSets(shingles, lengths_to_offsets([len(shingles)])), band
                    )[0]
                )
                for band in (0, 1)
            ]
            for shingles in pair
        ]
        n_shared = max(len(a & b) for a in signatures[0] for b in signatures[1])
        assert n_shared >= max(min_shared_by_size[len(shingles)] for shingles in pair)


def test_connected_components_of_paths_cycles_and_stars(spark):
    nodes = random.Random(1).sample(range(100, 200), 100)
    edges = [
        *zip(nodes, nodes[1:]),
        *((n, n + 1) for n in range(40)),
        (40, 0),
        (77, 77),
    ]
    edges += [(999, leaf) for leaf in range(300, 330)]
    edges_df = spark.createDataFrame(pa.table(dict(zip("xy", zip(*edges)))))
    assert dict(connected_components(edges_df).frame.collect()) == {
        **dict.fromkeys(range(1, 41), 0),
        **dict.fromkeys(range(101, 200), 100),
        **dict.fromkeys([*range(301, 330), 999], 300),
    }


def test_similarity_groups_match_brute_force(spark, either_plan):
    rows = generate_corpus()
    shingle_sets, labels = brute_force_clusters(rows, 4, 85)
    min_ids = get_min_id_per_cluster(rows, labels)
    docs = documents(spark, rows, "key", "node", "n_shingles")
    assert Counter(
        map(tuple, similarity.similarity_groups(docs, 4, 85).collect())
    ) == Counter(
        (doc_id, len(shingles), min_ids[label])
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    )


def test_counts_similar_pairs_once_across_candidate_groups_and_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr("cobuy.llm.overlaps._SIDE_WEIGHT", 3000)
    rows = generate_corpus()
    shingle_sets, labels = brute_force_clusters(rows, 4, 85)
    min_ids = get_min_id_per_cluster(rows, labels)
    actual = similarity.similarity_groups(
        documents(spark, rows), 4, 85, count_links=True
    ).collect()
    assert Counter(
        (row.doc_id, row.component_id, row.n_links) for row in actual
    ) == Counter(
        (
            doc_id,
            min_ids[label],
            sum(
                links(shingles, other, 85)
                for other in shingle_sets
                if other is not shingles
            ),
        )
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = generate_corpus()
    shingle_sets, labels = brute_force_clusters(rows, 5, 80)
    docs = documents(spark, rows, "key", "row", "id")
    deduped_df = similarity.drop_near_duplicates(docs)
    deduped_rows = [(row.doc_id, row.text) for row in deduped_df.collect()]
    assert deduped_df.columns == docs.columns
    assert Counter(doc_id for doc_id, _ in deduped_rows) == Counter(
        get_min_id_per_cluster(rows, labels).values()
    )
    nonempty_doc_labels = [
        labels[rows.index(row)] for row in deduped_rows if shingle_sets[rows.index(row)]
    ]
    assert len(nonempty_doc_labels) == len(set(nonempty_doc_labels))


def test_deduplication_handles_empty_input(spark):
    assert similarity.drop_near_duplicates(documents(spark, [])).collect() == []


def test_similarity_groups_match_reference_sql_on_sample_corpus(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    result_df = queries.similar_document_groups(spark, sf_dir)
    assert assert_matches_sql(result_df, sf_dir, SIMILAR_DOCUMENT_GROUPS_SQL) > 0
