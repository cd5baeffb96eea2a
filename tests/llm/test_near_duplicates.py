"""Tests for the Jaccard similarity join, validated against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gangway.llm import frames
from gangway.llm.components import connected_components
from gangway.llm.frames import workspace
from gangway.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from gangway.llm.regions import connect_regions
from gangway.llm.voronoi import ShingleSets
from gangway.llm.workers import BATCH_BYTES_CONF
from gangway.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    to_sorted_tuples,
    lower_case,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def find_all_similar_pairs(sets, similarity):
    pairs = combinations(
        [(i, shingles) for i, shingles in enumerate(sets) if shingles], 2
    )
    overlaps = [(a, b, len(x & y), len(x) + len(y)) for (a, x), (b, y) in pairs]
    return [
        (a, b)
        for a, b, intersection_size, total_size in overlaps
        if intersection_size >= similarity * (total_size - intersection_size)
    ]


def reference_component_labels(num_nodes, edges):
    labels = np.arange(num_nodes)
    for a, b in edges:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


def brute_force_near_duplicates(rows, width, similarity):
    def build_shingles(words):
        return {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, bool(words)))
        }

    sets = [build_shingles(split_words(lower_case(text))) for _, text in rows]
    labels = reference_component_labels(
        len(rows), find_all_similar_pairs(sets, similarity)
    )
    for (doc_id, _), shingles, label in zip(rows, sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def generate_overlapping_sets(seed, count):
    """Generate integer-range sets that form separate chains of similar pairs, with many distances near the threshold."""
    rng = random.Random(seed)
    return [
        set(
            range(start := rng.randrange(count), start + rng.randint(count // 2, count))
        )
        for _ in range(count)
    ]


def packed(numbers):
    return np.array(sorted(numbers), np.uint64).tobytes()


@pytest.mark.parametrize("similarity", ["1/2", "17/20", "19/20", "49/50", "1"])
@pytest.mark.parametrize("seed", range(3))
def test_single_task_components_match_brute_force(seed, similarity):
    sets = generate_overlapping_sets(seed, 150)
    similarity = Fraction(similarity)
    labels = ShingleSets(pa.chunked_array([map(packed, sets)]), similarity).connect(
        np.arange(len(sets))
    )
    assert labels.tolist() == reference_component_labels(
        len(sets), find_all_similar_pairs(sets, similarity)
    )


def test_voronoi_cells_colocate_similar_pairs_with_bounded_replication():
    sets = generate_overlapping_sets(0, 200)
    similarity = Fraction(19, 20)
    shingle_sets = ShingleSets(pa.chunked_array([map(packed, sets)]), similarity)
    cells = shingle_sets.distances(np.arange(200), np.arange(8)).cells()
    assert all(
        (cells[a] & cells[b]).any() for a, b in find_all_similar_pairs(sets, similarity)
    )
    assert 200 < cells.sum() < 400


def test_oversized_regions_are_split_or_tiled(spark):
    rng = random.Random(1)
    similarity = Fraction(19, 20)
    dense_cluster = [
        set(range(200)) ^ set(rng.sample(range(400), rng.randrange(30)))
        for _ in range(90)
    ]
    isolated_pairs = [
        set(range(50 * (i // 2), 50 * (i // 2) + 48 + i % 2)) for i in range(60)
    ]
    sets, expected_edges, members = [], [], []
    for region, region_sets in enumerate(
        [generate_overlapping_sets(1, 150), dense_cluster, isolated_pairs]
    ):
        expected_edges += [
            (len(sets) + a, len(sets) + b)
            for a, b in find_all_similar_pairs(region_sets, similarity)
        ]
        members += [
            (region, node, len(shingles), rng.random(), packed(shingles))
            for node, shingles in enumerate(region_sets, len(sets))
        ]
        sets += region_sets
    schema = "region bigint, node bigint, n_shingles bigint, centrality double, shingles binary"
    with workspace(spark) as store:
        edges = connect_regions(
            create_small_dataframe(spark, members, schema),
            similarity,
            store,
            capacity=14_000,
        ).collect()
    assert reference_component_labels(len(sets), edges) == reference_component_labels(
        len(sets), expected_edges
    )


def test_connected_components_with_path_star_and_duplicate_edges(spark):
    edges = [(n, n + 1) for n in range(30)] + [(n, 80) for n in range(40, 80)]
    edges += [(90, 91), (91, 90), (90, 91), (95, 95)]
    with workspace(spark) as store:
        component_by_node = dict(
            connected_components(
                create_small_dataframe(spark, edges, "a bigint, b bigint"), store
            ).collect()
        )
    expected = reference_component_labels(100, edges)
    assert component_by_node.keys() == {node for edge in edges for node in edge}
    assert (
        len(
            {
                (component, expected[node])
                for node, component in component_by_node.items()
            }
        )
        == len(set(component_by_node.values()))
        == 4
    )


def test_near_duplicate_groups_match_brute_force(
    spark, many_slices, monkeypatch, set_conf
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    set_conf(BATCH_BYTES_CONF, "4k")
    original = generate_text("original", 150)
    footer = generate_text("footer", 60)
    words = generate_text("line", 200).split()
    rows = [(i, replace_random_words(original, i, i % 5)) for i in range(60)]
    rows += [(100 + i, " ".join(words[6 * i : 6 * i + 100])) for i in range(12)]
    rows += [(200 + i, f"{generate_text(i, i)} {footer}") for i in range(20)]
    # Sharing 17 of 20 shingles meets the threshold exactly; 16 of 19 falls just below it.
    rows += [
        (300, generate_text("edge", 23)),
        (301, generate_text("edge", 20)),
        (302, generate_text("miss", 22)),
        (303, generate_text("miss", 19)),
    ]
    rows += [
        (400, "ONE"),
        (401, "one one"),
        (402, "É"),
        (403, "é"),
        (404, "a " * 9),
        (405, "A\n" * 4),
    ]
    rows += [(None, original), *EDGE_CASE_ROWS]
    groups_df = group_near_duplicates(
        create_documents_df(spark, rows),
        4,
        0.85,
        block_bytes=9000,
        region_shingles=6000,
    )
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(
        brute_force_near_duplicates(rows, 4, Fraction(17, 20))
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text("kept", 200)
    other_text = generate_text("other", 30)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (7, "x"),
    ]
    rows += [(8, ""), (9, ""), (1, None)]
    documents_df = add_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_sorted_tuples(
        row[:2] for row in deduplicated_df.collect()
    ) == to_sorted_tuples([rows[1], *rows[4:]])


def test_empty_input(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []
