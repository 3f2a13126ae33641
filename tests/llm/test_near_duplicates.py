from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from sessionlift.llm import overlap_join
from sessionlift.llm.components import connected_components
from sessionlift.llm.near_duplicates import drop_near_duplicates, jaccard_components
from sessionlift.llm.overlap_join import (
    _generate_candidate_pairs,
    _assign_initial_groups,
    _build_multi_group_prefixes,
    choose_size_boundary,
    find_spanning_edges,
)
from sessionlift.storage.scratch import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_near_duplicates,
    make_documents_df,
    make_long_text,
    ascii_lower,
    words,
)


def find_similar_pairs(sets, min_percent):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= min_percent * (len(a) + len(b) - len(a & b))
    }


def label_connected_components(count, edges):
    labels = list(range(count))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def create_sets_df(spark, sets):
    rows = [
        (node_id, node_id, len(elements), sorted(elements))
        for node_id, elements in enumerate(sets)
    ]
    return create_small_df(
        spark, rows, "node long, name long, size long, elements array<long>"
    )


def collect_spanning_links(spark, sets, min_percent, boundary=None):
    return [
        tuple(sorted(row))
        for row in find_spanning_edges(
            create_sets_df(spark, sets), min_percent, boundary
        ).collect()
    ]


def test_jaccard_components_match_brute_force(spark):
    short_rows = [
        (2000, "a B"),
        (2001, "A  b"),
        (2002, "a b c"),
        (2003, ""),
        (2004, "x x x x"),
        (2005, "x x x x x"),
    ]
    rows = (
        make_near_duplicates(3, 200)
        + EDGE_CASE_ROWS
        + short_rows
        + [(2006, make_long_text(50_000)), (2007, make_long_text(55_000))]
    )
    tokenized_docs = [words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[start : start + 4])
            for start in range(max(len(tokens) - 3, bool(tokens)))
        }
        for tokens in tokenized_docs
    ]
    labels = label_connected_components(len(rows), find_similar_pairs(shingle_sets, 85))
    labelled_ids = sorted(
        ((row[0], label) for row, label in zip(rows, labels) if row[0] is not None),
        reverse=True,
    )
    min_id_by_label = {label: doc_id for doc_id, label in labelled_ids}
    expected = Counter(
        (row[0], len(shingles), min_id_by_label.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    )
    assert (
        Counter(
            map(
                tuple,
                jaccard_components(make_documents_df(spark, rows), 4, 85).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "boundary", [0, 6, 1000], ids=["all heavy", "mixed", "all light"]
)
def test_spanning_edges_preserve_components_for_any_size_boundary(spark, boundary):
    rng = random.Random(4)
    bases = [rng.sample(range(2000), rng.randint(2, 40)) for _ in range(80)]
    sampled_bases = (rng.choice(bases[: rng.choice([3, 80])]) for _ in range(400))
    noisy_sets = (
        {*(x for x in base if rng.random() < 0.85), *rng.sample(range(2000), 1)}
        for base in sampled_bases
    )
    sets = list(dict.fromkeys(map(frozenset, noisy_sets)))
    edges = collect_spanning_links(spark, sets, 70, boundary)
    expected = find_similar_pairs(sets, 70)
    assert set(edges) <= expected
    assert label_connected_components(len(sets), edges) == label_connected_components(
        len(sets), expected
    )


def test_large_near_duplicate_group_yields_spanning_tree(spark):
    sets = [{*range(60), 1000 + i} for i in range(500)]
    edges = collect_spanning_links(spark, sets, 80)
    assert len(edges) == 499
    assert set(label_connected_components(500, edges)) == {0}


def test_grouped_and_below_threshold_sets_yield_no_multi_group_prefixes(spark):
    similar_sets = [{*range(200), 1000 + i} for i in range(250)]
    dissimilar_sets = [
        {*range(170), *range(2000 + 30 * i, 2030 + 30 * i)} for i in range(250)
    ]
    assert _build_multi_group_prefixes(
        _assign_initial_groups(
            create_sets_df(spark, similar_sets + dissimilar_sets), 80
        )
    ).isEmpty()


def test_light_and_heavy_sets_emit_each_candidate_once_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(overlap_join, "_SETS_PER_TILE", 5)
    rng = random.Random(6)
    sets = list({frozenset(rng.sample(range(60), 48)) for _ in range(100)})
    members_df = _assign_initial_groups(create_sets_df(spark, sets), 80)
    heavy_pairs, light_pairs = (
        sorted(_generate_candidate_pairs(members_df, 80, boundary).collect())
        for boundary in (0, 1000)
    )
    assert light_pairs == heavy_pairs == sorted(set(heavy_pairs)) != []


def test_only_short_prefixes_in_long_posting_lists_are_light():
    prefix_lengths = np.array([40, 2, 5])
    set_counts = np.full(3, 1000)
    assert [
        choose_size_boundary(
            prefix_lengths, set_counts, set_counts * prefix_lengths * list_length
        )
        for list_length in (1, 20, 300)
    ] == [0, 2, 5]


def test_drop_near_duplicates_breaks_ties_deterministically(spark):
    rows = [(1, "same text", source) for source in "cab"]
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)
    assert drop_near_duplicates(docs_df).collect() == [(1, "same text", "a")]


def test_shuffled_path_and_star_graphs_form_two_components(spark):
    path = random.Random(5).sample(range(24), 24)
    edges = [*pairwise(path), *((200, leaf) for leaf in range(100, 200)), (7, 7)]
    roots = dict(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(range(101, 201), 100)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []
