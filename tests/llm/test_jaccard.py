"""Tests for the Jaccard similarity join and its signature trees, using all-pairs comparison as the reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from playtrail.llm import signature_tree
from playtrail.llm.arrays import lengths_to_offsets
from playtrail.llm.jaccard import jaccard_components, jaccard_pairs
from playtrail.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from tests.llm.corpora import (
    Doc,
    generate_edge_case_docs,
    apply_random_edits,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.sql_comparison import assert_matches_sql
from tests.task_log import watched_tasks


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(
    docs: list[Doc], width: int = 5, percent: int = 80
) -> set[tuple[int, int]]:
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in docs if doc_id is not None
    ]
    return {
        (min(left_id, right_id), max(left_id, right_id))
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    }


def expected_components(docs: list[Doc], width: int = 5, percent: int = 80) -> Counter:
    components = {doc_id: {doc_id} for doc_id, _ in docs}
    for left_id, right_id in find_similar_pairs(docs, width, percent):
        if components[left_id] is not components[right_id]:
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    return Counter(
        (doc_id, len(shingles(text, width)), min(components[doc_id]))
        for doc_id, text in docs
    )


def generate_near_duplicate_chains(rng: random.Random, count: int) -> list[Doc]:
    """Generate chains of edited copies, with many pairs just above or below the similarity threshold."""
    texts = [generate_text(rng, 70)]
    while len(texts) < count:
        texts.append(
            apply_random_edits(
                rng, rng.choice(texts[: max(len(texts) // 3, 1)]), rng.randint(1, 3)
            )
        )
    return list(zip(rng.sample(range(1000, 9000), count), texts))


@pytest.mark.parametrize(
    ("width", "percent", "options"),
    [(5, 80, {}), (5, 80, {"tile_weight": 4000, "chunk_bytes": 9000}), (2, 55, {})],
)
def test_components_match_brute_force(spark, width, percent, options):
    docs = generate_edge_case_docs(1) + generate_near_duplicate_chains(
        random.Random(2), 150
    )
    docs_df = with_conflicting_columns(
        make_docs_df(spark, docs), "chunk", "component_id", "set_id"
    )
    components_df = jaccard_components(docs_df, width, percent, **options)
    assert Counter(map(tuple, components_df.collect())) == expected_components(
        docs, width, percent
    )


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    def make_text(start: int, shingle_count: int) -> str:
        return " ".join(
            f"W{number}" for number in range(start, start + shingle_count + 4)
        )

    texts = [
        make_text(0, 100),
        make_text(0, 80).lower(),
        make_text(200, 100),
        make_text(200, 79),
        "É",
        "é",
    ]
    components_df = jaccard_components(make_docs_df(spark, list(enumerate(texts))))
    assert [row.component_id for row in sorted(components_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        5,
    ]


def test_pairs_include_all_edges_between_distinct_shingle_sets(spark):
    docs = generate_near_duplicate_chains(random.Random(3), 120)
    classes_df, edges_df = jaccard_pairs(make_docs_df(spark, docs), tile_weight=8000)
    min_id_by_set = {
        shingles(text): doc_id for doc_id, text in sorted(docs, reverse=True)
    }
    class_ids = dict(classes_df.select("doc_id", "class_id").collect())
    assert class_ids == {doc_id: min_id_by_set[shingles(text)] for doc_id, text in docs}
    sets = {doc_id: shingles(text) for doc_id, text in docs}
    expected = []
    for left_id, right_id in sorted(
        find_similar_pairs([doc for doc in docs if doc[0] in min_id_by_set.values()])
    ):
        intersection = len(sets[left_id] & sets[right_id])
        union = len(sets[left_id] | sets[right_id])
        expected.append((left_id, right_id, intersection / union, intersection, union))
    assert sorted(map(tuple, edges_df.collect())) == expected


@pytest.mark.parametrize("docs", [[], [(1, None), (2, None), (None, "")]])
def test_handles_input_without_words(spark, docs):
    assert Counter(
        map(tuple, jaccard_components(make_docs_df(spark, docs)).collect())
    ) == expected_components(docs)


def test_large_near_duplicate_group_avoids_skew_and_pair_explosion(spark):
    original = generate_text(random.Random(4), 60)
    docs_df = make_docs_df(
        spark, [(doc_id, f"{original} {doc_id}") for doc_id in range(6000)]
    )
    with watched_tasks(spark) as tasks:
        components_df = jaccard_components(docs_df, tile_weight=1 << 16)
    assert components_df.filter("component_id = 0").count() == 6000
    assert max(task.produced for task in tasks) < 10 * 6000


def test_traversal_prunes_unrelated_subtrees(monkeypatch):
    sets = [
        np.arange(100 * (set_id // 2), 100 * (set_id // 2) + 20 + set_id % 2)
        for set_id in range(512)
    ]
    nodes = signature_tree.build_leaves(
        np.concatenate(sets),
        lengths_to_offsets([len(tokens) for tokens in sets]),
        range(512),
    )
    traversal = signature_tree.Traversal(80)
    visited_pairs = []
    monkeypatch.setattr(
        traversal, "_is_settled", lambda *pair: visited_pairs.append(pair)
    )
    traversal.within(signature_tree.tree(nodes))
    assert sorted(traversal.links()) == [
        (set_id, set_id + 1, 20, 21) for set_id in range(0, 512, 2)
    ]
    assert len(visited_pairs) == 511


def test_near_duplicate_groups_matches_sql(spark, sample_folder):
    assert assert_matches_sql(
        near_duplicate_groups(spark, sample_folder),
        NEAR_DUPLICATE_GROUPS_SQL,
        sample_folder,
    )
