"""Test the Jaccard join and connected components against brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickstat.llm import jaccard
from clickstat.llm.components import connected_components
from clickstat.sources.workspace import ScratchSpace
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    make_edge_case_texts,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words
    )


def brute_force_similar_pairs(rows, threshold=0.75):
    shingle_sets = sorted(
        (doc_id, shingle_set(text)) for doc_id, text in rows if doc_id is not None
    )
    return [
        (low_id, high_id, len(a & b) / len(a | b))
        for (low_id, a), (high_id, b) in combinations(shingle_sets, 2)
        if a & b and len(a & b) >= threshold * len(a | b)
    ]


def find_connected_components(edges):
    roots = {node: node for edge in edges for node in edge[:2]}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def expected_groups(rows):
    roots = find_connected_components(brute_force_similar_pairs(rows))
    return [
        (doc_id, len(shingle_set(text)), roots.get(doc_id, doc_id))
        for doc_id, text in rows
    ]


def make_near_threshold_corpus():
    """Build near-threshold groups, a chain with dissimilar endpoints and texts sharing a passage."""
    texts = [apply_random_edits(generate_text(90, n % 4), n % 7, n) for n in range(100)]
    words = [f"w{n}" for n in range(400)]
    texts += [" ".join(words[start : start + 74]) for start in range(0, 200, 10)]
    texts += [" ".join(words[300 : 300 + length]) for length in (44, 34, 26)]
    return assign_doc_ids(
        texts
        + [f"{generate_text(60, 'footer')} {generate_text(n, n)}" for n in range(5, 25)]
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the pairs verified by the prefix join."""
    pairs = []
    original_verify = jaccard._PrefixJoin.verify

    def verify_spy(*args):
        result_df = original_verify(*args)
        pairs.extend(collect_tuples(result_df.select("low", "high")))
        return result_df

    monkeypatch.setattr(jaccard._PrefixJoin, "verify", verify_spy)
    return pairs


def test_groups_match_brute_force_and_no_pair_is_verified_twice(documents, verified):
    edge_case_rows = list(enumerate(make_edge_case_texts(), 20_000))
    rows = [
        *make_near_threshold_corpus(),
        *edge_case_rows,
        edge_case_rows[4],
        (None, "x"),
        (20_003, generate_text(90, 0)),
    ]
    groups_df = jaccard.near_duplicate_groups(documents(rows), block_bytes=20_000)
    assert_same_rows(groups_df, expected_groups(rows))
    assert len(verified) == len(set(verified))


def test_connects_large_group_without_verifying_all_pairs(documents, verified):
    base_text = generate_text(200, "base")
    rows = assign_doc_ids(
        [apply_random_edits(base_text, 2, n) for n in range(600)] + [base_text] * 300
    )
    groups_df = jaccard.near_duplicate_groups(documents(rows))
    assert collect_tuples(groups_df.groupBy("component_id").count()) == [(-50, 900)]
    assert len(verified) < 3 * len(rows)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(documents):
    rows = sorted(make_near_threshold_corpus(), reverse=True)
    representatives = {shingle_set(text): (doc_id, text) for doc_id, text in rows}
    pairs_df, duplicates_df = jaccard.find_similar_pairs(documents(rows), threshold=0.5)
    assert_same_rows(pairs_df, brute_force_similar_pairs(representatives.values(), 0.5))
    members = [(doc_id, representatives[shingle_set(text)][0]) for doc_id, text in rows]
    assert_same_rows(
        duplicates_df, [(doc_id, root) for doc_id, root in members if doc_id != root]
    )


def test_empty_input_returns_no_groups(documents):
    assert collect_tuples(jaccard.near_duplicate_groups(documents([]))) == []


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 4))
def test_suffix_filter_never_overestimates_hamming_distance(left, right, depth):
    sorted_arrays = np.array(sorted(left)), np.array(sorted(right))
    assert jaccard.hamming_lower_bound(*sorted_arrays, depth) <= len(left ^ right)
    assert jaccard.hamming_lower_bound(*sorted_arrays, 8) == len(left ^ right)


def test_finds_components_spanning_multiple_tasks(spark, table):
    nodes = random.Random(0).sample(range(-500, 500), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[70], n) for n in nodes[71:]),
        (7000, 7000),
    ]
    edges_df = table(edges, "a bigint, b bigint").repartition(4)
    components_df = connected_components(
        edges_df, ScratchSpace(spark, "test"), links_per_task=50
    )
    assert_same_rows(
        components_df,
        [
            pair
            for pair in find_connected_components(edges).items()
            if pair[0] != pair[1]
        ],
    )
