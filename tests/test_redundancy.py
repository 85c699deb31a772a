"""Tests for counting categorical value co-occurrences across blocks and shards."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from clickstat.operators import redundancy
from clickstat.roles import ColumnRoles
from tests.helpers import assert_same_rows, get_physical_plan

ROLES = ColumnRoles(
    "y", categorical=("site", "user", "serial", "empty", "page"), key="id"
)
SCHEMA = "id int, site string, user string, serial string, empty string, page string"


@pytest.fixture(scope="module")
def visits():
    rng = np.random.default_rng(3)
    sites = [None, "", "a", "a", "A"]
    return [
        (key, rng.choice(sites), str(rng.zipf(1.3)), str(key), None, str(key % 300))
        for key in range(900)
    ]


def test_cooccurrence_counts_aggregate_across_blocks_and_shards(
    table, visits, monkeypatch
):
    monkeypatch.setattr(redundancy, "BLOCK_ROWS", 70)
    monkeypatch.setattr(redundancy, "ROWS_PER_LANE", 100)

    def count_equal_pairs(values):
        return sum(count * (count - 1) for count in Counter(values).values())

    expected = []
    for (b, name_b), (a, name_a) in combinations(enumerate(ROLES.categorical, 1), 2):
        value_pairs = [
            (row[a], row[b]) for row in visits if None not in (row[a], row[b])
        ]
        marginals = [
            count_equal_pairs(pair[index] for pair in value_pairs) for index in (0, 1)
        ]
        ratios = [
            count_equal_pairs(value_pairs) / total if total else None
            for total in marginals
        ]
        expected.append(
            (name_a, name_b, len(value_pairs), len(set(value_pairs)), *ratios)
        )
    actual = redundancy.compute_category_agreement(table(visits, SCHEMA), ROLES)
    assert_same_rows(actual.drop("agreement"), expected)


def test_rows_are_not_exploded_per_column_pair(table, visits, capsys):
    plan = get_physical_plan(
        redundancy.compute_category_agreement(table(visits, SCHEMA), ROLES), capsys
    )
    assert "explode(slice(" not in plan and "explode(entries" not in plan
