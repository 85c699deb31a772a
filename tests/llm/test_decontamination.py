"""Test containment search against a brute-force comparison of all document and item pairs."""

import re

import pytest

from clickstat.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    make_edge_case_texts,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
)

ITEM_SCHEMA = "item_id bigint, text string"
SIZES = (5, 6, 9, 20, 21, 37, 70, 300)
BENCHMARK_ITEMS = list(
    enumerate([*(generate_text(size, size) for size in SIZES), "two words", "", None])
)


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}


def brute_force_matches(rows, items):
    shingled_items = [(item_id, shingle_set(text)) for item_id, text in items]
    return [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, shingle_set(text)) for doc_id, text in rows
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and len(doc_shingles & item_shingles) >= 0.75 * len(item_shingles)
    ]


def make_contaminated_corpus():
    texts = make_edge_case_texts()
    for item_id, item_text in BENCHMARK_ITEMS[:8]:
        split_index = item_text.index(" ", len(item_text) // 2 - 5)
        texts += [
            f"{generate_text(8000, 'before')} {item_text} {generate_text(3000, -item_id)}",
            f"«{item_text.upper().replace('.', ' — ')}»",
            f"{item_text[split_index:]} {generate_text(500, 'gap')} {item_text[:split_index]}",
            *(
                f"{generate_text(50 + n, -n)} {apply_random_edits(item_text, n, n)}"
                for n in range(1, 5)
            ),
        ]
    rows = assign_doc_ids(texts)
    return [*rows, rows[-1], (None, BENCHMARK_ITEMS[3][1])]


@pytest.mark.parametrize("options", [{}, {"slice_bytes": 6000}])
def test_find_contamination_matches_brute_force(documents, table, options):
    rows = make_contaminated_corpus()
    items = [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[4]]
    matches_df = find_contamination(
        documents(rows), table(items, ITEM_SCHEMA), **options
    )
    assert len(brute_force_matches(rows, items)) > 30
    assert_same_rows(matches_df, brute_force_matches(rows, items))


def test_drop_contaminated_preserves_clean_rows_and_columns(documents, table):
    docs_df = documents(
        [
            (1, BENCHMARK_ITEMS[5][1]),
            (2, generate_text(99, "clean")),
            (3, None),
            (None, BENCHMARK_ITEMS[4][1]),
        ]
    )
    assert_same_rows(
        drop_contaminated(docs_df, table(BENCHMARK_ITEMS, ITEM_SCHEMA)),
        docs_df.filter("doc_id > 1"),
    )


def test_empty_inputs_return_no_matches(documents, table):
    assert (
        collect_tuples(
            find_contamination(documents([]), table(BENCHMARK_ITEMS, ITEM_SCHEMA))
        )
        == []
    )
    assert (
        collect_tuples(
            find_contamination(documents([(1, "some text")]), table([], ITEM_SCHEMA))
        )
        == []
    )
