"""Test that the relay path used for very large corpora gives the same results as the direct path."""

import pytest

from clickstat.llm import blocks
from clickstat.llm.jaccard import near_duplicate_groups
from clickstat.llm.repeats import remove_repeats
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_texts,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
)


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeats])
def test_relay_path_matches_direct_path(documents, monkeypatch, operator):
    texts = [
        apply_random_edits(generate_text(150, n % 30), n % 4, n) for n in range(80)
    ]
    docs_df = documents(assign_doc_ids([*texts, *make_edge_case_texts()]))
    direct_result = operator(docs_df, block_bytes=8000).toArrow()
    monkeypatch.setattr(blocks, "MAX_DIRECT_BLOCKS", 0)
    assert_same_rows(operator(docs_df, block_bytes=8000), direct_result)
