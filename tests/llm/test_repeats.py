"""Test suffix sorting and repeated substring removal against brute-force byte string operations."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickstat.llm.repeats import remove_repeats
from clickstat.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    make_edge_case_texts,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
)


def remove_repeats_reference(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[n : n + length] for t in texts for n in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for n in range(len(text) - length + 1):
            if window_counts[text[n : n + length]] > 1:
                repeat_mask[n : n + length] = b"\1" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", repeat_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def make_corpus_with_repeats():
    letters = "".join(random.Random(0).choices("abcdefgh", k=1000))
    shared_passage = generate_text(60, "passage")
    repeated_passage = generate_text(50, "twice")
    texts = [
        f"{generate_text(n % 30, n)} {shared_passage} {generate_text(20, -n)}"
        for n in range(1, 60)
    ]
    texts += [
        apply_random_edits(generate_text(300, "base"), n % 5, n) for n in range(30)
    ]
    texts += [
        f"{repeated_passage} {generate_text(40, 'between')} {repeated_passage}",
        "ab" * 101,
        "cd" * 100,
    ]
    texts += [f"{delimiter}{letters[:200]}{delimiter}" for delimiter in "12"]
    texts += [f"{delimiter}{letters[300:499]}{delimiter}" for delimiter in "34"]
    texts += [letters[600:900], letters[600:750], letters[750:900]]
    rows = assign_doc_ids(texts + make_edge_case_texts())
    return [
        *rows,
        rows[3],
        (None, generate_text(80, "no id")),
        (rows[0][0], generate_text(80, "same id")),
    ]


@pytest.mark.parametrize(
    "length, options",
    [
        (200, {}),
        (200, {"crowd_pieces": 2, "block_bytes": 15_000}),
        (13, {"crowd_pieces": 20}),
    ],
)
def test_remove_repeats_matches_brute_force(documents, setting, length, options):
    setting(
        "spark.sql.execution.arrow.maxRecordsPerBatch", 40 if length == 200 else 1000
    )
    rows = make_corpus_with_repeats()
    result_df = remove_repeats(documents(rows), length=length, **options)
    assert_same_rows(result_df, list(remove_repeats_reference(rows, length)))


def test_long_periodic_text_is_removed_as_single_span(documents):
    result_df = remove_repeats(documents([(1, f"<{'ab' * 250_000}>")]))
    assert collect_tuples(result_df) == [
        (1, 500_002, [{"start": 1, "end": 500_001}], b"<>")
    ]


def test_empty_input_returns_no_rows(documents):
    assert collect_tuples(remove_repeats(documents([]))) == []


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xffa\0"]), st.integers(1, 150)
        )
    )
)
def test_concatenated_buckets_equal_suffix_array(runs):
    text = b"".join(pattern * count for pattern, count in runs[:8])
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(np.arange(len(text)), 100)
    )
    assert max(map(len, buckets)) <= 100
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )
