"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import random
import re

from clickstat.llm.pii import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
)
from tests.helpers import get_physical_plan, collect_tuples
from tests.llm.corpora import make_edge_case_texts


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def luhn(match):
    values = [
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(match)))
    ]
    return 13 <= len(values) <= 19 and sum(values) % 10 == 0


REFERENCE_PII_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(float(octet) <= 255 for octet in m.split(".")),
    ),
    ("card", r"[0-9]([ -]?[0-9])+", luhn),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
]


def plain_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in REFERENCE_PII_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(documents, texts, **options):
    spans_df = find_personal_data(documents(enumerate(texts)), **options).select(
        "doc_id", "spans"
    )
    return [
        [tuple(span.values()) for span in spans]
        for _, spans in sorted(collect_tuples(spans_df))
    ]


def test_high_confidence_recognizers_match_reference_regexes(documents):
    rng = random.Random(0)
    fragments = [*"_@.- +(😀é\n0x", "a@b.c", "25", "255", "256"]
    fragments += [
        "1.2.3",
        "00.",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        " version ",
        "199.",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)),
    ]
    actual = collect_pii_spans(
        documents, texts, recognizers=HIGH_CONFIDENCE_RECOGNIZERS
    )
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(plain_spans, texts)
    )


def test_detects_additional_pii_types_using_checksums_and_context(documents):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 now": [("iban", 3, 30, 0.8)],
        "IBAN GB82WEST12345698765432": [("iban", 5, 27, 1.0)],
        "to GB83 WEST 1234 5698 7654 32 now": [],
        "SSN: 123-45-6789": [("ssn", 5, 16, 0.7)],
        "part 123-45-6789": [],
        "SSN: 666-45-6789": [],
        "555-010-9999 is the fax": [("local_phone", 0, 12, 0.6)],
        "555-010-9999 is the fox": [],
        "server 192.0.2.1": [("ip", 7, 16, 1.0)],
        "version 192.0.2.1": [("ip", 8, 17, 0.5)],
    }
    assert collect_pii_spans(documents, cases) == list(cases.values())


def test_handles_long_character_runs_and_many_spans(documents):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 100_000,
        "é x@example.com" * 5000,
    ]
    actual = collect_pii_spans(documents, texts)
    assert actual[:3] == [[], [], [("email", 0, 200_003, 0.9)]]
    assert actual[3] == [
        ("email", start + 2, start + 15, 0.9) for start in range(0, 75_000, 15)
    ]


def test_masks_all_pii_spans_and_preserves_other_text(documents, capsys):
    cases = {
        "😀 a@example.com\ufeff, 192.0.2.1": "😀 [EMAIL]\ufeff, [IP]",
        "192.0.2.1@example.com!": "[EMAIL]!",
        "pay 4111 1111 1111 1111@example.com.": "pay [CARD].",
    } | {text: text for text in make_edge_case_texts()}
    docs_df = documents([(1, text) for text in cases])
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert [text for (text,) in collect_tuples(masked_df.select("text"))] == list(
        cases.values()
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(masked_df, capsys))


def test_empty_input_returns_no_rows(documents):
    assert collect_pii_spans(documents, []) == []
