"""PII detection and masking using only built-in Spark functions.

A regex finds candidate spans of each kind, a validator (Luhn, mod 97, range or length check)
confirms them, and nearby context words raise or lower each span's score. Everything runs as a
single projection, with no shuffle and no rows leaving the JVM.

Offsets are zero-based code point positions with exclusive ends. A null or empty text has no spans.
Rows are processed independently, so duplicates are preserved and empty input produces empty
output. Other columns pass through; an existing column with the same name as an output column is
overwritten.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    ceil,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    exists,
    format_string,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from clickstat.llm.columns import column

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"
MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.3, 0.2
# Context words that suggest a matched number is a false positive.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "dummy",
)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Check that a match has 13 to 19 digits and a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = _extract_digits(match)
    terms = transform(split(reverse(digits), ""), weight_digit)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def passes_mod97(match: Column) -> Column:
    """Check that a match has a valid IBAN length and ISO 7064 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(translate(match, " ", ""), "^(.{4})(.*)$", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(rotated).between(15, 34) & (remainder == 1)


def _has_valid_octets(match: Column) -> Column:
    return concat(match, lit(".")).rlike(
        r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\.){4}$"
    )


def _has_phone_length(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` is a Java regex whose leftmost, non-overlapping matches are the candidates; it runs
    only on texts that contain ``marker``. A match rejected by ``validator`` is dropped without
    retrying its substrings. Valid matches start at ``score``, boosted by a nearby ``context`` word.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    marker: str = ""
    validator: Callable[[Column], Column] = lambda match: lit(True)


_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "telefon",
    "mobile",
    "cell",
    "call",
    "fax",
)

# These meet the default score threshold in any context. Possessive quantifiers and lookbehinds do
# not change the matches; they keep time linear and stack depth constant on long alphanumeric runs.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        ("ip", "address", "host", "server", "client"),
        validator=_has_valid_octets,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        (
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
        validator=passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        marker="+",
        validator=_has_phone_length,
    ),
)
# The last two are prone to false positives and need a context word to meet the default threshold.
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        validator=passes_mod97,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
        marker="-",
        validator=_is_valid_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![\w-])",
        0.3,
        _PHONE_CONTEXT_WORDS,
        marker="-",
    ),
)


def _exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of a non-empty array, with initial value 0.

    A fold that appends to its accumulator would copy it at every step. Pre-aggregating chunks of
    about sqrt(n) elements avoids that quadratic cost on texts with many spans.
    """

    def fold(array: Column, offset: Column, count: Column, initial: Column) -> Column:
        return aggregate(
            F.slice(array, offset + 1, count), initial, lambda acc, x: combine(acc, x)
        )

    def scan(array: Column) -> Column:
        zero = lit(0)
        width = ceil(sqrt(size(array))).cast("int")
        chunks = transform(
            sequence(zero, width), lambda i: fold(array, i * width, width, zero)
        )

        def fold_prefix(totals: Column, index: Column) -> Column:
            chunk_prefix = fold(totals, zero, (index / width).cast("int"), zero)
            return fold(array, index - index % width, index % width, chunk_prefix)

        return _bind_once(
            chunks, lambda totals: transform(array, lambda _, i: fold_prefix(totals, i))
        )

    return _bind_once(values, scan)


def _score_context(recognizer: Recognizer, before: Column, after: Column) -> Column:
    window_size = lit(CONTEXT_CHARACTERS)
    context = concat_ws(" ", right(before, window_size), left(after, window_size))

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?iU)\b(?:{'|'.join(words) or '(?!)'})\b").cast("int")

    adjustment = SUPPORT * contains_any(recognizer.context) - DOUBT * contains_any(
        NEGATIVE_CONTEXT_WORDS
    )
    return least(F.round(adjustment + recognizer.score, 2), lit(1.0))


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Find validated spans, deriving offsets from the lengths of matches and the gaps between."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(gap_start: Column, i: Column) -> Column:
            start = gap_start + length(gaps[i])
            span = struct(
                lit(recognizer.kind).alias("kind"),
                start.alias("start"),
                (start + length(matches[i])).alias("end"),
                _score_context(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return when(recognizer.validator(matches[i]), span)

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(_exclusive_scan(segment_lengths, operator.add), build_span)

    def matches_to_spans(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        any_valid = exists(matches, recognizer.validator)
        return when(
            any_valid, _bind_once(gaps, lambda bound: locate_matches(matches, bound))
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    spans = when(
        text.contains(recognizer.marker), _bind_once(matches, matches_to_spans)
    )
    return coalesce(spans, F.array().cast(SPANS_TYPE))


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the (kind, start, end, score) PII spans of a text, in recognizer order, then by start.

    Spans of different kinds may overlap.
    """
    spans = concat(
        *(_find_validated_spans(text, recognizer) for recognizer in recognizers)
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans share the first span's mask."""
    # UTF-32 is fixed-width, so slicing by code point avoids a scan from the start of the text.
    byte_order_mark = lit(b"\x00\x00\xfe\xff")

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        segment = substring(utf32, 4 * start + 1, 4 * (end - start))
        return decode(concat(byte_order_mark, segment), "UTF-32")

    def build_edit(start: Column, end: Column, mask: Column) -> Column:
        return struct(
            start.alias("start"), (-end).alias("minus_end"), mask.alias("mask")
        )

    def apply_edits(edits: Column, utf32: Column) -> Column:
        def render_segment(edit: Column, prev_end: Column) -> Column:
            segment = concat(slice_text(utf32, prev_end, edit["start"]), edit["mask"])
            return when(edit["start"] >= prev_end, segment)

        ends = transform(edits, lambda edit: -edit["minus_end"])
        return array_join(
            zip_with(edits, _exclusive_scan(ends, greatest), render_segment), ""
        )

    def mask_all(bound_spans: Column) -> Column:
        def span_to_edit(span: Column) -> Column:
            return build_edit(
                span["start"], span["end"], format_string("[%s]", upper(span["kind"]))
            )

        sentinel = build_edit(length(text), length(text), lit(""))
        edits = sort_array(
            concat(transform(bound_spans, span_to_edit), F.array(sentinel))
        )
        inputs = struct(edits.alias("cuts"), encode(text, "UTF-32").alias("wide"))
        masked = _bind_once(
            inputs, lambda bound: apply_edits(bound["cuts"], bound["wide"])
        )
        return when(size(bound_spans) > 0, masked).otherwise(text)

    return _bind_once(spans, mask_all)


def find_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the PII that ``find_pii_spans`` detects in each text."""
    return docs.withColumn(
        "spans", find_pii_spans(column(text_col), recognizers, min_score)
    )


def mask_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask the PII in ``text_col``. Nulls and texts without PII are unchanged."""
    text = column(text_col)
    return docs.withColumn(
        text_col, mask_spans(text, find_pii_spans(text, recognizers, min_score))
    )
