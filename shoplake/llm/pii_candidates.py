"""Candidate span generation and feature extraction for PII detection.

Patterns use possessive or bounded quantifiers and never retry inside a run that has just failed to
match. Even a megabyte of digits or letters is scanned in linear time without a stack overflow.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    decode,
    encode,
    exists,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shoplake.functions.values import let
from shoplake.llm.expressions import prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
CONTEXT_CHARS = 32
UTF32_BOM = b"\x00\x00\xfe\xff"

OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
OBFUSCATED_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
OBFUSCATED_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"

# A text must match the first prefilter to contain an email, and the second for any other kind.
EMAIL_PREFILTER = r"(?i)[@\[({ ](?:(?<=@)|dot[\])} ]|at[\])}])"
NUMBER_PREFILTER = "[0-9]"

# Context keywords that indicate each PII kind, and those that indicate non-PII numbers and codes.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach|courriel|correo",
    "ip": "ip|ipv[46]|host|client|server|address|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|whatsapp|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "token|key|apikey|secret|password|passwd|bearer|auth",
}
NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|tracking|part|sku|ref|id|version|build|commit|sha1|sha256|md5"
    "|checksum|total|price|pages|timestamp"
)

# Format features: match counts and shape flags computed on the span's value.
COUNT_FEATURE_PATTERNS = (
    r"\d",
    r"\p{Ll}",
    r"\p{Lu}",
    r"\d+",
    r"\.",
    "-",
    " ",
    ":",
    "/",
    r"[(\[{]",
    "@",
)
SHAPE_FEATURE_PATTERNS = (
    r"\A\+",
    r"\A0",
    r"\A[3-6]",
    r"\A\p{XDigit}++\z",
    r"\d{5}",
    r"\D\d{4}\z",
    r"(?i)\Wdot\W",
)
# Context features: the span is part of a longer token, is next to a number, or is an assigned value.
LEFT_CONTEXT_PATTERNS = (r"(?:[\w/]|\d[.,-])\z", r"\d \z", r"""[=:] ?["']?\z""")
RIGHT_CONTEXT_PATTERNS = (r"\A(?:[\w/]|[.,-]\d)", r"\A \d")


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10


def _has_valid_octets(value: Column) -> Column:
    return ~exists(
        split(value, r"\."), lambda octet: ~octet.rlike(rf"\A{OCTET_PATTERN}\z")
    )


def _is_card_number(value: Column) -> Column:
    return length(extract_digits(value)).between(14, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


def _has_phone_length(value: Column) -> Column:
    return length(extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Finds the leftmost, non-overlapping matches of `pattern` that pass the optional `check`."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        """Return each match's `start` and `stop` in code points, `kind` index and `value`."""

        def build_span(value: Column, stop: Column) -> Column:
            return struct(
                (stop - length(value)).alias("start"),
                lit(PII_KINDS.index(self.kind)).alias("kind"),
                stop.alias("stop"),
                value.alias("value"),
            )

        def locate_matches(values: Column) -> Column:
            gaps = F.slice(split(text, self.pattern), 1, size(values))
            segment_lengths = zip_with(
                gaps, values, lambda gap, value: length(gap) + length(value)
            )
            match_spans = zip_with(
                values, prefix_scan(segment_lengths, operator.add), build_span
            )
            return when(size(values) > 0, match_spans).otherwise(array())

        matches = let(regexp_extract_all(text, lit(self.pattern), 0), locate_matches)
        return (
            F.filter(matches, lambda match: self.check(match["value"]))
            if self.check
            else matches
        )


# Strict patterns: matches are always treated as PII.
BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    CandidateGenerator("card", r"[0-9](?:[ -]?+[0-9])++", _is_card_number),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length),
)

# Loose patterns, scored by the model. They intentionally overlap each other and the strict ones.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\p{{L}}\d._%+-])[\p{{L}}\d._%+-]++{OBFUSCATED_AT}"
        rf"[\p{{L}}\d-]++(?:{OBFUSCATED_DOT}[\p{{L}}\d-]++)++(?!@)",
    ),
    CandidateGenerator("ip", r"(?<!\d)\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)"),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{1,4}+::?+){2,7}\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator("card", r"(?<!\d)\d{13,19}+(?!\d)"),
    CandidateGenerator(
        "card", r"(?<!\d)\d{4}(?:(?:[ .-]\d{4}){3}|[ .-]\d{6}[ .-]\d{5})(?!\d)"
    ),
    CandidateGenerator(
        "phone",
        r"(?<!\d)(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    CandidateGenerator("phone", r"(?<!\d)[+(]?\d(?:[ ()./-]{0,2}+\d){6,14}(?!\d)"),
    CandidateGenerator("ssn", r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)"),
    CandidateGenerator(
        "iban", r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)"
    ),
    CandidateGenerator("secret", r"(?<![\w+/-])(?=[\w+/-]*\d)[\w+/-]{20,}+={0,2}"),
)


def find_candidate_spans(
    text: Column, generators: tuple[CandidateGenerator, ...]
) -> Column:
    """Return the spans from all `generators`. Two cheap prefilters rule out most texts."""

    def find_with_prefilter(prefilter: str, is_email: bool) -> Column:
        spans = [
            gen.spans(text) for gen in generators if (gen.kind == "email") == is_email
        ]
        return when(text.rlike(prefilter), concat(*spans)).otherwise(array())

    return concat(
        find_with_prefilter(EMAIL_PREFILTER, True),
        find_with_prefilter(NUMBER_PREFILTER, False),
    )


def encode_utf32(text: Column) -> Column:
    """Encode as fixed-width UTF-32 so that `utf32_substring` need not scan from the start."""
    return encode(text, "UTF-32")


def utf32_substring(utf32_text: Column, start: Column, stop: Column) -> Column:
    byte_slice = substring(utf32_text, 4 * start + 1, 4 * (stop - start))
    return decode(concat(lit(UTF32_BOM), byte_slice), "UTF-32")


def loose_candidates(text: Column) -> Column:
    """Return the `span` and `features` of every candidate found by the loose generators."""

    def build_candidate(span: Column, utf32_text: Column) -> Column:
        start, stop = span["start"], span["stop"]
        left_context = utf32_substring(
            utf32_text, greatest(start - CONTEXT_CHARS, lit(0)), start
        )
        right_context = utf32_substring(utf32_text, stop, stop + CONTEXT_CHARS)
        features = let(
            array(left_context, right_context),
            lambda ctx: _extract_features(span, ctx[0], ctx[1]),
        )
        return struct(span.alias("span"), features.alias("features"))

    def build_candidates(spans: Column) -> Column:
        def featurize_spans(utf32_text: Column) -> Column:
            return transform(spans, lambda span: build_candidate(span, utf32_text))

        return when(
            size(spans) > 0, let(encode_utf32(text), featurize_spans)
        ).otherwise(array())

    return let(find_candidate_spans(text, LOOSE_GENERATORS), build_candidates)


def _extract_features(
    span: Column, left_context: Column, right_context: Column
) -> Column:
    value, kind = span["value"], span["kind"]

    def preceded_by(keywords: str) -> Column:
        return left_context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^\n]*\z"
        )

    keyword_matches = [
        when(kind == PII_KINDS.index(name), preceded_by(keywords))
        for name, keywords in CONTEXT_KEYWORDS.items()
    ]
    flags = [
        *(kind == kind_index for kind_index in range(len(PII_KINDS))),
        *map(value.rlike, SHAPE_FEATURE_PATTERNS),
        _has_valid_octets(value),
        length(extract_digits(value)).between(13, 19)
        & (luhn_remainder(extract_digits(value)) == 0),
        *map(left_context.rlike, LEFT_CONTEXT_PATTERNS),
        *map(right_context.rlike, RIGHT_CONTEXT_PATTERNS),
        coalesce(*keyword_matches),
        preceded_by(NON_PII_KEYWORDS),
    ]
    counts = [
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in COUNT_FEATURE_PATTERNS),
    ]
    return array(*counts, *(flag.cast("int") for flag in flags))
