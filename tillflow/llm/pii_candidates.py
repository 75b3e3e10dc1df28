"""PII candidate span generation and extraction of format and context features.

The patterns use possessive quantifiers and only start matching at the beginning of a character
run. This does not change the matches, but keeps matching linear and avoids stack overflows on very
long runs of letters or digits.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    flatten,
    floor,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract_all,
    reverse,
    right,
    rlike,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillflow.llm.frames import bind_once

KINDS = ("email", "ip", "card", "phone", "ssn", "secret")
_CONTEXT_CHARS = 32
# Count features are capped at this value, so the trees cannot distinguish larger counts.
_LARGE_COUNT = 48


class CandidateGenerator(NamedTuple):
    """A rule that extracts leftmost `pattern` matches, with `needs` as a cheaper prefilter regex.

    A `strict` match that passes validation for its kind is PII regardless of the model score.
    """

    kind: str
    pattern: str
    needs: str
    strict: bool = False


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?:at|AT|@) )"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?:dot|DOT) |\.)"
_DIGIT = "[0-9]"
_SPELLED_EMAIL = rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})++"
_GROUPED_CARD = r"\b[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})\b"
_GROUPED_PHONE_PATTERN = (
    r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|\b[0-9]{2,5})(?:[ .-]?[0-9]{3,4}){2}\b"
)
# Documented prefixes of common access key types.
_ACCESS_KEY_PATTERN = (
    r"\b(?:(?:AKIA|ASIA)[A-Z0-9]{16}\b|(?:gh[ops]|[sr]k_live)_\w{20,}+)"
)

GENERATORS = (
    CandidateGenerator(
        "email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++", "@", True
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _DIGIT, True
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){11,}+", _DIGIT, True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _DIGIT, True),
    CandidateGenerator("email", _SPELLED_EMAIL, r"[Tt][\])}]| (?:@|dot|DOT) "),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]{1,3}+(?:\[?\.\]?[0-9]{1,3}+){3}(?![0-9])", _DIGIT
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?+\p{XDigit}{1,4}+){2,7}+(?!\w)", ":"
    ),
    CandidateGenerator("card", _GROUPED_CARD, _DIGIT),
    CandidateGenerator("phone", _GROUPED_PHONE_PATTERN, _DIGIT),
    CandidateGenerator("phone", r"\b0[0-9](?:[ .-][0-9]{2}){4}\b", _DIGIT),
    CandidateGenerator("ssn", r"\b[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b", _DIGIT),
    CandidateGenerator("secret", r"""(?<=[=:] ?["']?)[\w+/!#$%^&*@.-]{8,}+""", "[=:]"),
    CandidateGenerator("secret", _ACCESS_KEY_PATTERN, "IA|_"),
)

# Keywords that indicate a PII kind when they precede a span. Negative keywords indicate non-PII.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "login from", "address"),
    "card": ("card", "visa", "mastercard", "amex", "carte", "karte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "secret": ("password", "passwd", "pwd", "token", "secret", "key", "passwort"),
}
NEGATIVE_CONTEXT_KEYWORDS = (
    "version",
    "order",
    "invoice",
    "isbn",
    "serial",
    "total",
    "commit",
    "part",
    "ref",
)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of a count array, doubling the stride to avoid n copies."""
    steps = sequence(lit(0), floor(log2(greatest(size(values), lit(1)))))

    def combine_shifted(acc: Column, step: Column) -> Column:
        shifted = concat(array_repeat(lit(0), F.pow(lit(2), step).cast("int")), acc)
        return zip_with(acc, F.slice(shifted, 1, size(acc)), lambda a, b: combine(a, b))

    return aggregate(steps, values, combine_shifted)


def _build_match_spans(generator: Column, matches: Column, gaps: Column) -> Column:
    """Build a span per match, deriving its offsets and context from the surrounding `gaps`."""
    lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))

    def build_span(value: Column, i: Column, end: Column) -> Column:
        return struct(
            generator["kind"].alias("kind"),
            generator["strict"].alias("strict"),
            (end - length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
            lower(right(gaps[i], lit(_CONTEXT_CHARS))).alias("before"),
            left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
        )

    end_offsets = bind_once(lengths, lambda sizes: prefix_scan(sizes, operator.add))
    return bind_once(
        end_offsets,
        lambda ends: transform(matches, lambda value, i: build_span(value, i, ends[i])),
    )


def find_candidate_spans(text: Column) -> Column:
    """Return all candidates: kind (index into `KINDS`), strict, start, end, value, before, after."""
    prefilters = sorted({generator.needs for generator in GENERATORS})
    generators = array(
        *(
            struct(
                lit(KINDS.index(generator.kind)).alias("kind"),
                lit(generator.pattern).alias("pattern"),
                lit(prefilters.index(generator.needs)).alias("needs"),
                lit(generator.strict).alias("strict"),
            )
            for generator in GENERATORS
        )
    )
    prefilter_hits = array(
        *(coalesce(text.rlike(regex), lit(False)) for regex in prefilters)
    )
    applicable = bind_once(
        prefilter_hits, lambda hits: F.filter(generators, lambda g: hits[g["needs"]])
    )

    def extract_spans(generator: Column) -> Column:
        def locate_matches(matches: Column) -> Column:
            gaps = when(size(matches) > 0, split(text, generator["pattern"]))
            return bind_once(
                gaps,
                lambda bound_gaps: _build_match_spans(generator, matches, bound_gaps),
            )

        return bind_once(
            regexp_extract_all(text, generator["pattern"], 0), locate_matches
        )

    return flatten(transform(applicable, extract_spans))


def _count_matches(value: Column, pattern: str) -> Column:
    return regexp_count(value, lit(pattern))


def passes_luhn(value: Column) -> Column:
    digits = reverse(regexp_extract_all(value, lit(_DIGIT), 0).cast("array<int>"))
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(digits, lambda d, i: when(i % 2 == 1, doubled[d]).otherwise(d))
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def is_valid_span(span: Column) -> Column:
    """Validate a span by kind: IPv4 octet range, IPv6 format, Luhn checksum or digit count."""
    value = span["value"]
    kind = lit(list(KINDS))[span["kind"]]
    n_digits = _count_matches(value, _DIGIT)
    above_255 = value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")
    is_complete_ipv6 = value.contains("::") | (_count_matches(value, ":") == 7)
    return (
        when(
            kind == "ip",
            when(value.contains(":"), is_complete_ipv6).otherwise(~above_255),
        )
        .when(kind == "card", n_digits.between(14, 19) & passes_luhn(value))
        .when(kind == "phone", n_digits.between(10, 15))
        .otherwise(True)
    )


def _build_keyword_pattern(keywords: tuple[str, ...]) -> str:
    """Build a regex matching a keyword with at most two words between it and the span."""
    return rf"(?<!\p{{L}})(?:{'|'.join(keywords)})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"


def features(span: Column) -> Column:
    """Return a span's format and context features as an array of small integers."""
    value = span["value"]
    before = span["before"]
    after = span["after"]
    char_patterns = _DIGIT, "[a-z]", "[A-Z]", " ", "-", r"\."
    counts = [
        length(value),
        *(_count_matches(value, pattern) for pattern in char_patterns),
    ]
    flags = [
        *(span["kind"] == kind_index for kind_index in range(len(KINDS))),
        span["strict"],
        is_valid_span(span),
        value.rlike(r"[\[({@]| (?i:dot) "),
        value.rlike("^[+(0]"),
        value.rlike("^[3-6]"),
        value.rlike("^(?:AKIA|ASIA|gh._|.k_live_)"),
        rlike(
            before,
            lit([_build_keyword_pattern(CONTEXT_KEYWORDS[kind]) for kind in KINDS])[
                span["kind"]
            ],
        ),
        before.rlike(_build_keyword_pattern(NEGATIVE_CONTEXT_KEYWORDS)),
        before.rlike(r"(?:[0-9][.,-]|[\w/#$€])$"),
        after.rlike(r"^(?:[.,-][0-9]|[\w/])"),
        after.rlike(r"^ ?(?:%|€|(?i:usd|eur|km|kg|bytes|people)\b)"),
    ]
    capped = (least(count, lit(_LARGE_COUNT)) for count in counts)
    return array(*capped, *(flag.cast("int") for flag in flags))
