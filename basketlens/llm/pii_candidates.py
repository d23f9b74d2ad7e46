"""Regex-based PII candidate generation and feature extraction.

The patterns use possessive quantifiers and match only from the start of a character run, so they
take linear time and constant stack space on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.llm import spans

# Keywords that typically precede each kind of PII. Key order determines the output order.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact",
    "ip": "ip|host|client",
    "card": "card|visa|mastercard|amex",
    "phone": "tel|phone|telephone|mobile|cell|fax|call",
    "national_id": "ssn|social security|national id",
    "iban": "iban|account",
    "birth_date": "born|birth|birthday|dob",
}
KINDS = tuple(CONTEXT_KEYWORDS)
# Keywords that typically precede non-personal numbers.
NON_PII_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|sku|version|build|ref|total|item|ticket"
)

_EMAIL_PATTERN = r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IPV4_PATTERN = r"(?<!\d)\d++(?:\.\d++){3}"
_VALID_OCTETS_PATTERN = r"^(?:0*(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.|$)){4}$"


class CandidateGenerator(NamedTuple):
    """Generates matches of ``pattern`` that pass the optional ``accepts`` predicate.

    ``hint`` is a prefilter regex that must occur in every match.
    """

    kind: str
    pattern: str
    hint: str = r"\d"
    accepts: Callable[[Column], Column] | None = None

    def propose(self, text: Column) -> Column:
        matches = spans.find_matches(text, self.pattern, self.hint)
        if self.accepts is not None:
            matches = F.filter(matches, lambda match: self.accepts(match["value"]))
        return F.transform(
            matches, lambda match: match.withField("kind", F.lit(self.kind))
        )


def _count_matches(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern))


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = F.reverse(F.regexp_extract_all(value, F.lit(r"\d"), 0)).cast("array<int>")
    return (
        F.aggregate(F.transform(digits, weight_digit), F.lit(0), lambda acc, x: acc + x)
        % 10
        == 0
    )


def _is_card(value: Column) -> Column:
    return _count_matches(value, r"\d").between(16, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return _count_matches(value, r"\d").between(8, 15)


# Strictly validated formats. Matches are treated as PII without model scoring.
STRICT_GENERATORS = (
    CandidateGenerator("email", _EMAIL_PATTERN, "@"),
    CandidateGenerator(
        "ip", _IPV4_PATTERN, accepts=lambda value: value.rlike(_VALID_OCTETS_PATTERN)
    ),
    CandidateGenerator("card", r"\d(?:[ -]?\d)++", accepts=_is_card),
    CandidateGenerator("phone", r"\+\d[ ().\d-]+\d", accepts=_is_phone),
)
# High-recall patterns. Matches can overlap, and most are false positives.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        r"[\[(]",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?!\w)", ":"
    ),
    CandidateGenerator("card", r"\d{13,}"),
    CandidateGenerator("card", r"(?<!\d)\d{4}([ -])\d{4,6}\1\d{4,5}(?:\1\d{4})?(?!\d)"),
    CandidateGenerator("phone", r"[+(]?\d(?:[ ().-]{0,2}\d){6,}+"),
    CandidateGenerator(
        "phone", r"(?<!\d)(?:\+\d{1,3} ?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}(?!\d)"
    ),
    CandidateGenerator("national_id", r"(?<!\d)\d{3}([ -]?)\d\d\1\d{4}(?!\d)"),
    CandidateGenerator("iban", r"[A-Z]{2}\d\d(?: ?[A-Z]{4})?(?: ?\d){10,}+"),
    CandidateGenerator("birth_date", r"(?<!\d)\d{1,4}([./-])\d\d?\1\d{2,4}(?!\d)"),
)


def prefilter_text(text: Column) -> Column:
    """Return the text, or an empty string if it matches no generator's hint."""
    hints = "|".join(
        dict.fromkeys(
            generator.hint for generator in STRICT_GENERATORS + LOOSE_GENERATORS
        )
    )
    return F.when(text.rlike(hints), text).otherwise("")


def certain(text: Column) -> Column:
    """Return the strictly validated matches, ordered by kind and then start offset."""
    return F.concat(*(generator.propose(text) for generator in STRICT_GENERATORS))


def find_candidates(text: Column) -> Column:
    """Return matches of the high-recall patterns as spans with ``features``."""
    candidates = F.concat(*(generator.propose(text) for generator in LOOSE_GENERATORS))
    return F.transform(
        candidates,
        lambda c: spans.span(c, c["kind"]).withField("features", _extract_features(c)),
    )


def _extract_features(candidate: Column) -> Column:
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def count_leading_digits(text: Column) -> Column:
        return F.length(F.regexp_extract(text, r"^\d*", 0))

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?i)\b(?:{keywords})\b\D*$")

    shape_features = [
        *(kind == name for name in KINDS),
        F.length(value),
        *(
            _count_matches(value, chars)
            for chars in (r"\d", "[A-Za-z]", " ", "-", r"\.", "[()]", ":")
        ),
        count_leading_digits(value),
        count_leading_digits(F.reverse(value)),
        value.startswith("+"),
        value.startswith("0"),
        _passes_luhn(value),
    ]
    context_features = [
        before.rlike(r"(?:\p{Alnum}|\d[ .,/-]|[/_=$€£])\z"),
        after.rlike(r"^(?:\p{Alnum}|[ .,/:-]\d|[/_])"),
        before.rlike(r"\p{Alnum}\z") | after.rlike(r"^\p{Alnum}"),
        F.greatest(
            *(
                (kind == name) & is_preceded_by(keywords)
                for name, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        is_preceded_by(NON_PII_KEYWORDS),
    ]
    return F.array(
        *(feature.cast("double") for feature in shape_features + context_features)
    )
