"""Detect and redact PII using only built-in Spark column functions.

Regular expressions find candidate spans, validators such as Luhn and mod-97 confirm them, and
context words raise or lower their score. Rows are processed independently, so there is no shuffle.

The patterns use possessive quantifiers, and a match cannot start inside a run that has already
failed. Otherwise Java's regex engine would overflow its stack or take quadratic time on long runs.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.llm.texts import prefix_scan, bind, text_or_empty

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3

# Words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Countries whose IBANs end in a full group of four characters, keyed by IBAN length (ISO 13616).
# The length is the only way to tell that a short trailing word, like EUR, is not part of the IBAN.
IBAN_COUNTRIES_BY_LENGTH = {
    16: ("BE",),
    20: ("AT", "BA", "EE", "KZ", "LT", "LU", "MN", "XK"),
    24: ("AD", "CZ", "ES", "MD", "PK", "RO", "SA", "SE", "SK", "TN", "VG"),
    28: ("AL", "AZ", "BY", "CY", "DO", "GT", "HU", "LB", "NI", "PL", "SV"),
    32: ("LC",),
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type. With ``always``, valid spans bypass the score threshold."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: Sequence[str]
    always: bool = False


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string has a valid Luhn checksum."""

    def weight_digit(char: Column, index: Column) -> Column:
        value = (F.ascii(char) - ord("0")) * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN has a valid mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: _make_digit_count_validator(min_digits, max_digits)(
        match
    ) & passes_luhn(_extract_digits(match))


def _is_ipv4_address(match: Column) -> Column:
    octet_pattern = "^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return F.forall(F.split(match, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def _build_iban_pattern() -> str:
    group = "(?: ?[A-Z0-9]{4})"
    alternatives = [
        f"(?:{'|'.join(countries)})[0-9]{{2}}{group}{{{length // 4 - 1}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    alternatives.append(f"[A-Z]{{2}}[0-9]{{2}}{group}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?")
    return rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(alternatives)})\b"


_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=lambda match: F.lit(True),
        score=0.8,
        context=("contact", "correo", "courriel", "email", "mail", "write"),
        always=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=_is_ipv4_address,
        score=0.6,
        context=("address", "client", "host", "ip", "login"),
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(16, 19),
        0.7,
        _CARD_CONTEXT_WORDS,
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_count_validator(8, 15),
        0.6,
        _PHONE_CONTEXT_WORDS,
        always=True,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        _build_iban_pattern(),
        confirm=passes_mod_97,
        score=0.7,
        context=("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(13, 15),
        0.3,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=_is_valid_ssn,
        score=0.4,
        context=("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        confirm=lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``, an array of (kind, start, end, score) ordered by recognizer and start.

    Offsets are zero-based code point positions, and ends are exclusive. Matches of one kind are
    leftmost and non-overlapping; substrings of a match that fails validation are not retried. Spans
    of different kinds may overlap.

    All rows are preserved, including duplicates and rows with a null id. Null or empty text has no
    spans. An existing ``spans`` column is overwritten, and all other columns are preserved.
    """
    span_arrays = [
        _find_spans(text_or_empty(), recognizer, min_score)
        for recognizer in recognizers
    ]
    return docs.withColumn("spans", F.concat(*span_arrays))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Overlapping spans share one placeholder."""

    def replace_spans(sorted_spans: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            prefix = text.substr(max_ends[index] + 1, span["start"] - max_ends[index])
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[index], F.concat(prefix, placeholder)
            )

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(F.array_prepend(sorted_spans["end"], 0), F.greatest)
        return bind(max_ends, lambda ends: replace_spans(sorted_spans, ends))

    return bind(
        F.array_sort(spans, lambda left, right: left["start"] - right["start"]),
        redact_sorted,
    )


def _find_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Return the validated, scored spans for one recognizer.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """

    def locate_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            span_struct = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                _score(recognizer, gaps[index], gaps[index + 1]).alias("score"),
            )
            return F.when(recognizer.confirm(matches[index]), span_struct)

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        threshold = 0.0 if recognizer.always else min_score
        spans = F.transform(prefix_scan(segment_lengths, operator.add), build_span)
        return F.filter(spans, lambda span: span["score"] >= threshold)

    def spans_or_empty(matches: Column) -> Column:
        spans = bind(
            F.split(text, recognizer.pattern), lambda gaps: locate_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), spans_or_empty
    )


def _score(recognizer: Recognizer, text_before: Column, text_after: Column) -> Column:
    window_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(
        " ", F.right(text_before, window_size), F.left(text_after, window_size)
    )

    def contains_any(words: Sequence[str]) -> Column:
        alternatives = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(rf"(?iU)\b(?:{alternatives})\b").cast("int")

    context_signal = contains_any(recognizer.context) - contains_any(
        NEGATIVE_CONTEXT_WORDS
    )
    score = F.round(recognizer.score + CONTEXT_WEIGHT * context_signal, 6)
    return F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0))
