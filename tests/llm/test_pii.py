"""Tests for PII detection and redaction. All addresses and numbers here are fictional."""

import re
from random import Random

from pyspark.sql import functions as F

from chainwright.llm import pii
from tests.llm.building import EDGE_CASE_TEXTS, documents

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

REDACTION_CASES = {
    "📦 to ann@example.org, from 10.0.0.255.": "📦 to [EMAIL], from [IP].",
    "10.0.0.256 and 4111 1111 1111 1112": "10.0.0.256 and 4111 1111 1111 1112",
    "order 4111-1111-1111-1111": "order [CARD]",
    "+1 (212) 555-0100 by phone": "[PHONE] by phone",
    "root@10.0.0.1!": "[EMAIL]!",
    "GB82 WEST 1234 5698 7654 32, DE89370400440532013000": "[IBAN], [IBAN]",
    "GB83 WEST 1234 5698 7654 32": "GB83 WEST 1234 5698 7654 32",
    "BE68 5390 0754 7034 BIC X": "[IBAN] BIC X",
    "ES9121000418450200051332 EUR, DE89370400440532013000 EUR": "[IBAN] EUR, [IBAN] EUR",
    "PL61 1090 1014 0000 0712 1981 2874 250 zł": "[IBAN] 250 zł",
    "Amex 378282246310005": "Amex [SHORT_CARD]",
    "discard 378282246310005": "discard 378282246310005",
    "card with tracking 378282246310005": "card with tracking 378282246310005",
    "078-05-1120 is an SSN, 000-05-1120 is none": "[SSN] is an SSN, 000-05-1120 is none",
    "TÉLÉPHONE: (212) 555-0100": "TÉLÉPHONE: [LOCAL_PHONE]",
    "part 212-555-0100": "part 212-555-0100",
    "": "",
    None: None,
}


def is_valid_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "card":
        luhn_doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and sum(digits[::-2] + luhn_doubled) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(kind, match[0])
    ]


def test_base_spans_match_reference_patterns(spark):
    rng = Random(5)
    fragments = [
        *"@@...-- +()a📦\n01",
        "255.",
        "256",
        "0000000000001.",
        "1.2.3",
        "x@y.z",
        "+49 30 ",
    ]
    fragments += ["4111111111111111", "4111 1111 1111 1111", "12345", "٣"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "a@b.c_d@e.f")]
    pii_rows = pii.detect_pii(documents(spark, rows), pii.BASE_RECOGNIZERS).collect()
    assert len(pii_rows) == len(rows)
    assert {span.kind for row in pii_rows for span in row.spans} == set(
        REFERENCE_PATTERNS
    )
    for row in pii_rows:
        assert [span[:3] for span in row.spans] == reference_spans(row.text)


def test_redaction_respects_checksums_and_context(spark):
    pii_df = pii.detect_pii(documents(spark, enumerate(REDACTION_CASES)))
    redacted_df = pii_df.select("text", pii.redact(F.col("text"), F.col("spans")))
    assert dict(redacted_df.collect()) == REDACTION_CASES


def test_context_adjusts_score_without_dropping_base_spans(spark):
    texts = [
        "version 1.2.3.4",
        "1.2.3.4",
        "host 1.2.3.4",
        "host" + " " * 50 + "1.2.3.4",
    ]
    pii_rows = (
        pii.detect_pii(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.spans[0].score for row in pii_rows] == [0.3, 0.6, 0.9, 0.6]


def test_handles_long_inputs_and_many_spans(spark):
    texts = ["a" * 500_000, "7" * 500_000, "1 " * 200_000, "a@b" + ".c" * 200_000]
    texts.append("a@b.c " * 30_000)
    pii_rows = (
        pii.detect_pii(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [len(row.spans) for row in pii_rows] == [0, 0, 0, 1, 30_000]
    assert pii_rows[-1].spans[-1][:3] == ("email", 179_994, 179_999)


def test_empty_input(spark):
    assert pii.detect_pii(documents(spark, [])).collect() == []
