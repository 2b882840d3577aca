"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from gridledger.llm import pii, queries
from tests.llm.corpus import documents, uses_python_udf, table

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
]


def plain_scan(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_spans_match_reference_scan(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "b.c",
        "@",
        ".",
        "+",
        "_",
        "-",
        " ",
        "(",
        "1.2.",
        "256",
        "007",
        "5550100",
        "9" * 12,
        CARD_NUMBER,
        "😀",
        "\n",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *("".join(rng.choices(fragments, k=80)) for _ in range(1000)),
    ]
    pii_df = pii.find_pii(documents(spark, texts), pii.BASE_RECOGNIZERS)
    actual = {row.doc_id: [span[:3] for span in row.pii] for row in pii_df.collect()}
    assert actual == dict(enumerate(map(plain_scan, texts)))
    assert {span[0] for spans in actual.values() for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_personal_data_query_reports_counts_and_digest(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    report_df = queries.personal_data(spark, small_dir)
    rows = report_df.collect()
    assert (
        len(rows) == len(texts)
        and any(row.spans for row in rows)
        and not uses_python_udf(report_df)
    )
    for row in rows:
        expected_spans = plain_scan(texts[row.doc_id])
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        CARD_NUMBER: [("card", 0.7)],
        f"Credit card: {CARD_NUMBER}": [("card", 1.0)],
        f"{CARD_NUMBER} is the tracking number": [("card", 0.4)],
        f"card {'x' * 50} {CARD_NUMBER}": [("card", 0.7)],
        "card 4111 1111 1111 1112": [],
        "to GB82 WEST 1234 5698 7654 32.": [("iban", 0.8)],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN GB83 WEST 1234 5698 7654 32": [],
        "123-45-6789": [("ssn", 0.3)],
        "SSN 123-45-6789": [("ssn", 0.6)],
        "SSN 000-45-6789": [],
        "call (202) 555-0100": [("local_phone", 0.6)],
    }
    rows = pii.find_pii(documents(spark, cases)).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.pii] for row in rows
    } == cases


def test_redaction_preserves_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, None, 1),
        (1, "", 2),
        *[(2, f"é ann@example.com, {CARD_NUMBER}", 3)] * 2,
        (3, "version 1.2.3.4", 4),
    ]
    docs_df = table(spark, "doc_id long, text string, pii int", rows)
    assert pii.redact_pii(docs_df).collect() == [
        *rows[:2],
        *[(2, "é [EMAIL], [CARD]", 3)] * 2,
        rows[-1],
    ]
    assert pii.find_pii(docs_df.limit(0)).collect() == []


def test_long_repetitive_input_does_not_hang_or_overflow_stack(spark):
    long_texts = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 200_000,
        "a@" + "b." * 200_000 + "c",
        "a@b.c é " * 20_000,
    ]
    pii_df = pii.find_pii(
        documents(spark, [f"{text}, 10.0.0.1" for text in long_texts])
    )
    assert [row[0] for row in pii_df.selectExpr("size(pii)").collect()] == [
        1,
        1,
        1,
        2,
        20_001,
    ]


def test_iban_match_excludes_trailing_uppercase_words_and_digits(spark):
    # Standard examples of the IBAN format, not real accounts.
    accounts = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332",
        "NO93 8601 1117 947",
    ]
    suffixes = ["", " BIC", " EUR 20", " 2024"]
    docs_df = documents(
        spark, [f"pay {account}{suffix}" for account in accounts for suffix in suffixes]
    )
    iban_recognizers = [
        recognizer
        for recognizer in pii.DEFAULT_RECOGNIZERS
        if recognizer.kind == "iban"
    ]
    redacted = [
        row.text
        for row in pii.redact_pii(docs_df, iban_recognizers).orderBy("doc_id").collect()
    ]
    assert redacted == [f"pay [IBAN]{suffix}" for suffix in suffixes] * len(accounts)
