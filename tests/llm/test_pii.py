from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm import pii, queries
from tests.llm.corpus import to_row_counter, make_docs_df, make_edge_case_docs
from tests.support import collect_rows

SCANNER = pii.PiiScanner()
# All addresses, numbers and keys below are synthetic test data.
CARD_NUMBERS = ["4111 1111 1111 1111", "5500-0000-0000-0004"]
FRAGMENTS = [
    *"0129@+.- ()a_%é",
    *CARD_NUMBERS,
    "255.",
    "256.",
    "1.2.3.4",
    "x@y.z",
    "555",
]


def find_pii_with_regex(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                n if i % 2 == 0 else 2 * n - 9 * (n > 4)
                for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
@settings(max_examples=3000, deadline=None)
def test_scanner_matches_regex_reference(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in queries.PATTERN_KINDS
    ] == find_pii_with_regex(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("🙂 write to jo.9@mail.example.com.", "🙂 write to [EMAIL]."),
        ("Call +1 (202) 555-0147, or 10.0.0.255.", "Call [PHONE], or [IP]."),
        ("IBAN: DE89 3704 0044 0532 0130 00 BIC", "IBAN: [ACCOUNT] BIC"),
        ("account IBAN GB82WEST12345698765432.", "account IBAN [ACCOUNT]."),
        (
            "Account no. 12-345678, SSN is 123-45-6789",
            "Account no. [ACCOUNT], SSN is [ACCOUNT]",
        ),
        ('auth_token = "0a1b2c3d4e5f" ok', 'auth_token = "[SECRET]" ok'),
        (
            "(see https://example.com/~jo/cv), tel:555-0100-12.",
            "(see [ADDRESS]), [ADDRESS].",
        ),
        ("ftp://jo:pw@files.example.com/a b", "[ADDRESS] b"),
    ],
)
def test_redacts_pii(text, expected):
    assert SCANNER.redact(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "See https://www.example.org/licenses/LICENSE-2.0 for version 1.2.3 @ home.",
        "IBAN DE00 3704 0044 0532 0130 01, SSN 000-12-3456, 4111 1111 1111 1112, 1.2.3.256",
        "An account 2024-01-31 of the token: economy, accounting 12345678, hotel:12345678",
        "9" * 20_000 + ".1.1.1" + "@" * 20_000 + "a" * 20_000,
    ],
    ids=["public", "wrong check digits", "no identifiers", "monotonous"],
)
def test_no_false_positives_on_pii_like_text(text):
    assert SCANNER.spans(text) == []


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = make_docs_df(
        spark,
        [*make_edge_case_docs(), (None, "é a@b.example"), (None, "é a@b.example")],
    )
    spans = [
        (doc_id, *span.values())
        for doc_id, doc_spans in collect_rows(pii.find_pii(docs_df))
        for span in doc_spans
    ]
    assert spans == [(None, "email", 2, 13)] * 2
    assert to_row_counter(pii.redact_pii(docs_df)) == to_row_counter(
        make_docs_df(spark, make_edge_case_docs() + [(None, "é [EMAIL]")] * 2)
    )
    assert (
        collect_rows(pii.find_pii(make_docs_df(spark, [])))
        == collect_rows(pii.redact_pii(make_docs_df(spark, [])))
        == []
    )


def test_personal_data_query_matches_regex_reference(spark, sample_dir):
    expected = []
    for doc_id, text in collect_rows(
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "text")
    ):
        spans = find_pii_with_regex(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in queries.PATTERN_KINDS
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert to_row_counter(
        queries.personal_data(spark, sample_dir).drop("spans")
    ) == to_row_counter(expected)
