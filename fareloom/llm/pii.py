"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors where PII can occur: at-signs, runs of digits, URL schemes and keywords
such as "IBAN". A small parser for each kind then expands the anchor into a span and validates it. Parsers only scan
runs of one character class and never backtrack, so the running time is linear in the text length.

| kind | description |
| --- | --- |
| email | `local@domain`, with at least two domain labels |
| ip | four dot-separated octets of at most 255 |
| card | 16 to 19 digits, with single spaces or hyphens, that pass the Luhn check |
| phone | `+` and 8 to 15 digits, with spaces, dots, hyphens or brackets |
| address | a URL with credentials or a user-identifying path or parameter; a `tel:` or `sms:` URI |
| account | after a keyword: an IBAN with valid check digits, a social security number, an account or passport number |
| secret | a long value with both letters and digits, assigned to a keyword such as `token` or `password` |

Within a kind, candidates are matched left to right and do not overlap; one that fails validation is skipped entirely.
Spans of different kinds may overlap.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fareloom.llm.tasks import select_id_and_text, limit_arrow_batch_size
from fareloom.runtime import repartition_small_input

KINDS = ("email", "ip", "card", "phone", "address", "account", "secret")

# Anchors are matched in lower, upper and title case.
WEB_SCHEMES = (
    "http://",
    "https://",
    "ftp://",
    "sftp://",
    "ssh://",
    "postgres://",
    "postgresql://",
    "mysql://",
)
DIAL_SCHEMES = ("tel:", "sms:")
IBAN_KEYWORDS = ("iban",)
SOCIAL_SECURITY_KEYWORDS = ("ssn", "social security")
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "routing",
    "passport",
    "konto",
    "compte",
    "cuenta",
)
SECRET_KEYWORDS = (
    "token",
    "secret",
    "password",
    "passwd",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
    "secret_key",
)
# Path segments and query parameters that mark a URL as identifying a person.
PERSONAL_URL_PARTS = (
    "/~",
    "/@",
    "/user/",
    "/users/",
    "/profile/",
    "email=",
    "user=",
    "user_id=",
    "session=",
    "token=",
)
# Filler words allowed between a keyword and its number.
NUMBER_WORDS = ("number", "nummer", "numéro", "número", "no", "nr", "id", "is")

_DIGITS = frozenset(string.digits)
_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


class Candidate(NamedTuple):
    """A parsed span and its validation result. Later anchors of the same kind that start before `end` are skipped."""

    start: int
    end: int
    valid: bool


# Parser arguments: the text, the anchor's start and end, and the end of the previous candidate of the same kind.
Parser = Callable[[str, int, int, int], Candidate | None]


def pii_spans(text: Column | str) -> Column:
    """Return an array of `(kind, start, end)` spans in `KINDS` order, then by start; empty for a null or empty text.

    Positions are zero-based code point offsets, and `end` is exclusive.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner()
        return pa.array(
            [scanner.spans(text.as_py() or "") for text in texts], pa.list_(_SPAN_TYPE)
        )

    return arrow_udf(find_spans, "array<struct<kind: string, start: long, end: long>>")(
        text
    )


def redact_text(text: Column | str) -> Column:
    """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`. A null text stays null."""

    def redact(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner()
        return pa.array(
            (scanner.redact(text.as_py()) if text.is_valid else None for text in texts),
            pa.string(),
        )

    return arrow_udf(redact, "string")(text)


def find_pii(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and PII `spans` for every row, including duplicates and rows with a null id."""
    return repartition_small_input(select_id_and_text(docs)).select(
        "doc_id", pii_spans("text").alias("spans")
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Redact the `text` column without a shuffle, leaving all other columns unchanged."""
    return limit_arrow_batch_size(docs).withColumn("text", redact_text("text"))


class PiiScanner:
    """Scans text for PII with an Aho-Corasick automaton that maps each anchor to its kind and parser."""

    def __init__(self):
        digit_pairs = list(product(string.digits, repeat=2))
        anchors: list[tuple[str, Parser, list[str] | tuple[str, ...]]] = [
            ("email", _parse_email, ["@"]),
            ("ip", _parse_ip, [".".join(pair) for pair in digit_pairs]),
            (
                "card",
                _parse_card,
                [
                    separator.join(pair)
                    for pair in digit_pairs
                    for separator in ("", " ", "-")
                ],
            ),
            ("phone", _parse_phone, [f"+{digit}" for digit in string.digits]),
            ("address", _parse_url, WEB_SCHEMES),
            ("address", _parse_phone_uri, DIAL_SCHEMES),
            ("account", _parse_iban, IBAN_KEYWORDS),
            ("account", _parse_social_security_number, SOCIAL_SECURITY_KEYWORDS),
            ("account", _parse_account_number, ACCOUNT_KEYWORDS),
            ("secret", _parse_secret, SECRET_KEYWORDS),
        ]
        self._automaton = ahocorasick.Automaton()
        for kind, parser, patterns in anchors:
            for pattern in patterns:
                for case_variant in (
                    pattern,
                    pattern.upper(),
                    pattern.title(),
                    pattern.capitalize(),
                ):
                    self._automaton.add_word(
                        case_variant, (KINDS.index(kind), parser, len(pattern))
                    )
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        matches, cursors = [], [0] * len(KINDS)
        for last_index, (kind, parser, length) in self._automaton.iter(text):
            start = last_index + 1 - length
            if start >= cursors[kind] and (
                candidate := parser(text, start, last_index + 1, cursors[kind])
            ):
                cursors[kind] = candidate.end
                if candidate.valid:
                    matches.append((kind, candidate.start, candidate.end))
        return [(KINDS[kind], start, end) for kind, start, end in sorted(matches)]

    def redact(self, text: str) -> str:
        """Replace spans with placeholders. Overlapping spans merge under the kind of the earliest, then longest."""
        parts, cursor = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[-1::-2]))) % 10 == 0


def _make_skipper(character_class: str) -> Callable[[str, int], int]:
    """Build a function that advances a position past a run of characters in `character_class`."""
    pattern = re.compile(f"[{character_class}]*")
    return lambda text, position: pattern.match(text, position).end()


_skip_digits = _make_skipper("0-9")
_skip_label = _make_skipper("A-Za-z0-9-")
_skip_phone = _make_skipper(" ().0-9-")
_skip_dialled = _make_skipper("+().0-9-")
_skip_url = _make_skipper("!#-;=?-~")
_skip_gap = _make_skipper(" \t:#=.")
_skip_blanks_and_quotes = _make_skipper(" \t\"'")
_skip_capitals_and_digits = _make_skipper("A-Z0-9")
_skip_secret = _make_skipper("A-Za-z0-9_+/=.~!@#$%^&*-")


def _extract_digits(text: str) -> str:
    return "".join(filter(_DIGITS.__contains__, text))


def _skip_back(text: str, position: int, floor: int, characters: frozenset[str]) -> int:
    while position > floor and text[position - 1] in characters:
        position -= 1
    return position


def _skip_grouped_digits(text: str, position: int) -> int:
    """Advance past groups of digits separated by single spaces or hyphens."""
    end = _skip_digits(text, position)
    while (
        end > position
        and text[end : end + 1] in (" ", "-")
        and text[end + 1 : end + 2] in _DIGITS
    ):
        end = _skip_digits(text, end + 1)
    return end


def _parse_email(text: str, at: int, after: int, floor: int) -> Candidate | None:
    start = _skip_back(text, at, floor, _EMAIL_LOCAL_PART_CHARS)
    first_label_end = _skip_label(text, after)
    end = first_label_end
    while (
        text[end : end + 1] == "."
        and (label_end := _skip_label(text, end + 1)) > end + 1
    ):
        end = label_end
    return (
        Candidate(start, end, True)
        if start < at and after < first_label_end < end
        else None
    )


def _parse_ip(text: str, anchor: int, _: int, floor: int) -> Candidate | None:
    start, end = _skip_back(text, anchor, floor, _DIGITS), anchor + 1
    for _ in range(3):
        if text[end : end + 1] != "." or text[end + 1 : end + 2] not in _DIGITS:
            return None
        end = _skip_digits(text, end + 1)
    octets = [octet.lstrip("0") or "0" for octet in text[start:end].split(".")]
    return Candidate(
        start, end, all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    )


def _parse_card(text: str, start: int, *_: int) -> Candidate:
    end = _skip_grouped_digits(text, start)
    digits = _extract_digits(text[start:end])
    return Candidate(start, end, 16 <= len(digits) <= 19 and passes_luhn(digits))


def _parse_phone(text: str, start: int, after: int, _: int) -> Candidate | None:
    end = after + len(text[after : _skip_phone(text, after)].rstrip(" ().-"))
    return (
        Candidate(start, end, 8 <= len(_extract_digits(text[start:end])) <= 15)
        if end >= after + 2
        else None
    )


def _parse_url(text: str, start: int, after: int, _: int) -> Candidate | None:
    if text[start - 1 : start].isalnum():
        return None
    remainder = text[after : _skip_url(text, after)].rstrip(".,;:!?')]}").lower()
    userinfo, _, host = re.split("[/?#]", remainder, maxsplit=1)[0].rpartition("@")
    is_personal = bool(userinfo) or any(
        part in remainder for part in PERSONAL_URL_PARTS
    )
    return Candidate(start, after + len(remainder), bool(host) and is_personal)


def _parse_phone_uri(text: str, start: int, after: int, _: int) -> Candidate | None:
    if text[start - 1 : start].isalnum():
        return None
    number = text[after : _skip_dialled(text, after)].rstrip("+().-")
    return Candidate(
        start, after + len(number), 7 <= len(_extract_digits(number)) <= 15
    )


def _find_value_after_keyword(text: str, start: int, after: int) -> int | None:
    """Return the value's offset in text like "Account no.: 123", or None if the keyword is part of a longer word."""
    if text[start - 1 : start].isalnum() or text[after : after + 1].isalpha():
        return None
    position = _skip_gap(text, after)
    for word in NUMBER_WORDS:
        end = position + len(word)
        if text[position:end].lower() == word and not text[end : end + 1].isalnum():
            position = _skip_gap(text, end)
    return position


def _parse_iban(text: str, cue: int, after: int, _: int) -> Candidate | None:
    """Parse an IBAN by consuming character groups until the mod-97 checksum passes (ISO 13616)."""
    if (start := _find_value_after_keyword(text, cue, after)) is None:
        return None
    iban, position = "", start
    while (
        len(iban) < 34 and (end := _skip_capitals_and_digits(text, position)) > position
    ):
        iban += text[position:end]
        is_well_formed = (
            15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit()
        )
        if (
            is_well_formed
            and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
        ):
            return Candidate(start, end, True)
        position = end + (text[end : end + 1] == " ")
    return None


def _parse_social_security_number(
    text: str, cue: int, after: int, _: int
) -> Candidate | None:
    if (start := _find_value_after_keyword(text, cue, after)) is None:
        return None
    end = _skip_grouped_digits(text, start)
    digits = _extract_digits(text[start:end])
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    has_valid_fields = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return Candidate(start, end, len(digits) == 9 and has_valid_fields)


def _parse_account_number(
    text: str, cue: int, after: int, floor: int
) -> Candidate | None:
    """Parse an IBAN, or up to three uppercase letters followed by 6 to 20 digits that are not formatted as a date."""
    if (start := _find_value_after_keyword(text, cue, after)) is None:
        return None
    if iban := _parse_iban(text, cue, after, floor):
        return iban
    prefix = text[start : start + 3]
    end = _skip_grouped_digits(
        text, start + len(prefix) - len(prefix.lstrip(string.ascii_uppercase))
    )
    number = text[start:end]
    is_date = sorted(map(len, number.split("-"))) in ([2, 2, 4], [4, 4])
    is_plausible = (
        6 <= len(_extract_digits(number)) <= 20
        and not is_date
        and not text[end : end + 1].isalpha()
    )
    return Candidate(start, end, True) if is_plausible else None


def _parse_secret(text: str, _: int, after: int, floor: int) -> Candidate | None:
    separator_index = _skip_blanks_and_quotes(text, after)
    if text[separator_index : separator_index + 1] not in ("=", ":"):
        return None
    start = _skip_blanks_and_quotes(text, separator_index + 1)
    value = text[start : _skip_secret(text, start)].rstrip(".")
    has_digits_and_letters = any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )
    return Candidate(
        start, start + len(value), len(value) >= 8 and has_digits_and_letters
    )
