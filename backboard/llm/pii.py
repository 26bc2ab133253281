"""Detect and mask PII: email addresses, IPv4 addresses, card numbers and phone numbers.

The detectors run on the raw text, and again after :mod:`backboard.llm.deobfuscation` has normalized
escapes, homoglyphs, spelled-out digits and at/dot obfuscation, the last two in English, German,
Spanish and French. Matches found only in the second pass are mapped back to source offsets.
All patterns run in linear time.

Rows are processed independently and without a shuffle, so duplicate rows and null ids are preserved.
Texts are never truncated, empty input gives empty output, and other columns pass through regardless
of their names, except that an existing ``spans`` column is replaced by the output column of that name.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backboard.llm.batches import with_arrow_columns
from backboard.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, DeobfuscatedText
from backboard.llm.frames import sanitized_text

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Every identifier contains a digit or an at sign, so texts with neither, literal or obfuscated, can be skipped.
_PII_PREFILTER_PATTERN = f"[0-9@]|{OBFUSCATION_HINT_PATTERN}"


class Span(NamedTuple):
    """A PII match at ``[start, end)``, in code points. ``disguised`` is true if found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``spans``: every :class:`Span` in ``text``, sorted by start and kind. A null or empty text has none.

    Spans of different kinds may overlap. An obfuscated span may extend a raw-text span of the same kind,
    but is never contained in it.
    """
    schema = (
        "spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    )
    return with_arrow_columns(
        documents, sanitized_text(), schema, lambda texts: [_find_spans_batch(texts)]
    )


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans merge into one placeholder, named after the first. Texts without PII and nulls are unchanged.
    """

    def mask_batch(texts: pa.Array) -> list[list[str | None]]:
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, _find_spans_batch(texts))
            ]
        ]

    masked_df = with_arrow_columns(
        documents.select(F.struct("*").alias("row"), "text"),
        sanitized_text(),
        "masked string",
        mask_batch,
    )
    return masked_df.select(
        F.col("row").withField("text", F.coalesce("masked", "text")).alias("row")
    ).select("row.*")


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text, including obfuscated ones."""
    raw_spans = sorted(_find_identifiers(text))
    spans = set(raw_spans)
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text != text:
        for kind, start, end, _ in _find_identifiers(deobfuscated.text):
            # Require an alphabetic TLD: "A server at 10 dot 0 dot 0 dot 1" is not an email address.
            is_valid = (
                kind != "email"
                or deobfuscated.text[start:end].rpartition(".")[2].isalpha()
            )
            span = Span(kind, *deobfuscated.source_span(start, end), disguised=True)
            if is_valid and not _is_covered(span, raw_spans):
                spans.add(span)
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def _is_covered(span: Span, raw_spans: list[Span]) -> bool:
    """Check whether a raw span of the same kind contains ``span``.

    ``raw_spans`` must be sorted, with no overlaps between spans of the same kind.
    """
    index = (
        bisect_right(
            raw_spans,
            (span.kind, span.start),
            key=lambda other: (other.kind, other.start),
        )
        - 1
    )
    return (
        index >= 0
        and raw_spans[index].kind == span.kind
        and raw_spans[index].end >= span.end
    )


def _find_spans_batch(texts: pa.Array) -> list[list[Span]]:
    spans = [[] for _ in range(len(texts))]
    for index in np.flatnonzero(
        pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    ):
        spans[index] = find_spans(texts[index].as_py())
    return spans


def _find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping those that fail validation."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backward for its local part; the opposite order is quadratic on long words."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        cursor = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    number = match.replace(" ", "").replace("-", "")
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(number))
    )
    return (
        14 <= len(number) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
