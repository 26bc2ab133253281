"""Transducers that deobfuscate text and track each character's source offset."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

# Map Cyrillic and Greek letters, dashes and dots to the ASCII characters they resemble.
_HOMOGLYPHS = {
    **dict(zip("аеіјорсѕухАВЕІЈКМНОРСЅТХ", "aeijopcsyxABEIJKMHOPCSTX", strict=True)),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict(zip("‐‑‒–−。｡·", "-----...", strict=True)),
}
# ASCII letters used in place of digits inside a number.
_LETTERS_AS_DIGITS = str.maketrans("OolI", "0011")

# The words for 0 to 9 in English, German, Spanish and French, plus the spoken variants "oh" and "zwo".
_ENGLISH_DIGITS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_NAMES = (
    _ENGLISH_DIGITS,
    ("null", "eins", "zwei", "drei", "vier", "fünf", "sechs", "sieben", "acht", "neun"),
    ("cero", "uno", "dos", "tres", "cuatro", "cinco", "seis", "siete", "ocho", "nueve"),
    ("zéro", "un", "deux", "trois", "quatre", "cinq", "six", "sept", "huit", "neuf"),
)
_NAME_TO_DIGIT = {
    name: str(digit) for names in _DIGIT_NAMES for digit, name in enumerate(names)
} | {"oh": "0", "zwo": "2"}
_REPEAT_COUNTS = {"": 1, "double": 2, "triple": 3}

# Any character except ASCII and accented Latin letters, which are not used for obfuscation.
_HOMOGLYPH_CANDIDATE = "[^\\x00-\\x7f\N{LATIN CAPITAL LETTER A WITH GRAVE}-\N{LATIN SMALL LETTER Z WITH CARON}]"
_INVISIBLE = (
    "[\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}\N{WORD JOINER}-\N{INVISIBLE PLUS}"
    "\N{VARIATION SELECTOR-16}\N{ZERO WIDTH NO-BREAK SPACE}]"
)
_ESCAPE = "&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus|nbsp);|%(?:40|2b|2e)"
_ENGLISH_DIGIT = f"(?:{'|'.join(_ENGLISH_DIGITS)})"
_SPELLED_DIGIT = f"(?:(double|triple)[ -])?({'|'.join(sorted(_NAME_TO_DIGIT, key=len, reverse=True))})"
_SPELLED_DOT = " (?:dot|punkt|punto|point) "
# Most digit names are also ordinary words, so require at least three in a row.
_SPELLED_DIGIT_SEQUENCE = (
    f"{_SPELLED_DIGIT}(?:(?:,? |-|{_SPELLED_DOT}){_SPELLED_DIGIT}){{2}}"
)
# A comma after up to four digit names separates groups. After more, or after names that follow three digits,
# it ends the number.
_SPELLED_NUMBER = (
    f"(?:(?<![0-9]{{3}}[ -]){_SPELLED_DIGIT}(?:[ -]{_SPELLED_DIGIT}){{0,3}}, )*"
    f"{_SPELLED_DIGIT}(?:(?:[ -]|{_SPELLED_DOT}){_SPELLED_DIGIT})*"
)
_OPEN = r" {0,3}[\[({<] {0,3}"
_CLOSE = r" {0,3}[\])}>] {0,3}"
_LABEL = r"[a-z0-9_%+-]{1,63}+"
_OBFUSCATED_AT = (
    rf"(?:{_OPEN}(?:at|@|arroba|arobase){_CLOSE}| {{1,3}}(?:@|arroba|arobase) {{1,3}})"
)
_OBFUSCATED_DOT = rf"(?:{_OPEN}(?:dot|\.|punkt|punto|point){_CLOSE}| dot )"
_ANY_DOT = rf"(?:\.|{_OBFUSCATED_DOT})"
# Match a bare "at" only before a domain that has an obfuscated dot and does not itself start an email address.
_BARE_AT = (
    rf" at (?={_LABEL}(?:\.{_LABEL}){{0,8}}{_OBFUSCATED_DOT}{_LABEL})"
    rf"(?!{_LABEL}(?:{_ANY_DOT}{_LABEL}){{1,8}}(?:@|{_OBFUSCATED_AT}| at ){_LABEL}{_ANY_DOT})"
)
_COMMON_TLD = r"(?:com|org|net|edu|gov|de|es|fr)(?u:\b)"

# Deobfuscation adds no digit or at sign to a text without a match. RE2-compatible, so it can run on Arrow arrays.
OBFUSCATION_HINT_PATTERN = (
    rf"{_HOMOGLYPH_CANDIDATE}|(?i:{_ESCAPE}|{_SPELLED_DIGIT_SEQUENCE}|[\[({{<] *(at|\.|point)|_dot_"
    rf"|\b(dot|punkt|punto|arroba|arobase|{_ENGLISH_DIGIT})\b)"
)


class Edit(NamedTuple):
    """Maps the output span ``[start, end)`` to the input span ``[source_start, source_end)``."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass
class Alignment:
    """The length-changing edits of one transducer, in order. Characters between edits map one to one."""

    edits: list[Edit] = field(default_factory=lambda: [Edit(0, 0, 0, 0)])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map an output span back to its input span."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, offset: int) -> tuple[int, int]:
        edit = self.edits[
            bisect_right(self.edits, offset, key=lambda edit: edit.start) - 1
        ]
        if offset < edit.end:
            return edit.source_start, edit.source_end
        source_offset = edit.source_end + offset - edit.end
        return source_offset, source_offset + 1


class Transducer:
    """Rewrites every match of a pattern and leaves the remaining text unchanged."""

    def __init__(self, pattern: str, rewrite: Callable[[re.Match], str]):
        self._pattern = re.compile(pattern, re.ASCII | re.IGNORECASE)
        self._rewrite = rewrite

    def apply(self, text: str) -> tuple[str, Alignment]:
        """Return the rewritten text and its alignment to the input."""
        alignment = Alignment()

        def replace(match: re.Match) -> str:
            replacement = self._rewrite(match)
            last_edit = alignment.edits[-1]
            if len(replacement) != len(match[0]):
                start = last_edit.end + match.start() - last_edit.source_end
                alignment.edits.append(
                    Edit(start, start + len(replacement), *match.span())
                )
            return replacement

        return self._pattern.sub(replace, text), alignment


@cache
def _fold_to_ascii(character: str) -> str:
    """Normalize a homoglyph, Unicode digit, or full-width or styled character to ASCII; leave others unchanged."""
    folded = _HOMOGLYPHS.get(character) or str(
        unicodedata.decimal(character, unicodedata.normalize("NFKC", character))
    )
    return folded if len(folded) == 1 and folded.isascii() else character


def _decode_spelled_digits(match: re.Match) -> str:
    """Convert a spelled-out number to digits and dots."""
    parts = (
        re.findall(_SPELLED_DIGIT, part)
        for part in re.split(_SPELLED_DOT, match[0].lower())
    )
    return ".".join(
        "".join(_NAME_TO_DIGIT[name] * _REPEAT_COUNTS[repeat] for repeat, name in part)
        for part in parts
    )


TRANSDUCERS = (
    # Character level: HTML and URL escapes, invisible characters, homoglyphs, and letters inside numbers.
    Transducer(_ESCAPE, lambda match: unquote(html.unescape(match[0]))),
    Transducer(f"{_INVISIBLE}+", lambda _: ""),
    Transducer(
        f"{_HOMOGLYPH_CANDIDATE}+", lambda match: "".join(map(_fold_to_ascii, match[0]))
    ),
    Transducer(
        r"\b(?-i:(?:[0-9]++[OolI]|[OolI]++[0-9])[0-9OolI]*+)\b",
        lambda match: match[0].translate(_LETTERS_AS_DIGITS),
    ),
    # Spelled-out numbers: digit sequences in any supported language, single English digits, and a leading plus.
    Transducer(
        rf"(?u:\b(?=\w))(?={_SPELLED_DIGIT_SEQUENCE}(?u:\b)){_SPELLED_NUMBER}(?u:\b)",
        _decode_spelled_digits,
    ),
    Transducer(
        rf"\b({_ENGLISH_DIGIT})\b(?:[ -](?={_ENGLISH_DIGIT}\b))?",
        lambda match: _NAME_TO_DIGIT[match[1].lower()],
    ),
    Transducer(r"\b(?:plus|más) ?(?=[0-9])", lambda _: "+"),
    # At signs and dots. Forms that could be ordinary prose match only between a bare domain name and a common TLD.
    Transducer(r"([_-])(at|dot)\1", lambda match: f" {match[2]} "),
    Transducer(
        f"{_OBFUSCATED_AT}|{_BARE_AT}| at (?={_LABEL} (?:punkt|punto) {_COMMON_TLD})",
        lambda _: "@",
    ),
    Transducer(_OBFUSCATED_DOT, lambda _: "."),
    Transducer(
        rf"@({_LABEL})(?: \. |{_SPELLED_DOT})(?={_COMMON_TLD})",
        lambda match: f"@{match[1]}.",
    ),
)


class DeobfuscatedText:
    """Deobfuscated text with an offset mapping back to the source."""

    def __init__(self, source: str):
        self.text, self._alignments = source, []
        for transducer in TRANSDUCERS:
            self.text, alignment = transducer.apply(self.text)
            self._alignments.append(alignment)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of ``text`` back to its span in the source."""
        for alignment in reversed(self._alignments):
            start, end = alignment.source_span(start, end)
        return start, end
