"""Tests for detecting and masking plain and obfuscated PII. All addresses and numbers are synthetic."""

import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backboard.llm import pii, queries
from tests.helpers import collect_sorted
from tests.llm.corpus import collect_multiset, make_documents, sha256, read_texts

# Patterns for PII candidates, before digit validation (length, Luhn checksum, octet range).
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_PII = {
    "jane [at] example [dot] com": "email",
    "jane dot doe at example dot co dot uk": "email",
    "JANE(AT)EXAMPLE(.)ORG": "email",
    "jane @ example.com": "email",
    "ja\N{ZERO WIDTH SPACE}ne＠ex\N{CYRILLIC SMALL LETTER A}mple．com": "email",
    "one nine two dot zero dot two dot Seven": "ip",
    "10[.]0[.]0[.]1": "ip",
    "four one one one 1111 1111 111 one": "card",
    "４１１１ １１１１ １１１１ １１１１": "card",
    "plus one four-one-five five five five zero one zero zero": "phone",
    "+١ ٤١٥ ٥٥٥ ٠١٠٠": "phone",
    "jane_at_example_dot_com": "email",
    "jane-AT-example-DOT-org": "email",
    "jane [at] example . com": "email",
    "&#106;ane&#x40;example&period;com": "email",
    "jane%40example%2Ecom": "email",
    "juana arroba ejemplo punto es": "email",
    "jeanne (arobase) exemple (point) fr": "email",
    "hanna at beispiel punkt de": "email",
    "4O12 8888 8888 188l": "card",
    "+1 four one five, triple five, oh one double oh": "phone",
    "plus vier neun drei null Fünf fünf fünf null eins zwo drei": "phone",
    "más tres cuatro nueve uno cinco cinco cinco cero uno dos": "phone",
    "un neuf deux point zéro point deux point sept": "ip",
}
NON_PII_TEXTS = [
    "They agreed at this point de facto, and at some point net income rose.",
    "See created_at_time.py and look-at-me.com, or meet @ noon . Then leave.",
    "Desde un punto de vista, uno o dos; oh, un deux trois, nous irons au bois.",
    "Order 411111111111111 un peu, lol 100%2B sure &#0; &#9999999;",
]
FRAGMENTS = [
    *"a@.-+_ (1",
    "x@y.z",
    "1.2",
    "256",
    "0001",
    "4111 1111 1111 1111",
    "+1 415 555 0100",
    " dot ",
    "one",
]


def find_reference_spans(text):
    spans = []
    for pii_type, pattern in PATTERNS.items():
        for match in (
            re.finditer(pattern, text) if pii_type != "email" or "@" in text else ()
        ):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            is_valid = {
                "email": True,
                "ip": pii_type == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            spans += [(pii_type, *match.span())] * is_valid[pii_type]
    return sorted(spans, key=lambda span: span[1])


def test_counts_and_spans_match_reference_patterns(spark, corpus):
    expected = Counter()
    for doc_id, text in read_texts(corpus):
        spans = find_reference_spans(text or "")
        type_counts, serialized = Counter(
            pii_type for pii_type, _, _ in spans
        ), ",".join("%s:%d:%d" % span for span in spans)
        expected[
            doc_id,
            *(type_counts[pii_type] for pii_type in PATTERNS),
            sha256(serialized),
            serialized,
            0,
        ] += 1
    assert collect_multiset(queries.personal_data_spans(spark, corpus)) == expected


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_optimized_detectors_match_reference_patterns(text):
    assert [
        span[:3] for span in pii.find_spans(text) if not span.disguised
    ] == find_reference_spans(text)


def test_obfuscated_pii_spans_use_original_text_offsets(spark):
    prefix = "🏀 Two\N{SOFT HYPHEN} words (dot) first; reach me at "
    detected_df = pii.find_personal_data(
        make_documents(spark, [f"{prefix}{text}, thanks" for text in OBFUSCATED_PII])
    )
    spans = [
        [tuple(span) for span in row.spans]
        for row in detected_df.orderBy("doc_id").collect()
    ]
    assert spans == [
        [(pii_type, len(prefix), len(prefix + text), True)]
        for text, pii_type in OBFUSCATED_PII.items()
    ]


def test_masking_replaces_pii_and_preserves_other_text(spark):
    cases = {
        **{text: f"<{pii_type.upper()}>" for text, pii_type in OBFUSCATED_PII.items()},
        "é jane dot doe@example.com, 10.0.0.1 and +4111 1111 1111 14.": "é <EMAIL>, <IP> and <PHONE>.",
        **{
            text: text
            for text in (
                None,
                "",
                "Meet at one. Read it at example.com, a dot on version 1.2.3 of someone",
            )
        },
    }
    assert collect_sorted(pii.mask_personal_data(make_documents(spark, cases))) == list(
        enumerate(cases.values())
    )


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_no_false_positives_for_obfuscation_keywords_in_prose(text):
    assert pii.find_spans(text) == []


@pytest.mark.parametrize("text", OBFUSCATED_PII)
def test_comma_separated_obfuscated_pii_yields_separate_spans(text):
    starts = (0, len(text) + 2)
    assert pii.find_spans(f"{text}, {text}") == [
        (OBFUSCATED_PII[text], start, start + len(text), True) for start in starts
    ]


def test_plain_email_with_obfuscation_keyword_is_reported_once():
    assert pii.find_spans("the-at-team@example.com") == [("email", 0, 23, False)]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    words=st.lists(
        st.sampled_from(
            " ".join([*OBFUSCATED_PII, *NON_PII_TEXTS]).split() + list(OBFUSCATED_PII)
        ),
        max_size=7,
    )
)
def test_batch_prefilter_has_no_false_negatives(words):
    text = " ".join(words)
    assert pii._find_spans_batch(pa.array([text])) == [pii.find_spans(text)]


@pytest.mark.parametrize(
    "piece",
    [
        "a",
        "1",
        "1 ",
        "0.",
        "@",
        " ",
        "+1",
        "a at ",
        "a dot ",
        "(",
        "l",
        "1l",
        "un ",
        "double ",
        "&#",
        "_at_",
    ],
)
def test_repetitive_input_avoids_quadratic_runtime(piece):
    start_time = time.process_time()
    pii.find_spans(piece * (100_000 // len(piece)) + "@")
    assert time.process_time() - start_time < 5
