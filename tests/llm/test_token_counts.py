"""Tests for the token length histogram, quantiles and truncation totals against reference counts."""

from collections import Counter

from backboard.llm import queries, token_counts
from tests.helpers import collect_sorted
from tests.llm.corpus import make_documents, read_texts


def test_histogram_matches_reference_counts(spark, corpus, encode):
    lengths = [len(encode(text)) for _, text in read_texts(corpus)]
    expected = []
    for limit, count in sorted(Counter(lengths).items()):
        over_limit = [length for length in lengths if length > limit]
        cdf = (len(lengths) - len(over_limit)) / len(lengths)
        retained_tokens = sum(min(length, limit) for length in lengths)
        expected.append(
            (
                limit,
                count,
                len(over_limit),
                sum(over_limit),
                cdf,
                retained_tokens,
                len(lengths),
                sum(lengths),
            )
        )
    assert collect_sorted(queries.token_length_histogram(spark, corpus)) == expected


def test_quantiles_and_truncation_totals_match_known_values(spark, vocabulary):
    texts = [" a" * length for length in (0, 1, 2, 2, 2, 5, 5, 8, 8, 40)]
    histogram_df = token_counts.length_histogram(
        make_documents(spark, texts), vocabulary
    )
    quantiles_df = token_counts.length_quantiles(
        histogram_df, [0, 0.1, 0.5, 0.51, 0.7, 1]
    )
    assert collect_sorted(quantiles_df) == [
        (0, 0),
        (0.1, 0),
        (0.5, 2),
        (0.51, 5),
        (0.7, 5),
        (1, 40),
    ]
    totals_df = token_counts.truncated_totals(histogram_df, [0, 4, 5, 5, 1000])
    assert collect_sorted(totals_df) == [
        (0, 9, 0, 73),
        (4, 5, 27, 46),
        (5, 3, 32, 41),
        (1000, 0, 73, 0),
    ]
    assert token_counts.truncated_totals(histogram_df.limit(0), [5]).isEmpty()
