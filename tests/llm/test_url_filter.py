"""Tests for URL rules against a reference matcher and for the tree model on held-out URLs. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from backboard.llm import queries, url_filter
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import generate_text, read_rows

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def match_url_rule(url):
    host, path = re.match(
        "([^/]*)(.*)", re.split("[?#]", (url or "").partition("://")[2])[0], re.DOTALL
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    labels = host.split(".")
    candidates = [".".join(labels[start:]) + path for start in range(len(labels))]
    rule = max(
        (rule for rule in RULES if any(text.startswith(rule) for text in candidates)),
        key=len,
        default=None,
    )
    return host, path, rule


def test_applies_longest_matching_rule_and_falls_back_to_model(
    spark, corpus, sample_dir
):
    verdicts = queries.url_verdicts(spark, corpus).collect()
    pages = read_rows(corpus, "pages", "page_id", "url")
    assert Counter(row[:4] for row in verdicts) == Counter(
        (page_id, *match_url_rule(url)) for page_id, url in pages
    )
    for row in verdicts:
        assert row.verdict == RULES.get(
            row.rule, "block" if row.block_probability > 0.5 else "allow"
        )
    if corpus == sample_dir:
        unmatched = [row for row in verdicts if row.rule is None]
        is_correct = [
            (row.verdict == "block")
            == any(word in row.host for word in queries.SPAM_WORDS)
            for row in unmatched
        ]
        assert sum(is_correct) >= 0.97 * len(unmatched) and {
            row.verdict for row in unmatched
        } == {"allow", "block"}


def test_lexical_features_match_known_values(spark):
    pages_df = url_filter.apply_rules(
        make_df(spark, "url string", [("ab://a1-1.a.A/b//c?x=1&y#z?",), (None,)]), ()
    )
    features = url_filter.lexical_features()
    url_row, null_row = pages_df.select(
        *(feature.alias(name) for name, feature in features.items())
    ).collect()
    assert url_row[:10] == pytest.approx((27, 8, 5, 5, 3, 2, 2, 1, 3 / 27, 2 / 8))
    assert url_row.host_entropy == pytest.approx(1.9056, abs=1e-4) and set(
        null_row
    ) == {0}


def test_model_learns_lexical_features_and_domain_suffixes(spark):
    rng = random.Random(0)

    def generate_labelled_url():
        name = generate_text(rng, "en", 1)
        path = generate_text(rng, "en", 3).replace(" ", "/")
        return rng.choice(
            [
                (f"https://{name}.example/{path}.html", False),
                (f"https://{name}.example/{path}?page={rng.randrange(9)}", False),
                (f"https://{name}.invalid/{path}.html", True),
                (
                    f"https://{rng.getrandbits(40):x}.example/{path}?a=1&b=2&c={rng.getrandbits(30)}",
                    True,
                ),
            ]
        )

    train_rows = {generate_labelled_url() for _ in range(600)}
    test_df = make_df(
        spark,
        "url string, blocked boolean",
        {generate_labelled_url() for _ in range(300)} - train_rows,
    )
    train_df = make_df(
        spark,
        "url string, blocked boolean",
        [*train_rows, (None, True), ("https://a.example/", None)],
    )
    verdicts_df = url_filter.classify_urls(
        test_df, (), url_filter.train_url_model(train_df, max_examples=400, trees=4)
    )
    assert (
        verdicts_df.agg(F.avg(F.expr("int(blocked = (verdict = 'block'))"))).first()[0]
        >= 0.97
    )


@pytest.mark.parametrize(
    "labels, verdict", [([], "allow"), ([("http://a.example/", True)], "block")]
)
def test_empty_or_single_class_training_set_yields_constant_verdict(
    spark, labels, verdict
):
    model = url_filter.train_url_model(
        make_df(spark, "url string, blocked boolean", labels), trees=1
    )
    pages_df = make_df(
        spark, "url string, features string, VERDICT string", [(None, "mine", "old")]
    )
    assert collect_sorted(
        url_filter.classify_urls(pages_df, (), model), "features", "verdict"
    ) == [("mine", verdict)]
