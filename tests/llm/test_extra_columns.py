"""Tests that extra columns with duplicate names, as a join can produce, are preserved. The email address is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from backboard.llm import (
    bpe,
    decontamination,
    language_id,
    pii,
    sharding,
    simhash,
    token_counts,
    url_filter,
)
from tests.helpers import make_df

EXTRA_COLUMNS = [("note", 1), ("note", 2), ("Note", 3), ("a.`b", 4)]


@pytest.fixture
def documents(spark):
    rows = [
        (1, "a short item for jo@example.com", "en", "http://a.org/", 31),
        (2, "clean words", "en", None, 11),
    ]
    df = make_df(
        spark,
        "doc_id long, text string, lang string, url string, size long",
        [*rows, rows[1]],
    )
    return df.select("*", *(F.lit(value).alias(name) for name, value in EXTRA_COLUMNS))


def assert_extra_columns_preserved(result):
    extra_names = {name for name, _ in EXTRA_COLUMNS}
    rows = result.collect()
    assert rows
    for row in rows:
        assert [
            (name, value)
            for name, value in zip(result.columns, row)
            if name in extra_names
        ] == EXTRA_COLUMNS


def test_operators_preserve_columns_with_duplicate_names(spark, documents, vocabulary):
    benchmark = make_df(spark, "item_id long, text string", [(1, "short item")])
    language_model = language_id.train_language_model(documents, steps=2)
    url_model = url_filter.train_url_model(
        documents.withColumn("blocked", F.lit(True)), trees=1
    )
    for result in (
        pii.find_personal_data(documents),
        simhash.with_fingerprints(documents),
        bpe.decode_ids(
            bpe.encode_texts(documents, vocabulary, offsets=True), vocabulary
        ),
        token_counts.count_tokens(documents, vocabulary),
        language_id.identify_languages(documents, language_model),
        language_id.language_spans(documents, language_model),
        decontamination.remove_contaminated_spans(documents, benchmark),
        url_filter.classify_urls(documents, (), url_model),
        sharding.assign_balanced_shards(
            documents, sharding.build_group_edges(documents, "lang"), 2, rounds=0
        ),
    ):
        assert_extra_columns_preserved(result)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_preserve_columns_with_duplicate_names(
    spark, documents, odd_corpus, name
):
    assert_extra_columns_preserved(
        dict(corpus_pipeline.STAGES)[name](spark, documents, odd_corpus)
    )
