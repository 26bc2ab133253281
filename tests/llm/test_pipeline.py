"""Integration tests for the five-stage corpus pipeline. All PII is synthetic."""

import random

import corpus_pipeline
from backboard.llm.queries import read_table
from backboard.session import stage
from tests.llm.corpus import PASSAGE, generate_text, write_tables


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(
    spark, tmp_path, encode
):
    rng = random.Random(0)
    clean_docs = {
        doc_id: (generate_text(rng, lang, 80), lang)
        for doc_id, lang in enumerate(["en", "fi"] * 8)
    }
    pii_doc_body = generate_text(rng, "en", 80)
    dirty_docs = {
        20: ("1234 ... 5678", "en"),
        21: (None, "en"),
        22: clean_docs[0],
        23: (clean_docs[2][0].upper().replace(" ", "\n"), "en"),
        24: (f"{generate_text(rng, 'en', 80)} {PASSAGE}", "en"),
        25: (f"{pii_doc_body} jane [at] example [dot] com", "en"),
    }
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, (text, lang) in (clean_docs | dirty_docs).items()
    ]
    corpus_dir = write_tables(
        tmp_path, {"documents": rows, "benchmark": [(1, PASSAGE)]}
    )

    documents_df, removed_ids = read_table(spark, corpus_dir, "documents"), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_df, documents_df = documents_df, stage(
            transform(spark, documents_df, corpus_dir)
        )
        assert documents_df.dtypes == input_df.dtypes
        removed_ids.append(
            {row.doc_id for row in input_df.collect()}
            - {row.doc_id for row in documents_df.collect()}
        )
    assert removed_ids == [{20, 21}, {22, 23}, {24}, set()]

    expected_texts = {doc_id: text for doc_id, (text, _) in clean_docs.items()} | {
        25: f"{pii_doc_body} <EMAIL>"
    }
    encoded_rows = corpus_pipeline.STAGES[-1][1](
        spark, documents_df, corpus_dir
    ).collect()
    assert {row.doc_id: (row.text, row.n_chars, row.ids) for row in encoded_rows} == {
        doc_id: (text, len(text), encode(text))
        for doc_id, text in expected_texts.items()
    }


def test_output_is_deduplicated_and_round_trips_through_tokenizer(
    spark, corpus, empty_corpus
):
    result = corpus_pipeline.run(spark, corpus).select("text", "round_trip").collect()
    assert bool(result) == (corpus != empty_corpus)
    assert len({row.text for row in result}) == len(result)
    assert all(
        row.round_trip and PASSAGE not in row.text and "@" not in row.text
        for row in result
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, odd_corpus):
    documents_df = read_table(spark, odd_corpus, "documents")
    rows_by_stage = {
        name: transform(spark, documents_df, odd_corpus).collect()
        for name, transform in corpus_pipeline.STAGES[1:]
    }
    assert all(
        row["a.b"] == row["row"] == row["key"] == "extra"
        for rows in rows_by_stage.values()
        for row in rows
    )
    assert [documents_df.count() - len(rows) for rows in rows_by_stage.values()] == [
        11,
        4,
        0,
        0,
    ]
