"""Exact corpus token statistics, computed from a histogram of document lengths in tokens.

The corpus is tokenized once and pre-aggregated on each partition to a count per length. Totals,
quantiles and context-limit statistics are derived from cumulative sums in descending length order.
Texts are counted in full. Only ``text`` is read, so other columns can contain anything.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backboard.llm.batches import with_arrow_columns
from backboard.llm.bpe import codec_for
from backboard.llm.frames import sanitized_text
from backboard.llm.vocabulary import Vocabulary
from backboard.operators.ordering import (
    descending_sort_key,
    sum_before,
    with_running_aggregates,
)
from backboard.session import stage


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, or 0 if the text is null or empty."""
    return with_arrow_columns(
        documents,
        sanitized_text(),
        "n_tokens long",
        lambda texts: [pc.list_value_length(codec_for(vocabulary).encode(texts))],
    )


def length_histogram(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct length ``n_tokens``. Duplicate rows are counted; empty input returns no rows.

    - ``n_documents``: documents of this length. ``longer_documents``, ``longer_tokens``: totals for longer ones.
    - ``cumulative_share``: fraction of documents of this length or shorter.
    - ``truncated_tokens``: tokens remaining if every document is truncated to this length.
    - ``total_documents``, ``total_tokens``: totals for the whole corpus.
    """
    length = F.col("n_tokens")
    count = F.col("n_documents")
    lengths = count_tokens(documents.select("text"), vocabulary)
    counts = stage(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents")))
    [totals] = counts.agg(F.sum(count), F.sum(length * count)).collect()
    total_documents, total_tokens = (F.lit(total).cast("long") for total in totals)
    cumulative = with_running_aggregates(
        counts,
        [],
        [descending_sort_key("n_tokens")],
        documents=sum_before(count),
        tokens=sum_before(length * count),
    )
    longer_documents = F.zeroifnull("documents")
    longer_tokens = F.zeroifnull("tokens")
    return cumulative.select(
        length,
        count,
        longer_documents.alias("longer_documents"),
        longer_tokens.alias("longer_tokens"),
        ((total_documents - longer_documents) / total_documents).alias(
            "cumulative_share"
        ),
        (total_tokens - longer_tokens + length * longer_documents).alias(
            "truncated_tokens"
        ),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the exact ``n_tokens`` quantile for each probability (``share``) in [0, 1]. Empty input returns no rows."""
    decimal_probabilities = F.array(
        *(F.lit(Decimal(str(p))).cast("decimal(13, 12)") for p in probabilities)
    )
    return (
        histogram.withColumn("share", F.explode(decimal_probabilities))
        .filter("total_documents - longer_documents >= share * total_documents")
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` per ``context_limit``. Empty input returns no rows.

    The shortest length above a limit has the largest suffix sums of all lengths above it, so ``max`` selects them.
    """
    limit = F.col("context_limit")
    length = F.col("n_tokens")
    count = F.col("n_documents")
    over_limit = (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            F.zeroifnull(
                F.max(F.when(length > limit, F.col("longer_documents") + count))
            ).alias("documents_cut"),
            F.zeroifnull(
                F.max(F.when(length > limit, F.col("longer_tokens") + length * count))
            ).alias("their_tokens"),
        )
    )
    tokens_lost = F.col("their_tokens") - limit * F.col("documents_cut")
    tokens_kept = F.col("total_tokens") - tokens_lost
    return over_limit.select(
        limit,
        "documents_cut",
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
