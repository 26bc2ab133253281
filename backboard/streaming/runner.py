"""Run streaming queries that write to persistent tables.

Shots can arrive days after their marker and must still be counted, so these jobs use no watermark.
To avoid unbounded growth of Spark's state store, each job writes small per-batch summaries
to an on-disk log and looks up only the keys affected by a new batch.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from backboard.plans.compaction import compact_table
from backboard.session import materialize, empty_dataframe, run_concurrently
from backboard.sources.layout import Layout
from backboard.sources.tables import BatchLog, Table

BATCHES_PER_COMPACTION = 32


def should_compact(batch_id: int) -> bool:
    """Return whether small files should be compacted after this batch."""
    return (batch_id + 1) % BATCHES_PER_COMPACTION == 0


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    tables: Sequence[Table],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch until drained, or until stopped if the trigger interval ``every`` is set.

    The checkpoint is committed only after a batch is processed, so the last batch may be replayed
    and the handler must be idempotent. The output ``tables`` are compacted periodically so that
    lookups open few files regardless of the number of batches.
    """

    def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        if should_compact(batch_id):
            run_concurrently(
                stream_df.sparkSession,
                [partial(compact_table, table) for table in tables],
            )

    for table in tables:
        table.recover()
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).foreachBatch(process_and_compact).start()


def run_stream(*arguments) -> None:
    """Call :func:`start_stream` and block until the query terminates."""
    start_stream(*arguments).awaitTermination()


def maintain_aggregate_table(
    stream_df: DataFrame,
    path: str,
    keys: Sequence[str],
    layout: Layout,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    finalize: Callable[[DataFrame], DataFrame],
    every: str | None = None,
    waits_for: Column | None = None,
) -> Table:
    """Incrementally maintain ``<path>/table`` as the result of ``finalize`` over all batch summaries.

    ``aggregate_batch`` summarizes one micro-batch. ``finalize`` must handle each ``keys`` group
    independently, as only the keys in the new batch are recomputed. If a key has no output until one of
    its summaries matches a predicate, pass that as ``waits_for`` to skip loading its history until then.
    """
    spark = stream_df.sparkSession
    empty_summaries = aggregate_batch(empty_dataframe(spark, stream_df.schema))
    summary_log = BatchLog(spark, f"{path}/summaries", empty_summaries.schema, layout)
    table = Table(spark, f"{path}/table", finalize(empty_summaries).schema, layout)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_summaries = materialize(aggregate_batch(batch_df))
        affected_keys = new_summaries.select(*keys).distinct()
        if summary_log.exists():
            if waits_for is not None:
                history = summary_log.entries_before(
                    batch_id, affected_keys
                ).unionByName(new_summaries)
                affected_keys = materialize(
                    history.filter(waits_for).select(*keys).distinct()
                )
            affected_keys = layout.locate(affected_keys)
        updates = finalize(
            summary_log.entries_before(batch_id, affected_keys).unionByName(
                new_summaries
            )
        )
        run_concurrently(
            spark,
            [
                lambda: summary_log.put(batch_id, new_summaries),
                lambda: table.replace(affected_keys, updates),
            ],
        )

    run_stream(
        stream_df, process_batch, f"{path}/checkpoint", [summary_log, table], every
    )
    return table
