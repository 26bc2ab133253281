"""Sender job: publish pending games to the topic and update the ledger and cursor."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backboard.clock import resolve_utc_now
from backboard.operators import ledger as entries
from backboard.operators.messages import decode_events, build_outgoing_events
from backboard.session import materialize, stage
from backboard.sources.database import Source, scan_source_shots
from backboard.sources.ledger import Ledger
from backboard.sources.topic import Topic

log = logging.getLogger(__name__)


class SendError(RuntimeError):
    """Raised when publishing fails. The runs are recorded as errors and the cursor is not advanced."""


@dataclass(frozen=True)
class SendReport:
    """Summary of one sender invocation."""

    games_sent: int
    games_refused: int
    cursor: int


def publish_pending_games(
    source: Source,
    ledger: Ledger,
    topic: Topic,
    now: datetime | None = None,
    max_games: int | None = None,
    strict: bool = False,
) -> SendReport:
    """Publish each game after the cursor as a new run, optionally limited to the first ``max_games``.

    Delivery is at-least-once: runs are recorded as started before publishing and the cursor advances
    last, so an interruption can repeat a game but never skip one. If no games are pending, one
    skipped run is recorded.

    By default, missing numeric values are published as nulls and handled in silver. With ``strict``,
    games that contain any are rejected. The other games are still published, but the cursor stays
    below the first rejected game. Later calls retry rejected games and skip delivered ones.
    """
    if max_games is not None and max_games < 1:
        raise ValueError("max_games must be at least 1.")
    cursor = ledger.cursor()
    queue = entries.get_pending_games(
        _exclude_sent_ahead(source, ledger), cursor, max_games
    )
    outcomes = _process_queue(queue, source, ledger, topic, now, strict)
    report = (
        SendReport(0, 0, cursor)
        if outcomes is None
        else _build_send_report(outcomes, source, ledger, cursor)
    )
    if report.cursor != cursor:
        ledger.move_cursor(report.cursor)
    log.info("%s", report)
    return report


def resend_games(
    games: DataFrame,
    source: Source,
    ledger: Ledger,
    topic: Topic,
    now: datetime | None = None,
) -> int:
    """Republish the games in ``games.game_id`` as new runs, e.g. after a correction. Returns the number published.

    Games that are missing from the source or still pending after the cursor are skipped.
    """
    processed_games = source.games.filter(F.col("id") <= ledger.cursor()).select(
        F.col("id").alias("game_id")
    )
    queue = entries.with_queue_position(
        materialize(processed_games.join(games, "game_id", "left_semi"))
    )
    outcomes = _process_queue(queue, source, ledger, topic, now, strict=False)
    return 0 if outcomes is None else outcomes.count()


def _exclude_sent_ahead(source: Source, ledger: Ledger) -> DataFrame:
    return source.games.join(ledger.sent_ahead.read(), "id", "left_anti")


def _process_queue(
    queue: DataFrame,
    source: Source,
    ledger: Ledger,
    topic: Topic,
    now: datetime | None,
    strict: bool,
) -> DataFrame | None:
    """Start, publish and finalize one run per queued game. Returns their outcomes, or None if the queue is empty."""
    last_run_id = ledger.last_run_id()
    runs = stage(
        queue.select("game_id", (F.col("queue_position") + last_run_id).alias("run_id"))
    )
    if runs.isEmpty():
        _log_skipped(ledger, last_run_id + 1)
        return None
    ledger.record(entries.build_ledger_rows(runs, entries.STARTED))
    try:
        outcomes = _publish_runs(source, runs, topic, now, strict)
    except Exception as error:
        ledger.record(
            entries.build_ledger_rows(
                runs, entries.ERROR, resolve_utc_now(now), str(error)
            )
        )
        raise SendError(
            f"Sending the runs above {last_run_id} failed: {error}"
        ) from error
    ledger.record(entries.settle(outcomes, resolve_utc_now(now)))
    return outcomes


def _log_skipped(ledger: Ledger, run_id: int) -> None:
    run = ledger.spark.range(run_id, run_id + 1).select(F.col("id").alias("run_id"))
    ledger.record(
        entries.build_ledger_rows(
            run.withColumn("game_id", F.lit(None).cast("long")), entries.SKIPPED
        )
    )


def _publish_runs(
    source: Source, runs: DataFrame, topic: Topic, now: datetime | None, strict: bool
) -> DataFrame:
    """Publish the valid runs and return all runs, with ``error_message`` set for rejected ones."""
    # Read the source once, so each marker's count matches its shots even under concurrent writes.
    shots = materialize(scan_source_shots(source, runs))
    if strict:
        outcomes = stage(
            runs.join(entries.find_validation_errors(shots), "game_id", "left")
        )
    else:
        outcomes = runs.withColumn("error_message", F.lit(None).cast("string"))
    topic.publish(
        build_outgoing_events(outcomes.filter(F.col("error_message").isNull()), shots),
        now,
    )
    return outcomes


def _build_send_report(
    outcomes: DataFrame, source: Source, ledger: Ledger, cursor: int
) -> SendReport:
    """Count the outcomes and compute the new cursor: the last delivered game with no undelivered game before it."""
    game_id = F.col("id")
    is_rejected = F.col("error_message").isNotNull()
    [(sent_count, rejected_count, new_cursor)] = outcomes.agg(
        F.count_if(~is_rejected), F.count_if(is_rejected), F.max("game_id")
    ).collect()
    delivered = outcomes.filter(~is_rejected).select(F.col("game_id").alias("id"))
    if rejected_count:
        ledger.sent_ahead.append(delivered)
    if ledger.sent_ahead.exists():
        pending = (
            _exclude_sent_ahead(source, ledger)
            .filter(game_id > cursor)
            .join(delivered, "id", "left_anti")
        )
        [(first_pending_id,)] = pending.agg(F.min(game_id)).collect()
        cursor_candidates = delivered.union(ledger.sent_ahead.read()).filter(
            F.lit(first_pending_id is None) | (game_id < first_pending_id)
        )
        [(new_cursor,)] = cursor_candidates.agg(
            F.greatest(F.max(game_id), F.lit(cursor))
        ).collect()
    return SendReport(sent_count, rejected_count, new_cursor)


def recover_started_runs(
    ledger: Ledger, topic: Topic, now: datetime | None = None
) -> DataFrame:
    """Finalize runs that a crashed sender left as started, based on the topic's events. Returns their new ledger rows."""
    decoded = decode_events(topic.read(), keep=["received_at"])
    outcomes = materialize(
        entries.infer_started_run_outcomes(ledger.read(), decoded, resolve_utc_now(now))
    )
    ledger.record(outcomes)
    return outcomes
