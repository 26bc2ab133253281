"""Incremental loading: the cursor, the backlog and the ledger, which has one row per attempt to send a game."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backboard import schemas
from backboard.operators.joins import skew_safe_join
from backboard.operators.messages import ROUTE_MARKER
from backboard.operators.ordering import with_row_number
from backboard.operators.plays import PLAY_ORDER
from backboard.schemas import RUN_KEY

# Run statuses.
STARTED = "STARTED"
SUCCESS = "SUCCESS"
ERROR = "ERROR"
SKIPPED = "SKIPPED"

# Id of the state table row that stores the cursor.
CURSOR_ROW_ID = 1

# Numeric fields that must be non-null in every shot under strict validation.
STRICT_FIELDS = (
    "result",
    "x",
    "y",
    "period",
    "score_differential_after_shot",
    "score_differential_before_shot",
)


def stored_cursor(load_state: DataFrame) -> int:
    """Return the last processed game id from the state table, or 0 if none is stored."""
    [(cursor,)] = (
        load_state.filter(F.col("id") == CURSOR_ROW_ID)
        .agg(F.max("last_processed_game_id"))
        .collect()
    )
    return cursor or 0


def with_queue_position(games: DataFrame) -> DataFrame:
    """Add a 1-based ``queue_position``. Games are sent in ``game_id`` order."""
    return with_row_number(games, [], ["game_id"], "queue_position")


def get_pending_games(
    games: DataFrame, cursor: int, max_games: int | None = None
) -> DataFrame:
    """Return the games after the cursor with their ``queue_position``, limited to the first ``max_games`` if set."""
    queue = with_queue_position(
        games.filter(F.col("id") > cursor).select(F.col("id").alias("game_id"))
    )
    return (
        queue
        if max_games is None
        else queue.filter(F.col("queue_position") <= max_games)
    )


def get_backlog(
    games: DataFrame, shots: DataFrame, ledger: DataFrame, cursor: int
) -> DataFrame:
    """Return the pending games with counts of their shots and previous load attempts."""

    def count_per_game(df: DataFrame, output_col: str) -> DataFrame:
        return (
            df.filter(F.col("game_id") > cursor)
            .groupBy("game_id")
            .agg(F.count("*").alias(output_col))
        )

    return (
        get_pending_games(games, cursor)
        .join(count_per_game(shots, "shot_count"), "game_id", "left")
        .join(count_per_game(ledger, "earlier_attempts"), "game_id", "left")
        .fillna(0, ["shot_count", "earlier_attempts"])
    )


def build_ledger_rows(
    runs: DataFrame,
    status: str | Column,
    finished_at: datetime | Column | None = None,
    error_message: str | Column | None = None,
) -> DataFrame:
    """Build ledger rows for ``runs`` with the given status."""
    return runs.select(
        "run_id",
        "game_id",
        F.lit(status).alias("status"),
        F.lit(finished_at).cast("timestamp").alias("finished_at"),
        F.lit(error_message).cast("string").alias("error_message"),
    )


def settle(runs: DataFrame, finished_at: datetime | Column) -> DataFrame:
    """Build terminal ledger rows for ``runs``: ``ERROR`` if ``error_message`` is set, otherwise ``SUCCESS``."""
    error_message = F.col("error_message")
    return build_ledger_rows(
        runs,
        F.when(error_message.isNull(), SUCCESS).otherwise(ERROR),
        finished_at,
        error_message,
    )


def find_validation_errors(shots: DataFrame) -> DataFrame:
    """Return an error message for each game with a null in ``STRICT_FIELDS``, identifying its first invalid shot."""
    invalid_shots = shots.filter(
        " OR ".join(f"{name} IS NULL" for name in STRICT_FIELDS)
    )
    first_invalid_id = F.min_by("id", F.struct(*PLAY_ORDER))
    return invalid_shots.groupBy("game_id").agg(
        F.format_string("bad shot %s", first_invalid_id).alias("error_message")
    )


def infer_started_run_outcomes(
    ledger: DataFrame, decoded: DataFrame, now: datetime
) -> DataFrame:
    """Infer the terminal status of runs left in ``STARTED``. A run succeeded if its end marker reached the topic."""
    end_markers = (
        decoded.filter(F.col("route") == ROUTE_MARKER)
        .groupBy(*RUN_KEY)
        .agg(F.min_by("received_at", "msg_offset").alias("ended_at"))
    )
    started_runs = ledger.filter(F.col("status") == STARTED).join(
        end_markers, RUN_KEY, "left"
    )
    outcomes = started_runs.withColumn(
        "error_message", F.when(F.col("ended_at").isNull(), "no end marker")
    )
    return settle(outcomes, F.coalesce("ended_at", F.lit(now)))


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest ledger entry for each run. A terminal status takes precedence over ``STARTED``."""
    sort_key = F.struct(F.col("status") != STARTED, "finished_at", "status")
    latest_state = F.max_by(
        F.struct("game_id", "status", "finished_at", "error_message"), sort_key
    )
    return (
        entries.groupBy("run_id")
        .agg(latest_state.alias("state"))
        .select("run_id", "state.*")
        .to(schemas.LOAD_RUNS)
    )


def advance_cursor(ledger: DataFrame, cursor: int) -> DataFrame:
    """Return one row comparing the stored ``cursor`` with the highest cursor that skips no unsuccessful game."""
    games = (
        ledger.filter(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(F.bool_or(F.col("status") == SUCCESS).alias("done"))
    )
    game_id = F.col("game_id")
    is_done = F.col("done")
    blocking_id = F.col("blocking_game_id")
    return games.withColumn(
        "blocking_game_id", games.filter(~is_done).agg(F.min(game_id)).scalar()
    ).agg(
        F.zeroifnull(
            F.max(F.when(blocking_id.isNull() | (game_id < blocking_id), game_id))
        ).alias("derived_cursor"),
        F.lit(cursor).cast("long").alias("stored_cursor"),
        F.max(blocking_id).alias("blocking_game_id"),
        F.count_if(is_done).alias("games_done"),
        F.count_if(~is_done).alias("games_unfinished"),
        F.count_if(~is_done & (game_id <= cursor)).alias("games_passed_over"),
    )


def build_load_attempt_report(ledger: DataFrame) -> DataFrame:
    """Summarize each game's load history: attempts by status, attempts before the first success and the last error."""
    run_id, status = F.col("run_id"), F.col("status")
    attempts = ledger.filter(F.col("game_id").isNotNull())
    first_successes = (
        attempts.filter(status == SUCCESS)
        .groupBy("game_id")
        .agg(
            F.min(run_id).alias("first_run"),
            F.min_by("finished_at", run_id).alias("first_at"),
        )
    )
    return (
        skew_safe_join(attempts, first_successes, ["game_id"], "left")
        .groupBy("game_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(status == SUCCESS).alias("successes"),
            F.count_if(status == ERROR).alias("errors"),
            F.count_if(status == STARTED).alias("still_started"),
            F.max("first_run").alias("first_success_run_id"),
            F.max("first_at").alias("first_success_at"),
            F.sum((run_id < F.col("first_run")).cast("long")).alias(
                "attempts_before_success"
            ),
            F.max_by(status, run_id).alias("last_status"),
            F.max_by("error_message", F.when(status == ERROR, run_id)).alias(
                "last_error"
            ),
        )
    )
