"""The bronze writer: consumes the topic and writes the shots of each closed run."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backboard import files, schemas
from backboard.clock import resolve_utc_now
from backboard.operators import messages
from backboard.operators.joins import skew_safe_join, not_matching
from backboard.operators.ledger import ERROR, SUCCESS
from backboard.schemas import LONG, RUN_KEY, STRING, schema
from backboard.session import materialize, run_concurrently
from backboard.sources.bronze import BronzeFolder
from backboard.sources.layout import Layout, layout_by_run
from backboard.sources.tables import BatchLog, Table
from backboard.sources.topic import Topic
from backboard.streaming.runner import run_stream

log = logging.getLogger(__name__)

# Possible actions for a run whose end-of-run marker never arrived.
RELEASED = "released"
ABANDONED = "abandoned"
WAITING = "waiting"

# Sentinel batch id for settlement writes; never used by a stream.
_SETTLEMENT_BATCH_ID = -1

_RUN_COUNTS_SCHEMA = schema(
    schemas.RUNS, shots_written=LONG, markers=LONG, shots_sent=LONG, marker_offset=LONG
)
_BUFFERED_SHOTS_SCHEMA = schema(schemas.MESSAGES, game_id=LONG, run_id=LONG)
_SETTLED_RUNS_SCHEMA = schema(schemas.RUNS, action=STRING)
_ARRIVAL_TIME_LAYOUT = Layout(
    "unix_seconds(received_at)", ("msg_offset",), span=30 * 24 * 3600
)


class LandingState:
    """Writer state stored outside bronze: run counts, buffered shots of open runs, and quarantined messages."""

    def __init__(
        self, bronze: BronzeFolder, state_path: str, landing_date: date | None = None
    ):
        if not state_path:
            raise ValueError("The bronze writer needs a folder for its state.")
        spark = bronze.spark
        self._bronze = bronze
        self._path = state_path
        self._landing_date = landing_date
        self._tallies = BatchLog(
            spark, f"{state_path}/tallies", _RUN_COUNTS_SCHEMA, layout_by_run()
        )
        self._held = BatchLog(
            spark, f"{state_path}/held", _BUFFERED_SHOTS_SCHEMA, layout_by_run()
        )
        self._quarantine = BatchLog(
            spark, f"{state_path}/quarantine", schemas.MESSAGES, _ARRIVAL_TIME_LAYOUT
        )
        self._settled = Table(
            spark, f"{state_path}/settled", _SETTLED_RUNS_SCHEMA, layout_by_run()
        )
        self.tables = [
            self._tallies,
            self._held,
            self._quarantine,
            self._settled,
            bronze.index,
        ]
        self.checkpoint = f"{state_path}/checkpoint"

    def prepare(self) -> None:
        """Index existing bronze files on first start, and resume any interrupted settlement on restart."""
        if not self._bronze.is_logged():
            self._bronze.adopt()
        if self._settled.exists():
            for table in self.tables:
                table.recover()
            self._carry_out_settlements()

    def manifest(self) -> DataFrame:
        """Return each run's received shot count and the expected count from its marker."""
        return messages.build_run_manifest(
            messages.merge_run_counts(self._tallies.entries())
        )

    def quarantined(self) -> DataFrame:
        """Return malformed messages and the shots of abandoned runs, with their offsets."""
        return self._quarantine.entries()

    def waiting(self) -> DataFrame:
        """Return the buffered shot messages of open runs."""
        return self._held.entries()

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Safe to retry, as the output depends only on this and earlier batches."""
        decoded = messages.decode_events(
            batch_df, keep=["msg_key", "msg_value", "received_at"]
        )
        routed = materialize(
            decoded.select(*schemas.MESSAGES.names, "route", *RUN_KEY, "shots_sent")
        )
        run_counts = materialize(messages.count_run_messages(routed))
        runs = run_counts.select(*RUN_KEY)
        has_history = self._tallies.exists()
        previous_counts = self._tallies.entries_before(batch_id, runs)
        settled_runs = (
            self._settled.read_matching(runs)
            if self._settled.exists()
            else self._settled.read()
        )

        manifest = messages.build_run_manifest(
            messages.merge_run_counts(previous_counts.unionByName(run_counts))
        )
        action = F.coalesce(
            "action", F.when(F.col("markers") > 0, RELEASED).otherwise(WAITING)
        )
        manifest = materialize(
            skew_safe_join(manifest, settled_runs, RUN_KEY, "left").withColumn(
                "action", action
            )
        )
        run_actions = (
            layout_by_run().locate(manifest.select(*_SETTLED_RUNS_SCHEMA.names)).keys
        )
        shots = skew_safe_join(
            routed.filter(F.col("route") == messages.ROUTE_SHOT), run_actions, RUN_KEY
        )
        newly_closed_runs = not_matching(
            _get_runs_with_marker(run_counts),
            _get_runs_with_marker(previous_counts).union(settled_runs.select(*RUN_KEY)),
        )
        released_shots = _filter_by_action(shots, RELEASED).unionByName(
            self._held.entries_before(batch_id, newly_closed_runs)
        )
        malformed_messages = routed.filter(F.col("route") == messages.ROUTE_BAD).select(
            *_BUFFERED_SHOTS_SCHEMA.names
        )
        released_runs = manifest.withColumn("lines", F.col("shots_written")).filter(
            f"action = '{RELEASED}' AND lines > 0"
        )

        run_concurrently(
            self._bronze.spark,
            [
                lambda: self._release(released_shots, released_runs, batch_id),
                lambda: self._held.put(batch_id, _filter_by_action(shots, WAITING)),
                lambda: self._tallies.put(batch_id, run_counts),
                lambda: self._quarantine.put(
                    batch_id,
                    malformed_messages.union(_filter_by_action(shots, ABANDONED)).drop(
                        *RUN_KEY
                    ),
                ),
                lambda: _log_counts(manifest, batch_id),
            ],
        )
        # Evict buffered shots only after they are written to bronze, where a retry of the batch will find them.
        if has_history:
            self._held.delete(newly_closed_runs)

    def settle(self, ledger: DataFrame) -> DataFrame:
        """Resolve open runs by ledger status. No batch may be running or incomplete; see :func:`settle_open_runs`."""
        status = F.col("status")
        action = (
            F.when(status == SUCCESS, RELEASED)
            .when(status == ERROR, ABANDONED)
            .otherwise(WAITING)
        )
        open_runs = (
            self.waiting().groupBy(*RUN_KEY).agg(F.count("*").alias("shots_received"))
        )
        run_actions = materialize(
            open_runs.join(ledger, RUN_KEY, "left").select(
                *RUN_KEY, status, action.alias("action"), "shots_received"
            )
        )
        self._settled.append(
            run_actions.filter(F.col("action") != WAITING).select(
                *_SETTLED_RUNS_SCHEMA.names
            )
        )
        self._carry_out_settlements()
        return run_actions

    def _carry_out_settlements(self) -> None:
        """Release or quarantine buffered shots of settled runs. Eviction comes last; earlier steps are idempotent."""
        pending_shots = materialize(
            skew_safe_join(self.waiting(), self._settled.read(), RUN_KEY)
        )
        if pending_shots.isEmpty():
            return
        released_shots = _filter_by_action(pending_shots, RELEASED)
        self._release(
            released_shots,
            released_shots.groupBy(*RUN_KEY).agg(F.count("*").alias("lines")),
            _SETTLEMENT_BATCH_ID,
        )
        self._quarantine.put(
            _SETTLEMENT_BATCH_ID,
            _filter_by_action(pending_shots, ABANDONED).drop(*RUN_KEY),
        )
        self._held.delete(pending_shots.select(*RUN_KEY).distinct())

    def _release(self, shots: DataFrame, runs: DataFrame, batch_id: int) -> None:
        """Write shots to bronze. The attempt is recorded first, so that a retry checks for data already written."""
        bronze = self._bronze
        attempt_path = f"{self._path}/attempts/{batch_id}"
        is_retry = files.exists(bronze.spark, attempt_path)
        landing_date = self._landing_date or resolve_utc_now(None).date()
        files.touch(bronze.spark, attempt_path)
        with bronze.changes.writing(runs) as logged_runs:
            write_shots = partial(bronze.write, shots, landing_date, batch_id, is_retry)
            run_concurrently(
                bronze.spark,
                [
                    write_shots,
                    partial(bronze.index.append, logged_runs.select(*RUN_KEY)),
                ],
            )


def _filter_by_action(shots: DataFrame, action: str) -> DataFrame:
    return shots.filter(F.col("action") == action).select(*_BUFFERED_SHOTS_SCHEMA.names)


def _get_runs_with_marker(run_counts: DataFrame) -> DataFrame:
    return run_counts.filter(F.col("markers") > 0).select(*RUN_KEY)


def _log_counts(manifest: DataFrame, batch_id: int) -> None:
    total_expected = F.sum(F.nullif("shots_sent", F.lit(messages.UNCOUNTED)))
    by_status = manifest.groupBy("status").agg(
        F.count("*"), total_expected, F.sum("shots_written")
    )
    for status, runs, expected, written in by_status.collect():
        log.info(
            "Batch %d: %d runs %s, with %s shots expected and %d seen.",
            batch_id,
            runs,
            status,
            expected,
            written,
        )


def land_bronze(
    topic: Topic,
    bronze: BronzeFolder,
    state_path: str,
    landing_date: date | None = None,
    every: str | None = None,
) -> LandingState:
    """Ingest new topic messages into bronze under ``landing_date``, which defaults to the current UTC date.

    A run is written once any of its markers arrives, regardless of the count it reports. Until then
    its shots are buffered, including across restarts; late-arriving shots are appended immediately.
    """
    state = LandingState(bronze, state_path, landing_date)
    state.prepare()
    run_stream(
        topic.subscribe(), state.handle_batch, state.checkpoint, state.tables, every
    )
    return state


def settle_open_runs(
    topic: Topic,
    bronze: BronzeFolder,
    state_path: str,
    ledger: DataFrame,
    landing_date: date | None = None,
) -> DataFrame:
    """Drain the topic, then resolve runs whose marker never arrived. Return each open run with its ``action``.

    Runs marked successful in the ledger are released to bronze, and failed runs are quarantined;
    their late-arriving shots are routed the same way. All other runs stay buffered, with no timeout.
    """
    return land_bronze(topic, bronze, state_path, landing_date).settle(ledger)
