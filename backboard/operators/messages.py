"""Message encoding and decoding. A run is zero or more ``SHOT`` messages and one ``RUN_END`` marker, keyed by run id."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backboard import schemas
from backboard.functions.json_lines import with_json_object
from backboard.operators.joins import skew_safe_join, matching
from backboard.operators.ordering import (
    count_before,
    sum_before,
    with_running_aggregates,
)
from backboard.operators.plays import with_play_order
from backboard.schemas import LONG, RUN_KEY, schema
from backboard.session import materialize, get_shuffle_partitions, stage

# Message types and their JSON keys, in serialization order.
SHOT = "SHOT"
RUN_END = "RUN_END"
SHOT_KEYS = (
    "type",
    "event_id",
    "run_id",
    "game_id",
    "player_id",
    "result",
    "x",
    "y",
    "shot_type",
    "period",
    "time",
    "score_after_shot",
    "score_diff_before",
    "score_diff_after",
    "emitted_at",
)
MARKER_KEYS = ("type", "run_id", "game_id", "shots_sent", "emitted_at")

# Maps source column names to message field names, where they differ.
MESSAGE_FIELD_NAMES = {
    "id": "event_id",
    "score_differential_before_shot": "score_diff_before",
    "score_differential_after_shot": "score_diff_after",
}

ROUTE_SHOT = "shot"
ROUTE_MARKER = "marker"
ROUTE_IGNORED = "ignored"
ROUTE_BAD = "bad"

# Sentinel value for a marker with no shots_sent count.
UNCOUNTED = -1

# Target number of runs and shots per grid cell in the salted join of a game's runs to its shots.
RUNS_PER_CELL = 128
SHOTS_PER_CELL = 4096


class MixedRunsError(RuntimeError):
    """Raised when a message arrives while another run is still open."""


@dataclass(frozen=True)
class OutgoingEvents:
    """Typed events to publish. ``seq`` numbers them within a run and ``position`` across all ``count`` events."""

    shots: DataFrame
    markers: DataFrame
    count: int


def build_run_end_markers(runs: DataFrame, shots: DataFrame) -> DataFrame:
    """Build one ``RUN_END`` marker per run with its game's shot count, which may be 0."""
    shot_counts = shots.groupBy("game_id").agg(F.count("*").alias("shots_sent"))
    return skew_safe_join(runs, shot_counts, ["game_id"], "left").select(
        F.lit(RUN_END).alias("type"),
        "run_id",
        "game_id",
        F.zeroifnull("shots_sent").alias("shots_sent"),
    )


def run_events(runs: DataFrame, shots: DataFrame) -> DataFrame:
    """Return each run's events as typed rows: its game's shots and its end marker.

    A game may be skewed in runs, shots or both, so the join is salted on a grid. Runs are hashed
    to grid rows and shots to grid columns, and each side is replicated along the other axis.
    """
    markers = stage(build_run_end_markers(runs, shots))
    grid_sizes = markers.groupBy("game_id").agg(
        F.ceil(F.count("*") / RUNS_PER_CELL).alias("_rows"),
        F.ceil(F.max("shots_sent") / SHOTS_PER_CELL).alias("_columns"),
    )
    join_keys = ["game_id", "_row", "_column"]

    def salt_and_replicate(
        df: DataFrame, hash_key: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        with_grid_size = skew_safe_join(
            df, grid_sizes.filter("_columns > 0"), ["game_id"]
        )
        salted = with_grid_size.withColumn(
            salt_axis, F.pmod(F.xxhash64(hash_key), f"{salt_axis}s")
        )
        replicated = salted.withColumn(
            replica_axis, F.explode(F.expr(f"sequence(0, {replica_axis}s - 1)"))
        ).drop("_rows", "_columns")
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        )

    salted_runs = salt_and_replicate(
        markers.select(*RUN_KEY).dropna(subset="game_id"), "run_id", "_row", "_column"
    )
    shot_events = salt_and_replicate(
        _to_events(shots), "event_id", "_column", "_row"
    ).join(salted_runs.hint("shuffle_hash"), join_keys)
    return shot_events.drop("_row", "_column").unionByName(
        markers, allowMissingColumns=True
    )


def build_outgoing_events(runs: DataFrame, shots: DataFrame) -> OutgoingEvents:
    """Build events numbered in publish order: by run, with each run's shots in play order and then its marker.

    Expects one run per game. Shots are numbered per game, and a running sum over the markers gives each run's offset.
    """
    markers = stage(
        build_run_end_markers(runs, shots).withColumn("seq", F.col("shots_sent") + 1)
    )
    [(event_count,)] = markers.agg(F.zeroifnull(F.sum("seq"))).collect()
    markers = with_running_aggregates(
        markers, [], ["run_id"], before=sum_before(F.col("seq"))
    )
    shot_events = skew_safe_join(
        _to_events(with_play_order(shots)),
        markers.select(*RUN_KEY, "before"),
        ["game_id"],
    )
    position = F.zeroifnull("before") + F.col("seq")
    return OutgoingEvents(
        *(
            events.withColumn("position", position).drop("before")
            for events in (shot_events, markers)
        ),
        event_count,
    )


def _to_events(shots: DataFrame) -> DataFrame:
    return shots.withColumnsRenamed(MESSAGE_FIELD_NAMES).withColumn("type", F.lit(SHOT))


def encode_events(events: DataFrame, emitted_at: datetime) -> DataFrame:
    """Add ``msg_key`` and the JSON ``msg_value`` to typed shots, markers or both. Null fields are serialized."""
    timestamped = events.withColumn(
        "emitted_at", F.lit(emitted_at.astimezone(timezone.utc).isoformat())
    )
    payloads = (
        F.when(
            F.col("type") == message_type,
            F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}),
        )
        for message_type, keys in ((SHOT, SHOT_KEYS), (RUN_END, MARKER_KEYS))
        if set(keys) <= set(timestamped.columns)
    )
    return timestamped.withColumns(
        {"msg_key": F.col("run_id").cast("string"), "msg_value": F.coalesce(*payloads)}
    )


def decode_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse messages and assign each a ``route``. Supports streaming; ``keep`` lists passthrough columns.

    * ``shot``: type ``SHOT`` or no type key. All event fields are populated.
    * ``marker``: type ``RUN_END``. Only marker fields are populated.
    * ``ignored``: any other type, including JSON null.
    * ``bad``: not exactly one single-line JSON object, or a shot or marker missing an integer run or game id.
    """
    value = F.col("msg_value")
    event = F.col("_event")
    route = F.col("route")
    single_line_value = F.when(~value.contains("\n") & ~value.contains("\r"), value)
    parsed = with_json_object(
        messages, "_event", single_line_value, schema(schemas.EVENT, shots_sent=LONG)
    )

    # Only the few messages without a type value are parsed again, to distinguish a missing key from a null.
    has_type_key = F.map_contains_key(F.from_json(value, "map<string, string>"), "type")
    message_type = F.coalesce(event["type"], F.when(~has_type_key, SHOT))
    routed = parsed.withColumn(
        "route",
        F.when(event.isNull(), ROUTE_BAD)
        .when(~message_type.isin(SHOT, RUN_END).eqNullSafe(True), ROUTE_IGNORED)
        .when(event["run_id"].isNull() | event["game_id"].isNull(), ROUTE_BAD)
        .when(event["type"] == RUN_END, ROUTE_MARKER)
        .otherwise(ROUTE_SHOT),
    )
    is_shot = route == ROUTE_SHOT
    is_marker = route == ROUTE_MARKER
    is_run_message = is_shot | is_marker
    return routed.select(
        "msg_offset",
        "route",
        *(
            F.when(
                is_run_message if name in MARKER_KEYS else is_shot, event[name]
            ).alias(name)
            for name in schemas.EVENT.names
        ),
        F.when(is_marker, F.coalesce(event["shots_sent"], F.lit(UNCOUNTED))).alias(
            "shots_sent"
        ),
        *keep,
    )


def filter_run_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that belong to a run: shots and markers."""
    return decoded.filter(F.col("route").isin(ROUTE_SHOT, ROUTE_MARKER))


def count_run_messages(decoded: DataFrame) -> DataFrame:
    """Count shots and markers per run, keeping the first marker's ``shots_sent`` and offset. Supports streaming."""
    is_marker = F.col("route") == ROUTE_MARKER
    marker_offset = F.when(is_marker, F.col("msg_offset"))
    return (
        filter_run_messages(decoded)
        .groupBy(*RUN_KEY)
        .agg(
            F.count_if(~is_marker).alias("shots_written"),
            F.count_if(is_marker).alias("markers"),
            F.min_by("shots_sent", marker_offset).alias("shots_sent"),
            F.min(marker_offset).alias("marker_offset"),
        )
    )


def merge_run_counts(run_counts: DataFrame) -> DataFrame:
    """Merge per-batch results of :func:`count_run_messages` into totals per run."""
    return run_counts.groupBy(*RUN_KEY).agg(
        F.sum("shots_written").alias("shots_written"),
        F.sum("markers").alias("markers"),
        F.min_by("shots_sent", "marker_offset").alias("shots_sent"),
        F.min("marker_offset").alias("marker_offset"),
    )


def build_run_manifest(run_counts: DataFrame) -> DataFrame:
    """Reconcile each run's counts into a status: ``OPEN``, ``UNCHECKED``, ``SHORT``, ``EXACT`` or ``OVER``."""
    written = F.col("shots_written")
    sent = F.col("shots_sent")
    status = (
        F.when(F.col("markers") == 0, "OPEN")
        .when(sent == UNCOUNTED, "UNCHECKED")
        .when(written < sent, "SHORT")
        .when(written == sent, "EXACT")
        .otherwise("OVER")
    )
    return run_counts.select(*RUN_KEY, written, "markers", sent, status.alias("status"))


def get_closed_run_shots(decoded: DataFrame) -> DataFrame:
    """Return the shots of runs that have an end marker, regardless of the marker's offset."""
    closed_runs = (
        decoded.filter(F.col("route") == ROUTE_MARKER).select(*RUN_KEY).distinct()
    )
    return matching(decoded.filter(F.col("route") == ROUTE_SHOT), closed_runs)


def find_interleaved_messages(decoded: DataFrame, strict: bool = False) -> DataFrame:
    """Return messages that arrived while a different run was open.

    The topic is split into segments after each marker, and a segment's first message determines its
    expected run. With ``strict``, the first violation raises :class:`MixedRunsError`.
    """
    run_messages = materialize(
        filter_run_messages(decoded).select("msg_offset", "route", "run_id")
    )
    segmented = with_running_aggregates(
        run_messages,
        [],
        ["msg_offset"],
        stretch=count_before(F.col("route") == ROUTE_MARKER),
    )
    expected_runs = segmented.groupBy("stretch").agg(
        F.min_by("run_id", "msg_offset").alias("expected_run_id"),
        F.min("msg_offset").alias("stretch_offset"),
    )
    violations = (
        skew_safe_join(segmented, expected_runs, ["stretch"])
        .filter("run_id != expected_run_id")
        .drop("stretch")
    )
    if strict and (first := violations.orderBy("msg_offset").first()):
        raise MixedRunsError(
            f"Message {first.msg_offset} of run {first.run_id} arrived while run {first.expected_run_id} was open."
        )
    return violations
