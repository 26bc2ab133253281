"""Streaming monitors for the topic. Each job maintains a table under ``path`` and returns it once the topic is drained."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backboard.operators import messages
from backboard.operators.joins import skew_safe_join
from backboard.operators.messages import (
    ROUTE_BAD,
    ROUTE_IGNORED,
    ROUTE_MARKER,
    ROUTE_SHOT,
    decode_events,
    filter_run_messages,
)
from backboard.schemas import RUN_KEY
from backboard.sources.layout import Layout, layout_by_run
from backboard.sources.tables import Table
from backboard.sources.topic import Topic
from backboard.streaming.runner import maintain_aggregate_table, run_stream

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_HOUR = 3600

_ROUTE_COUNTS = {
    "shots": ROUTE_SHOT,
    "markers": ROUTE_MARKER,
    "ignored": ROUTE_IGNORED,
    "bad": ROUTE_BAD,
}


def stream_run_manifest(topic: Topic, path: str, every: str | None = None) -> Table:
    """Track received versus expected shot counts per run. The state store holds four numbers per run."""
    manifest = messages.build_run_manifest(
        messages.count_run_messages(decode_events(topic.subscribe()))
    )
    table = Table(topic.spark, f"{path}/table", manifest.schema, layout_by_run())
    run_stream(
        manifest,
        lambda batch_df, _: table.upsert(batch_df, RUN_KEY),
        f"{path}/checkpoint",
        [table],
        every,
        "update",
    )
    return table


def stream_live_scoreboard(topic: Topic, path: str, every: str | None = None) -> Table:
    """Track each game's latest score in play order, using its latest run and without waiting for a marker.

    Event ids are aggregated into 64-bit bitmaps, which give an exact distinct count.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        scored_events = decode_events(batch_df).filter(
            F.col("event_id").isNotNull() & F.col("score_after_shot").isNotNull()
        )
        shot = F.struct(
            "period",
            "time",
            "event_id",
            "msg_offset",
            "score_after_shot",
            "score_diff_after",
        )
        return scored_events.groupBy(
            *RUN_KEY, F.shiftright("event_id", 6).alias("id_block")
        ).agg(
            F.expr("bit_or(shiftleft(1L, CAST(event_id & 63 AS INT))) AS ids"),
            F.max(shot).alias("last_shot"),
        )

    def finalize(summaries: DataFrame) -> DataFrame:
        last_shot = F.max("last_shot").alias("last_shot")
        blocks = summaries.groupBy(*RUN_KEY, "id_block").agg(
            F.bit_or("ids").alias("ids"), last_shot
        )
        runs = blocks.groupBy(*RUN_KEY).agg(
            F.sum(F.bit_count("ids")).alias("shots_seen"), last_shot
        )
        games = runs.groupBy("game_id").agg(
            F.max(F.struct("run_id", "shots_seen", "last_shot.*")).alias("board")
        )
        output_columns = (
            "run_id",
            "shots_seen",
            "event_id",
            "period",
            "time",
            "score_after_shot",
            "score_diff_after",
        )
        return games.select("game_id", *(f"board.{name}" for name in output_columns))

    return maintain_aggregate_table(
        topic.subscribe(),
        path,
        ["game_id"],
        layout_by_run(),
        aggregate_batch,
        finalize,
        every,
    )


def stream_ingest_windows(topic: Topic, path: str, every: str | None = None) -> Table:
    """Aggregate traffic by UTC hour of arrival: message counts by route, payload bytes and exact active run count."""
    hour_micros = _SECONDS_PER_HOUR * _MICROS_PER_SECOND
    window_start = F.expr(
        f"timestamp_micros(unix_micros(received_at) - pmod(unix_micros(received_at), {hour_micros}))"
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            decode_events(batch_df, keep=["msg_value", "received_at"])
            .groupBy(window_start.alias("window_start"), "run_id")
            .agg(
                F.count("*").alias("messages"),
                *(
                    F.count_if(F.col("route") == route).alias(name)
                    for name, route in _ROUTE_COUNTS.items()
                ),
                F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("payload_bytes"),
            )
        )

    def finalize(summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("window_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("messages", *_ROUTE_COUNTS, "payload_bytes")
            ),
            F.count_distinct("run_id").alias("active_runs"),
        )

    weekly_layout = Layout(
        "unix_seconds(window_start)", ("window_start",), span=7 * 24 * _SECONDS_PER_HOUR
    )
    return maintain_aggregate_table(
        topic.subscribe(),
        path,
        ["window_start"],
        weekly_layout,
        aggregate_batch,
        finalize,
        every,
    )


def stream_late_shots(topic: Topic, path: str, every: str | None = None) -> Table:
    """Track shots that arrive after their run's first marker, with their delay. Late shots force a run rebuild.

    A stream-stream join is unsuitable because it cannot retract a row when an earlier marker is read out of order.
    """
    is_marker = F.col("route") == ROUTE_MARKER

    def extract_arrivals(batch_df: DataFrame) -> DataFrame:
        return filter_run_messages(
            decode_events(batch_df, keep=["received_at"])
        ).select(
            "msg_offset",
            *RUN_KEY,
            "event_id",
            "route",
            F.unix_micros("received_at").alias("micros"),
        )

    def find_late_shots(arrivals: DataFrame) -> DataFrame:
        first_markers = (
            arrivals.filter(is_marker)
            .groupBy(*RUN_KEY)
            .agg(
                F.min("msg_offset").alias("marker_offset"),
                F.min_by("micros", "msg_offset").alias("marker_micros"),
            )
        )
        late_shots = skew_safe_join(
            arrivals.filter(~is_marker), first_markers, RUN_KEY
        ).filter("msg_offset > marker_offset")
        delay = F.expr("micros - marker_micros AS delay_micros")
        return late_shots.select(
            "msg_offset", *RUN_KEY, "event_id", "marker_offset", delay
        )

    layout = layout_by_run("msg_offset", per_shot=True)
    return maintain_aggregate_table(
        topic.subscribe(),
        path,
        RUN_KEY,
        layout,
        extract_arrivals,
        find_late_shots,
        every,
        waits_for=is_marker,
    )


def stream_stalled_runs(
    topic: Topic, path: str, gap_seconds: int = 60, every: str | None = None
) -> Table:
    """Sessionize each run on gaps longer than ``gap_seconds``, flagging sessions as stalled until a marker arrives.

    Messages are pre-aggregated into time buckets (ticks) of ``gap_seconds``. A bucket cannot span two
    sessions, so the window functions process one row per bucket regardless of message volume.
    """
    gap_micros = gap_seconds * _MICROS_PER_SECOND
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("shots").alias("shots"),
        F.sum("markers").alias("markers"),
    ]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        message_stats = filter_run_messages(
            decode_events(batch_df, keep=["received_at"])
        ).selectExpr(
            *RUN_KEY,
            f"unix_micros(received_at) - pmod(unix_micros(received_at), {gap_micros}) AS tick",
            "received_at AS first_at",
            "received_at AS last_at",
            f"CAST(route = '{ROUTE_SHOT}' AS BIGINT) AS shots",
            f"CAST(route = '{ROUTE_MARKER}' AS BIGINT) AS markers",
        )
        return message_stats.groupBy(*RUN_KEY, "tick").agg(*agg_exprs)

    def finalize(summaries: DataFrame) -> DataFrame:
        run_window = Window.partitionBy(*RUN_KEY).orderBy("first_at")
        idle_micros = F.unix_micros("first_at") - F.unix_micros(
            F.lag("last_at").over(run_window)
        )
        buckets = (
            summaries.groupBy(*RUN_KEY, "tick")
            .agg(*agg_exprs)
            .withColumn("opens_session", idle_micros > gap_micros)
        )
        sessions = buckets.withColumn(
            "session", F.count_if("opens_session").over(run_window)
        ).groupBy(*RUN_KEY, "session")
        return (
            sessions.agg(*agg_exprs)
            .withColumn("stalled", F.sum("markers").over(run_window) == 0)
            .drop("session")
        )

    return maintain_aggregate_table(
        topic.subscribe(),
        path,
        RUN_KEY,
        layout_by_run("first_at"),
        aggregate_batch,
        finalize,
        every,
    )
