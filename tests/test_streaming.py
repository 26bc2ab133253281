"""Tests that streaming results match batch results regardless of batching, input order, restarts and replays."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from backboard import schemas
from backboard.plans.silver import load_landed_runs
from backboard.queries import live
from backboard.queries.definitions import definition
from backboard.sources.database import export_path
from backboard.sources.lake import Lake
from backboard.sources.tables import Table
from backboard.sources.topic import FolderTopic, stream_parquet
from backboard.streaming import landing, layers, monitors, runner
from backboard.streaming.landing import land_bronze
from tests.helpers import (
    NOW,
    assert_same_rows,
    connect_duckdb,
    event,
    make_df,
    marker_json,
    make_message_rows,
    shot_json,
    collect_sorted,
)


def run_landing(lake):
    land_bronze(lake.topic, lake.bronze, lake.landing_state, NOW.date())
    return lake.bronze.landed()


def run_silver(lake):
    events = stream_parquet(lake.spark, lake.topic.path, schemas.LANDED_EVENTS)
    layers.stream_silver_shots(events, lake.silver, f"{lake.root}/job", NOW)
    return lake.silver.read()


def make_view_runner(job, *args):
    return lambda lake: job(lake.topic, f"{lake.root}/job", *args).read()


JOBS = {
    "land_bronze_stream": run_landing,
    "stream_silver_shots": run_silver,
    "stream_gold_upsert": make_view_runner(layers.stream_gold_upsert, NOW),
    "stream_run_manifest": make_view_runner(monitors.stream_run_manifest),
    "stream_live_scoreboard": make_view_runner(monitors.stream_live_scoreboard),
    "stream_ingest_windows": make_view_runner(monitors.stream_ingest_windows),
    "stream_late_shots": make_view_runner(monitors.stream_late_shots),
    "stream_stalled_runs": make_view_runner(monitors.stream_stalled_runs),
}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def fail_before_checkpoint(patch):
    """Fail the next micro-batch after its writes complete, so that it is replayed on restart."""
    original_run_stream = runner.run_stream

    def failing_run_stream(stream, handle_batch, *args):
        def handle_batch_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        original_run_stream(stream, handle_batch_then_fail, *args)

    for module in (runner, landing, layers, monitors):
        patch.setattr(module, "run_stream", failing_run_stream)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_stream_matches_batch_after_restarts_replay_and_compaction(
    lake, awkward_dir, monkeypatch, name
):
    input_table = pq.read_table(
        export_path(
            awkward_dir,
            "shot_events" if name == "stream_silver_shots" else "shot_messages",
        )
    )
    shuffled_indices = random.Random(name).sample(
        range(input_table.num_rows), input_table.num_rows
    )
    Path(lake.topic.path).mkdir()
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    for part in range(3):
        pq.write_table(
            input_table.take(shuffled_indices[part::3]),
            f"{lake.topic.path}/{part}.parquet",
        )
        # Backdate the last file's modification time by a month to simulate a restored file.
        os.utime(
            f"{lake.topic.path}/{part}.parquet",
            (0, time.time() - (part == 2) * 30 * 24 * 3600),
        )
        if part == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped on purpose"
            ):
                fail_before_checkpoint(patch)
                JOBS[name](lake)
        else:
            result = JOBS[name](lake)
    assert_same_rows(
        result, connect_duckdb(awkward_dir).sql(definition(name)).to_arrow_table()
    )


def test_silver_is_rewritten_only_when_duplicate_takes_precedence(spark, lake):
    def ingest(*events):
        make_df(spark, schemas.LANDED_EVENTS, events).write.mode("append").parquet(
            lake.topic.path
        )
        silver = run_silver(lake)
        return collect_sorted(silver, "event_id", "emitted_at"), set(
            silver.inputFiles()
        )

    _, files_before = ingest(event(1, emitted_at="b"), event(2, x=None))
    rows, files_after = ingest(
        event(1, emitted_at="b"), event(1, emitted_at="c"), event(2)
    )
    assert rows == [(1, "b"), (2, None)] and files_before < files_after
    rows, _ = ingest(event(1, emitted_at="a"), event(2, emitted_at="a", x=None))
    assert rows == [(1, "a"), (2, None)]


def test_topic_path_with_glob_characters_is_read_literally(spark, tmp_path):
    topic, other_topic = (
        FolderTopic(spark, f"{tmp_path}/season[1]/{name}")
        for name in ("east,west", "east")
    )
    topic.send(make_df(spark, schemas.MESSAGES, make_message_rows(["own"])))
    other_topic.send(make_df(spark, schemas.MESSAGES, make_message_rows(["other"])))
    streamed_rows = []

    def collect_batch(batch_df, _):
        streamed_rows.extend(collect_sorted(batch_df, "msg_value"))

    runner.run_stream(topic.subscribe(), collect_batch, f"{tmp_path}/checkpoint", [])
    assert streamed_rows == collect_sorted(topic.read(), "msg_value") == [("own",)]


def publish_and_land(lake, payloads, landing_date=NOW.date()):
    first_offset = lake.topic.reserve(len(payloads)) + 1
    lake.topic.send(
        make_df(lake.spark, schemas.MESSAGES, make_message_rows(payloads, first_offset))
    )
    return land_bronze(lake.topic, lake.bronze, lake.landing_state, landing_date)


def test_run_is_buffered_until_marker_and_late_shots_are_appended(lake):
    # "ping" is an arbitrary malformed message.
    state = publish_and_land(
        lake, [shot_json(1), "ping", shot_json(1), marker_json(2, 18, shots_sent=0)]
    )
    assert lake.bronze.landed().isEmpty()
    assert collect_sorted(state.manifest()) == [
        (1, 17, 2, 0, None, "OPEN"),
        (2, 18, 0, 1, 0, "EXACT"),
    ]
    assert collect_sorted(state.quarantined(), "msg_offset", "msg_value") == [
        (2, "ping")
    ]

    assert state.waiting().count() == 2
    assert collect_sorted(
        publish_and_land(lake, [marker_json(shots_sent=3)]).manifest(), "status"
    ) == [("EXACT",), ("SHORT",)]
    assert state.waiting().isEmpty()
    publish_and_land(lake, [shot_json(2)], date(2024, 2, 3))
    assert collect_sorted(lake.bronze.landed(), "date", "line_text") == [
        *[(date(2024, 2, 1), shot_json(1))] * 2,
        (date(2024, 2, 3), shot_json(2)),
    ]
    [file] = Path(lake.bronze.path, "game_id=1/run_id=17/date=2024-02-03").glob(
        "shots-*"
    )
    assert file.read_text() == shot_json(2) + "\n"


def test_partially_written_batch_completes_when_retried_on_later_date(
    lake, monkeypatch
):
    original_write = lake.bronze.write

    def write_partial_then_fail(shots, *args):
        original_write(shots.filter("msg_offset = 1"), *args)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(lake.bronze, "write", write_partial_then_fail)
        publish_and_land(
            lake, [shot_json(1), shot_json(1), shot_json(2), marker_json()]
        )
    land_bronze(lake.topic, lake.bronze, lake.landing_state, date(2024, 2, 2))
    assert collect_sorted(lake.bronze.landed(), "line_text") == sorted(
        (shot_json(event_id),) for event_id in (1, 1, 2)
    )


def test_settle_open_runs_recovers_from_failure_and_routes_late_messages_by_run(
    spark, lake, monkeypatch
):
    ledger = make_df(
        spark,
        schemas.LOAD_RUNS,
        [(1, 1, "SUCCESS", None, None), (2, 1, "ERROR", None, None)],
    )
    publish_and_land(
        lake,
        [
            shot_json(1, run_id=1),
            shot_json(1, run_id=1),
            shot_json(2, run_id=2),
            shot_json(3, run_id=3),
        ],
    )

    def settle_runs():
        return landing.settle_open_runs(
            lake.topic, lake.bronze, lake.landing_state, ledger, NOW.date()
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "delete", lambda *_: 1 / 0)
        settle_runs()
    markers = [marker_json(run_id=run_id) for run_id in (1, 2)]
    state = publish_and_land(
        lake, [shot_json(4, run_id=1), shot_json(5, run_id=2), *markers]
    )
    assert collect_sorted(settle_runs()) == [(1, 3, None, "waiting", 1)]
    assert collect_sorted(lake.bronze.landed(), "line_text") == [
        (shot_json(event_id, run_id=1),) for event_id in (1, 1, 4)
    ]
    assert (
        collect_sorted(state.quarantined(), "msg_offset"),
        collect_sorted(state.waiting(), "msg_offset"),
    ) == ([(3,), (6,)], [(4,)])
    load_landed_runs(lake.bronze, lake.silver, NOW)
    assert collect_sorted(lake.silver.read(), "run_id", "event_id") == [(1, 1), (1, 4)]


def test_continuous_flow_records_timestamp_per_stage(spark, data_dir):
    started_at = datetime.now()
    trace_rows = live.continuous_flow(spark, data_dir).collect()
    expected = connect_duckdb(data_dir).sql(
        f"SELECT run_id, game_id, sum(total_shots), sum(total_points) FROM ({definition('new_runs')}) "
        f"LEFT JOIN ({definition('source_to_gold')}) USING (game_id, run_id) GROUP BY ALL ORDER BY run_id"
    )
    assert sorted((*row[:2], *row[3:5]) for row in trace_rows) == expected.fetchall()
    assert [row.round_no for row in sorted(trace_rows)] == [1] * (
        (len(trace_rows) + 1) // 2
    ) + [2] * (len(trace_rows) // 2)
    timestamps_by_round = {0: [started_at], 1: [], 2: [], 3: [datetime.now()]}
    for row in trace_rows:
        assert (
            row.first_emitted_at
            <= row.marker_emitted_at
            < min(row.finished_at, row.last_updated or datetime.max)
        )
        timestamps_by_round[row.round_no] += filter(None, row[5:])
    all_timestamps = [
        ts for timestamps in timestamps_by_round.values() for ts in sorted(timestamps)
    ]
    assert all_timestamps == sorted(all_timestamps)


def test_job_with_trigger_interval_consumes_topic_until_stopped(spark, lake):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            layers.stream_gold_upsert, lake.topic, f"{lake.root}/job", every="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for offset, payload in enumerate(
                [shot_json(1), marker_json(), shot_json(2)]
            ):
                last_sent_at = datetime.now()
                lake.topic.send(
                    make_df(
                        spark, schemas.MESSAGES, make_message_rows([payload], offset)
                    )
                )
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted(
        future.result().read(), "game_id", "run_id", "total_shots"
    ) == [(1, 17, 2)]
    assert future.result().read().first().last_updated > last_sent_at


def test_topic_options_merge_with_defaults(spark):
    assert set(FolderTopic(spark, "topic", {"latestFirst": "true"}).options) == {
        "latestFirst",
        "maxBytesPerTrigger",
    }
    assert set(FolderTopic(spark, "topic", {"maxFilesPerTrigger": 5}).options) == {
        "maxFilesPerTrigger"
    }


def test_land_bronze_rejects_empty_state_path(lake):
    with pytest.raises(ValueError, match="state"):
        land_bronze(lake.topic, lake.bronze, "")
