"""Tests for the sender, the run ledger and the cursor."""

import pytest

from backboard import schemas
from backboard.operators.messages import decode_events
from backboard.plans.sender import (
    SendError,
    SendReport,
    publish_pending_games,
    recover_started_runs,
    resend_games,
)
from backboard.sources.database import Source, scan_source_shots
from backboard.sources.lake import Lake
from backboard.sources.topic import FolderTopic
from tests.helpers import NOW, get_executed_plan, make_df, shot, collect_sorted

SHOTS = [
    shot(1, 10, time="0:02:00"),
    shot(2, 10),
    shot(3, 30, x=None),
    shot(4, 40),
    shot(5, 99),
]


class FailingTopic(FolderTopic):
    """Topic that raises ``error`` after ``sends`` sends. The first send publishes shots, the second markers."""

    def __init__(self, topic, sends, error):
        super().__init__(topic.spark, topic.path)
        self.sends, self.error = sends, error

    def send(self, messages):
        super().send(messages)
        self.sends -= 1
        if self.sends == 0:
            raise self.error


@pytest.fixture
def source(spark):
    return Source(
        make_df(spark, schemas.GAMES, [(30,), (10,), (20,), (40,)]),
        make_df(spark, schemas.SHOTS, SHOTS),
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def read_ledger_runs(lake):
    return collect_sorted(lake.ledger.read(), "run_id", "game_id", "status")


def test_publishes_all_pending_games_in_batches(source, lake):
    reports = [
        publish_pending_games(source, lake.ledger, lake.topic, NOW, max_games=3)
        for _ in range(3)
    ]
    assert reports == [SendReport(3, 0, 30), SendReport(1, 0, 40), SendReport(0, 0, 40)]
    assert read_ledger_runs(lake) == [
        *((run_id, run_id * 10, "SUCCESS") for run_id in range(1, 5)),
        (5, None, "SKIPPED"),
    ]
    published = collect_sorted(
        decode_events(lake.topic.read()),
        "msg_offset",
        "run_id",
        "event_id",
        "shots_sent",
    )
    assert published == [
        (1, 1, 2, None),
        (2, 1, 1, None),
        (3, 1, None, 2),
        (4, 2, None, 0),
        (5, 3, 3, None),
        (6, 3, None, 1),
        (7, 4, 4, None),
        (8, 4, None, 1),
    ]


def test_failed_send_is_logged_and_retried_with_new_run_id(source, lake):
    with pytest.raises(SendError, match="no broker"):
        publish_pending_games(
            source,
            lake.ledger,
            FailingTopic(lake.topic, 1, OSError("no broker")),
            NOW,
            1,
        )
    assert lake.ledger.cursor() == 0
    publish_pending_games(source, lake.ledger, lake.topic, NOW, 1)
    finished_at = NOW.replace(tzinfo=None)
    assert collect_sorted(lake.ledger.read()) == [
        (1, 10, "ERROR", finished_at, "no broker"),
        (2, 10, "SUCCESS", finished_at, None),
    ]
    assert collect_sorted(
        decode_events(lake.topic.read()).filter("route = 'marker'"), "run_id"
    ) == [(2,)]


@pytest.mark.parametrize("sends, outcome", [(1, "ERROR"), (2, "SUCCESS")])
def test_recovers_started_runs_from_markers_after_sender_crash(
    source, lake, sends, outcome
):
    with pytest.raises(SystemExit):
        publish_pending_games(
            source, lake.ledger, FailingTopic(lake.topic, sends, SystemExit()), NOW, 1
        )
    assert read_ledger_runs(lake) == [(1, 10, "STARTED")]
    assert [
        recover_started_runs(lake.ledger, lake.topic, NOW).count() for _ in range(2)
    ] == [1, 0]
    assert read_ledger_runs(lake) == [(1, 10, outcome)]


def test_strict_validation_stops_cursor_before_rejected_game(source, lake):
    assert publish_pending_games(
        source, lake.ledger, lake.topic, NOW, strict=True
    ) == SendReport(3, 1, 20)
    assert collect_sorted(
        lake.ledger.read().filter("status = 'ERROR'"), "game_id", "error_message"
    ) == [(30, "bad shot 3")]
    assert collect_sorted(
        decode_events(lake.topic.read()).select("game_id").distinct()
    ) == [(10,), (20,), (40,)]


def test_strict_retries_skip_delivered_games_and_catch_up_after_data_fix(
    spark, source, lake
):
    reports = [
        publish_pending_games(source, lake.ledger, lake.topic, NOW, strict=True)
        for _ in range(2)
    ]
    fixed_source = Source(source.games, source.shots.fillna(1.0, ["x"]))
    reports.append(
        publish_pending_games(fixed_source, lake.ledger, lake.topic, NOW, strict=True)
    )
    assert reports == [SendReport(3, 1, 20), SendReport(0, 1, 20), SendReport(1, 0, 40)]
    markers = decode_events(lake.topic.read()).filter("route = 'marker'")
    assert collect_sorted(markers, "game_id", "run_id") == [
        (10, 1),
        (20, 2),
        (30, 6),
        (40, 4),
    ]


def test_resend_skips_unknown_and_pending_games(spark, source, lake):
    lake.ledger.move_cursor(20)
    games = make_df(spark, "game_id long", [(5,), (10,), (10,), (30,)])
    assert resend_games(games, source, lake.ledger, lake.topic, NOW) == 1
    assert (read_ledger_runs(lake), lake.ledger.cursor()) == ([(1, 10, "SUCCESS")], 20)


def test_jdbc_read_uses_range_partitions_and_predicate_pushdown(
    spark, source, tmp_path
):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:shots;create=true"
    for table_name, df in (("Games", source.games), ("Shots", source.shots)):
        df.toDF(*map(str.upper, df.columns)).coalesce(1).write.jdbc(url, table_name)
    jdbc_source = Source.from_jdbc(spark, url, {"numPartitions": "2"})
    assert collect_sorted(jdbc_source.games) == collect_sorted(source.games)
    shots_df = scan_source_shots(
        jdbc_source, make_df(spark, "game_id long", [(10,), (40,)])
    )
    assert collect_sorted(shots_df) == collect_sorted(
        source.shots.filter("game_id IN (10, 40)")
    )
    plan = get_executed_plan(shots_df)
    assert "numPartitions=2" in plan and "*GreaterThanOrEqual(GAME_ID,10)" in plan
