"""Query tests with hand-computed expected results, covering ties, nulls and boundary values where applicable."""

from datetime import datetime, timedelta

import pytest

from backboard.queries import all_queries
from tests.awkward import write_tables
from tests.helpers import (
    NOW,
    event,
    marker_json,
    make_message_rows,
    shot,
    shot_json,
    collect_sorted,
)

MIDNIGHT = NOW.replace(tzinfo=None)


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name, *columns, **tables):
        return collect_sorted(
            all_queries()[name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_query


def ledger(*runs):
    return [(run_id, game_id, status, None, None) for run_id, game_id, status in runs]


def scored(shot_id, margin_before, margin_after, **overrides):
    return shot(
        shot_id,
        score_differential_before_shot=margin_before,
        score_differential_after_shot=margin_after,
        **overrides,
    )


def make_topic_records(*timed_payloads):
    return [
        (offset, None, payload, NOW + timedelta(seconds=seconds))
        for offset, (seconds, payload) in enumerate(timed_payloads, 1)
    ]


def test_temporal_trends(ask):
    events = [
        event(1, shot_type="3pt"),
        event(2, result=0, x=6.0, y=8.0, shot_type="3PT"),
        event(3, period=5, result=2),
        event(4, period=None, shot_type=None),
    ]
    assert ask("temporal_trends", shot_events=events) == [
        (1, 17, None, 1, 1.0, 5.0, 2, 0),
        (1, 17, 1, 2, 0.5, 7.5, 3, 1),
        (1, 17, 5, 1, 2.0, 5.0, 4, 0),
    ]


def test_player_performance_summary(ask):
    events = [event(1, shot_type="3pt"), event(2, x=6.0, y=8.0)]
    events += [event(1, run_id=18), event(3, player_id=None, result=0)]
    assert ask("player_performance_summary", shot_events=events) == [
        (None, 1, 17, 1, 1, 0, 0.0, 0, 5.0, 0, MIDNIGHT, 1.0, 0.0),
        (7, 1, 17, 1, 2, 2, 1.0, 5, 7.5, 3, MIDNIGHT, 2.0, 5.0),
        (7, 1, 18, 1, 1, 1, 1.0, 2, 5.0, 2, MIDNIGHT, 1.0, 2.0),
    ]


def test_career_leaderboard(ask):
    events = [event(i, player_id=i) for i in range(1, 50)]
    events += [
        event(50, player_id=None),
        event(1, run_id=None, player_id=1),
        event(51, player_id=60, shot_type="3pt"),
    ]
    leaderboard = ask(
        "career_leaderboard", "board_rank", "player_id", "run_id", shot_events=events
    )
    assert (leaderboard[:4], leaderboard[-1]) == (
        [(1, 60, 17), (2, 1, 17), (3, 1, None), (4, 2, 17)],
        (50, 48, 17),
    )


def test_court_regions(ask):
    expected_flags = {
        (17.0, 19.0): (True, True, True, False),
        (33.5, 0.0): (True, True, False, False),
        (3.3, 4.25): (True, True, False, True),
        (25.0, 26.3): (True, True, False, False),
        (25.0, 47.0): (True, True, False, True),
        (50.0, 94.0): (True, False, False, True),
        (25.0, -30.0): (False, True, False, False),
    }
    events = [
        event(event_id, x=x, y=y)
        for event_id, (x, y) in enumerate([*expected_flags, (None, 1.0)])
    ]
    assert [row[5:] for row in ask("court_regions", shot_events=events)] == list(
        expected_flags.values()
    )


def test_advance_cursor(ask):
    runs = ledger(
        (1, 1, "SUCCESS"),
        (2, 1, "ERROR"),
        (3, 4, "success"),
        (4, 5, "SUCCESS"),
        (5, 6, "STARTED"),
    )
    runs += ledger((6, None, "SKIPPED"))
    assert ask("advance_cursor", load_runs=runs, load_state=[(1, 4), (2, 9)]) == [
        (1, 4, 4, 2, 2, 1)
    ]


def test_game_flow(ask):
    shots = [
        scored(shot_id, 0, margin)
        for shot_id, margin in enumerate([2, 0, 0, 3, None, 0, -4, -1])
    ]
    assert ask("game_flow", shots=[*shots, scored(9, 0, 0, period=None)]) == [
        (1, 8, 1, 2, 3, 4, -1)
    ]


def test_scoring_bursts(ask):
    home_shots = [
        scored(1, 0, 3),
        scored(2, 3, 1, result=0),
        scored(3, None, -9),
        scored(4, 1, 4),
        scored(5, 4, 6, period=2),
    ]
    away_shots = [scored(6, 6, 3, period=2), scored(7, 3, -1, period=2)]
    assert ask("scoring_bursts", shots=home_shots + away_shots) == [
        (1, 1, 5, "home", 3, 8)
    ]


def test_shooting_streaks(ask):
    shots = [
        shot(shot_id, result=result)
        for shot_id, result in enumerate([0, 1, None, 2, 1])
    ]
    shots += [
        shot(-2, game_id=2),
        shot(-1, game_id=2, result=0),
        shot(7, player_id=8),
        shot(8, player_id=None),
    ]
    assert ask("shooting_streaks", shots=shots) == [
        (7, 5, 3, 1, 2 / 3, 1.0),
        (8, 1, 1, 0, None, None),
    ]


def test_clutch_shooting(ask):
    clutch_shots = [(4, "0:05:00", -5, 1), (5, None, 5, 0)]
    non_clutch_shots = [
        (4, "0:04:59", 0, 1),
        (4, "0:09:00", 6, 1),
        (5, "0:01:00", None, 1),
        (4, "0:9:00", 0, 0),
    ]
    events = [
        event(
            event_id, period=period, time=clock, score_diff_before=margin, result=result
        )
        for event_id, (period, clock, margin, result) in enumerate(
            clutch_shots + non_clutch_shots
        )
    ]
    actual = ask(
        "clutch_shooting", shot_events=events, load_runs=ledger((17, 1, "SUCCESS"))
    )
    assert actual == [(7, 2, 1, 1, 2, 0.5, 4, 0.75)]


def test_player_rolling_form(ask):
    results_by_game = {1: [1], 2: [1], 3: [0, 0], 4: [1, 1], 5: [0], 6: [1, 1]}
    events = [
        event(i, game_id, game_id, result=result)
        for game_id, results in results_by_game.items()
        for i, result in enumerate(results)
    ]
    runs = ledger(*((game_id, game_id, "SUCCESS") for game_id in results_by_game))
    assert ask(
        "player_rolling_form",
        shot_events=[*events, event(9, 1, 1, player_id=None)],
        load_runs=runs,
    ) == [
        (7, 1, 1, 2, 2.0, 1.0, 2, True),
        (7, 2, 2, 2, 2.0, 1.0, 4, False),
        (7, 3, 3, 0, 4 / 3, 0.5, 4, False),
        (7, 4, 4, 4, 2.0, 4 / 6, 8, True),
        (7, 5, 5, 0, 1.6, 4 / 7, 8, False),
        (7, 6, 6, 4, 2.0, 5 / 8, 12, False),
    ]


def test_player_sides(ask):
    margin_deltas = {
        1: {1: 2, 2: 2, 3: -2},
        2: {1: -2, 2: 0, 3: 0, 4: None},
        3: {1: 0, 2: 2, 3: 2},
    }
    shots = [
        scored(10 * game_id + player_id, 0, delta, game_id=game_id, player_id=player_id)
        for game_id, deltas_by_player in margin_deltas.items()
        for player_id, delta in deltas_by_player.items()
    ]
    assert ask("player_sides", "game_id", "player_id", "side", "basis", shots=shots)[
        3:8
    ] == [
        (2, 1, "away", "own"),
        (2, 2, "away", "others"),
        (2, 3, "home", "others"),
        (2, 4, None, "unknown"),
        (3, 1, None, "unknown"),
    ]


def test_replay_diff(ask):
    original_events = [event(1, player_id=None), event(2), event(3)]
    replayed_events = [
        event(1, 1, 20, player_id=None, time="x"),
        event(2, 1, 20, period=None, shot_type="3pt"),
        event(4, 1, 20),
    ]
    assert ask(
        "replay_diff",
        shot_events=[*original_events, *replayed_events, event(5, run_id=None)],
    ) == [
        (1, 20, 2, 17, "changed", "shot_type,period", 1),
        (1, 20, 3, 17, "removed", None, -2),
        (1, 20, 4, 17, "added", None, 2),
    ]


def test_source_silver_reconciliation(ask):
    coordinates = {"x": 3.0, "y": 4.0}
    shots = [
        shot(1, player_id=None, **coordinates),
        shot(2, x=None),
        shot(3, 2),
        shot(4, 2),
        shot(6, 3),
    ]
    events = [
        event(1, 1, 1, player_id=None),
        event(3, 2, 2),
        event(5, 2, 2),
        event(6, 3, 3),
    ]
    runs = ledger((1, 1, "SUCCESS"), (2, 2, "SUCCESS"), (3, 3, "ERROR"))
    assert ask(
        "source_silver_reconciliation", shots=shots, shot_events=events, load_runs=runs
    ) == [
        (1, 1, 0, 0, 0, "in_step"),
        (2, 0, 1, 1, 1, "differs"),
        (3, 0, 0, 1, 0, "not_loaded"),
    ]


def test_run_delivery_audit(ask):
    runs = ledger(
        (1, 1, "SUCCESS"),
        (2, 1, "SUCCESS"),
        (3, 1, "ERROR"),
        (4, 1, "STARTED"),
        (5, None, "SKIPPED"),
    )
    assert ask(
        "run_delivery_audit",
        load_runs=runs,
        shot_messages=make_message_rows(
            [shot_json(1, 1, 1), shot_json(1, 1, 1), marker_json(1, 1)]
        ),
        bronze_lines=[("game_id=1/run_id=03/shots.jsonl", 1, "")],
        shot_events=[event(1, 2, 1, type=None), event(1, 1, None)],
    ) == [
        (1, 1, "SUCCESS", 2, 1, 0, 0, "delivered"),
        (1, 2, "SUCCESS", 0, 0, 0, 0, "no_data"),
        (1, 3, "ERROR", 0, 0, 1, 0, "leftovers"),
        (1, 4, "STARTED", 0, 0, 0, 0, "nothing_sent"),
        (2, 1, None, 0, 0, 0, 1, "not_in_ledger"),
    ]


def test_score_integrity_audit(ask):
    shots = [
        scored(1, 0, 2),
        scored(2, 2, 4, score_after_shot="1234567890:0"),
        scored(3, None, 1, score_after_shot="1:0"),
        scored(4, 1, 4, score_after_shot="3:0"),
        scored(5, 3, 3, score_after_shot="3:0", result=0),
    ]
    assert ask("score_integrity_audit", "id", "problem", shots=shots) == [
        (2, "unreadable_score"),
        (3, "score_went_down"),
        (4, "differential_mismatch"),
        (4, "points_mismatch"),
    ]


def test_shot_label_disagreement(ask):
    events = [
        event(1, x=6.0, y=8.0),
        event(2, x=23.75, y=0.0),
        event(3, x=0.0, shot_type="3pt"),
    ]
    assert ask(
        "shot_label_disagreement",
        shot_events=[*events, event(4, x=-1.0), event(5, shot_type=None)],
    ) == [
        ("2pt", "mid_range", False, 1, 2, 0.5, True, True),
        ("2pt", "three_point", False, 1, 2, 0.5, False, True),
        ("3pt", "paint", True, 1, 3, 1.0, False, True),
    ]


def test_live_scoreboard(ask):
    payloads = [
        shot_json(9, run_id=16, period=4, score_after_shot="old run"),
        shot_json(63, period=2, score_after_shot="4:0"),
        shot_json(63, period=2, score_after_shot="5:0"),
        shot_json(64, period=None, score_after_shot="2:0"),
        shot_json(65, period=3),
    ]
    assert ask("stream_live_scoreboard", shot_messages=make_message_rows(payloads)) == [
        (1, 17, 2, 63, 2, None, "5:0", None)
    ]


def test_ingest_windows(ask):
    untyped_payload = '{"run_id":1,"game_id":1}'
    messages = make_topic_records(
        (0, untyped_payload),
        (3599.999999, untyped_payload),
        (10, None),
        (3600, '{"type":"é"}'),
    )
    assert ask("stream_ingest_windows", shot_messages=messages) == [
        (MIDNIGHT, 3, 2, 0, 0, 1, 48, 1),
        (datetime(2024, 2, 1, 1), 1, 0, 0, 1, 0, 13, 0),
    ]


def test_late_shots(ask):
    payloads = [
        shot_json(1),
        marker_json(),
        shot_json(None),
        marker_json(),
        shot_json(1),
        shot_json(1, run_id=18),
    ]
    assert ask(
        "stream_late_shots",
        shot_messages=make_topic_records(*zip([0, 5, 5, 6, 7.5, 8], payloads)),
    ) == [
        (3, 1, 17, None, 2, 0),
        (5, 1, 17, 1, 2, 2_500_000),
    ]


def test_stalled_runs(ask):
    payloads = [
        shot_json(1),
        shot_json(1),
        shot_json(None),
        marker_json(),
        shot_json(2),
    ]
    sessions = ask(
        "stream_stalled_runs",
        shot_messages=make_topic_records(*zip([0, 0, 60, 120.000001, 900], payloads)),
    )
    sessions_in_seconds = [
        ((start - MIDNIGHT).seconds, (end - MIDNIGHT).seconds, *rest)
        for _, _, start, end, *rest in sessions
    ]
    assert sessions_in_seconds == [
        (0, 60, 3, 0, True),
        (120, 120, 0, 1, False),
        (900, 900, 1, 0, False),
    ]
