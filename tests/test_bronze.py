"""Tests for discovering and reading bronze runs written by this pipeline or by external writers."""

import os
from pathlib import Path

import pytest

from backboard import schemas
from backboard.operators.bronze import scan_bronze_lines
from backboard.operators.silver import silver_shots
from backboard.plans import flow
from backboard.plans.silver import VerificationError, load_landed_runs
from backboard.sources.bronze import BronzeArchive, BronzeFolder
from backboard.sources.database import Source
from backboard.sources.lake import Lake
from tests.helpers import (
    NOW,
    event,
    make_df,
    marker_json,
    make_message_rows,
    shot,
    shot_json,
    collect_sorted,
    write_files,
)

IRREGULAR_LAYOUT_FILES = {
    "game_id=2/run_id=10/a.jsonl": [shot_json(1, 2, 10)],
    "game_id=2/run_id=010/date=2024-01-03/b.jsonl": [shot_json(2, 2, 10)],
    "old [1] a+b%20{c}/game_id=2/run_id=10/c.jsonl": [shot_json(3, 2, 10)],
    "game_id=3/run_id=9/d.jsonl": [shot_json(4, 3, 9), shot_json(5, 2, 10)],
}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def make_source(spark, *game_ids):
    return Source(
        make_df(spark, schemas.GAMES, zip(game_ids)),
        make_df(spark, schemas.SHOTS, map(shot, game_ids, game_ids)),
    )


@pytest.mark.parametrize("adopted", [False, True])
@pytest.mark.parametrize("folders_per_scan", [1, 1000])
def test_reads_run_from_all_matching_partition_directories(
    spark, lake, monkeypatch, adopted, folders_per_scan
):
    monkeypatch.setattr("backboard.sources.bronze.FOLDERS_PER_SCAN", folders_per_scan)
    write_files(Path(lake.bronze.path), IRREGULAR_LAYOUT_FILES)
    if adopted:
        lake.bronze.adopt()
    lines_df = lake.bronze.lines_of(
        make_df(spark, schemas.RUNS, [(2, 10), (7, 7), (None, 1)])
    )
    assert collect_sorted(lines_df) == sorted(
        (path, line) for path, [line] in list(IRREGULAR_LAYOUT_FILES.items())[:3]
    )


def test_refresh_incremental_load_and_retry_prune_partitions(spark, lake, monkeypatch):
    source = make_source(spark, 1, 2, 3)
    scanned_partitions = []
    original_read = BronzeFolder._read
    flow.source_to_gold(source, lake, NOW, max_games=2)

    def spy_read(bronze, locations):
        lines_df = original_read(bronze, locations)
        scanned_partitions.append(
            [Path(file).parts[-4] for file in lines_df.inputFiles()]
        )
        return lines_df

    monkeypatch.setattr(BronzeFolder, "_read", spy_read)
    monkeypatch.delattr(BronzeFolder, "_list")
    flow.latest_run_refresh(lake.bronze, lake.silver, lake.gold, NOW)
    flow.source_to_gold(source, lake, NOW)
    retry_df = make_df(
        spark,
        "game_id long, run_id long, msg_value string",
        [(1, 1, "{}"), (8, 8, "{}")],
    )
    lake.bronze.write(retry_df, NOW.date(), 0, again=True)
    assert scanned_partitions == [["game_id=2"], ["game_id=3"], ["game_id=1"]]


@pytest.mark.parametrize("mounted", [True, False])
def test_writes_one_file_per_run_regardless_of_input_partitioning(
    spark, lake, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr("backboard.files.mounted_path", lambda *_: None)
    shots = [
        (game_id, 7, f' {{"é🏀": {index % 30}}}\t')
        for game_id in (-1, 2)
        for index in range(40)
    ]
    lake.bronze.write(
        make_df(
            spark, "game_id long, run_id long, msg_value string", shots
        ).repartition(8),
        NOW.date(),
        0,
    )
    assert collect_sorted(lake.bronze.landed()) == sorted(
        (game_id, run_id, NOW.date(), line) for game_id, run_id, line in shots
    )
    assert lake.bronze.listing().count() == 2


def test_large_run_is_split_across_tasks_and_task_retries_are_idempotent(
    spark, lake, monkeypatch
):
    shots_df = spark.range(80, numPartitions=8).selectExpr(
        "1L AS game_id", "7L AS run_id", "string(id) AS msg_value"
    )
    foreach_partition = type(shots_df).foreachPartition
    monkeypatch.setattr(
        type(shots_df),
        "foreachPartition",
        lambda *args: [foreach_partition(*args) for _ in range(2)],
    )
    monkeypatch.setattr("backboard.sources.run_files.MAX_LINES_IN_ONE_TASK", 10)
    lake.bronze.write(shots_df, NOW.date(), 0)
    assert collect_sorted(lake.bronze.landed(), "line_text") == collect_sorted(
        shots_df, "msg_value"
    )
    assert lake.bronze.listing().count() > 1


def test_negative_game_id_loads_to_gold_and_missing_run_fails_verification(
    spark, lake, monkeypatch
):
    source = make_source(spark, -3, 4)
    lake.ledger.move_cursor(-5)
    flow.source_to_gold(source, lake, NOW, max_games=1)
    assert collect_sorted(
        lake.gold.read("game_stats"), "game_id", "run_id", "total_shots"
    ) == [(-3, 1, 1)]
    monkeypatch.setattr(lake.bronze, "write", lambda *_: None)
    with pytest.raises(
        VerificationError, match="Game 4, run 2: 1 lines were landed, 0 read"
    ):
        flow.source_to_gold(source, lake, NOW)


def test_detects_changes_from_file_listing_when_bronze_has_no_log(lake):
    root = Path(lake.bronze.path)
    with pytest.raises(FileNotFoundError):
        load_landed_runs(lake.bronze, lake.silver, NOW)
    write_files(root, IRREGULAR_LAYOUT_FILES)
    assert load_landed_runs(lake.bronze, lake.silver, NOW).totals["silver_count"] == 4
    assert load_landed_runs(lake.bronze, lake.silver, NOW) is None

    updated_lines = [shot_json(4, 3, 9), shot_json(6, 3, 9), shot_json(7, 2, 10)]
    write_files(
        root,
        {
            "game_id=3/run_id=9/d.jsonl": updated_lines,
            "game_id=4/run_id=1/restored": ["{}"],
        },
    )
    os.utime(root / "game_id=4/run_id=1/restored", (0, 0))
    loaded_df = flow.load_changed_bronze(lake.bronze, lake.silver, lake.gold, NOW)
    assert collect_sorted(loaded_df) == [(3, 9, "changed", 1), (4, 1, "new", 1)]
    assert collect_sorted(lake.gold.read("game_stats"), "game_id", "total_shots") == [
        (2, 3),
        (3, 2),
    ]
    assert not list(root.glob("_*"))


def test_take_over_resumes_after_max_run_id_and_never_rewinds_cursor(spark, lake):
    write_files(Path(lake.bronze.path), IRREGULAR_LAYOUT_FILES)
    ledger_df = make_df(spark, schemas.LOAD_RUNS, [(9, 3, "SUCCESS", None, None)])
    source = make_source(spark, 3, 5)
    reports = [
        flow.take_over(source, lake, ledger_df, cursor=3, now=NOW) for _ in range(2)
    ]
    assert [(report.sent.games_sent, report.sent.cursor) for report in reports] == [
        (1, 5),
        (0, 5),
    ]
    assert reports[1].silver is None and not any(reports[1].gold_rows.values())
    stats = collect_sorted(
        lake.gold.read("game_stats"), "game_id", "run_id", "total_shots"
    )
    assert stats == [(2, 10, 3), (3, 9, 1), (5, 11, 1)]


def test_take_over_avoids_partition_rewrites_for_runs_replaced_by_bronze(
    spark, lake, monkeypatch
):
    write_files(
        Path(lake.bronze.path),
        {"game_id=1/run_id=1/shots.jsonl": [shot_json(10, 1, 1)]},
    )
    # Run 2 is closed, run 3 is still open, and run 4 contains only its end marker.
    backlog = [
        shot_json(20, 2, 2),
        marker_json(2, 2),
        shot_json(30, 3, 3),
        marker_json(4, 4),
    ]
    lake.topic.send(make_df(spark, schemas.MESSAGES, make_message_rows(backlog)))
    legacy_events = [
        event(game_id, game_id, run_id)
        for game_id, run_id in enumerate([1, 2, 3, 4, None, 50], 1)
    ]
    silver_df = silver_shots(make_df(spark, schemas.LANDED_EVENTS, legacy_events), NOW)
    monkeypatch.delattr("backboard.sources.tables.Table.rewrite")
    flow.take_over(
        make_source(spark, 7),
        lake,
        make_df(spark, schemas.LOAD_RUNS, []),
        6,
        silver_df,
        NOW,
    )
    expected = [
        (1, 1, 10),
        (2, 2, 20),
        (3, 3, 3),
        (4, 4, 4),
        (5, None, 5),
        (6, 50, 6),
        (7, 51, 7),
    ]
    for df in (lake.silver.read(), lake.gold.read("shot_chart_data")):
        assert collect_sorted(df, "game_id", "run_id", "event_id") == expected


def test_reads_file_with_very_long_path(spark, tmp_path):
    path = "deep/" * 200 + "game_id=1/run_id=17/shots.jsonl"
    archive = BronzeArchive(
        make_df(spark, schemas.BRONZE_LINES, [(path, 1, shot_json(8))])
    )
    events_df = scan_bronze_lines(
        archive.as_json_lines(str(tmp_path / "files")).lines()
    )
    assert collect_sorted(events_df, "object_path", "event_id") == [(path, 8)]
