"""Test batch job idempotency, crash recovery and reporting."""

import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from backboard import schemas
from backboard.operators.bronze import scan_bronze_lines
from backboard.operators.gold import GOLD_TABLES
from backboard.operators.silver import filter_current_shots
from backboard.plans import flow
from backboard.plans import silver as jobs
from backboard.plans.careers import CAREER_METRICS, CareerTotals
from backboard.plans.gold import silver_to_gold
from backboard.sources import catalog
from backboard.sources.bronze import BronzeFolder
from backboard.sources.changes import HighWaterMark
from backboard.sources.database import Source
from backboard.sources.lake import Gold, Lake
from backboard.sources.tables import BatchLog, Table
from tests.helpers import (
    NOW,
    assert_same_rows,
    event,
    make_df,
    shot,
    shot_json,
    collect_sorted,
    write_files,
)

# Synthetic bronze files. One contains a deliberately truncated line.
FILES = {
    "game_id=1/run_id=9/date=2024-01-01/shots.jsonl": [
        shot_json(1, 1, 9),
        "",
        '{"type',
        shot_json(2, 1, 9, x=None),
    ],
    "game_id=1/run_id=9/date=2024-01-02/shots.jsonl": [shot_json(1, 1, 9)],
    "game_id=2/run_id=010/date=2024-01-03/shots.jsonl": [
        shot_json(3, 2, 10, shot_type="ft"),
        shot_json(4, 1, 9),
    ],
    "game_id=3/run_id=10/shots.jsonl": [shot_json(5, 3, 10, y=101.0)],
    "uploads/pending.jsonl": [shot_json(6, 4, 99)],
}


class SimulatedShutdown(Exception):
    """Raised to simulate process termination."""


def stop(*_):
    raise SimulatedShutdown


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def bronze(spark, tmp_path):
    root = tmp_path / "game_id=77" / "run_id=77" / "my bronze"
    write_files(root, FILES)
    return BronzeFolder(spark, str(root))


def store_events(lake, *events):
    jobs.write_events_to_silver(
        make_df(lake.spark, schemas.LANDED_EVENTS, events), lake.silver, NOW
    )


def assert_gold_matches_silver(lake):
    for name, build in GOLD_TABLES.items():
        assert_same_rows(lake.gold.read(name), build(lake.silver.read()))


def test_bronze_paths_are_parsed_relative_to_root(bronze):
    assert collect_sorted(bronze.runs()) == [(1, 9), (2, 10), (3, 10)]
    line_counts_df = scan_bronze_lines(bronze.lines()).groupBy("object_path").count()
    assert collect_sorted(line_counts_df) == list(zip(FILES, [3, 1, 2, 1]))


def test_silver_load_is_idempotent_and_reports_counts(bronze, lake):
    for _ in range(2):
        report = jobs.bronze_to_silver(bronze, lake.silver, NOW)
        assert collect_sorted(lake.silver.read(), *schemas.EVENT_KEY) == [
            (1, 9, 1),
            (1, 9, 4),
            (2, 10, 3),
            (3, 10, 5),
        ]
    assert list(report.totals.values()) == [6, 4, 2, 1, 1]
    assert collect_sorted(report.shot_types) == [("2pt", 1, 3), ("ft", 1, 1)]
    run_stats = collect_sorted(report.runs, "game_id", "stored_rows", "verified")
    assert run_stats == [(None, 0, True), (1, 2, True), (2, 1, True), (3, 1, True)]


def test_events_in_wrong_partition_merge_into_existing_run_without_data_loss(
    spark, lake, tmp_path
):
    store_events(
        lake, *(event(event_id, 5, 50, emitted_at="b") for event_id in (1, 2, 3))
    )
    misplaced_lines = [
        shot_json(1, 5, 50, emitted_at="a"),
        shot_json(2, 5, 50, emitted_at="c"),
        shot_json(4, 5, 50),
    ]
    write_files(
        tmp_path / "bronze",
        {"game_id=6/run_id=60/shots.jsonl": [shot_json(9, 6, 60), *misplaced_lines]},
    )
    for _ in range(2):
        jobs.bronze_to_silver(
            BronzeFolder(spark, str(tmp_path / "bronze")), lake.silver, NOW
        )
        stored = collect_sorted(lake.silver.read(), "run_id", "event_id", "emitted_at")
        assert stored == [
            (50, 1, "a"),
            (50, 2, "b"),
            (50, 3, "b"),
            (50, 4, None),
            (60, 9, None),
        ]


def test_incomplete_write_fails_verification(bronze, lake, monkeypatch):
    table = lake.silver.table
    monkeypatch.setattr(
        table, "replace", lambda _, df: table.append(df.filter("event_id != 4"))
    )
    with pytest.raises(jobs.VerificationError, match="1 runs"):
        jobs.bronze_to_silver(bronze, lake.silver, NOW)


def test_refresh_loads_only_latest_run_by_numeric_id(bronze, lake):
    assert flow.latest_run_refresh(bronze, lake.silver, lake.gold, NOW) == (2, 10)
    assert collect_sorted(lake.gold.read("shot_chart_data"), "event_id") == [(3,)]


def test_incremental_load_matches_bulk_load(spark, bronze, lake, tmp_path):
    bulk_silver = Lake(spark, str(tmp_path / "together")).silver
    jobs.bronze_to_silver(bronze, bulk_silver, NOW, bronze.runs())
    for run in reversed(collect_sorted(bronze.runs())):
        jobs.bronze_to_silver(
            bronze, lake.silver, NOW, make_df(spark, schemas.RUNS, [run])
        )
    assert_same_rows(lake.silver.read(), bulk_silver.read())


def test_backfill_and_purge_are_idempotent(spark, bronze, lake):
    store_events(lake, event(1, 1, 8))
    actions = [
        set(
            collect_sorted(
                jobs.backfill_missing_runs(bronze, lake.silver, NOW), "action"
            )
        )
        for _ in range(2)
    ]
    assert actions == [{("loaded",)}, {("skipped",)}]

    ledger_df = make_df(
        spark, schemas.LOAD_RUNS, [(run, 1, "SUCCESS", None, None) for run in (8, 9)]
    )
    current_shots = collect_sorted(filter_current_shots(lake.silver.read(), ledger_df))
    purged = [
        collect_sorted(
            jobs.purge_superseded_runs(lake.silver, ledger_df).filter("purged"),
            "run_id",
        )
        for _ in range(2)
    ]
    assert purged == [[(8,)], []]
    assert (
        collect_sorted(filter_current_shots(lake.silver.read(), ledger_df))
        == current_shots
    )


def test_gold_raises_on_failed_write_and_resumes_only_pending_tables(
    spark, lake, monkeypatch
):
    with pytest.raises(FileNotFoundError):
        silver_to_gold(lake.silver, lake.gold)
    store_events(lake, event(1, 1, 1), event(2, 50_000, 2), event(3, 3, None))
    assert set(silver_to_gold(lake.silver, lake.gold).values()) == {3}

    lake.silver.delete_runs(make_df(spark, schemas.RUNS, [(50_000, 2)]))
    store_events(lake, event(4, 1, 1), event(5, 1, 1, player_id=8))
    monkeypatch.setattr(lake.gold.tables["player_stats"], "replace", stop)
    with pytest.raises(SimulatedShutdown):
        silver_to_gold(lake.silver, lake.gold)

    restarted = Lake(spark, lake.root)
    assert silver_to_gold(restarted.silver, restarted.gold) == {
        **dict.fromkeys(GOLD_TABLES, 0),
        "player_stats": 2,
    }
    assert_gold_matches_silver(restarted)


def test_silver_change_propagates_to_gold_after_post_write_crash(
    spark, lake, monkeypatch
):
    store_events(lake, event(1, 1, 1), event(1, 1, 2))
    silver_to_gold(lake.silver, lake.gold, ["game_stats"])
    ledger_df = make_df(spark, schemas.LOAD_RUNS, [(2, 1, "SUCCESS", None, None)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedShutdown):
        patch.setattr(HighWaterMark, "move_to", stop)
        jobs.purge_superseded_runs(lake.silver, ledger_df)
    assert jobs.purge_superseded_runs(lake.silver, ledger_df).filter("purged").isEmpty()
    silver_to_gold(lake.silver, lake.gold, ["game_stats"])
    assert collect_sorted(lake.gold.read("game_stats"), "run_id") == [(2,)]


@pytest.mark.parametrize("stage", ["land_bronze", "load_landed_runs", "silver_to_gold"])
def test_pipeline_completes_runs_published_before_crash(
    spark, lake, monkeypatch, stage
):
    shots = [shot(1, 1), shot(2, 1, player_id=None), shot(3, 3, x=None), shot(4, 4)]
    source = Source(
        make_df(spark, schemas.GAMES, [(1,), (2,), (3,), (4,)]),
        make_df(spark, schemas.SHOTS, shots),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedShutdown):
        patch.setattr(flow, stage, stop)
        flow.source_to_gold(source, lake, NOW, max_games=3)
    flow.source_to_gold(source, lake, NOW)
    assert collect_sorted(
        lake.gold.read("game_stats"), "game_id", "run_id", "total_shots"
    ) == [(1, 1, 2), (4, 4, 1)]

    files_before = set(Path(lake.gold.path).rglob("*"))
    assert flow.source_to_gold(source, lake, NOW).silver is None
    assert set(Path(lake.gold.path).rglob("*")) == files_before


def test_catalog_registration_reflects_new_loads_and_rejects_name_conflicts(
    spark, lake, tmp_path
):
    def list_table_files():
        return {
            file
            for table in lake.gold.tables.values()
            for file in Path(table.path).rglob("*")
        }

    for game_id in (1, 2**40 + 50_000):
        store_events(lake, event(1, game_id, 2**35))
        silver_to_gold(lake.silver, lake.gold)
        files_before = list_table_files()
        table_names = catalog.register_gold(lake.gold, "reporting")
        assert list_table_files() == files_before
    assert collect_sorted(
        spark.table(table_names["game_stats"]), "game_id", "run_id"
    ) == [(1, 2**35), (2**40 + 50_000, 2**35)]
    with pytest.raises(catalog.TableNameConflictError):
        catalog.register_gold(
            Gold(spark, str(tmp_path / "other")), "reporting", provisional=True
        )


def test_sql_query_binds_parameters_and_propagates_errors(spark, lake):
    store_events(lake, event(1))
    tables = {name: build(lake.silver.read()) for name, build in GOLD_TABLES.items()}
    query = "SELECT attempts FROM shot_zone_analysis WHERE shot_zone = :zone"
    assert collect_sorted(
        catalog.run_sql_query(spark, tables, query, {"zone": "paint"})
    ) == [(1,)]
    # Simulate a SQL injection attempt.
    assert (
        collect_sorted(
            catalog.run_sql_query(spark, tables, query, {"zone": "' OR '' = '"})
        )
        == []
    )
    with pytest.raises(AnalysisException):
        catalog.run_sql_query(spark, tables, "SELECT dunks FROM game_stats")
    with pytest.raises(FileNotFoundError, match="game_stats"):
        lake.gold.read_all()


def expected_career_totals(lake):
    rows = lake.silver.read().collect()
    latest_runs = {
        game: max(row.run_id for row in rows if row.game_id == game)
        for game in {row.game_id for row in rows}
    }
    shots_by_player = {}
    for row in rows:
        if row.run_id == latest_runs[row.game_id] and row.player_id is not None:
            shots_by_player.setdefault(row.player_id, []).append(
                (row.game_id, row.shot_made, row.points_scored)
            )
    return sorted(
        (
            player,
            len({game for game, _, _ in shots}),
            len(shots),
            sum(s[1] for s in shots),
            sum(s[2] for s in shots),
        )
        for player, shots in shots_by_player.items()
    )


@pytest.mark.parametrize("step", ["journal", "totals"])
def test_career_totals_recover_from_crash_followed_by_new_changes(
    spark, lake, monkeypatch, step
):
    monkeypatch.setattr("backboard.plans.careers.MERGES_PER_COMPACTION", 3)
    rng = random.Random(step)

    def load_runs(*runs):
        shots = (
            event(
                event_id,
                *run,
                player_id=rng.choice([None, 1, 2, 100 + run[1]]),
                result=rng.randint(0, 1),
            )
            for run in runs
            for event_id in range(12)
        )
        store_events(lake, *shots)

    totals = CareerTotals(spark, f"{lake.root}/careers")
    target_cls, method_name = (
        (BatchLog, "put") if step == "journal" else (Table, "replace")
    )
    original_write = getattr(target_cls, method_name)
    load_runs((1, 1), (2, 2))
    totals.merge(lake.silver)
    load_runs((1, 3), (3, 4))
    with monkeypatch.context() as patch, pytest.raises(SimulatedShutdown):
        patch.setattr(
            target_cls, method_name, lambda *args: stop(original_write(*args))
        )
        totals.merge(lake.silver)
    lake.silver.delete_runs(make_df(spark, schemas.RUNS, [(1, 3)]))
    load_runs((2, 5))
    for _ in range(2):
        totals.merge(lake.silver)
        assert collect_sorted(
            totals.read(), "player_id", *CAREER_METRICS
        ) == expected_career_totals(lake)
        lake.silver.replace_runs(
            make_df(spark, schemas.RUNS, [(2, 5)]),
            lake.silver.read().filter("run_id = 5"),
        )
    assert set(collect_sorted(totals.read(), "merge_action")) == {("unchanged",)}
