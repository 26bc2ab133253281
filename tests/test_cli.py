"""End-to-end CLI tests that run each pipeline stage against a single lake."""

import shlex

import pytest

from backboard.cli import main
from backboard.queries.definitions import definition
from tests.helpers import assert_same_rows, connect_duckdb, collect_sorted


def test_individual_stages_match_end_to_end_flow(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("backboard.cli.build_session", lambda _: spark)
    output_paths = (str(tmp_path / f"result-{index}") for index in range(100))

    def run_cli(command, path_options="", fixed_time=False):
        path_args = [
            arg
            for name in path_options.split()
            for arg in (f"--{name}", str(tmp_path / name))
        ]
        main(
            [
                *shlex.split(command),
                *path_args,
                *(["--now", "2024-02-01"] if fixed_time else []),
            ]
        )

    def run_and_read(command, *args, **kwargs):
        path = next(output_paths)
        run_cli(f"{command} --output {path}", *args, **kwargs)
        return spark.read.parquet(path)

    run_cli(
        f"send --source {awkward_dir} --max-games 2", "ledger topic", fixed_time=True
    )
    assert run_and_read("recover", "ledger topic").isEmpty()
    manifest_df = run_and_read("land", "topic bronze state", fixed_time=True)
    assert collect_sorted(manifest_df, "game_id", "status") == [
        (1, "EXACT"),
        (2, "EXACT"),
    ]
    assert_same_rows(
        run_and_read(f"monitor manifest --state {tmp_path}/monitor", "topic"),
        manifest_df,
    )
    run_cli("refresh", "bronze silver gold", fixed_time=True)
    backfill_df = run_and_read("backfill", "bronze silver", fixed_time=True)
    assert collect_sorted(backfill_df, "game_id", "action") == [
        (1, "loaded"),
        (2, "skipped"),
    ]
    assert collect_sorted(
        run_and_read("silver", "bronze silver", fixed_time=True), "verified"
    ) == [(True,), (True,)]
    assert run_and_read("settle", "topic bronze state ledger").isEmpty()
    assert run_and_read("purge", "silver ledger").filter("purged").isEmpty()
    assert not run_and_read(f"careers --state {tmp_path}/careers", "silver").isEmpty()
    run_cli("gold", "silver gold")
    run_cli("compact", "gold")
    run_cli("register --schema from_cli", "gold")

    run_cli(f"flow --source {awkward_dir} --max-games 2", "lake", fixed_time=True)
    query = "SELECT * FROM player_stats WHERE game_id >= :low"
    flow_df = run_and_read(f"sql '{query}' --param low=1 --gold {tmp_path}/lake/gold")
    assert not flow_df.isEmpty()
    assert_same_rows(
        spark.table("from_cli.player_stats").select(*flow_df.columns), flow_df
    )
    single_game_df = run_and_read("sql 'SELECT * FROM player_stats' --game 2", "gold")
    assert_same_rows(single_game_df, flow_df.filter("game_id = 2"))
    scorers_df = run_and_read(
        "page player --schema from_cli --label 'Game 1 / Run 1'", "gold"
    )
    assert set(collect_sorted(scorers_df, "label")) == {("Game 1 / Run 1",)}

    run_cli(
        f"take-over --source {awkward_dir} --lake {tmp_path}/successor --bronze-at {tmp_path}/bronze",
        fixed_time=True,
    )
    migrated_df = run_and_read(
        f"sql 'SELECT game_id, run_id FROM game_stats' --gold {tmp_path}/successor/gold"
    )
    assert collect_sorted(migrated_df)[:3] == [(1, 1), (2, 2), (3, 2**33 + 2)]

    expected = connect_duckdb(awkward_dir).sql(definition("game_flow")).to_arrow_table()
    assert_same_rows(run_and_read(f"query game_flow --data {awkward_dir}"), expected)


def test_error_lists_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        main(["land", "--topic", "somewhere"])
    assert "--bronze, --state" in capsys.readouterr().err
