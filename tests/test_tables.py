"""Tests for table storage: replacement by key, schema evolution, write failures and compaction."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from backboard import files, schemas
from backboard.plans.compaction import CompactionResult, compact_table
from backboard.schemas import LONG, STRING, schema
from backboard.sources.changes import HighWaterMark
from backboard.sources.layout import PARTITION_COLUMN, layout_by_run
from backboard.sources.tables import (
    BatchLog,
    InterruptedWriteError,
    SchemaConflictError,
    Table,
)
from tests.helpers import get_executed_plan, make_df, settings, collect_sorted

SCHEMA = schema(schemas.RUNS, note=STRING)
LARGE_ID = 2**33 + 100_000
INITIAL_ROWS = [
    (1, None, "no run"),
    (1, 10, ""),
    (1, 10, "a"),
    (1, 11, "b"),
    (LARGE_ID, 12, None),
]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), SCHEMA, layout_by_run())
    table.append(make_df(spark, SCHEMA, INITIAL_ROWS))
    return table


def replace(table, keys, rows, row_schema=SCHEMA):
    table.replace(
        make_df(table.spark, schemas.RUNS, keys), make_df(table.spark, row_schema, rows)
    )


def test_replaces_run_with_same_fewer_or_no_rows(table):
    other_rows = [row for row in INITIAL_ROWS if row[1] != 10]
    for rows in ([(1, 10, ""), (1, 10, "a")], [(1, 10, "c")], []):
        replace(table, [(1, 10)], rows)
        assert set(collect_sorted(table.read())) == {*other_rows, *rows}
        assert table.read().count() == len(other_rows) + len(rows)


def test_replace_matches_null_keys(table):
    replace(table, [(1, None)], [(1, None, "new")])
    assert collect_sorted(table.read()) == [(1, None, "new"), *INITIAL_ROWS[1:]]


def test_cleared_partition_is_empty_for_plain_parquet_readers_and_can_be_repopulated(
    spark, table
):
    replace(table, [(LARGE_ID, 12)], [])
    assert (
        collect_sorted(spark.read.parquet(table.path).drop(PARTITION_COLUMN))
        == INITIAL_ROWS[:-1]
    )
    table.overwrite(make_df(spark, SCHEMA, INITIAL_ROWS[-1:]))
    assert collect_sorted(table.read()) == INITIAL_ROWS[-1:]
    table.overwrite(make_df(spark, SCHEMA, []))
    assert collect_sorted(table.read()) == []


def test_unrelated_partitions_are_not_read_or_rewritten(spark, table):
    [other_partition_file] = table.read_matching(
        make_df(spark, schemas.RUNS, [(LARGE_ID, 12)])
    ).inputFiles()
    replace(table, [(1, 10)], [(1, 10, "c")])
    assert other_partition_file in table.read().inputFiles()


def test_read_key_prunes_partitions_and_pushes_down_filters(table):
    run_df = table.read_key(game_id=LARGE_ID, run_id=12)
    assert (collect_sorted(run_df), len(run_df.inputFiles())) == (INITIAL_ROWS[-1:], 1)
    assert "EqualNullSafe(run_id,12)" in get_executed_plan(run_df)


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="outside the keys"):
        replace(table, [(1, 10)], [(1, 10, "fine"), (LARGE_ID, 13, "stray")])
    assert collect_sorted(table.read()) == INITIAL_ROWS


def test_added_column_is_null_in_existing_rows_and_preserved_by_later_writes(
    spark, table
):
    replace(table, [(1, 11)], [(1, 11, "b", 24)], schema(SCHEMA, clock=LONG))
    reopened_table = Table(spark, table.path, SCHEMA, layout_by_run())
    replace(reopened_table, [(1, 10)], [(1, 10, "c")])
    assert collect_sorted(reopened_table.read(), "run_id", "clock") == [
        (None, None),
        (10, None),
        (11, 24),
        (12, None),
    ]
    for conflicting_schema in (
        schema(SCHEMA, clock=STRING),
        schema(schemas.RUNS, NOTE=LONG),
    ):
        with pytest.raises(SchemaConflictError):
            replace(reopened_table, [(1, 10)], [], conflicting_schema)


def test_new_run_is_appended_without_rewrite_even_when_another_run_is_replaced(table):
    files_before = set(table.read().inputFiles())
    replace(table, [(1, 12)], [(1, 12, "new")])
    assert files_before < set(table.read().inputFiles())
    files_before = set(table.read_key(game_id=1).inputFiles())
    replace(
        table, [(1, 13), (LARGE_ID, 12)], [(1, 13, "newer"), (LARGE_ID, 12, "replaced")]
    )
    assert files_before < set(table.read().inputFiles())
    assert collect_sorted(table.read()) == [
        *INITIAL_ROWS[:-1],
        (1, 12, "new"),
        (1, 13, "newer"),
        (LARGE_ID, 12, "replaced"),
    ]
    assert not list(Path(table.path, "_copies").iterdir())


def inject_write_failure(patch, fail_on_call, after):
    """Fail Parquet write number ``fail_on_call`` (1-based). If ``after`` is true, write the data before raising."""
    original_write = DataFrameWriter.parquet
    call_counter = iter(range(1, 100))

    def failing_write(writer, path):
        should_fail = next(call_counter) == fail_on_call
        if after or not should_fail:
            original_write(writer, path)
        if should_fail:
            raise OSError("stopped on purpose")

    patch.setattr(DataFrameWriter, "parquet", failing_write)


@pytest.mark.parametrize("number", [1, 2, 3, 4])
def test_interrupted_replace_is_atomic_after_recovery(
    spark, table, monkeypatch, number
):
    rows = [(1, 10, "c"), (20_000, 13, "twice"), (20_000, 13, "twice")]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, number, after=True)
        replace(table, [(1, 10), (LARGE_ID, 12), (20_000, 13)], rows)
    reopened_table = Table(spark, table.path, SCHEMA, layout_by_run())
    reopened_table.recover()
    assert collect_sorted(reopened_table.read()) == (
        INITIAL_ROWS
        if number == 1
        else [INITIAL_ROWS[0], rows[0], INITIAL_ROWS[3], *rows[1:]]
    )


def test_compaction_recovers_from_aborted_commit_without_data_loss(
    spark, table, monkeypatch
):
    table.append(make_df(spark, SCHEMA, [(2, 14, "more")]))
    rows_before = collect_sorted(table.read())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, 2, after=False)
        compact_table(table)
    # Simulate an aborted commit: the partition's old files are deleted but no new files are in place.
    for file in Path(table.path, f"{PARTITION_COLUMN}=0").iterdir():
        file.unlink()
    with pytest.raises(InterruptedWriteError):
        table.read()
    compact_table(table)
    assert collect_sorted(table.read()) == rows_before
    replace(table, [(2, 14)], [])
    table.recover()
    assert collect_sorted(table.read()) == INITIAL_ROWS


def test_compaction_preserves_rows_and_runs_remain_replaceable(spark, table):
    for _ in range(3):
        table.append(make_df(spark, SCHEMA, [(1, 11, "b")]))
    rows_before = collect_sorted(table.read())
    assert compact_table(table) == CompactionResult(files_before=5, files_after=2)
    assert compact_table(table) == CompactionResult(files_before=2, files_after=2)
    assert collect_sorted(table.read()) == rows_before
    replace(table, [(1, 11)], [(1, 11, "b")])
    assert collect_sorted(table.read()) == INITIAL_ROWS


def test_large_run_is_written_and_compacted_by_multiple_tasks(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, layout_by_run())
    df = spark.range(40_000, numPartitions=16).selectExpr(
        "1L AS game_id", "1L AS run_id", "md5(string(id)) AS note"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        table.append(df)
    result = compact_table(table, target_bytes=300_000)
    assert 1 < result.files_after < result.files_before
    assert collect_sorted(table.read()) == collect_sorted(df)


def test_batch_log_put_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA, layout_by_run())
    for batch_id, note in [(0, "a"), (1, "b"), (1, "b"), (2, "a")]:
        log.put(batch_id, make_df(spark, SCHEMA, [(1, 10, note)]))
    assert collect_sorted(log.entries(), "note") == [("a",), ("a",), ("b",)]
    assert collect_sorted(
        log.entries_before(1, make_df(spark, schemas.RUNS, [(1, 10)]))
    ) == [(1, 10, "a")]


def test_high_water_mark_lists_each_level_once_and_tolerates_interrupted_update(
    spark, tmp_path, monkeypatch
):
    high_water_mark = HighWaterMark(spark, str(tmp_path))
    for position in (0, 9, 10, 99, 100, 199, 9999, 10_000):
        high_water_mark.move_to(position)
        assert high_water_mark.position() == position
    list_calls = []
    names_backwards = files.names_backwards
    monkeypatch.setattr(
        files,
        "names_backwards",
        lambda *args: list_calls.append(args) or names_backwards(*args),
    )
    assert (high_water_mark.position(), len(list_calls)) == (10_000, 4)
    (tmp_path / "3/01/01").mkdir()
    assert high_water_mark.position() == 10_000
    high_water_mark.move_to(2**63 - 1)
    assert high_water_mark.position() == 2**63 - 1
