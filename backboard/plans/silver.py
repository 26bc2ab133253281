"""Jobs that write the silver layer. Each overwrites whole runs, so it is idempotent."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from backboard import schemas
from backboard.clock import resolve_utc_now
from backboard.operators import quality
from backboard.operators.bronze import (
    bronze_runs,
    scan_bronze_lines,
    filter_matching_partition,
    count_lines_per_run,
    parse_lines,
)
from backboard.operators.joins import skew_safe_join, matching, not_matching
from backboard.operators.silver import (
    drop_derived_columns,
    get_current_runs,
    get_rejected_events,
    silver_shots,
    filter_valid_events,
)
from backboard.schemas import EVENT_KEY, RUN_KEY, STRING, schema
from backboard.session import materialize, run_concurrently, stage
from backboard.sources.bronze import Bronze, BronzeFolder, with_run_folder
from backboard.sources.lake import Silver
from backboard.sources.layout import layout_by_run
from backboard.sources.tables import Table

log = logging.getLogger(__name__)

_COUNT_COLUMNS = (
    "bronze_count",
    "silver_count",
    "records_removed",
    "invalid_coordinates",
    "invalid_shot_types",
)


class VerificationError(RuntimeError):
    """Raised when the row count read back from a layer does not match the count written."""


@dataclass(frozen=True)
class SilverReport:
    """Metrics for a silver load: overall ``totals``, per-run counts, and shot counts by type and outcome."""

    totals: dict[str, int]
    runs: DataFrame
    shot_types: DataFrame


def write_events_to_silver(events: DataFrame, silver: Silver, as_of: datetime) -> None:
    """Clean already-typed events and overwrite their runs in silver."""
    silver.replace_runs(_get_runs_with_game_id(events), silver_shots(events, as_of))


def bronze_to_silver(
    bronze: Bronze,
    silver: Silver,
    as_of: datetime | None = None,
    runs: DataFrame | None = None,
) -> SilverReport:
    """Load cleaned bronze events into silver, verify the stored row counts, and return a quality report.

    Without ``runs``, all files are read and each shot is assigned by the run key in its payload. Runs
    with a bronze folder are overwritten; shots belonging to any other run are upserted into silver
    by event key. With ``runs``, only their folders are read, and shots in the wrong folder are dropped.
    """
    if runs is not None:
        return _overwrite_runs(
            materialize(_parse_events_matching_folder(bronze.lines_of(runs))),
            runs,
            silver,
            as_of,
        )
    events = materialize(scan_bronze_lines(bronze.lines()).drop("object_path"))
    event_runs = _get_runs_with_game_id(events)
    folder_runs = with_run_folder(bronze.listing()).select(*RUN_KEY)
    silver.table.recover()
    existing_rows = (
        materialize(silver.read_runs(stage(not_matching(event_runs, folder_runs))))
        if silver.table.exists()
        else None
    )
    return _overwrite_runs(
        events, event_runs.union(folder_runs).distinct(), silver, as_of, existing_rows
    )


def _get_runs_with_game_id(events: DataFrame) -> DataFrame:
    return bronze_runs(events).filter(F.col("game_id").isNotNull())


def _parse_events_matching_folder(lines: DataFrame) -> DataFrame:
    return filter_matching_partition(parse_lines(lines)).drop("object_path")


def _overwrite_runs(
    events: DataFrame,
    runs: DataFrame,
    silver: Silver,
    as_of: datetime | None,
    existing_rows: DataFrame | None = None,
) -> SilverReport:
    """Overwrite ``runs`` with the cleaned ``events``, merged with any ``existing_rows``, and verify the write."""
    expected_counts = quality.cleaning_report(events).withColumn(
        "rows_carried", F.lit(0)
    )
    if existing_rows is not None:
        retained_rows = not_matching(
            existing_rows, filter_valid_events(events).select(*EVENT_KEY)
        )
        expected_counts = quality.with_run_row_counts(
            expected_counts.drop("rows_carried"), retained_rows, "rows_carried"
        )
        events = events.unionByName(
            drop_derived_columns(existing_rows), allowMissingColumns=True
        )
    stored_rows = silver.read_runs(
        silver.replace_runs(runs, silver_shots(events, resolve_utc_now(as_of)))
    )
    (totals, run_counts), shot_types = run_concurrently(
        silver.spark,
        [
            lambda: _verify_row_counts(expected_counts, stored_rows),
            lambda: materialize(quality.count_shots_by_type(stored_rows)),
        ],
    )
    return SilverReport(totals, run_counts, shot_types)


def _verify_row_counts(
    expected_counts: DataFrame, stored_rows: DataFrame
) -> tuple[dict[str, int], DataFrame]:
    actual_counts = quality.build_quality_report(stored_rows).withColumnRenamed(
        "silver_count", "stored_rows"
    )
    run_counts = materialize(
        skew_safe_join(expected_counts, actual_counts, RUN_KEY, "left")
        .fillna(0, [name for name in actual_counts.columns if name not in RUN_KEY])
        .withColumn("verified", F.expr("stored_rows = silver_count + rows_carried"))
    )
    sum_exprs = (F.zeroifnull(F.sum(name)) for name in _COUNT_COLUMNS)
    [(mismatch_count, *counts)] = run_counts.agg(
        F.count_if(~F.col("verified")), *sum_exprs
    ).collect()
    if mismatch_count:
        raise VerificationError(
            f"{mismatch_count} runs do not read back with the number of rows written."
        )
    totals = dict(zip(_COUNT_COLUMNS, counts))
    log.info("Loaded and verified silver: %s", totals)
    return totals, run_counts


def load_landed_runs(
    bronze: BronzeFolder, silver: Silver, as_of: datetime | None = None
) -> SilverReport | None:
    """Incrementally load runs landed or appended to since the last call. Returns None if there are none.

    Only those runs' folders are read. If a run has fewer lines than were landed, the load fails
    before writing. Falls back to :func:`load_changed_files` when bronze has no change log.
    """
    if not bronze.is_logged():
        return load_changed_files(bronze, silver, as_of)[1]
    loaded_position = silver.bronze_progress.position()
    latest_position = bronze.changes.latest()
    if loaded_position == latest_position:
        return None
    changed_runs = bronze.changes.runs_between(loaded_position, latest_position)
    parsed = materialize(parse_lines(bronze.lines_of(changed_runs)))
    if (
        incomplete_run := skew_safe_join(
            changed_runs, count_lines_per_run(parsed), RUN_KEY, "left"
        )
        .filter("zeroifnull(lines_read) < lines")
        .first()
    ):
        raise VerificationError(
            f"Game {incomplete_run.game_id}, run {incomplete_run.run_id}: {incomplete_run.lines} lines were landed, {incomplete_run.lines_read or 0} read."
        )
    report = _overwrite_runs(
        filter_matching_partition(parsed).drop("object_path"),
        changed_runs.select(*RUN_KEY).distinct(),
        silver,
        as_of,
    )
    silver.bronze_progress.move_to(latest_position)
    return report


def load_changed_files(
    bronze: Bronze, silver: Silver, as_of: datetime | None = None
) -> tuple[DataFrame, SilverReport | None]:
    """Incrementally load externally written bronze by reloading every run with a new or resized file.

    Modification times are ignored, and nothing is written to bronze. Returns those runs with their
    ``reason`` (``new`` or ``changed``) and ``file_count``, and the report (None if nothing changed).
    """
    listed_files = stage(with_run_folder(bronze.listing()))
    loaded_files = silver.loaded_files.read()
    all_files = listed_files.withColumn("is_listed", F.lit(True)).unionByName(
        loaded_files, allowMissingColumns=True
    )
    file_status = all_files.groupBy(*loaded_files.columns).agg(
        F.count("is_listed").alias("present"),
        F.bool_or(F.col("is_listed").isNull()).alias("loaded"),
    )
    runs = stage(
        file_status.groupBy(*RUN_KEY)
        .agg(
            F.when(F.bool_or("loaded"), "changed").otherwise("new").alias("reason"),
            F.sum("present").alias("file_count"),
            F.bool_and("loaded").alias("in_step"),
        )
        .filter("NOT in_step")
        .drop("in_step")
    )
    if runs.isEmpty():
        return runs, None
    files_to_load = matching(listed_files, runs.select(*RUN_KEY))
    report = _overwrite_runs(
        materialize(_parse_events_matching_folder(bronze.lines_in(files_to_load))),
        runs,
        silver,
        as_of,
    )
    silver.loaded_files.append(
        not_matching(files_to_load.select(*loaded_files.columns), loaded_files)
    )
    return runs, report


def replace_runs(
    bronze: Bronze,
    silver: Silver,
    as_of: datetime,
    added_fields: Sequence[StructField] = (),
) -> None:
    """Overwrite exactly the runs that have a folder in ``bronze``, including those with no valid lines.

    A run's shots are loaded from any file that contains them; shots of other runs are dropped.
    ``added_fields`` are also parsed from the JSON and added to the silver schema.
    """
    runs = stage(bronze.runs())
    events = matching(
        scan_bronze_lines(bronze.lines(), added_fields).drop("object_path"), runs
    )
    silver.replace_runs(runs, silver_shots(events, as_of))


def backfill_missing_runs(
    bronze: Bronze, silver: Silver, as_of: datetime | None = None
) -> DataFrame:
    """Load every bronze run missing from silver. Returns each run's ``action`` and its verified row count."""
    silver.table.recover()
    runs = stage(bronze.runs())
    scope = silver.table.layout.locate(runs)
    counts_before = materialize(
        quality.with_run_row_counts(
            runs, silver.table.read_matching(scope), "rows_before"
        )
    )
    missing_runs = counts_before.filter(F.col("rows_before") == 0)
    new_rows = materialize(
        silver_shots(
            _parse_events_matching_folder(bronze.lines_of(missing_runs)),
            resolve_utc_now(as_of),
        )
    )
    silver.replace_runs(missing_runs, new_rows)

    action = (
        F.when(F.col("rows_before") > 0, "skipped")
        .when(F.col("rows_new") > 0, "loaded")
        .otherwise("empty")
    )
    expected_counts = quality.with_run_row_counts(
        counts_before, new_rows, "rows_new"
    ).select(
        *RUN_KEY,
        action.alias("action"),
        F.expr("rows_before + rows_new AS expected_rows"),
    )
    return materialize(
        quality.verify_write(expected_counts, silver.table.read_matching(scope))
    )


def purge_superseded_runs(silver: Silver, ledger: DataFrame) -> DataFrame:
    """Delete runs older than their game's current run. Returns every run with its row counts before and after."""
    silver.table.recover()
    counts_before = materialize(
        silver.read().groupBy(*RUN_KEY).agg(F.count("*").alias("rows_before"))
    )
    current_runs = get_current_runs(counts_before, ledger).withColumnRenamed(
        "run_id", "current_run_id"
    )
    runs = materialize(
        skew_safe_join(counts_before, current_runs, ["game_id"], "left").select(
            *RUN_KEY,
            "current_run_id",
            F.expr("(run_id < current_run_id) IS TRUE AS purged"),
            "rows_before",
        )
    )
    silver.delete_runs(runs.filter("purged"))
    return materialize(quality.with_run_row_counts(runs, silver.read(), "rows_after"))


def quarantine_rejected_events(events: DataFrame, path: str) -> Table:
    """Write rejected events and their rejection reason to a quarantine table, overwriting the input's runs."""
    quarantine_schema = schema(schemas.LANDED_EVENTS, reason=STRING)
    table = Table(
        events.sparkSession,
        path,
        quarantine_schema,
        layout_by_run("event_id", per_shot=True),
    )
    table.replace(
        events.select(*RUN_KEY).distinct(), materialize(get_rejected_events(events))
    )
    return table
