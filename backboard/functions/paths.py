"""Partition parsing for bronze file paths: ``.../game_id=<g>/run_id=<r>/date=<YYYY-MM-DD>/...``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from backboard.schemas import RUN_KEY

RUN_FOLDER_PATTERN = "game_id=([0-9]+)/run_id=([0-9]+)/"
# Backboard's own writer also writes runs with negative IDs, directly under the root.
SIGNED_RUN_FOLDER_PATTERN = "^game_id=(-?[0-9]+)/run_id=(-?[0-9]+)/"
DATE_FOLDER_PATTERN = "(?:^|/)date=([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def in_run_folder(path: Column) -> Column:
    """Return whether the file is inside a run directory."""
    return path.rlike(RUN_FOLDER_PATTERN)


def extract_run_folder(path: Column) -> Column:
    """Return the path up to and including the run directory, or an empty string if there is none."""
    return F.regexp_extract(
        path, f"(?s){SIGNED_RUN_FOLDER_PATTERN}|^.*?{RUN_FOLDER_PATTERN}", 0
    )


def canonical_run_folder() -> Column:
    """Build the writer's partition path from the ``game_id`` and ``run_id`` columns."""
    return F.format_string("game_id=%s/run_id=%s/", *RUN_KEY)


def extract_partition_ids(
    path: Column, pattern: str = RUN_FOLDER_PATTERN
) -> list[Column]:
    """Extract ``game_id`` and ``run_id`` from the path, or nulls if it does not match."""
    partition_values = (
        F.regexp_extract(path, pattern, group).try_cast("long") for group in (1, 2)
    )
    return [value.alias(name) for value, name in zip(partition_values, RUN_KEY)]


def extract_signed_partition_ids(path: Column) -> list[Column]:
    """Like :func:`extract_partition_ids`, but also accept runs written with negative IDs."""
    return extract_partition_ids(
        extract_run_folder(path), SIGNED_RUN_FOLDER_PATTERN.removeprefix("^") + r"\z"
    )


def extract_partition_date(path: Column) -> Column:
    """Extract the ingestion date from the path, or null if it is missing or invalid."""
    return F.regexp_extract(path, DATE_FOLDER_PATTERN, 1).try_cast("date")
