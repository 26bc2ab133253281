"""Parse and profile bronze data, provided as one row per line with ``object_path`` and ``line_text``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backboard import schemas
from backboard.functions import paths
from backboard.functions.json_lines import with_json_value_types, with_json_object
from backboard.operators.messages import SHOT
from backboard.schemas import LONG, RUN_KEY, STRING, schema
from backboard.session import materialize


def _partition_ids() -> list[Column]:
    return paths.extract_partition_ids(F.col("object_path"))


def scan_bronze_lines(
    lines: DataFrame, extra_fields: StructType | Sequence = ()
) -> DataFrame:
    """Parse each non-blank line in a run folder into a typed event with its ``object_path`` and landing ``date``.

    Ids come from the JSON, never from the path. Malformed lines produce nulls instead of raising.
    ``extra_fields`` are parsed in addition to the fixed event schema and appended as the last columns.
    """
    non_blank_lines = lines.filter(
        paths.in_run_folder(F.col("object_path")) & F.col("line_text").rlike(r"\S")
    )
    return parse_lines(non_blank_lines, extra_fields)


def parse_lines(
    lines: DataFrame, extra_fields: StructType | Sequence = ()
) -> DataFrame:
    """Parse lines like :func:`scan_bronze_lines`, but keep blank lines and lines outside run folders."""
    event_schema = StructType([*schemas.EVENT, *extra_fields])
    return with_json_object(
        lines, "event", F.col("line_text"), event_schema, bare_non_finite=True
    ).select(
        "object_path",
        *(f"event.{name}" for name in schemas.EVENT.names),
        paths.extract_partition_date(F.col("object_path")).alias("date"),
        *(f"event.{field.name}" for field in extra_fields),
    )


def filter_matching_partition(events: DataFrame) -> DataFrame:
    """Keep the events whose ``game_id`` and ``run_id`` match their partition path."""
    game_id, run_id = paths.extract_signed_partition_ids(F.col("object_path"))
    return events.filter((F.col("game_id") == game_id) & (F.col("run_id") == run_id))


def count_lines_per_run(lines: DataFrame) -> DataFrame:
    """Count the rows read from each run's partitions as ``lines_read``."""
    per_file = lines.groupBy("object_path").count()
    return per_file.groupBy(
        *paths.extract_signed_partition_ids(F.col("object_path"))
    ).agg(F.sum("count").alias("lines_read"))


def extract_runs_from_paths(files: DataFrame) -> DataFrame:
    """Return the distinct run keys parsed from ``object_path``."""
    return files.select(*_partition_ids()).dropna().distinct()


def bronze_runs(events: DataFrame) -> DataFrame:
    """Return the distinct run keys in the shot payloads, including keys with null ids."""
    return events.filter(F.col("type") == SHOT).select(*RUN_KEY).distinct()


def get_latest_run(runs: DataFrame) -> DataFrame:
    """Return the run with the highest ``run_id``, if any, breaking ties by the lowest ``game_id``."""
    return runs.select(*RUN_KEY).dropna().orderBy(F.desc("run_id"), "game_id").limit(1)


def bronze_run_listing(lines: DataFrame) -> DataFrame:
    """Summarize each run partition: file and line counts, date range, and mismatches between payload and path ids."""
    event = F.col("event")
    event_schema = schema(type=STRING, game_id=LONG, run_id=LONG)
    parsed = with_json_object(
        lines, "event", F.col("line_text"), event_schema, bare_non_finite=True
    )
    payload_run_key = F.when(
        event["type"] == SHOT, F.struct("event.game_id", "event.run_id")
    )
    # Pre-aggregate by file so that each path is parsed a few times instead of once per line.
    per_file = (
        parsed.groupBy("object_path", payload_run_key.alias("payload"))
        .agg(F.count("*").alias("lines"))
        .select(
            "*",
            *_partition_ids(),
            paths.extract_partition_date(F.col("object_path")).alias("date"),
        )
        .dropna(subset=RUN_KEY)
    )
    listing = materialize(
        per_file.groupBy(*RUN_KEY).agg(
            F.count_distinct("object_path").alias("file_count"),
            F.sum("lines").alias("line_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("payload").alias("payload_runs"),
            F.sum(
                F.when(
                    F.col("payload") != F.struct(*RUN_KEY), F.col("lines")
                ).otherwise(0)
            ).alias("foreign_lines"),
        )
    )
    return listing.withColumn(
        "is_latest",
        F.struct(*RUN_KEY) == get_latest_run(listing).select(F.struct("*")).scalar(),
    )


def bronze_field_profile(lines: DataFrame) -> DataFrame:
    """Profile top-level JSON keys and their value types, including keys that are not in the event schema."""
    parsed = with_json_value_types(lines, "fields", F.col("line_text"))
    keys = F.col("fields.key")
    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    entries = parsed.withColumn(
        "from_end", F.when(has_duplicate_keys, F.reverse(keys))
    ).select(
        "object_path", "from_end", F.posexplode_outer("fields").alias("index", "field")
    )
    is_last_for_key = "from_end IS NULL OR index + array_position(from_end, field.key) = size(from_end)"
    per_file = (
        entries.filter(F.col("index").isNotNull())
        .filter(is_last_for_key)
        .groupBy("object_path", "field")
        .count()
    )
    return (
        per_file.groupBy(
            F.col("field.key").alias("field_name"),
            F.col("field.kind").alias("value_kind"),
        )
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("object_path").alias("file_count"),
        )
        .withColumn("in_schema", F.col("field_name").isin(schemas.EVENT.names))
    )
