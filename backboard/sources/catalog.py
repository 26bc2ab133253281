"""Catalog registration of the gold tables, so that analysts can query them by name in SQL."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backboard import files
from backboard.session import run_concurrently
from backboard.sources.lake import GOLD_LAYOUTS, Gold
from backboard.sources.layout import PARTITION_COLUMN
from backboard.sources.tables import Table

DEFAULT_NAMESPACE = "analytics"

_PROVISIONAL_PROPERTY = "backboard.provisional"


class TableNameConflictError(RuntimeError):
    """Raised when a table with the same name already exists and points to a different location."""


def register_gold(
    gold: Gold,
    namespace: str = DEFAULT_NAMESPACE,
    namespace_location: str | None = None,
    provisional: bool = False,
) -> dict[str, str]:
    """Register the gold folders as external tables and return their qualified names. No data is copied or moved.

    The gold and compaction jobs then keep the catalog entries up to date. An existing table at another
    location raises an error, unless it was registered as ``provisional``, which is intended for trial runs.
    """
    spark = gold.spark
    location_clause = (
        f" LOCATION {_quote_string_literal(namespace_location)}"
        if namespace_location
        else ""
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_namespace(namespace)}{location_clause}"
    )
    files.touch(spark, f"{gold.path}/_registered/schema={quote(namespace, safe='')}")
    names = {name: qualified_table_name(name, namespace) for name in gold.tables}
    run_concurrently(
        spark,
        [
            partial(_register_table, gold.tables[name], names[name], provisional)
            for name in names
        ],
    )
    return names


def qualified_table_name(name: str, namespace: str = DEFAULT_NAMESPACE) -> str:
    """Return the namespace-qualified SQL name of a gold table."""
    return f"{_quote_namespace(namespace)}.{name}"


def refresh_registered_tables(
    gold: Gold, name: str, folders: Iterable[int] | None = None
) -> None:
    """Refresh every catalog entry for a table. Add the partitions in ``folders``, or recover all by default."""
    spark, table = gold.spark, gold.tables[name]
    for entry in files.list_names(spark, f"{gold.path}/_registered", "schema=*"):
        qualified_name = qualified_table_name(
            name, unquote(entry.removeprefix("schema="))
        )
        if not spark.catalog.tableExists(qualified_name) or not _location_matches(
            _describe_table(spark, qualified_name), table
        ):
            continue
        if folders is None:
            spark.catalog.recoverPartitions(qualified_name)
        elif existing_folders := files.filter_existing_names(
            spark, table.path, [f"{PARTITION_COLUMN}={folder}" for folder in folders]
        ):
            partition_specs = " ".join(
                f"PARTITION ({folder})" for folder in existing_folders
            )
            spark.sql(
                f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {partition_specs}"
            )
        spark.catalog.refreshTable(qualified_name)


def build_game_filter(name: str, game_id: int | str) -> str:
    """Build a SQL predicate that prunes a table to one partition for a game ID (a number or a ``:parameter``)."""
    return f"{PARTITION_COLUMN} = {GOLD_LAYOUTS[name].folder_sql(f'CAST({game_id} AS BIGINT)')} AND game_id = {game_id}"


def read_run_rows(
    spark: SparkSession,
    name: str,
    game_id: int,
    run_id: int,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Read one run's rows from a registered table, scanning a single partition."""
    df = spark.table(qualified_table_name(name, namespace))
    return (
        df.filter(build_game_filter(name, int(game_id)))
        .filter(F.col("run_id") == run_id)
        .drop(PARTITION_COLUMN)
    )


def _quote_namespace(namespace: str) -> str:
    return ".".join(
        "`" + part.replace("`", "``") + "`" for part in namespace.split(".")
    )


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }


def _location_matches(metadata: dict[str, str], table: Table) -> bool:
    location = metadata.get("Location")
    return bool(location) and files.qualify_path(
        table.spark, location
    ) == files.qualify_path(table.spark, table.path)


def _register_table(table: Table, name: str, provisional: bool) -> None:
    spark = table.spark
    location = files.qualify_path(table.spark, table.path)
    if spark.catalog.tableExists(name):
        metadata = _describe_table(spark, name)
        if not _location_matches(metadata, table):
            if metadata.get(
                "Type"
            ) != "EXTERNAL" or f"{_PROVISIONAL_PROPERTY}=true" not in metadata.get(
                "Table Properties", ""
            ):
                raise TableNameConflictError(
                    f"{name} exists and does not show {location}."
                )
            spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.schema().toDDL()}, {PARTITION_COLUMN} INT) "
        f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {_quote_string_literal(location)} "
        f"TBLPROPERTIES ('{_PROVISIONAL_PROPERTY}' = {str(provisional).lower()})"
    )
    spark.catalog.recoverPartitions(name)


def _quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_sql_query(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views under their names and run a SQL query against them.

    Each ``:name`` in the query is bound as a value, which prevents SQL injection through parameters.
    Query errors propagate to the caller.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(parameters or {}))
