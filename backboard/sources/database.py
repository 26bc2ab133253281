"""Readers for source games and shots, from a relational database or a folder of Parquet exports."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backboard import schemas
from backboard.operators.joins import matching
from backboard.session import get_shuffle_partitions

EXPORTED_TABLES = {
    "games": schemas.GAMES,
    "shots": schemas.SHOTS,
    "load_state": schemas.LOAD_STATE,
    "load_runs": schemas.LOAD_RUNS,
    "shot_messages": schemas.MESSAGES,
    "bronze_lines": schemas.BRONZE_LINES,
    "shot_events": schemas.LANDED_EVENTS,
    "chart_requests": schemas.CHART_REQUESTS,
}


def export_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet export under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``EXPORTED_TABLES`` with its declared schema."""
    return spark.read.schema(EXPORTED_TABLES[name]).parquet(export_path(data_dir, name))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a database table in parallel, range-partitioned on the first of ``columns``, and cast it to that schema.

    ``options`` are passed to Spark's JDBC source; ``numPartitions`` limits the number of connections.
    """
    partition_column = columns.names[0]
    jdbc_options = {
        "url": url,
        "numPartitions": get_shuffle_partitions(spark),
        **(options or {}),
    }

    def load(**read_options) -> DataFrame:
        return spark.read.format("jdbc").options(**jdbc_options, **read_options).load()

    [(min_id, max_id)] = load(
        query=f"SELECT MIN({partition_column}) AS low_id, MAX({partition_column}) AS high_id FROM {table}"
    ).collect()
    partition_options = (
        {}
        if min_id is None
        else {
            "partitionColumn": partition_column,
            "lowerBound": min_id,
            "upperBound": max_id,
        }
    )
    return load(dbtable=table, **partition_options).select(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in columns)
    )


@dataclass(frozen=True)
class Source:
    """The games and shots tables that the sender reads."""

    games: DataFrame
    shots: DataFrame

    @classmethod
    def from_exports(cls, spark: SparkSession, data_dir: str) -> "Source":
        """Create a source from ``games.parquet`` and ``shots.parquet`` in ``data_dir``."""
        return cls(
            read_export(spark, data_dir, "games"), read_export(spark, data_dir, "shots")
        )

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        games_table: str = "Games",
        shots_table: str = "Shots",
    ) -> "Source":
        """Create a source that reads the games and shots tables over JDBC."""
        return cls(
            read_jdbc(spark, url, games_table, schemas.GAMES, options),
            read_jdbc(spark, url, shots_table, schemas.SHOTS, options),
        )


def scan_source_shots(source: Source, games: DataFrame) -> DataFrame:
    """Return the shots of the games in ``games.game_id``, pushing the ID range filter down to the source."""
    [(min_id, max_id)] = games.agg(F.min("game_id"), F.max("game_id")).collect()
    return matching(
        source.shots.filter(F.col("game_id").between(min_id, max_id)),
        games.select("game_id"),
    )
