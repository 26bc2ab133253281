"""Queries that compute, store and publish the gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backboard.operators import gold, quality
from backboard.plans import flow
from backboard.plans.careers import CareerTotals
from backboard.plans.silver import replace_runs
from backboard.queries import inputs
from backboard.queries.inputs import AS_OF
from backboard.schemas import RUN_KEY
from backboard.session import materialize, new_scratch_path
from backboard.sources import catalog
from backboard.sources.database import Source, read_export
from backboard.sources.lake import Lake

ZONE_RELIANCE_SQL = """
    SELECT player_id, game_id, run_id, zones.attempts, zones.points,
           players.total_shots AS player_shots,
           games.total_points AS game_points,
           zones.attempts / players.total_shots AS attempt_share,
           try_divide(zones.points, games.total_points) AS point_share
    FROM shot_zone_analysis AS zones
    JOIN player_stats AS players USING (player_id, game_id, run_id)
    JOIN game_stats AS games USING (game_id, run_id)
    WHERE zones.shot_zone = :zone AND zones.attempts >= :min_attempts
"""


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shooting statistics per player and game run."""
    return gold.player_stats(inputs.silver(spark, data_dir))


def game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, shooting statistics and pace per game run."""
    return gold.game_stats(inputs.silver(spark, data_dir))


def shot_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shot-level chart table, sorted by run and player. Returns the stored rows."""
    table = inputs.create_empty_lake(spark).gold.tables["shot_chart_data"]
    table.append(gold.shot_chart_data(inputs.silver(spark, data_dir)))
    return table.read()


def temporal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shot volume, accuracy and scoring per game run and period."""
    return gold.temporal_trends(inputs.silver(spark, data_dir))


def shot_zone_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shooting statistics per player, game run and distance zone."""
    return gold.shot_zone_analysis(inputs.silver(spark, data_dir))


def player_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player summary table, with one row per player and game run."""
    return gold.player_performance_summary(inputs.silver(spark, data_dir))


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and build gold from it. Returns each table's row, shot and point totals per run."""
    return quality.compute_gold_run_totals(
        inputs.create_lake_with_gold(spark, data_dir).gold.read_all()
    )


def source_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end for all pending games. Returns the stored player statistics."""
    lake = inputs.create_lake_with_ledger(spark, data_dir)
    flow.source_to_gold(Source.from_exports(spark, data_dir), lake, AS_OF)
    return lake.gold.read("player_stats")


def take_over_installation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the pipeline from the exported ledger, cursor, silver, bronze and topic. Returns every run in gold."""
    bronze = inputs.read_bronze_archive(spark, data_dir).unpack(
        new_scratch_path(spark, "bronze")
    )
    lake = Lake(spark, new_scratch_path(spark, "lake"), bronze.path)
    read_export(spark, data_dir, "shot_messages").write.parquet(lake.topic.path)
    source = Source.from_exports(spark, data_dir)
    ledger = read_export(spark, data_dir, "load_runs")
    flow.take_over(
        source,
        lake,
        ledger,
        inputs.cursor(spark, data_dir),
        inputs.silver(spark, data_dir),
        AS_OF,
    )
    runs = lake.gold.read("game_stats").join(lake.ledger.read(), RUN_KEY, "left")
    cursor = F.lit(lake.ledger.cursor()).cast("long").alias("cursor_after")
    return runs.select(
        *RUN_KEY, "total_shots", "total_points", "unique_players", "status", cursor
    )


def latest_run_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver and gold with the latest bronze run. Returns the game statistics with that run flagged."""
    lake = inputs.create_lake_with_gold(spark, data_dir)
    game_id, run_id = flow.latest_run_refresh(
        inputs.read_bronze_archive(spark, data_dir), lake.silver, lake.gold, AS_OF
    )
    is_refreshed = F.col("game_id").eqNullSafe(game_id) & F.col("run_id").eqNullSafe(
        run_id
    )
    return lake.gold.read("game_stats").withColumn("refreshed", is_refreshed)


def register_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold and register it in the ``analytics`` schema. Returns each table's row count via the catalog.

    The second registration is a no-op. The catalog entries are provisional, so a later run can replace them.
    """
    lake = inputs.create_lake_with_gold(spark, data_dir)
    catalog.register_gold(
        lake.gold, namespace_location=f"{lake.root}/catalog", provisional=True
    )
    qualified_names = catalog.register_gold(lake.gold)
    return materialize(
        quality.count_gold_rows(
            {
                name: spark.table(qualified_name)
                for name, qualified_name in qualified_names.items()
            }
        )
    )


def gold_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SQL with named parameters to find players with at least five three-point zone attempts in a game."""
    tables = inputs.create_lake_with_gold(spark, data_dir).gold.read_all()
    return catalog.run_sql_query(
        spark, tables, ZONE_RELIANCE_SQL, {"zone": "three_point", "min_attempts": 5}
    )


def career_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write career totals, load the bronze runs, and merge them in incrementally. Returns the updated totals."""
    silver = inputs.create_lake_with_silver(spark, data_dir).silver
    totals = CareerTotals(spark, new_scratch_path(spark, "careers"))
    totals.merge(silver)
    replace_runs(inputs.read_bronze_archive(spark, data_dir), silver, AS_OF)
    totals.merge(silver)
    return totals.read()
