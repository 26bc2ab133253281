"""Storage for the silver and gold layers, and the standard lake directory structure."""

from pyspark.sql import DataFrame, SparkSession

from backboard import schemas
from backboard.schemas import LONG, STRING, schema
from backboard.session import empty_dataframe
from backboard.sources.bronze import BronzeFolder
from backboard.sources.changes import HighWaterMark, ChangeLog
from backboard.sources.layout import layout_by_run
from backboard.sources.ledger import Ledger
from backboard.sources.tables import Table
from backboard.sources.topic import FolderTopic

GOLD_LAYOUTS = {
    "player_stats": layout_by_run("player_id"),
    "game_stats": layout_by_run(),
    "shot_chart_data": layout_by_run("player_id", "event_id", per_shot=True),
    "temporal_trends": layout_by_run("period"),
    "shot_zone_analysis": layout_by_run("player_id"),
    "player_performance_summary": layout_by_run("player_id"),
}


class Silver:
    """The table of cleaned shots. ``changes`` logs the runs affected by each write for downstream layers.

    Incremental loads are tracked by ``bronze_progress``, or by ``loaded_files`` if bronze has no change log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = Table(
            spark, path, schemas.SILVER, layout_by_run("event_id", per_shot=True)
        )
        self.changes = ChangeLog(spark, f"{self.table.path}/_changes")
        self.bronze_progress = HighWaterMark(
            spark, f"{self.table.path}/_bronze_progress"
        )
        loaded_files_schema = schema(schemas.RUNS, object_path=STRING, length=LONG)
        self.loaded_files = Table(
            spark,
            f"{self.table.path}/_loaded_files",
            loaded_files_schema,
            layout_by_run(),
        )

    def read(self) -> DataFrame:
        """Read all rows. Columns added after a row was written are null for that row."""
        return self.table.read()

    def read_runs(self, runs: DataFrame) -> DataFrame:
        """Read the rows for the given runs."""
        return self.table.read_matching(runs.select(*schemas.RUN_KEY))

    def replace_runs(self, runs: DataFrame, df: DataFrame) -> DataFrame:
        """Replace the rows of ``runs`` with ``df`` and return the logged runs. Runs with no new rows are deleted."""
        with self.changes.writing(runs) as logged_runs:
            self.table.replace(logged_runs, df)
        return logged_runs

    def delete_runs(self, runs: DataFrame) -> None:
        """Delete ``runs`` from the table."""
        self.replace_runs(runs, empty_dataframe(self.spark, schemas.SILVER))


class Gold:
    """The six analytics tables, each in a directory named after it and sorted by run, then by player."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("Gold needs a location.")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.tables = {
            name: Table(spark, f"{self.path}/{name}", table_schema, GOLD_LAYOUTS[name])
            for name, table_schema in schemas.GOLD.items()
        }

    def read(self, name: str) -> DataFrame:
        """Read a gold table by name."""
        return self.tables[name].read()

    def read_all(self, **ids: int) -> dict[str, DataFrame]:
        """Read all tables, keyed by name. Raise if any is missing, so that a wrong path fails fast.

        Pass ``game_id`` and optionally ``run_id`` to read only the matching rows, from one partition per table.
        """
        if missing := [
            name for name, table in self.tables.items() if not table.exists()
        ]:
            raise FileNotFoundError(
                f"{self.path} lacks the gold tables {', '.join(missing)}."
            )
        return {
            name: table.read_key(**ids) if ids else table.read()
            for name, table in self.tables.items()
        }

    def progress(self, name: str) -> HighWaterMark:
        """Return the high-water mark of the silver changes applied to a table."""
        return HighWaterMark(self.spark, f"{self.path}/_progress/{name}")


class Lake:
    """All storage for the source-to-gold pipeline under one root. An existing bronze layer may live elsewhere."""

    def __init__(self, spark: SparkSession, root: str, bronze_path: str | None = None):
        if not root:
            raise ValueError("A lake needs a location.")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.ledger = Ledger(spark, f"{self.root}/ledger")
        self.topic = FolderTopic(spark, f"{self.root}/topic")
        self.landing_state = f"{self.root}/landing"
        self.bronze = BronzeFolder(spark, bronze_path or f"{self.root}/bronze")
        self.silver = Silver(spark, f"{self.root}/silver")
        self.gold = Gold(spark, f"{self.root}/gold")
