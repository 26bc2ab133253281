"""Persistent producer state: the run ledger and the cursor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backboard import schemas
from backboard.operators.ledger import CURSOR_ROW_ID, get_latest_entries, stored_cursor
from backboard.schemas import LONG, schema
from backboard.sources.layout import Layout
from backboard.sources.tables import Table


class Ledger:
    """Producer state stored in append-only tables, so that a failure cannot corrupt the history.

    ``sent_ahead`` tracks games delivered while a rejected game blocked the cursor from advancing.
    """

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("A ledger needs a location.")
        self.spark = spark
        self._entries = Table(
            spark,
            f"{path}/runs",
            schemas.LOAD_RUNS,
            Layout("run_id", ("run_id",), span=1 << 24),
        )
        self._cursors = Table(
            spark, f"{path}/cursor", schemas.LOAD_STATE, Layout("id", ("id",))
        )
        self._taken_ids = Table(
            spark,
            f"{path}/taken_ids",
            schema(run_id=LONG),
            Layout("run_id", ("run_id",)),
        )
        self.sent_ahead = Table(
            spark,
            f"{path}/sent_ahead",
            schemas.GAMES,
            Layout("id", ("id",), span=1 << 24),
        )

    def read(self) -> DataFrame:
        """Return the latest entry for each run."""
        return get_latest_entries(self._entries.read())

    def record(self, entries: DataFrame) -> None:
        """Append ledger entries. On read, a run's outcome supersedes its start entry."""
        self._entries.append(entries)

    def last_run_id(self) -> int:
        """Return the highest allocated or reserved run id, or 0 if there is none."""
        [(run_id,)] = (
            self._entries.read()
            .select("run_id")
            .union(self._taken_ids.read())
            .agg(F.max("run_id"))
            .collect()
        )
        return run_id or 0

    def avoid_run_ids(self, runs: DataFrame) -> None:
        """Reserve all ids up to the highest ``run_id`` in ``runs``, which may be missing from the ledger."""
        self._taken_ids.append(runs.agg(F.max("run_id").alias("run_id")))

    def cursor(self) -> int:
        """Return the id of the last game sent, or 0 if there is none."""
        return stored_cursor(self._cursors.read())

    def move_cursor(self, game_id: int) -> None:
        """Advance the cursor to ``game_id``."""
        columns = F.lit(CURSOR_ROW_ID).alias("id"), F.lit(game_id).alias(
            "last_processed_game_id"
        )
        self._cursors.append(
            self.spark.range(1, numPartitions=1).select(*columns).to(schemas.LOAD_STATE)
        )
