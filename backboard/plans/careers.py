"""Career totals table, maintained incrementally from silver."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backboard.operators.joins import matching
from backboard.plans.compaction import compact_table
from backboard.schemas import LONG, RUN_KEY, STRING, schema
from backboard.session import materialize
from backboard.sources.changes import HighWaterMark
from backboard.sources.lake import Silver
from backboard.sources.layout import Layout
from backboard.sources.tables import BATCH_ID_COLUMN, BatchLog, Table

# Per-game contributions to career totals. The last two count non-null values, so that a sum
# over only nulls stays null after deltas are added and retracted.
_ADDITIVE_MEASURES = {
    "games_played": "CAST(1 AS BIGINT)",
    "shots": "count(*)",
    "made": "sum(shot_made)",
    "points": "sum(points_scored)",
    "shots_with_result": "count(shot_made)",
    "shots_with_points": "count(points_scored)",
}
CAREER_METRICS = ["games_played", "shots", "made", "points"]

MERGES_PER_COMPACTION = 32

_MEASURES_SCHEMA = schema(**dict.fromkeys(_ADDITIVE_MEASURES, LONG))


class CareerTotals:
    """Per-player totals of games, shots, makes and points, counting only the latest run of each game.

    A journal records each merge's corrections per game and player. They sum to a game's current
    contribution, which is retracted when the game is replayed. Merge cost therefore scales with
    the changed games rather than with their players' full history.
    """

    def __init__(self, spark: SparkSession, path: str):
        totals_schema = schema(
            _MEASURES_SCHEMA, player_id=LONG, merge_action=STRING, merge_id=LONG
        )
        self._totals = Table(
            spark,
            f"{path}/totals",
            totals_schema,
            Layout("player_id", ("player_id",), span=1 << 22),
        )
        journal_schema = schema(_MEASURES_SCHEMA, game_id=LONG, player_id=LONG)
        self._journal = BatchLog(
            spark,
            f"{path}/journal",
            journal_schema,
            Layout("game_id", ("game_id",), span=1 << 18),
        )
        self._silver_progress = HighWaterMark(spark, f"{path}/silver_progress")
        self._begun = HighWaterMark(spark, f"{path}/begun")
        self._applied = HighWaterMark(spark, f"{path}/applied")

    def read(self) -> DataFrame:
        """Return one row per player, with ``merge_action`` showing how the latest merge affected it."""
        in_latest_merge = F.col("merge_id") == self._applied.position()
        action = F.when(in_latest_merge, F.col("merge_action")).otherwise("unchanged")
        return self._totals.read().select(
            "player_id", *CAREER_METRICS, action.alias("merge_action")
        )

    def merge(self, silver: Silver) -> None:
        """Insert, update and delete player totals to reflect silver changes. Completes any interrupted merge first."""
        self._totals.recover()
        self._journal.recover()
        merge_id = self._begun.position()
        if self._applied.position() < merge_id:
            # Apply the corrections already in the journal. Any that were not written are recomputed below.
            self._apply(
                merge_id,
                self._journal.read().filter(F.col(BATCH_ID_COLUMN) == merge_id),
            )
        merged_position = self._silver_progress.position()
        latest_position = silver.changes.latest()
        if merged_position != latest_position:
            corrections = materialize(
                self._corrections(silver, merged_position, latest_position)
            )
            self._begun.move_to(merge_id + 1)
            self._journal.put(merge_id + 1, corrections)
            self._apply(merge_id + 1, corrections)
            self._silver_progress.move_to(latest_position)
            if (merge_id + 1) % MERGES_PER_COMPACTION == 0:
                compact_table(self._journal)

    def _corrections(
        self, silver: Silver, merged_position: int, latest_position: int
    ) -> DataFrame:
        if not self._journal.exists():
            return _compute_game_contributions(silver.read())
        changed_games = silver.changes.runs_between(
            merged_position, latest_position
        ).select("game_id")
        current = _compute_game_contributions(silver.table.read_matching(changed_games))
        previous = self._journal.read_matching(changed_games)
        retractions = previous.select(
            "game_id",
            "player_id",
            *((-F.col(name)).alias(name) for name in _ADDITIVE_MEASURES),
        )
        return _sum_deltas(current.unionByName(retractions), ["game_id", "player_id"])

    def _apply(self, merge_id: int, corrections: DataFrame) -> None:
        """Apply corrections to the totals idempotently. Rows that already have this ``merge_id`` are left unchanged."""
        deltas = materialize(_sum_deltas(corrections, ["player_id"]))
        player_scope = self._totals.layout.locate(deltas.select("player_id"))
        existing = self._totals.read_matching(player_scope)
        already_applied = existing.filter(F.col("merge_id") == merge_id)
        pending = deltas.join(
            existing.select("player_id", F.struct("*").alias("old")),
            "player_id",
            "left",
        ).filter(~F.col("old.merge_id").eqNullSafe(merge_id))
        raw_totals = pending.withColumns(
            {
                name: F.zeroifnull(f"old.{name}") + F.col(name)
                for name in _ADDITIVE_MEASURES
            }
        )
        new_totals = raw_totals.withColumns(
            {
                "made": _total_or_null("made", "shots_with_result"),
                "points": _total_or_null("points", "shots_with_points"),
            }
        )
        is_unchanged = F.struct(*CAREER_METRICS) == F.struct(
            *(f"old.{name}" for name in CAREER_METRICS)
        )
        action = (
            F.when(F.col("old").isNull(), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
        )
        merge_metadata = {
            "merge_action": action,
            "merge_id": F.lit(merge_id).cast("long"),
        }
        merged = new_totals.filter(F.col("shots") > 0).withColumns(merge_metadata)
        self._totals.replace(
            player_scope, merged.drop("old").unionByName(already_applied)
        )
        self._applied.move_to(merge_id)


def _total_or_null(total_column: str, count_column: str) -> Column:
    return F.when(F.col(count_column) > 0, F.col(total_column))


def _compute_game_contributions(shots: DataFrame) -> DataFrame:
    """Aggregate each game's latest run by player. The run is selected before null player ids are dropped."""
    latest_runs = shots.groupBy("game_id").agg(F.max("run_id").alias("run_id"))
    player_stats = (
        shots.filter("run_id IS NOT NULL AND player_id IS NOT NULL")
        .groupBy(*RUN_KEY, "player_id")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in _ADDITIVE_MEASURES.items()))
    )
    return matching(player_stats, latest_runs).drop("run_id")


def _sum_deltas(corrections: DataFrame, keys: list[str]) -> DataFrame:
    """Sum corrections by ``keys``, dropping groups in which every measure nets to zero."""
    sums = corrections.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _ADDITIVE_MEASURES)
    )
    return sums.filter(" OR ".join(f"{name} != 0" for name in _ADDITIVE_MEASURES))
