"""Serve the dashboard's three pages for a given selection, using only the registered gold tables.

Dropdown options come from ``game_stats``, the smallest table. A selected run is read from one partition.
Omitted selections default to the latest run, the latest game's latest run, and that run's lowest player id.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backboard import schemas
from backboard.functions.labels import run_label, parse_run_label
from backboard.operators import charts, dashboard
from backboard.schemas import RUN_KEY
from backboard.session import empty_dataframe
from backboard.sources.catalog import (
    DEFAULT_NAMESPACE,
    qualified_table_name,
    read_run_rows,
)


class UnknownSelectionError(LookupError):
    """Raised when the requested page, run, label or player does not exist."""


@dataclass(frozen=True)
class Page:
    """Data for one page: the selectable runs, and the selection's ``rows`` and ``headline`` metrics."""

    choices: DataFrame
    rows: DataFrame
    headline: DataFrame


class Dashboard:
    """Serves pages from the tables registered in ``namespace`` by ``register_gold``, reading current data on each call."""

    PAGES = ("game", "player", "chart")

    def __init__(self, spark: SparkSession, namespace: str = DEFAULT_NAMESPACE):
        self._spark, self._namespace = spark, namespace

    def serve(self, page: str, **selection) -> Page:
        """Return one of ``PAGES`` by name. The page is empty if gold has no data to select."""
        if page not in self.PAGES:
            raise UnknownSelectionError(f"There is no page {page!r}.")
        return getattr(self, f"{page}_page")(**selection)

    def game_page(self, run_id: int | None = None) -> Page:
        """Return a run's top games and its KPIs: games, points, shots and shooting percentage."""
        stats = self._game_stats()
        [selected_run_id] = (
            stats.agg(F.max("run_id")).first() if run_id is None else [run_id]
        )
        run_stats = stats.filter(F.col("run_id") == selected_run_id)
        if run_id is not None and run_stats.isEmpty():
            raise UnknownSelectionError(f"Gold has no run {run_id}.")
        return Page(
            stats.select("run_id").distinct(),
            dashboard.top_games(run_stats),
            dashboard.run_kpis(run_stats),
        )

    def player_page(self, label: str | None = None) -> Page:
        """Return the top scorers and game totals for a run label such as ``Game 12 / Run 34``."""
        run = self._run_of(label)
        scorers = dashboard.player_overview_page(self._rows("player_stats", run))
        return Page(
            self._game_runs(),
            scorers,
            dashboard.run_kpis(self._rows("game_stats", run)),
        )

    def chart_page(
        self,
        label: str | None = None,
        player_id: int | None = None,
        made_only: bool = False,
        missed_only: bool = False,
    ) -> Page:
        """Return one player's shots in a game run, with attempts, makes, shooting percentage and points."""
        shots = self._rows("shot_chart_data", self._run_of(label))
        [selected_player_id] = (
            shots.agg(F.min("player_id")).first() if player_id is None else [player_id]
        )
        player_shots = shots.filter(F.col("player_id") == selected_player_id)
        if player_id is not None and player_shots.isEmpty():
            raise UnknownSelectionError(f"Player {player_id} has no shots in this run.")
        request_params = {
            "request_id": 0,
            "made_only": made_only,
            "missed_only": missed_only,
        }
        request = (
            player_shots.select(*charts.SELECTION_KEY)
            .limit(1)
            .withColumns({name: F.lit(value) for name, value in request_params.items()})
        )
        filtered_shots = charts.filter_by_outcome(
            charts.player_shots(player_shots, request), request
        )
        rows = charts.with_preview_flag(filtered_shots).drop(*request_params)
        return Page(
            self._game_runs(),
            rows,
            charts.selection_metrics(player_shots, request).drop("request_id"),
        )

    def _game_stats(self) -> DataFrame:
        return self._spark.table(
            qualified_table_name("game_stats", self._namespace)
        ).filter(F.col("run_id").isNotNull())

    def _game_runs(self) -> DataFrame:
        return self._game_stats().select(
            *RUN_KEY, run_label(*map(F.col, RUN_KEY)).alias("label")
        )

    def _run_of(self, label: str | None) -> tuple[int, int] | None:
        if label is None:
            return self._game_stats().agg(F.max(F.struct(*RUN_KEY))).first()[0]
        [run] = (
            self._spark.range(1, numPartitions=1)
            .select(parse_run_label(F.lit(label)))
            .first()
        )
        if None in tuple(run) or self._rows("game_stats", run).isEmpty():
            raise UnknownSelectionError(f"Gold has no run labelled {label!r}.")
        return run

    def _rows(self, table_name: str, run: tuple[int, int] | None) -> DataFrame:
        return (
            read_run_rows(self._spark, table_name, *run, self._namespace)
            if run
            else empty_dataframe(self._spark, schemas.GOLD[table_name])
        )
