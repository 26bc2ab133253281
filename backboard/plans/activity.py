"""Persisted daily summaries of player activity."""

from pyspark.sql import DataFrame

from backboard.operators.sketches import (
    DAILY_PLAYERS_SCHEMA,
    build_daily_player_sketches,
)
from backboard.sources.layout import Layout
from backboard.sources.tables import Table


def write_daily_player_sketches(events: DataFrame, path: str) -> Table:
    """Upsert one player sketch for each landing date in ``events``."""
    table = Table(
        events.sparkSession,
        path,
        DAILY_PLAYERS_SCHEMA,
        Layout("unix_date(date)", ("date",), span=1024),
    )
    table.upsert(build_daily_player_sketches(events), ["date"])
    return table
