"""Time-based train/test split that holds out the latest games."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backboard.operators.ordering import descending_sort_key, with_row_number
from backboard.session import materialize


def holdout_condition(df: DataFrame, holdout_divisor: int = 5) -> Column:
    """Return a predicate matching the highest ``1 / holdout_divisor`` of the game ids in ``df``, rounded down."""
    games = materialize(df.select("game_id").distinct())
    num_held_out = games.count() // holdout_divisor
    if num_held_out == 0:
        return F.lit(False)
    ranked = with_row_number(games, [], [descending_sort_key("game_id")], "recency")
    [cutoff] = ranked.filter(F.col("recency") == num_held_out).collect()
    return F.col("game_id") >= cutoff.game_id
