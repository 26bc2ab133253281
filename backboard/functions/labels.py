"""Display labels for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The label format for a game run, and the outcome values that the chart treats as a made shot.
RUN_LABEL_FORMAT = "Game %s / Run %s"
MADE_OUTCOMES = ("made", "make", "scored")


def run_label(game_id: Column, run_id: Column) -> Column:
    """Format a run label such as ``Game 12 / Run 34``."""
    return F.format_string(RUN_LABEL_FORMAT, game_id, run_id)


def parse_run_label(label: Column) -> Column:
    """Parse a run label into a ``(game_id, run_id)`` struct, with null fields if the format does not match."""
    pattern = r"\A" + RUN_LABEL_FORMAT % (("(-?[0-9]+)",) * 2) + r"\z"
    return F.struct(
        F.regexp_extract(label, pattern, 1).try_cast("long").alias("game_id"),
        F.regexp_extract(label, pattern, 2).try_cast("long").alias("run_id"),
    )


def outcome_label(is_made: Column) -> Column:
    """Return ``made`` if ``is_made`` is true, otherwise ``missed``."""
    return F.when(is_made, "made").otherwise("missed")


def is_made_outcome(outcome: Column) -> Column:
    """Return whether the outcome indicates a made shot (case-insensitive). Never null."""
    return outcome.rlike(rf"(?i)\A({'|'.join(MADE_OUTCOMES)})\z").eqNullSafe(True)


def shot_description(shot_type: Column, distance: Column) -> Column:
    """Format tooltip text such as ``3pt - 24.1ft``.

    ``format_number`` rounds the exact binary value half to even; ``format_string`` would round half up.
    """
    rounded = F.call_function("format_number", distance, F.lit("0.0"))
    distance_text = (
        F.when(F.isnan(distance), "nan")
        .when(distance == float("inf"), "inf")
        .otherwise(rounded)
    )
    return F.concat(
        F.coalesce(shot_type, F.lit("None")), F.lit(" - "), distance_text, F.lit("ft")
    )


def shot_labels(
    event_id: Column, shot_type: Column, distance: Column, is_made: Column
) -> dict[str, Column]:
    """Return the three label columns added to every point of a shot trajectory."""
    return {
        "line_id": F.concat(F.lit("shot_"), event_id.cast("string")),
        "description": shot_description(shot_type, distance),
        "shot_result": outcome_label(is_made),
    }
