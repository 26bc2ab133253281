"""Geometry of the rendered court, in feet, and position predicates. All predicates refer to the near hoop."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Court measurements in feet. x runs along the baseline and y away from it.
WIDTH = 50.0
LENGTH = 94.0
HOOP_X = 25.0
HOOP_Y = 4.25
HOOP_HEIGHT = 10.0
KEY_WIDTH = 16.0
KEY_LENGTH = 19.0
ARC_RADIUS = 22.15
CORNER_DISTANCE = 21.65

# The three-point line runs straight from the baseline up to this y, and is an arc beyond it.
CORNER_END = HOOP_Y + math.sqrt(ARC_RADIUS**2 - CORNER_DISTANCE**2)


def distance_from(x: Column, y: Column, origin_x: float, origin_y: float) -> Column:
    """Return the 2D Euclidean distance from a fixed point."""
    dx, dy = x - origin_x, y - origin_y
    return F.sqrt(dx * dx + dy * dy)


def hoop_distance(x: Column, y: Column) -> Column:
    """Return the horizontal distance from the hoop."""
    return distance_from(x, y, HOOP_X, HOOP_Y)


def in_bounds(x: Column, y: Column) -> Column:
    """Return whether the position is on the court, including the boundary lines."""
    return x.between(0.0, WIDTH) & y.between(0.0, LENGTH)


def in_near_half(y: Column) -> Column:
    """Return whether the position is in the near half, including the half-court line."""
    return y <= LENGTH / 2


def in_key(x: Column, y: Column) -> Column:
    """Return whether the position is in the key (the painted lane under the hoop), including its lines."""
    return x.between(HOOP_X - KEY_WIDTH / 2, HOOP_X + KEY_WIDTH / 2) & y.between(
        0.0, KEY_LENGTH
    )


def beyond_arc(x: Column, y: Column) -> Column:
    """Return whether the position is strictly behind the three-point line."""
    return F.when(y <= CORNER_END, F.abs(x - HOOP_X) > CORNER_DISTANCE).otherwise(
        hoop_distance(x, y) > ARC_RADIUS
    )
