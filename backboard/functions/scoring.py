"""Business rules for the derived columns in silver.

Silver measures from the coordinate origin, not from the hoop. Zones depend only on that distance,
and point values depend only on the shot type. Stored metrics rely on these rules; see
:mod:`backboard.functions.court` for the actual court geometry.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shot types, zone names and their upper bounds in feet, the valid coordinate range, and the
# approximation of pi used to compute stored angles.
TWO_POINTER = "2pt"
THREE_POINTER = "3pt"
PAINT = "paint"
MID_RANGE = "mid_range"
THREE_POINT = "three_point"
PAINT_MAX_DISTANCE = 10.0
MID_RANGE_MAX_DISTANCE = 23.75
COORDINATE_RANGE = (0.0, 100.0)
ANGLE_PI = 3.14159265359


def shot_distance(x: Column, y: Column) -> Column:
    """Return the Euclidean distance from the origin."""
    return F.sqrt(x * x + y * y)


def shot_angle_degrees(x: Column, y: Column) -> Column:
    """Return the angle from the x axis in degrees, measured at the origin."""
    return F.atan2(y, x) * 180 / ANGLE_PI


def shot_zone(distance: Column) -> Column:
    """Bucket a shot into a zone by distance. Upper bounds are exclusive."""
    return (
        F.when(distance >= MID_RANGE_MAX_DISTANCE, THREE_POINT)
        .when(distance >= PAINT_MAX_DISTANCE, MID_RANGE)
        .otherwise(PAINT)
    )


def is_three_pointer(shot_type: Column) -> Column:
    """Return 1 if the shot type is exactly ``3pt``, otherwise 0 (including for null)."""
    return shot_type.eqNullSafe(THREE_POINTER).cast("int")


def shot_value(shot_type: Column) -> Column:
    """Return the point value of a made shot. Unknown types default to two points."""
    return is_three_pointer(shot_type) + 2


def shot_scoring(result: Column, shot_type: Column) -> dict[str, Column]:
    """Return the four scoring columns. ``result`` is not restricted to 0 or 1; 32-bit overflow yields null."""
    shot_made = result.try_cast("int")
    point_value = shot_value(shot_type)
    return {
        "is_three_pointer": is_three_pointer(shot_type),
        "shot_made": shot_made,
        "shot_value": point_value,
        "points_scored": F.try_multiply(shot_made, point_value),
    }


def has_valid_coordinates(x: Column, y: Column) -> Column:
    """Return whether both coordinates are within the valid range (inclusive)."""
    return x.between(*COORDINATE_RANGE) & y.between(*COORDINATE_RANGE)


def is_valid_shot_type(shot_type: Column) -> Column:
    """Return whether the shot type is ``2pt`` or ``3pt``. Null input yields null."""
    return shot_type.isin(TWO_POINTER, THREE_POINTER)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator) * 100
