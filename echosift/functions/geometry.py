"""2D geometry in the radar's coordinate frame. Angles are in degrees, from the x axis towards the y axis."""

from pyspark.sql import Column
from pyspark.sql.functions import atan2, cos, degrees, lit, pmod, radians, sin, when

# Floating-point error can leave an angle just below 360 when it should wrap to 0.
_ALMOST_FULL_TURN = 360 - 1e-10


def polar_to_cartesian(magnitude: Column, angle_deg: Column) -> tuple[Column, Column]:
    """Convert a vector's magnitude and angle to its x and y components."""
    angle_rad = radians(angle_deg)
    return magnitude * cos(angle_rad), magnitude * sin(angle_rad)


def bearing(x: Column, y: Column) -> Column:
    """Return the angle of a point in [0, 360), or 0 at the origin."""
    angle_deg = pmod(degrees(atan2(y, x)), lit(360.0))
    return when(angle_deg > _ALMOST_FULL_TURN, 0.0).otherwise(angle_deg)


def radial_speed(speed: Column, heading_deg: Column, azimuth_deg: Column) -> Column:
    """Return the radial component of a velocity, positive when moving away from the radar."""
    return speed * cos(radians(heading_deg - azimuth_deg))
