"""Expected radar measurements, based on a simplified radar equation and a sea clutter model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, lit, log10, radians, try_divide, when

from echosift.functions.numbers import finite_or_null

SPEED_OF_LIGHT = 3e8

# Defaults for settings that a capture run does not specify. Units, in order: Hz, dB, W and dB.
DEFAULT_RADAR = {
    "frequency": 9.375e9,
    "antenna_gain": 35.0,
    "transmit_power": 25e3,
    "noise_figure": 3.0,
}
DEFAULT_SEA_STATE = 3


def expected_snr_db(
    range_m: Column,
    rcs_dbsm: Column,
    frequency: Column,
    antenna_gain: Column,
    transmit_power: Column,
    noise_figure: Column,
) -> Column:
    """Estimate SNR in dB as the received power minus the noise figure.

    The result is relative: the gain is not converted from dB and noise power is omitted, so measured values
    differ from it by an offset that must be determined by calibration.
    """
    wavelength = try_divide(lit(SPEED_OF_LIGHT), frequency)
    signal_term = (
        transmit_power * antenna_gain**2 * wavelength**2 * F.pow(10.0, rcs_dbsm / 10)
    )
    spreading_loss = 64 * math.pi**3 * range_m**4
    return when(
        range_m > 0,
        finite_or_null(
            10 * log10(try_divide(signal_term, spreading_loss)) - noise_figure
        ),
    )


def clutter_rcs_dbsm(range_m: Column, azimuth_deg: Column, sea_state: Column) -> Column:
    """Return the mean sea clutter RCS, which decreases with range, increases with sea state and peaks upwind."""
    return (
        -40
        - 20 * log10(range_m / 1000)
        + 2.0 * sea_state
        + 3 * cos(radians(azimuth_deg))
    )


def clutter_doppler_spread(sea_state: Column) -> Column:
    """Return the standard deviation of sea clutter radial speed, in m/s."""
    return 0.5 + 0.2 * sea_state
