"""Per-detection features, defined as named expressions over conformed columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, try_divide, weekday, when

from echosift.functions.numbers import finite_or_null

# Inclusive upper bound of each range bin, in metres.
RANGE_BINS = {
    "short": 5000.0,
    "medium": 15000.0,
    "long": 30000.0,
    "very_long": float("inf"),
}
# Exclusive upper bound of each Doppler category, in m/s. All other values, including null, map to FAST.
DOPPLER_CATEGORIES = {"stationary": 1.0, "slow": 5.0, "medium": 15.0}
FAST = "fast"
# Inclusive hour range of each period of the day. All other values, including null, map to NIGHT.
DAY_PERIODS = {"morning": (6, 11), "afternoon": (12, 17), "evening": (18, 23)}
NIGHT = "night"

AZIMUTH_SECTORS = 8
DIVISION_EPSILON = 1e-10


def time_features() -> dict[str, Column]:
    """Return the hour, day of week (Monday = 0) and period of the day."""
    hour = F.hour("ts")
    period_cases = [
        (hour.between(*bounds), name) for name, bounds in DAY_PERIODS.items()
    ]
    return {
        "hour_of_day": hour,
        "day_of_week": weekday("ts"),
        "time_of_day": _case_when(period_cases, NIGHT),
    }


def range_features() -> dict[str, Column]:
    """Return the range in kilometres and its bin. The bin is null for a null or non-positive range."""
    range_m = col("range_m")
    bin_cases = [
        (range_m <= 0, None),
        *((range_m <= upper, name) for name, upper in RANGE_BINS.items()),
    ]
    range_bin, code = _categorize(bin_cases, None)
    return {
        "range_km": range_m / 1000,
        "range_bin": range_bin,
        "range_bin_encoded": code,
    }


def doppler_features() -> dict[str, Column]:
    """Return the absolute radial speed and its category."""
    speed = F.abs("doppler_ms")
    category, code = _categorize(
        [(speed < upper, name) for name, upper in DOPPLER_CATEGORIES.items()], FAST
    )
    return {
        "doppler_abs": speed,
        "doppler_category": category,
        "doppler_category_encoded": code,
    }


def signal_features() -> dict[str, Column]:
    """Return linear RCS and SNR, their ratio, and RCS corrected for fourth-power range loss."""
    rcs_linear = from_decibels(col("rcs_dbsm"))
    snr_linear = from_decibels(col("snr_db"))
    return {
        "rcs_linear": rcs_linear,
        "snr_linear": snr_linear,
        "power_ratio": _safe_divide(rcs_linear, snr_linear),
        "rcs_range_normalized": finite_or_null(
            col("rcs_dbsm") + 40 * log10(col("range_m") / 1000)
        ),
    }


def interaction_features() -> dict[str, Column]:
    """Return pairwise interaction features and the absolute elevation."""
    return {
        "rcs_snr_ratio": _safe_divide(col("rcs_dbsm"), col("snr_db")),
        "range_doppler_product": finite_or_null(
            col("range_m") / 1000 * F.abs("doppler_ms")
        ),
        "elevation_abs": F.abs("elevation_deg"),
    }


def azimuth_sector(
    low: float | None, high: float | None, column: str = "azimuth_deg"
) -> Column:
    """Bin the azimuth into eight equal-width sectors from ``low`` to ``high``.

    Boundary values fall in the lower sector, and out-of-range values are clamped to the first or last sector. If
    ``low == high``, that value maps to the middle sector. Returns null if either bound is ``None``.
    """
    azimuth = col(column)
    if low is None or high is None:
        return lit(None).cast("int")
    if low == high:
        last_sector = AZIMUTH_SECTORS - 1
        return (
            when(azimuth < low, 0)
            .when(azimuth == low, last_sector // 2)
            .when(azimuth > low, last_sector)
        )
    width = (high - low) / AZIMUTH_SECTORS
    return sum(
        (azimuth > low + edge * width).cast("int") for edge in range(1, AZIMUTH_SECTORS)
    )


def from_decibels(decibels: Column) -> Column:
    """Convert decibels to linear power, returning null on overflow."""
    return finite_or_null(F.pow(10.0, decibels / 10))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return finite_or_null(try_divide(numerator, denominator + DIVISION_EPSILON))


def _categorize(
    cases: list[tuple[Column, str | None]], default: str | None
) -> tuple[Column, Column]:
    """Return the category name and its integer code. Codes index the full vocabulary alphabetically, null last."""
    vocabulary = [*sorted({default, *(name for _, name in cases)} - {None}), None]
    encoded_cases = [(condition, vocabulary.index(name)) for condition, name in cases]
    return _case_when(cases, default), _case_when(
        encoded_cases, vocabulary.index(default)
    )


def _case_when(cases: list[tuple[Column, object]], default: object) -> Column:
    case_expr = when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)
