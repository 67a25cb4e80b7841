"""Column names, schemas and constants shared across the library."""

TARGET = "target"
CLUTTER = "clutter"
LABELS = (CLUTTER, TARGET)

DEFAULT_SEED = 42

MEASUREMENTS = (
    "range_m",
    "azimuth_deg",
    "elevation_deg",
    "doppler_ms",
    "rcs_dbsm",
    "snr_db",
)

# Maps internal column names to those used in files exchanged with other tools.
EXCHANGE_COLUMN_NAMES = {
    "track_id": "TrackID",
    "range_m": "Range_m",
    "azimuth_deg": "Azimuth_deg",
    "elevation_deg": "Elevation_deg",
    "doppler_ms": "Doppler_ms",
    "rcs_dbsm": "RCS_dBsm",
    "snr_db": "SNR_dB",
    "ts_iso": "Timestamp",
    "label": "Label",
}

# Data types of all columns that a detections file may contain.
DETECTION_TYPES = {
    "detection_id": "bigint",
    "position": "bigint",
    "run_id": "bigint",
    "track_id": "string",
    **dict.fromkeys(MEASUREMENTS, "double"),
    "ts_iso": "string",
    "label": "string",
}

RADAR_SETTINGS = {
    "frequency": "double",
    "pulse_width": "double",
    "prf": "double",
    "antenna_gain": "double",
    "transmit_power": "double",
    "noise_figure": "double",
    "range_resolution": "double",
    "azimuth_beamwidth": "double",
    "elevation_beamwidth": "double",
}

ENVIRONMENT_SETTINGS = {
    "sea_state": "int",
    "wind_speed": "double",
    "wave_height": "double",
    "temperature": "double",
    "humidity": "double",
    "precipitation": "double",
}

# Schemas of the tables that can be read as streams.
FEED_TYPES = {
    "detections": {
        name: type_ for name, type_ in DETECTION_TYPES.items() if name != "position"
    },
    "live_returns": {
        "message_id": "bigint",
        "received_at": "timestamp_ntz",
        "run_id": "bigint",
        "ts_iso": "string",
        "track_id": "string",
        **dict.fromkeys(MEASUREMENTS, "double"),
    },
    "motion_reports": {
        "report_id": "bigint",
        "track_id": "string",
        "reported_at": "timestamp_ntz",
        "speed_ms": "double",
        "heading_deg": "double",
        "dt_s": "double",
    },
    "score_log": {
        "score_id": "bigint",
        "detection_id": "bigint",
        "model_name": "string",
        "scored_at": "timestamp_ntz",
        "target_probability": "double",
        "label": "string",
    },
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {type_}" for name, type_ in column_types.items())
