"""Synthetic radar station tables covering the edge cases their schemas allow.

All values, including the corrupted text, are test data. One track and one timestamp each account for a third of
the returns (key skew), values fall exactly on thresholds and boundaries, and messages arrive late and duplicated.
"""

import math
import random
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from echosift.schema import ENVIRONMENT_SETTINGS, RADAR_SETTINGS

# DST starts on this date in the test session's time zone, so the local hour from 02:00 does not exist.
START = datetime(2026, 3, 8, 1, 30)
MINUTE_BOUNDARY_TIMES = [
    START + timedelta(seconds=offset) for offset in (-60, 60, 60.000001)
]
MOORED_TRACK_ID = "moored"
START_RANGES = {MOORED_TRACK_ID: 49000.0, "boat3": None, "boat4": math.nan}

MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
BOUNDARY_VALUES = {
    "range_m": [
        -5.0,
        0.0,
        500.0,
        2000.0,
        5000.0,
        5000.01,
        15000.0,
        25000.0,
        30000.0,
        30000.01,
        50000.0,
        50001.0,
    ],
    "azimuth_deg": [
        -40.0,
        -1.0,
        -0.0,
        0.0,
        10.0,
        45.0,
        60.0,
        180.0,
        359.0,
        360.0,
        760.0,
    ],
    "elevation_deg": [-10.0, 10.0, 10.5],
    "doppler_ms": [-51.0, -15.0, -5.0, 0.0, 0.99, 1.0, 2.0, 30.0, 50.0],
    "rcs_dbsm": [-50.0, -20.0, 5.0, 15.0, 25.0, 35.0, 50.0, 55.0, 60.0, 4000.0],
    "snr_db": [-10.0, -5.0, -1e-10, 0.0, 10.0, 40.0, 50.0],
}
VALUE_RANGES = {
    "range_m": (400, 52000),
    "azimuth_deg": (0, 360),
    "elevation_deg": (-3, 3),
    "doppler_ms": (-20, 20),
    "rcs_dbsm": (-55, 55),
    "snr_db": (-8, 45),
}
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "boat ",
    "BOAT",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "#1",
]
EDGE_CASE_NAMES += ["x" * 3000, "caf\u00e9", "cafe\u0301", "\U0001f6a2"]
EDGE_CASE_LABELS = [None, "", "unknown", "Target", "clutter ", "\uffee", "\U0001f6a2"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2026-02-30T08:15:00Z",
    "2026-03-08T24:00:00Z",
    "2026-03-08T10:00:60Z",
    "2026-03-08",
]
INVALID_TIMESTAMPS += [
    "2026-03-08T10:00:00",
    "2026-03-08 10:00:00Z",
    "2026-03-08T10:00:00.1234567Z",
    "2026-03-08T10:00:00Z\n",
]
INVALID_TIMESTAMPS += [
    "2026-3-8T10:00:00Z",
    " 2026-03-08T10:00:00Z",
    "2026-03-08T10:00:00+0200",
    "2026-03-08T10:00:00.Z",
]

HEADER = "Range_m,Azimuth_deg,Elevation_deg,Doppler_ms,RCS_dBsm,SNR_dB"
UPLOAD_BODIES = [
    "",
    "\n\r\n",
    "\ufeff",
    HEADER,
    HEADER.lower() + "\n1,2,3,4,5,6",
    HEADER.replace(",SNR_dB", ", SNR_dB") + "\n1,2,3,4,5,6\n",
    f"\ufeff\r\n{HEADER}\r\n\r\n1,2,3,4,5,6\r\n 1.5 ,-2e1,+.5,7.,1E999,-inf\r\n1,2\r\n1,2,3,4,5,6,7,8\r\n \r\n",
    f'{HEADER}\nNaN,"12,5",0x10,1d,n/a,"7"\n,,,,,\n1,2,3,4,5,\t6',
    f'"TrackID",Note,{HEADER},Range_m,Timestamp\n"a,""b""","x,y",1,2,3,4,5,6,7,2026-03-08T02:30:00.5-00:30\n'
    ' padded ,,1,2,3,4,5,6,7,yesterday\n"",,1,2,3,4,5,6\n',
    "\n".join(
        [
            ",".join(reversed(HEADER.split(","))),
            *(f"6,5,4,3,2,{i}" for i in range(10_002)),
            "",
        ]
    ),
]


def write(tables: dict[str, pa.Table], folder: Path) -> str:
    """Write each table as a directory of three Parquet files."""
    for name, table in tables.items():
        rows_per_file = table.num_rows // 3 + 1
        for part in range(3):
            append_file(table.slice(part * rows_per_file, rows_per_file), folder, name)
    return str(folder)


def append_file(table: pa.Table, folder: Path, name: str) -> None:
    """Append a Parquet part file to the named table."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


@cache
def awkward_tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    detections = [
        {
            "detection_id": i * 7 - 500,
            **_random_return(rng),
            "label": _random_label(rng),
        }
        for i in rng.sample(range(1500), 1500)
    ]
    messages = [
        {"message_id": i, "received_at": _random_timestamp(rng), **_random_return(rng)}
        for i in range(900)
    ]
    uploads = [
        {
            "upload_id": i,
            "file_name": "batch.csv",
            "uploaded_at": _random_timestamp(rng),
            "body": body,
        }
        for i, body in enumerate(UPLOAD_BODIES)
    ]
    tables = {
        "detections": detections,
        "capture_runs": [_random_run(rng, i) for i in range(1, 9)],
        "live_returns": _with_duplicates(rng, messages),
        "csv_uploads": uploads,
        "score_log": [_random_score(rng, i) for i in range(1500)],
        "motion_reports": _with_duplicates(
            rng, [_random_motion_report(rng, i) for i in range(900)]
        ),
        "track_starts": [
            _random_track_start(rng, name)
            for name in [
                MOORED_TRACK_ID,
                "",
                "silent",
                *(f"boat{n}" for n in range(20)),
            ]
        ],
    }
    return {name: pa.Table.from_pylist(rows) for name, rows in tables.items()}


def _maybe_edge_case(rng: random.Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=60) + rows[:1] * 300
    return rng.sample(all_rows, len(all_rows))


def _random_label(rng: random.Random) -> str | None:
    return _maybe_edge_case(
        rng, 0.06, EDGE_CASE_LABELS, rng.choice(["clutter", "clutter", "target"])
    )


def _random_track_id(rng: random.Random) -> str:
    return _maybe_edge_case(rng, 0.4, [MOORED_TRACK_ID], f"boat{rng.randrange(24)}")


def _random_timestamp(rng: random.Random) -> datetime:
    offset = timedelta(
        days=rng.choice([-2, -1, 0, 0, 0, 0, 0, 1]), seconds=10 * rng.randrange(600)
    )
    return _maybe_edge_case(
        rng,
        0.33,
        [START],
        START + offset + timedelta(microseconds=rng.choice([0, 0, 0, 1, 250_000])),
    )


def _random_iso_timestamp(rng: random.Random) -> str | None:
    offset_minutes, tz_suffix = rng.choice(
        [(0, "Z"), (0, "Z"), (0, "+00:00"), (120, "+02:00"), (-570, "-09:30")]
    )
    local_time = (
        (_random_timestamp(rng) + timedelta(minutes=offset_minutes))
        .isoformat()
        .replace(".250000", ".25")
    )
    return _maybe_edge_case(rng, 0.08, INVALID_TIMESTAMPS, local_time + tz_suffix)


def _random_return(rng: random.Random) -> dict:
    track_id = _maybe_edge_case(
        rng,
        0.05,
        EDGE_CASE_NAMES,
        _maybe_edge_case(
            rng, 0.15, [f"lone{rng.getrandbits(32)}"], _random_track_id(rng)
        ),
    )
    measurements = {
        name: _maybe_edge_case(
            rng,
            0.05,
            MISSING_VALUES,
            _maybe_edge_case(
                rng, 0.2, BOUNDARY_VALUES[name], round(rng.uniform(*bounds), 3)
            ),
        )
        for name, bounds in VALUE_RANGES.items()
    }
    if track_id == "boat1":
        measurements |= {"rcs_dbsm": 15.0, "doppler_ms": 0.1, "elevation_deg": None}
    if track_id == "boat2":
        measurements |= {"rcs_dbsm": math.nan}
    run_id = rng.choice([None, 99, 1, 1, 1, 2, 3, 4, 5, 6, 7])
    return {
        "run_id": run_id,
        "track_id": track_id,
        **measurements,
        "ts_iso": _random_iso_timestamp(rng),
    }


def _random_run(rng: random.Random, run_id: int) -> dict:
    radar_config = {name: rng.uniform(1, 40) for name in RADAR_SETTINGS} | {
        "frequency": 9.4e9
    }
    radar_config |= {
        2: {"noise_figure": None},
        3: {"transmit_power": math.nan},
        4: {"frequency": 0.0},
    }.get(run_id, {})
    environment_config = {name: rng.uniform(0, 30) for name in ENVIRONMENT_SETTINGS}
    environment_config |= {"sea_state": [1, 3, 6, 3, None, 0, 9, 5][run_id - 1]}
    return {
        "run_id": run_id,
        "started_at": START,
        "radar_config": None if run_id == 5 else radar_config,
        "environment_config": None if run_id == 6 else environment_config,
    }


def _random_score(rng: random.Random, score_id: int) -> dict:
    model = rng.choice(
        ["boosted_v1"] * 5
        + ["forest_v1"] * 5
        + ["Forest_v1", "only_targets", "only_clutter"]
    )
    probability = rng.random() if model == "boosted_v1" else rng.randrange(11) / 10
    return {
        "score_id": score_id,
        "detection_id": _maybe_edge_case(
            rng, 0.1, [4], rng.randrange(-80, 300) * 7 + 4
        ),
        "model_name": model,
        "scored_at": _maybe_edge_case(
            rng, 0.3, MINUTE_BOUNDARY_TIMES, _random_timestamp(rng)
        ),
        "target_probability": _maybe_edge_case(
            rng, 0.1, [*MISSING_VALUES, -0.1, -0.0, 0.5, 1.0, 1.5], probability
        ),
        "label": {"only_targets": "target", "only_clutter": "clutter"}.get(
            model, _random_label(rng)
        ),
    }


def _random_motion_report(rng: random.Random, report_id: int) -> dict:
    return {
        "report_id": report_id,
        "track_id": _random_track_id(rng),
        "reported_at": _random_timestamp(rng),
        "speed_ms": _maybe_edge_case(rng, 0.08, MISSING_VALUES, rng.uniform(0, 18)),
        "heading_deg": _maybe_edge_case(
            rng, 0.08, MISSING_VALUES, rng.uniform(-360, 360)
        ),
        "dt_s": rng.choice([None, math.nan, 0.0, 5.0, 30.0]),
    }


def _random_track_start(rng: random.Random, track_id: str) -> dict:
    vessel_type = rng.choice(
        [None, "tug", "Tanker", "tanker", "small_boat", "naval_vessel"]
    )
    return {
        "track_id": track_id,
        "started_at": START,
        "start_range_m": START_RANGES.get(track_id, rng.choice([9e3, 49.8e3, 51e3])),
        "start_azimuth_deg": rng.uniform(0, 360),
        "vessel_type": {"boat1": "fishing_vessel", "boat2": "tanker"}.get(
            track_id, vessel_type
        ),
        "vessel_name": "Zéphyr",
    }
