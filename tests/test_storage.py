import csv
import json
import random
import re
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from echosift import session
from echosift.jobs.profile_store import ProfileStore
from echosift.operators.cleaning import normalize_returns
from echosift.plans import datasets
from echosift.schema import MEASUREMENTS
from echosift.sources import files
from echosift.sources.datasets import read_dataset, write_dataset
from echosift.sources.keyed_table import BUCKETS_SETTING, REWRITE_SETTING, KeyedTable
from echosift.sources.tables import read_table
from echosift.sources.uploads import parse_uploads, read_upload_files, get_upload_status
from tests.compare import assert_same, collect_rows, run_sql
from tests.station import HEADER


@pytest.fixture(scope="module")
def archive(spark, awkward_dir):
    return read_table(spark, awkward_dir, "detections")


@pytest.fixture(scope="module")
def runs(spark, awkward_dir):
    return read_table(spark, awkward_dir, "capture_runs")


def read_in_file_order(folder: Path) -> pa.Table:
    return pa.concat_tables(
        pq.ParquetFile(part).read() for part in sorted(folder.glob("part-*"))
    )


def read_codecs(folder: Path) -> set[str]:
    footers = [pq.read_metadata(part) for part in folder.rglob("part-*")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def read_manifest(folder: Path) -> dict:
    return json.loads((folder / "_manifest.json").read_text())


def make_csv_fuzz_strings(alphabet: str, n_strings: int) -> list[str]:
    """Generate random strings from ``alphabet`` to exercise CSV quoting and escaping."""
    rng = random.Random(5)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(n_strings)
    ]


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    numbers = [0.1, -0.0, 5e-324, 1.7976931348623157e308, 1e22, 123456.789e-12]
    texts = make_csv_fuzz_strings("a ,\"\\\r\n\t\0#\ufeff'", 3000)
    rows = [(index, text, *numbers, text[::-1]) for index, text in enumerate(texts)]
    original_df = spark.createDataFrame(
        rows, ["detection_id", "track_id", *MEASUREMENTS, "label"]
    )

    write_dataset(original_df, str(tmp_path / "once.csv"))
    write_dataset(
        read_dataset(spark, str(tmp_path / "once.csv")), str(tmp_path / "twice.csv")
    )

    assert_same(read_dataset(spark, str(tmp_path / "twice.csv")), original_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_with_external_column_names_and_no_ids_is_read_by_name(
    spark, tmp_path, line_end
):
    header = "\ufeffSNR_dB,RCS_dBsm,Doppler_ms,Elevation_deg,Azimuth_deg,Range_m,Label"
    lines = [header, "6,5,4,3,2,1,target", "x,5,4,3,2,9,"]
    (tmp_path / "given.csv").write_bytes(line_end.join([*lines, ""]).encode())

    rows = (
        normalize_returns(read_dataset(spark, str(tmp_path / "given.csv")))
        .orderBy("range_m")
        .collect()
    )

    assert [(row.range_m, row.snr_db, row.label) for row in rows] == [
        (1.0, 6.0, "target"),
        (9.0, None, None),
    ]
    assert {row.detection_id for row in rows} == {0, 1}


def records(track_id: str, detection_ids: range, line_end: str = "\n") -> str:
    return "".join(
        f"{detection_id},{track_id},1,2,3,4,5,6,target{line_end}"
        for detection_id in detection_ids
    )


@pytest.mark.parametrize("first, then", [("\r\n", "\n"), ("\n", "\r\n")])
def test_csv_with_mixed_line_endings_is_splittable_without_data_loss(
    spark, tmp_path, first, then
):
    body = records('"a,b"', range(500), first) + records(
        '"a,b"', range(500, 1000), then
    )
    (tmp_path / "mixed.csv").write_bytes(
        f"detection_id,TrackID,{HEADER},Label{first}{body}".encode()
    )
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)

    df = read_dataset(isolated_spark, str(tmp_path / "mixed.csv"))

    assert df.groupBy("track_id", "snr_db", "label").count().collect() == [
        ("a,b", 6.0, "target", 1000)
    ]
    assert df.rdd.getNumPartitions() > 1


def test_unclosed_quote_corrupts_one_record_or_raises_in_multi_line_mode(
    spark, tmp_path
):
    body = (
        records("a", range(10))
        + records('"open', range(10, 11))
        + records("a", range(11, 1000))
    )
    (tmp_path / "open.csv").write_text(f"detection_id,TrackID,{HEADER},Label\n{body}")

    assert dict(
        read_dataset(spark, str(tmp_path / "open.csv"))
        .groupBy("label")
        .count()
        .collect()
    ) == {
        "target": 999,
        None: 1,
    }
    with pytest.raises(ValueError, match="never closed"):
        read_dataset(spark, str(tmp_path / "open.csv"), multi_line=True)


def test_multi_line_mode_reads_embedded_newlines(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        f"detection_id,TrackID,{HEADER},Label\n" + records('"two\nlines"', range(300))
    )

    df = read_dataset(spark, str(tmp_path / "long.csv"), multi_line=True)

    assert df.groupBy("track_id", "snr_db").count().collect() == [
        ("two\nlines", 6.0, 300)
    ]


def test_gz_extension_enables_gzip_compression(spark, archive, tmp_path):
    write_dataset(archive, str(tmp_path / "all.csv.gz"))

    assert {
        part.read_bytes()[:2] for part in (tmp_path / "all.csv.gz").glob("part-*")
    } == {b"\x1f\x8b"}
    assert read_dataset(spark, str(tmp_path / "all.csv.gz")).count() == archive.count()


def test_upload_status_reports_every_file_in_directory(spark, tmp_path):
    for name in ("a.csv", "B.CSV", "_c.csv", "d.txt"):
        (tmp_path / name).write_text(f"{HEADER}\n1,2,3,4,5,6\n")
    (tmp_path / "e.csv").touch()

    report = get_upload_status(read_upload_files(spark, str(tmp_path))).collect()

    expected = {
        "a": "accepted",
        "B": "accepted",
        "_c": "skipped",
        "d": "skipped",
        "e": "empty",
    }
    assert sorted((Path(row.file_name).stem, row.status) for row in report) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("zone", [None, UTC])
def test_typed_timestamp_column_is_read_as_utc(spark, tmp_path, zone):
    table = pa.table(
        {
            **dict.fromkeys(HEADER.split(","), [1]),
            "Timestamp": [datetime(2026, 3, 8, 2, 30, 0, 7, zone)],
        }
    )
    pq.write_table(table, tmp_path / "given.parquet")

    (row,) = collect_rows(
        normalize_returns(read_dataset(spark, str(tmp_path / "given.parquet")))
    )

    assert row["ts"] == datetime(2026, 3, 8, 2, 30, 0, 7)


def test_missing_measurement_column_is_named_in_error(spark, tmp_path):
    (tmp_path / "given.csv").write_text(HEADER.replace("Doppler_ms,", ""))

    with pytest.raises(
        ValueError, match=r"lacks the measurement columns \['doppler_ms'\]"
    ):
        read_dataset(spark, str(tmp_path / "given.csv"))


def test_parse_uploads_round_trips_csv_writer_output(spark, tmp_path):
    tracks = make_csv_fuzz_strings('a ,"\\é', 2500)
    with (tmp_path / "batch.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [["TrackID", *HEADER.split(",")], *([track, *range(6)] for track in tracks)]
        )

    rows = (
        parse_uploads(read_upload_files(spark, str(tmp_path)))
        .orderBy("row_index")
        .collect()
    )

    assert [(row.track_id, row.snr_db) for row in rows] == [
        (track, 5.0) for track in tracks
    ]


def test_unavailable_codec_is_rejected(archive, tmp_path):
    with pytest.raises(ValueError, match="'brotli' is not available"):
        write_dataset(archive, str(tmp_path / "out"), "brotli")


def test_failed_write_preserves_previous_output(spark, tmp_path):
    with files.replacing(spark, str(tmp_path / "out")) as staging_dir:
        files.write_text(spark, f"{staging_dir}/note", "earlier")

    with pytest.raises(OSError), files.replacing(
        spark, str(tmp_path / "out")
    ) as staging_dir:
        files.write_text(spark, f"{staging_dir}/note", "half written")
        raise OSError("made-up failure")

    assert (tmp_path / "out" / "note").read_text() == "earlier"


@pytest.mark.parametrize("target", ["notes", "notes/keep.txt"])
def test_write_does_not_overwrite_unmanaged_paths(spark, archive, tmp_path, target):
    files.write_text(spark, str(tmp_path / "notes" / "keep.txt"), "mine")

    with pytest.raises(FileExistsError):
        write_dataset(archive, str(tmp_path / target))

    assert (tmp_path / "notes" / "keep.txt").read_text() == "mine"


def simulate_crash_at_move(monkeypatch, fail_at: int) -> None:
    """Simulate a killed process by failing move number ``fail_at`` (1-based) and every later move."""
    counter, move = count(1), files._move
    monkeypatch.setattr(
        files,
        "_move",
        lambda *paths: 1 / 0 if next(counter) >= fail_at else move(*paths),
    )


@pytest.mark.parametrize("fatal, survivor", [(1, "first"), (2, "first"), (3, "second")])
def test_write_after_crash_archives_all_previous_outputs(
    spark, tmp_path, monkeypatch, fatal, survivor
):
    def write_note(note: str) -> None:
        with files.replacing(spark, str(tmp_path / "out")) as staging_dir:
            files.write_text(spark, f"{staging_dir}/note", note)

    write_note("first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        simulate_crash_at_move(patch, fatal)
        write_note("second")
    assert (
        Path(
            files.resolve_committed_path(spark, str(tmp_path / "out")), "note"
        ).read_text()
        == survivor
    )

    write_note("third")

    assert (tmp_path / "out" / "note").read_text() == "third" and not any(
        tmp_path.glob("_swapping/*")
    )
    assert {note.read_text() for note in tmp_path.glob("_replaced/*/out/note")} == {
        "first",
        survivor,
    }


@pytest.mark.parametrize("name", ["main", "main.csv"])
def test_dataset_is_readable_after_interrupted_overwrite(
    spark, archive, tmp_path, monkeypatch, name
):
    write_dataset(archive.limit(3), str(tmp_path / name))
    simulate_crash_at_move(monkeypatch, 2)

    with pytest.raises(ZeroDivisionError):
        write_dataset(archive, str(tmp_path / name))

    assert read_dataset(spark, str(tmp_path / name)).count() == 3


def test_failed_initial_write_does_not_block_retry(spark, tmp_path):
    with pytest.raises(OSError), files.replacing(
        spark, str(tmp_path / "out")
    ) as staging_dir:
        files.write_text(spark, f"{staging_dir}/note", "half written")
        raise OSError("made-up failure")

    with files.replacing(spark, str(tmp_path / "out")) as staging_dir:
        files.write_text(spark, f"{staging_dir}/note", "whole")

    assert (tmp_path / "out" / "note").read_text() == "whole"


@pytest.mark.parametrize("clustered_by", [None, "key"])
def test_keyed_table_upserts_match_dict_across_compactions_and_restarts(
    spark, tmp_path, clustered_by
):
    rng = random.Random(6)
    expected = {}
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(REWRITE_SETTING, 3)
    for load_id in range(7):
        isolated_spark.conf.set(BUCKETS_SETTING, 2 + load_id)
        table = KeyedTable(isolated_spark, str(tmp_path), ["key"], clustered_by)
        changed_keys = rng.sample([None, *range(9)], 4)
        expected |= dict.fromkeys(changed_keys, load_id)
        updates_df = isolated_spark.createDataFrame(
            pa.table({"key": changed_keys, "value": [load_id] * 4})
        )

        table.upsert(load_id, updates_df)
        table.upsert(load_id, updates_df.selectExpr("key", "-1L AS value"))

        assert dict(table.read().collect()) == expected
        assert (
            len({re.search(r"load=\d+", file)[0] for file in table.read().inputFiles()})
            == load_id % 3 + 1
        )
        if clustered_by:
            assert dict(table.read_matching(table.read()).collect()) == expected


def test_profile_store_is_idempotent_and_recovers_from_failed_loads(
    spark, archive, awkward_dir, tmp_path, monkeypatch
):
    loads = [
        archive.filter(condition)
        for condition in ("detection_id < 0", "false", "detection_id >= 0")
    ]
    store = ProfileStore(spark, str(tmp_path))
    assert store.apply(0, loads[0]) and not store.apply(0, loads[0])
    with pytest.raises(ValueError, match="Load 1 has to be applied"):
        store.apply(2, loads[2])
    store.apply(1, loads[1])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "put_in_place", lambda *_: 1 / 0)
        store.apply(2, loads[2])
    restarted_store = ProfileStore(spark, str(tmp_path))
    assert restarted_store.last_load == 1
    restarted_store.apply(2, loads[2])

    assert_same(
        restarted_store.profiles(),
        run_sql(awkward_dir, datasets.UPSERT_TRACK_PROFILES_SQL),
    )


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(mock_spark)
