"""Tests for reading and importing CSV files split across tasks. All files, including malformed ones, are synthetic."""

import csv
import io
import json
import random
from pathlib import Path

import pytest

from echosift import cli
from echosift.jobs.importing import import_uploads
from echosift.sources import csv_records, files
from echosift.sources.csv_records import (
    split_body_lines,
    read_file_lines,
    assemble_records,
)
from echosift.sources.datasets import read_dataset
from echosift.sources.uploads import (
    audit_uploads,
    parse_uploads,
    read_upload_files,
    uploads_from_table,
)
from tests.compare import assert_same
from tests.station import HEADER, UPLOAD_BODIES

VALID_RECORD = "1,2,3,4,5,6"
MIXED_CSV = (
    f"\ufeff\r\nTimestamp,{HEADER},Label\r\n"
    f"2026-03-02T00:00:00Z,{VALID_RECORD},target\r\n\r\n"
    f',1e9,,"",4,5,6,"two\r\n\r\nlines"\r\n'
    f'noon,1,n/a,3,"12,5",5,-inf,"a\nb"\r\n'
    f",{VALID_RECORD}\n"
    f"noon,{VALID_RECORD},clutter,"
)


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    return session


def write_upload_files(folder: Path, bodies: dict[str, str]) -> str:
    folder.mkdir()
    for name, body in bodies.items():
        (folder / name).write_bytes(body.encode())
    return str(folder)


def test_split_file_uploads_match_table_uploads(small_tasks, tmp_path):
    bodies = {
        f"upload {number}+é%.csv": body for number, body in enumerate(UPLOAD_BODIES)
    }
    folder = write_upload_files(tmp_path / "inbox", bodies)

    from_files = read_upload_files(small_tasks, folder)

    metadata = from_files.files.select(
        "upload_id", "file_name", "uploaded_at"
    ).toArrow()
    table = metadata.append_column(
        "body",
        [[bodies[Path(name).name] for name in metadata["file_name"].to_pylist()]],
    )
    schema = "upload_id long, file_name string, uploaded_at timestamp_ntz, body string"
    from_table = uploads_from_table(small_tasks.createDataFrame(table, schema))
    assert (
        read_file_lines(small_tasks, folder, "upload 9*")
        .select("split")
        .distinct()
        .count()
        > 5
    )
    assert_same(parse_uploads(from_files), parse_uploads(from_table))
    assert_same(audit_uploads(from_files), audit_uploads(from_table))


def test_reassembles_records_across_split_and_block_boundaries(
    small_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 7)
    rng, body, expected = random.Random(3), "", []
    for index in range(-1, 2000):
        record = io.StringIO()
        field_size = 60_000 if index == 1000 else 0
        csv.writer(record).writerow(
            "".join(rng.choices('ab ,"\n\r', k=k))
            for k in (rng.randint(0, 30), field_size)
        )
        expected.append(
            (index, body.count("\n") + 1, record.getvalue().removesuffix("\r\n"))
        )
        body += expected[-1][2] + rng.choice(["\n", "\r\n", "\n\n\r\n"])
    lines_df = read_file_lines(
        small_tasks, write_upload_files(tmp_path / "inbox", {"long.csv": body}), "*"
    )

    assert (
        sorted(row[1:] for row in assemble_records(lines_df, multi_line=True).collect())
        == expected
    )


def test_unbalanced_quote_does_not_merge_records(spark, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 20)
    records_by_file = [
        ["h", 'in"side,1', '"two\nlines"', "last"],
        ["h", '"never closed', "next", "last\r"],
        ["h", '5",1', "next", '6",2'],
        ["h", '"much too long', "for one record", 'to hold"'],
    ]
    df = spark.createDataFrame(
        list(enumerate(map("\n".join, records_by_file))), "upload_id long, body string"
    )

    records = sorted(assemble_records(split_body_lines(df), multi_line=True).collect())

    expected = [
        (file_id, i, text)
        for file_id, texts in enumerate(records_by_file)
        for i, text in enumerate(texts, -1)
    ]
    assert [(row.upload_id, row.row_index, row.text) for row in records] == expected


def test_import_stores_or_quarantines_every_record_and_rerun_overwrites_output(
    spark, tmp_path, monkeypatch
):
    bodies = {
        "mixed.csv": MIXED_CSV,
        "short.csv": "Range_m\n1\n",
        "empty.csv": "",
        "notes.txt": "x",
        "bare.csv": HEADER,
    }
    output = tmp_path / "imported"

    cli.main(
        ["import-csv", write_upload_files(tmp_path / "first", bodies), str(output)]
    )

    assert sorted(
        row[1:] for row in spark.read.parquet(str(output / "quarantine")).collect()
    ) == [
        (0, 2, "1", "absent_column", []),
        (
            2,
            8,
            'noon,1,n/a,3,"12,5",5,-inf,"a\nb"',
            "bad_value",
            ["Timestamp", "Azimuth_deg", "Doppler_ms", "SNR_dB"],
        ),
        (3, 10, f",{VALID_RECORD}", "too_few_fields", []),
        (4, 11, f"noon,{VALID_RECORD},clutter,", "too_many_fields", []),
    ]
    dataset = read_dataset(spark, str(output / "dataset")).select(
        "track_id", "range_m", "azimuth_deg", "label"
    )
    assert sorted(dataset.collect()) == [
        ("BATCH_0000", 1, 2, "target"),
        ("BATCH_0001", 1e9, None, "two\r\n\r\nlines"),
    ]
    report = json.loads((output / "report.json").read_text())
    assert report["files"] == {"accepted": 2, "rejected": 1, "empty": 1, "skipped": 1}
    assert (
        report["records_read"],
        report["imported"],
        *report["quarantined"].values(),
    ) == (6, 2, 1, 1, 1, 1)
    by_file = {
        Path(row.file_name).stem: row
        for row in spark.read.json(str(output / "files")).collect()
    }
    assert (
        len(by_file) == 5
        and by_file["mixed"].imported == 2
        and by_file["short"].absent_column == 1
    )

    uploads = read_upload_files(
        spark,
        write_upload_files(
            tmp_path / "second", {"sound.csv": f"{HEADER}\n{VALID_RECORD}"}
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_json", lambda *_: 1 / 0)
        import_uploads(uploads, str(output))
    assert spark.read.parquet(str(output / "dataset")).count() == 2
    assert (
        import_uploads(uploads, str(output)).count() == 0
        and spark.read.parquet(str(output / "dataset")).count() == 1
    )


def test_cli_reads_dataset_with_multiline_fields(spark, tmp_path):
    folder = write_upload_files(
        tmp_path / "inbox",
        {
            "given.csv": f"TrackID,{HEADER},Label\n"
            + f'"a\nb",{VALID_RECORD},target\n' * 20
        },
    )

    cli.main(
        [
            "publish-splits",
            f"{folder}/given.csv",
            str(tmp_path / "splits"),
            "--multi-line",
        ]
    )

    assert spark.read.parquet(str(tmp_path / "splits")).groupBy(
        "track_id"
    ).count().collect() == [("a\nb", 20)]
