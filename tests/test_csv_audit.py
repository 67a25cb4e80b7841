"""Tests for the CSV audit, using synthetic and deliberately malformed records."""

import pytest

from echosift import cli
from echosift.sources.csv_audit import (
    FIELD_COUNT,
    CsvAudit,
    audit_csv,
    validate_dataset,
)

HEADER = "TrackID,Range_m,Azimuth_deg,Elevation_deg,Doppler_ms,RCS_dBsm,SNR_dB,Timestamp,own.note"
VALID_RECORDS = [
    "a,1,2,3,4,5,6,2026-03-02T00:00:00Z,x",
    ",,,,,,,,",
    '"b,c",1e3,NaN,3,4,5,6,2026-03-02T00:00:00.5+02:00,',
]
MALFORMED_RECORDS = [
    "d,n/a,2,3,4,5,6,2026-03-02T00:00:00Z,x",
    'e,"12,5",2,3,4,5,loud,2026-02-30T00:00:00Z,x',
    "f,1,2,3,4,5,6,2026-03-02T00:00:00Z",
    "g,1,2,3,4,5,6,2026-03-02T00:00:00Z,x,more",
]


def stored(path, records: list[str]) -> str:
    path.write_text("\n".join([HEADER, *records]) + "\n")
    return str(path)


def test_counts_each_error_type_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)

    audit = audit_csv(
        session, stored(tmp_path / "all.csv", (VALID_RECORDS + MALFORMED_RECORDS) * 50)
    )

    assert (audit.records, audit.spoiled) == (350, 200)
    assert {
        name: (error.records, error.example) for name, error in audit.faults.items()
    } == {
        FIELD_COUNT: (100, MALFORMED_RECORDS[2]),
        "range_m": (100, "12,5"),
        "snr_db": (50, "loud"),
        "ts_iso": (50, "2026-02-30T00:00:00Z"),
    }


def test_error_reports_source_file(spark, tmp_path):
    stored(tmp_path / "a.csv", VALID_RECORDS)
    stored(tmp_path / "b.csv", MALFORMED_RECORDS)

    assert {
        error.file.rpartition("/")[2]
        for error in audit_csv(spark, str(tmp_path)).faults.values()
    } == {"b.csv"}


@pytest.mark.parametrize("records", [[], VALID_RECORDS])
def test_missing_values_are_not_errors(spark, tmp_path, records):
    assert audit_csv(spark, stored(tmp_path / "all.csv", records)) == CsvAudit(
        len(records), 0, {}
    )


def test_quoted_newline_is_reported_unless_multi_line_is_enabled(spark, tmp_path):
    path = stored(
        tmp_path / "all.csv", ['"two\nlines",1,2,3,4,5,6,2026-03-02T00:00:00Z,x']
    )

    assert FIELD_COUNT in audit_csv(spark, path).faults
    assert audit_csv(spark, path, multi_line=True) == CsvAudit(1, 0, {})


def test_cli_warns_or_fails_on_malformed_records(spark, tmp_path, caplog):
    export_args = [
        "export",
        stored(tmp_path / "all.csv", VALID_RECORDS + MALFORMED_RECORDS),
        str(tmp_path / "copy"),
    ]

    with pytest.raises(SystemExit, match="4 of 7 records are spoiled"):
        cli.main([*export_args, "--on-spoiled", "fail"])
    assert not (tmp_path / "copy").exists()

    cli.main(export_args)
    assert (
        "4 of 7 records are spoiled" in caplog.text
        and spark.read.parquet(export_args[2]).count() == 7
    )


def test_audit_csv_command_prints_report(spark, tmp_path, capsys):
    cli.main(["audit-csv", stored(tmp_path / "all.csv", MALFORMED_RECORDS)])

    assert "snr_db: 1, such as 'loud'" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name, policy", [("absent.csv", "ignore"), ("absent.parquet", "fail")]
)
def test_skips_validation_for_ignore_policy_or_parquet_input(
    spark, tmp_path, name, policy
):
    validate_dataset(spark, str(tmp_path / name), policy=policy)
