import pytest

from echosift import cli
from echosift.plans import catalog
from echosift.sources.tables import table_path
from tests.compare import assert_same, run_sql


def test_query_writes_result(spark, small_dir, tmp_path):
    cli.main(
        ["query", small_dir, "confusion_matrix", "--output", str(tmp_path / "result")]
    )

    expected = run_sql(small_dir, catalog.queries()["confusion_matrix"].sql)
    assert_same(spark.read.parquet(str(tmp_path / "result")), expected)


def test_stream_processes_available_data_and_prints_table(
    spark, small_dir, tmp_path, capsys
):
    cli.main(["stream", small_dir, "model-metrics", str(tmp_path)])

    assert "boosted_v1" in capsys.readouterr().out


def test_export_can_be_split_with_custom_ratios(spark, small_dir, tmp_path):
    cli.main(["export", table_path(small_dir, "detections"), str(tmp_path / "all.csv")])
    cli.main(
        [
            "publish-splits",
            str(tmp_path / "all.csv"),
            str(tmp_path / "splits"),
            "--ratios",
            "0.5",
            "0",
            "0.5",
        ]
    )

    assert sorted(folder.name for folder in (tmp_path / "splits").glob("split=*")) == [
        "split=test",
        "split=train",
    ]


def test_rejects_unknown_query(small_dir):
    with pytest.raises(SystemExit):
        cli.main(["query", small_dir, "weather_forecast"])
