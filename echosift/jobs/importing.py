"""Import CSV files into one typed dataset, quarantining malformed records instead of coercing them to nulls."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from echosift.jobs.reports import JSON_OPTIONS
from echosift.session import materialize_as_table
from echosift.sources import files
from echosift.sources.datasets import DEFAULT_CODEC, parquet_writer
from echosift.sources.uploads import (
    REJECTION_REASONS,
    RECORD_COLUMNS,
    Uploads,
    validate_records,
    get_upload_status,
)

QUARANTINE_COLUMNS = (
    "upload_id",
    "row_index",
    "line_number",
    "raw_text",
    "reason",
    "bad_columns",
)
STATUSES = ("accepted", "rejected", "empty", "skipped")


def import_uploads(
    uploads: Uploads, output_dir: str, compression: str = DEFAULT_CODEC
) -> DataFrame:
    """Import or quarantine every record and return the quarantined rows. Empty or unusable files do not fail the job.

    Writes four outputs under ``output_dir``: ``dataset`` (valid records, ready for training), ``quarantine`` (invalid
    records with their location, raw text and rejection reason), ``files`` (one JSON line per file) and ``report.json``
    (totals observed during the writes). All four replace the previous import together, and only if the read and
    written record counts reconcile.
    """
    spark = uploads.files.sparkSession
    validated_df = materialize_as_table(validate_records(uploads))
    is_valid = col("reason").isNull()
    counts = validated_df.groupBy("upload_id").agg(
        count_if(is_valid).alias("imported"),
        *_count_by_value("reason", REJECTION_REASONS),
    )
    file_stats = get_upload_status(uploads).join(counts, "upload_id", "left").fillna(0)
    imported_obs = Observation()
    quarantined_obs = Observation()
    read_obs = Observation()

    with files.replacing(spark, output_dir) as staging_dir:
        valid_df = (
            validated_df.filter(is_valid)
            .select(*RECORD_COLUMNS, "label")
            .observe(imported_obs, count("*").alias("records"))
        )
        parquet_writer(valid_df, compression).save(f"{staging_dir}/dataset")
        invalid_df = validated_df.filter(~is_valid).select(*QUARANTINE_COLUMNS)
        invalid_df.observe(
            quarantined_obs, *_count_by_value("reason", REJECTION_REASONS)
        ).write.parquet(f"{staging_dir}/quarantine")
        file_stats = file_stats.observe(
            read_obs,
            F.sum("record_count").alias("records"),
            *_count_by_value("status", STATUSES),
        )
        file_stats.write.options(**JSON_OPTIONS).json(f"{staging_dir}/files")

        report = {
            "written_at": files.now_iso(),
            "files": {status: read_obs.get[status] for status in STATUSES},
            "records_read": read_obs.get["records"] or 0,
            "imported": imported_obs.get["records"],
            "quarantined": quarantined_obs.get,
        }
        if report["records_read"] != report["imported"] + sum(
            report["quarantined"].values()
        ):
            raise RuntimeError(f"The records written are not those read: {report}")
        files.write_json(spark, f"{staging_dir}/report.json", report)
    return spark.read.schema(invalid_df.schema).parquet(f"{output_dir}/quarantine")


def _count_by_value(column: str, values: tuple[str, ...]) -> list[Column]:
    return [count_if(col(column) == value).alias(value) for value in values]
