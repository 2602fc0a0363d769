"""Streaming ingestion of downloaded CSV files into the raw zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from wardlens.runtime.session import run_concurrently
from wardlens.schemas import BIGINT, CSV_DOWNLOADS, TEXT, TEXT_MAP, columns
from wardlens.sources.csv_text import parse_files, read_records_as_maps
from wardlens.streaming.job import FeedJob

RECORDS_SCHEMA = columns(
    file_id=BIGINT, download_url=TEXT, record_no=BIGINT, fields=TEXT_MAP
)
FILES_SCHEMA = columns(file_id=BIGINT, download_url=TEXT, problem=TEXT, csv_text=TEXT)


class LandDownloadsJob(FeedJob):
    """Appends records from valid files to the raw zone and quarantines malformed files.

    Every file gets a row in the ``files`` table. Rows for malformed files also store the parse
    error and the raw CSV text.
    """

    schema = CSV_DOWNLOADS
    arrived_at = "fetched_at"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        malformed_text = when(isnotnull("problem"), col("csv_text"))
        parsed_df = parse_files(batch_df)
        outputs = {
            "records": read_records_as_maps(parsed_df, "file_id", "download_url"),
            "files": parsed_df.withColumn("csv_text", malformed_text).select(
                *FILES_SCHEMA.names
            ),
        }

        def write_table(name: str) -> None:
            self.batch_log(name).write(outputs[name], batch_id)

        run_concurrently(self.spark, write_table, outputs)

    def records(self) -> DataFrame:
        """Return the ingested records. ``fields`` maps standardized column names to strings."""
        return self.batch_log("records").read(RECORDS_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the quarantined files with their parse errors and raw CSV text."""
        return self.batch_log("files").read(FILES_SCHEMA).filter(isnotnull("problem"))

    def result(self) -> DataFrame:
        """Return file and row counts per download URL, computed from the output tables."""
        files_by_url = (
            self.batch_log("files").read(FILES_SCHEMA).groupBy("download_url")
        )
        file_counts_df = files_by_url.agg(
            count_if(isnull("problem")).alias("files_landed"),
            count("problem").alias("files_quarantined"),
        )
        records_by_url = self.records().groupBy("download_url")
        row_counts_df = records_by_url.agg(
            count("*").alias("rows_landed"),
            count_if(col("fields")["facility_id"].isNull()).alias("rows_without_id"),
        )
        return file_counts_df.join(row_counts_df, "download_url", "left").fillna(0)
