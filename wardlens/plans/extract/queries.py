"""Extraction jobs and reports over the stored registry, catalog, downloads and request log."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.columns import conform_columns
from wardlens.plans.extract import downloads, pages, raw_exports
from wardlens.plans.extract.catalog import resolve_urls
from wardlens.plans.extract.landing import (
    Delivery,
    build_audit_table,
    ingest_all,
    ingest_one,
)
from wardlens.runtime.workspace import fresh_dir
from wardlens.schemas import (
    CATALOG,
    DIRECTORY,
    DOWNLOADS,
    RAW_COLUMNS,
    READMISSIONS,
    REQUEST_LOG,
)
from wardlens.sources.tables import read_table


def extract_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all registered datasets into the shared directory, and return each load's outcome."""
    loads = ingest_all(Delivery.read(spark, data_dir), fresh_dir(spark, "raw"))
    return build_audit_table(spark, loads).drop("elapsed_seconds", "loaded_at")


def extract_one_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readmissions dataset into the shared directory, and return its raw rows."""
    raw_df = ingest_one(
        Delivery.read(spark, data_dir), READMISSIONS, fresh_dir(spark, "raw")
    )
    return conform_columns(raw_df, RAW_COLUMNS[READMISSIONS])


def export_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and export all datasets to the shared directory; summarize each exported record."""
    raw_dir = fresh_dir(spark, "raw")
    ingest_all(Delivery.read(spark, data_dir), raw_dir)
    exports = raw_exports.export_raw_datasets(
        spark, raw_dir, fresh_dir(spark, "exports")
    )
    return raw_exports.summarize_records(spark, exports)


def extract_paged_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the rows of every fully fetched paginated resource."""
    requests = read_table(spark, data_dir, REQUEST_LOG)
    rows, _ = pages.ingest_resources(requests, fresh_dir(spark, "raw"))
    return rows


def request_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the paginated resources, and return each failed request with its cause and impact."""
    raw_dir = fresh_dir(spark, "raw")
    pages.ingest_resources(read_table(spark, data_dir, REQUEST_LOG), raw_dir)
    return pages.get_failure_log(spark, raw_dir).read()


def paged_extract_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an extraction limited to two requests per resource, resume it, and return progress."""
    requests = read_table(spark, data_dir, REQUEST_LOG)
    extraction = pages.ResumableExtraction(spark, fresh_dir(spark, "raw"))
    extraction.run(requests, request_budget=2)
    return extraction.run(requests)


def api_response_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the paginated API's requests, retries, rows and latency by day and HTTP status."""
    return pages.compute_response_metrics(read_table(spark, data_dir, REQUEST_LOG))


def resolve_download_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV download URL of every dataset in the catalog."""
    return resolve_urls(read_table(spark, data_dir, CATALOG))


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hospital directory files of all deliveries, quarantining malformed files."""
    directory_files = read_table(spark, data_dir, DOWNLOADS).filter(
        downloads.url_matches_dataset(DIRECTORY)
    )
    column_names = [
        name for name in RAW_COLUMNS[DIRECTORY] if name != "rating_footnote"
    ]
    quarantine_dir = fresh_dir(spark, "quarantine")
    return downloads.scan_files(
        directory_files, column_names, quarantine_dir, downloads.DIRECTORY_RENAMES
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every header variant in the downloads with its normalized column name."""
    return downloads.count_header_variants(read_table(spark, data_dir, DOWNLOADS))


def check_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's missing and unexpected columns, and records with too few fields."""
    return downloads.check_schemas(read_table(spark, data_dir, DOWNLOADS))
