"""Extract job: ingest the downloaded files of registered datasets and audit every load.

Each dataset loads atomically: one malformed file fails the load and leaves the previous version
in place. Downloads are scanned and parsed into records once per batch of datasets.
"""

import logging
import time
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    posexplode_outer,
    size,
    struct,
    when,
)

from wardlens.errors import ConfigurationError, ExtractionError, WardlensError
from wardlens.functions.aggregates import sum_or_zero
from wardlens.functions.labels import map_code_to_label
from wardlens.plans.extract.catalog import Dataset, iter_dataset_batches
from wardlens.runtime import files
from wardlens.runtime.session import run_concurrently
from wardlens.runtime.small import empty_table, create_small_dataframe
from wardlens.runtime.workspace import get_shared_dir
from wardlens.schemas import (
    BIGINT,
    CATALOG,
    DOWNLOADS,
    NUMBER,
    REGISTRY,
    TEXT,
    TIMESTAMP,
    columns,
)
from wardlens.sources.csv_text import parse_files, read_records
from wardlens.sources.stored import VersionedTable
from wardlens.sources.tables import read_tables

log = logging.getLogger(__name__)

AUDIT_SCHEMA = columns(
    dataset=TEXT,
    dataset_id=TEXT,
    download_url=TEXT,
    status=TEXT,
    row_count=BIGINT,
    column_count=BIGINT,
    output_file=TEXT,
    error=TEXT,
    elapsed_seconds=NUMBER,
    loaded_at=TIMESTAMP,
)


@dataclass(frozen=True)
class LoadAuditRecord:
    """Audit record for a single dataset load attempt."""

    dataset: str
    dataset_id: str
    download_url: str | None
    status: str
    row_count: int | None = None
    column_count: int | None = None
    output_file: str | None = None
    error: str | None = None
    elapsed_seconds: float | None = None
    loaded_at: datetime | None = None


@dataclass(frozen=True)
class Delivery:
    """Input tables for the extract job: the registry, the catalog and the downloaded files."""

    registry: DataFrame
    catalog: DataFrame
    downloads: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Delivery":
        """Read the three input tables from ``data_dir`` using their standard names."""
        table_names = [REGISTRY, CATALOG, DOWNLOADS]
        return cls(*read_tables(spark, data_dir, table_names).values())


def ingest_all(delivery: Delivery, raw_dir: str) -> list[LoadAuditRecord]:
    """Ingest every registered dataset, continuing past failures, and return the audit records."""
    batches = iter_dataset_batches(delivery.registry, delivery.catalog)
    return [
        audit_record
        for datasets in batches
        for audit_record in _ingest_batch(datasets, delivery.downloads, raw_dir)
    ]


def ingest_one(delivery: Delivery, name: str, raw_dir: str) -> DataFrame:
    """Ingest one registered dataset and return its raw table. Failures are audited, then raised."""
    entry_df = delivery.registry.filter(col("dataset") == name)
    datasets = next(iter_dataset_batches(entry_df, delivery.catalog), None)
    if not datasets:
        raise ConfigurationError(f"{name} is not a registered dataset")
    (audit_record,) = _ingest_batch(datasets, delivery.downloads, raw_dir)
    if audit_record.error:
        raise ExtractionError(f"{name}: {audit_record.error}")
    return VersionedTable(entry_df.sparkSession, files.child_path(raw_dir, name)).read()


def build_audit_table(
    spark: SparkSession, audit_records: Sequence[LoadAuditRecord]
) -> DataFrame:
    """Convert audit records to a DataFrame."""
    return create_small_dataframe(spark, map(astuple, audit_records), AUDIT_SCHEMA)


def read_audit_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the full history of load attempts for this raw zone."""
    if not files.exists(spark, _audit_path(raw_dir)):
        return empty_table(spark, AUDIT_SCHEMA)
    return spark.read.schema(AUDIT_SCHEMA).parquet(_audit_path(raw_dir))


def _audit_path(raw_dir: str) -> str:
    return files.child_path(raw_dir, "loads.audit")


def _ingest_batch(
    datasets: Sequence[Dataset], downloads_df: DataFrame, raw_dir: str
) -> list[LoadAuditRecord]:
    spark = downloads_df.sparkSession
    batch_start = time.monotonic()
    urls = sorted({dataset.download_url for dataset in datasets} - {None})
    url_ids = {url: str(index) for index, url in enumerate(urls)}

    with files.temporary_folder(spark, get_shared_dir(spark), "parsed") as temp_dir:
        staged_df = _stage_downloads(
            downloads_df, url_ids, files.child_path(temp_dir, "files")
        )
        headers_by_url = _collect_headers(staged_df)
        log.info(
            "Parsed the files of %d URLs in %.1f s",
            len(urls),
            time.monotonic() - batch_start,
        )

        def ingest_dataset(dataset: Dataset) -> LoadAuditRecord:
            url_id = url_ids.get(dataset.download_url)
            load_start = time.monotonic()
            partition_df = staged_df.filter(col("url_no") == url_id)
            audit_record = _try_ingest_dataset(
                dataset, partition_df, headers_by_url.get(url_id, []), raw_dir
            )
            elapsed = round(time.monotonic() - load_start, 2)
            return replace(
                audit_record,
                elapsed_seconds=elapsed,
                loaded_at=datetime.now(timezone.utc),
            )

        audit_records = run_concurrently(spark, ingest_dataset, datasets)
    build_audit_table(spark, audit_records).write.mode("append").parquet(
        _audit_path(raw_dir)
    )
    return audit_records


def _stage_downloads(
    downloads_df: DataFrame, url_ids: dict[str, str], staging_dir: str
) -> DataFrame:
    """Parse the given URLs' files, stage them as Parquet partitioned by URL and read them back."""
    selected_df = downloads_df.filter(col("download_url").isin(list(url_ids)))
    parsed_df = parse_files(selected_df).select(
        "file_id",
        "problem",
        "names",
        when(isnull("problem"), col("records")).alias("records"),
        size("records").alias("record_count"),
        map_code_to_label("download_url", url_ids).alias("url_no"),
    )
    parsed_df.write.parquet(staging_dir, partitionBy="url_no")
    return downloads_df.sparkSession.read.schema(parsed_df.schema).parquet(staging_dir)


def _collect_headers(staged_df: DataFrame) -> dict[str, list[Row]]:
    """Collect each URL's column names, ordered by earliest position, without reading any records.

    Spark needs the full schema of each target table on the driver to plan its load. Each file's
    record count is added to ``records`` for its first column only. Malformed files are grouped
    under a null column name.
    """
    is_readable = isnull("problem")
    column_positions = posexplode_outer(when(is_readable, col("names"))).alias(
        "place", "name"
    )
    headers_df = (
        staged_df.select(
            "url_no", "file_id", "problem", "record_count", column_positions
        )
        .groupBy("url_no", "name")
        .agg(
            F.min("place").alias("place"),
            sum_or_zero(when(col("place") == 0, col("record_count"))).alias("records"),
            count("problem").alias("broken_files"),
            F.min(when(~is_readable, struct("file_id", "problem"))).alias(
                "first_broken"
            ),
        )
    )
    headers_by_url = defaultdict(list)
    for header in sorted(
        headers_df.collect(), key=lambda row: (row.place or 0, row.name or "")
    ):
        headers_by_url[header.url_no].append(header)
    return headers_by_url


def _try_ingest_dataset(
    dataset: Dataset, parsed_df: DataFrame, headers: list[Row], raw_dir: str
) -> LoadAuditRecord:
    dataset_fields = dataset.name, dataset.dataset_id, dataset.download_url
    try:
        _require_readable(dataset, headers)
        records_df = read_records(parsed_df, [header.name for header in headers])
        VersionedTable(
            parsed_df.sparkSession, files.child_path(raw_dir, dataset.name)
        ).replace(records_df)
    except (WardlensError, PySparkException, Py4JJavaError) as error:
        log.error("Could not land %s: %s", dataset.name, error)
        return LoadAuditRecord(
            *dataset_fields, status="failed", error=str(error) or type(error).__name__
        )
    row_count = sum(header.records for header in headers)
    log.info("Landed %s: %d rows", dataset.name, row_count)
    return LoadAuditRecord(
        *dataset_fields, "success", row_count, len(headers), dataset.output_file
    )


def _require_readable(dataset: Dataset, headers: list[Row]) -> None:
    if dataset.download_url is None:
        raise ExtractionError(
            f"the catalog has no download URL for {dataset.dataset_id}"
        )
    if not headers:
        raise ExtractionError(f"no file was downloaded from {dataset.download_url}")
    for header in headers:
        if malformed_count := header.broken_files:
            file_id, parse_error = header.first_broken
            raise ExtractionError(
                f"{malformed_count} broken file(s); file {file_id}: {parse_error}"
            )
