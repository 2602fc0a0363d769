"""Reports on the output of loads and exports, read back from the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wardlens.operators.columns import union_with_label, union_all
from wardlens.plans.extract.landing import Delivery, ingest_all, read_audit_log
from wardlens.plans.extract.pages import ResumableExtraction
from wardlens.plans.inputs import Inputs
from wardlens.plans.quality.gate import build_existence_result
from wardlens.runtime import files
from wardlens.runtime.small import empty_table, create_small_dataframe
from wardlens.runtime.workspace import fresh_dir
from wardlens.schemas import BIGINT, RAW_COLUMNS, REQUEST_LOG, TEXT, columns
from wardlens.sources import csv_files
from wardlens.sources.stored import VersionedTable
from wardlens.sources.tables import has_table, read_table


def scan_paged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return all available paginated rows, including those of incomplete resources."""
    extraction = ResumableExtraction(spark, fresh_dir(spark, "raw"))
    extraction.run(read_table(spark, data_dir, REQUEST_LOG))
    return extraction.rows()


def ingest_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all datasets into the raw zone and count the rows loaded from each source file."""
    raw_dir = fresh_dir(spark, "raw")
    lineage_dfs = [empty_table(spark, columns(dataset=TEXT, file_id=BIGINT))]
    for audit_record in ingest_all(Delivery.read(spark, data_dir), raw_dir):
        if not audit_record.error:
            raw_df = VersionedTable(
                spark, files.child_path(raw_dir, audit_record.dataset)
            ).read()
            lineage_dfs.append(
                union_with_label(
                    {
                        audit_record.dataset: raw_df.select(
                            col("_file_id").alias("file_id")
                        )
                    }
                )
            )
    return (
        union_all(lineage_dfs)
        .groupBy("dataset", "file_id")
        .agg(count("*").alias("row_count"))
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all datasets and aggregate the stored audit log by status."""
    raw_dir = fresh_dir(spark, "raw")
    ingest_all(Delivery.read(spark, data_dir), raw_dir)
    by_status = read_audit_log(spark, raw_dir).groupBy("status")
    return by_status.agg(
        count("loaded_at").alias("loads"), F.sum("row_count").alias("row_count")
    )


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned outcome data to CSV and read it back with the same schema."""
    outcomes_df = Inputs(spark, data_dir).outcomes
    export_dir = fresh_dir(spark, "outcomes")
    csv_files.write_csv(outcomes_df, export_dir)
    return csv_files.read_typed_csv(spark, export_dir, outcomes_df.schema)


def check_source_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each of the five source datasets exists, reporting ``PASS`` or ``FAIL``."""
    results = {
        name: build_existence_result(name, has_table(spark, data_dir, name))
        for name in RAW_COLUMNS
    }
    rows = [(name, status, detail) for name, (_, status, _, detail) in results.items()]
    return create_small_dataframe(
        spark, rows, columns(dataset=TEXT, status=TEXT, detail=TEXT)
    )
