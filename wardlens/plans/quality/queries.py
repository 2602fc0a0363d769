"""Data quality queries over a directory of raw datasets."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.checks import run_checks
from wardlens.plans.inputs import Inputs
from wardlens.plans.quality import exports, filings, keys, suppression, values
from wardlens.plans.quality.gate import run_quality_gate
from wardlens.plans.quality.quarantine import split_readmissions
from wardlens.plans.quality.report import read_report, report_path
from wardlens.plans.quality.suites import SUITES
from wardlens.plans.transform import queries as tables
from wardlens.plans.transform.publish import (
    DETAIL_TABLE,
    MASTER_TABLE,
    STATE_SUMMARY_TABLE,
    ProcessedZone,
    publish,
)
from wardlens.runtime.workspace import fresh_dir
from wardlens.schemas import DIRECTORY, MEASURE_DATASETS, RAW_COLUMNS
from wardlens.sources.tables import read_table, read_tables


def validate_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the hospital master table's row count, null rates, ID uniqueness and value ranges."""
    return run_checks(
        tables.hospital_master(spark, data_dir), SUITES[MASTER_TABLE]
    ).drop("detail")


def validate_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the readmission detail table's row count, null rates, value ranges and foreign key."""
    # The master table has the same IDs as the hospital directory, so there is no need to build it.
    parent_tables = {MASTER_TABLE: tables.clean_hospitals(spark, data_dir)}
    detail_df = tables.clean_readmissions(spark, data_dir)
    return run_checks(detail_df, SUITES[DETAIL_TABLE], parent_tables).drop("detail")


def validate_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the state summary's row count, null rates, state uniqueness and value ranges."""
    return run_checks(
        tables.state_summary(spark, data_dir), SUITES[STATE_SUMMARY_TABLE]
    ).drop("detail")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to the shared workspace and return the check results, even if the gate fails."""
    return run_quality_gate(spark, _publish_tables(spark, data_dir)).checks.drop(
        "detail"
    )


def write_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to the shared workspace, validate, and return the saved report as one row per check."""
    processed_dir = _publish_tables(spark, data_dir)
    run_quality_gate(spark, processed_dir)
    return read_report(spark, report_path(processed_dir))


def check_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw dataset's row count, duplicate keys and orphan keys."""
    return keys.check_sources(read_tables(spark, data_dir, RAW_COLUMNS))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals that report measures but are not in the hospital directory."""
    measure_tables = read_tables(spark, data_dir, MEASURE_DATASETS)
    return keys.find_unlisted_hospitals(
        read_table(spark, data_dir, DIRECTORY), measure_tables
    )


def approx_heavy_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility IDs that account for at least 1% of a measure dataset's rows."""
    return keys.find_heavy_hitters(read_tables(spark, data_dir, MEASURE_DATASETS))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and maximum length for each raw string column."""
    return values.profile_columns(read_tables(spark, data_dir, RAW_COLUMNS))


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each string in a numeric field that cleaning converts to null."""
    return values.find_unparsed_values(read_tables(spark, data_dir, RAW_COLUMNS))


def suppression_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suppressed values by measure and footnote code."""
    return suppression.summarize_suppression_reasons(
        read_tables(spark, data_dir, MEASURE_DATASETS)
    )


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state and ownership values missing from the lookups, with suggested corrections."""
    return values.find_unmapped_codes(read_table(spark, data_dir, DIRECTORY))


def quarantine_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write checked readmissions to the shared workspace and return rejected rows with reasons."""
    inputs = Inputs(spark, data_dir)
    _, rejected_df = split_readmissions(
        inputs.readmissions, inputs.hospitals, fresh_dir(spark, "checked")
    )
    return rejected_df.select(
        "facility_id",
        "measure_name",
        "excess_readmission_ratio",
        "predicted_readmission_rate",
        "expected_readmission_rate",
        "number_of_readmissions",
        "number_of_discharges",
        "reasons",
    )


def stale_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals whose latest filing lags the dataset's current reporting period."""
    return filings.find_stale_filings(Inputs(spark, data_dir).filings)


def conflicting_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measures for which a hospital filed different values for the same period."""
    return filings.find_conflicting_filings(Inputs(spark, data_dir).filings)


def measure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of hospitals with a non-null value, by measure and hospital type."""
    inputs = Inputs(spark, data_dir)
    return filings.compute_measure_coverage(inputs.filings, inputs.listed)


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to the shared workspace and reconcile each CSV export with its typed table."""
    zone = ProcessedZone(spark, fresh_dir(spark, "processed"))
    return exports.reconcile_exports(zone, publish(spark, data_dir, zone.path))


def _publish_tables(spark: SparkSession, data_dir: str) -> str:
    processed_dir = fresh_dir(spark, "processed")
    publish(spark, data_dir, processed_dir, list(SUITES))
    return processed_dir
