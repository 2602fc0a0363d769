"""Column-level reports on how each cleaning rule maps raw values and how many rows it affects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from wardlens import lookups
from wardlens.functions import labels, numeric, text
from wardlens.operators import columns, rows
from wardlens.plans.dashboards.analyses import RATIO, classify_performance_quadrant
from wardlens.plans.inputs import Inputs
from wardlens.plans.transform.cleaning import (
    HOSPITAL_COLUMNS,
    READMISSION_METRIC_COLUMNS,
)
from wardlens.plans.transform.master import build_master, rollup_readmissions
from wardlens.schemas import DIRECTORY, READMISSIONS, TIMELY_CARE
from wardlens.sources.tables import read_table

# Display names for the diagnosis group codes.
CONDITION_NAMES = {
    "AMI": "Heart attack",
    "CABG": "Bypass surgery",
    "COPD": "Chronic lung disease",
    "HF": "Heart failure",
    "PN": "Pneumonia",
    "THA/TKA": "Hip or knee replacement",
}


def pad_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readmission rows by raw facility ID and add the padded join key."""
    raw_df = read_table(spark, data_dir, READMISSIONS)
    return _count_by_keys(raw_df, "facility_id", padded_id=text.pad_key("facility_id"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count care rows by raw score and add the parsed numeric value."""
    raw_df = read_table(spark, data_dir, TIMELY_CARE)
    return _count_by_keys(raw_df, "score", score_numeric=text.parse_number("score"))


def map_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospital directory rows by ownership description and add the ownership category."""
    category = labels.map_ownership("hospital_ownership")
    return _count_by_keys(
        _directory(spark, data_dir), "hospital_ownership", ownership_category=category
    )


def map_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospital directory rows by state code and add the HHS region."""
    return _count_by_keys(
        _directory(spark, data_dir), "state", hhs_region=labels.map_region("state")
    )


def describe_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count care rows by measure ID and add display names for key measures."""
    raw_df = read_table(spark, data_dir, TIMELY_CARE)
    return _count_by_keys(
        raw_df, "measure_id", measure_description=labels.describe_measure("measure_id")
    )


def flag_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by care area and measure, flagging the key measures shown on the dashboards."""
    raw_df = read_table(spark, data_dir, TIMELY_CARE)
    is_key_measure = labels.flag_membership("measure_id", lookups.KEY_MEASURES)
    return _count_by_keys(
        raw_df, "care_area", "measure_id", is_key_measure=is_key_measure
    )


def flag_yes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by raw ``emergency_services`` value and add the parsed boolean flag."""
    has_emergency = labels.flag_yes("emergency_services")
    return _count_by_keys(
        _directory(spark, data_dir), "emergency_services", has_emergency=has_emergency
    )


def flag_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by spending ratio, flagging ratios above the national median."""
    is_above_median = labels.flag_above("mspb_score")
    return _count_by_keys(
        Inputs(spark, data_dir).spending,
        "mspb_score",
        above_national_median=is_above_median,
    )


def bucket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospital directory rows by star rating and add the quality tier."""
    tier = labels.quality_tier("star_rating")
    return _count_by_keys(
        Inputs(spark, data_dir).hospitals, "star_rating", quality_tier=tier
    )


def case_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readmission rows by diagnosis group code and add the display name."""
    condition_name = labels.map_code_to_label("measure_name", CONDITION_NAMES)
    return _count_by_keys(
        read_table(spark, data_dir, READMISSIONS),
        "measure_name",
        condition=condition_name,
    )


def case_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all hospitals by performance quadrant."""
    inputs = Inputs(spark, data_dir)
    master_df = build_master(inputs.hospitals, inputs.readmissions)
    return _count_by_keys(
        master_df, classify_performance_quadrant().alias("performance_quadrant")
    )


def select_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the hospital directory columns present in the readmission data and deduplicate."""
    readmissions_df = Inputs(spark, data_dir).readmissions
    return columns.select_available(readmissions_df, HOSPITAL_COLUMNS).distinct()


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission rows with no null (suppressed) metrics."""
    complete_df = rows.filter_not_null(
        Inputs(spark, data_dir).readmissions, *READMISSION_METRIC_COLUMNS
    )
    return complete_df.select(
        "facility_id", "measure_name", *READMISSION_METRIC_COLUMNS
    )


def rounded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmissions per discharge for each readmission row."""
    rate = numeric.rounded_ratio("number_of_readmissions", "number_of_discharges")
    readmissions_df = Inputs(spark, data_dir).readmissions
    return readmissions_df.select(
        "facility_id", "measure_name", RATIO, rate.alias("readmission_rate")
    )


def safe_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's readmission percentage, or null if it has no discharges."""
    readmission_pct = numeric.safe_percent("total_readmissions", "total_discharges", 2)
    rollup_df = rollup_readmissions(Inputs(spark, data_dir).readmissions)
    return rollup_df.select("facility_id", readmission_pct.alias("readmission_pct"))


def round_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the readmission rollup for display: ratios to two decimals, totals to whole numbers."""
    rollup_df = rollup_readmissions(Inputs(spark, data_dir).readmissions)
    return columns.round_columns(rollup_df, {"*_ratio": 2, "total_*": 0})


def _directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DIRECTORY)


def _count_by_keys(
    table: DataFrame, *keys: Column | str, **derived_columns: Column
) -> DataFrame:
    return (
        table.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .withColumns(derived_columns)
    )
