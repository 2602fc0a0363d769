"""Dashboard queries over a directory of raw datasets. Each reads only the datasets it needs."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.dashboards import analyses, comparisons, estimates, excess
from wardlens.plans.dashboards.exports import describe_extracts, export_extracts
from wardlens.plans.inputs import Inputs
from wardlens.plans.transform.master import build_deduplicated_master, build_master
from wardlens.plans.transform.publish import DETAIL_TABLE, MASTER_TABLE, publish
from wardlens.runtime.workspace import fresh_dir


def top_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 top-rated hospitals with their readmission metrics and performance quadrant."""
    return analyses.top_hospitals(Inputs(spark, data_dir).master)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each star rating within each ownership category."""
    return analyses.rating_distribution(Inputs(spark, data_dir).hospitals)


def tier_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hospital count, mean readmission rate and mean spending by region and quality tier."""
    return analyses.tier_by_region(Inputs(spark, data_dir).master)


def penalty_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of hospitals penalised for readmissions in each state."""
    inputs = Inputs(spark, data_dir)
    return analyses.penalty_by_state(
        build_master(inputs.hospitals, inputs.readmissions)
    )


def readmissions_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare diagnosis groups by excess readmissions and pooled readmission rate."""
    return analyses.readmissions_by_condition(Inputs(spark, data_dir).readmissions)


def chronic_readmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 worst hospitals with excess readmissions in every reported diagnosis group."""
    inputs = Inputs(spark, data_dir)
    return analyses.chronic_readmitters(inputs.hospitals, inputs.readmissions)


def spending_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare states by spending ratio and by hospitals above the national median."""
    inputs = Inputs(spark, data_dir)
    return analyses.spending_by_state(
        build_master(inputs.hospitals, spending=inputs.spending)
    )


def cost_quality_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hospital a national spending quartile and quality quartile."""
    return analyses.cost_quality_quartiles(Inputs(spark, data_dir).master)


def spending_quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ratings and readmissions by spending quartile to compare cost with outcomes."""
    return analyses.spending_quartile_summary(Inputs(spark, data_dir).master)


def ownership_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ownership categories by rating, spending, readmissions and penalty rate."""
    return analyses.ownership_summary(Inputs(spark, data_dir).master)


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to the shared directory, export the ten analyses and summarise each export."""
    processed_dir = fresh_dir(spark, "processed")
    publish(
        spark, data_dir, processed_dir, [MASTER_TABLE, DETAIL_TABLE], keep_order=True
    )
    return describe_extracts(
        export_extracts(spark, processed_dir, fresh_dir(spark, "extracts"))
    )


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for every combination of region, ownership and tier filters."""
    return comparisons.compute_totals_by_filter(Inputs(spark, data_dir).master)


def state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hospitals in each state."""
    inputs = Inputs(spark, data_dir)
    return comparisons.state_leaders(
        build_deduplicated_master(inputs.listed, inputs.readmissions)
    )


def cost_quality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlation of rating with spending, by ownership and nationally."""
    inputs = Inputs(spark, data_dir)
    master_df = build_master(inputs.hospitals, spending=inputs.spending)
    return comparisons.cost_quality_correlation(master_df)


def cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's spending relative to its state and to its hospital type."""
    inputs = Inputs(spark, data_dir)
    return comparisons.cost_index(
        build_deduplicated_master(inputs.listed, spending=inputs.spending)
    )


def impute_master_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's rating, readmission ratio and spending, imputing nulls from peers."""
    return comparisons.impute_metrics(Inputs(spark, data_dir).listed_master)


def readmission_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess readmissions by state and diagnosis group."""
    inputs = Inputs(spark, data_dir)
    return excess.compute_readmission_burden(inputs.readmissions, inputs.listed)


def readmission_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify hospitals whose readmissions are high or low statistical outliers for their size."""
    return excess.compute_readmission_funnel(Inputs(spark, data_dir).readmissions)


def approx_condition_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of excess readmissions per diagnosis group."""
    return estimates.estimate_condition_quartiles(Inputs(spark, data_dir).readmissions)


def approx_hospitals_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of hospitals reporting each care measure, per region and in total."""
    return estimates.estimate_hospitals_reporting(Inputs(spark, data_dir).timely_care)


def approx_spending_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hospital an approximate spending quartile. Tied scores always share a quartile."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_spending_quartiles(
        build_deduplicated_master(inputs.listed, spending=inputs.spending)
    )
