"""Queries that fit models and generate predictions from a folder of raw datasets and feeds."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.history.records import get_latest_results
from wardlens.plans.inputs import Inputs
from wardlens.plans.models.anomalies import rank_anomalous_hospitals
from wardlens.plans.models.case_mix import compute_adjusted_rates
from wardlens.plans.models.features import extract_measure_values, standardize_scores
from wardlens.plans.models.forecast import forecast_penalties
from wardlens.plans.models.peers import assign_peer_groups
from wardlens.plans.models.ratings import estimate_ratings
from wardlens.plans.models.spending import fit_spending
from wardlens.runtime.workspace import fresh_dir
from wardlens.schemas import RESULT_FEED
from wardlens.sources.tables import read_table


def case_mix_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's readmission rate adjusted to the national case mix."""
    return compute_adjusted_rates(Inputs(spark, data_dir).readmissions)


def spending_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of spending on rating, readmissions and ownership."""
    return fit_spending(Inputs(spark, data_dir).listed_master)


def penalty_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each hospital's penalty probability in the latest year and save evaluation metrics."""
    results = get_latest_results(read_table(spark, data_dir, RESULT_FEED))
    forecast = forecast_penalties(results)
    forecast.report(fresh_dir(spark, "penalty_forecast"))
    return forecast.predictions


def star_rating_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a rating for every hospital, including unrated ones, and save the holdout error."""
    inputs = Inputs(spark, data_dir)
    estimates = estimate_ratings(
        inputs.listed, standardize_scores(extract_measure_values(inputs.filings))
    )
    estimates.report(fresh_dir(spark, "rating_estimates"))
    return estimates.predictions


def hospital_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into five peer groups, with each hospital's distance to its centroid."""
    return assign_peer_groups(Inputs(spark, data_dir).listed_master)


def unusual_reporting_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hospitals that pass the range checks by multivariate anomaly score."""
    inputs = Inputs(spark, data_dir)
    return rank_anomalous_hospitals(
        inputs.listed_master,
        inputs.readmissions,
        extract_measure_values(inputs.filings),
    )
