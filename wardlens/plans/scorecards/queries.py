"""Scorecard and benchmark reports built from a directory of raw datasets."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.inputs import Inputs
from wardlens.plans.scorecards import care, overall, safety
from wardlens.plans.transform.master import build_deduplicated_master
from wardlens.runtime.workspace import fresh_dir
from wardlens.sources.stored import VersionedTable


def key_measure_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the six key care measures to one row per hospital."""
    return care.key_measure_scorecard(Inputs(spark, data_dir).timely_care)


def timely_care_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare state and national case-weighted scores for each care measure."""
    inputs = Inputs(spark, data_dir)
    return care.compute_state_benchmarks(inputs.timely_care, inputs.listed)


def measure_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national and state percent rank of each reported care score."""
    inputs = Inputs(spark, data_dir)
    return care.compute_percentile_ranks(inputs.timely_care, inputs.listed)


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return care scores that are outliers for their measure, based on the interquartile range."""
    return care.score_outliers(Inputs(spark, data_dir).timely_care)


def ed_wait_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ED wait times and left-without-being-seen rates by region and volume band."""
    inputs = Inputs(spark, data_dir)
    return care.ed_wait_by_volume(inputs.timely_care, inputs.listed)


def safety_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mortality and harm indicators per hospital."""
    return safety.safety_scorecard(Inputs(spark, data_dir).outcomes)


def readmission_mortality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hospitals' excess readmission ratios with mortality rates per diagnosis group."""
    inputs = Inputs(spark, data_dir)
    return safety.compute_readmission_mortality_correlation(
        inputs.readmissions, inputs.outcomes
    )


def quality_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's composite score from its rating, readmissions and key care measures."""
    inputs = Inputs(spark, data_dir)
    master = build_deduplicated_master(inputs.listed, inputs.readmissions)
    return overall.quality_composite(master, inputs.timely_care)


def hospital_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full scorecard for each directory hospital, using all five datasets."""
    inputs = Inputs(spark, data_dir)
    scorecard = overall.build_hospital_scorecard(
        inputs.listed_master, inputs.timely_care, inputs.outcomes
    )
    return VersionedTable(spark, fresh_dir(spark, "hospital_scorecard")).replace(
        scorecard
    )
