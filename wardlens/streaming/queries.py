"""Queries that backfill the streaming jobs in the shared workspace from historical feed data.

Each feed is streamed in several batches, with a restart from the checkpoint between batches.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.inputs import Inputs
from wardlens.runtime.workspace import fresh_dir
from wardlens.schemas import DOWNLOADS, LISTING_FEED, RESULT_FEED
from wardlens.sources.tables import read_table
from wardlens.streaming.checks import DailyChecksJob
from wardlens.streaming.directory import CurrentRatingsJob
from wardlens.streaming.downloads import LandDownloadsJob
from wardlens.streaming.penalties import ChronicAlertsJob, PenaltyRatesJob
from wardlens.streaming.records import CleanReadmissionsJob


def stream_land_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of ingested files, quarantined files and ingested rows per download URL."""
    job = LandDownloadsJob(spark, fresh_dir(spark, "land_downloads"))
    return job.backfill(read_table(spark, data_dir, DOWNLOADS))


def stream_clean_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed, deduplicated readmission records enriched from the hospital directory."""
    inputs = Inputs(spark, data_dir)
    job = CleanReadmissionsJob(
        spark, fresh_dir(spark, "clean_readmissions"), inputs.listed
    )
    return job.backfill(inputs.raw(RESULT_FEED))


def stream_hospital_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's latest listing with its previous rating."""
    job = CurrentRatingsJob(spark, fresh_dir(spark, "current_ratings"))
    return job.backfill(read_table(spark, data_dir, LISTING_FEED))


def stream_penalty_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return penalty rates per fiscal year and state, with all corrections applied."""
    inputs = Inputs(spark, data_dir)
    job = PenaltyRatesJob(spark, fresh_dir(spark, "penalty_rates"), inputs.listed)
    return job.backfill(inputs.raw(RESULT_FEED))


def stream_chronic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open alerts for hospital-years with excess readmissions in all reported conditions."""
    job = ChronicAlertsJob(spark, fresh_dir(spark, "chronic_alerts"))
    return job.backfill(read_table(spark, data_dir, RESULT_FEED))


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily null, range, redelivery and late-arrival checks on the readmission feed."""
    job = DailyChecksJob(spark, fresh_dir(spark, "daily_checks"))
    return job.backfill(read_table(spark, data_dir, RESULT_FEED))
