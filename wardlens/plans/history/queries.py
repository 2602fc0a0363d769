"""History and trend queries over the stored release feeds and hospital directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.rows import split_by_arrival_time
from wardlens.plans.history import arrivals, directory, penalties
from wardlens.plans.history.merges import CurrentDirectory, ReadmissionHistory
from wardlens.plans.history.records import get_latest_listings, get_latest_results
from wardlens.plans.history.snapshots import QuarterlySnapshots
from wardlens.plans.inputs import Inputs
from wardlens.runtime.workspace import fresh_dir
from wardlens.schemas import LISTING_FEED, RESULT_FEED
from wardlens.sources.stored import VersionedTable
from wardlens.sources.tables import read_table, read_tables


def hospital_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the release feed into the hospital directory in batches, and return the result."""
    inputs = Inputs(spark, data_dir)
    current_directory = CurrentDirectory(spark, fresh_dir(spark, "directory"))
    current_directory.start(inputs.listed)
    for batch in split_by_arrival_time(inputs.raw(LISTING_FEED), "received_at", 2):
        current_directory.merge(batch)
    return current_directory.read()


def readmission_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the readmission feed in batches, and return the stored results for all years."""
    history = ReadmissionHistory(spark, fresh_dir(spark, "readmission_history"))
    batches = split_by_arrival_time(
        read_table(spark, data_dir, RESULT_FEED), "received_at", 3
    )
    for batch_id, batch in enumerate(batches):
        history.merge(batch, batch_id)
    return history.read()


def hospital_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history of each hospital's attributes."""
    table = VersionedTable(spark, fresh_dir(spark, "hospital_history"))
    return table.replace(directory.versions(read_table(spark, data_dir, LISTING_FEED)))


def backfill_hospital_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each hospital's rating and penalty as known at the end of every quarter."""
    feeds = read_tables(spark, data_dir, [LISTING_FEED, RESULT_FEED])
    return QuarterlySnapshots(spark, fresh_dir(spark, "snapshots")).rebuild(
        *feeds.values()
    )


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospitals added, removed or changed in each directory release."""
    return directory.release_changes(read_table(spark, data_dir, LISTING_FEED))


def release_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute star rating drift between releases."""
    return directory.compute_rating_drift(read_table(spark, data_dir, LISTING_FEED))


def penalty_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospitals penalized for readmissions in more than one year."""
    inputs = Inputs(spark, data_dir)
    return penalties.penalty_persistence(
        get_latest_results(inputs.raw(RESULT_FEED)), inputs.listed
    )


def readmission_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly national readmission rate of each diagnosis group."""
    return penalties.compute_yearly_trend(
        get_latest_results(read_table(spark, data_dir, RESULT_FEED))
    )


def penalty_by_ownership_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly penalty rates by point-in-time hospital ownership."""
    results = get_latest_results(read_table(spark, data_dir, RESULT_FEED))
    listings = get_latest_listings(read_table(spark, data_dir, LISTING_FEED))
    return penalties.compute_penalty_rates_by_owner(results, listings)


def penalty_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospitals by year-over-year penalty status transition."""
    return penalties.compute_penalty_transitions(
        get_latest_results(read_table(spark, data_dir, RESULT_FEED))
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrected results and the resulting penalty changes per fiscal year."""
    return arrivals.compute_correction_impact(read_table(spark, data_dir, RESULT_FEED))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly delivery latency for the listing and result feeds."""
    return arrivals.compute_feed_latency(
        read_tables(spark, data_dir, [LISTING_FEED, RESULT_FEED])
    )
