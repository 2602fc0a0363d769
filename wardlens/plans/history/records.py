"""Deduplicate each feed to the latest record per key, by highest ``record_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardlens.functions.aggregates import group_any
from wardlens.functions.dates import hours_between
from wardlens.operators.joins import HotKeys
from wardlens.operators.rows import filter_not_null, keep_last
from wardlens.plans.transform.cleaning import parse_hospitals, parse_readmissions

LISTING_KEY = ["facility_id", "release_date"]
RESULT_KEY = ["facility_id", "fiscal_year", "measure_name"]

# Hospital attributes tracked for changes.
ATTRIBUTES = (
    "hospital_name",
    "state",
    "hospital_type",
    "hospital_ownership",
    "has_emergency",
    "star_rating",
)

LATE_AFTER_HOURS = 24


def delay_hours() -> Column:
    """Return the hours between when a record was issued and when it was received."""
    return hours_between("issued_at", "received_at")


def is_late() -> Column:
    """Return whether a record's arrival delay exceeds ``LATE_AFTER_HOURS``."""
    return delay_hours() > LATE_AFTER_HOURS


def get_latest_records(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the latest record for each key, dropping records with a null in any key column."""
    return keep_last(filter_not_null(df, *key_cols), key_cols, "record_id")


def get_latest_listings(
    hospital_releases: DataFrame, by_hospital: bool = False
) -> DataFrame:
    """Return the latest parsed directory record per hospital and release.

    With ``by_hospital``, a downstream window partitioned by hospital can reuse the deduplication
    shuffle. This option eagerly scans the ids to detect hot keys too large for a single task.
    """
    listings = parse_hospitals(hospital_releases)
    return get_latest_records(
        _partition_by_hospital(listings) if by_hospital else listings, LISTING_KEY
    )


def get_latest_results(readmission_releases: DataFrame) -> DataFrame:
    """Return the latest parsed readmission result per hospital, fiscal year and diagnosis group."""
    return get_latest_records(parse_readmissions(readmission_releases), RESULT_KEY)


def aggregate_by_hospital_year(results: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate by hospital and fiscal year, flagging a penalty if any group has excess readmissions."""
    is_penalized = group_any(col("excess_readmission_ratio") > 1).alias("is_penalized")
    return results.groupBy("facility_id", "fiscal_year").agg(is_penalized, *agg_exprs)


def _partition_by_hospital(listings: DataFrame) -> DataFrame:
    """Repartition by hospital, deduplicating hot keys first to limit skew."""
    listings = filter_not_null(listings, *LISTING_KEY)
    hot_keys = HotKeys.of(listings, ["facility_id"]).slices
    if hot_keys is not None:
        deduplicated = get_latest_records(
            listings.join(hot_keys, "facility_id", "left_semi"), LISTING_KEY
        )
        listings = listings.join(hot_keys, "facility_id", "left_anti").unionByName(
            deduplicated
        )
    return listings.repartition("facility_id")
