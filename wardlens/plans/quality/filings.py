"""Freshness, consistency and coverage checks for hospital filings in the measure datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    max_by,
    struct,
)

from wardlens.functions.dates import parse_date
from wardlens.operators.joins import join_group_aggregates
from wardlens.operators.rows import filter_not_null
from wardlens.runtime.workspace import materialize


def find_stale_filings(filings_df: DataFrame) -> DataFrame:
    """Find hospitals whose latest filing in a dataset ends before the current reporting period does.

    The current period is the most common latest period across hospitals, with ties going to the
    later one. This makes it robust to mistyped dates and to a single hospital with many rows.
    """
    by_end_date = filter_not_null(filings_df, "facility_id").groupBy(
        "dataset", "facility_id", "end_date"
    )
    latest_periods_df = materialize(
        by_end_date.count()
        .groupBy("dataset", "facility_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.max(parse_date("end_date")).alias("period_end"),
        )
    )
    current_periods_df = (
        filter_not_null(latest_periods_df, "period_end")
        .groupBy("dataset", "period_end")
        .count()
        .groupBy("dataset")
        .agg(
            max_by("period_end", struct("count", "period_end")).alias(
                "current_period_end"
            )
        )
    )
    # Safe to broadcast: there is one row per dataset, and the set of datasets is fixed in code.
    return (
        latest_periods_df.join(broadcast(current_periods_df), "dataset")
        .withColumn(
            "days_behind", datediff("current_period_end", "period_end").cast("long")
        )
        .filter(col("days_behind") > 0)
    )


def find_conflicting_filings(filings_df: DataFrame) -> DataFrame:
    """Find measures for which a hospital filed different values for the same period.

    Downstream tables silently average these values. Exact duplicates are not conflicts.
    """
    return (
        filter_not_null(filings_df, "facility_id", "measure")
        .groupBy(
            "dataset",
            "facility_id",
            "measure",
            parse_date("end_date").alias("period_end"),
        )
        .agg(
            count("value").alias("reports"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .filter(col("lowest") < col("highest"))
    )


def compute_measure_coverage(filings_df: DataFrame, listed_df: DataFrame) -> DataFrame:
    """Compute the share of listed hospitals with a non-null value, by measure and hospital type.

    This distinguishes expected gaps, where a hospital type is exempt, from unexpected ones.
    A hospital type with no filings for a measure produces no row.
    """
    hospital_types_df = materialize(
        listed_df.select("facility_id", struct("hospital_type").alias("kind"))
    )
    filing_counts_df = (
        filter_not_null(filings_df, "facility_id", "measure")
        .groupBy("dataset", "facility_id", "measure")
        .agg(count("value").alias("reports"))
        .join(hospital_types_df, "facility_id")
        .groupBy("dataset", "measure", "kind")
        .agg(
            count("*").alias("hospitals_filing"),
            count_if(col("reports") > 0).alias("hospitals_scored"),
        )
    )
    type_counts_df = hospital_types_df.groupBy("kind").agg(
        count("*").alias("hospitals_listed")
    )
    return join_group_aggregates(filing_counts_df, type_counts_df, ["kind"]).select(
        "dataset",
        "measure",
        "kind.hospital_type",
        "hospitals_listed",
        "hospitals_filing",
        "hospitals_scored",
        (col("hospitals_scored") / col("hospitals_listed")).alias("scored_share"),
    )
