"""Readmission results across fiscal years. Every function expects the latest record per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    last,
    lit,
    try_divide,
    when,
)

from wardlens.functions.aggregates import true_fraction
from wardlens.functions.dates import utc_date
from wardlens.plans.history.records import aggregate_by_hospital_year


def penalty_persistence(
    results: DataFrame, hospitals: DataFrame, min_years: int = 2
) -> DataFrame:
    """Return hospitals penalized in at least ``min_years`` years, with their longest streak."""
    year = col("fiscal_year")
    is_penalized = col("is_penalized")
    year_window = Window.partitionBy("facility_id").orderBy(year)
    was_penalized = lag(is_penalized).over(year_window) & (
        lag(year).over(year_window) == year.cast("long") - 1
    )
    is_streak_start = is_penalized & ~coalesce(was_penalized, lit(False))
    streak_length = when(
        is_penalized, year.cast("long") - F.max("run_start").over(year_window) + 1
    )
    penalty_stats = (
        aggregate_by_hospital_year(results)
        .withColumn("run_start", when(is_streak_start, year))
        .withColumn("streak", streak_length)
        .groupBy("facility_id")
        .agg(
            count("*").alias("years_reported"),
            count_if(is_penalized).alias("years_penalized"),
            F.max("streak").alias("longest_streak"),
            F.min(when(is_penalized, year)).alias("first_penalized_year"),
            F.max(when(is_penalized, year)).alias("last_penalized_year"),
        )
        .filter(col("years_penalized") >= min_years)
    )
    hospital_names = hospitals.select("facility_id", "hospital_name", "state")
    return hospital_names.join(penalty_stats, "facility_id", "right")


def compute_penalty_transitions(results: DataFrame) -> DataFrame:
    """Count penalty transitions per fiscal year for hospitals that also reported the year before.

    ``repeat_share`` is the penalty rate among hospitals penalized the previous year, and
    ``entry_share`` is the rate among the rest. The closer the two, the more penalties are due
    to chance.
    """
    year_window = Window.partitionBy("facility_id").orderBy(
        col("fiscal_year").cast("long")
    )
    previous_year_status = F.max("is_penalized").over(year_window.rangeBetween(-1, -1))
    was_penalized = col("was_penalized")
    is_penalized = col("is_penalized")
    return (
        aggregate_by_hospital_year(results)
        .withColumn("was_penalized", previous_year_status)
        .filter(was_penalized.isNotNull())
        .groupBy("fiscal_year")
        .agg(
            count("*").alias("hospitals"),
            count_if(was_penalized & is_penalized).alias("still_penalized"),
            count_if(was_penalized & ~is_penalized).alias("cleared"),
            count_if(~was_penalized & is_penalized).alias("newly_penalized"),
            count_if(~was_penalized & ~is_penalized).alias("still_clear"),
            true_fraction(when(was_penalized, is_penalized)).alias("repeat_share"),
            true_fraction(when(~was_penalized, is_penalized)).alias("entry_share"),
        )
    )


def compute_yearly_trend(results: DataFrame) -> DataFrame:
    """Compute each diagnosis group's yearly national readmission rate and year-over-year change."""
    ratio = col("excess_readmission_ratio")
    readmissions = col("number_of_readmissions")
    discharges = col("number_of_discharges")
    has_counts = readmissions.isNotNull() & (discharges > 0)
    pooled_rate = try_divide(
        F.sum(when(has_counts, readmissions)), F.sum(when(has_counts, discharges))
    )
    yearly_stats = results.groupBy("measure_name", "fiscal_year").agg(
        count(ratio).alias("hospitals_reporting"),
        true_fraction(ratio > 1).alias("excess_share"),
        pooled_rate.alias("pooled_rate"),
    )
    year_window = Window.partitionBy("measure_name").orderBy(
        col("fiscal_year").cast("long")
    )
    previous_year_rate = F.max("pooled_rate").over(year_window.rangeBetween(-1, -1))
    return yearly_stats.withColumn(
        "rate_change", col("pooled_rate") - previous_year_rate
    )


def compute_penalty_rates_by_owner(
    results: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compute yearly penalty rates by each hospital's ownership as of its results' issue date.

    The as-of join unions results with listings and forward-fills the owner within each hospital.
    """
    unknown = lit("Unknown")
    owners = listings.select(
        "facility_id",
        col("release_date").alias("day"),
        coalesce("ownership_category", unknown).alias("owner"),
    )
    hospital_years = aggregate_by_hospital_year(
        results, utc_date(F.min("issued_at")).alias("day")
    )
    # Listings have a null fiscal year, so they sort before results issued on the same day.
    as_of_window = Window.partitionBy("facility_id").orderBy(
        "day", asc_nulls_first("fiscal_year")
    )
    owner = coalesce(last("owner", ignorenulls=True).over(as_of_window), unknown)
    return (
        hospital_years.unionByName(owners, allowMissingColumns=True)
        .withColumn("ownership_category", owner)
        .filter(isnull("owner"))
        .groupBy("fiscal_year", "ownership_category")
        .agg(
            count("*").alias("hospitals"),
            count_if("is_penalized").alias("penalized_count"),
            true_fraction("is_penalized").alias("penalized_share"),
        )
    )
