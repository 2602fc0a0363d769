"""Track changes to the hospital directory across releases."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from wardlens.functions.aggregates import exact_mean, sum_or_zero
from wardlens.functions.labels import all_matching_labels
from wardlens.operators.joins import join_group_aggregates
from wardlens.operators.rows import filter_not_null, global_row_number, sort_rows
from wardlens.plans.history.records import ATTRIBUTES, get_latest_listings
from wardlens.runtime.workspace import materialize


def versions(hospital_releases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one version per change in a hospital's attributes.

    A version is valid until the next begins. Absence from a release does not close it.
    """
    attributes = struct(*ATTRIBUTES)
    is_unchanged = attributes.eqNullSafe(
        lag(attributes).over(_hospital_release_window())
    )
    listings = get_latest_listings(hospital_releases, by_hospital=True)
    version_starts = listings.withColumn("opens", ~is_unchanged).filter("opens")
    valid_to = lead("release_date").over(_hospital_release_window())
    return version_starts.select(
        "facility_id",
        row_number().over(_hospital_release_window()).cast("long").alias("version_no"),
        *ATTRIBUTES,
        col("release_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def release_changes(hospital_releases: DataFrame) -> DataFrame:
    """Return the hospitals added, removed or changed in each release since the previous one.

    Uses lag and lead over each hospital's records to avoid joining whole releases.
    """
    release_date = col("release_date")
    previous_date = col("previous_release_date")
    next_date = col("next_release_date")
    previous_values = {
        name: lag(name).over(_hospital_release_window()) for name in ATTRIBUTES
    }
    records = get_latest_listings(hospital_releases, by_hospital=True).select(
        "facility_id",
        release_date,
        lag(release_date).over(_hospital_release_window()).alias("last_seen"),
        lead(release_date).over(_hospital_release_window()).alias("next_seen"),
        all_matching_labels(
            {
                name: ~col(name).eqNullSafe(value)
                for name, value in previous_values.items()
            }
        ).alias("differing"),
    )
    in_previous_release = col("last_seen").eqNullSafe(previous_date)
    in_next_release = col("next_seen").eqNullSafe(next_date)
    changed_columns = col("differing")
    events = array(
        when(
            ~in_previous_release,
            _build_change_record("added", release_date, previous_date),
        ),
        when(
            in_previous_release & (changed_columns != ""),
            _build_change_record(
                "changed", release_date, previous_date, changed_columns
            ),
        ),
        when(
            ~in_next_release, _build_change_record("removed", next_date, release_date)
        ),
    )
    changes = _with_adjacent_releases(records, hospital_releases).select(
        "facility_id", inline(events)
    )
    return filter_not_null(changes, "previous_release_date").select(
        release_date, "facility_id", previous_date, "change_type", "changed_columns"
    )


def compute_rating_drift(hospital_releases: DataFrame) -> DataFrame:
    """Compute the mean rating, upgrade and downgrade counts, and distribution shift per release."""
    rating = col("star_rating")
    previous_rating = lag("star_rating").over(_hospital_release_window())
    rating_changes = get_latest_listings(hospital_releases).select(
        "release_date",
        rating,
        lag("release_date").over(_hospital_release_window()).alias("last_seen"),
        (rating > previous_rating).alias("rose"),
        (rating < previous_rating).alias("fell"),
    )
    rating_counts = materialize(rating_changes.groupBy(*rating_changes.columns).count())
    rating_counts = _with_adjacent_releases(rating_counts, rating_counts)

    def count_rating_changes(direction: str) -> Column:
        in_previous_release = col("last_seen") == col("previous_release_date")
        count = sum_or_zero(when(in_previous_release & col(direction), col("count")))
        return when(isnotnull("previous_release_date"), count)

    release_stats = rating_counts.groupBy("release_date", "previous_release_date").agg(
        F.sum("count").alias("hospitals"),
        exact_mean(rating, "count").alias("avg_star_rating"),
        count_rating_changes("rose").alias("upgraded"),
        count_rating_changes("fell").alias("downgraded"),
    )
    shifts = _compute_distribution_shifts(
        rating_counts.join(
            release_stats.select("release_date", "hospitals"), "release_date"
        )
    )
    drift = release_stats.join(
        shifts, ["release_date", "previous_release_date"], "left"
    )
    return sort_rows(drift.drop("previous_release_date"), "release_date")


def _hospital_release_window() -> WindowSpec:
    return Window.partitionBy("facility_id").orderBy("release_date")


def _with_adjacent_releases(df: DataFrame, releases: DataFrame) -> DataFrame:
    """Add the previous and next release dates to each row."""
    dates = materialize(releases.select("release_date").distinct())
    numbered = global_row_number(dates, ["release_date"], "no")
    previous_dates = numbered.selectExpr(
        "no + 1 AS no", "release_date AS previous_release_date"
    )
    next_dates = numbered.selectExpr(
        "no - 1 AS no", "release_date AS next_release_date"
    )
    calendar = (
        numbered.join(previous_dates, "no", "left")
        .join(next_dates, "no", "left")
        .drop("no")
    )
    return join_group_aggregates(df, calendar, ["release_date"], how="inner")


def _build_change_record(
    change_type: str,
    release_date: Column,
    previous_date: Column,
    changed_columns: Column | None = None,
) -> Column:
    return struct(
        release_date.alias("release_date"),
        previous_date.alias("previous_release_date"),
        lit(change_type).alias("change_type"),
        lit(changed_columns).cast("string").alias("changed_columns"),
    )


def _compute_distribution_shifts(rating_counts: DataFrame) -> DataFrame:
    """Compute the total variation distance between consecutive releases' rating distributions.

    Each rating's share is added for its own release and subtracted for the next.
    """
    share = col("count") / col("hospitals")
    release_pair = ["release_date", "previous_release_date"]
    current_shares = rating_counts.select(
        *release_pair, "star_rating", share.alias("change")
    )
    negated_previous_shares = rating_counts.select(
        "next_release_date", "release_date", "star_rating", -share
    )
    return (
        current_shares.union(negated_previous_shares)
        .groupBy(*release_pair, "star_rating")
        .agg(F.abs(F.sum("change")).alias("change"))
        .groupBy(*release_pair)
        .agg(least(F.sum("change") / 2, lit(1.0)).alias("distribution_shift"))
    )
