"""State and region summaries of quality, penalties, spending and ownership mix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide

from wardlens.functions.aggregates import indicator
from wardlens.functions.labels import map_region
from wardlens.operators.columns import round_columns
from wardlens.operators.distribution import describe_groups
from wardlens.operators.rows import filter_not_null

OWNERSHIP_SHARES = {
    "pct_nonprofit": "Non-Profit",
    "pct_forprofit": "For-Profit",
    "pct_government": "Government",
}

# The penalised share and the mean readmission rate are published unrounded.
DECIMAL_PLACES = {
    "avg_star_rating": 2,
    "avg_mspb_score": 4,
    **dict.fromkeys(OWNERSHIP_SHARES, 4),
}


def summarise_states(master: DataFrame) -> DataFrame:
    """Aggregate by state and add the region. The ``pct_`` columns are fractions from 0 to 1."""
    return _summarise(master, "state").withColumn("hhs_region", map_region("state"))


def summarise_regions(master: DataFrame) -> DataFrame:
    """Compute the same metrics by region, from hospital rows rather than state aggregates."""
    return _summarise(master, "hhs_region", counted="state")


def _summarise(
    master: DataFrame, group_column: str, counted: str | None = None
) -> DataFrame:
    sums = {
        "discharges": col("total_discharges"),
        "filing": isnotnull("is_penalized").cast("int"),
        "penalized": col("is_penalized").cast("int"),
        **{
            name: indicator("ownership_category", category)
            for name, category in OWNERSHIP_SHARES.items()
        },
    }
    means = {f"avg_{name}": col(name) for name in ("readmission_rate", "mspb_score")}
    group_stats = describe_groups(
        filter_not_null(master, group_column),
        [group_column],
        "star_rating",
        {"median_star_rating": 0.5},
        sums=sums,
        means=means,
        distinct=counted,
    )
    # The penalised share's denominator excludes hospitals without readmission data, whereas the
    # ownership shares' denominator includes hospitals without an ownership category.
    summary = group_stats.select(
        group_column,
        *([col("distinct_count").alias(f"{counted}_count")] if counted else []),
        col("row_count").alias("hospital_count"),
        col("mean").alias("avg_star_rating"),
        "median_star_rating",
        try_divide("penalized", "filing").alias("pct_penalized"),
        *means,
        coalesce("discharges", lit(0.0)).alias("total_discharges"),
        *[(col(name) / col("row_count")).alias(name) for name in OWNERSHIP_SHARES],
    )
    return round_columns(summary, DECIMAL_PLACES)
