"""Feature preparation: standardise all reported hospital measures to a common scale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, nanvl, try_divide, when

from wardlens.functions.aggregates import exact_mean
from wardlens.functions.labels import map_code_to_label
from wardlens.functions.numeric import clamp
from wardlens.operators.distribution import percentile, rank_values, value_counts
from wardlens.operators.joins import join_group_aggregates
from wardlens.operators.rows import filter_not_null
from wardlens.runtime.workspace import materialize
from wardlens.schemas import OUTCOMES, READMISSIONS, SPENDING, TIMELY_CARE

# Clip scores to this many standard deviations, so that a sentinel value such as 999 cannot
# dominate a hospital's other measures.
SCORE_LIMIT = 2.5

# Interdecile range (10th to 90th percentile) of a normal distribution, in standard deviations.
_DECILE_SPAN = 2.563

_PREFIXES = {
    READMISSIONS: "readmissions/",
    TIMELY_CARE: "care/",
    SPENDING: "spending/",
    OUTCOMES: "outcomes/",
}


def has_valid_metrics() -> Column:
    """Return whether a master row's rating, readmission ratio and spending are present and in range."""
    return (
        col("star_rating").between(1, 5)
        & col("avg_excess_readmission_ratio").between(0.5, 2.0)
        & col("mspb_score").between(0.5, 2.0)
    )


def extract_measure_values(filings: DataFrame) -> DataFrame:
    """Select ``facility_id``, ``measure`` and ``value``, prefixing each measure with its dataset."""
    qualified_name = concat(map_code_to_label("dataset", _PREFIXES), "measure")
    return filings.select("facility_id", qualified_name.alias("measure"), "value")


def standardize_scores(measure_values: DataFrame) -> DataFrame:
    """Materialise one ``score`` per hospital and measure from :func:`extract_measure_values` output.

    Repeated reports are averaged first, so each hospital has equal weight. The score is a clipped
    robust z-score, centred on the measure's median. Its scale is estimated from the interdecile
    range, falling back to the full range when that is zero. A constant measure scores 0.
    """
    hospital_means = materialize(
        filter_not_null(measure_values, "facility_id", "measure", "value")
        .groupBy("facility_id", "measure")
        .agg(exact_mean("value").alias("value"))
    )
    ranked = rank_values(
        value_counts(hospital_means, ["measure"], "value"), ["measure"], "value"
    )
    decile_scale = (percentile("value", 0.9) - percentile("value", 0.1)) / _DECILE_SPAN
    range_scale = (F.max("value") - F.min("value")) / SCORE_LIMIT
    measure_stats = ranked.groupBy("measure").agg(
        percentile("value", 0.5).alias("centre"),
        when(decile_scale > 0, decile_scale).otherwise(range_scale).alias("spread"),
    )
    z_score = try_divide(col("value") - col("centre"), "spread")
    score = clamp(
        coalesce(nanvl(z_score, lit(0.0)), lit(0.0)), -SCORE_LIMIT, SCORE_LIMIT
    )
    with_stats = join_group_aggregates(hospital_means, measure_stats, ["measure"])
    return materialize(
        with_stats.select("facility_id", "measure", score.alias("score"))
    )
