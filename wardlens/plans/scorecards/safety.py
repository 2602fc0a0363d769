"""Hospital mortality and complication metrics, and the readmission-mortality correlation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    lit,
    lower,
    substr,
    trim,
    when,
)

from wardlens.functions.aggregates import exact_mean, pearson_correlation, weighted_mean
from wardlens.operators.rows import filter_not_null

# Outcome measure id prefixes. In mortality ids, the prefix is followed by the diagnosis group.
MORTALITY_PREFIX = "MORT_"
SAFETY_PREFIX = "SAFE_"


def safety_scorecard(outcomes: DataFrame) -> DataFrame:
    """Compute measure counts and case-weighted mortality and harm rates per hospital.

    Counts the measures reported and those better or worse than the national rate. Pre-aggregating
    by hospital and measure replaces three distinct counts with plain counts.
    """
    score = col("score_numeric")
    cases = col("cases")
    measure = col("measure_id")
    national_comparison = lower(trim("compared_to_national"))
    flags = {
        "reported": score.isNotNull(),
        "better": national_comparison == "better",
        "worse": national_comparison == "worse",
    }
    measure_stats = (
        filter_not_null(outcomes, "facility_id")
        .groupBy("facility_id", measure)
        .agg(
            *[bool_or(flag).alias(name) for name, flag in flags.items()],
            weighted_mean(score, cases).alias("rate"),
            F.sum(when(score.isNotNull() & (cases > 0), cases)).alias("cases"),
        )
    )
    rate_prefixes = {"mortality_rate": MORTALITY_PREFIX, "harm_rate": SAFETY_PREFIX}
    return measure_stats.groupBy("facility_id").agg(
        *[count(when(col(name), measure)).alias(f"measures_{name}") for name in flags],
        *[
            weighted_mean(when(measure.startswith(prefix), col("rate")), cases).alias(
                name
            )
            for name, prefix in rate_prefixes.items()
        ],
    )


def compute_readmission_mortality_correlation(
    readmissions: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Correlate hospitals' excess readmission ratios with mortality rates per diagnosis group."""
    join_keys = ["facility_id", "measure_name"]
    diagnosis_group = substr("measure_id", lit(len(MORTALITY_PREFIX) + 1))
    mortality_rates = (
        outcomes.filter(col("measure_id").startswith(MORTALITY_PREFIX))
        .groupBy("facility_id", diagnosis_group.alias("measure_name"))
        .agg(exact_mean("score_numeric").alias("mortality"))
    )
    ratios = readmissions.groupBy(*join_keys).agg(
        exact_mean("excess_readmission_ratio").alias("ratio")
    )
    return (
        filter_not_null(ratios.join(mortality_rates, join_keys), "ratio", "mortality")
        .groupBy("measure_name")
        .agg(
            count("*").alias("hospitals"),
            avg("ratio").alias("avg_err"),
            avg("mortality").alias("avg_mortality_rate"),
            pearson_correlation("ratio", "mortality").alias("pearson_r"),
        )
    )
