"""Readmission rates adjusted for each hospital's case mix of diagnosis groups.

The model is: readmissions = discharges x group rate x hospital factor. Rates and factors are
fitted alternately, each with the other held fixed (iterative proportional fitting).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from wardlens.operators.joins import choose_join_strategy
from wardlens.operators.rows import filter_not_null
from wardlens.runtime.workspace import cached, materialize


def compute_adjusted_rates(readmissions: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each hospital's raw rate, hospital factor and rate adjusted to the national case mix.

    The input is aggregated to one cell per hospital and diagnosis group and partitioned by hospital
    once, so each iteration shuffles only one partial sum per group.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    with cached(_cells(readmissions)) as cells:
        unadjusted = cells.withColumn("hospital_factor", lit(1.0))
        rates = materialize(
            _fit_effects(unadjusted, "measure_name", "rate", given="hospital_factor")
        )
        join_rates = choose_join_strategy(rates)
        with_rates = join_rates(cells, rates, on=["measure_name"])
        for _ in range(iterations - 1):
            factors = _fit_effects(
                with_rates, "facility_id", "hospital_factor", given="rate"
            )
            with_factors = cells.join(factors.hint("merge"), "facility_id")
            rates = materialize(
                _fit_effects(
                    with_factors, "measure_name", "rate", given="hospital_factor"
                )
            )
            with_rates = join_rates(cells, rates, on=["measure_name"])

        expected_readmissions = F.sum(col("rate") * col("discharged"))
        national_rate = with_rates.agg(
            expected_readmissions / F.sum("discharged")
        ).scalar()
        hospitals = with_rates.groupBy("facility_id").agg(
            (F.sum("readmitted") / F.sum("discharged")).alias("raw_rate"),
            try_divide(F.sum("readmitted"), expected_readmissions).alias(
                "hospital_factor"
            ),
        )
        adjusted_rate = col("hospital_factor") * national_rate
        return materialize(hospitals.withColumn("adjusted_rate", adjusted_rate))


def _cells(readmissions: DataFrame) -> DataFrame:
    readmitted = col("number_of_readmissions")
    discharged = col("number_of_discharges")
    return (
        filter_not_null(readmissions, "facility_id", "measure_name")
        .filter((readmitted > 0) & (readmitted <= discharged))
        .groupBy("facility_id", "measure_name")
        .agg(
            F.sum(readmitted).alias("readmitted"), F.sum(discharged).alias("discharged")
        )
        .repartition("facility_id")
        .sortWithinPartitions("facility_id")
    )


def _fit_effects(
    cells: DataFrame, key_col: str, effect_col: str, given: str
) -> DataFrame:
    """Fit the effect per key so that expected readmissions equal observed, holding ``given`` fixed."""
    exposure = F.sum(col("discharged") * col(given))
    return cells.groupBy(key_col).agg(
        try_divide(F.sum("readmitted"), exposure).alias(effect_col)
    )
