"""Distributed factor analysis of long-format scores, for any number of hospitals and measures.

A hospital's scores are modelled as a few latent factors, weighted by each measure's loadings, plus
measure-specific noise. Expectation-maximisation (EM) alternates between estimating the factors and
the loadings. Each step is a join, an aggregation and one small linear system per row, so matrix
sizes are independent of data volume and an unreported measure simply has no row.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, greatest, lit

from wardlens.operators.joins import choose_join_strategy
from wardlens.runtime.workspace import materialize

NUM_FACTORS = 3
NUM_ITERATIONS = 5

# Shrink loadings towards zero with this many pseudo-observations, and put a floor on each measure's
# noise variance. Both guard against false positives on sparse data.
PRIOR_HOSPITALS = 10
NOISE_FLOOR = 0.05

_FACTOR_INDICES = range(NUM_FACTORS)


def fit_and_predict_scores(scores: DataFrame) -> DataFrame:
    """Fit and apply the model to materialised rows of ``facility_id``, ``measure`` and ``score``.

    Adds ``expected`` (the score predicted from the hospital's other measures), ``surprise`` (the
    squared standardised residual of that prediction) and ``misfit``. A hospital's ``misfit`` values
    sum to its squared Mahalanobis distance.
    """
    initial_loadings = [F.hash("measure", lit(i)) / 2.0**32 for i in _FACTOR_INDICES]
    measures = materialize(
        scores.select("measure")
        .distinct()
        .withColumns({"loadings": array(*initial_loadings), "noise": lit(0.5)})
    )
    join_measures = choose_join_strategy(measures)
    hospitals = _estimate_factors(join_measures(scores, measures, on=["measure"]))
    join_hospitals = choose_join_strategy(hospitals)
    for _ in range(NUM_ITERATIONS):
        measures = _estimate_loadings(
            join_hospitals(scores, hospitals, on=["facility_id"])
        )
        hospitals = _estimate_factors(join_measures(scores, measures, on=["measure"]))

    joined = join_measures(
        join_hospitals(scores, hospitals, on=["facility_id"]), measures, on=["measure"]
    )
    score = col("score")
    noise = col("noise")
    loadings = col("loadings")
    residual = score - sum(loadings[i] * col("factors")[i] for i in _FACTOR_INDICES)
    leverage = (
        sum(
            loadings[i] * _factor_covariance(i, j) * loadings[j]
            for i in _FACTOR_INDICES
            for j in _FACTOR_INDICES
        )
        / noise
    )
    return joined.select(
        *scores.columns,
        (score - residual / (1 - leverage)).alias("expected"),
        (residual * residual / (noise * (1 - leverage))).alias("surprise"),
        (score * residual / noise).alias("misfit"),
    )


def _estimate_factors(df: DataFrame) -> DataFrame:
    """E-step: estimate each hospital's ``factors`` and their posterior covariance (``doubt``)."""
    loadings = col("loadings")
    noise = col("noise")
    matrix = [
        F.sum(loadings[i] * loadings[j] / noise) + int(i == j)
        for i in _FACTOR_INDICES
        for j in _FACTOR_INDICES
    ]
    vector = [F.sum(loadings[i] * col("score") / noise) for i in _FACTOR_INDICES]
    solved = _solve_per_key(df, "facility_id", matrix, vector)
    return materialize(
        solved.selectExpr("facility_id", "solution AS factors", "inverse AS doubt")
    )


def _estimate_loadings(df: DataFrame) -> DataFrame:
    """M-step: estimate each measure's ``loadings`` and residual variance (``noise``)."""
    factors, score = col("factors"), col("score")
    matrix = [
        F.sum(factors[i] * factors[j] + _factor_covariance(i, j))
        + PRIOR_HOSPITALS * (i == j)
        for i in _FACTOR_INDICES
        for j in _FACTOR_INDICES
    ]
    vector = [F.sum(factors[i] * score) for i in _FACTOR_INDICES]
    extra_aggs = [F.sum(score * score).alias("squares"), count("*").alias("reports")]
    solved = _solve_per_key(df, "measure", matrix, vector, *extra_aggs)
    residual_sum_squares = col("squares") - sum(
        col("solution")[i] * col("vector")[i] for i in _FACTOR_INDICES
    )
    noise = greatest(
        (residual_sum_squares + PRIOR_HOSPITALS) / (col("reports") + PRIOR_HOSPITALS),
        lit(NOISE_FLOOR),
    )
    loadings = col("solution").alias("loadings")
    return materialize(solved.select("measure", loadings, noise.alias("noise")))


def _factor_covariance(i: int, j: int) -> Column:
    return col("doubt")[i * NUM_FACTORS + j]


def _solve_per_key(
    df: DataFrame,
    key_col: str,
    matrix: list[Column],
    vector: list[Column],
    *extra_aggs: Column
) -> DataFrame:
    """Aggregate one linear system per key and add its ``solution`` and matrix ``inverse``."""
    size = len(vector)

    @arrow_udf("solution array<double>, inverse array<double>")
    def solve(matrices: pa.Array, vectors: pa.Array) -> pa.Array:
        inverses = np.linalg.inv(matrices.flatten().to_numpy().reshape(-1, size, size))
        solutions = inverses @ vectors.flatten().to_numpy().reshape(-1, size, 1)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets * size, solutions.ravel()),
            pa.ListArray.from_arrays(offsets * size**2, inverses.ravel()),
        ]
        return pa.StructArray.from_arrays(list_arrays, ["solution", "inverse"])

    system_aggs = [array(*matrix).alias("matrix"), array(*vector).alias("vector")]
    aggregated = df.groupBy(key_col).agg(*system_aggs, *extra_aggs)
    return aggregated.withColumn("solved", solve("matrix", "vector")).select(
        "*", "solved.*"
    )
