"""Test the models against NumPy reference implementations and check their held-out accuracy."""

import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import made_up
from tests.compare import assert_rows, collect_rows, run_sql
from wardlens.plans.history.records import RESULT_KEY, get_latest_results
from wardlens.plans.inputs import Inputs
from wardlens.plans.models import queries
from wardlens.plans.models.anomalies import rank_anomalous_hospitals
from wardlens.plans.models.features import extract_measure_values, standardize_scores
from wardlens.plans.models.forecast import forecast_penalties
from wardlens.plans.models.peers import assign_peer_groups
from wardlens.plans.models.ratings import estimate_ratings
from wardlens.plans.models.spending import fit_spending

parametrize_nonempty_dirs = pytest.mark.parametrize(
    "folder", ["sample_dir", "messy_dir"]
)


def load_valid_hospitals(data_dir):
    predicate = "1 <= star_rating <= 5 and .5 <= mspb_score <= 2"
    predicate += " and .5 <= avg_excess_readmission_ratio <= 2"
    return (
        run_sql("listed_master", data_dir)
        .to_pandas()
        .query(predicate)
        .set_index("facility_id")
    )


@parametrize_nonempty_dirs
def test_case_mix_rates_match_ten_iterations_of_proportional_fitting(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = run_sql("clean_readmissions", data_dir).to_pandas()
    rows = rows.dropna(subset=["facility_id", "measure_name"])
    rows = rows.query("0 < number_of_readmissions <= number_of_discharges")
    facility_ids = rows.facility_id
    measures = rows.measure_name
    readmissions = rows.number_of_readmissions
    discharges = rows.number_of_discharges

    def compute_pooled_rate(by, weight):
        exposure = (discharges * weight).groupby(by).transform("sum")
        return readmissions.groupby(by).transform("sum") / exposure

    factor = 1
    for _ in range(10):
        rate = compute_pooled_rate(measures, factor)
        factor = compute_pooled_rate(facility_ids, rate)
    adjusted_rate = factor * np.average(rate, weights=discharges)
    expected = set(
        zip(facility_ids, compute_pooled_rate(facility_ids, 1), factor, adjusted_rate)
    )
    assert_rows(queries.case_mix_adjusted_rates(spark, data_dir), expected)


def test_spending_model_matches_least_squares_fit(spark, sample_dir):
    rows = load_valid_hospitals(sample_dir)
    terms = {
        "intercept": np.ones(len(rows)),
        "star_rating": rows.star_rating,
        "avg_excess_readmission_ratio": rows.avg_excess_readmission_ratio,
        "for_profit": rows.ownership_category == "For-Profit",
        "government": rows.ownership_category == "Government",
    }
    design_matrix = np.column_stack(list(terms.values())).astype(float)
    weights, (residual_sum_squares,), *_ = np.linalg.lstsq(
        design_matrix, rows.mspb_score.to_numpy()
    )
    r_squared = float(
        1 - residual_sum_squares / len(rows) / rows.mspb_score.var(ddof=0)
    )
    expected = [
        (term, float(weight), len(rows), r_squared)
        for term, weight in zip(terms, weights)
    ]
    assert_rows(queries.spending_driver_model(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "owners, spending, determined",
    [
        (["For-Profit", "Government", None], lambda stars: 0.5 + stars / 10, True),
        (["For-Profit", "Government"], lambda stars: 0.5 + stars / 10, False),
        (["For-Profit", None], lambda stars: 0.5 + stars / 10, False),
        (["For-Profit", "Government", None], lambda stars: 1.1, False),
    ],
)
def test_degenerate_fit_returns_null_coefficients(table, owners, spending, determined):
    schema = "star_rating double, avg_excess_readmission_ratio double, ownership_category string"
    rows = [(1 + i % 5, 1 + i % 7 / 10, owners[i % len(owners)]) for i in range(40)]
    hospitals = table(
        f"{schema}, mspb_score double", *[(*row, spending(row[0])) for row in rows]
    )
    expected = [0.5, 0.1, 0.0, 0.0, 0.0] if determined else [None] * 5
    assert_rows(
        fit_spending(hospitals).select("coefficient"), zip(expected), ordered=True
    )


def test_forecast_meets_auc_and_calibration_thresholds_on_latest_year(
    spark, sample_dir
):
    forecast = queries.penalty_forecast(spark, sample_dir).toPandas()
    probabilities = forecast.penalty_probability.to_numpy()
    margins = (
        probabilities[forecast.is_penalized, None]
        - probabilities[~forecast.is_penalized]
    )
    assert len(forecast) >= 500 and forecast.facility_id.is_unique
    assert (np.sign(margins).mean() + 1) / 2 >= 0.78
    assert abs(probabilities.mean() - forecast.is_penalized.mean()) <= 0.07


def test_forecast_learns_synthetic_signal_despite_dirty_records(raw, tmp_path):
    rng = random.Random(9)
    base_ratios = {f"{i:06d}": rng.gauss(1, 0.05) for i in range(200)}
    records = [
        (key, year, "HF", f"{base_ratio + rng.gauss(0, 0.01):.4f}")
        for key, base_ratio in base_ratios.items()
        for year in range(2022, 2026)
    ]
    records += [(None, 2025, "HF", "1.1"), ("000001", 2026, "HF", "Not Available")]
    records += [("NEWONE", 2025, "HF", "1.1"), ("000002", 2023, "PN", "999")]
    columns = [*RESULT_KEY, "excess_readmission_ratio"]
    releases = raw(
        "readmission_releases", *[dict(zip(columns, record)) for record in records]
    )
    forecast = forecast_penalties(get_latest_results(releases))
    rows = collect_rows(forecast.predictions)
    assert sorted((key, year) for key, year, *_ in rows) == [
        (key, 2025) for key in base_ratios
    ]
    assert (
        np.mean(
            [(probability > 0.5) == penalized for *_, penalized, probability in rows]
        )
        > 0.85
    )
    assert forecast.quality["area_under_roc"] > 0.95
    forecast.report(str(tmp_path))
    assert json.loads((tmp_path / "quality.json").read_text()) == forecast.quality


def test_forecast_has_no_leakage_from_latest_year(spark, messy_dir):
    results = get_latest_results(Inputs(spark, messy_dir).raw("readmission_releases"))
    ratio = col("excess_readmission_ratio") - 0.15
    year = col("fiscal_year")

    def predict_probabilities(latest_ratio):
        shifted = when(year == 2025, latest_ratio).otherwise(ratio)
        forecast = forecast_penalties(
            results.withColumn("excess_readmission_ratio", shifted)
        )
        assert forecast.quality["hospitals"] == forecast.predictions.count()
        return dict(
            collect_rows(
                forecast.predictions.select("facility_id", "penalty_probability")
            )
        )

    baseline = predict_probabilities(ratio)
    assert len(set(baseline.values())) > 1
    assert predict_probabilities(2 - ratio) == baseline


def test_forecast_returns_valid_probabilities_with_one_year_of_history(
    spark, messy_dir
):
    results = get_latest_results(Inputs(spark, messy_dir).raw("readmission_releases"))
    forecast = collect_rows(
        forecast_penalties(results.where("fiscal_year >= 2024")).predictions
    )
    assert forecast and all(0 < probability < 1 for *_, probability in forecast)


def test_rating_estimates_beat_mean_baseline_on_held_out_hospitals(spark, sample_dir):
    estimates = queries.star_rating_estimate(spark, sample_dir).toPandas()
    assert len(estimates) == len(run_sql("listed_hospitals", sample_dir))
    assert estimates.estimated_rating.between(1, 5).all()
    rated = estimates.dropna()
    rmse = np.sqrt(((rated.estimated_rating - rated.star_rating) ** 2).mean())
    assert rmse <= 0.85 * rated.star_rating.std(ddof=0)


def test_withheld_ratings_are_recovered_from_synthetic_measures(spark, tmp_path):
    rng = random.Random(10)
    true_ratings = {f"{i:06d}": rng.randint(1, 5) for i in range(400)}
    withheld_ids = list(true_ratings)[::4]
    ratings = {
        **true_ratings,
        **dict.fromkeys(withheld_ids, "Not Available"),
        None: 5,
        "SILENT": 6,
    }
    care_rows = [
        {
            "facility_id": key,
            "measure_id": measure,
            "score": str(sign * rating + rng.gauss(0, 0.4)),
        }
        for key, rating in true_ratings.items()
        for measure, sign in [("UP", 1), ("DOWN", -1), ("NOISE", 0), (None, 9)]
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        hospital_general_info=[
            {"facility_id": key, "hospital_overall_rating": str(r)}
            for key, r in ratings.items()
        ],
        timely_effective_care=[
            *care_rows,
            {**care_rows[0], "score": "999"},
            {**care_rows[1], "score": "NaN"},
        ],
    )
    estimates = dict(
        collect_rows(queries.star_rating_estimate(spark, data_dir).drop("star_rating"))
    )
    assert estimates.keys() == {*true_ratings, "SILENT"}
    assert (
        np.sqrt(
            np.mean([(estimates[key] - true_ratings[key]) ** 2 for key in withheld_ids])
        )
        < 0.5
    )


def test_rating_estimates_have_no_target_leakage(table):
    rows = [(str(i), "a", i % 5 - 2.0) for i in range(25)]
    scores = table("facility_id string, measure string, score double", *rows)

    def predict_ratings(ratings):
        schema = "facility_id string, star_rating double, ownership_category string"
        hospitals = table(
            schema, *[(str(i), stars, None) for i, stars in enumerate(ratings)]
        )
        return dict(
            collect_rows(
                estimate_ratings(hospitals, scores).predictions.drop("star_rating")
            )
        )

    ratings = [i % 5 + 1 for i in range(28)] + [None, 6]
    before = predict_ratings(ratings)
    after = predict_ratings([5, *ratings[1:]])
    assert before["0"] == after["0"] and before != after
    assert None not in before.values()
    assert set(predict_ratings([*ratings[:9], 0]).values()) == {None}


def test_all_measures_are_standardized_and_outliers_are_clamped(table):
    rows = [(str(i), "mostly equal", 1.0 + (i == 0)) for i in range(20)]
    rows += [(str(i), "filled", i or 1e300) for i in range(20)] + [
        ("0", "rare", 7.0)
    ] * 500
    scores = standardize_scores(
        table("facility_id string, measure string, value double", *rows)
    )
    assert scores.count() == 41
    facility_scores = scores.where("facility_id = '0'").drop("facility_id")
    assert_rows(
        facility_scores, [("mostly equal", 2.5), ("filled", 2.5), ("rare", 0.0)]
    )


def test_heavily_duplicated_measure_does_not_displace_other_features(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    baseline = extract_measure_values(inputs.filings)
    skewed = baseline.union(
        spark.range(30_000).selectExpr("'000417'", "'care/OP_18b'", "150d")
    )
    rankings = [
        collect_rows(
            rank_anomalous_hospitals(inputs.listed_master, inputs.readmissions, values)
        )
        for values in (baseline, skewed)
    ]
    assert len(rankings[0]) > 1_000
    assert_rows([row[:4] for row in rankings[1]], [row[:4] for row in rankings[0]])
    metrics = estimate_ratings(inputs.listed, standardize_scores(skewed)).quality
    assert metrics["held_out_rmse"] <= 0.7 * metrics["rating_stddev"]


def test_rating_model_uses_single_predictive_measure_among_two_hundred(table):
    rng = random.Random(3)
    ratings = {str(i): rng.randint(1, 5) for i in range(300)}
    rows = [(key, f"m{m:03d}", rng.gauss(0, 1)) for key in ratings for m in range(199)]
    rows += [(key, "m199", rng.gauss(ratings[key], 0.3)) for key in list(ratings)[10:]]
    scores = standardize_scores(
        table("facility_id string, measure string, value double", *rows)
    )
    schema = "facility_id string, star_rating double, ownership_category string"
    hospitals = table(schema, *[(key, rating, None) for key, rating in ratings.items()])
    metrics = estimate_ratings(hospitals, scores).quality
    assert metrics["held_out_rmse"] <= 0.35 * metrics["rating_stddev"]


def test_peer_groups_are_compact_and_independent_of_partitioning(spark, sample_dir):
    rows = load_valid_hospitals(sample_dir).query("total_discharges > 0")
    points = rows[["star_rating", "avg_excess_readmission_ratio", "mspb_score"]].copy()
    points["size"] = np.log(rows.total_discharges)
    points = (points - points.mean()) / points.std(ddof=0)

    result = queries.hospital_peer_groups(spark, sample_dir)
    groups = result.toPandas().set_index("facility_id").loc[points.index]
    centroids = points.groupby(groups.peer_group).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result.count() == len(points) and list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.allclose(
        groups.distance, distances[np.arange(len(points)), groups.peer_group - 1]
    )
    assert (distances.argmin(axis=1) + 1 == groups.peer_group).mean() >= 0.9
    assert (groups.distance**2).sum() <= 0.6 * (points**2).sum().sum()

    repartitioned = Inputs(spark, sample_dir).listed_master.repartition(5)
    assert_rows(assign_peer_groups(repartitioned), collect_rows(result))


def test_peer_groups_recover_synthetic_clusters_and_exclude_invalid_hospitals(table):
    rng = random.Random(8)
    centroids = [(1, 0.7, 0.7, 9), (1, 1.4, 1.4, 9), (5, 0.7, 1.4, 9), (5, 1.4, 0.7, 9)]
    centroids.append((3, 1, 1, 900))
    rows = [
        (
            f"{cluster}-{i}",
            stars,
            *[value * rng.uniform(0.99, 1.01) for value in features],
        )
        for cluster, (stars, *features) in enumerate(centroids)
        for i in range(20)
    ]
    invalid_rows = [
        ("a", None, 1, 1, 9),
        ("b", 6, 1, 1, 9),
        ("c", 3, 2.1, 1, 9),
        ("d", 3, 1, 1, -1),
    ]
    feature_schema = (
        "star_rating double, avg_excess_readmission_ratio double, mspb_score double"
    )
    hospitals = table(
        f"facility_id string, {feature_schema}, total_discharges double",
        *rows,
        *invalid_rows,
    )
    assignments = {
        (key[0], group) for key, group, _ in collect_rows(assign_peer_groups(hospitals))
    }
    assert sorted(cluster for cluster, _ in assignments) == list("01234")
    assert sorted(group for _, group in assignments) == [1, 2, 3, 4, 5]


def test_identical_hospitals_share_a_peer_group(table):
    feature_schema = (
        "star_rating double, avg_excess_readmission_ratio double, mspb_score double"
    )
    rows = [(str(i), 3, 1.1, 1.1, 50) for i in range(7)] + [("odd", 3, 1.1, 1.1, 0)]
    hospitals = table(
        f"facility_id string, {feature_schema}, total_discharges double", *rows
    )
    assert_rows(assign_peer_groups(hospitals).drop("facility_id"), [(1, 0.0)] * 7)


@pytest.mark.parametrize("kinds, copies", [(2, 1), (3, 1), (2, 2), (4, 2)])
def test_fewer_distinct_points_than_clusters_yields_one_cluster_per_point(
    table, kinds, copies
):
    feature_schema = (
        "star_rating double, avg_excess_readmission_ratio double, mspb_score double"
    )
    rows = [
        (
            f"{cluster}{suffix}",
            1 + cluster,
            1 + cluster / 9,
            1 - cluster / 9,
            50 + cluster,
        )
        for cluster in range(kinds)
        for suffix in "ab"[:copies]
    ]
    hospitals = table(
        f"facility_id string, {feature_schema}, total_discharges double", *rows
    )
    expected = [(group, 0.0) for group in range(1, kinds + 1)] * copies
    assert_rows(assign_peer_groups(hospitals).drop("facility_id"), expected)


def test_multivariate_outlier_with_individually_typical_values_ranks_first(
    spark, tmp_path
):
    rng = random.Random(6)
    profiles = {f"{i:06d}": [rng.gauss(0, 1)] * 6 for i in range(300)}
    profiles |= {"MIXED1": [1.2, 1.2, 1.2, 1.2, -1.4, 1.2]}
    profiles |= {"STRONG": [2.4] * 6, "RANGE1": [2, -2] * 3, "FILLER": [-1] * 5 + [95]}
    care_rows = [
        {
            "facility_id": key,
            "measure_id": f"M{m}",
            "score": str(50 + 10 * z_score + rng.gauss(0, 2)),
        }
        for key, profile in profiles.items()
        for m, z_score in enumerate(profile)
        if not key.isdigit() or rng.random() < 0.9
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        hospital_general_info=[
            {"facility_id": key} for key in [*profiles, None, "SILENT"]
        ],
        timely_effective_care=care_rows,
        medicare_spending=[{"facility_id": "RANGE1", "score": "9"}],
    )
    ranked = (
        queries.unusual_reporting_profiles(spark, data_dir)
        .orderBy("anomaly_rank")
        .collect()
    )
    assert [row.anomaly_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert (ranked[0].facility_id, ranked[0].oddest_measure) == ("MIXED1", "care/M4")
    assert ranked[0].reported_score < -1 < 0.5 < ranked[0].expected_score
    assert not {"RANGE1", "SILENT"} & {row.facility_id for row in ranked}


@pytest.mark.parametrize(
    "query, rows",
    [
        (queries.case_mix_adjusted_rates, 0),
        (queries.spending_driver_model, 5),
        (queries.penalty_forecast, 0),
        (queries.star_rating_estimate, 0),
        (queries.hospital_peer_groups, 0),
        (queries.unusual_reporting_profiles, 0),
    ],
)
def test_models_handle_empty_and_messy_tables(spark, empty_dir, messy_dir, query, rows):
    assert len(collect_rows(query(spark, empty_dir))) == rows
    values = [value for row in collect_rows(query(spark, messy_dir)) for value in row]
    assert values and all(
        np.isfinite(value) for value in values if isinstance(value, float)
    )
