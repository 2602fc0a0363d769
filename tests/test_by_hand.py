"""Tests that reports on six synthetic hospitals match hand-calculated values."""

from datetime import date

import pytest

from tests import made_up
from tests.compare import assert_rows
from wardlens.reports import discover_reports

# Per hospital: state, ownership, star rating, spending, and readmission ratios in CONDITIONS order.
CONDITIONS = ["AMI", "HF", "PN", "COPD"]
HOSPITALS = {
    "1": ("TX", "Proprietary", "5", "0.80", ["1.2437747", "0.7562253"]),
    "2": ("TX", "Proprietary", "5", "0.90", ["1.1", "0.9"]),
    "3": ("TX", "Proprietary", "2", "1.00", ["1.3", "1.2", "1.1", "1.4"]),
    "4": ("WA", "Tribal", "3", "1.10", ["0.7", "1.2", "1.2", "1.2"]),
    "5": ("WA", "Tribal", "Not Available", "1.20", ["Not Available"]),
    "6": ("NY", "Tribal", "1", "1.30", []),
}
JANUARY, APRIL, JULY = (date(2024, month, 1) for month in (1, 4, 7))
DIRECTORY_ROWS = [
    *[("1", JANUARY, "3"), ("1", APRIL, "2"), ("1", APRIL, "4"), ("1", JULY, "4")],
    *[("2", JANUARY, "5"), ("2", JULY, "1")],
]
# Facility ID, measure ID, score, case count and, for outcomes, the national comparison.
TIMELY_CARE_ROWS = [
    *[
        ("1", "OP_18b", "100", "10"),
        ("1", "OP_18b", "140", "30"),
        ("1", "EDV", "High "),
    ],
    *[("2", "OP_18b", "200", "60"), ("2", "OP_22", "4"), ("2", "EDV", "high")],
    *[("4", "OP_18b", "140", "100"), ("4", "EDV", "low")],
]
OUTCOME_ROWS = [
    ("1", "MORT_HF", "10", "100", "Better"),
    ("1", "MORT_PN", "20", "300", " worse"),
    ("1", "SAFE_1", "Not Available", "50", "Same"),
]
# Fiscal year, ratio and readmissions per 100 discharges for one hospital. 2025 has a correction.
YEARLY_READMISSION_ROWS = [
    *[(2023, "1.2", "10"), (2024, "1.1", "20"), (2025, "1.3", "30")],
    *[(2025, "0.9", "15"), (2026, "1.1", "25")],
]

# Maps each report name to the columns to compare and the expected rows.
EXPECTED = {
    "rating_distribution": (
        "*",
        [
            ("For-Profit", 2.0, 1, 33.3),
            ("For-Profit", 5.0, 2, 66.7),
            ("Tribal", 1.0, 1, 50.0),
            ("Tribal", 3.0, 1, 50.0),
        ],
    ),
    "tier_by_region": (
        "*",
        [
            ("Region 10", "Average", 1, 4.0, 1.1),
            ("Region 10", None, 1, 5.0, 1.2),
            ("Region 2", "Below Average", 1, None, 1.3),
            ("Region 6", "Below Average", 1, 3.0, 1.0),
            ("Region 6", "Excellent", 2, 1.5, 0.85),
        ],
    ),
    "readmissions_by_condition": (
        "*",
        [
            ("COPD", 2, 1.3, 1.25, 1.3, 1.35, 7.0, 200.0, 3.5),
            ("PN", 2, 1.15, 1.125, 1.15, 1.175, 7.0, 200.0, 3.5),
            ("AMI", 4, 1.0859, 1.0, 1.1719, 1.2578, 10.0, 400.0, 2.5),
            ("HF", 4, 1.0141, 0.8641, 1.05, 1.2, 10.0, 400.0, 2.5),
        ],
    ),
    "chronic_readmitters": (
        "*",
        [("000003", None, "TX", "For-Profit", 4, 4, 1.25, 1.4)],
    ),
    "cost_quality_quartiles": (
        "mspb_score spending_quartile quality_quartile",
        [(0.8, 1, 1), (0.9, 1, 1), (1.0, 2, 3), (1.1, 3, 2), (1.3, 4, 4)],
    ),
    "spending_quartile_summary": (
        "*",
        [
            (1, "Lowest Spending", 2, 0.85, 5.0, 1.0, 1.5),
            (2, "Below Average", 2, 1.05, 2.5, 1.1625, 3.5),
            (4, "Highest Spending", 1, 1.3, 1.0, None, None),
        ],
    ),
    "ownership_summary": (
        "*",
        [
            ("For-Profit", 3, 4.0, 0.9, 1.0833, 100.0, 800.0),
            ("Tribal", 3, 2.0, 1.2, 1.075, 33.3, 500.0),
        ],
    ),
    "top_hospitals": (
        "facility_id performance_quadrant",
        [
            ("000001", "High Quality / High Readmissions"),
            ("000002", "High Quality / High Readmissions"),
            ("000004", "Mixed Performance"),
            ("000003", "Low Quality / High Readmissions"),
            ("000006", "Mixed Performance"),
        ],
    ),
    "state_leaders": (
        "state state_rank facility_id",
        [
            ("NY", 1, "000006"),
            *[("TX", 1, "000001"), ("TX", 2, "000002"), ("TX", 3, "000003")],
            ("WA", 1, "000004"),
        ],
    ),
    "key_measure_scorecard": (
        "facility_id ed_wait_minutes left_unseen_pct ed_volume",
        [
            ("000001", 120.0, None, "high"),
            ("000002", 200.0, 4.0, "high"),
            ("000004", 140.0, None, "low"),
        ],
    ),
    "ed_wait_by_volume": (
        "*",
        [
            ("Region 6", "high", 2, 160.0, 192.0, 4.0),
            ("Region 10", "low", 1, 140.0, 140.0, None),
        ],
    ),
    "timely_care_benchmarks": (
        "*",
        [
            ("TX", "OP_18b", 3, 2, 140.0, 172.0, 156.0),
            ("WA", "OP_18b", 1, 1, 140.0, 140.0, 156.0),
            ("TX", "OP_22", 1, 1, 4.0, None, None),
        ],
    ),
    "measure_percentile_ranks": (
        "state score_numeric national_pct_rank state_pct_rank",
        [
            *[
                ("TX", 100.0, 0.0, 0.0),
                ("TX", 140.0, 1 / 3, 0.5),
                ("TX", 200.0, 1.0, 1.0),
            ],
            *[("WA", 140.0, 1 / 3, 0.0), ("TX", 4.0, 0.0, 0.0)],
        ],
    ),
    "quality_composite": (
        "*",
        [
            ("000001", 3, (80 + 75 + 250 / 3) / 3),
            ("000002", 4, (80 + 75 + 50 / 3 + 50) / 4),
            ("000003", 2, (30 + 12.5) / 2),
            ("000004", 3, (50 + 37.5 + 50) / 3),
            ("000005", 0, None),
            ("000006", 1, 10.0),
        ],
    ),
    "safety_scorecard": ("*", [("000001", 2, 1, 1, 17.5, None)]),
    "penalty_persistence": ("*", [("000001", None, "TX", 4, 3, 2, 2023, 2026)]),
    "readmission_yearly_trend": (
        "fiscal_year excess_share pooled_rate rate_change",
        [
            *[(2023, 1.0, 0.1, None), (2024, 1.0, 0.2, 0.1)],
            *[(2025, 0.0, 0.15, -0.05), (2026, 1.0, 0.25, 0.1)],
        ],
    ),
    "hospital_history_versions": (
        "facility_id version_no star_rating valid_from valid_to",
        [
            *[("000001", 1, 3.0, JANUARY, APRIL), ("000001", 2, 4.0, APRIL, None)],
            *[("000002", 1, 5.0, JANUARY, JULY), ("000002", 2, 1.0, JULY, None)],
        ],
    ),
    "release_changes": (
        "release_date facility_id change_type changed_columns",
        [
            (APRIL, "000001", "changed", "star_rating"),
            (APRIL, "000002", "removed", None),
            (JULY, "000002", "added", None),
        ],
    ),
    "release_rating_drift": (
        "*",
        [
            (JANUARY, 2, 4.0, None, None, None),
            (APRIL, 1, 4.0, 1, 0, 1.0),
            (JULY, 2, 2.5, 0, 0, 0.5),
        ],
    ),
}


def rows_to_dicts(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    directory, spending, readmissions = [], [], []
    for key, (state, ownership, rating, spending_score, ratios) in HOSPITALS.items():
        attributes = {
            "state": state,
            "hospital_ownership": ownership,
            "hospital_overall_rating": rating,
        }
        counts = {"number_of_discharges": "100", "number_of_readmissions": key}
        directory.append(
            {"facility_id": key, "emergency_services": "Yes", **attributes}
        )
        spending.append({"facility_id": key, "score": spending_score})
        readmissions += [
            {
                "facility_id": key,
                "measure_name": name,
                "excess_readmission_ratio": ratio,
                **counts,
            }
            for name, ratio in zip(CONDITIONS, ratios)
        ]
    score_columns = "facility_id measure_id score"
    yearly_columns = "fiscal_year excess_readmission_ratio number_of_readmissions"
    common_fields = {
        "facility_id": "1",
        "measure_name": "HF",
        "number_of_discharges": "100",
    }
    return made_up.write_tables(
        tmp_path_factory.mktemp("by_hand"),
        hospital_general_info=directory,
        medicare_spending=spending,
        readmissions=readmissions,
        timely_effective_care=rows_to_dicts(
            f"{score_columns} sample_size", TIMELY_CARE_ROWS
        ),
        complications_deaths=rows_to_dicts(
            f"{score_columns} denominator compared_to_national", OUTCOME_ROWS
        ),
        hospital_releases=rows_to_dicts(
            "facility_id release_date hospital_overall_rating", DIRECTORY_ROWS
        ),
        readmission_releases=[
            {**common_fields, **row}
            for row in rows_to_dicts(yearly_columns, YEARLY_READMISSION_ROWS)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(spark, data_dir, name):
    columns, rows = EXPECTED[name]
    assert_rows(discover_reports()[name](spark, data_dir).select(columns.split()), rows)


def test_correlation_returns_overall_row_for_empty_input(spark, empty_dir):
    result = discover_reports()["cost_quality_correlation"](spark, empty_dir)
    assert_rows(result, [("All", 0, None, None, None)])
