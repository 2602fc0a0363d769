"""Tests for the boundary conditions and result messages of data quality checks."""

import pytest

from tests.compare import assert_rows, collect_rows
from wardlens.operators.checks import (
    RangeCheck,
    ForeignKeyCheck,
    MinRowCountCheck,
    NullRateCheck,
    UniqueKeyCheck,
    run_checks,
    with_statuses,
)

PARENT_KEY_CHECK = ForeignKeyCheck("a", "parent", "id", 5)


@pytest.mark.parametrize(
    "rule, values, expected",
    [
        (MinRowCountCheck(2), [1, None], ("row_count", "PASS", "Expected >= 2, got 2")),
        (
            MinRowCountCheck(4000),
            range(1470),
            ("row_count", "FAIL", "Expected >= 4,000, got 1,470"),
        ),
        (
            NullRateCheck(0.3),
            [None] * 3 + [1] * 7,
            ("null_rates", "PASS", "All columns below 30% null threshold"),
        ),
        (
            NullRateCheck(0.3),
            [],
            ("null_rates", "PASS", "All columns below 30% null threshold"),
        ),
        (
            NullRateCheck(0.3),
            [1, None, None, float("nan")],
            ("null_rate_a", "WARN", "Column 'a' is 75.0% null (threshold: 30%)"),
        ),
        (
            UniqueKeyCheck(("a",)),
            [1, 2, None],
            ("duplicates", "PASS", "0 duplicate rows on key ['a']"),
        ),
        (
            UniqueKeyCheck(("a", "gone")),
            [1, 2, 2, 3, None, None],
            ("duplicates", "WARN", "4 duplicate rows on key ['a']"),
        ),
        (
            UniqueKeyCheck(("gone",)),
            [1],
            ("duplicates", "WARN", "Key columns not found: ['gone']"),
        ),
        (
            RangeCheck("a", 1, 5),
            [1, 2.5, 5, None],
            ("range_a", "PASS", "0 values outside [1, 5] (actual range: [1.00, 5.00])"),
        ),
        (
            RangeCheck("a", 0.5, 2.0),
            [0.45, 1, 6],
            (
                "range_a",
                "WARN",
                "2 values outside [0.5, 2.0] (actual range: [0.45, 6.00])",
            ),
        ),
        (
            RangeCheck("a", 0, 1),
            [None],
            ("range_a", "PASS", "0 values outside [0, 1] (actual range: [nan, nan])"),
        ),
        (
            RangeCheck("gone", 0, 1),
            [],
            ("range_gone", "WARN", "Column 'gone' not found"),
        ),
        (
            PARENT_KEY_CHECK,
            [*range(19), 500, 500, None],
            (
                "ref_integrity_parent",
                "WARN",
                "1 orphan keys (5.0%) not found in parent",
            ),
        ),
        (
            PARENT_KEY_CHECK,
            [*range(20), 500],
            (
                "ref_integrity_parent",
                "PASS",
                "1 orphan keys (4.8%) not found in parent",
            ),
        ),
        (
            PARENT_KEY_CHECK,
            [None],
            (
                "ref_integrity_parent",
                "PASS",
                "0 orphan keys (0.0%) not found in parent",
            ),
        ),
        (
            ForeignKeyCheck("a", "parent", "gone", 5),
            [1],
            ("ref_integrity_parent", "WARN", "Columns not found for integrity check"),
        ),
    ],
)
def test_check_returns_expected_status_and_detail(spark, table, rule, values, expected):
    result = run_checks(
        table("a double", *zip(values)), [rule], {"parent": spark.range(100)}
    )
    assert collect_rows(result.select("check_name", "status", "detail")) == [expected]


def test_results_preserve_rule_and_column_order(table):
    rules = [
        RangeCheck("b", 0, 1),
        UniqueKeyCheck(("a",)),
        NullRateCheck(0.3),
        MinRowCountCheck(1),
    ]
    names = run_checks(table("b double, a double", (None, None)), rules).select(
        "check_name"
    )
    expected = ["range_b", "duplicates", "null_rate_b", "null_rate_a", "row_count"]
    assert collect_rows(names) == list(zip(expected))


@pytest.mark.parametrize(
    "statuses, worst, overall",
    [
        (["PASS"], "PASS", "PASS"),
        (["WARN", "PASS"], "WARN", "PASS"),
        (["FAIL", "WARN"], "FAIL", "FAIL"),
    ],
)
def test_only_failures_affect_overall_status(table, statuses, worst, overall):
    checks = table(
        "dataset string, status string", ("ok", "PASS"), *[("t", s) for s in statuses]
    )
    summary_df = with_statuses(checks).drop("status").distinct()
    assert_rows(summary_df, [("ok", "PASS", overall), ("t", worst, overall)])
