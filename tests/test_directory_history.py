"""Tests for hospital directory history: shuffle volume, edge-case records and skewed keys."""

from datetime import date

import pytest

from tests.compare import assert_rows
from tests.executed import execute_and_get_plan
from wardlens.operators import joins
from wardlens.plans.history.directory import release_changes, versions

RELEASES = JANUARY, APRIL, JULY, OCTOBER = [
    date(2025, month, 1) for month in (1, 4, 7, 10)
]

parametrize_history_functions = pytest.mark.parametrize(
    "history", [versions, release_changes]
)


def make_directory_record(record_id, facility_id, release_date, rating=None, name=None):
    keys = {
        "record_id": record_id,
        "facility_id": facility_id,
        "release_date": release_date,
    }
    return {**keys, "hospital_overall_rating": rating, "hospital_name": name}


def count_shuffled_rows(df):
    return sum(execute_and_get_plan(df).counts("Exchange", "shuffleRecordsWritten"))


@pytest.fixture
def filed_once():
    """Return records for five hospitals, one per hospital per release."""
    return [
        make_directory_record(n, str(n // 4), RELEASES[n % 4], str(n % 3))
        for n in range(20)
    ]


@pytest.fixture(params=["no hot ids", "hot ids"])
def odd_feed(request, raw, monkeypatch):
    """Build a feed with duplicates, an out-of-order update, nulls, blanks and a release with no IDs."""
    if request.param == "hot ids":
        monkeypatch.setattr(joins, "ROWS_PER_SLICE", 4)
    return raw(
        "hospital_releases",
        *[make_directory_record(1, "7", JANUARY, "3")] * 2,
        make_directory_record(5, "000007", APRIL, "3.0"),
        make_directory_record(4, "7", APRIL, "5", "A"),
        make_directory_record(9, "7", OCTOBER, None, "A"),
        make_directory_record(2, "", JANUARY, "Not Available"),
        *[make_directory_record(6, "", APRIL, None, "")] * 2,
        *[make_directory_record(8, None, JULY, "1")] * 6,
    )


@parametrize_history_functions
def test_each_record_is_shuffled_once(raw, filed_once, history):
    assert count_shuffled_rows(history(raw("hospital_releases", *filed_once))) == len(
        filed_once
    )


@parametrize_history_functions
def test_hot_key_is_deduplicated_before_shuffle(raw, filed_once, monkeypatch, history):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    hot_key_records = [
        make_directory_record(100 + n, "7", RELEASES[n % 4], str(n)) for n in range(400)
    ]
    releases_df = raw("hospital_releases", *filed_once, *hot_key_records).coalesce(2)
    assert count_shuffled_rows(history(releases_df)) <= len(filed_once) + 3 * len(
        RELEASES
    )


def test_versions_handles_edge_case_records(odd_feed):
    expected = [
        ("000007", 1, None, 3.0, JANUARY, OCTOBER, False),
        ("000007", 2, "A", None, OCTOBER, None, True),
        ("000000", 1, None, None, JANUARY, APRIL, False),
        ("000000", 2, "", None, APRIL, None, True),
    ]
    unset_columns = ["state", "hospital_type", "hospital_ownership", "has_emergency"]
    assert_rows(versions(odd_feed).drop(*unset_columns), expected)


def test_release_changes_handles_edge_case_records(odd_feed):
    expected = [
        (APRIL, "000000", JANUARY, "changed", "hospital_name"),
        (JULY, "000000", APRIL, "removed", None),
        (JULY, "000007", APRIL, "removed", None),
        (OCTOBER, "000007", JULY, "added", None),
    ]
    assert_rows(release_changes(odd_feed), expected)


@parametrize_history_functions
def test_empty_input_produces_empty_history(raw, history):
    assert_rows(history(raw("hospital_releases")), [])
