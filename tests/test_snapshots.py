"""Test that quarterly snapshots are point-in-time correct and can be rebuilt independently."""

from datetime import date, datetime
from itertools import product

import pytest

from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.executed import execute_and_get_plan
from wardlens.cli import main
from wardlens.errors import ConfigurationError
from wardlens.plans.history.snapshots import QuarterlySnapshots, build_as_of_snapshots

JANUARY = date(2025, 1, 1)
APRIL = date(2025, 4, 1)
FIRST = date(2025, 3, 31)
SECOND = date(2025, 6, 30)
FOURTH = date(2025, 12, 31)
Q3_END = date(2025, 9, 30)


def make_record(record_id, received, facility_id="7", **fields):
    received_at = datetime.fromisoformat(f"2025-{received}+00:00")
    return {
        "record_id": record_id,
        "facility_id": facility_id,
        "received_at": received_at,
        **fields,
    }


def make_directory_record(record_id, received, release_date, rating, **fields):
    return make_record(
        record_id,
        received,
        release_date=release_date,
        hospital_overall_rating=rating,
        **fields,
    )


def result(record_id, received, year, measure, ratio, **fields):
    metrics = {"excess_readmission_ratio": ratio, "number_of_discharges": "10"}
    return make_record(
        record_id, received, fiscal_year=year, measure_name=measure, **metrics, **fields
    )


def test_snapshot_uses_latest_records_as_of_quarter_end(spark, raw, tmp_path):
    directory_df = raw(
        "hospital_releases",
        make_directory_record(1, "03-31T23:59:59.999999", JANUARY, "2"),
        make_directory_record(3, "04-01T00:00", APRIL, None),
        make_directory_record(4, "10-01T00:00", JANUARY, "5"),
        make_directory_record(5, "10-01T00:00", APRIL, "1", facility_id="8"),
    )
    readmissions_df = raw(
        "readmission_releases",
        *[result(2, "02-01T00:00", 2024, "HF", "1.1")] * 2,
        result(3, "02-01T00:00", 2024, "PN", "0.9"),
        result(1, "05-01T00:00", 2024, "PN", "3"),
        result(4, "05-01T00:00", 2024, "HF", "0.7"),
        result(5, "05-01T00:00", 2026, None, "2"),
        result(6, "08-01T00:00", 2025, "HF", "Not Available"),
    )
    snapshots_df = QuarterlySnapshots(spark, str(tmp_path)).rebuild(
        directory_df, readmissions_df
    )
    expected = [
        (FIRST, "000007", JANUARY, 2.0, 2024, 1.0, 20.0, True),
        (SECOND, "000007", APRIL, None, 2024, 0.8, 20.0, False),
        (FOURTH, "000007", APRIL, None, 2025, None, 10.0, False),
        (FOURTH, "000008", APRIL, 1.0, None, None, None, None),
    ]
    assert_rows(snapshots_df.drop("state", "ownership_category"), expected)


def test_fiscal_year_is_aggregated_only_when_it_changes(raw):
    years = (2022, 2023, 2024)
    measures = ("AMI", "HF", "PN")
    records = [
        result(i, "02-01T00:00", *key, "1")
        for i, key in enumerate(product(years, measures))
    ]
    directory_df = raw(
        "hospital_releases", make_directory_record(1, "02-01T00:00", JANUARY, "3")
    )
    readmissions_df = raw("readmission_releases", *records)
    plan = execute_and_get_plan(
        build_as_of_snapshots(
            directory_df, readmissions_df, [FIRST, SECOND, Q3_END, FOURTH]
        )
    )
    assert max(plan.counts("Generate", "numOutputRows")) == len(records)


def test_aggregates_handle_late_duplicate_and_incomplete_records(raw, as_if_large):
    directory_df = raw(
        "hospital_releases",
        *[make_directory_record(1, "02-01T00:00", JANUARY, "3")] * 2,
        make_directory_record(2, "05-01T00:00", APRIL, "3", facility_id=""),
        make_directory_record(3, "02-01T00:00", JANUARY, "3", facility_id=None),
    )
    readmissions_df = raw(
        "readmission_releases",
        *[result(5, "02-01T00:00", 2024, "HF", "1.2")] * 2,
        result(6, "05-01T00:00", 2024, "PN", "0.6", facility_id="000007"),
        result(7, "08-01T00:00", 2023, "HF", "3"),
        result(4, "08-01T00:00", 2024, "HF", "3"),
        result(8, "11-01T00:00", 2024, "HF", None),
        result(9, "11-01T00:00", 2023, "PN", "3"),
        result(10, "02-01T00:00", 2024, "", "0.9", facility_id=""),
        result(11, "08-01T00:00", 2025, "HF", "1.1", facility_id=""),
        result(12, "11-01T00:00", 2024, "", "3", facility_id=""),
        result(13, "02-01T00:00", 2026, "HF", "3", facility_id=None),
    )
    snapshots_df = build_as_of_snapshots(
        directory_df, readmissions_df, [FIRST, SECOND, Q3_END, FOURTH]
    )
    expected = [
        (FIRST, "000007", 2024, 1.2, 10.0, True),
        (SECOND, "000007", 2024, 0.9, 20.0, True),
        (Q3_END, "000007", 2024, 0.9, 20.0, True),
        (FOURTH, "000007", 2024, 0.6, 20.0, False),
        (SECOND, "000000", 2024, 0.9, 10.0, False),
        (Q3_END, "000000", 2025, 1.1, 10.0, True),
        (FOURTH, "000000", 2025, 1.1, 10.0, True),
    ]
    assert_rows(
        snapshots_df.drop("release_date", "state", "ownership_category", "star_rating"),
        expected,
    )


def test_rebuild_overwrites_only_requested_quarters(spark, raw, tmp_path):
    def rebuild(rating, quarters, **fields):
        first_record = make_directory_record(
            1, "02-01T00:00", JANUARY, rating, **fields
        )
        feed_df = raw(
            "hospital_releases",
            first_record,
            make_directory_record(2, "05-01T00:00", APRIL, rating),
        )
        snapshots = QuarterlySnapshots(spark, str(tmp_path))
        snapshots_df = snapshots.rebuild(feed_df, raw("readmission_releases"), quarters)
        return snapshots_df.select("as_of", "star_rating")

    assert_rows(rebuild("1", None), [(FIRST, 1.0), (SECOND, 1.0)])
    assert_rows(rebuild("2", ["2025Q2"]), [(FIRST, 1.0), (SECOND, 2.0)])
    assert_rows(rebuild("3", ["2025Q1"], facility_id=None), [(SECOND, 2.0)])
    with pytest.raises(ConfigurationError, match="2025Q3"):
        rebuild("4", ["2025Q2", "2025Q3"])


def test_quarters_can_be_built_in_any_order(spark, sample_dir, tmp_path):
    as_of_dates = sorted(
        set(run_sql("backfill_hospital_snapshots", sample_dir)["as_of"].to_pylist())
    )
    for batch_dates in (as_of_dates[1::2], as_of_dates[::2]):
        quarter_args = [
            f"--quarter={as_of.year}Q{as_of.month // 3}" for as_of in batch_dates
        ]
        assert main(["backfill", sample_dir, str(tmp_path), *quarter_args]) == 0
    stored_df = QuarterlySnapshots(spark, str(tmp_path)).read()
    assert_matches_sql(stored_df, "backfill_hospital_snapshots", sample_dir)
