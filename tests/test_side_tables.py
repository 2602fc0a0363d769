"""Test that split and merge jobs lose no rows and persist rejected records."""

from collections import Counter
from datetime import date
from itertools import permutations

import pytest

from tests import made_up
from tests.compare import assert_rows, collect_rows, run_sql
from wardlens.plans.explore import ungated
from wardlens.plans.history.merges import CurrentDirectory, ReadmissionHistory
from wardlens.plans.history.records import RESULT_KEY
from wardlens.plans.identity.duplicates import deduplicate
from wardlens.plans.inputs import Inputs
from wardlens.plans.quality.quarantine import split_readmissions
from wardlens.plans.transform.cleaning import clean_hospitals
from wardlens.schemas import DIRECTORY, OUTCOMES


def test_union_of_accepted_and_rejected_rows_equals_input(spark, messy_dir, tmp_path):
    inputs = Inputs(spark, messy_dir)
    accepted_df, rejected_df = split_readmissions(
        inputs.readmissions, inputs.hospitals, str(tmp_path / "t")
    )
    assert accepted_df.count() and rejected_df.count()
    combined_df = accepted_df.union(rejected_df.drop("reasons"))
    assert_rows(combined_df, collect_rows(run_sql("clean_readmissions", messy_dir)))


def test_union_of_deduplicated_and_duplicate_rows_equals_directory(
    spark, messy_dir, tmp_path
):
    directory_df = Inputs(spark, messy_dir).raw(DIRECTORY)
    deduplicated_df, duplicates_df = deduplicate(directory_df, str(tmp_path))
    combined_df = deduplicated_df.select("row_seq").union(
        duplicates_df.select("row_seq")
    )
    assert_rows(combined_df, collect_rows(directory_df.select("row_seq")))


def test_older_release_never_overwrites_newer_release(spark, raw, tmp_path):
    def make_batch(record_id, month, name):
        record = {"record_id": record_id, "release_date": date(2025, month, 1)}
        return raw(
            "hospital_releases", {**record, "facility_id": "1", "hospital_name": name}
        )

    initial_df = clean_hospitals(
        raw(DIRECTORY, {"facility_id": "000001", "hospital_name": "Start"})
    )
    batches = [
        make_batch(9, 1, "Late fix of January"),
        make_batch(5, 4, "April"),
        make_batch(6, 4, None),
    ]
    for attempt, ordered_batches in enumerate(list(permutations(batches))[::5]):
        directory = CurrentDirectory(spark, str(tmp_path / str(attempt)))
        directory.start(initial_df)
        for batch_df in (*ordered_batches, ordered_batches[0]):
            directory.merge(batch_df)
        stored_df = directory.read().select(
            "hospital_name", "release_date", "change_type"
        )
        assert_rows(stored_df, [(None, date(2025, 4, 1), "updated")])


def test_merge_rewrites_only_affected_years_and_is_idempotent(spark, raw, tmp_path):
    def make_batch(*records):
        columns = ["record_id", *RESULT_KEY, "excess_readmission_ratio"]
        return raw(
            "readmission_releases", *[dict(zip(columns, record)) for record in records]
        )

    history = ReadmissionHistory(spark, str(tmp_path))
    history.merge(
        make_batch((1, "1", 2024, "HF", "1.1"), (5, "1", 2025, "HF", "Not Available")),
        0,
    )
    original_files = sorted((tmp_path / "years" / "2024").rglob("*"))
    late_df = make_batch((2, "000001", 2025, "HF", "1.3"), (3, None, 2024, None, "1"))
    for _ in range(2):
        ReadmissionHistory(spark, str(tmp_path)).merge(late_df, 1)

    assert (
        original_files
        and sorted((tmp_path / "years" / "2024").rglob("*")) == original_files
    )
    current_df = history.read().select(
        "fiscal_year", "record_id", "excess_readmission_ratio"
    )
    assert_rows(current_df, [(2024, 1, 1.1), (2025, 5, None)])
    rejected_df = history.rejected().select("record_id", "reasons")
    assert_rows(rejected_df, [(3, "missing_id,missing_measure")])


def test_ungated_checks_match_python_reference(spark, messy_dir):
    inputs = Inputs(spark, messy_dir)
    outcomes = inputs.outcomes.toArrow()
    key_counts = Counter(collect_rows(outcomes.select(["facility_id", "measure_id"])))
    facility_ids = {facility_id for facility_id, _ in key_counts} - {None}
    orphan_ids = facility_ids - set(
        inputs.hospitals.toArrow()["facility_id"].to_pylist()
    )
    null_rates = {
        name: outcomes[name].null_count / len(outcomes)
        for name in outcomes.column_names
    }
    expected = {
        ungated.check_row_count: {"row_count": len(outcomes)},
        ungated.check_null_rates: {
            f"null_rate_{name}": rate for name, rate in null_rates.items() if rate > 0.3
        },
        ungated.check_duplicates: {
            "duplicates": sum(n for n in key_counts.values() if n > 1)
        },
        ungated.check_range: {"range_score_numeric": 0},
        ungated.check_references: {
            f"ref_integrity_{DIRECTORY}": 100 * len(orphan_ids) / len(facility_ids)
        },
    }
    expected[ungated.quality_status] = {
        k: v for metrics in expected.values() for k, v in metrics.items()
    }
    for query, expected_metrics in expected.items():
        actual_df = query(spark, messy_dir).filter(f"dataset = '{OUTCOMES}'")
        assert dict(
            collect_rows(actual_df.select("check_name", "observed"))
        ) == pytest.approx(expected_metrics)


def test_out_of_range_scores_warn_and_low_row_count_fails(spark, tmp_path):
    scores = [
        {"facility_id": str(i), "score": score}
        for i, score in enumerate(["-1", "0", "100", "101"])
    ]
    data_dir = made_up.write_tables(tmp_path, complications_deaths=scores)
    range_checks_df = ungated.check_range(spark, data_dir).filter(
        f"dataset = '{OUTCOMES}'"
    )
    assert_rows(range_checks_df.select("status", "observed"), [("WARN", 2.0)])
    statuses_df = ungated.quality_status(spark, data_dir).filter(
        "check_name = 'range_score_numeric'"
    )
    assert_rows(
        statuses_df.select("status", "dataset_status", "overall_status"),
        [("PASS", "FAIL", "FAIL"), ("WARN", "FAIL", "FAIL")],
    )
