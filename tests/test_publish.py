"""Test publishing, validation and export on a small worked example and on full tables."""

import csv
import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.compare import assert_rows, collect_rows, run_sql
from wardlens.cli import main
from wardlens.errors import MissingInputError, QualityGateError, SchemaError
from wardlens.operators.checks import MinRowCountCheck
from wardlens.plans.dashboards.exports import EXTRACTS
from wardlens.plans.dashboards.queries import dashboard_extracts
from wardlens.plans.explore.storage import check_source_exists
from wardlens.plans.quality import exports
from wardlens.plans.quality.gate import run_quality_gate
from wardlens.plans.quality.queries import reconcile_exports, write_quality_report
from wardlens.plans.quality.report import report_path
from wardlens.plans.quality.suites import SUITES
from wardlens.plans.transform import cleaning
from wardlens.plans.transform.publish import (
    DETAIL_TABLE,
    MASTER_TABLE,
    STATE_SUMMARY_TABLE,
    ProcessedZone,
    publish,
)
from wardlens.plans.transform.queries import publish_tables
from wardlens.sources.csv_files import MISSING_TOKENS, write_csv

# Plain CSV data for four synthetic hospitals, omitting several optional columns.
EXAMPLE_DATASETS = {
    "hospital_general_info": [
        "Facility ID,Hospital Name,City,State,Hospital Type,Hospital Ownership,"
        "Emergency Services,Hospital overall rating",
        "10001,A,X,AL,Acute,Proprietary,Yes,4",
        "10002,B,X,AL,Acute,Voluntary non-profit - Church,No,Not Available",
        "01003F,C,X,AL,Acute,Unlisted Owner,,2",
        "660001,D,X,MP,Acute,Government - State,YES,5",
    ],
    "readmissions": [
        "Facility ID,Measure Name,Excess Readmission Ratio,Number of Readmissions,"
        "Number of Discharges",
        "10001,AMI,1.1,20,100",
        "10001,HF,0.9,Not Available,200",
        "10002,AMI,N/A,N/A,N/A",
        "999999,AMI,1.0,15,150",
    ],
    "timely_effective_care": ["Facility ID,Measure ID,Score", "10001,EDV,high"],
    "medicare_spending": [
        "Facility ID,Score",
        "10001,1.0",
        "10002,Not Available",
        "10002,1.2",
        "01003F,1.05",
    ],
}

PUBLISHED_SQL = {
    MASTER_TABLE: "hospital_master",
    STATE_SUMMARY_TABLE: "state_summary",
    DETAIL_TABLE: "clean_readmissions",
    "timely_effective_care": "clean_timely_care",
}


def write_example_datasets(output_dir: Path, **overrides) -> str:
    for name, lines in {**EXAMPLE_DATASETS, **overrides}.items():
        if lines:
            (output_dir / f"{name}.csv").write_text("\n".join(lines))
    return str(output_dir)


def read_exported_rows(export_dir: Path) -> list[list[str]]:
    parts = [
        list(csv.reader(p.read_text().splitlines()))
        for p in sorted(export_dir.glob("*.csv"))
    ]
    return [parts[0][0], *[row for part in parts for row in part[1:]]]


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    raw_dir = write_example_datasets(tmp_path_factory.mktemp("raw"))
    processed_dir = str(tmp_path_factory.mktemp("processed"))
    publish(spark, raw_dir, processed_dir, [DETAIL_TABLE])
    assert main(["publish", raw_dir, processed_dir]) == 0
    return ProcessedZone(spark, processed_dir)


def test_hospital_master_matches_hand_computed_values(zone):
    expected = {
        "facility_id": ["010001", "010002", "01003F", "660001"],
        "ownership_category": ["For-Profit", "Non-Profit", None, "Government"],
        "hhs_region": ["Region 4", "Region 4", "Region 4", None],
        "has_emergency": [True, False, False, True],
        "star_rating": [4.0, None, 2.0, 5.0],
        "avg_excess_readmission_ratio": [1.0, None, None, None],
        "max_excess_readmission_ratio": [1.1, None, None, None],
        "total_discharges": [300.0, 0.0, None, None],
        "total_readmissions": [20.0, 0.0, None, None],
        "diagnosis_groups_reported": [2, 1, None, None],
        "is_penalized": [True, False, None, None],
        "mspb_score": [1.0, None, 1.05, None],
        "above_national_median": [False, False, True, None],
        "readmission_rate": [0.0667, None, None, None],
        "quality_tier": ["Above Average", None, "Below Average", "Excellent"],
    }
    assert_rows(zone.read(MASTER_TABLE).select(*expected), zip(*expected.values()))
    assert "phone_number" not in zone.read(MASTER_TABLE).columns


def test_state_summary_exports_nulls_as_empty_fields(zone):
    header, *rows = read_exported_rows(Path(zone.export_path(STATE_SUMMARY_TABLE)))
    assert header == zone.read(STATE_SUMMARY_TABLE).columns
    assert sorted(map(",".join, rows)) == [
        "AL,3,3.0,3.0,0.5,0.0667,1.025,300.0,0.3333,0.3333,0.0,Region 4",
        "MP,1,5.0,5.0,,,,0.0,0.0,0.0,1.0,",
    ]


def test_republishing_does_not_append(zone):
    assert zone.read(DETAIL_TABLE).count() == 4
    assert len(read_exported_rows(Path(zone.export_path(DETAIL_TABLE)))) == 1 + 4
    assert "row_seq" not in read_exported_rows(Path(zone.export_path(MASTER_TABLE)))[0]


def test_publish_writes_nothing_when_inputs_are_missing_or_invalid(spark, tmp_path):
    output_dir = tmp_path / "processed"
    raw_dir = write_example_datasets(
        tmp_path, readmissions=None, medicare_spending=None
    )
    with pytest.raises(MissingInputError, match="readmissions, medicare_spending"):
        publish(spark, raw_dir, str(output_dir))
    write_example_datasets(tmp_path, medicare_spending=["Facility ID", "1"])
    with pytest.raises(
        SchemaError, match="medicare_spending lacks required columns: score"
    ):
        publish(spark, raw_dir, str(output_dir))
    assert not output_dir.exists()


def test_publish_rejects_raw_directory_as_output(spark, tmp_path):
    raw_dir = write_example_datasets(tmp_path)
    assert main(["publish", raw_dir, f"{tmp_path.as_uri()}/"]) == 1
    assert sorted(path.stem for path in tmp_path.iterdir() if path.is_file()) == sorted(
        EXAMPLE_DATASETS
    )


def test_renamed_column_is_fallback_for_missing_or_null_target(spark, tmp_path):
    spending = ["Facility ID,Score,MSPB Ratio", "10001,,0.7", "10002,0.8,0.9"]
    header, *lines = EXAMPLE_DATASETS["hospital_general_info"]
    hospitals = [header.replace("Hospital Name", "Facility Name"), *lines[:2]]
    raw_dir = write_example_datasets(
        tmp_path, hospital_general_info=hospitals, medicare_spending=spending
    )
    rename_args = [
        "--rename",
        "facility_name",
        "hospital_name",
        "--rename",
        "mspb_ratio",
        "score",
    ]
    assert main(["publish", raw_dir, str(tmp_path / "out"), *rename_args]) == 0
    master = ProcessedZone(spark, str(tmp_path / "out")).read(MASTER_TABLE)
    assert_rows(master.select("hospital_name", "mspb_score"), [("A", 0.7), ("B", 0.8)])


def test_plain_csv_validation_matches_typed_tables(spark, zone, tmp_path):
    for name in SUITES:
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows(read_exported_rows(Path(zone.export_path(name))))
    expected = collect_rows(run_quality_gate(spark, zone.path).checks)
    assert_rows(run_quality_gate(spark, str(tmp_path)).checks, expected)
    csv_zone = ProcessedZone(spark, str(tmp_path))
    assert (
        csv_zone.read(MASTER_TABLE).dtypes
        == zone.read(MASTER_TABLE).drop("row_seq").dtypes
    )


def test_derived_column_is_skipped_when_source_column_is_missing(table):
    cleaned = cleaning.clean_hospitals(table("state string, x int, facility_id string"))
    assert cleaned.columns == ["facility_id", "state", "hhs_region"]
    assert cleaning.clean_readmissions(table("facility_id string")).columns == [
        "facility_id"
    ]


def test_quality_gate_passes_with_warnings(spark, zone):
    lenient_suites = {
        name: (MinRowCountCheck(2), *checks[1:]) for name, checks in SUITES.items()
    }
    result = run_quality_gate(spark, zone.path, lenient_suites)
    result.raise_on_failure()
    report = json.loads(Path(report_path(zone.path)).read_text())
    assert result.status == report["overall_status"] == "PASS"
    assert datetime.fromisoformat(report["run_timestamp"]).utcoffset() == timedelta(0)
    assert list(report["datasets"]) == [MASTER_TABLE, DETAIL_TABLE, STATE_SUMMARY_TABLE]
    detail_report = report["datasets"][DETAIL_TABLE]
    assert detail_report["status"] == "WARN"
    assert [check["detail"] for check in detail_report["checks"]] == [
        "File found: readmissions_detail.csv",
        "Expected >= 2, got 4",
        "Column 'number_of_readmissions' is 50.0% null (threshold: 30%)",
        "0 values outside [0.3, 3.0] (actual range: [0.90, 1.10])",
        "Column 'predicted_readmission_rate' not found",
        "Column 'expected_readmission_rate' not found",
        "1 orphan keys (33.3%) not found in hospital_master",
    ]


def test_low_row_count_fails_job_and_still_writes_report(zone):
    assert main(["validate", zone.path]) == 1
    assert (
        json.loads(Path(report_path(zone.path)).read_text())["overall_status"] == "FAIL"
    )


def test_min_row_count_can_be_overridden_per_table(zone):
    command = [
        "validate",
        zone.path,
        "--min-rows",
        f"{MASTER_TABLE}=4",
        "--min-rows",
        f"{DETAIL_TABLE}=4",
    ]
    assert main(command) == 1
    assert main([*command, "--min-rows", "states=2"]) == 1
    assert main([*command, "--min-rows", f"{STATE_SUMMARY_TABLE}=2"]) == 0


def test_missing_table_fails_quality_gate_without_report(spark, zone, tmp_path):
    ProcessedZone(spark, str(tmp_path)).write(DETAIL_TABLE, zone.read(DETAIL_TABLE))
    result = run_quality_gate(spark, str(tmp_path))
    statuses = result.checks.select("dataset", "status")
    assert_rows(
        statuses,
        [(MASTER_TABLE, "FAIL"), (DETAIL_TABLE, "PASS"), (STATE_SUMMARY_TABLE, "FAIL")],
    )
    assert not Path(report_path(str(tmp_path))).exists()
    with pytest.raises(QualityGateError, match="File MISSING: state_summary.csv"):
        result.raise_on_failure()


def test_stale_export_fails_quality_gate(spark, zone, tmp_path, monkeypatch):
    temp_zone = ProcessedZone(spark, str(tmp_path))
    suites = {DETAIL_TABLE: [MinRowCountCheck(1)]}
    temp_zone.write(DETAIL_TABLE, zone.read(DETAIL_TABLE))
    assert run_quality_gate(spark, temp_zone.path, suites).status == "PASS"
    monkeypatch.setattr("wardlens.plans.transform.publish.write_csv", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        temp_zone.write(DETAIL_TABLE, zone.read(DETAIL_TABLE).limit(2))
    assert run_quality_gate(spark, temp_zone.path, suites).status == "FAIL"


def test_partial_publish_fails_quality_gate(spark, tmp_path, monkeypatch):
    raw_dir = write_example_datasets(tmp_path)
    output_dir = str(tmp_path / "out")
    names = [MASTER_TABLE, STATE_SUMMARY_TABLE]

    def get_statuses():
        return run_quality_gate(
            spark, output_dir, dict.fromkeys(names, ())
        ).checks.select("dataset", "status")

    publish(spark, raw_dir, output_dir, names)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            "wardlens.plans.transform.publish.summarise_states", lambda _: 1 / 0
        )
        publish(spark, raw_dir, output_dir, names)
    assert_rows(get_statuses(), [(MASTER_TABLE, "PASS"), (STATE_SUMMARY_TABLE, "FAIL")])
    publish(spark, raw_dir, output_dir, names)
    assert_rows(get_statuses(), [(MASTER_TABLE, "PASS"), (STATE_SUMMARY_TABLE, "PASS")])


def test_fresh_exports_reconcile_and_ambiguous_null_tokens_are_counted(
    spark, messy_dir
):
    expected = []
    for name, query_name in PUBLISHED_SQL.items():
        rows = collect_rows(run_sql(query_name, messy_dir))
        ambiguous_count = sum(
            value != "" and value in MISSING_TOKENS for row in rows for value in row
        )
        expected.append(
            (
                name,
                len(rows),
                len(rows),
                ambiguous_count,
                "WARN" if ambiguous_count else "PASS",
            )
        )
    assert_rows(reconcile_exports(spark, messy_dir), expected)


@pytest.mark.parametrize(
    "exported",
    [
        [("x", None)],
        [("x", None), (None, "x")],
        [("x", None), ("x ", None)],
        [("y", None), ("y", None)],
        [("x", None)] * 4,
    ],
)
def test_reconciliation_fails_when_export_differs_from_table(
    spark, table, tmp_path, exported
):
    temp_zone = ProcessedZone(spark, str(tmp_path))
    schema = "a string, b string"
    temp_zone.write("t", table(schema, ("x", None), ("x", None)))
    write_csv(table(schema, *exported), temp_zone.export_path("t"))
    assert_rows(
        exports.reconcile_exports(temp_zone, ["t"]),
        [("t", 2, len(exported), 0, "FAIL")],
    )


def test_export_writes_sorted_extracts_with_headers_and_registers_views(
    spark, zone, tmp_path
):
    assert main(["export", zone.path, str(tmp_path)]) == 0
    penalties = read_exported_rows(tmp_path / "penalty_by_state.csv")
    assert penalties[1:] == [["AL", "2", "1", "50.0", "1.0", "300.0"]]
    top_hospital_ids = [
        row[0] for row in read_exported_rows(tmp_path / "top_hospitals.csv")
    ]
    assert top_hospital_ids == ["facility_id", "660001", "010001", "01003F"]
    assert len(read_exported_rows(tmp_path / "chronic_readmitters.csv")) == 1
    joined = spark.sql(
        "SELECT * FROM hospital_master JOIN readmissions_detail USING (facility_id)"
    )
    assert joined.count() == 3


def test_publish_tables_returns_summary_counts(spark, messy_dir):
    tables = [
        (MASTER_TABLE, "hospital_master", "facility_id", "star_rating"),
        (STATE_SUMMARY_TABLE, "state_summary", "state", "avg_star_rating"),
        (DETAIL_TABLE, "clean_readmissions", "facility_id", "excess_readmission_ratio"),
        ("timely_effective_care", "clean_timely_care", "facility_id", "score_numeric"),
    ]
    expected = []
    for name, query_name, key, measure in tables:
        rows = run_sql(query_name, messy_dir)
        distinct_keys = rows[key].drop_null().unique()
        non_null_values = rows[measure].drop_null()
        expected.append((name, *rows.shape, len(distinct_keys), len(non_null_values)))
    assert_rows(publish_tables(spark, messy_dir), expected)


def test_empty_tables_are_published(spark, empty_dir):
    assert_rows(publish_tables(spark, empty_dir).select("row_count"), [(0,)] * 4)


def test_missing_source_fails_existence_check_without_writing_files(
    spark, empty_dir, tmp_path
):
    assert_rows(check_source_exists(spark, empty_dir).select("status"), [("PASS",)] * 5)
    (tmp_path / "readmissions.csv").write_text("Facility ID\n")
    statuses = dict(
        collect_rows(check_source_exists(spark, str(tmp_path)).drop("detail"))
    )
    assert (
        statuses.pop("readmissions") == "PASS"
        and list(statuses.values()) == ["FAIL"] * 4
    )
    assert [path.name for path in tmp_path.iterdir()] == ["readmissions.csv"]


def test_quality_report_round_trips_check_results(spark, messy_dir):
    expected = collect_rows(run_sql("quality_gate", messy_dir).drop_columns("observed"))
    report = write_quality_report(spark, messy_dir)
    assert_rows(report.filter("detail <> ''").drop("detail"), expected)


def test_dashboard_extracts_returns_summary_counts(spark, messy_dir):
    expected = []
    for name in EXTRACTS:
        rows = run_sql(name, messy_dir)
        empty_count = sum(
            value is None or value == "" for row in collect_rows(rows) for value in row
        )
        expected.append((name, *rows.shape, empty_count))
    assert_rows(dashboard_extracts(spark, messy_dir), expected)
