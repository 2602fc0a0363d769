"""Test raw CSV exports: record order, edge-case values, reruns and use as transform input."""

import csv

import pytest

from tests import made_up
from tests.compare import assert_rows, collect_rows
from tests.test_extract import iter_registered_files
from wardlens.cli import main
from wardlens.plans.extract.queries import export_raw_csv
from wardlens.plans.transform.publish import MASTER_TABLE, publish
from wardlens.sources import csv_files


def expected_records(spark, data_dir):
    for entry, _, files in iter_registered_files(spark, data_dir):
        if all(files.values()):
            columns = sorted({name for file in files.values() for name in file.names})
            records = [
                r
                for key in sorted(files)
                for r in files[key].rows("facility_id", *columns)
            ]
            for row_number, (facility_id, *fields) in enumerate(records, start=1):
                non_null_fields = [field for field in fields if field is not None]
                field_stats = len(non_null_fields), sum(map(len, non_null_fields))
                yield entry.dataset, row_number, entry.output_file, len(
                    columns
                ), facility_id, *field_stats


def extract_and_export(base_dir, **csv_contents):
    delivery_dir = made_up.write_tables(
        base_dir / "delivery", **made_up.make_delivery_tables(**csv_contents)
    )
    assert main(["extract", delivery_dir, str(base_dir / "raw")]) == 0
    return main(["export-raw", str(base_dir / "raw"), str(base_dir / "csv")])


def read_csv_rows(export_dir):
    parts = [
        part.read_text(encoding="utf-8") for part in sorted(export_dir.glob("*.csv"))
    ]
    return [fields for part in parts for fields in csv.reader(part.splitlines())]


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
def test_export_round_trips_all_records_in_order(spark, request, folder, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 100)
    data_dir = request.getfixturevalue(folder)
    assert_rows(export_raw_csv(spark, data_dir), expected_records(spark, data_dir))


def test_export_handles_edge_case_records_and_duplicate_file_names(
    spark, tmp_path, as_if_large
):
    # Synthetic files that exercise CSV writer and reader edge cases.
    tables = made_up.make_delivery_tables(
        lone=[
            'Facility ID\n""\nN/A\n \n#1\nfacility_id\n"a\r\nb"\n\\\n""""\n',
            "Facility ID\nNA",
        ],
        wide=[
            'Facility ID,#\n,\n007,"x\ry"\n" ",𝔘\\\n',
            'Ward,Facility ID\n"\n","\\"","\n,',
        ],
        bare=["A,B\n"],
        twin=["A\n1"],
    )
    tables["dataset_registry"][-1]["output_file"] = "wide.csv"
    data_dir = made_up.write_tables(tmp_path, **tables)
    expected = list(expected_records(spark, data_dir))
    assert len(expected) == 15
    assert_rows(export_raw_csv(spark, data_dir), expected)


def test_rerun_overwrites_export_unless_extraction_fails(spark, tmp_path):
    assert extract_and_export(tmp_path, beds=["ID\n01\n02"], staff=["ID\n03"]) == 0
    original_files = sorted((tmp_path / "csv" / "staff.csv").iterdir())
    assert (
        extract_and_export(tmp_path, beds=['ID,Ward\n04,"a, b"\n,'], staff=['ID\n"'])
        == 0
    )
    assert read_csv_rows(tmp_path / "csv" / "beds.csv") == [
        ["id", "ward"],
        ["04", "a, b"],
        ["", ""],
    ]
    assert sorted((tmp_path / "csv" / "staff.csv").iterdir()) == original_files


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    existing_file = tmp_path / "csv" / "beds.csv"
    existing_file.parent.mkdir()
    existing_file.write_text("mine")
    assert extract_and_export(tmp_path, beds=["ID\n01"]) == 1
    assert existing_file.read_text() == "mine"


def test_transform_output_is_identical_for_raw_tables_and_csv_exports(
    spark, sample_dir, tmp_path
):
    raw_dir = str(tmp_path / "raw")
    export_dir = str(tmp_path / "csv")
    assert (
        main(["extract", sample_dir, raw_dir])
        == main(["export-raw", raw_dir, export_dir])
        == 0
    )
    expected = publish(spark, raw_dir, str(tmp_path / "one"), [MASTER_TABLE])[
        MASTER_TABLE
    ]
    assert_rows(
        publish(spark, export_dir, str(tmp_path / "other"), [MASTER_TABLE])[
            MASTER_TABLE
        ],
        collect_rows(expected),
    )
