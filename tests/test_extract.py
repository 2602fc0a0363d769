"""Tests for dataset and paginated API ingestion: failure isolation, reruns and restarts."""

import json
from pathlib import Path

import pytest

from tests import brute_force, made_up
from tests.compare import assert_rows, collect_rows, run_sql
from wardlens.cli import main
from wardlens.errors import ConfigurationError, ExtractionError, SchemaError
from wardlens.plans.explore import storage
from wardlens.plans.extract import catalog, queries
from wardlens.plans.extract.landing import (
    Delivery,
    ingest_all,
    ingest_one,
    read_audit_log,
)
from wardlens.plans.extract.pages import (
    ResumableExtraction,
    get_failure_log,
    ingest_resources,
)
from wardlens.plans.transform.publish import DETAIL_TABLE, publish
from wardlens.schemas import RAW_COLUMNS, READMISSIONS
from wardlens.sources.stored import VersionedTable
from wardlens.sources.tables import read_table


@pytest.fixture
def deliver(raw):
    def make_delivery(**csv_texts):
        return Delivery(
            *[
                raw(n, *rows)
                for n, rows in made_up.make_delivery_tables(**csv_texts).items()
            ]
        )

    return make_delivery


@pytest.fixture
def requests(raw):
    def make_request_log(*attempts):
        columns = ["resource_id", "page_offset", "http_status", "response_body"]
        return raw("api_pages", *[dict(zip(columns, attempt)) for attempt in attempts])

    return make_request_log


def iter_registered_files(spark, data_dir):
    urls = dict(collect_rows(run_sql("resolve_download_urls", data_dir)))
    downloads = brute_force.read_downloaded_files(data_dir)
    for entry in read_table(spark, data_dir, "dataset_registry").collect():
        url = urls.get(entry.dataset_id)
        yield entry, url, {
            file_id: file for file_id, file_url, file in downloads if file_url == url
        }


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
def test_every_registered_dataset_is_audited(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for entry, url, files in iter_registered_files(spark, data_dir):
        outcome = ("failed", None, None, None, True)
        if files and all(files.values()):
            row_count = sum(len(file.records) for file in files.values())
            columns = {name for file in files.values() for name in file.names}
            outcome = ("success", row_count, len(columns), entry.output_file, False)
        expected.append((entry.dataset, entry.dataset_id, url, *outcome))
    audit_rows = collect_rows(queries.extract_all_datasets(spark, data_dir))
    assert_rows([(*row, bool(error)) for *row, error in audit_rows], expected)


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_extract_one_dataset_preserves_source_values(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    (files,) = [
        f
        for entry, _, f in iter_registered_files(spark, data_dir)
        if entry[0] == READMISSIONS
    ]
    expected = [
        row for file in files.values() for row in file.rows(*RAW_COLUMNS[READMISSIONS])
    ]
    assert_rows(queries.extract_one_dataset(spark, data_dir), expected)


def test_raw_zone_and_audit_log_match_source_files(spark, messy_dir):
    expected_counts = [
        (entry.dataset, file_id, len(file.records))
        for entry, _, files in iter_registered_files(spark, messy_dir)
        if all(files.values())
        for file_id, file in files.items()
    ]
    assert_rows(storage.ingest_datasets(spark, messy_dir), expected_counts)
    total_rows = sum(count for *_, count in expected_counts)
    assert_rows(
        storage.ingest_audit(spark, messy_dir),
        [("success", 5, total_rows), ("failed", 2, None)],
    )


def test_rerun_overwrites_dataset_only_on_success(spark, deliver, tmp_path):
    raw_dir = str(tmp_path)
    ingest_all(deliver(beds=["ID\n01\n02"], staff=["ID\n03"]), raw_dir)
    ingest_all(
        deliver(beds=["File ID,#\n04,x"], staff=["ID\n05", 'ID\n"torn']), raw_dir
    )
    assert_rows(
        read_table(spark, raw_dir, "beds").select("file_id", "_unnamed"), [("04", "x")]
    )
    assert_rows(read_table(spark, raw_dir, "staff").select("id"), [("03",)])

    audit_df = read_audit_log(spark, raw_dir).filter(
        "elapsed_seconds >= 0 AND loaded_at IS NOT NULL"
    )
    expected = [("beds", 2), ("staff", 1), ("beds", 1), ("staff", None)]
    assert_rows(audit_df.select("dataset", "row_count"), expected)


def test_ingest_one_raises_after_writing_audit_log(spark, deliver, tmp_path):
    delivery = deliver(beds=["ID\n1"], staff=["ID\n1,2"])
    raw_dir = str(tmp_path)
    with pytest.raises(ConfigurationError, match="wards"):
        ingest_one(delivery, "wards", raw_dir)
    with pytest.raises(ExtractionError, match="staff.*longer than header"):
        ingest_one(delivery, "staff", raw_dir)
    assert_rows(
        read_audit_log(spark, raw_dir).select("dataset", "status"),
        [("staff", "failed")],
    )
    assert (
        not (Path(raw_dir) / "beds").exists() and not (Path(raw_dir) / "staff").exists()
    )


def test_resolve_urls_requires_valid_json_with_string_url_in_first_distribution(table):
    distribution = '{"data":{"downloadURL":" u\\/1"}}'
    cases = {
        f'{{"distribution":[{distribution}]}}': " u/1",
        f'{{"distribution":[{distribution},{{"a":1,"a":2}}]}}': " u/1",
        '{"distribution":[{"a":1,"a":2,"data":{"b":1,"b":2,"downloadURL":"null"}}]}': "null",
        f'{{"distribution":[{distribution}]}},"title":"x"': None,
        f'{{"distribution":[{{}},{distribution}]}}': None,
        f'{{"distribution":{distribution}}}': None,
        f'{{"distribution":[[{distribution}]]}}': None,
        f'[{{"distribution":[{distribution}]}}]': None,
        json.dumps({"distribution": [distribution]}): None,
        json.dumps({"distribution": [{"data": '{"downloadURL":"u"}'}]}): None,
        json.dumps({"distribution": [{"data": [{"downloadURL": "u"}]}]}): None,
        json.dumps({"distribution": [{"data": {"downloadURL": 7}}]}): None,
        json.dumps({"distribution": [{"data": {"downloadurl": "u"}}]}): None,
    }
    metadata_df = table("dataset_id string, metadata_json string", *zip(cases, cases))
    assert dict(collect_rows(catalog.resolve_urls(metadata_df))) == cases


def test_ingest_all_processes_every_batch_and_times_each_dataset(
    deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(catalog, "DATASETS_PER_BATCH", 2)
    loads = ingest_all(deliver(a=["ID\n1"], b=[], c=["ID\n1\n2"], d=[]), str(tmp_path))
    assert [load.row_count for load in loads] == [1, None, 2, None]
    assert loads[1].elapsed_seconds < loads[0].elapsed_seconds / 2


def test_dataset_missing_required_column_is_not_published(spark, deliver, tmp_path):
    header = "Facility ID,Number of Discharges,Number of Readmissions,Excess Ratio"
    raw_dir = str(tmp_path / "raw")
    processed_dir = tmp_path / "processed"
    ingest_all(deliver(readmissions=[f"{header}\n1,100,20,1.2"]), raw_dir)
    with pytest.raises(SchemaError, match="readmissions.*: excess_readmission_ratio$"):
        publish(spark, raw_dir, str(processed_dir), [DETAIL_TABLE])
    assert not processed_dir.exists()

    renames = {"excess_ratio": "excess_readmission_ratio"}
    detail_df = publish(
        spark, raw_dir, str(processed_dir), [DETAIL_TABLE], renames=renames
    )[DETAIL_TABLE]
    assert_rows(detail_df.select("is_penalized", "footnote"), [(True, None)])


def test_export_raw_uses_registered_output_file_names(spark, deliver, tmp_path):
    raw_dir = str(tmp_path / "raw")
    export_dir = tmp_path / "csv"
    beds_load, _ = ingest_all(
        deliver(beds=['ID,Ward\n01,"a, b"'], staff=["ID\n1,2"]), raw_dir
    )
    assert main(["export-raw", raw_dir, str(export_dir)]) == 0
    assert [path.name for path in export_dir.iterdir() if path.is_dir()] == [
        beds_load.output_file
    ]
    assert_rows(read_table(spark, str(export_dir), "beds"), [("01", "a, b")])


def test_ingest_resources_respects_page_size_and_max_attempts(requests, tmp_path):
    full_page = made_up.make_json_page(2)
    partial_page = made_up.make_json_page(1)
    log_df = requests(
        *[
            ("retried", 0, 500, "[]"),
            ("retried", 0, 200, full_page),
            ("retried", 2, 200, partial_page),
        ],
        ("retried", 4, 200, partial_page),
        *[
            ("late", 0, None, None),
            ("late", 0, 429, None),
            ("late", 0, 200, partial_page),
        ],
        *[
            ("html", 0, 200, full_page),
            ("html", 2, 200, "<html>"),
            ("html", 2, 200, partial_page),
        ],
    )
    rows_df, failures_df = ingest_resources(
        log_df, str(tmp_path), page_size=2, max_attempts=2
    )
    expected_positions = [("retried", 0, 0), ("retried", 0, 1), ("retried", 2, 0)]
    assert_rows(
        rows_df.select("resource_id", "page_offset", "row_in_page"), expected_positions
    )
    assert_rows(
        failures_df, [("late", 0, "no answer"), ("html", 2, "not a JSON array")]
    )


def test_failure_log_includes_only_attempts_a_client_would_make(
    spark, requests, tmp_path
):
    full_page = made_up.make_json_page(2)
    partial_page = made_up.make_json_page(1)
    log_df = requests(
        *[
            ("whole", 0, 500, "[]"),
            ("whole", 0, 200, partial_page),
            ("whole", 0, 500, None),
        ],
        *[("whole", 1, 500, None), ("whole", 2, 500, None)],
        *[
            ("lost", 0, None, partial_page),
            ("lost", 0, 429, None),
            ("lost", 0, 503, None),
        ],
        ("lost", 0, 200, partial_page),
        *[
            ("html", 0, 200, full_page),
            ("html", 2, 302, "[] []"),
            ("html", 2, 404, None),
        ],
        *[
            ("cut", 0, 200, full_page),
            ("cut", 2, 400, None),
            ("stray", 2, 200, partial_page),
        ],
    )
    ingest_resources(log_df, str(tmp_path), page_size=2)
    expected = [
        ("whole", 0, 1, 1, 500, "server_error", False, 2),
        ("lost", 0, 1, 6, None, "timeout", False, 2),
        ("lost", 0, 2, 7, 429, "client_error", False, 4),
        ("lost", 0, 3, 8, 503, "server_error", True, None),
        ("html", 2, 1, 11, 302, "invalid_body", True, None),
        ("cut", 2, 1, 14, 400, "client_error", False, 2),
        ("cut", 2, 2, None, None, "not_recorded", True, None),
        ("stray", 0, 1, None, None, "not_recorded", True, None),
    ]
    failures_df = get_failure_log(spark, str(tmp_path)).read()
    assert_rows(failures_df.filter("error != ''").drop("error"), expected)

    extraction = ResumableExtraction(spark, str(tmp_path / "resumable"), page_size=2)
    extraction.run(log_df)
    expected_causes = [
        ("html", 2, "client_error"),
        ("cut", 2, "client_error"),
        ("stray", 0, "not_recorded"),
    ]
    assert_rows(extraction.incomplete(log_df), expected_causes)


def test_resumed_extraction_ingests_each_page_exactly_once(
    spark, requests, tmp_path, monkeypatch
):
    def make_extraction():
        return ResumableExtraction(spark, str(tmp_path), page_size=2)

    pages = [
        ("r", 2 * n, 200, made_up.make_json_page(size, f"p{n}-"))
        for n, size in enumerate([2, 2, 1])
    ]
    assert_rows(
        make_extraction().run(requests(*pages), 1), [("r", "incomplete", 1, 2, 2)]
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "replace", lambda *_: 1 / 0)
        make_extraction().run(requests(*pages))
    assert make_extraction().rows().count() == 2

    for log_df in (requests(*pages[1:]), requests(*pages)):
        assert_rows(make_extraction().run(log_df), [("r", "complete", 3, 5, None)])
    expected_ids = ["p0-0", "p0-1", "p1-0", "p1-1", "p2-0"]
    assert_rows(make_extraction().rows().select("facility_id"), zip(expected_ids))
