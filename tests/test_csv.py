"""Tests for CSV parsing against Python's csv reader, and for exact CSV round trips."""

import random
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.compare import assert_rows, collect_rows
from wardlens.plans.explore import storage
from wardlens.plans.extract import downloads, queries
from wardlens.plans.inputs import Inputs
from wardlens.plans.transform.queries import hospital_master, scan_processed_csv
from wardlens.runtime.session import default_settings
from wardlens.schemas import DIRECTORY, RAW_COLUMNS, SPENDING
from wardlens.sources.csv_files import (
    MISSING_TOKENS,
    MULTI_LINE_SETTING,
    read_raw_csv,
    read_typed_csv,
    write_csv,
)
from wardlens.sources.csv_text import parse_files, read_records_as_maps, read_records
from wardlens.sources.tables import read_table

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["sample_dir", "messy_dir", "empty_dir"]
)


def nullify_missing_tokens(df):
    return [
        [None if value in MISSING_TOKENS else value for value in row]
        for row in collect_rows(df)
    ]


def test_parser_matches_python_csv_on_random_input(raw):
    # Synthetic, deliberately malformed CSV text.
    rng = random.Random(4)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        "B",
        " ",
        "\\",
        "é",
        "\N{BOM}",
    ]
    prefixes = ["", "\N{BOM}", "a,b,c,d\n", 'x,"y",z\r\n']
    texts = [
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=i % 14))
        for i in range(4000)
    ]
    files_df = raw("csv_downloads", *[{"csv_text": text} for text in texts])
    records_by_file = defaultdict(dict)
    for file_id, record_no, fields in collect_rows(
        read_records_as_maps(parse_files(files_df), "file_id")
    ):
        records_by_file[file_id][record_no] = tuple(value for _, value in fields)
    parsed_rows = parse_files(files_df).collect()
    assert len(parsed_rows) == len(texts)
    for row in parsed_rows:
        reference = brute_force.parse_csv(row.csv_text)
        assert (row.problem is None) == (reference is not None), row.csv_text
        if reference:
            assert (row.header, row.names) == (
                reference.header,
                reference.names,
            ), row.csv_text
            assert row.widths == [
                len(record) for record in reference.records
            ], row.csv_text
        expected = reference.rows(*reference.names) if reference else []
        assert records_by_file[row.file_id] == dict(
            enumerate(expected, start=1)
        ), row.csv_text


def test_large_fields_and_long_files_are_not_truncated(raw):
    field = 'a "quoted", \r\n line ' * 20_000
    text = 'note\n"' + field.replace('"', '""') + '"\n' + "x\n" * 50_000
    records_df = read_records(
        parse_files(raw("csv_downloads", {"csv_text": text})), ["note"]
    )
    assert records_df.count() == 50_001
    assert records_df.first().note == field


def test_malformed_files_are_quarantined_with_reason(spark, raw, tmp_path):
    # Synthetic, deliberately malformed files.
    expected_reasons = {
        "\n\n": "no header",
        'a\n"1': "unclosed quote",
        "a\n1,2": "record longer than header",
        "a b,A-B": "two headers with the same name",
    }
    texts = [*expected_reasons, "Old,A\n1,2", "Old\n3\nN/A"]
    files_df = raw("csv_downloads", *[{"csv_text": text} for text in texts])
    records_df = downloads.scan_files(
        files_df, ["a"], str(tmp_path / "bad"), {"old": "a"}
    )
    assert_rows(records_df, [(5, 1, "2"), (6, 1, "3"), (6, 2, None)])
    quarantine_df = spark.read.parquet(str(tmp_path / "bad" / "broken_files"))
    assert_rows(quarantine_df.select("csv_text", "problem"), expected_reasons.items())


@parametrize_data_dirs
def test_scan_raw_csv_reads_hospital_directory_files(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = RAW_COLUMNS[DIRECTORY][:12]
    aliases = {"hospital_name": "facility_name", "city": "city_town"}
    expected = []
    for file_id, url, file in brute_force.read_downloaded_files(data_dir):
        if file and url.endswith("/hospital_general_info.csv"):
            source_columns = [
                name if name in file.names else aliases.get(name) for name in columns
            ]
            expected += [
                (file_id, i, *row)
                for i, row in enumerate(file.rows(*source_columns), start=1)
            ]
    assert_rows(queries.scan_raw_csv(spark, data_dir), expected)


@parametrize_data_dirs
def test_header_variants_are_counted(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    variant_counts = Counter(
        (url, *variant)
        for _, url, file in brute_force.read_downloaded_files(data_dir)
        if file
        for variant in zip(file.header, file.names)
    )
    expected = [(*variant, count) for variant, count in variant_counts.items()]
    assert_rows(queries.normalize_column_names(spark, data_dir), expected)


@parametrize_data_dirs
def test_schema_drift_is_reported(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for file_id, url, file in brute_force.read_downloaded_files(data_dir):
        dataset = url.rsplit("/", 1)[1].removesuffix(".csv")
        if dataset in RAW_COLUMNS and not file:
            expected.append((file_id, dataset, "FAIL", None, None, None, None))
        elif dataset in RAW_COLUMNS:
            missing = ",".join(sorted(set(RAW_COLUMNS[dataset]) - set(file.names)))
            extra = ",".join(sorted(set(file.names) - set(RAW_COLUMNS[dataset])))
            short_count = sum(len(record) < len(file.names) for record in file.records)
            drift_status = "WARN" if missing or extra or short_count else "PASS"
            status = drift_status if "facility_id" in file.names else "FAIL"
            expected.append(
                (
                    file_id,
                    dataset,
                    status,
                    missing,
                    extra,
                    len(file.records),
                    short_count,
                )
            )
    assert_rows(queries.check_file_schemas(spark, data_dir), expected)


def test_csv_round_trip_preserves_strings_doubles_and_booleans(spark, table, tmp_path):
    texts = ["a\rb", "a\r\nb", "\n", "x\r", " a ", "#x"]
    texts += ["\\", '\\"', '""', "\0", "007", "医", "N/A", ""]
    numbers = [0.1 + 0.2, 1.2345678e7, 5e-324, -1.7e308, None]
    rows = [
        (t, numbers[i % 5], [True, False, None][i % 3], t) for i, t in enumerate(texts)
    ]
    source_df = table(
        "a string, n double, f boolean, z string", *rows, (None, None, None, None)
    )
    for _ in range(2):
        write_csv(source_df, str(tmp_path / "out"))
    result_df = read_typed_csv(spark, str(tmp_path / "out"), source_df.schema)
    assert Counter(collect_rows(result_df)) == Counter(
        map(tuple, nullify_missing_tokens(source_df))
    )


@parametrize_data_dirs
def test_hospital_master_round_trips_through_csv(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    master_df = hospital_master(spark, data_dir)
    result_df = scan_processed_csv(spark, data_dir)
    assert result_df.dtypes == master_df.dtypes
    assert_rows(result_df, nullify_missing_tokens(master_df))


def test_outcomes_round_trip_through_csv(spark, messy_dir):
    expected = nullify_missing_tokens(Inputs(spark, messy_dir).outcomes)
    assert_rows(storage.write_csv(spark, messy_dir), expected)


def test_raw_csv_is_read_as_strings_with_normalized_column_names(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text(
        '\N{BOM}Facility ID,Score (%)\n010001,"A ""B"", C"\n2,N/A\n', encoding="utf-8"
    )
    result_df = read_raw_csv(spark, str(path))
    assert result_df.columns == ["facility_id", "score"]
    assert_rows(result_df, [("010001", 'A "B", C'), ("2", None)])


def test_raw_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_raw_csv(spark, str(tmp_path)).collect()


def test_raw_csv_preserves_row_order_across_partitions(spark, as_if_large, tmp_path):
    scores = [str(number) for number in range(5_000)]
    (tmp_path / f"{SPENDING}.csv").write_text("\n".join(["Score", *scores]))
    with default_settings(spark, {MULTI_LINE_SETTING: "false"}):
        spending_df = read_table(spark, str(tmp_path), SPENDING)
    assert spending_df.rdd.getNumPartitions() > 1
    assert_rows(
        spending_df.orderBy("row_seq").select("score"), zip(scores), ordered=True
    )
