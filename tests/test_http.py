"""Tests for HTTP downloads using a stub client. All URLs and responses are synthetic."""

import io
import json
import random
from urllib.error import HTTPError

import pytest

from tests import brute_force, made_up
from tests.compare import assert_rows, collect_rows
from wardlens.errors import ExtractionError
from wardlens.plans.extract import publisher
from wardlens.plans.extract.landing import ingest_all
from wardlens.plans.extract.pages import ingest_resources
from wardlens.sources.http import HttpClient, fetch_files, open_web_url, split_csv


def make_stub_client(responses: dict[str, list], **overrides) -> HttpClient:
    """Build a client that replays each URL's responses in order, then repeats the last one.

    Each entry is a body, an HTTP error status, None for a timeout, or (body, missing byte count).
    """

    def open_url(url, timeout, accept):
        outcomes = responses.get(url, [404])
        outcome = outcomes.pop(0) if len(outcomes) > 1 else outcomes[0]
        if outcome is None:
            raise TimeoutError(url)
        if isinstance(outcome, int):
            raise HTTPError(url, outcome, "refused", {}, None)
        body, missing_bytes = outcome if isinstance(outcome, tuple) else (outcome, 0)
        response = io.BytesIO(body.encode())
        response.length = missing_bytes
        return response

    return HttpClient(
        **{"open_url": open_url, "sleep": lambda _: None, "connections": 2, **overrides}
    )


def test_requests_are_retried_with_exponential_backoff():
    delays = []
    client = make_stub_client(
        {"flaky": [503, None, "fine"], "down": [500]}, sleep=delays.append
    )
    assert [attempt.http_status for attempt in client.get("flaky")] == [503, None, 200]
    assert [attempt.body for attempt in client.get("down")] == [None] * 3
    assert delays == [2, 4, 2, 4]


def test_each_failed_attempt_logs_its_cause(caplog):
    make_stub_client({"flaky": [404, None, "fine"]}).get("flaky")
    assert caplog.messages == [
        "Attempt 1 of 3 at flaky failed with HTTPError: HTTP Error 404: refused",
        "Attempt 2 of 3 at flaky failed with TimeoutError: flaky",
    ]


def test_get_sends_json_accept_header(monkeypatch):
    def echo_accept_header(request, timeout):
        return io.BytesIO(request.get_header("Accept").encode())

    monkeypatch.setattr("wardlens.sources.http.urlopen", echo_accept_header)
    assert (
        HttpClient().get("https://catalog.example/beds")[-1].body == "application/json"
    )


def test_non_http_urls_are_rejected():
    with pytest.raises(ValueError, match="Not a web URL"):
        open_web_url("file:///etc/hostname", 1)


def test_split_csv_preserves_records_across_chunks():
    rng = random.Random(5)
    tokens = ['"', '""', ",", "\n", "\n", "\r\n", "a", " "]
    for i in range(3000):
        prefix = rng.choice(["a,b,c,d\n", '\N{BOM}"a\n",b,c\r\n', "\na,b\n", ""])
        text = prefix + "".join(rng.choices(tokens, k=i % 25))
        lines = (line.decode() for line in io.BytesIO(text.encode()))
        chunks = [brute_force.parse_csv(chunk) for chunk in split_csv(lines, 3)]
        if expected := brute_force.parse_csv(text):
            assert all(chunk.header == expected.header for chunk in chunks), text
            assert [
                record for chunk in chunks for record in chunk.records
            ] == expected.records, text
        else:
            assert None in chunks, text


def test_truncated_download_resumes_or_is_marked_corrupt(table):
    truncated = ("id\n1\n2\n3", 2)
    client = make_stub_client(
        {"heals": [truncated, "id\n1\n2\n33\n"], "torn": [truncated]}
    )
    urls_df = table("download_url string", ("heals",), ("torn",), ("gone",), (None,))
    downloads = fetch_files(urls_df, client, part_size=1).toArrow().sort_by("file_id")
    assert collect_rows(downloads.select(["download_url", "csv_text"])) == [
        *[("heals", f"id\n{n}\n") for n in (1, 2, 33)],
        *[("torn", text) for text in ("id\n1\n", "id\n2\n", "")],
    ]


def test_downloaded_delivery_can_be_ingested(spark, tmp_path):
    assert len(set(publisher.DATASET_IDS.values())) == 5
    metadata_json = json.dumps(
        {"distribution": [{"data": {"downloadURL": "files/r.csv"}}]}
    )
    responses = {
        f"catalog/{publisher.DATASET_IDS['readmissions']}": [429, metadata_json],
        "files/r.csv": ["Facility ID,Score\n010001,1\n010002,2\n"],
    }
    registry_df = publisher.build_default_registry(spark)
    delivery = publisher.download(
        registry_df, str(tmp_path), "catalog/{dataset_id}", make_stub_client(responses)
    )
    loads = ingest_all(delivery, str(tmp_path / "raw"))
    assert len(loads) == 5
    successful_loads = [
        (load.dataset, load.row_count) for load in loads if not load.error
    ]
    assert successful_loads == [("readmissions", 2)]


def test_pagination_stops_at_first_partial_page(table, tmp_path):
    responses = {
        f"long/{n * 500}": [None, made_up.make_json_page(500, f"p{n}-")]
        for n in range(6)
    }
    responses |= {
        "long/3000": ["[]"],
        "short/0": [made_up.make_json_page(2)],
        "cut/0": [made_up.make_json_page(500)],
    }
    resources_df = table("resource_id string", ("long",), ("short",), ("cut",))
    url_template = "{resource_id}/{offset}"
    log_df = publisher.download_pages(
        resources_df, str(tmp_path), url_template, make_stub_client(responses)
    )
    rows_df, failures_df = ingest_resources(log_df, str(tmp_path))
    counts_df = (
        rows_df.select("resource_id", "facility_id")
        .distinct()
        .groupBy("resource_id")
        .count()
    )
    assert_rows(counts_df, [("long", 3000), ("short", 2)])
    assert_rows(failures_df, [("cut", 500, "no answer")])


def test_unreachable_publisher_raises_and_logs_failed_datasets(spark, tmp_path, caplog):
    registry_df = publisher.build_default_registry(spark)
    with pytest.raises(ExtractionError, match="No dataset"):
        publisher.download(
            registry_df, str(tmp_path), "{dataset_id}", make_stub_client({})
        )
    assert all(
        f"Could not download {name}" in caplog.text for name in publisher.DATASET_IDS
    )
