"""Fetch catalog documents, CSV files and JSON pages over HTTP on the executors.

Each fetch function turns a DataFrame of work items into an input table for the extraction jobs.
Responses can change between evaluations, so materialize the result before using it. This package
must be importable on the executors.
"""

import json
import logging
import re
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException, IncompleteRead
from itertools import count, islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens import __version__
from wardlens.operators.rows import global_row_number
from wardlens.schemas import API_PAGES, CATALOG_DOCUMENTS, CSV_DOWNLOADS
from wardlens.sources.csv_text import CLOSED_RECORD

log = logging.getLogger(__name__)

PAGE_SIZE = 500
MAX_ATTEMPTS = 3
PART_SIZE_CHARS = 32_000

# Size of the ID range reserved for each work item's files or requests.
_IDS_PER_ITEM = 2**36

_REQUEST_ERRORS = (OSError, HTTPException, ValueError)

_USER_AGENT = f"wardlens/{__version__}"
_JSON = "application/json"
_CSV = "text/csv, */*;q=0.5"


def open_web_url(url: str, timeout: float, accept: str = _JSON) -> BinaryIO:
    """Open an HTTP(S) URL. Other schemes are rejected because URLs come from publisher data."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"Not a web URL: {url}")
    headers = {"User-Agent": _USER_AGENT, "Accept": accept}
    return urlopen(Request(url.replace(" ", "%20"), headers=headers), timeout=timeout)


class Attempt(NamedTuple):
    """The outcome of one request. ``http_status`` is None if no response was received."""

    requested_at: datetime
    http_status: int | None
    elapsed_ms: int
    body: str | None


@dataclass(frozen=True)
class HttpClient:
    """HTTP client with configurable timeouts, retries and rate limiting.

    At most ``connections`` tasks send requests. Their combined rate is limited to one page per
    ``seconds_per_page``.
    """

    attempts: int = MAX_ATTEMPTS
    first_wait_seconds: float = 2
    timeout_seconds: float = 30
    seconds_per_page: float = 0.5
    connections: int = 8
    open_url: Callable[[str, float, str], BinaryIO] = open_web_url
    sleep: Callable[[float], None] = time.sleep

    def tries(self) -> Iterator[int]:
        """Yield zero-based attempt indexes, with exponential backoff between attempts."""
        for attempt_index in range(self.attempts):
            if attempt_index:
                self.sleep(self.first_wait_seconds * 2 ** (attempt_index - 1))
            yield attempt_index

    def report(self, url: str, attempt_index: int, error: Exception) -> None:
        """Log the cause of a failed attempt on the executor."""
        attempt = attempt_index + 1
        cause = f"{type(error).__name__}: {error}"
        log.warning(
            "Attempt %d of %d at %s failed with %s", attempt, self.attempts, url, cause
        )

    def get(self, url: str) -> list[Attempt]:
        """Request JSON from a URL, retrying on failure, and return all attempts made."""
        attempts = []
        for attempt_index in self.tries():
            requested_at = datetime.now(timezone.utc)
            start = time.monotonic()
            try:
                with self.open_url(url, self.timeout_seconds, _JSON) as response:
                    status, body = (
                        getattr(response, "status", 200),
                        response.read().decode(),
                    )
            except _REQUEST_ERRORS as error:
                self.report(url, attempt_index, error)
                status, body = getattr(error, "code", None), None
            attempts.append(
                Attempt(
                    requested_at, status, int((time.monotonic() - start) * 1e3), body
                )
            )
            if body is not None:
                break
        return attempts


def fetch_catalog(
    registry_df: DataFrame, url_template: str, client: HttpClient
) -> DataFrame:
    """Each registered dataset's catalog document, or null. The template has ``{dataset_id}``."""

    def fetch(dataset_id: str) -> Iterator[tuple]:
        url = url_template.format(dataset_id=quote(dataset_id, safe=""))
        yield dataset_id, client.get(url)[-1].body

    return _fetch_on_executors(
        registry_df.select("dataset_id").distinct(), fetch, CATALOG_DOCUMENTS, client
    )


def fetch_files(
    urls_df: DataFrame, client: HttpClient, part_size: int = PART_SIZE_CHARS
) -> DataFrame:
    """Stream each ``download_url`` into small CSV parts that each repeat the header.

    No task holds a full download in memory, and parts can be parsed in parallel. If retries run
    out mid-download, an empty part is emitted so the dataset fails instead of landing partially.
    """

    def download_parts(url: str) -> Iterator[str]:
        parts_yielded = 0
        for attempt_index in client.tries():
            try:
                with client.open_url(url, client.timeout_seconds, _CSV) as response:
                    for part in islice(
                        split_csv(_iter_lines(response), part_size), parts_yielded, None
                    ):
                        parts_yielded += 1
                        yield part
                return
            except _REQUEST_ERRORS as error:
                client.report(url, attempt_index, error)
        if parts_yielded:
            yield ""

    def fetch(url: str, item_no: int) -> Iterator[tuple]:
        for file_id, text in enumerate(
            download_parts(url), start=item_no * _IDS_PER_ITEM
        ):
            yield file_id, url, datetime.now(timezone.utc), text

    distinct_urls_df = urls_df.select("download_url").dropna().distinct()
    items_df = global_row_number(distinct_urls_df, ["download_url"], "item_no")
    return _fetch_on_executors(items_df, fetch, CSV_DOWNLOADS, client)


def fetch_pages(
    resources_df: DataFrame,
    url_template: str,
    client: HttpClient,
    page_size: int = PAGE_SIZE,
    num_lanes: int = 4,
) -> DataFrame:
    """Paginate through each ``resource_id`` and return the log of all requests.

    The page count is not known in advance, so pages are assigned round-robin to ``num_lanes``
    independent readers (lanes), each of which stops at its first page that is not full.
    ``url_template`` takes ``{resource_id}``, ``{limit}`` and ``{offset}`` placeholders.
    """

    def fetch(resource_id: str, lane: int, item_no: int) -> Iterator[tuple]:
        request_ids = count(item_no * _IDS_PER_ITEM)
        url_params = {"resource_id": quote(resource_id, safe=""), "limit": page_size}
        for offset in count(lane * page_size, num_lanes * page_size):
            attempts = client.get(url_template.format(offset=offset, **url_params))
            yield from (
                (next(request_ids), resource_id, offset, *attempt)
                for attempt in attempts
            )
            client.sleep(client.seconds_per_page * client.connections)
            if _array_length(attempts[-1].body) < page_size:
                return

    lane_col = explode(sequence(lit(0), lit(num_lanes - 1))).alias("lane")
    lanes_df = (
        resources_df.select("resource_id")
        .dropna()
        .distinct()
        .select("resource_id", lane_col)
    )
    items_df = global_row_number(lanes_df, ["resource_id", "lane"], "item_no")
    return _fetch_on_executors(items_df, fetch, API_PAGES, client)


def split_csv(lines: Iterable[str], part_size: int) -> Iterator[str]:
    """Split CSV text on record boundaries into parts of about ``part_size`` characters.

    Each part starts with the header.
    """
    match_closed_record = re.compile(CLOSED_RECORD).fullmatch
    header = ""
    buffer = []
    size = 0
    in_quotes = False
    is_first_part = True
    for line in lines:
        buffer.append(line)
        size += len(line)
        if '"' in line:
            fragment = (
                f'"{line}'
                if in_quotes
                else line.removeprefix("" if header else "\N{BOM}")
            )
            in_quotes = not match_closed_record(fragment)
        if in_quotes:
            continue
        if not header and line.strip("\N{BOM}\r\n"):
            header, buffer, size = "".join(buffer), [], 0
        elif header and size >= part_size:
            yield header + "".join(buffer)
            buffer, size, is_first_part = [], 0, False
    if buffer or is_first_part:
        yield header + "".join(buffer)


def _iter_lines(response: BinaryIO) -> Iterator[str]:
    """Yield decoded lines. Raise ``IncompleteRead`` if the body is shorter than Content-Length."""
    last_line = b""
    for line in response:
        if line.endswith(b"\n"):
            yield line.decode()
        else:
            last_line = line
    if getattr(response, "length", None):
        raise IncompleteRead(last_line, response.length)
    if last_line:
        yield last_line.decode()


def _array_length(body: str | None) -> int:
    try:
        page = json.loads(body or "")
    except ValueError:
        return 0
    return len(page) if isinstance(page, list) else 0


def _fetch_on_executors(
    items_df: DataFrame,
    fetch: Callable[..., Iterator[tuple]],
    schema: StructType,
    client: HttpClient,
) -> DataFrame:
    """Call ``fetch`` with each item's column values and stream the results as Arrow batches."""
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work_items = (item.values() for batch in batches for item in batch.to_pylist())
        rows = (
            dict(zip(schema.names, row)) for item in work_items for row in fetch(*item)
        )
        while chunk := list(islice(rows, 100)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return items_df.repartition(client.connections).mapInArrow(fetch_partition, schema)
