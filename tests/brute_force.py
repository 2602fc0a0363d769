"""Pure Python reference implementations of logic that SQL cannot express."""

import csv
import io
import re
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq

from wardlens.sources.csv_files import MISSING_TOKENS


@dataclass
class ParsedCsv:
    header: list[str]
    names: list[str]
    records: list[list[str]]

    def rows(self, *columns: str) -> list[tuple]:
        row_dicts = [dict(zip(self.names, record)) for record in self.records]
        cells = [[record.get(name) for name in columns] for record in row_dicts]
        return [
            tuple(None if cell in MISSING_TOKENS else cell for cell in row)
            for row in cells
        ]


def parse_csv(text: str) -> ParsedCsv | None:
    """Parse text with Python's CSV reader, returning None if it is malformed."""
    # Python ends a record at a lone carriage return, so replace those with a placeholder.
    escaped = re.sub(r"\r(?!\n)", "\x01", text.removeprefix("\N{BOM}"))
    *lines, last = csv.reader(io.StringIO(escaped + "\nEND", newline=""))
    records = [
        [field.replace("\x01", "\r") for field in line] for line in lines if line
    ]
    if last != ["END"] or not records:
        return None
    header, *data = records
    cleaned = [
        "".join(c if c.isalnum() else " " for c in field.lower()) for field in header
    ]
    names = ["_".join(field.split()) for field in cleaned]
    if len(set(names)) < len(names) or any(
        len(record) > len(header) for record in data
    ):
        return None
    return ParsedCsv(header, names, data)


def read_downloaded_files(data_dir: str) -> list[tuple[int, str, ParsedCsv | None]]:
    """Return the id, URL and parsed contents of every download, in download order."""
    downloads = pq.read_table(Path(data_dir) / "csv_downloads.parquet").sort_by(
        "file_id"
    )
    return [
        (row["file_id"], row["download_url"], parse_csv(row["csv_text"]))
        for row in downloads.to_pylist()
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(row[j] + 1, prev[j + 1] + 1, prev[j] + (left_char != right_char))
            )
    return row[-1]


def find_component_roots(edges: list[tuple]) -> dict:
    groups: list[set] = []
    for edge in edges:
        to_merge = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in to_merge] + [
            set(edge).union(*to_merge)
        ]
    return {node: min(group) for group in groups for node in group}
