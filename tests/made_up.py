"""Synthetic input tables for tests.

All hospitals, addresses, phone numbers, URLs and corrupted files here are fictitious test data.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardlens import schemas
from wardlens.sources.tables import ORDERED_DATASETS

BASE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=timezone.utc)

SCHEMAS = {
    **{
        name: schemas.columns(
            **({"row_seq": schemas.BIGINT} if name in ORDERED_DATASETS else {}),
            **dict.fromkeys(column_names, schemas.TEXT),
        )
        for name, column_names in schemas.RAW_COLUMNS.items()
    },
    "hospital_releases": schemas.HOSPITAL_RELEASES,
    "readmission_releases": schemas.READMISSION_RELEASES,
    "dataset_registry": schemas.DATASET_REGISTRY,
    "catalog_documents": schemas.CATALOG_DOCUMENTS,
    "csv_downloads": schemas.CSV_DOWNLOADS,
    "api_pages": schemas.API_PAGES,
}

INVALID_VALUES = [
    None,
    "",
    "Not Available",
    "NaN",
    "inf",
    "1d",
    "1,204",
    "1e999",
    "4\n",
    "\t4",
    "٤",
]
NAMES = [
    None,
    "",
    "N/A",
    "OAK, INC",
    'THE "OAK"',
    " oak  inc ",
    "OAKS\r\nINC",
    "ÉLM\\",
    "医院",
]
STATES = [
    None,
    "TX",
    "TX",
    "TX",
    "CA",
    "CA",
    "WA",
    "MP",
    "tx",
    " CA",
    "\N{KELVIN SIGN}Y",
]
OWNERSHIP_TYPES = [
    None,
    "Proprietary",
    "proprietary ",
    "Government - State",
    "Voluntary non-profit - Other",
]
CONDITION_GROUPS = [None, "AMI", "HF", "PN", "COPD", "CABG", "hf"]
PERIOD_ENDS = [
    *["06/30/2025", "2025-06-30", "06/30/2024", " 6/30/2024", "12/31/2023"],
    *[None, "", "2025", "02/30/2025", "30/06/2025", "2025-06-30T00", "06/30/2025\n"],
]

VALUES_BY_COLUMN = {
    "hospital_name": NAMES,
    "state": STATES,
    "zip_code": [None, "501", "00501", "77001"],
    "hospital_type": [None, "Acute Care", "Acute Care", "Psychiatric"],
    "hospital_ownership": OWNERSHIP_TYPES,
    "emergency_services": [None, "Yes", "Yes", "YES", "Yes ", "yes\n", "No"],
    "hospital_overall_rating": [
        None,
        "NaN",
        "0",
        "1",
        "2",
        "3",
        "3.0",
        "3.5",
        " 4",
        "5",
        "5",
        "6",
    ],
    "footnote": [None, None, "5", "N/A", "see\nbelow"],
    "compared_to_national": [None, "Better", "Same", "Worse", " WORSE "],
}


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow input table, deriving missing sequence IDs and timestamps from row order."""
    records = []
    for position, row in enumerate(rows, start=1):
        ids = dict.fromkeys(["row_seq", "record_id", "file_id", "request_id"], position)
        timestamp = BASE_TIMESTAMP + timedelta(minutes=position)
        timestamps = dict.fromkeys(
            ["received_at", "fetched_at", "requested_at"], timestamp
        )
        records.append(
            {**ids, **timestamps, "issued_at": BASE_TIMESTAMP, "elapsed_ms": 10, **row}
        )
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))


def write_tables(output_dir: Path, **tables) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(
            table,
            output_dir / f"{name}.parquet",
            row_group_size=max(len(table) // 3, 1),
        )
    return str(output_dir)


def dataset_url(dataset: str) -> str:
    return f"https://files.example/new/{dataset}.csv"


def make_delivery_tables(**csv_texts: list[str]) -> dict[str, list[dict]]:
    """Build the registry, catalog and download rows for each dataset's CSV texts."""
    documents = {
        n: {"distribution": [{"data": {"downloadURL": dataset_url(n)}}]}
        for n in csv_texts
    }
    return {
        "dataset_registry": [
            {
                "dataset": n,
                "dataset_id": f"id-{n}",
                "description": n,
                "output_file": f"{n}.csv",
            }
            for n in csv_texts
        ],
        "catalog_documents": [
            {"dataset_id": f"id-{n}", "metadata_json": json.dumps(documents[n])}
            for n in csv_texts
        ],
        "csv_downloads": [
            {"download_url": dataset_url(n), "csv_text": text}
            for n in csv_texts
            for text in csv_texts[n]
        ],
    }


def make_json_page(size: int, id_prefix: str = "x") -> str:
    return json.dumps(
        [{"facility_id": f"{id_prefix}{i}", "score": "1"} for i in range(size)]
    )


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, invalid values, ties, duplicates and corrections."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_value_generator(*typical_values):
        return lambda: (
            choice(INVALID_VALUES) if rng.random() < 0.15 else choice(typical_values)
        )

    def generate_facility_id(num_facilities):
        if rng.random() < 1 / 3:
            return choice(["417", "000417"])
        number = rng.randrange(num_facilities)
        return choice(
            [f"{number:06d}"] * 8
            + [str(number), choice([None, "", "1234567", "00000a"])]
        )

    def generate_rows(name, num_rows, num_facilities=40, **generators):
        generators = {
            **{n: (lambda n=n: choice(VALUES_BY_COLUMN[n])) for n in VALUES_BY_COLUMN},
            **generators,
        }
        generators = {
            n: generate
            for n, generate in generators.items()
            if n in SCHEMAS[name].names
        }
        return [
            {
                "facility_id": generate_facility_id(num_facilities),
                **{n: generate() for n, generate in generators.items()},
            }
            for _ in range(num_rows)
        ]

    def simulate_feed(records):
        for record_id, record in enumerate(records):
            issued_at = BASE_TIMESTAMP + timedelta(hours=rng.randrange(120))
            delay = timedelta(hours=choice([0, 1, 24, 25, 2000]))
            record.update(
                record_id=record_id, issued_at=issued_at, received_at=issued_at + delay
            )
        return records + rng.choices(records, k=30)

    generate_ratio = make_value_generator(
        "1", "0.9", "1.1", "1.1", "1.0001", "1.2", "1.0501", " 1.3 ", "1.05E0", "3.2"
    )
    generate_count = make_value_generator("0", "-1", "10", "20", "35", "+160", "1.2e3")
    generate_rate = make_value_generator("10", "11", "10.01", "12", "0", "50", "61.5")
    readmission_generators = {
        "measure_name": lambda: choice(CONDITION_GROUPS),
        "excess_readmission_ratio": generate_ratio,
        "number_of_discharges": generate_count,
        "number_of_readmissions": generate_count,
    }
    sources = {
        schemas.DIRECTORY: generate_rows(
            schemas.DIRECTORY,
            90,
            num_facilities=36,
            address=lambda: choice([None, "--", f"{rng.randrange(60)} Main St."]),
            phone_number=lambda: choice(
                [None, "(000) 000-0000", f"555-555-01{rng.randrange(40):02}"]
            ),
        ),
        schemas.READMISSIONS: generate_rows(
            schemas.READMISSIONS,
            200,
            predicted_readmission_rate=generate_rate,
            expected_readmission_rate=generate_rate,
            **readmission_generators,
        ),
        schemas.TIMELY_CARE: generate_rows(
            schemas.TIMELY_CARE,
            600,
            measure_id=lambda: choice(
                [None, "OP_18b", "OP_18B", "OP_22", "SEP_1", "EDV", "EDV"]
            ),
            score=make_value_generator(
                *["10", "11", "12", "12.5"] * 3, "-40", "999", "-0", "low", "High "
            ),
            sample_size=generate_count,
        ),
        schemas.SPENDING: generate_rows(
            schemas.SPENDING,
            80,
            score=make_value_generator("0", "0.9", "1", "1.01", "1.2"),
        ),
        schemas.OUTCOMES: generate_rows(
            schemas.OUTCOMES,
            250,
            measure_id=lambda: choice(
                [None, "MORT_AMI", "MORT_HF", "MORT_hf", "SAFE_01", "MORTX"]
            ),
            score=generate_rate,
            denominator=generate_count,
        ),
    }
    period_rng = random.Random(seed)
    for name in schemas.MEASURE_DATASETS:
        for row in sources[name]:
            row["end_date"] = period_rng.choice(PERIOD_ENDS)
    release_dates = [
        date(2025, 1, 1),
        date(2025, 3, 1),
        date(2025, 3, 2),
        date(2025, 7, 1),
    ]
    return {
        **sources,
        "hospital_releases": simulate_feed(
            generate_rows(
                "hospital_releases", 200, release_date=lambda: choice(release_dates)
            )
        ),
        "readmission_releases": simulate_feed(
            generate_rows(
                "readmission_releases",
                700,
                num_facilities=15,
                fiscal_year=lambda: choice([2021, 2023, 2024, 2025]),
                **readmission_generators,
            )
        ),
        **_generate_messy_delivery(rng, sources),
        "api_pages": _generate_messy_requests(rng),
    }


def _generate_messy_delivery(
    rng: random.Random, sources: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    def to_csv(name, records):
        columns = [n for n in schemas.RAW_COLUMNS[name] if rng.random() < 0.9] + [
            "año (%)"
        ]
        rng.shuffle(columns)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        writer.writerow(
            rng.choice([n.upper(), n.replace("_", "  ") + " #"]) for n in columns
        )
        for record in records:
            writer.writerow(
                [record.get(n) for n in columns][: rng.choice([None] * 9 + [2])]
            )
        return rng.choice(["", "\N{BOM}", "\n"]) + buffer.getvalue()

    csv_texts = {
        n: [to_csv(n, rows[i::3]) for i in range(3)] for n, rows in sources.items()
    }
    tables = make_delivery_tables(
        **csv_texts, never_sent=[], torn=["a,b\n1,2\n", 'a,b\n1,"2']
    )
    stale_url = "https://files.example/old/hospital_general_info.csv"
    stale_texts = [
        "",
        "Facility ID\n1,2",
        "a,A\n",
        "Facility ID",
        "Facility Name,City/Town\nX,Y",
    ]
    tables["csv_downloads"] += [
        {"download_url": stale_url, "csv_text": text} for text in stale_texts
    ]
    documents = [
        None,
        "[]",
        '{"distribution": []}',
        '{"distribution": [{"data": {"downloadURL": 7}}]}',
        '{"distribution": [{"data": {"downloadURL": " a\\/b "}}, 3]}',
        '{"distribution": [{"data": {"downloadurl": "a"}}, {"data": {"downloadURL": "b"}}]}',
        '{"distribution": [{"data": {"downloadURL": "a"}}], "title": "cut o',
        '{"distribution": [{"data": {"downloadURL": "a"}}]} trailing',
    ]
    tables["catalog_documents"] += [
        {"dataset_id": f"odd-{i}", "metadata_json": text}
        for i, text in enumerate(documents)
    ]
    return tables


def _generate_messy_requests(rng: random.Random) -> list[dict]:
    edge_case_bodies = [
        None,
        "[]",
        "{}",
        "<html>",
        make_json_page(2)[:-3],
        make_json_page(1) + "x",
        '[1, null, {"x": 2}]',
    ]
    requests = []
    for _ in range(260):
        offset = rng.choice([0, 0, 0, 500, 500, 1000, 1500, 250, -500])
        full_pages = [make_json_page(500)] * (3 if offset < 1000 else 1)
        body = rng.choice(
            [*full_pages, make_json_page(3), rng.choice(edge_case_bodies)]
        )
        resources = ["hot", f"r{rng.randrange(10)}", f"s{rng.randrange(20)}"]
        requests.append(
            {
                "resource_id": rng.choice(resources),
                "page_offset": offset,
                "requested_at": BASE_TIMESTAMP + timedelta(hours=rng.randrange(60)),
                "http_status": rng.choice([200, 200, 200, 200, 304, 400, 500, None]),
                "elapsed_ms": rng.randrange(50),
                "response_body": body,
            }
        )
    return requests
