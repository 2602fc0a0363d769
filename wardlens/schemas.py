"""Schemas for the raw datasets, feeds and published tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
FLAG = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
TEXT_MAP = MapType(TEXT, TEXT)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *columns(**types)])


# Input table names: the five datasets, the two feeds and the extraction inputs.
DIRECTORY = "hospital_general_info"
READMISSIONS = "readmissions"
TIMELY_CARE = "timely_effective_care"
SPENDING = "medicare_spending"
OUTCOMES = "complications_deaths"
MEASURE_DATASETS = (READMISSIONS, TIMELY_CARE, SPENDING, OUTCOMES)

LISTING_FEED = "hospital_releases"
RESULT_FEED = "readmission_releases"

REGISTRY = "dataset_registry"
CATALOG = "catalog_documents"
DOWNLOADS = "csv_downloads"
REQUEST_LOG = "api_pages"

# Expected string columns for each raw dataset.
RAW_COLUMNS = {
    DIRECTORY: (
        "facility_id",
        "hospital_name",
        "address",
        "city",
        "state",
        "zip_code",
        "county_name",
        "phone_number",
        "hospital_type",
        "hospital_ownership",
        "emergency_services",
        "hospital_overall_rating",
        "rating_footnote",
    ),
    READMISSIONS: (
        "facility_id",
        "hospital_name",
        "state",
        "measure_name",
        "number_of_discharges",
        "footnote",
        "excess_readmission_ratio",
        "predicted_readmission_rate",
        "expected_readmission_rate",
        "number_of_readmissions",
        "start_date",
        "end_date",
    ),
    TIMELY_CARE: (
        "facility_id",
        "hospital_name",
        "state",
        "care_area",
        "measure_id",
        "measure_name",
        "score",
        "sample_size",
        "footnote",
        "start_date",
        "end_date",
    ),
    SPENDING: (
        "facility_id",
        "hospital_name",
        "state",
        "score",
        "footnote",
        "start_date",
        "end_date",
    ),
    OUTCOMES: (
        "facility_id",
        "hospital_name",
        "state",
        "measure_id",
        "measure_name",
        "compared_to_national",
        "denominator",
        "score",
        "lower_estimate",
        "higher_estimate",
        "footnote",
        "start_date",
        "end_date",
    ),
}

DATASET_REGISTRY = columns(
    dataset=TEXT, dataset_id=TEXT, description=TEXT, output_file=TEXT
)

CATALOG_DOCUMENTS = columns(dataset_id=TEXT, metadata_json=TEXT)

CSV_DOWNLOADS = columns(
    file_id=BIGINT, download_url=TEXT, fetched_at=TIMESTAMP, csv_text=TEXT
)

API_PAGES = columns(
    request_id=BIGINT,
    resource_id=TEXT,
    page_offset=BIGINT,
    requested_at=TIMESTAMP,
    http_status=INT,
    elapsed_ms=INT,
    response_body=TEXT,
)

HOSPITAL_RELEASES = columns(
    record_id=BIGINT,
    facility_id=TEXT,
    release_date=DATE,
    hospital_name=TEXT,
    state=TEXT,
    hospital_type=TEXT,
    hospital_ownership=TEXT,
    emergency_services=TEXT,
    hospital_overall_rating=TEXT,
    issued_at=TIMESTAMP,
    received_at=TIMESTAMP,
)

READMISSION_RELEASES = columns(
    record_id=BIGINT,
    facility_id=TEXT,
    fiscal_year=INT,
    measure_name=TEXT,
    number_of_discharges=TEXT,
    number_of_readmissions=TEXT,
    excess_readmission_ratio=TEXT,
    issued_at=TIMESTAMP,
    received_at=TIMESTAMP,
)

HOSPITAL_MASTER = columns(
    facility_id=TEXT,
    hospital_name=TEXT,
    address=TEXT,
    city=TEXT,
    state=TEXT,
    zip_code=TEXT,
    county_name=TEXT,
    phone_number=TEXT,
    hospital_type=TEXT,
    hospital_ownership=TEXT,
    ownership_category=TEXT,
    hhs_region=TEXT,
    has_emergency=FLAG,
    star_rating=NUMBER,
    avg_excess_readmission_ratio=NUMBER,
    max_excess_readmission_ratio=NUMBER,
    total_discharges=NUMBER,
    total_readmissions=NUMBER,
    diagnosis_groups_reported=BIGINT,
    is_penalized=FLAG,
    mspb_score=NUMBER,
    above_national_median=FLAG,
    readmission_rate=NUMBER,
    quality_tier=TEXT,
)

READMISSIONS_DETAIL = columns(
    facility_id=TEXT,
    hospital_name=TEXT,
    state=TEXT,
    measure_name=TEXT,
    number_of_discharges=NUMBER,
    footnote=TEXT,
    excess_readmission_ratio=NUMBER,
    predicted_readmission_rate=NUMBER,
    expected_readmission_rate=NUMBER,
    number_of_readmissions=NUMBER,
    start_date=TEXT,
    end_date=TEXT,
    has_excess_readmissions=FLAG,
    is_penalized=FLAG,
)

STATE_SUMMARY = columns(
    state=TEXT,
    hospital_count=BIGINT,
    avg_star_rating=NUMBER,
    median_star_rating=NUMBER,
    pct_penalized=NUMBER,
    avg_readmission_rate=NUMBER,
    avg_mspb_score=NUMBER,
    total_discharges=NUMBER,
    pct_nonprofit=NUMBER,
    pct_forprofit=NUMBER,
    pct_government=NUMBER,
    hhs_region=TEXT,
)
