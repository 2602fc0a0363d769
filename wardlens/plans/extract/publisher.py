"""The download job: fetch a delivery from the public provider-data catalog, or from a mirror."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardlens import schemas
from wardlens.errors import ExtractionError
from wardlens.plans.extract.catalog import resolve_urls
from wardlens.plans.extract.landing import Delivery
from wardlens.runtime import files
from wardlens.runtime.small import create_small_dataframe
from wardlens.schemas import CATALOG, DOWNLOADS, REGISTRY, REQUEST_LOG
from wardlens.sources.http import HttpClient, fetch_catalog, fetch_files, fetch_pages
from wardlens.sources.stored import VersionedTable

log = logging.getLogger(__name__)

# Public catalog IDs of the five datasets, and the metadata and paginated query endpoints.
DATASET_IDS = {
    schemas.DIRECTORY: "xubh-q36u",
    schemas.READMISSIONS: "9n3s-kdb3",
    schemas.TIMELY_CARE: "yv7e-xc69",
    schemas.SPENDING: "rrqw-56er",
    schemas.OUTCOMES: "ynj2-r877",
}
_API = "https://data.cms.gov/provider-data/api/1"
CATALOG_URL = (
    _API + "/metastore/schemas/dataset/items/{dataset_id}?show-reference-ids=false"
)
PAGE_URL = (
    _API
    + "/datastore/sql?query=[SELECT * FROM {resource_id}][LIMIT {limit} OFFSET {offset}]"
)


def build_default_registry(spark: SparkSession) -> DataFrame:
    """Build the registry of the five public datasets."""
    rows = [
        (name, key, name.replace("_", " "), f"{name}.csv")
        for name, key in DATASET_IDS.items()
    ]
    return create_small_dataframe(spark, rows, schemas.DATASET_REGISTRY)


def download(
    registry: DataFrame,
    output_dir: str,
    catalog_url: str = CATALOG_URL,
    client: HttpClient = HttpClient(),
) -> Delivery:
    """Fetch the registered datasets' metadata and files, and store them as a delivery.

    Datasets that cannot be fetched are logged and skipped. Raises ``ExtractionError`` if all fail.
    """
    stored_registry = _store(registry, output_dir, REGISTRY)
    catalog = _store(
        fetch_catalog(stored_registry, catalog_url, client), output_dir, CATALOG
    )
    downloads = _store(
        fetch_files(resolve_urls(catalog), client), output_dir, DOWNLOADS
    )

    expected = stored_registry.join(resolve_urls(catalog), "dataset_id", "left")
    missing = expected.join(
        downloads.select("download_url").distinct(), "download_url", "left_anti"
    )
    for row in missing.select("dataset", "download_url").toLocalIterator():
        log.error(
            "Could not download %s: %s",
            row.dataset,
            row.download_url or "no URL was found",
        )
    if downloads.isEmpty():
        raise ExtractionError("No dataset could be downloaded")
    return Delivery(stored_registry, catalog, downloads)


def download_pages(
    resources: DataFrame,
    output_dir: str,
    page_url: str = PAGE_URL,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Paginate through resources too large for a single download, and store the request log."""
    return _store(fetch_pages(resources, page_url, client), output_dir, REQUEST_LOG)


def _store(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    return VersionedTable(df.sparkSession, files.child_path(output_dir, name)).replace(
        df
    )
