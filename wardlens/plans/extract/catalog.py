"""Resolve download URLs from the dataset registry and the publisher's catalog."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardlens.functions.documents import get_json_string
from wardlens.operators.rows import top_k

DATASETS_PER_BATCH = 200


@dataclass(frozen=True)
class Dataset:
    """A registry entry with its download URL, if the catalog provides one."""

    name: str
    dataset_id: str
    output_file: str
    download_url: str | None


def resolve_urls(catalog_df: DataFrame) -> DataFrame:
    """Extract each document's first distribution URL; null if missing or the JSON is invalid."""
    url = get_json_string("metadata_json", "$.distribution[0].data", "downloadURL")
    return catalog_df.select("dataset_id", url.alias("download_url"))


def iter_dataset_batches(
    registry_df: DataFrame, catalog_df: DataFrame
) -> Iterator[list[Dataset]]:
    """Yield the datasets to extract in name order, at most ``DATASETS_PER_BATCH`` per batch."""
    datasets_df = registry_df.join(
        resolve_urls(catalog_df), "dataset_id", "left"
    ).select("dataset", "dataset_id", "output_file", "download_url")
    remaining_df = datasets_df
    while rows := top_k(remaining_df, DATASETS_PER_BATCH, "dataset").collect():
        yield [Dataset(*row) for row in rows]
        if len(rows) < DATASETS_PER_BATCH:
            break
        remaining_df = datasets_df.filter(datasets_df.dataset > rows[-1].dataset)
