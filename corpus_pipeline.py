"""Pipeline that turns raw documents into training shards.

Each stage reads the output of the previous one. Outputs are checkpointed to shared storage and read
back, so losing an executor recomputes at most part of one stage.

Every stage returns empty output for empty input and passes extra columns through unchanged,
regardless of their names or null values. Texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from wardlens.llm.decontamination import drop_contaminated
from wardlens.llm.jaccard_join import drop_near_duplicates
from wardlens.llm.mixing import mix_sources
from wardlens.llm.quality import drop_low_quality
from wardlens.llm.queries import MIX_CONFIG, NUM_SHARDS, train_quality_model
from wardlens.llm.sharding import assign_shards, write_shards
from wardlens.runtime.files import child_path
from wardlens.runtime.session import build_session
from wardlens.runtime.workspace import fresh_dir
from wardlens.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Only the text is scored, so duplicate rows get the same result. Null text is scored as empty.
    """
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, using an 80% Jaccard similarity threshold on five-word shingles.

    Each group keeps one row with the smallest id (nulls last). Rows without words are all kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Each row is evaluated on its own text, regardless of its id. Rows without words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice yields two rows.

    Null is treated as a separate source, null text has zero words, and duplicate rows each count.
    """
    return mix_sources(docs, MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Sharding by text hash gives every shard the same mix.

    Every row gets its own slot, including duplicate and null rows. Existing columns with
    those two names are overwritten.
    """
    return assign_shards(docs, NUM_SHARDS, group=xxhash64("text"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    checkpoint_dir = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(child_path(checkpoint_dir, name))
        docs = spark.read.parquet(child_path(checkpoint_dir, name))
    return docs


def main() -> None:
    """Process the corpus in the input directory and write its shards to a new directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus_dir")
    parser.add_argument("shards_dir")
    args = parser.parse_args()
    write_shards(run(build_session(), args.corpus_dir), args.shards_dir)


if __name__ == "__main__":
    main()
