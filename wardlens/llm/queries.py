"""Queries that run each corpus operator with production settings on a directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from wardlens.llm.chat_format import format_conversations, thread_messages
from wardlens.llm.decontamination import find_contamination
from wardlens.llm.embedding_dedup import find_near_duplicate_vectors
from wardlens.llm.html_text import extract_main_text
from wardlens.llm.jaccard_join import find_near_duplicate_groups
from wardlens.llm.language_id import fit_language_model, identify_language
from wardlens.llm.line_dedup import deduplicate_text_units
from wardlens.llm.mixing import MixConfig, plan_mix, round_robin_weights
from wardlens.llm.quality import QualityModel, fit_quality_model, score_quality
from wardlens.llm.sharding import assign_shards, record_bytes
from wardlens.sources.tables import read_table

MIX_CONFIG = MixConfig(round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2)
NUM_SHARDS = 40

# (n_folds, fold): a document is held out of training when crc32(doc_id) % n_folds == fold.
LANGUAGE_TEST_FOLD = (4, 2)
QUALITY_TEST_FOLD = (3, 1)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors with the same label and a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread conversations in reply order, strip quotes and format them for training."""
    return format_conversations(
        thread_messages(read_table(spark, data_dir, "conversations"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word count sampled from each document for a mix 1.5 times the corpus size."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(*LANGUAGE_TEST_FOLD)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of similar byte size, keeping identical texts adjacent."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_bytes().alias("size"),
        crc32("text").alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    return assign_shards(
        records, NUM_SHARDS, size=col("size"), group=col("text_hash")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 85% on four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding a third of the labels out of training."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    held_out = _in_fold(*QUALITY_TEST_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and 50-word passages across the corpus, keeping first occurrences."""
    return deduplicate_text_units(read_table(spark, data_dir, "documents"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labeled documents outside the test fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(*QUALITY_TEST_FOLD))
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Test fold membership. Null ids yield null, so those rows are also excluded from training."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold
