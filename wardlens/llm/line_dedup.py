"""Corpus-wide exact deduplication of lines, paragraphs and long passages."""

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    make_valid_utf8,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from wardlens.llm.passages import normalized, find_candidate_duplicates
from wardlens.llm.rows import (
    shuffle_cleanup,
    document_key,
    look_up,
    limit_arrow_batch_size,
)
from wardlens.operators.joins import join_group_aggregates
from wardlens.operators.rows import keep_first
from wardlens.runtime.workspace import materialize

# Text unit separators. A separator is part of the preceding unit and is removed with it.
LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n\s*\n"

MIN_CHARS = 50
PASSAGE_WORDS = 50

_UNITS_SCHEMA = "array<struct<high long, low long, start int, end int, chars int>>"


def deduplicate_text_units(
    docs: DataFrame,
    separator: str = LINE_SEPARATOR,
    min_chars: int = MIN_CHARS,
    rank: Column | None = None,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Remove duplicate lines or paragraphs, keeping the first occurrence of each.

    Texts are split into units on :data:`LINE_SEPARATOR` or :data:`PARAGRAPH_SEPARATOR`. Units are
    compared after NFKC normalization, case folding and whitespace collapsing. Occurrences are
    ordered by document ``rank``, then id, then offset, all ascending. Short units such as "Yes."
    repeat by chance, so a duplicate is kept if it is both rare and isolated: all duplicates of that
    unit in the corpus total fewer than ``min_chars`` characters, and so does the run of consecutive
    duplicates containing it, regardless of where those first occurred.

    A copied passage may start or end mid-line, so every window of ``passage_words`` words that is
    not already fully removed is also treated as a unit. It is removed unless it is, or overlaps,
    its first occurrence. Pass ``None`` to remove only whole lines or paragraphs.

    Returns ``doc_id``, the remaining ``text``, the ``removed`` spans, their count ``n_removed``,
    and ``removed_chars``. Each span covers ``[start, end)`` in code points of the original text and
    references the first occurrence by ``kept_doc_id`` and ``kept_start``. If two spans overlap, the
    later one is trimmed by advancing both its ``start`` and ``kept_start``.

    Null texts stay null, and blank units are removed only as part of a passage. Null ranks and ids
    sort last. Rows with the same id and text are treated as one document with their lowest rank,
    and all get the same result.
    """
    if passage_words is not None and passage_words < 1:
        raise ValueError("A passage has at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    rank_col = lit(0) if rank is None else rank
    sort_keys = [rank_col.isNull(), rank_col, F.col("doc_id").isNull()]
    keyed_docs = docs.select(
        struct(*[col.alias(f"by_{i}") for i, col in enumerate(sort_keys)]).alias(
            "rank"
        ),
        document_key().alias("key"),
        make_valid_utf8("text").alias("text"),
    )
    with shuffle_cleanup(docs.sparkSession):
        spans = _significant_duplicate_spans(
            _extract_hashed_units(keyed_docs, separator), min_chars
        )
        if passage_words is not None:
            spans = _add_passage_spans(materialize(spans), keyed_docs, passage_words)
        docs_with_spans = join_group_aggregates(
            keyed_docs, _aggregate_spans_by_document(spans), ["key"]
        )
    remove_spans_udf = arrow_udf(_remove_spans, "string")
    return docs_with_spans.select(
        "key.doc_id",
        remove_spans_udf("text", "removed.start", "removed.end").alias("text"),
        coalesce("n_removed", lit(0)).alias("n_removed"),
        coalesce("removed_chars", lit(0)).alias("removed_chars"),
        coalesce("removed", array()).alias("removed"),
    )


def _extract_hashed_units(keyed_docs: DataFrame, separator: str) -> DataFrame:
    """Explode documents into hashed units, dropping duplicate rows that would inflate counts."""
    split_udf = arrow_udf(
        lambda texts: _split_and_hash_texts(texts, separator), _UNITS_SCHEMA
    )
    doc_units = materialize(
        keyed_docs.select("rank", "key", split_udf("text").alias("units"))
    )
    if not doc_units.groupBy("key").count().filter("count > 1").isEmpty():
        doc_units = materialize(keep_first(doc_units, ["key"], "rank"))
    units = doc_units.select("rank", "key", posexplode("units").alias("number", "unit"))
    return units.select("rank", "key", "number", "unit.*")


def _find_first_occurrences(units: DataFrame) -> DataFrame:
    """Return the first occurrence of each duplicated unit and its number of extra ``copies``.

    Both are computed by aggregation to avoid sending all rows of a frequent unit to one task.
    """
    occurrence = struct("rank", "key", "start", "end")
    return (
        units.groupBy("high", "low")
        .agg(F.min(occurrence).alias("first"), (count("*") - 1).alias("copies"))
        .filter("copies > 0")
        .select("high", "low", "first.key", "first.start", "first.end", "copies")
        .toDF("high", "low", "kept_key", "kept_start", "kept_end", "copies")
    )


def _find_duplicate_occurrences(
    units: DataFrame, first_occurrences: DataFrame, *partition_cols: str
) -> DataFrame:
    """Return every occurrence after the first.

    Consecutive duplicates in a document with equal ``partition_cols`` share a ``run`` id.
    """
    matched = look_up(units.drop("rank"), first_occurrences, "high", "low", how="inner")
    duplicates = matched.filter("key != kept_key OR start >= kept_end").drop(
        "high", "low", "kept_end"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key", *partition_cols).orderBy("number")
    )
    return (
        duplicates.distinct()
        .repartition("key")
        .withColumn("run", F.col("number") - row_number)
    )


def _significant_duplicate_spans(units: DataFrame, min_chars: int) -> DataFrame:
    """Return spans of duplicates whose run or corpus-wide copies total at least ``min_chars``."""
    duplicates = _find_duplicate_occurrences(units, _find_first_occurrences(units))
    run_chars = F.sum("chars").over(Window.partitionBy("key", "run"))
    with_totals = duplicates.withColumn(
        "chars", greatest(run_chars, F.col("copies") * F.col("chars"))
    )
    significant = with_totals.filter(F.col("chars") >= min_chars)
    return significant.select("key", "kept_key", "start", "end", "kept_start")


def _add_passage_spans(
    spans: DataFrame, keyed_docs: DataFrame, width: int
) -> DataFrame:
    """Add a span for each run of consecutive duplicate windows of ``width`` words."""
    removed_spans = _aggregate_spans_by_document(spans).selectExpr(
        "key", "removed.start AS starts", "removed.end AS ends"
    )
    candidates = find_candidate_duplicates(keyed_docs, removed_spans, width)
    duplicates = _find_duplicate_occurrences(
        candidates, _find_first_occurrences(candidates).drop("copies"), "kept_key"
    )
    passages = duplicates.groupBy("key", "kept_key", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        min_by("kept_start", "start").alias("kept_start"),
    )
    return _trim_overlaps(spans.unionByName(passages.drop("run")))


def _trim_overlaps(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("key").orderBy(
        "start", desc("end"), "kept_key", "kept_start"
    )
    max_prev_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("covered", greatest(max_prev_end - F.col("start"), lit(0)))
        .withColumns(
            {name: F.col(name) + F.col("covered") for name in ("start", "kept_start")}
        )
        .filter(F.col("start") < F.col("end"))
    )


def _aggregate_spans_by_document(spans: DataFrame) -> DataFrame:
    span = struct(
        "start", "end", F.col("kept_key.doc_id").alias("kept_doc_id"), "kept_start"
    )
    return spans.groupBy("key").agg(
        count("*").alias("n_removed"),
        F.sum(F.col("end") - F.col("start")).alias("removed_chars"),
        sort_array(collect_list(span)).alias("removed"),
    )


def _split_and_hash_texts(texts: pa.Array, separator: str) -> pa.Array:
    """Return the 128-bit digest, offsets and normalized length of each text's non-blank units."""
    fields = [("high", pa.int64()), ("low", pa.int64())]
    fields += [(name, pa.int32()) for name in ("start", "end", "chars")]
    separator_pattern = re.compile(separator)
    units = [
        list(_iter_hashed_units(text.as_py() or "", separator_pattern))
        for text in texts
    ]
    return pa.array(units, pa.list_(pa.struct(fields)))


def _iter_hashed_units(
    text: str, separator_pattern: re.Pattern
) -> Iterator[tuple[int, int, int, int, int]]:
    ends = [match.end() for match in separator_pattern.finditer(text)]
    for start, end in zip([0, *ends], [*ends, len(text)]):
        if normalized_unit := " ".join(normalized(text[start:end]).split()):
            high, low = divmod(
                xxhash.xxh3_128_intdigest(normalized_unit.encode()), 2**64
            )
            yield high - 2**63, low - 2**63, start, end, len(normalized_unit)


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    cleaned_texts = [
        (
            "".join(
                text[start:end]
                for start, end in zip([0, *span_ends], [*span_starts, None])
            )
            if span_starts
            else text
        )
        for text, span_starts, span_ends in zip(
            texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
        )
    ]
    return pa.array(cleaned_texts, texts.type)
