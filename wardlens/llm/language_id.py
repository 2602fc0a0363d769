"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text's code length under a tree
is computed using method C with exclusions, from Moffat, "Implementing the PPM data compression
scheme" (1990). Counts are not updated during scoring, and the language with the shortest code
length is predicted.

A gram is a context and its next byte, packed into one integer after a leading 1 bit. Shifting the
byte out gives the context, and the empty context is 1. A context's path is its bytes in reverse
order, packed into one integer. A range of paths is a branch of the tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    col,
    count,
    explode,
    lit,
    octet_length,
    shiftright,
    when,
)

from wardlens.llm.prefix_sums import with_running_totals
from wardlens.llm.rows import document_key
from wardlens.runtime.workspace import materialize

UNDETERMINED = "und"
ORDER = 4
MAX_NGRAMS = 4_000_000
CHUNK_BYTES = 2**21

# Prepended to every text. The byte 0xFF never occurs in valid UTF-8.
_START_PADDING = b"\xff" * 7
_PREDICTION_SCHEMA = "lang string, score double, bits double"


class ContextTree(NamedTuple):
    """Sorted ``grams`` with their ``counts``, and sorted ``contexts`` with next-byte statistics.

    For each context, ``totals`` is its occurrence count, ``kinds`` is its number of distinct next
    bytes, and ``excluded`` is the total count of those bytes in the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray

    def bits(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of the last byte of each highest-order n-gram."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded_counts = np.zeros(len(grams))
        excluded_symbols = np.zeros(len(grams))
        for length in range(order, -1, -1):
            truncated = _truncate_contexts(grams[pending], length)
            context_idx, has_context = _search_sorted(self.contexts, truncated >> 8)
            gram_idx, has_byte = _search_sorted(self.grams, truncated)
            denominator = (
                self.totals[context_idx]
                - excluded_counts[pending]
                + self.kinds[context_idx]
            )
            numerator = np.where(
                has_byte, self.counts[gram_idx], self.kinds[context_idx]
            )
            matched = pending[has_context]
            context_idx = context_idx[has_context]
            bits[matched] += np.log2(denominator[has_context] / numerator[has_context])
            excluded_counts[matched], excluded_symbols[matched] = (
                self.excluded[context_idx],
                self.kinds[context_idx],
            )
            pending = pending[~has_byte]
        bits[pending] += np.log2(256 - excluded_symbols[pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name.

    A tree with an entry in ``paths`` holds only that branch and scores only the bytes whose context
    path falls in that range.
    """

    order: int
    trees: dict[str, ContextTree]
    paths: dict[str, range] = field(default_factory=dict)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's total code length in bits, with one column per language."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for text_indices, offsets, grams in _iter_ngram_chunks(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            sorted_idx = np.argsort(unique_grams)
            paths = (unique_grams[sorted_idx] >> 8).astype(
                np.uint64
            ).byteswap() >> 8 * (8 - self.order)
            for lang_idx, (lang, tree) in enumerate(self.trees.items()):
                gram_idx = sorted_idx
                bits = np.zeros(len(unique_grams))
                if branch := self.paths.get(lang):
                    gram_idx = sorted_idx[
                        (branch.start <= paths) & (paths < branch.stop)
                    ]
                bits[gram_idx] = tree.bits(unique_grams[gram_idx], self.order)
                bits_per_byte = pa.array(bits).take(encoded.indices).to_numpy()
                np.add.at(
                    lengths[:, lang_idx],
                    text_indices,
                    np.add.reduceat(bits_per_byte, offsets),
                )
        return lengths


@dataclass(frozen=True)
class PartitionedLanguageModel:
    """A model with too many ``counts`` to broadcast; ``passes`` lists the branches loaded per pass."""

    order: int
    counts: DataFrame
    passes: list[dict[str, range]]

    def load(self, paths: dict[str, range]) -> LanguageModel:
        """Load the given branches, including their lower-order ancestor contexts."""
        min_path = _context_path(self.order, 0)
        max_path = _context_path(self.order, 255)
        branch_filters = [
            (col("lang") == lang)
            & (max_path >= branch.start)
            & (min_path < branch.stop)
            for lang, branch in paths.items()
            if len(branch) < 256**self.order
        ]
        full_tree_langs = [
            lang for lang, branch in paths.items() if len(branch) == 256**self.order
        ]
        branch_counts = self.counts.filter(
            reduce(or_, branch_filters, col("lang").isin(full_tree_langs))
        )
        return LanguageModel(self.order, _build_context_trees(branch_counts), paths)


def fit_language_model(
    docs: DataFrame, order: int = ORDER, max_grams: int = MAX_NGRAMS
) -> LanguageModel | PartitionedLanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on rows with non-null ``text`` and ``lang``.

    Rows are not deduplicated and counts are not pruned. Above ``max_grams`` n-grams, the counts
    stay in Spark and texts are scored in multiple passes, with the same result. Each pass loads at
    most ``max_grams`` counts, plus those of the branch's ancestor contexts.
    """
    if not 0 <= order <= 6:
        raise ValueError("A context has 0 to 6 bytes")
    if max_grams < 1:
        raise ValueError("A pass holds at least one count")
    max_order_counts = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    sentinel_bits = [1 << 8 * (length + 1) for length in range(order + 1)]
    suffixes = explode(array(*[col("gram") % bit + bit for bit in sentinel_bits]))
    counts = materialize(
        max_order_counts.select("lang", suffixes.alias("gram"), "count")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    tree_sizes = dict(counts.groupBy("lang").count().collect())
    if sum(tree_sizes.values()) <= max_grams:
        return LanguageModel(order, _build_context_trees(counts))
    passes, remaining_capacity = [], 0
    for lang, size in sorted(tree_sizes.items()):
        if size > max_grams:
            lang_counts = counts.filter(col("lang") == lang)
            passes += [
                {lang: branch}
                for branch in _split_path_ranges(lang_counts, order, max_grams)
            ]
            remaining_capacity = 0
            continue
        if size > remaining_capacity:
            passes.append({})
            remaining_capacity = max_grams
        passes[-1][lang] = range(256**order)
        remaining_capacity -= size
    return PartitionedLanguageModel(order, counts, passes)


def identify_language(
    docs: DataFrame, model: LanguageModel | PartitionedLanguageModel
) -> DataFrame:
    """Score each full text and return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score is the predicted language's posterior probability under a uniform prior. Ties go to
    the first language by name. Texts that are null or have no letters get ``und``, score 0 and null
    ``bits_per_byte``, as do all texts if the model has no languages.
    """
    predict = (
        _predict_multi_pass
        if isinstance(model, PartitionedLanguageModel)
        else _predict_single_pass
    )
    predictions = predict(
        docs.select("doc_id", "text", octet_length("text").alias("bytes")), model
    )
    is_scored = col("best.bits") > 0
    return predictions.select(
        "doc_id",
        when(is_scored, col("best.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        when(is_scored, col("best.score")).otherwise(0.0).alias("score"),
        when(is_scored, col("best.bits") / col("bytes")).alias("bits_per_byte"),
    )


def _predict_single_pass(docs: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_trees = _broadcast_model(docs, model)
    order = model.order
    languages = list(model.trees)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_udf(texts: pa.Array) -> pa.Array:
        return _most_likely_language(
            LanguageModel(order, _trees_from_broadcast(broadcast_trees)).code_lengths(
                texts
            ),
            languages,
        )

    prediction = (
        predict_udf(_text_if_has_letters())
        if languages
        else lit(None).cast(predict_udf.returnType)
    )
    return docs.select("doc_id", "bytes", prediction.alias("best"))


def _predict_multi_pass(docs: DataFrame, model: PartitionedLanguageModel) -> DataFrame:
    """Score one model partition per pass, shuffling only keys and code lengths, never the texts."""
    languages = sorted({lang for paths in model.passes for lang in paths})
    totals = None
    for paths in model.passes:
        totals = _accumulate_code_lengths(totals, docs, model.load(paths), languages)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_udf(lengths: pa.Array) -> pa.Array:
        return _most_likely_language(
            lengths.flatten().to_numpy().reshape(-1, len(languages)), languages
        )

    predictions = totals.select(
        "key.doc_id", "key.bytes", "rows", predict_udf("lengths").alias("best")
    )
    return predictions.withColumn("copy", explode(array_repeat(lit(True), col("rows"))))


def _accumulate_code_lengths(
    totals: DataFrame | None, docs: DataFrame, part: LanguageModel, names: list[str]
) -> DataFrame:
    """Add a model partition's code lengths to the totals; return ``rows`` and ``lengths`` per key."""
    broadcast_trees = _broadcast_model(docs, part)
    order = part.order
    paths = part.paths
    lang_indices = [names.index(lang) for lang in part.trees]

    @arrow_udf("array<double>")
    def code_lengths_udf(texts: pa.Array) -> pa.Array:
        lengths = np.zeros((len(texts), len(names)))
        lengths[:, lang_indices] = LanguageModel(
            order, _trees_from_broadcast(broadcast_trees), paths
        ).code_lengths(texts)
        return pa.array(list(lengths), pa.list_(pa.float64()))

    lengths_df = (
        docs.select(
            document_key("bytes").alias("key"),
            code_lengths_udf(_text_if_has_letters()).alias("lengths"),
        )
        .groupBy("key")
        .agg(count("*").cast("int").alias("rows"), F.min("lengths").alias("lengths"))
    )
    if totals is not None:
        joined = lengths_df.join(totals.selectExpr("key", "lengths AS before"), "key")
        lengths_df = joined.selectExpr(
            "key", "rows", "zip_with(before, lengths, (a, b) -> a + b) lengths"
        )
    updated_totals = materialize(lengths_df)
    broadcast_trees.destroy()
    return updated_totals


def _broadcast_model(docs: DataFrame, model: LanguageModel) -> Broadcast:
    arrays = {lang: tuple(tree) for lang, tree in model.trees.items()}
    return docs.sparkSession.sparkContext.broadcast(arrays)


def _trees_from_broadcast(shared: Broadcast) -> dict[str, ContextTree]:
    return {lang: ContextTree(*tree) for lang, tree in shared.value.items()}


def _text_if_has_letters() -> Column:
    return when(col("text").rlike(r"\p{L}"), col("text"))


def _most_likely_language(lengths: np.ndarray, names: list[str]) -> pa.StructArray:
    min_lengths = lengths.min(axis=1)
    predicted_langs = pa.array(names).take(lengths.argmin(axis=1))
    scores = 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
    return pa.StructArray.from_arrays(
        [predicted_langs, scores, min_lengths], ["lang", "score", "bits"]
    )


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[list, list, np.ndarray]]:
    """Yield bounded-size chunks of (text indices, start offsets, n-grams), one n-gram per byte."""
    text_indices = []
    offsets = []
    segments = []
    size = 0
    for text_idx, text in enumerate(texts.cast(pa.large_binary()).fill_null(b"")):
        padded = _START_PADDING + text.as_py()
        byte_windows = np.ndarray(
            len(padded) - len(_START_PADDING), ">i8", padded, strides=(1,)
        )
        for start in range(0, len(byte_windows), CHUNK_BYTES):
            text_indices.append(text_idx)
            offsets.append(size)
            segments.append(
                _truncate_contexts(byte_windows[start : start + CHUNK_BYTES], order)
            )
            size += len(segments[-1])
            if size >= CHUNK_BYTES:
                yield text_indices, offsets, np.concatenate(segments)
                text_indices = []
                offsets = []
                segments = []
                size = 0
    if segments:
        yield text_indices, offsets, np.concatenate(segments)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for _, _, grams in _iter_ngram_chunks(texts, order):
                unique_grams, counts = pc.value_counts(pa.array(grams)).flatten()
                languages = pa.repeat(language, len(unique_grams))
                yield pa.record_batch(
                    {"lang": languages, "gram": unique_grams, "count": counts}
                )


def _context_path(order: int, pad_byte: int) -> Column:
    """Return the path of each ``gram``'s context, padding short contexts with ``pad_byte``."""
    path = lit(0).cast("long")
    for offset in range(1, order + 1):
        shifted = shiftright("gram", 8 * offset)
        path = path * 256 + when(shifted > 1, shifted % 256).otherwise(pad_byte)
    return path


def _split_path_ranges(counts: DataFrame, order: int, max_grams: int) -> list[range]:
    """Partition all paths of a tree into ranges, starting a new one every ``max_grams`` n-grams."""
    ranked = with_running_totals(
        counts.select(_context_path(order, 0).alias("path")), ["path"]
    )
    split_points = ranked.filter(col("rank") % max_grams == 0).select("path").collect()
    boundaries = sorted({0, *(row.path for row in split_points), 256**order})
    return [range(*pair) for pair in pairwise(boundaries)]


def _build_context_trees(counts: DataFrame) -> dict[str, ContextTree]:
    table = counts.toArrow().sort_by("gram")
    languages = sorted(table["lang"].unique().to_pylist())
    return {
        lang: _build_context_tree(table.filter(pc.field("lang") == lang))
        for lang in languages
    }


def _build_context_tree(table: pa.Table) -> ContextTree:
    grams = table["gram"].to_numpy()
    counts = table["count"].to_numpy()
    contexts, offsets, n_symbols = np.unique(
        grams >> 8, return_index=True, return_counts=True
    )
    context_lengths = np.log2(grams).astype(np.int64) // 8 - 1
    suffix_counts = counts[
        np.searchsorted(
            grams, _truncate_contexts(grams, np.maximum(context_lengths - 1, 0))
        )
    ]
    totals = np.add.reduceat(counts, offsets)
    excluded = np.add.reduceat(suffix_counts, offsets)
    return ContextTree(grams, counts, contexts, totals, n_symbols, excluded)


def _truncate_contexts(grams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Truncate each n-gram's context to its last ``length`` bytes."""
    sentinel_bit = 1 << 8 * (length + 1)
    return grams & (sentinel_bit - 1) | sentinel_bit


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted ``keys``, returning an in-bounds index and a match flag per query."""
    index = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return index, keys[index] == queries
