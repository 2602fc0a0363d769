"""Sliding word windows for deduplicating passages that start or end mid-line.

Storing a digest for every window would take many times the size of the corpus. Instead, windows are
prefiltered by anchor: the minimum hash of their shorter n-grams, which adjacent windows usually
share. Identical windows have the same anchor, so only those with a repeated anchor need a digest.
"""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, explode, inline

from wardlens.llm.rows import look_up
from wardlens.llm.words import extend_hashes
from wardlens.operators.joins import choose_join_strategy, join_group_aggregates
from wardlens.runtime.workspace import materialize

# Indexed by code point, up to one past the ideographic space, the last Unicode whitespace character.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])
_FIELDS = {"number": "int", "high": "long", "low": "long", "start": "int", "end": "int"}


def normalized(text: str) -> str:
    """Normalize text for comparison using NFKC and case folding."""
    return unicodedata.normalize("NFKC", text).casefold()


def find_candidate_duplicates(
    docs: DataFrame, removed_spans: DataFrame, width: int
) -> DataFrame:
    """Return all duplicated windows of ``width`` words, plus a few false positives.

    ``docs`` has ``rank``, ``key`` and ``text``. ``removed_spans`` has, for some keys, the sorted
    ``starts`` and ``ends`` of spans already marked for removal; windows with no word outside them
    are skipped. Each window has the index of its first word in ``number``, a digest in ``high`` and
    ``low``, and its ``start`` and ``end`` offsets.
    """
    fields = ", ".join(f"{name} {dtype}" for name, dtype in _FIELDS.items())

    @arrow_udf("array<long>")
    def extract_anchors(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [_WordWindows(*row, width).anchor_uses() for row in rows],
            pa.list_(pa.int64()),
        )

    @arrow_udf(f"array<struct<{fields}>>")
    def hash_windows(
        texts: pa.Array, starts: pa.Array, ends: pa.Array, anchor_lists: pa.Array
    ) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        matches = [
            _WordWindows(*row, width).under(anchors.as_py())
            for row, anchors in zip(rows, anchor_lists)
        ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, matches)]), pa.concat_arrays(matches)
        )

    removed_spans = materialize(removed_spans)
    docs_with_spans = choose_join_strategy(removed_spans)(
        docs, removed_spans, on=["key"]
    )
    doc_anchors = materialize(
        docs_with_spans.select(
            "key", extract_anchors("text", "starts", "ends").alias("all")
        )
    )
    occurrences = doc_anchors.select("key", explode("all").alias("anchor"))
    repeated_anchors = (
        occurrences.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = (
        look_up(occurrences, repeated_anchors, "anchor", how="inner")
        .groupBy("key")
        .agg(collect_set("anchor").alias("anchors"))
        .join(removed_spans, "key", "left")
    )
    windows = hash_windows("text", "starts", "ends", "anchors").alias("runs")
    doc_windows = join_group_aggregates(docs, candidates, ["key"], how="inner").select(
        "rank", "key", windows
    )
    return materialize(doc_windows).select("rank", "key", inline("runs"))


class _WordWindows:
    """Sliding word windows over one text. Anchors are odd; 0 marks an already removed window."""

    def __init__(
        self, text: str | None, starts: list | None, ends: list | None, width: int
    ):
        self.text, self.width = text or "", width
        words = map(str.encode, _normalized_words(self.text))
        self.words = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
        self.anchors = _min_ngram_hashes(self.words, width).view(np.int64) | 1
        if starts and len(self.anchors):
            word_starts = self._offsets()[:, 0]
            n_started, n_ended = (
                np.searchsorted(bounds, word_starts, "right")
                for bounds in (starts, ends)
            )
            retained_cumsum = np.append(0, np.cumsum(n_started == n_ended))
            self.anchors[retained_cumsum[width:] == retained_cumsum[:-width]] = 0

    def anchor_uses(self) -> np.ndarray:
        """Return one anchor per run of consecutive windows that share it.

        An anchor is emitted again if its run is long enough to contain a duplicate of its own.
        """
        shifted = self.anchors[self.width :]
        long_run_anchors = np.unique(shifted[shifted == self.anchors[: len(shifted)]])
        changed_anchors = self.anchors[1:][self.anchors[1:] != self.anchors[:-1]]
        occurrences = np.concatenate(
            [self.anchors[:1], changed_anchors, long_run_anchors]
        )
        return occurrences[occurrences != 0]

    def under(self, anchors: Sequence[int]) -> pa.StructArray:
        """Return the index, digest and offsets of each window whose anchor is in ``anchors``."""
        indices = np.flatnonzero(np.isin(self.anchors, anchors)).astype(np.int32)
        packed = self.words.tobytes()
        window_bytes = 8 * self.width
        digests = [
            xxhash.xxh3_128_digest(packed[8 * i : 8 * i + window_bytes])
            for i in indices.tolist()
        ]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        offsets = self._offsets()
        start = offsets[indices, 0]
        end = offsets[indices + self.width - 1, 1]
        return pa.StructArray.from_arrays(
            [indices, high, low, start, end], list(_FIELDS)
        )

    def _offsets(self) -> np.ndarray:
        code_points = np.frombuffer(f" {self.text} ".encode("utf-32-le"), "<u4")
        is_space = _IS_SPACE.take(code_points, mode="clip")
        return (
            np.flatnonzero(is_space[1:] != is_space[:-1])
            .astype(np.int32)
            .reshape(-1, 2)
        )


def _normalized_words(text: str) -> list[str]:
    """Return normalized words. Non-NFKC text is split first because NFKC can insert spaces."""
    if unicodedata.is_normalized("NFKC", text):
        return text.casefold().split()
    return list(map(normalized, text.split()))


def _min_ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum n-gram hash, doubling n up to a third of ``width``."""
    if len(word_hashes) < width:
        return word_hashes[:0]
    hashes, ngram_length = word_hashes, 1
    while 6 * ngram_length <= width:
        hashes = extend_hashes(
            hashes[:-ngram_length] * np.uint64(3), hashes[ngram_length:]
        )
        ngram_length *= 2
    ngrams_covered = 1
    ngrams_per_window = width - ngram_length + 1
    while step := min(ngrams_covered, ngrams_per_window - ngrams_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        ngrams_covered += step
    return hashes
