"""Word shingle sets for each distinct text, sorted by ascending document frequency.

Sorting needs each shingle's corpus-wide frequency, but exploding to one row per shingle would
shuffle several times the corpus size. Instead, texts are hash-partitioned into blocks once. Each
block sends each counter (a hash bucket of shingles) one packed array of four bytes per shingle,
and receives one byte per shingle in response.

Counters identify shingles by a 32-bit key, and frequencies are quantized to ``floor(4 * log2(n))``.
Both approximations affect only which shingle is considered rarer. Every block sees the same order,
which is all that prefix filtering needs to be exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from wardlens.llm.rows import limit_arrow_batch_size
from wardlens.llm.words import extend_hashes, remaining_in_group, tokenize

# Block size scales with the square root of the corpus size, so each message still has several keys.
MIN_BLOCK_BYTES = 4 * 2**20
MAX_BLOCK_BYTES = 64 * 2**20
BLOCKS_PER_TASK = 4

# A ranked shingle is packed into one long: a 7-bit frequency level above this many hash bits.
HASH_BITS = 56


def build_ranked_shingle_sets(
    texts: DataFrame, total_bytes: int, width: int, min_shared: int
) -> DataFrame:
    """Build one shingle set per distinct ``digest`` from the ``text`` column of ``texts``.

    Each row has a unique long ``node`` ID, the set's ``size``, and ``shared``: the shingles that
    also occur in other texts, rarest first. ``shared`` is null if it would cover less than
    ``min_shared`` percent of the set. ``total_bytes`` affects only how the work is partitioned.
    """
    limit_arrow_batch_size(texts.sparkSession)
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bytes = min(
        max(math.isqrt(32 * total_bytes), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
    )
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), min(partitions, 1 + total_bytes // 2**17)
    )
    num_tasks = max(min(num_blocks, partitions), num_blocks // BLOCKS_PER_TASK)
    processor = _ShingleBlockProcessor(num_blocks, width, min_shared)
    blocks = (
        texts.select("digest", "text")
        .mapInArrow(_deduplicate_partition, "digest binary, text string")
        .withColumn("block", pmod(xxhash64("digest"), lit(num_blocks)).cast("int"))
        .repartitionById(num_tasks, "block")
        .dropDuplicates(["block", "digest"])
    )
    messages = blocks.groupBy("block").applyInArrow(
        lambda block: processor.send(block), "block int, counter int, keys binary"
    )
    responses_df = (
        messages.repartitionById(num_tasks, "counter")
        .groupBy("counter")
        .applyInArrow(_count, "block int, counter int, levels binary")
        .repartitionById(num_tasks, "block")
    )
    cogrouped = blocks.groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, responses: processor.rank(block, responses),
        "node long, digest binary, size long, shared array<long>",
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct shingle hashes per text. A text under ``width`` words is one shingle."""
    words = tokenize(pc.ascii_lower(texts))
    word_hashes = words.hashes()[words.codes]
    remaining = remaining_in_group(words.counts)
    hashes = np.zeros_like(word_hashes)
    for offset in range(width):
        extended = extend_hashes(hashes, np.roll(word_hashes, -offset))
        hashes = np.where(remaining > offset, extended, hashes)
    hashes = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    per_text = np.split(hashes, np.cumsum(words.counts)[:-1])
    return [
        _sorted_unique(shingles[: max(len(shingles) - width + 1, 1)])
        for shingles in per_text
    ]


@dataclass(frozen=True)
class _ShingleBlockProcessor:
    """Runs the counting and ranking passes over a block. There are ``count`` blocks and counters."""

    count: int
    width: int
    min_shared: int

    def send(self, block: pa.Table) -> pa.Table:
        """Emit one message per counter, with its keys and their document counts in this block."""
        _, sets = self._sets(block)
        packed_keys, doc_counts = np.unique(
            self._cells(np.concatenate(sets)), return_counts=True
        )
        counters, starts = np.unique(packed_keys >> 32, return_index=True)
        stops = [*starts[1:], len(packed_keys)]
        payloads = [
            _serialize_counts(packed_keys[start:stop], doc_counts[start:stop])
            for start, stop in zip(starts, stops)
        ]
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(payloads)),
                "counter": counters.astype(np.int32),
                "keys": pa.array(payloads, pa.binary()),
            }
        )

    def rank(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Sort each shingle set by frequency level. Responses follow the order of the keys sent."""
        digests, sets = self._sets(block)
        hashes = np.concatenate(sets)
        sizes = np.array([len(shingles) for shingles in sets])
        _, key_indices = np.unique(self._cells(hashes), return_inverse=True)
        levels = np.frombuffer(
            b"".join(responses.sort_by("counter")["levels"].to_pylist()), np.int8
        )
        ranked = levels[key_indices].astype(np.int64) << HASH_BITS | hashes
        shared = [
            self._shared(shingles)
            for shingles in np.split(ranked, np.cumsum(sizes)[:-1])
        ]
        return pa.table(
            {
                "node": np.arange(len(sets)) * self.count + block["block"][0].as_py(),
                "digest": digests,
                "size": sizes,
                "shared": pa.array(shared, pa.list_(pa.int64())),
            }
        )

    def _sets(self, block: pa.Table) -> tuple[pa.ChunkedArray, list[np.ndarray]]:
        texts = block.sort_by("digest")
        return texts["digest"], compute_shingle_sets(
            texts["text"].combine_chunks(), self.width
        )

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Pack each shingle's counter ID into the high bits and its key into the low 32 bits."""
        return (hashes >> 32) % self.count << 32 | hashes & 0xFFFFFFFF

    def _shared(self, ranked: np.ndarray) -> np.ndarray | None:
        shared = ranked[ranked >= 1 << HASH_BITS]
        meets_threshold = len(shared) and 100 * len(shared) >= self.min_shared * len(
            ranked
        )
        return np.sort(shared) if meets_threshold else None


def _count(messages: pa.Table) -> pa.Table:
    """Return the frequency levels of each block's keys. Level 0 means a key occurs in one text."""
    keys, doc_counts = zip(*map(_deserialize_counts, messages["keys"].to_pylist()))
    _, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    frequencies = np.bincount(key_indices, np.concatenate(doc_counts))
    levels = np.minimum(4 * np.log2(frequencies), 127).astype(np.int8)[key_indices]
    responses = [
        chunk.tobytes()
        for chunk in np.split(levels, np.cumsum(list(map(len, keys)))[:-1])
    ]
    return messages.select(["block", "counter"]).append_column(
        "levels", pa.array(responses)
    )


def _serialize_counts(keys: np.ndarray, doc_counts: np.ndarray) -> bytes:
    """Pack as uint32 the key count, the keys, and the indices and counts of the few repeated keys."""
    repeated = np.flatnonzero(doc_counts > 1)
    return (
        np.concatenate([[len(keys)], keys, repeated, doc_counts[repeated]])
        .astype("<u4")
        .tobytes()
    )


def _deserialize_counts(message: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(message, "<u4")
    keys = values[1 : 1 + values[0]]
    repeated, repeated_counts = values[1 + len(keys) :].reshape(2, -1)
    doc_counts = np.ones(len(keys))
    doc_counts[repeated] = repeated_counts
    return keys, doc_counts


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition by digest, so that copies of one text cannot skew its block."""
    seen = set()
    for batch in batches:
        digests = batch["digest"].to_pylist()
        new_indices = {
            digest: index for index, digest in enumerate(digests) if digest not in seen
        }
        seen.update(new_indices)
        yield batch.take(pa.array(new_indices.values(), pa.int64()))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
