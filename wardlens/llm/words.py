"""Words and their hashes for a batch of texts, inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts(NamedTuple):
    """The words of all texts in a row, as ``codes`` into a ``vocabulary``; ``counts`` per text."""

    vocabulary: list[bytes]
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word of the vocabulary."""
        hashes = map(xxhash.xxh3_64_intdigest, self.vocabulary)
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space. A null text has no words."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.greater(pc.binary_length(flat), 0)
    coded = flat.filter(is_word).dictionary_encode()
    owners = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    vocabulary = (
        coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    )
    return TokenizedTexts(
        vocabulary, coded.indices.to_numpy(), np.bincount(owners, minlength=len(texts))
    )


def extend_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of sequences after one more element is appended to each."""
    mixed = (hashes + following + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def remaining_in_group(sizes: np.ndarray) -> np.ndarray:
    """For groups laid end to end, how many elements each has left, the current one included."""
    return np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())


def slice_by_bytes(texts: pa.Array, target: int) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, each of about ``target`` bytes or of one longer text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // target, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:stop]
