"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations


def connected_components(ids: list[int], edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [min(ids[row] for row in component) for component in components]


def jaccard_groups(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    """Return (id, shingle count, component id) per row by comparing all pairs of shingle sets."""
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, map(len, shingle_sets), connected_components(ids, edges)))


def compute_contamination(
    rows: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    """Return (id, word count, matched word count, item ids) per row by looking up every n-gram."""

    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        results.append((doc_id, len(words), len(hit_positions), sorted(matched_ids)))
    return results


def compute_source_targets(
    sizes: dict, weights: dict, budget: float, epochs: float
) -> dict:
    """Allocate the budget by weight, cap sources at the epoch limit, and redistribute the rest."""
    remaining, targets = budget * sum(sizes.values()), {}
    while uncapped := [source for source in sizes if source not in targets]:
        scale = remaining / sum(weights[source] for source in uncapped)
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > epochs * sizes[source]
        ]
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: float(epochs * sizes[source]) for source in over_cap}
        remaining -= sum(targets[source] for source in over_cap)
    return targets


def ppm_code_length(training: list[str], text: str, order: int) -> float:
    """Compute a text's code length in bits, byte by byte, using PPM method C with exclusions."""

    def iter_contexts(text: str) -> Iterable[tuple[list[bytes], int]]:
        data = b"\xff" * order + text.encode()
        for pos in range(order, len(data)):
            yield [data[pos - n : pos] for n in range(order, -1, -1)], data[pos]

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        event for sample in training for event in iter_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits
