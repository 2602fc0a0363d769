"""Synthetic text generators for tests."""

import random


def words(seed: int, count: int, vocab_size: int = 5_000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(seed: int, count: int, vocab_size: int = 5_000) -> str:
    """Generate one line of space-separated random words from a seed."""
    return " ".join(words(seed, count, vocab_size))


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, vocab_size: int = 5_000
) -> str:
    """Randomly replace, delete or insert words in a text."""
    tokens = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens) + 1)
        replacement = words(rng.random(), rng.randrange(2), vocab_size)
        tokens[pos : pos + rng.randrange(2)] = replacement
    return " ".join(tokens)
